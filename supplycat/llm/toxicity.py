"""Score texts for toxicity with two language models, one of toxic and one of ordinary documents.

Both are Kneser-Ney models of each word given the one before it. Counts of word
pairs, by documents, are lowered by ``DISCOUNT``, and what that frees goes to the
word alone. There a word counts once for each different word that it follows, not
for each occurrence, so a word that spreads through many contexts weighs more than
one that a single document, or many copies of it, repeat. These counts are lowered
too, and what that frees is shared out by the counts of both classes together. How
much a context frees depends mostly on how many texts its class has, so it doesn't
count for either side. A rare expression therefore looks the same to both models.

The score compares the length-normalised log-likelihoods of the two models over
the whole text and over its ``PEAK`` most toxic words, since a few words can make
a long text toxic. A logistic curve, fitted on labelled documents that the
counts leave out, turns both into a probability.

Counts are kept by full 64-bit hashes in Spark tables. Tasks get only the words and
pairs that the models rate differently, 12 bytes each: for all others, counted no
more than ``DISCOUNT`` times, the ratio of the models is known without a table.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplycat.llm.membership import possible_members
from supplycat.llm.sampling import fold_of
from supplycat.llm.words import as_bytes, windows, word_hashes, word_spans
from supplycat.session import settle

DISCOUNT = 3.0
PEAK = 3
FLUSH = 1 << 20

_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[128:] = True


class Table(NamedTuple):
    """Numbers by 64-bit key; all keys that aren't listed have 0."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> Table:
        order = np.argsort(keys)
        return cls(keys[order], values[order].astype(np.float32))

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), np.float32)
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.values[place], np.float32(0))


class Ratios(NamedTuple):
    """The log of a word's likelihood in toxic texts over that in ordinary ones, as a sum.

    ``unknown`` is that of a word never seen; the tables add what is known of the
    word, and of it after the one before.
    """

    unknown: float
    words: Table
    pairs: Table

    def of_text(self, text: bytes | None) -> np.ndarray:
        words = word_ids(text)
        if len(words) < 2:
            return words.astype(np.float32)
        return self.unknown + self.words.look_up(words[1:]) + self.pairs.look_up(windows(words, 2))


def word_ids(text: bytes | None) -> np.ndarray:
    """0 for the beginning, then the hashes of the runs of letters in a text, A-Z folded; empty without letters."""
    data = as_bytes(text)
    starts, ends = word_spans(data, _LETTERS)
    return np.append(np.uint64(0), word_hashes(data, starts, ends, fold_case=True)) if len(starts) else np.empty(0, np.uint64)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of each class a word follows another, summed for about a million words of text."""
    held: list[np.ndarray] = []
    size = 0

    def flush() -> pa.RecordBatch:
        context, word, pair, toxic = np.concatenate(held, axis=1)
        _, first, group = np.unique(pair, return_index=True, return_inverse=True)
        seen, of_toxic = np.bincount(group), np.bincount(group, toxic.astype(float)).astype(np.int64)
        return pa.RecordBatch.from_arrays([*(pa.array(x[first].view(np.int64)) for x in (context, word)), pa.array((seen - of_toxic).astype(np.int32)), pa.array(of_toxic.astype(np.int32))], names=["context", "word", "ordinary", "toxic"])

    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            words = word_ids(text.as_py())
            if not len(words):
                continue
            pair, first = np.unique(windows(words, 2), return_index=True)
            held.append(np.stack([words[first], words[first + 1], pair, np.full(len(pair), int(toxic > 0), np.uint64)]))
            size += len(pair)
            if size >= FLUSH:
                yield flush()
                held, size = [], 0
    if held:
        yield flush()


def fit_models(labelled: DataFrame) -> Ratios:
    """Count which words follow which in ``labelled`` (text, toxic) and compare the two models built from that."""
    kinds = ("ordinary", "toxic")
    parts = labelled.select(labelled["text"].cast("binary"), labelled["toxic"].cast("int")).mapInArrow(_pairs, "context long, word long, ordinary int, toxic int")
    pairs = settle(parts.groupBy("context", "word").agg(*(F.sum(k).alias(k) for k in kinds)), "word_pairs")
    words = settle(pairs.groupBy("word").agg(*(F.count_if(F.col(k) > 0).alias(f"{k}_contexts") for k in kinds)), "words")
    freed = lambda count: F.least(count, F.lit(DISCOUNT))
    kept = lambda count: F.greatest(count - DISCOUNT, F.lit(0.0))
    totals = words.agg(*(F.sum(f"{k}_contexts").alias(k) for k in kinds), *(F.sum(freed(F.col(f"{k}_contexts"))).alias(f"{k}_freed") for k in kinds), F.count("*").alias("words")).first()
    total = {k: max(totals[k] or 0, 1.0) for k in kinds}
    free = {k: max(totals[f"{k}_freed"] or 0, 1.0) for k in kinds}
    shared = (F.col("ordinary_contexts") + F.col("toxic_contexts") + 0.5) / (total["ordinary"] + total["toxic"] + 0.5 * totals["words"])

    gain = {k: F.log1p(kept(F.col(f"{k}_contexts")) / (free[k] * shared)) for k in kinds}
    telling = words.filter(F.greatest(*(f"{k}_contexts" for k in kinds)) > DISCOUNT).select("word", (gain["toxic"] - gain["ordinary"]).alias("ratio"))

    contexts = pairs.groupBy("context").agg(*(F.sum(k).alias(f"{k}_seen") for k in kinds), *(F.sum(freed(F.col(k))).alias(f"{k}_freed") for k in kinds))
    alone = {k: (kept(F.col(f"{k}_contexts")) + free[k] * shared) / total[k] for k in kinds}
    more = {k: F.when(F.col(k) > DISCOUNT, F.log1p(kept(F.col(k)) / (F.col(f"{k}_freed") * alone[k]))).otherwise(0.0) for k in kinds}
    joined = pairs.filter(F.greatest(*kinds) > DISCOUNT).join(words, "word").join(contexts, "context").select("context", "word", (more["toxic"] - more["ordinary"]).alias("ratio"))

    hashes = lambda found, name: found.column(name).to_numpy().view(np.uint64)
    telling, joined = telling.toArrow(), joined.toArrow()
    both = np.stack([hashes(joined, "context"), hashes(joined, "word")], axis=1).reshape(-1)
    return Ratios(
        float(np.log(free["toxic"] / total["toxic"]) - np.log(free["ordinary"] / total["ordinary"])),
        Table.of(hashes(telling, "word"), telling.column("ratio").to_numpy()),
        Table.of(windows(both, 2)[::2], joined.column("ratio").to_numpy()),
    )


def text_features(text: bytes | None, ratios: Ratios) -> tuple[float, float]:
    """The mean log-ratio of a text's words, and that of its ``PEAK`` most toxic ones; zeros without words."""
    own = ratios.of_text(text)
    if not len(own):
        return 0.0, 0.0
    peak = np.partition(own, -PEAK)[-PEAK:] if len(own) > PEAK else own
    return float(own.mean()), float(np.maximum(peak, 0).sum() / PEAK)


def _score(batches: Iterator[pa.RecordBatch], ratios: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([text_features(text.as_py(), ratios.value) for text in batch.column(1)], float).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found[:, 0]), pa.array(found[:, 1])], names=["doc_id", "average", "peak"])


def fit_logistic(features: np.ndarray, labels: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights of a logistic curve over ``features`` and a constant, held near zero where little is known."""
    x = np.column_stack([features, np.ones(len(features))])
    weights, hold = np.zeros(x.shape[1]), np.diag([0.05, 0.05, 0.01])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (labels - p)) - hold @ weights
        weights += np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + hold, slope)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Score each row of ``docs`` (doc_id, text) after learning from ``labels`` (doc_id, toxic).

    Labels of fold ``held_out`` of ``folds`` are never used; those of the next
    fold fit the logistic curve, all others the models. Returns doc_id,
    ``held_out``, ``score`` from 0 to 1 and ``predicted``, 1 from a score of 0.5.
    A null or empty text gets the score of a text without any telling word.
    Null labels are left out, repeated rows are scored each, an empty table gives
    none, and without labels all scores are 0.5. Other columns are ignored.
    """
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("binary").alias("text"))
    known = labels.filter("toxic IS NOT NULL").select(labels["doc_id"].cast("long").alias("doc_id"), labels["toxic"].cast("int").alias("toxic"))
    fold = fold_of(F.col("doc_id"), folds)
    curve_fold = (held_out + 1) % folds
    learned = known.filter(~fold.isin(held_out, curve_fold))
    ratios = docs.sparkSession.sparkContext.broadcast(fit_models(possible_members(texts, "doc_id", learned).join(learned, "doc_id")))
    scored = settle(texts.mapInArrow(functools.partial(_score, ratios=ratios), "doc_id long, average double, peak double"), "toxicity")
    curve = scored.join(known.filter(fold == curve_fold), "doc_id").groupBy(F.round("average", 1), F.round("peak", 1), "toxic").count().collect()
    rows = np.array([tuple(row) for row in curve], float).reshape(-1, 4)
    average, peak, constant = fit_logistic(rows[:, :2], rows[:, 2], rows[:, 3]).tolist()
    score = 1 / (1 + F.exp(-(average * F.col("average") + peak * F.col("peak") + constant)))
    return scored.select("doc_id", (fold == held_out).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of each document."""
    return score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
