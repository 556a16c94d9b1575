"""Keep or reject documents by rules that vote, weighted by how reliable each proves to be.

No rule decides alone. Each votes that a document is good or bad, or abstains.
Expectation-maximisation over the counts of all vote patterns estimates, without
labels, how often each rule gives each vote on good and on bad documents; a
document is kept if it is then more likely good than bad. There are at most
3 ** (number of rules) patterns, so the counts are small however large the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplycat.llm.words import as_bytes, windows, word_hashes, word_spans
from supplycat.session import settle

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters", "n_exclamations", "n_stops"]

_CONTINUES = np.arange(128, 192)  # UTF-8 bytes that don't begin a character
_SPACES = [32, *range(9, 14)]
_SYMBOLS = list(b"#*$%&|<>")

GOOD, ABSTAIN, BAD = 1, 0, -1


def count_text(text: bytes | None) -> list[int]:
    """The counts that the rules look at, in the order of ``COUNTS``."""
    data = as_bytes(text)
    starts, ends = word_spans(data)
    bytes_of = np.bincount(data, minlength=256)
    lines = [line for line in (text or b"").split(b"\n") if line.strip()]
    repeated = 0
    if len(starts) >= 3:
        runs = windows(word_hashes(data, starts, ends), 3)
        order = np.argsort(runs)
        same = runs[order[1:]] == runs[order[:-1]]
        covered = np.zeros(len(starts), bool)
        for again in (order[1:][same], order[:-1][same]):
            for k in range(3):
                covered[again + k] = True
        repeated = int(covered.sum())
    upper = int(bytes_of[65:91].sum())
    return [
        len(starts), len(data) - int(bytes_of[_SPACES].sum()) - int(bytes_of[_CONTINUES].sum()), int(bytes_of[_SYMBOLS].sum()),
        len(lines) - len(set(lines)), repeated, len(lines), upper, upper + int(bytes_of[97:123].sum()), int(bytes_of[33]), int(bytes_of[46]),
    ]


def _count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        counts = np.array([count_text(text.as_py()) for text in texts], np.int64).reshape(-1, len(COUNTS))
        yield pa.StructArray.from_arrays([pa.array(counts[:, k]) for k in range(len(COUNTS))], COUNTS)


def votes() -> dict[str, Column]:
    """Each rule's vote as an expression over the counts. A rule knows one fault or one virtue and abstains where it doesn't see it."""
    words = F.greatest("n_words", F.lit(1))
    bad_if = lambda fault: F.when(fault, BAD).otherwise(ABSTAIN)
    good_if = lambda virtue: F.when(virtue, GOOD).otherwise(ABSTAIN)
    length = F.col("word_chars") / words
    return {
        "symbols": bad_if(F.col("n_symbols") > 0.25 * words),
        "capitals": bad_if(F.col("n_upper") > 0.4 * F.greatest("n_letters", F.lit(1))),
        "exclamations": bad_if(F.col("n_exclamations") > 0.25 * words),
        "repeated_words": bad_if(F.col("n_repeat_words") > 0.3 * words),
        "repeated_lines": bad_if(F.col("n_dup_lines") > 0.3 * F.greatest("n_lines", F.lit(1))),
        "word_length": bad_if(~length.between(2.5, 14)),
        "no_stops": bad_if(F.col("n_stops") < 0.002 * words),
        "plain_marks": good_if((F.col("n_symbols") <= 0.05 * words) & (F.col("n_exclamations") <= 0.05 * words) & F.col("n_stops").between(0.01 * words, 0.3 * words)),
        "plain_words": good_if((F.col("n_symbols") <= 0.05 * words) & (F.col("n_upper") <= 0.15 * F.col("n_letters")) & (F.col("n_repeat_words") <= 0.1 * words) & length.between(3, 10)),
    }


def estimate_reliability(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """How likely a document is good, and how likely each rule gives each vote on bad and good ones.

    ``patterns`` has a row of votes (-1, 0, 1) per pattern, ``counts`` how many
    documents show it. Returns the log-odds of good before any vote, and for each
    rule the log-ratio of good to bad for its votes -1, 0 and 1. The first guess
    is the majority of votes; a small count for each case keeps ratios finite.
    """
    rules = patterns.shape[1]
    if not len(patterns):
        return 0.0, np.zeros((rules, 3))
    shown = patterns[:, :, None] == np.array([-1, 0, 1])
    good = 1 / (1 + np.exp(3.0 * (patterns == BAD).sum(axis=1) - (patterns == GOOD).sum(axis=1)))
    for _ in range(rounds):
        of_good, of_bad = (np.einsum("p,prv->rv", counts * share, shown) for share in (good, 1 - good))
        # one made-up document per class and rule votes right nine times in ten
        of_good, of_bad = of_good + [0.05, 0.05, 0.9], of_bad + [0.9, 0.05, 0.05]
        ratios = np.log(of_good / of_good.sum(axis=1, keepdims=True)) - np.log(of_bad / of_bad.sum(axis=1, keepdims=True))
        prior = math.log((counts @ good + 1) / (counts @ (1 - good) + 1))
        good = 1 / (1 + np.exp(-np.clip(prior + np.einsum("prv,rv->p", shown, ratios), -500, 500)))
    return prior, ratios


def add_counts(docs: DataFrame, kept: Column) -> DataFrame:
    """The column ``kept``, of any type, of each row of ``docs`` with the ``COUNTS`` of its ``text``, the only thing that Python gets."""
    count = F.arrow_udf(_count, ", ".join(f"{name} long" for name in COUNTS))
    rows = docs.select(kept, count(docs["text"].cast("binary")).alias("text_counts"))
    return rows.select(rows.columns[0], "text_counts.*")


def good_probability(counted: DataFrame) -> Column:
    """How likely a row with ``COUNTS`` is good, by rules whose reliability is estimated from all rows of ``counted``."""
    rules = votes()
    seen = counted.filter(F.col("n_words") > 0).groupBy(*(vote.alias(name) for name, vote in rules.items())).count().collect()
    patterns = np.array([row[:-1] for row in seen], int).reshape(-1, len(rules))
    prior, ratios = estimate_reliability(patterns, np.array([row[-1] for row in seen], float))
    odds = F.lit(prior)
    for vote, (bad, none, good) in zip(rules.values(), ratios.tolist()):
        odds = odds + F.when(vote == BAD, bad).when(vote == GOOD, good).otherwise(none)
    return 1 / (1 + F.exp(-odds))


def base_failed() -> Column:
    """Whether a row with ``COUNTS`` has fewer than 50 words or over half of them in repeated three-word runs."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Count, vote and decide for each row of ``docs`` (doc_id, text).

    Returns doc_id, the ``COUNTS``, ``base_failed``, ``kept`` and
    ``good_probability``. What fails the base conditions is never kept. A null or
    empty text has no words and fails. Repeated rows are judged each and count
    each in the estimate; an empty table gives none. Other columns are ignored.
    """
    counted = settle(add_counts(docs, docs["doc_id"].cast("long").alias("doc_id")), "text_counts")
    probability = good_probability(counted)
    return counted.select("doc_id", *COUNTS, base_failed().alias("base_failed"), (~base_failed() & (probability >= 0.5)).alias("kept"), probability.alias("good_probability"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``judge_documents`` keeps."""
    probability = good_probability(add_counts(docs, F.lit(0).alias("row")))
    return add_counts(docs, F.struct("*").alias("row")).filter(~base_failed() & (probability >= 0.5)).select("row.*")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of each document and whether the weighted rules keep it."""
    judged = judge_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    first = ["doc_id", *COUNTS[:5], "base_failed", "kept"]
    return judged.select(*first, *(c for c in judged.columns if c not in first))
