"""Score texts for quality with a small convolutional network over their bytes, in numpy.

A text is read whole, in overlapping chunks of ``CHUNK`` bytes. Learned filters
slide over each chunk; the strongest response of each filter in the chunk, and
how full the chunk is, feed a hidden layer. The strongest hidden responses over
all chunks of the document are combined into one probability, so a stretch of
poor text counts wherever it stands.

The network is fitted on a bounded sample of labelled documents and sent to
every task; it has a few thousand weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplycat.llm.sampling import fold_of

CHUNK, OVERLAP = 512, 64
WIDTH, STRIDE = 8, 4
BYTE_SIZE, FILTERS, HIDDEN = 8, 32, 16
EMPTY = 256  # stands for what a short chunk lacks

ACCEPTED = 0.7

SAMPLE = 2000


def chunks_of(text: bytes | None) -> np.ndarray:
    """The overlapping chunks of a text, a row of byte values each; the last one ends where the text ends."""
    data = np.frombuffer(text or b"", np.uint8)
    if len(data) <= CHUNK:
        row = np.full((1, CHUNK), EMPTY, np.int16)
        row[0, :len(data)] = data
        return row
    starts = np.append(np.arange(0, len(data) - CHUNK, CHUNK - OVERLAP), len(data) - CHUNK)
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK)[starts].astype(np.int16)


class QualityNetwork:
    """The weights, and how to apply and fit them."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)
        normal = lambda *shape, scale: (draw.normal(size=shape) * scale).astype(np.float32)
        self.weights = {
            "bytes": normal(EMPTY + 1, BYTE_SIZE, scale=0.5), "filters": normal(WIDTH * BYTE_SIZE, FILTERS, scale=0.2), "offsets": np.zeros(FILTERS, np.float32),
            "hidden": normal(FILTERS + 1, HIDDEN, scale=0.2), "hidden_offsets": np.full(HIDDEN, 0.1, np.float32),
            "out": normal(HIDDEN, scale=0.2), "out_offset": np.zeros(1, np.float32),
        }
        self.shift = 0.0

    def _respond(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each chunk the strongest response of each filter, where it is, the hidden input and the hidden responses."""
        w = self.weights
        coded = w["bytes"][chunks].reshape(len(chunks), -1)
        seen = np.lib.stride_tricks.sliding_window_view(coded, WIDTH * BYTE_SIZE, axis=1)[:, ::STRIDE * BYTE_SIZE]
        raw = (seen.reshape(-1, WIDTH * BYTE_SIZE) @ w["filters"]).reshape(len(chunks), -1, FILTERS)
        return self._pool(raw, chunks)

    def _pool(self, raw: np.ndarray, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        w = self.weights
        best = np.maximum(raw.max(axis=1) + w["offsets"], 0)
        pooled = np.column_stack([best, (chunks != EMPTY).mean(axis=1, dtype=np.float32)])
        return raw, best, pooled, np.maximum(pooled @ w["hidden"] + w["hidden_offsets"], 0)

    def _hidden(self, chunks: np.ndarray) -> np.ndarray:
        """The hidden responses of any number of chunks, a few at a time."""
        return np.concatenate([self._respond(chunks[k:k + 64])[3] for k in range(0, len(chunks), 64)])

    def probabilities(self, texts: list[bytes | None]) -> np.ndarray:
        """The probability of good quality for each text, read whole."""
        parts = [chunks_of(text) for text in texts]
        starts = np.cumsum([0] + [len(p) for p in parts])[:-1]
        strongest = np.maximum.reduceat(self._hidden(np.concatenate(parts)), starts)
        return 1 / (1 + np.exp(-(strongest @ self.weights["out"] + self.weights["out_offset"] + self.shift).astype(float)))

    def _slopes(self, parts: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        """How the log-loss of some documents, given as their chunks, changes with each weight.

        Only the chunks in which a hidden response is strongest matter for that, so no more than these are kept at once.
        """
        w = self.weights
        chunks = np.concatenate(parts)
        starts = np.cumsum([0] + [len(p) for p in parts])
        hidden = self._hidden(chunks)
        used, top = np.unique([a + hidden[a:b].argmax(axis=0) for a, b in zip(starts[:-1], starts[1:])], return_inverse=True)
        chunks, top = chunks[used], top.reshape(-1, HIDDEN)
        raw, best, pooled, hidden = self._respond(chunks)
        strongest = hidden[top, np.arange(HIDDEN)]
        error = (1 / (1 + np.exp(-(strongest @ w["out"] + w["out_offset"]))) - labels) / len(labels)
        to_hidden = np.zeros_like(hidden)
        np.add.at(to_hidden, (top, np.arange(HIDDEN)), error[:, None] * w["out"] * (strongest > 0))
        to_best = (to_hidden @ w["hidden"].T)[:, :FILTERS] * (best > 0)
        place = raw.argmax(axis=1)[:, :, None] * STRIDE + np.arange(WIDTH)
        read = chunks[np.arange(len(chunks))[:, None, None], place]
        coded = w["bytes"][read].reshape(len(chunks), FILTERS, -1)
        to_bytes = np.zeros_like(w["bytes"])
        np.add.at(to_bytes, read.ravel(), (to_best[:, :, None] * w["filters"].T).reshape(-1, BYTE_SIZE))
        return {
            "bytes": to_bytes, "filters": np.einsum("cf,cfk->kf", to_best, coded), "offsets": to_best.sum(axis=0), "hidden": pooled.T @ to_hidden,
            "hidden_offsets": to_hidden.sum(axis=0), "out": strongest.T @ error, "out_offset": error.sum(keepdims=True),
        }

    def fit(self, texts: list[bytes | None], labels: np.ndarray, share_good: float, steps: int = 900, batch: int = 32, rate: float = 0.004) -> None:
        """Fit the weights to whole texts by Adam; ``share_good`` corrects for a sample that favours one label."""
        if not 0 < labels.mean() < 1:
            self.shift = 8.0 if len(labels) and labels[0] else -8.0 if len(labels) else 0.0
            return
        draw, step = np.random.default_rng(5), 0
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        while step < steps:
            order = draw.permutation(len(texts))
            for at in range(0, len(order), batch):
                chosen, step = order[at:at + batch], step + 1
                for name, slope in self._slopes([chunks_of(texts[k]) for k in chosen], labels[chosen]).items():
                    mean[name] += 0.1 * (slope - mean[name])
                    square[name] += 0.01 * (slope ** 2 - square[name])
                    pace = rate * max(0.02, 1 - step / steps) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-7)
                    self.weights[name] -= (pace * mean[name] / (1 - 0.9 ** step)).astype(np.float32)
        sampled = labels.mean()
        self.shift = float(np.log(share_good / (1 - share_good)) - np.log(sampled / (1 - sampled)))


def fit_network(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityNetwork:
    """Fit a network on the whole texts of at most ``sample`` documents of each label, the same ones each time."""
    counts = dict(labels.groupBy("quality").count().collect())
    chosen = [labels.filter(F.col("quality") == k).orderBy(F.xxhash64("doc_id")).limit(sample) for k in (0, 1)]
    rows = docs.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("doc_id", "quality", "text").toArrow().sort_by("doc_id")
    network = QualityNetwork()
    if len(rows):
        network.fit(rows.column("text").to_pylist(), rows.column("quality").to_numpy().astype(np.float32), counts.get(1, 0) / max(1, sum(counts.values())))
    return network


def learn_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2) -> Broadcast:
    """A network fitted on ``docs`` (doc_id, text) with ``labels`` (doc_id, quality) outside fold ``held_out``, ready for all tasks."""
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("binary").alias("text"))
    known = labels.select(labels["doc_id"].cast("long").alias("doc_id"), labels["quality"].cast("int").alias("quality"))
    known = known.filter((fold_of(F.col("doc_id"), folds) != held_out) & F.col("quality").isNotNull())
    return docs.sparkSession.sparkContext.broadcast(fit_network(texts, known))


def add_scores(docs: DataFrame, kept: Column, network: Broadcast) -> DataFrame:
    """The column ``kept``, of any type, of each row of ``docs`` with the ``score`` of its ``text``, the only thing that Python gets."""
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [network.value.probabilities(texts.slice(at, 200).to_pylist()) for at in range(0, len(texts), 200)]
            yield pa.array(np.concatenate([*parts, np.empty(0)]))

    return docs.select(kept, F.arrow_udf(score, "double")(docs["text"].cast("binary")).alias("score"))


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Score each row of ``docs`` (doc_id, text) after learning from ``labels`` (doc_id, quality).

    Labels of fold ``held_out`` of ``folds`` are never used. Returns doc_id,
    ``held_out``, ``score`` from 0 to 1 and ``predicted``, 1 from a score of 0.7.
    A null text counts as empty, and both get the network's score for nothing.
    Null labels are left out, repeated rows are scored each, an empty table gives
    none, and without labels the network is unfitted. Other columns are ignored.
    """
    network = learn_quality(docs, labels, folds, held_out)
    scored = add_scores(docs, docs["doc_id"].cast("long").alias("doc_id"), network)
    return scored.select("doc_id", (fold_of(F.col("doc_id"), folds) == held_out).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document."""
    return score_quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
