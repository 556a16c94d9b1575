"""Exact search for the vectors with the largest inner products, in blocks that prune.

All vectors meet all queries, block by block: a task holds some thousand queries
and reads its share of the vectors by descending length. Each query keeps its best
scores so far, and the worst of them is what a further vector has to reach.

* By Cauchy-Schwarz no inner product exceeds the product of the lengths. As lengths
  only fall, a task is done once that is too little for each of its queries.
* All vectors are turned by the right singular vectors of a sample, which changes
  no inner product but gathers most of each in the first coordinates. The sum over
  these, plus the product of the lengths of what is left, bounds the whole. Only
  pairs whose bound reaches the query's worst score are computed in full.

Scores are exact: they come from whole numbers, and bounds leave room for rounding.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUERIES, VECTORS = 2048, 1 << 14
FIRST_STEP, STEP = 32, 1024
SAMPLE = 10_000
EXACT = 2.0 ** 53


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def turning(sample: np.ndarray) -> np.ndarray:
    """The right singular vectors of a sample, in columns by descending weight."""
    return np.linalg.eigh(sample.T @ sample)[1][:, ::-1]


class _Turned:
    """Vectors with the first of their turned coordinates and the length of the rest."""

    def __init__(self, ids: np.ndarray, own: np.ndarray, axes: np.ndarray):
        self.ids, self.own = ids, own
        turned = own @ axes
        first = max(1, axes.shape[1] // 4)
        self.length = np.sqrt((own ** 2).sum(axis=1))
        self.first, self.rest = turned[:, :first].astype(np.float32), np.sqrt((turned[:, first:] ** 2).sum(axis=1))


class _Search:
    """The best scores so far of a block of queries."""

    def __init__(self, queries: _Turned, k: int):
        self.queries, self.k = queries, k
        self.seen = 0
        self.least = np.full(len(queries.ids), -np.inf)
        self.query, self.vec_id, self.score = (np.empty(0, np.int64) for _ in range(3))

    def offer(self, vectors: _Turned) -> bool:
        """Look at further vectors; whether shorter ones could still score."""
        q, self.seen = self.queries, self.seen + len(vectors.ids)
        slack = 1e-5 * np.outer(q.length, vectors.length) + 1e-3
        bound = (q.first @ vectors.first.T) + np.outer(q.rest, vectors.rest) + slack
        query, other = np.nonzero((bound >= self.least[:, None]) & (q.ids[:, None] != vectors.ids))
        if len(query):
            self._keep(query, vectors.ids[other], self._products(query, other, vectors))
        return bool((q.length * vectors.length[-1] * (1 + 1e-9) >= self.least).any())

    def _products(self, query: np.ndarray, other: np.ndarray, vectors: _Turned) -> np.ndarray:
        a, b = self.queries.own, vectors.own
        if self.queries.length.max() * vectors.length.max() >= EXACT:  # too large for floating point; such sums are taken in Python's integers
            return np.array([sum(int(x) * int(y) for x, y in zip(a[i], b[j])) for i, j in zip(query, other)], np.int64)
        if 8 * len(query) > len(a) * len(b):
            return (a @ b.T)[query, other].astype(np.int64)
        parts = [np.einsum("ij,ij->i", a[query[at:at + 65536]], b[other[at:at + 65536]]) for at in range(0, len(query), 65536)]
        return np.concatenate(parts).astype(np.int64)

    def _keep(self, query: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> None:
        query, vec_id, score = (np.concatenate(x) for x in ((self.query, query), (self.vec_id, vec_id), (self.score, score)))
        order = np.lexsort((vec_id, -score, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        kept = order[place < self.k]
        self.query, self.vec_id, self.score = query[kept], vec_id[kept], score[kept]
        full = order[place == self.k - 1]
        self.least[query[full]] = score[full]

    def found(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(self.queries.ids[self.query]), pa.array(self.vec_id), pa.array(self.score)], names=["query_id", "vec_id", "score"])


def _search(batches: Iterator[pa.RecordBatch], axes: Broadcast, k: int) -> Iterator[pa.RecordBatch]:
    """Search each group of rows, which begins with its queries and goes on with vectors by descending length."""
    group, queries, search, more = None, [], None, True
    for batch in batches:
        keys = np.stack([batch[c].to_numpy() for c in ("block", "share", "kind")], axis=1)
        edges = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
        for a, b in zip(edges, np.append(edges[1:], len(batch))):
            if group != (own := tuple(keys[a, :2])):
                if search:
                    yield search.found()
                group, queries, search, more = own, [], None, True
            at = a
            while at < b and more:
                step = STEP if keys[a, 2] == 0 else min(STEP, max(FIRST_STEP, search.seen if search else 0))  # small at first, while any score is good enough
                part, at = batch.slice(at, min(step, b - at)), at + step
                turned = _Turned(part["vec_id"].to_numpy(), _matrix(part["vector"], len(axes.value)), axes.value)
                if keys[a, 2] == 0:
                    queries.append(turned)
                    continue
                if search is None:
                    search = _Search(_Turned(np.concatenate([q.ids for q in queries]), np.concatenate([q.own for q in queries]), axes.value), k)
                more = search.offer(turned)
    if search:
        yield search.found()


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """For each query among ``vectors`` (vec_id, embedding) the ``k`` others with the largest inner products.

    Components are multiplied by ``scale`` and rounded down, so scores are whole
    numbers; they have to fit 64 bits. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller vec_id, and a query with fewer
    than ``k`` others gets all. Vectors that are null or hold a null or non-finite
    component take no part, nor do rows without a vec_id. Of vectors of different
    lengths the shorter counts as filled up with zeros. Rows that share a vec_id are
    never found by each other, and as queries they share one answer. Without queries
    or vectors there are no rows. Other columns are ignored.

    The turning is learned from at most ``SAMPLE`` vectors; it decides only how much
    is pruned, never what is found.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = usable.select(F.col("vec_id").cast("long").alias("vec_id"), is_query.alias("is_query"), whole_numbers(F.col("embedding"), scale).alias("vector"))
    count, asked, width = rows.agg(F.count("*"), F.count_if("is_query"), F.max(F.size("vector"))).first()
    blocks, shares, width = -(-asked // QUERIES), -(-count // VECTORS), max(width or 0, 1)
    sample = rows.select("vector").sample(min(1.0, SAMPLE / max(count, 1)), seed=0).limit(SAMPLE).toArrow()["vector"].combine_chunks()
    axes = spark.sparkContext.broadcast(turning(_matrix(sample, width)))

    deal = lambda salt, parts: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(max(parts, 1))).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)) if parts else F.array().cast("array<int>"))
    size = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    queries = rows.filter("is_query").select(deal(1, blocks).alias("block"), every(shares).alias("share"), F.lit(0).alias("kind"), F.lit(0.0).alias("size"), "vec_id", "vector")
    others = rows.select(every(blocks).alias("block"), deal(2, shares).alias("share"), F.lit(1).alias("kind"), size.alias("size"), "vec_id", "vector")
    groups = queries.union(others).repartition("block", "share").sortWithinPartitions("block", "share", "kind", F.desc("size"))
    found = groups.mapInArrow(functools.partial(_search, axes=axes, k=k), "query_id long, vec_id long, score long")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth embedding."""
    return top_products(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
