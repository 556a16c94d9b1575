"""Exact search against all products, computed one by one."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from supplycat.llm import top_products

SCHEMA = "vec_id long, embedding array<float>, score int"


def plain_search(rows: list[tuple], every: int, k: int) -> list[tuple]:
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for q in whole:
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("kind", ["even", "long and short", "few directions"])
def test_search_matches_all_products(spark, monkeypatch, kind):
    monkeypatch.setattr(top_products, "QUERIES", 20)
    monkeypatch.setattr(top_products, "VECTORS", 300)
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(900, 12))
    if kind == "even":
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    elif kind == "long and short":
        vectors *= draw.pareto(1.0, size=(900, 1))
    else:
        vectors = np.round(vectors[:, :2] @ draw.normal(size=(2, 12)))
    vectors[300:600] = vectors[7]  # a third of all rows are copies
    rows = [(k, v.tolist()) for k, v in enumerate(vectors.astype(np.float32))]
    rows += [(1000, None), (1010, [1.0, None]), (1020, [float("nan")] * 12), (1030, [float("inf")] * 12), (1040, []), (1050, [3.0]), (None, [9.0] * 12)]
    found = top_products.top_products(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_search(rows, 10, 5)


def test_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(0, [1.0, 2.0], 1), (1, [3e9, 0.0], 1), (2, [3e9, 0.5], 1)], SCHEMA)
    found = [tuple(r) for r in top_products.top_products(rows, F.col("vec_id") == 0, scale=1).orderBy("rank").collect()]
    assert found == [(0, 1, 1, 3 * 10**9), (0, 2, 2, 3 * 10**9)]
    large = top_products.top_products(rows, F.col("vec_id") == 1, scale=1).orderBy("rank").first()
    assert large.score == 9 * 10**18
    assert top_products.top_products(rows.limit(0), F.col("vec_id") == 0).isEmpty() and top_products.top_products(rows, F.lit(False)).isEmpty()
    assert top_products.top_products(rows.limit(1), F.lit(True)).isEmpty()


def test_most_pairs_are_pruned():
    draw = np.random.default_rng(2)
    vectors = np.floor(256 * draw.normal(size=(4000, 64)) * 0.7 ** np.arange(64))
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    axes, computed = top_products.turning(vectors), []
    search = top_products._Search(top_products._Turned(np.arange(50) - 50, vectors[::80], axes), 5)
    products = search._products
    search._products = lambda query, other, part: computed.append(len(query)) or products(query, other, part)
    for at in range(0, 4000, 1000):
        search.offer(top_products._Turned(np.arange(at, at + 1000), vectors[at:at + 1000], axes))
    assert sum(computed[1:]) < 0.05 * 50 * 3000
