"""Similar descriptions: every pair found, and few candidates besides."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from supplycat.plans import matching
from tests.helpers import catalog


def _items(descriptions: list[str]) -> list[dict]:
    return [{"item_id": i, "item_idb": 1, "item_no": str(i), "stat": 1, "mfr_id": 1 + i % 2, "mfr_idb": 1, "descr": d} for i, d in enumerate(descriptions)]


def test_similar_descriptions_equal_brute_force_with_copies_and_long_texts(spark):
    rng = random.Random(5)  # the descriptions are made up for the test
    texts = [" ".join(rng.choices("ABCDEFGH", k=rng.randint(1, 9))) for _ in range(150)]
    for _ in range(12):
        long = [f"W{rng.randrange(60)}" for _ in range(rng.randint(9, 40))]
        texts += [" ".join(w for w in long if rng.random() > drop) for drop in (0, 0.05, 0.1, 0.2)] * 2
    items = _items([d for d in texts if d])
    got = matching.similar_item_descriptions(catalog(spark, item=items), pack=2).collect()
    want = {}
    for a, b in combinations(items, 2):
        x, y = set(a["descr"].split()), set(b["descr"].split())
        if a["mfr_id"] == b["mfr_id"] and 5 * len(x & y) >= 4 * len(x | y):
            want[1, a["mfr_id"], a["item_id"], b["item_id"]] = len(x & y) / len(x | y)
    assert len(got) == len(want) > 100
    assert {tuple(r)[:4]: r.similarity for r in got} == want


def test_descriptions_that_share_half_their_words_are_no_candidates(spark):
    sets = spark.range(400).select(
        F.lit(1).alias("tenant"), F.lit(1).alias("mfr_id"), F.lit(1).alias("mfr_idb"), F.col("id").alias("set"),
        F.array(*(F.lit(w) for w in "ABC"), *(F.concat(F.lit(w), F.col("id")) for w in "DEF")).alias("words"))
    assert matching.candidate_sets(sets, 4, 5).isEmpty()
