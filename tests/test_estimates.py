"""Approximate and learned results against exact or held-out answers."""

from __future__ import annotations

import math
import os

import pandas as pd

from supplycat import jobs
from supplycat.operators.quantiles import exact_group_median
from supplycat.operators.stock import stock_current
from supplycat.plans import commodity_model
from supplycat.plans.outliers import markup_outliers
from supplycat.sources.tables import load_catalog
from tests.conftest import data_dir


def test_approx_distinct_items_within_5_percent(spark, sf001):
    got = {(r.loc_id, r.loc_idb): r.approx_items for r in jobs.approx_distinct_items_per_location(spark, sf001).collect()}
    s = load_catalog(spark, sf001).sloc_item
    exact = {(r.loc_id, r.loc_idb): r.n for r in
             s.groupBy("loc_id", "loc_idb").agg(__import__("pyspark.sql.functions", fromlist=["x"]).countDistinct(
                 "item_id", "item_idb").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_price_quantiles_within_1_percent(spark, sf001):
    got = jobs.approx_charge_price_quantiles(spark, sf001).toPandas()
    cur = stock_current(load_catalog(spark, sf001).sloc_item).where("pat_chrg_price is not null").toPandas()
    for _, row in got.iterrows():
        prices = sorted(cur[(cur.loc_id == row.loc_id) & (cur.loc_idb == row.loc_idb)].pat_chrg_price)
        assert row.n == len(prices)
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact = prices[max(math.ceil(q * len(prices)) - 1, 0)]
            assert abs(est - exact) <= 0.01 * abs(exact) + 1e-12


def test_exact_group_median_matches_pandas(spark):
    import random
    rng = random.Random(3)
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(3000)]  # one large group with many repeats
    rows += [(f"g{i % 7}", rng.random()) for i in range(700)] + [("one", 4.0), ("two", 1.0), ("two", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_group_median(df, ["g"], "v", stride=4).collect()}
    want = pd.DataFrame(rows, columns=["g", "v"]).groupby("g").v.median().to_dict()
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_markup_outliers_match_a_pandas_rebuild(spark, sf001):
    t = load_catalog(spark, sf001)
    cur = stock_current(t.sloc_item).toPandas()
    items = t.item.toPandas().drop_duplicates(["item_id", "item_idb"])[["item_id", "item_idb", "comdty_cd"]]
    cost = t.layer_price.toPandas().rename(columns={"price": "cost"})
    d = cur.merge(items, on=["item_id", "item_idb"]).merge(cost, on=["loc_id", "item_id"])
    d = d[d.comdty_cd.notna() & d.pat_chrg_price.notna() & (d.cost > 0)].copy()
    d["markup"] = d.pat_chrg_price / d.cost
    g = d.groupby(["item_idb", "comdty_cd"]).markup
    d["m"] = g.transform("median")
    d["dev"] = (d.markup - d.m).abs()
    d["mad"] = d.groupby(["item_idb", "comdty_cd"]).dev.transform("median")
    want = d[(d.mad > 0) & (d.dev > 5 * d.mad)]
    got = markup_outliers(stock_current(t.sloc_item), t).toPandas()
    assert sorted(zip(got.loc_id, got.item_id, got.item_idb)) == sorted(zip(want.loc_id, want.item_id, want.item_idb))


def test_commodity_model_held_out_accuracy(spark, sf001):
    acc = commodity_model.held_out_accuracy(load_catalog(spark, sf001)).first()
    assert acc.held_out > 0 and acc.accuracy >= 0.85


def test_commodity_model_suggests_for_every_unlabelled_item(spark, sf001):
    t = load_catalog(spark, sf001)
    out = commodity_model.commodity_code_model(t).toPandas()
    items = t.item.toPandas().drop_duplicates(["item_id", "item_idb"])
    want = items[items.comdty_cd.isna() & items.descr.notna()]
    assert sorted(zip(out.item_id, out.item_idb)) == sorted(zip(want.item_id, want.item_idb))
    labels = set(items.comdty_cd.dropna())
    assert set(out.suggested_cd) <= labels and out.confidence.between(0, 1).all()


def test_similar_descriptions_equal_brute_force_on_odd_rows(spark):
    folder = os.path.join(data_dir(), "odd")
    got = jobs.similar_item_descriptions(spark, folder).toPandas()
    import re
    items = load_catalog(spark, folder).item.toPandas().drop_duplicates(["item_id", "item_idb"])
    items = items[items.descr.notna() & items.mfr_id.notna() & items.mfr_idb.notna()]
    items["w"] = items.descr.map(lambda s: frozenset(w for w in re.split(r"[\W_]+", s.upper()) if w))
    want = []
    for _, grp in items[items.w.map(len) > 0].groupby(["item_idb", "mfr_id", "mfr_idb"]):
        recs = grp.sort_values("item_id").to_dict("records")
        for i, a in enumerate(recs):
            for b in recs[i + 1:]:
                inter = len(a["w"] & b["w"])
                union = len(a["w"] | b["w"])
                if 5 * inter >= 4 * union:
                    want.append((a["item_id"], b["item_id"]))
    assert sorted(zip(got.item_id_a, got.item_id_b)) == sorted(want)
