"""Shelf bins and stock routing on hand-made rows."""

from __future__ import annotations

import pytest

from supplycat.operators import bins, stock
from tests.helpers import frame


def _bins(spark, slots):
    rows = [{"loc_id": 1, "loc_idb": 1, "item_id": 9, "item_idb": 1, "bin_loc_no": s, "bin_loc": l, "bin_type": t}
            for s, l, t in slots]
    out = bins.bin_locations(frame(spark, "sloc_item_bin", rows)).collect()
    return [(r.bin_location_one, r.bin_location_two, r.bin_location_three, r.bin_type) for r in out]


@pytest.mark.parametrize("slots, expected", [
    ([], []),
    ([(0, "A", 5)], [("A", None, None, 5)]),
    ([(0, "A", 5), (1, "B", 7)], [("A", "B", None, 7)]),
    ([(0, "A", 5), (2, "C", None)], [("A", None, "C", 0)]),
    ([(0, "A", 5), (1, None, 7)], [("A", None, None, 7)]),
    ([(3, "D", 9)], []),
    ([(0, "A", 5), (0, "B", 1), (0, None, 9)], [("B", None, None, 1)]),
    ([(1, "B", None), (1, "B", 4)], [(None, "B", None, 4)]),
])
def test_bin_cases(spark, slots, expected):
    assert _bins(spark, slots) == expected


@pytest.mark.parametrize("stat, link, expected", [
    (1, 5, "assigned"), (1, None, "assigned"), (2, 5, "assigned"), (2, None, "unassigned"),
    (3, None, "unassigned"), (3, 5, "dropped"), (4, None, "dropped"),
])
def test_routing(spark, stat, link, expected):
    rows = [{"loc_id": 1, "loc_idb": 1, "item_id": 1, "item_idb": 1, "stat": stat, "item_vend_id": link,
             "um_cd": "X", "upd_ts": None}]
    assert stock.stock_routing(frame(spark, "sloc_item", rows)).first().route == expected


def test_current_version_ignores_row_order_and_repeats(spark):
    import datetime as dt
    base = {"loc_id": 1, "loc_idb": 1, "item_id": 1, "item_idb": 1, "um_cd": "X", "stat": 1}
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    rows = [dict(base, upd_ts=t2, qty=5.0), dict(base, upd_ts=t1, qty=9.0), dict(base, upd_ts=t2, qty=None),
            dict(base, upd_ts=t2, qty=5.0)]
    for order in (rows, rows[::-1]):
        cur = stock.stock_current(frame(spark, "sloc_item", order)).collect()
        assert [(r.qty, r.upd_ts) for r in cur] == [(5.0, t2)]


def test_instants_and_dates_ignore_the_session_time_zone(spark):
    import datetime as dt
    from pyspark.sql import functions as F
    from supplycat.operators.stock import as_timestamp, utc_date
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = spark.range(1).select(
            F.unix_micros(as_timestamp("2026-07-01 00:00:00")).alias("us"),
            utc_date(as_timestamp("2026-07-01 03:00:00")).alias("d"),
        ).first()
        assert row.us == int(dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
        assert row.d == dt.date(2026, 7, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
