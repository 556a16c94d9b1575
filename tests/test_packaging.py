"""Packaging hierarchy, ladders and eaches on hand-made factor tables."""

from __future__ import annotations

import pytest

from supplycat.operators import packaging
from tests.helpers import factors, frame


def _hier(spark, spec, with_identity=True):
    rows = factors(spec)
    if with_identity:
        units = {r["um_cd"] for r in rows} | {r["to_um_cd"] for r in rows}
        rows += factors(" ".join(f"{u}>{u}:1" for u in sorted(units)))
    df = packaging.packaging_hierarchy(frame(spark, "item_vend_pkg_factor", rows))
    out = [(r.um_cd1, r.to_qty1, r.um_cd2, r.to_qty2, r.um_cd3) for r in df.collect()]
    return sorted(out, key=str)


@pytest.mark.parametrize("spec, expected", [
    ("EA>EA:1", [("EA", None, None, None, None)]),
    ("BX>EA:10 EA>BX:0.1", [("EA", 10.0, "BX", None, None)]),
    ("BX>EA:10 CS>EA:40 CS>BX:4 EA>BX:0.1 BX>CS:0.25", [("EA", 10.0, "BX", 4.0, "CS")]),
    ("BX>EA:10 CS>BX:4 PL>CS:5 EA>BX:0.1 BX>CS:0.25 CS>PL:0.2", [("EA", 10.0, "BX", 4.0, "CS")]),
    ("BX>EA:10 PK>EA:10 EA>BX:0.1 EA>PK:0.1", [("EA", 10.0, "BX", None, None), ("EA", 10.0, "PK", None, None)]),
    ("BX>EA:10", [("BX", None, None, None, None), ("EA", 10.0, "BX", None, None)]),
    ("PK>EA:1 EA>PK:1", [("EA", None, None, None, None), ("PK", None, None, None, None)]),
])
def test_hierarchy_cases(spark, spec, expected):
    assert _hier(spark, spec) == sorted(expected, key=str)


def test_no_identity_rows_no_hierarchy(spark):
    assert _hier(spark, "BX>EA:10 EA>BX:0.1", with_identity=False) == []


def test_ladder_and_eaches_follow_any_depth(spark):
    spec = "EA>EA:1 BX>BX:1 CS>CS:1 PL>PL:1 BX>EA:10 CS>BX:4 PL>CS:5 CS>EA:40 EA>BX:0.1 BX>CS:0.25 CS>PL:0.2"
    f = frame(spark, "item_vend_pkg_factor", factors(spec))
    ladder = sorted((r.level, r.um_cd, r.qty) for r in packaging.packaging_chain(f).collect())
    assert ladder == [(1, "EA", None), (2, "BX", 10.0), (3, "CS", 4.0), (4, "PL", 5.0)]
    eaches = {r.um_cd: (r.eaches, r.steps) for r in packaging.eaches_per_unit(f).collect()}
    assert eaches == {"EA": (1.0, 0), "BX": (10.0, 1), "CS": (40.0, 1), "PL": (200.0, 2)}


def test_ladder_stops_at_a_cycle(spark):
    spec = "EA>EA:1 BX>EA:10 EA>BX:2"
    f = frame(spark, "item_vend_pkg_factor", factors(spec))
    ladder = sorted((r.level, r.um_cd) for r in packaging.packaging_chain(f).collect())
    assert ladder == [(1, "EA"), (2, "BX")]


def test_pack_level_factors_ignore_null_and_units_of_one(spark):
    rows = factors("BX>EA:10 CS>EA:40 PK>EA:1") + [
        {"item_vend_id": 1, "item_vend_idb": 1, "um_cd": "XX", "to_um_cd": "EA", "to_qty": None}]
    out = packaging.pack_level_factors(frame(spark, "item_vend_pkg_factor", rows)).collect()
    assert [(r.to_um_cd, r.min_to_qty) for r in out] == [("EA", 10.0)]
