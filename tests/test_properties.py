"""Properties over generated values and whole tables."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from supplycat.functions.numbers import six_digit_text
from supplycat.operators.filters import chargeable_filter
from supplycat.plans.item_master import item_candidates
from supplycat.scope import DEFAULT_SCOPE
from supplycat.sources.tables import load_catalog
from tests.test_exports import N

PRICES = st.one_of(
    st.floats(min_value=-1e30, max_value=1e30, allow_nan=False, allow_infinity=False, allow_subnormal=False),
    # Subnormal doubles are left out: Java and Python print some of them with different shortest digits.
    st.floats(min_value=-1e-3, max_value=1e-3, allow_nan=False, allow_infinity=False, allow_subnormal=False),
    st.decimals(min_value=0, max_value=100000, places=2).map(float),
    st.integers(min_value=0, max_value=10**9).map(float),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(PRICES, min_size=200, max_size=200))
def test_six_digit_text_matches_decimal_rounding(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.s for r in df.select(six_digit_text("x").alias("s")).collect()]
    bad = [(v, g, N(v)) for v, g in zip(values, got) if g != N(v)]
    assert not bad, bad[:5]


def test_chargeable_modes_split_the_candidates(spark, sf001):
    t = load_catalog(spark, sf001)
    base = item_candidates(t, DEFAULT_SCOPE)
    yes = item_candidates(t, DEFAULT_SCOPE.with_(chargeable="Y")).count()
    no = item_candidates(t, DEFAULT_SCOPE.with_(chargeable="N")).count()
    assert yes + no == base.count() and yes > 0 and no > 0
    both = base.where(chargeable_filter("pat_chrg_no", "Y") & chargeable_filter("pat_chrg_no", "N")).count()
    assert both == 0


def test_repartitioning_the_stock_changes_nothing(spark, sf001):
    from supplycat.plans.location_catalog import location_catalog
    t = load_catalog(spark, sf001)
    a = location_catalog(t).groupBy(*location_catalog(t).columns).count()
    shuffled = t.replace(sloc_item=t.sloc_item.repartition(7, F.rand(seed=3)))
    b = location_catalog(shuffled).groupBy(*location_catalog(shuffled).columns).count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


BIN_ROWS = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=3),  # item
        st.integers(min_value=0, max_value=4),  # slot
        st.one_of(st.none(), st.sampled_from(["A", "B", "b", "AA", "Z9", "é"])),  # label
        st.one_of(st.none(), st.integers(min_value=0, max_value=3)),  # bin type
    ),
    min_size=0, max_size=40,
)


def _bins_by_hand(rows):
    def order(v):
        return (v is not None, v if v is not None else "")
    out = {}
    for item in {r[0] for r in rows}:
        slots = {}
        for row_item, slot, label, btype in rows:
            if row_item != item or slot > 2:
                continue
            key = (order(label), (btype is not None, btype if btype is not None else 0))
            if slot not in slots or key > slots[slot][0]:
                slots[slot] = (key, label, btype)
        if not slots:
            continue
        top = slots[max(slots)]
        out[item] = (
            slots.get(0, (None, None))[1], slots.get(1, (None, None))[1], slots.get(2, (None, None))[1],
            top[2] if top[2] is not None else 0,
        )
    return out


@settings(max_examples=5, deadline=None)
@given(BIN_ROWS)
def test_bin_pivot_matches_brute_force(spark, rows):
    from supplycat.operators.bins import bin_locations
    from tests.helpers import frame
    df = frame(spark, "sloc_item_bin", [
        {"loc_id": 1, "loc_idb": 1, "item_id": i, "item_idb": 1, "bin_loc_no": s, "bin_loc": label, "bin_type": b}
        for i, s, label, b in rows
    ])
    got = {r.item_id: (r.bin_location_one, r.bin_location_two, r.bin_location_three, r.bin_type)
           for r in bin_locations(df).collect()}
    assert got == _bins_by_hand(rows)


UNITS = ["EA", "BX", "CS", "PK", "PL"]
FACTOR_ROWS = st.lists(
    st.tuples(st.sampled_from(UNITS), st.sampled_from(UNITS),
              st.one_of(st.none(), st.sampled_from([0.5, 1.0, 2.0, 3.0, 4.0, 6.0]))),
    min_size=1, max_size=14,
)


def _packaging_by_hand(rows):
    base = {u for u, v, q in rows if u == v} - {v for u, v, q in rows if q is not None and q < 1}
    steps = {(u, v, q) for u, v, q in rows if u != v and q is not None and q > 1}
    eaches = {}
    for b in base:
        eaches[(b, b)] = (1.0, 0)

    def walk(unit, target, seen, product, count):
        # Chains lead from a unit down to the base; walk upward from the base instead.
        for u, v, q in steps:
            if v == unit and u not in seen:
                key = (u, target)
                cand = (product * q, count + 1)
                if key not in eaches or cand < eaches[key]:
                    eaches[key] = cand
                walk(u, target, seen | {u}, product * q, count + 1)

    for b in base:
        walk(b, b, {b}, 1.0, 0)
    ladders = set()
    for b in base:
        level, unit, visited = 1, b, [b]
        ladders.add((b, 1, b, None))
        while True:
            ups = sorted((q, u) for u, v, q in steps if v == unit)
            if not ups or ups[0][1] in visited:
                break
            q, unit = ups[0]
            level += 1
            visited.append(unit)
            ladders.add((b, level, unit, q))
    return eaches, ladders


@settings(max_examples=5, deadline=None)
@given(FACTOR_ROWS)
def test_eaches_and_ladders_match_brute_force(spark, rows):
    from supplycat.operators import packaging
    from tests.helpers import frame
    df = frame(spark, "item_vend_pkg_factor", [
        {"item_vend_id": 1, "item_vend_idb": 1, "um_cd": u, "to_um_cd": v, "to_qty": q} for u, v, q in rows
    ])
    want_eaches, want_ladders = _packaging_by_hand(rows)
    got_eaches = {(r.um_cd, r.base_um_cd): (r.eaches, r.steps) for r in packaging.eaches_per_unit(df).collect()}
    got_ladders = {(r.base_um_cd, r.level, r.um_cd, r.qty) for r in packaging.packaging_chain(df).collect()}
    assert got_eaches == want_eaches
    assert got_ladders == want_ladders


ITEM_ROWS = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=12),  # item id
        st.integers(min_value=1, max_value=2),  # tenant
        st.sampled_from(["A1", "a1 ", "B2", "C3", "c3", " C3", "D4"]),  # item number, case and blanks vary
        st.one_of(st.none(), st.sampled_from(["11111111111", "22222222222", "33333333333"])),  # drug code
    ),
    min_size=1, max_size=25, unique_by=lambda r: (r[0], r[1]),
)


def _groups_by_hand(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    nodes = [(idb, iid) for iid, idb, _, _ in rows]
    for n in nodes:
        find(n)
    by_key = {}
    for iid, idb, no, ndc in rows:
        keys = [("n", no.rstrip(" ").lower())] + ([("d", ndc)] if ndc is not None else [])
        for k in keys:
            if k in by_key:
                parent[find((idb, iid))] = find(by_key[k])
            else:
                by_key[k] = (idb, iid)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    out = {}
    for group in members.values():
        if len(group) >= 2:
            first = min(group)
            for idb, iid in group:
                out[(iid, idb)] = (first[1], first[0], len(group))
    return out


@settings(max_examples=5, deadline=None)
@given(ITEM_ROWS)
def test_equivalence_groups_match_union_find(spark, rows):
    from supplycat.plans.matching import item_equivalence_groups
    from tests.helpers import catalog
    t = catalog(spark, item=[
        {"item_id": iid, "item_idb": idb, "item_no": no, "ndc": ndc, "stat": 1} for iid, idb, no, ndc in rows
    ])
    got = {(r.item_id, r.item_idb): (r.group_item_id, r.group_item_idb, r.size)
           for r in item_equivalence_groups(t).collect()}
    assert got == _groups_by_hand(rows)
