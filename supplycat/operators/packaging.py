"""Packaging: base units, pack levels and conversion to base units.

A factor row ``(link, u, v, q)`` of ``item_vend_pkg_factor`` says that one
``u`` holds ``q`` of ``v`` for the vendor link ``(item_vend_id,
item_vend_idb)``. Units compare exactly. The factor table is an edge list
per link; the hierarchy walks it with joins, and the open-ended walks
(ladders and eaches of any depth) iterate joins until nothing changes, cutting
lineage with a reliable checkpoint each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplycat.session import settle

LINK = ("item_vend_id", "item_vend_idb")


def base_units(factors: DataFrame) -> DataFrame:
    """Units with an identity row and no row with ``to_qty < 1`` pointing at them."""
    identity = factors.where(F.col("um_cd") == F.col("to_um_cd")).select(*LINK, "um_cd").distinct()
    smaller = factors.where(F.col("to_qty") < 1).select(*LINK, F.col("to_um_cd").alias("um_cd"))
    return identity.join(smaller, [*LINK, "um_cd"], "left_anti")


def steps_up(factors: DataFrame) -> DataFrame:
    """Distinct rows that lead from a unit to a larger one: ``u != v`` and ``q > 1`` (NULL never counts)."""
    return (
        factors.where((F.col("um_cd") != F.col("to_um_cd")) & (F.col("to_qty") > 1))
        .select(*LINK, "um_cd", "to_um_cd", "to_qty")
        .distinct()
    )


def pack_level_factors(factors: DataFrame) -> DataFrame:
    """Per link and unit, the least count above one held by any different unit."""
    return (
        factors.where((F.col("um_cd") != F.col("to_um_cd")) & (F.col("to_qty") > 1))
        .groupBy(*LINK, "to_um_cd")
        .agg(F.min("to_qty").alias("min_to_qty"))
    )


def next_levels(factors: DataFrame) -> DataFrame:
    """For each link and unit X, every step into X with the least count (ties kept).

    A per-group top-1 with ties: ``rank() == 1`` plans as a window group limit,
    which Spark also applies before the shuffle.
    """
    w = Window.partitionBy(*LINK, "to_um_cd").orderBy("to_qty")
    return (
        steps_up(factors)
        .withColumn("_r", F.rank().over(w))
        .where(F.col("_r") == 1)
        .select(*LINK, F.col("to_um_cd").alias("below_um_cd"), "um_cd", "to_qty")
    )


def packaging_hierarchy(factors: DataFrame) -> DataFrame:
    """Up to three levels per link: base unit, next pack and the one above, with counts.

    One distinct row per link, base unit, level-2 choice and level-3 choice;
    missing levels are NULL, a link without a base unit has no row.
    """
    base = base_units(factors).select(*LINK, F.col("um_cd").alias("um_cd1"))
    lvl = next_levels(factors)
    l2 = lvl.select(*LINK, F.col("below_um_cd").alias("um_cd1"), F.col("um_cd").alias("um_cd2"),
                    F.col("to_qty").alias("to_qty1"))
    l3 = lvl.select(*LINK, F.col("below_um_cd").alias("um_cd2"), F.col("um_cd").alias("um_cd3"),
                    F.col("to_qty").alias("to_qty2"))
    return (
        base.join(l2, [*LINK, "um_cd1"], "left")
        .join(l3, [*LINK, "um_cd2"], "left")
        .select(*LINK, "um_cd1", "to_qty1", "um_cd2", "to_qty2", "um_cd3")
        .distinct()
    )


def packaging_ambiguities(hierarchy: DataFrame) -> DataFrame:
    """Links with two or more hierarchy rows, and how many base units they have."""
    return (
        hierarchy.groupBy(*LINK)
        .agg(F.count(F.lit(1)).alias("hierarchy_rows"), F.countDistinct("um_cd1").alias("base_units"))
        .where(F.col("hierarchy_rows") >= 2)
    )


def missing_identity_factors(packages: DataFrame, factors: DataFrame) -> DataFrame:
    """Package units with no identity factor row, with the number of units the link packages."""
    units = packages.select(*LINK, "um_cd").distinct()
    identity = factors.where(F.col("um_cd") == F.col("to_um_cd")).select(*LINK, "um_cd")
    per_link = units.groupBy(*LINK).agg(F.count(F.lit(1)).alias("packaged_units"))
    return units.join(identity, [*LINK, "um_cd"], "left_anti").join(per_link, list(LINK))


def packaging_reciprocal_errors(factors: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Forward and reverse factor pairs whose product is not one (within ``tolerance``)."""
    rows = (
        factors.where(F.col("to_qty").isNotNull() & (F.col("um_cd") != F.col("to_um_cd")))
        .select(*LINK, "um_cd", "to_um_cd", "to_qty")
        .distinct()
    )
    fwd = rows.where(F.col("um_cd") < F.col("to_um_cd"))
    back = rows.where(F.col("um_cd") > F.col("to_um_cd")).select(
        *LINK, F.col("to_um_cd").alias("um_cd"), F.col("um_cd").alias("to_um_cd"), F.col("to_qty").alias("back_qty")
    )
    return (
        fwd.join(back, [*LINK, "um_cd", "to_um_cd"])
        .where(F.abs(F.col("to_qty") * F.col("back_qty") - 1) > tolerance)
        .select(*LINK, "um_cd", "to_um_cd", "to_qty", "back_qty")
    )


def _settle(df: DataFrame) -> DataFrame:
    """Land an iteration's result in the shared checkpoint folder, cutting its lineage."""
    return settle(df, "packaging_rounds")


def eaches_per_unit(factors: DataFrame) -> DataFrame:
    """Base units held by each unit of a link, over chains of steps of any length.

    Shortest-path relaxation from every base unit upward: each round extends
    only the rows improved in the previous round by one step, keeping per
    (link, unit, base) the least product and, for that product, the fewest
    steps. All counts exceed one, so a cycle never improves a row and the
    rounds end after at most the longest chain.
    """
    steps = steps_up(factors).select(
        *LINK, F.col("to_um_cd").alias("below"), F.col("um_cd").alias("above"), F.col("to_qty").alias("q")
    )
    start = base_units(factors).select(
        *LINK, "um_cd", F.col("um_cd").alias("base_um_cd"),
        F.lit(1.0).alias("eaches"), F.lit(0).alias("steps"),
    )
    key = [*LINK, "um_cd", "base_um_cd"]
    best = _settle(start)
    frontier = best
    while True:
        cand = (
            frontier.join(steps, [frontier["um_cd"] == steps["below"]] + [frontier[c] == steps[c] for c in LINK])
            .select(*[frontier[c] for c in LINK], F.col("above").alias("um_cd"), "base_um_cd",
                    (F.col("eaches") * F.col("q")).alias("eaches"), (F.col("steps") + 1).alias("steps"))
            .groupBy(*key)
            .agg(F.min(F.struct("eaches", "steps")).alias("b"))
            .select(*key, "b.eaches", "b.steps")
        )
        old = best.select(*key, F.struct("eaches", "steps").alias("old"))
        improved = _settle(
            cand.join(old, key, "left")
            .where(F.col("old").isNull() | (F.struct("eaches", "steps") < F.col("old")))
            .drop("old")
        )
        if improved.isEmpty():
            break
        best = _settle(
            best.join(improved.select(*key), key, "left_anti").unionByName(improved)
        )
        frontier = improved
    return best.select(*key, "eaches", F.col("steps").cast("int").alias("steps"))


def packaging_chain(factors: DataFrame) -> DataFrame:
    """Full ladder of each link from every base unit upward, with no level limit.

    From unit X the next level is the step into X with the least count, ties
    to the smallest unit code. A ladder stops when there is no next level or
    the next unit was already on it.
    """
    nxt = (
        steps_up(factors)
        .groupBy(*LINK, "to_um_cd")
        .agg(F.min(F.struct("to_qty", "um_cd")).alias("n"))
        .select(*LINK, F.col("to_um_cd").alias("from_um_cd"), F.col("n.um_cd").alias("next_um_cd"),
                F.col("n.to_qty").alias("next_qty"))
    )
    start = base_units(factors).select(
        *LINK, F.col("um_cd").alias("base_um_cd"), F.lit(1).alias("level"), "um_cd",
        F.lit(None).cast("double").alias("qty"), F.array("um_cd").alias("visited"),
    )
    frontier = _settle(start)
    levels = [frontier]
    while True:
        step = _settle(
            frontier.join(nxt, [frontier[c] == nxt[c] for c in LINK] + [frontier["um_cd"] == nxt["from_um_cd"]])
            .where(~F.array_contains("visited", F.col("next_um_cd")))
            .select(*[frontier[c] for c in LINK], "base_um_cd", (F.col("level") + 1).alias("level"),
                    F.col("next_um_cd").alias("um_cd"), F.col("next_qty").alias("qty"),
                    F.array_append("visited", F.col("next_um_cd")).alias("visited"))
        )
        if step.isEmpty():
            break
        levels.append(step)
        frontier = step
    out = levels[0]
    for part in levels[1:]:
        out = out.unionByName(part)
    return out.select(*LINK, "base_um_cd", F.col("level").cast("int").alias("level"), "um_cd", "qty")


# Reference SQL (DuckDB) for the packaging operators, used by the tests.
BASE_UNITS_SQL = """
SELECT DISTINCT f.item_vend_id, f.item_vend_idb, f.um_cd FROM item_vend_pkg_factor f
WHERE f.um_cd = f.to_um_cd AND NOT EXISTS (
  SELECT 1 FROM item_vend_pkg_factor g WHERE g.item_vend_id = f.item_vend_id AND g.item_vend_idb = f.item_vend_idb
  AND g.to_um_cd = f.um_cd AND g.to_qty < 1)
"""

PACK_LEVEL_FACTORS_SQL = """
SELECT item_vend_id, item_vend_idb, to_um_cd, min(to_qty) AS min_to_qty FROM item_vend_pkg_factor
WHERE um_cd <> to_um_cd AND to_qty > 1 GROUP BY item_vend_id, item_vend_idb, to_um_cd
"""

PACKAGING_HIERARCHY_SQL = f"""
WITH base AS ({BASE_UNITS_SQL}),
m AS ({PACK_LEVEL_FACTORS_SQL}),
lvl AS (
  SELECT DISTINCT s.item_vend_id, s.item_vend_idb, s.to_um_cd AS below, s.um_cd AS above, s.to_qty
  FROM item_vend_pkg_factor s JOIN m ON s.item_vend_id = m.item_vend_id AND s.item_vend_idb = m.item_vend_idb
   AND s.to_um_cd = m.to_um_cd AND s.to_qty = m.min_to_qty
  WHERE s.um_cd <> s.to_um_cd)
SELECT DISTINCT b.item_vend_id, b.item_vend_idb, b.um_cd AS um_cd1, l2.to_qty AS to_qty1, l2.above AS um_cd2,
       l3.to_qty AS to_qty2, l3.above AS um_cd3
FROM base b
LEFT JOIN lvl l2 ON l2.item_vend_id = b.item_vend_id AND l2.item_vend_idb = b.item_vend_idb AND l2.below = b.um_cd
LEFT JOIN lvl l3 ON l3.item_vend_id = b.item_vend_id AND l3.item_vend_idb = b.item_vend_idb AND l3.below = l2.above
"""

PACKAGING_AMBIGUITIES_SQL = f"""
SELECT item_vend_id, item_vend_idb, count(*) AS hierarchy_rows, count(DISTINCT um_cd1) AS base_units
FROM ({PACKAGING_HIERARCHY_SQL}) GROUP BY item_vend_id, item_vend_idb HAVING count(*) >= 2
"""

MISSING_IDENTITY_FACTORS_SQL = """
WITH u AS (SELECT DISTINCT item_vend_id, item_vend_idb, um_cd FROM item_vend_pkg),
n AS (SELECT item_vend_id, item_vend_idb, count(*) AS packaged_units FROM u GROUP BY ALL)
SELECT u.item_vend_id, u.item_vend_idb, u.um_cd, n.packaged_units FROM u JOIN n USING (item_vend_id, item_vend_idb)
WHERE NOT EXISTS (SELECT 1 FROM item_vend_pkg_factor f WHERE f.item_vend_id = u.item_vend_id
  AND f.item_vend_idb = u.item_vend_idb AND f.um_cd = u.um_cd AND f.to_um_cd = u.um_cd)
"""

PACKAGING_RECIPROCAL_ERRORS_SQL = """
WITH r AS (SELECT DISTINCT item_vend_id, item_vend_idb, um_cd, to_um_cd, to_qty FROM item_vend_pkg_factor
           WHERE to_qty IS NOT NULL AND um_cd <> to_um_cd)
SELECT a.item_vend_id, a.item_vend_idb, a.um_cd, a.to_um_cd, a.to_qty, b.to_qty AS back_qty
FROM r a JOIN r b ON a.item_vend_id = b.item_vend_id AND a.item_vend_idb = b.item_vend_idb
 AND b.um_cd = a.to_um_cd AND b.to_um_cd = a.um_cd
WHERE a.um_cd < a.to_um_cd AND abs(a.to_qty * b.to_qty - 1) > 1e-6
"""

EACHES_PER_UNIT_SQL = f"""
WITH RECURSIVE steps AS (
  SELECT DISTINCT item_vend_id, item_vend_idb, um_cd AS above, to_um_cd AS below, to_qty AS q
  FROM item_vend_pkg_factor WHERE um_cd <> to_um_cd AND to_qty > 1),
chains(item_vend_id, item_vend_idb, um_cd, base_um_cd, eaches, steps) AS (
  SELECT item_vend_id, item_vend_idb, um_cd, um_cd, 1.0::DOUBLE, 0 FROM ({BASE_UNITS_SQL})
  UNION
  SELECT c.item_vend_id, c.item_vend_idb, s.above, c.base_um_cd, c.eaches * s.q, c.steps + 1
  FROM chains c JOIN steps s ON s.item_vend_id = c.item_vend_id AND s.item_vend_idb = c.item_vend_idb
   AND s.below = c.um_cd
  WHERE c.steps < 12)
SELECT item_vend_id, item_vend_idb, um_cd, base_um_cd, eaches, CAST(steps AS INTEGER) AS steps FROM (
  SELECT *, row_number() OVER (PARTITION BY item_vend_id, item_vend_idb, um_cd, base_um_cd
                               ORDER BY eaches, steps) AS rn FROM chains) WHERE rn = 1
"""
