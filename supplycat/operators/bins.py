"""Shelf bins: slots 0, 1 and 2 of a stocked item side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ("loc_id", "loc_idb", "item_id", "item_idb")


def bin_locations(bins: DataFrame) -> DataFrame:
    """One row per stocked pair with a slot 0-2: the three labels and the governing bin type.

    A slot entered twice is decided by the greatest label (code-point order,
    NULL lowest), then the greatest bin type. The bin type comes from the
    highest slot present, NULL read as 0. One grouped aggregation over the
    pair: each slot's winner is a ``max`` over a (label, type) struct.
    """
    slot = F.col("bin_loc_no")
    entry = F.struct("bin_loc", "bin_type")
    s = {n: F.max(F.when(slot == n, entry)).alias(f"s{n}") for n in (0, 1, 2)}
    agg = bins.where(slot.isin(0, 1, 2)).groupBy(*PAIR).agg(*s.values())
    bin_type = (
        F.when(F.col("s2").isNotNull(), F.coalesce(F.col("s2.bin_type"), F.lit(0)))
        .when(F.col("s1").isNotNull(), F.coalesce(F.col("s1.bin_type"), F.lit(0)))
        .otherwise(F.coalesce(F.col("s0.bin_type"), F.lit(0)))
    )
    return agg.select(
        *PAIR,
        F.col("s0.bin_loc").alias("bin_location_one"),
        F.col("s1.bin_loc").alias("bin_location_two"),
        F.col("s2.bin_loc").alias("bin_location_three"),
        bin_type.cast("int").alias("bin_type"),
    )


def bin_slot_conflicts(bins: DataFrame) -> DataFrame:
    """Slots carried by two or more bin rows, with their distinct labels sorted by code point."""
    return (
        bins.groupBy(*PAIR, "bin_loc_no")
        .agg(F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_set("bin_loc")).alias("labels"))
        .where(F.col("rows") >= 2)
    )


# Reference SQL (DuckDB) for the bin operators, used by the tests.
BIN_LOCATIONS_SQL = """
WITH w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loc_id, loc_idb, item_id, item_idb, bin_loc_no
      ORDER BY bin_loc DESC NULLS LAST, bin_type DESC NULLS LAST) AS rn
    FROM sloc_item_bin WHERE bin_loc_no IN (0, 1, 2)) WHERE rn = 1)
SELECT loc_id, loc_idb, item_id, item_idb,
  max(CASE WHEN bin_loc_no = 0 THEN bin_loc END) AS bin_location_one,
  max(CASE WHEN bin_loc_no = 1 THEN bin_loc END) AS bin_location_two,
  max(CASE WHEN bin_loc_no = 2 THEN bin_loc END) AS bin_location_three,
  CAST(arg_max(coalesce(bin_type, 0), bin_loc_no) AS INTEGER) AS bin_type
FROM w GROUP BY loc_id, loc_idb, item_id, item_idb
"""

BIN_SLOT_CONFLICTS_SQL = """
SELECT loc_id, loc_idb, item_id, item_idb, bin_loc_no, count(*) AS rows,
  coalesce(list_sort(list_distinct(list(bin_loc) FILTER (WHERE bin_loc IS NOT NULL))), []) AS labels
FROM sloc_item_bin GROUP BY ALL HAVING count(*) >= 2
"""
