"""How many different items changed at each location over the last 30 days, from stored daily sketches.

A day of a location is kept as one sketch of the items changed on it. Sketches
merge without the rows behind them, so new and late rows cost only their own
days, and a month is the union of at most 30 sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplycat.operators.stock import utc_date
from supplycat.session import scratch_folder
from supplycat.sinks.batch_table import add_batch, next_batch, read_batches

DAY = ("loc_id", "loc_idb", "day")
SKETCH_BITS = 15  # a standard error of about 0.6 %
DAYS = 30


def _merge(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy(*DAY).agg(F.hll_union_agg("items").alias("items"))


def add_days(changes: DataFrame, table: str) -> None:
    """Add stock changes to the daily sketches at ``table``; rows that are there already change nothing."""
    item = F.concat_ws("/", "item_idb", "item_id")
    days = changes.groupBy("loc_id", "loc_idb", utc_date("upd_ts").alias("day")).agg(F.hll_sketch_agg(item, F.lit(SKETCH_BITS)).alias("items"))
    add_batch(days, table, next_batch(changes.sparkSession, table), _merge)


def read_rolling_items(spark: SparkSession, table: str, days: int = DAYS) -> DataFrame:
    """For each day with changes at a location, the estimated number of different items changed on it or in the days before it."""
    stored = _merge(read_batches(spark, table))
    reached = stored.select("loc_id", "loc_idb", F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "items")
    wanted = stored.select(*DAY)
    return reached.join(wanted, list(DAY), "left_semi").groupBy(*DAY).agg(F.hll_sketch_estimate(F.hll_union_agg("items")).cast("double").alias("approx_items"))


def rolling_distinct_items(changes: DataFrame) -> DataFrame:
    """Sketch all changes into a new table and read the estimates from it."""
    table = scratch_folder(changes.sparkSession, "daily_items")
    add_days(changes, table)
    return read_rolling_items(changes.sparkSession, table)


# Exact counts (DuckDB), against which the tests hold the estimates.
ROLLING_ITEMS_SQL = """
WITH d AS (SELECT DISTINCT loc_id, loc_idb, CAST(upd_ts AT TIME ZONE 'UTC' AS DATE) AS day, item_id, item_idb FROM sloc_item)
SELECT a.loc_id, a.loc_idb, a.day, count(DISTINCT (b.item_id, b.item_idb)) AS exact_items
FROM (SELECT DISTINCT loc_id, loc_idb, day FROM d) a JOIN d b ON b.loc_id = a.loc_id AND b.loc_idb = a.loc_idb AND b.day BETWEEN a.day - 29 AND a.day GROUP BY ALL
"""
