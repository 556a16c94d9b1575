"""Watch the log of stock-setting changes while it arrives: quick successions of changes, and changes taken back.

Both jobs add up to the same result in whatever order the log arrives, however
late or often a row is sent, and both go on after a stop. Each micro-batch adds
what it finds to a batch table (``supplycat.sinks.batch_table``); readers merge
the batches, so a late row corrects what was reported before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from supplycat.operators.stock import utc_date
from supplycat.schemas import TABLES
from supplycat.session import scratch_folder, settle
from supplycat.sinks.batch_table import add_batch, read_batches
from supplycat.streaming.stock_stream import change_stream, run_stream

LOCATION = ("loc_id", "loc_idb")
SETTING = (*LOCATION, "item_id", "item_idb", "field")
GAP_MINUTES = 30
UNDONE_WITHIN_DAYS = 7


def _join_neighbours(bursts: DataFrame, gap_minutes: int, *within: Column) -> DataFrame:
    """Join bursts of a location, and of the same ``within``, that lie at most a gap apart."""
    order = Window.partitionBy(*LOCATION, *within).orderBy("start_ts", "end_ts")
    reached = F.max("end_ts").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.unix_micros("start_ts") - F.unix_micros(reached) > gap_minutes * 60_000_000, F.lit(False))
    runs = bursts.withColumn("part", F.struct(*within) if within else F.lit(0)).withColumn("apart", apart)
    runs = runs.withColumn("run", F.count_if("apart").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return runs.groupBy(*LOCATION, "part", "run").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("changes").alias("changes"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")).drop("part", "run")


def merge_bursts(bursts: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Join all bursts of a location that lie at most a gap apart.

    First those that begin on the same day are joined, each day on its own, so
    a location with a large share of all changes is spread over many tasks.
    """
    return _join_neighbours(_join_neighbours(bursts, gap_minutes, utc_date("start_ts")), gap_minutes)


def single_changes(log: DataFrame) -> DataFrame:
    """Each change of the log as a burst of its own."""
    return log.select(*LOCATION, F.col("chg_ts").alias("start_ts"), F.col("chg_ts").alias("end_ts"), F.lit(1).cast("long").alias("changes"), F.array(F.struct("item_id", "item_idb")).alias("items"))


def _counted(bursts: DataFrame) -> DataFrame:
    return bursts.select(*LOCATION, "start_ts", "end_ts", "changes", F.size("items").cast("long").alias("items"))


def change_bursts_batch(log: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """The bursts of a whole log at once."""
    return _counted(merge_bursts(single_changes(log.dropDuplicates(["log_id"])), gap_minutes))


def start_change_bursts(spark: SparkSession, source: str, root: str, gap_minutes: int = GAP_MINUTES, once: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain the bursts of changes under ``root`` from the log that arrives at ``source``."""
    merge = lambda rows: merge_bursts(rows, gap_minutes)
    changes = change_stream(spark, source, max_files_per_trigger, TABLES["sloc_item_log"]).dropDuplicates(["log_id"])
    writer = single_changes(changes).writeStream.outputMode("append").foreachBatch(lambda df, n: add_batch(merge(df), f"{root}/bursts", n, merge))
    return run_stream(writer, f"{root}/checkpoint", once)


def read_change_bursts(spark: SparkSession, root: str, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Each burst with its first and last change, and how many changes and different items it has."""
    return _counted(merge_bursts(read_batches(spark, f"{root}/bursts"), gap_minutes))


def change_bursts(spark: SparkSession, source: str) -> DataFrame:
    """Run the burst stream over everything available at ``source`` and return the bursts."""
    root = scratch_folder(spark, "change_bursts")
    start_change_bursts(spark, source, root).awaitTermination()
    return read_change_bursts(spark, root)


def corrected_changes_batch(log: DataFrame, days: int = UNDONE_WITHIN_DAYS) -> DataFrame:
    """Changes that a later entry takes back within ``days``, with the time of the first such entry.

    Entries that move a setting between the same two values are sorted by time
    together, and each looks ahead for the next one in the other direction. So a
    setting that flips a thousand times costs a thousand rows, not their pairs.
    """
    real = log.dropDuplicates(["log_id"]).where(~F.col("old_val").eqNullSafe(F.col("new_val")))
    rises = F.coalesce(F.col("old_val") < F.col("new_val"), F.col("old_val").isNull())
    low, high = (F.when(rises, F.col(a)).otherwise(F.col(b)) for a, b in (("old_val", "new_val"), ("new_val", "old_val")))
    ahead = Window.partitionBy(*SETTING, "low", "high").orderBy("micros").rangeBetween(1, days * 86_400_000_000)
    placed = real.withColumns({"rises": rises, "low": low, "high": high, "micros": F.unix_micros("chg_ts")})
    falls_next, rises_next = (F.min(F.when(F.col("rises") == up, F.col("chg_ts"))).over(ahead) for up in (False, True))
    undone = F.when(F.col("rises"), falls_next).otherwise(rises_next)
    return placed.withColumn("undone_ts", undone).where("undone_ts IS NOT NULL").select(*TABLES["sloc_item_log"].names, "undone_ts")


def _first_corrections(rows: DataFrame) -> DataFrame:
    """For each undone change the earliest correction known."""
    return rows.groupBy(*TABLES["sloc_item_log"].names).agg(F.min("undone_ts").alias("undone_ts"))


def _add_corrections(entries: DataFrame, root: str, batch_id: int) -> None:
    """Keep the entries, and add the corrections of all settings that they touch."""
    spark = entries.sparkSession
    add_batch(entries, f"{root}/entries", batch_id, lambda rows: rows.dropDuplicates(["log_id"]))
    touched = settle(entries.select(*SETTING).distinct(), "touched_settings")
    held = read_batches(spark, f"{root}/entries").join(touched, list(SETTING), "left_semi")
    add_batch(corrected_changes_batch(held), f"{root}/corrections", batch_id, _first_corrections)


def start_corrected_changes(spark: SparkSession, source: str, root: str, once: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain the corrected changes under ``root`` from the log that arrives at ``source``."""
    writer = change_stream(spark, source, max_files_per_trigger, TABLES["sloc_item_log"]).writeStream.foreachBatch(lambda df, n: _add_corrections(df, root, n))
    return run_stream(writer, f"{root}/checkpoint", once)


def read_corrected_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each change that was taken back, with the time of the first entry that did so."""
    return _first_corrections(read_batches(spark, f"{root}/corrections"))


def corrected_changes(spark: SparkSession, source: str) -> DataFrame:
    """Run the correction stream over everything available at ``source`` and return what it found."""
    root = scratch_folder(spark, "corrected_changes")
    start_corrected_changes(spark, source, root).awaitTermination()
    return read_corrected_changes(spark, root)


# Reference SQL (DuckDB) for the results once the whole log has arrived, used by the tests.
CHANGE_BURSTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM sloc_item_log),
m AS (SELECT *, coalesce(chg_ts - lag(chg_ts) OVER w > INTERVAL 30 MINUTE, true) AS starts FROM c WINDOW w AS (PARTITION BY loc_id, loc_idb ORDER BY chg_ts, log_id)),
r AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY loc_id, loc_idb ORDER BY chg_ts, log_id) AS run FROM m)
SELECT loc_id, loc_idb, min(chg_ts) AS start_ts, max(chg_ts) AS end_ts, count(*) AS changes, count(DISTINCT (item_id, item_idb)) AS items FROM r GROUP BY loc_id, loc_idb, run
"""
CORRECTED_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM sloc_item_log WHERE old_val IS DISTINCT FROM new_val)
SELECT a.*, min(b.chg_ts) AS undone_ts FROM c a JOIN c b USING (loc_id, loc_idb, item_id, item_idb, field)
WHERE b.old_val IS NOT DISTINCT FROM a.new_val AND b.new_val IS NOT DISTINCT FROM a.old_val AND b.chg_ts > a.chg_ts AND b.chg_ts <= a.chg_ts + INTERVAL 168 HOUR
GROUP BY ALL
"""
