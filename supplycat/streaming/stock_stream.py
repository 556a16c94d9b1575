"""Keep stock tables current while stock changes arrive as a stream.

The change extract is read as a file stream. Each micro-batch adds its result
to a batch table (``supplycat.sinks.batch_table``) once, so a restart from the
checkpoint neither loses nor doubles a batch, and the batches are merged
regularly. Merging doesn't depend on their order:

* current stock keeps, per location-item pair, the greatest version; the
  stream's state store holds each pair's best version and emits only pairs
  that changed in the batch;
* daily change counts add up, per batch, the rows and the items of a day that
  the stream sees for the first time.

Late rows are never dropped: no watermark evicts state, since a late change
may still be the newest version or a new day's first row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from supplycat.operators.stock import latest_versions, utc_date, version_order_columns
from supplycat.schemas import STOCK_COLUMNS, STOCK_KEY, TABLES
from supplycat.session import scratch_folder, settle
from supplycat.sinks.batch_table import add_batch, next_batch, read_batches


def change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema: StructType = TABLES["sloc_item"]) -> DataFrame:
    """Stream changes, those of the stock extract by default, from a folder of parquet files or from one parquet file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isFile():
        return reader.option("pathGlobFilter", jpath.getName()).parquet(jpath.getParent().toString())
    return reader.parquet(path)


def run_stream(writer: DataStreamWriter, checkpoint: str, once: bool) -> StreamingQuery:
    """Start a stream that goes on from ``checkpoint``, either once over all that is there or until it is stopped."""
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="30 seconds")
    return w.start()


def best_versions(changes: DataFrame) -> DataFrame:
    """The winning version of each stock pair, as a grouping that a stream can keep up to date."""
    best = changes.groupBy(*STOCK_KEY).agg(F.max(F.struct(*version_order_columns())).alias("v"))
    return best.select(*[F.col(c) if c in STOCK_KEY else F.col(f"v.{c}").alias(c) for c in STOCK_COLUMNS])


def start_stock_current(
    spark: SparkSession, source: str, table: str, checkpoint: str, once: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain the current-stock table at ``table`` from the change stream at ``source``."""
    best = best_versions(change_stream(spark, source, max_files_per_trigger))
    writer = best.writeStream.outputMode("update").foreachBatch(lambda df, n: add_batch(df, table, n, latest_versions))
    return run_stream(writer, checkpoint, once)


def read_stock_current(spark: SparkSession, table: str) -> DataFrame:
    """The current-stock table: the greatest version of each pair."""
    return latest_versions(read_batches(spark, table))


def upsert_stock_current(changes: DataFrame, table: str) -> None:
    """Bring the current-stock table at ``table`` up to date with a load of stock changes.

    Only versions that beat the held one are written, so the same load again
    leaves the table as it is. A table is kept either by such loads or by the
    stream, as both number their batches.
    """
    spark = changes.sparkSession
    batch_id = next_batch(spark, table)
    newer = latest_versions(changes)
    if batch_id:
        held = read_stock_current(spark, table).withColumn("held", F.lit(True))
        newer = latest_versions(newer.withColumn("held", F.lit(False)).unionByName(held), "held").where("NOT held").drop("held")
        newer = settle(newer, "newer_stock")
        if newer.isEmpty():
            return
    add_batch(newer, table, batch_id, latest_versions)


def stock_current_table(changes: DataFrame) -> DataFrame:
    """Load stock changes into a new current-stock table and return it."""
    table = scratch_folder(changes.sparkSession, "stock_current")
    upsert_stock_current(changes, table)
    return read_stock_current(changes.sparkSession, table)


def stock_current_stream(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Run the current-stock stream over everything available at ``source`` and return the table."""
    root = root or scratch_folder(spark, "stock_current_stream")
    start_stock_current(spark, source, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return read_stock_current(spark, f"{root}/table")


DAY_KEY = ("loc_id", "loc_idb", "change_date")


def _daily_sums(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*DAY_KEY).agg(F.sum("changes").alias("changes"), F.sum("items").alias("items"))


def start_daily_changes(
    spark: SparkSession, source: str, root: str, once: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Maintain daily change and item counts per location under ``root``."""
    rows = change_stream(spark, source, max_files_per_trigger).withColumn("change_date", utc_date("upd_ts"))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    changes = rows.dropDuplicates().select(*DAY_KEY, one.alias("changes"), none.alias("items"))
    items = rows.select(*DAY_KEY, "item_id", "item_idb").dropDuplicates().select(*DAY_KEY, none.alias("changes"), one.alias("items"))
    writer = changes.unionByName(items).writeStream.outputMode("append").foreachBatch(
        lambda df, n: add_batch(_daily_sums(df), f"{root}/counts", n, _daily_sums)
    )
    return run_stream(writer, f"{root}/checkpoint", once)


def read_daily_changes(spark: SparkSession, root: str) -> DataFrame:
    return _daily_sums(read_batches(spark, f"{root}/counts"))


def daily_stock_changes(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Run the daily-changes stream over everything available at ``source`` and return the counts."""
    root = root or scratch_folder(spark, "daily_stock_changes")
    start_daily_changes(spark, source, root).awaitTermination()
    return read_daily_changes(spark, root)


def daily_stock_changes_batch(stock: DataFrame) -> DataFrame:
    """The same counts computed in one batch over the whole extract."""
    day = stock.distinct().withColumn("change_date", utc_date("upd_ts"))
    return day.groupBy(*DAY_KEY).agg(
        F.count(F.lit(1)).alias("changes"), F.countDistinct("item_id", "item_idb").alias("items")
    )


# Reference SQL (DuckDB) for the stream results once all rows have arrived, used by the tests.
DAILY_STOCK_CHANGES_SQL = """
SELECT loc_id, loc_idb, CAST(upd_ts AT TIME ZONE 'UTC' AS DATE) AS change_date, count(*) AS changes,
  count(DISTINCT (item_id, item_idb)) AS items
FROM (SELECT DISTINCT * FROM sloc_item) GROUP BY ALL
"""
