"""A table of stock versions and the spans in which they held, kept up to date load by load.

A load may bring new versions, late ones and rows that were there before. It
touches only the spans around what is new: a late version ends the span it falls
into and begins one of its own. As in all batch tables nothing is overwritten;
a corrected span is a further row for the same version, and the reader takes the
one with the earliest end, since later knowledge can only shorten a span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplycat.operators.stock import version_order_columns
from supplycat.plans.history import stock_history
from supplycat.schemas import STOCK_COLUMNS, STOCK_KEY
from supplycat.session import scratch_folder, settle
from supplycat.sinks.batch_table import add_batch, next_batch, read_batches


def _merge(rows: DataFrame) -> DataFrame:
    """For each pair and time the winning version with its span as last corrected."""
    best = [*(F.desc_nulls_last(c) for c in version_order_columns()), F.asc_nulls_last("valid_to")]
    place = F.row_number().over(Window.partitionBy(*STOCK_KEY, "upd_ts").orderBy(*best))
    return rows.withColumn("place", place).where("place = 1").select(*STOCK_COLUMNS, "valid_to")


def read_stock_history(spark: SparkSession, table: str) -> DataFrame:
    """The history table: every version with the end of its span, null while it holds."""
    return _merge(read_batches(spark, table))


def load_stock_history(changes: DataFrame, table: str) -> None:
    """Bring the history table at ``table`` up to date with a load of stock changes; what it holds already adds nothing."""
    spark = changes.sparkSession
    batch_id = next_batch(spark, table)
    spans = stock_history(changes)
    if batch_id:
        touched = changes.select(*STOCK_KEY).distinct()
        held = read_stock_history(spark, table).join(touched, list(STOCK_KEY), "left_semi").select(*STOCK_COLUMNS, "valid_to")
        spans = settle(stock_history(held.drop("valid_to").unionByName(changes.select(*STOCK_COLUMNS))).subtract(held), "history")
        if spans.isEmpty():
            return
    add_batch(spans, table, batch_id, _merge)


def stock_history_table(changes: DataFrame) -> DataFrame:
    """Load stock changes into a new history table and return it."""
    table = scratch_folder(changes.sparkSession, "stock_history")
    load_stock_history(changes, table)
    return read_stock_history(changes.sparkSession, table)
