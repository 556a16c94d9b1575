"""Charge report refreshed from stock changes, restartable, equal to a rebuild on current stock.

The report is a row-wise function of current stock: each stock pair's
report rows depend only on its own current version and on the other
(slowly changing) catalog tables. Changes at locations outside the report's
scope never reach it, so they are dropped first. The stream keeps each other
pair's best version in its state store and, per micro-batch, recomputes the
report rows of the pairs whose version changed; a pair without any leaves a row
that says so. Readers keep each pair's rows from its latest batch. The item master, which
every batch needs, is written once per run instead of being rebuilt per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplycat.operators.filters import location_filter, where_all
from supplycat.operators.stock import STOCK_CURRENT_SQL
from supplycat.plans.item_master import item_master_summary
from supplycat.plans.reports import FULL_COLUMNS, report_rows, report_sql
from supplycat.plans.location_catalog import catalog_rows
from supplycat.functions.text import has_text
from supplycat.schemas import STOCK_KEY
from supplycat.scope import DEFAULT_SCOPE, Scope
from supplycat.session import scratch_folder, settle
from supplycat.sinks.batch_table import add_batch, read_batches
from supplycat.sources.staging import with_tenant
from supplycat.sources.tables import Catalog
from supplycat.streaming.stock_stream import best_versions, change_stream, run_stream


def _report_for(t: Catalog, scope: Scope, stock: DataFrame, items: DataFrame) -> DataFrame:
    rows = catalog_rows(t, scope, stock).where(has_text("pat_chrg_no"))
    loc = rows.select(
        *STOCK_KEY, "item_no", "item_desc", "um_cd", "mfr_name", "price", "sloc_stat", "vend_name", "vend_ctlg_no",
        "pat_chrg_no", "pat_chrg_price", "loc_name",
    )
    return report_rows(t, scope, location=loc, items=items, keep=STOCK_KEY)


def start_incremental_report(
    spark: SparkSession, t: Catalog, source: str, root: str, scope: Scope = DEFAULT_SCOPE, once: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Maintain the charge report under ``root/report`` from the stock change stream."""
    scope = with_tenant(t, scope)
    items = settle(item_master_summary(t, scope), "item_master")
    changes = where_all(change_stream(spark, source, max_files_per_trigger), location_filter(scope.loc_ids, scope.tenant))
    best = best_versions(changes)

    def apply(batch: DataFrame, batch_id: int) -> None:
        changed = settle(batch, "changed_stock")  # the joins below read it several times
        report = _report_for(t, scope, changed, items).withColumn("present", F.lit(True))
        rows = changed.select(*STOCK_KEY).join(report, list(STOCK_KEY), "left").withColumn("batch", F.lit(batch_id))
        add_batch(rows, f"{root}/report", batch_id, _newest_rows)

    writer = best.writeStream.outputMode("update").foreachBatch(apply)
    return run_stream(writer, f"{root}/checkpoint", once)


def _newest_rows(rows: DataFrame) -> DataFrame:
    """Each pair's report rows from the latest batch that touched it."""
    last = F.max("batch").over(Window.partitionBy(*STOCK_KEY))
    return rows.withColumn("last", last).where("batch = last AND present").drop("last")


def read_incremental_report(spark: SparkSession, root: str) -> DataFrame:
    return _newest_rows(read_batches(spark, f"{root}/report")).select(*FULL_COLUMNS)


def incremental_charge_report(
    spark: SparkSession, t: Catalog, source: str, root: str | None = None, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Run the incremental report over everything available at ``source`` and return it."""
    root = root or scratch_folder(spark, "incremental_charge_report")
    start_incremental_report(spark, t, source, root, scope).awaitTermination()
    return read_incremental_report(spark, root)


# Reference SQL (DuckDB): the full charge report rebuilt on current stock, used by the tests.
INCREMENTAL_CHARGE_REPORT_SQL = report_sql(f"({STOCK_CURRENT_SQL})")
