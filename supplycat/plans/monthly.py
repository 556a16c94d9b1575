"""The monthly run: write both exports, set aside what is wrong with the stock, and record it all.

A run reads the catalog once into the charge report, from which both exports
are made. Its outputs are named by run date. A second run of the same date, say
after a stop or a correction, gets names of its own (``20261201-2``), so nothing
that an earlier run has written is ever touched. The run record is written last:
a run without one hasn't finished.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplycat.plans.dropped import dropped_stock_rows
from supplycat.plans.exports import billing_extract, supply_feed
from supplycat.plans.quality import invalid_charge_codes
from supplycat.plans.reports import charge_report
from supplycat.scope import DEFAULT_SCOPE, Scope
from supplycat.session import scratch_folder, settle
from supplycat.sinks.writers import publish_feed, stamp, write_billing_extract
from supplycat.sources.tables import Catalog, load_tables

RECORD = "run_stamp string, action string, name string, reason string, rows long"


def _next_suffix(spark: SparkSession, root: str, run: str) -> str:
    """What tells a run from earlier ones of the same date: nothing for the first, then -2, -3 and so on."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/*/*{run}*")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    endings = [folder.getPath().getName().removesuffix(".done").partition(run)[2] for folder in found]
    taken = max((int(ending[1:] or 1) for ending in endings), default=0)
    return f"-{taken + 1}" if taken else ""


def run_month(t: Catalog, root: str, run_date: dt.date | str = "2026-12-01", facility: str = "MAIN", scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Write the exports of a month and the rows set aside below ``root``, add to its run record, and return what was added.

    * ``exports/billing_extract_<date>``: the billing extract, as spreadsheet-sized text files;
    * ``archive/supply_feed_<date>``, ``delivery/supply_feed_<date>`` and its ``.done`` marker: the supply feed;
    * ``quarantine/dropped_stock_rows_<date>`` and ``quarantine/invalid_charge_codes_<date>``;
    * ``run_record/run=<date>``: a row for each table read, each export written and
      each reason for which rows were set aside. ``read_run_record`` reads those of all runs.

    A missing or mistyped column in any table stops the run before it writes anything.
    """
    spark, root, day = t.spark, root.rstrip("/"), stamp(run_date)
    record = [("read", row.table_name, "", row.row_count) for row in load_tables(t).collect()]  # one row per table
    suffix = _next_suffix(spark, root, day)
    report = settle(charge_report(t, scope), "charge_report")
    extract = write_billing_extract(billing_extract(t, scope, report), f"{root}/exports", run_date, suffix=suffix)
    feed = publish_feed(supply_feed(t, scope, facility, report), f"{root}/archive", f"{root}/delivery", run_date, suffix=suffix)
    record += [("written", "billing_extract", "", extract["rows"]), ("written", "supply_feed", "", feed["rows"])]
    for name, rows, reason in (("dropped_stock_rows", dropped_stock_rows(t, scope), "reason"), ("invalid_charge_codes", invalid_charge_codes(t), "problem")):
        folder = f"{root}/quarantine/{name}_{day}{suffix}"
        rows.write.mode("errorifexists").parquet(folder)
        record += [("quarantined", name, row[reason], row["count"]) for row in spark.read.parquet(folder).groupBy(reason).count().collect()]  # one row per reason
    written = f"{root}/run_record/run={day}{suffix}"
    spark.createDataFrame([(day, *row) for row in record], RECORD).coalesce(1).write.mode("errorifexists").parquet(written)
    return spark.read.schema(RECORD).parquet(written)


def read_run_record(spark: SparkSession, root: str) -> DataFrame:
    """The records of all finished runs below ``root``; ``run`` tells those of one date apart."""
    return spark.read.schema(f"{RECORD}, run string").parquet(f"{root.rstrip('/')}/run_record")


def monthly_run(t: Catalog) -> DataFrame:
    """A whole run into a new folder; the folder goes when the process ends, the returned record is all that is kept."""
    return run_month(t, scratch_folder(t.spark, "monthly_run"))


