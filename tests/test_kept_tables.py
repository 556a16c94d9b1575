"""The monthly run, the history table and the daily sketches: nothing is overwritten, and late or repeated rows are taken in."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from supplycat.plans import monthly, rolling_items
from supplycat.plans.dropped import dropped_stock_rows
from supplycat.plans.history import stock_history
from supplycat.plans.quality import INVALID_CHARGE_CODES_SQL
from supplycat.plans.reports import CHARGE_REPORT_SQL
from supplycat.sinks import history_table
from supplycat.sources.tables import SchemaMismatch, load_catalog
from tests.conftest import assert_same_rows, duck, rows_of_spark


def _files(root: str) -> dict[str, float]:
    return {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name)) for folder, _, names in os.walk(root) for name in names}


def test_a_second_run_of_a_date_keeps_the_first(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    t = load_catalog(spark, sf0001)
    first = rows_of_spark(monthly.run_month(t, root))
    written = _files(root)
    assert_same_rows(rows_of_spark(monthly.run_month(t, root)), first)
    assert {name: time for name, time in _files(root).items() if name in written} == written
    runs = {row.run: row.n for row in monthly.read_run_record(spark, root).groupBy("run").agg(F.count("*").alias("n")).collect()}
    assert runs == {"20261201": len(first), "20261201-2": len(first)}

    counts = {(action, name): 0 for _, action, name, _, _ in first}
    for _, action, name, _, rows in first:
        counts[action, name] += rows
    rows_of = lambda sql: duck(sf0001).sql(f"SELECT count(*) FROM ({sql})").fetchall()[0][0]
    reported = rows_of(CHARGE_REPORT_SQL)
    assert counts["written", "billing_extract"] == counts["written", "supply_feed"] == reported
    assert counts["quarantined", "dropped_stock_rows"] == dropped_stock_rows(t).count()
    assert counts["quarantined", "invalid_charge_codes"] == rows_of(INVALID_CHARGE_CODES_SQL)
    assert counts["written", "billing_extract"] > 0 and {row[0] for row in first} == {"20261201"}
    for name in ("dropped_stock_rows", "invalid_charge_codes"):
        assert spark.read.parquet(f"{root}/quarantine/{name}_20261201").count() == counts["quarantined", name] > 0
    assert counts["read", "sloc_item"] == rows_of("FROM sloc_item")


def test_a_run_with_a_missing_column_writes_nothing(spark, sf0001):
    root, tables = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for name in os.listdir(sf0001):
        if name != "vend.parquet":
            os.symlink(os.path.join(sf0001, name), os.path.join(tables, name))
    spark.read.parquet(f"{sf0001}/vend.parquet").drop("vend_code").write.parquet(f"{tables}/vend.parquet")
    with pytest.raises(SchemaMismatch):
        monthly.run_month(load_catalog(spark, tables), root)
    assert os.listdir(root) == []


def test_history_table_takes_in_late_rows_and_ignores_repeats(spark, sf0001):
    table = tempfile.mkdtemp(prefix="run-")
    stock = load_catalog(spark, sf0001).sloc_item
    early = F.col("upd_ts") < "2026-01-01"
    history_table.load_stock_history(stock.where(~early), table)
    history_table.load_stock_history(stock.where(early), table)  # all of it late
    before = sorted(os.listdir(table))
    history_table.load_stock_history(stock.where(early), table)
    assert sorted(os.listdir(table)) == before
    got = history_table.read_stock_history(spark, table)
    assert_same_rows(rows_of_spark(got), rows_of_spark(stock_history(stock).select(*got.columns)))

    # a row between two versions changes the span before it and adds its own, nothing else
    held = got.where("valid_to > upd_ts + INTERVAL 2 DAYS").limit(1)
    late = held.withColumn("upd_ts", F.expr("upd_ts + INTERVAL 1 DAY")).drop("valid_to")
    late = spark.createDataFrame(late.collect(), late.schema)
    history_table.load_stock_history(late, table)
    new = [name for name in os.listdir(table) if name not in before and name.startswith("batch_id")]
    assert spark.read.parquet(*(os.path.join(table, name) for name in new)).count() == 2
    want = stock_history(stock.unionByName(late))
    assert_same_rows(rows_of_spark(history_table.read_stock_history(spark, table)), rows_of_spark(want.select(*got.columns)))


def test_rolling_items_stay_close_to_exact_counts_over_several_loads(spark, sf0001):
    table = tempfile.mkdtemp(prefix="run-")
    stock = load_catalog(spark, sf0001).sloc_item
    for part in range(2):
        rolling_items.add_days(stock.where(F.pmod(F.xxhash64("item_id"), F.lit(2)) == part), table)
    rolling_items.add_days(stock.where("loc_id = 100"), table)  # seen before
    exact = {row[:3]: row[3] for row in duck(sf0001).sql(rolling_items.ROLLING_ITEMS_SQL).fetchall()}
    got = {tuple(row)[:3]: row.approx_items for row in rolling_items.read_rolling_items(spark, table).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[day] - exact[day]) <= 0.05 * exact[day] for day in exact)
