"""Stock tables kept by streams and loads: late and repeated rows, stops between and within batches, merged batches."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from supplycat.operators.stock import stock_current
from supplycat.plans.reports import charge_report
from supplycat.scope import DEFAULT_SCOPE
from supplycat.sources.tables import load_catalog
from supplycat.sinks import batch_table
from supplycat.streaming import change_log, incremental_report, stock_stream
from tests.conftest import assert_same_rows, rows_of_spark


def _split_source(folder: str, parts: int = 4, name: str = "sloc_item") -> str:
    """Copy a table, by default the stock table, into several files, in reverse row order so late rows come first."""
    table = pq.read_table(os.path.join(folder, f"{name}.parquet"))
    table = table.take(list(range(table.num_rows - 1, -1, -1)))
    out = tempfile.mkdtemp(prefix="run-")
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(out, f"part-{i:03d}.parquet"))
    # A repeated file of rows already seen.
    pq.write_table(table.slice(0, step), os.path.join(out, f"part-{parts:03d}.parquet"))
    return out


def _run_with_stops(start, source: str, checkpoint: str) -> None:
    """Run a stream over half of the files, lose the record that its last batch was done, then run it over all files."""
    arrived = tempfile.mkdtemp(prefix="run-")
    files = sorted(os.listdir(source))
    for name in files[:3]:
        shutil.copy(os.path.join(source, name), arrived)
    start(arrived).awaitTermination()
    done = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(done) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(done, name))
    for name in files[3:]:
        shutil.copy(os.path.join(source, name), arrived)
    start(arrived).awaitTermination()
    start(arrived).awaitTermination()


@pytest.fixture(autouse=True)
def merge_often(monkeypatch):
    monkeypatch.setattr(batch_table, "MERGE_EVERY", 2)


def test_stock_current_stream_goes_on_after_stops(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    start = lambda src: stock_stream.start_stock_current(spark, src, f"{root}/table", f"{root}/checkpoint", max_files_per_trigger=1)
    _run_with_stops(start, _split_source(sf0001), f"{root}/checkpoint")
    assert any(name.startswith("merged_to=") for name in os.listdir(f"{root}/table"))
    got = stock_stream.read_stock_current(spark, f"{root}/table")
    assert_same_rows(rows_of_spark(got), rows_of_spark(stock_current(load_catalog(spark, sf0001).sloc_item)))


def test_daily_changes_stream_goes_on_after_stops(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    start = lambda src: stock_stream.start_daily_changes(spark, src, root, max_files_per_trigger=1)
    _run_with_stops(start, _split_source(sf0001), f"{root}/checkpoint")
    got = stock_stream.read_daily_changes(spark, root)
    want = stock_stream.daily_stock_changes_batch(load_catalog(spark, sf0001).sloc_item)
    assert_same_rows(rows_of_spark(got), rows_of_spark(want.select(*got.columns)))


def test_incremental_report_goes_on_after_stops(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    t = load_catalog(spark, sf0001)
    start = lambda src: incremental_report.start_incremental_report(spark, t, src, root, max_files_per_trigger=1)
    _run_with_stops(start, _split_source(sf0001), f"{root}/checkpoint")
    got = incremental_report.read_incremental_report(spark, root)
    want = charge_report(t, stock=stock_current(t.sloc_item))
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))


def test_incremental_report_keeps_only_pairs_of_its_locations(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    incremental_report.incremental_charge_report(spark, load_catalog(spark, sf0001), f"{sf0001}/sloc_item.parquet", root)
    kept = {(r.loc_id, r.loc_idb) for r in batch_table.read_batches(spark, f"{root}/report").select("loc_id", "loc_idb").distinct().collect()}
    assert kept and kept <= {(loc, DEFAULT_SCOPE.tenant) for loc in DEFAULT_SCOPE.loc_ids}


def test_loads_upsert_current_stock_and_repeats_change_nothing(spark, sf0001):
    table = tempfile.mkdtemp(prefix="run-")
    source = _split_source(sf0001)
    loads = [spark.read.parquet(os.path.join(source, name)) for name in sorted(os.listdir(source))]
    for load in loads:
        stock_stream.upsert_stock_current(load, table)
    before = sorted(os.listdir(table))
    stock_stream.upsert_stock_current(loads[1], table)
    assert sorted(os.listdir(table)) == before
    got = stock_stream.read_stock_current(spark, table)
    assert_same_rows(rows_of_spark(got), rows_of_spark(stock_current(load_catalog(spark, sf0001).sloc_item)))


@pytest.mark.parametrize(("start", "read", "batch"), [
    (change_log.start_change_bursts, change_log.read_change_bursts, change_log.change_bursts_batch),
    (change_log.start_corrected_changes, change_log.read_corrected_changes, change_log.corrected_changes_batch),
], ids=["change_bursts", "corrected_changes"])
def test_change_log_streams_go_on_after_stops(spark, sf0001, start, read, batch):
    root = tempfile.mkdtemp(prefix="run-")
    _run_with_stops(lambda src: start(spark, src, root, max_files_per_trigger=1), _split_source(sf0001, name="sloc_item_log"), f"{root}/checkpoint")
    got = read(spark, root)
    assert_same_rows(rows_of_spark(got), rows_of_spark(batch(load_catalog(spark, sf0001).sloc_item_log).select(*got.columns)))
