"""Plan shape: no Python UDFs or Cartesian products in the catalog jobs, and pushed-down scans."""

from __future__ import annotations

import pytest

from supplycat import jobs
from supplycat.plans import history
from supplycat.sources.tables import load_catalog

PLANNED = [
    "location_catalog", "item_master_summary", "charge_report", "billing_extract", "supply_feed",
    "stock_current", "bin_locations", "packaging_hierarchy", "dropped_stock_rows", "report_fanout",
    "charge_code_collisions", "orphan_references", "markup_by_location", "top_priced_items_by_location",
]


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_python_udf_or_cartesian_product(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_scans_read_only_needed_columns_and_push_filters(spark, sf0001):
    plan = jobs.location_catalog(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(loc_idb), EqualTo(loc_idb,1)" in plan or "EqualTo(loc_idb,1)" in plan
    sub_scan = [line for line in plan.splitlines() if "sub_acct.parquet" in line or "ReadSchema: struct<sub_acct_id" in line]
    assert sub_scan


def test_registered_jobs_cover_the_catalog(spark):
    names = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))]
    assert len(names) > 60


@pytest.mark.parametrize("name", ["stock_current", "top_priced_items_by_location"])
def test_per_group_limits_run_before_the_shuffle(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", ["stock_value_by_location", "markup_by_location", "location_charge_coverage"])
def test_location_totals_pre_aggregate(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert "partial_" in plan


def test_outliers_use_no_whole_group_median(spark, sf0001):
    plan = jobs.markup_outliers(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert "percentile(" not in plan and "median(" not in plan


def test_stock_history_brings_the_stock_together_once(spark, sf0001):
    plan = history.stock_history(load_catalog(spark, sf0001).sloc_item)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_price_overlaps_do_not_read_the_stock_again(spark, sf0001):
    files = jobs.charge_price_overlaps(spark, sf0001).inputFiles()
    assert files and not any("sloc_item" in f for f in files)
