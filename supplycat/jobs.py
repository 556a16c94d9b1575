"""Every job of the package as a function of (spark, folder of tables) returning a DataFrame.

The folder holds one ``<table>.parquet`` per input table. Jobs use the
default report scope (tenant 1, corporation 1000, locations 100-106,
statuses 1 and 2) and default parameters; the underlying functions in
``supplycat.plans`` and ``supplycat.operators`` take a ``Scope`` and
explicit parameters for other runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplycat.operators import bins, codes, packaging, stock
from supplycat.plans import (
    commodity_model,
    dropped,
    exports,
    history,
    item_master,
    location_catalog as loccat,
    matching,
    monthly,
    outliers,
    price_spans,
    quality,
    recall,
    reports,
    rolling_items,
    sourcing,
    stock_analytics as sa,
    stock_value,
    vendor_names,
)
from supplycat.scope import DEFAULT_SCOPE
from supplycat.sinks import history_table
from supplycat.sources import staging
from supplycat.sources.tables import Catalog, load_catalog
from supplycat.sources.tables import load_tables as _load_tables
from supplycat.streaming import change_log, incremental_report, stock_stream


def _t(spark: SparkSession, path: str) -> Catalog:
    return load_catalog(spark, path)


def _current(t: Catalog) -> DataFrame:
    return stock.stock_current(t.sloc_item)


# Tables and stock versions

def load_tables(spark: SparkSession, path: str) -> DataFrame:
    return _load_tables(_t(spark, path))


def conform_staging(spark: SparkSession, path: str) -> DataFrame:
    return staging.conform(loccat.location_catalog(_t(spark, path)), staging.LOCATION_STAGING)


def resolve_tenant(spark: SparkSession, path: str) -> DataFrame:
    return staging.resolve_tenant(_t(spark, path).db_id)


def decode_codes(spark: SparkSession, path: str) -> DataFrame:
    """Each item's commodity and hazard codes with their names."""
    t = _t(spark, path)
    return codes.decode_item_codes(t.item.select("item_id", "item_idb", "comdty_cd", "hazard_cd").distinct(), t.code_table)


def stock_current(spark: SparkSession, path: str) -> DataFrame:
    return stock_stream.stock_current_table(_t(spark, path).sloc_item)


def stock_as_of(spark: SparkSession, path: str) -> DataFrame:
    return stock.stock_as_of(_t(spark, path).sloc_item)


def stock_routing(spark: SparkSession, path: str) -> DataFrame:
    return stock.stock_routing(_t(spark, path).sloc_item)


def stock_current_stream(spark: SparkSession, path: str) -> DataFrame:
    return stock_stream.stock_current_stream(spark, f"{path.rstrip('/')}/sloc_item.parquet")


def daily_stock_changes(spark: SparkSession, path: str) -> DataFrame:
    return stock_stream.daily_stock_changes(spark, f"{path.rstrip('/')}/sloc_item.parquet")


def incremental_charge_report(spark: SparkSession, path: str) -> DataFrame:
    return incremental_report.incremental_charge_report(spark, _t(spark, path), f"{path.rstrip('/')}/sloc_item.parquet")


def charge_price_changes(spark: SparkSession, path: str) -> DataFrame:
    return history.charge_price_changes(_t(spark, path).sloc_item)


def stale_stock(spark: SparkSession, path: str) -> DataFrame:
    return sa.stale_stock(_current(_t(spark, path)))


# Packaging

def base_units(spark: SparkSession, path: str) -> DataFrame:
    return packaging.base_units(_t(spark, path).item_vend_pkg_factor)


def pack_level_factors(spark: SparkSession, path: str) -> DataFrame:
    return packaging.pack_level_factors(_t(spark, path).item_vend_pkg_factor)


def packaging_hierarchy(spark: SparkSession, path: str) -> DataFrame:
    return packaging.packaging_hierarchy(_t(spark, path).item_vend_pkg_factor)


def packaging_ambiguities(spark: SparkSession, path: str) -> DataFrame:
    return packaging.packaging_ambiguities(packaging.packaging_hierarchy(_t(spark, path).item_vend_pkg_factor))


def missing_identity_factors(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return packaging.missing_identity_factors(t.item_vend_pkg, t.item_vend_pkg_factor)


def packaging_reciprocal_errors(spark: SparkSession, path: str) -> DataFrame:
    return packaging.packaging_reciprocal_errors(_t(spark, path).item_vend_pkg_factor)


def eaches_per_unit(spark: SparkSession, path: str) -> DataFrame:
    return packaging.eaches_per_unit(_t(spark, path).item_vend_pkg_factor)


def packaging_chain(spark: SparkSession, path: str) -> DataFrame:
    return packaging.packaging_chain(_t(spark, path).item_vend_pkg_factor)


def stock_in_eaches(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return sa.stock_in_eaches(_current(t), packaging.eaches_per_unit(t.item_vend_pkg_factor))


def item_stock_totals(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return sa.item_stock_totals(sa.stock_in_eaches(_current(t), packaging.eaches_per_unit(t.item_vend_pkg_factor)))


# Catalogs and reports

def location_catalog(spark: SparkSession, path: str) -> DataFrame:
    return loccat.location_catalog(_t(spark, path))


def location_detail(spark: SparkSession, path: str) -> DataFrame:
    return loccat.location_detail(_t(spark, path))


def bin_locations(spark: SparkSession, path: str) -> DataFrame:
    return bins.bin_locations(_t(spark, path).sloc_item_bin)


def bin_slot_conflicts(spark: SparkSession, path: str) -> DataFrame:
    return bins.bin_slot_conflicts(_t(spark, path).sloc_item_bin)


def dropped_stock_rows(spark: SparkSession, path: str) -> DataFrame:
    return dropped.dropped_stock_rows(_t(spark, path))


def item_master_summary(spark: SparkSession, path: str) -> DataFrame:
    return item_master.item_master_summary(_t(spark, path))


def item_master_chargeable(spark: SparkSession, path: str) -> DataFrame:
    return item_master.item_master_chargeable(_t(spark, path))


def uncharged_items(spark: SparkSession, path: str) -> DataFrame:
    return item_master.uncharged_items(_t(spark, path))


def item_detail(spark: SparkSession, path: str) -> DataFrame:
    return item_master.item_detail(_t(spark, path))


def item_master_hidden_prices(spark: SparkSession, path: str) -> DataFrame:
    return item_master.item_master_hidden_prices(_t(spark, path))


def charge_report(spark: SparkSession, path: str) -> DataFrame:
    return reports.charge_report(_t(spark, path))


def charge_report_legacy(spark: SparkSession, path: str) -> DataFrame:
    return reports.charge_report_legacy(_t(spark, path))


def charge_report_billing(spark: SparkSession, path: str) -> DataFrame:
    return reports.charge_report_billing(_t(spark, path))


def report_fanout(spark: SparkSession, path: str) -> DataFrame:
    return reports.report_fanout(_t(spark, path))


def billing_extract(spark: SparkSession, path: str) -> DataFrame:
    return exports.billing_extract(_t(spark, path))


def supply_feed(spark: SparkSession, path: str) -> DataFrame:
    return exports.supply_feed(_t(spark, path))


def run_summary(spark: SparkSession, path: str) -> DataFrame:
    return exports.run_summary(exports.billing_extract(_t(spark, path)))


def billing_report_delta(spark: SparkSession, path: str) -> DataFrame:
    return history.billing_report_delta(_t(spark, path))


# Stock analytics

def approx_distinct_items_per_location(spark: SparkSession, path: str) -> DataFrame:
    return sa.approx_distinct_items_per_location(_t(spark, path).sloc_item)


def approx_charge_price_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return sa.approx_charge_price_quantiles(_current(_t(spark, path)))


def stock_value_by_location(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return sa.stock_value_by_location(_current(t), t)


def markup_by_location(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return sa.markup_by_location(_current(t), t)


def markup_outliers(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return outliers.markup_outliers(_current(t), t)


def consignment_stock_value(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return sa.consignment_stock_value(_current(t), t)


def latex_stock_by_location(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return sa.latex_stock_by_location(_current(t), t)


def hazardous_stock_by_location(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return sa.hazardous_stock_by_location(_current(t), t)


def top_priced_items_by_location(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return sa.top_priced_items_by_location(_current(t), t)


def commodity_stock_summary(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return sa.commodity_stock_summary(_current(t), t)


def primary_vendor_coverage(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return sa.primary_vendor_coverage(_current(t), t)


def location_charge_coverage(spark: SparkSession, path: str) -> DataFrame:
    return sa.location_charge_coverage(_current(_t(spark, path)))


def stock_status_summary(spark: SparkSession, path: str) -> DataFrame:
    return sa.stock_status_summary(_current(_t(spark, path)))


def stock_without_cost(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return sa.stock_without_cost(_current(t), t)


def charge_price_mismatch(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return sa.charge_price_mismatch(_current(t), t)


def charge_code_mismatch(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return sa.charge_code_mismatch(_current(t), t)


# Quality checks

def charge_code_parts(spark: SparkSession, path: str) -> DataFrame:
    return quality.charge_code_parts(_t(spark, path))


def invalid_charge_codes(spark: SparkSession, path: str) -> DataFrame:
    return quality.invalid_charge_codes(_t(spark, path))


def charge_code_collisions(spark: SparkSession, path: str) -> DataFrame:
    return quality.charge_code_collisions(_t(spark, path))


def shared_vendor_names(spark: SparkSession, path: str) -> DataFrame:
    return quality.shared_vendor_names(_t(spark, path))


def shared_manufacturer_names(spark: SparkSession, path: str) -> DataFrame:
    return quality.shared_manufacturer_names(_t(spark, path))


def orphan_references(spark: SparkSession, path: str) -> DataFrame:
    return quality.orphan_references(_t(spark, path))


def ndc_check(spark: SparkSession, path: str) -> DataFrame:
    return quality.ndc_check(_t(spark, path))


def unit_code_anomalies(spark: SparkSession, path: str) -> DataFrame:
    return quality.unit_code_anomalies(_t(spark, path))


def vendor_catalog_number_conflicts(spark: SparkSession, path: str) -> DataFrame:
    return quality.vendor_catalog_number_conflicts(_t(spark, path))


def primary_vendor_conflicts(spark: SparkSession, path: str) -> DataFrame:
    return quality.primary_vendor_conflicts(_t(spark, path))


def dirty_text_fields(spark: SparkSession, path: str) -> DataFrame:
    return quality.dirty_text_fields(_t(spark, path))


# Matching and suggestions

def cross_tenant_item_matches(spark: SparkSession, path: str) -> DataFrame:
    return matching.cross_tenant_item_matches(_t(spark, path))


def item_equivalence_groups(spark: SparkSession, path: str) -> DataFrame:
    return matching.item_equivalence_groups(_t(spark, path))


def recall_locator(spark: SparkSession, path: str) -> DataFrame:
    return recall.recall_locator(_t(spark, path))


def sourcing_savings(spark: SparkSession, path: str) -> DataFrame:
    return sourcing.sourcing_savings(_t(spark, path))


def similar_item_descriptions(spark: SparkSession, path: str) -> DataFrame:
    return matching.similar_item_descriptions(_t(spark, path))


def commodity_code_model(spark: SparkSession, path: str) -> DataFrame:
    return commodity_model.commodity_code_model(_t(spark, path))


def dropped_stock_reasons(spark: SparkSession, path: str) -> DataFrame:
    return dropped.quarantine_counts(dropped.dropped_stock_rows(_t(spark, path)))


def charge_report_by_scope(
    spark: SparkSession, path: str, tenant: int | None = 2, corp_ids: tuple[int, ...] = (1000, 1001),
    loc_ids: tuple[int, ...] = tuple(range(5000, 5007)),
) -> DataFrame:
    """The charge report for a chosen tenant, corporations and locations; without a tenant, for the default one."""
    return reports.charge_report(_t(spark, path), DEFAULT_SCOPE.with_(tenant=tenant, corp_ids=corp_ids, loc_ids=loc_ids))


def stock_turnover(spark: SparkSession, path: str) -> DataFrame:
    """How often the par quantity of each stocked item changed."""
    return history.stock_turnover(_t(spark, path).sloc_item)


def stock_history(spark: SparkSession, path: str) -> DataFrame:
    """Every version of each stocked item with the span in which it held, kept as a table."""
    return history_table.stock_history_table(_t(spark, path).sloc_item)


def vendor_price_spread(spark: SparkSession, path: str) -> DataFrame:
    """Spread of package prices per item and unit across vendor links."""
    return quality.vendor_price_spread(_t(spark, path))


def monthly_run(spark: SparkSession, path: str) -> DataFrame:
    """Both exports, the rows set aside and the run's record, which is returned."""
    return monthly.monthly_run(_t(spark, path))


def charge_price_elsewhere(spark: SparkSession, path: str) -> DataFrame:
    """For each charge-price change, the price then in force at the corporation's other locations."""
    return price_spans.charge_price_elsewhere(_t(spark, path))


def charge_price_overlaps(spark: SparkSession, path: str) -> DataFrame:
    """Spans in which one charge code had several prices at one location."""
    return price_spans.charge_price_overlaps(_t(spark, path).sloc_item)


def change_bursts(spark: SparkSession, path: str) -> DataFrame:
    """Quick successions of setting changes at a location, from the change log as a stream."""
    return change_log.change_bursts(spark, f"{path.rstrip('/')}/sloc_item_log.parquet")


def corrected_changes(spark: SparkSession, path: str) -> DataFrame:
    """Setting changes taken back within seven days, from the change log as a stream."""
    return change_log.corrected_changes(spark, f"{path.rstrip('/')}/sloc_item_log.parquet")


def rolling_distinct_items(spark: SparkSession, path: str) -> DataFrame:
    """Estimated number of different items changed at each location over the last 30 days."""
    return rolling_items.rolling_distinct_items(_t(spark, path).sloc_item)


def misspelt_vendor_names(spark: SparkSession, path: str) -> DataFrame:
    """Pairs of vendor names one or two typing errors apart."""
    return vendor_names.misspelt_vendor_names(_t(spark, path).vend)


def stock_value_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Stock value per tenant, corporation, location and commodity."""
    return stock_value.stock_value_rollup(_t(spark, path))


def contract_coverage(spark: SparkSession, path: str) -> DataFrame:
    """Stock value per corporation, vendor group and contract."""
    return stock_value.contract_coverage(_t(spark, path))
