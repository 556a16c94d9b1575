"""Each job against its reference SQL on DuckDB over the same tables (sf0.01 and the odd tables)."""

from __future__ import annotations

import os

import pytest

from supplycat import jobs
from supplycat.operators import bins, codes, packaging, stock
from supplycat.plans import history, item_master, location_catalog, matching, price_spans, quality, recall, reports, sourcing
from supplycat.plans import stock_analytics as sa
from supplycat.plans import stock_value, vendor_names
from supplycat.sources import staging, tables
from supplycat.streaming import change_log, incremental_report, stock_stream
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

CASES = {
    "decode_codes": (jobs.decode_codes, codes.DECODE_CODES_SQL),
    "charge_price_elsewhere": (jobs.charge_price_elsewhere, price_spans.CHARGE_PRICE_ELSEWHERE_SQL),
    "charge_price_overlaps": (jobs.charge_price_overlaps, price_spans.CHARGE_PRICE_OVERLAPS_SQL),
    "change_bursts": (jobs.change_bursts, change_log.CHANGE_BURSTS_SQL),
    "corrected_changes": (jobs.corrected_changes, change_log.CORRECTED_CHANGES_SQL),
    "misspelt_vendor_names": (jobs.misspelt_vendor_names, vendor_names.MISSPELT_VENDOR_NAMES_SQL),
    "stock_value_rollup": (jobs.stock_value_rollup, stock_value.STOCK_VALUE_ROLLUP_SQL),
    "contract_coverage": (jobs.contract_coverage, stock_value.CONTRACT_COVERAGE_SQL),
    "stock_turnover": (jobs.stock_turnover, history.STOCK_TURNOVER_SQL),
    "stock_history": (jobs.stock_history, history.STOCK_HISTORY_SQL),
    "vendor_price_spread": (jobs.vendor_price_spread, quality.VENDOR_PRICE_SPREAD_SQL),
    "load_tables": (jobs.load_tables, tables.LOAD_TABLES_SQL),
    "resolve_tenant": (jobs.resolve_tenant, staging.RESOLVE_TENANT_SQL),
    "stock_current": (jobs.stock_current, stock.STOCK_CURRENT_SQL),
    "stock_as_of": (jobs.stock_as_of, stock.STOCK_AS_OF_SQL),
    "stock_routing": (jobs.stock_routing, stock.STOCK_ROUTING_SQL),
    "stale_stock": (jobs.stale_stock, sa.STALE_STOCK_SQL),
    "charge_price_changes": (jobs.charge_price_changes, history.CHARGE_PRICE_CHANGES_SQL),
    "base_units": (jobs.base_units, packaging.BASE_UNITS_SQL),
    "pack_level_factors": (jobs.pack_level_factors, packaging.PACK_LEVEL_FACTORS_SQL),
    "packaging_hierarchy": (jobs.packaging_hierarchy, packaging.PACKAGING_HIERARCHY_SQL),
    "packaging_ambiguities": (jobs.packaging_ambiguities, packaging.PACKAGING_AMBIGUITIES_SQL),
    "missing_identity_factors": (jobs.missing_identity_factors, packaging.MISSING_IDENTITY_FACTORS_SQL),
    "packaging_reciprocal_errors": (jobs.packaging_reciprocal_errors, packaging.PACKAGING_RECIPROCAL_ERRORS_SQL),
    "eaches_per_unit": (jobs.eaches_per_unit, packaging.EACHES_PER_UNIT_SQL),
    "stock_in_eaches": (jobs.stock_in_eaches, sa.STOCK_IN_EACHES_SQL),
    "item_stock_totals": (jobs.item_stock_totals, sa.ITEM_STOCK_TOTALS_SQL),
    "bin_locations": (jobs.bin_locations, bins.BIN_LOCATIONS_SQL),
    "bin_slot_conflicts": (jobs.bin_slot_conflicts, bins.BIN_SLOT_CONFLICTS_SQL),
    "location_catalog": (jobs.location_catalog, location_catalog.LOCATION_CATALOG_SQL),
    "location_detail": (jobs.location_detail, location_catalog.LOCATION_DETAIL_SQL),
    "item_master_summary": (jobs.item_master_summary, item_master.ITEM_MASTER_SUMMARY_SQL),
    "item_master_chargeable": (jobs.item_master_chargeable, item_master.ITEM_MASTER_CHARGEABLE_SQL),
    "uncharged_items": (jobs.uncharged_items, item_master.UNCHARGED_ITEMS_SQL),
    "item_detail": (jobs.item_detail, item_master.ITEM_DETAIL_SQL),
    "item_master_hidden_prices": (jobs.item_master_hidden_prices, item_master.ITEM_MASTER_HIDDEN_PRICES_SQL),
    "charge_report": (jobs.charge_report, reports.CHARGE_REPORT_SQL),
    "charge_report_legacy": (jobs.charge_report_legacy, reports.CHARGE_REPORT_LEGACY_SQL),
    "charge_report_billing": (jobs.charge_report_billing, reports.CHARGE_REPORT_BILLING_SQL),
    "report_fanout": (jobs.report_fanout, reports.REPORT_FANOUT_SQL),
    "billing_report_delta": (jobs.billing_report_delta, history.BILLING_REPORT_DELTA_SQL),
    "stock_value_by_location": (jobs.stock_value_by_location, sa.STOCK_VALUE_BY_LOCATION_SQL),
    "markup_by_location": (jobs.markup_by_location, sa.MARKUP_BY_LOCATION_SQL),
    "consignment_stock_value": (jobs.consignment_stock_value, sa.CONSIGNMENT_STOCK_VALUE_SQL),
    "latex_stock_by_location": (jobs.latex_stock_by_location, sa.LATEX_STOCK_BY_LOCATION_SQL),
    "hazardous_stock_by_location": (jobs.hazardous_stock_by_location, sa.HAZARDOUS_STOCK_BY_LOCATION_SQL),
    "top_priced_items_by_location": (jobs.top_priced_items_by_location, sa.TOP_PRICED_ITEMS_BY_LOCATION_SQL),
    "commodity_stock_summary": (jobs.commodity_stock_summary, sa.COMMODITY_STOCK_SUMMARY_SQL),
    "primary_vendor_coverage": (jobs.primary_vendor_coverage, sa.PRIMARY_VENDOR_COVERAGE_SQL),
    "location_charge_coverage": (jobs.location_charge_coverage, sa.LOCATION_CHARGE_COVERAGE_SQL),
    "stock_status_summary": (jobs.stock_status_summary, sa.STOCK_STATUS_SUMMARY_SQL),
    "stock_without_cost": (jobs.stock_without_cost, sa.STOCK_WITHOUT_COST_SQL),
    "charge_price_mismatch": (jobs.charge_price_mismatch, sa.CHARGE_PRICE_MISMATCH_SQL),
    "charge_code_mismatch": (jobs.charge_code_mismatch, sa.CHARGE_CODE_MISMATCH_SQL),
    "charge_code_parts": (jobs.charge_code_parts, quality.CHARGE_CODE_PARTS_SQL),
    "invalid_charge_codes": (jobs.invalid_charge_codes, quality.INVALID_CHARGE_CODES_SQL),
    "charge_code_collisions": (jobs.charge_code_collisions, quality.CHARGE_CODE_COLLISIONS_SQL),
    "shared_vendor_names": (jobs.shared_vendor_names, quality.SHARED_VENDOR_NAMES_SQL),
    "shared_manufacturer_names": (jobs.shared_manufacturer_names, quality.SHARED_MANUFACTURER_NAMES_SQL),
    "orphan_references": (jobs.orphan_references, quality.ORPHAN_REFERENCES_SQL),
    "ndc_check": (jobs.ndc_check, quality.NDC_CHECK_SQL),
    "unit_code_anomalies": (jobs.unit_code_anomalies, quality.UNIT_CODE_ANOMALIES_SQL),
    "vendor_catalog_number_conflicts": (jobs.vendor_catalog_number_conflicts, quality.VENDOR_CATALOG_NUMBER_CONFLICTS_SQL),
    "primary_vendor_conflicts": (jobs.primary_vendor_conflicts, quality.PRIMARY_VENDOR_CONFLICTS_SQL),
    "dirty_text_fields": (jobs.dirty_text_fields, quality.DIRTY_TEXT_FIELDS_SQL),
    "cross_tenant_item_matches": (jobs.cross_tenant_item_matches, matching.CROSS_TENANT_ITEM_MATCHES_SQL),
    "item_equivalence_groups": (jobs.item_equivalence_groups, matching.ITEM_EQUIVALENCE_GROUPS_SQL),
    "recall_locator": (jobs.recall_locator, recall.RECALL_LOCATOR_SQL),
    "sourcing_savings": (jobs.sourcing_savings, sourcing.SOURCING_SAVINGS_SQL),
    "similar_item_descriptions": (jobs.similar_item_descriptions, matching.SIMILAR_ITEM_DESCRIPTIONS_SQL),
    "stock_current_stream": (jobs.stock_current_stream, stock.STOCK_CURRENT_SQL),
    "daily_stock_changes": (jobs.daily_stock_changes, stock_stream.DAILY_STOCK_CHANGES_SQL),
    "incremental_charge_report": (jobs.incremental_charge_report, incremental_report.INCREMENTAL_CHARGE_REPORT_SQL),
}

FOLDERS = [name for name in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_dir(), name))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    path = os.path.join(data_dir(), folder)
    job, sql = CASES[name]
    df = job(spark, path)
    expected = rows_of_duck(duck(path), sql, df.columns)
    assert_same_rows(rows_of_spark(df), expected)
