"""Cleaned exports of the charge report: the billing extract, the supply feed and the run record.

Billing extract (11 fields): prices become text with six significant digits;
then every field turns NULL into empty text, is trimmed of white space at
both ends, and loses the characters XML 1.0 forbids (no second trim). The
manufacturer catalog number is cut at its first CR LF and the issue unit is
abbreviated to its two-letter unit.

Supply feed (22 fields): text is trimmed the same way without the XML
filter; the HCPCS code is sliced from the charge code as stored, before
trimming; units are abbreviated, numbers rendered with six significant
digits, and any tab, CR or LF left inside a field becomes a space so each
line keeps 22 fields.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplycat.functions.numbers import six_digit_text
from supplycat.functions.text import (
    clean_text,
    department_number,
    feed_safe,
    first_line,
    hcpcs_code,
    strip_invalid_xml,
    unit_abbreviation,
)
from supplycat.plans.reports import charge_report, charge_report_billing
from supplycat.scope import DEFAULT_SCOPE, Scope
from supplycat.sources.tables import Catalog

BILLING_FIELDS = (
    ("charge_code", "Charge Code"),
    ("item_number", "Item Number"),
    ("item_description", "Item Description"),
    ("vendor_name", "Vendor Name"),
    ("vendor_catalog_number", "Vendor Catalog Number"),
    ("manufacturer_name", "Manufacturer Name"),
    ("manufacturer_catalog_number", "Manufacturer Catalog Number"),
    ("issue_unit", "Issue Unit"),
    ("issue_unit_cost", "Issue Unit Cost"),
    ("price", "Price"),
    ("location", "Location"),
)

# Feed columns and their header labels; the packaging string spans five
# fields, the last four with blank labels.
FEED_FIELDS = (
    ("charge_code", "Charge Code "),
    ("department_number", " Department Number"),
    ("item_number", "Item Number"),
    ("item_description", "Item Description"),
    ("hcpcs", "HCPCS"),
    ("ub_revenue_code", "UB/RevenueCode"),
    ("subsystem_number", "Subsystem Number"),
    ("facility_name", "Facility Name"),
    ("vendor_name", "Vendor Name"),
    ("vendor_code", "Vendor Code"),
    ("vendor_catalog_number", "Vendor Catalog Number"),
    ("manufacturer_code", "Manufacturer Code"),
    ("manufacturer_catalog_number", "Manufacturer Catalog Number"),
    ("purchasing_unit", "Purchasing Unit of Measure"),
    ("pack_unit_3", "Packaging String"),
    ("pack_qty_2", ""),
    ("pack_unit_2", ""),
    ("pack_qty_1", ""),
    ("pack_unit_1", ""),
    ("issue_unit", "Issue Unit"),
    ("issue_unit_cost", "Issue Unit Cost"),
    ("price", "Price"),
)


def _billing_field(c: Column) -> Column:
    return strip_invalid_xml(clean_text(c))


def billing_extract(t: Catalog, scope: Scope = DEFAULT_SCOPE, report: DataFrame | None = None) -> DataFrame:
    """The billing layout with every field cleaned to text, in export order."""
    r = charge_report_billing(t, scope) if report is None else report
    f = {
        "charge_code": _billing_field(F.col("pat_chrg_no")),
        "item_number": _billing_field(F.col("item_no")),
        "item_description": _billing_field(F.col("item_desc")),
        "vendor_name": _billing_field(F.col("vend_name")),
        "vendor_catalog_number": _billing_field(F.col("vend_ctlg_no")),
        "manufacturer_name": _billing_field(F.col("mfr_name")),
        "manufacturer_catalog_number": first_line(_billing_field(F.col("mfr_ctlg_no"))),
        "issue_unit": unit_abbreviation(_billing_field(F.col("um_cd"))),
        "issue_unit_cost": _billing_field(six_digit_text("price")),
        "price": _billing_field(six_digit_text("pat_chrg_price")),
        "location": _billing_field(F.col("loc_name")),
    }
    return r.select(*[f[name].alias(name) for name, _ in BILLING_FIELDS])


def supply_feed(
    t: Catalog, scope: Scope = DEFAULT_SCOPE, facility: str = "MAIN", report: DataFrame | None = None
) -> DataFrame:
    """The 22-field supply feed, one row per full charge-report row."""
    r = charge_report(t, scope) if report is None else report
    T = clean_text

    def U(c: str) -> Column:
        return unit_abbreviation(T(F.col(c)))

    def N(c: str) -> Column:
        return T(six_digit_text(c))

    def Fl(c: str) -> Column:
        return first_line(T(F.col(c)))

    f = {
        "charge_code": T(F.col("pat_chrg_no")),
        "department_number": department_number(T(F.col("pat_chrg_no"))),
        "item_number": T(F.col("item_no")),
        "item_description": T(F.col("item_desc")),
        "hcpcs": T(hcpcs_code("pat_chrg_no")),
        "ub_revenue_code": F.lit(""),
        "subsystem_number": F.lit(""),
        "facility_name": F.lit(facility),
        "vendor_name": T(F.col("vend_name")),
        "vendor_code": T(F.col("vend_code")),
        "vendor_catalog_number": Fl("vend_ctlg_no"),
        "manufacturer_code": T(F.col("mfr_no")),
        "manufacturer_catalog_number": Fl("mfr_ctlg_no"),
        "purchasing_unit": U("order_um_cd"),
        "pack_unit_3": U("um_cd3"),
        "pack_qty_2": N("to_qty2"),
        "pack_unit_2": U("um_cd2"),
        "pack_qty_1": N("to_qty1"),
        "pack_unit_1": U("um_cd1"),
        "issue_unit": U("um_cd"),
        "issue_unit_cost": N("price"),
        "price": N("pat_chrg_price"),
    }
    return r.select(*[feed_safe(f[name]).alias(name) for name, _ in FEED_FIELDS])


def run_stamp(run_date: dt.date | str) -> Column:
    """The run date as yyyymmdd."""
    return F.date_format(F.to_date(F.lit(str(run_date))), "yyyyMMdd")


def reporting_month(run_date: dt.date | str, offset: int = -1) -> Column:
    """English name of the month being reported: the month before the run by default."""
    return F.date_format(F.add_months(F.to_date(F.lit(str(run_date))), offset), "MMMM")


def run_summary(exported: DataFrame, run_date: dt.date | str = "2026-12-01") -> DataFrame:
    """One row: run stamp, reporting month, exported rows and whether the export is empty."""
    return exported.agg(F.count(F.lit(1)).alias("exported_rows")).select(
        run_stamp(run_date).alias("run_stamp"),
        reporting_month(run_date).alias("reporting_month"),
        "exported_rows",
        (F.col("exported_rows") == 0).alias("is_empty"),
    )
