"""Charge reports: the location catalog joined to the item master and the name dimensions.

Each location-catalog row takes the item-master rows with the same item
number (left join), and every manufacturer and vendor row, of any tenant,
whose name matches its manufacturer and vendor name (inner joins). Names
and numbers match after removing trailing blanks and ignoring case; NULL
matches nothing. Shared names and numbers multiply rows and nothing is
deduplicated, exactly like the monthly report. The manufacturer and vendor
lists are small fixed tables; Spark broadcasts them after its size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplycat.functions.text import match_key
from supplycat.plans.item_master import ITEM_MASTER_SUMMARY_SQL, item_master_summary
from supplycat.plans.location_catalog import LOCATION_CATALOG_SQL, location_catalog, location_catalog_sql
from supplycat.scope import DEFAULT_SCOPE, Scope
from supplycat.sources.tables import Catalog

FULL_COLUMNS = (
    "pat_chrg_no", "dept_src", "item_no", "item_desc", "hcpcs_src", "vend_name", "vend_code", "vend_ctlg_no",
    "mfr_no", "mfr_name", "mfr_ctlg_no", "order_um_cd", "um_cd3", "to_qty2", "um_cd2", "to_qty1", "um_cd1",
    "um_cd", "price", "pat_chrg_price", "loc_name",
)
LEGACY_COLUMNS = tuple(c for c in FULL_COLUMNS if c not in ("mfr_name", "loc_name"))
BILLING_COLUMNS = (
    "pat_chrg_no", "item_no", "item_desc", "vend_name", "vend_ctlg_no", "mfr_name", "mfr_ctlg_no", "um_cd",
    "price", "pat_chrg_price", "loc_name",
)


def name_dimension(df: DataFrame, *columns, case_sensitive: bool = False) -> DataFrame:
    """A manufacturer or vendor list keyed by its name's match key, with the requested columns."""
    return df.select(match_key("name", case_sensitive).alias("_name_key"), *columns)


def report_rows(
    t: Catalog,
    scope: Scope = DEFAULT_SCOPE,
    stock: DataFrame | None = None,
    case_sensitive: bool = False,
    location: DataFrame | None = None,
    items: DataFrame | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """All columns of the joined report before a layout is chosen; ``keep`` carries extra location columns."""
    loc_rows = location_catalog(t, scope, stock) if location is None else location
    item_rows = item_master_summary(t, scope) if items is None else items
    L = loc_rows.withColumn("_item_key", match_key("item_no", case_sensitive)).withColumn(
        "_mfr_key", match_key("mfr_name", case_sensitive)
    ).withColumn("_vend_key", match_key("vend_name", case_sensitive))
    I = item_rows.select(
        match_key("item_no", case_sensitive).alias("_item_key"), "mfr_ctlg_no", "order_um_cd", "um_cd1", "to_qty1",
        "um_cd2", "to_qty2", "um_cd3",
    )
    M = name_dimension(t.mfr, "mfr_no", F.col("name").alias("mfr_name_dim"), case_sensitive=case_sensitive)
    M = M.withColumnRenamed("_name_key", "_mfr_key")
    V = name_dimension(t.vend, "vend_code", case_sensitive=case_sensitive).withColumnRenamed("_name_key", "_vend_key")
    joined = (
        L.join(I, "_item_key", "left")
        .join(M, "_mfr_key")
        .join(V, "_vend_key")
    )
    return joined.select(
        *keep, "pat_chrg_no", F.col("pat_chrg_no").alias("dept_src"), "item_no", "item_desc",
        F.col("pat_chrg_no").alias("hcpcs_src"), "vend_name", "vend_code", "vend_ctlg_no", "mfr_no",
        F.col("mfr_name_dim").alias("mfr_name"), "mfr_ctlg_no", "order_um_cd", "um_cd3", "to_qty2", "um_cd2",
        "to_qty1", "um_cd1", "um_cd", "price", "pat_chrg_price", "loc_name",
    )


def charge_report(t: Catalog, scope: Scope = DEFAULT_SCOPE, stock: DataFrame | None = None) -> DataFrame:
    """Monthly charge report, 21 columns."""
    return report_rows(t, scope, stock).select(*FULL_COLUMNS)


def charge_report_legacy(t: Catalog, scope: Scope = DEFAULT_SCOPE, stock: DataFrame | None = None) -> DataFrame:
    """The older 19-column layout: the full report without manufacturer name and location."""
    return report_rows(t, scope, stock).select(*LEGACY_COLUMNS)


def charge_report_billing(t: Catalog, scope: Scope = DEFAULT_SCOPE, stock: DataFrame | None = None) -> DataFrame:
    """The 11-column billing layout, before cleaning."""
    return report_rows(t, scope, stock).select(*BILLING_COLUMNS)


def report_fanout(t: Catalog, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Histogram of how many report rows each location-catalog row becomes (0: lost).

    Counts matches per key on each side instead of joining rows, so a shared
    name with many rows costs one count, not a fan-out.
    """
    L = location_catalog(t, scope)
    I = item_master_summary(t, scope).groupBy(match_key("item_no").alias("k")).agg(F.count(F.lit(1)).alias("ni"))
    M = t.mfr.groupBy(match_key("name").alias("k")).agg(F.count(F.lit(1)).alias("nm"))
    V = t.vend.groupBy(match_key("name").alias("k")).agg(F.count(F.lit(1)).alias("nv"))
    rows = (
        L.select(match_key("item_no").alias("ki"), match_key("mfr_name").alias("km"),
                 match_key("vend_name").alias("kv"))
        .join(I, F.col("ki") == I["k"], "left").drop("k")
        .join(M, F.col("km") == M["k"], "left").drop("k")
        .join(V, F.col("kv") == V["k"], "left").drop("k")
    )
    fanout = (
        F.greatest(F.coalesce("ni", F.lit(0)), F.lit(1)) * F.coalesce("nm", F.lit(0)) * F.coalesce("nv", F.lit(0))
    ).cast("bigint")
    return (
        rows.groupBy(fanout.alias("fanout"))
        .agg(F.count(F.lit(1)).alias("catalog_rows"))
        .select("fanout", "catalog_rows", (F.col("catalog_rows") * F.col("fanout")).alias("report_rows"))
    )


# Reference SQL (DuckDB) for the reports with the default scope, used by the tests.
def _key(c: str) -> str:
    return f"lower(rtrim({c}, ' '))"


def report_sql(stock: str = "sloc_item") -> str:
    return f"""
SELECT L.pat_chrg_no, L.pat_chrg_no AS dept_src, L.item_no, L.item_desc, L.pat_chrg_no AS hcpcs_src, L.vend_name,
  V.vend_code, L.vend_ctlg_no, M.mfr_no, M.name AS mfr_name, I.mfr_ctlg_no, I.order_um_cd, I.um_cd3, I.to_qty2,
  I.um_cd2, I.to_qty1, I.um_cd1, L.um_cd, L.price, L.pat_chrg_price, L.loc_name
FROM ({location_catalog_sql(stock)}) L
LEFT JOIN ({ITEM_MASTER_SUMMARY_SQL}) I ON {_key('I.item_no')} = {_key('L.item_no')}
JOIN mfr M ON {_key('M.name')} = {_key('L.mfr_name')}
JOIN vend V ON {_key('V.name')} = {_key('L.vend_name')}
"""


CHARGE_REPORT_SQL = report_sql()
CHARGE_REPORT_LEGACY_SQL = f"SELECT {', '.join(LEGACY_COLUMNS)} FROM ({CHARGE_REPORT_SQL})"
CHARGE_REPORT_BILLING_SQL = f"SELECT {', '.join(BILLING_COLUMNS)} FROM ({CHARGE_REPORT_SQL})"

REPORT_FANOUT_SQL = f"""
WITH L AS ({LOCATION_CATALOG_SQL}),
I AS (SELECT {_key('item_no')} AS k, count(*) AS n FROM ({ITEM_MASTER_SUMMARY_SQL}) GROUP BY 1),
M AS (SELECT {_key('name')} AS k, count(*) AS n FROM mfr GROUP BY 1),
V AS (SELECT {_key('name')} AS k, count(*) AS n FROM vend GROUP BY 1),
f AS (
  SELECT CAST(greatest(coalesce(I.n, 0), 1) * coalesce(M.n, 0) * coalesce(V.n, 0) AS BIGINT) AS fanout
  FROM L LEFT JOIN I ON I.k = {_key('L.item_no')} LEFT JOIN M ON M.k = {_key('L.mfr_name')}
  LEFT JOIN V ON V.k = {_key('L.vend_name')})
SELECT fanout, count(*) AS catalog_rows, count(*) * fanout AS report_rows FROM f GROUP BY fanout
"""
