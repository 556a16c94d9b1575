"""Location catalog: chargeable stock per location with vendor, cost and price.

Stock rows of the chosen locations and statuses take one of two routes:

* assigned (status 1, or 2 with a vendor link): the row's own link must be a
  primary (``seq_no = 1``) link of the same item in the location's
  corporation; it needs a package in the issue unit, whose catalog number is
  reported, and its cost comes from ``layer_price``;
* unassigned (status 2 or 3 without a link): every primary link of the item
  in the location's corporation gives a row, with cost 0 and no catalog number;
* any other row is dropped.

Both routes need the item (imported, status 0 or NULL), its manufacturer and
the ledger account. Rows that fail an inner join drop silently, repeats stay,
and the last step keeps rows whose charge code has text.

Small fixed dimensions (locations, vendors, manufacturers, ledger accounts)
are left to Spark's size-checked broadcast; the growing tables meet in
shuffled joins on their own keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplycat.functions.text import has_text
from supplycat.operators.bins import BIN_LOCATIONS_SQL, bin_locations
from supplycat.operators.filters import imported_filter, location_filter, status_filter, where_all, corp_filter
from supplycat.operators.stock import ROUTE_ASSIGNED, ROUTE_DROPPED, route
from supplycat.scope import DEFAULT_SCOPE, Scope
from supplycat.sources.staging import with_tenant
from supplycat.sources.tables import Catalog

SUMMARY_COLUMNS = (
    "item_no", "item_desc", "um_cd", "mfr_name", "price", "sloc_stat", "vend_name",
    "vend_ctlg_no", "pat_chrg_no", "pat_chrg_price", "loc_name",
)

DETAIL_COLUMNS = (
    "item_id", "item_idb", "item_no", "item_desc", "corp_id", "corp_idb", "loc_id", "loc_idb",
    "comdty_cd", "hazard_cd", "um_cd", "qty", "mfr_name", "item_ctlg_no", "loc_name", "price",
    "bin_type", "bin_location_one", "bin_location_two", "bin_location_three", "sloc_stat", "loc_type",
    "vend_name", "vend_ctlg_no", "pat_chrg_no", "pat_chrg_price", "latex_ind", "reusable",
    "consignment", "gl_no", "ndc", "generic_cd", "therapeutic_cd", "generic_stat",
)


def scoped_locations(t: Catalog, scope: Scope) -> DataFrame:
    scope = with_tenant(t, scope)
    return where_all(
        t.loc,
        corp_filter(scope.corp_ids, scope.tenant),
        location_filter(scope.loc_ids, scope.tenant),
    ).select(
        "loc_id", "loc_idb", F.col("corp_id").alias("loc_corp_id"), F.col("corp_idb").alias("loc_corp_idb"),
        F.col("name").alias("loc_name"), "loc_type",
    )


def scoped_stock(t: Catalog, scope: Scope, stock: DataFrame | None = None) -> DataFrame:
    """Stock rows of the scope's locations and statuses, with their location's corporation and route."""
    s = t.sloc_item if stock is None else stock
    s = where_all(s, status_filter("stat", scope.stock_statuses))
    return s.join(scoped_locations(t, scope), ["loc_id", "loc_idb"]).withColumn("route", route())


def _items(t: Catalog) -> DataFrame:
    return t.item.where(imported_filter(allow_null=True)).select(
        "item_id", "item_idb", "item_no", F.col("descr").alias("item_desc"), F.col("ctlg_no").alias("item_ctlg_no"),
        "comdty_cd", "hazard_cd", "mfr_id", "mfr_idb", "latex_ind", "ndc", "generic_cd", "therapeutic_cd",
        "generic_stat",
    )


def _primary_links(t: Catalog) -> DataFrame:
    return t.item_vend.where(F.col("seq_no") == 1).select(
        "item_vend_id", "item_vend_idb", F.col("item_id").alias("iv_item_id"), F.col("item_idb").alias("iv_item_idb"),
        "vend_id", "vend_idb", F.col("corp_id").alias("iv_corp_id"), F.col("corp_idb").alias("iv_corp_idb"),
    )


def _vendors(t: Catalog) -> DataFrame:
    return t.vend.select("vend_id", "vend_idb", F.col("name").alias("vend_name"))


def catalog_rows(t: Catalog, scope: Scope = DEFAULT_SCOPE, stock: DataFrame | None = None) -> DataFrame:
    """Every scoped stock row that survives the joins, before the charge-code filter, without bins.

    Both routes need a primary link of the same item in the location's
    corporation, so one join on (item, corporation) serves both: an assigned
    row then keeps only its own link, an unassigned row keeps every such
    link. Packages and cost join only for assigned rows (the join condition
    carries the route, so unassigned rows are never multiplied by packages).
    The stock is scanned and joined to items once for both routes.
    """
    s = scoped_stock(t, scope, stock).where(F.col("route") != ROUTE_DROPPED)
    mfr = t.mfr.select("mfr_id", "mfr_idb", F.col("name").alias("mfr_name"))
    sub = t.sub_acct.select("sub_acct_id", "sub_acct_idb", F.col("acct_fmt").alias("gl_no"))
    links = _primary_links(t)
    vend = _vendors(t)
    rows = (
        s.join(_items(t), ["item_id", "item_idb"])
        .join(mfr, ["mfr_id", "mfr_idb"])
        .join(sub, ["sub_acct_id", "sub_acct_idb"])
    )
    assigned = F.col("route") == ROUTE_ASSIGNED
    rows = rows.join(
        links,
        (rows["item_id"] == links["iv_item_id"])
        & (rows["item_idb"] == links["iv_item_idb"])
        & (rows["loc_corp_id"] == links["iv_corp_id"])
        & (rows["loc_corp_idb"] == links["iv_corp_idb"]),
    ).where(
        ~assigned
        | ((rows["item_vend_id"] == links["item_vend_id"]) & (rows["item_vend_idb"] == links["item_vend_idb"]))
    ).select(
        *[rows[c] for c in rows.columns],
        links["item_vend_id"].alias("link_id"), links["item_vend_idb"].alias("link_idb"), "vend_id", "vend_idb",
    ).join(vend, ["vend_id", "vend_idb"])
    pkg = t.item_vend_pkg.select(
        F.col("item_vend_id").alias("pkg_link_id"), F.col("item_vend_idb").alias("pkg_link_idb"),
        F.col("um_cd").alias("pkg_um_cd"), F.col("ctlg_no").alias("pkg_ctlg_no"),
    )
    rows = rows.join(
        pkg,
        assigned
        & (rows["link_id"] == pkg["pkg_link_id"])
        & (rows["link_idb"] == pkg["pkg_link_idb"])
        & (rows["um_cd"] == pkg["pkg_um_cd"]),
        "left",
    ).where(~assigned | F.col("pkg_um_cd").isNotNull())
    cost = t.layer_price.select("loc_id", "item_id", F.col("price").alias("cost"))
    rows = rows.join(cost, ["loc_id", "item_id"], "left")
    price = F.when(assigned, F.col("cost")).otherwise(F.lit(0.0))
    vend_ctlg_no = F.when(assigned, F.col("pkg_ctlg_no"))
    return rows.select(
        "item_id", "item_idb", "item_no", "item_desc", F.col("loc_corp_id").alias("corp_id"),
        F.col("loc_corp_idb").alias("corp_idb"), "loc_id", "loc_idb", "comdty_cd", "hazard_cd", "um_cd", "qty",
        "mfr_name", "item_ctlg_no", "loc_name", price.alias("price"), F.col("stat").alias("sloc_stat"), "loc_type",
        "vend_name", vend_ctlg_no.alias("vend_ctlg_no"), "pat_chrg_no", "pat_chrg_price", "latex_ind",
        F.col("reuse_ind").alias("reusable"), F.col("consign_ind").alias("consignment"), "gl_no", "ndc",
        "generic_cd", "therapeutic_cd", "generic_stat",
    )


def location_catalog(t: Catalog, scope: Scope = DEFAULT_SCOPE, stock: DataFrame | None = None) -> DataFrame:
    """Chargeable stock per location, 11 columns; rows repeat as their joins match."""
    rows = catalog_rows(t, scope, stock).where(has_text("pat_chrg_no"))
    return rows.select(*SUMMARY_COLUMNS)


def attach_bins(rows: DataFrame, bins: DataFrame) -> DataFrame:
    """Add each stocked pair's shelf positions; a pair without bins keeps NULLs and no row is added."""
    return rows.join(bin_locations(bins), ["loc_id", "loc_idb", "item_id", "item_idb"], "left")


def location_detail(t: Catalog, scope: Scope = DEFAULT_SCOPE, stock: DataFrame | None = None) -> DataFrame:
    """All joined stock rows before the charge-code filter, with shelf bins (NULL when none)."""
    return attach_bins(catalog_rows(t, scope, stock), t.sloc_item_bin).select(*DETAIL_COLUMNS)


# Reference SQL (DuckDB) for the location catalog with the default scope, used by the tests.
def catalog_rows_sql(stock: str = "sloc_item") -> str:
    return f"""
WITH s AS (
  SELECT s.*, l.corp_id AS loc_corp_id, l.corp_idb AS loc_corp_idb, l.name AS loc_name, l.loc_type
  FROM {stock} s JOIN loc l ON s.loc_id = l.loc_id AND s.loc_idb = l.loc_idb
  WHERE l.corp_id IN (1000) AND l.corp_idb = 1 AND l.loc_id IN (100, 101, 102, 103, 104, 105, 106)
    AND l.loc_idb = 1 AND s.stat IN (1, 2)),
b AS (
  SELECT s.*, i.item_no, i.descr AS item_desc, i.ctlg_no AS item_ctlg_no, i.comdty_cd, i.hazard_cd, i.latex_ind,
         i.ndc, i.generic_cd, i.therapeutic_cd, i.generic_stat, m.name AS mfr_name, a.acct_fmt AS gl_no
  FROM s JOIN item i ON i.item_id = s.item_id AND i.item_idb = s.item_idb AND coalesce(i.import_status, 0) = 0
  JOIN mfr m ON m.mfr_id = i.mfr_id AND m.mfr_idb = i.mfr_idb
  JOIN sub_acct a ON a.sub_acct_id = s.sub_acct_id AND a.sub_acct_idb = s.sub_acct_idb),
asg AS (
  SELECT b.*, lp.price, v.name AS vend_name, p.ctlg_no AS vend_ctlg_no
  FROM b JOIN item_vend iv ON iv.item_vend_id = b.item_vend_id AND iv.item_vend_idb = b.item_vend_idb
    AND iv.item_id = b.item_id AND iv.item_idb = b.item_idb AND iv.seq_no = 1
    AND iv.corp_id = b.loc_corp_id AND iv.corp_idb = b.loc_corp_idb
  JOIN vend v ON v.vend_id = iv.vend_id AND v.vend_idb = iv.vend_idb
  JOIN item_vend_pkg p ON p.item_vend_id = iv.item_vend_id AND p.item_vend_idb = iv.item_vend_idb AND p.um_cd = b.um_cd
  LEFT JOIN layer_price lp ON lp.loc_id = b.loc_id AND lp.item_id = b.item_id
  WHERE b.stat = 1 OR (b.stat = 2 AND b.item_vend_id IS NOT NULL)),
una AS (
  SELECT b.*, 0.0::DOUBLE AS price, v.name AS vend_name, NULL::VARCHAR AS vend_ctlg_no
  FROM b JOIN item_vend iv ON iv.item_id = b.item_id AND iv.item_idb = b.item_idb AND iv.seq_no = 1
    AND iv.corp_id = b.loc_corp_id AND iv.corp_idb = b.loc_corp_idb
  JOIN vend v ON v.vend_id = iv.vend_id AND v.vend_idb = iv.vend_idb
  WHERE b.stat IN (2, 3) AND b.item_vend_id IS NULL)
SELECT * FROM asg UNION ALL BY NAME SELECT * FROM una
"""


def location_catalog_sql(stock: str = "sloc_item") -> str:
    return f"""
SELECT item_no, item_desc, um_cd, mfr_name, price, stat AS sloc_stat, vend_name, vend_ctlg_no, pat_chrg_no,
       pat_chrg_price, loc_name
FROM ({catalog_rows_sql(stock)}) WHERE length(rtrim(pat_chrg_no, ' ')) > 0
"""


LOCATION_CATALOG_SQL = location_catalog_sql()

LOCATION_DETAIL_SQL = f"""
WITH r AS ({catalog_rows_sql()}),
bins AS ({BIN_LOCATIONS_SQL})
SELECT r.item_id, r.item_idb, r.item_no, r.item_desc, r.loc_corp_id AS corp_id, r.loc_corp_idb AS corp_idb, r.loc_id,
  r.loc_idb, r.comdty_cd, r.hazard_cd, r.um_cd, r.qty, r.mfr_name, r.item_ctlg_no, r.loc_name, r.price, bins.bin_type,
  bins.bin_location_one, bins.bin_location_two, bins.bin_location_three, r.stat AS sloc_stat, r.loc_type,
  r.vend_name, r.vend_ctlg_no, r.pat_chrg_no, r.pat_chrg_price, r.latex_ind, r.reuse_ind AS reusable,
  r.consign_ind AS consignment, r.gl_no, r.ndc, r.generic_cd, r.therapeutic_cd, r.generic_stat
FROM r LEFT JOIN bins ON bins.loc_id = r.loc_id AND bins.loc_idb = r.loc_idb AND bins.item_id = r.item_id
  AND bins.item_idb = r.item_idb
"""
