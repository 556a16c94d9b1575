"""Item master: each item's primary vendor, catalog numbers, order unit and packaging levels.

Candidates are imported items (``import_status = 0``) of the listed
statuses, joined to their primary (``seq_no = 1``) vendor link in the
listed corporations of the tenant, the link's vendor, every package of the
link, the corporate charge account for the item and the link's
corporation, and the manufacturer; all joins are inner. Each candidate then
takes the packaging hierarchy rows of its link whose base unit is the
package's unit, so a package that is not a base unit drops out, and a link
with tied pack sizes or several base units yields several rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplycat.operators.filters import chargeable_filter, corp_filter, imported_filter, status_filter, where_all
from supplycat.operators.packaging import PACKAGING_HIERARCHY_SQL, packaging_hierarchy
from supplycat.scope import DEFAULT_SCOPE, Scope
from supplycat.sources.staging import with_tenant
from supplycat.sources.tables import Catalog

SUMMARY_COLUMNS = (
    "item_no", "item_descr", "name", "vend_id", "vend_ctlg_no", "mfr_ctlg_no", "mfr_name", "mfr_id",
    "order_um_cd", "um_cd1", "to_qty1", "um_cd2", "to_qty2", "um_cd3",
)

DETAIL_COLUMNS = (
    "item_id", "item_idb", "item_no", "item_descr", "latex_ind", "item_vend_id", "item_vend_idb", "corp_id",
    "corp_idb", "name", "vend_id", "vend_idb", "vend_ctlg_no", "mfr_ctlg_no", "comdty_cd", "harzd_cd",
    "mfr_name", "mfr_id", "mfr_idb", "order_um_cd", "item_stat", "contract_id", "pat_chrg_no", "ndc",
    "generic_cd", "therapeutic_cd", "generic_stat", "pat_chrg_price", "um_cd1", "to_qty1", "um_cd2",
    "to_qty2", "um_cd3",
)


def item_candidates(t: Catalog, scope: Scope = DEFAULT_SCOPE, hierarchy: DataFrame | None = None) -> DataFrame:
    """Every item-vendor-package-corporation candidate joined to its packaging levels."""
    scope = with_tenant(t, scope)
    item = where_all(t.item, imported_filter(), status_filter("stat", scope.item_statuses)).select(
        "item_id", "item_idb", "item_no", F.col("descr").alias("item_descr"), "latex_ind",
        F.col("ctlg_no").alias("mfr_ctlg_no"), "comdty_cd", F.col("hazard_cd").alias("harzd_cd"), "mfr_id",
        "mfr_idb", F.col("stat").alias("item_stat"), "ndc", "generic_cd", "therapeutic_cd", "generic_stat",
    )
    links = where_all(
        t.item_vend, F.col("seq_no") == 1, corp_filter(scope.corp_ids, scope.tenant)
    ).select("item_vend_id", "item_vend_idb", "item_id", "item_idb", "vend_id", "vend_idb", "corp_id", "corp_idb",
             "contract_id", "order_um_cd")
    vend = t.vend.select("vend_id", "vend_idb", "name")
    pkg = t.item_vend_pkg.select("item_vend_id", "item_vend_idb", F.col("um_cd").alias("um_cd1"),
                                 F.col("ctlg_no").alias("vend_ctlg_no"))
    acct = where_all(
        t.item_corp_acct, chargeable_filter("pat_chrg_no", scope.chargeable)
    ).select("item_id", "item_idb", "corp_id", "corp_idb", "pat_chrg_no", "pat_chrg_price")
    mfr = t.mfr.select("mfr_id", "mfr_idb", F.col("name").alias("mfr_name"))
    h = packaging_hierarchy(t.item_vend_pkg_factor) if hierarchy is None else hierarchy
    return (
        item.join(links, ["item_id", "item_idb"])
        .join(vend, ["vend_id", "vend_idb"])
        .join(acct, ["item_id", "item_idb", "corp_id", "corp_idb"])
        .join(mfr, ["mfr_id", "mfr_idb"])
        .join(pkg, ["item_vend_id", "item_vend_idb"])
        .join(h, ["item_vend_id", "item_vend_idb", "um_cd1"])
    )


def item_master_summary(t: Catalog, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Distinct 14-column item catalog rows (text compared exactly, NULLs equal)."""
    return item_candidates(t, scope).select(*SUMMARY_COLUMNS).distinct()


def item_master_chargeable(t: Catalog, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Item catalog of items whose corporate account carries a charge code."""
    return item_master_summary(t, scope.with_(chargeable="Y"))


def uncharged_items(t: Catalog, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Item catalog of items whose corporate charge code is NULL or blank."""
    return item_master_summary(t, scope.with_(chargeable="N"))


def item_detail(t: Catalog, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Distinct wide item catalog rows with identifiers, codes, charge code and price."""
    return item_candidates(t, scope).select(*DETAIL_COLUMNS).distinct()


def level_catalog_numbers(df: DataFrame, packages: DataFrame) -> DataFrame:
    """Add ``ctlg1``-``ctlg3``: the vendor catalog number of each packaging level's unit.

    Packages match on the link id and unit only, any tenant, so packages sent
    twice multiply rows; a level without a unit gets NULL.
    """
    pkg = packages.select("item_vend_id", "um_cd", "ctlg_no")
    out = df
    for k in (1, 2, 3):
        p = pkg.select(F.col("item_vend_id").alias(f"_iv{k}"), F.col("um_cd").alias(f"_um{k}"),
                       F.col("ctlg_no").alias(f"ctlg{k}"))
        out = out.join(
            p, (out["item_vend_id"] == p[f"_iv{k}"]) & (out[f"um_cd{k}"] == p[f"_um{k}"]), "left"
        ).drop(f"_iv{k}", f"_um{k}")
    return out


def hide_prices(df: DataFrame) -> DataFrame:
    """Item detail columns followed by empty package-price slots beside each level's catalog number."""
    money = "decimal(19,4)"
    return df.select(
        *DETAIL_COLUMNS,
        F.lit(None).cast(money).alias("p1"), "ctlg1",
        F.lit(None).cast(money).alias("p2"), "ctlg2",
        F.lit(None).cast(money).alias("p3"), "ctlg3",
    )


def item_master_hidden_prices(t: Catalog, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Item detail plus each packaging level's vendor catalog number and empty price slots."""
    return hide_prices(level_catalog_numbers(item_detail(t, scope), t.item_vend_pkg))


# Reference SQL (DuckDB) for the item master with the default scope, used by the tests.
def item_candidates_sql(charge: str = "") -> str:
    return f"""
WITH hier AS ({PACKAGING_HIERARCHY_SQL})
SELECT i.item_id, i.item_idb, i.item_no, i.descr AS item_descr, i.latex_ind, iv.item_vend_id, iv.item_vend_idb,
  iv.corp_id, iv.corp_idb, v.name, v.vend_id, v.vend_idb, p.ctlg_no AS vend_ctlg_no, i.ctlg_no AS mfr_ctlg_no,
  i.comdty_cd, i.hazard_cd AS harzd_cd, m.name AS mfr_name, m.mfr_id, m.mfr_idb, iv.order_um_cd,
  i.stat AS item_stat, iv.contract_id, a.pat_chrg_no, i.ndc, i.generic_cd, i.therapeutic_cd, i.generic_stat,
  a.pat_chrg_price, h.um_cd1, h.to_qty1, h.um_cd2, h.to_qty2, h.um_cd3
FROM item i
JOIN item_vend iv ON iv.item_id = i.item_id AND iv.item_idb = i.item_idb AND iv.seq_no = 1
  AND iv.corp_id IN (1000) AND iv.corp_idb = 1
JOIN vend v ON v.vend_id = iv.vend_id AND v.vend_idb = iv.vend_idb
JOIN item_vend_pkg p ON p.item_vend_id = iv.item_vend_id AND p.item_vend_idb = iv.item_vend_idb
JOIN item_corp_acct a ON a.item_id = i.item_id AND a.item_idb = i.item_idb AND a.corp_id = iv.corp_id
  AND a.corp_idb = iv.corp_idb
JOIN mfr m ON m.mfr_id = i.mfr_id AND m.mfr_idb = i.mfr_idb
JOIN hier h ON h.item_vend_id = iv.item_vend_id AND h.item_vend_idb = iv.item_vend_idb AND h.um_cd1 = p.um_cd
WHERE i.import_status = 0 AND i.stat IN (1, 2) {charge}
"""


_SUMMARY_SQL_COLUMNS = ", ".join(SUMMARY_COLUMNS)
_DETAIL_SQL_COLUMNS = ", ".join(DETAIL_COLUMNS)
ITEM_MASTER_SUMMARY_SQL = f"SELECT DISTINCT {_SUMMARY_SQL_COLUMNS} FROM ({item_candidates_sql()})"
ITEM_MASTER_CHARGEABLE_SQL = (
    f"SELECT DISTINCT {_SUMMARY_SQL_COLUMNS} FROM "
    f"({item_candidates_sql(chr(10) + '  AND length(rtrim(a.pat_chrg_no, chr(32))) > 0')})"
)
UNCHARGED_ITEMS_SQL = (
    f"SELECT DISTINCT {_SUMMARY_SQL_COLUMNS} FROM "
    f"({item_candidates_sql(chr(10) + '  AND (a.pat_chrg_no IS NULL OR length(rtrim(a.pat_chrg_no, chr(32))) = 0)')})"
)
ITEM_DETAIL_SQL = f"SELECT DISTINCT {_DETAIL_SQL_COLUMNS} FROM ({item_candidates_sql()})"
ITEM_MASTER_HIDDEN_PRICES_SQL = f"""
SELECT d.*, NULL::DECIMAL(19,4) AS p1, k1.ctlg_no AS ctlg1, NULL::DECIMAL(19,4) AS p2, k2.ctlg_no AS ctlg2,
  NULL::DECIMAL(19,4) AS p3, k3.ctlg_no AS ctlg3
FROM ({ITEM_DETAIL_SQL}) d
LEFT JOIN item_vend_pkg k1 ON k1.item_vend_id = d.item_vend_id AND k1.um_cd = d.um_cd1
LEFT JOIN item_vend_pkg k2 ON k2.item_vend_id = d.item_vend_id AND k2.um_cd = d.um_cd2
LEFT JOIN item_vend_pkg k3 ON k3.item_vend_id = d.item_vend_id AND k3.um_cd = d.um_cd3
"""
