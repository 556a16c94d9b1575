"""Quarantine of stock rows that the location catalog loses, with the first reason each fails.

Every check is an existence flag from a left join against a deduplicated
key table, so the stock rows keep their multiplicity (repeats stay) and no
join multiplies them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplycat.operators.links import left_join_links
from supplycat.functions.text import has_text
from supplycat.operators.stock import ROUTE_ASSIGNED, ROUTE_DROPPED
from supplycat.plans.location_catalog import scoped_stock
from supplycat.scope import DEFAULT_SCOPE, Scope
from supplycat.sources.tables import Catalog

REASONS = (
    "route_dropped", "no_item", "not_imported", "no_mfr", "no_sub_acct", "no_link", "no_vendor",
    "no_package", "no_charge_code",
)


def dropped_stock_rows(t: Catalog, scope: Scope = DEFAULT_SCOPE, stock: DataFrame | None = None) -> DataFrame:
    """In-scope stock rows with no location-catalog row, each with the first failing reason."""
    s = scoped_stock(t, scope, stock)
    mfr_keys = t.mfr.select("mfr_id", "mfr_idb").distinct().withColumn("_mfr", F.lit(True))
    items = (
        t.item.join(mfr_keys, ["mfr_id", "mfr_idb"], "left")
        .groupBy("item_id", "item_idb")
        .agg(
            F.lit(True).alias("_item"),
            F.max(F.coalesce(F.col("import_status"), F.lit(0)) == 0).alias("_imported"),
            F.max(F.coalesce(F.col("_mfr"), F.lit(False))).alias("_has_mfr"),
        )
    )
    subs = t.sub_acct.select("sub_acct_id", "sub_acct_idb").distinct().withColumn("_sub", F.lit(True))
    vend_keys = t.vend.select("vend_id", "vend_idb").distinct().withColumn("_vend", F.lit(True))
    primary = (
        t.item_vend.where(F.col("seq_no") == 1)
        .join(vend_keys, ["vend_id", "vend_idb"], "left")
        .withColumn("_vend", F.coalesce("_vend", F.lit(False)))
    )
    # Assigned rows: the row's own link, when it is a primary link of the item in the location's corporation.
    own_link = primary.select(
        "item_vend_id", "item_vend_idb", F.col("item_id").alias("_li"), F.col("item_idb").alias("_lib"),
        F.col("corp_id").alias("_lc"), F.col("corp_idb").alias("_lcb"), F.col("_vend").alias("_own_vend"),
    )
    pkg = t.item_vend_pkg.select("item_vend_id", "item_vend_idb", "um_cd").distinct().withColumn("_pkg", F.lit(True))
    # Unassigned rows: any primary link of the item in the location's corporation.
    any_link = primary.groupBy(
        F.col("item_id").alias("item_id"), F.col("item_idb").alias("item_idb"),
        F.col("corp_id").alias("loc_corp_id"), F.col("corp_idb").alias("loc_corp_idb"),
    ).agg(F.lit(True).alias("_any_link"), F.max("_vend").alias("_any_vend"))

    known = left_join_links(s.join(items, ["item_id", "item_idb"], "left"), subs, ["sub_acct_id", "sub_acct_idb"])
    linked = left_join_links(known, own_link, ["item_vend_id", "item_vend_idb"])
    rows = (
        left_join_links(linked, pkg, ["item_vend_id", "item_vend_idb", "um_cd"])
        .join(any_link, ["item_id", "item_idb", "loc_corp_id", "loc_corp_idb"], "left")
    )
    own_ok = (
        F.col("_li").isNotNull() & (F.col("_li") == F.col("item_id")) & (F.col("_lib") == F.col("item_idb"))
        & (F.col("_lc") == F.col("loc_corp_id")) & (F.col("_lcb") == F.col("loc_corp_idb"))
    )
    assigned = F.col("route") == ROUTE_ASSIGNED
    link_ok = F.when(assigned, own_ok).otherwise(F.coalesce(F.col("_any_link"), F.lit(False)))
    vend_ok = F.when(assigned, F.coalesce(F.col("_own_vend"), F.lit(False))).otherwise(
        F.coalesce(F.col("_any_vend"), F.lit(False))
    )
    pkg_ok = F.when(assigned, F.coalesce(F.col("_pkg"), F.lit(False))).otherwise(F.lit(True))
    reason = (
        F.when(F.col("route") == ROUTE_DROPPED, F.lit("route_dropped"))
        .when(F.col("_item").isNull(), F.lit("no_item"))
        .when(~F.col("_imported"), F.lit("not_imported"))
        .when(~F.col("_has_mfr"), F.lit("no_mfr"))
        .when(F.col("_sub").isNull(), F.lit("no_sub_acct"))
        .when(~link_ok, F.lit("no_link"))
        .when(~vend_ok, F.lit("no_vendor"))
        .when(~pkg_ok, F.lit("no_package"))
        .when(~has_text("pat_chrg_no"), F.lit("no_charge_code"))
    )
    return rows.select(
        "loc_id", "loc_idb", "item_id", "item_idb", "item_vend_id", "stat", "um_cd", "upd_ts", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def quarantine_counts(dropped: DataFrame) -> DataFrame:
    """Quarantined rows per reason, for the run record."""
    return dropped.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
