"""Stock versions: current stock, stock at an instant, and how the catalog routes each row.

``sloc_item`` is a change extract: a location-item pair may arrive several
times, late, or repeated. The current version of a pair is the row with the
greatest ``upd_ts``; equal times are broken by ``STOCK_TIE_ORDER`` (greatest
wins, NULL lowest, text by code point). Versions equal in every ranked
column but differing in ``item_vend_idb`` or ``sub_acct_idb`` are ordered by
those two as well, so the result never depends on row order.

The winner is a per-pair ``row_number() == 1``, which Spark plans as a
window group limit: it keeps only each pair's best row per task before the
shuffle. A pair holds a handful of versions, so no window partition is ever
large; a storeroom with many pairs spreads over many partitions. (Measured
against a grouped ``max`` over a struct, which needs a sort-based aggregate
on both sides of the shuffle, the window is about a third faster.)
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplycat.schemas import STOCK_COLUMNS, STOCK_KEY, STOCK_TIE_ORDER

ROUTE_ASSIGNED = "assigned"
ROUTE_UNASSIGNED = "unassigned"
ROUTE_DROPPED = "dropped"


def version_order_columns() -> list[str]:
    """Columns in the order that ranks two versions of one pair (greatest wins)."""
    rest = [c for c in STOCK_COLUMNS if c not in STOCK_KEY and c != "upd_ts" and c not in STOCK_TIE_ORDER]
    return ["upd_ts", *STOCK_TIE_ORDER, *rest]


def latest_versions(stock: DataFrame, *marks: str) -> DataFrame:
    """One row per stock pair: its winning version, all columns copied unchanged.

    Columns named in ``marks`` are kept too; of equal versions, the one with the greatest marks wins.
    """
    order = [F.col(c).desc_nulls_last() for c in [*version_order_columns(), *marks]]
    w = Window.partitionBy(*STOCK_KEY).orderBy(*order)
    return (
        stock.select(*STOCK_COLUMNS, *marks)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def as_timestamp(value: str | dt.datetime | Column) -> Column:
    """An instant given as text or datetime, read as UTC when it carries no offset.

    Built from epoch microseconds, so the session time zone never shifts it.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int((value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def stock_current(stock: DataFrame) -> DataFrame:
    """Current stock: the latest version of every location-item pair."""
    return latest_versions(stock)


def stock_as_of(stock: DataFrame, as_of: str | dt.datetime = "2026-07-01 00:00:00") -> DataFrame:
    """Stock in force at ``as_of`` (UTC): the latest version changed at or before it."""
    return latest_versions(stock.where(F.col("upd_ts") <= as_timestamp(as_of)))


def route(stat: Column | None = None, link: Column | None = None) -> Column:
    """How the location catalog treats a stock row.

    assigned: status 1, or status 2 with a vendor link; unassigned: status 2
    or 3 without a link; anything else is dropped.
    """
    stat = F.col("stat") if stat is None else stat
    link = F.col("item_vend_id") if link is None else link
    return (
        F.when((stat == 1) | ((stat == 2) & link.isNotNull()), F.lit(ROUTE_ASSIGNED))
        .when(stat.isin(2, 3) & link.isNull(), F.lit(ROUTE_UNASSIGNED))
        .otherwise(F.lit(ROUTE_DROPPED))
    )


def stock_routing(stock: DataFrame) -> DataFrame:
    """Every stock row (repeats included) with its route."""
    return stock.select(
        "loc_id", "loc_idb", "item_id", "item_idb", "stat", "item_vend_id", "upd_ts", route().alias("route")
    )


# Reference SQL (DuckDB) for the stock versions, used by the tests.
_VERSION_ORDER_SQL = (
    "upd_ts DESC, stat DESC NULLS LAST, qty DESC NULLS LAST, pat_chrg_price DESC NULLS LAST, "
    "item_vend_id DESC NULLS LAST, sub_acct_id DESC NULLS LAST, um_cd DESC NULLS LAST, "
    "pat_chrg_no DESC NULLS LAST, reuse_ind DESC NULLS LAST, consign_ind DESC NULLS LAST, "
    "item_vend_idb DESC NULLS LAST, sub_acct_idb DESC NULLS LAST"
)


def latest_versions_sql(source: str) -> str:
    return (
        "SELECT loc_id, loc_idb, item_id, item_idb, item_vend_id, item_vend_idb, sub_acct_id, sub_acct_idb, "
        "um_cd, qty, stat, pat_chrg_no, pat_chrg_price, reuse_ind, consign_ind, upd_ts FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY loc_id, loc_idb, item_id, item_idb ORDER BY {_VERSION_ORDER_SQL}) AS _rn "
        f"FROM {source}) WHERE _rn = 1"
    )


STOCK_CURRENT_SQL = latest_versions_sql("sloc_item")
STOCK_AS_OF_SQL = latest_versions_sql(
    "(SELECT * FROM sloc_item WHERE upd_ts <= TIMESTAMPTZ '2026-07-01 00:00:00+00')"
)
ROUTE_SQL = (
    "CASE WHEN stat = 1 OR (stat = 2 AND item_vend_id IS NOT NULL) THEN 'assigned' "
    "WHEN stat IN (2, 3) AND item_vend_id IS NULL THEN 'unassigned' ELSE 'dropped' END"
)
STOCK_ROUTING_SQL = f"SELECT loc_id, loc_idb, item_id, item_idb, stat, item_vend_id, upd_ts, {ROUTE_SQL} AS route FROM sloc_item"
