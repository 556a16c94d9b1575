"""Stock history: charge-price changes between versions and month-over-month report deltas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from supplycat.operators.stock import as_timestamp, latest_versions_sql, stock_as_of, version_order_columns
from supplycat.plans.reports import BILLING_COLUMNS, charge_report_billing, report_sql
from supplycat.schemas import STOCK_COLUMNS, STOCK_KEY
from supplycat.scope import DEFAULT_SCOPE, Scope
from supplycat.sources.tables import Catalog


def charge_price_changes(stock: DataFrame) -> DataFrame:
    """Consecutive versions of a stock pair whose charge price differs (NULL to value counts).

    Versions are the distinct rows of a pair, ordered by change time and then
    by the current-stock tie rule with the winner last. A pair's versions are
    few, so the per-pair window stays small.
    """
    order = [F.col(c).asc_nulls_first() for c in version_order_columns()]
    w = Window.partitionBy(*STOCK_KEY).orderBy(*order)
    versions = stock.select(*STOCK_COLUMNS).distinct()
    with_prev = versions.select(
        *STOCK_KEY, "upd_ts", "pat_chrg_price",
        F.lag("upd_ts").over(w).alias("prev_ts"),
        F.lag("pat_chrg_price").over(w).alias("old_price"),
        F.lag(F.lit(1)).over(w).alias("_has_prev"),
    )
    return with_prev.where(
        F.col("_has_prev").isNotNull() & ~F.col("old_price").eqNullSafe(F.col("pat_chrg_price"))
    ).select(*STOCK_KEY, "prev_ts", "upd_ts", "old_price", F.col("pat_chrg_price").alias("new_price"))


def _versions(stock: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """Distinct rows of the extract, and a window that orders each pair's versions, the winner of equal times last.

    Rows are brought together by pair before repeats are dropped, so the window needs no second shuffle.
    """
    order = [F.col(c).asc_nulls_first() for c in version_order_columns()]
    return stock.select(*STOCK_COLUMNS).repartition(*STOCK_KEY).distinct(), Window.partitionBy(*STOCK_KEY).orderBy(*order)


def stock_turnover(stock: DataFrame) -> DataFrame:
    """Per stock pair, its number of versions and how often the par quantity changed from one to the next."""
    versions, w = _versions(stock)
    seen = versions.select(*STOCK_KEY, "qty", F.lag("qty").over(w).alias("old"), F.row_number().over(w).alias("n"))
    changed = (F.col("n") > 1) & ~F.col("qty").eqNullSafe(F.col("old"))
    return seen.groupBy(*STOCK_KEY).agg(
        F.count("*").alias("versions"), F.count(F.when(changed, 1)).alias("qty_changes"), F.min("qty").alias("min_qty"), F.max("qty").alias("max_qty"))


def stock_history(stock: DataFrame) -> DataFrame:
    """Every version of a stock pair with the end of its validity; of versions with equal times, the winner."""
    versions, w = _versions(stock)
    after = versions.select(*STOCK_COLUMNS, F.lead("upd_ts").over(w).alias("valid_to"))
    return after.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("upd_ts")))


def billing_report_delta(
    t: Catalog,
    t0: str | dt.datetime = "2026-06-01 00:00:00",
    t1: str | dt.datetime = "2026-07-01 00:00:00",
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Rows added to or removed from the billing report between two stock instants, as multisets.

    Both reports are tagged and grouped once over all 11 columns (grouping
    treats NULLs as equal), so the comparison is one aggregation, not a join.
    Stock pairs without a change between the instants give both reports the
    same rows, so only the other pairs are reported at all.
    """
    ts = F.col("upd_ts")
    between = t.sloc_item.where((ts > F.least(as_timestamp(t0), as_timestamp(t1))) & (ts <= F.greatest(as_timestamp(t0), as_timestamp(t1))))
    stock = t.sloc_item.join(between.select(*STOCK_KEY).distinct(), list(STOCK_KEY), "left_semi")
    a = charge_report_billing(t, scope, stock_as_of(stock, t0)).withColumn("_a", F.lit(1))
    b = charge_report_billing(t, scope, stock_as_of(stock, t1)).withColumn("_a", F.lit(-1))
    counts = a.unionByName(b).groupBy(*BILLING_COLUMNS).agg(
        F.sum(F.when(F.col("_a") == 1, 1).otherwise(0)).alias("na"),
        F.sum(F.when(F.col("_a") == -1, 1).otherwise(0)).alias("nb"),
    )
    change = F.when(F.col("nb") > F.col("na"), F.lit("added")).otherwise(F.lit("removed"))
    return counts.where(F.col("na") != F.col("nb")).select(
        change.alias("change"), F.abs(F.col("nb") - F.col("na")).cast("bigint").alias("copies"), *BILLING_COLUMNS
    )


# Reference SQL (DuckDB), used by the tests.
STOCK_TURNOVER_SQL = f"""
WITH o AS (SELECT *, lag(qty) OVER w AS old, row_number() OVER w AS n FROM (SELECT DISTINCT * FROM sloc_item)
  WINDOW w AS (PARTITION BY loc_id, loc_idb, item_id, item_idb ORDER BY {", ".join(f"{c} NULLS FIRST" for c in version_order_columns())}))
SELECT loc_id, loc_idb, item_id, item_idb, count(*) AS versions,
  count(*) FILTER (WHERE n > 1 AND qty IS DISTINCT FROM old) AS qty_changes, min(qty) AS min_qty, max(qty) AS max_qty
FROM o GROUP BY ALL
"""
STOCK_HISTORY_SQL = f"""
WITH o AS (SELECT *, row_number() OVER (PARTITION BY loc_id, loc_idb, item_id, item_idb, upd_ts
  ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in version_order_columns())}) AS n FROM sloc_item)
SELECT * EXCLUDE n, lead(upd_ts) OVER (PARTITION BY loc_id, loc_idb, item_id, item_idb ORDER BY upd_ts) AS valid_to FROM o WHERE n = 1
"""
CHARGE_PRICE_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT * FROM sloc_item),
o AS (
  SELECT loc_id, loc_idb, item_id, item_idb, upd_ts, pat_chrg_price,
    lag(upd_ts) OVER w AS prev_ts, lag(pat_chrg_price) OVER w AS old_price, row_number() OVER w AS rn
  FROM v WINDOW w AS (PARTITION BY loc_id, loc_idb, item_id, item_idb ORDER BY upd_ts, stat NULLS FIRST,
    qty NULLS FIRST, pat_chrg_price NULLS FIRST, item_vend_id NULLS FIRST, sub_acct_id NULLS FIRST,
    um_cd NULLS FIRST, pat_chrg_no NULLS FIRST, reuse_ind NULLS FIRST, consign_ind NULLS FIRST,
    item_vend_idb NULLS FIRST, sub_acct_idb NULLS FIRST))
SELECT loc_id, loc_idb, item_id, item_idb, prev_ts, upd_ts, old_price, pat_chrg_price AS new_price
FROM o WHERE rn > 1 AND old_price IS DISTINCT FROM pat_chrg_price
"""


def _as_of_sql(ts: str) -> str:
    return f"({latest_versions_sql(f'(SELECT * FROM sloc_item WHERE upd_ts <= TIMESTAMPTZ {ts!r})')})"


_BILLING_SQL_COLUMNS = ", ".join(BILLING_COLUMNS)
BILLING_REPORT_DELTA_SQL = f"""
WITH a AS (SELECT {_BILLING_SQL_COLUMNS}, 1 AS side FROM ({report_sql(_as_of_sql('2026-06-01 00:00:00+00'))})
           UNION ALL
           SELECT {_BILLING_SQL_COLUMNS}, 2 AS side FROM ({report_sql(_as_of_sql('2026-07-01 00:00:00+00'))})),
g AS (SELECT {_BILLING_SQL_COLUMNS}, count(*) FILTER (WHERE side = 1) AS na, count(*) FILTER (WHERE side = 2) AS nb
      FROM a GROUP BY ALL)
SELECT CASE WHEN nb > na THEN 'added' ELSE 'removed' END AS change, CAST(abs(nb - na) AS BIGINT) AS copies,
  {_BILLING_SQL_COLUMNS}
FROM g WHERE na <> nb
"""
