"""Analytics over current stock: value, markup, coverage, routing mix and safety views.

Everything here starts from current stock (the latest version of each
location-item pair) and is a grouped aggregation that Spark pre-aggregates
on the map side, so a storeroom holding a large share of all rows does not
end up in a single task. Per-location top-k uses a window with a row limit,
which Spark also applies before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplycat.operators.links import left_join_links
from supplycat.functions.text import has_text
from supplycat.operators.packaging import EACHES_PER_UNIT_SQL
from supplycat.operators.stock import (
    ROUTE_ASSIGNED,
    ROUTE_DROPPED,
    ROUTE_SQL,
    ROUTE_UNASSIGNED,
    STOCK_CURRENT_SQL,
    as_timestamp,
    route,
)
from supplycat.sources.tables import Catalog

LOC = ("loc_id", "loc_idb")


def _one_item_row(item: DataFrame, *cols: str) -> DataFrame:
    """Items are sent more than once as identical copies; keep one row per item pair."""
    return item.groupBy("item_id", "item_idb").agg(*[F.max(c).alias(c) for c in cols])


def _cost(t: Catalog) -> DataFrame:
    return t.layer_price.select("loc_id", "item_id", F.col("price").alias("cost"))


def approx_distinct_items_per_location(stock: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct items each location has ever held (HyperLogLog++, all versions)."""
    item = F.xxhash64("item_id", "item_idb")
    return stock.groupBy(*LOC).agg(F.approx_count_distinct(item, rsd).cast("double").alias("approx_items"))


def approx_charge_price_quantiles(current: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentile of charge price per location."""
    q = F.percentile_approx("pat_chrg_price", [0.5, 0.9, 0.99], accuracy)
    return (
        current.where(F.col("pat_chrg_price").isNotNull())
        .groupBy(*LOC)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(*LOC, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def stock_value_by_location(current: DataFrame, t: Catalog) -> DataFrame:
    """Inventory value (quantity times issue-unit cost) per location, with rows lacking a cost."""
    rows = current.join(_cost(t), ["loc_id", "item_id"], "left")
    valued = F.col("qty").isNotNull() & F.col("cost").isNotNull()
    return rows.groupBy(*LOC).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(valued, 1)).alias("valued"),
        F.count(F.when(F.col("cost").isNull(), 1)).alias("missing_cost"),
        F.coalesce(F.sum(F.when(valued, F.col("qty") * F.col("cost"))), F.lit(0.0)).alias("stock_value"),
    )


def markup_by_location(current: DataFrame, t: Catalog) -> DataFrame:
    """Charge-to-cost ratio of each location's priced stock."""
    markup = F.col("pat_chrg_price") / F.col("cost")
    rows = current.join(_cost(t), ["loc_id", "item_id"]).where(
        F.col("pat_chrg_price").isNotNull() & (F.col("cost") > 0)
    )
    return rows.groupBy(*LOC).agg(
        F.count(F.lit(1)).alias("priced_rows"),
        F.avg(markup).alias("avg_markup"),
        F.min(markup).alias("min_markup"),
        F.max(markup).alias("max_markup"),
    )


def consignment_stock_value(current: DataFrame, t: Catalog) -> DataFrame:
    """Count and value of vendor-owned (consignment) stock per location."""
    rows = current.where(F.col("consign_ind") == "Y").join(_cost(t), ["loc_id", "item_id"], "left")
    both = F.col("qty").isNotNull() & F.col("cost").isNotNull()
    return rows.groupBy(*LOC).agg(
        F.count(F.lit(1)).alias("consigned"),
        F.coalesce(F.sum(F.when(both, F.col("qty") * F.col("cost"))), F.lit(0.0)).alias("consigned_value"),
    )


def latex_stock_by_location(current: DataFrame, t: Catalog) -> DataFrame:
    """How many latex items each location stocks and their share of its stock."""
    items = _one_item_row(t.item, "latex_ind")
    latex = F.coalesce(F.upper(F.trim(F.col("latex_ind"))) == "Y", F.lit(False))
    rows = current.join(items, ["item_id", "item_idb"], "left")
    per_loc = rows.groupBy(*LOC).agg(
        F.count(F.lit(1)).alias("stocked"), F.count(F.when(latex, 1)).alias("latex_items")
    )
    loc = t.loc.groupBy(*LOC).agg(F.max("name").alias("name"))
    return per_loc.join(loc, list(LOC)).select(
        *LOC, "name", "stocked", "latex_items", (F.col("latex_items") / F.col("stocked")).alias("share")
    )


def hazardous_stock_by_location(current: DataFrame, t: Catalog) -> DataFrame:
    """Stock rows and total par quantity per location and hazard code."""
    items = _one_item_row(t.item, "hazard_cd").where(F.col("hazard_cd").isNotNull())
    return (
        current.join(items, ["item_id", "item_idb"])
        .groupBy(*LOC, "hazard_cd")
        .agg(F.count(F.lit(1)).alias("items"), F.sum("qty").alias("total_qty"))
    )


def top_priced_items_by_location(current: DataFrame, t: Catalog, k: int = 10) -> DataFrame:
    """The ``k`` highest-charge stocked items per location, ranked 1..k."""
    w = Window.partitionBy(*LOC).orderBy(F.desc("pat_chrg_price"), "item_id", "item_idb")
    top = (
        current.where(F.col("pat_chrg_price").isNotNull())
        .select(*LOC, "item_id", "item_idb", "pat_chrg_price")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
    )
    items = _one_item_row(t.item, "item_no")
    return top.join(items, ["item_id", "item_idb"], "left").select(
        *LOC, F.col("rank").cast("int").alias("rank"), "item_id", "item_idb", "item_no", "pat_chrg_price"
    )


def commodity_stock_summary(current: DataFrame, t: Catalog) -> DataFrame:
    """Items, stocked pairs and locations per tenant and commodity code (NULL is its own group)."""
    items = _one_item_row(t.item, "comdty_cd")
    per_code = items.groupBy(F.col("item_idb").alias("tenant"), "comdty_cd").agg(F.count(F.lit(1)).alias("items"))
    stocked = (
        current.join(items, ["item_id", "item_idb"])
        .groupBy(F.col("item_idb").alias("tenant"), "comdty_cd")
        .agg(F.count(F.lit(1)).alias("stocked_pairs"), F.countDistinct("loc_id", "loc_idb").alias("locations"))
    )
    return (
        per_code.join(stocked, [per_code["tenant"] == stocked["tenant"],
                                per_code["comdty_cd"].eqNullSafe(stocked["comdty_cd"])], "left")
        .select(per_code["tenant"], per_code["comdty_cd"], "items",
                F.coalesce("stocked_pairs", F.lit(0)).alias("stocked_pairs"),
                F.coalesce("locations", F.lit(0)).alias("locations"))
    )


def primary_vendor_coverage(current: DataFrame, t: Catalog) -> DataFrame:
    """Per vendor: items it is primary for, current stock sourced through its links, and locations."""
    links = t.item_vend
    primary = (
        links.where(F.col("seq_no") == 1)
        .groupBy("vend_id", "vend_idb")
        .agg(F.countDistinct("item_id", "item_idb", "corp_id", "corp_idb").alias("primary_items"))
    )
    link_vendor = links.select("item_vend_id", "item_vend_idb", "vend_id", "vend_idb").distinct()
    stocked = (
        current.where(F.col("item_vend_id").isNotNull())
        .join(link_vendor, ["item_vend_id", "item_vend_idb"])
        .groupBy("vend_id", "vend_idb")
        .agg(F.count(F.lit(1)).alias("stocked_pairs"), F.countDistinct("loc_id", "loc_idb").alias("locations"))
    )
    vend = t.vend.groupBy("vend_id", "vend_idb").agg(F.max("name").alias("name"))
    return (
        primary.join(vend, ["vend_id", "vend_idb"])
        .join(stocked, ["vend_id", "vend_idb"], "left")
        .select("vend_id", "vend_idb", "name", "primary_items",
                F.coalesce("stocked_pairs", F.lit(0)).alias("stocked_pairs"),
                F.coalesce("locations", F.lit(0)).alias("locations"))
    )


def location_charge_coverage(current: DataFrame) -> DataFrame:
    """Share of each location's stock whose charge code has text."""
    return (
        current.groupBy(*LOC)
        .agg(F.count(F.lit(1)).alias("pairs"), F.count(F.when(has_text("pat_chrg_no"), 1)).alias("coded"))
        .withColumn("coverage", F.col("coded") / F.col("pairs"))
    )


def stock_status_summary(current: DataFrame) -> DataFrame:
    """Stock rows per location and status, split by how the catalog routes them."""
    r = route()
    return current.groupBy(*LOC, "stat").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(r == ROUTE_ASSIGNED, 1)).alias("assigned"),
        F.count(F.when(r == ROUTE_UNASSIGNED, 1)).alias("unassigned"),
        F.count(F.when(r == ROUTE_DROPPED, 1)).alias("dropped"),
    )


def stock_without_cost(current: DataFrame, t: Catalog) -> DataFrame:
    """Assigned current stock whose cost row is missing or has no price."""
    cost = t.layer_price.select("loc_id", "item_id", F.col("price").alias("cost"), F.lit(True).alias("_has"))
    rows = current.where(route() == ROUTE_ASSIGNED).join(cost, ["loc_id", "item_id"], "left")
    reason = F.when(F.col("_has").isNull(), F.lit("no_row")).when(F.col("cost").isNull(), F.lit("null_price"))
    return rows.select("loc_id", "loc_idb", "item_id", "item_idb", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def stale_stock(current: DataFrame, as_of: str | dt.datetime = "2026-12-01 00:00:00", max_age_days: int = 365) -> DataFrame:
    """Current stock whose last change is more than ``max_age_days`` days of 24 hours before ``as_of``."""
    ts = as_timestamp(as_of)
    age_us = F.unix_micros(ts) - F.unix_micros(F.col("upd_ts"))
    return current.where(age_us > max_age_days * 86_400_000_000).select(
        "loc_id", "loc_idb", "item_id", "item_idb", "upd_ts",
        F.floor(age_us / F.lit(86_400_000_000)).cast("int").alias("age_days"),
    )


def charge_price_mismatch(current: DataFrame, t: Catalog, tolerance: float = 0.005) -> DataFrame:
    """Stock whose charge price differs from the corporate price of its location's corporation."""
    loc = t.loc.select(*LOC, "corp_id", "corp_idb").distinct()
    acct = t.item_corp_acct.select(
        "item_id", "item_idb", "corp_id", "corp_idb", F.col("pat_chrg_price").alias("corp_price")
    )
    rows = (
        current.join(loc, list(LOC))
        .join(acct, ["item_id", "item_idb", "corp_id", "corp_idb"])
        .where(F.col("pat_chrg_price").isNotNull() & F.col("corp_price").isNotNull())
        .withColumn("diff", F.col("pat_chrg_price") - F.col("corp_price"))
        .where(F.abs("diff") > tolerance)
    )
    return rows.select(*LOC, "item_id", "item_idb", "corp_id", F.col("pat_chrg_price").alias("loc_price"),
                       "corp_price", "diff")


def charge_code_mismatch(current: DataFrame, t: Catalog) -> DataFrame:
    """Stock billed under another code than the corporate one, or with one of the two missing."""
    loc = t.loc.select(*LOC, "corp_id", "corp_idb").distinct()
    acct = t.item_corp_acct.select(
        "item_id", "item_idb", "corp_id", "corp_idb", F.col("pat_chrg_no").alias("corp_code")
    )
    rows = current.join(loc, list(LOC)).join(acct, ["item_id", "item_idb", "corp_id", "corp_idb"], "left")
    loc_ok, corp_ok = has_text("pat_chrg_no"), has_text("corp_code")
    kind = (
        F.when(~loc_ok & corp_ok, F.lit("location_missing"))
        .when(loc_ok & ~corp_ok, F.lit("corporate_missing"))
        .when(loc_ok & corp_ok & (F.rtrim("pat_chrg_no") != F.rtrim("corp_code")), F.lit("different"))
    )
    return rows.select(*LOC, "item_id", "item_idb", "corp_id", F.col("pat_chrg_no").alias("loc_code"),
                       "corp_code", kind.alias("kind")).where(F.col("kind").isNotNull())


def stock_in_eaches(current: DataFrame, eaches: DataFrame) -> DataFrame:
    """Current stock converted from the issue unit into base units of its vendor link's packaging.

    One row per matching base unit; a row without a link or without a
    conversion for its unit keeps one row with NULL base unit and quantity.
    """
    conv = eaches.select("item_vend_id", "item_vend_idb", "um_cd", "base_um_cd", "eaches")
    return left_join_links(current, conv, ["item_vend_id", "item_vend_idb", "um_cd"]).select(
        *LOC, "item_id", "item_idb", "um_cd", "qty", "base_um_cd", (F.col("qty") * F.col("eaches")).alias("qty_in_base")
    )


def item_stock_totals(in_eaches: DataFrame) -> DataFrame:
    """Network-wide stock per item and base unit: locations holding it and total base quantity."""
    return (
        in_eaches.where(F.col("base_um_cd").isNotNull())
        .groupBy("item_id", "item_idb", "base_um_cd")
        .agg(F.countDistinct(*LOC).alias("locations"), F.sum("qty_in_base").alias("total_base_qty"))
    )


# Reference SQL (DuckDB) for the analytics, used by the tests. ``cur`` is current stock.
def _with_current(body: str) -> str:
    return f"WITH cur AS ({STOCK_CURRENT_SQL}) {body}"


STOCK_VALUE_BY_LOCATION_SQL = _with_current("""
SELECT s.loc_id, s.loc_idb, count(*) AS pairs,
  count(*) FILTER (WHERE s.qty IS NOT NULL AND lp.price IS NOT NULL) AS valued,
  count(*) FILTER (WHERE lp.price IS NULL) AS missing_cost,
  coalesce(sum(s.qty * lp.price) FILTER (WHERE s.qty IS NOT NULL AND lp.price IS NOT NULL), 0.0) AS stock_value
FROM cur s LEFT JOIN layer_price lp ON lp.loc_id = s.loc_id AND lp.item_id = s.item_id GROUP BY s.loc_id, s.loc_idb
""")

MARKUP_BY_LOCATION_SQL = _with_current("""
SELECT s.loc_id, s.loc_idb, count(*) AS priced_rows, avg(s.pat_chrg_price / lp.price) AS avg_markup,
  min(s.pat_chrg_price / lp.price) AS min_markup, max(s.pat_chrg_price / lp.price) AS max_markup
FROM cur s JOIN layer_price lp ON lp.loc_id = s.loc_id AND lp.item_id = s.item_id
WHERE s.pat_chrg_price IS NOT NULL AND lp.price > 0 GROUP BY s.loc_id, s.loc_idb
""")

CONSIGNMENT_STOCK_VALUE_SQL = _with_current("""
SELECT s.loc_id, s.loc_idb, count(*) AS consigned,
  coalesce(sum(s.qty * lp.price) FILTER (WHERE s.qty IS NOT NULL AND lp.price IS NOT NULL), 0.0) AS consigned_value
FROM cur s LEFT JOIN layer_price lp ON lp.loc_id = s.loc_id AND lp.item_id = s.item_id
WHERE s.consign_ind = 'Y' GROUP BY s.loc_id, s.loc_idb
""")

LATEX_STOCK_BY_LOCATION_SQL = _with_current("""
, it AS (SELECT DISTINCT item_id, item_idb, latex_ind FROM item),
l AS (SELECT DISTINCT loc_id, loc_idb, name FROM loc)
SELECT s.loc_id, s.loc_idb, l.name, count(*) AS stocked,
  count(*) FILTER (WHERE upper(trim(it.latex_ind)) = 'Y') AS latex_items,
  count(*) FILTER (WHERE upper(trim(it.latex_ind)) = 'Y') / count(*) AS share
FROM cur s JOIN l ON l.loc_id = s.loc_id AND l.loc_idb = s.loc_idb
LEFT JOIN it ON it.item_id = s.item_id AND it.item_idb = s.item_idb
GROUP BY s.loc_id, s.loc_idb, l.name
""")

HAZARDOUS_STOCK_BY_LOCATION_SQL = _with_current("""
, it AS (SELECT DISTINCT item_id, item_idb, hazard_cd FROM item)
SELECT s.loc_id, s.loc_idb, it.hazard_cd, count(*) AS items, sum(s.qty) AS total_qty
FROM cur s JOIN it ON it.item_id = s.item_id AND it.item_idb = s.item_idb
WHERE it.hazard_cd IS NOT NULL GROUP BY ALL
""")

TOP_PRICED_ITEMS_BY_LOCATION_SQL = _with_current("""
, it AS (SELECT DISTINCT item_id, item_idb, item_no FROM item),
r AS (SELECT loc_id, loc_idb, item_id, item_idb, pat_chrg_price,
        row_number() OVER (PARTITION BY loc_id, loc_idb ORDER BY pat_chrg_price DESC, item_id, item_idb) AS rank
      FROM cur WHERE pat_chrg_price IS NOT NULL)
SELECT r.loc_id, r.loc_idb, CAST(r.rank AS INTEGER) AS rank, r.item_id, r.item_idb, it.item_no, r.pat_chrg_price
FROM r LEFT JOIN it ON it.item_id = r.item_id AND it.item_idb = r.item_idb WHERE r.rank <= 10
""")

COMMODITY_STOCK_SUMMARY_SQL = _with_current("""
, it AS (SELECT DISTINCT item_id, item_idb, comdty_cd FROM item),
g AS (SELECT item_idb AS tenant, comdty_cd, count(*) AS items FROM it GROUP BY ALL),
st AS (SELECT it.item_idb AS tenant, it.comdty_cd, count(*) AS stocked_pairs,
         count(DISTINCT (s.loc_id, s.loc_idb)) AS locations
       FROM cur s JOIN it ON it.item_id = s.item_id AND it.item_idb = s.item_idb GROUP BY ALL)
SELECT g.tenant, g.comdty_cd, g.items, coalesce(st.stocked_pairs, 0) AS stocked_pairs,
  coalesce(st.locations, 0) AS locations
FROM g LEFT JOIN st ON st.tenant = g.tenant AND st.comdty_cd IS NOT DISTINCT FROM g.comdty_cd
""")

PRIMARY_VENDOR_COVERAGE_SQL = _with_current("""
, p AS (SELECT vend_id, vend_idb, count(DISTINCT (item_id, item_idb, corp_id, corp_idb)) AS primary_items
        FROM item_vend WHERE seq_no = 1 GROUP BY ALL),
lv AS (SELECT DISTINCT item_vend_id, item_vend_idb, vend_id, vend_idb FROM item_vend),
st AS (SELECT lv.vend_id, lv.vend_idb, count(*) AS stocked_pairs, count(DISTINCT (s.loc_id, s.loc_idb)) AS locations
       FROM cur s JOIN lv ON lv.item_vend_id = s.item_vend_id AND lv.item_vend_idb = s.item_vend_idb GROUP BY ALL),
v AS (SELECT DISTINCT vend_id, vend_idb, name FROM vend)
SELECT p.vend_id, p.vend_idb, v.name, p.primary_items, coalesce(st.stocked_pairs, 0) AS stocked_pairs,
  coalesce(st.locations, 0) AS locations
FROM p JOIN v USING (vend_id, vend_idb) LEFT JOIN st USING (vend_id, vend_idb)
""")

LOCATION_CHARGE_COVERAGE_SQL = _with_current("""
SELECT loc_id, loc_idb, count(*) AS pairs,
  count(*) FILTER (WHERE length(rtrim(pat_chrg_no, ' ')) > 0) AS coded,
  count(*) FILTER (WHERE length(rtrim(pat_chrg_no, ' ')) > 0) / count(*) AS coverage
FROM cur GROUP BY loc_id, loc_idb
""")

STOCK_STATUS_SUMMARY_SQL = _with_current(f"""
SELECT loc_id, loc_idb, stat, count(*) AS pairs,
  count(*) FILTER (WHERE {ROUTE_SQL} = 'assigned') AS assigned,
  count(*) FILTER (WHERE {ROUTE_SQL} = 'unassigned') AS unassigned,
  count(*) FILTER (WHERE {ROUTE_SQL} = 'dropped') AS dropped
FROM cur GROUP BY loc_id, loc_idb, stat
""")

STOCK_WITHOUT_COST_SQL = _with_current(f"""
SELECT s.loc_id, s.loc_idb, s.item_id, s.item_idb,
  CASE WHEN lp.loc_id IS NULL THEN 'no_row' ELSE 'null_price' END AS reason
FROM cur s LEFT JOIN layer_price lp ON lp.loc_id = s.loc_id AND lp.item_id = s.item_id
WHERE {ROUTE_SQL.replace('stat', 's.stat').replace('item_vend_id', 's.item_vend_id')} = 'assigned'
  AND (lp.loc_id IS NULL OR lp.price IS NULL)
""")

STALE_STOCK_SQL = _with_current("""
SELECT loc_id, loc_idb, item_id, item_idb, upd_ts,
  CAST(floor((epoch_us(TIMESTAMPTZ '2026-12-01 00:00:00+00') - epoch_us(upd_ts)) / 86400000000) AS INTEGER) AS age_days
FROM cur WHERE upd_ts < TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 365 DAY
""")

CHARGE_PRICE_MISMATCH_SQL = _with_current("""
, l AS (SELECT DISTINCT loc_id, loc_idb, corp_id, corp_idb FROM loc)
SELECT s.loc_id, s.loc_idb, s.item_id, s.item_idb, l.corp_id, s.pat_chrg_price AS loc_price,
  a.pat_chrg_price AS corp_price, s.pat_chrg_price - a.pat_chrg_price AS diff
FROM cur s JOIN l ON l.loc_id = s.loc_id AND l.loc_idb = s.loc_idb
JOIN item_corp_acct a ON a.item_id = s.item_id AND a.item_idb = s.item_idb AND a.corp_id = l.corp_id
  AND a.corp_idb = l.corp_idb
WHERE s.pat_chrg_price IS NOT NULL AND a.pat_chrg_price IS NOT NULL AND abs(s.pat_chrg_price - a.pat_chrg_price) > 0.005
""")

CHARGE_CODE_MISMATCH_SQL = _with_current("""
, l AS (SELECT DISTINCT loc_id, loc_idb, corp_id, corp_idb FROM loc),
j AS (
  SELECT s.loc_id, s.loc_idb, s.item_id, s.item_idb, l.corp_id, s.pat_chrg_no AS loc_code, a.pat_chrg_no AS corp_code,
    coalesce(length(rtrim(s.pat_chrg_no, ' ')) > 0, false) AS lok, coalesce(length(rtrim(a.pat_chrg_no, ' ')) > 0, false) AS cok
  FROM cur s JOIN l ON l.loc_id = s.loc_id AND l.loc_idb = s.loc_idb
  LEFT JOIN item_corp_acct a ON a.item_id = s.item_id AND a.item_idb = s.item_idb AND a.corp_id = l.corp_id
    AND a.corp_idb = l.corp_idb)
SELECT loc_id, loc_idb, item_id, item_idb, corp_id, loc_code, corp_code,
  CASE WHEN NOT lok AND cok THEN 'location_missing' WHEN lok AND NOT cok THEN 'corporate_missing' ELSE 'different' END AS kind
FROM j WHERE (lok <> cok) OR (lok AND cok AND rtrim(loc_code, ' ') <> rtrim(corp_code, ' '))
""")

STOCK_IN_EACHES_SQL = _with_current(f"""
, e AS ({EACHES_PER_UNIT_SQL})
SELECT s.loc_id, s.loc_idb, s.item_id, s.item_idb, s.um_cd, s.qty, e.base_um_cd, s.qty * e.eaches AS qty_in_base
FROM cur s LEFT JOIN e ON e.item_vend_id = s.item_vend_id AND e.item_vend_idb = s.item_vend_idb AND e.um_cd = s.um_cd
""")

ITEM_STOCK_TOTALS_SQL = f"""
SELECT item_id, item_idb, base_um_cd, count(DISTINCT (loc_id, loc_idb)) AS locations, sum(qty_in_base) AS total_base_qty
FROM ({STOCK_IN_EACHES_SQL}) WHERE base_um_cd IS NOT NULL GROUP BY ALL
"""
