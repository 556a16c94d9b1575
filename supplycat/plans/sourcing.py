"""Compare what stocked supplies cost through their own vendor link and through the cheapest one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplycat.operators.packaging import EACHES_PER_UNIT_SQL, eaches_per_unit
from supplycat.operators.stock import STOCK_CURRENT_SQL, stock_current
from supplycat.schemas import STOCK_KEY
from supplycat.session import settle
from supplycat.sources.tables import Catalog

LINK = ["item_vend_id", "item_vend_idb"]


def sourcing_savings(t: Catalog) -> DataFrame:
    """Cost of each stocked par from its own link and from the cheapest link of its item in the location's corporation.

    Prices are compared per base unit, the smallest that any package of a link
    gives. The own link always takes part, so for positive quantities the best
    cost never exceeds the own one. Of equally cheap links, the smallest id is named.
    """
    eaches = settle(eaches_per_unit(t.item_vend_pkg_factor).drop("steps"), "eaches")
    prices = settle(
        t.item_vend_pkg.where("price > 0").join(eaches, [*LINK, "um_cd"])
        .groupBy(*LINK, "base_um_cd").agg(F.min(F.col("price").cast("double") / F.col("eaches")).alias("unit_price")),
        "unit_prices",
    )
    offer = F.struct("unit_price", *LINK)
    item_corp = ["item_id", "item_idb", "corp_id", "corp_idb"]
    cheapest = t.item_vend.select(*LINK, *item_corp).join(prices, LINK).groupBy(*item_corp, "base_um_cd").agg(F.min(offer).alias("cheapest"))
    loc = t.loc.select("loc_id", "loc_idb", "corp_id", "corp_idb").dropDuplicates(["loc_id", "loc_idb"])
    stocked = (
        stock_current(t.sloc_item).where("qty IS NOT NULL").select(*STOCK_KEY, *LINK, "um_cd", "qty")
        .join(eaches, [*LINK, "um_cd"]).join(prices, [*LINK, "base_um_cd"])
        .join(loc, ["loc_id", "loc_idb"], "left").join(cheapest, [*item_corp, "base_um_cd"], "left")
        .withColumn("qty_in_base", F.col("qty") * F.col("eaches"))
        .withColumn("best", F.least(offer, "cheapest"))
    )
    return stocked.select(
        *STOCK_KEY, "base_um_cd", "qty_in_base", (F.col("qty_in_base") * F.col("unit_price")).alias("own_cost"),
        (F.col("qty_in_base") * F.col("best.unit_price")).alias("best_cost"),
        F.col("best.item_vend_id").alias("best_item_vend_id"), F.col("best.item_vend_idb").alias("best_item_vend_idb"),
    )


# Reference SQL (DuckDB), used by the tests.
SOURCING_SAVINGS_SQL = f"""
WITH e AS MATERIALIZED ({EACHES_PER_UNIT_SQL}),
p AS MATERIALIZED (
  SELECT item_vend_id, item_vend_idb, base_um_cd, min(CAST(price AS DOUBLE) / eaches) AS unit_price
  FROM item_vend_pkg JOIN e USING (item_vend_id, item_vend_idb, um_cd) WHERE price > 0 GROUP BY ALL),
own AS (
  SELECT s.*, l.corp_id, l.corp_idb, e.base_um_cd, s.qty * e.eaches AS qty_in_base, p.unit_price
  FROM ({STOCK_CURRENT_SQL}) s JOIN e USING (item_vend_id, item_vend_idb, um_cd)
  JOIN p USING (item_vend_id, item_vend_idb, base_um_cd)
  LEFT JOIN (SELECT DISTINCT loc_id, loc_idb, corp_id, corp_idb FROM loc) l USING (loc_id, loc_idb)
  WHERE s.qty IS NOT NULL),
offers AS (
  SELECT loc_id, loc_idb, item_id, item_idb, base_um_cd, unit_price, item_vend_id, item_vend_idb FROM own
  UNION ALL
  SELECT o.loc_id, o.loc_idb, o.item_id, o.item_idb, o.base_um_cd, p.unit_price, p.item_vend_id, p.item_vend_idb
  FROM own o JOIN item_vend v USING (item_id, item_idb, corp_id, corp_idb)
  JOIN p ON p.item_vend_id = v.item_vend_id AND p.item_vend_idb = v.item_vend_idb AND p.base_um_cd = o.base_um_cd),
best AS (
  SELECT * FROM offers QUALIFY row_number() OVER (
    PARTITION BY loc_id, loc_idb, item_id, item_idb, base_um_cd ORDER BY unit_price, item_vend_id, item_vend_idb) = 1)
SELECT o.loc_id, o.loc_idb, o.item_id, o.item_idb, o.base_um_cd, o.qty_in_base, o.qty_in_base * o.unit_price AS own_cost,
  o.qty_in_base * b.unit_price AS best_cost, b.item_vend_id AS best_item_vend_id, b.item_vend_idb AS best_item_vend_idb
FROM own o JOIN best b USING (loc_id, loc_idb, item_id, item_idb, base_um_cd)
"""
