"""What current stock is worth: at every level of the organisation, and under each purchase contract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplycat.operators.stock import STOCK_CURRENT_SQL, stock_current
from supplycat.sources.tables import Catalog

LEVELS = ("tenant", "corporation", "location", "commodity")


def _valued_stock(t: Catalog) -> DataFrame:
    """Current stock with the value of each row, null where its quantity or cost is unknown."""
    stock = stock_current(t.sloc_item).select("loc_id", "loc_idb", "item_id", "item_idb", "item_vend_id", "item_vend_idb", "qty")
    return stock.join(t.layer_price, ["loc_id", "item_id"], "left").withColumn("value", F.col("qty") * F.col("price")).drop("qty", "price")


def stock_value_rollup(t: Catalog) -> DataFrame:
    """Pairs and value of current stock per tenant, corporation, location and commodity, all levels in one pass.

    Rows are first added up at the finest level, so only those sums, and not the
    stock itself, are repeated for the levels above. ``level`` tells a total from
    a group whose corporation or commodity code is unknown; both show null.
    """
    items = t.item.groupBy("item_id", "item_idb").agg(F.max("comdty_cd").alias("comdty_cd"))  # repeats are copies
    located = _valued_stock(t).join(t.loc.select("loc_id", "loc_idb", "corp_id", "corp_idb"), ["loc_id", "loc_idb"], "left")
    groups = [F.col("loc_idb").alias("tenant"), "corp_id", "corp_idb", "loc_id", "comdty_cd"]
    finest = located.join(items, ["item_id", "item_idb"], "left").groupBy(*groups).agg(F.count("*").alias("pairs"), F.sum("value").alias("value"))
    key = [F.col(c) for c in ("tenant", "corp_id", "corp_idb", "loc_id", "comdty_cd")]
    sums = finest.groupingSets([key[:1], key[:3], key[:4], key], *key).agg(
        (F.grouping("corp_id") + F.grouping("loc_id") + F.grouping("comdty_cd")).alias("above"), F.sum("pairs").alias("pairs"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("stock_value"))
    level = F.element_at(F.array(*(F.lit(name) for name in reversed(LEVELS))), F.col("above").cast("int") + 1)
    return sums.select(level.alias("level"), "tenant", "corp_id", "corp_idb", "loc_id", "comdty_cd", "pairs", "stock_value")


def contract_coverage(t: Catalog) -> DataFrame:
    """Pairs and value of current stock by corporation, vendor group and contract.

    Stock counts if its location and its vendor link are known. What is bought
    without a contract, or from a vendor without a group, has a null there.
    Contract numbers are looked up once the stock has been added up.
    """
    links = t.item_vend.select("item_vend_id", "item_vend_idb", "vend_id", "vend_idb", "contract_id", "contract_idb")
    groups = t.vend.select("vend_id", "vend_idb", "vend_grp_id", "vend_grp_idb")
    bought = _valued_stock(t).join(links, ["item_vend_id", "item_vend_idb"]).join(groups, ["vend_id", "vend_idb"], "left")
    key = ["corp_id", "corp_idb", "vend_grp_id", "vend_grp_idb", "contract_id", "contract_idb"]
    sums = bought.join(t.loc.select("loc_id", "loc_idb", "corp_id", "corp_idb"), ["loc_id", "loc_idb"]).groupBy(*key).agg(
        F.count("*").alias("pairs"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("stock_value"))
    return sums.join(t.contract, ["contract_id", "contract_idb"], "left").select(*key, "contract_no", "pairs", "stock_value")


# Reference SQL (DuckDB), used by the tests.
STOCK_VALUE_ROLLUP_SQL = f"""
WITH s AS (SELECT c.loc_idb AS tenant, l.corp_id, l.corp_idb, c.loc_id, i.comdty_cd, c.qty * p.price AS value
  FROM ({STOCK_CURRENT_SQL}) c LEFT JOIN loc l ON l.loc_id = c.loc_id AND l.loc_idb = c.loc_idb
  LEFT JOIN (SELECT DISTINCT item_id, item_idb, comdty_cd FROM item) i ON i.item_id = c.item_id AND i.item_idb = c.item_idb
  LEFT JOIN layer_price p ON p.loc_id = c.loc_id AND p.item_id = c.item_id)
SELECT 'tenant' AS level, tenant, NULL AS corp_id, NULL AS corp_idb, NULL AS loc_id, NULL AS comdty_cd, count(*) AS pairs, coalesce(sum(value), 0.0) AS stock_value FROM s GROUP BY tenant
UNION ALL SELECT 'corporation', tenant, corp_id, corp_idb, NULL, NULL, count(*), coalesce(sum(value), 0.0) FROM s GROUP BY tenant, corp_id, corp_idb
UNION ALL SELECT 'location', tenant, corp_id, corp_idb, loc_id, NULL, count(*), coalesce(sum(value), 0.0) FROM s GROUP BY tenant, corp_id, corp_idb, loc_id
UNION ALL SELECT 'commodity', tenant, corp_id, corp_idb, loc_id, comdty_cd, count(*), coalesce(sum(value), 0.0) FROM s GROUP BY ALL
"""
CONTRACT_COVERAGE_SQL = f"""
SELECT l.corp_id, l.corp_idb, v.vend_grp_id, v.vend_grp_idb, iv.contract_id, iv.contract_idb, k.contract_no, count(*) AS pairs, coalesce(sum(c.qty * p.price), 0.0) AS stock_value
FROM ({STOCK_CURRENT_SQL}) c JOIN loc l ON l.loc_id = c.loc_id AND l.loc_idb = c.loc_idb
JOIN item_vend iv ON iv.item_vend_id = c.item_vend_id AND iv.item_vend_idb = c.item_vend_idb
LEFT JOIN vend v ON v.vend_id = iv.vend_id AND v.vend_idb = iv.vend_idb
LEFT JOIN contract k ON k.contract_id = iv.contract_id AND k.contract_idb = iv.contract_idb
LEFT JOIN layer_price p ON p.loc_id = c.loc_id AND p.item_id = c.item_id GROUP BY ALL
"""
