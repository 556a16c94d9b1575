"""Charge prices compared over time: what other locations charged at a change, and codes with several prices at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplycat.plans.history import CHARGE_PRICE_CHANGES_SQL, STOCK_HISTORY_SQL, charge_price_changes, stock_history
from supplycat.schemas import STOCK_KEY
from supplycat.session import settle
from supplycat.sources.tables import Catalog

ITEM = ("item_id", "item_idb")


def charge_price_elsewhere(t: Catalog) -> DataFrame:
    """For each charge-price change, the price in force at each other location of the corporation that stocks the item.

    An as-of join: each change is asked of every other location that ever
    stocked the item, and the questions are sorted among that location's versions
    of it. The last version before a question answers it, so versions are never
    paired with each other.
    """
    corporation = t.loc.where("corp_id IS NOT NULL AND corp_idb IS NOT NULL").select("loc_id", "loc_idb", "corp_id", "corp_idb")
    versions = stock_history(t.sloc_item).select(*STOCK_KEY, "upd_ts", "pat_chrg_price")
    stocked = versions.select(*STOCK_KEY).distinct().join(corporation, ["loc_id", "loc_idb"]).withColumnsRenamed({"loc_id": "other_loc_id", "loc_idb": "other_loc_idb"})
    changes = charge_price_changes(t.sloc_item)
    asked = (
        changes.join(corporation, ["loc_id", "loc_idb"]).join(stocked, [*ITEM, "corp_id", "corp_idb"])
        .where("loc_id != other_loc_id OR loc_idb != other_loc_idb")
        .select("other_loc_id", "other_loc_idb", *ITEM, F.col("upd_ts").alias("at"), F.struct(*changes.columns).alias("change"), F.lit(None).alias("version"))
    )
    answers = versions.select("loc_id", "loc_idb", *ITEM, F.col("upd_ts").alias("at"), F.lit(None).alias("change"), F.struct("pat_chrg_price", "upd_ts").alias("version"))
    so_far = Window.partitionBy("other_loc_id", "other_loc_idb", *ITEM).orderBy("at", F.col("version").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = asked.union(answers).withColumn("version", F.last("version", ignorenulls=True).over(so_far)).where("change IS NOT NULL AND version IS NOT NULL")
    return found.select(
        *(F.col(f"change.{c}").alias(c) for c in ("loc_id", "loc_idb", *ITEM, "prev_ts", "upd_ts", "old_price", "new_price")), "other_loc_id", "other_loc_idb",
        F.col("version.pat_chrg_price").alias("other_price"), F.col("version.upd_ts").alias("other_since"))


def charge_price_overlaps(stock: DataFrame) -> DataFrame:
    """Spans in which two or more prices held for one charge code at one location, with the lowest and highest of them.

    A sweep over the starts and ends of prices: however long a price holds, it
    is two events, and no prices are joined with each other. All prices of a code
    meet once, where codes with one price drop out. Prices are numbered
    within their code. Where one price held just before a span, the sum of the
    numbers in force is its number, which tells what the span took over.
    """
    code = ["loc_id", "loc_idb", "charge_code"]
    prices = (
        stock_history(stock).select("loc_id", "loc_idb", F.upper(F.rtrim("pat_chrg_no")).alias("charge_code"), F.col("pat_chrg_price").alias("price"), "upd_ts", "valid_to")
        .where("charge_code != '' AND price IS NOT NULL").repartition(*code)
    )
    of_code = Window.partitionBy(*code)
    prices = prices.withColumn("several", F.min("price").over(of_code) < F.max("price").over(of_code)).where("several")
    # several items may have a price at once, or in turn: count it once for as long as any has it
    steps = prices.select(*code, "price", F.explode(F.array(F.struct(F.col("upd_ts").alias("at"), F.lit(1).alias("items")), F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("items")))).alias("step"))
    steps = steps.where("step.at IS NOT NULL").groupBy(*code, "price", "step.at").agg(F.sum("step.items").alias("items"))
    of_price = Window.partitionBy(*code, "price").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = steps.withColumn("now", F.sum("items").over(of_price)).withColumn("turn", F.when(F.col("now") == F.col("items"), F.signum("now")).when(F.col("now") == 0, -1.0).otherwise(0.0).cast("int"))
    numbered = held.where("turn != 0").select(*code, "price", "at", "turn", F.dense_rank().over(Window.partitionBy(*code).orderBy("price")).alias("number"))
    numbered = settle(numbered, "prices_in_turn")  # read twice below

    began = F.when(F.col("turn") == 1, F.col("price"))
    events = numbered.groupBy(*code, "at").agg(
        F.sum("turn").alias("change"), F.sum(F.col("turn") * F.col("number")).alias("moved"), F.count(F.when(F.col("turn") == -1, 1)).alias("ended"), F.min(began).alias("low"), F.max(began).alias("high"))
    order = Window.partitionBy(*code).orderBy("at")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = (
        events.withColumn("active", F.sum("change").over(so_far)).withColumn("before", F.col("active") - F.col("change"))
        .withColumn("kept", F.when((F.col("before") == 1) & (F.col("ended") == 0), F.sum("moved").over(so_far) - F.col("moved")))
        .withColumn("next", F.lead("at").over(order)).withColumn("begins", (F.col("active") >= 2) & (F.col("before") < 2))
        .withColumn("span", F.count_if("begins").over(so_far)).where("active >= 2")
    )
    spans = swept.groupBy(*code, "span").agg(
        F.min("at").alias("from_ts"), F.max_by("next", "at").alias("to_ts"), F.min("low").alias("low"), F.max("high").alias("high"), F.max(F.when(F.col("begins"), F.col("kept"))).alias("number"))
    taken = spans.join(numbered.select(*code, "number", "price").distinct(), [*code, "number"], "left")
    return taken.select(*code, "from_ts", "to_ts", F.least("low", "price").alias("min_price"), F.greatest("high", "price").alias("max_price"))


# Reference SQL (DuckDB), used by the tests.
CHARGE_PRICE_ELSEWHERE_SQL = f"""
SELECT c.*, h.loc_id AS other_loc_id, h.loc_idb AS other_loc_idb, h.pat_chrg_price AS other_price, h.upd_ts AS other_since
FROM ({CHARGE_PRICE_CHANGES_SQL}) c JOIN loc a ON a.loc_id = c.loc_id AND a.loc_idb = c.loc_idb
JOIN loc b ON b.corp_id = a.corp_id AND b.corp_idb = a.corp_idb AND (b.loc_id, b.loc_idb) <> (a.loc_id, a.loc_idb)
JOIN ({STOCK_HISTORY_SQL}) h ON h.loc_id = b.loc_id AND h.loc_idb = b.loc_idb AND h.item_id = c.item_id AND h.item_idb = c.item_idb
  AND h.upd_ts <= c.upd_ts AND (h.valid_to IS NULL OR h.valid_to > c.upd_ts)
"""
CHARGE_PRICE_OVERLAPS_SQL = f"""
WITH p AS (SELECT loc_id, loc_idb, upper(rtrim(pat_chrg_no, ' ')) AS charge_code, pat_chrg_price AS price, upd_ts AS a, coalesce(valid_to, 'infinity') AS b
  FROM ({STOCK_HISTORY_SQL}) WHERE pat_chrg_price IS NOT NULL AND rtrim(pat_chrg_no, ' ') <> ''),
cuts AS (SELECT DISTINCT loc_id, loc_idb, charge_code, unnest([a, b]) AS t FROM p),
pieces AS (SELECT *, lead(t) OVER (PARTITION BY loc_id, loc_idb, charge_code ORDER BY t) AS u FROM cuts),
several AS (SELECT loc_id, loc_idb, charge_code, t, u, min(price) AS low, max(price) AS high FROM pieces JOIN p USING (loc_id, loc_idb, charge_code)
  WHERE a <= t AND b >= u GROUP BY ALL HAVING count(DISTINCT price) > 1),
runs AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY loc_id, loc_idb, charge_code ORDER BY t) AS run FROM (
  SELECT *, lag(u) OVER (PARTITION BY loc_id, loc_idb, charge_code ORDER BY t) IS DISTINCT FROM t AS starts FROM several))
SELECT loc_id, loc_idb, charge_code, min(t) AS from_ts, nullif(max(u), 'infinity') AS to_ts, min(low) AS min_price, max(high) AS max_price
FROM runs GROUP BY loc_id, loc_idb, charge_code, run
"""
