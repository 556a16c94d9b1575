"""Markup outliers: stock whose charge-to-cost markup is far from its commodity's typical markup.

Per tenant and commodity code, m is the median markup of priced current
stock and mad the median absolute deviation from m; a row is flagged when
mad > 0 and its deviation exceeds ``k * mad``. Both medians are exact and
computed with the bucketed selection in ``operators.quantiles``, so a large
commodity is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplycat.operators.quantiles import exact_group_median
from supplycat.session import settle
from supplycat.sources.tables import Catalog

GROUP = ("item_idb", "comdty_cd")


def markup_outliers(current: DataFrame, t: Catalog, k: float = 5.0) -> DataFrame:
    items = t.item.groupBy("item_id", "item_idb").agg(F.max("comdty_cd").alias("comdty_cd"))
    cost = t.layer_price.select("loc_id", "item_id", F.col("price").alias("cost"))
    priced = (
        current.join(items, ["item_id", "item_idb"])
        .join(cost, ["loc_id", "item_id"])
        .where(F.col("comdty_cd").isNotNull() & F.col("pat_chrg_price").isNotNull() & (F.col("cost") > 0))
        .select("loc_id", "loc_idb", "item_id", "item_idb", "comdty_cd",
                (F.col("pat_chrg_price") / F.col("cost")).alias("markup"))
    )
    # Both medians and the final filter read the priced rows; land them once.
    priced = settle(priced, "markup_outliers")
    med = exact_group_median(priced, GROUP, "markup", name="median_markup")
    dev = priced.join(med, list(GROUP)).withColumn("dev", F.abs(F.col("markup") - F.col("median_markup")))
    mad = exact_group_median(dev, GROUP, "dev", name="mad")
    return (
        dev.join(mad, list(GROUP))
        .where((F.col("mad") > 0) & (F.col("dev") > k * F.col("mad")))
        .select("loc_id", "loc_idb", "item_id", "item_idb", "comdty_cd", "markup", "median_markup", "mad")
    )
