"""Find every place that holds a recalled product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplycat.operators.stock import STOCK_CURRENT_SQL, stock_current
from supplycat.plans.matching import ITEM_EQUIVALENCE_GROUPS_SQL, item_equivalence_groups
from supplycat.schemas import STOCK_KEY
from supplycat.sources.tables import Catalog


def recall_locator(t: Catalog) -> DataFrame:
    """Each current stock row with its product's group and its shelves.

    Rows of one group hold the same product, under whichever item record and in
    whichever source database. An item without a group is its own.
    """
    item = t.item.select("item_id", "item_idb", "item_no", F.col("ctlg_no").alias("mfr_ctlg_no"), "mfr_id", "mfr_idb").dropDuplicates(["item_id", "item_idb"])
    mfr = t.mfr.select("mfr_id", "mfr_idb", F.col("name").alias("mfr_name")).dropDuplicates(["mfr_id", "mfr_idb"])
    loc = t.loc.select("loc_id", "loc_idb", F.col("name").alias("loc_name")).dropDuplicates(["loc_id", "loc_idb"])
    products = item.join(mfr, ["mfr_id", "mfr_idb"], "left").join(item_equivalence_groups(t).drop("size"), ["item_id", "item_idb"], "left")
    shelves = t.sloc_item_bin.groupBy(*STOCK_KEY).agg(F.array_sort(F.collect_set("bin_loc")).alias("bins"))
    return (
        stock_current(t.sloc_item).select(*STOCK_KEY, "um_cd", "qty")
        .join(products, ["item_id", "item_idb"], "left").join(loc, ["loc_id", "loc_idb"], "left").join(shelves, list(STOCK_KEY), "left")
        .select(
            F.coalesce("group_item_id", "item_id").alias("group_item_id"), F.coalesce("group_item_idb", "item_idb").alias("group_item_idb"),
            *STOCK_KEY, "item_no", "mfr_name", "mfr_ctlg_no", "loc_name", "um_cd", "qty",
            F.coalesce("bins", F.array().cast("array<string>")).alias("bins"),
        )
    )


# Reference SQL (DuckDB), used by the tests.
RECALL_LOCATOR_SQL = f"""
SELECT coalesce(g.group_item_id, s.item_id) AS group_item_id, coalesce(g.group_item_idb, s.item_idb) AS group_item_idb,
  s.loc_id, s.loc_idb, s.item_id, s.item_idb, i.item_no, m.name AS mfr_name, i.ctlg_no AS mfr_ctlg_no, l.name AS loc_name,
  s.um_cd, s.qty, coalesce(b.bins, []) AS bins
FROM ({STOCK_CURRENT_SQL}) s
LEFT JOIN (SELECT DISTINCT * FROM item) i ON i.item_id = s.item_id AND i.item_idb = s.item_idb
LEFT JOIN (SELECT DISTINCT * FROM mfr) m ON m.mfr_id = i.mfr_id AND m.mfr_idb = i.mfr_idb
LEFT JOIN (SELECT DISTINCT * FROM loc) l ON l.loc_id = s.loc_id AND l.loc_idb = s.loc_idb
LEFT JOIN ({ITEM_EQUIVALENCE_GROUPS_SQL}) g ON g.item_id = s.item_id AND g.item_idb = s.item_idb
LEFT JOIN (SELECT loc_id, loc_idb, item_id, item_idb, list_sort(list(DISTINCT bin_loc)) AS bins FROM sloc_item_bin
           WHERE bin_loc IS NOT NULL GROUP BY ALL) b
  ON b.loc_id = s.loc_id AND b.loc_idb = s.loc_idb AND b.item_id = s.item_id AND b.item_idb = s.item_idb
"""
