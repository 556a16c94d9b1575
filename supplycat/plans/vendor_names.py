"""Vendor names that differ by a typing error or two.

Two names at most two edits apart become equal once each loses at most two
characters. So every name is filed under all that is left of it after up to two
deletions, and only names that meet there are compared. No name is compared with
all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2


def _one_less(name: Column) -> Column:
    """What is left of a name without each one of its characters."""
    places = F.when(F.length(name) > 0, F.sequence(F.lit(1), F.length(name))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda k: F.concat(F.substring(name, F.lit(1), k - 1), F.substring(name, k + 1, F.length(name))))


def misspelt_vendor_names(vend: DataFrame) -> DataFrame:
    """Pairs of different vendor names one or two edits apart, with how many vendors carry each.

    Case and trailing blanks don't matter. An edit inserts, deletes or replaces a character.
    """
    names = vend.where("name IS NOT NULL").groupBy(F.lower(F.rtrim("name")).alias("name")).agg(F.count("*").alias("vendors"))
    filed = names.withColumn("left", F.col("name"))
    found = filed
    for _ in range(EDITS):
        filed = filed.select("name", "vendors", F.explode(_one_less(F.col("left"))).alias("left")).distinct()
        found = found.union(filed)
    found = found.distinct()
    a, b = (found.select(F.col("name").alias(f"name_{k}"), F.col("vendors").alias(f"vendors_{k}"), "left") for k in "ab")
    met = a.join(b, "left").where("name_a < name_b").drop("left").distinct()
    edits = F.levenshtein("name_a", "name_b")
    return met.withColumn("edits", edits).where(F.col("edits") <= EDITS).select("name_a", "name_b", "edits", "vendors_a", "vendors_b")


# Reference SQL (DuckDB), used by the tests; its edit distance counts bytes, so names are compared by ASCII stand-ins of their characters there.
MISSPELT_VENDOR_NAMES_SQL = """
WITH n AS (SELECT lower(rtrim(name, ' ')) AS name, count(*) AS vendors FROM vend GROUP BY 1)
SELECT a.name AS name_a, b.name AS name_b, CAST(levenshtein(a.name, b.name) AS INTEGER) AS edits, a.vendors AS vendors_a, b.vendors AS vendors_b
FROM n a JOIN n b ON a.name < b.name AND levenshtein(a.name, b.name) <= 2
"""
