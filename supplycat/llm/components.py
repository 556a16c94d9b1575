"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplycat.session import settle


def _nearest(links: DataFrame) -> DataFrame:
    """Each node ``a`` of directed links with the smallest of itself and what it links to."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node (column ``node``) can reach (column ``component``).

    ``links`` has the columns a and b. Two steps take turns until nothing
    changes: larger neighbours of a node are linked to its smallest neighbour,
    then smaller neighbours are. Links are replaced, never multiplied, and a
    chain shortens to a fraction of its length each time.
    """
    links = settle(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    summary = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_nearest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.filter("a != b").distinct()
        smaller = larger.join(_nearest(larger), "a")
        links = settle(smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).filter("a != b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == summary:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        summary = now
