"""Exact per-group medians without gathering a group into one task.

A plain exact median keeps every distinct value of a group in one
aggregation buffer, so a group holding a third of all rows lands on one
task. Here the work is split in three distributed passes:

1. per group, the row count and ``B - 1`` approximate cut points
   (``percentile_approx``), which split the group into ``B`` buckets of
   roughly equal size; a row's bucket is the number of cut points below it,
   counted in two steps (every ``S``-th cut point, then the ``S - 1`` cut
   points inside that stretch) so a row costs about ``2 sqrt(B)``
   comparisons instead of ``B``;
2. a histogram of rows per (group, bucket), pre-aggregated on the map
   side; a running sum over at most ``B`` buckets per group locates the
   bucket holding each wanted rank and the rank's offset inside it;
3. only the rows of those buckets are reduced to (value, count) pairs and
   ranked, so a task sees about ``1/B`` of a group's distinct values.

The cut points only choose buckets; the selected value is exact whatever
their accuracy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplycat.session import settle


def exact_group_median(
    df: DataFrame, keys: Sequence[str], value: str, stride: int = 16, accuracy: int = 10000, name: str = "median"
) -> DataFrame:
    """One row per group: ``keys`` and the exact median of non-NULL ``value``.

    For an even count the median is the mean of the two middle values. The
    group is split into ``stride ** 2`` buckets.
    """
    keys = list(keys)
    buckets = stride * stride
    data = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    probs = [j / buckets for j in range(1, buckets)]
    stats = data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", probs, accuracy).alias("_cuts")
    )
    coarse = F.transform(F.sequence(F.lit(1), F.lit(stride - 1)), lambda k: F.col("_cuts")[k * stride - 1])
    # One row per group: landed once, so Spark knows its size when it plans the joins.
    stats = settle(stats.withColumn("_coarse", coarse), "group_quantiles")
    cut_table = stats.select(*keys, "_cuts", "_coarse")
    k = F.size(F.filter("_coarse", lambda c: c < F.col("_v")))
    inside = F.slice("_cuts", k * stride + 1, stride - 1)
    bucketed = data.join(cut_table, keys).select(
        *keys, "_v", (k * stride + F.size(F.filter(inside, lambda c: c < F.col("_v")))).alias("_b")
    )
    hist = bucketed.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_cnt").over(w)).withColumn("_before", F.col("_cum") - F.col("_cnt"))
    wanted = stats.select(
        *keys,
        F.explode(F.array_distinct(F.array(F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1))).alias("_k"),
    )
    targets = hist.join(wanted, keys).where((F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_cum"))).select(
        *keys, "_b", "_k", (F.col("_k") - F.col("_before")).alias("_off")
    )
    values = (
        bucketed.join(targets.select(*keys, "_b").distinct(), [*keys, "_b"])
        .groupBy(*keys, "_b", "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    wv = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = values.withColumn("_upto", F.sum("_c").over(wv)).withColumn("_from", F.col("_upto") - F.col("_c"))
    picked = values.join(targets, [*keys, "_b"]).where(
        (F.col("_from") < F.col("_off")) & (F.col("_off") <= F.col("_upto"))
    )
    # One row per group; landed so that callers reading it twice do not recompute the passes.
    return settle(picked.groupBy(*keys).agg(F.avg("_v").alias(name)), "group_medians")
