"""Left joins whose left rows often lack the key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_links(rows: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` left-joined to ``target`` on ``keys``, with rows that lack a key spread over all tasks.

    A NULL key matches nothing, yet a plain join sends all such rows to one
    task. Here they carry a second key drawn from the whole row; rows with a
    complete key, and the target, carry 0 there.
    """
    lacking = F.lit(False)
    for key in keys:
        lacking = lacking | F.col(key).isNull()
    spread = F.when(lacking, F.xxhash64(*rows.columns)).otherwise(F.lit(0))
    return rows.withColumn("_spread", spread).join(target.withColumn("_spread", F.lit(0).cast("long")), [*keys, "_spread"], "left").drop("_spread")
