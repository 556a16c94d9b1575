"""A table that grows by numbered batches, merged now and then so that reading it stays cheap.

``batch_id=N-*`` holds what batch N added and ``merged_to=N-*`` the merged
rows of all batches up to N. Readers take the newest merged folder and the few
batches after it. Nothing is ever overwritten: a folder counts once its write
has finished, and of a batch written again after a stop, one copy counts.
Folders that a newer merge covers are no longer read and may be deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MERGE_EVERY = 20


def _finished(spark: SparkSession, table: str, kind: str) -> dict[int, str]:
    """The finished folders of a kind by their number."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/{kind}=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = [marker.getPath().getParent() for marker in found]
    return {int(folder.getName().split("=")[1].split("-")[0]): folder.toString() for folder in folders}


def _to_read(spark: SparkSession, table: str) -> tuple[list[str], list[str]]:
    """The newest merged folder, if any, and the batches after it."""
    merged, batches = _finished(spark, table, "merged_to"), _finished(spark, table, "batch_id")
    last = max(merged, default=-1)
    return [merged[last]] if merged else [], [batches[n] for n in sorted(batches) if n > last]


def next_batch(spark: SparkSession, table: str) -> int:
    """The number after that of the last finished batch."""
    return max(_finished(spark, table, "batch_id"), default=-1) + 1


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """The rows of all batches, in part merged already; merge them to get the table."""
    merged, batches = _to_read(spark, table)
    return spark.read.parquet(*merged, *batches)


def add_batch(rows: DataFrame, table: str, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Add a batch; after ``MERGE_EVERY`` batches, also write them merged with all before.

    A batch that a stream replays is written even if it is there already, since
    the stream can only save its state once all rows have been computed.
    """
    spark, table = rows.sparkSession, table.rstrip("/")
    rows.write.parquet(f"{table}/batch_id={batch_id}-{uuid.uuid4().hex}")
    if len(_to_read(spark, table)[1]) >= MERGE_EVERY:
        merge(read_batches(spark, table)).write.parquet(f"{table}/merged_to={batch_id}-{uuid.uuid4().hex}")
