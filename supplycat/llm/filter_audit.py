"""Audit how corpus filters interact: what each removes at each step of every order in which they could run.

Which step of an order removes a document depends only on the set of filters that
it fails, its mask. So each mask stands for one very wide integer, made of fields
of 64 bits: one for each step of each order, 1 where that step removes the
document and 0 elsewhere. Adding such integers counts all steps of all orders at
once, and no field can run over into the next, since no part has 2**64 documents.
Each task adds up the documents that it holds, and the sums of a part are added in
turn, so a part of any size comes down to one integer.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FIELD = 64
HELD_PARTS = 1000


@functools.lru_cache(maxsize=4)
def wide_counters(filters: int, groups: int) -> list[list[int]]:
    """The wide integer of each mask of failed filters and each mask of groups that a document is in.

    The lowest field counts documents. Then come the steps of all orders for all
    documents, and again for those of each group.
    """
    orders = list(itertools.permutations(range(filters)))
    steps = len(orders) * filters
    table = []
    for failed in range(1 << filters):
        removed = 0
        for k, order in enumerate(orders):
            step = next((s for s, f in enumerate(order) if failed >> f & 1), None)
            if step is not None:
                removed |= 1 << FIELD * (k * filters + step)
        table.append([1 | sum(removed << FIELD * (1 + steps * g) for g in range(groups + 1) if g == 0 or of >> g - 1 & 1) for of in range(1 << groups)])
    return table


def _pack(sums: dict[str, int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([x.to_bytes(-(-x.bit_length() // 8), "little") for x in sums.values()], pa.binary())], names=["part", "counters"])


def _add_documents(batches: Iterator[pa.RecordBatch], filters: int, groups: int) -> Iterator[pa.RecordBatch]:
    """The sum of the wide integers of each part's documents in this task."""
    wide, sums = wide_counters(filters, groups), {}
    for batch in batches:
        alike = pa.Table.from_batches([batch]).group_by(["part", "failed", "of"]).aggregate([("documents", "sum")])
        for part, failed, of, documents in zip(*(alike[c].to_pylist() for c in ("part", "failed", "of", "documents_sum"))):
            sums[part] = sums.get(part, 0) + documents * wide[failed][of]
        if len(sums) > HELD_PARTS:
            yield _pack(sums)
            sums = {}
    if sums:
        yield _pack(sums)


def _report(part: str, total: int, filters: list[str], groups: list[str]) -> pa.RecordBatch:
    """Unpack the counters of a part into a row for each step of each order."""
    orders = np.array(list(itertools.permutations(range(len(filters)))))
    fields = np.frombuffer(total.to_bytes(FIELD // 8 * (1 + orders.size * (1 + len(groups))), "little"), "<u8").astype(np.int64)
    documents, (removed, *lost) = fields[0], fields[1:].reshape(-1, *orders.shape)
    of_filter = [removed[orders == f] for f in range(len(filters))]
    fails = np.array([removed[orders[:, 0] == f, 0].max() for f in range(len(filters))])
    alone = np.array([removed[orders[:, -1] == f, -1].max() for f in range(len(filters))])
    columns = {
        "part": [part] * orders.size, "filter_order": np.repeat(["".join(filters[f] for f in order) for order in orders], len(filters)),
        "step": np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders)), "kept": (documents - removed.cumsum(axis=1)).ravel(), "removed": removed.ravel(),
        "redundant": (fails[orders] - removed).ravel(), "unique_fails": alone[orders].ravel(),
        **{f"{name}_lost": found.ravel() for name, found in zip(groups, lost)}, "shapley": np.array([x.sum() for x in of_filter])[orders].ravel(),
    }
    return pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in columns.items()})


def _add_parts(batches: Iterator[pa.RecordBatch], filters: list[str], groups: list[str]) -> Iterator[pa.RecordBatch]:
    """The report of each part, whose sums follow each other."""
    part, total = None, 0
    for batch in batches:
        for name, counters in zip(batch["part"].to_pylist(), batch["counters"]):
            if name != part and part is not None:
                yield _report(part, total, filters, groups)
                total = 0
            part, total = name, total + int.from_bytes(counters.as_py(), "little")
    if part is not None:
        yield _report(part, total, filters, groups)


def audit_filters(rows: DataFrame, part: Column, filters: dict[str, Column], groups: dict[str, Column], documents: Column | None = None) -> DataFrame:
    """Count for each part of ``rows``, each order of ``filters`` and each step what that step does.

    ``filters`` tells for each name (one letter) whether a row fails it, ``groups``
    whether it belongs to a group whose losses are counted apart; null counts as
    no. A row stands for one document, or for as many as ``documents`` says. With
    n filters there are n! orders, so n is meant to be small (5 give 120).

    Returns part (null becomes the empty string), ``filter_order``, ``step`` from 1,
    and as counts of documents: ``kept`` after the step; ``removed`` by it;
    ``redundant``, which fail its filter but went before; ``unique_fails``, which
    fail no other filter; ``<group>_lost``, which the step removes of each group;
    and ``shapley``, what its filter removes in all orders together. Repeated rows
    count each; an empty table gives no rows. Other columns are ignored.
    """
    mask = lambda conditions: functools.reduce(Column.__add__, [F.when(c, 1 << k).otherwise(0) for k, c in enumerate(conditions)], F.lit(0))
    chosen = rows.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), mask(filters.values()).alias("failed"), mask(groups.values()).alias("of"),
                         (F.lit(1) if documents is None else documents).cast("long").alias("documents"))
    sums = chosen.mapInArrow(functools.partial(_add_documents, filters=len(filters), groups=len(groups)), "part string, counters binary")
    counts = ", ".join(f"{name} long" for name in ["kept", "removed", "redundant", "unique_fails", *(f"{g}_lost" for g in groups), "shapley"])
    return sums.repartition("part").sortWithinPartitions("part").mapInArrow(
        functools.partial(_add_parts, filters=list(filters), groups=list(groups)), f"part string, filter_order string, step int, {counts}")


def text_failures(text: Column) -> dict[str, Column]:
    """Filters that look at one text alone: A too short, B too repetitive, C too many capitals, D with symbols of markup or code."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 50, "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text), "D": text.rlike(r"[#$%&*|]"),
    }


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit five filters over ``docs`` (doc_id, text, source) with what ``labels`` (doc_id, quality, toxic) says of the lost ones.

    To the four of ``text_failures`` comes E: another document with a smaller
    doc_id has the same text, be it removed or not. Of documents that share the
    smallest doc_id, or all lack one, one counts as the first. A null text is
    empty. Of several labels of a document any that says 1 counts. Copies of a text are
    first counted by source and label, so no task meets them all.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    read = docs.select(docs["doc_id"], docs["source"].cast("string").alias("part"), F.sha2(text.cast("binary"), 256).alias("digest"), F.struct(*(c.alias(k) for k, c in text_failures(text).items())).alias("fails"))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    alike = (
        read.join(known, "doc_id", "left").groupBy("digest", "fails", "part", "good", "toxic")
        .agg(F.count("*").alias("documents"), F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id")).alias("first"))
        .withColumn("place", F.row_number().over(Window.partitionBy("digest").orderBy("first")))
    )
    first = F.when(F.col("place") == 1, 1).otherwise(0)
    counted = alike.withColumn("copies", F.explode(F.array(F.struct(F.lit(True).alias("later"), (F.col("documents") - first).alias("documents")), F.struct(F.lit(False).alias("later"), first.cast("long").alias("documents")))))
    failures = {k: F.col("fails").getField(k) for k in "ABCD"} | {"E": F.col("copies.later")}
    return audit_filters(counted.filter("copies.documents > 0"), F.col("part"), failures, {"good": F.col("good"), "toxic": F.col("toxic")}, F.col("copies.documents"))


def audited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source in every order."""
    return audit_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
