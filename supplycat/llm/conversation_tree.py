"""The tree of all beginnings that conversations share, with what sharing them would save.

A node is a distinct sequence of first turns; its members are the conversations
that begin so. Conversations that are equal as a whole first collapse into one
sequence with a weight and a list of the conversations that end there. From then
on only one conversation speaks for each sequence, so a thousand copies cost as
much as one. Sequences that no longer one begins with are the leaves.

The smallest conversation of a node also speaks for its own sequence, and it is
the smallest of every deeper node on its way. So each node belongs to exactly one
sequence, and what is summed over a subtree is summed along sequences first.

A beginning is known by 128 bits: its turns are hashed with their places, and the
hashes are joined by exclusive or. No conversation is ever held as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplycat.session import settle

IDS_IN_RUN = 4096


def _node(depth: Column, a: Column, b: Column) -> Column:
    return F.struct(depth.cast("long").alias("depth"), a.alias("a"), b.alias("b"))


def _beginnings(turns: DataFrame) -> DataFrame:
    """For each turn the node that it completes, the node before it and the bytes of its text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    placed = turns.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text")).withColumn("depth", F.row_number().over(order))
    hashed = placed.select("conv_id", "depth", F.octet_length("text").cast("long").alias("bytes"), F.xxhash64("depth", "role", "text").alias("own_a"), F.xxhash64("text", "role", "depth", F.lit(1)).alias("own_b"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = hashed.withColumn("a", F.bit_xor("own_a").over(so_far)).withColumn("b", F.bit_xor("own_b").over(so_far))
    before = _node(F.col("depth") - 1, F.col("a").bitwiseXOR(F.col("own_a")), F.col("b").bitwiseXOR(F.col("own_b")))
    return joined.select("conv_id", _node(F.col("depth"), F.col("a"), F.col("b")).alias("node"), before.alias("parent"), "bytes")


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's list of ids, which comes in runs that follow each other."""
    node, digest = None, hashlib.sha256()
    ended = lambda: pa.RecordBatch.from_arrays([pa.array([node], batch.schema.field("node").type), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])
    for batch in batches:
        for own, ids in zip(batch["node"].to_pylist(), batch["ids"]):
            if own != node:
                if node is not None:
                    yield ended()
                node, digest = own, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.as_py().encode())
    if node is not None:
        yield ended()


def _end_lists(ends: DataFrame) -> DataFrame:
    """The digest of the ids that end at each node, in rising order.

    Ids are joined in runs of neighbouring numbers first, so even a list of most
    conversations reaches its last task as few rows, and is never held there.
    """
    runs = ends.groupBy("node", F.floor(F.col("conv_id") / IDS_IN_RUN).alias("run")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return runs.repartition("node").sortWithinPartitions("node", "run").select("node", "ids").mapInArrow(_digest_runs, "node struct<depth:long,a:long,b:long>, ends_sha256 string")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the tree over ``turns`` (conv_id, turn, role, text), from the root, which has no turn.

    ``conversations`` (conv_id) may name further conversations, which have no
    turns and end at the root. Turns are ordered by ``turn``, nulls first, then by
    role and text; a null role or text is empty, repeated turns count each, and
    rows without a conv_id take no part. Without conversations there are no nodes.
    Other columns are ignored.

    Returns for each node ``conv_id``, its smallest member; ``depth``;
    ``parent_conv_id``, its parent's conv_id, null for the root; ``n_convs``, its
    members; ``n_children``; ``n_leaves``, the childless nodes in its subtree, itself
    included; ``saved_tokens``, the bytes of last texts that members after the first
    repeat, summed over its subtree; and ``ends_sha256``, the SHA-256 of the ids of
    conversations that end there, rising and joined by commas.
    """
    beginnings = settle(_beginnings(turns), "beginnings")
    root = _node(F.lit(0), F.lit(0).cast("long"), F.lit(0).cast("long"))
    named = beginnings.select("conv_id", "node")
    for more in [turns] if conversations is None else [turns, conversations]:
        named = named.union(more.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), root))
    ends = settle(named.groupBy("conv_id").agg(F.max("node").alias("node")), "ends")

    sequences = ends.groupBy("node").agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"))
    speaking = beginnings.join(sequences.select("conv_id", "weight"), "conv_id")
    begun = speaking.select(F.col("parent").alias("node")).distinct()
    leaves = sequences.join(begun, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    rows = settle(
        speaking.select("conv_id", "node", "parent", "bytes", "weight")
        .union(sequences.select("conv_id", root, F.lit(None), F.lit(0), "weight"))
        .join(leaves, "conv_id", "left"), "sequences")

    nodes = settle(rows.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.first("parent").alias("parent"), F.first("bytes").alias("bytes")), "nodes")
    saved = nodes.select("conv_id", "node", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("node")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    along = rows.join(saved, ["conv_id", "node"], "left").withColumn("saved", F.sum(F.coalesce("saved", F.lit(0))).over(below))
    sums = along.groupBy("node").agg(F.sum("saved").alias("saved_tokens"), F.count("leaf").alias("n_leaves"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(sums, "node").join(children, "node", "left").join(_end_lists(ends), "node", "left").join(parents, "parent", "left")
        .select("conv_id", F.col("node.depth").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves",
                "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
    )
