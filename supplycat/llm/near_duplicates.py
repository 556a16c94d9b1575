"""Group near-duplicate documents: a multi-index Hamming join of MinHash signatures, confirmed on full shingle sets.

Documents with equal shingle sets form one class at once. Each class has a
signature of ``VALUES`` MinHash values, of which ``KEPT_BITS`` bits are kept.
Two sets of similarity s differ in a share of about 1 - s of them, so pairs at
the wanted similarity differ in no more than a known number of values but for a
chance of ``MISSED``.

The index holds the first ``INDEXED`` values in parts of ``PART`` values. If a pair
differs in at most as many of them as allowed, then by the pigeonhole principle
at least one part differs in no more than its own allowance, so each class is
filed under every way to leave out that many values of each part. All pairs
within the allowed distance meet in a bucket.

Large groups never expand into all their pairs. First each member of a bucket is
compared with the bucket's most central member, and confirmed links are joined
into components. Then only members outside a bucket's main component remain
to be compared with those of other components. That happens in blocks, which take
the pairs whose whole signatures are near enough and pass on one link for each
two components that their sets join. Every link is confirmed on the full sets.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplycat.llm.components import connected_components
from supplycat.llm.membership import possible_members
from supplycat.llm.words import as_bytes, mix, windows, word_hashes, word_spans
from supplycat.session import settle

VALUES, KEPT_BITS = 256, 8
INDEXED, PART = 32, 4
MISSED = 2e-4
BLOCK = 1024

_FACTORS = np.random.default_rng(7).integers(0, 1 << 31, (VALUES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def allowed_distance(values: int, percent: int, missed: float = MISSED) -> int:
    """In how many of ``values`` MinHash values two sets of that similarity may differ, but for a chance of ``missed``."""
    p, left = 1 - percent / 100, 1.0
    for k in range(values + 1):
        left -= math.comb(values, k) * p ** k * (1 - p) ** (values - k)
        if left <= missed:
            return k
    return values


def index_patterns(distance: int) -> list[list[int]]:
    """The sets of indexed values under which a signature is filed.

    The parts' allowances plus one each sum to ``distance`` + 1: a pair that
    exceeded all of them would differ in more than ``distance`` values.
    """
    parts = [range(k, k + PART) for k in range(0, INDEXED, PART)]
    share, more = divmod(distance + 1, len(parts))
    patterns = []
    for k, part in enumerate(parts):
        allowance = share + (k < more) - 1
        if allowance >= 0:
            patterns += [list(kept) for kept in itertools.combinations(part, PART - allowance)]
    return patterns


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Distinct hashes of all runs of ``size`` words, A-Z folded; of the whole text if it has fewer words."""
    data = as_bytes(text)
    return np.unique(windows(word_hashes(data, *word_spans(data), fold_case=True), size))


def signature(found: np.ndarray) -> np.ndarray:
    """The MinHash values of a set of shingle hashes, 32 bits each."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(VALUES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(least, (short[at:at + 2048] * _FACTORS).min(axis=1), out=least)
    return least


def _sketch(batches: Iterator[pa.RecordBatch], size: int, patterns: list[list[int]]) -> Iterator[pa.RecordBatch]:
    widest = max(map(len, patterns))
    picks = np.array([[*p, *[INDEXED] * (widest - len(p))] for p in patterns])
    seeds = mix(np.arange(1, len(patterns) + 1, dtype=np.uint64))
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            counts, classes, values, keys = [], [], [], []
            for text in part.column(1):
                found = shingles(text.as_py(), size)
                counts.append(len(found))
                classes.append(int(mix(found).sum(dtype=np.uint64).astype(np.int64)))
                if not len(found):
                    values.append(None)
                    keys.append(None)
                    continue
                least = signature(found)
                values.append(least.astype(np.uint8).tobytes())
                indexed = np.append(least[:INDEXED].astype(np.uint64), np.uint64(0))
                key = seeds
                for column in picks.T:
                    key = mix(key * np.uint64(31) + indexed[column])
                keys.append(key.astype(np.int64))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(counts, pa.int64()), pa.array(classes, pa.int64()), pa.array(values, pa.binary()), pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "document", "n_shingles", "class", "values", "keys"])


def _links(rows: dict[str, np.ndarray], sets: list[np.ndarray], distance: int, percent: int) -> list[tuple[int, int]]:
    """Similar pairs of a group's members that join different components, one for each tested member and component."""
    ours, others = np.flatnonzero(rows["tested"]), np.flatnonzero(~rows["tested"])
    found = []
    for a in ours:
        b = others[(rows["component"][others] != rows["component"][a]) & (~rows["outside"][others] | (rows["class"][a] < rows["class"][others]))]
        b = b[(rows["values"][a] != rows["values"][b]).sum(axis=1) <= distance]
        b = b[(rows["keys"][a] == rows["keys"][b]).argmax(axis=1) == rows["place"][a]]  # a pair that shares several buckets belongs to the first
        if not len(b):
            continue
        own, theirs = sets[a], [sets[k] for k in b]
        every = np.concatenate(theirs)
        place = np.minimum(np.searchsorted(own, every), len(own) - 1)
        sizes = np.array([len(x) for x in theirs])
        both = np.add.reduceat((own[place] == every).astype(np.int64), np.cumsum(sizes) - sizes)
        b = b[100 * both >= percent * (len(own) + sizes - both)]
        found += [(a, b[k]) for k in np.unique(rows["component"][b], return_index=True)[1]]
    return found


def _compare(batches: Iterator[pa.RecordBatch], distance: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The links of each group of members; the rows of a group follow each other."""
    held: pa.Table | None = None
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
        if held is None or not len(held):
            continue
        group = np.stack([held["key"].to_numpy(), held["block"].to_numpy()], axis=1)
        starts = np.append(np.flatnonzero(np.append(True, (group[1:] != group[:-1]).any(axis=1))), len(group))
        if batch is not None:
            starts = starts[:-1]  # the last group may go on in the next batch
        if len(starts) > 1:
            done = held.slice(0, starts[-1])
            columns = {name: done[name].to_numpy() for name in ("class", "component", "outside", "tested", "place")}
            columns["values"] = np.frombuffer(b"".join(done["values"].to_pylist()), np.uint8).reshape(len(done), -1)
            columns["keys"] = pa.concat_arrays(chunk.flatten() for chunk in done["keys"].chunks).to_numpy().reshape(len(done), -1)
            sets = [np.frombuffer(x, np.uint32) for x in done["short"].to_pylist()]
            links = [(a + x, a + y) for a, b in zip(starts[:-1], starts[1:]) for x, y in _links({name: column[a:b] for name, column in columns.items()}, sets[a:b], distance, percent)]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(columns["class"][list(side)]) for side in zip(*links)], names=["a", "b"])
            held = held.slice(starts[-1]).combine_chunks()


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The shingle set of each text, and its ``short`` form of 32 bits each, which can only make sets look more alike."""
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            found = [shingles(text.as_py(), size) for text in part.column(1)]
            short = [(x >> np.uint64(32)).astype(np.uint32).tobytes() for x in found]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([x.astype(np.int64) for x in found], pa.list_(pa.int64())), pa.array(short, pa.binary())], names=["class", "found", "short"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    joined = pairs.join(sets.select(F.col("class").alias("b"), F.col("found").alias("theirs")), "b").join(sets.select(F.col("class").alias("a"), F.col("found").alias("ours")), "a")
    both = F.size(F.array_intersect("ours", "theirs"))
    return joined.filter(100 * both >= percent * (F.size("ours") + F.size("theirs") - both)).select("a", "b")


def _star_pairs(buckets: DataFrame) -> DataFrame:
    """Each class of a bucket with the bucket's most central one, that which shares buckets with most others."""
    weights = buckets.groupBy("class").agg(F.sum("size").alias("weight"))
    centres = buckets.join(weights, "class").groupBy("key").agg(F.max(F.struct("weight", "class"))["class"].alias("a"))
    return buckets.join(centres, "key").select("a", F.col("class").alias("b")).filter("a != b").distinct()


def _open_pairs(buckets: DataFrame, classes: DataFrame, sets: DataFrame, components: DataFrame, distance: int, percent: int) -> DataFrame:
    """Pairs of different components that share a bucket, with signatures near enough and sets that look similar."""
    placed = buckets.join(components.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    main = (
        placed.groupBy("key", "component").agg(F.count("*").alias("members"))
        .groupBy("key").agg(F.max(F.struct("members", "component"))["component"].alias("main"), F.count("*").alias("components"), F.sum("members").alias("size"))
        .filter("components > 1")
    )
    blocks = F.ceil(F.col("size") / BLOCK).cast("long")
    row = F.pmod(F.xxhash64("class"), F.col("blocks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    members = placed.drop("size").join(main, "key").withColumn("blocks", blocks).withColumn("outside", F.col("component") != F.col("main"))
    as_other = F.transform(every, lambda k: F.struct((k * F.col("blocks") + row).alias("block"), F.lit(False).alias("tested")))
    as_tested = F.when(F.col("outside"), F.transform(every, lambda k: F.struct((row * F.col("blocks") + k).alias("block"), F.lit(True).alias("tested")))).otherwise(F.array().cast("array<struct<block:bigint,tested:boolean>>"))
    sent = (
        members.join(classes.select("class", "values", "keys").join(sets.select("class", "short"), "class"), "class")
        .select("key", "class", "component", "outside", "values", "keys", "short", F.inline(F.concat(as_other, as_tested)))
        .select("key", "block", "class", "component", "outside", "tested", (F.array_position("keys", F.col("key")) - 1).alias("place"), "values", "keys", "short")
    )
    return sent.repartition("key", "block").sortWithinPartitions("key", "block").mapInArrow(functools.partial(_compare, distance=distance, percent=percent), "a long, b long")


def document_key(docs: DataFrame) -> Column:
    """A hash of doc_id and text together, by which a row of ``docs`` is known."""
    return F.xxhash64(docs["doc_id"].cast("long"), docs["text"].cast("binary"))


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles are similar to ``percent`` % or more, and group what is linked.

    Similarity is the size of the intersection over that of the union. A text
    with fewer words has one shingle, its whole word sequence; one without words,
    or null, has none and is linked with nothing. Returns doc_id, ``n_shingles``,
    ``component_id`` (the smallest doc_id that links lead to, its own included),
    ``kept`` and ``document``, the row's ``document_key``. A document is known by
    that key, so different texts that share a doc_id or have none are documents
    of their own. One document of each group is kept, that with the smallest
    doc_id; one without a doc_id only if no member has any. Repeated rows give a
    row each, all alike. An empty table gives none. Other columns are ignored.
    """
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("binary").alias("text"), document_key(docs).alias("document"))
    patterns = index_patterns(allowed_distance(INDEXED, percent))
    sketches = settle(texts.mapInArrow(functools.partial(_sketch, size=words, patterns=patterns), "doc_id long, document long, n_shingles long, class long, values binary, keys array<long>"), "sketches")
    worded = sketches.filter("n_shingles > 0")
    classes = settle(worded.groupBy("class").agg(F.min("document").alias("document"), F.first("values").alias("values"), F.first("keys").alias("keys")), "classes")

    filed = classes.select(F.explode("keys").alias("key"), "class")
    sizes = filed.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    buckets = settle(filed.join(sizes, "key"), "buckets")

    distance = allowed_distance(VALUES, percent, MISSED / 10)
    members = settle(buckets.select("class").distinct().join(classes.select("class", "document"), "class"), "members")
    sets = settle(possible_members(texts, "document", members).join(members, "document").dropDuplicates(["class"]).select("class", "text").mapInArrow(functools.partial(_sets, size=words), "class long, found array<long>, short binary"), "sets")

    links = settle(_confirmed(_star_pairs(buckets), sets, percent), "confirmed")
    components = connected_components(links)
    more = settle(_confirmed(_open_pairs(buckets, classes, sets, components, distance, percent), sets, percent), "confirmed")
    components = connected_components(links.union(more))

    joined = worded.select("doc_id", "document", "class").join(components.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "document"))
    smallest = joined.groupBy("component").agg(first.alias("first"))
    of_class = joined.select("class", "component").distinct().join(smallest, "component").select("class", "first")
    linked = F.col("n_shingles") > 0
    return sketches.join(of_class, "class", "left").select(
        "doc_id", "n_shingles", F.when(linked, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        (~linked | (F.col("document") == F.col("first.document"))).alias("kept"), "document")


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % or more of their three-word shingles."""
    return group_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=85)
