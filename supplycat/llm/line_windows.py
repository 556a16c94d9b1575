"""Remove passages that an earlier document or an earlier place already holds, by windows of three units.

A unit is a line with text. A line of more than ``LONGEST`` words is cut into
units of 5 to ``LONGEST`` words, at places that its own words set: sentence ends
first, else the least word hash around. The same passage is therefore cut alike
wherever it stands, and one of over 50 words holds a window of three units, be it
a few lines, one line or, but for a chance of less than 1 in 100, a part of one.

Every three consecutive units make a window, whatever lies around them. A window
seen before, in the order of doc_id and position, is a repeat, and its units go;
windows overlap, so a repeated passage is covered as a whole, but for the words
before the first and after the last common cut where it begins or ends within a
line. Units are compared without blanks at their ends. Documents of fewer than
three units have no window and stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplycat.llm.words import as_bytes, windows, word_hashes, word_spans

WINDOW = 3
LONGEST = 12
REACH = 4
KNOWN = 100_000

_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[list(b".!?")] = True


def line_units(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end offsets of the units in the bytes ``data``, and the line number of each."""
    starts, ends = word_spans(data)
    if not len(starts):
        return starts, ends, starts
    line = np.searchsorted(np.flatnonzero(data == 10), starts)
    cut = np.append(line[1:] != line[:-1], True)
    sizes = np.diff(np.flatnonzero(cut), prepend=-1)
    if sizes.max() > LONGEST:
        # a cut follows the word with the least key within REACH words; line ends have the least of all, so none lies near them
        keys = word_hashes(data, starts, ends) >> np.uint64(1) | np.where(_ENDS_SENTENCE[data[ends - 1]], np.uint64(0), np.uint64(1 << 63))
        keys[cut] = 0
        least = np.repeat(sizes > LONGEST, sizes)
        least[:REACH] = False
        for k in range(1, REACH + 1):
            least[k:] &= keys[k:] < keys[:-k]
            least[:-k] &= keys[:-k] <= keys[k:]
        sizes = np.diff(np.flatnonzero(cut | least), prepend=-1)
        # what is still too long is divided evenly
        size = np.repeat(sizes, sizes)
        place = np.arange(len(starts)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        parts = -(-size // LONGEST)
        cut = (place + 1) * parts // size > place * parts // size
    last = np.flatnonzero(cut)
    return starts[np.append(0, last[:-1] + 1)], ends[last], line[last]


def _seen_before(found: np.ndarray, documents: list[tuple], row: np.ndarray, unit: np.ndarray, known: dict[int, tuple]) -> np.ndarray:
    """Which windows ``found`` surely repeat one that this task has returned.

    ``known`` holds the earliest place so far of windows that occur often. It only
    saves work: what it doesn't know is compared after the shuffle.
    """
    distinct, counts = np.unique(found, return_counts=True)
    often = np.union1d(distinct[counts > 1], np.fromiter(known, np.int64, len(known)))
    seen = np.zeros(len(found), bool)
    for k in np.flatnonzero(np.isin(found, often)).tolist():
        window, place = int(found[k]), (*documents[row[k]], int(unit[k]))
        if window in known and known[window] < place:
            seen[k] = True
        else:
            known[window] = place
    if len(known) > KNOWN:
        known.clear()
    return seen


def _unit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each window: its document, its hash, the number of its first unit in the document, and whether it surely is a repeat."""
    known: dict[int, tuple] = {}
    for batch in batches:
        for at in range(0, len(batch), 100):
            part = batch.slice(at, 100)
            texts = [text.as_py() or b"" for text in part.column("text")]
            data = as_bytes(b"\n".join(texts))
            starts, ends, _ = line_units(data)
            if len(starts) < WINDOW:
                continue
            begins = np.cumsum([0, *(len(text) + 1 for text in texts[:-1])])
            row = np.searchsorted(begins, starts, "right") - 1
            unit = np.arange(len(row)) - np.searchsorted(row, row)
            whole = np.flatnonzero(row[:1 - WINDOW] == row[WINDOW - 1:])
            found = windows(word_hashes(data, starts, ends), WINDOW)[whole].astype(np.int64)
            documents = [(doc_id is not None, doc_id, document) for doc_id, document in zip(part["doc_id"].to_pylist(), part["document"].to_pylist())]
            seen = _seen_before(found, documents, row[whole], unit[whole], known)
            own = part.drop_columns("text").take(pa.array(row[whole]))
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(found), pa.array(unit[whole].astype(np.int32)), pa.array(seen)], names=[*own.schema.names, "window", "first", "seen"])


def without_units(text: bytes, firsts: list[int]) -> tuple[bytes, int]:
    """``text`` without the windows that begin at the units ``firsts``, and how many lines went or lost a part.

    Blank lines within a window go with it. Where a part of a line goes, one blank
    stands between what is left on both sides.
    """
    starts, ends, line = line_units(as_bytes(text))
    first = np.unique(firsts)
    gone = np.zeros(len(starts), bool)
    for k in range(WINDOW):
        gone[first + k] = True
    lines: list[bytes | None] = text.split(b"\n")
    touched = np.unique(np.concatenate([np.arange(line[k], line[k + WINDOW - 1] + 1) for k in first]))
    for k, a, b in zip(touched.tolist(), np.searchsorted(line, touched), np.searchsorted(line, touched, "right")):
        left = np.flatnonzero(~gone[a:b]) + a
        runs = np.split(left, np.flatnonzero(np.diff(left) > 1) + 1) if len(left) else []
        lines[k] = b" ".join(text[starts[run[0]]:ends[run[-1]]] for run in runs) if runs else None
    return b"\n".join(x for x in lines if x is not None), len(touched)


def _cut(texts: pa.Array, firsts: pa.Array) -> pa.Array:
    found = [None if x is None or not k else without_units(x, k) for x, k in zip(texts.to_pylist(), firsts.to_pylist())]
    return pa.array([x and {"text": x[0], "lines": x[1]} for x in found], pa.struct([("text", pa.binary()), ("lines", pa.int32())]))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """For each ``document`` (a hash) with repeated windows, the numbers of the units at which they begin.

    The first occurrence of a window, by doc_id and place, isn't a repeat. Tasks
    already tell most repeats of very common windows; these are spread by document,
    so that no later task meets all occurrences of one.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "document", docs["text"].cast("binary").alias("text")).mapInArrow(_unit_windows, f"doc_id {kind}, document long, window long, first int, seen boolean")
    spread = found.withColumn("window", F.when(F.col("seen"), F.col("document")).otherwise(F.col("window")))
    order = Window.partitionBy("seen", "window").orderBy("doc_id", "document", "first")
    later = spread.withColumn("rank", F.rank().over(order)).filter("seen OR rank > 1")
    return later.groupBy("document").agg(F.collect_set("first").alias("firsts"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with their columns, where ``text`` lacks its repeated passages; ``removed_lines`` says how many lines went or lost a part.

    Null texts stay null and empty ones empty. A document is known by its doc_id
    and text together, so different texts that share a doc_id or have none are
    documents of their own; rows equal in both count as one and stay alike. A
    column ``removed_lines`` that ``docs`` already has is replaced.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("document"), F.struct(*(c for c in docs.columns if c != "text")).alias("row"))
    joined = rows.join(repeated_windows(rows), "document", "left")
    affected = F.when(F.col("firsts").isNotNull(), F.col("text").cast("binary"))  # other texts aren't sent to Python
    cut = joined.withColumn("cut", F.arrow_udf(_cut, "text binary, lines int")(affected, "firsts"))
    text = F.when(F.col("cut").isNull(), F.col("text")).otherwise(F.col("cut.text").cast("string"))
    own = [text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns if c != "removed_lines"]
    return cut.select(*own, F.coalesce("cut.lines", F.lit(0)).alias("removed_lines"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without passages of three units or more that occurred before."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)
