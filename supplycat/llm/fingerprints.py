"""Fingerprints of documents that follow edits: sums of wide vectors, one hashed from each paragraph.

A paragraph is a line with at least one word. Its vector has two parts.
``EQUALITY`` lanes come from a cryptographic hash of its bytes and are summed
modulo 2**32, so equal multisets of paragraphs, and in practice no others, have
equal sums. ``LIKENESS`` counters are summed modulo 2**32: every word with up to
two words after it in the paragraph adds 1 to or takes 1 from one of them, so
the angle between two documents' counters tells how much text they share.

Sums don't depend on the order of paragraphs, and adding or removing one takes
its vector alone: ``combine`` and ``remove`` never need the rest of the text.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplycat.llm.words import as_bytes, mix, word_hashes, word_spans

EQUALITY = 16
LIKENESS = 256

Sums = tuple[np.ndarray, np.ndarray]


def fingerprint(text: bytes | None) -> Sums:
    """The summed vectors of all paragraphs of a UTF-8 text; zeros for a text without words."""
    equality = np.zeros(EQUALITY, np.uint32)
    data = as_bytes(text)
    starts, ends = word_spans(data)
    if not len(starts):
        return equality, np.zeros(LIKENESS, np.uint32)
    for paragraph in text.split(b"\n"):
        if paragraph.strip():
            equality += np.frombuffer(hashlib.blake2b(paragraph, digest_size=4 * EQUALITY).digest(), "<u4")
    paragraph_of = np.searchsorted(np.flatnonzero(data == 10), starts)
    words = word_hashes(data, starts, ends)
    run = mix(words)
    for k in (1, 2):
        near = paragraph_of[k:] == paragraph_of[:-k]
        run[:-k][near] = mix(run[:-k][near] * np.uint64(31) + words[k:][near])
    place = (run % np.uint64(LIKENESS)).astype(np.int64)
    sign = (run >> np.uint64(40) & np.uint64(1)).astype(bool)
    counters = np.bincount(place[sign], minlength=LIKENESS) - np.bincount(place[~sign], minlength=LIKENESS)
    return equality, counters.astype(np.uint32)


def combine(a: Sums, b: Sums) -> Sums:
    """The fingerprint of both texts' paragraphs together."""
    return a[0] + b[0], a[1] + b[1]


def remove(a: Sums, b: Sums) -> Sums:
    """The fingerprint of the paragraphs of ``a`` without those of ``b``."""
    return a[0] - b[0], a[1] - b[1]


def likeness(a: Sums, b: Sums) -> float:
    """How much text two fingerprints share, from 0 to 1.

    The cosine between the counters, 1 for equal fingerprints and 0 where only
    one is empty. For texts that share nothing it stays near 0, by about
    ``LIKENESS ** -0.5``.
    """
    if np.array_equal(a[0], b[0]) and np.array_equal(a[1], b[1]):
        return 1.0
    x, y = a[1].astype(np.int32).astype(float), b[1].astype(np.int32).astype(float)
    scale = float(np.sqrt((x @ x) * (y @ y)))
    return min(1.0, max(0.0, float(x @ y) / scale)) if scale else 0.0


def as_text(sums: Sums) -> str:
    return base64.b64encode(sums[0].astype("<u4").tobytes() + sums[1].astype("<u4").tobytes()).decode()


def from_text(printed: str) -> Sums:
    raw = base64.b64decode(printed)
    return np.frombuffer(raw[:4 * EQUALITY], "<u4"), np.frombuffer(raw[4 * EQUALITY:], "<u4")


def _fingerprints(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    recent: dict[bytes, Sums] = {}

    def of(text: bytes) -> Sums:
        found = recent.pop(text, None)
        return fingerprint(text) if found is None else found

    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            prints: list[list[str]] = [[] for _ in names]
            alike: list[list[float]] = [[] for _ in names[1:]]
            for row in zip(*(column.to_pylist() for column in part.columns[1:])):
                texts = [text or b"" for text in row]
                sums = [of(text) for text in texts]
                recent = dict(zip(texts, sums))  # neighbouring rows often hold the same text
                for k, own in enumerate(sums):
                    prints[k].append(as_text(own))
                    if k:
                        alike[k - 1].append(likeness(sums[0], own))
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, prints), *(pa.array(x, pa.float64()) for x in alike)], names=["key", *(f"fingerprint_{n}" for n in names), *(f"near_{n}" for n in names[1:])])


def fingerprint_texts(rows: DataFrame, key: str, texts: list[str]) -> DataFrame:
    """Fingerprint one or more text columns of each row, and compare the first with the others.

    Returns ``key`` (the named column as it is), ``fingerprint_<name>`` for each
    column in ``texts`` and ``near_<name>``, the likeness of the first column's
    fingerprint to each other one's. Null counts as an empty text. Repeated rows
    give a row each, an empty table none; other columns are ignored.
    """
    chosen = rows.select(rows[key].alias("key"), *(rows[t].cast("binary").alias(f"text_{k}") for k, t in enumerate(texts)))
    kind = chosen.schema["key"].dataType.simpleString()
    schema = ", ".join([f"key {kind}", *(f"fingerprint_{t} string" for t in texts), *(f"near_{t} double" for t in texts[1:])])
    return chosen.mapInArrow(functools.partial(_fingerprints, names=texts), schema)
