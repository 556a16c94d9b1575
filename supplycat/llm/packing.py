"""Pack tokenised documents into training sequences, keeping their order and wasting little space.

The documents of a partition form one stream of token ids, each document
closed by an end id. The stream is cut into windows of at most ``length``
tokens. A dynamic programme picks the cuts: a window costs the padding it
needs, a cut inside a document costs a truncation penalty, and cuts lie at
document ends, sentence ends or, in a sentence that fits no window, anywhere.
The best earlier cut for each position comes from a monotone queue over the
positions that one window can reach. Windows whose length is a power of two
need no padding, so those transitions cost only a small fee.

Partitions are packed on their own, in runs of about 260,000 tokens; what
the last window of a run holds moves on to the next run, and the remainder of
the last run is split into powers of two. There is no shuffle, and a lost task
repeats with the same result.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplycat.llm.token_cache import word_tokens

RUN_TOKENS = 1 << 18
SENTENCE_PENALTY = 4
BROKEN_SENTENCE_PENALTY = 64
SHORT_WINDOW_FEE = 8
SHORTEST_WINDOW = 128

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def choose_cuts(ends: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """The cheapest way to cut a stream into windows of at most ``length`` tokens.

    ``ends`` are the allowed cut positions, rising, the last one the end of the
    stream, no two (nor the first and 0) further apart than ``length``.
    ``penalties`` says what a cut at each costs. Returns the chosen positions.
    """
    at = np.concatenate([[0], ends])
    exact: dict[int, list[int]] = {}
    size = SHORTEST_WINDOW
    while size < length:
        found = np.searchsorted(at, at - size)
        for j in np.flatnonzero((at >= size) & (at[found] == at - size)).tolist():
            exact.setdefault(j, []).append(int(found[j]))
        size *= 2
    position, penalty = at.tolist(), [0, *penalties.tolist()]
    cost, origin = [0] * len(position), [0] * len(position)
    level = [0] * len(position)  # cost plus position: what the queue keeps rising
    queue, head = [0], 0
    for j in range(1, len(position)):
        here = position[j]
        while position[queue[head]] < here - length:
            head += 1
        i = queue[head]
        best = level[i] + length - here
        if j in exact:
            for k in exact[j]:
                if cost[k] + SHORT_WINDOW_FEE < best:
                    best, i = cost[k] + SHORT_WINDOW_FEE, k
        cost[j], origin[j] = best + penalty[j], i
        level[j] = own = cost[j] + here
        while len(queue) > head and level[queue[-1]] >= own:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(position) - 1
    while j:
        cuts.append(position[j])
        j = origin[j]
    return cuts[::-1]


def powers_of_two(count: int) -> list[int]:
    """The powers of two that sum to ``count``, largest first."""
    return [1 << k for k in range(count.bit_length() - 1, -1, -1) if count >> k & 1]


class _Stream:
    """Token ids waiting to be packed, and which documents they belong to."""

    def __init__(self, length: int, sentence_end: np.ndarray, first_sequence: int):
        self.length, self.sentence_end, self.next_sequence = length, sentence_end, first_sequence
        self.parts: list[tuple[int, int, int, np.ndarray]] = []  # doc_id, start in the document, its tokens, ids
        self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(ids), RUN_TOKENS):
            part = ids[start:start + RUN_TOKENS]
            self.parts.append((doc_id, start, len(ids), part))
            self.tokens += len(part)
            if self.tokens >= RUN_TOKENS:
                yield self.flush(last=False)

    def _cut_positions(self, ids: np.ndarray, document_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sentence = np.flatnonzero(self.sentence_end[ids]) + 1
        ends = np.union1d(sentence, np.append(document_ends, len(ids)))
        gaps = np.diff(ends, prepend=0)
        step = self.length // 8
        forced = [np.arange(ends[k] - gaps[k] + step, ends[k], step) for k in np.flatnonzero(gaps > self.length)]
        every = np.union1d(ends, np.concatenate(forced)) if forced else ends
        penalties = np.full(len(every), BROKEN_SENTENCE_PENALTY)
        penalties[np.searchsorted(every, sentence)] = SENTENCE_PENALTY
        penalties[np.searchsorted(every, document_ends)] = 0
        return every, penalties

    def flush(self, last: bool) -> pa.RecordBatch:
        """Pack what waits. Unless it is the ``last`` run, the final window stays for the next one."""
        ids = np.concatenate([p[3] for p in self.parts])
        part_ends = np.cumsum([len(p[3]) for p in self.parts])
        whole = [start + len(own) == total for _, start, total, own in self.parts]  # a very long document waits in several parts
        cuts = choose_cuts(*self._cut_positions(ids, part_ends[whole]), self.length)
        if last:
            start = cuts[-2] if len(cuts) > 1 else 0
            if len(ids) - start < self.length:
                cuts[-1:] = (start + np.cumsum(powers_of_two(len(ids) - start))).tolist()
        else:
            cuts.pop()
        done = cuts[-1]
        window_starts = np.array([0, *cuts[:-1]])
        part_starts = part_ends - [len(p[3]) for p in self.parts]
        starts = np.union1d(window_starts, part_starts[part_starts < done])
        ends = np.append(starts[1:], done)
        part = np.searchsorted(part_ends, starts, "right")
        window = np.searchsorted(window_starts, starts, "right") - 1
        batch = pa.RecordBatch.from_arrays([
            pa.array([self.parts[p][0] for p in part], pa.int64()),
            pa.array(starts - part_starts[part] + [self.parts[p][1] for p in part], pa.int64()),
            pa.array(ends - starts, pa.int64()),
            pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
            pa.array([self.parts[p][2] for p in part], pa.int64()),
            pa.array(window + self.next_sequence, pa.int64()),
            pa.array(starts - window_starts[window], pa.int64()),
        ], names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
        self.next_sequence += len(cuts)
        rest = []
        for (doc_id, start, total, own), begin, end in zip(self.parts, part_starts, part_ends):
            if end > done:
                skip = max(0, done - int(begin))
                rest.append((doc_id, start + skip, total, own[skip:]))
        self.parts, self.tokens = rest, len(ids) - done
        return batch


def _pack(batches: Iterator[pa.RecordBatch], tokenizer_file: str, length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    words = word_tokens(tokenizer_file)
    stream = _Stream(length, words.sentence_ends(), TaskContext.get().partitionId() << 32)
    end = np.array([end_id], "<u4").tobytes()
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = np.frombuffer(words.encode(text.as_py() or "") + end, "<u4")
            yield from stream.add(doc_id, ids)
    if stream.parts:
        yield stream.flush(last=True)


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``length`` tokens.

    Returns one row per piece of a document: ``start``, the tokens of its
    document before it; ``length``; ``ids``, its tokens as little-endian
    unsigned 32-bit integers; ``doc_tokens``, all tokens of its document with
    the end id; ``sequence_id``; and ``offset``, its place in the sequence.
    Every token lies in exactly one piece, and pieces fill a sequence without
    gaps. A sequence shorter than ``length`` is meant to be padded to it unless
    its length is a power of two.

    A null or empty text is a document of its end id alone. Repeated rows are
    packed each; rows without a doc_id keep null. An empty table gives no
    pieces. Other columns are ignored.
    """
    run = functools.partial(_pack, tokenizer_file=tokenizer_file, length=length, end_id=end_id)
    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in packed sequences of 4096 tokens, with a checksum of each piece's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
