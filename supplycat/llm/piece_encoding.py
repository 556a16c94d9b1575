"""Encode texts with a merge-type SentencePiece model by backtracking, and decode them again.

Merging pairs by score has one outcome for a text, and a sequence of pieces
is that outcome exactly when each two neighbours are compatible: merging their
joined characters again gives the same two pieces. So the encoder takes the
longest piece that an Aho-Corasick automaton finds at a position, checks it
against the piece before, tries shorter ones, and steps back where none fits.
A bitfield marks positions from which no way leads on, so none is tried twice.

A text is first cut where no piece can reach across: before a space that
follows other characters, around line ends and between a letter and closing
punctuation. Runs of spaces, whose pieces
share one score and merge from the left, are cut off and filled with the
longest of them. Characters that no piece covers become their UTF-8 bytes.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MOST_REMEMBERED = 400_000
LONGEST_REMEMBERED = 64
SPACE = "▁"
_LETTERS, _CLOSING = "[A-Za-zÀ-ÖØ-öø-ÿ]", "[.,;:!?|]"
_LETTER_CLOSED = re.compile(_LETTERS + _CLOSING)


class PieceEncoder:
    """Exact encoder for models of merge type with identity normalisation, a leading space and byte fallback.

    Pieces must not hold a space after another character or closing punctuation
    after a letter, as is usual for models trained to split there; other models
    are refused.
    """

    def __init__(self, model_file: str):
        self.model = SentencePieceProcessor(model_file=model_file)
        kinds = range(self.model.get_piece_size())
        plain = [k for k in kinds if not (self.model.is_byte(k) or self.model.is_control(k) or self.model.is_unknown(k) or self.model.is_unused(k))]
        self.ids = {self.model.id_to_piece(k): k for k in plain}
        self.score = {piece: self.model.get_score(k) for piece, k in self.ids.items()}
        self.known = frozenset("".join(self.ids))
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids) or not self.known <= self.ids.keys() or "\n" in self.known or any(map(_LETTER_CLOSED.search, self.ids)):
            raise ValueError(f"{model_file}: pieces that join words, lines, a letter with closing punctuation or characters without a piece of their own are not supported")
        self.byte_ids = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest_run = max(len(piece) for piece in self.ids if not piece.strip(SPACE))
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.shorter_piece: dict[str, str] = {}
        self.seams: tuple[dict, dict] = ({}, {})
        self.pairs: dict[tuple[str, str], bool] = {}
        self.segments: dict[str, bytes] = {}

    def merge(self, text: str, whole: bool = True) -> list[str]:
        """Join neighbours, highest score and then leftmost first, until none can be joined; if not ``whole``, until two parts are left."""
        parts = list(text)
        while len(parts) > (1 if whole else 2):
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            k = scores.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def seam(self, piece: str, side: int) -> list[tuple[str, float]]:
        """The parts that stand at the left (0) or right (1) end of a piece while it is merged, with the score of the merge that ends each.

        Empty for a piece that merging its characters doesn't give.
        """
        found = self.seams[side].get(piece)
        if found is None:
            parts, found = self.merge(piece, whole=False), []
            if len(piece) == 1:
                found = [(piece, -np.inf)]
            elif len(parts) == 2 and (inner := self.seam(parts[side], side)):
                found = [*inner[:-1], (parts[side], self.score[piece]), (piece, -np.inf)]
            self.seams[side][piece] = found
        return found

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging both pieces' characters again gives the same two pieces.

        Retraces the merges on both sides of the seam, highest score first. The
        pieces are incompatible if two parts that face each other there would
        have joined before either was taken up by its own piece.
        """
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= MOST_REMEMBERED:
                self.pairs.clear()
            known = self.pairs[left, right] = self._retrace(self.seam(left, 1), self.seam(right, 0))
        return known

    def _retrace(self, ours: list[tuple[str, float]], theirs: list[tuple[str, float]]) -> bool:
        i = j = 0
        while ours and theirs:
            (a, ends_a), (b, ends_b) = ours[i], theirs[j]
            joined = self.score.get(a + b)
            if joined is not None and joined > ends_a and joined >= ends_b:
                return False
            if ends_a == ends_b == -np.inf:
                return True
            if ends_a >= ends_b:
                i += 1
            else:
                j += 1
        return False

    def shorter(self, piece: str) -> str:
        """The longest piece that begins this one, or nothing."""
        found = self.shorter_piece.get(piece)
        if found is None:
            found = next((piece[:k] for k in range(len(piece) - 1, 0, -1) if piece[:k] in self.ids), "")
            self.shorter_piece[piece] = found
        return found

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text whose characters all have one."""
        longest: list[str] = [""] * len(text)
        for end, piece in self.automaton.iter(text):
            longest[end + 1 - len(piece)] = piece  # longer ones end later
        failed = bytearray(len(text) // 8 + 1)
        out: list[str] = []
        at, piece = 0, longest[0]
        while at < len(text):
            before = out[-1] if out else ""
            while piece:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and (self.compatible(before, piece) if before else self.seam(piece, 0)):
                    break
                piece = self.shorter(piece)
            if piece:
                out.append(piece)
                at = end
                piece = longest[at] if at < len(text) else ""
            else:
                failed[at >> 3] |= 1 << (at & 7)
                last = out.pop()
                at -= len(last)
                piece = self.shorter(last)
        return out

    def _run_ids(self, count: int) -> list[int]:
        """A run of spaces, filled from the left."""
        full, rest = divmod(count, self.longest_run)
        return [self.ids[SPACE * self.longest_run]] * full + ([self.ids[SPACE * rest]] if rest else [])

    def _segment_ids(self, segment: str) -> list[int]:
        word = segment.lstrip(SPACE)
        spaces = len(segment) - len(word)
        if not word:
            return self._run_ids(spaces)
        if not self.known.issuperset(word):
            out: list[int] = []
            for k, part in enumerate(re.split("([^" + re.escape("".join(sorted(self.known & set(word)))) + "])", word) if self.known & set(word) else [""] + [x for c in word for x in (c, "")]):
                if k % 2:
                    out += [self.byte_ids[b] for b in part.encode()]
                elif part or (k == 0 and spaces):
                    out += self._segment_ids(SPACE * spaces * (k == 0) + part)
            return out
        found = self.pieces(SPACE * (spaces > 0) + word)
        if found[0] == SPACE:  # the word leaves its space to the run
            return self._run_ids(spaces) + [self.ids[p] for p in found[1:]]
        return self._run_ids(max(0, spaces - 1)) + [self.ids[p] for p in found]

    def _segment(self, segment: str) -> bytes:
        ids = self.segments.get(segment)
        if ids is None:
            found = self._segment_ids(segment)
            ids = struct.pack(f"<{len(found)}I", *found)
            if len(segment) <= LONGEST_REMEMBERED:
                if len(self.segments) >= MOST_REMEMBERED:
                    self.segments.clear()
                self.segments[segment] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit integers, without begin and end ids."""
        if not text:
            return b""
        spaced = SPACE + text.replace(" ", SPACE)
        return b"".join(map(self._segment, _SEGMENTS.findall(spaced)))


_SEGMENTS = re.compile(f"{SPACE}*{_LETTERS}+(?={_CLOSING})|{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


def _encode(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    encoder = PieceEncoder(model_file)
    begin, end = (np.array([k], "<u4").tobytes() for k in (encoder.model.bos_id(), encoder.model.eos_id()))
    for batch in batches:
        for at in range(0, len(batch), 500):
            rows = batch.slice(at, 500)
            ids = [begin + encoder.encode(text or "") + end for text in rows.column(1).to_pylist()]
            decoded = [encoder.model.decode(np.frombuffer(x, "<u4").tolist()) for x in ids]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], names=["doc_id", "ids", "decoded"])


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode the whole text of each row of ``docs`` (doc_id, text) and decode it again.

    Returns doc_id, ``ids`` (little-endian unsigned 32-bit integers, with begin
    and end ids) and ``decoded``. A null or empty text has the begin and end ids
    only and decodes to an empty text. Repeated rows give a row each, an empty
    table none; other columns are ignored.
    """
    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(functools.partial(_encode, model_file=model_file), "doc_id long, ids binary, decoded string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of each document's ids and of its decoded text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), model)
    return rows.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
