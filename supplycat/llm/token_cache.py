"""Token ids of whole texts from a word tokenizer, remembered per word."""

from __future__ import annotations

import functools
import struct

import numpy as np
from tokenizers import Tokenizer

MOST_WORDS = 100_000
LONGEST_WORD = 64


@functools.lru_cache(maxsize=1)
def word_tokens(tokenizer_file: str) -> WordTokens:
    """The encoder of this process; the tasks that a worker runs one after the other share its memory."""
    return WordTokens(tokenizer_file)


class WordTokens:
    """Encodes texts with a tokenizer that folds case and never joins characters across white space.

    Each distinct word is encoded once and remembered as little-endian unsigned
    32-bit integers; the new words of a text are encoded together. Once
    ``MOST_WORDS`` words have come up, they become the older half of the memory and
    what was the older half goes, so words in steady use stay. Those of more than
    ``LONGEST_WORD`` characters are forgotten at once; the others take about 150
    bytes each, 30 MB in all.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.merges = self.tokenizer.model
        self.marks = {mark: np.array(self.tokenizer.encode(mark, add_special_tokens=False).ids, "<u4").tobytes() for mark in ".,"}
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Remember new words. Plain lower-case ones, closed by a stop or comma or not, go straight to the tokenizer's merges."""
        others = []
        for word in words:
            stem = word[:-1] if word[-1] in ".," else word
            if stem.isascii() and stem.isalpha() and stem.islower():
                ids = [token.id for token in self.merges.tokenize(stem)]
                self.known[word] = struct.pack(f"<{len(ids)}I", *ids) + (self.marks[word[-1]] if len(stem) < len(word) else b"")
            else:
                others.append(word)
        if others:
            self._encode_together(others)

    def _encode_together(self, words: list[str]) -> None:
        """Encode distinct words in one call and share the ids out by where their tokens start."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        begins = np.cumsum([0] + [len(word) + 1 for word in words])
        first = 4 * np.searchsorted([a for a, _ in found.offsets], begins)
        self.known.update(zip(words, [ids[a:b] for a, b in zip(first.tolist(), first[1:].tolist())]))

    def encode(self, text: str) -> bytes:
        if "<|" not in text:  # the tokenizer folds case itself, but not in special tokens
            text = text.encode().lower().decode()  # A-Z alone; the rest is left to the tokenizer
        words = text.replace("\n", " ").split(" ")
        known = self.known
        if new := set(words).difference(known):
            older = self.older
            known.update({word: older[word] for word in new if word in older})
            if unknown := list(new.difference(known)):
                self._learn(unknown)
        ids = b"".join(map(known.__getitem__, words))
        for word in new:
            if len(word) > LONGEST_WORD:
                del known[word]
        if len(known) > MOST_WORDS:
            self.known, self.older = {"": b""}, known
        return ids

    def sentence_ends(self) -> np.ndarray:
        """For each id, whether its token closes a sentence."""
        ends = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        for token, k in self.tokenizer.get_vocab().items():
            ends[k] = token.removesuffix("</w>").endswith((".", "!", "?"))
        return ends
