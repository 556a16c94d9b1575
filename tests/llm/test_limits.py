"""Texts and ids beyond what fits a counter, a run of tokens or a key: nothing may depend on their size."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from supplycat.llm import fingerprints, near_duplicates, packing, quality_network
from tests.llm.test_texts import invented_text


def test_likeness_of_a_very_repetitive_text():
    text = b"a b c " * 40_000
    assert fingerprints.likeness(fingerprints.fingerprint(text), fingerprints.fingerprint(text[:len(text) // 2])) > 0.99


def test_only_real_ends_of_documents_are_free_to_cut(monkeypatch):
    monkeypatch.setattr(packing, "RUN_TOKENS", 1000)
    stream = packing._Stream(400, np.arange(10) == 9, 0)
    ids = np.tile(np.array([*range(1, 9), 9], np.uint32), 250)  # sentences of nine tokens
    batches = [*stream.add(1, ids), stream.flush(last=True)]
    pieces = sorted((start, length) for b in batches for start, length in zip(b["start"].to_pylist(), b["length"].to_pylist()))
    assert [a + n for a, n in pieces] == [a for a, _ in pieces[1:]] + [len(ids)]
    windows = {s: 0 for b in batches for s in b["sequence_id"].to_pylist()}
    for b in batches:
        for s, start, length in zip(b["sequence_id"].to_pylist(), b["start"].to_pylist(), b["length"].to_pylist()):
            windows[s] = max(windows[s], start + length)
    inside = [end for end in sorted(windows.values()) if end < 9 * 200]  # the remainder of the last run is split as it comes
    assert inside and all(end % 9 == 0 for end in inside)


def test_slopes_of_the_network_are_those_of_its_loss():
    draw = np.random.default_rng(1)
    network, texts, labels = quality_network.QualityNetwork(), [bytes(draw.integers(97, 123, n).astype(np.uint8)) for n in (90, 2000, 40_000)], np.array([1.0, 0.0, 1.0], np.float32)
    parts = [quality_network.chunks_of(text) for text in texts]

    def loss() -> float:
        p = network.probabilities(texts)
        return float(-np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p)))

    slopes = network._slopes(parts, labels)
    for name in ("out", "hidden", "filters", "bytes"):
        place = np.unravel_index(np.abs(slopes[name]).argmax(), slopes[name].shape)
        kept, around = network.weights[name][place].copy(), []
        for step in (1e-3, -1e-3):
            network.weights[name][place] = kept + step
            around.append(loss())
        network.weights[name][place] = kept
        assert abs((around[0] - around[1]) / 2e-3 - slopes[name][place]) < 0.05 * abs(slopes[name][place]) + 1e-4


def near_copies(draw: random.Random, doc_ids: list[int | None]) -> list[tuple[int | None, str]]:
    words = invented_text(draw, 200)
    return [(doc_id, " ".join(words[:150 + k] + [f"end{k}"])) for k, doc_id in enumerate(doc_ids)]


def test_near_copies_are_linked_whatever_their_ids(spark):
    draw = random.Random(2)
    rows = near_copies(draw, [None, None]) + near_copies(draw, [7, 8]) + [(7, " ".join(invented_text(draw, 90)))]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, kept_id int")
    found = near_duplicates.group_near_duplicates(docs).collect()
    assert sorted(r.kept for r in found) == [False, False, True, True, True]
    assert sorted(r.component_id or 0 for r in found) == [0, 0, 7, 7, 7]
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and {r.text for r in kept.collect()} in [{rows[k][1] for k in (a, 2, 4)} for a in (0, 1)]


def test_line_stage_keeps_other_columns(spark):
    draw = random.Random(3)
    passage = "\n".join(" ".join(invented_text(draw, 8)) for _ in range(5))
    docs = spark.createDataFrame([(1, passage, 9), (2, f"{passage}\nand an end", 8), (3, passage, 7)], "doc_id long, text string, removed_lines int")
    left = corpus_pipeline.drop_repeated_lines(spark, docs, "").orderBy("doc_id").collect()
    assert [tuple(r) for r in left] == [(1, passage, 9), (2, "and an end", 8)]
