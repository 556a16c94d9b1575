"""The audit of filter orders against counting document by document."""

from __future__ import annotations

import itertools
import random
import re

from supplycat.llm import filter_audit
from tests.conftest import assert_same_rows


def plain_audit(docs: list[tuple], labels: dict[int, tuple]) -> list[tuple]:
    """Run every order over every document."""
    def fails(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return "".join(letter for letter, failed in zip("ABCDE", [
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), bool(re.search(r"[#$%&*|]", text)),
            any(other < doc_id and (t or "") == text for other, t, _ in docs)]) if failed)

    found = {}
    for doc_id, text, source in docs:
        found.setdefault(source or "", []).append((fails(doc_id, text or ""), *labels.get(doc_id, (0, 0))))
    orders, rows = ["".join(x) for x in itertools.permutations("ABCDE")], []
    for part, own in found.items():
        removed_by = {(o, f): [x for x in own if f in x[0] and not set(o[:o.index(f)]) & set(x[0])] for o in orders for f in o}
        for o in orders:
            kept = len(own)
            for step, f in enumerate(o, 1):
                here = removed_by[o, f]
                kept -= len(here)
                rows.append((part, o, step, kept, len(here), sum(f in x[0] for x in own) - len(here), sum(x[0] == f for x in own),
                             sum(x[1] == 1 for x in here), sum(x[2] == 1 for x in here), sum(len(removed_by[other, f]) for other in orders)))
    return rows


def test_audit_matches_plain_counting(spark):
    draw, docs = random.Random(1), []
    for k in range(60):
        words = [draw.choice(["one", "Two", "THREE", "漢字", "é"]) + str(draw.randrange(90)) * draw.randrange(2) for _ in range(draw.choice([0, 3, 49, 50, 80]))]
        docs.append((k, draw.choice([" ", "\n", "\x0b "]).join(words) + draw.choice(["", "", " #", " "]), draw.choice(["web", "books", None, ""])))
    docs += [(100 + k, docs[draw.randrange(5)][1], "web") for k in range(30)] + [(200, None, "web"), (201, "", None), (202, "x " * 30_000, "books")]
    labels = {k: (draw.choice([0, 1, None]), draw.choice([0, 1, None])) for k in range(0, 130, 2)}
    rows = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, source string, part int, good int")
    known = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    found = [tuple(r) for r in filter_audit.audit_documents(rows, known).collect()]
    assert_same_rows(found, plain_audit(docs, labels))
    assert filter_audit.audit_documents(rows.limit(0), known).isEmpty()
    assert filter_audit.audit_documents(rows, known.limit(0)).filter("good_lost + toxic_lost > 0").isEmpty()


def test_fields_do_not_run_over(spark):
    rows = spark.createDataFrame([("a", True, False, 2**40)] * 3 + [("a", True, True, 2**62)], "part string, x boolean, y boolean, many long")
    found = filter_audit.audit_filters(rows, rows["part"], {"X": rows["x"], "Y": rows["y"]}, {"odd": rows["y"]}, rows["many"])
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        ("XY", 1, 0, 3 * 2**40 + 2**62, 0, 3 * 2**40, 2**62, 6 * 2**40 + 2**62), ("XY", 2, 0, 0, 2**62, 0, 0, 2**62),
        ("YX", 1, 3 * 2**40, 2**62, 0, 0, 2**62, 2**62), ("YX", 2, 0, 3 * 2**40, 2**62, 3 * 2**40, 0, 6 * 2**40 + 2**62)]
