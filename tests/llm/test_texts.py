"""Text operators on small made-up rows: odd texts, copies, empty tables and clashing columns."""

from __future__ import annotations

import collections
import gzip
import io
import os
import random
import re
import tempfile

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from supplycat.llm import fingerprints, line_windows, near_duplicates, packing, piece_encoding, quality_network, quality_votes, toxicity, url_filter, warc

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORD_TOKENS, PIECES = os.path.join(TOKENIZERS, "word_bpe_49k.json"), os.path.join(TOKENIZERS, "piece_bpe_32k.model")

# Made up: null, empty, blank, one word, other scripts, repeats and a very long text.
LONG = "one two three. " * 9000
TEXTS = [None, "", " \n\t", "word", "Ein Wort! Ünd  漢字 😀 <|endoftext|>", "a b c\nd e f\ng h i", "a b c\nd e f\ng h i", LONG]
CLASHING = "doc_id long, text string, class int, key int, lines int, row int, score int, window int, removed_lines int"


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(i if i else None, t, *[7] * 7) for i, t in enumerate(TEXTS)], CLASHING)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], CLASHING)


def invented_text(draw: random.Random, words: int) -> list[str]:
    return ["".join(draw.choice("bdfklmnrst") + draw.choice("aeiou") for _ in range(draw.randrange(1, 4))) for _ in range(words)]


def test_fingerprints_add_up_in_any_order():
    a, b, c = b"first line of it", b"second line of it", b"third"
    whole = fingerprints.fingerprint(b"\n".join([a, b, c]))
    moved = fingerprints.fingerprint(b"\n\n".join([c, a, b]))
    assert fingerprints.likeness(whole, moved) == 1.0
    parts = fingerprints.combine(fingerprints.fingerprint(a + b"\n" + b), fingerprints.fingerprint(c))
    assert fingerprints.as_text(parts) == fingerprints.as_text(whole)
    assert fingerprints.as_text(fingerprints.remove(whole, fingerprints.fingerprint(c))) == fingerprints.as_text(fingerprints.fingerprint(b + b"\n" + a))
    assert fingerprints.as_text(fingerprints.from_text(fingerprints.as_text(whole))) == fingerprints.as_text(whole)


def test_fingerprint_likeness_follows_shared_text(odd_docs, no_docs):
    draw = random.Random(1)
    old, new = ["\n".join(" ".join(invented_text(draw, 12)) for _ in range(40)).encode() for _ in range(2)]
    half = old[:len(old) // 2] + new[:len(new) // 2]
    of = fingerprints.fingerprint
    assert 0.35 < fingerprints.likeness(of(old), of(half)) < 0.65 and fingerprints.likeness(of(old), of(new)) < 0.2
    rows = fingerprints.fingerprint_texts(odd_docs, "doc_id", ["text"]).collect()
    assert len(rows) == len(TEXTS) and len({r.fingerprint_text for r in rows}) == 5
    assert fingerprints.fingerprint_texts(no_docs, "doc_id", ["text", "text"]).isEmpty()


def test_text_counts_match_plain_counting():
    draw = random.Random(2)
    for _ in range(300):
        text = "".join(draw.choice(["a", "b", "é", "漢", " ", "  ", "\n", "\t", "\x0b", "#", "|", "\x1f", "a b c "]) for _ in range(draw.randrange(60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        seen, covered = collections.Counter(windows), set()
        for k, window in enumerate(windows):
            if seen[window] > 1:
                covered.update(range(k, k + 3))
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)]
        assert quality_votes.count_text(text.encode())[:5] == want


def test_rules_keep_prose_and_drop_junk(spark, odd_docs, no_docs):
    draw = random.Random(3)
    prose = lambda: ". ".join(" ".join(invented_text(draw, 10)).capitalize() for _ in range(12)) + "."
    good = [prose() for _ in range(60)]
    junk = [prose().replace(" ", "### ") for _ in range(5)] + [prose().upper().replace(" ", "!! ") for _ in range(5)]
    rows = spark.createDataFrame(list(enumerate(good + junk)), "doc_id long, text string")
    assert [r.kept for r in quality_votes.judge_documents(rows).orderBy("doc_id").collect()] == [True] * 60 + [False] * 10
    assert quality_votes.keep_good(rows).count() == 60
    judged = quality_votes.judge_documents(odd_docs)
    assert judged.count() == len(TEXTS) and judged.filter("kept").isEmpty()
    assert quality_votes.judge_documents(no_docs).isEmpty() and quality_votes.keep_good(no_docs).columns == no_docs.columns


def test_cuts_are_the_cheapest():
    draw = random.Random(4)
    for _ in range(60):
        ends = np.cumsum([draw.randrange(1, 200) for _ in range(draw.randrange(1, 12))])
        penalties = np.array([draw.choice([0, 4, 64]) for _ in ends])
        at, fine = [0, *ends.tolist()], dict(zip(ends.tolist(), penalties.tolist()))

        def price(a, b):
            short = packing.SHORT_WINDOW_FEE if b - a in (128, 256) else 512
            return min(512 - (b - a), short) + fine[b] if b - a <= 512 else float("inf")

        best = [0.0]
        for j in range(1, len(at)):
            best.append(min(best[i] + price(at[i], at[j]) for i in range(j)))
        cuts = [0, *packing.choose_cuts(ends, penalties, 512)]
        assert sum(price(a, b) for a, b in zip(cuts, cuts[1:])) == best[-1]


def test_packed_pieces_hold_every_token_once(odd_docs, no_docs):
    pieces = packing.pack_documents(odd_docs, WORD_TOKENS).orderBy("sequence_id", "offset").collect()
    reader, found, sequences = Tokenizer.from_file(WORD_TOKENS), collections.defaultdict(list), collections.defaultdict(int)
    for p in pieces:
        assert p.offset == sequences[p.sequence_id] and len(p.ids) == 4 * p.length
        sequences[p.sequence_id] += p.length
        found[p.doc_id].append((p.start, p.ids))
    for i, text in enumerate(TEXTS):
        ids = b"".join(ids for _, ids in sorted(found[i if i else None]))
        assert np.frombuffer(ids, "<u4").tolist() == [*reader.encode(text or "", add_special_tokens=False).ids, 2]
    waste = [4096 - n for n in sequences.values() if n & (n - 1)]
    assert max(sequences.values()) <= 4096 and sum(waste) < 0.02 * sum(sequences.values())
    assert packing.pack_documents(no_docs, WORD_TOKENS).isEmpty()


def test_archives_round_trip(spark):
    page = "<p>" + "é" * 600
    rows = [(1, "http://a/ b", page), (2, None, page), (3, "http://c", "short"), (4, "http://d", "short"), (5, "http://e", None), (None, "http://f", page)]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, digest int")
    archives = warc.write_archives(pages, tempfile.mkdtemp(prefix="warc-"))
    read = {r.record_id.removeprefix("urn:page:"): r for r in warc.read_archives(archives).collect()}
    assert all(r.intact for r in read.values()) and len(read) == 6
    assert read["1"].record_type == "revisit" and read["1"].refers_to == "urn:page:2" and read["1"].payload_bytes == len(page.encode())
    assert read["2"].payload.decode() == page and read["4"].record_type == "response" and read["5"].payload == b"" == bytes(read["5"].payload)
    assert warc.write_archives(pages.limit(0), tempfile.mkdtemp(prefix="warc-")).isEmpty()


def test_reader_notices_damage():
    record = warc.pack_record("urn:page:1", "http://a", b"payload" * 99, "sha1:X", None)
    assert [intact for _, _, intact in warc.read_records(io.BytesIO(record * 3))] == [True] * 3
    altered = gzip.compress(gzip.decompress(record).replace(b"payload", b"PAYLOAD", 1))  # deliberately corrupted
    assert [intact for _, _, intact in warc.read_records(io.BytesIO(altered + record))] == [False, True]
    with pytest.raises(EOFError):
        list(warc.read_records(io.BytesIO(record + record[:-20])))


def test_pieces_equal_those_of_the_library(odd_docs, no_docs):
    encoder, library, draw = piece_encoding.PieceEncoder(PIECES), SentencePieceProcessor(model_file=PIECES), random.Random(5)
    for _ in range(3000):
        letters = draw.choice([" abcdethnois.,\n\té▁漢字😀1́AB", " ab", " th.\n", "  1é\t漢", "aehinost"])
        text = "".join(draw.choice(letters) for _ in range(draw.randrange(50)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text)
    for row in piece_encoding.encode_documents(odd_docs, PIECES).collect():
        text = TEXTS[row.doc_id or 0] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == [1, *library.encode(text), 2] and row.decoded == text
    assert piece_encoding.encode_documents(no_docs, PIECES).isEmpty()


def test_near_duplicates_match_all_pairs(spark, odd_docs, no_docs):
    draw = random.Random(6)
    bases, texts = [invented_text(draw, 80) for _ in range(6)], []
    for k in range(150):
        words = list(bases[min(5, draw.randrange(12))])
        for _ in range(draw.randrange(7)):
            words[draw.randrange(len(words))] = draw.choice("xyz") * draw.randrange(1, 9)
        texts.append(" ".join(words))
    sets = [{tuple(w[i:i + 3]) for i in range(len(w) - 2)} for w in (t.split() for t in texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 85)
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == group
    odd = {r.doc_id: r for r in near_duplicates.group_near_duplicates(odd_docs).collect()}
    assert len(odd) == len(TEXTS) and odd[6].component_id == 5 and not odd[6].kept and odd[1].n_shingles == 0 and odd[1].kept and odd[3].n_shingles == 1
    assert near_duplicates.group_near_duplicates(no_docs).isEmpty()


def test_fitted_scores_tell_held_out_documents_apart(spark, odd_docs, no_docs):
    draw, rows = random.Random(7), []
    for k in range(500):
        words = invented_text(draw, 60)
        if k % 3 == 0:  # made-up insults
            for _ in range(3):
                words[draw.randrange(60)] = draw.choice(["zugvex", "quorbix"])
        rows.append((k, " ".join(words) if k % 4 else " ".join(words).upper(), int(k % 3 == 0), int(k % 4 > 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    scored = toxicity.score_toxicity(docs, docs.select("doc_id", "toxic")).join(docs, "doc_id").filter("held_out")
    assert scored.filter("predicted = toxic").count() >= 0.95 * scored.count() > 50
    scored = quality_network.score_quality(docs, docs.select("doc_id", "quality")).join(docs, "doc_id").filter("held_out")
    assert scored.filter("predicted = quality").count() >= 0.95 * scored.count() > 50
    for score, label in ((toxicity.score_toxicity, "toxic"), (quality_network.score_quality, "quality")):
        none = spark.createDataFrame([(1, None)], f"doc_id long, {label} int")
        assert score(odd_docs, none).filter("score BETWEEN 0 AND 1").count() == len(TEXTS)
        assert score(no_docs, none).isEmpty()


SITE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def test_url_verdicts_match_plain_matching(spark):
    draw = random.Random(12)
    some = lambda *choices: draw.choice(choices)
    urls = [f"{some('http', 'https')}://{some('', 'www.', 'b.')}{some('example', 'xexample')}.{some('com', 'net', 'org')}{some('', '/', '/de/', '/en/1', '/fr/2/')}{some('', '?b=1&a=2', '?utm_source=x', '?a=2&b=1#top')}" for _ in range(400)]
    listed = [u for u in urls[:60] if "?b" in u or "/en" in u]

    def canonical(url):
        host, path, query = re.fullmatch(r"[^:]*://([^/?#]*)([^?#]*)\??([^#]*).*", url).groups()
        return host.removeprefix("www."), path.rstrip("/"), sorted(q for q in query.split("&") if q and not q.startswith("utm_"))

    known, want = [canonical(u) for u in listed], []
    for url in urls:
        host, path = re.fullmatch(r"[^:]*://([^/?#]*)([^?#]*).*", url).groups()
        fitting = [(len(h + p), h + p, v) for h, p, v in SITE_RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        want.append(max(fitting)[1:] if fitting else (None, "block" if canonical(url) in known else "allow"))
    assert len(set(want)) == 6
    rules = spark.createDataFrame(SITE_RULES, "rule_host string, rule_path string, verdict string")
    judged = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules, spark.createDataFrame([(u,) for u in listed], "url string"))
    assert [(r.rule, r.verdict) for r in judged.orderBy("page_id").collect()] == want


def test_odd_urls(spark):
    urls = [None, "", "no scheme", "http://A.Net", "http://a.net/x?y://z", "ftp://xnet/", "http://w.example.net/en/1#f"]
    pages = spark.createDataFrame([(k, u, 1, "x", True) for k, u in enumerate(urls)], "page_id long, url string, rule int, canonical string, listed boolean")
    rules = spark.createDataFrame(SITE_RULES, "rule_host string, rule_path string, verdict string")
    found = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, pages).orderBy("page_id").collect()]
    assert found == [("", "", None, "allow")] * 3 + [("a.net", "", None, "block"), ("a.net", "/x", "net/", "block"), ("xnet", "/", None, "block"), ("w.example.net", "/en/1", "example.net/en/", "allow")]
    assert url_filter.judge_urls(pages.limit(0), rules, pages).isEmpty()
    assert url_filter.judge_urls(pages, rules.limit(0), pages.limit(0)).filter("verdict = 'allow'").count() == 7


def test_repeated_windows_match_plain_search(spark, odd_docs, no_docs):
    draw = random.Random(8)
    texts = ["\n".join(draw.choice("abcde ") for _ in range(draw.randrange(1, 14))) for _ in range(40)]
    seen, want = set(), []
    for text in texts:
        lines = text.split("\n")
        full = [k for k, line in enumerate(lines) if line.strip()]
        gone = set()
        for k in range(len(full) - 2):
            window = tuple(lines[i] for i in full[k:k + 3])
            if window in seen:
                gone.update(range(full[k], full[k + 2] + 1))
            seen.add(window)
        want.append("\n".join(line for k, line in enumerate(lines) if k not in gone))
    rows = list(enumerate(texts))
    draw.shuffle(rows)  # the first occurrence goes by doc_id, wherever the row stands
    for parts in (1, 6):
        cut = line_windows.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(parts))
        assert [r.text for r in cut.orderBy("doc_id").collect()] == want
    odd = {r.doc_id: r for r in line_windows.remove_repeated_lines(odd_docs).collect()}
    assert odd[6].text == "" and odd[6].removed_lines == 3 and odd[5].text == TEXTS[5] and odd[None].text is None and odd[6].window == 7
    assert line_windows.remove_repeated_lines(no_docs).isEmpty()


def test_long_repeats_within_lines_go(spark):
    draw = random.Random(9)
    text = lambda words: " ".join(invented_text(draw, words))
    line, part, short, before, after = text(60), text(60), text(9), text(40), text(40)
    texts = [f"{text(30)}\n{line}\n{text(30)}", f"{short}\n{part}", f"{text(20)}\n{line}\n{short}", f"{before} {part} {after}"]
    cut = line_windows.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = [(r.text, r.removed_lines) for r in cut.orderBy("doc_id").collect()]
    assert found[:3] == [(texts[0], 0), (texts[1], 0), (texts[2].replace(f"{line}\n", ""), 1)]
    left = found[3][0]
    assert left.startswith(before) and left.endswith(after) and len(left.split()) < 80 + 30 and found[3][1] == 1


def test_repeats_go_only_from_the_text_that_holds_them(spark):
    draw = random.Random(10)
    unique, passage = ["\n".join(" ".join(invented_text(draw, 6)) for _ in range(4)) for _ in range(2)]
    for doc_id in (None, 7):
        rows = [(1, passage), (doc_id, unique), (doc_id, f"{passage}\nand an end")]
        cut = line_windows.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
        found = cut.collect()
        assert unique in [r.text for r in found] and sum(r.removed_lines for r in found) == 4


def test_toxic_expressions_of_ordinary_words_are_found(spark):
    draw, rows = random.Random(11), []
    vocabulary = invented_text(draw, 60)
    for k in range(600):
        words = [draw.choice(vocabulary) for _ in range(40)]
        at = draw.randrange(0, 36, 4)
        words[at:at + 4] = ["zug", "vex", "and", "so"] if k % 3 == 0 else ["vex", "and", "zug", "so"]  # a made-up insult, and its words apart
        rows.append((k, " ".join(words), int(k % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(docs, docs.select("doc_id", "toxic")).join(docs, "doc_id").filter("held_out")
    assert scored.filter("predicted = toxic").count() >= 0.95 * scored.count() > 50


def test_words_keep_their_own_counts(spark):
    words = [f"{a}{b}{c}{d}" for a in "bdfgklmnprst" for b in "aeiou" for c in "bdfgklmnprstvz" for d in "abcdefghijklmnopqrstuvwxyz"]
    ids = toxicity.word_ids(" ".join(words).encode())
    assert len(np.unique(ids)) == len(set(words)) + 1
