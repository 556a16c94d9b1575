"""The tree of shared beginnings against one that is built turn by turn."""

from __future__ import annotations

import collections
import hashlib
import random

from supplycat.llm.conversation_tree import conversation_tree


def plain_tree(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = collections.defaultdict(list)
    for conv_id, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = []
    for node, own in members.items():
        below = [other for other in members if other[:len(node)] == node]
        inner = {other[:-1] for other in members if other}
        ends = ",".join(str(c) for c in sorted(own) if len(talks[c]) == len(node))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), sum(len(other) == len(node) + 1 for other in below), sum(other not in inner for other in below),
                     sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_tree_matches_plain_building(spark):
    draw, talks = random.Random(1), {}
    for c in range(0, 90_000, 300):
        talks[c] = [(draw.choice(["user", ""]), draw.choice(["a", "é", ""])) for _ in range(draw.choice([0, 1, 2, 3, 5]))]
    talks |= {c: [("user", "same"), ("bot", "漢字 " * 9)] for c in range(1, 20_000, 7) if c % 300}
    talks[5] = [("user", "same")] * 300  # made up: one turn over and over
    rows = [(c, None if k == 0 else k, role or None, text or None, 1) for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1)], "conv_id long, turn long, role string, text string, depth int")
    every = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert sorted(map(tuple, conversation_tree(turns, every).collect()), key=str) == sorted(plain_tree(talks), key=str)
    alone = conversation_tree(turns).filter("depth = 0").first()
    assert alone.n_convs == sum(map(bool, talks.values()))
    assert conversation_tree(turns.limit(0)).isEmpty()
