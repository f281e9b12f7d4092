"""The tree of shared openings against brute force; all conversations are made up for the test."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from wattwise.llm import prefix_tree

ROWS = "conv_id long, turn int, role string, text string, depth string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conversation, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conversation)
    rows = set()
    for node, own in members.items():
        below = [other for other in members if other[: len(node)] == node]
        ends = sorted(c for c in own if len(conversations[c]) == len(node))
        saved = sum((len(members[b]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", b[-1][1])) for b in below if b)
        leaves = sum(not any(len(other) > len(b) and other[: len(b)] == b for other in below) for b in below)
        children = sum(len(b) == len(node) + 1 for b in below)
        parent = min(members[node[:-1]]) if node else None
        digest = sha256(",".join(map(str, ends)).encode()).hexdigest()
        rows.add((min(own), len(node), parent, len(own), children, leaves, saved, digest))
    return rows


@pytest.mark.parametrize("shard_turns", [1, 7, 1 << 17])
def test_tree_of_many_shards(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_tree, "SHARD_TURNS", shard_turns)
    draw = random.Random(shard_turns)
    texts = ["", "one", "two words", "x  y z\n"]
    conversations = {
        i: [(draw.choice(["user", ""]), draw.choice(texts)) for _ in range(draw.choice([0, 1, 2, 3, 5]))] for i in range(120)
    }
    conversations |= {i: [("user", "one")] * (i - 190) for i in range(200, 230)}  # each opens the next one
    conversations |= {i: [("user", "same")] for i in range(300, 360)}
    rows = [
        (i, turn or None, role or None, text or None, "clash")
        for i, turns in conversations.items()
        for turn, (role, text) in enumerate(turns)
    ]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "")], ROWS)
    every = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = list(map(tuple, prefix_tree.opening_tree(turns, every).collect()))
    assert len(found) == len(set(found)) and set(found) == plain_tree(conversations)


def test_long_conversation_and_no_conversation(spark):
    turns = spark.range(30_000).selectExpr("id % 2 conv_id", "id turn", "'user' role", "'a b' text")
    root = [r for r in prefix_tree.opening_tree(turns).collect() if r.depth == 0]
    assert [(r.n_convs, r.n_leaves, r.saved_tokens) for r in root] == [(2, 1, 30_000)]
    assert prefix_tree.opening_tree(turns.limit(0)).count() == 0
