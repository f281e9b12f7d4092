"""Ranked search against scoring every document; all texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from wattwise.llm import ranked_search

ROWS = "doc_id int, text string, score string"


def terms(text: str | None) -> Counter[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in found)


def plain_ranking(documents: dict[int, str | None], items: dict[int, str | None]) -> set[tuple]:
    counts = {i: terms(text) for i, text in documents.items() if terms(text)}
    total, length = len(counts), sum(c.total() for c in counts.values())
    holders = Counter(term for c in counts.values() for term in c)
    rows = set()
    for item, text in items.items():
        scores = []
        for i, own in counts.items():
            penalty = 25 + 75 * own.total() * total // length
            score = sum(
                times * math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * penalty))
                for t, times in terms(text).items()
                if t in own
            )
            scores += [(-score, i)] if score else []
        rows |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:10], 1)}
    return rows


@pytest.mark.parametrize("places, characters", [(1 << 16, 1 << 20), (16, 60)])
def test_ranking_equals_scoring_all_documents(spark, monkeypatch, places, characters):
    """Also with sketches that hardly tell documents apart and with many parts."""
    monkeypatch.setattr(ranked_search, "PLACES", places)
    monkeypatch.setattr(ranked_search, "PART_CHARACTERS", characters)
    draw = random.Random(places)
    words = [f"{letter}{number}" for letter in "aBcÄé" for number in range(12)]
    text = lambda most: draw.choice(["; ", " ", "_"]).join(draw.choices(words, [1 / (i + 1) for i in range(60)], k=draw.randint(1, most)))
    documents = dict(enumerate([None, "", " .,", *(text(60) for _ in range(150)), *["a0 B1 c2"] * 30]))
    items = {i: text(8) for i in range(12)} | {50: "a0 a0 B1", 51: None, 52: "", 53: "unheard"}
    found = ranked_search.ranked_documents(
        spark.createDataFrame([(i, t, "clash") for i, t in documents.items()] + [(None, "a0", "")], ROWS),
        spark.createDataFrame([*items.items(), (None, "a0")], "item_id int, text string"),
    )
    rows = list(map(tuple, found.collect()))
    assert len(rows) == len(set(rows)) and set(rows) == plain_ranking(documents, items)


def test_long_texts_are_counted_in_steps(monkeypatch):
    monkeypatch.setattr(ranked_search, "STEP_BYTES", 3)
    assert ranked_search.term_counts("Äbc dEf,, ghi-1 dEF".encode()) == {b: n for b, n in ((t.encode(), n) for t, n in terms("Äbc dEf,, ghi-1 dEF").items())}


def test_nothing_to_search(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id int, text string")
    items = spark.createDataFrame([(1, "a")], "item_id string, text string")
    assert ranked_search.ranked_documents(documents, items.limit(0)).count() == 0
    assert ranked_search.ranked_documents(documents.limit(0), items).count() == 0
    assert ranked_search.ranked_documents(documents.filter("text is null"), items).count() == 0
