"""Fingerprint groups against brute force; all texts are made up for the test."""

from __future__ import annotations

import random
import re

import pytest
from xxhash import xxh64_intdigest

from wattwise.llm import fingerprints

ROWS = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int]) -> dict[int, int]:
    name = {key: key for key in prints}
    for a in prints:
        for b in prints:
            if name[a] != name[b] and (prints[a] ^ prints[b]).bit_count() <= 3:
                old, new = max(name[a], name[b]), min(name[a], name[b])
                name = {key: new if value == old else value for key, value in name.items()}
    return name


@pytest.mark.parametrize("text", ["", " \t\n", "One", "One  TWO", "Ä b\x0bC d e", "x " * 500, "a b c d e f g A B C"])
def test_fingerprint_is_the_majority_of_shingle_hashes(text, monkeypatch):
    monkeypatch.setattr(fingerprints, "STEP_BYTES", 5)
    assert fingerprints.fingerprint(text.encode()) == plain_fingerprint(text)


def test_close_halves_share_an_anchor():
    draw = random.Random(1)
    for _ in range(500):
        half = draw.getrandbits(32)
        other = half ^ draw.choice([0, *(1 << bit for bit in range(32))])
        reached = []
        for value in (half, other):
            syndrome = 0
            for place in range(1, 32):
                syndrome ^= place * (value >> place - 1 & 1)
            reached.append({value ^ mask for mask in fingerprints.anchor_masks(syndrome)})
            assert max((value ^ anchor).bit_count() for anchor in reached[-1]) <= 2
        assert reached[0] & reached[1]


def test_groups_of_documents(spark):
    draw = random.Random(2)
    base = [f"w{draw.randrange(500)}" for _ in range(2000)]
    texts = [" ".join(base).upper(), " ".join(base), " ".join(base[:-1]), " ".join([*base, "end"]), None, "", "...", "one two", "one  TWO"]
    texts += [" ".join(draw.choices(base, k=draw.randrange(1, 50))) for _ in range(60)]
    rows = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)] + [(None, "no id", "")] + [(3, texts[3], "")], ROWS)
    prints = dict(enumerate(map(plain_fingerprint, texts)))
    groups = plain_components(prints)
    assert len(set(groups.values())) < len(set(prints.values()))
    expected = [(i, f"{prints[i]:016x}", groups[i]) for i in [*range(len(texts)), 3]]
    assert sorted(map(tuple, fingerprints.fingerprint_groups(rows).collect())) == sorted(expected)
    assert fingerprints.fingerprint_groups(rows.limit(0)).count() == 0


@pytest.mark.parametrize("flips", [3, 9])
def test_crowded_anchors_lose_no_link(spark, monkeypatch, flips):
    """Many fingerprints around a few centres, cut into small parts."""
    monkeypatch.setattr(fingerprints, "PART_MEMBERS", 8)
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(3)]
    prints = {}
    for number in range(300):
        value = draw.choice(centres)
        for bit in draw.sample(range(64), draw.randint(0, flips)):
            value ^= 1 << bit
        prints[number] = value
    prints = {number: value for value, number in {value: number for number, value in prints.items()}.items()}
    rows = [(number, value - (value >> 63 << 64)) for number, value in prints.items()]
    links = fingerprints.connected(fingerprints.links(spark.createDataFrame(rows, "id long, print long"))).collect()
    assert dict.fromkeys(prints) | {n: n for n in prints} | {r.id: r.group_id for r in links} == plain_components(prints)
