"""Near duplicates and benchmark passages against brute force; all texts are made up for the test."""

from __future__ import annotations

import random

import pyarrow as pa

from wattwise.llm import decontamination, near_duplicates
from wattwise.llm.words import shingle_hashes, word_hashes

ROWS = "doc_id long, text string, group_id string"


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(words)]


def edited(words: list[str], seed: int, changes: int) -> str:
    draw, words = random.Random(seed), list(words)
    for place in draw.sample(range(len(words)), changes):
        words[place] = f"new{seed}x{place}"
    return " ".join(words)


def similarity(a: str, b: str) -> float:
    sets = [set(zip(*(text.lower().split()[i:] for i in range(5)), strict=False)) for text in (a, b)]
    return len(sets[0] & sets[1]) / max(len(sets[0] | sets[1]), 1)


def test_groups_are_the_components_of_similar_texts(spark):
    source = prose(1, 300)
    texts = [" ".join(source)] + [edited(source, i, i % 9) for i in range(1, 60)]
    texts += [" ".join(prose(i, 80)) for i in range(100, 130)]
    texts += [texts[0].upper(), "one two", "one  two!", "", None, "...", "x " * 3000]
    group = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j in range(i):
            same = (a or "").lower().replace("!", "").replace(".", "").split() == (texts[j] or "").lower().replace(".", "").split()
            if same or similarity(a or "", texts[j] or "") >= 0.8:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    rows = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)] + [(None, "no id", "")], ROWS)
    found = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(rows).collect()}
    assert found == dict(enumerate(group))
    kept = near_duplicates.one_per_group(rows)
    assert kept.columns == rows.columns
    assert {r.doc_id for r in kept.collect()} == set(group) | {None}


def test_crowded_families_lose_no_link(spark, monkeypatch):
    """Edits of one source: most pairs are just too different, and those that are not must be found."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 20)
    source = prose(3, 200)
    texts = [edited(source, i, 7 + i % 4) for i in range(60)]
    texts += [edited(text.split(), 100 + i, 2) for i, text in enumerate(texts[:30])]
    group = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j in range(i):
            if group[i] != group[j] and similarity(a, texts[j]) >= 0.8:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    assert len(set(group)) > 20
    rows = spark.createDataFrame([(i, text, "") for i, text in enumerate(texts)], ROWS)
    assert {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(rows).collect()} == dict(enumerate(group))


def test_no_documents_give_no_groups(spark):
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], ROWS)).count() == 0


def test_agreeing_darts_estimate_weighted_similarity():
    words = prose(5, 400)
    pair = pa.array([" ".join(words)]), pa.array([edited(words, 1, 8)])
    marks = [
        near_duplicates.signatures(*near_duplicates.counted(*shingle_hashes(word_hashes(text))[:2]), 1, 4000)
        for text in pair
    ]
    assert abs((marks[0] == marks[1]).mean() - near_duplicates.similarities(pa.concat_arrays(pair))[0, 1]) < 0.04


def test_benchmark_items_are_found_wherever_they_stand(spark):
    items = [prose(i, 15 + 3 * i) for i in range(12)]
    texts = [" ".join(prose(50 + i, 40 * i)) + " " + " ".join(item) + ". " + " ".join(prose(80 + i, 30)) for i, item in enumerate(items)]
    texts += [" ".join(["other", *items[11][1:]]), " ".join(items[3][:8]), " ".join(prose(200, 500)), None, "", "a b"]
    documents = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], ROWS)
    benchmark = spark.createDataFrame(
        [(i, " ".join(item)) for i, item in enumerate(items)] + [(90, None), (91, ""), (92, "a b")], "item_id int, text string"
    )
    found = decontamination.benchmark_passages(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(12)} | {(12, 11), (17, 92)}
    assert all(r.similarity == 1 and r.words == len(items[r.item_id]) for r in found if r.doc_id < 12)
    assert {r.first_word for r in found if r.doc_id == 4} == {160}
    clean = decontamination.without_benchmark(documents, benchmark)
    assert clean.columns == documents.columns and {r.doc_id for r in clean.collect()} == set(range(13, 17))
    assert decontamination.benchmark_passages(documents, benchmark.limit(0)).count() == 0


def test_the_most_similar_of_several_copies_is_returned():
    for seed in range(20):
        item = prose(seed, 60)
        copies = [edited(item, seed, 2).split(), edited(item, seed + 50, 1).split(), edited(item, seed + 90, 2).split()]
        words = [word for i, copy in enumerate(copies) for word in (*prose(seed * 7 + i, 30), *copy)]
        part = decontamination.Benchmark(pa.array([7]), pa.array([" ".join(item)]))
        alike = max(decontamination.similarity(*(shingle_hashes(word_hashes(pa.array([" ".join(t)]))).hashes for t in (words[i : i + 60], item))) for i in range(len(words) - 59))
        assert [(m[1], m[2]) for m in decontamination.search(part, pa.array([" ".join(words)]))] == [(7, alike)]


def test_short_items_are_found_as_word_runs():
    part = decontamination.Benchmark(pa.array([1, 2, 3]), pa.array(["the Red fox", "fox", "red"]))
    texts = pa.array(["see the red, fox the red fox", "a fox", "the", None])
    found = set(decontamination.search(part, texts))
    assert found == {(0, 1, 1.0, 1, 3), (0, 2, 1.0, 3, 1), (0, 3, 1.0, 2, 1), (1, 2, 1.0, 1, 1)}


def test_benchmark_items_are_found_in_steps_through_long_texts(monkeypatch):
    monkeypatch.setattr(decontamination, "STEP_WINDOWS", 16)
    item = prose(1, 60)
    part = decontamination.Benchmark(pa.array([7]), pa.array([" ".join(item)]))
    words = prose(2, 3000)
    words[1000:1000] = item
    words[2500:2500] = item[:30]  # too little of the item
    assert list(decontamination.search(part, pa.array([" ".join(words)]))) == [(0, 7, 1.0, 1000, 60)]
