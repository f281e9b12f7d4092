"""Trained models on made-up labelled texts: held-out accuracy, odd rows, neutral mentions of groups."""

from __future__ import annotations

import asyncio
import decimal
import email.message
import random
import ssl
import subprocess
import threading
import zipfile

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from wattwise.llm import languages, quality, secret_scan, toxicity

ODD = [(900, None, "x"), (901, "", "x"), (902, "12 34 !!", "x"), (903, "wort " * 50000, "x"), (None, "text", "x")]
SCHEMA = "doc_id long, text string, score string"
SYLLABLES = {"aa": ["tion", "the", "ing", "er"], "bb": ["sch", "ung", "ei", "ver"], "cc": ["eau", "que", "oi", "ou"], "dd": ["ción", "ado", "ll", "os"], "ee": ["szcz", "ow", "ie", "ny"]}


def words(draw: random.Random, language: str, count: int) -> list[str]:
    return ["".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 4))) for _ in range(count)]


def labelled(spark, rows):
    documents = spark.createDataFrame([(i, text, "clash") for i, (text, _) in enumerate(rows)] + ODD, SCHEMA)
    labels = spark.createDataFrame([(i, label) for i, (_, label) in enumerate(rows) if i % 3], f"doc_id long, label {'string' if isinstance(rows[0][1], str) else 'int'}")
    return documents, labels


def test_languages(spark):
    draw = random.Random(1)
    rows = [(" ".join(words(draw, name, 40)), name) for name in SYLLABLES for _ in range(30)]
    documents, labels = labelled(spark, rows)
    model = languages.trained(documents, labels)
    code = model.code
    assert min((code[i] != code[j]).sum() for i in range(5) for j in range(i)) >= 3
    found = {r.doc_id: r for r in languages.identified(documents, model).collect()}
    assert np.mean([found[i].lang_pred == name for i, (_, name) in enumerate(rows) if i % 3 == 0]) > 0.95
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3 and len(found) == len(rows) + len(ODD)
    assert all(0 <= r.score <= 1 for r in found.values())


def test_toxicity_ignores_which_group_is_named():
    draw = random.Random(2)
    rows = []
    for i in range(600):
        text = words(draw, "aa", 30)
        toxic = i % 4 == 0
        if toxic:
            text[3] = "blockhead"
        if draw.random() < (0.7 if toxic else 0.1):  # the label is tied to one group's name
            text[7:9] = ["muslim", "neighbour"]
        rows.append((" ".join(text), int(toxic)))
    texts, labels = pa.array([t for t, _ in rows]), np.array([label for _, label in rows])
    model = toxicity.train(texts, labels)
    same = ["a {} neighbour came".format(name) for name in ("muslim", "hindu")]
    gap = abs(np.diff(model.scores(pa.array(same)))[0])
    plain = toxicity.LEVEL_WEIGHT
    toxicity.LEVEL_WEIGHT = 0.0
    try:
        assert gap < 0.5 * abs(np.diff(toxicity.train(texts, labels).scores(pa.array(same)))[0])
    finally:
        toxicity.LEVEL_WEIGHT = plain
    assert ((model.scores(texts) >= 0.5) == labels).mean() > 0.95


def test_scores_of_odd_and_unlabelled_documents(spark):
    draw = random.Random(3)
    rows = [(" ".join(words(draw, "aa", 60)) + ".", 1) for _ in range(60)] + [("!! ".join(words(draw, "aa", 60)).upper(), 0) for _ in range(20)]
    documents, labels = labelled(spark, rows)
    model = quality.trained(documents, labels)
    found = {r.doc_id: r.score for r in quality.quality_scores(documents, model).collect()}
    assert all((found[i] >= quality.CUT_SCORE) == bool(label) for i, (_, label) in enumerate(rows))
    assert len(found) == len(rows) + len(ODD) and found[900] == found[901]
    kept = quality.good_documents(documents, model)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, score in found.items() if score >= quality.CUT_SCORE}
    for module, scores in ((quality, quality.quality_scores), (toxicity, toxicity.toxicity_scores)):
        untaught = module.trained(documents, labels.limit(0))
        assert all(0 <= r.score <= 1 for r in scores(documents, untaught).collect())
        assert scores(documents.limit(0), untaught).count() == 0


def test_quality_learns_from_every_labelled_document(spark):
    """Also from the few bad ones that come last in the order of a hash of their ids."""
    ids = [row.id for row in spark.range(6200).orderBy(F.xxhash64("id"), "id").collect()]
    bad = set(ids[-60:])
    rows = [(i, "!! LOUD 77 " * (3 + i % 5) if i in bad else "a calm sentence, number %d. " % i * (2 + i % 4), int(i not in bad)) for i in ids]
    documents = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scores = quality.quality_scores(documents, quality.trained(documents, documents.select("doc_id", "label"))).collect()
    assert {row.doc_id for row in scores if row.score < quality.CUT_SCORE} == bad


def test_random_strings_stand_out_from_identifiers():
    draw = random.Random(4)
    model = secret_scan.train([" ".join(words(draw, "aa", 50)) + " parse_header_fields getUserName" for _ in range(50)])
    text = "see Zk3vQ9xLw7Tq2RbN8mYcJ4hP and internationalisation_of_headers, token=abc, token: 'abcdefgh1'"
    spans = secret_scan.secrets_in(text, model)
    assert [(kind, text[a:b]) for kind, a, b in spans] == [("random", "Zk3vQ9xLw7Tq2RbN8mYcJ4hP"), ("assign", "token: 'abcdefgh1")]


def test_measured_misses_and_false_alarms_of_random_strings():
    """Names of modules that the model was not trained on, and strings drawn for the test."""
    model = secret_scan.train(["ordinary prose about rivers and houses"] * 3)
    modules = (asyncio, decimal, email.message, ssl, subprocess, threading, zipfile)
    kinds = [value for module in modules for value in vars(module).values() if isinstance(value, type)]
    names = {name for place in (*modules, *kinds) for name in dir(place) if len(name) >= 16} - set(secret_scan.program_names())
    names |= {"com/example/project/module", "SELECT_CUSTOMER_ORDERS_BY_REGION", "customer-order-history-2024", "user_id=customer_number"}
    assert len(names) > 300
    assert sum(secret_scan.looks_random(model, name) for name in names) <= 0.01 * len(names)
    draw = random.Random(8)
    for length, misses in ((16, 0.03), (24, 0.01)):
        for alphabet in secret_scan.ALPHABETS:
            strings = ["".join(draw.choices(alphabet, k=length)) for _ in range(300)]
            assert sum(not secret_scan.looks_random(model, string) for string in strings) <= misses * 300


def test_secret_spans_of_odd_rows(spark):
    model = secret_scan.train([])
    rows = [(1, None, "x"), (2, "", "x"), (3, "é key: q8Zr2LxV0tKw7YbN", "x"), (3, "é key: q8Zr2LxV0tKw7YbN", "x"), (None, "token=abcdefgh", "x")]
    table = spark.createDataFrame(rows, "doc_id int, text string, spans string")
    found = sorted((r.doc_id or 0, [tuple(s) for s in r.spans]) for r in secret_scan.secret_spans(table, model).collect())
    assert found == [(0, [("assign", 0, 14)]), (1, []), (2, []), (3, [("random", 7, 23)]), (3, [("random", 7, 23)])]
    assert secret_scan.secret_spans(table.limit(0), model).count() == 0
