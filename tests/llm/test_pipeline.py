"""The corpus pipeline on texts made up for the test, and the rules of the queries over whole tables."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wattwise.llm import queries

WORDS = "river stone market winter garden letter window bridge music paper summer forest silver morning".split()
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(draw, count: int) -> str:
    return " ".join(f"{draw.choice(WORDS)}{draw.integers(0, 40)}" for _ in range(count))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Good and bad texts, a copy, a near copy, a benchmark passage, an address, empty and missing texts."""
    draw = np.random.default_rng(4)
    good = [sentence(draw, 80) for _ in range(120)]
    bad = [" ".join(draw.choice(["buy", "now", "click", "$$$", "free!!!"], 60)) + f" {i}" for i in range(60)]
    item = sentence(draw, 30)
    special = {
        1000: good[0],
        1001: good[1] + " ending",
        1002: sentence(draw, 40) + " " + item + " " + sentence(draw, 40),
        1003: good[2][:200] + " " + sentence(draw, 60) + " write to jane.doe@example.com today",
        1004: "",
        1005: None,
    }
    texts = dict(enumerate(good + bad)) | special
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else "web", None) for i, t in texts.items()]
    labels = [(i, int(i < 120), None if i % 5 == 0 else int(i >= 120)) for i in range(180)]
    folder = str(tmp_path_factory.mktemp("texts"))
    for name, data, schema in (
        ("documents", rows, DOCUMENTS),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("benchmark", [(1, item), (2, None), (3, "")], "item_id long, text string"),
    ):
        spark.createDataFrame(data, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def after_each_stage(spark, folder):
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, kept = documents.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents = stage(spark, documents, folder)
        assert documents.columns == columns
        documents = corpus_pipeline.stored(documents, "stage")
        kept[name] = {row.doc_id: row.text for row in documents.collect()}
    return kept


def test_each_stage_acts_on_what_the_one_before_kept(spark, tables):
    kept = after_each_stage(spark, tables)
    good = set(range(120)) | {1000, 1001, 1002, 1003}
    assert good <= kept["quality"].keys() and not kept["quality"].keys() & set(range(120, 180))

    single = kept["near duplicates"].keys()
    assert len(single & {0, 1000}) == 1 and len(single & {1, 1001}) == 1
    assert good - {0, 1, 1000, 1001} <= single

    assert single - kept["benchmark"].keys() == {1002}
    hidden = kept["personal data"]
    assert hidden.keys() == kept["benchmark"].keys()
    assert "jane.doe@example.com" not in hidden[1003]
    assert {i: hidden[i] for i in range(2, 120)} == {i: kept["benchmark"][i] for i in range(2, 120)}


def test_pipeline_packs_every_kept_document_whole(spark, tables):
    pieces = corpus_pipeline.run(spark, tables).collect()
    lengths, whole = defaultdict(int), {}
    for piece in pieces:
        lengths[piece.doc_id] += piece.length
        whole[piece.doc_id] = piece.doc_tokens
    assert lengths == whole
    assert whole.keys() == after_each_stage(spark, tables)["personal data"].keys()


def test_pipeline_takes_empty_tables(spark, tables):
    nothing = spark.read.parquet(os.path.join(tables, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, tables).count() == 0


@pytest.mark.parametrize(
    ("query", "parts", "held_out", "cut", "label"),
    [(queries.document_quality, 5, 0, 0.3, "quality"), (queries.document_toxicity, 5, 0, 0.5, "toxic")],
)
def test_scores_cover_all_documents_and_hold_on_unseen_ones(spark, tables, query, parts, held_out, cut, label):
    found = {row.doc_id: row for row in query(spark, tables).collect()}
    ids = [*range(180), *range(1000, 1006)]
    assert sorted(found) == ids
    right = []
    for doc_id, row in found.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % parts == held_out)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= cut)
        if row.held_out and doc_id < 180:
            right.append(row.predicted == int((doc_id < 120) == (label == "quality")))
    assert np.mean(right) > 0.9


def test_held_out_labels_change_no_score(spark, tables, tmp_path):
    before = queries.document_quality(spark, tables).orderBy("doc_id").collect()
    for name in ("documents", "labels"):
        table = spark.read.parquet(os.path.join(tables, f"{name}.parquet"))
        if name == "labels":
            unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
            table = table.withColumn("quality", F.when(unseen, 1 - F.col("quality")).otherwise(F.col("quality")))
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert queries.document_quality(spark, str(tmp_path)).orderBy("doc_id").collect() == before


def test_languages_of_texts_without_letters(spark, tables):
    found = {row.doc_id: row for row in queries.document_languages(spark, tables).collect()}
    assert all(row.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, row in found.items())
    assert found[1004].lang_pred == found[1005].lang_pred == "und" and found[5].lang_pred == "en"
