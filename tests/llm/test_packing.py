"""Packing: every token once, no gaps, the mixture in every stretch, and the tokenizer's own ids."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattwise.llm import packing

SCHEMA = "doc_id long, text string, source string, offset string"


@pytest.fixture(scope="module")
def documents(spark):
    draw = np.random.default_rng(2)
    rows = []
    for i in range(400):
        source = str(draw.choice(["web", "books", "code"], p=[0.6, 0.3, 0.1]))
        rows.append((i, " ".join(draw.choice(["tree", "Über", "12,5", "\n\n", " x", "don't"], draw.integers(0, 900))), source, ""))
    rows += [(900, None, None, None), (901, "", "web", ""), (902, "a<|endoftext|>b  ", "web", ""), (903, "wort " * 30000, "books", "")]
    rows += [(904, "a" + " " * 1_200_000 + "b", "web", "")]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_every_token_lies_in_one_piece(documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.packed(documents).collect()
    ids = defaultdict(list)
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert piece.start == len(ids[piece.doc_id])
        ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    assert ids == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in texts.items()}
    place = 0
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.sequence_id * packing.SEQUENCE_TOKENS + piece.offset == place
        assert piece.offset + piece.length <= packing.SEQUENCE_TOKENS
        place += piece.length


def test_mixture_holds_from_the_start_to_any_sequence(documents):
    pieces = packing.packed(documents, weights={"web": 0.25, "books": 0.5, "code": 0.25}).join(documents.select("doc_id", "source"), "doc_id")
    rows = pieces.groupBy("sequence_id").pivot("source", ["web", "books", "code"]).agg(F.sum("length")).fillna(0).orderBy("sequence_id").collect()
    used = np.cumsum([[r.web, r.books, r.code] for r in rows], axis=0)
    due = np.arange(1, len(rows) + 1)[:, None] * packing.SEQUENCE_TOKENS * np.array([0.25, 0.5, 0.25])
    lasting = 10  # all sources still have tokens
    assert np.abs(used - due)[:lasting].max() <= 2 * packing.BLOCK_TOKENS


def test_small_sources_are_mixed_in_and_keep_their_weights(spark, monkeypatch):
    monkeypatch.setattr(packing, "MAX_QUEUES", 2)
    names = ["large"] * 30 + [f"small {n}" for n in range(8)]
    rows = [(i, "tree " * 400, names[i // 40], "") for i in range(40 * len(names))]
    table = spark.createDataFrame(rows, SCHEMA).coalesce(2)
    sources = table.select("doc_id", "source")

    pieces = packing.packed(table).join(sources, "doc_id").orderBy("sequence_id", "offset").collect()
    places = np.array([p.sequence_id * packing.SEQUENCE_TOKENS + p.offset for p in pieces])
    lengths = np.array([p.length for p in pieces])
    assert (places == np.cumsum(lengths) - lengths).all() and lengths.sum() == sum(r.doc_tokens for r in pieces if r.start == 0)
    for name in names[31:]:
        own = places[[p.source == name for p in pieces]]
        assert own.max() - own.min() > 0.4 * lengths.sum()

    pieces = packing.packed(table, weights={"small 5": 0.5, "large": 0.5}).join(sources, "doc_id").filter("source = 'small 5'")
    early = pieces.filter(F.col("sequence_id") <= 2 * 40 * 401 // packing.SEQUENCE_TOKENS + 1)
    assert early.agg(F.sum("length")).first()[0] > 40 * 401 - packing.BLOCK_TOKENS  # less than a block is left for the end


def test_thousands_of_sources_hold_their_shares_everywhere(spark):
    rows = [(i, "tree " * 250, f"site {i % 3000}", "") for i in range(9000)]
    rows += [(9000 + i, "tree " * 250, "site 2999", "") for i in range(900)]  # many times the others' size
    table = spark.createDataFrame(rows, SCHEMA).repartition(6)
    pieces = packing.packed(table).join(table.select("doc_id", "source"), "doc_id").collect()
    places = np.array([p.sequence_id * packing.SEQUENCE_TOKENS + p.offset for p in pieces])
    lengths = np.array([p.length for p in pieces])
    order = np.argsort(places)
    assert (places[order] == np.cumsum(lengths[order]) - lengths[order]).all()
    starts = [p for p in pieces if p.start == 0]
    assert len(starts) == len(rows) and lengths.sum() == sum(p.doc_tokens for p in starts)
    small = np.array([int(p.source[5:]) < 2999 for p in pieces])
    tenth = places * 10 // lengths.sum()
    for part in range(10):
        share = lengths[small & (tenth == part)].sum() / lengths[tenth == part].sum()
        assert abs(share - 2999 * 3 / len(rows)) < 0.06


def test_nothing_to_pack(documents):
    assert packing.packed(documents.limit(0)).count() == 0
