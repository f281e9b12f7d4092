"""Ranked word search: the documents that match each item best.

A document's score for an item adds up, over the item's terms, how rare the term is
times its impact: how often the document says it, for its length.  Documents are
not scored one by one.  Each has a sketch, which keeps the greatest impact of the terms
that fall on each of PLACES places.  Looking up an item's terms there gives
an upper bound of its score, for all items of a part at once.

The documents with the highest bounds are scored exactly.  Their tenth best score is
a threshold: then only documents whose bound reaches it are scored, and none that
belongs in the result can be missing.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from wattwise.llm.batches import mapped, slices, stored

BEST = 10
PLACES = 1 << 16
PART_CHARACTERS = 1 << 20
STEP_BYTES = 1 << 22
STEP_CELLS = 1 << 19
FULL_LENGTH_SHARE = 75  # percent of the length penalty that depends on the length
SEPARATED = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).lower()

FOUND = "item int, doc_id long, score long"


def term_counts(text: bytes) -> Counter[bytes]:
    """How often each term occurs: runs of ASCII letters, digits and other characters, A to Z lower-cased."""
    counts: Counter[bytes] = Counter()
    start = 0
    while start < len(text):
        stop = start + STEP_BYTES
        while stop < len(text) and SEPARATED[text[stop]] != 32:
            stop += 1
        counts.update(text[start:stop].translate(SEPARATED).split())
        start = stop
    return counts


def counted_texts(batch: pa.RecordBatch) -> Iterator[tuple[int, Counter[bytes]]]:
    texts = pc.fill_null(batch.column("text").cast(pa.binary()), b"")
    for number, text in enumerate(texts):
        yield number, term_counts(text.as_py())


class Corpus(NamedTuple):
    """Sizes that every score depends on."""

    documents: int  # those with at least one term
    terms: int  # in all documents, repeats included

    def penalty(self, length: int) -> int:
        """How much a document of this length must repeat a term to be as relevant, in percent."""
        return 100 - FULL_LENGTH_SHARE + FULL_LENGTH_SHARE * length * self.documents // self.terms

    def impacts(self, counts: Counter[bytes]) -> np.ndarray:
        """The impact of each of a document's terms, in millionths."""
        often = np.fromiter(counts.values(), np.int64, len(counts))
        return 1_000_000_000 * often // (1000 * often + 8 * self.penalty(counts.total()))

    def rarity(self, holders: int) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holders + 1)))


def place(term: bytes) -> int:
    return xxh32_intdigest(term) % PLACES


class Items(NamedTuple):
    """A part of the items, with the weight of each item's terms: rarity times occurrences in the item."""

    weights: list[dict[bytes, int]]

    def table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first, item, weight): entries first[p] to first[p + 1] belong to place p."""
        entries = sorted((place(term), item, weight) for item, own in enumerate(self.weights) for term, weight in own.items())
        places, item, weight = (np.array(column, dtype=np.int64) for column in zip(*entries, strict=True))
        return np.searchsorted(places, np.arange(PLACES + 1)), item, weight


def statistics(documents: DataFrame, terms: set[bytes]) -> DataFrame:
    """(term, documents, occurrences) of the given terms; a NULL term stands for all terms together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders: Counter[bytes | None] = Counter()
        total = 0
        for batch in slices(batches, "text"):
            for _, counts in counted_texts(batch):
                holders.update(terms & counts.keys())
                holders[None] += bool(counts)
                total += counts.total()
        sums = [total if term is None else 0 for term in holders]
        yield pa.record_batch(
            {
                "term": pa.array(list(holders), pa.binary()),
                "documents": pa.array(list(holders.values()), pa.int64()),
                "occurrences": pa.array(sums, pa.int64()),
            }
        )

    partial = mapped(documents.select("text"), count, "term binary, documents long, occurrences long")
    return partial.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))


def sketches(documents: DataFrame, corpus: Corpus) -> DataFrame:
    """(doc_id, places, peaks): the occupied places of each document's sketch and the greatest impact there."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows, places, peaks = [], [], []
            for number, counts in counted_texts(batch):
                if counts:
                    own = np.fromiter(map(place, counts), np.uint16, len(counts))
                    impacts = corpus.impacts(counts).astype(np.uint32)
                    order = np.lexsort((impacts, own))
                    last = np.append(own[order][1:] != own[order][:-1], True)
                    rows.append(number)
                    places.append(own[order][last].tobytes())
                    peaks.append(impacts[order][last].tobytes())
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    "places": pa.array(places, pa.binary()),
                    "peaks": pa.array(peaks, pa.binary()),
                }
            )

    return mapped(documents, fold, "doc_id long, places binary, peaks binary")


def bounds(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, bounds) of documents in blocks; `bounds` has a row per document and a column per item."""
    first, item, weight = items.table()
    wide = len(items.weights)
    size = max(STEP_CELLS // wide, 1)
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            block = batch.slice(start, size)
            places = [np.frombuffer(value.as_py(), np.uint16) for value in block.column("places")]
            peaks = np.frombuffer(b"".join(block.column("peaks").to_pylist()), np.uint32).astype(np.int64)
            row = np.repeat(np.arange(len(places)), [len(own) for own in places])
            own = np.concatenate(places).astype(np.int64)
            uses = first[own + 1] - first[own]
            entry = np.repeat(first[own] - np.cumsum(uses) + uses, uses) + np.arange(uses.sum())
            cell = np.repeat(row * wide, uses) + item[entry]
            sums = np.bincount(cell, np.repeat(peaks, uses) * weight[entry], minlength=len(places) * wide)
            yield block.column("doc_id").to_numpy(), sums.reshape(-1, wide)


def highest_bounds(index: DataFrame, items: Items) -> DataFrame:
    """Per task and item, the BEST documents with the highest bounds."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = np.zeros((0, len(items.weights)), dtype=np.int64)
        best = np.zeros(ids.shape)
        for own, sums in bounds(batches, items):
            ids = np.concatenate((ids, np.broadcast_to(own[:, None], sums.shape)))
            best = np.concatenate((best, sums))
            top = np.argsort(-best, axis=0, kind="stable")[:BEST]
            ids, best = np.take_along_axis(ids, top, axis=0), np.take_along_axis(best, top, axis=0)
        number, item = np.nonzero(best)
        yield found(item, ids[number, item], best[number, item])

    return mapped(index, pick, FOUND)


def reaching_bounds(index: DataFrame, items: Items, thresholds: np.ndarray) -> DataFrame:
    """All pairs of document and item whose bound is above 0 and not below the item's threshold."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, sums in bounds(batches, items):
            number, item = np.nonzero(sums >= thresholds)
            yield found(item, own[number], sums[number, item])

    return mapped(index, pick, FOUND)


def found(item: np.ndarray, ids: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"item": pa.array(item.astype(np.int32)), "doc_id": pa.array(ids, pa.int64()), "score": pa.array(score.astype(np.int64))}
    )


def exact_scores(documents: DataFrame, pairs: DataFrame, items: Items, corpus: Corpus) -> DataFrame:
    """The true scores above 0 of pairs of item and document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows: list[tuple] = []
            wanted = batch.column("items").to_pylist()
            ids = batch.column("doc_id").to_pylist()
            for number, counts in counted_texts(batch):
                impacts = dict(zip(counts, corpus.impacts(counts).tolist(), strict=True))
                for item in wanted[number]:
                    own = items.weights[item]
                    total = sum(own[term] * impacts[term] for term in own.keys() & impacts.keys())
                    if total:
                        rows.append((item, ids[number], total))
            yield found(*np.array(rows, dtype=np.int64).reshape(-1, 3).T)

    wanted = stored(pairs.groupBy("doc_id").agg(F.collect_set("item").alias("items")), "wanted-documents")
    return mapped(documents.join(wanted, "doc_id"), score, FOUND)


def ranked(scores: DataFrame) -> DataFrame:
    """The BEST rows of each item, numbered from 1."""
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return scores.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= BEST)


def searched_part(documents: DataFrame, index: DataFrame, items: Items, corpus: Corpus) -> DataFrame:
    likely = ranked(highest_bounds(index, items))
    known = ranked(exact_scores(documents, likely, items, corpus)).filter(F.col("rank") == BEST)
    thresholds = np.ones(len(items.weights))
    for row in known.collect():  # one number per item of the part
        thresholds[row["item"]] = row["score"]
    return ranked(exact_scores(documents, reaching_bounds(index, items, thresholds), items, corpus))


def ranked_documents(documents: DataFrame, queries: DataFrame) -> DataFrame:
    """The ten best documents of each query item: item_id, rank, doc_id and score.

    `queries` has item_id and text, `documents` an integer doc_id and text.  Terms are
    runs of letters, digits and non-ASCII characters; only A to Z are lower-cased.
    Equal scores rank by doc_id; documents that share no telling term with an item score
    0 and are not listed, so items without text or terms have no rows.  Repeated
    rows of either table count as rows of their own; rows without an id are left out.
    Items are handled in parts of bounded size, each against all documents.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    items = queries.select("item_id", "text").filter("item_id is not null and text is not null")
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + characters // PART_CHARACTERS
    item_type = items.schema["item_id"].dataType.simpleString()
    session = documents.sparkSession
    results = [session.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")]
    index = None
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        counts = [term_counts(row["text"].encode()) for row in rows]
        known = {row["term"]: row for row in statistics(texts, set().union(*counts)).collect()}
        total = known.pop(None, None)
        if total is None or not total["documents"]:
            continue
        corpus = Corpus(total["documents"], total["occurrences"])
        rarity = {term: corpus.rarity(row["documents"]) for term, row in known.items()}
        own = Items([{term: times * rarity[term] for term, times in c.items() if rarity.get(term)} for c in counts])
        if any(own.weights):
            index = index or stored(sketches(texts, corpus), "sketches")
            names = session.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)], f"item int, item_id {item_type}")
            best = searched_part(texts, index, own, corpus).join(F.broadcast(names), "item")
            results.append(stored(best.select("item_id", "rank", "doc_id", "score"), "ranked-documents"))
    return reduce(DataFrame.unionByName, results)
