"""Benchmark passages inside documents, found by SimHash.

Every benchmark item is compared with the windows of a document that have as
many words as the item.  Items and windows have 64-bit fingerprints: each bit is
the majority of that bit over the hashes of their five-word shingles, repeats
counted.  Texts with similarity 0.8 differ in 9.7 bits on average; RADIUS lies
three deviations above.  Fingerprints are indexed by BLOCKS blocks of 8 bits: two
that differ in at most RADIUS bits have a block that differs in at most
RADIUS // BLOCKS bits, so looking up the near values of each block finds all of
them.  Candidates are confirmed by the exact weighted similarity of shingles.

Fingerprints are taken only where a window can succeed: one that shares no
shingle with the benchmark has similarity 0.  The benchmark is handled in parts
of bounded size, each of which meets all documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwise.llm.batches import mapped, slices
from wattwise.llm.words import SHINGLE_WORDS, shingle_hashes, word_hashes

SIMILARITY = 0.8
RADIUS = 20
BLOCKS = 8
PART_CHARACTERS = 32_000_000
FILTER_BITS = 22
STEP_WINDOWS = 1 << 15
STEP_PAIRS = 1 << 21
COLUMNS = ("item_id", "similarity", "first_word", "words")

ONES = np.array([bin(value).count("1") for value in range(256)], dtype=np.uint8)
NEAR = ONES[np.arange(256)[:, None] ^ np.arange(256)[None]] <= RADIUS // BLOCKS


def bit_sums(hashes: np.ndarray) -> np.ndarray:
    """Running sums of each hash bit as +1 or -1, starting with a row of zeros."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    return np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(2 * bits - 1, axis=0, dtype=np.int32)))


def fingerprints(sums: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of the runs of `size` hashes at `starts`, as rows of 8 bytes."""
    return np.packbits(sums[starts + size] > sums[starts], axis=1)


def similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of hashes, repeats counted."""
    keys, sides = np.unique(np.concatenate((left, right)), return_inverse=True)
    a = np.bincount(sides[: len(left)], minlength=len(keys))
    b = np.bincount(sides[len(left) :], minlength=len(keys))
    return float(np.minimum(a, b).sum() / max(np.maximum(a, b).sum(), 1))


class Group(NamedTuple):
    """Items with the same number of shingles."""

    items: list
    hashes: list[np.ndarray]
    prints: np.ndarray  # (items, 8)
    near: np.ndarray  # (blocks, 256, items): True where a block value is near the item's


def close_windows(group: Group, hashes: np.ndarray, starts: np.ndarray, width: int) -> Iterator[tuple[int, int]]:
    """(start, item) of the windows within RADIUS of an item, nearest first.

    Goes through the text in steps, so memory does not grow with its length.
    """
    step = max(min(STEP_WINDOWS, STEP_PAIRS // len(group.items)), 1)
    found = []
    for low in range(starts[0], starts[-1] + 1, step):
        own = starts[slice(*np.searchsorted(starts, (low, low + step)))]
        if len(own):
            prints = fingerprints(bit_sums(hashes[own[0] : own[-1] + width]), own - own[0], width)
            near = reduce(np.logical_or, (group.near[block][prints[:, block]] for block in range(BLOCKS)))
            window, item = np.nonzero(near)
            distance = ONES[prints[window] ^ group.prints[item]].sum(axis=1)
            close = distance <= RADIUS
            found.append((own[window[close]], item[close], distance[close]))
    start, item, distance = map(np.concatenate, zip(*found, strict=True))
    order = np.argsort(distance, kind="stable")
    return zip(start[order].tolist(), item[order].tolist(), strict=True)


class Benchmark:
    """The searchable form of a part of the benchmark."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array) -> None:
        self.id_type = item_ids.type
        ids = item_ids.to_pylist()
        words = word_hashes(texts)
        shingles = shingle_hashes(words)
        by_size: dict[int, list[int]] = defaultdict(list)
        self.short: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))  # words -> hash -> items
        for row, count in enumerate(np.diff(words.first).tolist()):
            if count >= SHINGLE_WORDS:
                by_size[int(shingles.first[row + 1] - shingles.first[row])].append(row)
            elif count:
                self.short[count][int(shingles.hashes[shingles.first[row]])].append(ids[row])
        self.short = {count: dict(items) for count, items in self.short.items()}
        self.groups: dict[int, Group] = {}
        known, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for size, rows in by_size.items():
            hashes = [shingles.hashes[shingles.first[row] : shingles.first[row + 1]] for row in rows]
            prints = np.concatenate([fingerprints(bit_sums(h), np.zeros(1, int), size) for h in hashes])
            near = np.stack([NEAR[:, prints[:, block]] for block in range(BLOCKS)])
            self.groups[size] = Group([ids[row] for row in rows], hashes, prints, near)
            known += hashes
            sizes += [np.full(size, size)] * len(hashes)
        pairs = np.unique(np.rec.fromarrays((np.concatenate(known), np.concatenate(sizes)), names="hash,size"))
        self.known, self.sizes = np.ascontiguousarray(pairs.hash), np.ascontiguousarray(pairs["size"])
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[self._low(self.known)] = True

    @staticmethod
    def _low(hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the hashes that occur in the benchmark."""
        likely = np.flatnonzero(self.filter[self._low(hashes)])
        if not len(likely):
            return likely
        index = np.minimum(np.searchsorted(self.known, hashes[likely]), len(self.known) - 1)
        return likely[self.known[index] == hashes[likely]]

    def matches(self, hashes: np.ndarray, hits: np.ndarray) -> list[tuple]:
        """(item, similarity, first shingle, shingles) for one text and its hits."""
        low = np.searchsorted(self.known, hashes[hits], side="left")
        high = np.searchsorted(self.known, hashes[hits], side="right")
        found = []
        for size in np.unique(np.concatenate([self.sizes[a:b] for a, b in zip(low, high, strict=True)])):
            group = self.groups[int(size)]
            width = min(int(size), len(hashes))
            own = hits[[size in self.sizes[a:b] for a, b in zip(low, high, strict=True)]]
            touched = np.zeros(len(hashes) - width + 2, dtype=np.int64)
            np.add.at(touched, np.maximum(own - width + 1, 0), 1)
            np.add.at(touched, np.minimum(own, len(hashes) - width) + 1, -1)
            starts = np.flatnonzero(np.cumsum(touched[:-1]) > 0)
            best: dict[int, tuple[float, int]] = {}
            for start, number in close_windows(group, hashes, starts, width):
                if number not in best or best[number][0] < 1:
                    alike = similarity(hashes[start : start + width], group.hashes[number])
                    if alike >= SIMILARITY:
                        best[number] = max(best.get(number, (0.0, 0)), (alike, -start))
            found += [(group.items[number], alike, -start, width) for number, (alike, start) in best.items()]
        return found


def parts_of(benchmark: DataFrame) -> Iterator[Benchmark]:
    """The benchmark in parts of about PART_CHARACTERS; items without text are left out."""
    items = benchmark.select("item_id", "text").filter("item_id is not null and text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + total // PART_CHARACTERS
    for number in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == number).toArrow()
        yield Benchmark(rows.column("item_id").combine_chunks(), rows.column("text").combine_chunks())


def search(benchmark: Benchmark, texts: pa.Array) -> Iterator[tuple]:
    """(row, item, similarity, first word, words) of every match."""
    words = word_hashes(texts)
    for size, items in benchmark.short.items():
        runs = shingle_hashes(words, size)
        places = np.flatnonzero(np.isin(runs.hashes, np.fromiter(items, np.uint64, len(items))))
        _, first = np.unique(np.stack((runs.owner[places].astype(np.uint64), runs.hashes[places])), axis=1, return_index=True)
        for place in places[first]:
            row = int(runs.owner[place])
            yield from ((row, item, 1.0, int(place - runs.first[row]), size) for item in items[int(runs.hashes[place])])

    shingles = shingle_hashes(words)
    hits = benchmark.hits(shingles.hashes)
    rows, begins = np.unique(shingles.owner[hits], return_index=True)
    for row, own in zip(rows, np.split(hits, begins[1:]), strict=True) if len(rows) else ():
        first, last = shingles.first[row], shingles.first[row + 1]
        for item, alike, start, width in benchmark.matches(shingles.hashes[first:last], own - first):
            yield int(row), item, alike, start, width + SHINGLE_WORDS - 1


def benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds, with the best match.

    Columns: doc_id, item_id, similarity, first_word, words.  Documents without
    text hold nothing.  Items with fewer than five words have one shingle of all their
    words, so they are found where these follow each other; items with equal texts are
    found each.  Of equally similar matches, the first one is returned.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    item_type = benchmark.schema["item_id"].dataType.simpleString()

    def found_in(part: Benchmark) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                found = list(search(part, batch.column("text")))
                if found:
                    row, *rest = zip(*found, strict=True)
                    columns = dict(zip(COLUMNS, map(pa.array, rest), strict=True))
                    columns["item_id"] = columns["item_id"].cast(part.id_type)
                    yield pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(row))} | columns)

        return mapped(
            documents.select("doc_id", "text"),
            scan,
            f"doc_id {id_type}, item_id {item_type}, similarity double, first_word long, words long",
        )

    return reduce(DataFrame.unionAll, map(found_in, parts_of(benchmark)))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""

    def clean_of(rest: DataFrame, part: Benchmark) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[row for row, *_ in search(part, batch.column("text"))]] = False
                yield batch.filter(pa.array(clean))

        return mapped(rest, keep, rest.schema)

    return reduce(clean_of, parts_of(benchmark), documents)
