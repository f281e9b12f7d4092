"""Approximate nearest neighbours by cross-polytope hashing.

Each table turns the unit vectors by three rounds of random signs and a fast
Hadamard transform; a vector's bucket is the signed axis nearest to it.  A query
looks into the buckets of its PROBES nearest axes in every table.  Candidates
are ranked by their exact distance.  A query that finds fewer than ENOUGH
candidates, as in small tables, is compared with all vectors.

Queries come in blocks of bounded size, and each block meets all vectors where
those are stored: vectors are never shuffled, and a bucket that holds a large
part of them is only a part of each task's work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattwise.llm.batches import mapped, stored

NEIGHBOURS = 10
ENOUGH = 10 * NEIGHBOURS
TABLES = 12
PROBES = 6
QUERY_BLOCK = 8192
ROWS = 1024
PAIRS = 1 << 15


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    width, half = rows.shape[1], 1
    while half < width:
        rows = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack((rows[:, :, 0] + rows[:, :, 1], rows[:, :, 0] - rows[:, :, 1]), axis=2)
        rows = rows.reshape(len(rows), width)
        half *= 2
    return rows / np.sqrt(width)


def turned(vectors: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-random rotation number `table` of each row."""
    width = 1 << max(int(vectors.shape[1] - 1).bit_length(), 0)
    rows = np.zeros((len(vectors), width))
    rows[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng([3, table]).choice([-1.0, 1.0], (3, width))
    for flips in signs:
        rows = hadamard(rows * flips)
    return rows


def buckets(vectors: np.ndarray, table: int) -> np.ndarray:
    """Twice the nearest axis, plus one on its negative side."""
    rows = turned(vectors, table)
    axis = np.abs(rows).argmax(axis=1)
    return 2 * axis + (rows[np.arange(len(rows)), axis] < 0)


def probes(queries: np.ndarray, table: int) -> np.ndarray:
    """(bucket, query): True where the query looks into the bucket."""
    rows = turned(queries, table)
    signed = np.stack((rows, -rows), axis=2).reshape(len(rows), -1)
    picked = np.argsort(-signed, axis=1, kind="stable")[:, :PROBES]
    looks = np.zeros((signed.shape[1], len(queries)), dtype=bool)
    looks[picked.reshape(-1), np.repeat(np.arange(len(queries)), picked.shape[1])] = True
    return looks


def usable(batch: pa.RecordBatch, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, without those that are NULL, zero, not finite or of another width."""
    lists = batch.column("embedding")
    sizes = pc.fill_null(pc.list_value_length(lists), -1).to_numpy(zero_copy_only=False)
    if width is None:
        width = int(np.bincount(np.maximum(sizes, 0)).argmax()) if len(sizes) else 0
    fits = (sizes == width) & (width > 0) & batch.column("vec_id").is_valid().to_numpy(zero_copy_only=False)
    kept = batch.filter(pa.array(fits))
    values = kept.column("embedding").flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    vectors = values.reshape(-1, max(width, 1))
    sound = np.isfinite(vectors).all(axis=1) & (vectors != 0).any(axis=1)
    return kept.column("vec_id").to_numpy(zero_copy_only=False)[sound], vectors[sound]


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Nearest:
    """The nearest candidates per query seen so far."""

    def __init__(self) -> None:
        self.query = np.zeros(0, dtype=np.int64)
        self.vec_id = np.zeros(0, dtype=np.int64)
        self.score = np.zeros(0)

    def add(self, query: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> None:
        query = np.concatenate((self.query, query))
        vec_id = np.concatenate((self.vec_id, vec_id))
        score = np.concatenate((self.score, score))
        order = np.lexsort((vec_id, score, query))
        query = query[order]
        first = np.searchsorted(query, query, side="left")
        kept = np.arange(len(query)) - first < NEIGHBOURS
        self.query, self.vec_id, self.score = query[kept], vec_id[order][kept], score[order][kept]


def nearest_in(block: tuple[np.ndarray, np.ndarray], vectors: DataFrame, everywhere: bool = False) -> DataFrame:
    """The nearest candidates of a block of queries within each partition of `vectors`.

    `everywhere` makes every vector a candidate.  `query` is the query's place in the
    block.  A query's first row in each partition has the number of its candidates
    there, the others have 0.
    """
    ids, queries = block

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        looks = [probes(unit(queries), table) for table in range(0 if everywhere else TABLES)]
        best, candidates = Nearest(), np.zeros(len(queries), dtype=np.int64)
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                vec_id, rows = usable(whole.slice(start, ROWS), queries.shape[1])
                if not len(rows):
                    continue
                close = np.full((len(rows), len(queries)), everywhere)
                units = unit(rows)
                for table, look in enumerate(looks):
                    close |= look[buckets(units, table)]
                row, query = np.nonzero(close & (vec_id[:, None] != ids[None]))
                candidates += np.bincount(query, minlength=len(queries))
                for low in range(0, len(row), PAIRS):
                    a, b = row[low : low + PAIRS], query[low : low + PAIRS]
                    gap = rows[a] - queries[b]
                    best.add(b, vec_id[a], np.sqrt((gap * gap).sum(axis=1)))
        if len(best.query):
            first = np.diff(best.query, prepend=-1) != 0
            yield pa.record_batch(
                {
                    "query": pa.array(best.query),
                    "query_id": pa.array(ids[best.query]),
                    "vec_id": pa.array(best.vec_id),
                    "score": pa.array(best.score),
                    "candidates": pa.array(np.where(first, candidates[best.query], 0)),
                }
            )

    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return mapped(vectors, search, "query long, query_id long, vec_id long, score double, candidates long")


def ranked(found: DataFrame) -> DataFrame:
    """The NEIGHBOURS best rows per query, with their rank and the number of all its candidates."""
    own = Window.partitionBy("query")
    rows = found.withColumn("candidates", F.sum("candidates").over(own))
    rows = rows.withColumn("rank", F.row_number().over(own.orderBy("score", "vec_id")))
    return rows.filter(F.col("rank") <= NEIGHBOURS)


def neighbours_of(block: tuple[np.ndarray, np.ndarray], vectors: DataFrame) -> DataFrame:
    """`ranked` rows of a block of queries, stored."""
    near = stored(ranked(nearest_in(block, vectors)), "neighbours")
    near = near.filter(F.col("candidates") >= ENOUGH)
    ids, queries = block
    done = near.filter("rank = 1").select("query").toArrow().column("query").to_numpy()
    short = ~np.isin(np.arange(len(ids)), done)
    if not short.any():
        return near
    return near.unionAll(stored(ranked(nearest_in((ids[short], queries[short]), vectors, True)), "neighbours"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's NEIGHBOURS nearest vectors found, or all if there are fewer.

    Both tables have vec_id and embedding.  The score is the Euclidean distance of
    the original vectors; ties go to the smaller vec_id, and a query does not find
    rows with its own vec_id.  Each row is a query or a candidate of its own, repeated
    ones too.  Vectors that are NULL, zero, not finite or not as wide as most queries
    take no part.
    """
    queries = queries.select(F.col("vec_id").cast("long"), "embedding")
    blocks = max(1, -(-queries.count() // (QUERY_BLOCK // 2)))
    found, width = None, None
    for number in range(blocks):
        table = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow()
        for batch in table.combine_chunks().to_batches(max_chunksize=QUERY_BLOCK):
            block = usable(batch, width)
            if not len(block[0]):
                continue
            width = block[1].shape[1]
            part = neighbours_of(block, vectors)
            found = part if found is None else found.unionAll(part)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return found.select("query_id", "rank", "vec_id", "score")
