"""Packing documents into training sequences with a controlled mixture.

Every source is a queue of tokens.  In each round, one per sequence, a queue
earns credit in proportion to its share of the mixture and spends it on blocks
of BLOCK_TOKENS; what it cannot spend is carried into the next round.  So every
sequence comes close to the mixture, and no queue ever falls a block behind.

How many blocks a queue has spent after any round follows from its share alone.
The place of each token can therefore be computed where the token is, from the
queues' totals: the token ids are written once and never shuffled.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattwise.llm.batches import mapped, slices, stored

SEQUENCE_TOKENS = 2048
BLOCK_TOKENS = 256
END_ID = 1
MAX_QUEUES = 1000
OWN_QUEUE_TOKENS = 16 * BLOCK_TOKENS  # so at most a sixteenth of a queue is left for the end
SHARE_STEPS = 1 << 20
SLICES = 1 << 16

# How text splits before byte pairs are merged, and the one special token.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


@lru_cache(maxsize=2)
def encoder(ranks_file: str):
    """Byte-pair encoder from a rank file (`token in base64`, a space, `id` per line)."""
    import base64

    import tiktoken

    with open(ranks_file, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS
    )


@lru_cache(maxsize=2)
def patient_encoder(tokenizer_file: str):
    """The same encoder without a limit on what its split pattern can take."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file)


def token_ids(text: str, ranks_file: str) -> np.ndarray:
    """The text's ids; the slower encoder takes what has about a million blanks in a row."""
    try:
        return encoder(ranks_file).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        slower = patient_encoder(os.path.splitext(ranks_file)[0] + ".json")
        return np.array(slower.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def default_ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Mixture(NamedTuple):
    tokens: np.ndarray  # per queue
    shares: np.ndarray  # whole numbers

    def emitted(self, rounds: np.ndarray) -> np.ndarray:
        """Blocks that each queue has spent after the given rounds (rounds x queues)."""
        earned = rounds[:, None] * (SEQUENCE_TOKENS // BLOCK_TOKENS * self.shares)[None] // self.shares.sum()
        return np.minimum(earned, (self.tokens // BLOCK_TOKENS)[None])

    def block_places(self, queue: np.ndarray, block: np.ndarray) -> np.ndarray:
        """Place of each queue's block among all blocks."""
        pace = SEQUENCE_TOKENS // BLOCK_TOKENS * self.shares[queue]
        rounds = -(-(block + 1) * self.shares.sum() // pace)
        places = np.empty(len(queue), dtype=np.int64)
        step = max(1, (1 << 21) // len(self.tokens))
        for low in range(0, len(queue), step):
            part = slice(low, low + step)
            before, after = self.emitted(rounds[part] - 1), self.emitted(rounds[part])
            earlier = np.arange(len(self.tokens))[None] < queue[part, None]
            own = before[np.arange(len(before)), queue[part]]
            places[part] = before.sum(axis=1) + ((after - before) * earlier).sum(axis=1) + block[part] - own
        return places

    def places(self, queue: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Place in the packed stream of the given token of each queue.

        What is left of each queue after its last full block comes at the end.
        """
        full = self.tokens // BLOCK_TOKENS
        rest = self.tokens - full * BLOCK_TOKENS
        rest_start = full.sum() * BLOCK_TOKENS + np.cumsum(rest) - rest
        block = token // BLOCK_TOKENS
        in_block = block < full[queue]
        result = rest_start[queue] + token - full[queue] * BLOCK_TOKENS
        found = self.block_places(queue[in_block], block[in_block])
        result[in_block] = found * BLOCK_TOKENS + token[in_block] % BLOCK_TOKENS
        return result


class Pieces(NamedTuple):
    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    place: np.ndarray


def cut(mixture: Mixture, queue: np.ndarray, first: np.ndarray, size: np.ndarray) -> Pieces:
    """Pieces of documents that lie at first..first+size of their queues, in order."""
    count = (first + size - 1) // BLOCK_TOKENS - first // BLOCK_TOKENS + 1
    row = np.repeat(np.arange(len(size)), count)
    turn = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    low = np.maximum((first[row] // BLOCK_TOKENS + turn) * BLOCK_TOKENS, first[row])
    high = np.minimum((first[row] // BLOCK_TOKENS + turn + 1) * BLOCK_TOKENS, (first + size)[row])
    place = mixture.places(queue[row], low)

    # The remainders at the end may lie across two sequences.
    border = (place // SEQUENCE_TOKENS + 1) * SEQUENCE_TOKENS
    over = place + high - low > border
    again = np.repeat(np.arange(len(row)), 1 + over)
    second = np.zeros(len(again), dtype=bool)
    second[1:] = again[1:] == again[:-1]
    split = low + border - place
    row, place = row[again], np.where(second, border[again], place[again])
    start = np.where(second, split[again], low[again])
    end = np.where(over[again] & ~second, split[again], high[again])

    # Blocks of one document that follow each other in a sequence are one piece.
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (place[1:] != place[:-1] + (end - start)[:-1]) | (place[1:] % SEQUENCE_TOKENS == 0)
    heads = np.flatnonzero(new)
    length = np.add.reduceat(end - start, heads) if len(heads) else np.zeros(0, dtype=np.int64)
    return Pieces(row[heads], start[heads] - first[row[heads]], length, place[heads])


def tokenized(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Token ids per document, with its place in its source's queue within the task."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, used = TaskContext.get().partitionId(), defaultdict(int)
        for batch in slices(batches, "text"):
            ids, sizes, before = [], [], []
            for source, text in zip(batch.column("source").to_pylist(), batch.column("text").to_pylist(), strict=True):
                found = token_ids(text, ranks_file)
                ids.append(np.append(found, END_ID).astype("<u2").tobytes())
                sizes.append(len(found) + 1)
                before.append(used[source])
                used[source] += len(found) + 1
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "source": batch.column("source"),
                    "part": pa.array(np.full(len(ids), part, dtype=np.int32)),
                    "before": pa.array(before, pa.int64()),
                    "doc_tokens": pa.array(sizes, pa.int64()),
                    "ids": pa.array(ids, pa.binary()),
                }
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select(
        "doc_id",
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return mapped(
        texts, encode, f"doc_id {id_type}, source string, part int, before long, doc_tokens long, ids binary"
    )


def stretch() -> Column:
    """Number of the document's stretch, of about a sequence, among its source's tokens in the task."""
    return F.floor(F.col("before") / SEQUENCE_TOKENS)


def shared_bases(tokens: DataFrame, parts: DataFrame) -> DataFrame:
    """Where each stretch of the shared queue's sources begins, less the stretch's place in its task.

    A source's stretches are spread evenly over the queue, so every part of the
    queue holds all its sources in proportion.  Running sums are taken within SLICES
    parts of the queue, and over the sums of these parts.
    """
    stretches = tokens.groupBy("source", "part", stretch().alias("stretch"))
    stretches = stretches.agg(F.min("before").alias("start"), F.sum("doc_tokens").alias("tokens"))
    phase = F.pmod(F.xxhash64("source"), F.lit(SLICES)) / SLICES * F.least("total", F.lit(SEQUENCE_TOKENS))
    time = (F.col("base") + F.col("start") + phase) / F.col("total")
    stretches = stretches.join(parts, ["source", "part"]).withColumn("time", time).drop("base", "total")
    cut = F.least(F.floor(F.col("time") * SLICES), F.lit(SLICES - 1))
    stretches = stored(stretches.withColumn("slice", cut), "stretches")

    before = lambda order: F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slice_sums = stretches.groupBy("slice").agg(F.sum("tokens").alias("tokens"))
    all_slices = Window.partitionBy(F.lit(0)).orderBy("slice")
    slice_starts = slice_sums.select("slice", before(all_slices).alias("slice_start"))
    in_slice = Window.partitionBy("slice").orderBy("time", "source", "part", "stretch")
    placed = stretches.withColumn("earlier", before(in_slice)).join(slice_starts, "slice")
    return placed.select("source", "part", "stretch", (F.col("slice_start") + F.col("earlier") - F.col("start")).alias("base"))


def packed(
    documents: DataFrame, ranks_file: str | None = None, weights: dict[str, float] | None = None
) -> DataFrame:
    """Pieces of documents that fill sequences of SEQUENCE_TOKENS without gaps.

    Columns: doc_id, start (tokens of the document before the piece), length,
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset.  Only
    the last sequence can be shorter.  `weights` sets the mixture by source;
    without it each source keeps its share of all tokens, so all sources last to
    the end.  Sources that `weights` leaves out get the smallest share.  Sources
    with a weight have queues of their own, and so have the largest others from
    OWN_QUEUE_TOKENS on, up to MAX_QUEUES in all.  The rest share one queue, in which each of them is spread
    evenly in stretches of about a sequence.
    NULL and empty texts consist of the end token; NULL sources count as "".
    `ranks_file` (.tiktoken) has the same vocabulary as a .json file beside it.
    """
    tokens = stored(tokenized(documents, ranks_file or default_ranks_file()), "tokens")
    parts = stored(tokens.groupBy("source", "part").agg(F.sum("doc_tokens").alias("tokens")), "token-counts")
    sizes = parts.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    weighted = [source for source, weight in (weights or {}).items() if weight > 0]
    named = F.col("source").isin(weighted)
    first = sizes.filter(named | (F.col("tokens") >= OWN_QUEUE_TOKENS)).orderBy(named.desc(), F.desc("tokens"), "source")
    own = first.limit(max(MAX_QUEUES, len(weighted))).collect()
    overall = sizes.agg(F.count("*").alias("sources"), F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens")).first()
    queue_of = [(row.source, queue) for queue, row in enumerate(own)]
    queues = F.broadcast(documents.sparkSession.createDataFrame(queue_of, "source string, queue int"))

    by_part = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("base", F.coalesce(F.sum("tokens").over(by_part), F.lit(0)))
    bases = parts.join(queues, "source").select("source", "part", F.lit(0).cast("long").alias("stretch"), "base")
    if overall.sources > len(own):
        parts = parts.withColumn("total", F.sum("tokens").over(Window.partitionBy("source")))
        bases = bases.unionAll(shared_bases(tokens.join(queues, "source", "left_anti"), parts.drop("tokens")))
    bases = stored(bases, "queue-places")

    totals = np.array([row.tokens for row in own] + [overall.tokens - sum(row.tokens for row in own)], dtype=np.int64)
    wanted = totals if weights is None else np.array([weights.get(row.source, 0.0) for row in own] + [0.0])
    shares = np.maximum(np.round(wanted / max(wanted.sum(), 1e-300) * SHARE_STEPS), 1).astype(np.int64)
    mixture = Mixture(totals, shares)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            column = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
            size = column("doc_tokens")
            pieces = cut(mixture, column("queue"), column("base") + column("before"), size)
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), dtype="<u2").astype("<u4")
            ends = np.concatenate(([0], np.cumsum(pieces.length * 4)))
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").take(pa.array(pieces.row)),
                    "start": pa.array(pieces.start),
                    "length": pa.array(pieces.length),
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(pieces.row), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids)]
                    ),
                    "doc_tokens": pa.array(size[pieces.row]),
                    "sequence_id": pa.array(pieces.place // SEQUENCE_TOKENS),
                    "offset": pa.array(pieces.place % SEQUENCE_TOKENS),
                }
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    shared = F.col("queue").isNull()
    tokens = tokens.join(queues, "source", "left").withColumn("stretch", F.when(shared, stretch()).otherwise(0))
    placed = tokens.join(bases, ["source", "part", "stretch"]).fillna(len(own), "queue")
    return mapped(
        placed.select("doc_id", "queue", "base", "before", "doc_tokens", "ids"),
        place,
        f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
