"""Near-duplicate groups by dart-throwing weighted MinHash.

Each shingle of a text owns a region as wide as its count.  Darts are thrown at
the regions in an order that only the shingle decides; each dart carries a time
and a coordinate, and a text keeps the earliest dart per coordinate.  Two texts
agree in a coordinate with a probability equal to their weighted Jaccard
similarity.  A text throws only as many darts as its coordinates need, so the
work is one draw per word plus a constant.

Texts that share a band of coordinates are candidates, and all candidates are
compared exactly.  Bands with the same texts are compared once.  The texts of a
band meet in blocks of bounded size, every two blocks in one task, which returns
one link per text instead of all similar pairs.  Groups are the connected
components of pairs with similarity 0.8 or more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwise.llm.batches import mapped, mapped_groups, slices, stored
from wattwise.llm.words import MULTIPLIER, counted, mixed, shingle_hashes, span_hashes, word_hashes

BANDS = 20
BAND_ROWS = 4
SIMILARITY = 0.8
BLOCK_TEXTS = 512
BLOCK_BYTES = 4 << 20
MATRIX_CELLS = 4 << 20
NO_DART = np.uint64(0xFFFFFFFFFFFFFFFF)


def throw_darts(
    owner: np.ndarray, element: np.ndarray, horizon: np.ndarray, earliest: np.ndarray
) -> None:
    """Throw each element's darts up to its text's horizon; keep the earliest ones."""
    coordinates = earliest.shape[1]
    flat = earliest.reshape(-1)
    time = np.zeros(len(element))
    turn = 0
    while len(element):
        turn += 1
        draw = mixed(element + np.uint64(turn * MULTIPLIER & 0xFFFFFFFFFFFFFFFF))
        time = time - np.log1p(-(draw >> np.uint64(11)).astype(np.float64) * 2.0**-53)
        live = time < horizon[owner]
        owner, element, time, draw = owner[live], element[live], time[live], mixed(draw[live])
        slot = owner * coordinates + (draw % np.uint64(coordinates)).astype(np.int64)
        order = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
        np.minimum.at(flat, slot, order | (draw >> np.uint64(32)))


def signatures(owner: np.ndarray, element: np.ndarray, texts: int, coordinates: int) -> np.ndarray:
    """The earliest dart per text and coordinate; texts without elements keep NO_DART."""
    earliest = np.full((texts, coordinates), NO_DART, dtype=np.uint64)
    weight = np.bincount(owner, minlength=texts)
    horizon = coordinates * (np.log(coordinates) + 2) / np.maximum(weight, 1)
    open_texts = weight > 0
    while open_texts.any():
        picked = open_texts[owner]
        throw_darts(owner[picked], element[picked], horizon, earliest)
        open_texts &= (earliest == NO_DART).any(axis=1)
        horizon = np.where(open_texts, 2 * horizon, horizon)
    return earliest


def sign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = word_hashes(batch.column("text"))
        begin, end = words.first[:-1], words.first[1:]
        marks = signatures(
            *counted(*shingle_hashes(words)[:2]), batch.num_rows, BANDS * BAND_ROWS
        ).reshape(-1, BANDS, BAND_ROWS)
        keys = np.zeros(marks.shape[:2], dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for row in range(BAND_ROWS):
            keys = mixed(keys + marks[:, :, row])
        has_words = end > begin
        ends = np.concatenate(([0], np.cumsum(np.where(has_words, BANDS, 0)))).astype(np.int32)
        yield pa.record_batch(
            {
                "id": batch.column("id"),
                "size": pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64()),
                "copy_a": pa.array(span_hashes(words.hashes, begin, end).view(np.int64)),
                "copy_b": pa.array(span_hashes(mixed(words.hashes + np.uint64(1)), begin, end).view(np.int64)),
                "bands": pa.ListArray.from_arrays(ends, keys[has_words].reshape(-1).view(np.int64)),
            }
        )


def similarities(texts: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of every two texts, as a matrix."""
    owner, element = counted(*shingle_hashes(word_hashes(texts))[:2])
    size = np.bincount(owner, minlength=len(texts))
    _, column, uses = np.unique(element, return_inverse=True, return_counts=True)
    several = uses > 1
    place = np.cumsum(several) - 1
    owner, column = owner[several[column]], place[column[several[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(texts), len(texts)), dtype=np.float32)
    width = max(MATRIX_CELLS // len(texts), 1)
    for first in range(0, int(several.sum()), width):
        low, high = np.searchsorted(column, (first, first + width))
        holds = np.zeros((len(texts), min(width, column[-1] + 1 - first)), dtype=np.float32)
        holds[owner[low:high], column[low:high] - first] = 1
        common += holds @ holds.T
    return common / np.maximum(size[:, None] + size[None] - common.astype(np.float64), 1)


def first_linked(alike: np.ndarray) -> np.ndarray:
    """For each row of a symmetric truth table, the first row of its component."""
    first = np.arange(len(alike))
    while True:
        least = np.minimum(np.where(alike, first, len(alike)).min(axis=1), first)
        if (least == first).all():
            return first
        first = least[least]


def link_texts(block: pa.Table) -> pa.Table:
    """(id, other) for each text linked to an earlier one of the block."""
    first = first_linked(similarities(block.column("text").combine_chunks()) >= SIMILARITY)
    linked = np.flatnonzero(first != np.arange(len(first)))
    ids = block.column("id")
    return pa.table({"id": ids.take(pa.array(linked)), "other": ids.take(pa.array(first[linked]))})


def candidate_blocks(banded: DataFrame) -> DataFrame:
    """(id, band, low, high): the texts that task (band, low, high) compares.

    `banded` has id, size and band.  A crowded band is cut into parts by a hash of
    the id; each two parts form a task, so all texts of a band meet.
    """
    members = F.struct(F.bit_xor(F.xxhash64("id")), F.bit_xor(F.xxhash64(F.lit(1), "id")))
    shared = (
        banded.groupBy("band")
        .agg(members.alias("members"), F.count("*").alias("texts"), F.sum("size").alias("bytes"))
        .filter("texts > 1")
        .groupBy("members", "texts", "bytes")
        .agg(F.min("band").alias("band"))
    )
    parts = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("bytes") / BLOCK_BYTES))
    parts = F.least(parts, F.col("texts")).cast("int")
    placed = (
        banded.join(shared.select("band", F.greatest(parts, F.lit(1)).alias("parts")), "band")
        .withColumn("part", F.pmod(F.xxhash64("id", "band"), "parts").cast("int"))
        .withColumn("meets", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .filter("parts = 1 or meets <> part")
    )
    return placed.select("id", "band", F.least("part", "meets").alias("low"), F.greatest("part", "meets").alias("high"))


def connected(links: DataFrame) -> DataFrame:
    """(id, group_id) for every linked id but the smallest of its component.

    Alternates two joins that hang each neighborhood on its smallest member;
    the number of turns grows with the logarithm of the components' size.
    """
    edges = stored(
        links.select(F.greatest("id", "other").alias("id"), F.least("id", "other").alias("low")).distinct(),
        "links",
    )
    while True:
        chained = edges.join(edges.select(F.col("low").alias("id")).distinct(), "id", "left_semi")
        doubled = edges.groupBy("id").count().filter("count > 1").select("id")
        if chained.select("id").unionAll(doubled).isEmpty():
            return edges.withColumnRenamed("low", "group_id")
        both = edges.unionByName(edges.select(F.col("low").alias("id"), F.col("id").alias("low")))
        least = both.groupBy("id").agg(F.least("id", F.min("low")).alias("least"))
        wide = (
            both.join(least, "id")
            .filter("low > id and low > least")
            .select(F.col("low").alias("id"), F.col("least").alias("low"))
            .distinct()
        )
        wide = stored(wide, "wide-links")
        least = wide.groupBy("id").agg(F.min("low").alias("least"))
        narrow = wide.join(least, "id").filter("low > least").select(F.col("low").alias("id"), F.col("least").alias("low"))
        edges = stored(
            narrow.unionByName(least.withColumnRenamed("least", "low")).distinct(), "links"
        )


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and `group_id`, the smallest id of its group.

    Texts with the same words in the same order are copies whatever their
    similarity; NULL, empty and wordless texts are copies of each other.  A
    document with a NULL id is left out; an id that is repeated with different
    texts joins the groups of all of them.  Other columns are not read.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    ).filter("id is not null")
    id_type = texts.schema["id"].dataType.simpleString()
    signed = stored(
        mapped(texts, sign_batches, f"id {id_type}, size long, copy_a long, copy_b long, bands array<long>"),
        "signatures",
    )
    first = signed.groupBy("copy_a", "copy_b").agg(F.min("id").alias("first_id"))
    copies = stored(signed.join(first, ["copy_a", "copy_b"]).select("id", "size", "first_id", "bands"), "copies")

    banded = copies.filter("id = first_id").select("id", "size", F.explode("bands").alias("band"))
    banded = banded.groupBy("id", "band").agg(F.max("size").alias("size"))
    candidates = stored(candidate_blocks(banded), "candidates")
    compared = stored(candidates.select("id").distinct(), "compared")
    blocks = candidates.join(texts.join(compared, "id", "left_semi"), "id")
    links = mapped_groups(blocks, ["band", "low", "high"], link_texts, f"id {id_type}, other {id_type}")
    links = links.filter("id <> other")
    groups = connected(links).select(F.col("id").alias("first_id"), "group_id")
    return copies.join(groups, "first_id", "left").select(
        F.col("id").alias(id_column), F.coalesce("group_id", "first_id").alias("group_id")
    )


def one_per_group(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without those that a smaller id of their group stands for.

    Columns and texts stay as they are; documents with a NULL id stay.  Rows that
    repeat an id are one document: all of them stay or go.
    """
    spare = near_duplicate_groups(documents, id_column, text_column)
    spare = spare.filter(F.col(id_column) != F.col("group_id")).select(id_column)
    return documents.join(spare, id_column, "left_anti").select(documents.columns)
