"""Near-duplicate groups by SimHash fingerprints that meet at anchor points.

A text's fingerprint has 64 bits; each is the majority of that bit over the
hashes of its three-word shingles.  Texts are linked if their fingerprints differ
in at most three bits, so in at most one bit of the upper or of the lower half.

Per half, the anchors are the words of a covering code: a Hamming code over 31
bits, with the last bit free.  No half is further than one bit from an anchor (the
covering radius), so each fingerprint is copied to every anchor within the radius
plus one bit: 17 at most.  Of two halves that differ in one bit, both reach the
anchor next to the first one.  Fingerprints are compared only where they share an
anchor.

An anchor with many fingerprints is cut into parts.  First each part links its
own members; mostly this joins nearly all of them.  Then those outside the
anchor's largest component meet all its other members, so no link is lost and the
members of one component are not compared with each other again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wattwise.llm.batches import mapped, slices, stored
from wattwise.llm.near_duplicates import connected

SHINGLE_WORDS = 3
SEED = 42
DISTANCE = 3
HALF_BITS = 32
CODE_BITS = 31
PART_MEMBERS = 4096
STEP_BYTES = 1 << 20
STEP_ROWS = 1 << 17
STEP_LINKS = 1 << 20
HOT_SHARE = 1000


def word_runs(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in runs of bounded size; each run repeats the last two of the one before."""
    start, kept = 0, []
    while start < len(text):
        stop = start + STEP_BYTES
        while stop < len(text) and not text[stop : stop + 1].isspace():
            stop += 1
        words = kept + text[start:stop].split()
        yield words
        start, kept = stop, words[1 - SHINGLE_WORDS :]


def fingerprint(text: bytes) -> int:
    """Majority bits of the shingles' hashes; 0 for a text without words."""
    ones, total, short = np.zeros(64, dtype=np.int64), 0, []
    for words in word_runs(text.lower()):
        if len(words) < SHINGLE_WORDS:
            short = words
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-SHINGLE_WORDS] + 1)).tolist()
        hashes = [
            xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[SHINGLE_WORDS - 1 :].tolist(), strict=True)
        ]
        bits = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(bits, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    if not total:
        return xxh64_intdigest(b" ".join(short), SEED) if short else 0
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        texts = pc.fill_null(batch.column("text").cast(pa.binary()), b"")
        prints = np.fromiter((fingerprint(text.as_py()) for text in texts), np.uint64, len(texts))
        yield pa.record_batch({"id": batch.column("id"), "print": pa.array(prints.view(np.int64))})


def anchor_masks(syndrome: int) -> list[int]:
    """What to flip in a half to get from it to its anchors, by the XOR of its set places."""
    nearest = 1 << syndrome >> 1
    pairs = [
        1 << place >> 1 | 1 << (place ^ syndrome) >> 1 for place in range(1, CODE_BITS + 1) if place < place ^ syndrome
    ]
    return [nearest, nearest | 1 << CODE_BITS, *(pairs if syndrome else [])]


def anchors(half: Column) -> Column:
    """The anchors within two bits of a half, as an array."""
    syndrome = F.lit(1)
    for bit in range(5):
        places = sum(1 << place - 1 for place in range(1, CODE_BITS + 1) if place >> bit & 1)
        syndrome += F.shiftleft(F.bit_count(half.bitwiseAND(F.lit(places))) % 2, bit)
    masks = F.array(*[F.array(*[F.lit(m).cast("long") for m in anchor_masks(s)]) for s in range(CODE_BITS + 1)])
    return F.transform(F.element_at(masks, syndrome), lambda mask: half.bitwiseXOR(mask))


def anchored(prints: DataFrame) -> DataFrame:
    """(id, print, anchor): each fingerprint at every anchor near either of its halves."""
    low = F.col("print").bitwiseAND(F.lit((1 << HALF_BITS) - 1))
    high = F.shiftrightunsigned("print", HALF_BITS)
    marked = F.transform(anchors(high), lambda anchor: anchor + F.lit(1 << HALF_BITS))
    return prints.select("id", "print", F.explode(F.concat(anchors(low), marked)).alias("anchor"))


def joined_labels(first: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking rows `a` with rows `b`: the first row of each component."""
    while True:
        left, right = first[a], first[b]
        apart = left != right
        if not apart.any():
            return first
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(first, np.maximum(left, right), np.minimum(left, right))
        while (first != first[first]).any():
            first = first[first]


def linked_rows(run: np.ndarray, prints: np.ndarray, outside: np.ndarray) -> np.ndarray:
    """For each row the first row that it is linked to, directly or through others of its run.

    Rows of a run stand together.  Two rows are compared if one of them is `outside`.
    """
    first, active, step = np.arange(len(run)), np.arange(len(run)), 0
    found: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    while len(active):
        step += 1
        active = active[active < len(run) - step]
        active = active[run[active] == run[active + step]]
        pairs = active[outside[active] | outside[active + step]]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + step]) <= DISTANCE]
        found.append((pairs, pairs + step))
        size += len(pairs)
        if size > STEP_LINKS or not len(active):
            first = joined_labels(first, *map(np.concatenate, zip(*found, strict=True)))
            found, size = [], 0
    return first


def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, other) for rows sorted by run: a few links that connect what the run connects."""
    waiting: list[pa.RecordBatch] = []

    def linked(rows: pa.Table) -> pa.RecordBatch:
        run, prints = (rows.column(name).to_numpy() for name in ("run", "print"))
        first = linked_rows(run, prints.view(np.uint64), rows.column("outside").to_numpy())
        moved = np.flatnonzero(first != np.arange(len(first)))
        ids = rows.column("id").combine_chunks()
        return pa.record_batch({"id": ids.take(pa.array(moved)), "other": ids.take(pa.array(first[moved]))})

    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= STEP_ROWS:
            rows = pa.Table.from_batches(waiting)
            run = rows.column("run").to_numpy()
            whole = int(np.searchsorted(run == run[-1], True))  # rows before the last run, which may go on
            if whole:
                yield linked(rows.slice(0, whole))
                waiting = rows.slice(whole).combine_chunks().to_batches()
    if waiting:
        yield linked(pa.Table.from_batches(waiting))


def links_within(rows: DataFrame, run: list[str]) -> DataFrame:
    """Links between the rows that agree in all columns of `run`."""
    id_type = rows.schema["id"].dataType.simpleString()
    dealt = rows.repartition(*run).select("id", "print", "outside", F.xxhash64(*run).alias("run"))
    return mapped(dealt.sortWithinPartitions("run"), link_batches, f"id {id_type}, other {id_type}")


def _parts(rows: str) -> Column:
    return F.ceil(F.col(rows) / PART_MEMBERS).cast("int")


def links(prints: DataFrame) -> DataFrame:
    """(id, other) pairs that connect all fingerprints at most three bits apart.

    `prints` has one row per fingerprint, with an id.
    """
    members = anchored(prints)
    crowded = stored(members.groupBy("anchor").agg(F.count("*").alias("rows")).filter(F.col("rows") > PART_MEMBERS), "crowded-anchors")
    part = F.coalesce(F.pmod(F.xxhash64("print"), _parts("rows")), F.lit(0))
    placed = members.join(crowded, "anchor", "left").withColumn("part", part)
    near = stored(links_within(placed.withColumn("outside", F.lit(True)), ["anchor", "part"]).distinct(), "near-links")
    if crowded.isEmpty():
        return near

    groups = connected(near)
    named = (
        members.join(crowded, "anchor")
        .join(groups, "id", "left")
        .select("id", "print", "anchor", part.alias("part"), F.coalesce("group_id", "id").alias("group_id"))
    )
    named = stored(named, "crowded-members")
    largest = named.groupBy("anchor", "group_id").count().groupBy("anchor").agg(
        F.max_by("group_id", F.struct("count", "group_id")).alias("largest"), F.sum("count").alias("rows")
    )
    outside = named.join(largest, "anchor").filter("group_id <> largest")
    teams = outside.groupBy("anchor").agg(F.count("*").alias("outside_rows"), F.first("rows").alias("rows"))
    team = F.pmod(F.xxhash64("print", F.lit(1)), _parts("outside_rows"))
    each = lambda rows: F.explode(F.sequence(F.lit(0), _parts(rows) - 1))
    guests = (
        outside.select("id", "print", "anchor")
        .join(teams, "anchor")
        .select("id", "print", "anchor", team.alias("team"), each("rows").alias("part"), F.lit(True).alias("outside"))
    )
    hosts = named.join(teams, "anchor").select(
        "id", "print", "anchor", each("outside_rows").alias("team"), "part", F.lit(False).alias("outside")
    )
    return near.unionByName(links_within(guests.unionByName(hosts), ["anchor", "team", "part"]).filter("id <> other"))


def fingerprint_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, `fingerprint` as 16 hexadecimal digits and `component_id`.

    The component is named by the smallest id that can be reached over links.
    Words stand between blanks; only A to Z are lower-cased.  Texts with fewer
    than three words have one shingle, of all their words; NULL, empty and
    wordless texts have fingerprint 0, which links like any other.  Texts of any
    length are read in steps.  A document with a NULL id is left out; repeated
    rows each get their row.  Other columns are not read.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).filter("id is not null")
    id_type = texts.schema["id"].dataType.simpleString()
    signed = stored(mapped(texts, fingerprint_batches, f"id {id_type}, print long"), "fingerprints")
    same = stored(signed.groupBy("print").agg(F.min("id").alias("id"), F.count("*").alias("rows")), "same-fingerprints")
    groups = connected(links(same.select("id", "print")))
    named = same.join(groups, "id", "left").select("print", "rows", F.coalesce("group_id", "id").alias("component_id"))

    # At most HOT_SHARE fingerprints can each hold over 1 / HOT_SHARE of all rows, so these fit a broadcast.
    total = same.agg(F.sum("rows")).first()[0] or 0
    named = stored(named, "named-fingerprints")
    hot = F.broadcast(named.filter(F.col("rows") > max(total // HOT_SHARE, 1)).drop("rows"))
    rest = signed.join(hot, "print", "left_anti").join(named.drop("rows"), "print")
    return signed.join(hot, "print").unionByName(rest).select(
        F.col("id").alias(id_column), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )
