"""The tree of shared conversation openings, and what computing each once saves.

A node stands for one sequence of opening turns; its members are the
conversations that start with it.  Equal conversations are counted first.  The
distinct ones, in order, are dealt into shards; each shard writes its part of the
tree as balanced parentheses: "(" enters a node, ")" leaves it.  The excess of open
over closed ones, with its minima over blocks of every power of two, finds the ")"
of each "(" and so the span of each subtree.  Running counts over these spans give
members, leaves (pairs "()") and savings.

Neighbouring shards share the nodes above the place where they were cut.  Each shard
counts a shared node only if it comes first, so adding up the shards' figures for
these few nodes merges them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwise.llm.batches import mapped, stored

SHARD_TURNS = 1 << 17
TURN_BYTES = 16
NOBODY = np.iinfo(np.int64).max
NO_ENDS = sha256().hexdigest()

ENDS = pa.schema(
    [("path", pa.binary()), ("words", pa.list_(pa.int32())), ("members", pa.int64()), ("least", pa.int64()), ("ends", pa.string())]
)
NODES = pa.schema(
    [("shard", pa.int64()), ("node", pa.binary()), ("parent", pa.binary())]
    + [(n, pa.int64()) for n in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends_sha256", pa.string())]
)
NODE_COLUMNS = "shard long, node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
RESULT = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


class Blocks:
    """Minima of an array over the blocks of every power of two that start at each place."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = [values]
        while (width := 1 << len(self.levels) - 1) * 2 <= len(values):
            self.levels.append(np.minimum(self.levels[-1][:-width], self.levels[-1][width:]))

    def first_below(self, place: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The first place from `place` on whose value is below `bound`."""
        place = place.copy()
        for level in range(len(self.levels) - 1, -1, -1):
            inside = place < len(self.levels[level])
            free = inside.copy()
            free[inside] = self.levels[level][place[inside]] >= bound[inside]
            place += free << level
        return place

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value in each range, both ends included."""
        level = np.frexp(last - first + 1)[1] - 1
        found = np.empty(len(first), dtype=self.levels[0].dtype)
        for height, values in enumerate(self.levels):
            own = level == height
            found[own] = np.minimum(values[first[own]], values[last[own] + 1 - (1 << height)])
        return found


def common_turns(path: bytes, other: bytes) -> int:
    """How many opening turns two paths share."""
    turns = min(len(path), len(other)) // TURN_BYTES
    left, right = (np.frombuffer(p, np.uint64, 2 * turns) for p in (path, other))
    differ = np.flatnonzero(left != right)
    return int(differ[0]) // 2 if len(differ) else turns


class Shard(NamedTuple):
    """Consecutive distinct paths, with the turns that the first and last share with their outer neighbours."""

    rows: list[dict]
    before: int  # -1 if no path stands before
    after: int  # -1 if none follows


def shard_nodes(shard: Shard) -> pa.RecordBatch:
    """All nodes above or at the shard's paths, with the shard's share of their figures.

    `node` names those that other shards hold too; `parent` is set where the parent is such a node.
    """
    rows = shard.rows
    paths = [row["path"] for row in rows]
    depth = np.array([len(path) // TURN_BYTES for path in paths])
    shared = np.array([-1, *map(common_turns, paths, paths[1:])])

    steps = np.stack((np.concatenate(([0], depth[:-1] - shared[1:])), depth - shared), axis=1)
    opens = np.repeat(np.tile([False, True], len(rows)), steps.reshape(-1))
    opens = np.concatenate((opens, np.zeros(depth[-1] + 1, dtype=bool)))
    excess = np.cumsum(np.where(opens, 1, -1)).astype(np.int32)
    start = np.flatnonzero(opens)
    close = Blocks(excess).first_below(start, excess[start])
    node = np.arange(len(start))
    last = node + (close - start) // 2  # the last node of the subtree; nodes are numbered as they open

    path = np.repeat(np.arange(len(rows)), depth - shared)
    level = excess[start] - 1
    every = np.concatenate([[0, *row["words"]] for row in rows]).astype(np.int64)  # the root has no text
    words = every[(np.cumsum(depth + 1) - depth - 1)[path] + level]
    final = np.cumsum(depth - shared) - 1  # where each path ends
    on_first, on_last = path == 0, np.zeros(len(node), dtype=bool)
    ancestors = np.flatnonzero(last == len(node) - 1)
    on_last[ancestors] = True
    old = on_first & (level <= shard.before)
    open_end = on_last & (level <= shard.after)

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(values)))
        return sums[last + 1] - sums[node]

    members, least = np.zeros(len(node), dtype=np.int64), np.full(len(node), NOBODY)
    members[final] = [row["members"] for row in rows]
    least[final] = [row["least"] for row in rows]
    members, least = total(members), Blocks(least).least(node, last)
    leaf = ~opens[start + 1]
    leaf[open_end] = False

    order = np.lexsort((node, level))
    key = level[order].astype(np.int64) * len(node) + node[order]
    above = order[np.searchsorted(key, (level.astype(np.int64) - 1) * len(node) + node)[1:] - 1]
    parent = np.concatenate(([-1], above))
    children = np.bincount(parent[1:][~old[1:]], minlength=len(node))

    names: list[bytes | None] = [None] * len(node)
    for edge, chain in ((paths[0], old), (paths[-1], open_end)):
        digest = md5()
        for number in np.flatnonzero(chain):
            digest.update(edge[(level[number] - 1) * TURN_BYTES : level[number] * TURN_BYTES] if level[number] else b"")
            names[number] = digest.digest()
    ends = [NO_ENDS] * len(node)
    for number, row in zip(final, rows, strict=True):
        ends[number] = row["ends"]
    above_names = [None] + [names[i] for i in parent[1:]]
    known = np.array([False] + [name is None for name in above_names[1:]])
    return pa.record_batch(
        [
            pa.array([int.from_bytes(md5(paths[0]).digest()[:8], "little", signed=True)] * len(node), pa.int64()),
            pa.array(names, pa.binary()),
            pa.array(above_names, pa.binary()),
            pa.array(least),
            pa.array(level.astype(np.int64)),
            pa.array(least[parent], mask=~known),
            pa.array(members),
            pa.array(children),
            pa.array(total(leaf)),
            pa.array(total(words * (members - ~old))),
            pa.array(ends),
        ],
        schema=NODES,
    )


def count_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct path, from rows sorted by path and conv_id; the ids stream through the digest."""
    rows = (row for batch in batches for row in batch.to_pylist())
    ready: list[dict] = []
    for path, own in groupby(rows, key=itemgetter("path")):
        first = next(own)
        count, digest = 1, sha256(str(first["conv_id"]).encode())
        for row in own:
            count += 1
            digest.update(f",{row['conv_id']}".encode())
        ready.append(
            {"path": path, "words": first["words"], "members": count, "least": first["conv_id"], "ends": digest.hexdigest()}
        )
        if len(ready) >= 1000:
            yield pa.RecordBatch.from_pylist(ready, schema=ENDS)
            ready = []
    if ready:
        yield pa.RecordBatch.from_pylist(ready, schema=ENDS)


def shards(rows: Iterator[dict], edges: dict[int, tuple[int, int]]) -> Iterator[Shard]:
    """Cut rows sorted by range and path into shards of about SHARD_TURNS turns."""
    for number, own in groupby(rows, key=itemgetter("range")):
        before, held, turns = edges[number][0], [], 0
        for row in own:
            if turns >= SHARD_TURNS:
                cut = common_turns(held[-1]["path"], row["path"])
                yield Shard(held, before, cut)
                before, held, turns = cut, [], 0
            held.append(row)
            turns += 1 + len(row["words"])
        yield Shard(held, before, edges[number][1])


def shared_ends(ranges: DataFrame) -> dict[int, tuple[int, int]]:
    """Per range, the turns that its ends share with the ranges before and after it.

    Two paths per shuffle partition come to the driver, whatever the number of conversations.
    """
    ends = ranges.groupBy("range").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("range").collect()
    cuts = [-1, *(common_turns(a["last"], b["first"]) for a, b in zip(ends, ends[1:], strict=False)), -1]
    return {row["range"]: (cuts[i], cuts[i + 1]) for i, row in enumerate(ends)}


def opening_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, path, words): digests of a conversation's turns in order, and the words of each."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    entry = F.struct(
        F.col("turn").cast("long").alias("turn"),
        role.alias("role"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
        F.regexp_count(text, F.lit(r"[^ \t-\r]+")).alias("words"),
    )
    rows = turns.select(F.col("conv_id").cast("long"), entry.alias("entry"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long"), F.lit(None).alias("entry")))
    ordered = F.sort_array(F.collect_list("entry"))
    return (
        rows.filter("conv_id is not null")
        .groupBy("conv_id")
        .agg(ordered.alias("entries"))
        .select("conv_id", F.unhex(F.array_join("entries.digest", "")).alias("path"), F.col("entries.words").alias("words"))
    )


def opening_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of opening turns, from the empty one (depth 0) on.

    `turns` has conv_id, turn, role and text; `conversations` may name further
    conv_ids, which have no turns unless `turns` holds some.  Turns are equal if role
    and text are; NULL ones are empty.  Turn numbers only give the order, NULL first;
    equal numbers follow by role and then by a digest of the text.  Repeated rows are
    repeated turns.  Rows without a conv_id are left out, and without conversations
    there is no node.  Texts may have any length; a conversation's digests, 20 bytes a
    turn, are held at once.

    Columns: conv_id (smallest member), depth, parent_conv_id, n_convs, n_children,
    n_leaves (childless nodes in the subtree, itself included), saved_tokens (over the
    subtree, each node's members but one times the words of its last text) and
    ends_sha256 (of the ascending conv_ids, comma-joined, that end at the node).
    """
    paths = opening_paths(turns, conversations).repartition("path").sortWithinPartitions("path", "conv_id")
    distinct = stored(
        mapped(paths, count_equal, "path binary, words array<int>, members long, least long, ends string"), "openings"
    )
    ranges = stored(distinct.repartitionByRange("path").withColumn("range", F.spark_partition_id()), "opening-ranges")
    edges = shared_ends(ranges)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        return map(shard_nodes, shards(rows, edges))

    nodes = stored(
        mapped(ranges.repartition("range").sortWithinPartitions("range", "path"), build, NODE_COLUMNS), "opening-nodes"
    )
    total = lambda name: F.sum(name).alias(name)
    cut = nodes.filter("node is not null")
    merged = cut.groupBy("node").agg(
        F.max("parent").alias("parent"),
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        *map(total, ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS)).alias("ends_sha256"),
    )
    merged = stored(merged, "shared-openings")
    names = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    above = cut.select("shard", F.col("node").alias("parent")).join(names, "parent")
    whole = nodes.filter("node is null")
    return (
        whole.filter("parent is null")
        .select(*RESULT)
        .unionByName(whole.filter("parent is not null").drop("parent_conv_id").join(above, ["shard", "parent"]).select(*RESULT))
        .unionByName(merged.join(names, "parent", "left").select(*RESULT))
    )
