"""Helpers shared by the operators: stored steps, sampling, batch slices."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwise.session import fresh_dir

SLICE_BYTES = 4 << 20
SLICE_ROWS = 1 << 14

_GIVEN_TO: set[str] = set()


def send_package(df: DataFrame) -> None:
    """Give this package to the executors, once per application."""
    context = df.sparkSession.sparkContext
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    if context.applicationId not in _GIVEN_TO and os.path.isdir(package):
        archive = os.path.join(tempfile.mkdtemp(prefix="package-"), "wattwise")
        root, name = os.path.split(package)
        context.addPyFile(shutil.make_archive(archive, "zip", root, name))
        _GIVEN_TO.add(context.applicationId)


def mapped(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema
) -> DataFrame:
    """`df.mapInArrow` with a function of this package."""
    send_package(df)
    return df.mapInArrow(function, schema)


def mapped_groups(df: DataFrame, keys: list[str], function: Callable[[pa.Table], pa.Table], schema) -> DataFrame:
    """`applyInArrow` over the groups of `keys` with a function of this package."""
    send_package(df)
    return df.groupBy(*keys).applyInArrow(function, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet in the shared folder and read it back.

    Later steps restart from the files when an executor is lost, and the
    optimizer sees the true size.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checksum_share(key: Column, parts: int) -> Column:
    """crc32 of the key as text, modulo `parts`; NULL keys count as empty text."""
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")), F.lit(parts))


def sampled(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most `size` rows, picked by a hash of `key`: the same ones each run."""
    return rows.orderBy(F.xxhash64(key), key).limit(size)


def labelled_texts(documents: DataFrame, labels: DataFrame, size: int) -> tuple[pa.Array, list]:
    """Texts and labels of at most `size` labelled documents, for training on the driver.

    `labels` has doc_id and label; rows with a NULL label are left out.
    """
    picked = sampled(labels.select("doc_id", "label").filter("label is not null"), "doc_id", size)
    rows = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("label", "ascending")]).combine_chunks()
    texts = pc.fill_null(rows.column("text").combine_chunks(), "")
    return texts, rows.column("label").to_pylist()


def slices(
    batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `size` bytes of text.

    No row is cut: a text longer than `size` comes alone.  This bounds the
    memory of vectorised steps, whatever the length of the texts.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = int(np.searchsorted(ends, before + size, side="right"))
            stop = min(max(stop, start + 1), start + SLICE_ROWS, len(ends))
            yield batch.slice(start, stop - start)
            start = stop
