"""From raw documents to packed training sequences.

Each stage takes (spark, documents, tables_dir) and returns a DataFrame, which is
stored as Parquet and read again as the next stage's documents.  All stages but
the last keep the documents' columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattwise.llm import decontamination, near_duplicates, packing, pseudonyms, quality, queries
from wattwise.llm.batches import stored
from wattwise.sources.tables import read_table


def keep_good(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.good_documents(documents, queries.quality_model(spark, tables_dir))


def keep_one_per_group(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_per_group(documents)


def drop_benchmark(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_benchmark(documents, read_table(spark, tables_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by keyed pseudonyms."""
    return pseudonyms.pseudonymized(documents, queries.pseudonym_key(spark))


def pack(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Pack token ids into sequences; the rest of the way is sorting by sequence and offset."""
    return packing.packed(documents)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near duplicates", keep_one_per_group),
    ("benchmark", drop_benchmark),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    documents = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, tables_dir), name.replace(" ", "-"))
    return documents
