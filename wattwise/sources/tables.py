"""Reading the landed tables and small dimensions.

A tables folder holds one Parquet file (or folder) per table, named
``<table>.parquet``:

* ``zones`` -- neighbour zones (small, fixed size).
* ``market_areas`` -- home areas with their configured neighbour codes.
* ``generation_exports`` / ``price_exports`` -- raw hourly exports, all text.
* ``flow_responses`` -- landed cross-border flow documents, one row per fetch.
* ``export_files`` -- both exports as delivered text files, one row per file.

Raw exports can also arrive as ``;``-separated text with a header and a
byte-order mark; ``read_delimited_export`` reads those as all-text columns.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

ZONES = "zones"
MARKET_AREAS = "market_areas"
GENERATION_EXPORTS = "generation_exports"
PRICE_EXPORTS = "price_exports"
FLOW_RESPONSES = "flow_responses"
EXPORT_FILES = "export_files"
LANDED = (ZONES, MARKET_AREAS, GENERATION_EXPORTS, PRICE_EXPORTS, FLOW_RESPONSES, EXPORT_FILES)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_delimited_export(spark: SparkSession, path: str) -> DataFrame:
    """A ``;``-separated UTF-8 export with a header, every column as text.

    Spark drops the byte-order mark of the first header.  No schema is
    inferred: cleaning decides what each column means.
    """
    return (
        spark.read.option("sep", ";")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("inferSchema", False)
        .csv(path)
    )


def folder_state(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of a file or of a folder's files.

    It changes when rows land; a missing path has the state of an empty one.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark._jsc.hadoopConfiguration())
    listed = system.listStatus(place) if system.exists(place) else []
    text = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(listed) if listed else ""
    files = sorted(re.sub(r"access_time=\d+", "", text).split("FileStatus{"))
    return hashlib.sha1("".join(files).encode()).hexdigest()[:12]


def file_exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a pattern with `*`."""
    place = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(place)
    return [status.getPath().toString() for status in found or []]
