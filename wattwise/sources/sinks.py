"""Writers and readers for the stored layers.

* Cleaned tables: Parquet with microsecond timestamps, replacing the old
  output.
* Hourly flows: comma CSV with a header and offset timestamps, read back
  with a declared schema (no inference pass).
* The market fact: Parquet by change, ``year`` and ``month``.  A full build is
  change 0; an upsert adds a change with new versions of the months it touches.
  Readers take the latest finished version of each month, so they never see a
  month missing or half-written during an upsert.  Earlier versions stay, for
  readers that still use them, until the next full build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wattwise.operators.market import FACT_COLUMNS
from wattwise.session import fresh_dir
from wattwise.sources.tables import matching_paths

FLOWS_CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"

FLOWS_HOURLY_SCHEMA = StructType(
    [
        StructField("area_code", StringType()),
        StructField("hour_utc", TimestampType()),
        StructField("neighbor", StringType()),
        StructField("total_exports_mwh", DoubleType()),
        StructField("total_imports_mwh", DoubleType()),
    ]
)

FACT_PARTITIONS = ("year", "month")
FACT_TYPES = {  # all others are double
    "area_code": "string",
    "interval_start_utc": "timestamp",
    "date": "date",
    "hour": "int",
    "year": "int",
    "month": "int",
    "day_of_week": "int",
    "is_weekend": "boolean",
    "season": "string",
    "price_band": "string",
    "trade_position": "string",
}
FACT_SCHEMA = ", ".join(f"{name} {FACT_TYPES.get(name, 'double')}" for name in FACT_COLUMNS)


def use_micros(spark: SparkSession) -> None:
    """Parquet timestamps as INT64 microseconds instead of legacy INT96."""
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def kept(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to a folder of its own and read back, for steps that use it several times."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet output at `path`, timestamps in microseconds."""
    use_micros(df.sparkSession)
    df.write.mode("overwrite").parquet(path)


def write_sorted_parquet(df: DataFrame, path: str, keys: list[str]) -> None:
    """Replace the Parquet output at `path` with rows sorted by `keys` in each file.

    The rebalance hint (adaptive execution splits large and merges small
    partitions) clusters rows by the leading key; each file is sorted, so its
    min/max statistics prune well.  Readers that need a global order sort.
    """
    use_micros(df.sparkSession)
    (
        df.hint("rebalance", keys[0])
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .parquet(path)
    )


def write_flows_csv(df: DataFrame, path: str, probe: DataFrame | None = None) -> bool:
    """Replace the hourly flow CSV; write nothing for an empty batch.

    `probe` is an optional cheaper frame that is empty exactly when `df` is
    (such as the points before the hourly aggregate); checking it stops at
    the first row instead of running the aggregate twice.  Returns whether
    anything was written.
    """
    if (df if probe is None else probe).isEmpty():
        return False
    (
        df.select(*[f.name for f in FLOWS_HOURLY_SCHEMA.fields])
        .write.mode("overwrite")
        .option("header", True)
        .option("timestampFormat", FLOWS_CSV_TIME_FORMAT)
        .csv(path)
    )
    return True


def read_flows_csv(spark: SparkSession, path: str) -> DataFrame:
    """Hourly flows written by ``write_flows_csv`` (offsets such as Z or +00:00)."""
    return (
        spark.read.schema(FLOWS_HOURLY_SCHEMA)
        .option("header", True)
        .option("timestampFormat", FLOWS_CSV_TIME_FORMAT)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_partitioned_fact(df: DataFrame, root: str) -> None:
    """Overwrite the whole fact, one directory per year and month.

    The rebalance hint lets adaptive execution split a month that holds a
    large share of the rows into several writers and merge small ones, so
    no single task writes a hot month and no month scatters into tiny files.
    """
    use_micros(df.sparkSession)
    (
        df.withColumn("change", F.lit(0))
        .hint("rebalance", *FACT_PARTITIONS)
        .write.mode("overwrite")
        .partitionBy("change", *FACT_PARTITIONS)
        .parquet(root)
    )


def replace_fact_months(df: DataFrame, root: str) -> None:
    """Publish a new version of each year and month present in `df`.

    Readers turn to it when the write has finished; a stopped write leaves no trace
    in what they see.
    """
    use_micros(df.sparkSession)
    earlier = [_numbers(path)[-1] for path in matching_paths(df.sparkSession, f"{root}/change=*")]
    (
        df.hint("rebalance", *FACT_PARTITIONS)
        .write.partitionBy(*FACT_PARTITIONS)
        .parquet(f"{root}/change={max(earlier, default=0) + 1}")
    )


def _numbers(path: str) -> tuple[int, ...]:
    """The values of the `name=value` folders in a path."""
    return tuple(int(folder.partition("=")[2]) for folder in path.split("/") if folder.startswith(("change=", "year=", "month=")))


def fact_months(spark: SparkSession, root: str) -> dict[tuple[int, int], str]:
    """(year, month) -> the directory of its latest finished version."""
    finished = {0} | {_numbers(path)[-1] for path in matching_paths(spark, f"{root}/change=*/_SUCCESS")}
    latest: dict[tuple[int, int], tuple[int, str]] = {}
    for path in matching_paths(spark, f"{root}/change=*/year=*/month=*"):
        change, *month = _numbers(path)[-3:]
        if change in finished:
            latest[tuple(month)] = max(latest.get(tuple(month), (-1, "")), (change, path))
    return {month: path for month, (_, path) in sorted(latest.items())}


def read_partitioned_fact(
    spark: SparkSession,
    root: str,
    first: tuple[int, int] | None = None,
    last: tuple[int, int] | None = None,
) -> DataFrame:
    """The fact as its latest finished change leaves it.

    With `first` and/or `last` (inclusive (year, month) bounds) the filter
    is on the stored partition columns, so only matching directories are read.
    """
    paths = fact_months(spark, root).values()
    if not paths:
        return spark.createDataFrame([], FACT_SCHEMA)
    df = spark.read.schema(FACT_SCHEMA).option("basePath", root).parquet(*paths).select(*FACT_COLUMNS)
    ym = F.col("year") * 100 + F.col("month")
    if first is not None:
        df = df.filter(ym >= first[0] * 100 + first[1])
    if last is not None:
        df = df.filter(ym <= last[0] * 100 + last[1])
    return df
