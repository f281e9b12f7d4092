"""Diagnostics on the raw exports, before and around cleaning.

* ``header_map`` -- raw header to clean name, placeholder-only and
  collision flags.
* ``bad_cells`` -- placeholder, blank and unparsable cells per measure.
* ``day_completeness`` -- rows, distinct hours and exact repeats per local day.
* ``duplicate_hours`` -- hours held more than once, exact repeats apart from
  repeated hours with other values.
* ``unmatched_hours`` -- hours only one cleaned export has.
* ``local_to_utc`` -- true UTC instants for export wall-clock hours.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattwise.functions.headers import (
    AREA_COLUMN,
    KEY_COLUMNS,
    START_COLUMN,
    TIME_COLUMN,
    clean_header,
    measure_columns,
)
from wattwise.functions.numeric import count_where, is_plain_number
from wattwise.operators.cleaning import parse_export_time


def header_map(raw: DataFrame, table_name: str, drops_placeholders: bool) -> DataFrame:
    """One row per raw column: clean name, all-dash, dropped and collision flags.

    The all-dash flags come from one aggregate over the table.
    """
    cols = raw.columns
    flags = raw.agg(
        *[F.coalesce(F.bool_and(F.col(c).eqNullSafe("-")), F.lit(False)).alias(f"c{i}") for i, c in enumerate(cols)]
    )
    names = [clean_header(c) for c in cols]
    counts = Counter(names)
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("raw_header"),
            F.lit(names[i]).alias("clean_name"),
            F.col(f"c{i}").alias("all_dash"),
            (
                F.col(f"c{i}") & F.lit(drops_placeholders and c not in KEY_COLUMNS)
            ).alias("dropped"),
            F.lit(counts[names[i]] > 1).alias("collision"),
        )
        for i, c in enumerate(cols)
    ]
    return flags.select(F.inline(F.array(*rows)))


def bad_cells(raw: DataFrame, table_name: str) -> DataFrame:
    """Per measure column: '-' cells, blank (NULL or empty) cells, unparsable cells."""
    measures = measure_columns(raw)
    aggs = []
    for i, m in enumerate(measures):
        c = F.col(m)
        blank = c.isNull() | (c == "")
        dash = c == "-"
        aggs += [
            count_where(dash).alias(f"d{i}"),
            count_where(blank).alias(f"b{i}"),
            count_where(~blank & ~dash & ~is_plain_number(c)).alias(f"x{i}"),
        ]
    counts = raw.agg(*aggs)
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(clean_header(m)).alias("column_name"),
            F.col(f"d{i}").cast("bigint").alias("dash_cells"),
            F.col(f"b{i}").cast("bigint").alias("blank_cells"),
            F.col(f"x{i}").cast("bigint").alias("bad_cells"),
        )
        for i, m in enumerate(measures)
    ]
    return counts.select(F.inline(F.array(*rows)))


def _whole_row(raw: DataFrame) -> F.Column:
    """The whole raw row as one grouping key (exact, NULL-aware)."""
    return F.struct(*[F.col(c) for c in raw.columns])


def day_completeness(raw: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct start times and exact repeats per area and local day.

    Rows are first grouped by (area, start, whole row); map-side partial
    aggregation collapses copies inside each task, so a day repeated many
    times never travels more than once per task.
    """
    start = parse_export_time(F.col(START_COLUMN))
    per_row = raw.select(AREA_COLUMN, start.alias("_start"), _whole_row(raw).alias("_row")).groupBy(
        AREA_COLUMN, "_start", "_row"
    ).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.withColumn("day", F.to_date("_start"))
        .groupBy(AREA_COLUMN, "day")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.countDistinct("_start").alias("distinct_hours"),
        )
        .select(
            F.lit(table_name).alias("table_name"),
            AREA_COLUMN,
            "day",
            F.col("rows").cast("bigint").alias("rows"),
            F.col("distinct_hours").cast("bigint").alias("distinct_hours"),
            (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("exact_repeats"),
        )
    )


def duplicate_hours(raw: DataFrame, table_name: str) -> DataFrame:
    """Hours on more than one row: how many rows, how many distinct rows."""
    start = parse_export_time(F.col(START_COLUMN))
    per_row = raw.select(
        AREA_COLUMN, start.alias(TIME_COLUMN), _whole_row(raw).alias("_row")
    ).groupBy(AREA_COLUMN, TIME_COLUMN, "_row").agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy(AREA_COLUMN, TIME_COLUMN)
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("rows") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            AREA_COLUMN,
            TIME_COLUMN,
            F.col("rows").cast("bigint").alias("rows"),
            F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        )
    )


def unmatched_hours(generation: DataFrame, prices: DataFrame) -> DataFrame:
    """(area, hour, side) for hours present in only one cleaned export."""
    g = generation.select(AREA_COLUMN, TIME_COLUMN).distinct().withColumn("_g", F.lit(True))
    p = prices.select(AREA_COLUMN, TIME_COLUMN).distinct().withColumn("_p", F.lit(True))
    both = g.join(p, [AREA_COLUMN, TIME_COLUMN], "full_outer")
    return both.filter(F.col("_g").isNull() | F.col("_p").isNull()).select(
        AREA_COLUMN,
        TIME_COLUMN,
        F.when(F.col("_p").isNull(), F.lit("generation_only")).otherwise(F.lit("prices_only")).alias("side"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# Zone used when a caller does not name the exports' local time zone.
DEFAULT_SOURCE_ZONE = "Europe/Berlin"


def _file_position(raw: DataFrame) -> F.Column:
    """Position of each row in its landed file, for telling repeated hours apart."""
    try:
        raw.select("_metadata.row_index")
        return F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    except Exception:
        return F.struct(F.lit(""), F.monotonically_increasing_id())


def local_to_utc(raw: DataFrame, table_name: str, zone: str = DEFAULT_SOURCE_ZONE) -> DataFrame:
    """True UTC instants for the wall-clock hours of one raw export.

    One row per area and distinct raw row (exact repeats once).  A
    wall-clock hour maps to one instant, except the repeated autumn hour:
    of its two distinct rows, the one written first in the file is summer
    time (the earlier instant), the next one standard time.  The ranking
    window is per area and wall-clock hour, so it never holds more than the
    few rows of one hour.
    """
    start = parse_export_time(F.col(START_COLUMN))
    rows = raw.select(
        AREA_COLUMN,
        start.alias("local_start"),
        _file_position(raw).alias("_pos"),
        _whole_row(raw).alias("_row"),
    )
    distinct_rows = rows.groupBy(AREA_COLUMN, "local_start", "_row").agg(
        F.min("_pos").alias("_pos"), F.count(F.lit(1)).alias("copies")
    )
    order = Window.partitionBy(AREA_COLUMN, "local_start").orderBy("_pos")
    ranked = distinct_rows.withColumn("_k", F.row_number().over(order))
    # The two readings of a wall-clock time; they differ only in the
    # repeated autumn hour.
    one_hour = F.expr("INTERVAL 1 HOUR")
    earlier = F.to_utc_timestamp(F.col("local_start"), zone)
    later = F.to_utc_timestamp(F.col("local_start") + one_hour, zone) - one_hour
    utc = F.when(F.col("_k") == 1, earlier).otherwise(later)
    return ranked.select(
        F.lit(table_name).alias("table_name"),
        AREA_COLUMN,
        "local_start",
        utc.alias(TIME_COLUMN),
        ((F.unix_seconds(F.col("local_start")) - F.unix_seconds(utc)) / 60).cast("int").alias(
            "utc_offset_minutes"
        ),
        (earlier != later).alias("repeated_local_hour"),
        F.col("copies").cast("bigint").alias("copies"),
    )
