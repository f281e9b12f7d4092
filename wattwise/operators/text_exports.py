"""Exports delivered as whole text files, cleaned into typed hourly values.

A delivery holds one file's text.  Its header names the columns, in any order;
its lines are kept if they have a field for each column and a readable start.
Later deliveries correct earlier ones by whole days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattwise.functions.headers import END_COLUMN, START_COLUMN, TIME_COLUMN
from wattwise.functions.numeric import parse_measure
from wattwise.operators.cleaning import (
    CONVENTIONAL_SOURCES,
    RENEWABLE_SOURCES,
    nullable_total,
    parse_export_time,
    renewable_share,
)
from wattwise.operators.diagnostics import DEFAULT_SOURCE_ZONE

GENERATION, PRICES = "generation", "prices"
LINE_KEY = ["dataset", "area_code", "file_id", "line_no"]
TOTALS = ("total_renewable_mwh", "total_generation_mwh", "renewable_share_pct")
OUTSIDE_QUOTES = r';(?=(?:[^"]*"[^"]*")*[^"]*$)'


def fields_of(line: Column) -> Column:
    """The fields of a `;`-separated line, without their quotes."""
    unquoted = F.transform(
        F.split(line, OUTSIDE_QUOTES, -1),
        lambda field: F.replace(F.regexp_replace(field, '^"(.*)"$', "$1"), F.lit('""'), F.lit('"')),
    )
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ";", -1))


def column_name(header: Column) -> Column:
    """The clean name of a display header, as ``headers.clean_header`` gives it."""
    spoken = F.replace(F.replace(header, F.lit("∅"), F.lit("avg")), F.lit("€"), F.lit("eur"))
    measure = F.regexp_replace(spoken, "(?i)calculated[ _]resolutions", "")
    return F.btrim(F.regexp_replace(F.lower(measure), "[^a-z0-9]+", "_"), F.lit("_"))


def delivered_lines(files: DataFrame) -> DataFrame:
    """One row per line below the header, with `cells` (clean name -> text) if it is kept.

    Dropped lines have NULL cells; an empty end of the file is no line.
    """
    file = ["dataset", "area_code", "file_id", "received_at"]
    lines = F.split(F.regexp_replace("body", "^\ufeff", ""), "\r?\n", -1)
    # The names are a column before the lines become rows, so each header is read once per file.
    headed = files.repartition("file_id").select(*file, lines.alias("lines"))
    headed = headed.select(*file, "lines", F.transform(fields_of(F.col("lines")[0]), column_name).alias("names"))
    spread = headed.select(*file, "names", F.posexplode("lines").alias("place", "line"))
    below = spread.filter("place > 0 and line <> ''").withColumn("fields", fields_of(F.col("line")))
    cells = F.when(F.size("fields") == F.size("names"), F.map_from_arrays("names", "fields"))
    timed = below.withColumn("cells", cells).withColumn(TIME_COLUMN, parse_export_time(F.col("cells")[START_COLUMN]))
    return timed.select(
        "dataset",
        "area_code",
        "file_id",
        (F.col("place") + 1).cast("bigint").alias("line_no"),
        "received_at",
        TIME_COLUMN,
        F.when(F.col(TIME_COLUMN).isNotNull(), F.map_filter("cells", lambda k, _: ~k.isin(START_COLUMN, END_COLUMN))).alias(
            "cells"
        ),
    )


def counting_lines(lines: DataFrame) -> DataFrame:
    """The kept lines of the latest delivery of each dataset, area and start day."""
    kept = lines.filter("cells is not null").withColumn("day", F.to_date(TIME_COLUMN))
    day = ["dataset", "area_code", "day"]
    latest = kept.groupBy(*day).agg(F.max(F.struct("received_at", "file_id"))["file_id"].alias("file_id"))
    return kept.join(latest, [*day, "file_id"], "left_semi").drop("day")


def true_hours(lines: DataFrame, zone: str = DEFAULT_SOURCE_ZONE) -> DataFrame:
    """`lines` with `hour_utc`, the instant that each line's local time means.

    Of the repeated autumn hour, a file's first line is the earlier hour and the others
    the later one.  Lines of the hour that spring skips are left out.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    local = F.col(TIME_COLUMN)
    place = F.row_number().over(Window.partitionBy("dataset", "area_code", "file_id", TIME_COLUMN).orderBy("line_no"))
    earlier, later = F.to_utc_timestamp(local, zone), F.to_utc_timestamp(local + hour, zone) - hour
    timed = lines.withColumn("hour_utc", F.when(place == 1, earlier).otherwise(later))
    return timed.filter(F.from_utc_timestamp("hour_utc", zone) == local)


def revisions(lines: DataFrame) -> DataFrame:
    """One row per delivery that changed a figure of the delivery before it.

    A figure is a measure of an area's hour.  Deliveries follow each other by arrival
    and then id; those without the column don't take part.
    """
    cell = ["dataset", "area_code", "hour_utc", "column_name"]
    cells = true_hours(lines.filter("cells is not null")).select(
        *cell[:3], "file_id", "line_no", "received_at", F.explode("cells").alias("column_name", "text")
    )
    figures = cells.groupBy(*cell, "file_id", "received_at").agg(
        parse_measure(F.max_by("text", "line_no")).alias("new_value")
    )
    order = Window.partitionBy(*cell).orderBy("received_at", "file_id")
    return (
        figures.withColumn("old_file_id", F.lag("file_id").over(order))
        .withColumn("old_value", F.lag("new_value").over(order))
        .filter(F.col("old_file_id").isNotNull() & ~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(*cell, "old_file_id", F.col("file_id").alias("new_file_id"), "old_value", "new_value")
    )


def measure_names(lines: DataFrame, dataset: str) -> list[str]:
    """Clean column names of a dataset; price columns that hold only `-` are left out."""
    cells = lines.filter(F.col("dataset") == dataset).select(F.explode("cells").alias("name", "text"))
    found = cells.groupBy("name").agg(F.bool_and(F.col("text") == "-").alias("unused"))
    return sorted(row.name for row in found.collect() if not (row.unused and dataset == PRICES))


def wide_table(counting: DataFrame, dataset: str, names: list[str]) -> DataFrame:
    """One typed row per counting line; `columns` lists the ones its file has."""
    rows = counting.filter(F.col("dataset") == dataset).select(
        *LINE_KEY,
        TIME_COLUMN,
        F.map_keys("cells").alias("columns"),
        *[parse_measure(F.col("cells")[name]).alias(name) for name in names],
    )
    if dataset != GENERATION:
        return rows
    renewable = nullable_total(rows, RENEWABLE_SOURCES)
    total = nullable_total(rows, RENEWABLE_SOURCES + CONVENTIONAL_SOURCES)
    rows = rows.withColumns(dict(zip(TOTALS, (renewable, total), strict=False)))
    return rows.withColumn(TOTALS[2], renewable_share(F.col(TOTALS[0]), F.col(TOTALS[1])))


def long_table(wide: DataFrame) -> DataFrame:
    """One row per line and column of a wide table."""
    names = [c for c in wide.columns if c not in (*LINE_KEY, TIME_COLUMN, "columns")]
    pairs = [F.struct(F.lit(n).alias("column_name"), F.col(n).cast("double").alias("value")) for n in names]
    values = F.array(*pairs) if pairs else F.array().cast("array<struct<column_name: string, value: double>>")
    present = F.filter(
        values, lambda v: F.array_contains("columns", v["column_name"]) | v["column_name"].isin(*TOTALS)
    )
    return wide.select(*LINE_KEY, TIME_COLUMN, F.inline(present))
