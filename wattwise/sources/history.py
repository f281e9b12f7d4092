"""The hourly flow history, stored by UTC day.

``load_flow_days`` adds one day or a backfill range: it takes what all counting
documents say about the hours of the range, however far from their own day, and
replaces exactly the days of the range in the history (``flow_date`` folders).  Days
outside the range are never touched, so a rerun of a range, or loads repeated after a
stop and restart, leave the same history.  Days of the range that have no rows any
more become empty.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from wattwise.operators import flows
from wattwise.sources.parts import PartTable
from wattwise.sources.sinks import FLOWS_HOURLY_SCHEMA
from wattwise.sources.tables import file_exists

HISTORY_COLUMNS = [f.name for f in FLOWS_HOURLY_SCHEMA.fields] + ["flow_date"]
HISTORY_SCHEMA = StructType(FLOWS_HOURLY_SCHEMA.fields + [StructField("flow_date", DateType())])


def history_table(spark: SparkSession, history: str) -> PartTable:
    return PartTable(spark, history, ["flow_date"], folders=("flow_date",))


def hourly_for_range(hours: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Hourly flows of the UTC days [start, end), with their day, from ``flows.document_hours``."""
    hour = F.col("timestamp_utc")
    within = hours.filter((hour >= F.lit(start).cast("timestamp")) & (hour < F.lit(end).cast("timestamp")))
    return flows.hourly_flows(within).withColumn("flow_date", F.to_date("hour_utc"))


def load_flow_days(spark: SparkSession, hours: DataFrame, history: str, start: dt.date, end: dt.date) -> None:
    """Replace the days [start, end) of the history by what `hours` say about them."""
    if end <= start:
        return
    days = F.explode(F.sequence(F.lit(start), F.lit(end - dt.timedelta(days=1)))).alias("flow_date")
    parts = spark.range(1).select(days, F.lit("").alias("digest"))
    history_table(spark, history).replace(hourly_for_range(hours, start, end).select(*HISTORY_COLUMNS), parts)


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Keep one line of text at `path`, replacing the earlier one."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_note(spark: SparkSession, path: str) -> str:
    """The line kept at `path`; empty if there is none."""
    if not file_exists(spark, f"{path}/_SUCCESS"):
        return ""
    return "".join(row.value for row in spark.read.text(path).collect())


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """The stored history with ``flow_date`` from its folders; empty before the first load."""
    rows = history_table(spark, history).rows()
    return spark.createDataFrame([], HISTORY_SCHEMA) if rows is None else rows.select(*HISTORY_COLUMNS)
