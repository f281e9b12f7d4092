"""Price export rows as a stream: emit valid negative-price hours.

Rows are cleaned as the batch cleaning does (text parsed, ``-`` and junk as
NULL), filtered to prices below zero and strictly above the floor, and
de-duplicated on the whole raw row so an exact repeat is emitted once.  Only
negative-price rows enter the de-duplication state, which keeps it small.
The sink is an append-only Parquet folder whose commits follow the stream's
checkpoint, so a restart emits no row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.functions import labels as L
from wattwise.functions.headers import AREA_COLUMN, START_COLUMN, TIME_COLUMN, measure_columns
from wattwise.functions.numeric import parse_measure
from wattwise.operators.cleaning import parse_export_time
from wattwise.session import checkpoint_root, ensure_utc
from wattwise.sources.sinks import use_micros
from wattwise.streaming.flows import watch_path

PRICE_RAW_COLUMN = "market_area_eur_mwh_calculated_resolutions"


def negative_price_rows(raw_stream: DataFrame, price_column: str = PRICE_RAW_COLUMN) -> DataFrame:
    """Distinct cleaned rows with a valid negative price -> (area, hour, price).

    Rows that differ only in how a number is written are the same row.
    """
    measures = {m: parse_measure(F.col(m)) for m in measure_columns(raw_stream)}
    cleaned = raw_stream.select(
        F.col(AREA_COLUMN),
        parse_export_time(F.col(START_COLUMN)).alias(TIME_COLUMN),
        *[value.alias(name) for name, value in measures.items()],
    )
    price = F.col(price_column)
    return cleaned.filter(L.valid_price(price) & (price < 0)).dropDuplicates().select(
        AREA_COLUMN, TIME_COLUMN, price.alias("price_eur_mwh")
    )


def run_negative_price_stream(
    spark: SparkSession,
    source: str,
    schema,
    out_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process everything landed under `source`, append to `out_path`, stop."""
    ensure_utc(spark)
    checkpoint_root(spark)
    use_micros(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        negative_price_rows(reader.parquet(watch_path(source)))
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema("area_code string, interval_start_utc timestamp, price_eur_mwh double").parquet(
        out_path
    )
