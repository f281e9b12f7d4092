"""Readers and writers: delimited exports, flow CSV, partitioned fact."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from compare import assert_same_rows, spark_rows
from wattwise.functions.headers import clean_header
from wattwise.operators import cleaning
from wattwise.plans import queries
from wattwise.sources import sinks, tables


def test_delimited_export_with_bom_and_display_headers(spark, scratch_dir):
    path = f"{scratch_dir}/generation.csv"
    # made-up export file in the display-header layout
    text = (
        "\ufeffStart date;End date;Biomass [MWh] Calculated resolutions;"
        "Wind offshore [MWh] Calculated resolutions;Lignite [MWh] Calculated resolutions\n"
        "Jun 6, 2024 12:00 AM;Jun 6, 2024 1:00 AM;4,000.25;1,999.75;2,000.00\n"
        "Jun 6, 2024 1:00 AM;Jun 6, 2024 2:00 AM;-;-;3,000.00\n"
    )
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    raw = tables.read_delimited_export(spark, path)
    assert [clean_header(c) for c in raw.columns] == [
        "interval_start_utc",
        "end_date",
        "biomass_mwh",
        "wind_offshore_mwh",
        "lignite_mwh",
    ]
    landed = raw.toDF("start_date", "end_date", *raw.columns[2:]).withColumn("area_code", F.lit("A"))
    out = cleaning.clean_generation(landed).orderBy("interval_start_utc").collect()
    assert [(r.biomass_mwh, r.total_renewable_mwh, r.total_generation_mwh, r.renewable_share_pct) for r in out] == [
        (4000.25, 6000.0, 8000.0, 75.0),
        (None, None, 3000.0, None),
    ]


def test_flow_csv_round_trip(spark, sf001, scratch_dir):
    hourly = queries.ingest_flows_hourly(spark, sf001, dt.date(2024, 7, 2), dt.date(2024, 7, 5))
    assert sinks.write_flows_csv(hourly, f"{scratch_dir}/f")
    back = sinks.read_flows_csv(spark, f"{scratch_dir}/f")
    assert_same_rows(spark_rows(back), spark_rows(hourly), rel=0.0, abs_tol=0.0)


def test_flow_csv_reads_numeric_offsets(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/plus")
    with open(f"{scratch_dir}/plus/part-0.csv", "w") as fh:
        fh.write("area_code,hour_utc,neighbor,total_exports_mwh,total_imports_mwh\n")
        fh.write("A,2024-07-01 07:00:00+02:00,FR,1.5,2.0\n")
        fh.write("A,2024-07-01 06:00:00Z,FR,0.0,1.0\n")
    rows = sorted(sinks.read_flows_csv(spark, f"{scratch_dir}/plus").collect(), key=lambda r: r.total_exports_mwh)
    assert [r.hour_utc for r in rows] == [dt.datetime(2024, 7, 1, 6, 0), dt.datetime(2024, 7, 1, 5, 0)]


def test_empty_flow_batch_writes_nothing(spark, scratch_dir):
    empty = spark.createDataFrame([], sinks.FLOWS_HOURLY_SCHEMA)
    assert not sinks.write_flows_csv(empty, f"{scratch_dir}/none")
    assert not os.path.exists(f"{scratch_dir}/none")


def test_partitioned_fact_round_trip(spark, sf001):
    fact = queries.market_fact_build(spark, sf001)
    assert dict(fact.dtypes)["year"] == "int" and dict(fact.dtypes)["hour"] == "int"
    assert fact.count() == queries.staging_hours(spark, sf001).count()
