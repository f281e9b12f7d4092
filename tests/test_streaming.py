"""Streaming jobs: arrival in several files, replacements, restarts."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from wattwise.plans import queries
from wattwise.plans.layers import layers_for
from wattwise.streaming.flows import FlowHourlyStream, ResponseTriageStream
from wattwise.streaming.prices import run_negative_price_stream


def _land_in_parts(df, folder, parts, order_col):
    """Write `df` as `parts` files in arrival order (one file per part)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i:03d}")
        # file sources order new files by modification time
        for name in os.listdir(f"{folder}/part{i:03d}"):
            os.utime(f"{folder}/part{i:03d}/{name}", (1_700_000_000 + i, 1_700_000_000 + i))


def _landing(spark, sf001, scratch_dir, parts=4):
    layers = layers_for(spark, sf001)
    landing = f"{scratch_dir}/landing"
    _land_in_parts(layers.responses(), landing, parts, F.col("received_at"))
    return layers, f"{landing}/*"


def test_stream_hourly_equals_batch_with_restart(spark, sf001, scratch_dir):
    layers, source = _landing(spark, sf001, scratch_dir)
    schema = layers.responses().schema
    root = f"{scratch_dir}/state"
    # first run sees only the first two files, as if stopped there
    first = FlowHourlyStream(spark, root, layers.areas())
    first.run(source.replace("*", "part00[12]"), schema, max_files_per_trigger=1)
    partial = first.hourly().count()
    # restart on the whole landing folder: resumes, then sees the rest
    second = FlowHourlyStream(spark, root, layers.areas())
    second.run(source, schema, max_files_per_trigger=1)
    got = spark_rows(second.hourly())
    want = spark_rows(queries.ingest_flows_hourly(spark, sf001))
    assert partial < len(want)
    assert_same_rows(got, want, rel=1e-12, abs_tol=1e-9)


def test_flow_stream_runs_without_python(spark, sf0001, scratch_dir, capsys):
    layers = layers_for(spark, sf0001)
    FlowHourlyStream(spark, scratch_dir, layers.areas()).current(layers.responses()).explain()
    assert "Python" not in (plan := capsys.readouterr().out) and "Pandas" not in plan
    assert FlowHourlyStream(spark, f"{scratch_dir}/new").hourly().count() == 0


def test_stream_triage_equals_batch(spark, sf001, scratch_dir):
    layers, source = _landing(spark, sf001, scratch_dir, parts=3)
    job = ResponseTriageStream(spark, f"{scratch_dir}/state")
    job.run(source, layers.responses().schema, max_files_per_trigger=1)
    got = spark_rows(job.triage())
    want = spark_rows(queries.flow_response_triage(spark, sf001).filter(F.col("status") != "missing"))
    assert_same_rows(got, want)


def test_negative_price_stream(spark, sf001, scratch_dir):
    layers = layers_for(spark, sf001)
    raw = layers.raw("price_exports")
    landing = f"{scratch_dir}/prices"
    _land_in_parts(raw, landing, 3, F.col("start_date"))
    out = f"{scratch_dir}/out"
    ckpt = f"{scratch_dir}/ckpt"
    got = run_negative_price_stream(spark, f"{landing}/part00[1]", raw.schema, out, ckpt, 1)
    first = got.count()
    got = run_negative_price_stream(spark, f"{landing}/*", raw.schema, out, ckpt, 1)
    # a rerun after everything arrived adds nothing
    got = run_negative_price_stream(spark, f"{landing}/*", raw.schema, out, ckpt, 1)
    prices = layers.clean_prices()
    price = F.col("market_area_eur_mwh")
    want = prices.filter(price.isNotNull() & (price > -500) & (price < 0)).select(
        "area_code", "interval_start_utc", price.alias("price_eur_mwh")
    )
    assert 0 < first <= got.count()
    assert_same_rows(spark_rows(got), spark_rows(want))
