"""History loads, layer refreshes, the daily run and the fact upsert."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from wattwise.operators import flows
from wattwise.plans import queries, refresh
from wattwise.plans.layers import MarketLayers, layers_for
from wattwise.sources import history as hist
from wattwise.sources import sinks
from wattwise.sources.parts import PartTable
from wattwise.sources.tables import (
    EXPORT_FILES,
    FLOW_RESPONSES,
    GENERATION_EXPORTS,
    MARKET_AREAS,
    PRICE_EXPORTS,
    ZONES,
    read_table,
)


def _span(spark, sf):
    return layers_for(spark, sf).flow_span()


def test_history_equals_ingest_over_union(spark, sf001, scratch_dir):
    lo, hi = _span(spark, sf001)
    day = dt.timedelta(days=1)
    ranges = [(lo + 5 * day, lo + 12 * day), (lo + 10 * day, lo + 15 * day), (lo + 5 * day, lo + 12 * day)]
    got = refresh.flows_incremental_load(spark, sf001, ranges, f"{scratch_dir}/h")
    want = queries.ingest_flows_hourly(spark, sf001, lo + 5 * day, lo + 15 * day).withColumn(
        "flow_date", F.to_date("hour_utc")
    )
    assert got.columns == hist.HISTORY_COLUMNS
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_history_reload_is_idempotent_and_order_free(spark, sf001, scratch_dir):
    lo, _ = _span(spark, sf001)
    day = dt.timedelta(days=1)
    a, b = (lo, lo + 4 * day), (lo + 2 * day, lo + 6 * day)
    once = spark_rows(refresh.flows_incremental_load(spark, sf001, [a, b], f"{scratch_dir}/x"))
    again = spark_rows(refresh.flows_incremental_load(spark, sf001, [b, a, b, a], f"{scratch_dir}/y"))
    assert_same_rows(once, again)


def test_history_days_outside_range_untouched(spark, sf001, scratch_dir):
    lo, _ = _span(spark, sf001)
    day = dt.timedelta(days=1)
    path = f"{scratch_dir}/h"
    refresh.flows_incremental_load(spark, sf001, [(lo, lo + 3 * day)], path)
    before = spark_rows(hist.read_history(spark, path).filter(F.col("flow_date") < F.lit(lo + day)))
    # a range with no landed documents empties only its own days
    far = lo - 30 * day
    refresh.flows_incremental_load(spark, sf001, [(far, far + 2 * day), (lo + day, lo + 2 * day)], path)
    after = spark_rows(hist.read_history(spark, path).filter(F.col("flow_date") < F.lit(lo + day)))
    assert_same_rows(before, after)
    assert hist.read_history(spark, path).filter(F.col("flow_date") < F.lit(lo)).count() == 0


def test_model_layers_refresh_counts(spark, sf001, scratch_dir):
    counts = {r.layer: (r.kind, r.row_count) for r in refresh.model_layers_refresh(spark, sf001, scratch_dir).collect()}
    n = queries.hourly_mart(spark, sf001).count()
    assert counts["staging"] == ("view", n)
    assert counts["enriched"] == ("view", n)
    assert counts["hourly_mart"] == ("table", n)
    assert counts["daily_mart"] == ("table", queries.daily_summary(spark, sf001).count())
    assert counts["profile_mart"] == ("table", queries.share_price_profile(spark, sf001).count())
    assert spark.table("daily_summary").count() == counts["daily_mart"][1]
    again = {r.layer: r.row_count for r in refresh.model_layers_refresh(spark, sf001, scratch_dir).collect()}
    assert again == {k: v[1] for k, v in counts.items()}


def test_daily_run_with_partial_history(spark, sf001, scratch_dir):
    lo, hi = _span(spark, sf001)
    day = dt.timedelta(days=1)
    history = f"{scratch_dir}/history"
    refresh.flows_incremental_load(spark, sf001, [(lo, lo + 3 * day)], history)
    run_day = lo + 3 * day
    root = f"{scratch_dir}/run"
    got = spark_rows(refresh.daily_refresh_run(spark, sf001, run_day, history, root))
    # a second run over the same inputs changes nothing
    again = spark_rows(refresh.daily_refresh_run(spark, sf001, run_day, history, root))
    mart = queries.hourly_mart(spark, sf001)
    covered = F.to_date("interval_start_utc") < F.lit(lo + 4 * day)
    flow_cols = ["total_exports_mwh", "total_imports_mwh", "net_flow_mwh"]
    want = mart.select(
        *[
            F.when(covered, F.col(c)).alias(c) if c in flow_cols
            else F.when(covered, F.col(c)).otherwise(F.lit("Unknown")).alias(c) if c == "trade_position"
            else F.col(c)
            for c in mart.columns
        ]
    )
    assert_same_rows(got, spark_rows(want), rel=1e-9, abs_tol=1e-6)
    assert_same_rows(again, got)


def test_fact_upsert_equals_full_build(spark, sf001, scratch_dir):
    gen = read_table(spark, sf001, GENERATION_EXPORTS)
    px = read_table(spark, sf001, PRICE_EXPORTS)
    resp = read_table(spark, sf001, FLOW_RESPONSES)
    areas = read_table(spark, sf001, MARKET_AREAS)
    # late rows: the last hundred rows of each export, responses of the last week
    cut_g, cut_p = gen.count() - 100, px.count() - 100
    pos = F.col("_metadata.row_index")
    late_day = resp.agg(F.max("day")).first()[0] - dt.timedelta(days=7)
    old = (gen.filter(pos < cut_g), px.filter(pos < cut_p), resp.filter(F.col("day") < F.lit(late_day)))
    new = (gen.filter(pos >= cut_g), px.filter(pos >= cut_p), resp.filter(F.col("day") >= F.lit(late_day)))
    root = f"{scratch_dir}/fact"
    refresh.build_fact_from_raw(spark, *old, areas, root)
    before = spark_rows(sinks.read_partitioned_fact(spark, root))
    got = refresh.refresh_fact(spark, root, gen, px, resp, areas, *new)
    want = queries.market_fact_build(spark, sf001)
    assert_same_rows(spark_rows(got), spark_rows(want), rel=1e-9, abs_tol=1e-6)
    assert len(before) < len(spark_rows(got))
    # nothing new: the fact stays as it is
    empty = [df.limit(0) for df in new]
    again = refresh.refresh_fact(spark, root, gen, px, resp, areas, *empty)
    assert_same_rows(spark_rows(again), spark_rows(got))


def test_daily_run_restart_skips_finished_steps(spark, sf001, scratch_dir):
    lo, _ = _span(spark, sf001)
    root = f"{scratch_dir}/run"
    history = f"{scratch_dir}/history"
    first = spark_rows(refresh.daily_refresh_run(spark, sf001, lo, history, root))
    # as if the run stopped after the load: the fact and models are redone,
    # the load is not repeated (its note stays)
    hist.write_note(spark, f"{root}/_steps/fact", "")
    hist.write_note(spark, f"{root}/_steps/models", "")
    loaded = os.path.getmtime(f"{root}/_steps/load")
    again = spark_rows(refresh.daily_refresh_run(spark, sf001, lo, history, root))
    assert os.path.getmtime(f"{root}/_steps/load") == loaded
    assert_same_rows(again, first)
    assert spark.table("hourly_mart").count() == len(first)


def _landing(spark, sf, folder, before):
    """A copy of the landed tables with the flow responses of the days before `before`."""
    for name in (ZONES, MARKET_AREAS, GENERATION_EXPORTS, PRICE_EXPORTS):
        read_table(spark, sf, name).write.parquet(f"{folder}/{name}.parquet")
    _land(spark, sf, folder, F.col("day") < F.lit(before))


def _land(spark, sf, folder, rows):
    read_table(spark, sf, FLOW_RESPONSES).filter(rows).write.mode("append").parquet(f"{folder}/{FLOW_RESPONSES}.parquet")


def _flow_days(mart):
    return {r.day for r in mart.filter("net_flow_mwh is not null").select(F.to_date("interval_start_utc").alias("day")).distinct().collect()}


def test_daily_run_sees_rows_that_landed_after_a_report(spark, sf0001, scratch_dir):
    lo, _ = _span(spark, sf0001)
    first, second = lo, lo + dt.timedelta(days=1)
    landing = f"{scratch_dir}/landing"
    _landing(spark, sf0001, landing, second)
    assert queries.flows_hourly_total(spark, landing).count() > 0
    assert _flow_days(refresh.daily_refresh_run(spark, landing, first)) == {first}
    _land(spark, sf0001, landing, F.col("day") == F.lit(second))
    assert _flow_days(refresh.daily_refresh_run(spark, landing, second)) == {first, second}
    # the first day again: the history still holds both
    assert _flow_days(refresh.daily_refresh_run(spark, landing, first)) == {first, second}


def test_stored_layers_serve_later_sessions(spark, sf0001):
    before = spark_rows(queries.hourly_mart(spark, sf0001))
    stored = layers_for(spark, sf0001)
    later = MarketLayers(spark, sf0001)
    assert later is not stored and later.root == stored.root
    marker = f"{stored.path('hourly_mart').removeprefix('file:')}/_SUCCESS"
    written = os.path.getmtime(marker)
    assert_same_rows(spark_rows(later.hourly_mart()), before)
    assert os.path.getmtime(marker) == written


def test_layers_follow_only_what_changed(spark, sf0001, scratch_dir):
    """A landed text export leaves the flow layers alone; a landed flow day is the only one parsed again."""
    lo, hi = _span(spark, sf0001)
    day, last = dt.timedelta(days=1), hi - dt.timedelta(days=1)
    landing = f"{scratch_dir}/landing"
    _landing(spark, sf0001, landing, last)
    before = layers_for(spark, landing)
    parts = lambda layers: PartTable(spark, f"{layers.root}/flow_documents", ["day"]).parts().collect()
    before.hourly_mart()
    assert {r.change for r in parts(before)} == {1}
    read_table(spark, sf0001, EXPORT_FILES).write.parquet(f"{landing}/{EXPORT_FILES}.parquet")
    after = layers_for(spark, landing)
    assert after is not before and after.path("hourly_mart") == before.path("hourly_mart")
    assert after.path("text_lines") != before.path("text_lines")
    _land(spark, sf0001, landing, F.col("day") == F.lit(last))
    full = layers_for(spark, landing)
    want = spark_rows(queries.ingest_flows_hourly(spark, sf0001))
    assert_same_rows(spark_rows(full.flows_hourly()), want)
    assert {r.day: r.change for r in parts(full)} == {lo + i * day: 1 + (lo + i * day == last) for i in range((hi - lo).days)}
    assert full.path("clean_prices") == before.path("clean_prices")


def test_stopped_fact_upsert_leaves_the_fact_whole(spark, sf0001, scratch_dir):
    fact = queries.market_fact_build(spark, sf0001)
    root, whole = f"{scratch_dir}/fact", spark_rows(fact)
    sinks.write_partitioned_fact(fact, root)
    assert_same_rows(spark_rows(sinks.read_partitioned_fact(spark, root)), whole)
    # as if a job stopped while it wrote: some files, but no sign that all are there
    unfinished = fact.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    unfinished.partitionBy("year", "month").parquet(f"{root}/change=1")
    reader = sinks.read_partitioned_fact(spark, root)
    assert_same_rows(spark_rows(reader), whole)
    month = fact.agg(F.min(F.struct("year", "month")).alias("m")).first().m
    touched = fact.filter((F.col("year") == month[0]) & (F.col("month") == month[1]))
    sinks.replace_fact_months(touched.withColumn("price_eur_mwh", F.lit(1.0)), root)
    changed = sinks.read_partitioned_fact(spark, root)
    assert changed.count() == len(whole)
    assert changed.filter("price_eur_mwh = 1").count() >= touched.count()
    # whoever began to read before the upsert still finds all of the earlier rows
    assert_same_rows(spark_rows(reader), whole)
    assert sinks.read_partitioned_fact(spark, root, month, month).count() == touched.count()


def test_empty_fact_can_be_read(spark, sf0001, scratch_dir):
    fact = queries.market_fact_build(spark, sf0001)
    sinks.write_partitioned_fact(fact.limit(0), f"{scratch_dir}/fact")
    empty = sinks.read_partitioned_fact(spark, f"{scratch_dir}/fact")
    assert empty.dtypes == fact.dtypes and empty.count() == 0


def long_documents(spark, days: list[dt.date]):
    """Made-up responses of 96 points without a resolution, from noon on: each reaches four days beyond its own."""
    body = "".join(f"<Point><position>{i}</position><quantity>{i}</quantity></Point>" for i in range(1, 97))
    rows = [
        (i, "A", day, "N", "A_to_N", dt.datetime(2024, 7, 9), "<Publication_MarketDocument><Period><timeInterval>"
         f"<start>{day}T12:00Z</start></timeInterval>{body}</Period></Publication_MarketDocument>")
        for i, day in enumerate(days)
    ]
    return spark.createDataFrame(
        rows, "response_id long, area_code string, day date, neighbor string, direction string, received_at timestamp, xml string"
    )


def test_late_documents_touch_the_months_they_reach(spark):
    exports = spark.createDataFrame([], "area_code string, start_date string")
    areas = spark.createDataFrame([("A", "x", ["N"])], "area_code string, eic_code string, neighbors array<string>")
    late = long_documents(spark, [dt.date(2024, 6, 28)])
    hours = refresh.changed_hours(late, areas, late)
    found = {tuple(r) for r in refresh.touched_area_months(exports, exports, hours).collect()}
    assert found == {("A", 2024, 6), ("A", 2024, 7)}


def test_history_keeps_hours_of_documents_from_far_days(spark, scratch_dir):
    days = [dt.date(2024, 7, d) for d in (1, 2, 3)]
    hours, day = flows.document_hours(flows.chosen_documents(long_documents(spark, days))), dt.timedelta(days=1)
    once, again = f"{scratch_dir}/once", f"{scratch_dir}/again"
    hist.load_flow_days(spark, hours, once, days[0], days[0] + 7 * day)
    for start, length in ((4, 3), (0, 2), (1, 4), (0, 1)):
        hist.load_flow_days(spark, hours, again, days[0] + start * day, days[0] + (start + length) * day)
    want = spark_rows(hist.read_history(spark, once))
    assert len(want) == 96 + 48
    assert_same_rows(spark_rows(hist.read_history(spark, again)), want)


def test_documents_for_a_range_parse_only_that_range(spark, sf001, capsys):
    lo, _ = _span(spark, sf001)
    hi = lo + dt.timedelta(days=2)
    fresh = MarketLayers(spark, sf001, root=f"{layers_for(spark, sf001).root}-fresh")
    parsed = fresh.documents_for(lo, hi)
    capsys.readouterr()
    parsed.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(day," in plan and "LessThan(day," in plan
    stored = layers_for(spark, sf001)
    stored.flow_documents()
    cols = ["area_code", "day", "neighbor", "direction", "response_id", "status", "reason"]
    assert_same_rows(spark_rows(parsed.select(*cols)), spark_rows(stored.documents_for(lo, hi).select(*cols)))
