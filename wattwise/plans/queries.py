"""One entry point per report or job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder with the landed tables (see
``wattwise.sources.tables``).  Every entry reads those tables or the layers
Spark stored from them (see ``wattwise.plans.layers``) and returns a lazy
DataFrame with the report's columns in their published order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.operators import diagnostics, flows, market, price_models, quality, reports, text_exports
from wattwise.plans import deliveries, named_marts, refresh
from wattwise.plans.layers import layers_for
from wattwise.session import fresh_dir
from wattwise.sources.sinks import read_partitioned_fact
from wattwise.sources.tables import (
    FLOW_RESPONSES,
    GENERATION_EXPORTS,
    PRICE_EXPORTS,
    table_path,
)
from wattwise.streaming.flows import FlowHourlyStream, ResponseTriageStream
from wattwise.streaming.prices import run_negative_price_stream

# ------------------------------------------------------------ model layers


def clean_generation_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned hourly generation (stored as Parquet with microsecond times)."""
    return layers_for(spark, tables_dir).clean_generation()


def clean_price_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned hourly prices, placeholder-only zone columns dropped."""
    return layers_for(spark, tables_dir).clean_prices()


def market_fact_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly market fact, read back from its year/month directories."""
    return layers_for(spark, tables_dir).fact().select(*market.FACT_COLUMNS)


def fact_month_slice(
    spark: SparkSession,
    tables_dir: str,
    first: tuple[int, int] | None = None,
    last: tuple[int, int] | None = None,
) -> DataFrame:
    """Fact rows whose stored (year, month) lies in [first, last].

    Without bounds the slice is the whole fact.  The bounds filter the
    partition columns, so other months' directories are never read.
    """
    root = layers_for(spark, tables_dir).fact_root()
    return read_partitioned_fact(spark, root, first, last).select(*market.FACT_COLUMNS)


def staging_hours(
    spark: SparkSession,
    tables_dir: str,
    first: tuple[int, int] | None = None,
    last: tuple[int, int] | None = None,
) -> DataFrame:
    """Typed hours of the fact; (year, month) bounds leave other months unread."""
    root = layers_for(spark, tables_dir).fact_root()
    return market.staging(read_partitioned_fact(spark, root, first, last))


def enriched_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers_for(spark, tables_dir).enriched()


def hourly_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored hourly mart, ordered by area and time."""
    mart = layers_for(spark, tables_dir).hourly_mart()
    return mart.orderBy("area_code", "interval_start_utc")


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers_for(spark, tables_dir).daily_mart().orderBy("area_code", "date")


def share_price_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers_for(spark, tables_dir).profile_mart()


# ------------------------------------------------------------- reports


def _hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers_for(spark, tables_dir).hourly_mart()


def merit_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: price statistics per renewable share bucket and area."""
    return reports.merit_order(_hourly(spark, tables_dir))


def seasonal_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.seasonal_patterns(layers_for(spark, tables_dir).daily_mart())


def peak_offpeak_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.peak_offpeak_by_season(_hourly(spark, tables_dir))


def cheapest_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cheapest_hours(_hourly(spark, tables_dir))


def most_expensive_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.most_expensive_hours(_hourly(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_trend(layers_for(spark, tables_dir).daily_mart())


def merit_order_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.merit_order_regression(_hourly(spark, tables_dir))


def regression_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.regression_by_season(_hourly(spark, tables_dir))


def regression_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-sided p-value of the price-on-share slope per area."""
    return reports.regression_significance(_hourly(spark, tables_dir))


def price_model_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted and true prices of each area's latest days."""
    return price_models.price_holdout(_hourly(spark, tables_dir))


def price_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How renewable share and cross-border flows move the price, apart from season and hour."""
    return price_models.price_drivers(_hourly(spark, tables_dir))


def seasonal_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.seasonal_premium(_hourly(spark, tables_dir))


def price_band_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_band_distribution(_hourly(spark, tables_dir))


def price_by_trade_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_by_trade_position(_hourly(spark, tables_dir))


def hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hour_of_day_profile(_hourly(spark, tables_dir))


def renewable_mix_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.renewable_mix_monthly(_hourly(spark, tables_dir))


def market_value_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.market_value_monthly(_hourly(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_price_quantiles(_hourly(spark, tables_dir))


def negative_price_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.negative_price_runs(_hourly(spark, tables_dir))


def daily_trade_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_trade_balance(_hourly(spark, tables_dir))


def daily_peak_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_peak_spread(_hourly(spark, tables_dir))


def area_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.area_overview(_hourly(spark, tables_dir))


def flow_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.flow_coverage(layers_for(spark, tables_dir).fact())


def neighbour_price_spread_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.neighbour_price_spread_monthly(layers_for(spark, tables_dir).clean_prices())


# ---------------------------------------------------------------- flows


def _span(layers, start: dt.date | None, end: dt.date | None) -> tuple[dt.date, dt.date]:
    if start is not None and end is not None:
        return start, end
    span = layers.flow_span()
    if span is None:
        today = dt.date.today()
        return (start or today, end or today)
    return (start or span[0], end or span[1])


def flow_request_grid(
    spark: SparkSession, tables_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Requests for [start, end); by default every day that has landed rows."""
    layers = layers_for(spark, tables_dir)
    lo, hi = _span(layers, start, end)
    return flows.request_grid(layers.areas(), layers.zones(), lo, hi)


def _documents_in(layers, lo: dt.date, hi: dt.date, explicit: bool) -> DataFrame:
    """Triaged documents of [lo, hi).

    A call over every landed day builds (or reuses) the stored document
    table that later reports read; an explicit range parses only its own
    days unless the stored table already exists.
    """
    if explicit:
        return layers.documents_for(lo, hi)
    return layers.flow_documents().filter((F.col("day") >= F.lit(lo)) & (F.col("day") < F.lit(hi)))


def flow_response_triage(
    spark: SparkSession, tables_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """ok / no_data / malformed / missing for every request of the range."""
    layers = layers_for(spark, tables_dir)
    lo, hi = _span(layers, start, end)
    grid = flows.request_grid(layers.areas(), layers.zones(), lo, hi)
    explicit = start is not None or end is not None
    return flows.triage(grid, _documents_in(layers, lo, hi, explicit))


def flow_refetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half-open day ranges that a backfill must fetch again, one per run of unanswered days."""
    layers = layers_for(spark, tables_dir)
    grid = flows.request_grid(layers.areas(), layers.zones(), *_span(layers, None, None))
    return flows.refetch_ranges(grid, flow_response_triage(spark, tables_dir))


def clean_text_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered text exports as typed values, also stored as one wide table per dataset.

    NULL counts per column are logged; the dropped lines of each file are stored beside the tables.
    """
    layers = layers_for(spark, tables_dir)
    layers.dropped_text_lines()
    tables = [text_exports.long_table(layers.text_table(d)) for d in (text_exports.GENERATION, text_exports.PRICES)]
    return diagnostics.union_all(tables).select(
        "dataset", "area_code", "file_id", "line_no", "interval_start_utc", "column_name", "value"
    )


def export_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every figure that a later export delivery changed."""
    return text_exports.revisions(layers_for(spark, tables_dir).text_lines())


def day_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flow documents and export files that each area's day is made from."""
    layers = layers_for(spark, tables_dir)
    hour = F.date_trunc("hour", "time")
    hours = layers.flow_hours().select(
        "area_code", F.lit("flows").alias("source"), F.col("response_id").alias("source_id"), "received_at", F.col("timestamp_utc").alias("time")
    )
    lines = text_exports.counting_lines(layers.text_lines()).select(
        "area_code", F.col("dataset").alias("source"), F.col("file_id").alias("source_id"), "received_at", F.col("interval_start_utc").alias("time")
    )
    return (
        hours.unionByName(lines)
        .groupBy("area_code", F.to_date("time").alias("date"), "source", "source_id")
        .agg(F.countDistinct(hour).alias("hours"), F.max("received_at").alias("received_at"))
    )


def response_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per area and day by triage status."""
    status = F.col("status")
    triaged = flow_response_triage(spark, tables_dir)
    return triaged.groupBy("area_code", "day").agg(
        F.count(F.lit(1)).alias("requests"),
        *[
            F.count(F.when(status == s, F.lit(1))).alias(s)
            for s in (flows.STATUS_OK, flows.STATUS_NO_DATA, flows.STATUS_MALFORMED, flows.STATUS_MISSING)
        ],
    )


def response_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.response_versions(layers_for(spark, tables_dir).responses())


def flow_points(
    spark: SparkSession, tables_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Every published point of the ok documents of the range."""
    layers = layers_for(spark, tables_dir)
    lo, hi = _span(layers, start, end)
    explicit = start is not None or end is not None
    return flows.flow_points(_documents_in(layers, lo, hi, explicit))


def ingest_flows_hourly(
    spark: SparkSession, tables_dir: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Hourly exports/imports per area and neighbour for the range.

    Without a range this is the stored hourly CSV over all landed days.
    """
    layers = layers_for(spark, tables_dir)
    if start is None and end is None:
        return layers.flows_hourly()
    lo, hi = _span(layers, start, end)
    return flows.hourly_flows(flows.flow_points(_documents_in(layers, lo, hi, True)))


def flows_hourly_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.hourly_totals(layers_for(spark, tables_dir).flows_hourly()).select(
        "area_code", "hour_utc", "total_exports_mwh", "total_imports_mwh", "net_flow_mwh"
    )


def neighbor_avg_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    layers = layers_for(spark, tables_dir)
    return flows.neighbor_avg_net_flow(layers.flows_hourly(), layers.zones())


def flow_map_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    layers = layers_for(spark, tables_dir)
    avg = flows.neighbor_avg_net_flow(layers.flows_hourly(), layers.zones())
    return flows.flow_map_edges(avg, layers.areas(), layers.zones())


def neighbors_without_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    layers = layers_for(spark, tables_dir)
    return flows.neighbors_without_data(layers.areas(), layers.zones(), layers.flows_hourly())


def flow_resolution_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.resolution_mix(layers_for(spark, tables_dir).flow_documents())


def net_flow_by_neighbor_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.net_flow_by_neighbor_month(layers_for(spark, tables_dir).flows_hourly())


def top_neighbors_by_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_neighbors_by_flow(neighbor_avg_net_flow(spark, tables_dir))


def source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest delivered hour of each source per area."""
    layers = layers_for(spark, tables_dir)
    gen = layers.clean_generation().groupBy("area_code").agg(
        F.max("interval_start_utc").alias("last_generation_hour")
    )
    px = layers.clean_prices().groupBy("area_code").agg(
        F.max("interval_start_utc").alias("last_price_hour")
    )
    fl = layers.flows_hourly().groupBy("area_code").agg(F.max("hour_utc").alias("last_flow_hour"))
    rx = layers.responses().groupBy("area_code").agg(F.max("received_at").alias("last_received_at"))
    areas = layers.areas().select("area_code")
    return (
        areas.join(gen, "area_code", "left")
        .join(px, "area_code", "left")
        .join(fl, "area_code", "left")
        .join(rx, "area_code", "left")
        .select("area_code", "last_generation_hour", "last_price_hour", "last_flow_hour", "last_received_at")
    )


# -------------------------------------------------------------- quality


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    layers = layers_for(spark, tables_dir)
    return diagnostics.union_all(
        [
            quality.null_profile(layers.clean_generation(), "generation"),
            quality.null_profile(layers.clean_prices(), "prices"),
        ]
    )


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    layers = layers_for(spark, tables_dir)
    return diagnostics.union_all(
        [
            quality.duplicate_keys(layers.staging(), "interval_start_utc", "staging_hours"),
            quality.duplicate_keys(layers.hourly_mart(), "interval_start_utc", "hourly_mart"),
            quality.duplicate_keys(layers.daily_mart(), "date", "daily_summary"),
        ]
    )


def mart_data_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    layers = layers_for(spark, tables_dir)
    return quality.data_tests(
        {
            "staging_hours": layers.staging(),
            "hourly_mart": layers.hourly_mart(),
            "daily_summary": layers.daily_mart(),
            "share_price_profile": layers.profile_mart(),
        }
    )


def export_header_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    layers = layers_for(spark, tables_dir)
    return diagnostics.union_all(
        [
            diagnostics.header_map(layers.raw(GENERATION_EXPORTS), GENERATION_EXPORTS, False),
            diagnostics.header_map(layers.raw(PRICE_EXPORTS), PRICE_EXPORTS, True),
        ]
    )


def export_bad_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    layers = layers_for(spark, tables_dir)
    return diagnostics.union_all(
        [
            diagnostics.bad_cells(layers.raw(GENERATION_EXPORTS), GENERATION_EXPORTS),
            diagnostics.bad_cells(layers.raw(PRICE_EXPORTS), PRICE_EXPORTS),
        ]
    )


def export_day_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    layers = layers_for(spark, tables_dir)
    return diagnostics.union_all(
        [
            diagnostics.day_completeness(layers.raw(GENERATION_EXPORTS), GENERATION_EXPORTS),
            diagnostics.day_completeness(layers.raw(PRICE_EXPORTS), PRICE_EXPORTS),
        ]
    )


def duplicate_hours_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    layers = layers_for(spark, tables_dir)
    return diagnostics.union_all(
        [
            diagnostics.duplicate_hours(layers.raw(GENERATION_EXPORTS), GENERATION_EXPORTS),
            diagnostics.duplicate_hours(layers.raw(PRICE_EXPORTS), PRICE_EXPORTS),
        ]
    )


def unmatched_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    layers = layers_for(spark, tables_dir)
    return diagnostics.unmatched_hours(layers.clean_generation(), layers.clean_prices())


def local_time_to_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True UTC instants for every distinct wall-clock hour of both exports."""
    layers = layers_for(spark, tables_dir)
    return diagnostics.union_all(
        [
            diagnostics.local_to_utc(layers.raw(GENERATION_EXPORTS), GENERATION_EXPORTS),
            diagnostics.local_to_utc(layers.raw(PRICE_EXPORTS), PRICE_EXPORTS),
        ]
    )


# ------------------------------------------------------------ streaming


def stream_flows_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly flows maintained by streaming the landed responses to the end."""
    layers = layers_for(spark, tables_dir)
    job = FlowHourlyStream(spark, fresh_dir(spark, "flow-stream"), layers.areas())
    job.run(table_path(tables_dir, FLOW_RESPONSES), layers.responses().schema)
    return job.hourly()


def stream_response_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current triage of every landed request after streaming all responses."""
    layers = layers_for(spark, tables_dir)
    job = ResponseTriageStream(spark, fresh_dir(spark, "triage-stream"))
    job.run(table_path(tables_dir, FLOW_RESPONSES), layers.responses().schema)
    return job.triage()


def stream_negative_price_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid negative-price hours emitted while streaming the price export."""
    layers = layers_for(spark, tables_dir)
    root = fresh_dir(spark, "negative-price-stream")
    return run_negative_price_stream(
        spark,
        table_path(tables_dir, PRICE_EXPORTS),
        layers.raw(PRICE_EXPORTS).schema,
        f"{root}/rows",
        f"{root}/_checkpoint",
    )


# ------------------------------------------------------------- refresh jobs


def flows_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow history after loading overlapping and repeated day ranges."""
    return refresh.flows_incremental_load(spark, tables_dir)


def model_layers_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.model_layers_refresh(spark, tables_dir)


def stored_mart_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a later session finds in the marts stored under their names."""
    named_marts.publish_marts(layers_for(spark, tables_dir))
    return named_marts.mart_overview(spark)


def fact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every past state of the market fact, brought up to date with what has arrived."""
    return deliveries.update_fact_history(layers_for(spark, tables_dir))


def publish_checked_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the hourly mart without its failing rows; counts per area and date."""
    return named_marts.publish_checked_mart(layers_for(spark, tables_dir))


def daily_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled run for yesterday (UTC) on a fresh flow history."""
    return refresh.daily_refresh_run(spark, tables_dir)
