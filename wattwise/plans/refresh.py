"""Restartable jobs: flow history loads, model refreshes and fact upserts.

Every job here writes only to folders it is given or to fresh folders under
the shared work folder, and every step is idempotent, so a job stopped at
any point can simply be run again:

* ``flows_incremental_load`` -- loads date ranges into the flow history,
  replacing exactly the days of each range.
* ``model_layers_refresh`` -- rebuilds staging and enriched as views and the
  hourly, daily and profile marts as stored tables, in dependency order.
* ``daily_refresh_run`` -- the scheduled run for one delivery day: load that
  day's flows into the history, rebuild the fact from the history, refresh
  the layers.
* ``refresh_fact`` -- upserts late or corrected rows into the partitioned
  fact by recomputing only the touched area-months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wattwise.functions.numeric import count_where
from wattwise.operators import cleaning, flows, market, reports
from wattwise.operators.diagnostics import union_all
from wattwise.plans.layers import in_parallel, joint_state, layers_for, slug
from wattwise.session import checkpoint_root, ensure_utc, fresh_dir, work_dir
from wattwise.sources import history as hist
from wattwise.sources import sinks

# ----------------------------------------------------------- flow history


def default_load_ranges(first: dt.date, end: dt.date) -> list[tuple[dt.date, dt.date]]:
    """A load sequence over [first, end) as it happens in operation.

    A backfill that stops short of the last days, then the last three days
    (overlapping the backfill), the same range again as after a stop and
    restart, and a reload of the first two days: every day is loaded at
    least once, some several times.
    """
    day = dt.timedelta(days=1)
    tail = max(first, end - 3 * day)
    return [
        (first, max(first, end - 2 * day)),
        (tail, end),
        (tail, end),
        (first, min(end, first + 2 * day)),
    ]


def flows_incremental_load(
    spark: SparkSession,
    tables_dir: str,
    ranges: list[tuple[dt.date, dt.date]] | None = None,
    history_path: str | None = None,
) -> DataFrame:
    """Load date ranges one after another into a flow history; return it.

    Without `ranges`, the landed days are loaded as ``default_load_ranges``
    gives them.  Without `history_path` the history is a fresh folder.  The stored
    hours of all documents tell which ones reach into a range; only documents
    landed since the last run are parsed.
    """
    layers = layers_for(spark, tables_dir)
    if ranges is None:
        span = layers.flow_span()
        ranges = [] if span is None else default_load_ranges(*span)
    path = history_path or fresh_dir(spark, "flow-history")
    for start, end in ranges:
        hist.load_flow_days(spark, layers.flow_hours(), path, start, end)
    return hist.read_history(spark, path)


# ----------------------------------------------------------- model layers

LAYER_KINDS = [
    ("staging", "view"),
    ("enriched", "view"),
    ("hourly_mart", "table"),
    ("daily_mart", "table"),
    ("profile_mart", "table"),
]
VIEW_NAMES = {
    "staging": "staging_hours",
    "enriched": "enriched_hours",
    "hourly_mart": "hourly_mart",
    "daily_mart": "daily_summary",
    "profile_mart": "share_price_profile",
}


def refresh_layers(spark: SparkSession, fact: DataFrame, root: str) -> DataFrame:
    """Rebuild the model layers from `fact` under `root`, in dependency order.

    Staging and enriched are published as temporary views; the three marts
    are written as Parquet tables (replacing earlier versions at `root`)
    and published as views over the stored files only after every write has
    succeeded.  Row counts are observed during the writes.
    """
    ensure_utc(spark)
    sinks.use_micros(spark)
    stg_obs, enr_obs, hourly_obs, daily_obs, profile_obs = (Observation() for _ in range(5))
    staging = market.staging(fact).observe(stg_obs, F.count(F.lit(1)).alias("n"))
    enriched = market.enriched(staging).observe(enr_obs, F.count(F.lit(1)).alias("n"))
    hourly = enriched.select(*market.HOURLY_MART_COLUMNS).observe(
        hourly_obs, F.count(F.lit(1)).alias("n")
    )
    sinks.write_sorted_parquet(hourly, f"{root}/hourly_mart", ["area_code", "interval_start_utc"])
    stored_hourly = spark.read.parquet(f"{root}/hourly_mart")
    daily = reports.daily_summary(stored_hourly).observe(daily_obs, F.count(F.lit(1)).alias("n"))
    profile = reports.share_price_profile(stored_hourly).observe(
        profile_obs, F.count(F.lit(1)).alias("n")
    )
    in_parallel(
        lambda: sinks.write_sorted_parquet(daily, f"{root}/daily_mart", ["area_code", "date"]),
        lambda: profile.write.mode("overwrite").parquet(f"{root}/profile_mart"),
    )

    _publish_marts(spark, fact, root)

    counts = {
        "staging": stg_obs.get["n"],
        "enriched": enr_obs.get["n"],
        "hourly_mart": hourly_obs.get["n"],
        "daily_mart": daily_obs.get["n"],
        "profile_mart": profile_obs.get["n"],
    }
    return spark.createDataFrame(
        [(layer, kind, int(counts[layer])) for layer, kind in LAYER_KINDS],
        "layer string, kind string, row_count bigint",
    )


def model_layers_refresh(
    spark: SparkSession, tables_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild all model layers from the fact of ``market_fact_build``."""
    layers = layers_for(spark, tables_dir)
    out = root or layers.path("models")
    return refresh_layers(spark, layers.fact(), out)


# ------------------------------------------------------------ daily run


def yesterday_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)


def build_fact(
    spark: SparkSession,
    generation: DataFrame,
    prices: DataFrame,
    flow_hourly: DataFrame,
    fact_root: str,
) -> dict:
    """Write the fact from cleaned exports and hourly flows; return its coverage."""
    totals = flows.hourly_totals(flow_hourly)
    fact = market.market_fact(generation, prices, totals)
    obs = Observation()
    observed = fact.observe(
        obs,
        F.count(F.lit(1)).alias("total_rows"),
        count_where(F.col("trade_position") == "Unknown").alias("unknown_rows"),
    )
    sinks.write_partitioned_fact(observed, fact_root)
    return dict(obs.get)


def _publish_marts(spark: SparkSession, fact: DataFrame, root: str) -> None:
    market.staging(fact).createOrReplaceTempView(VIEW_NAMES["staging"])
    market.enriched(market.staging(fact)).createOrReplaceTempView(VIEW_NAMES["enriched"])
    for layer in ("hourly_mart", "daily_mart", "profile_mart"):
        spark.read.parquet(f"{root}/{layer}").createOrReplaceTempView(VIEW_NAMES[layer])


def daily_refresh_run(
    spark: SparkSession,
    tables_dir: str,
    run_day: dt.date | None = None,
    history_path: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Scheduled run for one delivery day; returns the hourly mart after it.

    1. load `run_day` into the flow history (replacing that day only),
    2. rebuild the fact with flow totals from the whole history,
    3. rebuild the model layers from the new fact.

    Each finished step notes the state of its inputs.  A run started again
    after a stop skips what is finished; when rows have landed or other days
    were loaded since, the steps they touch are done again.  By default the
    history, the fact and the marts of a tables folder have one fixed place,
    so any later session goes on from there.
    """
    layers = layers_for(spark, tables_dir)
    day = run_day or yesterday_utc()
    next_day = day + dt.timedelta(days=1)
    run_root = root or work_dir(spark, "daily-run", slug(tables_dir))
    history_root = history_path or f"{run_root}/flow_history"
    steps, landed = f"{run_root}/_steps", joint_state(layers.states)

    load = f"{day} {landed} {history_root}"
    if hist.read_note(spark, f"{steps}/load") != load:
        hist.load_flow_days(spark, layers.flow_hours(), history_root, day, next_day)
        hist.write_note(spark, f"{steps}/load", load)
    inputs = f"{landed} {max(hist.history_table(spark, history_root).changes())}"
    if hist.read_note(spark, f"{steps}/fact") != inputs:
        flow_hourly = hist.read_history(spark, history_root).drop("flow_date")
        build_fact(
            spark, layers.clean_generation(), layers.clean_prices(), flow_hourly, f"{run_root}/fact"
        )
        hist.write_note(spark, f"{steps}/fact", inputs)
    fact = sinks.read_partitioned_fact(spark, f"{run_root}/fact")
    if hist.read_note(spark, f"{steps}/models") != inputs:
        refresh_layers(spark, fact, f"{run_root}/models")
        hist.write_note(spark, f"{steps}/models", inputs)
    else:
        _publish_marts(spark, fact, f"{run_root}/models")
    return spark.read.parquet(f"{run_root}/models/hourly_mart").orderBy(
        "area_code", "interval_start_utc"
    )


# ------------------------------------------------------------- fact upsert


def changed_hours(responses: DataFrame, areas: DataFrame, new_responses: DataFrame) -> DataFrame:
    """(area_code, timestamp_utc) of the hours that new responses, or those they replace, say something about.

    Only documents of requests with a new response are parsed.
    """
    requests = new_responses.select(*flows.REQUEST_KEY).distinct()
    same = flows.requested_responses(responses, areas).join(requests, flows.REQUEST_KEY, "left_semi")
    return stored_hours(flows.triaged(same.dropDuplicates(["response_id"]))).select("area_code", "timestamp_utc")


def stored_hours(documents: DataFrame) -> DataFrame:
    """``flows.document_hours`` of documents that are parsed into a folder first.

    Parsing and counting in one stage would make code too long to be compiled.
    """
    return flows.document_hours(sinks.kept(documents, "flow-documents"))


def touched_area_months(new_generation: DataFrame, new_prices: DataFrame, flow_hours: DataFrame) -> DataFrame:
    """(area_code, year, month) that new export rows or changed flow hours can change."""
    t = cleaning.parse_export_time(F.col("start_date"))
    times = [df.select("area_code", t.alias("t")) for df in (new_generation, new_prices)]
    times.append(flow_hours.select("area_code", F.col("timestamp_utc").alias("t")))
    every = union_all(times).filter(F.col("t").isNotNull())
    return every.select("area_code", F.year("t").alias("year"), F.month("t").alias("month")).distinct()


def refresh_fact(
    spark: SparkSession,
    fact_root: str,
    generation_raw: DataFrame,
    prices_raw: DataFrame,
    responses: DataFrame,
    areas: DataFrame,
    new_generation: DataFrame,
    new_prices: DataFrame,
    new_responses: DataFrame,
    hours: DataFrame | None = None,
) -> DataFrame:
    """Upsert new raw rows into the fact by rewriting only touched area-months.

    `generation_raw`, `prices_raw` and `responses` hold all rows, old and
    new; the `new_*` frames only the newly arrived ones.  `hours` are the stored
    ``flows.document_hours`` of all responses; without them all documents are
    parsed, because any may reach into a touched month.  The touched area-months are
    recomputed from all rows, merged with the untouched areas of the same months, and
    published together as new versions of these months.  Until then readers see the
    earlier ones, also after a stop.  With no new rows nothing is written.
    """
    ensure_utc(spark)
    checkpoint_root(spark)
    flow_hours = changed_hours(responses, areas, new_responses)
    touched = touched_area_months(new_generation, new_prices, flow_hours).checkpoint(eager=True)
    # The touched months are few (bounded by the calendar span); their range
    # prunes the fact months read below.
    months = sorted({(r["year"], r["month"]) for r in touched.select("year", "month").distinct().collect()})
    if not months:
        return sinks.read_partitioned_fact(spark, fact_root)
    keys = ["area_code", "year", "month"]

    def only_touched(rows: DataFrame, t: Column) -> DataFrame:
        tagged = rows.withColumn("year", F.year(t)).withColumn("month", F.month(t))
        return tagged.join(touched, keys, "left_semi").drop("year", "month")

    start = cleaning.parse_export_time(F.col("start_date"))
    gen = cleaning.clean_generation(only_touched(generation_raw, start))
    px = cleaning.clean_prices(only_touched(prices_raw, start), drop=[])
    if hours is None:
        hours = stored_hours(flows.chosen_documents(flows.requested_responses(responses, areas)))
    hourly = flows.hourly_flows(only_touched(hours, F.col("timestamp_utc")))
    recomputed = market.market_fact(gen, px, flows.hourly_totals(hourly))

    old = sinks.read_partitioned_fact(spark, fact_root, months[0], months[-1])
    touched_months = touched.select("year", "month").distinct()
    kept = old.join(touched_months, ["year", "month"], "left_semi").join(touched, keys, "left_anti")
    merged = kept.select(*market.FACT_COLUMNS).unionByName(recomputed.select(*market.FACT_COLUMNS))
    sinks.replace_fact_months(merged, fact_root)
    return sinks.read_partitioned_fact(spark, fact_root)


def build_fact_from_raw(
    spark: SparkSession,
    generation_raw: DataFrame,
    prices_raw: DataFrame,
    responses: DataFrame,
    areas: DataFrame,
    fact_root: str,
) -> dict:
    """Full fact build from raw frames (cleaning, flows, join) into `fact_root`."""
    hourly = flows.hourly_flows(stored_hours(flows.chosen_documents(flows.requested_responses(responses, areas))))
    return build_fact(
        spark,
        cleaning.clean_generation(generation_raw),
        cleaning.clean_prices(prices_raw, drop=[]),
        hourly,
        fact_root,
    )
