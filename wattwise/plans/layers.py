"""Stored model layers for one tables folder.

``MarketLayers`` builds each layer at most once per Spark application and
stores it under the shared work folder, so every report reads the stored
mart instead of re-running cleaning, XML parsing and joins:

==================  ==========================================  ============
layer               built from                                  stored as
==================  ==========================================  ============
clean_generation    generation_exports                          Parquet
clean_prices        price_exports                               Parquet
flow_documents      flow_responses, market_areas                Parquet by part
flow_hours          flow_documents                              Parquet by part
flows_hourly        flow_hours                                  CSV
text_lines          export_files                                Parquet
text_generation     text_lines                                  Parquet
text_prices         text_lines                                  Parquet
fact                clean_generation, clean_prices, flows CSV   Parquet by
                                                                year/month
hourly_mart         fact (staging, enriched)                    Parquet
daily_mart          hourly_mart                                 Parquet
profile_mart        hourly_mart                                 Parquet
==================  ==========================================  ============

Each layer follows only the landed tables that it is made from: other layers keep
their files when a table changes.  The flow layers also keep a digest of each
day's responses, and only days whose responses changed are parsed again.

Counts that the jobs report (NULL counts of the cleaned tables, rows of the
fact without flow data) are gathered with ``DataFrame.observe`` during the
write, so they cost no extra pass.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import os
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wattwise.functions.numeric import count_where
from wattwise.operators import cleaning, flows, market, reports, text_exports
from wattwise.session import ensure_utc, work_dir
from wattwise.sources import sinks
from wattwise.sources.history import read_note, write_note
from wattwise.sources.parts import PartTable, digests
from wattwise.sources.tables import (
    EXPORT_FILES,
    FLOW_RESPONSES,
    GENERATION_EXPORTS,
    MARKET_AREAS,
    LANDED,
    PRICE_EXPORTS,
    ZONES,
    file_exists,
    folder_state,
    read_table,
    table_path,
)

log = logging.getLogger("wattwise")

FLOW_INPUTS = (FLOW_RESPONSES, MARKET_AREAS)
LAYER_INPUTS = {
    "clean_generation": (GENERATION_EXPORTS,),
    "clean_prices": (PRICE_EXPORTS,),
    "flow_documents": FLOW_INPUTS,
    "flow_hours": FLOW_INPUTS,
    "version_documents": FLOW_INPUTS,
    "version_hours": FLOW_INPUTS,
    "flows_hourly": FLOW_INPUTS,
    "text_lines": (EXPORT_FILES,),
    "text_dropped_lines": (EXPORT_FILES,),
    "text_generation": (EXPORT_FILES,),
    "text_prices": (EXPORT_FILES,),
}
MART_INPUTS = (GENERATION_EXPORTS, PRICE_EXPORTS, *FLOW_INPUTS)

_REGISTRY: dict[tuple[str, str, str], "MarketLayers"] = {}
_LOCK = threading.Lock()


def in_parallel(*steps):
    """Run independent steps (each submitting its own Spark jobs) concurrently.

    Spark schedules the jobs of all steps side by side; results come back in
    order and the first failure is raised.
    """
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def slug(path: str) -> str:
    """A short name for a tables folder."""
    place = path.rstrip("/") if "://" in path else os.path.abspath(path)
    return hashlib.sha1(place.encode()).hexdigest()[:12]


def landed_states(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """For each landed table a text that changes whenever the table does."""
    return {name: folder_state(spark, table_path(tables_dir, name)) for name in LANDED}


def joint_state(states: dict[str, str], names: tuple[str, ...] = LANDED) -> str:
    return hashlib.sha1("".join(states[name] for name in names).encode()).hexdigest()[:12]


def write_observed(df: DataFrame, path: str, extra: list | None = None) -> dict:
    """Write `df` as Parquet and return its row count and per-column NULL counts."""
    obs = Observation()
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        count_where(F.col(c).isNull()).alias(c) for c in df.columns
    ]
    sinks.write_parquet(df.observe(obs, *aggs, *(extra or [])), path)
    return dict(obs.get)


def log_nulls(table: str, observed: dict) -> None:
    rows = observed.get("__rows", 0)
    nulls = {k: v for k, v in observed.items() if k != "__rows" and v}
    log.info("%s: %d rows; NULL counts %s", table, rows, nulls)


class MarketLayers:
    """Lazily built, stored layers over one tables folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str | None = None):
        ensure_utc(spark)
        self.spark = spark
        self.tables_dir = tables_dir
        self.root = root or work_dir(spark, "layers", slug(tables_dir))
        self.states = landed_states(spark, tables_dir)
        self.reports: dict[str, dict] = {}
        self._built: set[str] = set()
        self._locks: dict[str, threading.Lock] = {}
        self._flows_written = True

    # ------------------------------------------------------------ helpers

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def state(self, layer: str) -> str:
        """Changes whenever a landed table that the layer is made from does."""
        return joint_state(self.states, LAYER_INPUTS.get(layer, MART_INPUTS))

    def path(self, layer: str) -> str:
        return f"{self.root}/{layer}/{self.state(layer)}"

    def _ensure(self, layer: str, build) -> str:
        """Build `layer` unless this or an earlier session stored it as a whole.

        Each layer has its own lock, so independent layers build at the same
        time; layers depend on each other without cycles, so nested builds
        cannot deadlock.
        """
        with _LOCK:
            lock = self._locks.setdefault(layer, threading.Lock())
        with lock:
            if layer not in self._built:
                if not file_exists(self.spark, f"{self.path(layer)}/_SUCCESS"):
                    build(self.path(layer))
                self._built.add(layer)
        return self.path(layer)

    def _view(self, name: str, path: str) -> DataFrame:
        """The stored table at `path`, also published as a view named `name`."""
        df = self.spark.read.parquet(path)
        df.createOrReplaceTempView(name)
        return df

    def zones(self) -> DataFrame:
        return self.raw(ZONES)

    def areas(self) -> DataFrame:
        return self.raw(MARKET_AREAS)

    def responses(self) -> DataFrame:
        return self.raw(FLOW_RESPONSES)

    # ------------------------------------------------------------- layers

    def clean_generation(self) -> DataFrame:
        def build(path):
            df = cleaning.clean_generation(self.raw(GENERATION_EXPORTS))
            self.reports["generation"] = write_observed(df, path)
            log_nulls("generation", self.reports["generation"])

        return self.spark.read.parquet(self._ensure("clean_generation", build))

    def clean_prices(self) -> DataFrame:
        def build(path):
            df = cleaning.clean_prices(self.raw(PRICE_EXPORTS))
            self.reports["prices"] = write_observed(df, path)
            log_nulls("prices", self.reports["prices"])

        return self.spark.read.parquet(self._ensure("clean_prices", build))

    def _by_day(self, layer: str, made) -> DataFrame:
        """The rows of a flow layer, after making the days again whose responses changed.

        `made` gets (days, first, last) and returns the rows of these days.
        """
        table = PartTable(self.spark, f"{self.root}/{layer}", ["day"])
        with _LOCK:
            lock = self._locks.setdefault(layer, threading.Lock())
        with lock:
            if layer not in self._built and read_note(self.spark, f"{table.root}/inputs") != self.state(layer):
                wanted = flows.requested_responses(self.responses(), self.areas())
                current = digests(wanted, ["day"], ["area_code", "neighbor", "direction", "response_id", "received_at"])
                stale = sinks.kept(table.stale(current), "stale-days")
                first, last = stale.agg(F.min("day"), F.max("day")).first()
                if first is not None or not table.changes():
                    table.replace(made(stale, first, last), stale)
                write_note(self.spark, f"{table.root}/inputs", self.state(layer))
            self._built.add(layer)
            return table.rows()

    def flow_documents(self) -> DataFrame:
        """The counting response of every requested (area, day, neighbour,
        direction), triaged, with its Periods parsed when ok."""

        def parsed(days, first, last):
            until = last and last + dt.timedelta(days=1)
            wanted = flows.requested_responses(self.responses(), self.areas(), first, until)
            return flows.chosen_documents(wanted.join(days, "day", "left_semi"))

        return self._by_day("flow_documents", parsed)

    def flow_hours(self) -> DataFrame:
        """What each counting document says about each hour (``flows.document_hours``)."""
        documents = self.flow_documents()
        return self._by_day(
            "flow_hours", lambda days, *_: flows.document_hours(documents.join(days, "day", "left_semi"))
        )

    def flow_versions(self) -> DataFrame:
        """Every distinct response to a request, replaced ones included, without its body."""
        requested = flows.requested_responses(self.responses(), self.areas())
        return requested.select(*flows.REQUEST_KEY, "response_id", "received_at").dropDuplicates(["response_id"])

    def version_hours(self) -> DataFrame:
        """``flow_hours`` of every response, also of those that a later one replaced."""

        def parsed(days, first, last):
            until = last and last + dt.timedelta(days=1)
            wanted = flows.requested_responses(self.responses(), self.areas(), first, until)
            return flows.triaged(wanted.join(days, "day", "left_semi").dropDuplicates(["response_id"]))

        documents = self._by_day("version_documents", parsed)
        return self._by_day(
            "version_hours", lambda days, *_: flows.document_hours(documents.join(days, "day", "left_semi"))
        )

    def documents_for(self, start, end) -> DataFrame:
        """Triaged documents of the days [start, end).

        Reads the stored document table if there is one of the landed rows as
        they are now; otherwise parses only the documents of those days.
        """
        if "flow_documents" in self._built:
            day = F.col("day")
            return self.flow_documents().filter((day >= F.lit(start)) & (day < F.lit(end)))
        return flows.chosen_documents(flows.requested_responses(self.responses(), self.areas(), start, end))

    def flows_hourly(self) -> DataFrame:
        """Hourly exports/imports per area and neighbour over all landed days."""

        def build(path):
            hours = self.flow_hours()
            self._flows_written = sinks.write_flows_csv(flows.hourly_flows(hours), path, probe=hours)

        path = self._ensure("flows_hourly", build)
        if not self._flows_written:
            return self.spark.createDataFrame([], sinks.FLOWS_HOURLY_SCHEMA)
        return sinks.read_flows_csv(self.spark, path)

    def text_lines(self) -> DataFrame:
        """Every line of the delivered text exports; the dropped ones have no cells."""

        def build(path):
            lines = text_exports.delivered_lines(self.raw(EXPORT_FILES))
            sinks.write_parquet(lines, path)

        return self.spark.read.parquet(self._ensure("text_lines", build))

    def dropped_text_lines(self) -> DataFrame:
        """(file_id, lines): the numbers of the lines that were dropped."""

        def build(path):
            dropped = self.text_lines().filter("cells is null").groupBy("file_id")
            sinks.write_parquet(dropped.agg(F.sort_array(F.collect_list("line_no")).alias("lines")), path)

        return self.spark.read.parquet(self._ensure("text_dropped_lines", build))

    def text_table(self, dataset: str) -> DataFrame:
        """The counting lines of a dataset's text exports, typed, one column per measure."""

        def build(path):
            lines = self.text_lines()
            names = text_exports.measure_names(lines, dataset)
            wide = text_exports.wide_table(text_exports.counting_lines(lines), dataset, names)
            log_nulls(dataset, write_observed(wide, path))

        return self.spark.read.parquet(self._ensure(f"text_{dataset}", build))

    def fact(self) -> DataFrame:
        def build(path):
            in_parallel(self.clean_generation, self.clean_prices, self.flows_hourly)
            totals = flows.hourly_totals(self.flows_hourly())
            fact = market.market_fact(self.clean_generation(), self.clean_prices(), totals)
            obs = Observation()
            observed = fact.observe(
                obs,
                F.count(F.lit(1)).alias("total_rows"),
                count_where(F.col("trade_position") == "Unknown").alias("unknown_rows"),
            )
            sinks.write_partitioned_fact(observed, path)
            self.reports["fact"] = dict(obs.get)
            total, unknown = self.reports["fact"]["total_rows"], self.reports["fact"]["unknown_rows"]
            share = f"{unknown / total * 100:.1f}%" if total else "n/a"
            log.info("fact: %d rows, %d without flow data (%s)", total, unknown, share)

        return sinks.read_partitioned_fact(self.spark, self._ensure("fact", build))

    def fact_root(self) -> str:
        self.fact()
        return self.path("fact")

    def staging(self) -> DataFrame:
        return market.staging(self.fact())

    def enriched(self) -> DataFrame:
        return market.enriched(self.staging())

    def hourly_mart(self) -> DataFrame:
        def build(path):
            mart = self.enriched().select(*market.HOURLY_MART_COLUMNS)
            sinks.write_sorted_parquet(mart, path, ["area_code", "interval_start_utc"])

        return self._view("hourly_mart", self._ensure("hourly_mart", build))

    def daily_mart(self) -> DataFrame:
        def build(path):
            daily = reports.daily_summary(self.hourly_mart())
            sinks.write_sorted_parquet(daily, path, ["area_code", "date"])

        return self._view("daily_summary", self._ensure("daily_mart", build))

    def profile_mart(self) -> DataFrame:
        def build(path):
            sinks.write_parquet(reports.share_price_profile(self.hourly_mart()), path)

        return self._view("share_price_profile", self._ensure("profile_mart", build))

    def build(self) -> None:
        """Build every stored layer, independent ones concurrently."""
        self.hourly_mart()
        in_parallel(self.daily_mart, self.profile_mart)

    def flow_span(self):
        """[first landed day, last landed day + 1), or None without responses."""
        if "span" not in self.reports:
            self.reports["span"] = {"span": flows.flow_day_span(self.spark, self.responses())}
        return self.reports["span"]["span"]


def layers_for(spark: SparkSession, tables_dir: str) -> MarketLayers:
    """The stored layers of `tables_dir` as its tables are now.

    Every session finds the layers that earlier ones stored.  When rows have
    landed since, new layers are built beside the old ones.
    """
    layers = MarketLayers(spark, tables_dir)
    key = (spark.sparkContext.applicationId, layers.root, joint_state(layers.states))
    with _LOCK:
        return _REGISTRY.setdefault(key, layers)
