"""Jobs that follow deliveries: the fact's history, and marts kept up to date day by day.

Both store their results by area and day with a record of the files and documents that
each day was made from.  A run compares this record with what has arrived and makes
only the other days again, so a rerun changes nothing and a stopped run is finished
by the next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.functions.numeric import count_where, fixed_point, round_half_up
from wattwise.operators import cleaning, fact_history, market, reports, text_exports
from wattwise.plans.layers import MarketLayers, in_parallel
from wattwise.session import ensure_utc, work_dir
from wattwise.sources.history import read_note, write_note
from wattwise.sources.parts import PartTable, digests
from wattwise.sources.sinks import kept

DAY = ["area_code", "date"]

# ------------------------------------------------------------- fact history


def update_fact_history(layers: MarketLayers, root: str | None = None) -> DataFrame:
    """Bring the stored history of the fact up to date and return it.

    Only days that a newly received file or document says something about are
    made again.  ``fact_history.as_of`` gives the fact of a past date.
    """
    spark = layers.spark
    table = PartTable(spark, root or f"{layers.root}/fact_history", DAY)
    state = f"{layers.state('text_lines')} {layers.state('flow_hours')}"
    if read_note(spark, f"{table.root}/inputs") != state:
        lines = text_exports.true_hours(layers.text_lines().filter("cells is not null"))
        responses, hours = layers.flow_versions(), layers.version_hours()
        # A line counts until another file of its day arrives, also one without the line's hour.
        files = lines.select("dataset", "area_code", F.to_date("interval_start_utc").alias("day"), "file_id", "received_at").distinct()
        dates = lines.select(
            "dataset", "area_code", F.to_date("interval_start_utc").alias("day"), F.to_date("hour_utc").alias("date")
        ).distinct()
        replaced = hours.select("area_code", "day", "neighbor", "direction", F.to_date("timestamp_utc").alias("date")).distinct()
        sources = dates.join(files, ["dataset", "area_code", "day"]).select(*DAY, F.col("file_id").alias("id"), "received_at")
        documents = replaced.join(responses, ["area_code", "day", "neighbor", "direction"])
        sources = sources.unionByName(documents.select(*DAY, F.col("response_id").alias("id"), "received_at"))
        stale = kept(table.stale(digests(sources, DAY, ["id", "received_at"])), "stale-days")
        if not stale.isEmpty() or not table.changes():
            wanted = stale.select("area_code", "date")
            of_days = lambda events: events.withColumn("day", F.to_date("hour_utc")).join(
                wanted.withColumnRenamed("date", "day"), ["area_code", "day"], "left_semi"
            ).drop("day")
            said = of_days(fact_history.line_changes(layers.text_lines()))
            flowed = of_days(fact_history.flow_changes(responses, hours))
            states = fact_history.fact_states(said, flowed).withColumn("date", F.to_date("hour_utc"))
            table.replace(states, stale)
        write_note(spark, f"{table.root}/inputs", state)
    return table.rows().drop("date")


# ---------------------------------------------------- marts from changed days

PROFILE = ["area_code", "renewable_share_bucket", "season", "is_peak_hour", "is_weekend", "year"]
MEANS = {
    "avg_renewable_share_pct": "renewable_share_pct",
    "avg_wind_share_pct": "wind_share_pct",
    "avg_solar_share_pct": "solar_share_pct",
    "avg_total_generation_mwh": "total_generation_mwh",
    "avg_renewable_mwh": "total_renewable_mwh",
    "avg_price_eur_mwh": "price_eur_mwh",
}


def profile_parts(hourly: DataFrame) -> DataFrame:
    """Sums per day from which the profile mart can be added up, its deviation included."""
    price = F.col("price_eur_mwh")
    return hourly.groupBy("date", *PROFILE).agg(
        F.count(F.lit(1)).alias("hour_count"),
        *[F.sum(fixed_point(c)).alias(f"{name}_sum") for name, c in MEANS.items()],
        *[F.count(c).alias(f"{name}_count") for name, c in MEANS.items()],
        F.min(price).alias("least"),
        F.max(price).alias("most"),
        F.sum(price.cast("decimal(17,6)") * price.cast("decimal(17,6)")).alias("squares"),
        count_where(price < 0).alias("negative_price_hours"),
    )


def merged_profile(parts: DataFrame) -> DataFrame:
    """The profile mart, as ``reports.share_price_profile`` gives it, from the sums of all days."""
    total, n = F.sum("avg_price_eur_mwh_sum").cast("double"), F.sum("hour_count")
    spread = F.greatest(F.sum("squares").cast("double") - total * total / n, F.lit(0.0))
    mean = lambda name: F.round(F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")), 2).cast("double")
    merged = parts.groupBy(*PROFILE).agg(
        n.alias("hour_count"),
        *[mean(name).alias(name) for name in MEANS],
        round_half_up(F.min("least"), 2).alias("min_price_eur_mwh"),
        round_half_up(F.max("most"), 2).alias("max_price_eur_mwh"),
        round_half_up(F.sqrt(F.try_divide(spread, n - 1)), 2).alias("stddev_price_eur_mwh"),
        F.sum("negative_price_hours").alias("negative_price_hours"),
    )
    share = F.col("negative_price_hours") / F.col("hour_count") * F.lit(100.0)
    return merged.withColumn("negative_price_pct", round_half_up(share, 2))


def delivered_hours(lines: DataFrame) -> DataFrame:
    """The hourly mart's columns from the counting lines of text exports, without flows."""
    sources = [*cleaning.RENEWABLE_SOURCES, *cleaning.CONVENTIONAL_SOURCES]
    generation = text_exports.wide_table(lines, text_exports.GENERATION, sources)
    prices = text_exports.wide_table(lines, text_exports.PRICES, [cleaning.MARKET_PRICE_COLUMN])
    none = lines.select(
        "area_code", F.col("interval_start_utc").alias("hour_utc"),
        *[F.lit(None).cast("double").alias(c) for c in ("total_exports_mwh", "total_imports_mwh", "net_flow_mwh")],
    ).limit(0)
    return market.enriched(market.staging(market.market_fact(generation, prices, none)))


class DeliveredMarts:
    """The daily and the profile mart of text exports, stored at `root` and updated by ``add``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        ensure_utc(spark)
        root = root or work_dir(spark, "delivered-marts")
        self.lines = PartTable(spark, f"{root}/lines", ["dataset", *DAY])
        self.hours = PartTable(spark, f"{root}/hours", DAY)
        self.daily = PartTable(spark, f"{root}/daily_mart", DAY)
        self.profile = PartTable(spark, f"{root}/profile_parts", DAY)

    def _newer(self, files: DataFrame) -> DataFrame:
        """Lines of days for which `files` have a later delivery than the stored one."""
        kept = text_exports.delivered_lines(files).filter("cells is not null")
        kept = text_exports.counting_lines(kept).withColumn("date", F.to_date("interval_start_utc"))
        arrival = F.concat_ws(" ", F.date_format("received_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lpad(F.col("file_id").cast("string"), 19, "0"))
        kept = kept.withColumn("digest", arrival)
        known = self.lines.parts()
        if known is None:
            return kept
        known = known.select(*self.lines.keys, F.col("digest").alias("stored"))
        newer = F.col("stored").isNull() | (F.col("digest") > F.col("stored"))
        return kept.join(known, self.lines.keys, "left").filter(newer).drop("stored")

    def add(self, files: DataFrame) -> None:
        """Take in newly received files; only days for which they are the latest are made again.

        The digests of the stored days name the files that each was made from.
        """
        newer = kept(self._newer(files), "delivered-lines")
        if not newer.isEmpty():
            self.lines.replace(newer.drop("digest"), newer.select(*self.lines.keys, "digest").distinct())
        known = self.lines.parts()
        if known is None:
            return
        pair = F.array_join(F.sort_array(F.collect_list(F.concat_ws(" ", "dataset", "digest"))), ", ")
        current = known.groupBy(*DAY).agg(pair.alias("digest"))
        current = kept(current, "current-days")

        def follow(table: PartTable, made: Callable[[DataFrame], DataFrame]) -> None:
            stale = kept(table.stale(current), "stale-days")
            if not stale.isEmpty():
                table.replace(made(stale), stale)

        follow(self.hours, lambda days: delivered_hours(self.lines.rows(known.join(days, DAY, "left_semi"))))
        in_parallel(
            lambda: follow(self.daily, lambda days: reports.daily_summary(self.hours.rows(days))),
            lambda: follow(self.profile, lambda days: profile_parts(self.hours.rows(days))),
        )

    def profile_mart(self) -> DataFrame:
        return merged_profile(self.profile.rows())
