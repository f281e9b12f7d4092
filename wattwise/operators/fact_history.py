"""Every past state of the market fact: what each hour's figures were, and from when until when.

A file or document counts from the date it arrives until a later one replaces it.  So
an hour's figures change on few dates.  Running totals over these dates give each
state, and equal neighbouring states are one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattwise.functions.labels import valid_price
from wattwise.functions.numeric import fixed_point, parse_measure, round_half_up
from wattwise.operators import flows, text_exports
from wattwise.operators.cleaning import (
    CONVENTIONAL_SOURCES,
    MARKET_PRICE_COLUMN,
    RENEWABLE_SOURCES,
    nullable_total,
    renewable_share,
)

HOUR = ["area_code", "hour_utc"]
FIGURES = ("price_eur_mwh", "renewable_share_pct", "total_exports_mwh", "total_imports_mwh")


def terms(versions: DataFrame, request: list[str], number: str) -> DataFrame:
    """`versions` with the dates from and until which each counts for its request.

    Versions that are replaced on the date they arrive never count on its end and are left out.
    """
    order = Window.partitionBy(*request).orderBy("received_at", number)
    dated = versions.withColumn("known_from", F.to_date("received_at"))
    dated = dated.withColumn("known_until", F.lead("known_from").over(order))
    return dated.filter(F.col("known_until").isNull() | (F.col("known_until") > F.col("known_from")))


def _figures(lines: DataFrame) -> DataFrame:
    """`lines` with their one figure, the price or the renewable share, instead of their cells."""
    sources = RENEWABLE_SOURCES + CONVENTIONAL_SOURCES
    typed = lines.select("*", *[parse_measure(F.col("cells")[name]).alias(name) for name in sources])
    share = renewable_share(nullable_total(typed, RENEWABLE_SOURCES), nullable_total(typed, sources))
    price = parse_measure(F.col("cells")[MARKET_PRICE_COLUMN])
    figure = F.when(F.col("dataset") == text_exports.PRICES, price).otherwise(share)
    return typed.withColumn("figure", figure).drop("cells", *sources)


def line_changes(lines: DataFrame) -> DataFrame:
    """(area_code, hour_utc, date, generation, price): what export files say from a date on.

    `generation` and `price` tell whether there is a line and its figure; NULL means no change.
    """
    kept = lines.filter("cells is not null").withColumn("day", F.to_date("interval_start_utc"))
    day = ["dataset", "area_code", "day"]
    files = terms(kept.select(*day, "file_id", "received_at").distinct(), day, "file_id").drop("received_at")
    # Figures are read before lines are sorted and grouped, so that whole lines need not be moved.
    hours = text_exports.true_hours(_figures(kept)).groupBy(*day, "file_id", "hour_utc").agg(F.max_by("figure", "line_no").alias("figure"))
    said = hours.join(files, [*day, "file_id"])
    begin = F.struct(F.col("known_from").alias("date"), F.lit(True).alias("present"), "figure")
    end = F.struct(F.col("known_until").alias("date"), F.lit(False).alias("present"), F.lit(None).cast("double").alias("figure"))
    events = said.select("dataset", *HOUR, F.inline(F.array(begin, end))).filter("date is not null")
    # where one file ends and the next begins, the line of the next one counts
    line = lambda dataset: F.max(F.when(F.col("dataset") == dataset, F.struct("present", "figure")))
    return events.groupBy(*HOUR, "date").agg(
        line(text_exports.GENERATION).alias("generation"), line(text_exports.PRICES).alias("price")
    )


def flow_changes(responses: DataFrame, hours: DataFrame) -> DataFrame:
    """(area_code, hour_utc, date, documents, exports, imports): by how much flows change on a date.

    `responses` are all distinct ones, whatever they say; `hours` what the readable ones say.
    """
    valid = terms(responses.select(*flows.REQUEST_KEY, "response_id", "received_at"), flows.REQUEST_KEY, "response_id")
    said = hours.join(valid.select("response_id", "known_from", "known_until"), "response_id")
    exported = F.col("direction") == flows.export_direction(F.col("area_code"), F.col("neighbor"))
    amount = F.coalesce(fixed_point("flow_mwh"), F.lit(0).cast("decimal(30,10)"))

    def event(date: str, sign: int) -> Column:
        signed = amount * F.lit(sign)
        return F.struct(
            F.col(date).alias("date"),
            F.lit(sign).alias("documents"),
            F.when(exported, signed).alias("exports"),
            F.when(~exported, signed).alias("imports"),
        )

    events = said.select(
        "area_code", F.col("timestamp_utc").alias("hour_utc"), F.inline(F.array(event("known_from", 1), event("known_until", -1)))
    )
    return events.filter("date is not null").groupBy(*HOUR, "date").agg(
        *[F.sum(name).alias(name) for name in ("documents", "exports", "imports")]
    )


def fact_states(line_events: DataFrame, flow_events: DataFrame) -> DataFrame:
    """One row per hour and longest run of dates on which its figures stay the same."""
    time = Window.partitionBy(*HOUR).orderBy("date")
    last = lambda name: F.last(name, ignorenulls=True).over(time)
    total = lambda name: F.coalesce(F.sum(name).over(time), F.lit(0)).cast("double")
    known = line_events.join(flow_events, [*HOUR, "date"], "full_outer").select(
        *HOUR, "date", last("generation").alias("generation"), last("price").alias("price"),
        total("documents").alias("documents"), total("exports").alias("exports"), total("imports").alias("imports"),
    )
    price = F.col("price.figure")
    held = F.coalesce(F.col("generation.present") & F.col("price.present") & valid_price(price), F.lit(False))
    values = (price, F.col("generation.figure"), *[F.when(F.col("documents") > 0, F.col(c)) for c in ("exports", "imports")])
    state = F.when(held, F.struct(*[round_half_up(v, 2).alias(n) for n, v in zip(FIGURES, values, strict=True)]))
    states = known.select(*HOUR, "date", state.alias("state"))
    changed = states.withColumn("before", F.lag("state").over(time)).filter(~F.col("state").eqNullSafe(F.col("before")))
    runs = changed.withColumn("known_until", F.lead("date").over(time)).filter("state is not null")
    return runs.select(*HOUR, F.col("date").alias("known_from"), "known_until", "state.*")


def as_of(history: DataFrame, date) -> DataFrame:
    """The fact as it was known at the end of a date."""
    known = (F.col("known_from") <= F.lit(date)) & (F.col("known_until").isNull() | (F.col("known_until") > F.lit(date)))
    return history.filter(known).drop("known_from", "known_until")
