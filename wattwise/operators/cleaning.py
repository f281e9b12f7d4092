"""Cleaning of the raw hourly exports.

Both exports carry ``area_code``, ``start_date``, ``end_date`` and one text
column per measure.  Cleaning:

1. keeps one row per distinct raw row (overlapping export files repeat whole
   days; a repeated local hour with other values stays),
2. renames headers to clean snake_case names,
3. parses ``start_date`` with ``MMM d, yyyy h:mm a`` into
   ``interval_start_utc`` without any zone conversion and drops ``end_date``,
4. parses every measure (``-`` and junk become NULL, commas are thousands
   separators, negatives stay).

Generation adds renewable and total generation and the renewable share;
prices first drop zone columns that hold nothing but ``-``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwise.functions.headers import (
    AREA_COLUMN,
    START_COLUMN,
    TIME_COLUMN,
    check_no_collision,
    clean_header,
    measure_columns,
)
from wattwise.functions.numeric import parse_measure, round_half_even

EXPORT_TIME_FORMAT = "MMM d, yyyy h:mm a"

# Sources that make up renewable generation, in summation order.
RENEWABLE_SOURCES = (
    "biomass_mwh",
    "hydropower_mwh",
    "wind_offshore_mwh",
    "wind_onshore_mwh",
    "photovoltaics_mwh",
    "other_renewable_mwh",
)
# Conventional sources added on top for total generation.  Pumped storage
# and any unlisted column never count.
CONVENTIONAL_SOURCES = (
    "lignite_mwh",
    "hard_coal_mwh",
    "fossil_gas_mwh",
    "nuclear_mwh",
    "other_conventional_mwh",
)

# The area's own day-ahead price column, used downstream as the price.
MARKET_PRICE_COLUMN = "market_area_eur_mwh"


def parse_export_time(c: Column) -> Column:
    """Wall-clock export time as written; unparsable text gives NULL."""
    return F.try_to_timestamp(c, F.lit(EXPORT_TIME_FORMAT))


def _typed(raw: DataFrame, measures: list[str]) -> DataFrame:
    pairs = [(AREA_COLUMN, AREA_COLUMN), (START_COLUMN, TIME_COLUMN)] + [
        (m, clean_header(m)) for m in measures
    ]
    check_no_collision(pairs)
    return raw.dropDuplicates().select(
        F.col(AREA_COLUMN).alias(AREA_COLUMN),
        parse_export_time(F.col(START_COLUMN)).alias(TIME_COLUMN),
        *[parse_measure(F.col(m)).alias(clean_header(m)) for m in measures],
    )


def nullable_total(df: DataFrame, sources: tuple[str, ...] | list[str]) -> Column:
    """Sum of the present `sources`, NULLs skipped; all NULL gives NULL."""
    present = [c for c in sources if c in df.columns]
    if not present:
        return F.lit(None).cast("double")
    total = F.coalesce(F.col(present[0]), F.lit(0.0))
    for c in present[1:]:
        total = total + F.coalesce(F.col(c), F.lit(0.0))
    return F.when(F.coalesce(*[F.col(c) for c in present]).isNotNull(), total)


def renewable_share(renewable: Column, total: Column) -> Column:
    """renewable / total * 100, half-even to 2 decimals; zero total gives NULL."""
    return round_half_even(F.try_divide(renewable, total) * F.lit(100.0), 2)


def clean_generation(raw: DataFrame) -> DataFrame:
    """Raw generation export -> typed hourly generation with totals and share."""
    typed = _typed(raw, measure_columns(raw))
    return typed.withColumns(
        {
            "total_renewable_mwh": nullable_total(typed, RENEWABLE_SOURCES),
            "total_generation_mwh": nullable_total(
                typed, RENEWABLE_SOURCES + CONVENTIONAL_SOURCES
            ),
        }
    ).withColumn(
        "renewable_share_pct",
        renewable_share(F.col("total_renewable_mwh"), F.col("total_generation_mwh")),
    )


def placeholder_only_columns(raw: DataFrame) -> list[str]:
    """Measure columns whose every raw value is exactly '-' (NULL is not '-').

    One aggregate pass; an empty input reports nothing.
    """
    measures = measure_columns(raw)
    if not measures:
        return []
    flags = raw.agg(
        *[F.bool_and(F.col(m).eqNullSafe("-")).alias(f"c{i}") for i, m in enumerate(measures)]
    ).first()
    return [m for i, m in enumerate(measures) if flags is not None and flags[f"c{i}"] is True]


def clean_prices(raw: DataFrame, drop: list[str] | None = None) -> DataFrame:
    """Raw price export -> typed hourly prices per zone column.

    `drop` lists raw columns to leave out; by default the placeholder-only
    ones found by ``placeholder_only_columns``.
    """
    dropped = placeholder_only_columns(raw) if drop is None else drop
    kept = [m for m in measure_columns(raw) if m not in set(dropped)]
    return _typed(raw, kept)
