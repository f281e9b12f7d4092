"""Calendar parts and the labels the market layers attach to each hour.

The label texts are part of the published data model, so they are fixed
here once.  The fine price band and the share bucket use an en dash (U+2013)
inside ranges and an em dash (U+2014) after the bucket digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seasons by month number.
WINTER_MONTHS = (12, 1, 2)
SPRING_MONTHS = (3, 4, 5)
SUMMER_MONTHS = (6, 7, 8)
SEASONS = ("Winter", "Spring", "Summer", "Autumn")

# Coarse price band written into the fact.
COARSE_BANDS = ("Negative", "Low", "Medium", "High")

# Fine price band of the enriched hours, lowest first.
FINE_BANDS = (
    "Negative",
    "Low (0–50)",
    "Medium (50–100)",
    "High (100–200)",
    "Very High (>200)",
)

# Renewable share buckets, fixed 25-point edges; NULL shares land in the last.
SHARE_BUCKETS = (
    "1 — Low (0–25%)",
    "2 — Medium-Low (25–50%)",
    "3 — Medium-High (50–75%)",
    "4 — High (75–100%)",
)

TRADE_POSITIONS = ("Net Exporter", "Net Importer", "Balanced", "Unknown")

# Peak hours are weekday hours 8 to 19 inclusive.
PEAK_FIRST_HOUR = 8
PEAK_LAST_HOUR = 19

# Prices at or below this floor are not valid market outcomes.
PRICE_FLOOR = -500.0


def season(month: Column) -> Column:
    return (
        F.when(month.isin(*WINTER_MONTHS), F.lit("Winter"))
        .when(month.isin(*SPRING_MONTHS), F.lit("Spring"))
        .when(month.isin(*SUMMER_MONTHS), F.lit("Summer"))
        .otherwise(F.lit("Autumn"))
    )


def coarse_price_band(price: Column) -> Column:
    return (
        F.when(price < 0, F.lit(COARSE_BANDS[0]))
        .when(price < 50, F.lit(COARSE_BANDS[1]))
        .when(price < 100, F.lit(COARSE_BANDS[2]))
        .otherwise(F.lit(COARSE_BANDS[3]))
    )


def fine_price_band(price: Column) -> Column:
    return (
        F.when(price < 0, F.lit(FINE_BANDS[0]))
        .when(price < 50, F.lit(FINE_BANDS[1]))
        .when(price < 100, F.lit(FINE_BANDS[2]))
        .when(price < 200, F.lit(FINE_BANDS[3]))
        .otherwise(F.lit(FINE_BANDS[4]))
    )


def share_bucket(share: Column) -> Column:
    return (
        F.when(share < 25, F.lit(SHARE_BUCKETS[0]))
        .when(share < 50, F.lit(SHARE_BUCKETS[1]))
        .when(share < 75, F.lit(SHARE_BUCKETS[2]))
        .otherwise(F.lit(SHARE_BUCKETS[3]))
    )


def trade_position(net_flow: Column) -> Column:
    return (
        F.when(net_flow.isNull(), F.lit("Unknown"))
        .when(net_flow > 0, F.lit("Net Exporter"))
        .when(net_flow < 0, F.lit("Net Importer"))
        .otherwise(F.lit("Balanced"))
    )


def peak_hour(is_weekend: Column, hour: Column) -> Column:
    """Weekday hours 8..19; never NULL."""
    return F.coalesce(
        (~is_weekend) & hour.between(PEAK_FIRST_HOUR, PEAK_LAST_HOUR), F.lit(False)
    )


def valid_price(price: Column) -> Column:
    """Non-NULL prices strictly above the floor."""
    return price.isNotNull() & (price > F.lit(PRICE_FLOOR))


def season_order(season_col: Column) -> Column:
    """1..4 for Winter, Spring, Summer, Autumn."""
    return F.array_position(F.array(*[F.lit(s) for s in SEASONS]), season_col)
