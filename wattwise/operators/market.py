"""The hourly market fact and the model layers built on it.

* ``market_fact`` joins cleaned generation and prices per area and hour
  (inner: one-sided hours vanish, repeated hours multiply), left-joins the
  hourly flow totals (hours without flows keep NULL flows), adds calendar
  parts, season, a coarse price band and the trade position, and keeps only
  valid prices.
* ``staging`` types the stored fact (64-bit calendar parts, year and month
  recomputed from the time, the coarse band renamed).
* ``enriched`` adds wind total, source shares, the peak flag, the fine price
  band, the renewable share bucket and market values.
* ``HOURLY_MART_COLUMNS`` is the presentation order of the hourly mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwise.functions import labels as L
from wattwise.functions.numeric import round_half_up
from wattwise.operators.cleaning import MARKET_PRICE_COLUMN, RENEWABLE_SOURCES

KEY = ["area_code", "interval_start_utc"]

FACT_COLUMNS = [
    "area_code",
    "interval_start_utc",
    *RENEWABLE_SOURCES,
    "total_renewable_mwh",
    "total_generation_mwh",
    "renewable_share_pct",
    "price_eur_mwh",
    "total_exports_mwh",
    "total_imports_mwh",
    "net_flow_mwh",
    "date",
    "hour",
    "year",
    "month",
    "day_of_week",
    "is_weekend",
    "season",
    "price_band",
    "trade_position",
]

STAGING_COLUMNS = [
    "spark_price_band" if c == "price_band" else c for c in FACT_COLUMNS
]

ENRICHED_EXTRA = [
    "total_wind_mwh",
    "wind_share_pct",
    "solar_share_pct",
    "biomass_share_pct",
    "is_peak_hour",
    "price_band",
    "renewable_share_bucket",
    "market_value_keur",
    "renewable_market_value_keur",
]
HOURLY_MART_COLUMNS = STAGING_COLUMNS + ENRICHED_EXTRA


def calendar_parts(ts: str = "interval_start_utc") -> dict:
    t = F.col(ts)
    dow = F.dayofweek(t)
    return {
        "date": F.to_date(t),
        "hour": F.hour(t),
        "year": F.year(t),
        "month": F.month(t),
        "day_of_week": dow,
        "is_weekend": dow.isin(1, 7),
        "season": L.season(F.month(t)),
    }


def market_fact(
    generation: DataFrame,
    prices: DataFrame,
    flow_totals: DataFrame,
    price_column: str = MARKET_PRICE_COLUMN,
) -> DataFrame:
    """Hourly market fact per area (see module docstring).

    The price filter sits on the price side before the joins; all three
    inputs are keyed by (area, hour), so the second join reuses the first
    join's partitioning and only the flow totals shuffle again.
    """
    gen = generation.select(
        *KEY,
        *RENEWABLE_SOURCES,
        "total_renewable_mwh",
        "total_generation_mwh",
        "renewable_share_pct",
    )
    price = F.col(price_column)
    prices = with_columns_of(prices, [price_column])
    px = prices.filter(L.valid_price(price)).select(*KEY, price.alias("price_eur_mwh"))
    flows = flow_totals.select(
        "area_code",
        F.col("hour_utc").alias("interval_start_utc"),
        "total_exports_mwh",
        "total_imports_mwh",
        "net_flow_mwh",
    )
    joined = gen.join(px, KEY, "inner").join(flows, KEY, "left")
    parts = calendar_parts()
    return joined.withColumns(parts).select(
        *FACT_COLUMNS[:-2],
        L.coarse_price_band(F.col("price_eur_mwh")).alias("price_band"),
        L.trade_position(F.col("net_flow_mwh")).alias("trade_position"),
    )


def with_columns_of(df: DataFrame, names: list[str]) -> DataFrame:
    """`df` with a NULL double column for each name it lacks."""
    return df.withColumns({c: F.lit(None).cast("double") for c in names if c not in df.columns})


def staging(fact: DataFrame) -> DataFrame:
    """Typed staging relation over the stored fact."""
    t = F.col("interval_start_utc")
    casts = {
        "hour": F.col("hour").cast("bigint"),
        "day_of_week": F.col("day_of_week").cast("bigint"),
        "year": F.year(t).cast("bigint"),
        "month": F.month(t).cast("bigint"),
        "spark_price_band": F.col("price_band"),
    }
    return fact.filter(t.isNotNull() & L.valid_price(F.col("price_eur_mwh"))).select(
        *[casts[c].alias(c) if c in casts else F.col(c) for c in STAGING_COLUMNS]
    )


def share_of(part: str | F.Column, total: str = "total_generation_mwh") -> F.Column:
    p = F.col(part) if isinstance(part, str) else part
    return round_half_up(F.try_divide(p, F.col(total)) * F.lit(100.0), 2)


def enriched(stg: DataFrame) -> DataFrame:
    """Staging hours plus shares, labels and market values."""
    wind = F.col("wind_offshore_mwh") + F.col("wind_onshore_mwh")
    price = F.col("price_eur_mwh")
    return stg.select(
        *STAGING_COLUMNS,
        round_half_up(wind, 2).alias("total_wind_mwh"),
        share_of(wind).alias("wind_share_pct"),
        share_of("photovoltaics_mwh").alias("solar_share_pct"),
        share_of("biomass_mwh").alias("biomass_share_pct"),
        L.peak_hour(F.col("is_weekend"), F.col("hour")).alias("is_peak_hour"),
        L.fine_price_band(price).alias("price_band"),
        L.share_bucket(F.col("renewable_share_pct")).alias("renewable_share_bucket"),
        round_half_up(F.col("total_generation_mwh") * price / F.lit(1000.0), 2).alias(
            "market_value_keur"
        ),
        round_half_up(F.col("total_renewable_mwh") * price / F.lit(1000.0), 2).alias(
            "renewable_market_value_keur"
        ),
    )
