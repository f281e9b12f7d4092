"""Reports over the hourly and daily marts.

Every aggregate here is one shuffle with map-side partial aggregation.
Rounded sums and means go through ``exact_sum`` / ``exact_mean`` so they do
not change with row order or partitioning; ``round_half_up`` (rN) is applied
to single values.  Every row of a repeated local hour counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattwise.functions import labels as L
from wattwise.functions.numeric import (
    count_where,
    exact_mean,
    exact_sum,
    fixed_point,
    round_half_up,
)
from wattwise.operators.market import with_columns_of



def _price() -> Column:
    return F.col("price_eur_mwh")


def _share() -> Column:
    return F.col("renewable_share_pct")


def _negative_hours() -> Column:
    return count_where(_price() < 0)


def daily_summary(hourly: DataFrame) -> DataFrame:
    """One row per area and day with energy sums, share and price statistics."""
    return hourly.groupBy("area_code", "date", "year", "month", "season", "is_weekend").agg(
        exact_sum("total_generation_mwh", 2).alias("daily_generation_mwh"),
        exact_sum("total_renewable_mwh", 2).alias("daily_renewable_mwh"),
        exact_sum("total_wind_mwh", 2).alias("daily_wind_mwh"),
        exact_sum("photovoltaics_mwh", 2).alias("daily_solar_mwh"),
        exact_sum("biomass_mwh", 2).alias("daily_biomass_mwh"),
        exact_sum("hydropower_mwh", 2).alias("daily_hydro_mwh"),
        exact_mean(_share(), 2).alias("avg_renewable_share_pct"),
        round_half_up(F.max(_share()), 2).alias("max_renewable_share_pct"),
        round_half_up(F.min(_share()), 2).alias("min_renewable_share_pct"),
        exact_mean(_price(), 2).alias("avg_price_eur_mwh"),
        round_half_up(F.min(_price()), 2).alias("min_price_eur_mwh"),
        round_half_up(F.max(_price()), 2).alias("max_price_eur_mwh"),
        _negative_hours().alias("negative_price_hours"),
        F.count(F.lit(1)).alias("hour_count"),
    )


def share_price_profile(hourly: DataFrame) -> DataFrame:
    """Price profile by share bucket, season, peak, weekend and year per area."""
    keys = ["area_code", "renewable_share_bucket", "season", "is_peak_hour", "is_weekend", "year"]
    return (
        hourly.filter(_price().isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("hour_count"),
            exact_mean(_share(), 2).alias("avg_renewable_share_pct"),
            exact_mean("wind_share_pct", 2).alias("avg_wind_share_pct"),
            exact_mean("solar_share_pct", 2).alias("avg_solar_share_pct"),
            exact_mean("total_generation_mwh", 2).alias("avg_total_generation_mwh"),
            exact_mean("total_renewable_mwh", 2).alias("avg_renewable_mwh"),
            exact_mean(_price(), 2).alias("avg_price_eur_mwh"),
            round_half_up(F.min(_price()), 2).alias("min_price_eur_mwh"),
            round_half_up(F.max(_price()), 2).alias("max_price_eur_mwh"),
            round_half_up(F.stddev_samp(_price()), 2).alias("stddev_price_eur_mwh"),
            _negative_hours().alias("negative_price_hours"),
        )
        .withColumn(
            "negative_price_pct",
            round_half_up(F.col("negative_price_hours") / F.col("hour_count") * F.lit(100.0), 2),
        )
    )


def merit_order(hourly: DataFrame) -> DataFrame:
    """Hours, mean share and price statistics per renewable share bucket."""
    return (
        hourly.groupBy("area_code", "renewable_share_bucket")
        .agg(
            F.count(F.lit(1)).alias("hour_count"),
            exact_mean(_share(), 1).alias("avg_renewable_pct"),
            exact_mean(_price(), 2).alias("avg_price_eur_mwh"),
            round_half_up(F.min(_price()), 2).alias("min_price_eur_mwh"),
            round_half_up(F.max(_price()), 2).alias("max_price_eur_mwh"),
            _negative_hours().alias("negative_price_hours"),
        )
        .withColumn(
            "negative_price_pct",
            round_half_up(F.col("negative_price_hours") / F.col("hour_count") * F.lit(100.0), 1),
        )
        .orderBy("area_code", "renewable_share_bucket")
    )


def seasonal_patterns(daily: DataFrame) -> DataFrame:
    """Seasons compared by means of the (already rounded) daily values."""
    return (
        daily.groupBy("area_code", "season")
        .agg(
            exact_mean("avg_renewable_share_pct", 1).alias("avg_renewable_share_pct"),
            exact_mean("avg_price_eur_mwh", 2).alias("avg_price_eur_mwh"),
            exact_mean("daily_wind_mwh", 0).alias("avg_daily_wind_mwh"),
            exact_mean("daily_solar_mwh", 0).alias("avg_daily_solar_mwh"),
            F.sum("negative_price_hours").cast("bigint").alias("total_negative_price_hours"),
        )
        .orderBy("area_code", L.season_order(F.col("season")))
    )


def peak_offpeak_by_season(hourly: DataFrame) -> DataFrame:
    """Peak against off-peak hours within each season and area."""
    return (
        hourly.groupBy("area_code", "season", "is_peak_hour")
        .agg(
            F.count(F.lit(1)).alias("hour_count"),
            exact_mean(_share(), 1).alias("avg_renewable_pct"),
            exact_mean(_price(), 2).alias("avg_price_eur_mwh"),
            round_half_up(F.stddev_samp(_price()), 2).alias("price_stddev"),
        )
        .orderBy("area_code", "season", "is_peak_hour")
    )


def _top_hours(hourly: DataFrame, k: int, ascending: bool) -> DataFrame:
    order = _price().asc_nulls_last() if ascending else _price().desc_nulls_last()
    w = Window.partitionBy("area_code").orderBy(order, F.col("interval_start_utc").asc())
    ranked = hourly.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k)
    out = ranked.select(
        "area_code",
        "interval_start_utc",
        "season",
        "hour",
        "is_weekend",
        round_half_up(_share(), 1).alias("renewable_share_pct"),
        round_half_up(F.col("total_wind_mwh"), 0).alias("wind_mwh"),
        round_half_up(F.col("photovoltaics_mwh"), 0).alias("solar_mwh"),
        round_half_up(_price(), 2).alias("price_eur_mwh"),
        "_rank",
    )
    return out.orderBy("area_code", "_rank").drop("_rank")


def cheapest_hours(hourly: DataFrame, k: int = 10) -> DataFrame:
    """The k lowest-priced hours per area (ties: earlier hour first).

    A per-area window with a rank limit; Spark keeps only each task's own
    top k per area before the shuffle, so a large area never gathers its
    rows in one task.
    """
    return _top_hours(hourly, k, ascending=True)


def most_expensive_hours(hourly: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-priced hours per area (ties: earlier hour first)."""
    return _top_hours(hourly, k, ascending=False)


def monthly_trend(daily: DataFrame) -> DataFrame:
    """Monthly course of share, price and negative-price hours from daily rows."""
    return (
        daily.groupBy("area_code", "year", "month")
        .agg(
            F.count(F.lit(1)).alias("days"),
            exact_mean("avg_renewable_share_pct", 1).alias("avg_renewable_share_pct"),
            exact_mean("avg_price_eur_mwh", 2).alias("avg_price_eur_mwh"),
            F.sum("negative_price_hours").cast("bigint").alias("negative_price_hours"),
        )
        .orderBy("area_code", "year", "month")
    )


EXACT_FIT = 1e-12  # share of the price variance below which a residual is rounding noise


def _ols(df: DataFrame, keys: list[str]) -> DataFrame:
    """Least squares of price on share per group, in one aggregation.

    Hours without price or share do not count.  Groups with fewer than three
    hours or a constant share have no fit; an exact fit has no r2 and t_stat.
    """
    y, x = _price(), _share()
    stats = df.groupBy(*keys).agg(
        F.regr_count(y, x).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
    )
    n, sxx, syy, sxy = F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy")
    fit = (n >= 3) & (sxx > 0)
    sse = syy - F.try_divide(sxy * sxy, sxx)
    noisy = fit & (sse > syy * F.lit(EXACT_FIT))
    return stats.select(
        *keys,
        n.cast("bigint").alias("n"),
        F.when(fit, F.col("slope")).alias("slope"),
        F.when(fit, F.col("intercept")).alias("intercept"),
        F.when(noisy, F.lit(1.0) - F.try_divide(sse, syy)).alias("r2"),
        F.when(noisy, F.col("slope") / F.sqrt(sse / (n - 2) / sxx)).alias("t_stat"),
    )


def merit_order_regression(hourly: DataFrame) -> DataFrame:
    """Ordinary least squares of price on renewable share per area."""
    return _ols(hourly, ["area_code"])


def regression_by_season(hourly: DataFrame) -> DataFrame:
    """The same fit per area and season."""
    return _ols(hourly, ["area_code", "season"])


def regression_significance(hourly: DataFrame) -> DataFrame:
    """Two-sided p-value of the price-on-share slope per area.

    The fit is ``merit_order_regression``'s; the p-value of its t statistic
    with n - 2 degrees of freedom comes from Student's t distribution,
    evaluated on the one aggregated row per area.
    """
    from wattwise.functions.stats import two_sided_p_value

    fit = _ols(hourly, ["area_code"])
    p = F.when(
        F.col("t_stat").isNotNull(),
        two_sided_p_value(F.col("t_stat"), (F.col("n") - 2).cast("double")),
    )
    return fit.select("area_code", "n", "slope", "t_stat", p.alias("p_value"))


def seasonal_premium(hourly: DataFrame) -> DataFrame:
    """How much higher the mean winter price is than the mean summer price."""
    season = F.col("season")
    means = hourly.groupBy("area_code").agg(
        F.avg(F.when(season == "Winter", _price())).alias("winter_avg_price"),
        F.avg(F.when(season == "Summer", _price())).alias("summer_avg_price"),
    )
    ratio = F.try_divide(F.col("winter_avg_price"), F.col("summer_avg_price"))
    return means.withColumn("premium_pct", (ratio - F.lit(1.0)) * F.lit(100.0))


def price_band_distribution(hourly: DataFrame) -> DataFrame:
    """Hours per fine price band with the band's share of the area's hours."""
    per_band = hourly.groupBy("area_code", "price_band").agg(
        F.count(F.lit(1)).alias("hours"),
        exact_mean(_share(), 2).alias("avg_renewable_share_pct"),
    )
    area_hours = F.sum("hours").over(Window.partitionBy("area_code"))
    return per_band.select(
        "area_code",
        "price_band",
        "hours",
        round_half_up(F.col("hours") / area_hours * F.lit(100.0), 1).alias("pct_of_hours"),
        "avg_renewable_share_pct",
    )


def price_by_trade_position(hourly: DataFrame) -> DataFrame:
    """Price and share by cross-border trade position per area."""
    return hourly.groupBy("area_code", "trade_position").agg(
        F.count(F.lit(1)).alias("hours"),
        exact_mean(_price(), 2).alias("avg_price_eur_mwh"),
        exact_mean(_share(), 2).alias("avg_renewable_share_pct"),
        exact_mean("net_flow_mwh", 2).alias("avg_net_flow_mwh"),
        _negative_hours().alias("negative_price_hours"),
    )


def hour_of_day_profile(hourly: DataFrame) -> DataFrame:
    """Average daily shape by hour of day per area and season."""
    return hourly.groupBy("area_code", "season", "hour").agg(
        F.count(F.lit(1)).alias("hours"),
        exact_mean(_price(), 2).alias("avg_price_eur_mwh"),
        exact_mean(_share(), 2).alias("avg_renewable_share_pct"),
        exact_mean("photovoltaics_mwh", 0).alias("avg_solar_mwh"),
        _negative_hours().alias("negative_price_hours"),
    )


MIX_SOURCES = (
    "biomass_mwh",
    "hydropower_mwh",
    "wind_offshore_mwh",
    "wind_onshore_mwh",
    "photovoltaics_mwh",
    "other_renewable_mwh",
    "total_renewable_mwh",
    "total_generation_mwh",
)


def renewable_mix_monthly(hourly: DataFrame) -> DataFrame:
    """Monthly energy per renewable source and the energy-weighted share."""
    energy = {"_ren": F.col("total_renewable_mwh"), "_tot": F.col("total_generation_mwh")}
    sums = hourly.groupBy("area_code", "year", "month").agg(
        *[exact_sum(c, 2).alias(c) for c in MIX_SOURCES],
        *[F.sum(fixed_point(c)).alias(name) for name, c in energy.items()],
        *[F.sum(c).alias(f"{name}_wide") for name, c in energy.items()],
        F.count_if(fixed_point(energy["_tot"]).isNull() & energy["_tot"].isNotNull()).alias("_beyond"),
    )
    share = F.round(F.try_divide(F.col("_ren") * F.lit(100), F.col("_tot")), 2).cast("double")
    # Values beyond the fixed-point range count as doubles, as in the sums.
    wide = round_half_up(F.try_divide(F.col("_ren_wide") * 100, F.col("_tot_wide")), 2)
    return sums.select(
        "area_code", "year", "month", *MIX_SOURCES, F.when(F.col("_beyond") > 0, wide).otherwise(share).alias("renewable_share_pct")
    )


def market_value_monthly(hourly: DataFrame) -> DataFrame:
    """Monthly market value of all and of renewable generation (kEUR)."""
    return hourly.groupBy("area_code", "year", "month").agg(
        F.count(F.lit(1)).alias("hours"),
        exact_sum("market_value_keur", 2).alias("market_value_keur"),
        exact_sum("renewable_market_value_keur", 2).alias("renewable_market_value_keur"),
        exact_mean(_price(), 2).alias("avg_price_eur_mwh"),
    )


def approx_price_quantiles(hourly: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th price percentiles per area and bucket.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks, so no group is ever sorted in one place.  With the default
    accuracy the rank error is at most 1/accuracy of the group size.
    """
    q = F.percentile_approx(_price(), [0.05, 0.5, 0.95], accuracy)
    return (
        hourly.groupBy("area_code", "renewable_share_bucket")
        .agg(F.count(F.lit(1)).alias("hours"), q.alias("_q"))
        .select(
            "area_code",
            "renewable_share_bucket",
            "hours",
            F.col("_q")[0].alias("p05_price"),
            F.col("_q")[1].alias("p50_price"),
            F.col("_q")[2].alias("p95_price"),
        )
    )


def negative_price_runs(hourly: DataFrame) -> DataFrame:
    """Maximal stretches of consecutive negative-price hours per area.

    Gaps-and-islands: an hour's run id is its epoch hour minus its rank
    among the area's negative hours, so consecutive hours share an id.  The
    rank needs one ordered pass per area over its distinct negative hours,
    a group bounded by the calendar (at most 8,784 hours per year of span)
    rather than by data volume; the runs are then a plain aggregate.
    """
    neg_hours = (
        hourly.filter(_price() < 0)
        .groupBy("area_code", "interval_start_utc")
        .agg(F.min(_price()).alias("low"))
    )
    epoch_hour = F.floor(F.unix_seconds(F.col("interval_start_utc")) / F.lit(3600)).cast("bigint")
    rank = F.row_number().over(Window.partitionBy("area_code").orderBy("interval_start_utc"))
    tagged = neg_hours.withColumn("_island", epoch_hour - rank)
    return tagged.groupBy("area_code", "_island").agg(
        F.min("interval_start_utc").alias("run_start"),
        F.max("interval_start_utc").alias("run_end"),
        F.count(F.lit(1)).alias("hours"),
        round_half_up(F.min("low"), 2).alias("min_price_eur_mwh"),
    ).drop("_island")


def daily_trade_balance(hourly: DataFrame) -> DataFrame:
    """Daily exported, imported and net energy, and hours without flow data."""
    tp = F.col("trade_position")
    return hourly.groupBy("area_code", "date").agg(
        F.count(F.lit(1)).alias("hours"),
        exact_sum("total_exports_mwh", 2).alias("exports_mwh"),
        exact_sum("total_imports_mwh", 2).alias("imports_mwh"),
        exact_sum("net_flow_mwh", 2).alias("net_flow_mwh"),
        count_where(tp == "Unknown").alias("unknown_hours"),
        count_where(tp == "Net Exporter").alias("exporter_hours"),
    )


def daily_peak_spread(hourly: DataFrame) -> DataFrame:
    """Daily mean peak price minus mean off-peak price per area."""
    peak = F.col("is_peak_hour")
    from wattwise.functions.numeric import fixed_point

    agg = hourly.groupBy("area_code", "date").agg(
        count_where(peak).alias("peak_hours"),
        count_where(~peak).alias("offpeak_hours"),
        F.avg(fixed_point(F.when(peak, _price()))).alias("_peak"),
        F.avg(fixed_point(F.when(~peak, _price()))).alias("_off"),
    )
    return agg.select(
        "area_code",
        "date",
        "peak_hours",
        "offpeak_hours",
        F.round(F.col("_peak"), 2).cast("double").alias("peak_avg_price"),
        F.round(F.col("_off"), 2).cast("double").alias("offpeak_avg_price"),
        F.round(F.col("_peak") - F.col("_off"), 2).cast("double").alias("spread_eur_mwh"),
    )


def area_overview(hourly: DataFrame) -> DataFrame:
    """One summary row per area of the hourly mart."""
    return hourly.groupBy("area_code").agg(
        F.count(F.lit(1)).alias("hours"),
        F.min("interval_start_utc").alias("first_hour"),
        F.max("interval_start_utc").alias("last_hour"),
        exact_mean(_price(), 2).alias("avg_price_eur_mwh"),
        exact_mean(_share(), 2).alias("avg_renewable_share_pct"),
        _negative_hours().alias("negative_price_hours"),
        count_where(F.col("trade_position") == "Unknown").alias("unknown_flow_hours"),
    )


def flow_coverage(fact: DataFrame) -> DataFrame:
    """Per area: fact rows, rows without flow data and their percentage."""
    agg = fact.groupBy("area_code").agg(
        F.count(F.lit(1)).alias("total_rows"),
        count_where(F.col("trade_position") == "Unknown").alias("unknown_rows"),
    )
    return agg.withColumn(
        "unknown_pct",
        round_half_up(F.col("unknown_rows") / F.col("total_rows") * F.lit(100.0), 1),
    )


def net_flow_by_neighbor_month(hourly_flows: DataFrame) -> DataFrame:
    """Monthly exports, imports and net flow per area and neighbour."""
    t = F.col("hour_utc")
    agg = hourly_flows.groupBy(
        "area_code", "neighbor", F.year(t).cast("bigint").alias("year"), F.month(t).cast("bigint").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("total_exports_mwh").alias("exports_mwh"),
        F.sum("total_imports_mwh").alias("imports_mwh"),
    )
    return agg.withColumn("net_flow_mwh", F.col("exports_mwh") - F.col("imports_mwh"))


def top_neighbors_by_flow(avg_flows: DataFrame, k: int = 3) -> DataFrame:
    """The k known neighbours with the largest absolute mean net flow per area."""
    w = Window.partitionBy("area_code").orderBy(
        F.abs(F.col("avg_net_flow_mwh")).desc(), F.col("neighbor").asc()
    )
    return (
        avg_flows.withColumn("flow_rank", F.row_number().over(w))
        .filter(F.col("flow_rank") <= k)
        .select("area_code", "flow_rank", "neighbor", "zone_name", "avg_net_flow_mwh")
    )


def neighbour_price_spread_monthly(prices: DataFrame) -> DataFrame:
    """Monthly mean and largest spread of own price against neighbours' average.

    Cleaning drops columns that hold placeholders only; hours then have no spread.
    """
    prices = with_columns_of(prices, ["market_area_eur_mwh", "avg_neighbours_eur_mwh"])
    own, nb = F.col("market_area_eur_mwh"), F.col("avg_neighbours_eur_mwh")
    t = F.col("interval_start_utc")
    both = prices.filter(own.isNotNull() & nb.isNotNull()).select(
        "area_code",
        F.year(t).cast("bigint").alias("year"),
        F.month(t).cast("bigint").alias("month"),
        (own - nb).alias("spread"),
    )
    months = prices.select(
        "area_code",
        F.year(t).cast("bigint").alias("year"),
        F.month(t).cast("bigint").alias("month"),
    ).filter(F.col("year").isNotNull()).distinct()
    agg = both.groupBy("area_code", "year", "month").agg(
        F.count(F.lit(1)).alias("hours"),
        exact_mean("spread", 2).alias("avg_spread_eur_mwh"),
        round_half_up(F.max(F.abs(F.col("spread"))), 2).alias("max_abs_spread_eur_mwh"),
    )
    return months.join(agg, ["area_code", "year", "month"], "left").select(
        "area_code",
        "year",
        "month",
        F.coalesce(F.col("hours"), F.lit(0)).cast("bigint").alias("hours"),
        "avg_spread_eur_mwh",
        "max_abs_spread_eur_mwh",
    )
