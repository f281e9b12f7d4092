"""Reference SQL (DuckDB dialect) for the reports that need no XML parsing.

Each constant is a complete statement over the landed tables registered as
views under their table names (``generation_exports``, ``price_exports``,
...).  The statements restate each report's definition independently of the
Spark code: numbers are parsed with a regular expression, and rounded means
and sums of hundredth-exact values are computed in integer hundredths with
explicit half-away-from-zero rounding.  The tests run both and compare.

Reports that read flow documents (trade positions, net flows, coverage) have
no statement here; their tests use a document-by-document parser instead.
"""

from __future__ import annotations

GENERATION_MEASURES = (
    "biomass_mwh",
    "hydropower_mwh",
    "wind_offshore_mwh",
    "wind_onshore_mwh",
    "photovoltaics_mwh",
    "other_renewable_mwh",
    "nuclear_mwh",
    "lignite_mwh",
    "hard_coal_mwh",
    "fossil_gas_mwh",
    "hydro_pumped_storage_mwh",
    "other_conventional_mwh",
)
PRICE_MEASURES = (
    "market_area_eur_mwh",
    "avg_neighbours_eur_mwh",
    "coupled_north_eur_mwh",
    "coupled_south_eur_mwh",
    "interim_zone_eur_mwh",
)
RENEWABLE = GENERATION_MEASURES[:6]
CONVENTIONAL = ("lignite_mwh", "hard_coal_mwh", "fossil_gas_mwh", "nuclear_mwh", "other_conventional_mwh")
SUFFIX = "_calculated_resolutions"
TIME_FORMAT = "%b %d, %Y %I:%M %p"
NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def _num(raw: str) -> str:
    text = f"replace({raw}, ',', '')"
    return f"CASE WHEN regexp_full_match({text}, '{NUMBER}') THEN CAST({text} AS DOUBLE) END"


def _total(cols) -> str:
    any_value = f"coalesce({', '.join(cols)})"
    summed = " + ".join(f"coalesce({c}, 0)" for c in cols)
    return f"CASE WHEN {any_value} IS NOT NULL THEN {summed} END"


def r(x: str, n: int) -> str:
    """rN of one double value: x * 10^N rounded half away from zero."""
    k = 10**n
    return f"(round(({x}) * {k}) / {k} + 0.0)"


def mean_h(x: str, n: int) -> str:
    """rN of the mean of hundredth-exact values, in integer arithmetic."""
    s = f"sum(CAST(round(({x}) * 100) AS HUGEINT))"
    d = f"(count({x}) * {10 ** (2 - n)})"
    q = f"((2 * abs({s}) + {d}) // (2 * {d}))"
    return f"(CASE WHEN count({x}) > 0 THEN sign({s}) * {q} / {10**n} + 0.0 END)"


def sum_h(x: str) -> str:
    """r2 of the sum of hundredth-exact values (NULL when all are NULL)."""
    return f"(sum(CAST(round(({x}) * 100) AS HUGEINT)) / 100.0 + 0.0)"


CLEAN_GENERATION_SQL = f"""
WITH raw AS (SELECT DISTINCT * FROM generation_exports),
typed AS (
  SELECT area_code,
         try_strptime(start_date, '{TIME_FORMAT}') AS interval_start_utc,
         {", ".join(f"{_num(m + SUFFIX)} AS {m}" for m in GENERATION_MEASURES)}
  FROM raw
),
totals AS (
  SELECT *, {_total(RENEWABLE)} AS total_renewable_mwh,
            {_total(RENEWABLE + CONVENTIONAL)} AS total_generation_mwh
  FROM typed
)
SELECT *, round_even(total_renewable_mwh / nullif(total_generation_mwh, 0) * 100 * 100, 0) / 100
          AS renewable_share_pct
FROM totals
"""

CLEAN_PRICES_SQL = f"""
SELECT area_code,
       try_strptime(start_date, '{TIME_FORMAT}') AS interval_start_utc,
       {", ".join(f"{_num(m + SUFFIX)} AS {m}" for m in PRICE_MEASURES)}
FROM (SELECT DISTINCT * FROM price_exports)
"""

# Hourly mart rows without the flow columns: generation joined to valid
# prices, calendar, labels, shares and market values.
_MART_CTE = f"""
generation AS ({CLEAN_GENERATION_SQL}),
prices AS ({CLEAN_PRICES_SQL}),
hours AS (
  SELECT g.*, p.market_area_eur_mwh AS price_eur_mwh,
         CAST(g.interval_start_utc AS DATE) AS date,
         CAST(hour(g.interval_start_utc) AS BIGINT) AS hour,
         CAST(year(g.interval_start_utc) AS BIGINT) AS year,
         CAST(month(g.interval_start_utc) AS BIGINT) AS month,
         CAST(dayofweek(g.interval_start_utc) + 1 AS BIGINT) AS day_of_week
  FROM generation g JOIN prices p USING (area_code, interval_start_utc)
  WHERE p.market_area_eur_mwh IS NOT NULL AND p.market_area_eur_mwh > -500
),
mart AS (
  SELECT *,
    day_of_week IN (1, 7) AS is_weekend,
    CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month IN (3, 4, 5) THEN 'Spring'
         WHEN month IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
    {r("wind_offshore_mwh + wind_onshore_mwh", 2)} AS total_wind_mwh,
    {r("(wind_offshore_mwh + wind_onshore_mwh) / nullif(total_generation_mwh, 0) * 100", 2)} AS wind_share_pct,
    {r("photovoltaics_mwh / nullif(total_generation_mwh, 0) * 100", 2)} AS solar_share_pct,
    {r("biomass_mwh / nullif(total_generation_mwh, 0) * 100", 2)} AS biomass_share_pct,
    (day_of_week NOT IN (1, 7)) AND hour BETWEEN 8 AND 19 AS is_peak_hour,
    CASE WHEN price_eur_mwh < 0 THEN 'Negative' WHEN price_eur_mwh < 50 THEN 'Low (0–50)'
         WHEN price_eur_mwh < 100 THEN 'Medium (50–100)' WHEN price_eur_mwh < 200 THEN 'High (100–200)'
         ELSE 'Very High (>200)' END AS price_band,
    CASE WHEN renewable_share_pct < 25 THEN '1 — Low (0–25%)'
         WHEN renewable_share_pct < 50 THEN '2 — Medium-Low (25–50%)'
         WHEN renewable_share_pct < 75 THEN '3 — Medium-High (50–75%)'
         ELSE '4 — High (75–100%)' END AS renewable_share_bucket,
    {r("total_generation_mwh * price_eur_mwh / 1000", 2)} AS market_value_keur,
    {r("total_renewable_mwh * price_eur_mwh / 1000", 2)} AS renewable_market_value_keur
  FROM hours
)"""

_DAILY_CTE = f"""
daily AS (
  SELECT area_code, date, year, month, season, is_weekend,
    {sum_h("total_generation_mwh")} AS daily_generation_mwh,
    {sum_h("total_renewable_mwh")} AS daily_renewable_mwh,
    {sum_h("total_wind_mwh")} AS daily_wind_mwh,
    {sum_h("photovoltaics_mwh")} AS daily_solar_mwh,
    {sum_h("biomass_mwh")} AS daily_biomass_mwh,
    {sum_h("hydropower_mwh")} AS daily_hydro_mwh,
    {mean_h("renewable_share_pct", 2)} AS avg_renewable_share_pct,
    {r("max(renewable_share_pct)", 2)} AS max_renewable_share_pct,
    {r("min(renewable_share_pct)", 2)} AS min_renewable_share_pct,
    {mean_h("price_eur_mwh", 2)} AS avg_price_eur_mwh,
    {r("min(price_eur_mwh)", 2)} AS min_price_eur_mwh,
    {r("max(price_eur_mwh)", 2)} AS max_price_eur_mwh,
    CAST(count_if(price_eur_mwh < 0) AS BIGINT) AS negative_price_hours,
    CAST(count(*) AS BIGINT) AS hour_count
  FROM mart GROUP BY ALL
)"""

MERIT_ORDER_SQL = f"""
WITH {_MART_CTE}
SELECT area_code, renewable_share_bucket, CAST(count(*) AS BIGINT) AS hour_count,
  {mean_h("renewable_share_pct", 1)} AS avg_renewable_pct,
  {mean_h("price_eur_mwh", 2)} AS avg_price_eur_mwh,
  {r("min(price_eur_mwh)", 2)} AS min_price_eur_mwh,
  {r("max(price_eur_mwh)", 2)} AS max_price_eur_mwh,
  CAST(count_if(price_eur_mwh < 0) AS BIGINT) AS negative_price_hours,
  {r("count_if(price_eur_mwh < 0) / count(*) * 100", 1)} AS negative_price_pct
FROM mart GROUP BY ALL ORDER BY area_code, renewable_share_bucket
"""

DAILY_SUMMARY_SQL = f"""
WITH {_MART_CTE}, {_DAILY_CTE}
SELECT * FROM daily ORDER BY area_code, date
"""

SHARE_PRICE_PROFILE_SQL = f"""
WITH {_MART_CTE}
SELECT area_code, renewable_share_bucket, season, is_peak_hour, is_weekend, year,
  CAST(count(*) AS BIGINT) AS hour_count,
  {mean_h("renewable_share_pct", 2)} AS avg_renewable_share_pct,
  {mean_h("wind_share_pct", 2)} AS avg_wind_share_pct,
  {mean_h("solar_share_pct", 2)} AS avg_solar_share_pct,
  {mean_h("total_generation_mwh", 2)} AS avg_total_generation_mwh,
  {mean_h("total_renewable_mwh", 2)} AS avg_renewable_mwh,
  {mean_h("price_eur_mwh", 2)} AS avg_price_eur_mwh,
  {r("min(price_eur_mwh)", 2)} AS min_price_eur_mwh,
  {r("max(price_eur_mwh)", 2)} AS max_price_eur_mwh,
  {r("stddev_samp(price_eur_mwh)", 2)} AS stddev_price_eur_mwh,
  CAST(count_if(price_eur_mwh < 0) AS BIGINT) AS negative_price_hours,
  {r("count_if(price_eur_mwh < 0) / count(*) * 100", 2)} AS negative_price_pct
FROM mart WHERE price_eur_mwh IS NOT NULL GROUP BY ALL
"""

SEASONAL_PATTERNS_SQL = f"""
WITH {_MART_CTE}, {_DAILY_CTE}
SELECT area_code, season,
  {mean_h("avg_renewable_share_pct", 1)} AS avg_renewable_share_pct,
  {mean_h("avg_price_eur_mwh", 2)} AS avg_price_eur_mwh,
  {mean_h("daily_wind_mwh", 0)} AS avg_daily_wind_mwh,
  {mean_h("daily_solar_mwh", 0)} AS avg_daily_solar_mwh,
  CAST(sum(negative_price_hours) AS BIGINT) AS total_negative_price_hours
FROM daily GROUP BY area_code, season
ORDER BY area_code, list_position(['Winter', 'Spring', 'Summer', 'Autumn'], season)
"""

PEAK_OFFPEAK_BY_SEASON_SQL = f"""
WITH {_MART_CTE}
SELECT area_code, season, is_peak_hour, CAST(count(*) AS BIGINT) AS hour_count,
  {mean_h("renewable_share_pct", 1)} AS avg_renewable_pct,
  {mean_h("price_eur_mwh", 2)} AS avg_price_eur_mwh,
  {r("stddev_samp(price_eur_mwh)", 2)} AS price_stddev
FROM mart GROUP BY ALL ORDER BY area_code, season, is_peak_hour
"""


def _top_sql(direction: str) -> str:
    return f"""
WITH {_MART_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY area_code
                               ORDER BY price_eur_mwh {direction}, interval_start_utc) AS k
  FROM mart
)
SELECT area_code, interval_start_utc, season, hour, is_weekend,
  {r("renewable_share_pct", 1)} AS renewable_share_pct,
  {r("total_wind_mwh", 0)} AS wind_mwh,
  {r("photovoltaics_mwh", 0)} AS solar_mwh,
  {r("price_eur_mwh", 2)} AS price_eur_mwh
FROM ranked WHERE k <= 10 ORDER BY area_code, k
"""


CHEAPEST_HOURS_SQL = _top_sql("ASC")
MOST_EXPENSIVE_HOURS_SQL = _top_sql("DESC")

MONTHLY_TREND_SQL = f"""
WITH {_MART_CTE}, {_DAILY_CTE}
SELECT area_code, year, month, CAST(count(*) AS BIGINT) AS days,
  {mean_h("avg_renewable_share_pct", 1)} AS avg_renewable_share_pct,
  {mean_h("avg_price_eur_mwh", 2)} AS avg_price_eur_mwh,
  CAST(sum(negative_price_hours) AS BIGINT) AS negative_price_hours
FROM daily GROUP BY ALL ORDER BY area_code, year, month
"""

SEASONAL_PREMIUM_SQL = f"""
WITH {_MART_CTE},
m AS (
  SELECT area_code,
    avg(CASE WHEN season = 'Winter' THEN price_eur_mwh END) AS winter_avg_price,
    avg(CASE WHEN season = 'Summer' THEN price_eur_mwh END) AS summer_avg_price
  FROM mart GROUP BY ALL
)
SELECT *, (winter_avg_price / nullif(summer_avg_price, 0) - 1) * 100 AS premium_pct FROM m
"""

PRICE_BAND_DISTRIBUTION_SQL = f"""
WITH {_MART_CTE},
b AS (
  SELECT area_code, price_band, CAST(count(*) AS BIGINT) AS hours,
    {mean_h("renewable_share_pct", 2)} AS avg_renewable_share_pct
  FROM mart GROUP BY ALL
)
SELECT area_code, price_band, hours,
  {r("hours / sum(hours) OVER (PARTITION BY area_code) * 100", 1)} AS pct_of_hours,
  avg_renewable_share_pct
FROM b
"""

HOUR_OF_DAY_PROFILE_SQL = f"""
WITH {_MART_CTE}
SELECT area_code, season, hour, CAST(count(*) AS BIGINT) AS hours,
  {mean_h("price_eur_mwh", 2)} AS avg_price_eur_mwh,
  {mean_h("renewable_share_pct", 2)} AS avg_renewable_share_pct,
  {mean_h("photovoltaics_mwh", 0)} AS avg_solar_mwh,
  CAST(count_if(price_eur_mwh < 0) AS BIGINT) AS negative_price_hours
FROM mart GROUP BY ALL
"""

_MIX = (
    "biomass_mwh",
    "hydropower_mwh",
    "wind_offshore_mwh",
    "wind_onshore_mwh",
    "photovoltaics_mwh",
    "other_renewable_mwh",
    "total_renewable_mwh",
    "total_generation_mwh",
)

RENEWABLE_MIX_MONTHLY_SQL = f"""
WITH {_MART_CTE}
SELECT area_code, year, month,
  {", ".join(f"{sum_h(c)} AS {c}" for c in _MIX)},
  CASE WHEN sum(CAST(round(total_generation_mwh * 100) AS HUGEINT)) <> 0 THEN
    sign(sum(CAST(round(total_renewable_mwh * 100) AS HUGEINT)))
    * ((2 * abs(sum(CAST(round(total_renewable_mwh * 100) AS HUGEINT))) * 10000
        + abs(sum(CAST(round(total_generation_mwh * 100) AS HUGEINT))))
       // (2 * abs(sum(CAST(round(total_generation_mwh * 100) AS HUGEINT)))))
    * sign(sum(CAST(round(total_generation_mwh * 100) AS HUGEINT))) / 100 + 0.0
  END AS renewable_share_pct
FROM mart GROUP BY ALL
"""

MARKET_VALUE_MONTHLY_SQL = f"""
WITH {_MART_CTE}
SELECT area_code, year, month, CAST(count(*) AS BIGINT) AS hours,
  {sum_h("market_value_keur")} AS market_value_keur,
  {sum_h("renewable_market_value_keur")} AS renewable_market_value_keur,
  {mean_h("price_eur_mwh", 2)} AS avg_price_eur_mwh
FROM mart GROUP BY ALL
"""

NEGATIVE_PRICE_RUNS_SQL = f"""
WITH {_MART_CTE},
neg AS (
  SELECT area_code, interval_start_utc, min(price_eur_mwh) AS low
  FROM mart WHERE price_eur_mwh < 0 GROUP BY ALL
),
marked AS (
  SELECT *, CASE WHEN lag(interval_start_utc) OVER w = interval_start_utc - INTERVAL 1 HOUR
                 THEN 0 ELSE 1 END AS starts
  FROM neg WINDOW w AS (PARTITION BY area_code ORDER BY interval_start_utc)
),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY area_code ORDER BY interval_start_utc) AS run
  FROM marked
)
SELECT area_code, min(interval_start_utc) AS run_start, max(interval_start_utc) AS run_end,
  CAST(count(*) AS BIGINT) AS hours, {r("min(low)", 2)} AS min_price_eur_mwh
FROM runs GROUP BY area_code, run
"""

DAILY_PEAK_SPREAD_SQL = f"""
WITH {_MART_CTE},
d AS (
  SELECT area_code, date,
    CAST(count_if(is_peak_hour) AS BIGINT) AS peak_hours,
    CAST(count_if(NOT is_peak_hour) AS BIGINT) AS offpeak_hours,
    sum(CASE WHEN is_peak_hour THEN CAST(round(price_eur_mwh * 100) AS HUGEINT) END) AS sp,
    sum(CASE WHEN NOT is_peak_hour THEN CAST(round(price_eur_mwh * 100) AS HUGEINT) END) AS so
  FROM mart GROUP BY ALL
)
SELECT area_code, date, peak_hours, offpeak_hours,
  CASE WHEN peak_hours > 0 THEN sign(sp) * ((2 * abs(sp) + peak_hours) // (2 * peak_hours)) / 100 + 0.0 END
    AS peak_avg_price,
  CASE WHEN offpeak_hours > 0 THEN sign(so) * ((2 * abs(so) + offpeak_hours) // (2 * offpeak_hours)) / 100 + 0.0 END
    AS offpeak_avg_price,
  CASE WHEN peak_hours > 0 AND offpeak_hours > 0 THEN
    sign(sp * offpeak_hours - so * peak_hours)
    * ((2 * abs(sp * offpeak_hours - so * peak_hours) + peak_hours * offpeak_hours)
       // (2 * peak_hours * offpeak_hours)) / 100 + 0.0 END AS spread_eur_mwh
FROM d
"""


def _regression_sql(keys: str) -> str:
    return f"""
WITH {_MART_CTE},
s AS (
  SELECT {keys}, count(*) FILTER (WHERE price_eur_mwh IS NOT NULL AND renewable_share_pct IS NOT NULL) AS n,
    regr_slope(price_eur_mwh, renewable_share_pct) AS b,
    regr_intercept(price_eur_mwh, renewable_share_pct) AS a,
    regr_sxx(price_eur_mwh, renewable_share_pct) AS sxx,
    regr_syy(price_eur_mwh, renewable_share_pct) AS syy,
    regr_sxy(price_eur_mwh, renewable_share_pct) AS sxy
  FROM mart GROUP BY ALL
)
SELECT {keys}, CAST(n AS BIGINT) AS n,
  CASE WHEN n >= 3 AND sxx > 0 THEN b END AS slope,
  CASE WHEN n >= 3 AND sxx > 0 THEN a END AS intercept,
  CASE WHEN n >= 3 AND sxx > 0 AND syy > 0 AND syy - sxy * sxy / sxx > 0
       THEN 1 - (syy - sxy * sxy / sxx) / syy END AS r2,
  CASE WHEN n >= 3 AND sxx > 0 AND syy > 0 AND syy - sxy * sxy / sxx > 0
       THEN b / sqrt((syy - sxy * sxy / sxx) / (n - 2) / sxx) END AS t_stat
FROM s
"""


MERIT_ORDER_REGRESSION_SQL = _regression_sql("area_code")
REGRESSION_BY_SEASON_SQL = _regression_sql("area_code, season")

NEIGHBOUR_PRICE_SPREAD_MONTHLY_SQL = f"""
WITH prices AS ({CLEAN_PRICES_SQL}),
m AS (
  SELECT area_code, CAST(year(interval_start_utc) AS BIGINT) AS year,
         CAST(month(interval_start_utc) AS BIGINT) AS month,
         market_area_eur_mwh - avg_neighbours_eur_mwh AS spread
  FROM prices WHERE interval_start_utc IS NOT NULL
)
SELECT area_code, year, month, CAST(count(spread) AS BIGINT) AS hours,
  {mean_h("spread", 2)} AS avg_spread_eur_mwh,
  {r("max(abs(spread))", 2)} AS max_abs_spread_eur_mwh
FROM m GROUP BY ALL
"""

UNMATCHED_HOURS_SQL = f"""
WITH generation AS ({CLEAN_GENERATION_SQL}), prices AS ({CLEAN_PRICES_SQL}),
g AS (SELECT DISTINCT area_code, interval_start_utc FROM generation),
p AS (SELECT DISTINCT area_code, interval_start_utc FROM prices)
SELECT area_code, interval_start_utc, 'generation_only' AS side FROM (SELECT * FROM g EXCEPT SELECT * FROM p)
UNION ALL
SELECT area_code, interval_start_utc, 'prices_only' AS side FROM (SELECT * FROM p EXCEPT SELECT * FROM g)
"""


def _per_export(template: str) -> str:
    return "\nUNION ALL\n".join(
        template.format(t=t) for t in ("generation_exports", "price_exports")
    )


EXPORT_DAY_COMPLETENESS_SQL = _per_export(
    f"""SELECT '{{t}}' AS table_name, area_code, CAST(ts AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT ts) AS BIGINT) AS distinct_hours,
       CAST(count(*) - count(DISTINCT x) AS BIGINT) AS exact_repeats
FROM (SELECT area_code, try_strptime(start_date, '{TIME_FORMAT}') AS ts, to_json(t) AS x FROM {{t}} t)
GROUP BY ALL"""
)

DUPLICATE_HOURS_REPORT_SQL = _per_export(
    f"""SELECT '{{t}}' AS table_name, area_code,
       try_strptime(start_date, '{TIME_FORMAT}') AS interval_start_utc,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT x) AS BIGINT) AS distinct_rows
FROM (SELECT *, to_json(t) AS x FROM {{t}} t) GROUP BY ALL HAVING count(*) > 1"""
)

# Reports that have a statement here, by report name.
BY_QUERY = {
    "clean_generation_export": CLEAN_GENERATION_SQL,
    "clean_price_export": CLEAN_PRICES_SQL,
    "merit_order": MERIT_ORDER_SQL,
    "daily_summary": DAILY_SUMMARY_SQL,
    "share_price_profile": SHARE_PRICE_PROFILE_SQL,
    "seasonal_patterns": SEASONAL_PATTERNS_SQL,
    "peak_offpeak_by_season": PEAK_OFFPEAK_BY_SEASON_SQL,
    "cheapest_hours": CHEAPEST_HOURS_SQL,
    "most_expensive_hours": MOST_EXPENSIVE_HOURS_SQL,
    "monthly_trend": MONTHLY_TREND_SQL,
    "seasonal_premium": SEASONAL_PREMIUM_SQL,
    "price_band_distribution": PRICE_BAND_DISTRIBUTION_SQL,
    "hour_of_day_profile": HOUR_OF_DAY_PROFILE_SQL,
    "renewable_mix_monthly": RENEWABLE_MIX_MONTHLY_SQL,
    "market_value_monthly": MARKET_VALUE_MONTHLY_SQL,
    "negative_price_runs": NEGATIVE_PRICE_RUNS_SQL,
    "daily_peak_spread": DAILY_PEAK_SPREAD_SQL,
    "merit_order_regression": MERIT_ORDER_REGRESSION_SQL,
    "regression_by_season": REGRESSION_BY_SEASON_SQL,
    "neighbour_price_spread_monthly": NEIGHBOUR_PRICE_SPREAD_MONTHLY_SQL,
    "unmatched_hours": UNMATCHED_HOURS_SQL,
    "export_day_completeness": EXPORT_DAY_COMPLETENESS_SQL,
    "duplicate_hours_report": DUPLICATE_HOURS_REPORT_SQL,
}
