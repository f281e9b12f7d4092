"""Market fact, labels and the full hourly mart against independent references."""

from __future__ import annotations

import datetime as dt

import pytest
from wattwise.operators import market, reports
from wattwise.plans import queries


def test_fact_join_semantics(spark):
    # made-up hours: a repeated local hour, a floor price and a NULL price
    t0, t1, t2 = (dt.datetime(2024, 10, 27, h) for h in (1, 2, 3))
    gen = spark.createDataFrame(
        [("A", t, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 6.0, 12.0, 50.0) for t in (t0, t1, t1, t2)],
        "area_code string, interval_start_utc timestamp, biomass_mwh double, hydropower_mwh double, "
        "wind_offshore_mwh double, wind_onshore_mwh double, photovoltaics_mwh double, other_renewable_mwh double, "
        "total_renewable_mwh double, total_generation_mwh double, renewable_share_pct double",
    )
    prices = spark.createDataFrame(
        [("A", t0, -500.0), ("A", t1, 10.0), ("A", t1, 20.0), ("A", t2, None)],
        "area_code string, interval_start_utc timestamp, market_area_eur_mwh double",
    )
    flows_total = spark.createDataFrame(
        [("A", t1, 5.0, 5.0, 0.0)],
        "area_code string, hour_utc timestamp, total_exports_mwh double, total_imports_mwh double, net_flow_mwh double",
    )
    rows = market.market_fact(gen, prices, flows_total).collect()
    # the repeated hour joins 2 x 2; the floor price and the NULL price go
    assert len(rows) == 4
    assert {r.trade_position for r in rows} == {"Balanced"}
    assert sorted(r.price_eur_mwh for r in rows) == [10.0, 10.0, 20.0, 20.0]


def test_labels_and_peak(spark):
    fri, sat = dt.datetime(2024, 6, 7), dt.datetime(2024, 6, 8)
    cases = [(fri, 7), (fri, 8), (fri, 19), (fri, 20), (sat, 12)]
    df = spark.createDataFrame(
        [(c[0].replace(hour=c[1]), p, s) for c, p, s in zip(cases, [-0.01, 0.0, 50.0, 100.0, 200.0], [None, 24.99, 25.0, 75.0, 50.0])],
        "interval_start_utc timestamp, price_eur_mwh double, renewable_share_pct double",
    )
    parts = market.calendar_parts()
    from pyspark.sql import functions as F

    from wattwise.functions import labels as L

    out = df.withColumns(parts).select(
        L.peak_hour(F.col("is_weekend"), F.col("hour")).alias("peak"),
        L.fine_price_band(F.col("price_eur_mwh")).alias("band"),
        L.share_bucket(F.col("renewable_share_pct")).alias("bucket"),
        L.coarse_price_band(F.col("price_eur_mwh")).alias("coarse"),
    ).collect()
    assert [r.peak for r in out] == [False, True, True, False, False]
    assert [r.band for r in out] == list(L.FINE_BANDS)
    assert [r.coarse for r in out] == ["Negative", "Low", "Medium", "High", "High"]
    assert [r.bucket[0] for r in out] == ["4", "1", "2", "4", "3"]


def test_single_row_group_has_null_stddev(spark):
    df = spark.createDataFrame(
        [("A", "Summer", True, 10.0, 50.0)],
        "area_code string, season string, is_peak_hour boolean, price_eur_mwh double, renewable_share_pct double",
    )
    (row,) = reports.peak_offpeak_by_season(df).collect()
    assert row.price_stddev is None and row.hour_count == 1


def test_fact_month_slice_prunes(spark, sf001, capsys):
    whole = queries.market_fact_build(spark, sf001)
    months = sorted({(r.year, r.month) for r in whole.select("year", "month").distinct().collect()})
    first = last = months[1]
    part = queries.fact_month_slice(spark, sf001, first, last)
    assert part.columns == whole.columns
    assert part.count() == whole.filter((whole.year == first[0]) & (whole.month == first[1])).count()
    capsys.readouterr()
    part.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(year" in plan
    assert queries.fact_month_slice(spark, sf001, (2000, 1), (1999, 12)).count() == 0


def test_daily_hours_add_up(spark, sf001):
    hourly = queries.hourly_mart(spark, sf001).count()
    daily = queries.daily_summary(spark, sf001).agg({"hour_count": "sum"}).first()[0]
    assert hourly == daily
