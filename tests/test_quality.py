"""Data-quality checks on clean data and with planted faults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wattwise.functions import labels as L
from wattwise.operators import quality
from wattwise.plans import queries


def test_suite_has_21_tests(spark, sf001):
    rows = queries.mart_data_tests(spark, sf001).collect()
    assert len(rows) == 21
    by_test = {}
    for r in rows:
        by_test.setdefault(r.test, 0)
        by_test[r.test] += 1
        assert r.passed == (r.failures == 0)
    assert by_test == {"not_null": 15, "unique": 3, "accepted_values": 3}


def test_suite_catches_planted_faults(spark, sf001):
    hourly = queries.hourly_mart(spark, sf001)
    first = hourly.limit(3)
    faulty = hourly.unionByName(
        first.withColumn("price_band", F.lit("Bogus")).withColumn("renewable_share_pct", F.lit(None).cast("double"))
    )
    daily = queries.daily_summary(spark, sf001)
    result = {
        (r.relation, r.test, r.column_name): r.failures
        for r in quality.data_tests({"hourly_mart": faulty, "daily_summary": daily}).collect()
    }
    assert result[("hourly_mart", "accepted_values", "price_band")] == 3
    assert result[("hourly_mart", "not_null", "renewable_share_pct")] >= 3
    assert result[("hourly_mart", "unique", "interval_start_utc")] >= 3
    assert result[("daily_summary", "unique", "date")] == 0


def test_duplicate_keys_text(spark):
    t = dt.datetime(2024, 10, 27, 2)
    df = spark.createDataFrame(
        [("A", t), ("A", t), ("B", t), ("A", None), ("A", None)],
        "area_code string, interval_start_utc timestamp",
    )
    rows = quality.duplicate_keys(df, "interval_start_utc", "x").collect()
    assert [(r.area_code, r.key_value, r.n) for r in rows] == [("A", "2024-10-27 02:00:00", 2)]


def test_null_profile_lists_only_columns_with_nulls(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, None, None)], "a int, b string, c string")
    got = {(r.column_name, r.null_count) for r in quality.null_profile(df, "t").collect()}
    assert got == {("b", 2), ("c", 1)}


def test_accepted_labels_cover_mart(spark, sf001):
    seasons = {r.season for r in queries.staging_hours(spark, sf001).select("season").distinct().collect()}
    assert seasons <= set(L.SEASONS)


def test_standalone_checks(spark):
    df = spark.createDataFrame(
        [("Winter", 1.0), ("Monsoon", None), (None, 2.0), ("Monsoon", 3.0)], "season string, price double"
    )
    nn = {(r.column_name, r.failures) for r in quality.not_null_failures(df, ["season", "price"]).collect()}
    assert nn == {("season", 1), ("price", 1)}
    bad = [(r.value, r.n) for r in quality.accepted_values_failures(df, "season", L.SEASONS).collect()]
    assert bad == [("Monsoon", 2)]
