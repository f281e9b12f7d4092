"""Marts stored under names, and tests that run before publishing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from wattwise.operators import quality
from wattwise.plans import named_marts, queries
from wattwise.plans.layers import layers_for
from wattwise.sources.tables import PRICE_EXPORTS, read_table


def test_later_sessions_find_the_marts_by_name(spark, sf0001, sf001):
    for tables in (sf0001, sf001, sf0001):  # other tables replace the stored marts
        rows = {(r.mart, r.area_code): (r.row_count, r.hours, r.negative_price_hours) for r in queries.stored_mart_overview(spark, tables).collect()}
        mart = queries.hourly_mart(spark, tables)
        for area, hours, negative in mart.groupBy("area_code").agg(F.count("*"), F.count_if(F.col("price_eur_mwh") < 0)).collect():
            assert rows["hourly_mart", area] == (hours, hours, negative)
            assert rows["daily_mart", area][1:] == rows["profile_mart", area][1:] == (hours, negative)
    later = spark.newSession()
    name = f"{spark.catalog.currentDatabase()}.hourly_mart"
    assert later.table(name).count() == mart.count()
    # a session whose catalog does not know the names, as without a metastore
    spark.sql(f"DROP TABLE {name}")
    assert_same_rows(spark_rows(named_marts.open_table(later, "hourly_mart")), spark_rows(mart))


def test_unchanged_tables_publish_nothing_and_foreign_tables_stay(spark, sf0001):
    queries.stored_mart_overview(spark, sf0001)
    before = named_marts.published(spark)
    queries.stored_mart_overview(spark, sf0001)
    assert named_marts.published(spark) == before
    spark.range(3).write.mode("overwrite").saveAsTable("somebody_elses")
    with pytest.raises(ValueError):
        named_marts.publish(spark, {"somebody_elses": before["daily_mart"]})
    assert spark.table("somebody_elses").count() == 3


def test_failing_rows_never_reach_readers(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.1")
    mart = queries.hourly_mart(spark, tables).toPandas()
    found = queries.publish_checked_mart(spark, tables)
    null = mart[["interval_start_utc", "price_eur_mwh", "renewable_share_pct", "price_band"]].isna().any(axis=1)
    repeated = mart.duplicated(["area_code", "interval_start_utc"], keep=False)
    assert null.any() or repeated.any()
    want = mart.assign(null=null, repeated=repeated, bad=null | repeated).groupby(["area_code", "date"])[["null", "repeated", "bad"]]
    want = want.agg(["sum", "size"])
    assert found.count() == len(want)
    for r in found.collect():
        own = want.loc[r.area_code, r.date]
        assert (r.checked_rows, r.set_aside_rows) == (own["bad"]["size"], own["bad"]["sum"])
        assert (r.published_rows, r.null_rows, r.unaccepted_rows, r.repeated_rows) == (
            own["bad"]["size"] - own["bad"]["sum"], own["null"]["sum"], 0, own["repeated"]["sum"]
        )
    published = named_marts.open_table(spark, named_marts.CHECKED)
    assert published.columns == list(mart.columns)
    assert quality.data_tests({"hourly_mart": published}).filter("not passed").isEmpty()
    assert published.count() == (~(null | repeated)).sum()
    aside = spark.read.parquet(f"{layers_for(spark, tables).path(named_marts.CHECKED)}/set_aside")
    assert aside.count() == (null | repeated).sum() and aside.filter("size(reasons) = 0").isEmpty()


def test_reasons_of_a_made_up_mart(spark):
    rows = [("A", 1, 1.0, 1.0, "Low"), ("A", 1, 1.0, 1.0, "Low"), ("B", 1, None, 1.0, "odd"), ("B", None, 1.0, 1.0, None)]
    df = spark.createDataFrame(rows, "area_code string, interval_start_utc int, price_eur_mwh double, renewable_share_pct double, price_band string")
    found = [tuple(r.reasons) for r in quality.with_reasons(df, "hourly_mart").orderBy("area_code", "interval_start_utc").collect()]
    assert [r[-1] for r in found[:2]] == ["repeated"] * 2
    assert found[2:] == [("null",), ("null", "unaccepted")]


def test_landed_price_rows_replace_only_market_layers(spark, sf0001):
    layers = layers_for(spark, sf0001)
    states = layers.states | {PRICE_EXPORTS: "changed"}
    old = {name: layers.path(name) for name in ("clean_generation", "flows_hourly", "hourly_mart")}
    changed = type(layers)(spark, sf0001)
    changed.states = states
    assert changed.path("clean_generation") == old["clean_generation"] and changed.path("flows_hourly") == old["flows_hourly"]
    assert changed.path("hourly_mart") != old["hourly_mart"]
    assert read_table(spark, sf0001, PRICE_EXPORTS).count() > 0
