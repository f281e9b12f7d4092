"""Number parsing and rounding helpers, with property checks."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wattwise.functions.numeric import (
    exact_mean,
    exact_sum,
    parse_measure,
    round_half_even,
    round_half_up,
)


def test_parse_measure_cases(spark):
    cells = ["4,000.25", "-", "", None, "n/e", "NaN", "1d", "-12.5", "1e3", ".5", "5.", " 7", "1,5", "inf"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r.v for r in df.select(parse_measure(F.col("c")).alias("v")).collect()]
    # commas are always thousands separators, so '1,5' reads as 15
    assert got == [4000.25, None, None, None, None, None, None, -12.5, 1000.0, 0.5, 5.0, None, 15.0, None]


def test_rounding_modes(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.125,), (1.005,), (3.125,)], "x double")
    rows = df.select(
        round_half_up(F.col("x"), 0).alias("r0"),
        round_half_up(F.col("x"), 2).alias("r2"),
        round_half_even(F.col("x"), 2).alias("e2"),
    ).collect()
    assert [r.r0 for r in rows] == [3.0, -3.0, 0.0, 1.0, 3.0]
    # x * 100 is evaluated in double precision first: 1.005 * 100 = 100.49999...
    assert [r.r2 for r in rows] == [2.5, -2.5, 0.13, 1.0, 3.13]
    assert [r.e2 for r in rows] == [2.5, -2.5, 0.12, 1.0, 3.12]


def test_out_of_range_values_fall_back(spark):
    df = spark.createDataFrame([("a", 1e300), ("a", 1.0), ("b", None)], "k string, v double")
    got = {r.k: (r.s, r.m) for r in df.groupBy("k").agg(exact_sum("v", 2).alias("s"), exact_mean("v", 2).alias("m")).collect()}
    assert got == {"a": (1e300, 5e299), "b": (None, None)}


hundredths = st.lists(st.integers(min_value=-10_000_000, max_value=10_000_000), min_size=1, max_size=60)


@settings(max_examples=25, deadline=None)
@given(values=hundredths, parts=st.integers(min_value=1, max_value=7))
def test_rounded_aggregates_are_exact_and_partition_free(spark, values, parts):
    df = spark.createDataFrame([(v / 100,) for v in values], "x double")
    expected_sum = float(Decimal(sum(values)) / 100)
    mean = Decimal(sum(values)) / Decimal(len(values)) / 100
    expected_mean = float(mean.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    for frame in (df.coalesce(1), df.repartition(parts)):
        row = frame.agg(exact_sum("x", 2).alias("s"), exact_mean("x", 2).alias("m")).first()
        assert row.s == expected_sum
        assert row.m == expected_mean


def test_t_distribution_tail():
    from wattwise.functions.stats import t_two_sided_p

    # textbook values: t(10) = 2.0, the 97.5 % quantiles of t(1) and of the normal
    assert abs(t_two_sided_p(2.0, 10) - 0.0733880347) < 1e-8
    assert abs(t_two_sided_p(12.706204736, 1) - 0.05) < 1e-8
    assert abs(t_two_sided_p(1.959963985, 1e7) - 0.05) < 1e-6
    assert t_two_sided_p(0.0, 5) == 1.0


def test_regression_significance(spark, sf001):
    from wattwise.plans import queries

    (row,) = queries.regression_significance(spark, sf001).collect()
    (fit,) = queries.merit_order_regression(spark, sf001).collect()
    assert (row.n, row.slope, row.t_stat) == (fit.n, fit.slope, fit.t_stat)
    assert 0.0 <= row.p_value < 1e-4


def test_thousands_commas_are_removed_without_a_pattern(spark, capsys):
    spark.createDataFrame([], "c string").select(parse_measure("c")).explain()
    plan = capsys.readouterr().out
    assert "replace(c" in plan and "regexp_replace" not in plan
