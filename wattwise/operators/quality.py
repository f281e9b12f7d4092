"""Data-quality checks.  Each returns findings as a DataFrame; callers decide
whether a finding fails a run.

* ``null_profile`` -- NULL count per column, only columns that have any.
* ``not_null_failures`` -- rows where a column is NULL.
* ``duplicate_keys`` -- non-NULL key values seen more than once within an area.
* ``accepted_values_failures`` -- rows whose non-NULL value is outside a list.
* ``data_tests`` -- the declared test suite over staging and the marts,
  every test run even when others fail.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattwise.functions import labels as L
from wattwise.functions.numeric import count_where


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, null_count) for columns with any NULL.

    One aggregate pass over the table, then an unpivot of the single row.
    """
    cols = df.columns
    counts = df.agg(*[count_where(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_count"))
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("s")
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        F.col("s.column_name").alias("column_name"),
        F.col("s.null_count").cast("bigint").alias("null_count"),
    ).filter(F.col("null_count") > 0)


def duplicate_keys(df: DataFrame, key: str, relation: str) -> DataFrame:
    """(relation, area_code, key_value, n) for keys seen more than once per area."""
    k = F.col(key)
    pattern = "yyyy-MM-dd" if dict(df.dtypes)[key] == "date" else "yyyy-MM-dd HH:mm:ss"
    return (
        df.filter(k.isNotNull())
        .groupBy("area_code", k.alias("_key"))
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select(
            F.lit(relation).alias("relation"),
            "area_code",
            F.date_format("_key", pattern).alias("key_value"),
            F.col("n").cast("bigint").alias("n"),
        )
    )


def not_null_failures(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, failures): rows where each column is NULL, one pass."""
    counts = df.agg(*[count_where(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").cast("bigint").alias("failures"))
        for i, c in enumerate(columns)
    ]
    return counts.select(F.inline(F.array(*rows)))


def accepted_values_failures(df: DataFrame, column: str, values) -> DataFrame:
    """(value, n) for each non-NULL value outside `values`; NULL passes."""
    c = F.col(column)
    return (
        df.filter(c.isNotNull() & ~c.isin(*values))
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _suite_row(relation: str, test: str, column: str, failures) -> F.Column:
    return F.struct(
        F.lit(relation).alias("relation"),
        F.lit(test).alias("test"),
        F.lit(column).alias("column_name"),
        failures.cast("bigint").alias("failures"),
    )


# Declared tests per relation.
NOT_NULL_TESTS = {
    "staging_hours": [
        "interval_start_utc",
        "price_eur_mwh",
        "total_renewable_mwh",
        "total_generation_mwh",
        "renewable_share_pct",
        "season",
    ],
    "hourly_mart": ["interval_start_utc", "price_eur_mwh", "renewable_share_pct", "price_band"],
    "daily_summary": ["date", "avg_renewable_share_pct", "avg_price_eur_mwh"],
    "share_price_profile": ["renewable_share_bucket", "avg_price_eur_mwh"],
}
UNIQUE_TESTS = {
    "staging_hours": "interval_start_utc",
    "hourly_mart": "interval_start_utc",
    "daily_summary": "date",
}
ACCEPTED_VALUES_TESTS = {
    "staging_hours": [("season", L.SEASONS), ("spark_price_band", L.COARSE_BANDS)],
    "hourly_mart": [("price_band", L.FINE_BANDS)],
}


REASONS = ("null", "unaccepted", "repeated")


def with_reasons(df: DataFrame, relation: str) -> DataFrame:
    """`df` with `reasons`: which kinds of declared tests each row fails.

    All rows of a repeated key fail, equal ones too.
    """
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in NOT_NULL_TESTS[relation]])
    outside = reduce(
        lambda a, b: a | b, [F.col(c).isNotNull() & ~F.col(c).isin(*values) for c, values in ACCEPTED_VALUES_TESTS[relation]]
    )
    key = F.col(UNIQUE_TESTS[relation])
    repeated = key.isNotNull() & (F.count(F.lit(1)).over(Window.partitionBy("area_code", key)) > 1)
    found = [F.when(test, F.lit(reason)) for test, reason in zip((missing, outside, repeated), REASONS, strict=True)]
    return df.withColumn("reasons", F.array_compact(F.array(*found)))


def _relation_tests(df: DataFrame, relation: str) -> DataFrame:
    """All declared tests of one relation in a single pass (plus one for unique)."""
    rows = []
    for c in NOT_NULL_TESTS.get(relation, []):
        rows.append(_suite_row(relation, "not_null", c, count_where(F.col(c).isNull())))
    for c, values in ACCEPTED_VALUES_TESTS.get(relation, []):
        bad = F.col(c).isNotNull() & ~F.col(c).isin(*values)
        rows.append(_suite_row(relation, "accepted_values", c, count_where(bad)))
    parts = []
    if rows:
        parts.append(df.agg(F.array(*rows).alias("r")).select(F.inline("r")))
    key = UNIQUE_TESTS.get(relation)
    if key is not None:
        dup = (
            df.filter(F.col(key).isNotNull())
            .groupBy("area_code", key)
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(count_where(F.col("n") > 1).alias("f"))
        )
        parts.append(dup.select(_suite_row(relation, "unique", key, F.col("f")).alias("s")).select("s.*"))
    return reduce(DataFrame.unionByName, parts)


def data_tests(relations: dict[str, DataFrame]) -> DataFrame:
    """The declared suite: (relation, test, column_name, failures, passed)."""
    parts = [_relation_tests(df, name) for name, df in relations.items()]
    suite = reduce(DataFrame.unionByName, parts)
    return suite.withColumn("passed", F.col("failures") == 0)
