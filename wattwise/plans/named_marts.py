"""Marts that later sessions find by name.

A mart's files are stored once per state of the landed tables.  Publishing writes one
new list of table names and folders, and all names turn to the new files together; a
run that stops before leaves the old ones.  Sessions with a metastore find the names as
catalog tables.  For others ``open_table`` enters them into the session's catalog first;
nothing is built.  Replaced files stay for those who still read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.functions.numeric import count_where
from wattwise.operators import quality
from wattwise.operators.diagnostics import union_all
from wattwise.plans.layers import MarketLayers, in_parallel
from wattwise.session import work_dir
from wattwise.sources import sinks
from wattwise.sources.tables import matching_paths

MARK = "wattwise.mart"
HOURLY, DAILY, PROFILE = "hourly_mart", "daily_mart", "profile_mart"
CHECKED = "checked_hourly_mart"


def published(spark: SparkSession) -> dict[str, str]:
    """The folder of each published table."""
    versions = [path.split("/")[-2] for path in matching_paths(spark, f"{work_dir(spark, 'names')}/version=*/_SUCCESS")]
    if not versions:
        return {}
    latest = max(versions, key=lambda version: int(version.partition("=")[2]))
    rows = spark.read.schema("name string, folder string").json(work_dir(spark, "names", latest))
    return {row.name: row.folder for row in rows.collect()}


def publish(spark: SparkSession, folders: dict[str, str]) -> None:
    """Turn the given names to new folders, all at once; nothing happens if they are there already."""
    known = published(spark)
    if folders.items() <= known.items():
        return
    taken = [int(path.rpartition("=")[2]) for path in matching_paths(spark, f"{work_dir(spark, 'names')}/version=*")]
    names = spark.createDataFrame(list((known | folders).items()), "name string, folder string")
    names.coalesce(1).write.json(work_dir(spark, "names", f"version={max(taken, default=0) + 1}"))
    for name in folders:
        open_table(spark, name)


def open_table(spark: SparkSession, name: str) -> DataFrame:
    """The published table of that name, also entered into the session's catalog.

    A catalog table of the same name that was not published here is left alone.
    """
    folder = published(spark)[name]
    table = f"{spark.catalog.currentDatabase()}.{name}"
    place = folder.replace("'", "\\'")
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{place}' TBLPROPERTIES ('{MARK}' = '{place}')")
    marks = {row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    if MARK not in marks:
        raise ValueError(f"the catalog already has another table {table}")
    if marks[MARK] != folder:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{place}'")
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{MARK}' = '{place}')")
        spark.catalog.refreshTable(table)
    return spark.table(table)


def publish_marts(layers: MarketLayers) -> None:
    """Publish the three marts; they are built only if the landed tables have changed."""
    folders = {name: layers.path(name) for name in (HOURLY, DAILY, PROFILE)}
    if not folders.items() <= published(layers.spark).items():
        layers.build()
        publish(layers.spark, folders)


def mart_overview(spark: SparkSession) -> DataFrame:
    """Rows, hours and negative-price hours per published mart and area."""
    rows = F.count(F.lit(1))
    hours = {HOURLY: (rows, count_where(F.col("price_eur_mwh") < 0))}
    summed = (F.sum("hour_count"), F.sum("negative_price_hours"))
    return union_all(
        [
            open_table(spark, name)
            .groupBy(F.lit(name).alias("mart"), "area_code")
            .agg(
                rows.alias("row_count"),
                hours.get(name, summed)[0].alias("hours"),
                hours.get(name, summed)[1].alias("negative_price_hours"),
            )
            for name in (HOURLY, DAILY, PROFILE)
        ]
    )


# ------------------------------------------------------- tests before publishing


def publish_checked_mart(layers: MarketLayers) -> DataFrame:
    """Publish the hourly mart without the rows that fail its declared tests.

    The candidate is tested where no reader looks.  Failing rows are stored beside it
    with all their reasons.  The rest is tested again and only then published.  Returns
    per area and date how many rows were checked, published and set aside, and why.
    """

    def build(path: str) -> None:
        sinks.write_parquet(quality.with_reasons(layers.hourly_mart(), HOURLY), f"{path}/tested")
        tested = layers.spark.read.parquet(f"{path}/tested")
        good = F.size("reasons") == 0
        in_parallel(
            lambda: sinks.write_parquet(tested.filter(~good), f"{path}/set_aside"),
            lambda: sinks.write_sorted_parquet(
                tested.filter(good).drop("reasons"), f"{path}/published", ["area_code", "interval_start_utc"]
            ),
        )
        failed = quality.data_tests({HOURLY: layers.spark.read.parquet(f"{path}/published")}).filter("not passed")
        if not failed.isEmpty():
            raise ValueError(f"tests fail on the rows to publish: {failed.collect()}")
        counts = tested.groupBy("area_code", "date").agg(
            F.count(F.lit(1)).alias("checked_rows"),
            count_where(good).alias("published_rows"),
            count_where(~good).alias("set_aside_rows"),
            *[count_where(F.array_contains("reasons", r)).alias(f"{r}_rows") for r in quality.REASONS],
        )
        counts.write.mode("append").parquet(path)

    path = layers._ensure(CHECKED, build)
    publish(layers.spark, {CHECKED: f"{path}/published"})
    return layers.spark.read.parquet(f"{path}/*.parquet")
