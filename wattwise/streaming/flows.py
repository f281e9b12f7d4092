"""Flow responses as a stream: hourly flows and triage kept current.

Responses land continuously, late ones and re-fetches included.  Both streams
keep, in Spark's state store, what the counting response of every request says
(latest ``received_at``, then highest ``response_id``), with a streaming
``max_by``:

* ``FlowHourlyStream`` keeps the hourly sums of its points, a few dozen numbers,
* ``ResponseTriageStream`` keeps its triage.

Each batch writes the requests it changed under its batch id, so a replayed
batch rewrites its own output, and work per batch is proportional to the
responses that arrived in it.  Readers take the latest entry per request; a
replaced response leaves the totals with its entry.  No response is dropped for
arriving late (there is no watermark).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.operators import flows
from wattwise.session import checkpoint_root, ensure_utc
from wattwise.sources.sinks import use_micros
from wattwise.sources.tables import file_exists

REQUEST_SCHEMA = "area_code string, day date, neighbor string, direction string"


def watch_path(path: str) -> str:
    """A file-stream path for `path`; a single landed file is watched through a
    glob that matches only itself (file sources watch folders or globs)."""
    if path.endswith(".parquet"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def _read_stream(spark: SparkSession, source: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(watch_path(source))


def _state_partitions(spark: SparkSession) -> int:
    """Partition count of stateful operators (fixed by the first run's checkpoint)."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _periods_type() -> str:
    return f"array<struct<{flows.PERIOD_SCHEMA}>>"


def _hourly_points(periods: Column) -> Column:
    """Every point of the parsed Periods as (hour, quantity).

    Same rules as ``flows.flow_points``: Periods without a parsable start
    are skipped, a missing position is 1, an unparsable one drops the point.
    """
    empty_points = F.array().cast("array<struct<position: string, quantity: string>>")

    def period_points(p: Column) -> Column:
        start = F.try_to_timestamp(F.trim(p["timeInterval"]["start"]), F.lit(flows.PERIOD_START_FORMAT))
        step = flows.step_minutes(p["resolution"])
        return F.transform(
            F.coalesce(p["Point"], empty_points),
            lambda pt: F.struct(
                F.date_trunc("hour", flows.point_time(start, flows.parse_position(pt["position"]), step)).alias("hour"),
                flows.parse_quantity(pt["quantity"]).alias("qty"),
            ),
        )

    all_periods = F.coalesce(periods, F.array().cast(_periods_type()))
    return F.filter(F.flatten(F.transform(all_periods, period_points)), lambda pt: pt["hour"].isNotNull())


def _hourly_sums(points: Column) -> Column:
    """(hour_utc, mwh) for each hour of a document's points."""

    def total(hour: Column) -> Column:
        own = F.filter(points, lambda pt: pt["hour"] == hour)
        return F.aggregate(own, F.lit(0.0), lambda mwh, pt: mwh + F.coalesce(pt["qty"], F.lit(0.0)))

    hours = F.array_distinct(F.transform(points, lambda pt: pt["hour"]))
    return F.transform(hours, lambda hour: F.struct(hour.alias("hour_utc"), total(hour).alias("mwh")))


class CountingResponseStream:
    """What the counting response of every landed request says, kept current."""

    SAYS = ""  # type of the `says` column

    def __init__(self, spark: SparkSession, root: str, areas: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.areas = areas
        self.updates_path = f"{root}/updates"
        self.checkpoint_path = f"{root}/_checkpoint"

    def read(self, responses: DataFrame) -> DataFrame:
        """`responses` (with their triage status) and what each of them `says`."""
        raise NotImplementedError

    def current(self, stream: DataFrame) -> DataFrame:
        """Streaming aggregation: what the latest response per request says."""
        rows = stream if self.areas is None else flows.requested_responses(stream, self.areas)
        # Spread the bodies by the state key before parsing them: the same
        # hash partitioning the state store needs, so it is the only shuffle.
        rows = rows.repartition(_state_partitions(self.spark), *flows.REQUEST_KEY)
        said = self.read(rows.withColumn("status", flows.triage_status(F.col("xml"))))
        return (
            said.select(*flows.REQUEST_KEY, "response_id", "received_at", "says")
            .groupBy(*flows.REQUEST_KEY)
            .agg(F.max_by("says", F.struct("received_at", "response_id")).alias("says"))
        )

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{self.updates_path}/batch={batch_id}"
        )

    def run(self, source: str, schema, max_files_per_trigger: int | None = None) -> None:
        """Process everything landed under `source` and stop (available-now)."""
        ensure_utc(self.spark)
        checkpoint_root(self.spark)
        use_micros(self.spark)
        query = (
            self.current(_read_stream(self.spark, source, schema, max_files_per_trigger))
            .writeStream.outputMode("update")
            .foreachBatch(self._write_batch)
            .option("checkpointLocation", self.checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def latest(self) -> DataFrame:
        """The latest entry of every request: its key and `says`."""
        schema = f"{REQUEST_SCHEMA}, says {self.SAYS}, batch_id long"
        if file_exists(self.spark, self.updates_path):
            updates = self.spark.read.schema(schema).option("basePath", self.updates_path).parquet(self.updates_path)
        else:
            updates = self.spark.createDataFrame([], schema)
        # As a struct, an entry that says nothing still replaces an earlier one.
        return updates.groupBy(*flows.REQUEST_KEY).agg(F.max_by(F.struct("says"), "batch_id")["says"].alias("says"))


class FlowHourlyStream(CountingResponseStream):
    """Hourly exports and imports per area, hour and neighbour, kept current."""

    SAYS = "array<struct<hour_utc: timestamp, mwh: double>>"

    def read(self, responses: DataFrame) -> DataFrame:
        points = F.when(F.col("status") == flows.STATUS_OK, _hourly_points(flows.parse_periods(flows.listed_points(flows.plain_xml(F.col("xml"))))))
        nothing = F.array().cast(self.SAYS)
        return responses.withColumn("points", points).withColumn(
            "says", F.coalesce(_hourly_sums(F.col("points")), nothing)
        )

    def hourly(self) -> DataFrame:
        """Current totals: the counting responses summed per area, hour and neighbour."""
        hours = self.latest().select("area_code", "neighbor", "direction", F.inline("says"))
        return flows.hourly_flows(hours.withColumnsRenamed({"hour_utc": "timestamp_utc", "mwh": "flow_mwh"}))


class ResponseTriageStream(CountingResponseStream):
    """Triage of the counting response of every landed request, kept current."""

    SAYS = "struct<status: string, reason: string, response_id: bigint>"

    def read(self, responses: DataFrame) -> DataFrame:
        status = F.col("status")
        reason = F.when(status == flows.STATUS_NO_DATA, flows.no_data_reason(F.col("xml")))
        said = F.struct(status, reason.alias("reason"), F.col("response_id").cast("bigint").alias("response_id"))
        return responses.withColumn("says", said)

    def triage(self) -> DataFrame:
        """The latest triage of every request."""
        return self.latest().select(*flows.REQUEST_KEY, "says.*")
