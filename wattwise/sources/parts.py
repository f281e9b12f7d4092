"""Tables stored by parts, such as days, of which each is replaced as a whole.

A change first writes the new rows of some parts and then the list of these parts,
each with a digest of what it was made from.  Readers take each part from the
latest finished change, so they never see half a change, and rows read earlier stay
readable.  Comparing the digests with those of the current input tells which parts
must be made again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.sources.sinks import use_micros
from wattwise.sources.tables import matching_paths


def digests(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """(keys, digest): changes whenever the distinct values of `columns` in a part do."""
    marks = rows.select(*keys, F.xxhash64(*columns).alias("mark")).distinct()
    return marks.groupBy(*keys).agg(F.concat_ws(":", F.count("*"), F.bit_xor("mark")).alias("digest"))


class PartTable:
    """A table at `root` whose parts are named by the columns `keys`.

    With `folders`, each change deals its rows into folders by these columns.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], folders: tuple[str, ...] = ()):
        self.spark, self.root, self.keys, self.folders = spark, root.rstrip("/"), keys, folders

    def changes(self) -> list[int]:
        """Numbers of the finished changes."""
        found = matching_paths(self.spark, f"{self.root}/parts/change=*/_SUCCESS")
        return sorted(int(path.split("/")[-2].partition("=")[2]) for path in found)

    def _read(self, kind: str, changes: list[int]) -> DataFrame:
        paths = [f"{self.root}/{kind}/change={number}" for number in changes]
        return self.spark.read.option("basePath", f"{self.root}/{kind}").parquet(*paths)

    def parts(self) -> DataFrame | None:
        """(keys, digest, change) of each part as last replaced; None before the first change."""
        changes = self.changes()
        if not changes:
            return None
        latest = F.max_by(F.struct("digest", "change"), "change").alias("latest")
        return self._read("parts", changes).groupBy(*self.keys).agg(latest).select(*self.keys, "latest.*")

    def stale(self, current: DataFrame) -> DataFrame:
        """(keys, digest) of parts that are new, changed or, with a NULL digest, gone."""
        known = self.parts()
        if known is None:
            return current
        both = current.join(known.withColumnRenamed("digest", "old").drop("change"), self.keys, "full_outer")
        return both.filter(~F.col("digest").eqNullSafe(F.col("old"))).drop("old")

    def replace(self, rows: DataFrame, parts: DataFrame) -> None:
        """Replace the given parts (keys, digest) by `rows`; a part without rows becomes empty."""
        use_micros(self.spark)
        taken = matching_paths(self.spark, f"{self.root}/rows/change=*")
        number = max((int(path.rpartition("=")[2]) for path in taken), default=0) + 1
        if self.folders:  # several writers, as each folder costs time however few rows it gets
            rows = rows.repartition(int(self.spark.conf.get("spark.sql.shuffle.partitions")), *self.folders)
        rows.write.partitionBy(*self.folders).parquet(f"{self.root}/rows/change={number}")
        parts.select(*self.keys, "digest").coalesce(1).write.parquet(f"{self.root}/parts/change={number}")

    def rows(self, wanted: DataFrame | None = None) -> DataFrame | None:
        """The rows of all parts, or of the `wanted` ones, as last replaced; None before the first change.

        Only the files of changes that hold such parts are read.
        """
        known = self.parts()
        if known is None:
            return None
        if wanted is not None:
            known = known.join(wanted.select(*self.keys), self.keys, "left_semi")
        changes = [row["change"] for row in known.select("change").distinct().collect()]
        rows = self._read("rows", changes or self.changes()[-1:])
        if wanted is not None or len(self.changes()) > 1:
            rows = rows.join(known.drop("digest"), [*self.keys, "change"], "left_semi")
        return rows.drop("change")
