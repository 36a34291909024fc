"""Tables that are merged into: plain Parquet, one folder for each version.

A merge reads the newest version, joins or aggregates the updates into it and
writes the result as the next one. Readers take the newest version that Spark has
marked as finished, so a merge that stops half-way changes nothing.

The column ``_batches`` holds the last batch of each writer. A batch that a
restarted stream replays is skipped, so even sums are merged once. One writer at
a time; older versions stay on disk for readers that still use them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wifisets.sources.collections import try_read

BATCHES = T.StructField("_batches", T.MapType(T.StringType(), T.LongType()))

Merge = Callable[[DataFrame, DataFrame], DataFrame]


class VersionedTable:
    """A table under ``path`` with the columns of ``schema``."""

    def __init__(self, path: str, schema: T.StructType):
        self.path, self.schema = path.rstrip("/"), schema

    def _versions(self, spark: SparkSession, inside: str = "") -> list[str]:
        """Version folders, oldest first; those that hold a file ``inside``."""
        pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/version=*{inside}")
        found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        return sorted(str(f.getPath().getParent() if inside else f.getPath()) for f in found)

    def _finished(self, spark: SparkSession) -> list[str]:
        return self._versions(spark, "/_SUCCESS")

    def exists(self, spark: SparkSession) -> bool:
        return bool(self._finished(spark))

    def replaced_versions(self, spark: SparkSession) -> list[str]:
        """Folders that are no longer read, for clean-up."""
        return sorted(set(self._versions(spark)) - set(self._finished(spark)[-1:]))

    def _newest(self, spark: SparkSession) -> DataFrame:
        schema, finished = T.StructType([*self.schema.fields, BATCHES]), self._finished(spark)
        return spark.read.schema(schema).parquet(finished[-1]) if finished else spark.createDataFrame([], schema)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows."""
        return self._newest(spark).drop(BATCHES.name)

    def _write(self, rows: DataFrame, batches: dict[str, int]) -> None:
        spark = rows.sparkSession
        number = max([int(v.rpartition("=")[2]) for v in self._versions(spark)], default=-1) + 1
        pairs = [F.lit(x) for pair in batches.items() for x in pair]
        known = (F.create_map(*pairs) if pairs else F.create_map()).cast(BATCHES.dataType)
        rows.select(*self.schema.fieldNames(), known.alias(BATCHES.name)).write.parquet(f"{self.path}/version={number:010d}")

    def load(self, rows: DataFrame) -> None:
        """Replace all rows."""
        self._write(rows, {})

    def upsert(self, updates: DataFrame, merge: Merge, batch_id: int = 0, writer: str | None = "") -> bool:
        """Write ``merge(current, updates)`` as the new version; False if there was nothing to do.

        A batch not above the last one of its ``writer`` is a replay. With
        ``writer=None``, for merges that may be repeated, nothing is skipped. A
        folder of plain documents is refused.
        """
        spark = updates.sparkSession
        if not self.exists(spark):
            plain = try_read(spark, self.path, self.schema)
            if plain is not None and plain.inputFiles() and not self._versions(spark):
                raise ValueError(f"{self.path} holds no versions but plain documents; load() them into a new table first")
        newest = self._newest(spark)
        first = newest.select(BATCHES.name).first()
        batches = dict(first[0] or {}) if first else {}
        if writer is not None:
            if batches.get(writer, batch_id - 1) >= batch_id:
                return False
            batches[writer] = batch_id
        staged = updates.withColumn("_batch", F.lit(batch_id)).persist()      # a merge may read them more than once
        try:
            if staged.isEmpty():
                return False
            self._write(merge(newest.drop(BATCHES.name), staged.drop("_batch")), batches)
            return True
        finally:
            staged.unpersist()
