"""A table in hash buckets, of which an update rewrites only those that its changes touch.

Parquet files can't be changed in place. So each update writes the touched buckets to a new folder and then adds a
version to the manifest, which names the folder of every bucket. The manifest grows by one file in one step: readers see the old version or the new one, and an
update that fails leaves the old one in force. One update runs at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

#: Paths that end so hold a table in buckets.
SUFFIX = ".buckets"
_MANIFEST = "version long, bucket int, buckets int, folder string"


class BucketedTable:
    """The table under ``path``; rows lie in the bucket of ``key``, an expression over the table's columns."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: Column):
        self.spark, self.path, self.schema, self.key = spark, path, schema, key
        self.manifest = f"{path}/manifest"

    def exists(self) -> bool:
        """Whether the table has a version."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.manifest)
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return files.exists(folder) and self.spark.read.schema(_MANIFEST).parquet(self.manifest).limit(1).count() > 0

    def _bucket(self, key: Column, buckets: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")

    def _current(self) -> tuple[int, int, dict[int, str]]:
        """The newest version, its number of buckets, and the folder of each that has rows."""
        rows = self.spark.read.schema(_MANIFEST).parquet(self.manifest)
        version = rows.agg(F.max("version")).first()[0]
        rows = rows.filter(F.col("version") == version).collect()  # one for each bucket
        return version, rows[0].buckets, {r.bucket: r.folder for r in rows if r.bucket is not None}

    def _write(self, df: DataFrame, buckets: int) -> dict[int, str]:
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        placed = df.select(*self.schema.names, self._bucket(self.key, buckets).alias("_bucket"))
        placed.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(folder)
        written = self.spark.read.schema(StructType([*self.schema.fields, StructField("_bucket", IntegerType())])).parquet(folder)
        return {r[0]: folder for r in written.select("_bucket").distinct().collect()}

    def _publish(self, version: int, buckets: int, folders: dict[int, str]) -> None:
        # A row without a bucket keeps the version of an empty table.
        rows = [(version, None, buckets, None), *((version, b, buckets, f) for b, f in sorted(folders.items()))]
        self.spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.mode("append").parquet(self.manifest)

    def create(self, df: DataFrame, buckets: int) -> None:
        """The first version; choose ``buckets`` so that each has some hundred megabytes."""
        self._publish(0, buckets, self._write(df, buckets))

    def read(self, only: set[int] | None = None) -> DataFrame:
        """The newest version, or some buckets of it."""
        folders = self._current()[2]
        paths = [f"{folder}/_bucket={b}" for b, folder in folders.items() if only is None or b in only]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def update(self, changes: DataFrame, change_key: Column, apply: Callable[[DataFrame], DataFrame]) -> int:
        """Replaces the buckets of the changes' keys by ``apply(their rows)``; returns how many there are.

        ``apply`` may change and add rows with these keys only.
        """
        version, buckets, folders = self._current()
        touched = {r[0] for r in changes.select(self._bucket(change_key, buckets)).distinct().collect()}
        if touched:
            new = self._write(apply(self.read(touched)), buckets)
            self._publish(version + 1, buckets, {b: f for b, f in folders.items() if b not in touched} | new)
        return len(touched)
