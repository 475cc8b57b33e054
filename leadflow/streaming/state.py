"""Versioned state for `foreachBatch` jobs: one snapshot folder per micro-batch.

Batch n reads the newest complete snapshot older than n and writes snapshot
n with overwrite, so replaying batch n after a failure (Structured Streaming
re-runs an uncommitted batch on restart) produces the same files, and a
half-written snapshot is never read (only folders with `_SUCCESS` count).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BATCH = re.compile(r"^batch=(\d+)$")


def _list_batches(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids with a complete snapshot under `folder` on the file system that Spark writes it to."""
    ids = []
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        m = _BATCH.match(name)
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            ids.append(int(m.group(1)))
    return sorted(ids)


class Versioned:
    """A table kept as `<root>/<name>/batch=<id>` snapshots, starting from `initial`."""

    def __init__(self, spark: SparkSession, root: str, name: str, initial: DataFrame):
        self.spark, self.folder, self.initial = spark, f"{root.rstrip('/')}/{name}", initial

    def before(self, batch_id: int) -> DataFrame:
        older = [b for b in _list_batches(self.spark, self.folder) if b < batch_id]
        if not older:
            return self.initial
        return self.spark.read.schema(self.initial.schema).parquet(f"{self.folder}/batch={older[-1]}")

    def write(self, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.folder}/batch={batch_id}")

    def latest(self) -> DataFrame:
        done = _list_batches(self.spark, self.folder)
        if not done:
            return self.initial
        return self.spark.read.schema(self.initial.schema).parquet(f"{self.folder}/batch={done[-1]}")


class BatchLog:
    """Per-batch rows kept as `<root>/<name>/batch=<id>` folders (a delta log).

    Each micro-batch writes only its own rows; readers take every complete
    batch, or those before a given batch, with the batch id in `_batch`.
    `latest` keeps, per key, the row of the newest batch that wrote it.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, schema):
        self.spark, self.folder, self.schema = spark, f"{root.rstrip('/')}/{name}", schema

    def write(self, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.folder}/batch={batch_id}")

    def _read(self, batches: list[int]) -> DataFrame:
        """One scan of the log folder, pruned to the given complete batches."""
        schema = T.StructType([*self._schema().fields, T.StructField("batch", T.LongType())])
        if not batches:
            return self.spark.createDataFrame([], schema).withColumnRenamed("batch", "_batch")
        rows = self.spark.read.schema(schema).parquet(self.folder)
        return rows.filter(F.col("batch").isin(*batches)).withColumnRenamed("batch", "_batch")

    def _schema(self) -> T.StructType:
        if isinstance(self.schema, T.StructType):
            return self.schema
        return self.spark.createDataFrame([], self.schema).schema

    def read(self) -> DataFrame:
        return self._read(_list_batches(self.spark, self.folder)).drop("_batch")

    def before(self, batch_id: int) -> DataFrame:
        """Rows of the complete batches older than `batch_id`, with `_batch`."""
        return self._read([b for b in _list_batches(self.spark, self.folder) if b < batch_id])

    def besides(self, batch_id: int) -> DataFrame:
        """Rows of all other complete batches, with `_batch`."""
        return self._read([b for b in _list_batches(self.spark, self.folder) if b != batch_id])

    def everything(self) -> DataFrame:
        return self._read(_list_batches(self.spark, self.folder))


def latest(rows: DataFrame, key: str) -> DataFrame:
    """Per `key`, the row written by the newest batch (`_batch`), without `_batch`."""
    cols = [c for c in rows.columns if c not in (key, "_batch")]
    best = F.max(F.struct(F.col("_batch"), *[F.col(c) for c in cols])).alias("_l")
    return rows.groupBy(key).agg(best).select(key, *[F.col(f"_l.{c}").alias(c) for c in cols])
