"""Typed scans and bulk writes of the stored tables.

Every table is read with its fixed schema from `schemas.TABLES`; nothing is
inferred.  Writes always go to a new folder and never over the one being
read; leads and sales are partitioned by their local creation day so that
day-bounded reports prune files instead of scanning the whole history.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow import schemas
from leadflow.functions.times import DEFAULT_TZ, local_date
from leadflow.session import snapshot_path


@dataclass(frozen=True)
class TableFiles:
    """Folders that hold each table, for jobs in place of a folder of tables; others are in `base`."""

    base: str
    folders: dict[str, list[str]]


@dataclass
class Changes:
    """New tables that jobs wrote under `folder`, and rows that they added to tables."""

    folder: str
    replaced: dict[str, str] = field(default_factory=dict)
    added: dict[str, list[str]] = field(default_factory=dict)


_changes: ContextVar[Changes | None] = ContextVar("changes", default=None)


@contextmanager
def recorded_changes(folder: str) -> Iterator[Changes]:
    """Has all jobs inside write under `folder`, and tells what they wrote."""
    changes = Changes(folder)
    token = _changes.set(changes)
    try:
        yield changes
    finally:
        _changes.reset(token)


def _new_folder(spark: SparkSession, name: str, adds: bool) -> str:
    """Where a job writes a new table `name`, or rows that it adds to it."""
    changes = _changes.get()
    if not changes:
        return snapshot_path(spark, f"{name}-appended" if adds else name)
    path = f"{changes.folder}/{name}-{uuid.uuid4().hex}"
    if adds:
        changes.added.setdefault(name, []).append(path)
    else:
        changes.replaced[name] = path
        changes.added.pop(name, None)
    return path


def table_path(root: str, name: str) -> str:
    """Location of a stored table under a folder of tables (`<root>/<name>.parquet`)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str | TableFiles, name: str) -> DataFrame:
    """Scan one stored table with its fixed schema."""
    folders = [table_path(root, name)] if isinstance(root, str) else root.folders.get(name) or [table_path(root.base, name)]
    return spark.read.schema(schemas.TABLES[name]).parquet(*folders)


PARTITIONED_BY_DAY = {"leads", "ventas"}


def write_table(df: DataFrame, target: str, name: str | None = None,
                tz: str = DEFAULT_TZ, mode: str = "errorifexists", by_day: bool = True) -> str:
    """Write a table to `target`; with `by_day`, leads and sales get a `dia` partition column.

    `dia` is the local creation date, so a reader that filters on it prunes
    whole folders.  Rows are clustered by day first so each task writes few
    files.  The stored columns are unchanged; `read_written` drops the
    partition column again.
    """
    out = df
    writer_parts: list[str] = []
    if by_day and name in PARTITIONED_BY_DAY:
        out = (df.withColumn("dia", local_date(F.col("created_at"), tz))
               .repartitionByRange("dia", "id").sortWithinPartitions("dia"))
        writer_parts = ["dia"]
    writer = out.write.mode(mode)
    if writer_parts:
        writer = writer.partitionBy(*writer_parts)
    writer.parquet(target)
    return target


def read_written(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read back a table written by `write_table`, with its fixed schema and column order."""
    schema = schemas.TABLES[name]
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def save_snapshot(spark: SparkSession, df: DataFrame, name: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Write `df` as a new working snapshot of table `name` and return it as read back.

    Working snapshots are plain files; `write_table` with `by_day` gives the
    day-partitioned layout that reporting tools read. Rows that are no stored
    table (an outbox, rejected records) add to those of earlier runs.
    """
    path = _new_folder(spark, name, adds=name not in schemas.TABLES)
    write_table(df, path, name if name in schemas.TABLES else None, tz, by_day=False)
    if name in schemas.TABLES:
        return read_written(spark, path, name)
    return spark.read.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    This cuts the lineage: later stages and retries after a lost executor
    start from the written files, and a result used by several outputs is
    computed once.
    """
    path = snapshot_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def append_rows(spark: SparkSession, rows: DataFrame, name: str, target: str | None = None) -> str:
    """Append new rows of table `name` without rewriting the stored ones.

    With `target` (the table's folder) the rows are appended there, which is
    how a job adds leads or sales to a live table; otherwise they go to a new
    snapshot folder, and the new table is the stored files plus that folder.
    Returns the folder written.
    """
    schema = schemas.TABLES[name]
    out = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    path = target or _new_folder(spark, name, adds=True)
    out.write.mode("append").parquet(path)
    return path
