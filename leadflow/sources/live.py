"""Tables that jobs change: a manifest names the current files of each, and is switched in one step.

Jobs never write over files that others read. `LiveTables.run` gives a job the tables as they are, has it
write beside them, and then publishes all that it wrote as the next version at once. A job that fails
leaves the version as it was; of two jobs that start from one version, the second to finish is refused,
as it hasn't seen what the first wrote.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from leadflow import schemas
from leadflow.sources.tables import Changes, TableFiles, read_table, recorded_changes, save_snapshot

_VERSION = re.compile(r"^version-(\d{10})\.json$")
#: A table in more folders than these is written anew as one.
MOST_FOLDERS = 20


class TablesChanged(RuntimeError):
    """Another job published a version meanwhile; run the job again."""


class LiveTables:
    """The live tables under `root`, a folder that all executors share.

    A new root starts from `base`, a folder of `<table>.parquet`, whose files stay as they are; tables that
    no job has written, such as command feeds, are read from there at any version.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        if base is not None and not self.version():
            self._publish(1, TableFiles(base.rstrip("/"), {}))

    def version(self) -> int:
        """The current version; 0 before the first."""
        folder = self._path(self.root)
        files = self._files(folder)
        names = (s.getPath().getName() for s in files.listStatus(folder)) if files.exists(folder) else ()
        return max((int(m[1]) for m in map(_VERSION.match, names) if m), default=0)

    def tables(self, version: int | None = None) -> TableFiles:
        """The files of a version, by default the current one; jobs take them as their tables."""
        path = f"{self.root}/version-{version or self.version():010d}.json"
        found = json.loads(self.spark.read.text(path, wholetext=True).first().value)
        return TableFiles(found["base"], found["folders"])

    def read(self, name: str) -> DataFrame:
        """A table as it is now: a stored one, or rows that jobs keep, such as an outbox."""
        tables = self.tables()
        if name in schemas.TABLES:
            return read_table(self.spark, tables, name)
        return self.spark.read.parquet(*tables.folders[name])

    def run(self, job: Callable[..., DataFrame], **settings) -> DataFrame:
        """Runs job(spark, tables, **settings), publishes what it wrote, and returns its rows."""
        version = self.version()
        tables = self.tables(version)
        with recorded_changes(f"{self.root}/data") as changes:
            rows = job(self.spark, tables, **settings)
            after = self._after(tables, changes)
            for name in [n for n, folders in after.folders.items() if len(folders) > MOST_FOLDERS]:
                after.folders[name] = [self._together(name, after)]
        if changes.replaced or changes.added:
            self._publish(version + 1, after)
        return rows

    def _after(self, tables: TableFiles, changes: Changes) -> TableFiles:
        folders = dict(tables.folders) | {name: [path] for name, path in changes.replaced.items()}
        for name, paths in changes.added.items():
            stored = [f"{tables.base}/{name}.parquet"] if name in schemas.TABLES else []
            folders[name] = [*folders.get(name, stored), *paths]
        return TableFiles(tables.base, folders)

    def _together(self, name: str, tables: TableFiles) -> str:
        path = f"{self.root}/data/{name}-{uuid.uuid4().hex}"
        rows = read_table(self.spark, tables, name) if name in schemas.TABLES else self.spark.read.parquet(*tables.folders[name])
        rows.write.parquet(path)
        return path

    def _publish(self, version: int, tables: TableFiles) -> None:
        """Writes a manifest aside and gives it its name, which fails if another has that name."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        aside, path = self._path(f"{self.root}/.{uuid.uuid4().hex}"), self._path(f"{self.root}/version-{version:010d}.json")
        out = self._files(aside).create(aside, False)
        out.write(bytearray(json.dumps({"base": tables.base, "folders": tables.folders}).encode()))
        out.close()
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(aside.getFileSystem(conf).getUri(), conf)
        plain = self.spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            context.rename(aside, path, plain)
        except Py4JJavaError as error:
            self._files(aside).delete(aside, False)
            if "FileAlreadyExists" in str(error.java_exception):
                raise TablesChanged(f"version {version} of {self.root} was published meanwhile") from error
            raise

    def _path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def _files(self, path):
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())


def with_saved_rows(job: Callable[..., DataFrame], name: str) -> Callable[..., DataFrame]:
    """The job, which also keeps its rows as `name`."""
    return lambda spark, tables, **settings: save_snapshot(spark, job(spark, tables, **settings), name)
