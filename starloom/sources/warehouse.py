"""Warehouse table storage with atomic replacement and upserts.

Each table is a folder of versions, ``<table>/v=<number>-<run>/``, each a
complete Parquet data set written by Spark's output committer.  A version
counts only once the committer has written its ``_SUCCESS`` marker, so a
reader sees either the table before a write or after it -- never a write in
progress or one cut off by a failure.  Readers take the newest committed
version.

An upsert into a table with dates writes a version ``<table>/v=<number>m-<run>/``
(``m=<number>-<run>/`` in older warehouses) that holds only the months its rows
fall in.  The files of all other months stay where they are, and readers take
each month from the newest version that holds it.

Writes are tagged with a run identifier: a load that stops part-way and is
started again with the same identifier skips the tables it already wrote
and redoes the rest, which is what makes a restart end in the same state as
one uninterrupted run.  Old versions are left in place (they are the
table's history); nothing is deleted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.merge import upsert

_VERSION = re.compile(r"^[vm]=(\d+)m?-(.+)$")
MONTH = "stored_month"


def _by_month(path: str) -> bool:
    return re.match(r"m=|v=\d+m-", path.rsplit("/", 1)[1]) is not None


class Warehouse:
    """A set of versioned tables under one root folder (any Hadoop file system)."""

    def __init__(self, spark: SparkSession, root: str,
                 on_write: Callable[[str], None] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.on_write = on_write

    # -- file-system access through Hadoop, so the same code runs on HDFS or object stores
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def _versions(self, name: str) -> list[tuple[int, str, str, bool]]:
        """(number, run, path, committed) of every version folder of ``name``."""
        fs, jpath = self._fs(f"{self.root}/{name}")
        if not fs.exists(jpath):
            return []
        out = []
        for status in fs.listStatus(jpath):
            m = _VERSION.match(status.getPath().getName())
            if m and status.isDirectory():
                path = status.getPath().toString()
                committed = fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))
                out.append((int(m.group(1)), m.group(2), path, committed))
        return sorted(out)

    def children(self, folder: str = "") -> list[str]:
        """Names of the sub-folders of ``folder`` (relative to the root), sorted."""
        fs, jpath = self._fs(f"{self.root}/{folder}".rstrip("/"))
        if not fs.exists(jpath):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())

    def current_path(self, name: str) -> str | None:
        """Folder of the newest committed version that replaced ``name`` as a whole."""
        committed = [v[2] for v in self._versions(name) if v[3] and not _by_month(v[2])]
        return committed[-1] if committed else None

    def months(self, name: str) -> dict[str, str]:
        """Current folder of every month of ``name``; empty where nothing was merged since the last replacement."""
        found: dict[str, str] = {}
        for _, _, path, committed in reversed(self._versions(name)):
            if committed and not _by_month(path):
                break
            if committed:
                for child in self.children(f"{name}/{path.rsplit('/', 1)[1]}"):
                    found.setdefault(child.removeprefix(f"{MONTH}="), f"{path}/{child}")
        return found

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The newest committed state of ``name`` (with ``schema`` when given)."""
        months = self.months(name)
        if months:
            reader = self.spark.read if schema is None else self.spark.read.schema(schema)
            return reader.parquet(*months.values())
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"warehouse table {name!r} has no committed version")
        reader = self.spark.read.option("basePath", path)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def written_by(self, name: str, run: str) -> bool:
        """True when run ``run`` already committed a version of ``name``."""
        return any(v[1] == run and v[3] for v in self._versions(name))

    def replace(self, name: str, df: DataFrame, run: str, partition_by: tuple[str, ...] = ()) -> bool:
        """Replace table ``name`` with ``df`` atomically; skip when ``run`` already did.

        ``partition_by`` lays the version out in Hive-style partition folders.
        Returns True when a new version was written.
        """
        return self._write(name, df, run, "", partition_by)

    def _write(self, name: str, df: DataFrame, run: str, kind: str, partition_by: Sequence[str]) -> bool:
        versions = self._versions(name)
        if any(v[1] == run and v[3] for v in versions):
            return False
        number = versions[-1][0] + 1 if versions else 1
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{name}/v={number:06d}{kind}-{run}")
        if self.on_write is not None:
            self.on_write(name)
        return True

    def merge(self, name: str, rows: DataFrame, keys: Sequence[str], day: str, run: str) -> bool:
        """Upsert ``rows`` into ``name`` atomically, writing only the months they fall in; skip when ``run`` already did.

        The date column ``day`` is one of ``keys``, so no row changes its month.
        The first merge after a replacement lays the whole table out by month.
        ``rows`` are read several times: pass stored ones.
        """
        if self.written_by(name, run):
            return False
        month = F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("none"))
        current, months = self.read(name), self.months(name)
        if months:
            touched = [months[found] for found, in rows.select(month).distinct().collect() if found in months]
            current = self.spark.read.schema(current.schema).parquet(*touched) if touched else current.limit(0)
        merged = upsert(current, rows.select(*current.columns), keys).withColumn(MONTH, month)
        return self._write(name, merged.hint("rebalance", MONTH), run, "m", (MONTH,))

    def append(self, name: str, df: DataFrame, run: str) -> bool:
        """Add ``df`` to table ``name`` as a batch in a folder of its own; skip when ``run`` already did."""
        return self.replace(f"{name}/b={run}", df, run)

    def read_appended(self, name: str, schema: T.StructType) -> DataFrame:
        """All committed batches of ``name``, in one scan."""
        batches = [self.current_path(f"{name}/{child}") for child in self.children(name) if child.startswith("b=")]
        committed = [path for path in batches if path]
        if not committed:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*committed)

    def create_if_absent(self, name: str, schema: T.StructType, run: str = "create") -> None:
        """Create ``name`` as an empty table of ``schema`` unless it has a committed version."""
        if not self.exists(name):
            versions = self._versions(name)
            number = versions[-1][0] + 1 if versions else 0
            empty = self.spark.createDataFrame([], schema)
            empty.write.mode("errorifexists").parquet(f"{self.root}/{name}/v={number:06d}-{run}")
