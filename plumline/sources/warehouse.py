"""Warehouse tables kept as immutable Parquet versions under a root folder.

``<root>/<table>/v000001/``, ``v000002/``, ... each hold a complete copy of
the table; a version counts once Spark's commit has written its
``_SUCCESS`` marker, and readers take the newest complete one.  A job that
updates a table therefore never overwrites a path its own plan is still
reading, and a job that dies half-way leaves the previous version current.
Old versions are kept; nothing here deletes data.

Large fact tables are written by month instead (:meth:`Warehouse.write_months`):
a version then holds only the months it rewrites, as ``month_id=<yyyymm>``
folders, and readers take each month from the newest version holding it.
An upsert that touches three months writes three months, not the table.
Append-only tables (:meth:`Warehouse.append`) keep each version's new rows
only, and readers take all versions together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MONTH = "month_id"


class Warehouse:
    """Versioned Parquet tables under ``root`` (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _glob(self, pattern: str) -> list:
        """Statuses of the paths matching ``pattern`` (one listing call per level)."""
        fs, path = self._fs_path(pattern)
        return list(fs.globStatus(path) or [])

    @staticmethod
    def _version_of(folder: str) -> int | None:
        return int(folder[1:]) if folder.startswith("v") and folder[1:].isdigit() else None

    def versions(self, name: str) -> list[int]:
        """Complete versions of a table, oldest first (those with a ``_SUCCESS`` marker)."""
        found = {self._version_of(st.getPath().getParent().getName())
                 for st in self._glob(f"{self.root}/{name}/v*/_SUCCESS")}
        return sorted(v for v in found if v is not None)

    def month_versions(self, name: str) -> dict[int, int]:
        """For a table written by month: each month's newest complete version.

        Two glob listings cover every version, however many there are.
        """
        complete = set(self.versions(name))
        prefix = f"{MONTH}="
        newest: dict[int, int] = {}
        for st in self._glob(f"{self.root}/{name}/v*/{prefix}*"):
            version = self._version_of(st.getPath().getParent().getName())
            if st.isDirectory() and version in complete:
                month = int(st.getPath().getName()[len(prefix):])
                newest[month] = max(newest.get(month, 0), version)
        return newest

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def location(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:06d}"

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """The newest complete version; an empty frame of ``schema`` if there is none."""
        versions = self.versions(name)
        if not versions:
            if schema is None:
                raise FileNotFoundError(f"warehouse table {name!r} has no version under {self.root}")
            return self.spark.createDataFrame([], schema)
        # Any version holding months marks a table written by month (its newest
        # version may hold none when an upsert had no rows).
        if self.month_versions(name):
            return self.read_months(name, schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.location(name, versions[-1]))

    def read_months(self, name: str, schema: StructType | str | None,
                    months: list[int] | None = None) -> DataFrame:
        """A table written by month, limited to ``months`` when given.

        Each month is read from its newest version only, so untouched months
        are never listed or scanned.  An empty frame of ``schema`` when none
        of the months is stored.
        """
        newest = self.month_versions(name)
        wanted = sorted(newest) if months is None else sorted(set(months) & set(newest))
        if not wanted:
            if schema is None:
                raise FileNotFoundError(f"warehouse table {name!r} holds none of {months}")
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.location(name, newest[m])}/{MONTH}={m}" for m in wanted]
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the table's next version and return its number.

        Folders that an unfinished write left behind keep their number, so a
        retry takes the next one.  The write fails rather than overwrite if
        another writer took the same number first.
        """
        taken = [self._version_of(st.getPath().getName())
                 for st in self._glob(f"{self.root}/{name}/v*")]
        version = max((v for v in taken if v is not None), default=0) + 1
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.location(name, version))
        return version

    def append(self, name: str, df: DataFrame) -> int:
        """Add ``df``'s rows to an append-only table, as its next version."""
        return self.write(name, df)

    def read_appended(self, name: str, schema: StructType | str) -> DataFrame:
        """Every row of an append-only table: all complete versions together."""
        versions = self.versions(name)
        if not versions:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(
            *[self.location(name, v) for v in versions])

    def write_months(self, name: str, df: DataFrame) -> int:
        """Write ``df``, which carries ``month_id``, as the next version laid out by month.

        ``df`` must hold the complete new content of every month it holds;
        months it does not hold keep their earlier versions.  Rows are first
        gathered by month, so that a month has few files; a large month is
        still spread over several tasks.
        """
        return self.write(name, df.hint("rebalance", F.col(MONTH)), partition_by=[MONTH])
