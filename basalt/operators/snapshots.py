"""Versions of a table, kept side by side as Parquet.

``<path>/commits`` is a table with one row per version: when and by which
operation it was written, its rows, its key and the folder of its files.
Earlier states, the history and expiry are filters on that table.  There is one
writer at a time, and a version can be seen once its commit is written, after
its data.  Expired versions can no longer be read; deleting their files is left
to the storage's own lifecycle.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

RETENTION_GUARD_HOURS = 168  # seven days

_COMMITS = ("version BIGINT, committed_at TIMESTAMP_NTZ, operation STRING, rows BIGINT, "
            "primary_keys ARRAY<STRING>, folder STRING")
#: Operations whose row says that versions before its own can't be read any more.
_ENDS = ("EXPIRE", "DROP")


class VersionError(ValueError):
    """Asked for a version that does not exist, has expired, or predates the table."""


def _utcnow() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(_COMMITS).parquet(f"{self.path}/commits")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _COMMITS)

    def _commit(self, version: int, operation: str, at: dt.datetime | None = None, rows: int | None = None,
                keys: list[str] | None = None, folder: str | None = None) -> None:
        row = (version, at or _utcnow(), operation, rows, keys or [], folder)
        self.spark.createDataFrame([row], _COMMITS).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def _written(self) -> DataFrame:
        """Commits of all versions, with ``live`` false for those that have expired."""
        commits = self._commits()
        first = commits.where(F.col("operation").isin(*_ENDS)).agg(F.max("version")).first()[0] or 0
        return commits.where(~F.col("operation").isin(*_ENDS)).withColumn("live", F.col("version") >= first)

    def versions(self) -> list[dict]:
        """Commits of the versions that can be read, oldest first."""
        return [r.asDict() for r in self._written().where("live").orderBy("version").collect()]

    def write(self, df: DataFrame, operation: str, primary_keys: list[str] | None = None,
              committed_at: dt.datetime | None = None, check: Callable[[DataFrame], None] | None = None) -> int:
        """Write ``df`` as the next version; returns its number.

        ``check`` gets the written rows and may raise an error, which leaves the
        table as it was.
        """
        last = self._written().agg(F.max("version")).first()[0]
        version = 0 if last is None else last + 1
        folder = f"version={version}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(f"{self.path}/{folder}")
        stored = self.spark.read.schema(df.schema).parquet(f"{self.path}/{folder}")
        if check:
            check(stored)
        self._commit(version, operation, committed_at, stored.count(), primary_keys, folder)
        return version

    def resolve(self, version: int | None = None, timestamp: dt.datetime | None = None) -> dict:
        """The commit of a version, of the newest one at a time, or of the newest of all."""
        found, wanted = self._written(), "any version"
        if version is not None:
            found, wanted = found.where(F.col("version") == version), f"version {version}"
        elif timestamp is not None:
            found, wanted = found.where(F.col("committed_at") <= F.lit(timestamp).cast("timestamp_ntz")), f"a version at {timestamp}"
        newest = found.orderBy(F.desc("version")).first()
        if newest is None:
            raise VersionError(f"the table does not have {wanted}")
        if not newest["live"]:
            raise VersionError(f"version {newest['version']} has expired")
        return newest.asDict()

    def read(self, version: int | None = None, timestamp: dt.datetime | None = None) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{self.resolve(version, timestamp)['folder']}")

    def schema_of(self, version: int) -> StructType:
        return self.read(version).schema

    def primary_keys(self, version: int | None = None) -> list[str]:
        return list(self.resolve(version)["primary_keys"])

    def describe(self, version: int | None = None) -> DataFrame:
        """Columns, types and key membership of a version (default: latest)."""
        keys = set(self.primary_keys(version))
        rows = [(i, f.name, f.dataType.simpleString(), f.name in keys)
                for i, f in enumerate(self.read(version).schema.fields, 1)]
        return self.spark.createDataFrame(
            rows, "position int, column_name string, data_type string, is_key boolean")

    def history(self) -> DataFrame:
        return self._written().where("live").select("version", "operation", "rows", "committed_at")

    def drop(self) -> list[int]:
        """Drop the table: none of its versions can be read any more."""
        live = [r["version"] for r in self.versions()]
        if live:
            self._commit(live[-1] + 1, "DROP")
        return live

    def expire(self, retention_hours: float, enforce_guard: bool = True,
               now: dt.datetime | None = None) -> list[int]:
        """Expire versions committed more than ``retention_hours`` ago, always keeping the latest.

        A retention under seven days is refused unless ``enforce_guard`` is off.
        """
        if enforce_guard and retention_hours < RETENTION_GUARD_HOURS:
            raise ValueError(f"retention of {retention_hours} hours is under the "
                             f"{RETENTION_GUARD_HOURS}-hour guard; switch the guard off to allow it")
        cutoff = (now or _utcnow()) - dt.timedelta(hours=retention_hours)
        live = self.versions()
        old = [r["version"] for r in live[:-1] if r["committed_at"] < cutoff]
        if old:
            self._commit(old[-1] + 1, "EXPIRE")
        return old
