"""Versioned Parquet tables with atomic commits for batch loads and streaming jobs.

Each version is written to its own directory and becomes visible once an empty marker file of the same
name exists in `_commits`. A failure before the marker is written leaves the table unchanged.
Concurrent writers are not supported.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlens.operators.aggregates import sum_by
from kithlens.storage.folders import list_names, resolve_hadoop_path, touch

# Retain a superseded version for this many further commits so that in-flight reads can finish.
GRACE_VERSIONS = 16


class VersionStore:
    """Manages the committed version directories under a table path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._own: dict[int, str] = {}
        # Cached on the first commit. This instance is then the only writer, so it does not need to list again.
        self._known: dict[int, str] | None = None

    def committed(self, before: int | None = None) -> dict[int, str]:
        """Map committed version numbers to directories, oldest first, optionally only those below `before`."""
        names = sorted(self._names().items())
        return {
            number: f"{self.path}/{name}"
            for number, name in names
            if before is None or number < before
        }

    def folders(self, before: int | None = None) -> list[str]:
        """Return the directories of the committed versions, oldest first."""
        return list(self.committed(before).values())

    @contextmanager
    def committing(self, number: int | None = None) -> Iterator[str]:
        """Yield a new directory and commit it as version `number` (default: the next) if the block succeeds."""
        if number is None:
            number = max(self.committed(), default=-1) + 1
        name = f"{number:08d}-{uuid.uuid4().hex}"
        yield f"{self.path}/{name}"
        if list_names(self.spark, f"{self.path}/_commits/{number:08d}-*"):
            raise FileExistsError(
                f"another writer has committed version {number} of {self.path}"
            )
        touch(self.spark, f"{self.path}/_commits/{name}")
        self._own[number] = name
        self._known = self._names() | {number: name}

    def retire_own(self, before: int) -> None:
        """Delete versions below `before` that this instance wrote. Versions from other runs are retained."""
        for number in [number for number in self._own if number < before]:
            name = self._own.pop(number)
            del self._known[number]
            for expired_path in (f"{self.path}/_commits/{name}", f"{self.path}/{name}"):
                file_system, hadoop_path = resolve_hadoop_path(self.spark, expired_path)
                file_system.delete(hadoop_path, True)

    def _names(self) -> dict[int, str]:
        if self._known is not None:
            return self._known
        return {
            int(name.partition("-")[0]): name
            for name in list_names(self.spark, f"{self.path}/_commits/[0-9]*")
        }


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.versions = VersionStore(spark, path)
        self.schema = schema

    def exists(self, before: int | None = None) -> bool:
        """Return whether any version is committed, optionally considering only those below `before`."""
        return bool(self.versions.committed(before))

    def _commit(self, rows: DataFrame, number: int | None) -> None:
        # Commits must be idempotent: a restarted stream replays its last batch with the same batch ID.
        if number not in self.versions.committed():
            with self.versions.committing(number) as version_dir:
                rows.write.parquet(version_dir)

    def _scan(self, version_dirs: Sequence[str]) -> DataFrame:
        return self.versions.spark.read.schema(self.schema).parquet(*version_dirs)


class SnapshotTable(_VersionedTable):
    """A table in which each version is a full snapshot that replaces the previous one."""

    def replace(self, rows: DataFrame, number: int | None = None) -> None:
        """Overwrite the table with `rows`, unless version `number` is already committed."""
        self._commit(rows, number)
        self.versions.retire_own(
            before=list(self.versions.committed())[-GRACE_VERSIONS - 1 :][0]
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the last one before version `before`."""
        return self._scan(self.versions.folders(before)[-1:])


class AppendTable(_VersionedTable):
    """An append-only table in which each version adds rows."""

    def append(self, rows: DataFrame, number: int | None = None) -> None:
        """Append `rows`, unless version `number` is already committed."""
        self._commit(rows, number)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those appended before version `before`."""
        return self._scan(self.versions.folders(before))


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per key, in which a version stores only the changed keys.

    The first of every `full_every` versions is a full snapshot, so a read merges at most that many versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        full_every: int = 16,
    ):
        super().__init__(spark, path, f"{schema}, removed boolean, version bigint")
        self.keys = list(keys)
        self.full_every = full_every

    def merge(self, changes: DataFrame, number: int) -> None:
        """Upsert `changes` (one row per key) as version `number`. Keys whose `removed` column is true are deleted."""
        if "removed" not in changes.columns:
            changes = changes.withColumn("removed", F.lit(False))
        rows = changes.withColumn("version", F.lit(number).cast("bigint"))
        prior_versions = self._since_full(before=number)
        if max(prior_versions, default=-1) < self._series_start(number):
            if prior_versions:
                rows = latest_per_key(
                    rows.unionByName(self._scan(list(prior_versions.values()))),
                    self.keys,
                )
            rows = rows.filter(~F.col("removed"))
        self._commit(rows, number)
        self.versions.retire_own(before=self._series_start(number - GRACE_VERSIONS))

    def add(self, increments: DataFrame, number: int) -> None:
        """Add `increments`, which may contain duplicate keys, to the stored totals as version `number`."""
        existing = self.read(
            before=number, matching=increments.select(self.keys).distinct()
        )
        self.merge(sum_by(increments.unionByName(existing), self.keys), number)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the table as it was just before version `before`.

        `matching` holds values for a subset of the key columns; non-matching keys are filtered out before the merge.
        """
        version_dirs = list(self._since_full(before).values())
        rows = self._scan(version_dirs)
        if matching is not None and version_dirs:
            rows = semi_join_null_safe(rows, matching)
        if len(version_dirs) > 1:
            rows = latest_per_key(rows, self.keys).filter(~F.col("removed"))
        return rows.drop("removed", "version")

    def _series_start(self, number: int) -> int:
        return number - number % self.full_every

    def _since_full(self, before: int | None) -> dict[int, str]:
        versions = self.versions.committed(before)
        start = self._series_start(max(versions, default=0))
        return {
            number: version_dir
            for number, version_dir in versions.items()
            if number >= start
        }


def latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest `version` for each key."""
    agg_exprs = [
        F.max_by(name, "version").alias(name)
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*agg_exprs).select(rows.columns)


def semi_join_null_safe(rows: DataFrame, matching: DataFrame) -> DataFrame:
    """Left semi join `rows` to `matching` on all columns of `matching`, using null-safe equality."""
    join_conditions = [
        F.col(f"stored.{name}").eqNullSafe(F.col(f"wanted.{name}"))
        for name in matching.columns
    ]
    return rows.alias("stored").join(
        matching.alias("wanted"), join_conditions, "left_semi"
    )
