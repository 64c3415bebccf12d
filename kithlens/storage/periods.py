"""A versioned, time-partitioned table where each batch reads and rewrites only the periods it affects."""

from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithlens.functions.calendar import floor_div
from kithlens.model import MINUTES_PER_MONTH
from kithlens.storage.folders import list_names, resolve_hadoop_path
from kithlens.storage.versions import (
    GRACE_VERSIONS,
    VersionStore,
    latest_per_key,
    semi_join_null_safe,
)

# Period numbers are taken modulo this value, which caps the partitions per version for any time range.
MAX_PERIODS = 1024


class TimePartitionedTable:
    """A table with one row per key, partitioned by version and period of `minutes`. A key's `time` is immutable.

    Each version stores a delta of changed keys. Once a period spans `full_every` versions, it is
    compacted on its next change, so a read merges at most that many versions per period. Rows in each
    file are sorted by the `sorted_by` columns, so filters on those columns can skip most of the file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        time: str,
        minutes: int = MINUTES_PER_MONTH,
        full_every: int = 16,
        sorted_by: Sequence[str] = (),
    ):
        self.versions = VersionStore(spark, path)
        self.keys = list(keys)
        self._schema = f"{schema}, removed boolean, version bigint"
        self._time = time
        self._minutes = minutes
        self._full_every = full_every
        self._sorted_by = sorted_by
        self._parts: dict[str, list[str]] = {}
        # Track the partition directories written by this instance, and those superseded by each version.
        self._own: set[str] = set()
        self._replaced: dict[int, list[str]] = {}

    def periods_near(self, rows: DataFrame, time: str, reach: int = 0) -> set[int]:
        """Return the periods (at most `MAX_PERIODS`) within `reach` minutes of any `time` value in `rows`."""
        first, last = (
            floor_div(F.col(time) + offset, self._minutes) for offset in (-reach, reach)
        )
        periods = rows.select(
            F.explode(F.sequence(first, last)).alias("period")
        ).select(_period_bucket(F.col("period")))
        return {period for (period,) in periods.distinct().collect()}

    def read(
        self,
        before: int | None = None,
        periods: Collection[int] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding version `before`, optionally limited to `periods`.

        `matching` holds values for a subset of the key columns; other keys are filtered out before the merge.
        """
        chains = [
            chain
            for period, chain in self._chains(before).items()
            if periods is None or period in periods
        ]
        df = self._scan([path for chain in chains for path in chain])
        if matching is not None and chains:
            df = semi_join_null_safe(df, matching)
        if any(len(chain) > 1 for chain in chains):
            df = latest_per_key(df, self.keys)
        return df.filter(~F.col("removed")).drop("removed", "version")

    def written(self, before: int, periods: Collection[int]) -> DataFrame:
        """Read an append-only table without a shuffle. Returns the same rows as `read`, possibly with duplicates."""
        chains = self._chains(before)
        return self._scan([path for period in periods for path in chains[period]]).drop(
            "removed", "version"
        )

    def changed_by(self, number: int) -> DataFrame:
        """Return the rows inserted or updated by committed version `number`, without a shuffle."""
        version_dir = self.versions.committed()[number]
        df = self._scan(
            [f"{version_dir}/{name}" for name in self._parts_of(version_dir)]
        )
        return df.filter((F.col("version") == number) & ~F.col("removed")).drop(
            "removed", "version"
        )

    def merge(self, changes: DataFrame, number: int, periods: Collection[int]) -> None:
        """Upsert `changes` (one row per key, all in `periods`) as version `number`, deleting keys flagged `removed`."""
        if number in self.versions.committed():
            return
        if "removed" not in changes.columns:
            changes = changes.withColumn("removed", F.lit(False))
        df = changes.withColumn("version", F.lit(number).cast("bigint"))
        chains = self._chains(number)
        periods_to_compact = [
            period for period in periods if len(chains[period]) >= self._full_every
        ]
        superseded_paths = [
            path for period in periods_to_compact for path in chains[period]
        ]
        if superseded_paths:
            # Keep this version's tombstones so that a period whose rows are all deleted still gets a partition.
            df = latest_per_key(df.unionByName(self._scan(superseded_paths)), self.keys)
            df = df.filter(~F.col("removed") | (F.col("version") == number))
        period = _period_bucket(floor_div(self._time, self._minutes))
        partition_key = F.concat_ws(
            "_",
            F.when(period.isin(periods_to_compact), "whole").otherwise("changes"),
            period,
        )
        df = (
            df.withColumn("part", partition_key)
            .hint("rebalance", "part")
            .sortWithinPartitions("part", *self._sorted_by)
        )
        with self.versions.committing(number) as version_dir:
            df.write.partitionBy("part").parquet(version_dir)
        self._own.update(
            f"{version_dir}/{name}" for name in self._parts_of(version_dir)
        )
        self._replaced[number] = superseded_paths
        self._retire_own(self._replaced.pop(number - GRACE_VERSIONS, []))

    def _chains(self, before: int | None) -> dict[int, list[str]]:
        """Map each period to its delta chain: the paths of its latest full snapshot, if any, and later deltas."""
        chains = defaultdict(list)
        for version_dir in self.versions.folders(before):
            for name in self._parts_of(version_dir):
                kind, _, period = name.removeprefix("part=").partition("_")
                if kind == "whole":
                    chains[int(period)].clear()
                chains[int(period)].append(f"{version_dir}/{name}")
        return chains

    def _parts_of(self, folder: str) -> list[str]:
        if folder not in self._parts:
            self._parts[folder] = list_names(self.versions.spark, f"{folder}/part=*")
        return self._parts[folder]

    def _retire_own(self, paths: list[str]) -> None:
        active_paths = {path for chain in self._chains(None).values() for path in chain}
        for path in self._own.intersection(paths) - active_paths:
            self._own.remove(path)
            fs, hadoop_path = resolve_hadoop_path(self.versions.spark, path)
            fs.delete(hadoop_path, True)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return (
            self.versions.spark.read.schema(self._schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )


def _period_bucket(period: Column) -> Column:
    return F.pmod(period, F.lit(MAX_PERIODS))
