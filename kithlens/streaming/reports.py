"""Streaming versions of the standard reports. `profiles` is always a static table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlens.model import IDLE_MINUTES
from kithlens.operators.aggregates import min_per_key, sum_by
from kithlens.operators.filters import above_mean, drop_nulls
from kithlens.operators.joins import union_all
from kithlens.operators.ordering import top_k
from kithlens.plans.reports import (
    friend_visits,
    friends_per_person,
    nationality_counts,
    visits_per_page,
)
from kithlens.sources.incoming import (
    QUARANTINE_SCHEMA,
    select_invalid_lines,
    validate_lines,
    select_valid_lines,
)
from kithlens.storage.versions import AppendTable, KeyedTable, SnapshotTable
from kithlens.streaming.live import LiveTable, deduplicate_stream


class TopPages(LiveTable):
    """Tracks the `k` most visited pages with rank and owner. A page without a profile leaves a gap in the ranks."""

    LEADERS = "id bigint, place int, visits bigint"
    RESULT = f"{LEADERS}, name string, nationality string"

    def __init__(
        self, access_log: DataFrame, profiles: DataFrame, folder: str, k: int = 10
    ):
        super().__init__(visits_per_page(access_log).toDF("id", "visits"), folder)
        self.profiles = profiles.select("id", "name", "nationality")
        self.k = k
        self.leaders = SnapshotTable(self.spark, f"{folder}/leaders", self.LEADERS)
        self.result = SnapshotTable(self.spark, f"{folder}/result", self.RESULT)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Counts never decrease, so the new top k can only come from the previous top k and this batch's pages.
        candidates = batch_df.unionByName(
            self.leaders.read(before=batch_id).drop("place")
        )
        top_pages = top_k(
            candidates.groupBy("id").agg(F.max("visits").alias("visits")),
            "visits",
            self.k,
            "id",
        )
        sorted_pages = top_pages.agg(
            F.sort_array(
                F.collect_list(F.struct(-F.col("visits"), "id", "visits"))
            ).alias("pages")
        )
        ranked = sorted_pages.select(F.posexplode("pages").alias("index", "page"))
        self.leaders.replace(
            ranked.select(
                "page.id", (F.col("index") + 1).alias("place"), "page.visits"
            ),
            batch_id,
        )
        self.result.replace(self.leaders.read().join(self.profiles, "id"), batch_id)


class AccessSummary(LiveTable):
    """Tracks each visitor's total visit count and exact distinct page count."""

    RESULT = "by_who bigint, total_accesses bigint, distinct_pages bigint"

    def __init__(self, access_log: DataFrame, folder: str):
        visits = drop_nulls(access_log, "by_who").select("by_who", "what_page")
        new_pages = deduplicate_stream(visits.dropna()).withColumn(
            "distinct_pages", F.lit(1)
        )
        increments = union_all(
            [visits.withColumn("total_accesses", F.lit(1)), new_pages]
        )
        super().__init__(increments.drop("what_page"), folder)
        self.result = KeyedTable(
            self.spark, f"{folder}/result", self.RESULT, ["by_who"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.result.add(batch_df, batch_id)


class InactiveUsers(LiveTable):
    """Tracks users inactive for more than `idle_minutes`, relative to the latest event time in the stream."""

    RESULT = "id bigint, name string, last_access bigint, idle_for bigint"

    def __init__(
        self,
        access_log: DataFrame,
        profiles: DataFrame,
        folder: str,
        idle_minutes: int = IDLE_MINUTES,
    ):
        # Keep null visitor IDs as one group, because their rows also advance the latest event time.
        visits = drop_nulls(access_log, "access_time").withColumnRenamed("by_who", "id")
        super().__init__(
            min_per_key(visits, ["id"], "access_time", "last_access"), folder
        )
        self.profiles = profiles.select("id", "name")
        self.idle_minutes = idle_minutes
        self.latest = KeyedTable(
            self.spark, f"{folder}/latest", "id bigint, last_access bigint", ["id"]
        )
        self.result = SnapshotTable(self.spark, f"{folder}/result", self.RESULT)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.latest.merge(batch_df, batch_id)
        latest = self.latest.read()
        idle_times = latest.withColumn(
            "idle_for", F.col("last_access") - latest.agg(F.min("last_access")).scalar()
        )
        self.result.replace(
            self.profiles.join(
                idle_times.filter(F.col("idle_for") > self.idle_minutes), "id"
            ),
            batch_id,
        )


class PopularUsers(LiveTable):
    """Tracks friend counts and flags users above the mean. A user can lose the flag as the mean rises."""

    COUNTS = "id bigint, friend_count bigint"

    def __init__(self, friendships: DataFrame, folder: str):
        super().__init__(friends_per_person(friendships), folder)
        self.counts = KeyedTable(self.spark, f"{folder}/counts", self.COUNTS, ["id"])
        self.result = SnapshotTable(
            self.spark, f"{folder}/result", f"{self.COUNTS}, is_popular boolean"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.merge(batch_df, batch_id)
        counts = self.counts.read()
        self.result.replace(
            counts.withColumn("is_popular", above_mean(counts, "friend_count")),
            batch_id,
        )


class UnvisitedFriends(LiveTable):
    """Tracks (user, friend) pairs where the user has not visited the friend, regardless of which stream is ahead."""

    RESULT = "user_id bigint, friend_id bigint"

    def __init__(self, friendships: DataFrame, access_log: DataFrame, folder: str):
        super().__init__(friend_visits(friendships, access_log), folder)
        self.result = KeyedTable(
            self.spark, f"{folder}/result", self.RESULT, ["user_id", "friend_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.result.merge(batch_df.withColumnRenamed("visited", "removed"), batch_id)


class NationalityCounts(LiveTable):
    """Counts users per nationality as profiles change. The highest `line_id` wins, regardless of arrival order."""

    CHANGED = "id bigint, nationality string, line_id bigint"

    def __init__(self, profile_lines: DataFrame, profiles: DataFrame, folder: str):
        super().__init__(validate_lines(profile_lines, "profile_lines"), folder)
        self.profiles = profiles.select("id", "nationality")
        self.quarantine = AppendTable(
            self.spark, f"{folder}/quarantine", QUARANTINE_SCHEMA.toDDL()
        )
        self.changed = KeyedTable(self.spark, f"{folder}/changed", self.CHANGED, ["id"])
        self.result = SnapshotTable(
            self.spark, f"{folder}/result", "nationality string, user_count bigint"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(select_invalid_lines(batch_df), batch_id)
        changes = self.workspace.store(
            self._moves(
                select_valid_lines(batch_df).select("id", "nationality", "line_id"),
                batch_id,
            )
        )
        self.changed.merge(changes.select("id", "new.*"), batch_id)

        has_snapshot = self.result.exists(before=batch_id)
        previous_counts = (
            self.result.read(before=batch_id)
            if has_snapshot
            else nationality_counts(self.profiles)
        )
        increments = changes.select("new.nationality", F.lit(1).alias("user_count"))
        decrements = drop_nulls(changes, "old").select(
            "old.nationality", F.lit(-1).alias("user_count")
        )
        counts = sum_by(
            union_all([previous_counts, increments, decrements]), ["nationality"]
        )
        self.result.replace(counts.filter(F.col("user_count") > 0), batch_id)

    def _moves(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Return (id, old, new) for each ID in `lines`. A static profile has no `line_id`, so any line supersedes it."""
        ids = lines.select("id").distinct()
        existing = [
            self.profiles.join(ids, "id", "left_semi"),
            self.changed.read(before=batch_id, matching=ids),
        ]
        revision = F.struct("line_id", "nationality")
        return (
            union_all([lines, union_all(existing).withColumn("known", F.lit(True))])
            .groupBy("id")
            .agg(
                F.max(F.when(F.col("known"), revision)).alias("old"),
                F.max(revision).alias("new"),
            )
        )
