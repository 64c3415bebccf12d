"""Streaming jobs over visit events: ingestion, traffic windows, sessionization and burst detection.

Tables that grow with the log are partitioned into periods of `period` minutes, and a batch reads and
compacts only the partitions near its own event times. Choose `period` so that each partition holds few
batches, and do not change it for an existing job folder.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithlens.functions.calendar import floor_div
from kithlens.model import (
    ACCESS_LOG,
    MINUTES_PER_DAY,
    MINUTES_PER_MONTH,
    REPORTED,
    SESSION_GAP_MINUTES,
)
from kithlens.operators.aggregates import count_by, sum_by
from kithlens.operators.filters import drop_nulls
from kithlens.operators.joins import union_all
from kithlens.operators.spans import (
    build_activity_spans,
    assign_session_numbers,
    filter_valid_visits,
)
from kithlens.plans.activity import get_visitor_nationalities
from kithlens.sources.incoming import (
    QUARANTINE_SCHEMA,
    select_invalid_lines,
    validate_lines,
    select_valid_lines,
)
from kithlens.storage.periods import TimePartitionedTable
from kithlens.storage.versions import AppendTable, KeyedTable
from kithlens.streaming.live import LiveTable, deduplicate_stream


class AccessIngest(LiveTable):
    """Ingests raw access lines into a typed, deduplicated table and quarantines invalid lines."""

    def __init__(self, access_lines: DataFrame, folder: str):
        # Deduplicate valid lines on their parsed values only, and invalid lines on their source.
        is_valid = F.col("reason").isNull()
        lines = validate_lines(access_lines, "access_lines").select(
            *[F.when(is_valid, F.col(name)).alias(name) for name in ACCESS_LOG.names],
            *[
                F.when(~is_valid, F.col(name)).alias(name)
                for name in QUARANTINE_SCHEMA.names
            ],
        )
        super().__init__(deduplicate_stream(lines), folder)
        self.quarantine = AppendTable(
            self.spark, f"{folder}/quarantine", QUARANTINE_SCHEMA.toDDL()
        )
        self.result = AppendTable(self.spark, f"{folder}/result", ACCESS_LOG.toDDL())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(select_invalid_lines(batch_df), batch_id)
        self.result.append(
            select_valid_lines(batch_df).select(ACCESS_LOG.names), batch_id
        )


class TrafficWindows(LiveTable):
    """Counts visits and reports per visitor nationality in `length`-minute windows sliding every `slide` minutes."""

    RESULT = "window_from bigint, nationality string, visits bigint, reports bigint"

    def __init__(
        self,
        access_log: DataFrame,
        profiles: DataFrame,
        folder: str,
        length: int = MINUTES_PER_DAY,
        slide: int = 360,
    ):
        if length % slide:
            raise ValueError("the window length must be a multiple of the slide")
        visits = drop_nulls(access_log, "access_time").select(
            "by_who",
            floor_div("access_time", slide).alias("pane"),
            F.lit(1).alias("visits"),
            (F.col("access_type") == REPORTED).cast("int").alias("reports"),
        )
        super().__init__(visits, folder)
        self.nationalities = get_visitor_nationalities(profiles)
        self.length, self.slide = length, slide
        self.result = KeyedTable(
            self.spark, f"{folder}/result", self.RESULT, ["window_from", "nationality"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate to one row per pane and nationality before exploding into overlapping windows.
        visitor_counts = sum_by(batch_df, ["by_who", "pane"]).join(
            self.nationalities, "by_who", "left"
        )
        pane_counts = self.workspace.store(
            sum_by(visitor_counts.drop("by_who"), ["pane", "nationality"])
        )
        last_start = F.col("pane") * self.slide
        window_starts = F.sequence(
            last_start - (self.length - self.slide), last_start, F.lit(self.slide)
        )
        self.result.add(
            pane_counts.withColumn("window_from", F.explode(window_starts)).drop(
                "pane"
            ),
            batch_id,
        )


class VisitSessions(LiveTable):
    """Sessionizes visits per visitor. A late visit can extend a session or merge two, replacing the existing rows.

    A session is written to every time partition it overlaps, so lookups find it regardless of its length.
    """

    RESULT = "by_who bigint, start_time bigint, end_time bigint, visits bigint"

    def __init__(
        self,
        access_log: DataFrame,
        folder: str,
        gap: int = SESSION_GAP_MINUTES,
        period: int = MINUTES_PER_MONTH,
    ):
        super().__init__(
            filter_valid_visits(access_log).select("by_who", "access_time"), folder
        )
        self.gap, self.period = gap, period
        schema = f"{self.RESULT}, filed_at bigint"
        key_columns = ["by_who", "start_time", "filed_at"]
        self.result = TimePartitionedTable(
            self.spark, f"{folder}/result", schema, key_columns, "filed_at", period
        )

    def read(self) -> DataFrame:
        return (
            self.result.read()
            .filter(F.col("filed_at") <= F.col("end_time"))
            .drop("filed_at")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        partitions = self.result.periods_near(batch_df, "access_time", self.gap)
        existing = (
            self.result.read(batch_id, partitions, batch_df.select("by_who").distinct())
            .drop("filed_at")
            .distinct()
        )
        spans = union_all(
            [existing, build_activity_spans(batch_df, self.gap)]
        ).withColumn("is_new", F.col("slot").isNotNull())
        sessionized = self.workspace.store(assign_session_numbers(spans, self.gap))
        upserts = (
            sessionized.groupBy("by_who", "session_no")
            .agg(
                F.max("start_time").alias("start_time"),
                F.min("end_time").alias("end_time"),
                F.sum("visits").alias("visits"),
                F.bool_or("is_new").alias("is_new"),
            )
            .filter("is_new")
            .select(*existing.columns, F.lit(False).alias("removed"))
        )
        superseded = sessionized.filter(~F.col("is_new") & ~F.col("opens")).select(
            existing.columns
        )
        deletes = superseded.join(
            upserts, ["by_who", "start_time"], "left_anti"
        ).withColumn("removed", F.lit(True))
        bounds = [
            floor_div(name, self.period) * self.period
            for name in ("end_time", "start_time")
        ]
        changes = union_all([upserts, deletes]).withColumn(
            "filed_at", F.explode(F.sequence(*bounds, F.lit(self.period)))
        )
        self.result.merge(changes, batch_id, partitions)


class VisitBursts(LiveTable):
    """Detects visitors who access at least `min_pages` distinct pages in a tumbling window of `slot_minutes`.

    The result holds each burst's running count. The `alerts` table gets one row per burst, in the
    batch where it first reaches the threshold.
    """

    RESULT = "by_who bigint, slot_from bigint, distinct_pages bigint"
    SLOT = ["by_who", "slot_from"]

    def __init__(
        self,
        access_log: DataFrame,
        folder: str,
        slot_minutes: int = 10,
        min_pages: int = 15,
        period: int = MINUTES_PER_MONTH,
    ):
        slot_from = (floor_div("access_time", slot_minutes) * slot_minutes).alias(
            "slot_from"
        )
        page_visits = drop_nulls(filter_valid_visits(access_log), "what_page").select(
            "by_who", slot_from, "what_page"
        )
        super().__init__(deduplicate_stream(page_visits).select(self.SLOT), folder)
        self.min_pages = min_pages
        self.counts = TimePartitionedTable(
            self.spark,
            f"{folder}/counts",
            self.RESULT,
            self.SLOT,
            "slot_from",
            period,
            sorted_by=["distinct_pages"],
        )
        self.alerts = AppendTable(
            self.spark, f"{folder}/alerts", f"{self.RESULT}, batch bigint"
        )
        self.result = TimePartitionedTable(
            self.spark, f"{folder}/result", self.RESULT, self.SLOT, "slot_from", period
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        partitions = self.counts.periods_near(batch_df, "slot_from")
        # This filter makes both consumers of `increments` need the count, so they share one scan and shuffle of the batch.
        increments = count_by(batch_df, self.SLOT, "distinct_pages").filter(
            F.col("distinct_pages") > 0
        )
        existing = self.counts.read(batch_id, partitions, increments.select(self.SLOT))
        self.counts.merge(
            sum_by(union_all([increments, existing]), self.SLOT), batch_id, partitions
        )
        bursts = self.counts.changed_by(batch_id).filter(
            F.col("distinct_pages") >= self.min_pages
        )
        self.result.merge(bursts, batch_id, partitions)
        new_bursts = self.result.changed_by(batch_id).join(
            self.result.written(batch_id, partitions), self.SLOT, "left_anti"
        )
        self.alerts.append(
            new_bursts.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id
        )


class ReturnVisits(LiveTable):
    """Finds visits that the page owner reciprocates 1 to `limit` minutes later, each with its earliest return visit."""

    SEEN = "access_id bigint, by_who bigint, what_page bigint, access_time bigint"
    RESULT = f"{SEEN}, reply_id bigint, delay bigint"

    # Time bucket width for matching a user pair's visits, in multiples of `limit`. Adjacent buckets overlap by `limit`.
    LIMITS_PER_STRETCH = 8
    # Maximum number of 64-bit words in the bitmap that prefilters stored visits. This bounds the broadcast size.
    BITMAP_WORDS = 2**18

    def __init__(
        self,
        access_log: DataFrame,
        folder: str,
        limit: int = 60,
        period: int = MINUTES_PER_MONTH,
    ):
        non_self_visits = filter_valid_visits(access_log).filter(
            F.col("by_who") != F.col("what_page")
        )
        super().__init__(non_self_visits.drop("access_type"), folder)
        self.limit = limit
        self.seen = TimePartitionedTable(
            self.spark,
            f"{folder}/seen",
            self.SEEN,
            self.updates.columns,
            "access_time",
            period,
        )
        self.result = TimePartitionedTable(
            self.spark,
            f"{folder}/result",
            self.RESULT,
            ["access_id"],
            "access_time",
            period,
        )

    def read(self) -> DataFrame:
        return self.result.read().drop("access_time")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        partitions = self.seen.periods_near(batch_df, "access_time", self.limit)
        self.seen.merge(batch_df, batch_id, partitions)
        candidates = self._may_have_counterpart(
            self.seen.written(batch_id, partitions), batch_df
        ).unionByName(batch_df)
        matches = self.workspace.store(self._answered(candidates))
        existing = self.result.read(
            batch_id, partitions, matches.select("access_id").distinct()
        )
        upserts = (
            matches.unionByName(existing)
            .groupBy(batch_df.columns)
            .agg(F.min(F.struct("delay", "reply_id")).alias("reply"))
        )
        self.result.merge(
            upserts.select(*batch_df.columns, "reply.*"), batch_id, partitions
        )

    def _may_have_counterpart(
        self, visits: DataFrame, new_visits: DataFrame
    ) -> DataFrame:
        """Prefilter `visits` to those that may have a reciprocal visit in `new_visits` within `limit` minutes.

        As with a Bloom filter, hash collisions cause false positives. Rejected rows are scanned but never shuffled.
        """
        latest, earliest = visits.agg(
            F.min("access_time"), F.max("access_time")
        ).first()
        if latest is None:
            return visits
        access_time = F.col("access_time")
        in_range = new_visits.filter(
            access_time.between(latest - self.limit, earliest + self.limit)
        )
        time_buckets = F.explode(
            F.sequence(
                self._stretch(access_time - self.limit),
                self._stretch(access_time + self.limit),
            )
        )
        word, mask = self._bit_for(F.xxhash64("what_page", "by_who", "stretch"))
        bitmap = (
            in_range.withColumn("stretch", time_buckets)
            .groupBy(word.alias("word"))
            .agg(F.bit_or(mask).alias("bits"))
        )
        word, mask = self._bit_for(
            F.xxhash64("by_who", "what_page", self._stretch(access_time))
        )
        is_set = (word == F.col("word")) & (mask.bitwiseAND(F.col("bits")) != 0)
        return visits.join(F.broadcast(bitmap), is_set, "left_semi")

    def _answered(self, visits: DataFrame) -> DataFrame:
        """Match each visit to its earliest return visit in one time-ordered pass per user pair and time bucket."""
        access_time = F.col("access_time")
        is_forward = F.col("by_who") < F.col("what_page")
        time_buckets = F.explode(
            F.sequence(
                self._stretch(access_time), self._stretch(access_time + self.limit)
            )
        )
        pair_window = Window.partitionBy(
            F.least("by_who", "what_page"), F.greatest("by_who", "what_page"), "stretch"
        )
        reply_window = pair_window.orderBy(access_time).rangeBetween(
            Window.unboundedPreceding, -1
        )
        # Invert the ID so that ties between replies in the same minute go to the smallest ID.
        sort_key = F.struct(
            access_time, F.bitwise_not("access_id").alias("inverted_id")
        )
        reverse_reply, forward_reply = (
            F.max(F.when(cond, sort_key)).over(reply_window)
            for cond in (~is_forward, is_forward)
        )
        return (
            visits.withColumn("stretch", time_buckets)
            .withColumn(
                "reply", F.when(is_forward, reverse_reply).otherwise(forward_reply)
            )
            .withColumns(
                {
                    "reply_id": F.bitwise_not("reply.inverted_id"),
                    "delay": access_time - F.col("reply.access_time"),
                }
            )
            .filter(
                (F.col("stretch") == self._stretch(access_time))
                & (F.col("delay") <= self.limit)
            )
            .select(*visits.columns, "reply_id", "delay")
        )

    def _stretch(self, access_time: Column) -> Column:
        return floor_div(access_time, self.LIMITS_PER_STRETCH * self.limit)

    def _bit_for(self, hash_col: Column) -> tuple[Column, Column]:
        """Map a hash to a bitmap word index and a single-bit mask."""
        mask = F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.shiftrightunsigned(hash_col, 58).cast("int"),
        )
        return F.pmod(hash_col, F.lit(self.BITMAP_WORDS)), mask
