"""Sessionization of posting activity."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.utc import (
    MINUTE,
    to_microseconds,
    microseconds_between,
    time_bucket_index,
    utc_day,
)
from postflow.operators.decoding import decode_messages
from postflow.operators.matching import semi_join_stored
from postflow.operators.skew import MAX_BROADCAST_ROWS, HotKeys
from postflow.streaming.job import StreamJob, stream_all_messages
from postflow.workspace import cached

SESSION_SCHEMA = (
    "profile_id bigint, session_start timestamp, last_post_at timestamp, n_pins bigint"
)


class PostingSessions(StreamJob):
    """Groups each profile's posts into sessions separated by more than ``gap`` of inactivity.

    Late posts can extend or merge sessions. Spark's session windows require a watermark and cannot
    count distinct values, so state is a table of partial aggregates (*parts*), one per session and
    category. Each new post starts as its own part. In both tables, ``day`` is the date of the
    session's last post.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        gap: timedelta = 30 * MINUTE,
    ):
        super().__init__(spark, folder)
        self.gap = gap
        session_key = ("profile_id", "session_start")
        self.parts = self._keyed_table(
            "parts",
            f"{SESSION_SCHEMA}, category string, day date",
            *session_key,
            "category",
        )
        self.sessions = self._keyed_table(
            "sessions", f"{SESSION_SCHEMA}, n_categories bigint, day date", *session_key
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_messages(
            stream.filter(F.isnotnull("profile_id")), ["category"]
        ).select(
            "profile_id",
            F.col("timestamp").alias("session_start"),
            F.col("timestamp").alias("last_post_at"),
            F.lit(1).alias("n_pins"),
            "category",
            utc_day("timestamp").alias("day"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not self.parts.has_batches(before=batch_id):
            self._store(batch, batch_id, replacing=None)
            return
        with cached(batch), cached(
            self._parts_within_reach(batch, batch_id)
        ) as affected_parts:
            self._store(
                batch.unionByName(affected_parts), batch_id, replacing=affected_parts
            )

    def read(self) -> DataFrame:
        return self.sessions.read().drop("day")

    def _parts_within_reach(self, posts: DataFrame, batch_id: int) -> DataFrame:
        """Return stored session parts within ``gap`` of the time range of a profile's new posts."""
        gap_us = to_microseconds(self.gap)
        time_ranges = posts.groupBy("profile_id").agg(
            F.timestamp_micros(F.unix_micros(F.min("session_start")) - gap_us).alias(
                "reach_from"
            ),
            F.timestamp_micros(F.unix_micros(F.max("session_start")) + gap_us).alias(
                "reach_to"
            ),
        )
        first_day, n_profiles = time_ranges.agg(
            F.min(utc_day("reach_from")), F.count("*")
        ).first()
        stored_parts = self.parts.read(
            since=first_day,
            before=batch_id,
            choose_keys=lambda parts: semi_join_stored(
                parts, time_ranges, ["profile_id"]
            ),
        )
        if n_profiles <= MAX_BROADCAST_ROWS:
            joined = stored_parts.join(F.broadcast(time_ranges), "profile_id")
        else:
            joined = HotKeys.find(stored_parts, "profile_id").join(
                stored_parts, time_ranges
            )
        overlapping = joined.filter(
            "last_post_at >= reach_from AND session_start <= reach_to"
        )
        return overlapping.select(*stored_parts.columns)

    def _store(
        self, parts: DataFrame, batch_id: int, replacing: DataFrame | None
    ) -> None:
        slot = time_bucket_index("session_start", self.gap).alias("slot")
        slot_totals = parts.groupBy("profile_id", slot, "category").agg(
            F.min("session_start").alias("first"),
            F.max("last_post_at").alias("last"),
            F.sum("n_pins").alias("n_pins"),
        )
        session_columns = ["profile_id", "session_start", "last_post_at", "day"]
        with cached(slot_totals):
            merged_parts = (
                slot_totals.join(
                    self._sessions_of_slots(slot_totals), ["profile_id", "slot"]
                )
                .groupBy(*session_columns, "category")
                .agg(F.sum("n_pins").alias("n_pins"))
            )
            self.parts.upsert(merged_parts, batch_id, replacing)
        sessions = (
            self.parts.read_batch(batch_id)
            .groupBy(*session_columns)
            .agg(
                F.sum("n_pins").alias("n_pins"),
                F.count("category").alias("n_categories"),
            )
        )
        self.sessions.upsert(sessions, batch_id, replacing)

    def _sessions_of_slots(self, slot_totals: DataFrame) -> DataFrame:
        """Assign each of a profile's time slots to a session.

        A slot is as long as the gap, so all parts that start in it belong to the same session. The
        per-profile window therefore processes one row per slot, regardless of post volume.
        """
        slots = slot_totals.groupBy("profile_id", "slot").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
        profile_window = Window.partitionBy("profile_id").orderBy("slot")
        previous_end = F.max("last").over(
            profile_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = microseconds_between(previous_end, "first") <= to_microseconds(
            self.gap
        )
        session_window = Window.partitionBy("profile_id", "session_start")
        return (
            slots.withColumn(
                "opens", F.when(is_within_gap, None).otherwise(F.col("first"))
            )
            .withColumn("session_start", F.max("opens").over(profile_window))
            .withColumn("last_post_at", F.max("last").over(session_window))
            .withColumn("day", utc_day("last_post_at"))
            .drop("first", "last", "opens")
        )


def stream_posting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the whole topic and return all posting sessions, including open ones."""
    return PostingSessions(spark).run(stream_all_messages(spark, data_dir))
