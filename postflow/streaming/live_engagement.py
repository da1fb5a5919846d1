"""Real-time engagement and audience metrics from viewer interactions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import is_engagement, is_kind
from postflow.functions.utc import (
    MINUTE,
    to_microseconds,
    time_bucket_index,
    utc_day,
    utc_month,
)
from postflow.plans.sketches import HLL_PRECISION
from postflow.sources.dataset import stream_table
from postflow.streaming.job import StreamJob


class SlidingEngagement(StreamJob):
    """Counts views and engagements per profile in sliding windows of length ``steps * slide``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        slide: timedelta = 15 * MINUTE,
        steps: int = 4,
    ):
        super().__init__(spark, folder)
        self.slide = slide
        self.steps = steps
        self.seen = self._append_table(
            "seen",
            """interaction_id bigint, profile_id bigint, slot bigint, viewed boolean,
            engaged boolean, day date""",
        )
        self.windows = self._keyed_table(
            "windows",
            """window_start timestamp, profile_id bigint, n_interactions bigint, n_views bigint,
            n_engagements bigint, day date""",
            "window_start",
            "profile_id",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(
            F.isnotnull("profile_id") & F.isnotnull("occurred_at")
        ).select(
            "interaction_id",
            "profile_id",
            time_bucket_index("occurred_at", self.slide).alias("slot"),
            is_kind("view").alias("viewed"),
            is_engagement().alias("engaged"),
            utc_day("occurred_at").alias("day"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.seen.append_unseen(batch, batch_id, key=["interaction_id"])
        count_exprs = {
            "n_interactions": F.count("*"),
            "n_views": F.count_if("viewed"),
            "n_engagements": F.count_if("engaged"),
        }
        # Pre-aggregate by slot to avoid exploding every interaction into its windows.
        slot_counts = (
            self.seen.read_batch(batch_id)
            .groupBy("profile_id", "slot")
            .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
        )
        window_start_slots = F.sequence(F.col("slot") - (self.steps - 1), "slot")
        window_start = F.timestamp_micros(
            F.col("first_slot") * to_microseconds(self.slide)
        )
        totals = (
            slot_counts.withColumn("first_slot", F.explode(window_start_slots))
            .withColumn("window_start", window_start)
            .groupBy("window_start", "profile_id", utc_day("window_start").alias("day"))
            .agg(*(F.sum(name).alias(name) for name in count_exprs))
        )
        self.windows.accumulate(totals, batch_id, **dict.fromkeys(count_exprs, F.sum))

    def read(self) -> DataFrame:
        return self.windows.read().drop("day")


class MonthlyAudience(StreamJob):
    """Estimates distinct viewers per profile and month using stored HyperLogLog sketches.

    Adding a viewer is idempotent, so redeliveries need no deduplication. The ``day`` column holds
    the first day of the month.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.audiences = self._keyed_table(
            "audiences",
            "day date, profile_id bigint, viewers binary, last_seen timestamp",
            "profile_id",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("profile_id", "viewer_id", "occurred_at").dropna()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        sketches = batch.groupBy(
            utc_month("occurred_at").alias("day"), "profile_id"
        ).agg(
            F.hll_sketch_agg("viewer_id", HLL_PRECISION).alias("viewers"),
            F.max("occurred_at").alias("last_seen"),
        )
        self.audiences.accumulate(
            sketches, batch_id, viewers=F.hll_union_agg, last_seen=F.max
        )

    def read(self) -> DataFrame:
        return self.audiences.read().select(
            F.col("day").alias("month"),
            "profile_id",
            F.hll_sketch_estimate("viewers").alias("approx_viewers"),
            "last_seen",
        )


def stream_sliding_profile_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views and engagements per profile in one-hour windows sliding every 15 minutes."""
    return SlidingEngagement(spark).run(
        stream_table(spark, data_dir, "pin_interactions")
    )


def stream_approx_profile_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume all interactions and return approximate distinct viewers per profile and month."""
    return MonthlyAudience(spark).run(stream_table(spark, data_dir, "pin_interactions"))
