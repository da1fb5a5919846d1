"""Reports on message arrival times: consumer stalls and the impact of late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.utc import (
    DAY,
    HOUR,
    MINUTE,
    to_microseconds,
    microseconds_between,
    time_bucket_index,
    time_bucket_start,
    utc_day,
)
from postflow.sources.dataset import read_table


def delivery_stalls(
    spark: SparkSession, data_dir: str, longer_than: timedelta = HOUR
) -> DataFrame:
    """Find long gaps between arrivals that delayed messages, ignoring gaps from an idle source.

    ``n_held_up`` counts messages in the first one-minute bucket after a gap whose delay also
    exceeds the threshold. At least one must have been posted during the gap, so an older late
    message alone does not indicate a stall. The unpartitioned window processes one row per minute,
    so its size is bounded by the time range.
    """
    threshold_us = to_microseconds(max(longer_than, MINUTE))
    delayed_ts = F.when(
        microseconds_between("timestamp", "arrived_at") > threshold_us,
        F.col("timestamp"),
    )
    return (
        read_table(spark, data_dir, "pin_deliveries")
        .groupBy(time_bucket_index("arrived_at", MINUTE))
        .agg(
            F.min("arrived_at").alias("resumed_at"),
            F.max("arrived_at").alias("last_at"),
            F.count(delayed_ts).alias("n_held_up"),
            F.min(delayed_ts).alias("oldest_posted_at"),
            F.max(delayed_ts).alias("newest_posted_at"),
        )
        .withColumn("stalled_from", F.lag("last_at").over(Window.orderBy("resumed_at")))
        .filter(microseconds_between("stalled_from", "resumed_at") > threshold_us)
        .filter("newest_posted_at > stalled_from")
        .select("stalled_from", "resumed_at", "n_held_up", "oldest_posted_at")
    )


def missed_messages_by_wait(
    spark: SparkSession,
    data_dir: str,
    wait_minutes: Sequence[int] = (0, 15, 60, 360, 1440),
) -> DataFrame:
    """Count the late messages a daily report would miss for each grace period after midnight."""
    arrival_offset_us = microseconds_between(
        time_bucket_start("timestamp", DAY), "arrived_at"
    )
    stats_by_wait = (
        F.struct(
            F.lit(wait).alias("wait_minutes"),
            F.count("*").alias("n_messages"),
            F.count_if(arrival_offset_us >= to_microseconds(DAY + wait * MINUTE)).alias(
                "n_missed"
            ),
        )
        for wait in wait_minutes
    )
    return (
        read_table(spark, data_dir, "pin_deliveries")
        .groupBy(utc_day("timestamp").alias("day"))
        .agg(F.array(*stats_by_wait).alias("outcomes"))
        .select("day", F.inline("outcomes"))
        .withColumn("missed_share", F.col("n_missed") / F.col("n_messages"))
    )
