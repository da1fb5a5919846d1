"""Delivery audits: topic partition health, offset gaps and archive lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.payloads import is_json_object
from postflow.functions.utc import HOUR, to_microseconds, microseconds_between, utc_day
from postflow.operators.quantiles import exact_percentiles
from postflow.operators.running import with_preceding_messages
from postflow.schema import MESSAGE_POSITION_COLUMNS
from postflow.sources.dataset import read_table


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offsets, volume and message loss per partition to detect skew or poison messages."""
    partitions = (
        read_table(spark, data_dir, "pin_messages")
        .groupBy("partition_id")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.max("timestamp").alias("newest_at"),
            F.count("*").alias("n_messages"),
            F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias("n_bytes"),
            F.count_if(~is_json_object(F.col("value"))).alias("n_undecodable"),
        )
    )
    return partitions.withColumn(
        "n_missing", F.expr("last_offset - first_offset + 1 - n_messages")
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges per partition, with the timestamps of the adjacent messages."""
    messages = read_table(spark, data_dir, "pin_messages").select(
        *MESSAGE_POSITION_COLUMNS, "timestamp"
    )
    with_previous = with_preceding_messages(
        messages, previous=(F.max, F.struct("msg_offset", "timestamp"))
    )
    prev_offset = F.col("previous.msg_offset")
    offset = F.col("msg_offset")
    return with_previous.filter(prev_offset + 1 < offset).select(
        "partition_id",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("n_missing"),
        F.col("previous.timestamp").alias("time_before"),
        F.col("timestamp").alias("time_after"),
    )


def archive_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between posting and archiving per day, with exact percentiles."""
    lags = (
        read_table(spark, data_dir, "pin_events")
        .filter(F.isnotnull("timestamp"))
        .select(
            utc_day("timestamp").alias("day"),
            utc_day("archived_at").alias("archived_on"),
            microseconds_between("timestamp", "archived_at").alias("lag"),
        )
    )
    totals = lags.groupBy("day").agg(
        F.count("*").alias("n_rows"),
        F.max("lag").alias("max_lag_us"),
        F.count_if(F.col("lag") > to_microseconds(HOUR)).alias("n_over_hour"),
        F.count_if(F.col("archived_on") > F.col("day")).alias("n_after_midnight"),
    )
    percentiles = exact_percentiles(
        lags, "day", "lag", {"p50_lag_us": 50, "p99_lag_us": 99}
    )
    return totals.join(percentiles, "day").select(
        "day",
        "n_rows",
        "p50_lag_us",
        "p99_lag_us",
        "max_lag_us",
        "n_over_hour",
        "n_after_midnight",
    )
