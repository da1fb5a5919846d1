"""Reconciliation of the archive with the topic. The two overlap, and the archiver can lag.

A *post* is identified by its pin id and record timestamp. Either source may contain duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import has_pin_id
from postflow.functions.utc import utc_year
from postflow.operators.decoding import decode_messages
from postflow.operators.ranking import first_per_key
from postflow.schema import MESSAGE_POSITION_COLUMNS, TABLE_SCHEMAS
from postflow.sources import files
from postflow.sources.dataset import read_table, table_path
from postflow.workspace import new_folder

POST_KEY = ["unique_id", "timestamp"]

# Recovered rows also record the partition and offset of their source message.
RECOVERED_SCHEMA = (
    f"{TABLE_SCHEMAS['pin_events']}, partition_id bigint, msg_offset bigint"
)


def read_event_archive(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read archived events from the Parquet ``paths``, skipping any that do not exist."""
    existing_paths = [path for path in paths if files.exists(spark, path)]
    return spark.read.schema(RECOVERED_SCHEMA).parquet(*existing_paths)


def _filter_to_retention_window(archived: DataFrame, messages: DataFrame) -> DataFrame:
    """Return distinct archived post keys, scanning only the topic's retention window."""
    min_micros, max_micros = messages.agg(
        F.unix_micros(F.min("timestamp")), F.unix_micros(F.max("timestamp"))
    ).first()
    in_retention_window = F.col("timestamp").between(
        F.timestamp_micros(F.lit(min_micros)), F.timestamp_micros(F.lit(max_micros))
    )
    return (
        archived.filter(in_retention_window & has_pin_id()).select(*POST_KEY).distinct()
    )


def backfill_archive(messages: DataFrame, archive_paths: Sequence[str]) -> None:
    """Deduplicate the topic's posts and append the missing ones to the last archive path.

    The other paths are read-only. The backfill is idempotent.
    """
    archived = read_event_archive(messages.sparkSession, archive_paths)
    archived_keys = _filter_to_retention_window(archived, messages)
    posts = first_per_key(
        decode_messages(messages).filter(has_pin_id()),
        POST_KEY,
        MESSAGE_POSITION_COLUMNS,
    )

    last_event_id = archived.agg(F.max("event_id")).first()[0] or 0
    recovered = posts.join(archived_keys, POST_KEY, "left_anti").withColumns(
        {
            "event_id": F.monotonically_increasing_id() + (last_event_id + 1),
            "archived_at": F.current_timestamp(),
        }
    )
    with files.appending(recovered.select(*archived.columns)) as writer:
        writer.parquet(archive_paths[-1])


def archive_catch_up_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the archive with missing posts from the topic, and return the appended rows.

    The source dataset is not modified: recovered rows are written to a separate directory.
    """
    backfill_path = new_folder(spark, "recovered")
    backfill_archive(
        read_table(spark, data_dir, "pin_messages"),
        [table_path(data_dir, "pin_events"), backfill_path],
    )
    return read_event_archive(spark, [backfill_path]).select(
        *POST_KEY, *MESSAGE_POSITION_COLUMNS, "profile_id", "category", "title"
    )


def archiver_lag_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages with a pin id whose post is not yet archived, per topic partition.

    ``replay_from`` is the offset at which a consumer would have to start to get all of them.
    """
    messages = read_table(spark, data_dir, "pin_messages")
    archived_keys = _filter_to_retention_window(
        read_table(spark, data_dir, "pin_events"), messages
    )
    topic_posts = (
        decode_messages(messages, ["unique_id"])
        .filter(has_pin_id())
        .groupBy(*POST_KEY, "partition_id")
        .agg(F.count("*").alias("n_copies"), F.min("msg_offset").alias("msg_offset"))
    )

    def when_unarchived(column: str) -> Column:
        return F.when(F.isnull("is_archived"), F.col(column))

    return (
        topic_posts.join(
            archived_keys.withColumn("is_archived", F.lit(True)), POST_KEY, "left"
        )
        .groupBy("partition_id")
        .agg(
            F.sum("n_copies").alias("n_messages"),
            F.sum(when_unarchived("n_copies").otherwise(0)).alias("n_waiting"),
            F.min(when_unarchived("msg_offset")).alias("replay_from"),
            F.min(when_unarchived("timestamp")).alias("waiting_since"),
        )
    )


def history_plus_realtime_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct posts per year and category across the archive and the topic.

    A post's category comes from its first archive row, falling back to its first message.
    """
    archived = read_table(spark, data_dir, "pin_events").select(
        *POST_KEY, "category", "event_id", F.lit(False).alias("topic_only")
    )
    topic_posts = decode_messages(
        read_table(spark, data_dir, "pin_messages"),
        ["unique_id", "category"],
        keep=["timestamp", *MESSAGE_POSITION_COLUMNS],
    ).withColumn("topic_only", F.lit(True))
    combined = archived.unionByName(topic_posts, allowMissingColumns=True).filter(
        has_pin_id() & F.isnotnull("timestamp")
    )
    posts = first_per_key(
        combined, POST_KEY, ["topic_only", "event_id", *MESSAGE_POSITION_COLUMNS]
    )
    return posts.groupBy(utc_year("timestamp").alias("year"), "category").agg(
        F.count("*").alias("n_pins"),
        F.count_if(~F.col("topic_only")).alias("n_archived"),
        F.count_if("topic_only").alias("n_topic_only"),
    )
