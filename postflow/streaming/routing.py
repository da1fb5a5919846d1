"""Streaming jobs for dead-letter routing, deduplication and late message handling."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.payloads import decode_payload
from postflow.functions.utc import HOUR, to_microseconds, microseconds_between, utc_day
from postflow.operators.cleaning import clean_batch
from postflow.operators.decoding import decode_messages, with_pushdown_barrier
from postflow.operators.running import with_preceding_messages
from postflow.schema import ENVELOPE_SCHEMA, MESSAGE_ENVELOPE_COLUMNS, MESSAGE_SCHEMA
from postflow.sources.dataset import read_table
from postflow.streaming.job import StreamJob, stream_all_messages
from postflow.streaming.replay import replay_in_order
from postflow.workspace import cached


class DeadLetterCleaner(StreamJob):
    """Applies the batch cleaning rules and routes undecodable messages to a dead-letter table.

    Abbreviated follower counts are scaled to their full numeric values.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.clean = self._append_table(
            "clean",
            f"""{ENVELOPE_SCHEMA}, category string, unique_id string, title string,
            description string, followers bigint, tag_list array<string>, is_image_or_video string,
            image_src string, save_location string""",
        )
        self.dead_letters = self._append_table("dead_letters", MESSAGE_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        decoded = with_pushdown_barrier(
            stream, "payload", decode_payload(F.col("value"))
        ).select(
            *MESSAGE_ENVELOPE_COLUMNS,
            "payload.*",
            F.isnull("payload").alias("is_dead"),
            F.when(F.isnull("payload"), F.col("value")).alias("value"),
        )
        return clean_batch(decoded, "scaled").withColumnRenamed(
            "follower_count", "followers"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.clean.append(batch.filter(~F.col("is_dead")), batch_id)
            self.dead_letters.append(batch.filter("is_dead"), batch_id)

    def read(self) -> DataFrame:
        return self.clean.read()


class RetryDeduplicator(StreamJob):
    """Deduplicates posts by timestamp, profile ID and a hash of the raw payload."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.posts = self._append_table(
            "posts",
            """timestamp timestamp, profile_id bigint, unique_id string, category string,
            title string, digest binary, day date""",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        hashed = stream.withColumns(
            {"digest": F.unhex(F.sha2("value", 256)), "day": utc_day("timestamp")}
        )
        passthrough_columns = ["timestamp", "profile_id", "digest", "day"]
        return decode_messages(
            hashed, ["unique_id", "category", "title"], passthrough_columns
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.posts.append_unseen(
            batch, batch_id, key=["timestamp", "profile_id", "digest"]
        )

    def read(self) -> DataFrame:
        return self.posts.read().drop("digest", "day")


class LateMessageRouter(StreamJob):
    """Routes late messages to a separate table.

    A message is late if it is more than ``grace`` older than one at a lower offset in its
    partition. This uses offsets rather than a watermark, so it is independent of batch boundaries.
    Batches must deliver each partition in offset order, as a topic does; otherwise the job fails.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, grace: timedelta = HOUR
    ):
        super().__init__(spark, folder)
        self.grace = grace
        self.on_time = self._append_table("on_time", MESSAGE_SCHEMA)
        self.late = self._append_table(
            "late", f"{MESSAGE_SCHEMA}, newest_before timestamp, late_by_us bigint"
        )
        self.progress = self._keyed_table(
            "progress",
            "partition_id bigint, msg_offset bigint, timestamp timestamp",
            "partition_id",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        progress = self.progress.read(before=batch_id)
        # Each partition's progress row (max offset and timestamp) summarizes all earlier batches.
        combined = progress.unionByName(
            batch.withColumn("is_new", F.lit(True)), allowMissingColumns=True
        )
        with_lateness = (
            with_preceding_messages(combined, newest_before=(F.max, F.col("timestamp")))
            .filter("is_new")
            .withColumn(
                "late_by_us", microseconds_between("timestamp", "newest_before")
            )
        )
        is_late = F.coalesce(
            F.col("late_by_us") > to_microseconds(self.grace), F.lit(False)
        )
        with cached(with_lateness):
            offset_ranges = with_lateness.groupBy("partition_id").agg(
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("msg_offset"),
                F.max("timestamp").alias("timestamp"),
            )
            start_offsets = offset_ranges.select("partition_id", "first_offset").join(
                progress, "partition_id"
            )
            if not start_offsets.filter("first_offset <= msg_offset").isEmpty():
                raise ValueError(
                    f"Batch {batch_id} goes back to offsets that were routed already."
                )
            self.on_time.append(with_lateness.filter(~is_late), batch_id)
            self.late.append(with_lateness.filter(is_late), batch_id)
            batch_progress = offset_ranges.drop("first_offset")
            self.progress.accumulate(
                batch_progress, batch_id, msg_offset=F.max, timestamp=F.max
            )

    def read(self) -> DataFrame:
        return self.late.read().drop("value")


def stream_clean_with_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's decodable messages, cleaned with the same rules as the batch pipeline."""
    return DeadLetterCleaner(spark).run(stream_all_messages(spark, data_dir))


def stream_drop_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's posts without duplicates caused by producer retries."""
    return RetryDeduplicator(spark).run(stream_all_messages(spark, data_dir))


def stream_route_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that arrived more than an hour late, with their lateness."""
    messages = read_table(spark, data_dir, "pin_messages")
    return replay_in_order(
        LateMessageRouter(spark), messages, period=timedelta(weeks=1)
    )
