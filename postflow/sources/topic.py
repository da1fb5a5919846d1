"""The topic that delivers ingested pins to consumers, backed by Kafka or a Parquet folder.

Both backends produce ``partition_id, msg_offset, timestamp, profile_id, value``. A subscription
starts from ``"earliest"``, ``"latest"`` or a timestamp. The starting position only applies to the
first run; later runs resume from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postflow.functions.payloads import encode_payload
from postflow.operators.skew import broadcast_if_small
from postflow.schema import MESSAGE_SCHEMA
from postflow.sources import files, sinks
from postflow.sources.dataset import stream_parquet, table_path

StartingPosition = str | datetime

# Kafka header containing the time a pin was posted, in microseconds since the Unix epoch.
POSTED_AT_HEADER = "posted_at_us"

_START_OFFSETS_SCHEMA = "file_name string, partition_id bigint, start_offset bigint"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic keyed by the poster's profile ID. Requires Spark's Kafka connector.

    ``options`` are passed to the connector, e.g. security settings, ``maxOffsetsPerTrigger``, or
    ``maxRecordsPerPartition`` to split a hot partition across multiple tasks.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self, starting: StartingPosition) -> dict[str, str]:
        """Return the Kafka source options for a starting position."""
        if isinstance(starting, datetime):
            starting_options = {
                "startingTimestamp": str(int(starting.timestamp() * 1000)),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        else:
            starting_options = {"startingOffsets": starting}
        return {
            **self._connection(),
            "subscribe": self.name,
            "includeHeaders": "true",
            **starting_options,
        }

    def sink_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {**self._connection(), "topic": self.name}

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    @staticmethod
    def to_records(events_df: DataFrame) -> DataFrame:
        """Serialize pin events as Kafka records.

        The event time is stored in a header because the record timestamp is the send time.
        """
        key, posted_at = (
            column.cast("string").cast("binary")
            for column in (F.col("profile_id"), F.unix_micros("timestamp"))
        )
        header = F.struct(
            F.lit(POSTED_AT_HEADER).alias("key"), posted_at.alias("value")
        )
        return events_df.select(
            key.alias("key"),
            encode_payload().alias("value"),
            F.array(header).alias("headers"),
        )

    @staticmethod
    def to_messages(records_df: DataFrame) -> DataFrame:
        """Convert Kafka records to the message schema.

        Falls back to the record timestamp if the event-time header is missing or invalid.
        """
        header = F.get(
            F.filter("headers", lambda header: header["key"] == POSTED_AT_HEADER), 0
        )
        posted_at = F.timestamp_micros(
            header["value"].cast("string").try_cast("bigint")
        )
        return records_df.select(
            F.col("partition").cast("bigint").alias("partition_id"),
            F.col("offset").alias("msg_offset"),
            F.coalesce(posted_at, "timestamp").alias("timestamp"),
            F.col("key").cast("string").try_cast("bigint").alias("profile_id"),
            "value",
        )

    def subscribe(
        self, spark: SparkSession, starting: StartingPosition, checkpoint: str | None
    ) -> DataFrame:
        """See :func:`read_topic`. The connector checkpoints its own starting offsets."""
        reader = spark.readStream.format("kafka").options(
            **self.source_options(starting)
        )
        return self.to_messages(reader.load())

    def publish(self, events_df: DataFrame) -> None:
        """See :func:`publish_events`. Task retries may produce duplicate messages."""
        self.to_records(events_df).write.format("kafka").options(
            **self.sink_options()
        ).save()

    def publish_stream(
        self, events_df: DataFrame, checkpoint: str, trigger: str | None = None
    ) -> StreamingQuery:
        """Publish a stream of pin events with at-least-once delivery."""
        writer = (
            self.to_records(events_df)
            .writeStream.format("kafka")
            .options(**self.sink_options())
        )
        return sinks.start(writer, checkpoint, trigger)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, for reading a topic dump or running without a broker.

    The starting position only filters files that existed when the subscription first started.
    Later files are read in full, regardless of their offsets. ``options``, such as
    ``maxFilesPerTrigger``, are passed to Spark's file source.
    """

    path: str
    partitions: int = 8
    options: Mapping[str, str] = field(default_factory=dict)

    def to_records(self, events_df: DataFrame) -> DataFrame:
        """Serialize pin events as messages.

        With no broker to assign partitions and offsets, both derive from the unique ``sequence``.
        """
        return events_df.select(
            F.pmod("sequence", F.lit(self.partitions)).alias("partition_id"),
            F.col("sequence").alias("msg_offset"),
            "timestamp",
            "profile_id",
            encode_payload().alias("value"),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def subscribe(
        self, spark: SparkSession, starting: StartingPosition, checkpoint: str | None
    ) -> DataFrame:
        """See :func:`read_topic`."""
        messages_df = stream_parquet(spark, self.path, MESSAGE_SCHEMA, **self.options)
        if checkpoint is None and starting != "earliest":
            raise ValueError(
                "A folder topic needs the checkpoint folder to save where it started."
            )
        offsets_path = (
            self._saved_starts(spark, starting, checkpoint) if checkpoint else None
        )
        if offsets_path is None:
            return messages_df
        start_offsets_df = broadcast_if_small(
            spark.read.schema(_START_OFFSETS_SCHEMA).parquet(offsets_path)
        )
        is_in_range = F.isnull("start_offset") | (
            F.col("msg_offset") >= F.col("start_offset")
        )
        with_file_name_df = messages_df.select("*", "_metadata.file_name")
        filtered_df = with_file_name_df.join(
            start_offsets_df, ["file_name", "partition_id"], "left"
        ).filter(is_in_range)
        return filtered_df.select(messages_df.columns)

    def _saved_starts(
        self, spark: SparkSession, starting: StartingPosition, checkpoint: str
    ) -> str | None:
        """Return the path of the starting offsets, persisting them on the first run.

        Returns None if the subscription first started from ``"earliest"``.
        """
        folder = f"{checkpoint}/start_offsets"
        has_run_before = files.exists(spark, f"{checkpoint}/metadata")
        if has_run_before or starting == "earliest":
            return files.find_completed_attempt(spark, folder)
        return files.write_once(
            spark, folder, lambda: self._starts(spark, starting).write
        )

    def _starts(self, spark: SparkSession, starting: StartingPosition) -> DataFrame:
        """Compute each partition's ``start_offset``, one row per existing file and partition."""
        partition_window = Window.partitionBy("partition_id")
        is_in_range = (
            F.col("timestamp") >= starting
            if isinstance(starting, datetime)
            else F.lit(False)
        )
        start_offset = F.coalesce(
            F.min("first_due").over(partition_window),
            F.max("last").over(partition_window) + 1,
        )
        return (
            self.read(spark)
            .select("*", "_metadata.file_name")
            .groupBy("file_name", "partition_id")
            .agg(
                F.min(F.when(is_in_range, F.col("msg_offset"))).alias("first_due"),
                F.max("msg_offset").alias("last"),
            )
            .select("file_name", "partition_id", start_offset.alias("start_offset"))
        )

    def publish(self, events_df: DataFrame) -> None:
        """See :func:`publish_events`."""
        if files.exists(events_df.sparkSession, f"{self.path}/{sinks.FILE_SINK_LOG}"):
            raise ValueError(
                f"A stream publishes to {self.path}; readers would miss other files."
            )
        with files.appending(self.to_records(events_df)) as writer:
            writer.parquet(self.path)

    def publish_stream(
        self, events_df: DataFrame, checkpoint: str, trigger: str | None = None
    ) -> StreamingQuery:
        """Publish a stream of pin events with exactly-once delivery."""
        return sinks.stream_to_files(
            self.to_records(events_df), self.path, checkpoint, trigger
        )


Topic = KafkaTopic | FolderTopic


def publish_events(events_df: DataFrame, topic: Topic) -> None:
    """Publish one JSON message per row.

    ``events_df`` must contain the pin fields plus ``sequence, timestamp, profile_id``.
    """
    topic.publish(events_df)


def read_topic(
    spark: SparkSession,
    topic: Topic,
    starting: StartingPosition = "latest",
    checkpoint: str | None = None,
) -> DataFrame:
    """Subscribe to a topic. ``checkpoint`` is the consuming query's checkpoint location.

    Given a timestamp, each partition starts at its first message at or after that time and delivers
    all subsequent messages, including late ones. A partition with no such message starts at its end
    offset.
    """
    is_aware_datetime = isinstance(starting, datetime) and starting.tzinfo is not None
    if not is_aware_datetime and starting not in ("earliest", "latest"):
        raise ValueError(
            'starting must be "earliest", "latest" or a datetime with a time zone'
        )
    return topic.subscribe(spark, starting, checkpoint)


def get_dataset_topic(data_dir: str, **options: str) -> FolderTopic:
    """Return a topic backed by the dataset's ``pin_messages`` table."""
    return FolderTopic(table_path(data_dir, "pin_messages"), options=options)
