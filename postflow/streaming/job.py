"""Base classes for streaming jobs that maintain tables incrementally.

Most of these jobs must handle arbitrarily late messages, which rules out a watermark. Without one,
Spark's state store would grow unbounded. They therefore use the stored table as their state, and
each micro-batch reads back only the days it affects.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postflow.sources.batch_tables import AppendTable, KeyedTable
from postflow.sources.sinks import await_all, stream_to_table
from postflow.sources.topic import get_dataset_topic, read_topic
from postflow.workspace import new_folder, temporary_tables


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under one folder.

    Recreating the job with the same ``folder`` resumes it. If ``folder`` is omitted, the job uses a
    new one under the cluster's shared folder.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_folder(spark, type(self).__name__)
        self.checkpoint = f"{self.folder}/checkpoint"
        self._tables: list[AppendTable | KeyedTable] = []

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, keeping only the data it needs."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one prepared micro-batch. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's currently stored result."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch, listing each table once and deleting its expired folders."""
        with ExitStack() as stack:
            for table in self._tables:
                stack.enter_context(table.updating())
            self.apply(batch_df, batch_id)

    def start(self, stream_df: DataFrame, trigger: str | None = None) -> StreamingQuery:
        """Start or resume the job in the background."""
        return stream_to_table(
            self.prepare(stream_df), self.process, self.checkpoint, trigger
        )

    def run(self, stream_df: DataFrame) -> DataFrame:
        """Process all new data since the last run and return the stored result."""
        await_all(self.start(stream_df))
        return self.read()

    def _append_table(self, name: str, schema: str) -> AppendTable:
        self._tables.append(AppendTable(self.spark, f"{self.folder}/{name}", schema))
        return self._tables[-1]

    def _keyed_table(self, name: str, schema: str, *key: str) -> KeyedTable:
        self._tables.append(
            KeyedTable(self.spark, f"{self.folder}/{name}", schema, key)
        )
        return self._tables[-1]


class AggregatingJob(StreamJob):
    """A job whose ``prepare`` step is a streaming aggregation backed by Spark's state store."""

    output_mode: str

    def start(self, stream_df: DataFrame, trigger: str | None = None) -> StreamingQuery:
        def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
            # Spark only commits state when the batch is evaluated, so materialize replays too.
            with temporary_tables(self.spark) as materialize:
                self.process(materialize(batch_df), batch_id)

        return stream_to_table(
            self.prepare(stream_df),
            materialize_and_process,
            self.checkpoint,
            trigger,
            self.output_mode,
        )


def stream_all_messages(
    spark: SparkSession, data_dir: str, **options: str
) -> DataFrame:
    """Subscribe to the dataset's topic from the earliest offset."""
    return read_topic(
        spark, get_dataset_topic(data_dir, **options), starting="earliest"
    )
