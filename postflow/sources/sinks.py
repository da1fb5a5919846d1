"""Helpers for starting and awaiting streaming queries.

Every query needs a checkpoint location to resume from after a restart. ``trigger`` is either a
processing-time interval such as ``"10 seconds"`` for a long-running query, or None to process all
available data and then stop.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postflow.sources import files

BatchWriter = Callable[[DataFrame, int], None]

# The file sink's commit log. When it exists, readers ignore any files not listed in it.
FILE_SINK_LOG = "_spark_metadata"

_POLL_SECONDS = 1


def start(
    writer: DataStreamWriter, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint if one exists."""
    trigger_options = {"processingTime": trigger} if trigger else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(**trigger_options)
        .start()
    )


def stream_to_table(
    stream_df: DataFrame,
    batch_writer: BatchWriter,
    checkpoint: str,
    trigger: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``batch_writer``, which must be idempotent."""
    return start(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(batch_writer),
        checkpoint,
        trigger,
    )


def stream_to_files(
    stream_df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = None,
    format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a folder using Spark's exactly-once file sink."""
    existing_names = files.list_child_names(stream_df.sparkSession, path)
    if existing_names and FILE_SINK_LOG not in existing_names:
        raise ValueError(
            f"{path} holds files of a batch job, which a file sink would hide."
        )
    writer = (
        stream_df.writeStream.format(format)
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return start(writer, checkpoint, trigger)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()
