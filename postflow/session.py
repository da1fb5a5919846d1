"""SparkSession creation and configuration helpers."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # The default INT96 timestamps have no statistics, which prevents row group pruning by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state has one row per profile and may not fit in executor heap memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Micro-batches and iterations repeat the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the call site of every Column costs more than planning a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``.

    Results do not depend on these settings, so the library works with any session.
    """
    builder = SparkSession.builder.appName("postflow")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)


@contextmanager
def shuffle_tasks(spark: SparkSession, n_tasks: int) -> Iterator[None]:
    """Use exactly ``n_tasks`` partitions for each shuffle that runs within the block.

    Otherwise AQE coalesces partitions by byte size, regardless of how many rows a task outputs.
    """
    with (
        setting(spark, "spark.sql.shuffle.partitions", str(n_tasks)),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield


@contextmanager
def task_per_file(spark: SparkSession) -> Iterator[None]:
    """Prevent scans that run within the block from packing multiple files into one task."""
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with setting(spark, "spark.sql.files.openCostInBytes", max_partition_bytes):
        yield
