"""Readers for the input dataset, a folder with one ``<table>.parquet`` file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from postflow.schema import TABLE_SCHEMAS
from postflow.sources import files

BATCH_BYTES_PER_CORE = 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def file_stream_reader(spark: SparkSession, **options: object) -> DataStreamReader:
    """Create a reader that sizes micro-batches to the cluster, unless ``options`` set a limit.

    This allows a large backlog to be cached and committed incrementally.
    """
    if not options.keys() & {"maxBytesPerTrigger", "maxFilesPerTrigger"}:
        options["maxBytesPerTrigger"] = (
            spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE
        )
    return spark.readStream.options(**options)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, **options: object
) -> DataFrame:
    """Stream rows from a single Parquet file or from files as they arrive in a folder."""
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so convert the path to a glob.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return file_stream_reader(spark, **options).schema(schema).parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: object
) -> DataFrame:
    """Stream a table, passing ``options`` such as ``maxBytesPerTrigger`` to the file source."""
    return stream_parquet(
        spark, table_path(data_dir, name), TABLE_SCHEMAS[name], **options
    )
