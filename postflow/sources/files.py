"""File utilities for any Hadoop-compatible file system, such as local, HDFS or S3A."""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from postflow.session import setting

_ATTEMPT_ID_SETTING = "mapreduce.job.application.attempt.id"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder within the same file system."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {path} to {target}.")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders created by the current run."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI, since the catalog resolves relative paths differently."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if the path is not on the local file system."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def with_success_marker(writer: DataFrameWriter) -> DataFrameWriter:
    """Enable the ``_SUCCESS`` marker for :func:`is_complete`, even if the cluster disables it."""
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{folder}/_SUCCESS")


def find_completed_attempt(spark: SparkSession, folder: str) -> str | None:
    """Return the path of a completed :func:`write_once` attempt in ``folder``, if any."""
    attempts = (f"{folder}/{name}" for name in list_child_names(spark, folder))
    return next((path for path in attempts if is_complete(spark, path)), None)


def write_once(
    spark: SparkSession, folder: str, writer_factory: Callable[[], DataFrameWriter]
) -> str:
    """Write a Parquet table under ``folder`` unless a completed one exists, and return its path."""
    path = find_completed_attempt(spark, folder)
    if path is None:
        path = f"{folder}/attempt_{len(list_child_names(spark, folder))}"
        with_success_marker(writer_factory()).parquet(path)
    return path


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune dependent operators."""
    return spark.createDataFrame([], schema).limit(0)


@contextmanager
def appending(rows: DataFrame) -> Iterator[DataFrameWriter]:
    """Yield a writer that appends ``rows`` to a folder or table via an isolated staging folder.

    Jobs appending to the same folder share a staging folder unless their attempt IDs differ, so a
    job could otherwise commit files left by a killed job. The ID is set on the session because
    table inserts ignore writer options.
    """
    with setting(
        rows.sparkSession, _ATTEMPT_ID_SETTING, str(1 + secrets.randbelow(2**31 - 1))
    ):
        yield rows.write.mode("append")
