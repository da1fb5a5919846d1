"""Staging and caching of intermediate results that tolerate executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from postflow.session import setting
from postflow.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_COALESCE_CACHED_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def generate_unique_name(prefix: str) -> str:
    """Generate a folder, table or view name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all cluster nodes.

    The folder must be configured, except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="postflow-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique working folder path under the shared folder."""
    return f"{get_shared_folder(spark)}/postflow/{generate_unique_name(prefix)}"


def staged(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared folder, truncating its lineage.

    The table's actual size is known, so a later join broadcasts it if it is below
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise. ``checkpoint()`` keeps the
    size *estimate* instead. Joins multiply these estimates, so in a loop the number of digits
    doubles with every iteration, until planning takes longer than execution.

    Unless ``folder`` is given, the table is deleted when the application exits.
    """
    spark = df.sparkSession
    path = (
        f"{folder}/{generate_unique_name('staged')}"
        if folder
        else new_folder(spark, "staged")
    )
    df.write.parquet(path)
    if not folder:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
        file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield :func:`staged` bound to a temporary folder that is deleted when the block exits."""
    folder = new_folder(spark, "temporary")
    try:
        yield partial(staged, folder=folder)
    finally:
        files.remove(spark, folder)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within the block. Lineage is preserved, so lost partitions are recomputed."""
    # By default, Spark does not coalesce the small shuffle partitions of a cached plan.
    with setting(df.sparkSession, _COALESCE_CACHED_SETTING, "true"):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()
