"""The real-time table, which stores one cleaned row per topic message in a relational database."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.schema import MESSAGE_POSITION_COLUMNS
from postflow.sources import files
from postflow.sources.batch_tables import AppendTable
from postflow.sources.jdbc import create_unique_index, read_jdbc, write_jdbc
from postflow.workspace import (
    cached,
    new_folder,
    get_shared_folder,
    generate_unique_name,
)

DATABASE_URL_SETTING = "spark.postflow.realtime.url"
FORMAT_SETTING = "spark.postflow.realtime.format"

ROWS_PER_READ_TASK = 100_000
MAX_READ_TASKS = 10_000
WRITE_ATTEMPTS = 3

# Tasks insert concurrently, so row locks must not escalate to a table lock. A larger transaction
# log reduces flushes.
_DERBY_SETTINGS = {
    "locks.escalationThreshold": str(2**31 - 1),
    "storage.logBufferSize": str(2**20),
    "storage.logSwitchInterval": str(2**26),
    "storage.checkpointInterval": str(2**27),
}

_log = logging.getLogger(__name__)


def build_offset_predicates(
    offset_ranges: Sequence[Row], rows_per_task: int = ROWS_PER_READ_TASK
) -> list[str]:
    """Split ``(partition, first offset, last offset, row count)`` ranges evenly into SQL predicates.

    The split size grows for large tables, so splitting adds at most ``MAX_READ_TASKS`` predicates.
    """
    rows_per_task = max(
        rows_per_task,
        math.ceil(
            sum(offset_range[3] for offset_range in offset_ranges) / MAX_READ_TASKS
        ),
    )
    predicates = []
    for partition, first_offset, last_offset, row_count in offset_ranges:
        stride = (last_offset - first_offset) // math.ceil(
            row_count / rows_per_task
        ) + 1
        predicates += [
            f'"partition_id" = {partition}'
            f' AND "msg_offset" BETWEEN {lower_bound} AND {min(lower_bound + stride - 1, last_offset)}'
            for lower_bound in range(first_offset, last_offset + 1, stride)
        ]
    return predicates or ["1 = 0"]


def read_realtime_table(
    spark: SparkSession, url: str, name: str, **options: str
) -> DataFrame:
    """Read the currently stored rows in parallel by offset range. Requires only read access."""
    offset_ranges_query = f"""(
        SELECT "partition_id", MIN("msg_offset") AS lo, MAX("msg_offset") AS hi, COUNT(*) AS n
        FROM {name} GROUP BY "partition_id") spans"""
    predicates = build_offset_predicates(
        read_jdbc(spark, url, offset_ranges_query, **options).collect()
    )
    array_schema = StructType.fromDDL("tag_list array<string>")
    return read_jdbc(spark, url, name, array_schema, predicates, **options)


class DatabaseTable:
    """A JDBC table with a unique index on message partition and offset.

    The index guarantees exactly-once writes across task retries, micro-batch retries and replays
    from a new checkpoint. It also lets multiple tasks read one topic partition in parallel.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        schema: StructType,
        **options: str,
    ):
        self.spark = spark
        self.url = url
        self.name = name
        self.schema = schema.toNullable()
        self._options = options
        write_jdbc(files.create_empty_df(spark, self.schema), url, name, **options)
        create_unique_index(spark, url, name, MESSAGE_POSITION_COLUMNS, **options)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Insert rows that are not already in the table.

        If an executor is lost just after committing, Spark retries its task, which violates the
        unique index. The write is then retried with only the rows that are still missing.
        """
        with cached(rows):
            agg_exprs = [F.min("msg_offset"), F.max("msg_offset"), F.count("*")]
            offset_ranges = rows.groupBy("partition_id").agg(*agg_exprs).collect()
            if not offset_ranges:
                return
            for attempt in range(1, WRITE_ATTEMPTS + 1):
                try:
                    self._insert_missing(rows, offset_ranges)
                    return
                except Py4JJavaError:
                    if attempt == WRITE_ATTEMPTS:
                        raise
                    _log.warning(
                        "Batch %d of %s failed; trying again.", batch_id, self.name
                    )

    def read(self) -> DataFrame:
        """See :func:`read_realtime_table`."""
        return read_realtime_table(self.spark, self.url, self.name, **self._options)

    def _insert_missing(self, rows: DataFrame, offset_ranges: list[Row]) -> None:
        predicates = build_offset_predicates(offset_ranges)
        existing_df = read_jdbc(
            self.spark, self.url, self.name, predicates=predicates, **self._options
        )
        with cached(existing_df.select(*MESSAGE_POSITION_COLUMNS)) as existing_keys_df:
            if existing_keys_df.count():
                rows = rows.join(
                    existing_keys_df, list(MESSAGE_POSITION_COLUMNS), "left_anti"
                )
            write_jdbc(rows, self.url, self.name, **self._options)


RealtimeTable = DatabaseTable | AppendTable


def create_embedded_table(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DatabaseTable:
    """Create a table in an embedded Derby database, accessible only in local mode."""
    files.make_folder(spark, folder)
    for setting, value in {
        "stream.error.file": f"{folder}/derby.log",
        **_DERBY_SETTINGS,
    }.items():
        spark._jvm.System.setProperty(f"derby.{setting}", value)
    return DatabaseTable(spark, f"jdbc:derby:{folder}/tables;create=true", name, schema)


def create_realtime_table(spark: SparkSession, schema: StructType) -> RealtimeTable:
    """Create an empty real-time table in the database at ``spark.postflow.realtime.url``.

    If the URL is unset, local sessions fall back to an embedded database, which cluster executors
    cannot access. To run without a database, set ``spark.postflow.realtime.format`` to ``parquet``.
    """
    if spark.conf.get(FORMAT_SETTING, "jdbc") == "parquet":
        return AppendTable(
            spark, new_folder(spark, "realtime_table"), schema.toNullable().toDDL()
        )
    name = generate_unique_name("pins")
    if url := spark.conf.get(DATABASE_URL_SETTING, None):
        return DatabaseTable(spark, url, name, schema)
    sc = spark.sparkContext
    local_folder = files.to_local_path(spark, get_shared_folder(spark))
    if local_folder and sc.master.partition("[")[0] == "local":
        folder = f"{local_folder}/postflow/database_{sc.applicationId}"
        return create_embedded_table(spark, folder, name, schema)
    raise RuntimeError(
        f"Set {DATABASE_URL_SETTING} to a database that all executors reach, "
        f"or {FORMAT_SETTING} to parquet."
    )
