"""Parquet tables with exactly-once appends and upserts, keyed by batch ID.

Each batch is written to a new folder and is committed once Spark writes its ``_SUCCESS`` marker.
Replayed batches are skipped, partial writes are invisible, and files are never overwritten while
being read. Each table supports a single writer at a time.

Tables with a ``day`` column are partitioned by month and sorted by day, so a job can read only the
days affected by its batch.

Small folders are compacted as batches accumulate. A running job deletes superseded folders that it
wrote itself, after giving readers ``READER_GRACE_PERIOD`` to finish.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.operators.matching import anti_join_stored, semi_join_stored
from postflow.operators.ranking import last_per_key
from postflow.operators.running import Fold
from postflow.sources import files
from postflow.workspace import cached, generate_unique_name

FOLDERS_PER_MERGE = 16
READER_GRACE_PERIOD = timedelta(minutes=30)

_FOLDER_NAME_PATTERN = re.compile(r"batches=(\d+)_(\d+)_level(\d+)_\w+")


@dataclass(frozen=True)
class _BatchFolder:
    """A folder containing batches ``first`` through ``last``, compacted ``level`` times."""

    name: str
    first: int
    last: int
    level: int


def collect_distinct_days(rows: DataFrame) -> set[date]:
    """Collect the distinct ``day`` values. Dates are low-cardinality, so the result is small."""
    return {row["day"] for row in rows.select("day").distinct().collect()}


class _BatchTable:
    """Base class that manages a table's batch folders."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self._stored_schema = StructType.fromDDL(schema)
        self._is_dated = "day" in self._stored_schema.names
        self._listing: list[_BatchFolder] | None = None
        self._written: set[_BatchFolder] = set()
        self._removable_from: dict[_BatchFolder, float] = {}

    @contextmanager
    def updating(self) -> Iterator[None]:
        """Delete expired folders, then cache the folder listing while one batch is processed.

        Caching is safe because the table has a single writer.
        """
        self._remove_merged_folders()
        self._listing = self._folders()
        try:
            yield
        finally:
            self._listing = None

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        folders = self._live_folders()
        return folders[-1].last if folders else -1

    def has_batches(self, before: int) -> bool:
        """Return whether any committed batch precedes batch ``before``."""
        return bool(self._live_folders(before))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the latest batch's output, so downstream tables can build on persisted rows."""
        return self._scan(
            [f for f in self._live_folders() if f.first == f.last == batch_id]
        )

    def obsolete_folders(self) -> list[str]:
        """List superseded or incomplete folders, e.g. from stopped runs, for the owner to delete."""
        live_folders = self._live_folders()
        last_batch_id = self.last_batch()
        return [
            f"{self.path}/{f.name}"
            for f in self._folders()
            if f not in live_folders and f.last < last_batch_id
        ]

    def _commit(self, rows: DataFrame, batch_id: int) -> None:
        folders = self._live_folders()
        last_batch_id = folders[-1].last if folders else -1
        if batch_id < last_batch_id:
            raise ValueError(
                f"{self.path} is at batch {last_batch_id} but got batch {batch_id}; "
                "it was written from another checkpoint."
            )
        if batch_id > last_batch_id:
            self._merge_small_folders(folders)
            self._write(rows, batch_id, batch_id, level=0)

    def _days_touched(self, rows: DataFrame) -> set[date] | None:
        return collect_distinct_days(rows) if self._is_dated else None

    def _folders(self) -> list[_BatchFolder]:
        if self._listing is not None:
            return self._listing
        matches = map(
            _FOLDER_NAME_PATTERN.fullmatch,
            files.list_child_names(self.spark, self.path),
        )
        return [
            _BatchFolder(match[0], *map(int, match.groups()))
            for match in matches
            if match
        ]

    def _live_folders(self, before: int | None = None) -> list[_BatchFolder]:
        """Return the minimal set of committed folders covering each batch once, oldest first."""
        live_folders = []
        for folder in sorted(self._folders(), key=lambda f: (-f.last, f.first, f.name)):
            is_needed = before is None or folder.last < before
            if is_needed and self._is_complete(folder):
                live_folders.append(folder)
                before = folder.first
        return live_folders[::-1]

    def _is_complete(self, folder: _BatchFolder) -> bool:
        path = f"{self.path}/{folder.name}"
        return folder in self._written or files.is_complete(self.spark, path)

    def _scan(
        self,
        folders: Sequence[_BatchFolder],
        days: Collection[date] | None = None,
        since: date | None = None,
    ) -> DataFrame:
        if not folders:
            return files.create_empty_df(self.spark, self._stored_schema)
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.path
        )
        df = reader.parquet(*(f"{self.path}/{folder.name}" for folder in folders))
        # If every batch was empty, there are no month partitions to prune.
        if "filed_under" in df.columns:
            day, month = F.col("day"), F.col("filed_under")
            if days is not None:
                months = {requested_day.replace(day=1) for requested_day in days}
                df = df.filter(day.isin(set(days)) & month.isin(months))
            if since is not None:
                df = df.filter((day >= since) & (month >= since.replace(day=1)))
        return df.select(*self._stored_schema.names)

    def _write(
        self, rows: DataFrame, first_batch_id: int, last_batch_id: int, level: int
    ) -> _BatchFolder:
        folder = _BatchFolder(
            generate_unique_name(
                f"batches={first_batch_id}_{last_batch_id}_level{level}"
            ),
            first_batch_id,
            last_batch_id,
            level,
        )
        rows = rows.select(*self._stored_schema.names).to(self._stored_schema)
        writer = rows.write
        if self._is_dated:
            with_month_df = rows.withColumn("filed_under", F.trunc("day", "month"))
            sorted_df = with_month_df.sortWithinPartitions("filed_under", "day")
            writer = sorted_df.write.partitionBy("filed_under")
        files.with_success_marker(writer).parquet(f"{self.path}/{folder.name}")
        self._written.add(folder)
        if self._listing is not None:
            self._listing.append(folder)
        return folder

    def _merge_small_folders(self, folders: list[_BatchFolder]) -> None:
        """Compact consecutive same-level folders, so the folder count grows logarithmically."""
        while len(candidates := folders[-FOLDERS_PER_MERGE:]) == FOLDERS_PER_MERGE:
            if candidates[0].level != candidates[-1].level:
                return
            rebalance_columns = ["day"] if self._is_dated else []
            compacted_df = self._combine(self._scan(candidates)).hint(
                "rebalance", *rebalance_columns
            )
            compacted_folder = self._write(
                compacted_df,
                candidates[0].first,
                candidates[-1].last,
                candidates[0].level + 1,
            )
            folders = [*folders[:-FOLDERS_PER_MERGE], compacted_folder]
            deadline = time.monotonic() + READER_GRACE_PERIOD.total_seconds()
            self._removable_from |= dict.fromkeys(
                self._written.intersection(candidates), deadline
            )

    def _remove_merged_folders(self) -> None:
        for folder, deadline in list(self._removable_from.items()):
            if deadline <= time.monotonic():
                files.remove(self.spark, f"{self.path}/{folder.name}")
                self._written.remove(folder)
                del self._removable_from[folder]

    def _combine(self, rows: DataFrame) -> DataFrame:
        """Merge rows from multiple batches into one batch. Keeps all rows by default."""
        return rows


class AppendTable(_BatchTable):
    """An append-only batch table."""

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch, skipping it if it is already committed."""
        self._commit(rows, batch_id)

    def append_unseen(self, rows: DataFrame, batch_id: int, key: Sequence[str]) -> None:
        """Deduplicate and append rows not yet stored. Rows with the same key must be identical.

        Duplicates share the same ``day``, so only the days present in the batch are scanned.
        """
        deduplicated_df = rows.select(*self._stored_schema.names).distinct()
        if not self.has_batches(before=batch_id):
            self.append(deduplicated_df, batch_id)
            return
        with cached(deduplicated_df):
            existing_df = self.read(
                self._days_touched(deduplicated_df), before=batch_id
            )
            self.append(anti_join_stored(deduplicated_df, existing_df, key), batch_id)

    def read(
        self,
        days: Collection[date] | None = None,
        before: int | None = None,
        since: date | None = None,
    ) -> DataFrame:
        """Read the table, optionally filtered to specific ``days`` or to dates from ``since`` on.

        Pass ``before`` to read the snapshot preceding that batch ID.
        """
        return self._scan(self._live_folders(before), days, since)


class KeyedTable(_BatchTable):
    """A merge-on-read table with one current row per key. Each batch writes only changed rows.

    The ``day`` column, if present, is part of the key.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, f"{schema}, _batch_id bigint, _present boolean")
        self.key = list(dict.fromkeys([*key, "day"] if self._is_dated else key))

    def read(
        self,
        days: Collection[date] | None = None,
        since: date | None = None,
        before: int | None = None,
        columns: Sequence[str] | None = None,
        choose_keys: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read current rows, optionally filtered to specific ``days`` or dates from ``since`` on.

        Pass ``before`` to read the snapshot preceding that batch ID.

        Resolving the latest change per key requires a shuffle. To reduce its size, list the
        required non-key ``columns`` and pass ``choose_keys`` to prefilter on key columns.
        """
        folders = self._live_folders(before)
        changes_df = self._scan(folders, days, since)
        if columns is not None:
            changes_df = changes_df.select(*self.key, *columns, "_batch_id", "_present")
        if choose_keys is not None:
            changes_df = choose_keys(changes_df)
        return self._present(
            self._combine(changes_df) if len(folders) > 1 else changes_df
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows inserted or updated by the latest batch."""
        return self._present(super().read_batch(batch_id))

    def keys_ever_stored(self, before: int | None = None) -> DataFrame:
        """Return all keys, including duplicate and deleted ones, without :meth:`read`'s shuffle."""
        return self._scan(self._live_folders(before)).select(*self.key)

    def upsert(
        self, rows: DataFrame, batch_id: int, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` (one per key) and delete keys that appear only in ``replacing``."""
        changes_df = rows.withColumn("_present", F.lit(True))
        if replacing is not None:
            tombstones_df = replacing.select(*self.key).withColumn(
                "_present", F.lit(False)
            )
            combined_df = changes_df.unionByName(
                tombstones_df, allowMissingColumns=True
            )
            changes_df = last_per_key(combined_df, self.key, ["_present"])
        self._commit(changes_df.withColumn("_batch_id", F.lit(batch_id)), batch_id)

    def accumulate(
        self, totals_df: DataFrame, batch_id: int, **aggregations: Fold
    ) -> None:
        """Merge a batch's totals (one row per key) into the table using per-column aggregations."""
        if not self.has_batches(before=batch_id):
            self.upsert(totals_df, batch_id)
            return
        with cached(totals_df):
            existing_df = self.read(
                self._days_touched(totals_df),
                before=batch_id,
                choose_keys=lambda changes_df: semi_join_stored(
                    changes_df, totals_df, self.key
                ),
            )
            agg_exprs = [
                agg_func(name).alias(name) for name, agg_func in aggregations.items()
            ]
            self.upsert(
                existing_df.unionByName(totals_df).groupBy(*self.key).agg(*agg_exprs),
                batch_id,
            )

    def _combine(self, rows: DataFrame) -> DataFrame:
        return last_per_key(rows, self.key, ["_batch_id"])

    @staticmethod
    def _present(changes_df: DataFrame) -> DataFrame:
        return changes_df.filter("_present").drop("_batch_id", "_present")
