"""Tables maintained by incrementally merging archive batches.

Batches can contain duplicates, updates and late-arriving rows. A merge shuffles and rewrites only
the affected data. Merges are idempotent and order-independent, so a failed one is safe to retry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.counts import parse_follower_count
from postflow.functions.text import has_pin_id, pin_id
from postflow.functions.utc import utc_day, utc_month, utc_year, within_days
from postflow.operators.matching import semi_join_stored
from postflow.operators.periods import build_validity_periods
from postflow.operators.ranking import last_per_key, latest_events
from postflow.operators.skew import HotKeys
from postflow.plans.serving_loads import serving_rows
from postflow.schema import TABLE_SCHEMAS
from postflow.sources.batch_tables import AppendTable, KeyedTable
from postflow.sources.dataset import read_table
from postflow.workspace import new_folder, temporary_tables

CURRENT_PIN_SCHEMA = """
    unique_id string, event_id bigint, timestamp timestamp, profile_id bigint, category string,
    title string, description string, followers bigint, tag_list array<string>,
    is_image_or_video string, image_src string, save_location string"""


def split_into_yearly_loads(events: DataFrame) -> Iterator[DataFrame]:
    """Yield one batch of events per UTC year of ``archived_at``, oldest first."""
    years = events.select(utc_year("archived_at")).distinct().collect()
    for (year,) in sorted(years):
        yield events.filter(
            within_days("archived_at", date(year, 1, 1), date(year + 1, 1, 1))
        )


def extract_follower_readings(events: DataFrame) -> DataFrame:
    """Return non-null follower counts, keeping the last event per profile and timestamp."""
    readings = events.select(
        "profile_id", "timestamp", "event_id", parse_follower_count().alias("followers")
    )
    return last_per_key(readings.dropna(), ["profile_id", "timestamp"], ["event_id"])


def _make_key_filter(batch: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Build a semi-join filter on the batch's keys. Spark broadcasts a staged batch if small."""
    return lambda stored: semi_join_stored(stored, batch, [key])


class CurrentPins:
    """Serving table with the latest cleaned row per pin. Rows without an id are quarantined."""

    def __init__(self, spark: SparkSession, folder: str):
        self.pins = KeyedTable(
            spark, f"{folder}/pins", CURRENT_PIN_SCHEMA, ["unique_id"]
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/without_id", TABLE_SCHEMAS["pin_events"], ["event_id"]
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert the batch's pins, overwriting an existing row only with a newer version."""
        self.quarantine.upsert(
            batch.filter(pin_id().isNull()), self.quarantine.last_batch() + 1
        )

        cleaned = serving_rows(
            latest_events(batch.filter(has_pin_id()), "unique_id"), "scaled"
        )
        version = F.struct("timestamp", "event_id")
        with temporary_tables(batch.sparkSession) as stage:
            pin_ids = stage(batch.select("unique_id").distinct())
            stored_versions = self.pins.read(
                columns=["timestamp", "event_id"],
                choose_keys=_make_key_filter(pin_ids, "unique_id"),
            ).select("unique_id", version.alias("stored_version"))
            updates = (
                cleaned.withColumnRenamed("follower_count", "followers")
                .join(stored_versions, "unique_id", "left")
                .filter(
                    F.isnull("stored_version") | (version > F.col("stored_version"))
                )
            )
            self.pins.upsert(updates, self.pins.last_batch() + 1)


class MonthlyCategoryCounts:
    """Incrementally maintained counts of distinct pins per month and category.

    A pin is assigned the month of its earliest row and the category of its latest. Each batch of
    ``placements`` records the previous and current assignment of every changed pin, which is
    enough to compute the deltas for the corresponding batch of ``counts``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        latest_type = "struct<timestamp: timestamp, event_id: bigint, category: string>"
        placement_type = f"struct<month: date, latest: {latest_type}>"
        self.placements = KeyedTable(
            spark,
            f"{folder}/placements",
            f"unique_id string, now {placement_type}, before {placement_type}",
            ["unique_id"],
        )
        self.counts = KeyedTable(
            spark,
            f"{folder}/counts",
            "month date, category string, n_pins bigint",
            ["month", "category"],
        )

    def merge(self, batch: DataFrame) -> None:
        """Count the batch's new pins and reassign existing pins that it backdates or updates."""
        self._update_counts()
        placement = F.struct(
            F.min(utc_month("timestamp")).alias("month"),
            F.max(F.struct("timestamp", "event_id", "category")).alias("latest"),
        )
        incoming = (
            batch.filter(has_pin_id() & F.isnotnull("timestamp"))
            .groupBy("unique_id")
            .agg(placement.alias("loaded"))
        )
        merged_placement = F.struct(
            F.least("loaded.month", "before.month").alias("month"),
            F.greatest("loaded.latest", "before.latest").alias("latest"),
        )
        with temporary_tables(batch.sparkSession) as stage:
            incoming = stage(incoming)
            stored = self.placements.read(
                columns=["now"], choose_keys=_make_key_filter(incoming, "unique_id")
            )
            updates = (
                incoming.join(
                    stored.withColumnRenamed("now", "before"), "unique_id", "left"
                )
                .withColumn("now", merged_placement)
                .filter(~F.col("now").eqNullSafe(F.col("before")))
            )
            self.placements.upsert(updates, self.placements.last_batch() + 1)
        self._update_counts()

    def _update_counts(self) -> None:
        batch_id = self.placements.last_batch()
        if self.counts.last_batch() == batch_id:
            return
        pin_deltas = self.placements.read_batch(batch_id).selectExpr(
            "stack(2, now, 1L, before, -1L) AS (place, change)"
        )
        count_deltas = (
            pin_deltas.filter(F.isnotnull("place"))
            .groupBy("place.month", "place.latest.category")
            .agg(F.sum("change").alias("n_pins"))
        )
        self.counts.accumulate(count_deltas, batch_id, n_pins=F.sum)

    def read(self) -> DataFrame:
        """Return ``month, category, n_pins`` for groups with at least one pin."""
        return self.counts.read().filter(F.col("n_pins") > 0)


class FollowerHistory:
    """Follower count history per profile, with a validity period for each value (SCD Type 2).

    Readings are also stored because a late-arriving one can split a period. A merge recomputes a
    profile's history from the last period that began before its earliest new reading, and skips
    the months of readings that precede the earliest such period.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.readings = AppendTable(
            spark,
            f"{folder}/readings",
            "profile_id bigint, timestamp timestamp, event_id bigint, followers bigint, day date",
        )
        self.history = KeyedTable(
            spark,
            f"{folder}/history",
            """profile_id bigint, valid_from timestamp, valid_to timestamp, followers bigint,
            n_readings bigint""",
            ["profile_id", "valid_from"],
        )

    def merge(self, batch: DataFrame) -> None:
        """Append the batch's readings and recompute the affected validity periods."""
        self._update_history()
        readings = extract_follower_readings(batch).withColumn(
            "day", utc_day("timestamp")
        )
        self.readings.append(readings, self.readings.last_batch() + 1)
        self._update_history()

    def _update_history(self) -> None:
        batch_id = self.readings.last_batch()
        if self.history.last_batch() == batch_id:
            return
        incoming = self.readings.read_batch(batch_id)
        if not self.history.has_batches(before=batch_id):
            self.history.upsert(self._periods(incoming), batch_id)
            return

        with temporary_tables(incoming.sparkSession) as stage:
            affected_profiles = stage(
                incoming.groupBy("profile_id").agg(
                    F.min("timestamp").alias("redo_from")
                )
            )
            periods = self.history.read(
                choose_keys=_make_key_filter(affected_profiles, "profile_id")
            )
            hot_keys = HotKeys.find(self.history.keys_ever_stored(), "profile_id")
            is_stale = F.isnull("valid_to") | (F.col("valid_to") >= F.col("redo_from"))
            stale_periods = stage(
                hot_keys.join(periods, affected_profiles).filter(is_stale)
            )
            start_times = stage(
                affected_profiles.union(
                    stale_periods.select("profile_id", "valid_from")
                )
                .groupBy("profile_id")
                .agg(F.min("redo_from").alias("redo_from"))
            )
            first_day = start_times.agg(utc_day(F.min("redo_from"))).first()[0]
            readings = self.readings.read(since=first_day or date.max)
            hot_keys = HotKeys.find(readings, "profile_id")
            to_reprocess = hot_keys.join(readings, start_times).filter(
                F.col("timestamp") >= F.col("redo_from")
            )
            latest = last_per_key(
                to_reprocess.drop("redo_from"),
                ["profile_id", "timestamp"],
                ["event_id"],
            )
            self.history.upsert(
                self._periods(latest), batch_id, replacing=stale_periods
            )

    @staticmethod
    def _periods(readings: DataFrame) -> DataFrame:
        return build_validity_periods(readings, "profile_id", "timestamp", "followers")


def serving_upsert_latest_pin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive year by year into a table of current pins, and return that table."""
    table = CurrentPins(spark, new_folder(spark, "current_pins"))
    for batch in split_into_yearly_loads(read_table(spark, data_dir, "pin_events")):
        table.merge(batch)
    return table.pins.read(
        columns=[
            "event_id",
            "timestamp",
            "profile_id",
            "category",
            "title",
            "followers",
        ]
    )


def category_counts_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive year by year into monthly counts of distinct pins, and return them."""
    table = MonthlyCategoryCounts(spark, new_folder(spark, "category_counts"))
    for batch in split_into_yearly_loads(read_table(spark, data_dir, "pin_events")):
        table.merge(batch)
    return table.read()


def profile_follower_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive year by year into a history of follower counts, and return it."""
    table = FollowerHistory(spark, new_folder(spark, "follower_history"))
    for batch in split_into_yearly_loads(read_table(spark, data_dir, "pin_events")):
        table.merge(batch)
    return table.history.read()
