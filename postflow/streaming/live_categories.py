"""Real-time category popularity: year-to-date ranking and spike detection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.utc import (
    DAY,
    HOUR,
    time_bucket_index,
    time_bucket_start,
    utc_day,
    utc_year,
)
from postflow.operators.decoding import decode_messages
from postflow.operators.ranking import rank_categories
from postflow.sources.batch_tables import collect_distinct_days
from postflow.streaming.job import StreamJob, stream_all_messages
from postflow.workspace import temporary_tables

HOURS_PER_DAY = DAY // HOUR


class YearlyCategoryRanking(StreamJob):
    """Ranks all categories within each UTC year by their running pin count."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.ranking = self._keyed_table(
            "ranking",
            "year int, category string, rank int, n_pins bigint, share double, last_seen timestamp",
            "year",
            "category",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            decode_messages(stream, ["category"], keep=["timestamp"])
            .filter(F.isnotnull("category"))
            .select(
                utc_year("timestamp").alias("year"),
                "category",
                F.lit(1).alias("n_pins"),
                F.col("timestamp").alias("last_seen"),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        previous_totals = self.ranking.read(
            before=batch_id, columns=["n_pins", "last_seen"]
        )
        totals = (
            batch.unionByName(previous_totals)
            .groupBy("year", "category")
            .agg(F.sum("n_pins").alias("n_pins"), F.max("last_seen").alias("last_seen"))
        )
        with temporary_tables(self.spark) as stage:
            totals = stage(totals)
            # Safe to broadcast: there is only one row per year.
            year_totals = F.broadcast(
                totals.groupBy("year").agg(F.sum("n_pins").alias("n_of_year"))
            )
            ranked = rank_categories(totals, stage).join(year_totals, "year")
            share = (F.col("n_pins") / F.col("n_of_year")).alias("share")
            self.ranking.upsert(
                ranked.select("year", "category", "rank", "n_pins", share, "last_seen"),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self.ranking.read()


class CategorySpikes(StreamJob):
    """Raises an alert when a category's hourly post count spikes above its 24-hour baseline.

    A spike has at least ``min_pins`` posts and exceeds ``factor`` times the hourly mean of the
    preceding 24 hours. The stream's first 24 hours have no baseline and are skipped. Late messages
    can raise or retract an alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        min_pins: int = 3,
        factor: int = 4,
    ):
        super().__init__(spark, folder)
        self.min_pins = min_pins
        self.factor = factor
        hourly_schema = "hour_start timestamp, category string, n_pins bigint, day date"
        self.hourly = self._keyed_table(
            "hourly", hourly_schema, "hour_start", "category"
        )
        self.alerts = self._keyed_table(
            "alerts",
            f"{hourly_schema}, n_previous_24h bigint",
            "hour_start",
            "category",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_messages(stream, ["category"], keep=["timestamp"]).select(
            time_bucket_start("timestamp", HOUR).alias("hour_start"),
            "category",
            utc_day("timestamp").alias("day"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy(*self.hourly.key).agg(F.count("*").alias("n_pins"))
        self.hourly.accumulate(totals, batch_id, n_pins=F.sum)

        # A count affects its own hour and the next 24. Also recompute the previous earliest day,
        # in case an even earlier message has now given it a baseline.
        changed_days = collect_distinct_days(
            self.hourly.read_batch(batch_id)
        ) | self._first_day(before=batch_id)
        affected_days = changed_days | {day + DAY for day in changed_days}
        spikes = self._spikes(
            self.hourly.read(affected_days | {day - DAY for day in affected_days})
        )
        self.alerts.upsert(
            spikes.filter(F.col("day").isin(affected_days)),
            batch_id,
            replacing=self.alerts.read(affected_days, before=batch_id),
        )

    def read(self) -> DataFrame:
        return self.alerts.read().drop("day")

    def _first_day(self, before: int) -> set[date]:
        if not self.hourly.has_batches(before):
            return set()
        return collect_distinct_days(
            self.hourly.keys_ever_stored(before).orderBy("day").limit(1)
        )

    def _spikes(self, hourly_counts: DataFrame) -> DataFrame:
        hour = time_bucket_index("hour_start", HOUR)
        first_hour = self.hourly.keys_ever_stored().agg(F.min(hour)).scalar()
        baseline_window = (
            Window.partitionBy("category")
            .orderBy(hour)
            .rangeBetween(-HOURS_PER_DAY, -1)
        )
        return (
            hourly_counts.filter(F.isnotnull("category"))
            .withColumn(
                "n_previous_24h",
                F.coalesce(F.sum("n_pins").over(baseline_window), F.lit(0)),
            )
            .filter(hour >= first_hour + HOURS_PER_DAY)
            .filter(F.col("n_pins") >= self.min_pins)
            .filter(
                F.col("n_pins") * HOURS_PER_DAY > F.col("n_previous_24h") * self.factor
            )
        )


def stream_category_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the whole topic and return the category ranking for each year."""
    return YearlyCategoryRanking(spark).run(stream_all_messages(spark, data_dir))


def stream_category_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the whole topic and return the final set of spike alerts."""
    return CategorySpikes(spark).run(stream_all_messages(spark, data_dir))
