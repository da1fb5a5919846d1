"""Validity periods during which a key's value is unchanged (gaps and islands)."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.utc import HOUR, time_bucket_index


def _merge_adjacent_runs(runs: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Merge adjacent runs with equal values per ``_group``, closing each at the start of the next.

    A run with ``valid_to`` already set is followed by a different value, so it is never extended.
    """
    window = Window.partitionBy(key_col, "_group").orderBy("valid_from")
    same_value = F.lag(value_col).over(window).eqNullSafe(F.col(value_col))
    is_continuation = same_value & F.lag("valid_to").over(window).isNull()
    merged = (
        runs.withColumn("_opens", F.when(~is_continuation, F.col("valid_from")))
        .withColumn("valid_from", F.max("_opens").over(window))
        .groupBy(key_col, "_group", "valid_from", value_col)
        .agg(
            F.max("valid_to").alias("valid_to"), F.sum("n_readings").alias("n_readings")
        )
    )
    next_start = F.lead("valid_from").over(window)
    return merged.withColumns(
        {
            "valid_to": F.coalesce("valid_to", next_start),
            "_is_inner": F.lag("valid_from").over(window).isNotNull()
            & next_start.isNotNull(),
        }
    )


def build_validity_periods(
    readings: DataFrame,
    key_col: str,
    time_col: str,
    value_col: str,
    bucket_size: timedelta = HOUR,
) -> DataFrame:
    """Return ``<key_col>, valid_from, valid_to, <value_col>, n_readings`` per run of equal values.

    ``readings`` must have one non-null value per key and timestamp. Each key's last period has a
    null ``valid_to``.

    Runs are first merged within time buckets of ``bucket_size``. Only a bucket's first and last runs
    can cross its boundaries, so the per-key pass processes at most two rows per bucket.
    """
    runs = readings.select(
        key_col,
        value_col,
        time_bucket_index(time_col, bucket_size).alias("_group"),
        F.col(time_col).alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(1).alias("n_readings"),
    )
    bucket_runs = _merge_adjacent_runs(runs, key_col, value_col)
    inner_run_id = F.when(F.col("_is_inner"), F.col("valid_from"))
    periods = _merge_adjacent_runs(
        bucket_runs.withColumn("_group", inner_run_id), key_col, value_col
    )
    return periods.select(key_col, "valid_from", "valid_to", value_col, "n_readings")
