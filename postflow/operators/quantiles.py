"""Exact percentiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.workspace import staged

# Each bucket has a relative width of 0.4%, so all 64-bit integers fit in about 22,000 buckets.
_BUCKETS_PER_E_FOLD = 256


def _log_bucket(value_col: str) -> Column:
    value = F.col(value_col).cast("double")
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_E_FOLD)


def _nearest_rank(percent: int) -> Column:
    return F.expr(f"(_total * {percent:d} + 99) div 100")


def exact_percentiles(
    df: DataFrame, key_col: str, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute nearest-rank percentiles per key, with one column for each ``name: percent`` entry.

    The nearest rank is ``ceil(n * percent / 100)`` in ascending order. Keys and values must be
    non-null.

    The first pass builds a logarithmic histogram per key and finds the buckets containing the
    target ranks. The second sorts only the distinct values in those buckets.
    """
    if not all(0 < percent <= 100 for percent in percentiles.values()):
        raise ValueError("percents must lie between 1 and 100")
    bucketed = df.select(key_col, value_col, _log_bucket(value_col).alias("_bucket"))
    key_window = Window.partitionBy(key_col)
    histogram = (
        bucketed.groupBy(key_col, "_bucket")
        .count()
        .withColumns(
            {
                "_below": F.sum("count").over(key_window.orderBy("_bucket"))
                - F.col("count"),
                "_total": F.sum("count").over(key_window),
            }
        )
    )
    contains_target_rank = F.exists(
        F.array(*map(_nearest_rank, percentiles.values())),
        lambda rank: (rank - F.col("_below")).between(1, F.col("count")),
    )
    target_buckets = staged(histogram.filter(contains_target_rank).drop("count"))

    bucket_window = Window.partitionBy(key_col, "_bucket").orderBy(value_col)
    cumulative_counts = (
        bucketed.join(target_buckets, [key_col, "_bucket"])
        .groupBy(key_col, "_bucket", "_below", "_total", value_col)
        .count()
        .withColumn("_reached", F.col("_below") + F.sum("count").over(bucket_window))
    )
    return cumulative_counts.groupBy(key_col).agg(
        *(
            F.min(
                F.when(F.col("_reached") >= _nearest_rank(percent), F.col(value_col))
            ).alias(name)
            for name, percent in percentiles.items()
        )
    )
