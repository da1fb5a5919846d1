"""Select and rank rows within groups without shuffling an entire group to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.operators.running import Fold, with_preceding
from postflow.workspace import staged

Order = Sequence[Column | str]
Stage = Callable[[DataFrame], DataFrame]


def top_k(df: DataFrame, keys: Sequence[str], order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows per group with a 1-based ``rank``.

    For ``k`` up to 1000, Spark also applies the limit before the shuffle, so each map task emits
    at most ``k`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def _pick_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: Fold
) -> DataFrame:
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    aggregated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_cols)).alias("_row")
    )
    return aggregated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by`` (nulls first), using map-side aggregation."""
    return _pick_row_per_key(df, keys, order_by, F.max)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by`` (nulls first), using map-side aggregation."""
    return _pick_row_per_key(df, keys, order_by, F.min)


def latest_events(events: DataFrame, *keys: str) -> DataFrame:
    """Return the latest archived event per key.

    Null timestamps sort as oldest, and ties are broken by the highest ``event_id``.
    """
    return last_per_key(events, keys, ["timestamp", "event_id"])


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Order, stage: Stage = staged
) -> DataFrame:
    """Add a 1-based row number per group as ``position``. Scales to groups of any size.

    Range partitioning splits the rows evenly. Its bounds come from a sample, so ``stage``
    materialises the partitions to keep them stable if a task is recomputed.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    with_counts = with_preceding(
        stage(partitioned), keys, F.col("_slice"), order_by, position=(F.sum, F.lit(1))
    )
    return with_counts.withColumn(
        "position", F.coalesce("position", F.lit(0)) + 1
    ).drop("_slice")


def rank_categories(totals: DataFrame, stage: Stage = staged) -> DataFrame:
    """Rank categories within each year by ``n_pins`` descending, then by name.

    The 1-based ``rank`` column is inserted after ``year, category``. Categories are free text, so a
    year may have too many to sort in one task.
    """
    ranked = with_position(totals, ["year"], [F.desc("n_pins"), "category"], stage)
    rank = F.col("position").cast("int").alias("rank")
    return ranked.select(
        "year", "category", rank, *totals.drop("year", "category").columns
    )


def preview(df: DataFrame, n: int = 20, order_by: Order | None = None) -> DataFrame:
    """Return the first ``n`` rows, sorted and with a 1-based ``position`` if ``order_by`` is set."""
    if not order_by:
        return df.limit(n)
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")
