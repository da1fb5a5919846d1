"""Running aggregates over keys that are too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.utc import HOUR, time_bucket_index

Fold = Callable[[Column | str], Column]

OFFSETS_PER_CHUNK = 8192


def with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    order: Sequence[Column | str],
    **folds: tuple[Fold, Column],
) -> DataFrame:
    """For each ``name=(agg, value)``, add the aggregate of ``value`` over the key's preceding rows.

    ``agg`` is ``F.sum``, ``F.min`` or ``F.max``; the result is null for a key's first row.

    A plain window would sort all rows of a key in one task. Instead, each key is split by
    ``chunk``, which must be non-decreasing in ``order``. The per-key window only processes one
    total per chunk. Each chunk is then scanned independently, seeded with the aggregate of the
    preceding chunks.
    """
    rows = df.withColumns(
        {"_chunk": chunk, **{name: value for name, (_, value) in folds.items()}}
    )

    def aggregate_preceding(
        frame: DataFrame, partition_by: list, order_by: list
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return frame.withColumns(
            {n: agg(n).over(window) for n, (agg, _) in folds.items()}
        )

    totals = rows.groupBy(*keys, "_chunk").agg(
        *(agg(n).alias(n) for n, (agg, _) in folds.items())
    )
    seeds = aggregate_preceding(totals, [*keys], ["_chunk"]).withColumn(
        "_is_row", F.lit(False)
    )
    seeded = rows.withColumn("_is_row", F.lit(True)).unionByName(
        seeds, allowMissingColumns=True
    )
    scanned = aggregate_preceding(seeded, [*keys, "_chunk"], ["_is_row", *order])
    return scanned.filter("_is_row").drop("_chunk", "_is_row")


def with_preceding_messages(
    messages: DataFrame, **folds: tuple[Fold, Column]
) -> DataFrame:
    """Apply :func:`with_preceding` to each topic partition in offset order."""
    chunk = F.expr(f"msg_offset div {OFFSETS_PER_CHUNK}")
    return with_preceding(messages, ["partition_id"], chunk, ["msg_offset"], **folds)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key_col: str,
    time_col: str,
    value_col: str,
    chunk: timedelta = HOUR,
) -> DataFrame:
    """Join each left row to the latest ``value_col`` for its key at or before its timestamp.

    ``right`` must have one row per non-null key and timestamp. Left rows with no match, a null key
    or a null timestamp get null. Both sides are unioned into one timeline, so a left row never
    matches more than one right row.
    """
    timeline = left.withColumn("_is_probe", F.lit(True)).unionByName(
        right.select(key_col, time_col, value_col, F.lit(False).alias("_is_probe")),
        allowMissingColumns=True,
    )
    right_record = F.when(~F.col("_is_probe"), F.struct(time_col, value_col))
    scanned = with_preceding(
        timeline,
        [key_col],
        time_bucket_index(time_col, chunk),
        [time_col, "_is_probe"],
        _latest=(F.max, right_record),
    )
    return scanned.filter("_is_probe").select(*left.columns, f"_latest.{value_col}")
