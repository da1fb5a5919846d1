"""Joins between a batch and a stored table that may be much larger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _filter_by_keys(
    df: DataFrame, other: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.select(
        *(F.col(name).alias(f"_other_{name}") for name in join_keys)
    )
    return df.join(
        other_keys,
        [F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in join_keys],
        how,
    )


def semi_join_stored(
    stored: DataFrame, batch: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key is in the batch, using null-safe equality.

    If Spark's size statistics show the batch is small, it is broadcast and the stored rows are
    scanned without a shuffle.
    """
    return _filter_by_keys(stored, batch, join_keys, "left_semi")


def anti_join_stored(
    batch: DataFrame, stored: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the stored table, using null-safe equality.

    An anti join cannot broadcast its left side, so a semi join filters the stored keys first.
    """
    return _filter_by_keys(
        batch, semi_join_stored(stored, batch, join_keys), join_keys, "left_anti"
    )


def left_join_stored(batch: DataFrame, stored: DataFrame, join_key: str) -> DataFrame:
    """Left join the batch to the stored table, filtering the stored rows with a semi join first.

    A plain left join could not broadcast a small batch, and would shuffle all stored rows.
    """
    return batch.join(semi_join_stored(stored, batch, [join_key]), join_key, "left")
