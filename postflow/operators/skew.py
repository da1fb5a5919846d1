"""Skewed joins, where a few hot keys, such as a viral pin or a crawler, dominate one side.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which
is not the case when one is aggregated on the join key. These helpers salt the hot keys instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
_COMPOUND_KEY = "_compound_key"

HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 1000
MIN_SALTS = 128
_SAMPLED_ROWS_PER_HOT_KEY = 100

MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(narrow: DataFrame) -> DataFrame:
    """Broadcast a materialised table of a few numeric columns if it is within the row limit."""
    return F.broadcast(narrow) if narrow.count() <= MAX_BROADCAST_ROWS else narrow


@dataclass(frozen=True)
class HotKeys:
    """Skewed values of ``column``, each distributed across ``salts`` salt buckets in a join."""

    column: str
    values: tuple
    salts: int

    @classmethod
    def from_counts(cls, counts: DataFrame, column: str, count_col: str) -> HotKeys:
        """Select the keys with at least ``HOT_KEY_ROWS`` rows from a table of per-key counts.

        Only the ``MAX_HOT_KEYS`` most frequent are kept; no other key can reach 0.1% of all rows.
        """
        frequent = counts.filter(F.col(count_col) >= HOT_KEY_ROWS).orderBy(
            F.desc(count_col)
        )
        values = tuple(row[column] for row in frequent.take(MAX_HOT_KEYS))
        shuffle_partitions = int(
            counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return cls(column, values, max(shuffle_partitions, MIN_SALTS))

    @classmethod
    def find(cls, df: DataFrame, column: str, value: Column | None = None) -> HotKeys:
        """Estimate the hot keys of a column from a sample.

        The estimate only affects partitioning, never the result. Pass an expensive key expression
        as ``value`` to evaluate it on the sampled rows only.
        """
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
        key = column if value is None else value.alias(column)
        sampled = df.sample(fraction, seed=0).select(key)
        counts = sampled.groupBy(column).agg(
            (F.count("*") / fraction).alias("_estimate")
        )
        return cls.from_counts(counts, column, "_estimate")

    def on(self, column: str) -> HotKeys:
        """Return a copy that applies the same hot keys to another column."""
        return replace(self, column=column)

    @property
    def join_columns(self) -> list[str]:
        """Join keys for the salted and replicated sides. Omits the salt if no keys are hot."""
        return [self.column, SALT] if self.values else [self.column]

    def spread(self, skewed: DataFrame) -> DataFrame:
        """Salt hot and null keys on the skewed side, using a hash of the whole row."""
        if not self.values:
            return skewed
        is_hot = F.col(self.column).isin(*self.values) | F.isnull(self.column)
        salt = F.pmod(F.hash(*skewed.columns), F.lit(self.salts))
        return skewed.withColumn(SALT, F.when(is_hot, salt).otherwise(0))

    def replicate(self, few: DataFrame) -> DataFrame:
        """Replicate hot-key rows on the non-skewed side once per salt value."""
        if not self.values:
            return few
        max_salt = F.when(
            F.col(self.column).isin(*self.values), self.salts - 1
        ).otherwise(0)
        return few.withColumn(SALT, F.explode(F.sequence(F.lit(0), max_salt)))

    def join(
        self,
        skewed: DataFrame,
        few: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Perform a salted inner, left, semi or anti join with a side that has few rows per key."""
        join_keys = [*self.join_columns, *also_on]
        return self.spread(skewed).join(self.replicate(few), join_keys, how).drop(SALT)


def join_on_compound_key(
    skewed: DataFrame, few: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialised table with a side that has few rows per compound key ``on``.

    Only hot compound keys are salted. Salting a single column would replicate every row of ``few``
    with a hot value in it, such as an entire list when only its top entries are hot.

    The join always shuffles, because Spark would base a broadcast decision on the compressed file
    size before replication.
    """
    # Cast to matching types, since equal numbers of different widths hash differently.
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(few.schema[name].dataType) for name in on)
    )
    hot_keys = HotKeys.find(skewed, _COMPOUND_KEY, key_hash)
    skewed, few = (side.withColumn(_COMPOUND_KEY, key_hash) for side in (skewed, few))
    return hot_keys.join(skewed, few.hint("merge"), how, also_on=on).drop(_COMPOUND_KEY)
