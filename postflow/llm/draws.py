"""Distribute rows evenly across hash buckets, even when keys are heavily duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.operators.skew import broadcast_if_small
from postflow.workspace import staged


def with_sampling_hash(
    df: DataFrame, key: list[str], weight: Column, max_weight: int
) -> tuple[DataFrame, int]:
    """Return the rows with a uniformly distributed 64-bit ``draw`` column, and their total weight.

    ``draw`` is a hash of the ``key`` columns. A duplicated key whose total weight exceeds
    ``max_weight`` is a hot key, which hashing alone cannot split. Its rows are salted individually
    and staged, so that a retried task assigns them to the same buckets as the first attempt.
    """
    hashed_df = df.withColumn("draw", F.xxhash64(*key))
    key_stats = hashed_df.groupBy("draw").agg(
        F.count("*").alias("n"), F.sum(weight).alias("weight")
    )
    is_hot_key = (F.col("n") > 1) & (F.col("weight") > max_weight)
    total_weight, n_hot_keys = key_stats.agg(
        F.sum("weight"), F.count_if(is_hot_key)
    ).first()
    if not n_hot_keys:
        return hashed_df, total_weight or 0

    hot_keys = broadcast_if_small(staged(key_stats.filter(is_hot_key).select("draw")))
    salted_hash = F.xxhash64("draw", F.monotonically_increasing_id())
    salted_df = staged(
        hashed_df.join(hot_keys, "draw", "semi").withColumn("draw", salted_hash)
    )
    return hashed_df.join(hot_keys, "draw", "anti").unionByName(salted_df), total_weight
