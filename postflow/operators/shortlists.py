"""Top-k recommendations from shared ranked lists, excluding profiles a viewer has already seen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.operators.ranking import Order, top_k, with_position
from postflow.operators.skew import HotKeys, join_on_compound_key
from postflow.workspace import staged

_POSITIONS_PER_BLOCK = 4096


def _explode_positions(viewers: DataFrame, depth_col: str) -> DataFrame:
    """Explode each viewer into positions 1 to ``depth_col``, repartitioning by position block."""
    block_starts = F.sequence(F.lit(1), depth_col, F.lit(_POSITIONS_PER_BLOCK))
    block_end = F.least(depth_col, F.col("_block") + (_POSITIONS_PER_BLOCK - 1))
    return (
        viewers.withColumn("_block", F.explode(block_starts))
        .repartition("viewer_id", "_block")
        .withColumn("position", F.explode(F.sequence("_block", block_end)))
        .drop("_block", depth_col)
    )


def top_k_unseen_profiles(
    lists: DataFrame,
    list_key: str,
    order: Order,
    viewers: DataFrame,
    met: DataFrame,
    k: int,
) -> DataFrame:
    """Return the top ``k`` unseen profiles per viewer and list, excluding the viewer's own.

    ``lists`` has ``<list_key>, profile_id`` and the columns used by ``order``, ``viewers`` has
    ``viewer_id, <list_key>``, and ``met`` has the ``viewer_id, profile_id`` pairs already seen. The
    result has ``viewer_id``, ``rank`` and the columns of ``lists``.

    A viewer with ``m`` excluded profiles in a list needs only its first ``k + m`` positions. The
    cost is therefore linear in viewers and seen pairs, whereas a direct join would pair each viewer
    with every list entry.
    """
    ranked = staged(with_position(lists, [list_key], order))
    group_keys = ["viewer_id", list_key]

    self_pairs = viewers.select("viewer_id", F.col("viewer_id").alias("profile_id"))
    seen = met.select(*self_pairs.columns).dropna().union(self_pairs).distinct()
    # Force sort-merge joins: viewers and positions compress so well that Spark would otherwise
    # broadcast millions of rows.
    seen_per_list = staged(
        HotKeys.find(met, "viewer_id").join(seen, viewers.hint("merge"))
    )
    seen_entries = join_on_compound_key(seen_per_list, ranked, [list_key, "profile_id"])
    excluded = staged(seen_entries.select(*group_keys, "position"))

    depths = (
        viewers.select(*group_keys, F.lit(k).alias("depth"))
        .union(excluded.select(*group_keys, F.lit(1)))
        .groupBy(*group_keys)
        .agg(F.sum("depth").alias("depth"))
    )
    candidates = _explode_positions(depths, "depth")
    unseen = candidates.join(
        excluded.hint("merge"), [*group_keys, "position"], "left_anti"
    )
    top_positions = staged(top_k(unseen, group_keys, ["position"], k))
    return join_on_compound_key(top_positions, ranked, [list_key, "position"]).drop(
        "position"
    )
