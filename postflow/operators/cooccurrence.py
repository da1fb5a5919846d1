"""Exact top-k item similarity by co-occurrence, e.g. of tags on a pin or profiles seen by a viewer.

Pair generation is quadratic in basket size, so the strategy depends on the size:

* Small baskets are expanded into pairs without a shuffle, at a bounded cost.
* Items in exactly the same large baskets share a *signature* (the ``kind`` column). Large baskets
  pair signatures instead of items, in tiles of bounded size. A few crawlers, or many that visit the
  same items, produce few signatures regardless of the item count. The overlap of two signatures
  completes the count for any pair of their items, and identifies the few candidates that could
  reach the top k through large baskets alone.
* Each basket included in the signatures also splits the signature groups of other baskets. Many
  medium-sized baskets would leave a crawler with nearly as many signatures as items, so large
  baskets below a size *cutoff* are excluded from signatures and pair their items in tiles. The
  cutoff is chosen to minimise the number of pairs.
* Adding the overlaps shuffles the pairs a second time, so signatures are used only if they at least
  halve the number of pairs. Otherwise all large baskets fall below the cutoff.

The task count scales with the number of pairs, so the work per task does not grow with the data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators.ranking import top_k
from postflow.operators.skew import HotKeys, join_on_compound_key
from postflow.session import shuffle_tasks, task_per_file
from postflow.workspace import staged

SMALL_BASKET_ITEMS = 64
PAIRS_PER_TASK = 2_000_000

_MAX_CUTOFF = 2**63 - 1


@dataclass(frozen=True)
class SimilarityMetric:
    """Ranks similar items by ``score``, breaking ties by name.

    ``score`` is a SQL expression that must increase with ``shared``. ``among_equals`` lists the
    sort columns that reproduce this ranking for an item's candidates with equal ``shared``.
    """

    score: str
    among_equals: tuple[str, ...]


SHARED_WEIGHT = SimilarityMetric("shared", ("partner",))
JACCARD = SimilarityMetric(
    "shared / (size + partner_size - shared)", ("partner_size", "partner")
)


def _total(df: DataFrame, value: Column) -> int:
    return int(df.agg(F.sum(value)).first()[0] or 0)


def _num_tasks_for_pairs(spark: SparkSession, n_pairs: int) -> int:
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(n_pairs / PAIRS_PER_TASK)
    )


def _stage_baskets(grouped: DataFrame, n_pairs: int) -> DataFrame:
    """Stage baskets, sizing their grouping shuffle to write one file per pair-generation task."""
    spark = grouped.sparkSession
    with shuffle_tasks(spark, _num_tasks_for_pairs(spark, n_pairs)):
        return staged(grouped)


@dataclass(frozen=True)
class Baskets:
    """Weighted baskets, with ``small`` ones stored as arrays and ``large`` ones as a row per item.

    ``small`` has ``basket, weight, items`` and ``large`` has ``basket, weight, n_items, item``.
    Each file of ``small`` is sized for one task, so generating its pairs needs no shuffle.
    """

    small: DataFrame
    large: DataFrame
    small_items: int

    @classmethod
    def of_arrays(
        cls, df: DataFrame, items: Column, small_items: int = SMALL_BASKET_ITEMS
    ) -> Baskets:
        """Build baskets from arrays of distinct items, merging equal sets into one weighted basket."""
        itemsets = df.groupBy(F.sort_array(items).alias("items")).agg(
            F.count("*").alias("weight")
        )
        with_ids = itemsets.withColumn("basket", F.monotonically_increasing_id())
        sizes = df.select(F.size(items).cast("long").alias("n_items"))
        n_pairs = _total(
            sizes, F.col("n_items") * F.least("n_items", F.lit(small_items))
        )
        baskets = _stage_baskets(
            with_ids.withColumn("n_items", F.size("items")), n_pairs
        )
        large = baskets.filter(F.col("n_items") > small_items)
        return cls(
            baskets.filter(F.col("n_items").between(1, small_items)).drop("n_items"),
            large.select(
                "basket", "weight", "n_items", F.explode("items").alias("item")
            ),
            small_items,
        )

    @classmethod
    def of_rows(
        cls,
        df: DataFrame,
        basket: str,
        item: str,
        small_items: int = SMALL_BASKET_ITEMS,
    ) -> Baskets:
        """Build baskets from ``basket, item`` rows, ignoring duplicates. Both must be non-null."""
        members = staged(df.select(basket, item).toDF("basket", "item").distinct())
        sizes = members.groupBy("basket").agg(
            F.count("*").alias("n_items"), F.lit(1).alias("weight")
        )
        with_sizes = staged(HotKeys.find(members, "basket").join(members, sizes))
        small_members = with_sizes.filter(F.col("n_items") <= small_items)
        small = small_members.groupBy("basket", "weight").agg(
            F.collect_list("item").alias("items")
        )
        return cls(
            _stage_baskets(small, _total(small_members, F.col("n_items"))),
            with_sizes.filter(F.col("n_items") > small_items),
            small_items,
        )

    def total_weight(self) -> Column:
        """Return the total weight of all non-empty baskets as a scalar subquery."""
        large = self.large.select("basket", "weight").distinct()
        return (
            self.small.select("weight")
            .union(large.select("weight"))
            .agg(F.sum("weight"))
            .scalar()
        )


def _explode_pairs(baskets: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return baskets.select(
        "weight", right_col, F.explode(left_col).alias("item")
    ).select("weight", "item", F.explode(right_col).alias("partner"))


def _build_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Split each basket into blocks of about ``block_size`` items.

    Returns a tile of ``weight, items, partners`` for each pair of blocks within a basket.
    """
    n_blocks = F.ceil(F.col("n_items") / block_size)
    blocks = members.groupBy(
        "basket",
        "weight",
        n_blocks.alias("n_blocks"),
        F.pmod(F.xxhash64("item"), n_blocks).alias("block"),
    ).agg(F.collect_list("item").alias("items"))
    replicated = blocks.withColumn(
        "other_block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    transposed = replicated.selectExpr(
        "basket", "other_block AS block", "block AS other_block", "items AS partners"
    )
    return replicated.join(transposed.hint("merge"), ["basket", "block", "other_block"])


def _choose_size_cutoff(
    large_baskets: DataFrame, n_small_pairs: int
) -> tuple[int, int]:
    """Return the best size cutoff for using signatures and the resulting large-basket pair count.

    Evaluates one cutoff per power-of-two size bucket by counting signatures without pairing them.
    Falls back to ``_MAX_CUTOFF`` unless the total, including ``n_small_pairs``, is at least halved.
    """
    size = F.col("n_items")
    buckets = (
        large_baskets.groupBy(F.floor(F.log2(size)))
        .agg(F.min(size), F.sum(size))
        .collect()
    )
    item_pair_counts = {lower_bound: n_pairs for _, lower_bound, n_pairs in buckets}
    baseline_cost = sum(item_pair_counts.values())
    if baseline_cost <= n_small_pairs:
        return _MAX_CUTOFF, baseline_cost
    by_cutoff = large_baskets.withColumn(
        "cut", F.explode(F.lit(list(item_pair_counts)))
    ).filter(size >= F.col("cut"))
    signatures = by_cutoff.groupBy("cut", "item").agg(
        F.bit_xor(F.xxhash64("basket")).alias("kind")
    )
    signature_pair_counts = (
        HotKeys.find(large_baskets, "item")
        .join(by_cutoff, signatures.hint("merge"), also_on=["cut"])
        .groupBy("cut", "basket")
        .agg(F.count_distinct("kind").alias("n_kinds"))
        .groupBy("cut")
        .agg(F.sum(F.col("n_kinds") * F.col("n_kinds")))
    )
    costs = {
        cutoff: n_pairs
        + sum(n for lower_bound, n in item_pair_counts.items() if lower_bound < cutoff)
        for cutoff, n_pairs in sorted(signature_pair_counts.collect())
    }
    cutoff, best_cost = min(costs.items(), key=lambda entry: entry[1])
    if 2 * (n_small_pairs + best_cost) > n_small_pairs + baseline_cost:
        return _MAX_CUTOFF, baseline_cost
    return cutoff, best_cost


def _item_pairs(baskets: Baskets, cutoff: int) -> DataFrame:
    """Return ``weight, item, partner`` for each item pair in baskets smaller than ``cutoff``."""
    small_pairs = _explode_pairs(baskets.small, "items", "items")
    tiles = _build_tiles(
        baskets.large.filter(F.col("n_items") < cutoff), baskets.small_items
    )
    return small_pairs.union(_explode_pairs(tiles, "items", "partners"))


def _frequent_items(baskets: Baskets, cutoff: int, min_size: int) -> DataFrame:
    """Return ``item, size, kind`` for items with a total basket weight of at least ``min_size``.

    ``kind`` is the item's signature: a 128-bit hash of its baskets with at least ``cutoff`` items,
    or an empty string if there are none.
    """
    small_members = baskets.small.select(
        "weight", F.explode("items").alias("item"), F.lit(None)
    )
    hashes = (
        F.when(F.isnotnull("basket"), F.xxhash64(F.lit(seed), "basket"))
        for seed in (0, 1)
    )
    signature = F.concat_ws("-", *(F.hex(F.bit_xor(value)) for value in hashes))
    return (
        baskets.large.withColumn(
            "basket", F.when(F.col("n_items") >= cutoff, F.col("basket"))
        )
        .select("weight", "item", "basket")
        .union(small_members)
        .groupBy("item")
        .agg(F.sum("weight").alias("size"), signature.alias("kind"))
        .filter(F.col("size") >= min_size)
    )


def _group_baskets_by_signature(
    baskets: Baskets, cutoff: int, items: DataFrame, hot_items: HotKeys
) -> DataFrame:
    """Replace items with their signatures in baskets with at least ``cutoff`` items.

    Returns distinct ``basket, weight, item`` rows, where ``item`` holds the signature.
    """
    largest = baskets.large.filter(F.col("n_items") >= cutoff)
    return (
        hot_items.join(largest, items)
        .selectExpr("basket", "weight", "kind AS item")
        .distinct()
    )


def _signature_overlaps(members: DataFrame, block_size: int) -> DataFrame:
    """Return the co-occurrence weight of each signature pair as ``kind, partner_kind, in_large``."""
    sizes = members.groupBy("basket").agg(F.count("*").alias("n_items"))
    tiles = _build_tiles(
        HotKeys.find(members, "basket").join(members, sizes), block_size
    )
    return (
        _explode_pairs(tiles, "items", "partners")
        .groupBy("item", "partner")
        .sum("weight")
        .toDF("kind", "partner_kind", "in_large")
    )


def _candidate_partners(
    items: DataFrame, overlaps: DataFrame, metric: SimilarityMetric, k: int
) -> DataFrame:
    """Return each signature's ``partners`` that could reach the top k through large baskets alone.

    Among items with the same large-basket overlap with a given item, only the first ``k`` others
    qualify. The rest rank lower unless they gain weight from a smaller basket.
    """

    def top_candidates(df: DataFrame, *keys: str) -> DataFrame:
        return top_k(df, keys, metric.among_equals, k + 1).drop("rank")

    top_items = top_candidates(
        items.toDF("partner", "partner_size", "partner_kind"), "partner_kind"
    )
    candidates = top_candidates(
        overlaps.join(top_items.hint("merge"), "partner_kind"), "kind", "in_large"
    )
    return candidates.groupBy("kind").agg(F.collect_list("partner").alias("partners"))


def _with_overlaps(pairs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Add signature overlaps to staged pair weights. Only pairs with two signatures are shuffled."""
    has_signatures = (F.col("kind") != "") & (F.col("partner_kind") != "")
    return (
        join_on_compound_key(
            pairs.filter(has_signatures), overlaps, ["kind", "partner_kind"], "left"
        )
        .withColumn("shared", F.expr("shared + coalesce(in_large, 0)"))
        .drop("in_large")
        .unionByName(pairs.filter(~has_signatures))
    )


def top_k_similar_items(
    baskets: Baskets, metric: SimilarityMetric, k: int, min_shared: int
) -> DataFrame:
    """Find each item's ``k`` most similar items with a shared weight of at least ``min_shared``.

    Returns ``item, rank, partner, shared, size, partner_size, score``. ``shared`` is the weight of
    the baskets containing both items, and the size columns hold each item's total basket weight.
    """
    n_small_pairs = _total(baskets.small, F.size("items") ** 2)
    cutoff, n_large_pairs = _choose_size_cutoff(baskets.large, n_small_pairs)
    n_shortlist_pairs = (k + 1) * baskets.large.count()
    spark = baskets.small.sparkSession
    n_tasks = _num_tasks_for_pairs(spark, n_small_pairs) + _num_tasks_for_pairs(
        spark, n_large_pairs + n_shortlist_pairs
    )

    items = staged(_frequent_items(baskets, cutoff, min_shared))
    hot_items = HotKeys.from_counts(items, "item", "size")
    hot_signatures = HotKeys.find(items, "kind")
    basket_signatures = staged(
        _group_baskets_by_signature(baskets, cutoff, items, hot_items)
    )
    with shuffle_tasks(spark, n_tasks), task_per_file(spark):
        overlaps = staged(_signature_overlaps(basket_signatures, baskets.small_items))
        frequent_overlaps = overlaps.filter(F.col("in_large") >= min_shared)
        shortlists = _candidate_partners(items, frequent_overlaps, metric, k)
        shortlist_pairs = hot_signatures.join(items, shortlists).withColumn(
            "partner", F.explode("partners")
        )
        max_overlap = overlaps.agg(F.max("in_large")).first()[0] or 0
        pair_weights = (
            _item_pairs(baskets, cutoff)
            .union(
                shortlist_pairs.selectExpr(
                    "0", "least(item, partner)", "greatest(item, partner)"
                )
            )
            .filter(F.col("item") < F.col("partner"))
            .groupBy("item", "partner")
            .agg(F.sum("weight").alias("shared"))
            .filter(F.col("shared") + max_overlap >= min_shared)
        )

        # A pair below the threshold can still reach it only if both items have a signature.
        meets_threshold = F.col("shared") >= min_shared
        partners = items.toDF("partner", "partner_size", "partner_kind")
        with_item_stats = hot_items.join(pair_weights, items).filter(
            meets_threshold | (F.col("kind") != "")
        )
        with_partner_stats = hot_items.on("partner").join(with_item_stats, partners)
        candidates = staged(
            with_partner_stats.filter(meets_threshold | (F.col("partner_kind") != ""))
        )
        frequent_pairs = _with_overlaps(candidates, overlaps).filter(meets_threshold)
        symmetric_pairs = frequent_pairs.selectExpr(
            """stack(2, item, size, partner, partner_size, partner, partner_size, item, size)
            AS (item, size, partner, partner_size)""",
            "shared",
        ).withColumn("score", F.expr(metric.score))
        ranked = top_k(symmetric_pairs, ["item"], [F.desc("score"), "partner"], k)
        return staged(
            ranked.select(
                "item", "rank", "partner", "shared", "size", "partner_size", "score"
            )
        )
