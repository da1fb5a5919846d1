"""Profile recommendations based on clusters of viewers with similar tastes.

Clusters (the ``taste`` column) are found by label propagation on the bipartite viewer-profile graph
(Barber and Clark, 2009). Every profile starts with its own label, so the number of clusters is
determined by the data. Each iteration joins and aggregates the edges, so the cost is linear in the
number of interactions, unlike scoring every viewer-profile pair with matrix factorisation.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.utc import utc_midnight
from postflow.operators.ranking import top_k
from postflow.operators.shortlists import top_k_unseen_profiles
from postflow.operators.skew import HotKeys
from postflow.plans.engagement import deduplicate_interactions
from postflow.sources.dataset import read_table
from postflow.workspace import staged, temporary_tables

# Propagation converges when at most this fraction of viewers changes label in an iteration. The
# iteration limit only guards against oscillation; every viewer has a label from the start.
CONVERGENCE_TOLERANCE = 0.01
MAX_REFINEMENTS = 20

# Fallback cluster that ranks all profiles by audience size, for when a cluster has too few candidates.
_GLOBAL_CLUSTER = "everyone"


def _dominant_taste(weight: Column | str) -> Column:
    return F.max_by("taste", F.struct(weight, "taste")).alias("taste")


class _InteractionGraph:
    """Bipartite graph of ``viewer_id, profile_id, weight`` edges, weighted by log-scaled counts."""

    def __init__(self, interactions: DataFrame):
        self.rows = staged(
            deduplicate_interactions(interactions, "viewer_id", "profile_id")
            .groupBy("viewer_id", "profile_id")
            .agg(F.ceil(100 * F.log1p(F.count("*"))).alias("weight"))
        )
        self._hot = {
            key: HotKeys.find(self.rows, key) for key in ("viewer_id", "profile_id")
        }
        self.audiences = staged(
            self.rows.groupBy("profile_id").agg(
                F.count("*").alias("audience"), F.sum("weight").alias("received")
            )
        )

    def labelled(self, join_key: str, labels: DataFrame) -> DataFrame:
        """Join the edges to ``taste`` labels on ``join_key``, dropping unlabelled edges."""
        return self._hot[join_key].join(self.rows, labels)

    def viewer_tastes(self, profile_labels: DataFrame) -> DataFrame:
        """Assign each viewer the label with the highest total edge weight."""
        weights = (
            self.labelled("profile_id", profile_labels)
            .groupBy("viewer_id", "taste")
            .sum("weight")
        )
        return weights.groupBy("viewer_id").agg(_dominant_taste("sum(weight)"))

    def profile_tastes(self, viewer_labels: DataFrame, stage: Callable) -> DataFrame:
        """Assign each profile the label whose edge weight most exceeds its expected weight.

        Subtracting the expected weight stops the largest cluster from absorbing the others.
        """
        weights = stage(
            self.labelled("viewer_id", viewer_labels)
            .groupBy("profile_id", "taste")
            .agg(F.sum("weight").alias("weight"))
        )
        totals = stage(
            weights.groupBy("taste").agg(
                F.sum("weight").alias("given"), F.count("*").alias("n")
            )
        )
        expected_weight = F.col("received") * (
            F.col("given") / totals.agg(F.sum("given")).scalar()
        )
        with_totals = HotKeys.from_counts(totals, "taste", "n").join(weights, totals)
        return (
            self._hot["profile_id"]
            .join(with_totals, self.audiences)
            .withColumn("excess", F.col("weight") - expected_weight)
            .groupBy("profile_id")
            .agg(_dominant_taste("excess"))
        )

    def settled_tastes(self) -> DataFrame:
        """Run label propagation and return ``viewer_id, taste``.

        Each viewer is initialised with the label of the most popular profile they interacted with.
        """
        seeds = self.audiences.withColumn("taste", F.col("profile_id").cast("string"))
        initial = (
            self.labelled("profile_id", seeds)
            .groupBy("viewer_id")
            .agg(_dominant_taste("audience"))
        )
        with temporary_tables(self.rows.sparkSession) as stage:
            labels = stage(initial)
            max_changes = CONVERGENCE_TOLERANCE * labels.count()
            for _ in range(MAX_REFINEMENTS):
                previous = labels
                labels = stage(self.viewer_tastes(self.profile_tastes(previous, stage)))
                if labels.join(previous, labels.columns, "anti").count() <= max_changes:
                    break
            return staged(labels)


def recommend_by_taste(interactions: DataFrame, k: int = 10) -> DataFrame:
    """Return ``viewer_id, rank, profile_id, score`` for each viewer's top ``k`` unseen profiles.

    The score is the number of the profile's viewers in the same cluster, plus a fractional
    tie-breaker that increases with its total audience.
    """
    graph = _InteractionGraph(interactions)
    audiences = graph.audiences
    viewer_labels = graph.settled_tastes()

    global_label = F.lit(_GLOBAL_CLUSTER).alias("taste")
    viewer_counts = (
        graph.labelled("viewer_id", viewer_labels)
        .groupBy("profile_id", "taste")
        .count()
    )
    score = F.col("count") + F.col("audience") / (F.col("audience") + 1)
    candidates = (
        viewer_counts.union(audiences.select("profile_id", global_label, F.lit(0)))
        .join(audiences, "profile_id")
        .select("taste", "profile_id", score.alias("score"))
    )
    viewers = viewer_labels.union(
        graph.rows.select("viewer_id", global_label).distinct()
    )
    order_by = [F.desc("score"), "profile_id"]
    recommendations = (
        top_k_unseen_profiles(candidates, "taste", order_by, viewers, graph.rows, k)
        .groupBy("viewer_id", "profile_id")
        .agg(F.max("score").alias("score"))
    )
    return top_k(recommendations, ["viewer_id"], order_by, k).select(
        "viewer_id", "rank", "profile_id", "score"
    )


def learn_profile_recommendations(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 12, 1)
) -> DataFrame:
    """Recommend ten unseen profiles per viewer, using interactions before ``train_before``."""
    interactions = read_table(spark, data_dir, "pin_interactions").filter(
        (F.col("occurred_at") < utc_midnight(train_before))
        & (F.col("viewer_id") != F.col("profile_id"))
    )
    return recommend_by_taste(interactions)
