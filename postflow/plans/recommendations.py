"""Rule-based profile recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.counts import parse_follower_count
from postflow.functions.text import is_engagement
from postflow.functions.utc import utc_day
from postflow.operators.cooccurrence import JACCARD, Baskets, top_k_similar_items
from postflow.operators.popularity import popularity_measures, recommend_profiles
from postflow.operators.ranking import top_k
from postflow.operators.shortlists import top_k_unseen_profiles
from postflow.plans.engagement import deduplicate_interactions
from postflow.sources.dataset import read_table
from postflow.workspace import staged


def similar_profiles(
    spark: SparkSession, data_dir: str, k: int = 5, min_viewers: int = 2
) -> DataFrame:
    """Return each profile's ``k`` most similar profiles by audience overlap.

    ``similarity`` is the Jaccard index of the two viewer sets. Self-views are ignored, and pairs
    with fewer than ``min_viewers`` viewers in common are excluded.
    """
    views = read_table(spark, data_dir, "pin_interactions").filter(
        F.col("viewer_id") != F.col("profile_id")
    )
    viewer_baskets = Baskets.of_rows(views, basket="viewer_id", item="profile_id")
    return top_k_similar_items(viewer_baskets, JACCARD, k, min_viewers).select(
        F.col("item").alias("profile_id"),
        "rank",
        F.col("partner").alias("similar_profile_id"),
        F.col("shared").alias("n_shared"),
        F.col("score").alias("similarity"),
    )


def personal_profile_recommendations(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the ``k`` most-followed unseen profiles that share each poster's primary category."""
    category_stats = (
        read_table(spark, data_dir, "pin_events")
        .filter(F.isnotnull("profile_id") & F.isnotnull("category"))
        .groupBy("profile_id", "category")
        .agg(
            F.count("*").alias("n_pins"),
            F.max(parse_follower_count()).alias("max_followers"),
        )
    )
    profiles = staged(
        category_stats.groupBy("profile_id").agg(
            F.min_by("category", F.struct(-F.col("n_pins"), "category")).alias(
                "category"
            ),
            F.max("max_followers").alias("max_followers"),
        )
    )
    recommendations = top_k_unseen_profiles(
        lists=profiles.filter(F.isnotnull("max_followers")),
        list_key="category",
        order=[F.desc("max_followers"), "profile_id"],
        viewers=profiles.select(F.col("profile_id").alias("viewer_id"), "category"),
        met=read_table(spark, data_dir, "pin_interactions"),
        k=k,
    )
    return recommendations.select(
        "viewer_id", "rank", "profile_id", "category", "max_followers"
    )


def recommendation_backtest(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Backtest each day's top ``k`` recommendations against the next day's engagement.

    ``capture_rate`` is their engagement over ``n_best``, the maximum for that number of profiles.
    """
    popularity = (
        read_table(spark, data_dir, "pin_events")
        .dropna(subset=["timestamp", "profile_id"])
        .withColumn("followers", parse_follower_count())
        .groupBy(utc_day("timestamp").alias("day"), "profile_id")
        .agg(*popularity_measures("followers"))
    )
    recommendations = staged(
        recommend_profiles(popularity, k, ("day",)).select("day", "rank", "profile_id")
    )

    engagements = read_table(spark, data_dir, "pin_interactions").filter(
        is_engagement() & F.isnotnull("profile_id") & F.isnotnull("occurred_at")
    )
    next_day_counts = staged(
        deduplicate_interactions(
            engagements,
            F.date_sub(utc_day("occurred_at"), 1).alias("day"),
            "profile_id",
        )
        .groupBy("day", "profile_id")
        .agg(F.count("*").alias("n"))
    )
    hits = next_day_counts.join(recommendations, ["day", "profile_id"]).selectExpr(
        "day", "rank", "n AS caught"
    )
    ideal_ranking = top_k(next_day_counts, ["day"], [F.desc("n")], k).selectExpr(
        "day", "rank", "n AS best"
    )
    totals = next_day_counts.groupBy("day").agg(F.sum("n").alias("total"))
    return (
        recommendations.join(hits, ["day", "rank"], "left")
        .join(ideal_ranking, ["day", "rank"], "left")
        .join(totals, "day", "left")
        .groupBy("day")
        .agg(
            F.count("*").alias("n_recommended"),
            F.count("caught").alias("n_hits"),
            F.max("total").alias("n_engagements"),
            F.sum("caught").alias("n_captured"),
            F.sum("best").alias("n_best"),
        )
        .fillna(0)
        .withColumn("capture_rate", F.try_divide("n_captured", "n_best"))
    )
