"""Engagement metrics based on views, clicks, saves and shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.counts import power_of_ten_bucket
from postflow.functions.text import has_pin_id, is_engagement, is_kind
from postflow.functions.utc import utc_month
from postflow.operators.graphs import page_rank
from postflow.operators.ranking import latest_events
from postflow.operators.running import as_of_join
from postflow.operators.skew import HotKeys
from postflow.plans.merged_tables import extract_follower_readings
from postflow.schema import ENGAGEMENT_KINDS
from postflow.sources.dataset import read_table


def deduplicate_interactions(
    interactions: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select the interaction id and the given columns, dropping redelivered duplicates.

    Redeliveries are exact copies, so ``distinct`` is sufficient and allows partial aggregation
    before the shuffle.
    """
    return interactions.select("interaction_id", *columns).distinct()


def category_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count interactions and viewers by month and the pin's latest category (null if unknown)."""
    interactions = read_table(spark, data_dir, "pin_interactions").filter(
        F.isnotnull("occurred_at")
    )
    pins = read_table(spark, data_dir, "pin_events").filter(has_pin_id())
    latest_pins = latest_events(
        pins.select("unique_id", "timestamp", "event_id", "category"), "unique_id"
    )
    month = utc_month("occurred_at").alias("month")
    categorised = HotKeys.find(interactions, "unique_id").join(
        deduplicate_interactions(interactions, month, "unique_id", "viewer_id", "kind"),
        latest_pins,
        "left",
    )
    return (
        categorised.groupBy("month", "category")
        .agg(
            F.count("*").alias("n_interactions"),
            *(
                F.count_if(is_kind(kind)).alias(f"n_{kind}s")
                for kind in ("view", *ENGAGEMENT_KINDS)
            ),
            F.count_distinct("viewer_id").alias("n_viewers"),
        )
        .withColumn("clicks_per_view", F.try_divide("n_clicks", "n_views"))
    )


def engagement_by_follower_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement by the poster's point-in-time follower count, in power-of-ten bands."""
    interaction_counts = (
        deduplicate_interactions(
            read_table(spark, data_dir, "pin_interactions"),
            "profile_id",
            F.col("occurred_at").alias("timestamp"),
            is_engagement().alias("engaged"),
        )
        .groupBy("profile_id", "timestamp")
        .agg(
            F.count("*").alias("n_interactions"),
            F.count_if("engaged").alias("n_engagements"),
        )
    )
    follower_history = extract_follower_readings(
        read_table(spark, data_dir, "pin_events")
    )
    return (
        as_of_join(
            interaction_counts, follower_history, "profile_id", "timestamp", "followers"
        )
        .groupBy(power_of_ten_bucket(F.col("followers")).alias("band"))
        .agg(
            F.sum("n_interactions").alias("n_interactions"),
            F.sum("n_engagements").alias("n_engagements"),
            F.count_distinct("profile_id").alias("n_profiles"),
        )
        .withColumn("engagement_rate", F.col("n_engagements") / F.col("n_interactions"))
    )


def profile_influence_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Run PageRank on the engagement graph, so engagement from popular profiles has more weight."""
    engagements = read_table(spark, data_dir, "pin_interactions").filter(
        is_engagement() & (F.col("viewer_id") != F.col("profile_id"))
    )
    edges = (
        deduplicate_interactions(
            engagements,
            F.col("viewer_id").alias("source"),
            F.col("profile_id").alias("target"),
        )
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges, iterations).toDF("profile_id", "score", "n_fans")
