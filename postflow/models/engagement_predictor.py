"""Predict whether a viewer will click, save or share a pin rather than only view it.

The prediction is the base engagement rate plus one effect per feature of the interaction. An effect
is the deviation from the base rate among training rows with that feature value, shrunk towards zero
for small samples. Training is one aggregation and prediction is one join, so the model scales to
any number of viewers and posters.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.counts import power_of_ten_bucket
from postflow.functions.text import has_pin_id, is_engagement, is_kind
from postflow.functions.utc import utc_midnight
from postflow.operators.ranking import last_per_key
from postflow.operators.running import as_of_join
from postflow.operators.skew import HotKeys
from postflow.plans.engagement import deduplicate_interactions
from postflow.plans.merged_tables import extract_follower_readings
from postflow.sources.dataset import read_table
from postflow.workspace import staged

FEATURES = ("shares_interest", "media", "follower_band", "viewer_id", "profile_id")

# Smoothing strength: an effect estimated from this many rows is shrunk by half.
PRIOR_ROWS = 150


def _top_categories(pins: DataFrame) -> DataFrame:
    """Return the most frequent ``category`` for each ``profile_id``."""
    counts = pins.groupBy("profile_id", "category").count().dropna()
    return last_per_key(counts, ["profile_id"], ["count", "category"]).drop("count")


def with_features(
    interactions: DataFrame, pins: DataFrame, interests: DataFrame
) -> DataFrame:
    """Add the ``FEATURES`` to interactions, using point-in-time pin and poster attributes."""
    pin_versions = pins.filter(has_pin_id() & F.isnotnull("timestamp")).select(
        "unique_id",
        "timestamp",
        "event_id",
        F.lower("is_image_or_video").alias("media"),
    )
    media = last_per_key(pin_versions, ["unique_id", "timestamp"], ["event_id"])
    enriched = staged(
        as_of_join(interactions, media, "unique_id", "timestamp", "media")
    )
    enriched = as_of_join(
        enriched,
        extract_follower_readings(pins),
        "profile_id",
        "timestamp",
        "followers",
    )
    for join_key in ("viewer_id", "profile_id"):
        interest_lookup = interests.toDF(join_key, f"{join_key}_interest")
        enriched = HotKeys.find(interactions, join_key).join(
            enriched, interest_lookup, "left"
        )
    return enriched.withColumns(
        {
            "shares_interest": F.expr("viewer_id_interest = profile_id_interest"),
            "follower_band": power_of_ten_bucket(F.col("followers")),
        }
    )


def _unpivot_features(interactions: DataFrame) -> DataFrame:
    """Unpivot to one ``name=value`` row per interaction and feature. Null is a distinct value."""
    feature_keys = (
        F.concat_ws("=", F.lit(name), F.col(name).cast("string")) for name in FEATURES
    )
    return interactions.select(
        "interaction_id", "engaged", F.explode(F.array(*feature_keys)).alias("trait")
    )


def estimate_engagement(training: DataFrame, interactions: DataFrame) -> DataFrame:
    """Fit on ``training`` and return ``interaction_id, engaged, probability`` for ``interactions``.

    Both inputs must contain the ``FEATURES`` columns.
    """
    base_rate = training.agg((F.count_if("engaged") + 1) / (F.count("*") + 2)).first()[
        0
    ]
    n = F.count("*")
    # Decimal sums are order-independent, so identical features give exactly the same probability.
    effect = ((F.count_if("engaged") - base_rate * n) / (n + PRIOR_ROWS)).cast(
        "decimal(10, 9)"
    )
    effects = staged(
        _unpivot_features(training).groupBy("trait").agg(effect.alias("effect"))
    )

    scoring_features = _unpivot_features(interactions)
    estimate = base_rate + F.coalesce(F.sum("effect"), F.lit(0)).cast("double")
    return (
        HotKeys.find(scoring_features, "trait")
        .join(scoring_features, effects, "left")
        .groupBy("interaction_id", "engaged")
        .agg(F.greatest(F.least(estimate, F.lit(1.0)), F.lit(0.0)).alias("probability"))
    )


def predict_engagement(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 10, 1)
) -> DataFrame:
    """Train on interactions before a date and predict the engagement probability of the rest."""
    raw_interactions = read_table(spark, data_dir, "pin_interactions").filter(
        F.isnotnull("occurred_at") & (is_kind("view") | is_engagement())
    )
    interactions = deduplicate_interactions(
        raw_interactions,
        "viewer_id",
        "unique_id",
        "profile_id",
        F.col("occurred_at").alias("timestamp"),
        is_engagement().alias("engaged"),
    )
    pins = read_table(spark, data_dir, "pin_events")
    is_training = F.col("timestamp") < utc_midnight(train_before)
    interests = staged(_top_categories(pins.filter(is_training)))
    featurized = staged(with_features(staged(interactions), pins, interests))
    return estimate_engagement(
        featurized.filter(is_training), featurized.filter(~is_training)
    )
