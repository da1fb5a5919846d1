"""Registry of built-in queries by name. Each takes a SparkSession and a dataset directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from postflow.models import (
    category_classifier,
    engagement_predictor,
    profile_segments,
    taste_recommender,
    volume_forecast,
)
from postflow.plans import (
    archive_files,
    arrivals,
    categories,
    data_quality,
    delivery,
    engagement,
    erasure,
    merged_tables,
    profiles,
    recommendations,
    reconciliation,
    repins,
    sketches,
    tags,
)
from postflow.streaming import (
    first_hour,
    live_categories,
    live_engagement,
    live_profiles,
    routing,
    sessions,
)

_QUERIES = (
    archive_files.scan_archive_files,
    archive_files.batch_clean_json_files,
    archive_files.infer_archive_schema,
    archive_files.archive_compact_files,
    reconciliation.archive_catch_up_from_topic,
    reconciliation.archiver_lag_by_partition,
    reconciliation.history_plus_realtime_counts,
    merged_tables.serving_upsert_latest_pin,
    merged_tables.category_counts_incremental_merge,
    merged_tables.profile_follower_history,
    erasure.erase_closed_accounts,
    data_quality.decode_topic_messages,
    data_quality.payload_schema_drift,
    data_quality.missing_value_report,
    data_quality.cleaning_rule_effects,
    data_quality.scale_follower_counts,
    data_quality.follower_count_audit,
    data_quality.repeated_pin_report,
    data_quality.download_audit,
    delivery.topic_partition_health,
    delivery.topic_offset_gaps,
    delivery.archive_lag_by_day,
    arrivals.delivery_stalls,
    arrivals.missed_messages_by_wait,
    categories.category_popularity,
    categories.top_category_per_year,
    categories.category_monthly_trend,
    categories.category_rolling_reach,
    categories.category_media_totals,
    tags.top_tags_per_category,
    tags.trending_tags,
    tags.related_tags,
    profiles.follower_distribution,
    profiles.top_profiles_per_category,
    profiles.rising_profiles,
    profiles.profile_cohort_retention,
    engagement.category_engagement,
    engagement.engagement_by_follower_band,
    engagement.profile_influence_rank,
    repins.most_repinned_images,
    repins.repin_families,
    recommendations.similar_profiles,
    recommendations.personal_profile_recommendations,
    recommendations.recommendation_backtest,
    sketches.approx_distinct_reach,
    sketches.approx_follower_quantiles,
    sketches.approx_frequent_tags,
    routing.stream_clean_with_dead_letters,
    routing.stream_drop_retries,
    routing.stream_route_late_messages,
    live_profiles.stream_profile_popularity,
    live_profiles.stream_profile_recommendations,
    live_profiles.stream_closed_popularity_windows,
    live_profiles.stream_profile_latest_state,
    live_categories.stream_category_year_to_date,
    live_categories.stream_category_spikes,
    live_engagement.stream_sliding_profile_engagement,
    live_engagement.stream_approx_profile_audience,
    first_hour.stream_first_hour_engagement,
    sessions.stream_posting_sessions,
    category_classifier.predict_pin_category,
    engagement_predictor.predict_engagement,
    taste_recommender.learn_profile_recommendations,
    volume_forecast.forecast_category_volume,
    profile_segments.segment_profiles,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    query.__name__: query for query in _QUERIES
}
