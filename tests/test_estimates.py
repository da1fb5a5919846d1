"""Tests that compare sketches with exact results and evaluate models on holdout data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from postflow.models import profile_segments
from postflow.models.category_classifier import CategoryModel, predict_pin_category
from postflow.models.engagement_predictor import predict_engagement
from postflow.models.taste_recommender import (
    learn_profile_recommendations,
    recommend_by_taste,
)
from postflow.models.volume_forecast import (
    forecast_category_volume,
    forecast_daily_pins,
)
from postflow.plans import sketches
from postflow.queries import QUERIES
from tests.building import make_event, make_df, write_dataset
from tests.comparing import SQL_DEFINITIONS, run_duckdb_query, rows


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir, sql):
    return rows(run_duckdb_query(data_dir, sql))


def is_close(estimate, true):
    return abs(estimate - true) <= (max(2, 0.05 * true) if true else 0)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_DEFINITIONS.keys()))
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert QUERIES[name](spark, write_dataset(tmp_path)).count() == 0


def test_reach_is_within_five_percent(spark, data_dir):
    sql = """
        SELECT period, date_trunc(period, day)::DATE, category, count(*),
               count(DISTINCT nullif(unique_id, '')), count(DISTINCT profile_id)
        FROM (SELECT *, unnest(['month', 'year']) AS period FROM {{dated_events}})
        WHERE day IS NOT NULL AND category IS NOT NULL GROUP BY ALL"""
    estimates = rows(sketches.approx_distinct_reach(spark, data_dir))
    for estimate, exact in zip(estimates, query_exact_rows(data_dir, sql), strict=True):
        assert estimate[:4] == exact[:4]
        assert all(map(is_close, estimate[4:], exact[4:]))


def test_reach_sketches_merge_across_large_overlapping_loads(spark, tmp_path):
    reach_sketches = sketches.ReachSketches(spark, str(tmp_path))
    for load_id, start_id in enumerate([0, 100_000]):
        pins_df = spark.range(start_id, start_id + 200_000).selectExpr(
            "string(id) AS unique_id",
            "id div 2 AS profile_id",
            "'a' AS category",
            "now() AS timestamp",
        )
        reach_sketches.add(pins_df, load_id)
    ((*_, n_rows, n_pins, n_profiles),) = rows(reach_sketches.reach("quarter"))
    assert (
        n_rows == 400_000
        and is_close(n_pins, 300_000)
        and is_close(n_profiles, 150_000)
    )


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = """
        SELECT month, is_image_or_video, count(*), list(followers ORDER BY followers)
        FROM {{dated_events}} WHERE month IS NOT NULL AND followers IS NOT NULL GROUP BY ALL"""
    estimates = rows(sketches.approx_follower_quantiles(spark, data_dir))
    for estimate, (*group_key, n, values) in zip(
        estimates, query_exact_rows(data_dir, sql), strict=True
    ):
        assert estimate[:3] == (*group_key, n)
        for q, value in zip((0.5, 0.9, 0.99), estimate[3:]):
            assert any(
                v == value and abs(i - q * n) <= 0.005 * n + 1
                for i, v in enumerate(values, 1)
            )


def test_reports_all_frequent_tags_and_excludes_rare_tags(spark, data_dir):
    sql = """
        SELECT year, tag, count(*), sum(count(*)) OVER (PARTITION BY year)::BIGINT
        FROM (SELECT year, unnest({{distinct_tags}}) AS tag FROM {{dated_events}})
        WHERE year IS NOT NULL GROUP BY year, tag"""
    estimates = {
        row[:2]: row[2:] for row in rows(sketches.approx_frequent_tags(spark, data_dir))
    }
    for year, tag, exact_count, total in query_exact_rows(data_dir, sql):
        if (year, tag) in estimates:
            estimate, n_total = estimates.pop((year, tag))
            assert n_total == total and exact_count >= 0.001 * total
            assert abs(estimate - exact_count) <= 0.0005 * total
        else:
            assert exact_count < 0.002 * total
    assert not estimates


def test_category_classifier_exceeds_minimum_holdout_accuracy(
    spark, sample_dir, large_sample_dir
):
    for data_dir, min_accuracy in ((sample_dir, 0.65), (large_sample_dir, 0.75)):
        holdout_sql = (
            "SELECT event_id FROM pin_events "
            "WHERE (timestamp < '2024-10-01' AND category != '') IS NOT TRUE"
        )
        predictions = rows(predict_pin_category(spark, data_dir))
        assert [row[:1] for row in predictions] == query_exact_rows(
            data_dir, holdout_sql
        )
        assert all(predicted for *_, predicted in predictions)
        assert (
            np.mean(
                [label == predicted for _, label, predicted in predictions if label]
            )
            > min_accuracy
        )


def test_category_prediction_uses_only_words_and_tags(spark):
    null_fields = dict.fromkeys(["title", "description", "tag_list"])
    train_events = [make_event(i) for i in range(60)]
    train_events += [
        make_event(i, **{**null_fields, "title": "Wool"}, category="knitting")
        for i in range(60, 70)
    ]
    model = CategoryModel.train(make_df(spark, train_events, "pin_events"))
    long_text_fields = {**null_fields, "description": "new " * 30_000 + "WOOL!"}
    pins_df = make_df(
        spark,
        [
            make_event(1, **long_text_fields),
            make_event(2, **null_fields, save_location="/knitting"),
        ],
        "pin_events",
    )
    assert rows(model.predict(pins_df, "event_id")) == [(1, "knitting"), (2, "baking")]


def test_recommendations_are_complete_unseen_and_beat_popularity_baseline(
    spark, data_dir
):
    sql = """
        SELECT DISTINCT occurred_at < '2024-12-01', viewer_id, profile_id
        FROM pin_interactions WHERE viewer_id != profile_id AND occurred_at IS NOT NULL"""
    train_profiles = defaultdict(set)
    holdout_profiles = defaultdict(set)
    recommendations = defaultdict(list)
    for is_train, viewer, profile in query_exact_rows(data_dir, sql):
        (train_profiles if is_train else holdout_profiles)[viewer].add(profile)
    for viewer, *recommendation in sorted(
        rows(learn_profile_recommendations(spark, data_dir))
    ):
        recommendations[viewer].append(recommendation)
    viewer_counts = Counter(
        profile for seen in train_profiles.values() for profile in seen
    )
    profiles_by_popularity = sorted(
        viewer_counts, key=lambda profile: (-viewer_counts[profile], profile)
    )

    hits = baseline_hits = 0
    assert recommendations.keys() <= train_profiles.keys()
    for viewer, seen in train_profiles.items():
        unseen = [
            profile
            for profile in profiles_by_popularity
            if profile != viewer and profile not in seen
        ]
        ranks, recommended_ids, scores = (
            zip(*recommendations[viewer]) if unseen else ((), (), ())
        )
        assert ranks == tuple(range(1, min(10, len(unseen)) + 1))
        assert len(set(recommended_ids) & set(unseen)) == len(recommended_ids)
        assert list(scores) == sorted(filter(math.isfinite, scores), reverse=True)
        hits += bool(holdout_profiles[viewer] & set(recommended_ids))
        baseline_hits += bool(holdout_profiles[viewer] & set(unseen[:10]))
    if len(train_profiles) > 2000:
        assert hits > 1.8 * baseline_hits


def test_forecast_beats_four_week_mean_baseline(spark, large_sample_dir):
    sql = """
        SELECT category, count(*) FILTER (day >= DATE '2024-11-03') / 28
        FROM {{dated_events}} WHERE category IS NOT NULL AND day < DATE '2024-12-01' GROUP BY ALL"""
    baseline_means = dict(query_exact_rows(large_sample_dir, sql))
    daily_counts = query_exact_rows(
        large_sample_dir,
        "SELECT category, day, count(*) FROM {{dated_events}} GROUP BY ALL",
    )
    actuals = Counter({(category, day): n for category, day, n in daily_counts})
    forecasts = rows(forecast_category_volume(spark, large_sample_dir))
    assert Counter(category for category, *_ in forecasts) == dict.fromkeys(
        baseline_means, 14
    )
    assert all(
        n == actuals[category, day] and predicted >= 0
        for category, day, n, predicted in forecasts
    )
    squared_error = sum((n - predicted) ** 2 for *_, n, predicted in forecasts)
    assert squared_error < 0.8 * sum(
        (n - baseline_means[category]) ** 2 for category, _, n, _ in forecasts
    )


def test_forecast_captures_weekly_and_yearly_seasonality_without_leakage(spark):
    def get_pin_count(day):
        return (3000 if day.weekday() == 6 else 1000) * (
            2 if day.month == 12 and day.day > 2 else 1
        )

    start = date(2024, 12, 1)
    days = [start - timedelta(days=lag) for lag in range(1, 7 * 70 + 1)]
    history = [("a", day, get_pin_count(day)) for day in days] + [
        ("a", start, 10**9),
        ("new", start, 1),
    ]
    forecast_df = forecast_daily_pins(
        make_df(spark, history, "category string, day date, n_pins bigint"), start, 14
    )
    expected = ([6000] + [2000] * 6) * 2
    assert [
        row["forecast"] for row in forecast_df.orderBy("day").collect()
    ] == pytest.approx(expected, rel=0.03)


def test_segmentation_converges_to_compact_clusters(spark, sample_dir):
    counts_pdf = run_duckdb_query(
        sample_dir, "SELECT profile_id, category FROM pin_events"
    ).to_pandas()
    counts_pdf = counts_pdf.dropna().value_counts().unstack(fill_value=0)
    segments_pdf = (
        profile_segments.segment_profiles(spark, sample_dir)
        .orderBy("profile_id")
        .toPandas()
    )
    assert segments_pdf["profile_id"].tolist() == counts_pdf.index.tolist()
    assert segments_pdf["n_pins"].tolist() == counts_pdf.sum(axis=1).tolist()
    assert segments_pdf["top_category"].tolist() == counts_pdf.idxmax(axis=1).tolist()

    category_shares = counts_pdf.div(counts_pdf.sum(axis=1), axis=0).to_numpy()
    segments = segments_pdf["segment"].to_numpy()
    centroids = np.array(
        [category_shares[segments == segment].mean(axis=0) for segment in range(8)]
    )
    distances = ((category_shares[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((category_shares - centroids[segments]) ** 2).sum() <= 0.7 * (
        (category_shares - category_shares.mean(axis=0)) ** 2
    ).sum()


def test_segmentation_separates_rare_categories_at_high_cardinality(spark, tmp_path):
    posts = [
        (profile, f"rare{profile % 8}") for profile in range(16) for _ in range(200)
    ]
    posts += [(profile, f"common{i}") for profile in range(3) for i in range(1000)]
    posts += [(profile, f"rare{profile}") for profile in range(3) for _ in range(4000)]
    events = [
        {"profile_id": profile, "category": category} for profile, category in posts
    ]
    segments_df = profile_segments.segment_profiles(
        spark, write_dataset(tmp_path, pin_events=events)
    )
    members_df = segments_df.groupBy("segment").agg(
        F.sort_array(F.collect_list("profile_id"))
    )
    assert sorted(members for _, members in rows(members_df)) == [
        [n, n + 8] for n in range(8)
    ]


def test_top_recommendation_is_from_viewer_community(spark):
    views = [
        (-(10 * community + viewer) - 1, 10 * community + profile)
        for community in range(400)
        for viewer in range(5)
        for profile in range(5)
        if profile != viewer
    ]
    interactions = [
        (interaction_id, *view) for interaction_id, view in enumerate(views)
    ]
    schema = "interaction_id bigint, viewer_id bigint, profile_id bigint"
    top_ranked_df = recommend_by_taste(make_df(spark, interactions, schema), k=2).where(
        "rank = 1"
    )
    assert dict(rows(top_ranked_df.select("viewer_id", "profile_id"))) == {
        v: -v - 1 for v, _ in views
    }


def test_quantile_is_exact_beyond_double_precision(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, pin_events=[make_event(1, follower_count=str(2**53 + 1))]
    )
    assert (
        sketches.approx_follower_quantiles(spark, data_dir).first()["p50"] == 2**53 + 1
    )


def test_engagement_model_beats_mean_rate_baseline(spark, data_dir):
    sql = """
        SELECT * EXCLUDE (engaged), engaged AS truth, occurred_at < '2024-10-01' AS trains
        FROM {{distinct_interactions}}
        WHERE occurred_at IS NOT NULL AND (engaged OR lower(kind) = 'view')"""
    labelled_pdf = run_duckdb_query(data_dir, sql).to_pandas()
    train_pdf = labelled_pdf[labelled_pdf["trains"]]
    holdout_pdf = labelled_pdf[~labelled_pdf["trains"]]
    predictions_pdf = (
        predict_engagement(spark, data_dir)
        .toPandas()
        .merge(holdout_pdf, "outer", "interaction_id")
    )
    assert (
        len(predictions_pdf) == len(holdout_pdf)
        and (predictions_pdf["engaged"] == predictions_pdf["truth"]).all()
    )
    assert predictions_pdf["probability"].between(0, 1).all()
    grouped_by_inputs = predictions_pdf.groupby(
        ["viewer_id", "unique_id", "profile_id", "occurred_at"], dropna=False
    )
    assert grouped_by_inputs["probability"].nunique().max() == 1
    if len(train_pdf) >= 20_000:
        labels = predictions_pdf["truth"].astype(bool)
        probabilities = predictions_pdf["probability"]
        roc_auc = (probabilities.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
            ~labels
        ).sum()
        assert roc_auc > 0.56
        assert ((labels - probabilities) ** 2).mean() < (
            (labels - train_pdf["truth"].mean()) ** 2
        ).mean()
