"""Test reports on small inputs against hand-computed results. Malformed payloads are synthetic."""

from datetime import date

import pytest
from postflow.queries import QUERIES
from tests.building import parse_utc, make_event, make_message, write_dataset
from tests.comparing import rows

NEW_YEAR = "2025-01-01"
JUST_BEFORE_NEW_YEAR = "2024-12-31 23:59:59.999999"


@pytest.fixture
def report(spark, tmp_path):
    """Provide a function that runs a query on the given tables and returns its rows as a set."""

    def run_query(name, **tables):
        result_rows = rows(QUERIES[name](spark, write_dataset(tmp_path, **tables)))
        assert len(result_rows) == len(set(result_rows))
        return set(result_rows)

    return run_query


def test_rolling_reach_spans_exactly_28_days(report):
    events = [
        make_event(1, "2024-03-01"),
        make_event(2, "2024-03-01", profile_id=None),
        make_event(3, "2024-03-28 23:59", profile_id=2),
        make_event(4, "2024-03-29", profile_id=2),
        make_event(5, "2024-03-29", category=None),
    ]
    assert report("category_rolling_reach", pin_events=events) == {
        ("baking", date(2024, 3, 1), 2, 2, 1),
        ("baking", date(2024, 3, 28), 1, 3, 2),
        ("baking", date(2024, 3, 29), 1, 2, 1),
    }


def test_null_category_is_distinct_from_subtotal(report):
    events = [
        make_event(1),
        make_event(2, unique_id="pin-1", is_image_or_video="video"),
        make_event(3, unique_id="", category=None, profile_id=None),
    ]
    assert report("category_media_totals", pin_events=events) == {
        ("both", "baking", "image", 1, 1, 1),
        ("both", "baking", "video", 1, 1, 1),
        ("both", None, "image", 1, 0, 0),
        ("category", "baking", None, 2, 1, 1),
        ("category", None, None, 1, 0, 0),
        ("media", None, "image", 2, 1, 1),
        ("media", None, "video", 1, 1, 1),
        ("all", None, None, 3, 1, 1),
    }


def test_cohorts_follow_calendar_months(report):
    posts = [
        (1, JUST_BEFORE_NEW_YEAR),
        (1, NEW_YEAR),
        (1, NEW_YEAR),
        (2, JUST_BEFORE_NEW_YEAR),
        (None, NEW_YEAR),
    ]
    events = [
        make_event(i, posted_at, profile_id=profile_id)
        for i, (profile_id, posted_at) in enumerate(posts)
    ]
    assert report("profile_cohort_retention", pin_events=events) == {
        (date(2024, 12, 1), 0, 2, 2, 1.0),
        (date(2024, 12, 1), 1, 1, 2, 0.5),
    }


def test_most_repinned_images_breaks_ties_by_url(report):
    posts = [("b", None), ("b", 1), ("b", 2), ("a", 4), ("c", 1), ("c", 1), ("c", None)]
    events = [
        make_event(
            i,
            NEW_YEAR,
            image_src=f"http:{image}",
            profile_id=profile_id,
            unique_id="same",
        )
        for i, (image, profile_id) in enumerate(posts, start=1)
    ]
    events.append(
        make_event(0, timestamp=None, image_src="http:a", profile_id=3, unique_id="")
    )
    assert report("most_repinned_images", pin_events=events) == {
        (1, "http:a", 2, 1, parse_utc(NEW_YEAR), 4),
        (2, "http:b", 2, 1, parse_utc(NEW_YEAR), None),
    }


def test_post_in_archive_and_topic_is_deduplicated_with_archived_category(report):
    events = [
        make_event(1, NEW_YEAR, category=None),
        make_event(2, NEW_YEAR, unique_id="pin-1"),
    ]
    messages = [
        make_message(1, NEW_YEAR),
        make_message(2, JUST_BEFORE_NEW_YEAR),
        make_message(3, JUST_BEFORE_NEW_YEAR),
    ]
    assert report(
        "history_plus_realtime_counts", pin_events=events, pin_messages=messages
    ) == {
        (2025, None, 1, 1, 0),
        (2024, "baking", 1, 0, 1),
    }


def test_schema_inference_widens_types_to_fit_all_values(report):
    contents = [
        b'{"a": 9223372036854775807, "b": 1, "c": 1, "d": null, "e": 1, "A": {"x": 1}}',
        b'{"a": null, "b": 9223372036854775808, "c": 1e0, "e": "1", "f": false}',
        b'{"cut": 1',
    ]
    assert report(
        "infer_archive_schema", pin_files=[{"content": c} for c in contents]
    ) == {
        ("a", "bigint", 1),
        ("b", "decimal", 2),
        ("c", "double", 2),
        ("d", "string", 0),
        ("e", "string", 2),
        ("f", "boolean", 1),
        ("A", "struct", 1),
    }


def test_schema_drift_uses_last_value_of_duplicate_key(report):
    messages = [
        make_message(
            1, JUST_BEFORE_NEW_YEAR, value=b'{"index": "1", "index": 1, "title": null}'
        ),
        make_message(2, NEW_YEAR, value=b'{"index": 2, "downloaded": 1.0}'),
        make_message(3, value=None),
    ]
    assert report("payload_schema_drift", pin_messages=messages) == {
        (
            "index",
            "integer",
            2,
            parse_utc(JUST_BEFORE_NEW_YEAR),
            parse_utc(NEW_YEAR),
            True,
        ),
        (
            "title",
            "null",
            1,
            parse_utc(JUST_BEFORE_NEW_YEAR),
            parse_utc(JUST_BEFORE_NEW_YEAR),
            False,
        ),
        ("downloaded", "number", 1, parse_utc(NEW_YEAR), parse_utc(NEW_YEAR), False),
    }


def test_each_cleaning_rule_counts_its_own_input_values(report):
    events = [
        make_event(1),
        make_event(
            2,
            follower_count="User Info Error",
            title=None,
            tag_list="",
            save_location="/a",
        ),
        make_event(
            3, follower_count="2147483648", image_src="Image src error.", tag_list=None
        ),
    ]
    assert report("cleaning_rule_effects", pin_events=events) == {
        ("null_sentinels", "follower_count", 3, 0, 1),
        ("null_sentinels", "title", 2, 0, 0),
        ("null_sentinels", "description", 3, 0, 0),
        ("null_sentinels", "image_src", 3, 0, 1),
        ("expand_count_suffix", "follower_count", 2, 1, 0),
        ("lenient_int", "follower_count", 2, 0, 1),
        ("split_tags", "tag_list", 2, 1, 0),
        ("strip_location_label", "save_location", 3, 2, 0),
    }


def test_partition_health_counts_gaps_and_undecodable_messages(report):
    messages = [
        make_message(5, NEW_YEAR, value=b"{}"),
        make_message(6, NEW_YEAR, value=b"{"),
        make_message(9, JUST_BEFORE_NEW_YEAR, value=None),
        make_message(0, JUST_BEFORE_NEW_YEAR, value=None, partition_id=1),
    ]
    assert report("topic_partition_health", pin_messages=messages) == {
        (0, 5, 9, parse_utc(NEW_YEAR), 3, 3, 2, 2),
        (1, 0, 0, parse_utc(JUST_BEFORE_NEW_YEAR), 1, 0, 1, 0),
    }


def test_archiver_lag_counts_messages_without_exact_archive_match(report):
    messages = [
        make_message(1, NEW_YEAR),
        make_message(2, value=None),
        make_message(3, JUST_BEFORE_NEW_YEAR),
        make_message(4, JUST_BEFORE_NEW_YEAR),
        make_message(1, NEW_YEAR, partition_id=1),
    ]
    tables = {"pin_events": [make_event(1, NEW_YEAR)], "pin_messages": messages}
    assert report("archiver_lag_by_partition", **tables) == {
        (0, 3, 2, 3, parse_utc(JUST_BEFORE_NEW_YEAR)),
        (1, 1, 0, None, None),
    }


def test_delivery_gap_is_stall_only_if_messages_were_delayed(report):
    times = [
        ("00:00", "00:00"),
        ("03:00", "03:00"),
        ("03:10", "06:00"),
        ("05:00", "06:00"),
    ]
    deliveries = [
        make_message(
            offset,
            f"{NEW_YEAR} {posted_at}",
            arrived_at=parse_utc(f"{NEW_YEAR} {arrived_at}"),
        )
        for offset, (posted_at, arrived_at) in enumerate(times)
    ]
    assert report("delivery_stalls", pin_deliveries=deliveries) == {
        (
            parse_utc(f"{NEW_YEAR} 03:00"),
            parse_utc(f"{NEW_YEAR} 06:00"),
            1,
            parse_utc(f"{NEW_YEAR} 03:10"),
        )
    }


def test_message_arriving_exactly_at_cutoff_is_missed(report):
    arrival_times = (JUST_BEFORE_NEW_YEAR, f"{NEW_YEAR} 01:00")
    deliveries = [
        make_message(0, JUST_BEFORE_NEW_YEAR, arrived_at=parse_utc(time))
        for time in arrival_times
    ]
    assert report("missed_messages_by_wait", pin_deliveries=deliveries) == {
        (date(2024, 12, 31), wait_minutes, 2, n_missed, n_missed / 2)
        for wait_minutes, n_missed in {0: 1, 15: 1, 60: 1, 360: 0, 1440: 0}.items()
    }


def test_backtest_counts_only_next_day_interactions(report):
    def make_interaction(interaction_id, occurred_at, profile_id, kind="SAVE"):
        return dict(
            interaction_id=interaction_id,
            occurred_at=parse_utc(occurred_at),
            profile_id=profile_id,
            kind=kind,
        )

    events = [
        make_event(1, JUST_BEFORE_NEW_YEAR),
        make_event(2, NEW_YEAR),
        make_event(3, NEW_YEAR, profile_id=None),
    ]
    interactions = [
        *[make_interaction(1, NEW_YEAR, 1)] * 2,
        *(make_interaction(i, NEW_YEAR, 2 + i % 2) for i in range(2, 6)),
        make_interaction(6, JUST_BEFORE_NEW_YEAR, 1),
        make_interaction(7, NEW_YEAR, 1, "view"),
    ]
    assert report(
        "recommendation_backtest", pin_events=events, pin_interactions=interactions
    ) == {
        (date(2024, 12, 31), 1, 1, 5, 1, 2, 0.5),
        (date(2025, 1, 1), 1, 0, 0, 0, 0, None),
    }
