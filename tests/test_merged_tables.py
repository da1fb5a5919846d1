"""Tests that incremental merges are order-independent, idempotent and recover from crashes."""

from unittest import mock

import pytest

from postflow.plans.merged_tables import (
    CurrentPins,
    FollowerHistory,
    MonthlyCategoryCounts,
)
from tests.building import parse_utc, make_event, make_df, split_into_chunks
from tests.comparing import assert_matches_sql_definition, rows
from tests.crashing import InjectedCrash


@pytest.fixture
def merge_roughly(spark, awkward):
    """Return a function that merges the edge-case rows as two loads in reverse order.

    It injects a crash before the upsert into ``last_table``, retries the failed load,
    then replays the load that had already been merged.
    """

    def merge(job, last_table):
        first_df, second_df = (
            make_df(spark, chunk, "pin_events")
            for chunk in split_into_chunks(awkward["pin_events"], 2)
        )
        job.merge(second_df)
        with mock.patch.object(
            last_table, "upsert", side_effect=InjectedCrash
        ), pytest.raises(InjectedCrash):
            job.merge(first_df)
        job.merge(first_df)
        job.merge(second_df)

    return merge


def test_current_pins(spark, tmp_path, merge_roughly, awkward, awkward_dir):
    job = CurrentPins(spark, str(tmp_path))
    merge_roughly(job, job.pins)
    columns = ["event_id", "timestamp", "profile_id", "category", "title", "followers"]
    assert_matches_sql_definition(
        job.pins.read(columns=columns), "serving_upsert_latest_pin", awkward_dir
    )
    assert job.pins.read_batch(job.pins.last_batch()).isEmpty()
    expected_quarantined = [
        (row["event_id"],) for row in awkward["pin_events"] if not row["unique_id"]
    ]
    assert sorted(rows(job.quarantine.read(columns=[]))) == expected_quarantined


def test_monthly_category_counts(spark, tmp_path, merge_roughly, awkward_dir):
    job = MonthlyCategoryCounts(spark, str(tmp_path))
    merge_roughly(job, job.counts)
    assert_matches_sql_definition(
        job.read(), "category_counts_incremental_merge", awkward_dir
    )


def test_follower_history(spark, tmp_path, merge_roughly, awkward_dir):
    job = FollowerHistory(spark, str(tmp_path))
    merge_roughly(job, job.history)
    assert_matches_sql_definition(
        job.history.read(), "profile_follower_history", awkward_dir
    )


def test_late_event_splits_validity_interval_and_correction_restores_it(
    spark, tmp_path
):
    job = FollowerHistory(spark, str(tmp_path))

    def merge_and_read(*events):
        job.merge(make_df(spark, list(events), "pin_events"))
        return rows(job.history.read())

    assert (
        len(merge_and_read(make_event(1, "2024-01-01"), make_event(2, "2024-03-01")))
        == 1
    )
    assert len(merge_and_read(make_event(3, "2024-02-01", follower_count="5"))) == 3
    assert merge_and_read(make_event(4, "2024-02-01")) == [
        (1, parse_utc("2024-01-01"), None, 10_000, 3)
    ]


@pytest.mark.parametrize(
    ("create", "table"),
    [
        (CurrentPins, "pins"),
        (MonthlyCategoryCounts, "placements"),
        (FollowerHistory, "history"),
    ],
)
def test_small_load_filters_stored_rows_by_key_before_shuffle(
    spark, tmp_path, create, table
):
    job, plans = create(spark, str(tmp_path)), []
    for i in (1, 2):
        job.merge(make_df(spark, [make_event(i, profile_id=i)], "pin_events"))
    original_read = getattr(job, table).read

    def read_and_capture_plan(**options):
        stored_df = original_read(**options)
        plans.append(stored_df._jdf.queryExecution().executedPlan().toString())
        assert stored_df.count() == 1
        return stored_df

    with mock.patch.object(getattr(job, table), "read", read_and_capture_plan):
        job.merge(make_df(spark, [make_event(3, unique_id="pin-1")], "pin_events"))
    join_subplan = plans[0].partition("BroadcastHashJoin")[2].partition("FileScan")[0]
    assert "LeftSemi" in join_subplan and "Exchange" not in join_subplan
