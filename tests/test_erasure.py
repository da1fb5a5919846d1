"""Tests for erasing closed accounts from stored tables."""

from contextlib import contextmanager
from datetime import date
from unittest import mock

import pyarrow.parquet as pq
import pytest

from postflow.plans import erasure
from postflow.workspace import generate_unique_name
from tests.building import parse_utc, make_event, write_dataset
from tests.comparing import rows

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)
CLOSED_ACCOUNT_ID = 9


@contextmanager
def started_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    job_group = generate_unique_name("jobs")
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def test_erases_closed_account_from_all_files(spark, tmp_path):
    def make_interaction(viewer_id, profile_id):
        return {
            "occurred_at": parse_utc("2024-03-31 23:59"),
            "viewer_id": viewer_id,
            "profile_id": profile_id,
        }

    undated_event = make_event(3, timestamp=None, profile_id=CLOSED_ACCOUNT_ID)
    viewer_profile_pairs = [
        (CLOSED_ACCOUNT_ID, 1),
        (CLOSED_ACCOUNT_ID, 1),
        (CLOSED_ACCOUNT_ID, CLOSED_ACCOUNT_ID),
        (2, 1),
    ]
    data_dir = write_dataset(
        tmp_path / "data",
        pin_events=[make_event(1), make_event(2, profile_id=None), undated_event],
        pin_interactions=[make_interaction(*pair) for pair in viewer_profile_pairs],
        user_profiles=[{"profile_id": 1}, {"profile_id": 2}],
    )
    with mock.patch.object(
        erasure, "new_folder", lambda _, name: str(tmp_path / "stores" / name)
    ):
        audit_rows = rows(erasure.erase_closed_accounts(spark, data_dir))
    assert set(audit_rows) == {
        ("archive", MARCH, 0, 0, 2, 1),
        ("archive", None, 1, 0, 0, 0),
        ("serving", MARCH, 0, 0, 2, 1),
        ("serving", None, 1, 0, 0, 0),
        ("interactions", MARCH, 1, 2, 3, 2),
    }
    stored_tables = (
        pq.ParquetFile(file).read() for file in (tmp_path / "stores").rglob("*.parquet")
    )
    remaining_rows = [row for table in stored_tables for row in table.to_pylist()]
    assert len(remaining_rows) == 7 and not any(
        CLOSED_ACCOUNT_ID in row.values() for row in remaining_rows
    )
