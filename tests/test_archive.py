"""Tests for JSON file cleaning and archive backfill. Malformed files are synthetic."""

import codecs
import json

import pyarrow.parquet as pq
import pytest
from postflow.plans.archive_files import clean_json_files
from postflow.plans.reconciliation import backfill_archive, read_event_archive
from postflow.sources.dataset import read_table
from tests.building import (
    make_arrow_table,
    make_event,
    make_df,
    make_message,
    make_payload,
    pin,
)
from tests.comparing import rows


@pytest.mark.parametrize("lines", [False, True])
def test_reads_files_with_or_without_byte_order_mark(spark, tmp_path, lines):
    bom_payload = codecs.BOM_UTF8 + make_payload(title="Ölmür")
    for i, content in enumerate(
        [bom_payload, make_payload(), bom_payload[:-5], codecs.BOM_UTF8, b""]
    ):
        (tmp_path / f"data_{i}.json").write_bytes(content)
    (tmp_path / "notes.txt").write_bytes(make_payload())
    cleaned_df = clean_json_files(spark, str(tmp_path / "*.json"), lines=lines)
    actual = rows(cleaned_df.select("title", "follower_count"))
    assert actual == [("Rye bread", 10_000), ("Ölmür", 10_000), (None, None)]


def test_repeated_backfill_appends_each_missing_post_once(spark, tmp_path):
    archived_event = make_event(1, "2025-01-01 12:00")
    pq.write_table(
        make_arrow_table([archived_event], "pin_events"), tmp_path / "old.parquet"
    )
    missing_messages = [
        make_message(offset, value=make_payload(unique_id="lost")) for offset in (3, 2)
    ]
    for _ in range(2):
        backfill_archive(
            make_df(spark, [make_message(1), *missing_messages], "pin_messages"),
            [str(tmp_path)],
        )
    existing_row, backfilled_row = (
        read_event_archive(spark, [str(tmp_path)])
        .orderBy("event_id")
        .toArrow()
        .to_pylist()
    )
    assert archived_event.items() <= existing_row.items()
    assert pin(unique_id="lost", msg_offset=2).items() <= backfilled_row.items()
