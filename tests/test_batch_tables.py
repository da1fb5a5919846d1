"""Tests for append-only and keyed tables written by batch ID."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from postflow.sources import batch_tables
from postflow.sources.batch_tables import AppendTable, KeyedTable
from tests.building import make_df
from tests.comparing import rows

COUNTS_SCHEMA = "key string, n bigint"


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    assert (table.last_batch(), rows(table.read())) == (-1, [])
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert rows(table.read()) == [(0,), (1,)]
    assert rows(table.read(before=1)) == [(0,)]
    assert rows(table.read_batch(1)) == [(1,)]


def test_rejects_batches_from_another_checkpoint(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(1), 5)
    with pytest.raises(ValueError, match="another checkpoint"):
        table.append(spark.range(1), 0)


def test_uncommitted_batch_is_ignored_and_can_be_retried(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    with pytest.raises(SparkRuntimeException):
        table.append(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id"), 0
        )
    writer_without_success_marker = spark.range(3).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_success_marker.parquet(
        str(tmp_path / "batches=0_0_level0_unfinished")
    )
    assert rows(table.read()) == []
    table.append(spark.range(1), 0)
    assert rows(table.read()) == [(0,)]


def test_day_filter_prunes_month_partitions(spark, tmp_path):
    days = [date(2024, 12, 31), date(2025, 1, 1), date(2025, 1, 2)]
    table = AppendTable(spark, str(tmp_path), "day date")
    table.append(make_df(spark, [(day,) for day in days], "day date"), 0)
    filtered_df = table.read([days[1]])
    assert rows(filtered_df) == [(days[1],)]
    assert "PartitionFilters: [isnotnull(filed_under" in get_executed_plan(filtered_df)


def test_upsert_replaces_and_deletes_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    table.upsert(make_df(spark, [("a", 1), ("b", 2), ("c", 3)], COUNTS_SCHEMA), 0)
    stale_df = table.read().filter("key < 'c'")
    table.upsert(
        make_df(spark, [("b", None), ("d", 4)], COUNTS_SCHEMA), 1, replacing=stale_df
    )
    assert rows(table.read()) == [("b", None), ("c", 3), ("d", 4)]
    assert rows(table.read(before=1, columns=[])) == [("a",), ("b",), ("c",)]


def test_small_batch_filters_stored_rows_by_key_before_shuffle(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    for batch_id in (0, 1):
        table.upsert(make_df(spark, [("a", 1), ("b", 1)], COUNTS_SCHEMA), batch_id)
    plans = []
    with mock.patch.object(
        table, "upsert", lambda merged_df, _: plans.append(get_executed_plan(merged_df))
    ):
        table.accumulate(make_df(spark, [("a", 1)], COUNTS_SCHEMA), 2, n=F.sum)
    join_subplan = plans[0].partition("BroadcastHashJoin")[2].partition("FileScan")[0]
    assert "LeftSemi" in join_subplan and "Exchange" not in join_subplan


def test_compaction_merges_small_folders_and_preserves_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "FOLDERS_PER_MERGE", 2)
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"])
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        table.accumulate(
            make_df(spark, [(None, 1), (str(batch_id), 1)], COUNTS_SCHEMA),
            batch_id,
            n=F.sum,
        )
    assert dict(rows(table.read())) == {None: 5, **dict.fromkeys("01234", 1)}

    active_folders = {Path(file).parent.name for file in table.read().inputFiles()}
    obsolete_folders = {Path(folder).name for folder in table.obsolete_folders()}
    assert len(active_folders) == 2
    assert (
        obsolete_folders
        == {folder.name for folder in tmp_path.iterdir()} - active_folders
    )
