"""Fault injection for crash recovery tests."""

from __future__ import annotations

from collections.abc import Callable
from unittest import mock

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter


class InjectedCrash(Exception):
    """The job was stopped on purpose."""


def run_with_injected_crashes(run_job: Callable[[], object]) -> int:
    """Crash a job after each batch write to any table, retrying until it completes.

    Returns the number of injected crashes.
    """
    original_write = DataFrameWriter.parquet

    def write_then_crash(writer, path, **options):
        original_write(writer, path, **options)
        if "/batches=" in path:
            raise InjectedCrash("stopped on purpose")

    with mock.patch.object(DataFrameWriter, "parquet", write_then_crash):
        for n_crashes in range(10):
            try:
                run_job()
                return n_crashes
            except (InjectedCrash, StreamingQueryException) as error:
                assert "stopped on purpose" in str(error)
    raise AssertionError("The job stores something new on every rerun.")
