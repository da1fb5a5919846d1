"""Test the storage location and cleanup of intermediate results."""

import os
import tempfile
from unittest import mock

import pytest

from postflow import workspace
from postflow.session import setting


def make_session_without_shared_folder(master):
    session = mock.Mock()
    session.conf.get.return_value = None
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_folder_is_read_from_session_config():
    session = make_session_without_shared_folder("yarn")
    session.conf.get.return_value = "hdfs:///shared/"
    assert workspace.new_folder(session, "topic").startswith(
        "hdfs:///shared/postflow/topic_"
    )
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_cluster_requires_configured_shared_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_session_without_shared_folder("yarn"))


def test_local_mode_defaults_to_temporary_folder(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    session = make_session_without_shared_folder("local[2]")
    workspace.get_shared_folder(session)
    (checkpoint_dir,) = tmp_path.iterdir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(str(checkpoint_dir))


def test_temporary_tables_are_written_to_shared_folder_and_cleaned_up(spark):
    with workspace.temporary_tables(spark) as stage:
        file_uri = stage(spark.range(1)).inputFiles()[0]
        assert workspace.get_shared_folder(spark).removeprefix("file:") in file_uri
    assert not os.path.exists(file_uri.removeprefix("file://"))


def test_cache_is_released_and_config_restored_on_failure(spark):
    df = spark.range(3)
    with pytest.raises(ZeroDivisionError):
        with setting(spark, "spark.postflow.example", "1"), workspace.cached(df):
            raise ZeroDivisionError
    assert not df.is_cached
    assert spark.conf.get("spark.postflow.example", None) is None
