"""Test publishing and subscribing. The Kafka connector itself needs a broker and is not covered."""

import json
from datetime import datetime

import pytest
from postflow.sources import dataset
from postflow.sources.sinks import await_all, stream_to_table
from postflow.sources.topic import KafkaTopic, get_dataset_topic, read_topic
from postflow.streaming.job import stream_all_messages
from tests.building import (
    parse_utc,
    append_table_rows,
    make_df,
    make_message,
    make_payload,
    pin,
)
from tests.comparing import rows


def make_requests_df(spark, *request_ids):
    return make_df(
        spark,
        [
            (i, parse_utc("2025-01-01"), 42, make_payload().decode())
            for i in request_ids
        ],
        "pin_requests",
    )


@pytest.mark.parametrize("starting", ["newest", datetime(2025, 1, 1), "latest"])
def test_read_topic_rejects_unsupported_starting_position(spark, awkward_dir, starting):
    with pytest.raises(ValueError):
        read_topic(spark, get_dataset_topic(awkward_dir), starting, checkpoint=None)


def test_large_backlog_is_split_into_micro_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dataset, "BATCH_BYTES_PER_CORE", 1)
    for offset in range(3):
        data_dir = append_table_rows(tmp_path, "pin_messages", [make_message(offset)])

    batch_sizes = []
    messages_df = stream_all_messages(spark, data_dir)
    checkpoint = str(tmp_path / "checkpoint")
    await_all(
        stream_to_table(
            messages_df,
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
            checkpoint,
        )
    )
    assert batch_sizes == [1, 1, 1]


def test_kafka_options():
    # The broker address is a placeholder.
    topic = KafkaTopic("broker:9092", "pins", {"maxOffsetsPerTrigger": "5"})
    common_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "maxOffsetsPerTrigger": "5",
    }
    assert topic.sink_options() == common_options | {"topic": "pins"}
    assert topic.source_options("latest") == common_options | {
        "subscribe": "pins",
        "includeHeaders": "true",
        "startingOffsets": "latest",
    }
    assert (
        topic.source_options(parse_utc("1970-01-01 00:00:02"))["startingTimestamp"]
        == "2000"
    )


def test_stream_failure_stops_other_streams(spark, tmp_path, awkward_dir):
    def raise_sink_error(batch_df, batch_id):
        raise RuntimeError("sink is down")

    messages_df = stream_all_messages(spark, awkward_dir)
    healthy_query = stream_to_table(
        messages_df, lambda *_: None, str(tmp_path / "a"), trigger="1 second"
    )
    with pytest.raises(Exception, match="sink is down"):
        await_all(
            healthy_query,
            stream_to_table(messages_df, raise_sink_error, str(tmp_path / "b")),
        )
    assert not healthy_query.isActive
