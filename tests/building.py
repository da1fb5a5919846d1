"""Helpers for building small test inputs."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from postflow.schema import TABLE_SCHEMAS
from postflow.sources.dataset import table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def parse_utc(text: str) -> datetime:
    """Parse an ISO date and time as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def pin(**overrides) -> dict:
    """Build a valid pin with optional field overrides."""
    return {
        "category": "baking",
        "index": 1,
        "unique_id": "pin-1",
        "title": "Rye bread",
        "description": "A dark loaf",
        "follower_count": "10k",
        "tag_list": "bread,rye",
        "is_image_or_video": "image",
        "image_src": "https://images.example/1.jpg",
        "downloaded": 1,
        "save_location": "Local save in /store/baking",
        **overrides,
    }


def make_payload(**overrides) -> bytes:
    """Build a valid pin serialized as JSON bytes."""
    return json.dumps(pin(**overrides), ensure_ascii=False).encode()


def make_message(offset: int, time: str = "2025-01-01 12:00", **overrides) -> dict:
    """Build a topic message containing a valid pin."""
    envelope = {
        "partition_id": 0,
        "msg_offset": offset,
        "timestamp": parse_utc(time),
        "profile_id": 1,
    }
    return {**envelope, "value": make_payload(), **overrides}


def make_event(event_id: int, time: str = "2024-03-01 12:00", **overrides) -> dict:
    """Build an archive row containing a valid pin."""
    metadata = {
        "event_id": event_id,
        "timestamp": parse_utc(time),
        "archived_at": parse_utc(time),
        "profile_id": 1,
    }
    return {**pin(unique_id=f"pin-{event_id}"), **metadata, **overrides}


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples. ``schema`` is a table name or a DDL string."""
    columns = [
        column.split() for column in TABLE_SCHEMAS.get(schema, schema).split(",")
    ]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Build a DataFrame. See :func:`make_arrow_table` for the row and schema formats."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write a dataset with the given tables populated and all others empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name), table_path(str(folder), name)
        )
    return str(folder)


def append_table_rows(folder: Path, name: str, rows: list[dict]) -> str:
    """Append rows to a table's folder as a new Parquet file and return the dataset path."""
    table_dir = Path(table_path(str(folder), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, name),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(folder)


def split_into_chunks(rows: list, n_chunks: int) -> list[list]:
    """Split rows into consecutive chunks of roughly equal size."""
    return [
        rows[i * len(rows) // n_chunks : (i + 1) * len(rows) // n_chunks]
        for i in range(n_chunks)
    ]
