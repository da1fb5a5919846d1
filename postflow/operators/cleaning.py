"""Cleaning rules for the batch and streaming pipelines. Neither shuffles nor drops rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from postflow.functions.counts import parse_count
from postflow.functions.payloads import decode_payload
from postflow.functions.text import split_tags, strip_location_label
from postflow.operators.decoding import (
    flatten_payload,
    project_envelope,
    with_pushdown_barrier,
)
from postflow.schema import INTEGER_FIELDS, PLACEHOLDERS, build_pin_schema


def null_sentinels(
    pins: DataFrame, sentinels: Mapping[str, str] = PLACEHOLDERS
) -> DataFrame:
    """Replace each column's sentinel value with null. Only exact matches are replaced."""
    return pins.withColumns(
        {
            name: F.nullif(F.col(name), F.lit(sentinel))
            for name, sentinel in sentinels.items()
            if name in pins.columns
        }
    )


def drop_columns(pins: DataFrame, columns: Sequence[str] = INTEGER_FIELDS) -> DataFrame:
    """Drop columns not needed for analysis, by default the producer's metadata fields."""
    return pins.drop(*columns)


def _convert_fields(pins: DataFrame, counts: str) -> DataFrame:
    return pins.withColumns(
        {
            "follower_count": parse_count(F.col("follower_count"), counts),
            "tag_list": split_tags(F.col("tag_list")),
            "save_location": strip_location_label(F.col("save_location")),
        }
    )


def clean_batch(pins: DataFrame, counts: str = "textual") -> DataFrame:
    """Clean raw pins for the serving table. Columns other than pin fields pass through.

    Converts sentinel values to null, ``follower_count`` to a number, ``tag_list`` to an array and
    ``save_location`` to a plain path. Drops ``index`` and ``downloaded``.
    """
    return _convert_fields(null_sentinels(drop_columns(pins)), counts)


def clean_stream(
    messages: DataFrame, counts: str = "textual", keep: Sequence[str] = ()
) -> DataFrame:
    """Decode and clean topic messages for the real-time table.

    Returns all pin fields, ``timestamp`` and the envelope columns in ``keep``. Unlike
    :func:`clean_batch`, it leaves sentinel values unchanged. Messages that cannot be decoded are
    retained with null pin fields.
    """
    payload = decode_payload(F.col("value"), build_pin_schema(integer=IntegerType()))
    decoded = with_pushdown_barrier(
        project_envelope(messages, keep), "payload", payload
    )
    return _convert_fields(
        flatten_payload(decoded, "payload", ["timestamp", *keep]), counts
    )
