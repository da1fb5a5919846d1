"""Decode topic messages into pin columns. Works on batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.payloads import decode_payload
from postflow.schema import MESSAGE_ENVELOPE_COLUMNS, PIN_FIELDS, build_pin_schema


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is computed once per row, even if downstream filters use it.

    Predicate pushdown through a projection duplicates the projected expression, which would parse
    each payload twice. Spark does not push filters on a generator's output below the generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def project_envelope(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``value`` cast to string, ``timestamp`` and the columns in ``keep``."""
    return messages.select(F.col("value").cast("string"), "timestamp", *keep)


def flatten_payload(
    df: DataFrame, payload_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten the payload struct into top-level columns, followed by the columns in ``keep``."""
    return df.select(f"{payload_col}.*", *keep)


def decode_messages(
    messages: DataFrame,
    fields: Sequence[str] = PIN_FIELDS,
    keep: Sequence[str] = MESSAGE_ENVELOPE_COLUMNS,
) -> DataFrame:
    """Decode each message into a row of raw pin ``fields``, all null if decoding fails."""
    payload = decode_payload(F.col("value"), build_pin_schema(fields))
    return flatten_payload(
        with_pushdown_barrier(messages, "payload", payload), "payload", keep
    )
