"""Repair formatting errors in the bodies of rejected requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.payloads import payload_entries, strip_bom
from postflow.operators.decoding import with_pushdown_barrier
from postflow.schema import INTEGER_FIELDS, PIN_FIELDS

_JSON_ARRAY_PATTERN = r"(?s)\A[ \t\r\n]*\[(.*)\][ \t\r\n]*\z"
_NUMERIC_TYPES = ("integer", "number")


def _find_entry(name: str) -> Column:
    """Find an entry by exact key, falling back to a unique ASCII case-insensitive match."""
    exact = F.filter("_entries", lambda entry: entry["field"] == name)
    caseless = F.filter(
        "_entries", lambda entry: entry["field"].rlike(rf"(?i)\A{name}\z")
    )
    return F.coalesce(
        F.get(exact, 0), F.when(F.size(caseless) == 1, F.get(caseless, 0))
    ).alias(name)


def _field_as_json(name: str) -> Column:
    """Serialise a pin field as a JSON key-value pair, or null if it is not a string or number."""
    json_type = F.col(f"_sent.{name}.json_type")
    text = F.col(f"_sent.{name}.text")
    as_string = F.btrim(F.to_json(F.array(text)), F.lit("[]"))
    as_number = text if name in INTEGER_FIELDS else as_string
    value = F.when(json_type == "string", as_string).when(
        json_type.isin(*_NUMERIC_TYPES), as_number
    )
    return F.concat(F.lit(f'"{name}":'), value)


def repair_bodies(requests: DataFrame) -> DataFrame:
    """Repair each ``body`` and list the applied fixes in ``repairs``, in this order:

    - ``bom``: strip a leading byte order mark;
    - ``array``: unwrap an object from a single-element array;
    - ``key_case``: rename a key that is the only case-insensitive match for a missing pin field;
    - ``number``: convert a number in a text field to a string, preserving its original formatting.

    No values are inferred, so the result must be revalidated. A body becomes an empty object if it
    has duplicate keys or is not a single strict JSON object after the first two repairs.
    """
    body = F.col("body")
    without_bom = strip_bom(body)
    unwrapped = F.regexp_replace(without_bom, _JSON_ARRAY_PATTERN, "$1")
    entries = F.when(
        F.try_parse_json(unwrapped).isNotNull(), payload_entries(unwrapped)
    )
    parsed = with_pushdown_barrier(requests, "_entries", entries)
    matched = with_pushdown_barrier(
        parsed, "_sent", F.struct(*map(_find_entry, PIN_FIELDS))
    )

    field_entries = {name: F.col(f"_sent.{name}") for name in PIN_FIELDS}
    text_entries = [
        entry for name, entry in field_entries.items() if name not in INTEGER_FIELDS
    ]
    repair_checks = {
        "bom": [without_bom != body],
        "array": [unwrapped != without_bom],
        "key_case": [entry["field"] != name for name, entry in field_entries.items()],
        "number": [entry["json_type"].isin(*_NUMERIC_TYPES) for entry in text_entries],
    }
    applied = (
        F.when(F.array_contains(F.array(checks), True), name)
        for name, checks in repair_checks.items()
    )
    repaired_body = F.concat(
        F.lit("{"), F.concat_ws(",", *map(_field_as_json, PIN_FIELDS)), F.lit("}")
    )
    repaired = matched.withColumns(
        {"body": repaired_body, "repairs": F.array_compact(F.array(*applied))}
    )
    return repaired.drop("_entries", "_sent")
