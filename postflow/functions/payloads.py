"""Strict JSON encoding and decoding of payloads with Spark's built-in parser.

By default the parser accepts single quotes, ``NaN`` and invalid UTF-8, and ignores content after
the first value. Here a payload is valid only if it is exactly one standard UTF-8 JSON object.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegralType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from postflow.schema import PIN_FIELDS, build_pin_schema

_WHITESPACE = " \t\r\n"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SYNTAX_ERROR = "_syntax_error"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_VALUE_END = r"(?=\s*[,}\]])"
_NUMBER = (
    rf"(?<=[:,\[\s])-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?{_VALUE_END}"
)
_UP_TO_NUMBER = rf'\G((?:{_JSON_STRING}|(?!{_NUMBER})[^"])*+)({_NUMBER})'
_TAGGED_VALUE = r'(")s((?:[^"\\]++|\\.)*+")|"n([^"]*+)"'

# The parser reformats negative zero and numbers with a fraction or exponent.
_NON_ROUND_TRIP_NUMBER = rf"[:,\[]\s*+(?:-?[0-9]++[.eE][-+0-9eE]++|-0){_VALUE_END}"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def strip_bom(content: Column) -> Column:
    """Return file content as a string, removing any leading UTF-8 byte order mark (BOM)."""
    raw = content.cast("binary")
    stripped = F.substr(raw, F.lit(len(codecs.BOM_UTF8) + 1))
    return (
        F.when(F.startswith(raw, F.lit(codecs.BOM_UTF8)), stripped)
        .otherwise(raw)
        .cast("string")
    )


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only whitespace."""
    return text.rlike(r"^\s*\z")


def to_single_line(text: Column) -> Column:
    """Replace line breaks in JSON text with tabs.

    JSON allows raw tabs exactly where it allows raw line breaks, so validity is unchanged.
    """
    tab = F.lit("\t")
    return F.replace(F.replace(text, F.lit("\n"), tab), F.lit("\r"), tab)


def is_single_document(text: Column) -> Column:
    """Check that text starting with a JSON object is valid UTF-8 and has no trailing content.

    The object ends at the final closing brace if that is the only closing brace, or if removing it
    makes the text unparseable.
    """
    without_last_byte = F.substr(
        text.cast("binary"), F.lit(1), F.octet_length(text) - 1
    ).cast("string")
    only_brace_is_last = text.endswith("}") & ~without_last_byte.contains("}")
    trimmed = F.btrim(text, F.lit(_WHITESPACE))
    truncated = F.left(trimmed, F.length(trimmed) - 1)
    needs_last_brace = trimmed.endswith("}") & F.json_object_keys(truncated).isNull()
    return F.is_valid_utf8(text) & (only_brace_is_last | needs_last_brace)


def json_integer(value: Column, data_type: IntegralType | str = "bigint") -> Column:
    """Return a variant's value if it is a JSON integer that fits ``data_type``, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast(data_type))


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    # Only strings can be cast to binary, and try_cast is much cheaper than inspecting the type.
    return value.try_cast("binary").cast("string")


def _tag_value_types(text: Column) -> Column:
    """Prefix each JSON string with ``s`` and convert each number to a string prefixed with ``n``.

    When parsed as strings, "5" and 5 then stay distinct and numbers keep their original format.
    """
    strings_tagged = F.regexp_replace(text, _JSON_STRING, '"s$1"')
    return F.regexp_replace(strings_tagged, _UP_TO_NUMBER, '$1"n$3"')


def _parse_fields(
    text: Column, fields: list[StructField], convert: Callable[[Column], list]
) -> Column:
    """Parse ``fields``, apply ``convert`` and return a struct, or null if parsing fails."""
    parsed = F.from_json(
        text,
        StructType([*fields, StructField(_SYNTAX_ERROR, StringType())]),
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _SYNTAX_ERROR},
    )

    def convert_if_valid(record: Column) -> Column:
        well_formed = record.isNotNull() & record[_SYNTAX_ERROR].isNull()
        return F.when(well_formed, F.struct(*convert(record)))

    return _evaluate_once(parsed, convert_if_valid)


def _is_integer(field: StructField) -> bool:
    return isinstance(field.dataType, IntegralType)


def _decode_direct(text: Column, schema: StructType) -> Column:
    """Decode in one pass. Integer fields are parsed as variants, which reject duplicate keys."""

    def cast_field(value: Column, field: StructField) -> Column:
        return json_integer(value, field.dataType) if _is_integer(field) else value

    fields = [
        StructField(f.name, VariantType()) if _is_integer(f) else f for f in schema
    ]
    return _parse_fields(
        text,
        fields,
        lambda row: [cast_field(row[f.name], f).alias(f.name) for f in schema],
    )


def _decode_tagged(text: Column, schema: StructType) -> Column:
    """Decode any payload, at the cost of first rewriting it with type tags."""

    def cast_field(value: Column, field: StructField) -> Column:
        scalar = F.substr(value, F.lit(2))
        if _is_integer(field):
            return F.when(value.rlike(r"^n-?[0-9]+\z"), scalar.try_cast(field.dataType))
        nested = F.regexp_replace(value, _TAGGED_VALUE, "$1$2$3")
        return F.when(value.rlike("^[sn]"), scalar).otherwise(nested)

    fields = [StructField(f"s{f.name}", StringType()) for f in schema]
    return _parse_fields(
        _tag_value_types(text),
        fields,
        lambda row: [cast_field(row[f"s{f.name}"], f).alias(f.name) for f in schema],
    )


def decode_payload(payload: Column, schema: StructType = build_pin_schema()) -> Column:
    """Decode string and integer fields into a struct; null unless the payload is one JSON object.

    Keys must match exactly, and duplicate keys resolve to the last value. Missing fields are null,
    as are integer fields with non-integer or out-of-range values. A non-string value in a string
    field is returned as JSON text, with its original number formatting preserved.
    """
    text = payload.cast("string")
    decoded = _decode_direct(text, schema)
    if schema.fields:
        fast_path = F.when(~text.rlike(_NON_ROUND_TRIP_NUMBER), decoded)
        decoded = F.coalesce(fast_path, _decode_tagged(text, schema))
    return F.when(is_single_document(text), decoded)


def is_json_object(payload: Column) -> Column:
    """Check whether a payload is a single UTF-8 JSON object with no BOM. Never returns null."""
    return decode_payload(payload, StructType()).isNotNull()


def encode_payload(columns: Sequence[Column | str] = PIN_FIELDS) -> Column:
    """Serialize the columns to a JSON object, encoded as UTF-8 bytes."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).cast("binary")


def payload_entries(payload: Column) -> Column:
    """List the top-level fields of a payload with unknown schema; null unless it is one JSON object.

    Each entry has ``field``, ``json_type``, ``text`` (for strings and numbers) and ``digits`` (for
    integers). Duplicate keys produce a single entry with the last value.
    """
    text = payload.cast("string")

    def describe_entry(entry: Column) -> Column:
        value = entry["value"]
        scalar = F.substr(entry["value"], F.lit(2))
        is_integer = value.rlike(r"^n-?[0-9]+\z")
        json_type = (
            F.when(value.isNull(), "null")
            .when(value.startswith("s"), "string")
            .when(is_integer, "integer")
            .when(value.startswith("n"), "number")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .otherwise("boolean")
        )
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("field"),
            json_type.alias("json_type"),
            F.when(value.startswith("s") | value.startswith("n"), scalar).alias("text"),
            F.when(is_integer, scalar).alias("digits"),
        )

    def deduplicate_keys(parsed: Column) -> Column:
        keys = F.map_keys(parsed)
        entries = F.map_entries(parsed)
        deduplicated = F.filter(
            entries,
            lambda entry, i: ~F.array_contains(
                F.slice(keys, i + 2, F.size(keys)), entry["key"]
            ),
        )
        return F.when(
            F.size(F.array_distinct(keys)) == F.size(keys), entries
        ).otherwise(deduplicated)

    entries = _evaluate_once(
        F.from_json(_tag_value_types(text), "map<string,string>", _STRICT_JSON_OPTIONS),
        deduplicate_keys,
    )
    return F.when(is_single_document(text), F.transform(entries, describe_entry))
