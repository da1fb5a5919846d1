"""Test JSON payload decoding, encoding and validation. Malformed payloads are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postflow.functions import payloads
from postflow.schema import INTEGER_FIELDS, PIN_FIELDS
from tests.awkward import DECODABLE_PAYLOADS, UNDECODABLE_PAYLOADS
from tests.building import make_df, make_payload, pin

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)

pin_strategy = st.fixed_dictionaries(
    {
        name: st.integers(-(2**63), 2**63 - 1) if name in INTEGER_FIELDS else st.text()
        for name in PIN_FIELDS
    }
)


def apply_rule(spark, rule, values):
    df = make_df(spark, [(value,) for value in values], "value binary")
    return [row[0] for row in df.select(rule(F.col("value"))).collect()]


def is_object_for_python(raw: bytes) -> bool:
    try:
        return isinstance(json.loads(raw.decode()), dict)
    except ValueError:
        return False


def test_is_json_object_requires_single_strictly_valid_object(spark):
    assert not any(
        apply_rule(
            spark,
            payloads.is_json_object,
            [None, b"\xef\xbb\xbf{}", *UNDECODABLE_PAYLOADS],
        )
    )
    assert all(apply_rule(spark, payloads.is_json_object, DECODABLE_PAYLOADS))


def test_validation_matches_python_json_for_single_byte_mutations(spark):
    valid_payload = (
        b'{"title": "a}\\"", "index": -12, "x": {"y": [1.5, null]}, "category": ""}'
    )
    insertions = [b"", *(bytes([byte]) for byte in b'{}[]",:\\ \n0e\xff')]
    mutated_payloads = [
        valid_payload[:i] + insertion + valid_payload[i + n_removed :]
        for i in range(len(valid_payload) + 1)
        for insertion in insertions
        for n_removed in (0, 1)
    ]
    expected = list(map(is_object_for_python, mutated_payloads))
    for decode in (payloads.decode_payload, payloads.payload_entries):
        assert [
            decoded is not None
            for decoded in apply_rule(spark, decode, mutated_payloads)
        ] == expected
    single_line_results = apply_rule(
        spark,
        lambda raw: payloads.is_json_object(
            payloads.to_single_line(raw.cast("string"))
        ),
        mutated_payloads,
    )
    assert single_line_results == expected


def test_type_mismatch_does_not_affect_other_fields(spark):
    (decoded,) = apply_rule(
        spark, payloads.decode_payload, [make_payload(index="1", category={"x": 1})]
    )
    assert decoded.asDict() == pin(index=None, category='{"x":1}')


@few_examples
@given(pins=st.lists(pin_strategy, min_size=1, max_size=5))
def test_encode_decode_round_trip(spark, pins):
    encoded_df = make_df(spark, pins, "pin_events").select(
        payloads.encode_payload().alias("value")
    )
    results = encoded_df.select(
        "value", payloads.decode_payload(F.col("value"))
    ).collect()
    assert [json.loads(value) for value, _ in results] == pins
    assert [decoded.asDict() for _, decoded in results] == pins
