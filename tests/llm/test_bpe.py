"""Tests for BPE round trips and parity with the ``tokenizers`` library."""

import os
import random
import struct
import sys
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postflow.llm import bpe
from postflow.llm.queries import TOKENIZER_FILE, tokenizer_round_trip
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    read_rows,
    sha256,
)


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def vocabulary(path):
    return bpe.Vocabulary.load(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def encode_and_pack(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids)


text_fragments = st.sampled_from(
    ["<|endoftext|>", " ", "\n", "'s", "'LL", "aaaaa", "\x1c", "\x85", "007"]
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(parts=st.lists(text_fragments | st.text(max_size=8), max_size=8))
def test_encoding_matches_reference_tokenizer(vocabulary, library, parts):
    text = "".join(parts)
    assert vocabulary.encode([text])[0].as_py() == encode_and_pack(library, text)


def test_pre_tokenization_matches_reference_across_unicode(vocabulary, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    for is_unassigned in (False, True):
        characters = (
            c
            for c in map(chr, code_points)
            if (unicodedata.category(c) == "Cn") == is_unassigned
        )
        text = "".join(f"a{character}1" for character in characters)
        spans = library.pre_tokenizer.pre_tokenize_str(text)
        assert vocabulary.split(text) == [
            text[start:stop] for _, (start, stop) in spans
        ]


def test_batch_encoding_matches_reference_for_mixed_lengths(vocabulary, library):
    rng = random.Random(0)
    lengths = [*range(70)] * 150 + [255, 256, 30_000]
    texts = ["".join(rng.choices("aaabcé", k=length)) for length in lengths]
    assert vocabulary.encode(texts).to_pylist() == [
        encode_and_pack(library, text) for text in texts
    ]


def test_edge_case_texts_round_trip(spark, vocabulary, library):
    docs = documents(spark, EDGE_CASE_TEXTS * 2, token_ids="clash", decoded=1)
    decoded_df = bpe.decode_documents(
        bpe.encode_documents(docs, vocabulary), vocabulary
    )
    for text, row in zip(
        EDGE_CASE_TEXTS * 2, collect_sorted_by_id(decoded_df), strict=True
    ):
        assert row["token_ids"] == encode_and_pack(library, text) and row[
            "decoded"
        ] == (text or "")


def test_decoding_matches_reference_for_invalid_utf8_and_unknown_ids(
    spark, vocabulary, library
):
    cases = [[127], [8582, 234, 64], [64, 99_999, 50_256], []]
    packed_rows = [(struct.pack(f"<{len(ids)}I", *ids) or None,) for ids in cases]
    decoded_df = bpe.decode_documents(
        spark.createDataFrame(packed_rows, "token_ids binary"), vocabulary
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in cases]
    assert [row.decoded for row in decoded_df.collect()] == expected


def test_report_digests_match_reference_tokenizer(spark, sample_dir, library):
    report = collect_sorted_by_id(tokenizer_round_trip(spark, sample_dir))
    for doc, row in zip(read_rows(sample_dir), report, strict=True):
        ids = encode_and_pack(library, doc["text"])
        assert [*row.values()] == [
            doc["doc_id"],
            len(ids) // 4,
            sha256(ids),
            sha256(doc["text"]),
        ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
