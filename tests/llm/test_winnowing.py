"""Tests that winnowing matches the reference algorithm and meets its detection guarantee."""

import random
import re

import pytest
from pyspark.sql import functions as F

from postflow.llm import columns, winnowing
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    get_executed_plan,
    generate_text,
)


def compute_rolling_hashes(word_hashes, k):
    """Return the Karp-Rabin hash of each k-gram, computed with a rolling update."""
    rolling_hash, ngram_hashes = 0, []
    for i, word_hash in enumerate(word_hashes):
        outgoing_term = (
            word_hashes[i - k] * columns.HASH_BASE ** (k - 1) if i >= k else 0
        )
        rolling_hash = (
            (rolling_hash - outgoing_term) * columns.HASH_BASE + word_hash
        ) % columns.HASH_MODULUS
        ngram_hashes.append(rolling_hash)
    return ngram_hashes[k - 1 :]


@pytest.mark.parametrize(("k", "window"), [(4, 8), (2, 5), (1, 1)])
def test_fingerprints_are_rightmost_minimum_of_each_window(spark, k, window):
    rng = random.Random(k)
    texts = [" ".join(rng.choices("aab", k=n)) for n in range(k, 60)] + [
        generate_text(1, 5000)
    ]
    word_hashes = columns.ngram_hashes(columns.extract_words(F.col("text")), 1)
    docs_df = documents(spark, texts).withColumn("word_hashes", word_hashes)
    for row in collect_sorted_by_id(
        winnowing.fingerprint_documents(docs_df, k, window)
    ):
        ngram_hashes = compute_rolling_hashes(row["word_hashes"], k)
        expected_positions = {
            min(
                range(len(ngram_hashes))[start : start + window],
                key=lambda i: (ngram_hashes[i], -i),
            )
            for start in range(max(1, len(ngram_hashes) - window + 1))
        }
        assert row["marks"] == [
            {"hash": ngram_hashes[i], "position": i} for i in sorted(expected_positions)
        ]


def test_locates_shared_span_of_guaranteed_length(spark):
    length = winnowing.NGRAM_WORDS + winnowing.WINDOW_NGRAMS - 1
    pairs = [
        (
            f"{generate_text(-n, n)} {generate_text(n, length)} end",
            f"one two {generate_text(n, length)} {generate_text(999, 20)}",
        )
        for n in range(1, 80)
    ]
    left, right = (winnowing.winnow(F.col(side)) for side in ("left", "right"))
    matches_df = spark.createDataFrame(pairs, "left string, right string").select(
        winnowing.match_fingerprints(left, right)
    )
    for n, (matches,) in enumerate(matches_df.collect(), start=1):
        assert n - 2 in {match.position - match.other_position for match in matches}


def test_similarity_of_identical_disjoint_and_overlapping_texts(spark):
    def compute_similarity(left, right):
        return winnowing.fingerprint_similarity(
            winnowing.winnow(F.lit(left)), winnowing.winnow(F.lit(right))
        )

    a, b, c = (generate_text(seed, 600) for seed in range(3))
    cases = [(a, a), ("", " "), (a, b), (a, ""), (f"{a} {b}", f"{a} {c}")]
    similarities = (
        spark.range(1).select(*(compute_similarity(*case) for case in cases)).first()
    )
    assert list(similarities) == [1, 1, 0, 0, pytest.approx(1 / 3, abs=0.05)]


def test_fingerprints_edge_cases_without_shuffle_or_python_udfs(spark):
    fingerprints_df = winnowing.fingerprint_documents(
        documents(spark, EDGE_CASE_TEXTS * 2, marks="clash")
    )
    rows = collect_sorted_by_id(fingerprints_df)
    assert [len(row["marks"]) for row in rows] == [0, 0, 0, 1, 1, 1, 8990] * 2
    assert not re.search("Exchange|Python", get_executed_plan(fingerprints_df))


def test_shared_fingerprints_match_first_occurrence(spark):
    rng = random.Random(5)
    texts = [
        None,
        "",
        *(" ".join(rng.choices("abc", k=n)) for n in (1, 12, 13, 40, 300, 5000)),
    ]
    pairs_df = spark.createDataFrame(
        [(a, b) for a in texts for b in texts], "a string, b string"
    )
    fingerprints_df = pairs_df.select(
        *(winnowing.winnow(F.col(side)).alias(side) for side in "ab")
    )
    matches_df = fingerprints_df.withColumn(
        "matches", winnowing.match_fingerprints(F.col("a"), F.col("b"))
    )
    for left_fingerprints, right_fingerprints, matches in matches_df.collect():
        first_positions = {fp.hash: fp.position for fp in reversed(right_fingerprints)}
        expected = [
            (fp.position, first_positions[fp.hash])
            for fp in left_fingerprints
            if fp.hash in first_positions
        ]
        assert list(map(tuple, matches)) == expected
