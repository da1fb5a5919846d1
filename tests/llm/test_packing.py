"""Tests for batch packing, using exhaustive search to verify bucket boundaries."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postflow.llm import packing
from postflow.llm.packing import optimal_boundaries, pack_batches, word_count
from tests.llm.texts import documents, collect_sorted_by_id


def count_padded_tokens(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    histogram=st.dictionaries(
        st.integers(1, 40), st.integers(1, 99), min_size=1, max_size=9
    ),
    n_buckets=st.integers(1, 5),
)
def test_optimal_boundaries_minimise_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    min_padded_tokens = min(
        count_padded_tokens(histogram, [*candidate, max_length])
        for candidate in candidates
    )
    boundaries = optimal_boundaries(histogram, n_buckets)
    assert (
        len(boundaries) <= n_buckets
        and count_padded_tokens(histogram, boundaries) == min_padded_tokens
    )


def test_packs_each_token_once_into_full_batches_within_budget(spark):
    rng = random.Random(0)
    lengths = [rng.choice([7, 64, 128, rng.randint(1, 200)]) for _ in range(500)]
    docs = documents(spark, ["w " * length for length in lengths])
    rows, single_partition_rows = (
        pack_batches(df, word_count(), 64, 4, 256).collect()
        for df in (docs, docs.coalesce(1))
    )
    assert sorted(rows) == sorted(single_partition_rows)

    tokens = [
        (row.doc_id, row.token_start + offset)
        for row in rows
        for offset in range(row.n_tokens)
    ]
    assert sorted(tokens) == [
        (doc_id, offset) for doc_id, n in enumerate(lengths) for offset in range(n)
    ]
    histogram = Counter(row.n_tokens for row in rows)
    min_padded_tokens = count_padded_tokens(histogram, optimal_boundaries(histogram, 4))
    assert sum(row.padded_length for row in rows) == min_padded_tokens

    batches = defaultdict(list)
    for row in rows:
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 256
        assert len(slots) == 256 // length or (batch_id + 1, length) not in batches


def test_handles_edge_case_lengths_and_ids(spark):
    docs = documents(
        spark, [None, "0", "-3", "5", "5", "5"], [1, 2, 3, 4, 4, None], bucket="x"
    )
    rows = collect_sorted_by_id(pack_batches(docs, F.col("text").cast("int")))
    assert [(row["n_tokens"], row["batch_id"]) for row in rows] == [(0, None)] * 3 + [
        (5, 0)
    ] * 3
    assert {row["slot"] for row in rows} == {None, 0, 1, 2}


def test_distributes_identical_sequences_with_null_ids_across_chunks(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "SEQUENCES_PER_CHUNK", 50)
    docs = documents(spark, ["a b c d"] * 1000, [None] * 1000)
    with mock.patch.object(
        packing, "with_preceding", wraps=packing.with_preceding
    ) as with_preceding_spy:
        rows = pack_batches(docs, word_count(), 4, 1, 40).collect()
    chunk_counts_df = (
        with_preceding_spy.call_args.args[0]
        .groupBy(with_preceding_spy.call_args.kwargs["chunk"])
        .count()
    )
    assert max(row["count"] for row in chunk_counts_df.collect()) < 100
    assert sorted(10 * row.batch_id + row.slot for row in rows) == list(range(1000))


def test_rejects_token_budget_below_max_length(spark):
    with pytest.raises(ValueError):
        pack_batches(documents(spark, []), word_count(), max_length=64, batch_tokens=32)
