"""Tests for substring deduplication against brute-force window counts."""

import random
from collections import Counter
from unittest import mock

import numpy as np
import pytest

from postflow.llm import substring_dedup
from postflow.llm.substring_dedup import estimate_counts, remove_repeated_passages
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    get_executed_plan,
    generate_text,
    remove_repeated_windows,
    split_words,
)


@pytest.mark.parametrize(("n_lines", "most_false"), [(4, 1.0), (20_000, 0.01)])
def test_sketch_never_underestimates_counts(n_lines, most_false):
    rng = np.random.default_rng(0)
    addresses = rng.integers(0, n_lines * 4096, 40_000, np.uint32)
    observed_keys = rng.integers(0, len(addresses), 20_000)
    true_counts = np.array(list(map(Counter(observed_keys).get, observed_keys)))
    estimates = estimate_counts(addresses[observed_keys], n_lines)
    assert (estimates >= true_counts).all()
    assert (estimates[true_counts == 1] > 1).mean() <= most_false


@pytest.mark.parametrize(
    ("window", "bytes_per_line"), [(5, 8), (5, 10**9), (1, 8), (35, 8)]
)
def test_removes_exactly_the_repeated_windows(
    spark, monkeypatch, window, bytes_per_line
):
    monkeypatch.setattr(substring_dedup, "_TEXT_BYTES_PER_LINE", bytes_per_line)
    rng = random.Random(window)
    texts = [" ".join(rng.choices("aAbcdé", k=rng.randint(0, 60))) for _ in range(100)]
    texts += [
        f"{generate_text(n, 9)} {generate_text(0, n)}\n{generate_text(-n, 9, 'x y z')}"
        for n in range(30, 40)
    ]
    texts += EDGE_CASE_TEXTS
    rows = collect_sorted_by_id(
        remove_repeated_passages(documents(spark, texts), window, block_bytes=4000)
    )
    for text, expected_words, row in zip(
        texts, remove_repeated_windows(texts, window), rows, strict=True
    ):
        spans = [
            range(span["first_word"], sum(span.values()))
            for span in row["removed_spans"]
        ]
        removed_indices = set().union(*spans)
        assert split_words(row["text"]) == expected_words
        assert [
            word for i, word in enumerate(split_words(text)) if i not in removed_indices
        ] == expected_words
        assert (row["n_words"], row["n_removed"]) == (
            len(split_words(text)),
            len(removed_indices),
        )
        assert removed_indices or row["text"] == text


def test_preserves_whitespace_and_extra_columns_with_duplicate_or_null_ids(spark):
    texts = ["Title\n\nx y z\nrest  of it\n", "other x  y z ", "p q r", "p q r", None]
    docs = documents(
        spark, texts, [1, 2, 3, 3, None], block="b", others=7, n_removed="old"
    )
    deduped_df = remove_repeated_passages(docs, window=3)
    rows = collect_sorted_by_id(deduped_df)
    assert [row["text"] for row in rows] == [
        "Title\n\nrest  of it\n",
        "other",
        "",
        "",
        None,
    ]
    assert [rows[0][name] for name in ("block", "others", "n_removed")] == ["b", 7, 3]
    assert get_executed_plan(deduped_df).count("ReusedExchange") == 2


@pytest.mark.parametrize("crowd_id", [None, 1000])
def test_heavily_duplicated_row_does_not_skew_blocks(spark, crowd_id):
    texts = [generate_text(seed, 20) for seed in range(200)] + [
        generate_text(0, 10)
    ] * 600
    docs = documents(spark, texts, [*range(200), *[crowd_id] * 600], draw="mine")
    original_each_group = substring_dedup._each_group
    with mock.patch.object(
        substring_dedup, "_each_group", wraps=original_each_group
    ) as each_group_spy:
        rows = collect_sorted_by_id(
            remove_repeated_passages(docs, window=5, block_bytes=8000)
        )
    blocks_df = each_group_spy.call_args_list[0].args[0]
    assert (
        max(row["count"] for row in blocks_df.groupBy("block").count().collect()) < 100
    )
    assert [split_words(row["text"]) for row in rows] == remove_repeated_windows(
        texts, 5
    )
    assert {row["draw"] for row in rows} == {"mine"}
