"""Tests for the Jaccard join and its R-tree against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from postflow.llm import jaccard_join
from postflow.llm.components import EDGES_PER_TASK, link_components
from postflow.llm.jaccard_join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_components,
)
from postflow.llm.rtree import BoundingBoxes, RTree
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    replace_random_words,
    collect_sorted_by_id,
    generate_text,
)


def components(spark, texts, n, threshold):
    components_df = similarity_components(documents(spark, texts), n, float(threshold))
    return [
        (row["n_shingles"], row["component_id"])
        for row in collect_sorted_by_id(components_df)
    ]


def test_rtree_returns_exactly_the_pairs_within_jaccard_bound():
    rng = np.random.default_rng(0)
    true_counts = rng.poisson(rng.choice([3, 30, 260], (400, 1)), (400, 8))
    size = true_counts.sum(axis=1)
    tile = rng.integers(0, 3, 400)
    component = rng.zipf(1.5, 400)
    max_match_size = (size * rng.uniform(0.9, 1.2, 400)).astype(int)
    boxes = BoundingBoxes.of_points(
        np.minimum(true_counts, 255).astype(np.uint8),
        size,
        max_match_size,
        tile,
        component,
    )
    match_counts = np.zeros((400, 400), int)
    for probes, points in RTree(boxes).search(boxes, Fraction(17, 20)):
        match_counts[probes, points] += 1

    def within_bound(coordinates):
        overlap = np.minimum(coordinates[:, None], coordinates).sum(axis=2)
        size_ok = size[:, None] <= max_match_size
        eligible = (
            (tile[:, None] == tile)
            & (component[:, None] != component)
            & size_ok
            & size_ok.T
        )
        return eligible & (20 * overlap >= 17 * (size[:, None] + size - overlap))

    assert (
        match_counts == within_bound(np.column_stack([boxes.counts, boxes.overflow]))
    ).all()
    assert (
        within_bound(true_counts).sum() > 1000
        and (match_counts >= within_bound(true_counts)).all()
    )


@pytest.mark.parametrize("n_shares", [1, 3])
def test_connected_components_are_independent_of_partition_count(spark, n_shares):
    ids = random.Random(0).sample(range(-100, 100), 60)
    chains = [ids[:2], ids[2:25], ids[25:]]
    pairs = [pair for chain in chains for pair in zip(chain, chain[1:])]
    edges_df = spark.createDataFrame(pairs, "a long, b long")
    components_df = link_components(edges_df, n_shares * EDGES_PER_TASK)
    assert dict(components_df.collect()) == {
        doc_id: min(chain) for chain in chains for doc_id in chain
    }


def test_components_match_brute_force_for_clusters_chains_and_edge_cases(spark):
    shared_prefix = generate_text(0, 60)
    texts = list(EDGE_CASE_TEXTS) * 2
    for cluster in range(1, 9):
        original = f"{shared_prefix} {generate_text(cluster, 15 * cluster)}"
        texts += [
            replace_random_words(original, 100 * cluster + variant, variant % 4)
            for variant in range(14)
        ]
    texts.append(generate_text(50, 80))
    for step in range(12):
        texts.append(replace_random_words(texts[-1], step, 1))
    unique_words = [f"w{i}" for i in range(103)]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:88]),
        " ".join(unique_words[16:]),
    ]
    texts += ["A b C", "a\tB  c", "a b b c", "É", "é", generate_text(60, 70_000)]
    texts.append(replace_random_words(texts[-1], 1, 1000))
    assert components(spark, texts, 4, "0.85") == brute_force_components(
        texts, 4, "0.85"
    )


def test_components_match_brute_force_for_dense_sets_in_small_tiles(
    spark, monkeypatch, small_keys_are_hot
):
    monkeypatch.setattr(jaccard_join, "TILE_POINTS", 16)
    rng = random.Random(3)
    texts = [
        " ".join(map(str, rng.sample(range(22), rng.randint(7, 14))))
        for _ in range(900)
    ]
    expected = brute_force_components(texts, 1, "0.7")
    assert 200 < len({component for _, component in expected}) < 800
    assert components(spark, texts, 1, "0.7") == expected


def test_similar_pairs_returns_all_edges_between_distinct_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_POINTS", 16)
    rng = random.Random(4)
    sets = [set(rng.sample("abcdefghij", rng.randint(5, 9))) for _ in range(200)]
    edges_df, duplicates_df = similar_pairs(
        documents(spark, list(map(" ".join, sets))), n=1, threshold=0.8
    )
    canonical_ids = {
        doc_id: sets.index(shingles) for doc_id, shingles in enumerate(sets)
    }
    pairs = combinations(sorted(set(canonical_ids.values())), 2)
    scored_pairs = (
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in pairs
    )
    assert sorted(edges_df.collect()) == [
        pair for pair in scored_pairs if pair[2] >= 0.8
    ]
    assert dict(duplicates_df.collect()) == {
        doc_id: canonical_id
        for doc_id, canonical_id in canonical_ids.items()
        if doc_id != canonical_id
    }


def test_connects_large_cluster_without_verifying_all_pairs(spark):
    texts = [
        replace_random_words(generate_text(0, 200), variant, 1)
        for variant in range(600)
    ]
    pair_counts = []
    original_verify = jaccard_join._JaccardJoin.verified

    def verify_spy(join, pairs):
        pair_counts.append(pairs.n_rows)
        return original_verify(join, pairs)

    with mock.patch.object(jaccard_join._JaccardJoin, "verified", verify_spy):
        assert {component for _, component in components(spark, texts, 5, "0.8")} == {0}
    assert sum(pair_counts) < 10 * len(texts)


def test_deduplicates_repeated_rows_to_one_point_and_one_edge(spark):
    text = generate_text(0, 200)
    docs = documents(
        spark,
        [text] * 600 + [replace_random_words(text, 1, 1)],
        [1] * 300 + [2] * 300 + [3],
    )
    set_counts = []
    original_candidates = jaccard_join._JaccardJoin.candidates

    def candidates_spy(join, points, sets, n_points):
        set_counts.append(sets.count())
        return original_candidates(join, points, sets, n_points)

    with (
        mock.patch.object(jaccard_join._JaccardJoin, "candidates", candidates_spy),
        mock.patch.object(
            jaccard_join, "link_components", wraps=link_components
        ) as link_components_spy,
    ):
        rows = similarity_components(docs).collect()
    assert [row.component_id for row in rows] == [1] * 601
    assert (set_counts, link_components_spy.call_args.args[1]) == ([3], 2)


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    texts = [text, text, replace_random_words(text, 0, 1), other_text, None, "", text]
    docs = documents(
        spark, texts, [5, 5, 9, 7, 1, 2, None], component_id="mine", size=3
    )
    deduped_rows = collect_sorted_by_id(drop_near_duplicates(docs))
    assert [row["doc_id"] for row in deduped_rows] == [1, 2, 5, 7, None]
    assert deduped_rows[2] == {
        "doc_id": 5,
        "text": text,
        "component_id": "mine",
        "size": 3,
    }


@pytest.mark.parametrize(("n", "threshold"), [(0, 0.8), (5, 0), (5, 1.1)])
def test_rejects_invalid_parameters(spark, n, threshold):
    with pytest.raises(ValueError):
        similarity_components(documents(spark, []), n, threshold)
