"""Tests for quality statistics (against a pure Python reference) and boosted trees."""

import re

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from postflow.llm.boosting import fit_forest
from postflow.llm.quality import (
    REPORTED_COUNTS,
    compute_text_statistics,
    score_quality,
    train_quality_model,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
    remove_repeated_windows,
    split_words,
)

text_fragments = st.sampled_from(
    ["a ", "a b c ", "é", "\n", "\r\n", " ", "#|", " ", "🌿"]
)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(text_fragments, max_size=60).map("".join), min_size=1, max_size=4
    )
)
@example(
    texts=[
        *EDGE_CASE_TEXTS[1:],
        *[generate_text(0, 30)] * 2,
        f"{generate_text(0, 30)} x {generate_text(0, 9)}",
    ]
)
def test_statistics_match_python_reference(texts):
    counts = compute_text_statistics([text.encode() for text in texts])
    for i, text in enumerate(texts):
        words = split_words(text)
        lines = [line for line in text.split("\n") if split_words(line)]
        assert [counts[name][i] for name in (*REPORTED_COUNTS, "n_distinct_words")] == [
            len(words),
            sum(map(len, words)),
            len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
            len(words) - len(remove_repeated_windows([text], 8)[0]),
            len(set(words)),
        ]


def test_trees_learn_feature_interaction_and_respect_monotonic_constraints():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    increasing, decreasing, unconstrained = features.T
    true_labels = (increasing > decreasing) & (abs(unconstrained - 0.5) < 0.35)
    noisy_labels = np.where(
        (rng.random(3000) < 0.1) | (abs(increasing - 0.8) < 0.02),
        ~true_labels,
        true_labels,
    )
    forest = fit_forest(features[:2000], noisy_labels[:2000].astype(float), [1, -1, 0])
    assert (
        (forest.probability(features[2000:]) > 0.5) == true_labels[2000:]
    ).mean() > 0.93

    def compute_min_delta(model, feature_index, direction):
        grid = np.repeat(features[:40], 100, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(0, 1, 100), 40)
        return (direction * np.diff(model.log_odds(grid).reshape(40, 100))).min()

    assert (
        compute_min_delta(forest, 0, 1) > -1e-12
        and compute_min_delta(forest, 1, -1) > -1e-12
    )
    assert (
        compute_min_delta(
            fit_forest(features, noisy_labels.astype(float), [0, 0, 0]), 0, 1
        )
        < -0.1
    )


def test_model_rejects_low_quality_text_and_keeps_prose(spark):
    def make_text(seed):
        return generate_text(seed, 30 + seed).replace(" ", " " if seed % 4 else "## ")

    docs = documents(spark, [make_text(seed) for seed in range(120)])
    labels_df = docs.filter("doc_id < 80").selectExpr(
        "doc_id", "int(doc_id % 4 > 0) AS quality"
    )
    rows = collect_sorted_by_id(
        score_quality(docs, train_quality_model(docs, labels_df, max_examples=60))
    )
    assert [row["kept"] for row in rows] == [seed % 4 > 0 for seed in range(120)]
    assert not any(row["base_failed"] for row in rows)


def test_falls_back_to_base_rules_without_labels(spark):
    repeated_text = f"{generate_text(1, 15)} | {generate_text(1, 15)}"
    texts = [
        None,
        "",
        generate_text(0, 19),
        generate_text(0, 20),
        *(f"{repeated_text} {generate_text(2, n)}" for n in (68, 69)),
    ]
    docs = documents(spark, texts, [0, 1, 2, 3, 4, None], kept="clash", n_words=-1)
    model = train_quality_model(docs, docs.selectExpr("doc_id", "int(NULL) AS quality"))
    rows = collect_sorted_by_id(score_quality(docs, model))
    assert [row["kept"] for row in rows] == [False, False, False, True, False, True]
    assert all(row["kept"] != row["base_failed"] for row in rows)
    assert [rows[0][name] for name in REPORTED_COUNTS] == [0] * 5
