"""Tests for lexicon matching and learning. All offensive texts are synthetic."""

import math

import pytest

from postflow.llm.lexicon import Lexicon, LexiconMatcher, folded_words
from postflow.llm.toxicity import SEED_LEXICON, learn_lexicon, score_toxicity
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    collect_sorted_by_id,
    generate_text,
)

LEXICON = Lexicon(
    {
        "idiot": 2,
        "scum": 1,
        "ass": 1,
        "loser": 1,
        "shut up": 1,
        "grum*": 1,
        "grumpus": 3,
    },
    exceptions=["soap scum", "idiot proof"],
)


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("IDIOT, 1d10t! іdіоt ｉｄｉｏｔ id​iot ídiöt @idiot idiot$$$", ["idiot"] * 8),
        ("$cum 5cum a55 10ser l0s3r", ["scum", "scum", "ass", "loser", "loser"]),
        ("classic assets, idiotypes and closers cost 455", []),
        ("Shut\n  up", ["shut up"]),
        ("soap scum is idiot-proof, you scum", ["scum"]),
        ("grum grumble grumpus", ["grum*", "grumpus"]),
    ],
)
def test_matcher_handles_obfuscation_word_boundaries_exceptions_and_stems(text, terms):
    assert LexiconMatcher(LEXICON).find(folded_words(text)) == terms


def test_scores_are_normalised_by_full_text_length(spark):
    texts = [
        f"{generate_text(0, n - 1)} idiot" for n in (100, 900, 50_000)
    ] + EDGE_CASE_TEXTS * 2
    rows = collect_sorted_by_id(
        score_toxicity(documents(spark, texts, score="clash"), LEXICON)
    )
    expected = [1 - math.exp(-2 / length_norm) for length_norm in (2, 10, 501)] + [
        0
    ] * 2 * len(EDGE_CASE_TEXTS)
    assert [row["score"] for row in rows] == pytest.approx(expected)
    assert [row["predicted"] for row in rows[:2]] == [1, 0] and rows[1]["terms"] == [
        "idiot"
    ]
    assert score_toxicity(documents(spark, ["idiot"]), Lexicon({})).first().score == 0


def test_learned_lexicon_matches_unseen_forms_without_overfitting_near_duplicates(
    spark,
):
    toxic_texts = [
        f"{generate_text(seed, 60)} zorbl{generate_text(seed, 1)}" for seed in range(40)
    ]
    near_duplicates = [
        replace_random_words(toxic_texts[0], seed, 1) for seed in range(60)
    ]
    docs_df = documents(
        spark,
        toxic_texts
        + near_duplicates
        + [generate_text(seed, 60) for seed in range(100, 400)],
    )
    lexicon = learn_lexicon(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id < 100) AS toxic")
    )
    holdout_texts = [
        f"{generate_text(900, 60)} z0rblux",
        generate_text(0, 60),
        generate_text(901, 60),
    ]
    rows = collect_sorted_by_id(
        score_toxicity(documents(spark, holdout_texts), lexicon)
    )
    assert [row["predicted"] for row in rows] == [1, 0, 0]


def test_falls_back_to_seed_lexicon_without_labels(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    assert (
        learn_lexicon(docs_df, docs_df.selectExpr("doc_id", "int(NULL) AS toxic"))
        == SEED_LEXICON
    )
