"""Tests for language identification on held-out texts. All languages are synthetic."""

import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from postflow.llm.language_id import (
    LanguageModel,
    build_codewords,
    identify_languages,
    train_language_model,
)
from tests.llm.texts import documents, collect_sorted_by_id, generate_text


def generate_language_text(language, seed, n_words=40):
    rng = random.Random(language)
    syllables = (
        "".join(rng.choices(string.ascii_lowercase + "éжß", k=2)) for _ in range(12)
    )
    return generate_text(seed, n_words, " ".join(syllables))


def labelled(spark, languages):
    docs = documents(
        spark,
        [
            generate_language_text(language, seed)
            for seed, language in enumerate(languages)
        ],
    )
    return docs.withColumn("lang", F.lit(languages)[F.col("doc_id")].cast("string"))


@pytest.mark.parametrize("n_languages", [2, 3, 4, 5, 6, 17, 100])
def test_codewords_differ_in_at_least_half_their_bits(n_languages):
    codewords = build_codewords(n_languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        ~np.eye(n_languages, dtype=bool)
    ]
    assert distances.min() >= codewords.shape[1] / 2
    assert (np.abs(codewords.sum(axis=0)) < n_languages).all()


def test_decoding_corrects_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codewords(16)
    outputs = codewords * np.where(np.arange(15) < 3, -1.0, 1.0)
    uniform_model = LanguageModel(
        tuple(string.ascii_lowercase[:16]), codewords, None, np.ones(codewords.shape)
    )
    assert uniform_model.losses(outputs).argmin(axis=1).tolist() == list(range(16))

    outputs = codewords * np.where(np.arange(15) < 7, -1.0, 1.0)
    weighted_model = LanguageModel(
        uniform_model.languages,
        codewords,
        None,
        uniform_model.reliability * (np.arange(15) >= 7),
    )
    assert uniform_model.losses(outputs).argmin(axis=1).tolist() != list(range(16))
    assert weighted_model.losses(outputs).argmin(axis=1).tolist() == list(range(16))


def test_learns_rare_languages_from_bounded_sample(spark):
    rare_languages = [f"rare{i}" for i in range(11)]
    model = train_language_model(
        labelled(spark, ["common"] * 2000 + rare_languages * 8), max_examples=120
    )
    texts = [
        generate_language_text(language, -seed)
        for seed in range(5000, 5005)
        for language in rare_languages
    ]
    rows = collect_sorted_by_id(identify_languages(documents(spark, texts), model))
    assert [row["lang_pred"] for row in rows] == rare_languages * 5
    assert not any(row["ambiguous"] for row in rows)


def test_predicts_from_full_text_and_flags_balanced_mixtures_as_ambiguous(spark):
    model = train_language_model(labelled(spark, ["a", "b", "c", None] * 40))
    mostly_b = f"{generate_language_text('a', 1, 2000)} {generate_language_text('b', 2, 20_000)}"
    mixed_texts = [
        f"{generate_language_text('a', 3, n)} {generate_language_text('b', 4, 400 - n)}"
        for n in range(160, 241, 10)
    ]
    texts = [None, "", "12 + 3 = 🌿 \x00", mostly_b, mostly_b.title(), *mixed_texts]
    docs = documents(spark, texts, score="clash", lang="c")
    rows = collect_sorted_by_id(identify_languages(docs, model))
    assert [row["lang_pred"] for row in rows[:5]] == ["und", "und", "und", "b", "b"]
    assert [row["score"] for row in rows[:3]] == [0, 0, 0] and 0.9 < rows[3][
        "score"
    ] <= 1
    assert not rows[3]["ambiguous"] and any(row["ambiguous"] for row in rows[5:])


@pytest.mark.parametrize(
    ("languages", "expected"), [(["only"], "only"), ([None], "und")]
)
def test_handles_zero_or_one_training_language(spark, languages, expected):
    model = train_language_model(labelled(spark, languages))
    assert (
        identify_languages(documents(spark, ["word"]), model).first().lang_pred
        == expected
    )
