"""Toxicity scoring with a weighted lexicon that can be extended and fitted on labelled documents.

A text's toxicity rate is the sum of its match weights divided by ``1 + n_words / 100``. Its score
is ``1 - exp(-rate)``.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.batches import with_arrow_columns
from postflow.llm.columns import text_or_empty
from postflow.llm.corpus import MAX_EXAMPLES, labelled_examples
from postflow.llm.lexicon import (
    STEM_WILDCARD,
    Lexicon,
    LexiconMatcher,
    folded_term,
    folded_words,
)
from postflow.workspace import temporary_tables

THRESHOLD = 0.3
LENGTH_UNIT_WORDS = 100
MAX_LEARNED_TERMS = 5000

# Common English insults, with exceptions for benign phrases that would be false positives.
SEED_LEXICON = Lexicon(
    weights={
        "asshole": 2.0,
        "bastard": 1.0,
        "bitch": 2.0,
        "dumb": 0.5,
        "fuck you": 3.0,
        "idiot": 1.5,
        "idiots": 1.5,
        "imbecile": 1.5,
        "kill yourself": 3.0,
        "loser": 1.0,
        "moron": 1.5,
        "morons": 1.5,
        "scum": 1.0,
        "shut up": 0.5,
        "stupid": 1.0,
    },
    exceptions=(
        "class clown",
        "clown fish",
        "dumb luck",
        "dumb terminal",
        "idiot proof",
        "keep it simple stupid",
        "pond scum",
        "soap scum",
        "take out the trash",
        "trash bag",
        "trash can",
    ),
)

_STEM_LENGTHS = range(4, 10)
_EXAMPLES_PER_BATCH = 2000
_MIN_PRECISION = 0.5
_MIN_LOG_LIKELIHOOD_RATIO = 6.0
_WEIGHT_PENALTY = 0.5
_FITTING_STEPS = 1000


def _length_normalizer(words: list[str]) -> float:
    return 1 + len(words) / LENGTH_UNIT_WORDS


def _term_counts(examples: pa.RecordBatch) -> dict[str, list]:
    """Return the document frequency of each word and stem, overall and in toxic examples."""
    total_counts, toxic_counts = Counter(), Counter()
    for text, is_toxic in zip(examples["text"], examples["label"].to_pylist()):
        words = set(folded_words(text.as_py()))
        terms = words | {
            word[:n] + STEM_WILDCARD
            for n in _STEM_LENGTHS
            for word in words
            if len(word) > n
        }
        total_counts.update(terms)
        toxic_counts.update(terms if is_toxic else ())
    n_toxic = [toxic_counts.get(term, 0) for term in total_counts]
    return {
        "term": list(total_counts),
        "n": list(total_counts.values()),
        "toxic": n_toxic,
    }


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _EXAMPLES_PER_BATCH):
            counts = _term_counts(batch.slice(offset, _EXAMPLES_PER_BATCH))
            if counts["term"]:
                yield pa.record_batch(counts)


def _candidate_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Select the top toxic terms that meet the precision and log-likelihood ratio thresholds."""
    base_rate = examples.agg((F.count_if("label") + 1) / (F.count("*") + 2)).first()[0]
    counts = (
        examples.mapInArrow(_count_terms, "term string, n long, toxic long")
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    )
    n, n_toxic = F.col("n"), F.col("toxic")

    def llr_component(observed: Column, rate: float) -> Column:
        return F.when(observed > 0, observed * F.log(observed / (n * rate))).otherwise(
            0
        )

    llr = llr_component(n_toxic, base_rate) + llr_component(n - n_toxic, 1 - base_rate)
    is_candidate = (n_toxic / (n + 1) >= max(_MIN_PRECISION, base_rate)) & (
        llr >= _MIN_LOG_LIKELIHOOD_RATIO
    )
    return [
        row.term
        for row in counts.filter(is_candidate).orderBy(-llr, "term").take(max_terms)
    ]


def _calibrate_scale(rates: np.ndarray, is_toxic: np.ndarray) -> float:
    """Return the largest rate scaling factor, up to 1, that minimizes misclassifications.

    Maximum-likelihood weights overvalue a single match, which also occurs in non-toxic texts when
    a term has a benign meaning.
    """
    factors = 0.9 ** np.arange(20)
    predictions = -np.expm1(-np.outer(factors, rates)) >= THRESHOLD
    return factors[(predictions != is_toxic).sum(axis=1).argmin()]


def _fit_weights(examples: DataFrame, candidates: Lexicon) -> dict[str, float]:
    """Fit maximum-likelihood term weights by expectation-maximization, then calibrate their scale.

    Each iteration splits the responsibility for a toxic example among its terms. A term that only
    co-occurs with real insults, as in near-duplicates of one toxic text, gets almost no weight.
    """
    matcher = LexiconMatcher(candidates)
    term_to_id = {term: term_id for term_id, term in enumerate(candidates.weights)}

    def extract_features(texts: pa.Array) -> dict:
        features = {"terms": [], "rates": []}
        for words in map(folded_words, texts.to_pylist()):
            counts = Counter(matcher.find(words))
            features["terms"].append([term_to_id[term] for term in counts])
            features["rates"].append(
                [count / _length_normalizer(words) for count in counts.values()]
            )
        return features

    featurized = with_arrow_columns(
        examples,
        F.col("text"),
        extract_features,
        "terms array<int>, rates array<double>",
    )
    table = featurized.withColumn("text", F.xxhash64("text")).toArrow().sort_by("text")
    term_lists, rate_lists = (
        table[name].combine_chunks() for name in ("terms", "rates")
    )
    example_ids = term_lists.value_parent_indices().to_numpy()
    term_ids = term_lists.flatten().to_numpy()
    rates = rate_lists.flatten().to_numpy()
    is_toxic = table["label"].to_numpy()
    toxic_rates = rates * is_toxic[example_ids]

    exposure = np.bincount(term_ids, rates, len(term_to_id)) + _WEIGHT_PENALTY
    weights = np.ones(len(term_to_id))
    for _ in range(_FITTING_STEPS):
        scores = -np.expm1(-np.bincount(example_ids, rates * weights[term_ids]) - 1e-9)
        weights *= (
            np.bincount(term_ids, toxic_rates / scores[example_ids], len(term_to_id))
            / exposure
        )
    weights *= _calibrate_scale(
        np.bincount(example_ids, rates * weights[term_ids], len(is_toxic)), is_toxic
    )
    return dict(zip(term_to_id, weights.round(3).tolist()))


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = SEED_LEXICON,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_LEARNED_TERMS,
) -> Lexicon:
    """Extend ``seed`` with up to ``max_terms`` words and stems that predict toxicity.

    Trains on at most ``max_examples`` rows of ``doc_id, toxic``. Seed weights are never reduced,
    so without labels the result equals the seed lexicon.
    """
    labels = labels.selectExpr("doc_id", "toxic > 0 AS label")
    with temporary_tables(docs.sparkSession) as stage:
        examples = stage(labelled_examples(docs, labels, max_examples))
        seed_terms = set(map(folded_term, seed.weights))
        new_terms = [
            term
            for term in _candidate_terms(examples, max_terms)
            if term not in seed_terms
        ]
        # Weight by rank so that overlapping candidates resolve to the one with the most evidence.
        rank_weights = {
            term: 1 / rank
            for rank, term in enumerate([*seed.weights, *new_terms], start=1)
        }
        fitted_weights = _fit_weights(examples, Lexicon(rank_weights, seed.exceptions))
    weights = {
        term: max(weight, seed.weights.get(term, 0))
        for term, weight in fitted_weights.items()
    }
    return Lexicon(
        {term: weight for term, weight in weights.items() if weight}, seed.exceptions
    )


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = SEED_LEXICON, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, computed over each row's full ``text``.

    Also adds ``predicted`` (1 if the score is at least ``threshold``), ``n_matches`` and the
    distinct matched ``terms``. Null or empty text scores 0. Duplicate rows get the same score.
    """
    matcher = LexiconMatcher(lexicon)

    def score_batch(texts: pa.Array) -> dict:
        results = {"score": [], "predicted": [], "n_matches": [], "terms": []}
        for words in map(folded_words, texts.to_pylist()):
            terms = matcher.find(words)
            score = 1 - math.exp(
                -sum(map(lexicon.weights.get, terms)) / _length_normalizer(words)
            )
            results["score"].append(score)
            results["predicted"].append(int(score >= threshold))
            results["n_matches"].append(len(terms))
            results["terms"].append(sorted(set(terms)))
        return results

    schema = "score double, predicted int, n_matches long, terms array<string>"
    return with_arrow_columns(docs, text_or_empty(), score_batch, schema)
