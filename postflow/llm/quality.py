"""Document quality scoring using two fixed rules and gradient-boosted trees on text statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.batches import with_arrow_columns, to_utf8_bytes
from postflow.llm.boosting import Forest, fit_forest
from postflow.llm.corpus import MAX_EXAMPLES, labelled_examples
from postflow.llm.words import (
    TokenizedTexts,
    equals_previous,
    is_duplicate,
    window_hashes,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW_WORDS = 8

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Character classes to count, keyed by statistic name.
_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_exclamations": "!?",
    "n_pauses": ".,;:",
}

# Ratio features as (numerator, denominator, monotonic constraint). The score is non-increasing in
# the feature for -1, non-decreasing for 1 and unconstrained for 0.
FEATURES = (
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
    ("n_stutters", "n_words", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_distinct_words", "n_words", 1),
    ("n_pauses", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)


def compute_text_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Compute the counts referenced by ``FEATURES`` over each full text."""
    words = TokenizedTexts(texts)
    # Salt each hash with its text index so that identical words in different texts do not match.
    hashes = words.hashes() + np.repeat(
        np.arange(len(texts), dtype=np.uint64), words.counts
    )
    starts = words.window_starts(REPEAT_WINDOW_WORDS)
    windows = window_hashes(hashes, REPEAT_WINDOW_WORDS)[starts]
    order = np.argsort(windows)
    repeats = words.covered_by(
        starts[order[is_duplicate(windows[order])]], REPEAT_WINDOW_WORDS
    )
    sorted_hashes = np.concatenate(
        [np.sort(doc_hashes) for doc_hashes in np.split(hashes, words.bounds[1:-1])]
    )

    lines_by_doc = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    counts = {
        "n_words": words.counts,
        "word_chars": words.count_bytes(~words.blank & (words.data & 0xC0 != 0x80)),
        "n_repeat_words": words.count_words(repeats),
        "n_stutters": words.count_words(equals_previous(hashes)),
        "n_distinct_words": words.count_words(~equals_previous(sorted_hashes)),
        "n_lines": np.array([len(lines) for lines in lines_by_doc], np.int64),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_by_doc], np.int64
        ),
    }
    data = words.data.tobytes()
    for name, characters in _CHARACTERS.items():
        is_member = bytes(chr(byte) in characters for byte in range(256))
        counts[name] = words.count_bytes(np.frombuffer(data.translate(is_member), bool))
    return counts


def _build_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def _fails_fixed_rules(counts: dict[str, np.ndarray]) -> np.ndarray:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> Forest:
    """Train the model on at most ``max_examples`` rows of ``doc_id, quality``, where 1 is good.

    Statistics are computed on the executors; only features and labels are collected. Documents that
    fail the fixed rules are excluded, since they are rejected regardless of score. If no examples
    remain, the model accepts every document.
    """

    def featurize_batch(texts: pa.Array) -> dict:
        counts = compute_text_statistics(to_utf8_bytes(texts))
        return {
            "features": _build_features(counts).tolist(),
            "failed": _fails_fixed_rules(counts),
        }

    labels = labels.selectExpr("doc_id", "double(quality > 0) AS label")
    examples = labelled_examples(docs, labels, max_examples)
    featurized = with_arrow_columns(
        examples,
        F.col("text"),
        featurize_batch,
        "features array<double>, failed boolean",
    )
    rows = (
        featurized.filter("NOT failed")
        .select(F.array_append("features", F.col("label")))
        .collect()
    )
    train_data = np.array(sorted(row[0] for row in rows)).reshape(-1, len(FEATURES) + 1)
    return fit_forest(
        train_data[:, :-1],
        train_data[:, -1],
        [constraint for *_, constraint in FEATURES],
    )


def score_quality(docs: DataFrame, model: Forest, min_score: float = 0.5) -> DataFrame:
    """Add statistics and quality filter results to each row, computed over its full ``text``.

    - ``n_words``, ``word_chars``: the number of words and of code points in them;
    - ``n_symbols``: characters in ``#*$%&|<>``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text;
    - ``base_failed``: fewer than 20 words, or more than 30% of words in repeated 8-grams;
    - ``quality_score``: the predicted probability that the document is good;
    - ``kept``: passes the fixed rules and scores at least ``min_score``.

    Null or empty text has all-zero counts and fails. Duplicate rows get identical results.
    """

    def score_batch(texts: pa.Array) -> dict:
        counts = compute_text_statistics(to_utf8_bytes(texts))
        failed = _fails_fixed_rules(counts)
        score = model.probability(_build_features(counts))
        passes_filter = ~failed & (score >= min_score)
        return {
            **counts,
            "base_failed": failed,
            "kept": passes_filter,
            "quality_score": score,
        }

    count_fields = ", ".join(f"{name} long" for name in REPORTED_COUNTS)
    schema = f"{count_fields}, base_failed boolean, kept boolean, quality_score double"
    return with_arrow_columns(docs, F.col("text"), score_batch, schema)
