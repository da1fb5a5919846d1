"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword. Each bit splits the languages into two groups and is predicted
by a naive Bayes classifier over hashed byte n-grams. The predicted language is the one with the
nearest codeword, which tolerates a few bit errors. Decoding is loss-weighted (Escalera, Pujol and
Radeva, 2008): each bit is weighted by its classifier's accuracy on the candidate language.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.batches import with_arrow_columns, iter_slices, to_utf8_bytes
from postflow.llm.columns import text_or_empty
from postflow.llm.corpus import MAX_EXAMPLES, labelled_examples
from postflow.workspace import temporary_tables

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# A prediction is ambiguous if the ratio of the second-lowest loss to the lowest is below this.
MIN_CONFIDENT_LOSS_RATIO = 1.5

_NGRAM_BYTES = (2, 4)
_FEATURE_BITS = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SMOOTHING = 0.1 / 2**_FEATURE_BITS
_MAX_OUTPUT = 4.0
_MAX_EXHAUSTIVE_LANGUAGES = 5

# Map ASCII digits, punctuation and control characters to spaces: they carry no language signal.
_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte) in string.ascii_letters else 0x20
    for byte in range(256)
)


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language. Any two differ in at least half of their bits.

    Uses an exhaustive code (one bit per split) for a few languages, otherwise a Hadamard matrix.
    """
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2**n_languages // 2)
        return 1 - 2 * ((splits >> np.arange(n_languages)[:, None]) & 1)
    hadamard = np.ones((1, 1), int)
    while len(hadamard) < n_languages:
        hadamard = np.block([[hadamard, hadamard], [hadamard, -hadamard]])
    return hadamard[:n_languages, 1:]


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed n-gram features (one row per byte position) and each text's row offset."""
    max_n = max(_NGRAM_BYTES)
    cleaned = (
        text.translate(_LETTERS_ONLY) for text in to_utf8_bytes(pc.utf8_lower(texts))
    )
    pad = b"\0" * (max_n - 1)
    data = np.frombuffer(
        b"".join(b" %b %b" % (text, pad) for text in cleaned) + pad, np.uint8
    )
    data = data[(data != 0x20) | (np.roll(data, 1) != 0x20)]
    offsets = np.flatnonzero((data != 0) & (np.roll(data, 1) == 0))

    ngrams = np.ndarray(len(data) - len(pad), "<u4", data, strides=(1,))
    features = np.empty((len(ngrams), len(_NGRAM_BYTES)), np.intp)
    for column, n in enumerate(_NGRAM_BYTES):
        hashed = ((ngrams & np.uint32(256**n - 1)) + np.uint32(n)) * _HASH_MULTIPLIER
        features[:, column] = hashed >> (32 - _FEATURE_BITS)
    return features, offsets


@dataclass(frozen=True)
class LanguageModel:
    """ECOC model. ``weights`` has one row per bit, ``code`` and ``reliability`` per language."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def bit_outputs(self, texts: pa.Array) -> np.ndarray:
        """Return each classifier's log odds per text, scaled down because n-grams overlap."""
        features, offsets = _extract_features(texts)
        features = features.ravel()
        offsets = offsets * len(_NGRAM_BYTES)
        log_odds = np.zeros((len(texts), len(self.weights)))
        for bit, weights in enumerate(self.weights):
            log_odds[:, bit] = np.add.reduceat(weights.take(features), offsets)
        log_odds /= np.sqrt(np.diff(offsets, append=len(features)))[:, None]
        max_magnitude = np.abs(log_odds).max(axis=1, keepdims=True, initial=_MAX_OUTPUT)
        return log_odds * (_MAX_OUTPUT / max_magnitude)

    def losses(self, outputs: np.ndarray) -> np.ndarray:
        """Compute the reliability-weighted exponential loss against each codeword."""
        if len(self.languages) == 1:
            return np.ones((len(outputs), 1))
        positive = self.reliability * (self.code > 0)
        negative = self.reliability * (self.code < 0)
        return np.exp(-outputs) @ positive.T + np.exp(outputs) @ negative.T

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return the prediction columns added by :func:`identify_languages`."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        ambiguous = np.zeros(len(texts), bool)
        valid_idx = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if self.languages and len(valid_idx):
            inv_loss = 1 / self.losses(self.bit_outputs(texts.take(valid_idx)))
            best = inv_loss.max(axis=1)
            predictions[valid_idx] = np.array(self.languages, object)[
                inv_loss.argmax(axis=1)
            ]
            score[valid_idx] = best / inv_loss.sum(axis=1)
            ambiguous[valid_idx] = (
                inv_loss * MIN_CONFIDENT_LOSS_RATIO > best[:, None]
            ).sum(axis=1) > 1
        return {"lang_pred": predictions, "score": score, "ambiguous": ambiguous}


def _ngram_frequencies(examples: DataFrame, languages: list[str]) -> np.ndarray:
    """Compute the relative frequency of each hashed n-gram feature per language."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["label"].unique():
                counts = sum(
                    np.bincount(
                        _extract_features(texts)[0].ravel(), minlength=2**_FEATURE_BITS
                    )
                    for texts in iter_slices(
                        batch["text"].filter(pc.equal(batch["label"], label))
                    )
                )
                feature_idx = np.flatnonzero(counts)
                flat_idx = (
                    languages.index(label.as_py()) << _FEATURE_BITS
                ) + feature_idx
                yield pa.record_batch({"cell": flat_idx, "n": counts[feature_idx]})

    totals = (
        examples.mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(languages), 2**_FEATURE_BITS), np.float32)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts / counts.sum(axis=1, keepdims=True)


def _estimate_bit_reliability(examples: DataFrame, model: LanguageModel) -> np.ndarray:
    """Estimate each bit's accuracy per language, normalized to sum to 1 for each language."""

    def predict_bits(texts: pa.Array) -> dict:
        return {"bits": (model.bit_outputs(texts) > 0).tolist()}

    bit_stats = (
        with_arrow_columns(examples, F.col("text"), predict_bits, "bits array<boolean>")
        .select("label", F.posexplode("bits").alias("bit", "is_set"))
        .groupBy("label", "bit")
        .agg((F.count_if("is_set") + 1) / (F.count("*") + 2))
    )
    positive_rates = np.zeros(model.code.shape)
    for label, bit, rate in bit_stats.collect():
        positive_rates[model.languages.index(label), bit] = rate
    accuracy = np.where(model.code > 0, positive_rates, 1 - positive_rates)
    return accuracy / accuracy.sum(axis=1, keepdims=True)


def _downsample_languages(labels: DataFrame, max_examples: int) -> DataFrame:
    """Downsample common languages so that rare ones remain represented in the sample."""
    counts = dict(labels.groupBy("label").count().take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values.")
    if not counts:
        return labels
    count = F.map_from_arrays(F.lit([*counts]), F.lit([*counts.values()]))[
        F.col("label")
    ]
    return labels.filter(
        F.pmod(F.xxhash64("label", "doc_id"), count) < max_examples / len(counts)
    )


def train_language_model(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES
) -> LanguageModel:
    """Train on at most ``max_examples`` rows of ``doc_id, text, lang``, stratified by language.

    Rows with a null in any of these columns, or with no letters in the text, are ignored.
    """
    labels = _downsample_languages(
        docs.selectExpr("doc_id", "lang AS label").dropna(), max_examples
    )
    with temporary_tables(docs.sparkSession) as stage:
        examples = labelled_examples(docs, labels, max_examples)
        examples = stage(examples.filter(F.col("text").rlike(r"\p{L}")))
        languages = sorted(
            row.label for row in examples.select("label").distinct().collect()
        )
        code = build_codewords(len(languages))
        freqs = _ngram_frequencies(examples, languages)
        pos_freqs, neg_freqs = (
            (mask / mask.sum(axis=0)).T @ freqs for mask in (code > 0, code < 0)
        )
        weights = np.log((pos_freqs + _SMOOTHING) / (neg_freqs + _SMOOTHING)).astype(
            np.float32
        )
        model = LanguageModel(tuple(languages), code, weights, np.ones(code.shape))
        return replace(model, reliability=_estimate_bit_reliability(examples, model))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, a ``score`` between 0 and 1, and an ``ambiguous`` flag to each row.

    Predictions use the full ``text`` and no other column. Null texts and texts without letters get
    ``und`` with a score of 0, as do all texts if the model has no languages. Ties are flagged as
    ambiguous and resolve to the first language in sort order.
    """
    schema = "lang_pred string, score double, ambiguous boolean"
    return with_arrow_columns(docs, text_or_empty(), model.predict, schema)
