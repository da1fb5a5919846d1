"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every ``k`` consecutive words are hashed, and of every ``window`` consecutive hashes the least is
kept. Two texts that share ``window + k - 1`` consecutive words therefore share a mark, whose
positions say where. Only built-in functions are used, and nothing is shuffled.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.columns import (
    evaluate_once,
    ngram_hashes,
    index_range,
    text_or_empty,
    extract_words,
)

NGRAM_WORDS = 4
WINDOW_NGRAMS = 8

_BISECTION_STEPS = [2**power for power in reversed(range(31))]


def _min_hash_positions(hashes: Column, window: int) -> Column:
    """Where each window has its least hash, rightmost on ties. Windows double in each pass."""

    def lesser(left: Column, right: Column) -> Column:
        return F.when(hashes[right] <= hashes[left], right).otherwise(left)

    def widen(best: Column, step: int) -> Column:
        return F.zip_with(best, F.slice(best, step + 1, F.size(best)), lesser)

    best, covered = index_range(F.size(hashes)), 1
    while covered < window:
        step = min(covered, window - covered)
        best, covered = evaluate_once(best, partial(widen, step=step)), covered + step
    return F.slice(best, 1, F.greatest(F.size(hashes) - window + 1, F.lit(1)))


def winnow(text: Column, k: int = NGRAM_WORDS, window: int = WINDOW_NGRAMS) -> Column:
    """The marks of a text in order: each chosen ``hash`` and the ``position`` of its first word.

    A null text or one without words has no marks. One that is too short for a window has the least
    of its hashes, and one of fewer than ``k`` words is a single gram.
    """
    if min(k, window) < 1:
        raise ValueError("k and window must be positive.")

    def padded(words: Column) -> Column:
        filled = F.concat(words, F.array_repeat(F.lit(""), k - F.size(words)))
        return F.when(F.size(words).between(1, k - 1), filled).otherwise(words)

    def marks(hashes: Column) -> Column:
        return F.transform(
            F.array_distinct(_min_hash_positions(hashes, window)),
            lambda at: F.struct(hashes[at].alias("hash"), at.alias("position")),
        )

    return evaluate_once(
        ngram_hashes(evaluate_once(extract_words(text_or_empty(text)), padded), k),
        marks,
    )


def fingerprint_documents(
    docs: DataFrame, k: int = NGRAM_WORDS, window: int = WINDOW_NGRAMS
) -> DataFrame:
    """Add to every row the ``marks`` of its whole ``text``; see :func:`winnow`."""
    return docs.withColumn("marks", winnow(F.col("text"), k, window))


def format_fingerprints(marks: Column) -> Column:
    """Marks as one string of ``hash@position``, with the hashes in hexadecimal."""
    written = F.transform(
        marks,
        lambda mark: F.concat_ws(
            "@", F.hex(mark["hash"]), mark["position"].cast("string")
        ),
    )
    return F.array_join(written, " ")


def fingerprint_similarity(marks: Column, others: Column) -> Column:
    """The Jaccard similarity of two texts' chosen hashes; 1 if neither has any."""
    shared = F.size(F.array_intersect(marks["hash"], others["hash"]))
    either = F.size(F.array_union(marks["hash"], others["hash"]))
    return F.coalesce(F.try_divide(shared, either), F.lit(1.0))


def _first_position(by_hash: Column, wanted: Column) -> Column:
    """The least position of a hash among sorted marks, found by bisection; null if it is absent."""

    def advance(n_less: Column, step: Column) -> Column:
        is_less = F.get(by_hash, n_less + step - 1)["hash"] < wanted
        return F.when(is_less, n_less + step).otherwise(n_less)

    def position(n_less: Column) -> Column:
        found = F.get(by_hash, n_less)
        return F.when(found["hash"] == wanted, found["position"])

    return F.aggregate(F.lit(_BISECTION_STEPS), F.lit(0), advance, position)


def match_fingerprints(marks: Column, others: Column) -> Column:
    """The ``position`` of each mark that another text has too, and its first ``other_position``."""

    def locate(by_hash: Column) -> Column:
        def match(mark: Column) -> Column:
            found = _first_position(by_hash, mark["hash"])
            return F.struct(
                mark["position"].alias("position"), found.alias("other_position")
            )

        return F.filter(
            F.transform(marks, match), lambda pair: pair["other_position"].isNotNull()
        )

    return evaluate_once(F.sort_array(others), locate)
