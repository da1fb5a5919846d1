"""Word shingle sets: count vectors, prefix-filter signatures and exact Jaccard similarity.

Texts are tokenized on ASCII whitespace, and only A to Z are lowercased. A text with fewer words
than the shingle size yields a single shingle of all its words; a text without words yields none.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.batches import with_arrow_columns, iter_slices, to_utf8_bytes
from postflow.llm.words import TokenizedTexts, equals_previous, window_hashes

N_GROUPS = 256

# The frequency table is fixed at 2^22 4-byte counters, regardless of corpus size.
_COUNTER_BITS = 22
_TABLE_PARTS = 64
_TASKS_PER_SUBTOTAL = 1024
_PART_SCHEMA = "part long, counters binary"


def _iter_shingle_hashes(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Yield the distinct shingle hashes of each text, in ascending order."""
    words = TokenizedTexts([text.lower() for text in to_utf8_bytes(texts)])
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, n)
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start < n:
            yield window_hashes(word_hashes[start:stop], stop - start)
        else:
            shingles = np.sort(shingle_hashes[start : stop - n + 1])
            yield shingles[~equals_previous(shingles)]


def _counter_index(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - _COUNTER_BITS)).view(np.int64)


def _sum_partial_counts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = np.zeros(2**_COUNTER_BITS // _TABLE_PARTS, np.float32)
    for batch in batches:
        for counters in batch["counters"]:
            total += np.frombuffer(counters.as_buffer(), np.float32)
    yield pa.record_batch({"part": [key[0].as_py()], "counters": [total.tobytes()]})


def shingle_frequencies(docs: DataFrame, n: int) -> np.ndarray:
    """Return shingle document frequencies, summed per hash bucket in a fixed-size table."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(2**_COUNTER_BITS, np.float32)
        for batch in batches:
            for texts in iter_slices(batch["text"]):
                np.add.at(
                    table,
                    _counter_index(np.concatenate([*_iter_shingle_hashes(texts, n)])),
                    np.float32(1),
                )
        for part, counters in enumerate(table.reshape(_TABLE_PARTS, -1)):
            if counters.any():
                yield pa.record_batch(
                    {"part": [part], "counters": [counters.tobytes()]}
                )

    table_parts = (
        docs.select("text")
        .mapInArrow(count_partition, _PART_SCHEMA)
        .withColumn("subtotal", F.floor(F.spark_partition_id() / _TASKS_PER_SUBTOTAL))
        .groupBy("part", "subtotal")
        .applyInArrow(_sum_partial_counts, _PART_SCHEMA)
        .groupBy("part")
        .applyInArrow(_sum_partial_counts, _PART_SCHEMA)
    )
    table = np.zeros((_TABLE_PARTS, 2**_COUNTER_BITS // _TABLE_PARTS), np.float32)
    for part, counters in table_parts.collect():
        table[part] = np.frombuffer(counters, np.float32)
    return table.ravel()


def compute_set_signatures(docs: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Return each shingle set's ``doc_id``, ``size``, ``digest``, group ``counts`` and ``prefix``.

    The prefix holds the set's first shingles in a global order, rarest first. It is long enough
    that any two sets meeting the similarity threshold have overlapping prefixes. This holds for
    any order, so collisions in the frequency table cost time but never cause a missed match.
    """
    frequencies = shingle_frequencies(docs, n)

    def compute_signatures(texts: pa.Array) -> dict:
        signatures = {"size": [], "digest": [], "counts": [], "prefix": []}
        for shingles in _iter_shingle_hashes(texts, n):
            size = len(shingles)
            signed_hashes = shingles.view(np.int64)
            frequency_order = np.argsort(
                frequencies[_counter_index(shingles)], kind="stable"
            )
            counts = np.bincount(signed_hashes & (N_GROUPS - 1), minlength=N_GROUPS)
            signatures["size"].append(size)
            signatures["digest"].append(
                hashlib.sha256(shingles.tobytes()).digest()[:16]
            )
            signatures["counts"].append(
                np.minimum(counts, 255).astype(np.uint8).tobytes()
            )
            signatures["prefix"].append(
                signed_hashes[frequency_order[: size - math.ceil(threshold * size) + 1]]
            )
        return signatures

    schema = "size long, digest binary, counts binary, prefix array<long>"
    return with_arrow_columns(
        docs.select("doc_id", "text"), F.col("text"), compute_signatures, schema
    ).drop("text")


def _exact_shingle_set(text: bytes, n: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(n, len(words))))))


def thresholded_jaccard(
    threshold: Fraction, left: Column, right: Column, n: int
) -> Column:
    """Return the exact (unhashed) Jaccard similarity of two texts, or null below the threshold."""

    def jaccard(left_text: pa.Scalar, right_text: pa.Scalar) -> float | None:
        left_set = _exact_shingle_set(left_text.as_py() or b"", n)
        right_set = _exact_shingle_set(right_text.as_py() or b"", n)
        overlap = len(left_set & right_set)
        union_size = len(left_set) + len(right_set) - overlap
        return (
            overlap / union_size
            if overlap and overlap >= threshold * union_size
            else None
        )

    @F.arrow_udf("double")
    def jaccard_udf(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return pa.array(list(map(jaccard, left_texts, right_texts)), pa.float64())

    return jaccard_udf.asNondeterministic()(left.cast("binary"), right.cast("binary"))
