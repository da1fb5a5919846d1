"""Pack sequences into batches, bucketing by length to minimize padding."""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.columns import WORD_PATTERN, text_or_empty
from postflow.llm.draws import with_sampling_hash
from postflow.operators.running import with_preceding
from postflow.workspace import staged

MAX_LENGTH = 2048
N_BUCKETS = 16
BATCH_TOKENS = 32_768
SEQUENCES_PER_CHUNK = 100_000


class Bucket(NamedTuple):
    """A group of sequences padded to the same length. Batch ids start at ``first_batch``."""

    padded_length: int
    batch_size: int
    first_batch: int


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return at most ``n_buckets`` bucket upper bounds that minimize total padding.

    Uses dynamic programming: ``cost[j]`` is the minimum token count, including padding, for the
    ``j`` shortest lengths with the buckets so far. Each new bucket covers lengths ``i`` to ``j``.
    """
    lengths = sorted(histogram)
    cum_counts = np.cumsum([0.0, *(histogram[length] for length in lengths)])
    cost = np.array([0.0, *[np.inf] * len(lengths)])
    backpointers = np.zeros((n_buckets, len(cost)), int)
    for bucket_starts in backpointers:
        prev_cost = cost.copy()
        for j, length in enumerate(lengths, start=1):
            candidate_costs = prev_cost[:j] + (cum_counts[j] - cum_counts[:j]) * length
            bucket_starts[j] = candidate_costs.argmin()
            cost[j] = candidate_costs[bucket_starts[j]]

    boundaries, j = [], len(lengths)
    for bucket_starts in backpointers[::-1]:
        if j:
            boundaries.append(lengths[j - 1])
            j = bucket_starts[j]
    return boundaries[::-1]


def plan_buckets(
    histogram: Mapping[int, int], n_buckets: int, batch_tokens: int
) -> list[Bucket]:
    """Return the optimal buckets, each with the largest batch size that fits the token budget."""
    buckets, previous, n_batches = [], 0, 0
    for boundary in optimal_boundaries(histogram, n_buckets):
        buckets.append(Bucket(boundary, batch_tokens // boundary, n_batches))
        n_sequences = sum(
            count
            for length, count in histogram.items()
            if previous < length <= boundary
        )
        previous, n_batches = boundary, n_batches + math.ceil(
            n_sequences / buckets[-1].batch_size
        )
    return buckets


def word_count() -> Column:
    """Count the words in ``text``, as a length measure that requires no tokenizer."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))


def _split_into_sequences(
    docs: DataFrame, length: Column, max_length: int
) -> DataFrame:
    """Split documents into ``doc_id, token_start, n_tokens`` rows of up to ``max_length``."""
    totals = docs.select(
        "doc_id", F.greatest(length.cast("long"), F.lit(0)).alias("total")
    )
    starts = F.expr(
        f"explode(sequence(0L, greatest(total - 1, 0), {max_length}L)) AS token_start"
    )
    return totals.select("*", starts).selectExpr(
        "doc_id", "token_start", f"least(total - token_start, {max_length}) AS n_tokens"
    )


def pack_batches(
    docs: DataFrame,
    length: Column,
    max_length: int = MAX_LENGTH,
    n_buckets: int = N_BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Pack all documents into batches of at most ``batch_tokens`` tokens, including padding.

    ``length`` is a document's token count, such as :func:`word_count` or the ``n_tokens`` of an
    encoded corpus. Documents longer than ``max_length`` are split rather than truncated, which also
    bounds the histogram size. Returns one row per sequence: ``doc_id, token_start, n_tokens,
    bucket, padded_length, batch_id, slot``. Only a bucket's last batch may be partial. Sequences
    are assigned in deterministic hash order, without sending a whole bucket to a single task.

    A document with a null or non-positive length yields one zero-token row with a null bucket and
    batch. Duplicate rows and rows with a null id are also packed; if more than
    ``SEQUENCES_PER_CHUNK`` of their sequences are identical, the ordering also depends on the input
    order. Other columns are ignored.
    """
    if not 0 < max_length <= batch_tokens or n_buckets < 1:
        raise ValueError(
            "There must be a bucket, and a batch must hold the longest sequence."
        )
    sequences = staged(_split_into_sequences(docs, length, max_length))
    non_empty = sequences.filter("n_tokens > 0")
    histogram = dict(non_empty.groupBy("n_tokens").count().collect())
    buckets = plan_buckets(histogram, n_buckets, batch_tokens)
    boundaries, batch_sizes, first_batch_ids = (
        F.lit([getattr(bucket, field) for bucket in buckets]).cast("array<long>")
        for field in Bucket._fields
    )

    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed, n_sequences = with_sampling_hash(
        non_empty, sequences.columns, F.lit(1), SEQUENCES_PER_CHUNK
    )
    n_chunks = max(n_partitions, n_sequences // SEQUENCES_PER_CHUNK)
    smaller_boundaries = F.filter(
        boundaries, lambda boundary: boundary < F.col("n_tokens")
    )
    ranked = with_preceding(
        hashed.withColumn("bucket", F.size(smaller_boundaries)),
        keys=["bucket"],
        chunk=F.pmod("draw", F.lit(n_chunks)),
        order=["draw", *sequences.columns],
        rank=(F.sum, F.lit(1)),
    )
    bucket = F.col("bucket")
    rank = F.coalesce("rank", F.lit(0))
    packed = ranked.select(
        *sequences.columns,
        bucket,
        boundaries[bucket].alias("padded_length"),
        (first_batch_ids[bucket] + F.floor(rank / batch_sizes[bucket])).alias(
            "batch_id"
        ),
        (rank % batch_sizes[bucket]).alias("slot"),
    )
    return packed.unionByName(
        sequences.filter("n_tokens = 0"), allowMissingColumns=True
    )
