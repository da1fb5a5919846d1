"""Substring deduplication: remove every window of words that occurs more than once.

Grouping all windows would shuffle many times the corpus size, so a count-min sketch prefilters them:

1. Each block of documents sketches its windows, and the sketches are merged. Counters can only
   overestimate, so every duplicate window has an estimated count of at least two.
2. Only these candidate windows are grouped, by a 128-bit hash of their words.
3. Each block removes the confirmed duplicates from its texts.

A sketch small enough to broadcast would saturate on a large corpus and filter nothing. This one has
one shard per block, so it scales with the corpus and stays distributed. Blocks and shards exchange
packed arrays. A block sends a window to its shard at most twice, however often it occurs there, and
all three steps reuse a single shuffle of the texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.llm.batches import pack_binary_array, to_utf8_bytes
from postflow.llm.draws import with_sampling_hash
from postflow.llm.words import (
    TokenizedTexts,
    equals_previous,
    is_duplicate,
    window_hashes,
)

WINDOW_WORDS = 35
BLOCK_BYTES = 2**22
_BYTES_PER_ROW = 64

# A shard consists of lines, each with 3 rows of 16 counters. A window's 32-bit address encodes its
# line index and a 4-bit counter index for each row.
_SKETCH_DEPTH = 3
_COUNTER_BITS = 4
_MAX_LINES = 2 ** (32 - _SKETCH_DEPTH * _COUNTER_BITS)
_TEXT_BYTES_PER_LINE = 8

_MESSAGE_SCHEMA = "block long, shard long, payload binary"
_CANDIDATE_DTYPE = np.dtype([("high", "u8"), ("low", "u8"), ("start", "u4")])
_SPAN_TYPE = pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())])
_REPORT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<first_word: long, n_words: long>>"


def estimate_counts(addresses: np.ndarray, n_lines: int) -> np.ndarray:
    """Build one sketch shard from the addresses and return the count-min estimate for each."""
    line_offsets = (addresses >> (_SKETCH_DEPTH * _COUNTER_BITS)).astype(
        np.intp
    ) << _COUNTER_BITS
    estimates = []
    for row in range(_SKETCH_DEPTH):
        indices = line_offsets | (
            (addresses >> (row * _COUNTER_BITS)) % 2**_COUNTER_BITS
        )
        counters = np.zeros(n_lines << _COUNTER_BITS, np.uint32)
        np.add.at(counters, indices, np.uint32(1))
        estimates.append(counters[indices])
    return np.minimum.reduce(estimates)


def _pack_messages(
    block: np.ndarray | int, shard: np.ndarray | int, items: np.ndarray
) -> pa.Table:
    """Pack each run of items with the same block and shard into one message."""
    block, shard = (
        np.broadcast_to(ids, len(items)).astype(np.int64) for ids in (block, shard)
    )
    run_starts = np.flatnonzero(~equals_previous(block, shard))
    payload = pack_binary_array(items, np.diff(run_starts, append=len(items)))
    return pa.table(
        {"block": block[run_starts], "shard": shard[run_starts], "payload": payload}
    )


def _unpack_messages(
    messages: pa.Table, sender_col: str, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack messages into parallel arrays of sender IDs and items."""
    payloads = messages["payload"].to_pylist()
    sizes = (
        np.array([len(payload) for payload in payloads], np.int64)
        // np.dtype(dtype).itemsize
    )
    return np.repeat(messages[sender_col].to_numpy(), sizes), np.frombuffer(
        b"".join(payloads), dtype
    )


def _read_block(docs: pa.Table) -> tuple[pa.Table, TokenizedTexts]:
    """Sort and tokenize a block. Sorting keeps word indices stable across steps and retries."""
    docs = docs.sort_by("text")
    return docs, TokenizedTexts(to_utf8_bytes(docs["text"]))


def _sort_by_hash(candidates: np.ndarray) -> np.ndarray:
    return candidates[np.lexsort((candidates["low"], candidates["high"]))]


def _remove_words(
    words: TokenizedTexts, text: int, removal_mask: np.ndarray
) -> tuple[bytes, list[tuple[int, int]]]:
    """Remove masked words and their trailing whitespace; return the text and the removed spans."""
    first_word = words.bounds[text]
    stop = words.bounds[text + 1]
    byte_start = words.offsets[text]
    byte_end = words.offsets[text + 1] - 1
    edges = np.flatnonzero(
        np.diff(removal_mask[first_word:stop], prepend=False, append=False)
    )
    offsets = [
        byte_start,
        *np.append(words.starts[first_word:stop], byte_end)[edges],
        byte_end,
    ]
    cleaned = b"".join(
        words.data[start:stop].tobytes()
        for start, stop in zip(offsets[::2], offsets[1::2])
    )
    spans = list(zip(edges[::2].tolist(), (edges[1::2] - edges[::2]).tolist()))
    return cleaned.rstrip() if removal_mask[stop - 1] else cleaned, spans


@dataclass(frozen=True)
class _DedupSteps:
    """Per-block and per-shard deduplication steps, in execution order."""

    window: int
    n_shards: int
    n_lines: int

    def _shard(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.n_shards) >> 32

    def _place(self, hashes: np.ndarray) -> np.ndarray:
        """Return each window's sketch key: shard in the upper 32 bits, address in the lower 32."""
        return (self._shard(hashes) << 32) | (
            hashes % (self.n_lines << (_SKETCH_DEPTH * _COUNTER_BITS))
        )

    def sketch_block(self, block: int, docs: pa.Table) -> pa.Table:
        """Build the block's sparse sketch, emitting each address at most twice."""
        _, words = _read_block(docs)
        hashes = window_hashes(words.hashes(), self.window)[
            words.window_starts(self.window)
        ]
        sketch_keys = np.sort(self._place(hashes))
        is_repeat = equals_previous(sketch_keys)
        sketch_keys = sketch_keys[~(is_repeat & np.roll(is_repeat, 1))]
        return _pack_messages(block, sketch_keys >> 32, sketch_keys.astype(np.uint32))

    def merge_sketches(self, shard: int, sketches: pa.Table) -> pa.Table:
        """Merge a shard's sketches and return each block's addresses estimated at two or more."""
        blocks, addresses = _unpack_messages(sketches, "block", np.uint32)
        is_candidate = estimate_counts(addresses, self.n_lines) >= 2
        return _pack_messages(blocks[is_candidate], shard, addresses[is_candidate])

    def list_suspects(
        self, block: int, docs: pa.Table, estimates: pa.Table
    ) -> pa.Table:
        """Send each distinct candidate window to its shard.

        Duplicates within the block are also sent to the shard with the block's own ID.
        """
        _, words = _read_block(docs)
        shards, addresses = _unpack_messages(estimates, "shard", np.uint32)
        starts = words.window_starts(self.window)
        high, low = (
            window_hashes(words.hashes(seed), self.window)[starts] for seed in (0, 1)
        )
        candidate_keys = pa.array((shards.astype(np.uint64) << 32) | addresses)
        indices = np.flatnonzero(pc.is_in(pa.array(self._place(high)), candidate_keys))
        candidates = _sort_by_hash(
            np.rec.fromarrays([high, low, starts], _CANDIDATE_DTYPE)[indices]
        )

        distinct = candidates[~equals_previous(candidates["high"], candidates["low"])]
        duplicates = candidates[is_duplicate(candidates["high"], candidates["low"])]
        return pa.concat_tables(
            [
                _pack_messages(block, self._shard(distinct["high"]), distinct),
                _pack_messages(block, block, duplicates),
            ]
        )

    def confirm(self, shard: int, messages: pa.Table) -> pa.Table:
        """Group candidates by full hash and return each block's duplicate window start indices."""
        blocks, candidates = _unpack_messages(messages, "block", _CANDIDATE_DTYPE)
        order = np.lexsort((candidates["low"], candidates["high"]))
        duplicate_indices = np.sort(
            order[is_duplicate(candidates["high"][order], candidates["low"][order])]
        )
        return _pack_messages(
            blocks[duplicate_indices], shard, candidates["start"][duplicate_indices]
        )

    def cut(self, block: int, docs: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Remove confirmed duplicate windows from the block and report the removals per row."""
        docs, words = _read_block(docs)
        removal_mask = words.covered_by(
            _unpack_messages(duplicates, "shard", np.uint32)[1], self.window
        )
        n_removed = words.count_words(removal_mask)
        texts = docs["text"].to_pylist()
        spans = [[]] * len(docs)
        for row in np.flatnonzero(n_removed):
            texts[row], spans[row] = _remove_words(words, row, removal_mask)
        return pa.table(
            {
                "others": docs["others"],
                "text": pa.array(texts, pa.binary()),
                "n_words": words.counts,
                "n_removed": n_removed,
                "removed_spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
            }
        )


def _each_group(rows: DataFrame, column: str, step: Callable) -> DataFrame:
    """Apply ``step`` to the ID and rows of each block or shard, and return the output messages."""

    def apply_step(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        return step(key[0].as_py(), group)

    return rows.groupBy(column).applyInArrow(apply_step, _MESSAGE_SCHEMA)


def _apply_per_block(
    blocks: DataFrame, messages: DataFrame, step: Callable, schema: StructType | str
) -> DataFrame:
    """Cogroup by block and apply ``step`` to each block's ID, rows and incoming messages."""

    def apply_step(
        key: tuple[pa.Scalar, ...], docs: pa.Table, block_messages: pa.Table
    ) -> pa.Table:
        return step(key[0].as_py(), docs, block_messages)

    return (
        blocks.groupBy("block")
        .cogroup(messages.groupBy("block"))
        .applyInArrow(apply_step, schema)
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove from ``text`` every word covered by a window that occurs more than once in the corpus.

    All occurrences are removed, including repeats within one text. Duplicates are detected on the
    original input. Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` as
    ``first_word, n_words``. A task holds about ``block_bytes`` of text at a time, or a single
    longer text.

    Every row is returned. Null, empty, short and duplicate-free texts are unchanged; a fully
    duplicated text becomes empty. Duplicate rows count as duplicate texts and never overfill a
    block, however many there are. ``doc_id`` is only used to distribute rows and may be null.
    """
    if window < 1:
        raise ValueError("window must be positive.")
    report_schema = StructType.fromDDL(_REPORT_SCHEMA)
    docs = docs.drop(*report_schema.names)
    hashed_docs, n_bytes = with_sampling_hash(
        docs.select(
            F.struct("*").dropFields("text").alias("others"),
            F.col("text").cast("binary"),
        ),
        key=["others.doc_id", "text"],
        weight=F.zeroifnull(F.octet_length("text")) + _BYTES_PER_ROW,
        max_weight=block_bytes,
    )
    n_blocks = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_bytes / block_bytes),
    )
    n_lines = min(_MAX_LINES, 1 + n_bytes // n_blocks // _TEXT_BYTES_PER_LINE)
    steps = _DedupSteps(window, n_blocks, n_lines)

    blocks = hashed_docs.select(
        F.pmod("draw", F.lit(n_blocks)).alias("block"), "others", "text"
    )
    output_schema = StructType([*blocks.drop("block").schema, *report_schema])

    sketches = _each_group(blocks, "block", steps.sketch_block)
    estimates = _each_group(sketches, "shard", steps.merge_sketches)
    candidates = _apply_per_block(
        blocks, estimates, steps.list_suspects, _MESSAGE_SCHEMA
    )
    duplicates = _each_group(candidates, "shard", steps.confirm)
    deduplicated = _apply_per_block(blocks, duplicates, steps.cut, output_schema)
    original_cols = (
        (
            F.col("text").cast("string")
            if name == "text"
            else F.col("others")[name].alias(name)
        )
        for name in docs.columns
    )
    return deduplicated.select(*original_cols, *report_schema.names)
