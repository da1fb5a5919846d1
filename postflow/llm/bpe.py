"""Byte-level BPE encoding and decoding with a given vocabulary.

Token ids are stored as little-endian unsigned 32-bit integers in a binary column, the layout that
training jobs memory-map.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from postflow.llm.batches import with_arrow_columns, pack_binary_array, to_utf8_bytes
from postflow.llm.columns import text_or_empty

# Byte-level pre-tokenization pattern. BPE merges never cross pre-token boundaries.
PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Pre-tokens are deduplicated within each slice of this size, so each is encoded only once.
ENCODING_SLICE_BYTES = 2**22

_TOKEN_ID_DTYPE = np.dtype("<u4")
_NO_TOKEN = -1
_LEAVES_PER_BATCH = 2**16


def _bytes_by_symbol() -> dict[str, int]:
    """Map vocabulary symbols to bytes. Visible Latin-1 maps to itself; the rest start at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(code_point): byte for code_point, byte in enumerate(remapped, start=256)
    }


def _pretokenize_ordinary(text: str) -> list[str]:
    """Pre-tokenize text that contains no added tokens.

    Regex engines disagree on whether the newest Unicode characters are letters, so the rare text
    that contains one falls back to the reference implementation in ``tokenizers``.
    """
    if text.isascii() or "Cn" not in map(unicodedata.category, set(text)):
        return PRETOKENIZE_PATTERN.findall(text, concurrent=False)
    spans = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[start:stop] for _, (start, stop) in spans]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of token ids into one key, which is negative if either is ``_NO_TOKEN``."""
    return (left << 32) | right


class SegmentTrees:
    """Min segment trees stored contiguously, each with the same power-of-two number of leaves."""

    def __init__(self, leaves: np.ndarray):
        self.width = leaves.shape[1]
        levels = [leaves]
        while levels[-1].shape[1] > 1:
            levels.append(np.minimum(levels[-1][:, ::2], levels[-1][:, 1::2]))
        # Node 0 is unused, node 1 is the root, and node i has children 2i and 2i + 1.
        self.nodes = np.hstack([levels[-1], *reversed(levels)]).ravel()

    def least(self, tree_indices: np.ndarray) -> np.ndarray:
        """Return the minimum leaf value of each given tree."""
        return self.nodes[2 * self.width * tree_indices + 1]

    def update(
        self, tree_indices: np.ndarray, leaf_indices: np.ndarray, values: np.ndarray
    ) -> None:
        """Set leaf values and recompute their ancestors up to the root."""
        offset = 2 * self.width * tree_indices
        node = self.width + leaf_indices
        self.nodes[offset + node] = values
        for _ in range(self.width.bit_length() - 1):
            child, node = offset + node, node >> 1
            self.nodes[offset + node] = np.minimum(
                self.nodes[child], self.nodes[child ^ 1]
            )


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary, with its merge ``pairs`` ordered by rank.

    The last entry of ``token_bytes`` is empty and is used for all unknown ids.
    """

    token_bytes: np.ndarray
    byte_ids: np.ndarray
    pairs: pd.Index
    merged_ids: np.ndarray
    added_ids: Mapping[str, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a ``tokenizers`` JSON file. The file only needs to exist on the driver."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel"
        if not is_byte_level or pre_tokenizer["add_prefix_space"] or spec["normalizer"]:
            raise ValueError(
                f"{path} is not a byte-level tokenizer that keeps texts unchanged."
            )

        vocab = model["vocab"]
        symbol_to_byte = _bytes_by_symbol()
        added_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_bytes = {
            token_id: (
                token.encode()
                if token in added_ids
                else bytes(map(symbol_to_byte.get, token))
            )
            for token, token_id in (vocab | added_ids).items()
        }
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        return cls(
            token_bytes=np.array(
                [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)], object
            ),
            byte_ids=np.array(
                [
                    vocab[symbol]
                    for symbol in sorted(symbol_to_byte, key=symbol_to_byte.get)
                ]
            ),
            pairs=pd.Index(
                [_pair_keys(vocab[left], vocab[right]) for left, right in merges]
            ),
            merged_ids=np.array([vocab[left + right] for left, right in merges]),
            added_ids=added_ids,
        )

    def split(self, text: str) -> list[str]:
        """Split text into pre-tokens. Each added token in the text becomes its own pre-token."""
        added_pattern = "|".join(
            map(regex.escape, sorted(self.added_ids, key=len, reverse=True))
        )
        has_added_token = any(token in text for token in self.added_ids)
        pretokens = []
        for part in (
            regex.split(f"({added_pattern})", text) if has_added_token else [text]
        ):
            pretokens += (
                [part] if part in self.added_ids else _pretokenize_ordinary(part)
            )
        return pretokens

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the total number of merges if it has no merge rule."""
        ranks = self.pairs.get_indexer(_pair_keys(left, right).ravel()).reshape(
            left.shape
        )
        return np.where(ranks < 0, len(self.pairs), ranks)

    def _merge(self, ids: np.ndarray) -> np.ndarray:
        """Apply all merges to rows of ids ending in ``_NO_TOKEN``, which also marks vacated slots.

        Leaf ``i`` of a row's segment tree holds ``rank * width + i`` for the pair starting at ``i``,
        so the root identifies the leftmost pair with the lowest rank. A merge updates three leaves
        and so costs O(log width). Each iteration applies one merge to every row that still has one.
        """
        n_rows, width = ids.shape
        trees = SegmentTrees(
            self._ranks(ids, np.roll(ids, -1, axis=1)) * width + np.arange(width)
        )
        positions = np.arange(ids.size).reshape(ids.shape)
        flat_ids = ids.ravel()
        next_pos, prev_pos = (
            np.roll(positions, shift, axis=1).ravel() for shift in (-1, 1)
        )

        active_rows = np.arange(n_rows)
        while len(
            active_rows := active_rows[
                trees.least(active_rows) < len(self.pairs) * width
            ]
        ):
            rank, leaf = np.divmod(trees.least(active_rows), width)
            left_pos = active_rows * width + leaf
            right_pos = next_pos[left_pos]
            next_pos[left_pos] = next_pos[right_pos]
            prev_pos[next_pos[left_pos]] = left_pos
            flat_ids[left_pos], flat_ids[right_pos] = self.merged_ids[rank], _NO_TOKEN
            changed_pos = np.stack([prev_pos[left_pos], left_pos, right_pos])
            ranks = self._ranks(flat_ids[changed_pos], flat_ids[next_pos[changed_pos]])
            leaves = changed_pos - active_rows * width
            trees.update(active_rows, leaves, ranks * width + leaves)
        return flat_ids.reshape(ids.shape)

    def _encode_alike(self, pretokens: pa.Array, width: int) -> pa.Array:
        """Encode a batch of pre-tokens, all shorter than ``width`` bytes, as packed token ids."""
        raw_bytes = np.frombuffer(b"".join(to_utf8_bytes(pretokens)), np.uint8)
        ids = np.full((len(pretokens), width), _NO_TOKEN)
        ids[np.arange(width) < pc.binary_length(pretokens).to_numpy()[:, None]] = (
            self.byte_ids[raw_bytes]
        )
        ids = self._merge(ids)
        for token, token_id in self.added_ids.items():
            if (row := pc.index(pretokens, token).as_py()) >= 0:
                ids[row, 0], ids[row, 1:] = token_id, _NO_TOKEN
        is_token = ids != _NO_TOKEN
        return pack_binary_array(
            ids[is_token].astype(_TOKEN_ID_DTYPE), is_token.sum(axis=1)
        )

    def encode(self, texts: Sequence[str]) -> pa.Array:
        """Encode each text as packed token ids, batching distinct pre-tokens by length."""
        pretokenized = pa.array(map(self.split, texts), pa.list_(pa.string()))
        pretokens = pretokenized.flatten().dictionary_encode()
        widths = 2 ** np.frexp(pc.binary_length(pretokens.dictionary).to_numpy())[1]
        encoded = [pa.array([], pa.binary())]
        for width in np.unique(widths).tolist():
            bucket = pretokens.dictionary.filter(widths == width)
            batch_size = max(1, _LEAVES_PER_BATCH // width)
            for start in range(0, len(bucket), batch_size):
                encoded.append(
                    self._encode_alike(bucket[start : start + batch_size], width)
                )
        ids_by_pretoken = pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(widths, kind="stable"))
        )
        ids_by_text = pa.ListArray.from_arrays(
            pretokenized.offsets, ids_by_pretoken.take(pretokens.indices)
        )
        return pc.binary_join(ids_by_text, b"")

    def decode(self, packed_ids: pa.Array) -> list[str]:
        """Decode each sequence of packed token ids to text."""
        ids_by_text = (
            np.frombuffer(value or b"", _TOKEN_ID_DTYPE)
            for value in packed_ids.to_pylist()
        )
        tokens_by_text = (
            self.token_bytes.take(ids, mode="clip").tolist() for ids in ids_by_text
        )
        return [b"".join(tokens).decode(errors="replace") for tokens in tokens_by_text]


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, decode: bool = False
) -> DataFrame:
    """Tokenize the ``text`` column, adding ``token_ids`` and ``n_tokens``.

    No special tokens, padding or truncation are applied. Null or empty text yields no tokens. Set
    ``decode`` to also add the output of :func:`decode_documents` in the same pass, for a round-trip
    check of a tokenizer on a corpus.
    """

    def encode_batch(texts: pa.Array) -> dict:
        ids = vocabulary.encode(texts.to_pylist())
        encoded = {
            "token_ids": ids,
            "n_tokens": pc.binary_length(ids).to_numpy() // _TOKEN_ID_DTYPE.itemsize,
        }
        return encoded | {"decoded": vocabulary.decode(ids)} if decode else encoded

    schema = "token_ids binary, n_tokens long" + (", decoded string" if decode else "")
    return with_arrow_columns(
        docs, text_or_empty(), encode_batch, schema, ENCODING_SLICE_BYTES
    )


def decode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a new ``decoded`` text column.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    return with_arrow_columns(
        docs,
        F.col("token_ids"),
        lambda ids: {"decoded": vocabulary.decode(ids)},
        "decoded string",
    )
