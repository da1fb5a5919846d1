"""Builders for small test corpora, and naive reference implementations. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from postflow.llm.corpus import CORPUS_SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "É é É\x1c\x00 🌿🌿",
    "a" * 30_000,
    "b " * 9000,
]

_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def windows(items: list, length: int) -> list[tuple]:
    return [tuple(items[i : i + length]) for i in range(len(items) - length + 1)]


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi nu pe ra so ti vu wa"
) -> str:
    """Generate a text of ``n_words`` random words, each with two to four syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace up to ``n_edits`` randomly chosen words with placeholder tokens."""
    rng, words = random.Random(seed), text.split()
    for i in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, **extra_columns
) -> DataFrame:
    """Build a ``doc_id, text`` DataFrame with constant ``extra_columns`` in at most three partitions."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{name: pa.repeat(value, len(texts)) for name, value in extra_columns.items()},
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, sorted by ``doc_id`` with nulls last."""
    rows = df.toArrow().to_pylist()
    return sorted(rows, key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0))


def write_corpus(folder: Path, **tables: list[dict]) -> str:
    """Write every corpus table as Parquet, leaving unspecified tables empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        fields = [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in map(str.split, schema.split(","))
        ]
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(fields))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def brute_force_components(
    texts: list, shingle_size: int, threshold: str
) -> list[tuple[int, int]]:
    """Return each text's shingle count and connected component, using all-pairs Jaccard similarity."""
    tokenized = [split_words(lower_ascii(text)) for text in texts]
    shingle_sets = [
        set(windows(words, min(shingle_size, len(words)))) if words else set()
        for words in tokenized
    ]
    component_ids, min_similarity = list(range(len(texts))), Fraction(threshold)
    for a, b in combinations(range(len(texts)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and n_shared >= min_similarity * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            target_id, source_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                target_id if component_id == source_id else component_id
                for component_id in component_ids
            ]
    return list(zip(map(len, shingle_sets), component_ids))


def remove_repeated_windows(texts: list, length: int) -> list[list[str]]:
    """Return each text's words that are outside all repeated windows, using exact window counts."""
    tokenized = [split_words(text) for text in texts]
    counts = Counter(window for words in tokenized for window in windows(words, length))
    deduplicated = []
    for words in tokenized:
        starts = (
            i for i, window in enumerate(windows(words, length)) if counts[window] > 1
        )
        duplicate_positions = {
            i for start in starts for i in range(start, start + length)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in duplicate_positions]
        )
    return deduplicated


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
