"""Column expressions for text processing, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.workspace import generate_unique_name

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Two primes whose product fits in a signed 64-bit integer.
HASH_BASE = 251
HASH_MODULUS = 2**55 - 55


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of ``pattern`` in the text."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it inside a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def index_range(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array unless ``count`` is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def ngram_hashes(words: Column, k: int) -> Column:
    """Return the Karp-Rabin rolling hash of each ``k``-word n-gram, in order.

    Each word is hashed once. Spark's array functions carry no state between elements, so the
    polynomial is evaluated at each position; the result is the same as with a rolling update.
    """

    def hash_ngrams(word_hashes: Column) -> Column:
        def hash_ngram_at(start: Column) -> Column:
            acc = word_hashes[start]
            for offset in range(1, k):
                acc = (acc * HASH_BASE + word_hashes[start + offset]) % HASH_MODULUS
            return acc

        return F.transform(index_range(F.size(word_hashes) - k + 1), hash_ngram_at)

    return evaluate_once(
        F.transform(words, lambda word: F.shiftrightunsigned(F.xxhash64(word), 10)),
        hash_ngrams,
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing columns with the same names."""
    temp_name = generate_unique_name("fields")
    struct_df = df.withColumn(temp_name, struct_col)
    field_names = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_name)[field] for field in field_names}
    ).drop(temp_name)
