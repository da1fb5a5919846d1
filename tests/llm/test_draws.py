"""Tests for the sampling hash used to distribute rows evenly."""

from collections import Counter

from pyspark.sql import functions as F

from postflow.llm.draws import with_sampling_hash
from tests.llm.texts import documents


def test_salts_only_hot_keys_and_is_deterministic(spark):
    texts = ["crowd"] * 400 + [None] * 101 + ["few"] * 25 + ["lone" * 50]
    docs = documents(spark, texts, [None] * len(texts))
    hashed_df, total_weight = with_sampling_hash(
        docs, ["doc_id", "text"], F.zeroifnull(F.length("text")) + 1, 100
    )
    rows = hashed_df.collect()
    assert total_weight == 400 * 6 + 101 + 25 * 4 + 201
    assert Counter(row.text for row in rows) == Counter(texts)
    distinct_hash_counts = Counter(row.text for row in set(rows))
    assert distinct_hash_counts == {"crowd": 400, None: 101, "few": 1, "lone" * 50: 1}
    assert Counter(hashed_df.coalesce(1).collect()) == Counter(rows)


def test_empty_input_has_zero_total_weight(spark):
    hashed_df, total_weight = with_sampling_hash(
        documents(spark, []), ["text"], F.lit(1), 100
    )
    assert (hashed_df.collect(), total_weight) == ([], 0)
