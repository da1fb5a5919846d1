"""Read corpus tables and sample labelled examples for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.columns import text_or_empty
from postflow.operators.skew import MAX_BROADCAST_ROWS
from postflow.sources.dataset import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

MAX_EXAMPLES = 20_000


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a full corpus table with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` rows of ``doc_id, label`` and return distinct ``text, label``.

    Sampling uses a hash of the id, so it does not depend on partitioning. It runs before the join
    so that only sampled texts are shuffled. Rows with a null id or label are dropped.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "label").limit(
        max_examples
    )
    if max_examples <= MAX_BROADCAST_ROWS:
        sampled_labels = F.broadcast(sampled_labels)
    examples = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    return examples.select(text_or_empty().alias("text"), "label").distinct()
