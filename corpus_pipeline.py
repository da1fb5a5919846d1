"""Filter, deduplicate and pack a corpus of raw documents into training batches.

Each stage takes a Spark session, the previous stage's output and the corpus directory, which holds
the labelled documents used to train the two filters. Every stage except the last returns exactly
the ``documents`` columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.corpus import read_corpus
from postflow.llm.jaccard_join import drop_near_duplicates
from postflow.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from postflow.llm.packing import pack_batches, word_count
from postflow.llm.quality import score_quality, train_quality_model
from postflow.llm.substring_dedup import remove_repeated_passages
from postflow.workspace import staged, temporary_tables

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no single corpus language.

    A null ``lang`` is filled with the predicted language.
    """
    predictions = identify_languages(
        docs, train_language_model(read_corpus(spark, sf_dir))
    )
    unambiguous = predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & ~F.col("ambiguous")
    )
    return unambiguous.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        DOCUMENT_COLUMNS
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or classified as low quality."""
    model = train_quality_model(
        read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "labels")
    )
    return score_quality(docs, model).filter("kept").select(DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates (Jaccard similarity >= 0.8 on 5-word shingles), keeping the lowest ID.

    Duplicate rows are kept once. Rows with no ID or no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS), n=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 35 or more words, and drop documents emptied as a result.

    ``n_chars`` is recomputed. Documents whose text was already null or empty are kept.
    """
    deduplicated = remove_repeated_passages(docs.select(DOCUMENT_COLUMNS))
    retained = deduplicated.filter("n_removed = 0 OR n_removed < n_words")
    return retained.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a batch and slot to each word sequence. Documents with no words get no batch."""
    return pack_batches(docs, word_count())


STAGES = [
    ("language_id", keep_clear_languages),
    ("quality_rules", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages in order, materializing each stage's output as Parquet for the next to read.

    Returns the training batches. These reference the text produced by ``substring_dedup``, so pass
    ``output_dir`` to persist each stage's output in a subdirectory named after the stage.
    """
    docs = read_corpus(spark, sf_dir)
    with temporary_tables(spark) as materialize:
        for name, stage in STAGES:
            result = stage(spark, docs, sf_dir)
            if output_dir:
                result.write.parquet(f"{output_dir}/{name}")
                docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
            else:
                docs = materialize(result)
        return docs if output_dir else staged(docs)
