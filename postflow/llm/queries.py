"""Reports that apply an operator to a corpus. Each takes a SparkSession and a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.bpe import Vocabulary, encode_documents
from postflow.llm.columns import text_or_empty, extract_words
from postflow.llm.corpus import in_fold, read_corpus
from postflow.llm.jaccard_join import similarity_components
from postflow.llm.language_id import identify_languages, train_language_model
from postflow.llm.license_scan import LICENSE_WORD_PATTERN, scan_licenses
from postflow.llm.license_templates import BASE_PHRASES
from postflow.llm.packing import pack_batches, word_count
from postflow.llm.quality import REPORTED_COUNTS, score_quality, train_quality_model
from postflow.llm.substring_dedup import remove_repeated_passages
from postflow.llm.toxicity import learn_lexicon, score_toxicity

TOKENIZER_FILE = "byte_bpe_50k.json"


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.85."""
    return similarity_components(read_corpus(spark, data_dir), n=4, threshold=0.85)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 20% ``held_out`` from training for evaluation."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", in_fold(0, 5))
    predictions = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels, best match score and base phrase positions."""

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    matches = F.col("licenses")
    base_matches = F.filter(matches, lambda span: span["template"] < len(BASE_PHRASES))
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        F.regexp_count(text_or_empty(), F.lit(LICENSE_WORD_PATTERN))
        .cast("long")
        .alias("n_words"),
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with 25% ``held_out`` from training for evaluation."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(2, 4)
    lexicon = learn_lexicon(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "n_matches"
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document by passage deduplication and hash the rest."""
    retained_text = F.array_join(extract_words(text_or_empty()), " ")
    return remove_repeated_passages(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(retained_text, 256).alias("kept_sha256"),
    )


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every sequence in the corpus to a batch and slot, treating words as tokens."""
    return pack_batches(read_corpus(spark, data_dir), word_count())


def tokenizer_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Report each document's token count and hashes of its token ids and decoded text.

    The tokenizer defaults to ``TOKENIZER_FILE`` in the ``$TOKENIZER_DIR`` directory.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    encoded = encode_documents(
        read_corpus(spark, data_dir), Vocabulary.load(path), decode=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and whether it passes the fixed rules and quality model."""
    docs = read_corpus(spark, data_dir)
    model = train_quality_model(docs, read_corpus(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", *REPORTED_COUNTS, "base_failed", "kept", "quality_score"
    )
