"""End-to-end tests for the corpus reports and pipeline."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from postflow.llm import queries
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    collect_sorted_by_id,
    read_rows,
    sha256,
    remove_repeated_windows,
    split_words,
    write_corpus,
)


def compute_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.fixture(scope="module")
def sample(sample_dir):
    return read_rows(sample_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_components,
        queries.document_languages,
        queries.document_licenses,
        queries.document_toxicity,
        queries.repeated_passage_report,
        queries.training_batches,
        queries.tokenizer_round_trip,
        queries.document_quality,
        corpus_pipeline.run,
    ],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_near_duplicate_components_match_brute_force(spark, sample_dir, sample):
    rows = collect_sorted_by_id(queries.near_duplicate_components(spark, sample_dir))
    expected = brute_force_components([doc["text"] for doc in sample], 4, "0.85")
    assert [(row["n_shingles"], row["component_id"]) for row in rows] == expected


def test_repeated_passage_report_matches_brute_force(spark, sample_dir, sample):
    rows = collect_sorted_by_id(queries.repeated_passage_report(spark, sample_dir))
    expected = remove_repeated_windows([doc["text"] for doc in sample], 35)
    assert [
        (row["n_words"] - row["n_removed"], row["kept_sha256"]) for row in rows
    ] == [(len(words), sha256(" ".join(words))) for words in expected]


def test_predicts_held_out_languages_without_label_leakage(spark, tmp_path, sample):
    held_out = [compute_fold(doc["doc_id"], 5) == 0 for doc in sample]
    masked_docs = [
        doc | {"lang": "hidden"} if is_held_out else doc
        for doc, is_held_out in zip(sample, held_out)
    ]
    predictions = collect_sorted_by_id(
        queries.document_languages(spark, write_corpus(tmp_path, documents=masked_docs))
    )
    is_correct = np.array(
        [row["lang_pred"] == doc["lang"] for row, doc in zip(predictions, sample)]
    )
    assert [row["held_out"] for row in predictions] == held_out
    assert is_correct[held_out].mean() > 0.98


def test_predicts_held_out_toxicity_without_label_leakage(
    spark, tmp_path, large_sample_dir
):
    labels = read_rows(large_sample_dir, "labels")
    held_out_labels = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if compute_fold(row["doc_id"], 4) == 2
    }
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out_labels)}
        for row in labels
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=read_rows(large_sample_dir), labels=flipped_labels
    )
    predictions = {
        row.doc_id: row
        for row in queries.document_toxicity(spark, corpus_dir).collect()
    }
    confusion_matrix = Counter(
        (toxic, predictions[doc_id].predicted)
        for doc_id, toxic in held_out_labels.items()
    )
    assert all(predictions[doc_id].held_out for doc_id in held_out_labels)
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 9 * confusion_matrix[0, 1]
    )


def test_held_out_quality_predictions_match_labels(spark, tmp_path, sample_dir, sample):
    labels = read_rows(sample_dir, "labels")
    corpus_dir = write_corpus(tmp_path, documents=sample, labels=labels[100:])
    predictions = collect_sorted_by_id(queries.document_quality(spark, corpus_dir))
    labelled_predictions = [
        (predictions[row["doc_id"]], row["quality"]) for row in labels[:100]
    ]
    assert (
        np.mean(
            [
                row["kept"] == label
                for row, label in labelled_predictions
                if not row["base_failed"]
            ]
        )
        > 0.97
    )


def test_each_stage_transforms_previous_stage_output(
    spark, tmp_path, sample_dir, sample
):
    batches = corpus_pipeline.run(spark, sample_dir, str(tmp_path)).collect()
    filtered_docs, quality_docs, deduped_docs, trimmed_docs = (
        pq.read_table(tmp_path / name).sort_by("doc_id").to_pylist()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(
        doc == sample[doc["doc_id"]]
        for doc in filtered_docs + quality_docs + deduped_docs
    )
    assert 0.99 * len(sample) < len(filtered_docs) and 0.7 * len(sample) < len(
        quality_docs
    ) < 0.9 * len(sample)

    components = brute_force_components([doc["text"] for doc in quality_docs], 5, "0.8")
    assert deduped_docs == [
        doc for i, doc in enumerate(quality_docs) if components[i][1] == i
    ]
    retained_words = remove_repeated_windows([doc["text"] for doc in deduped_docs], 35)
    expected = {
        doc["doc_id"]: words
        for doc, words in zip(deduped_docs, retained_words)
        if words
    }
    assert {doc["doc_id"]: split_words(doc["text"]) for doc in trimmed_docs} == expected
    assert all(
        [*doc] == [*sample[0]] and doc["n_chars"] == len(doc["text"])
        for doc in trimmed_docs
    )
    assert sum(row.n_tokens for row in batches) == sum(map(len, expected.values()))


@pytest.mark.parametrize(("number", "n_rows"), [(0, 3), (1, 3), (2, 5), (3, 4), (4, 6)])
def test_each_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, sample_dir, sample, number, n_rows
):
    quality_docs = [
        sample[row["doc_id"]]
        for row in read_rows(sample_dir, "labels")
        if row["quality"]
    ]
    first_text, second_text, *_ = (
        doc["text"] for doc in quality_docs if 1000 < doc["n_chars"] < 3000
    )
    colliding_columns = dict.fromkeys(
        ["score", "kept", "component_id", "n_words", "bucket"], "x"
    )
    texts = [*EDGE_CASE_TEXTS[:3], first_text, first_text, second_text]
    docs = documents(spark, texts, [1, 2, 3, 4, 4, None], **colliding_columns)
    docs = docs.selectExpr(
        "*", "string(NULL) lang", "string(NULL) source", "bigint(NULL) n_chars"
    )
    assert (
        len(corpus_pipeline.STAGES[number][1](spark, docs, sample_dir).collect())
        == n_rows
    )
