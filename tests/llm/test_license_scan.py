"""Tests for license scanning. The text surrounding the notices is synthetic."""

import random
import re

import pytest

from postflow.llm.license_scan import scan_licenses
from postflow.llm.license_templates import BASE_PHRASES, NOTICES, Template
from postflow.llm.queries import document_licenses
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    lower_ascii,
    get_executed_plan,
    generate_text,
    read_rows,
    write_corpus,
)


def tokenize_license_text(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def test_base_phrase_matches_agree_with_brute_force_search(spark, tmp_path, sample_dir):
    rng = random.Random(0)
    fragments = [
        "CC BY-NC",
        "cc by",
        "nc",
        "Under the",
        "MIT_License",
        "apache license",
        "version 2",
    ]
    texts = [" ".join(rng.choices([*fragments, "2é", "MİT"], k=12)) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc by nc " * 2000,
        *(row["text"] for row in read_rows(sample_dir)),
    ]
    docs = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    corpus_dir = write_corpus(tmp_path, documents=docs)

    phrases = [
        (phrase.label, tokenize_license_text(phrase.text)) for phrase in BASE_PHRASES
    ]
    for text, row in zip(
        texts, collect_sorted_by_id(document_licenses(spark, corpus_dir)), strict=True
    ):
        words = tokenize_license_text(text)
        matches = [
            (offset, label)
            for offset in range(len(words))
            for label, phrase in phrases
            if words[offset : offset + len(phrase)] == phrase
        ]
        labels = sorted({label for _, label in matches})
        offset_bounds = (matches[0][0], matches[-1][0]) if matches else (None, None)
        assert list(row.values())[1:6] == [
            len(words),
            len(matches),
            *offset_bounds,
            ",".join(labels),
        ]
        assert set(labels) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_matches_edited_notice_as_one_span_and_ignores_reordered_notice(spark):
    notice = tokenize_license_text(NOTICES[0].text)
    edited = [
        *notice[:5],
        "kindly",
        "so",
        *notice[5:12],
        *notice[13:20],
        "data",
        *notice[21:],
    ]
    reordered = [*notice[20:], *notice[10:20], *notice[:10]]
    texts = [
        f"{generate_text(1, 100)} {' '.join(words)} {generate_text(2, 50)}"
        for words in (edited, reordered)
    ]
    texts.append(" ".join(notice[3:]))
    spans_per_doc = [
        row["licenses"]
        for row in collect_sorted_by_id(scan_licenses(documents(spark, texts)))
    ]
    n = len(notice)
    assert [[list(span.values()) for span in spans] for spans in spans_per_doc] == [
        [["mit", 3, 100, 100 + n, (n - 4) / n]],
        [],
        [["mit", 3, 0, n - 4, (n - 3) / n]],
    ]


def test_scans_rows_independently_with_duplicate_or_null_ids(spark):
    texts = [
        "CC BY-SA",
        "CC BY-SA",
        "under the mit",
        "x the mit license",
        "All rights reserved",
    ]
    scanned_df = scan_licenses(
        documents(spark, texts, [1, 1, 2, 2, None], licenses=0, doc=1, span=2)
    )
    rows = collect_sorted_by_id(scanned_df)
    labels = [[span["label"] for span in row["licenses"]] for row in rows]
    assert labels == [["cc-by-sa"], ["cc-by-sa"], [], [], ["all-rights-reserved"]]
    assert rows[0]["span"] == 2 and "Python" not in get_executed_plan(scanned_df)


def test_splits_words_only_on_non_alphanumeric_ascii(spark, tmp_path):
    texts = [
        f"CC{chr(code)}BY{chr(code)}NC"
        for code in (*range(300), 0x2014, 0x3000, 0x1F33F)
    ]
    texts += EDGE_CASE_TEXTS
    docs = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    docs += [docs[-1], {"doc_id": None, "text": "CC BY-NC"}]
    rows = collect_sorted_by_id(
        document_licenses(spark, write_corpus(tmp_path, documents=docs))
    )
    expected = [tokenize_license_text(doc["text"]) for doc in docs]
    assert [(row["n_words"], row["n_base"]) for row in rows] == [
        (len(words), int(words == ["cc", "by", "nc"])) for words in expected
    ]


def test_word_regex_has_no_character_ranges(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, documents=[{"doc_id": 1, "text": "CC BY-NC"}])
    char_classes = re.findall(
        r"\[\^([^]]+)]\+", get_executed_plan(document_licenses(spark, corpus_dir))
    )
    assert char_classes and not any("-" in char_class for char_class in char_classes)


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="Templates need"):
        scan_licenses(documents(spark, []), [Template("short", "two words")])
