"""License scans by diagonal voting.

Every gram of a document is joined with the templates' grams. A hit at word ``p`` for a template's
word ``q`` votes for the diagonal ``p - q``: the place where that template would begin. A verbatim
copy puts all its votes on one diagonal, and each inserted or dropped word moves the rest to a
neighbouring one. Spans with enough votes are then compared with the template word by word.

Only built-in functions are used. Grams are joined where they are read; only votes are shuffled.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.columns import (
    evaluate_once,
    ngram_hashes,
    text_or_empty,
    extract_words,
)
from postflow.llm.license_templates import TEMPLATES, Template
from postflow.operators.skew import MAX_BROADCAST_ROWS
from postflow.workspace import staged, generate_unique_name

# A word is a run of ASCII letters, digits and characters outside ASCII. The separators are listed
# one by one: Java looks such a list up in a table, but tests every character against each range.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
LICENSE_WORD_PATTERN = f"[^{_SEPARATORS}]+"

NGRAM_WORDS = 3
MAX_DRIFT = 4

# The templates are broadcast, and a template's words are told apart by one character each.
MAX_CATALOG_WORDS = 500_000
MAX_TEMPLATE_WORDS = 50_000
_FIRST_SYMBOL = 0x1000


def _tokenize(text: Column | str) -> Column:
    lowered = F.translate(
        text_or_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return extract_words(lowered, LICENSE_WORD_PATTERN)


def _build_catalog(templates: Sequence[Template], k: int) -> Column:
    """The templates as a constant array of ``label, words, min_score``."""
    entries = [
        {
            "label": label,
            "words": re.findall(LICENSE_WORD_PATTERN, text.encode().lower().decode()),
            "min_score": min_score,
        }
        for label, text, min_score in templates
    ]
    lengths = [len(entry["words"]) for entry in entries]
    if sum(lengths) > MAX_CATALOG_WORDS or not all(
        k <= n <= MAX_TEMPLATE_WORDS for n in lengths
    ):
        raise ValueError(
            f"Templates need {k} to {MAX_TEMPLATE_WORDS} words each, {MAX_CATALOG_WORDS} at most."
        )
    schema = "array<struct<label: string, words: array<string>, min_score: double>>"
    return F.from_json(F.lit(json.dumps(entries)), schema)


def _document_key() -> Column:
    """Tells documents apart even where their ids are null or repeated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _count_diagonal_hits(docs: DataFrame, catalog: Column, k: int) -> DataFrame:
    """The ``votes`` of each document, template and diagonal, and its first and last hit."""
    index = (
        docs.sparkSession.range(1, numPartitions=1)
        .select(F.posexplode(catalog).alias("template", "entry"))
        .select(
            "template",
            "entry.min_score",
            F.size("entry.words").alias("length"),
            F.posexplode(ngram_hashes(F.col("entry.words"), k)).alias("offset", "hash"),
        )
    )
    hashed = docs.select(
        _document_key().alias("doc"), ngram_hashes(_tokenize("text"), k).alias("hashes")
    )
    # An inner explode would make the optimizer hash each text again to test for an empty array.
    grams = hashed.select("doc", F.posexplode_outer("hashes").alias("position", "hash"))
    return (
        grams.join(F.broadcast(index), "hash")
        .groupBy(
            "doc",
            "template",
            "length",
            "min_score",
            F.expr("position - offset AS diagonal"),
        )
        .agg(
            F.size(F.collect_set("offset")).alias("votes"),
            F.min("position").alias("first_hit"),
            F.max("position").alias("last_hit"),
        )
    )


def _candidate_spans(diagonals: DataFrame, k: int, max_drift: int) -> DataFrame:
    """Merge neighbouring diagonals into ``doc, span``. A verbatim copy stays a span of its own."""
    n_grams = F.col("length") - k + 1
    along = Window.partitionBy("doc", "template", "verbatim").orderBy("diagonal")
    drift = F.col("diagonal") - F.lag("diagonal").over(along)
    bands = (
        diagonals.withColumn("verbatim", F.col("votes") == n_grams)
        .filter("verbatim OR min_score < 1")
        .withColumn("begins", F.col("verbatim") | (drift > max_drift))
        .withColumn("band", F.count_if("begins").over(along))
        .groupBy("doc", "template", "verbatim", "band", "length", "min_score")
        .agg(
            F.sum("votes").alias("votes"),
            F.min(F.struct("first_hit", "diagonal"))["diagonal"].alias(
                "first_diagonal"
            ),
            F.max(F.struct("last_hit", "diagonal"))["diagonal"].alias("last_diagonal"),
        )
    )
    # An edited word spoils at most k grams, so a band with fewer votes cannot reach its score.
    edits = F.ceil((1 - F.col("min_score")) * F.col("length"))
    span = "struct(greatest(first_diagonal, 0) AS start, last_diagonal + length AS stop, template)"
    return bands.filter(F.col("votes") >= n_grams - k * edits).selectExpr(
        "doc", f"{span} AS span"
    )


def _edit_similarity(words: Column, wording: Column) -> Column:
    """One minus the edit distance in words, as a share of the wording's length."""

    def symbol(word: Column) -> Column:
        code = F.array_position(wording, word) + _FIRST_SYMBOL
        return F.decode(F.unhex(F.hex(code)), "UTF-16BE")

    found, wanted = (
        F.array_join(F.transform(side, symbol), "") for side in (words, wording)
    )
    return (F.size(wording) - F.levenshtein(found, wanted)) / F.size(wording)


def _verify_spans(spans: Column, words: Column, catalog: Column) -> Column:
    def scored(span: Column) -> Column:
        entry = catalog[span["template"]]
        start = span["start"]
        stop = F.greatest(F.least(span["stop"], F.size(words)), start)
        return F.struct(
            entry["label"].alias("label"),
            span["template"].alias("template"),
            start.cast("long").alias("first_word"),
            (stop - 1).cast("long").alias("last_word"),
            _edit_similarity(
                F.slice(words, start + 1, stop - start), entry["words"]
            ).alias("score"),
        )

    return F.filter(
        F.transform(spans, scored),
        lambda span: span["score"] >= catalog[span["template"]]["min_score"],
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    k: int = NGRAM_WORDS,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Add to rows of ``doc_id, text`` the ``licenses`` found anywhere in the text, in order.

    Each has a ``label``, the number of its ``template``, its ``first_word`` and ``last_word``
    counted from 0, and a ``score`` that is 1 for a verbatim copy. The case of A to Z and all
    punctuation are ignored. Diagonals up to ``max_drift`` words apart are merged.

    Every verbatim copy is reported, overlapping ones too. A null or empty text has an empty list.
    Each row is scanned on its own, even if it is repeated or its id is null.
    """
    catalog = _build_catalog(templates, k)
    candidates = staged(
        _candidate_spans(_count_diagonal_hits(docs, catalog, k), k, max_drift)
    )
    doc = generate_unique_name("doc")
    spans = generate_unique_name("spans")
    suspects = candidates.groupBy(F.col("doc").alias(doc)).agg(
        F.sort_array(F.collect_set("span")).alias(spans)
    )
    if candidates.count() <= MAX_BROADCAST_ROWS:
        suspects = F.broadcast(suspects)

    verified = evaluate_once(
        _tokenize("text"), lambda words: _verify_spans(F.col(spans), words, catalog)
    )
    licenses = F.when(F.isnotnull(spans), verified).otherwise(F.array())
    joined = docs.join(suspects, _document_key() == F.col(doc), "left")
    return joined.withColumn("licenses", licenses).drop(doc, spans)
