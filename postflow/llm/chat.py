"""Chat templating: render turns of typed parts as a single training text with a loss mask.

::

    <s>[INST]What is this?
    [IMAGE_1][/INST][ANSWER]A heron.</s>

Uses only built-in Spark functions and shuffles the turns once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.columns import (
    evaluate_once,
    index_range,
    text_or_empty,
    extract_words,
)

PART_SCHEMA = (
    "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double,"
    " pages: int>"
)
ATTACHMENT_TYPES = ("image", "audio", "document")

# Chat template: the beginning-of-sequence token and each role's opening and closing delimiters.
BOS_TOKEN = "<s>"
TURN_DELIMITERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
# Turns with any other role are rendered as [ROLE]name[/ROLE]content[/TURN].
ROLE_OPEN = "[ROLE]"
ROLE_CLOSE = "[/ROLE]"
TURN_CLOSE = "[/TURN]"

# Entities that replace the first character of any control sequence found in the input text.
_ESCAPES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}

_OPENERS = {role: opener for role, (opener, _) in TURN_DELIMITERS.items()}
_CLOSERS = {role: closer for role, (_, closer) in TURN_DELIMITERS.items()}
_SPECIAL_TOKENS = (
    BOS_TOKEN,
    *_OPENERS.values(),
    *_CLOSERS.values(),
    ROLE_OPEN,
    ROLE_CLOSE,
    TURN_CLOSE,
)


def _regex_alternation(*strings: str) -> str:
    return "|".join(map(re.escape, strings))


_PLACEHOLDER = rf"\[(?:{_regex_alternation(*ATTACHMENT_TYPES).upper()})_[0-9]+\]"
_CONTROL = f"{_regex_alternation(*_SPECIAL_TOKENS, *_ESCAPES.values())}|{_PLACEHOLDER}"
_TURN = (
    f"(?s)(?:({_regex_alternation(*_OPENERS.values())})|{_regex_alternation(ROLE_OPEN)}(.*?){_regex_alternation(ROLE_CLOSE)})"
    f"(.*?)(?:{_regex_alternation(*_CLOSERS.values(), TURN_CLOSE)})"
)


def escape(text: Column) -> Column:
    """Escape special tokens, placeholders and escape entities, leaving other text unchanged."""
    for character, entity in _ESCAPES.items():
        text = F.regexp_replace(
            text, f"(?={re.escape(character)})(?={_CONTROL}).", entity
        )
    return text


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    for character, entity in reversed(_ESCAPES.items()):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def text_parts(text: Column) -> Column:
    """Wrap plain text in a single-element ``parts`` array."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART_SCHEMA))


@dataclass(frozen=True)
class PartVisitor:
    """Convert a part to a struct of its ``type``, ``text`` and token count (``n_tokens``).

    Each ``visit_`` method builds the expression for one type; override them for another model. Text
    token counts are estimates. An attachment of unknown size counts as one patch, second or
    page.
    """

    bytes_per_token: int = 4
    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the type. An unknown type is a document if it has a ``uri``, else text."""
        case_expr = F.when(part["type"] == "text", self.visit_text(part))
        for part_type in ATTACHMENT_TYPES:
            case_expr = case_expr.when(
                part["type"] == part_type, getattr(self, f"visit_{part_type}")(part)
            )
        case_expr = case_expr.when(part["uri"].isNotNull(), self.visit_document(part))
        return case_expr.otherwise(self.visit_text(part))

    def visit_text(self, part: Column) -> Column:
        text = escape(text_or_empty(part["text"]))
        return self.result("text", F.octet_length(text) / self.bytes_per_token, text)

    def visit_image(self, part: Column) -> Column:
        n_patches_x, n_patches_y = (
            F.ceil(_size_or_one(part[dim]) / self.patch_pixels)
            for dim in ("width", "height")
        )
        return self.result("image", n_patches_x * n_patches_y)

    def visit_audio(self, part: Column) -> Column:
        return self.result(
            "audio", _size_or_one(part["seconds"]) * self.tokens_per_second
        )

    def visit_document(self, part: Column) -> Column:
        return self.result(
            "document", _size_or_one(part["pages"]) * self.tokens_per_page
        )

    @staticmethod
    def result(part_type: str, n_tokens: Column, text: Column | None = None) -> Column:
        """Build a ``visit_`` method's result struct. A part without ``text`` gets a placeholder."""
        return F.struct(
            F.lit(part_type).alias("type"),
            F.lit(text).cast("string").alias("text"),
            F.ceil(n_tokens).alias("n_tokens"),
        )


def _size_or_one(size: Column) -> Column:
    return F.when((size > 0) & (size < 2**31), size).otherwise(1.0)


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    return F.try_element_at(
        F.map_from_arrays(F.lit([*mapping]), F.lit([*mapping.values()])), key
    )


def _explode_and_render_parts(turns: DataFrame, visitor: PartVisitor) -> DataFrame:
    """Return one row per part: ``content``, its ``start`` offset and rendered text (``written``)."""
    section_window = Window.partitionBy("conv_id", "section")
    turn_window = section_window.orderBy(F.asc_nulls_last("turn"), "role", "parts")
    running_window = section_window.orderBy("position", "index").rowsBetween(
        Window.unboundedPreceding, 0
    )
    parts = (
        turns.withColumn("position", F.row_number().over(turn_window))
        .select("*", F.posexplode("parts").alias("index", "part"))
        .withColumn("ends_turn", F.col("index") == F.size("parts") - 1)
        .withColumn("visited", visitor.visit(F.col("part")))
        .select("*", "visited.*", "part.uri")
        .drop("parts", "part", "visited")
    )

    role = F.col("role")
    attachment_number = F.count_if(F.isnull("text")).over(running_window)
    content = F.coalesce(
        "text", F.format_string("[%s_%d]", F.upper("type"), attachment_number)
    )
    custom_opener = F.concat(F.lit(ROLE_OPEN), escape(role), F.lit(ROLE_CLOSE))
    prefix = F.when(
        F.col("index") == 0, F.coalesce(_lookup(_OPENERS, role), custom_opener)
    ).otherwise("\n")
    suffix = F.when(
        F.col("ends_turn"), F.coalesce(_lookup(_CLOSERS, role), F.lit(TURN_CLOSE))
    )
    part_offset = F.sum(F.length("written")).over(running_window) - F.length("written")
    return (
        parts.withColumn("content", content)
        .withColumn("written", F.concat_ws("", prefix, "content", suffix))
        .withColumn("start", len(BOS_TOKEN) + part_offset + F.length(prefix))
    )


def _collect_ordered(value: Column, condition: Column) -> Column:
    """Collect ``value`` for the parts matching ``condition``, in conversation order."""
    collected = F.collect_list(
        F.when(condition, F.struct("position", "index", value.alias("value")))
    )
    return F.sort_array(collected)["value"]


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    turns_per_section: int | None = None,
) -> DataFrame:
    """Apply the chat template to ``conv_id, turn, role, parts`` rows. Parts follow ``PART_SCHEMA``.

    Returns one row per conversation with ``conv_id, section, n_turns``, the ``formatted`` text, the
    total ``n_tokens`` of its parts, and two arrays in order of appearance:

    - ``loss_spans``: ``start, length`` of each assistant text part, in code points (zero-based);
    - ``attachments``: ``placeholder, type, uri, turn, start, n_tokens``.

    Each conversation is one output row, so it must fit in a single task. For longer conversations,
    set ``turns_per_section``: each range of that many turn numbers gets its own row and task.

    Null turn numbers sort last, ties are broken by role and then content, and duplicate rows are
    kept as repeated turns. A null role, text, part or parts array is treated as empty. Rows with a
    null ``conv_id`` form one conversation. Other columns are ignored; empty input yields no rows.
    """
    section = (
        F.floor(F.col("turn") / turns_per_section) if turns_per_section else F.lit(0)
    )
    parts = F.when(F.size("parts") > 0, F.col("parts")).otherwise(text_parts(F.lit("")))
    normalized_turns = turns.select(
        "conv_id",
        section.cast("long").alias("section"),
        "turn",
        text_or_empty("role").alias("role"),
        parts.alias("parts"),
    )

    is_text = F.isnotnull("text")
    span = F.struct("start", F.length("content").alias("length"))
    attachment = F.struct(
        F.col("content").alias("placeholder"),
        "type",
        "uri",
        "turn",
        "start",
        "n_tokens",
    )
    return (
        _explode_and_render_parts(normalized_turns, visitor)
        .groupBy("conv_id", "section")
        .agg(
            F.count_if("ends_turn").alias("n_turns"),
            F.concat_ws(
                "", F.lit(BOS_TOKEN), _collect_ordered(F.col("written"), F.lit(True))
            ).alias("formatted"),
            F.sum("n_tokens").alias("n_tokens"),
            _collect_ordered(span, is_text & (F.col("role") == "assistant")).alias(
                "loss_spans"
            ),
            _collect_ordered(attachment, ~is_text).alias("attachments"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into ``role, text`` turns, leaving placeholders in place."""

    def parse_turn(turn: Column) -> Column:
        opener, custom_role, content = (
            F.regexp_extract(turn, _TURN, group) for group in (1, 2, 3)
        )
        builtin_role = _lookup(
            {opener: role for role, opener in _OPENERS.items()}, opener
        )
        role = F.coalesce(builtin_role, unescape(custom_role))
        return F.struct(role.alias("role"), unescape(content).alias("text"))

    return F.transform(extract_words(formatted, _TURN), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span, if any. Spans must be sorted by offset.

    Spark locates a code point by scanning from the start of the string. To avoid rescanning the
    full text per span, spans are extracted from chunks that each cover about sqrt(n) of the n spans.
    """

    def slice_text(text: Column, start: Column, length: Column) -> Column:
        return text.substr((start + 1).cast("int"), length.cast("int"))

    def extract_chunk_texts(spans: Column) -> Column:
        offset = spans[0]["start"]
        last_span = F.element_at(spans, -1)

        def slice_spans(chunk: Column) -> Column:
            return F.transform(
                spans,
                lambda span: unescape(
                    slice_text(chunk, span["start"] - offset, span["length"])
                ),
            )

        return evaluate_once(
            slice_text(
                formatted, offset, last_span["start"] + last_span["length"] - offset
            ),
            slice_spans,
        )

    n_spans = F.size(loss_spans)
    spans_per_chunk = F.sqrt(n_spans).cast("int") + 1
    span_chunks = F.transform(
        index_range(F.ceil(n_spans / spans_per_chunk).cast("int")),
        lambda i: F.slice(loss_spans, i * spans_per_chunk + 1, spans_per_chunk),
    )
    return F.flatten(F.transform(span_chunks, extract_chunk_texts))
