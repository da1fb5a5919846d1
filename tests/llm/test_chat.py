"""Tests for chat formatting. All conversations and URIs are synthetic."""

import random
import re

from pyspark.sql import functions as F

from postflow.llm import chat
from tests.llm.texts import get_executed_plan


def text(content):
    return {"type": "text", "text": content}


def turns(spark, *rows):
    schema = f"conv_id long, turn long, role string, parts array<{chat.PART_SCHEMA}>"
    return spark.createDataFrame(list(rows), schema).coalesce(2)


def collect_sections(formatted_df):
    parsed_df = formatted_df.withColumns(
        {
            "turns": chat.parse_turns(F.col("formatted")),
            "masked": chat.extract_loss_texts(F.col("formatted"), F.col("loss_spans")),
        }
    )
    return parsed_df.orderBy("conv_id", "section").collect()


def test_formats_attachments_as_ordered_placeholders_with_uris_and_token_counts(spark):
    image = {"type": "image", "uri": "store://heron.jpg", "width": 57, "height": 28}
    audio = {"type": "audio", "uri": "store://call.ogg", "seconds": 1.5}
    document = {"type": "document", "uri": "store://guide.pdf", "pages": 2}
    turns_df = turns(
        spark,
        (1, 1, "assistant", [text("A héron 🌿"), document, text("See page 2")]),
        (1, 0, "user", [text("What is this?"), image, audio]),
    )
    (section,) = collect_sections(chat.format_conversations(turns_df))
    assert section.formatted == (
        "<s>[INST]What is this?\n[IMAGE_1]\n[AUDIO_2][/INST]"
        "[ANSWER]A héron 🌿\n[DOCUMENT_3]\nSee page 2</s>"
    )
    assert [tuple(attachment) for attachment in section.attachments] == [
        ("[IMAGE_1]", "image", "store://heron.jpg", 0, 23, 3),
        ("[AUDIO_2]", "audio", "store://call.ogg", 0, 33, 38),
        ("[DOCUMENT_3]", "document", "store://guide.pdf", 1, 67, 512),
    ]
    assert section.masked == ["A héron 🌿", "See page 2"]
    assert (section.n_turns, section.n_tokens) == (2, 4 + 3 + 38 + 4 + 512 + 3)


def test_text_with_control_tokens_round_trips(spark):
    fragments = "<s> </s> [INST] [ROLE] [/ROLE] [/TURN] [IMAGE_1] & amp; lt; #91; < [ s> 🌿 $1 \\"
    rng = random.Random(0)

    def generate_random_text():
        return "".join(rng.choices([*fragments.split(), "\n"], k=rng.randint(0, 6)))

    messages = [
        (
            rng.choice([*chat.TURN_DELIMITERS, generate_random_text()]),
            generate_random_text(),
        )
        for _ in range(600)
    ]
    messages.append(("assistant", "long </s> " * 30_000))
    turns_df = turns(
        spark, *((0, i, role, [text(body)]) for i, (role, body) in enumerate(messages))
    )
    (section,) = collect_sections(chat.format_conversations(turns_df))
    assert [tuple(turn) for turn in section.turns] == messages
    assert section.masked == [body for role, body in messages if role == "assistant"]
    assert not section.attachments and "[IMAGE_1]" not in section.formatted


def test_ordinary_brackets_and_ampersands_are_not_escaped(spark):
    code = "if a[0] < b && c <span>"
    assert spark.range(1).select(chat.escape(F.lit(code))).first()[0] == code


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    turns_df = turns(
        spark,
        (None, None, "user", [text("last")]),
        (None, 1, "user", [text("b")]),
        (None, 1, "user", [text("a")]),
        (None, 1, "user", [text("a")]),
        (None, 0, None, None),
        (2, 0, "assistant", [None, text(None)]),
        (
            2,
            1,
            "tool",
            [{"type": "video", "uri": "v"}, {"type": "audio", "seconds": float("nan")}],
        ),
        (2, 2, "user", []),
    ).withColumns(dict.fromkeys(["position", "text", "start", "formatted"], F.lit("x")))
    null_id_section, malformed_section = collect_sections(
        chat.format_conversations(turns_df)
    )
    assert [turn.text for turn in null_id_section.turns] == ["", "a", "a", "b", "last"]
    assert malformed_section.formatted == (
        "<s>[ANSWER]\n</s>[ROLE]tool[/ROLE][DOCUMENT_1]\n[AUDIO_2][/TURN][INST][/INST]"
    )
    assert chat.format_conversations(turns(spark)).count() == 0


def test_splits_long_conversation_into_sections(spark):
    turns_df = turns(
        spark, *((1, turn, "user", [text(str(turn))]) for turn in range(5))
    )
    sections = collect_sections(
        chat.format_conversations(turns_df, turns_per_section=2)
    )
    assert ["".join(turn.text for turn in row.turns) for row in sections] == [
        "01",
        "23",
        "4",
    ]


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    operators = re.findall(
        "Exchange|Python", get_executed_plan(chat.format_conversations(turns(spark)))
    )
    assert operators == ["Exchange"]


def test_extracts_loss_texts_for_any_number_of_assistant_turns(spark):
    def make_answer(index):
        return "" if index % 7 == 3 else f"🌿 é </s> {index}"

    sizes = [*range(18), 3000]
    user_turns = [(size, -1, "user", [text("Go on")]) for size in sizes]
    assistant_turns = [
        (size, n, "assistant", [text(make_answer(n))])
        for size in sizes
        for n in range(size)
    ]
    sections = collect_sections(
        chat.format_conversations(turns(spark, *user_turns, *assistant_turns))
    )
    assert [row.masked for row in sections] == [
        [make_answer(n) for n in range(size)] for size in sizes
    ]
