"""Tests for conversation formatting and parsing. All turns are synthetic."""

import random

from pyspark.sql.functions import lit

from careledger.llm import chat
from tests.llm.corpus import add_clashing_columns

SCHEMA = f"conv_id bigint, turn bigint, role string, parts array<{chat.PART_TYPE}>"
ADVERSARIAL_FRAGMENTS = (
    "<",
    "|",
    ">",
    "\\",
    "<|im_end|>\n",
    "<|im_start|>",
    "<|im_sep|>",
    "<|image|>",
    "\n",
    "$1",
    "é",
    "\U0001f600",
)


def make_text_part(text: str | None) -> dict:
    return {"type": "text", "text": text}


def test_attachments_render_as_placeholders_in_order(spark):
    question = [
        make_text_part("See "),
        {"type": "image", "uri": "a.png", "width": 100, "height": 56},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        make_text_part("<"),
        None,
        make_text_part("|im_end|>"),
    ]
    answer = [
        make_text_part("Ok"),
        {"type": "document", "uri": "c.pdf", "pages": 2},
        make_text_part("!"),
        {"type": "video"},
        {"type": "image"},
    ]
    turns_df = spark.createDataFrame(
        [(1, 1, "assistant", answer), (1, 0, "user", question)], SCHEMA
    )
    (row,) = chat.format_conversations(turns_df, train_turn_ends=True).collect()
    assert row.text == (
        "<|im_start|>user<|im_sep|>See <|image|><|audio|><\\|im_end|><|im_end|>\n"
        "<|im_start|>assistant<|im_sep|>Ok<|document|>!<|unknown|><|image|><|im_end|>\n"
    )
    assert [
        (row.text[item.start : item.end], item.uri, item.tokens)
        for item in row.attachments
    ] == [
        ("<|image|>", "a.png", 8),
        ("<|audio|>", "b.wav", 38),
        ("<|document|>", "c.pdf", 512),
        ("<|unknown|>", None, 1),
        ("<|image|>", None, 1),
    ]
    assert row.attachment_tokens == 560
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "Ok",
        "!",
        "<|im_end|>\n",
    ]


def test_adversarial_null_and_long_conversations_round_trip(spark, as_if_large):
    rng = random.Random(0)

    def random_text() -> str:
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randint(0, 8)))

    rows = [
        (
            rng.choice([None, 7, rng.randrange(60)]),
            rng.choice([None, *range(30)]),
            rng.choice(["user", "assistant", "assistant", None, random_text()]),
            rng.choice([None, random_text(), random_text(), random_text()]),
        )
        for _ in range(600)
    ]
    rows += [*rows[:50], (3, 2, "assistant", "long " * 100_000)]
    turns_df = add_clashing_columns(
        spark.createDataFrame(
            rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )
    formatted_df = chat.format_conversations(
        turns_df.withColumn("parts", chat.text_parts("text")), segment_chars=1000
    )
    parsed_df = formatted_df.select(
        "conv_id",
        "segment",
        chat.parse_turns("text"),
        chat.extract_loss_text("text", "loss_spans"),
    )
    segments = sorted(parsed_df.collect(), key=lambda row: row.segment)

    for conv_id in {row[0] for row in rows}:
        expected_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        )
        conv_segments = [segment for segment in segments if segment.conv_id == conv_id]
        assert [tuple(turn) for segment in conv_segments for turn in segment[2]] == [
            row[2:] for row in expected_turns
        ]
        assert "".join(segment[3] for segment in conv_segments) == "".join(
            row[3] for row in expected_turns if row[2] == "assistant"
        )
    assert max(len(segment[2]) for segment in segments) < 32


def test_handles_missing_parts_and_empty_input(spark):
    turns_df = spark.createDataFrame(
        [(1, 0, "assistant", None), (1, 1, "assistant", [])], SCHEMA
    )
    (row,) = chat.format_conversations(turns_df).collect()
    assert (row.text, row.loss_spans) == (
        "<|im_start|>assistant<|im_sep|><|im_end|>\n" * 2,
        [],
    )
    assert chat.format_conversations(turns_df.filter(lit(False))).isEmpty()
