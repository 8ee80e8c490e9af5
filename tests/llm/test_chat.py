"""Tests for chat formatting. All turns and attachments are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, lit

from starloom.llm.chat import PART_FIELDS, PartVisitor, Template, format_conversations
from tests.llm.support import get_executed_plan, with_conflicting_columns

TEMPLATE = Template()
PART_SCHEMA = ", ".join(
    f"{name}: {data_type}" for name, data_type in PART_FIELDS.items()
)


def turns(spark, rows):
    schema = f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
    return with_conflicting_columns(spark.createDataFrame(rows, schema)).withColumn(
        "text", lit("mine")
    )


def make_text_parts(*texts: str | None) -> list[dict]:
    return [{"type": "text", "text": text} for text in texts]


def collect_conversations(formatted_df) -> dict:
    parsed_df = formatted_df.withColumns(
        {
            "turns": TEMPLATE.read_turns(col("formatted")),
            "loss": TEMPLATE.read_loss_text(col("formatted"), col("loss_spans")),
        }
    )
    return {row.conv_id: row for row in parsed_df.collect()}


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    image = {"type": "image", "uri": "cat.png", "width": 1025, "height": 512}
    audio = {"type": "audio", "uri": "purr.wav", "seconds": 2.5}
    document = {"type": "document", "uri": "vet.pdf"}
    turns_df = turns(
        spark,
        [
            (1, 1, "assistant", [*make_text_parts("Sí: "), document]),
            (1, 0, "user", [image, *make_text_parts(" & "), audio]),
        ],
    )
    (row,) = format_conversations(turns_df).collect()
    assert row.formatted == (
        "<|turn|>user<|says|><|image_1|> & <|audio_2|><|end|><|turn|>assistant<|says|>Sí: <|document_3|><|end|>"
    )
    assert [tuple(attachment) for attachment in row.attachments] == [
        (1, 20, "image", "cat.png", 768),
        (2, 34, "audio", "purr.wav", 75),
        (3, 81, "document", "vet.pdf", 1024),
    ]
    assert (row.n_turns, row.attachment_tokens) == (2, 1867)
    assert [row.formatted[span.start : span.stop] for span in row.loss_spans] == [
        "Sí: "
    ]

    class FixedImageTokensVisitor(PartVisitor):
        def visit_image(self, part):
            return lit(1)

    assert (
        format_conversations(turns_df, visitor=FixedImageTokensVisitor())
        .first()
        .attachment_tokens
        == 1100
    )


def test_escaping_prevents_marker_injection_and_round_trips(spark):
    rng = random.Random(1)
    fragments = (
        "< | <|end|> end|> </s> /s> [ [/INST] INST] & #60; &#38; \\ $1 \n 😀".split(" ")
    )

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 5)))

    rows = [
        (
            n // 4,
            n,
            rng.choice(["user", "assistant", generate_text()]),
            make_text_parts(generate_text(), generate_text(), generate_text()),
        )
        for n in range(1200)
    ]
    for conv_id, row in collect_conversations(
        format_conversations(turns(spark, rng.sample(rows, len(rows))))
    ).items():
        expected_turns = [
            (role, "".join(part["text"] for part in parts))
            for _, _, role, parts in rows[4 * conv_id :][:4]
        ]
        assert list(map(tuple, row.turns)) == expected_turns
        assert row.loss == "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        assert [row.formatted.count(marker) for marker in TEMPLATE.reserved] == [
            12,
            0,
            0,
            0,
            0,
        ]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", make_text_parts("last")),
        (1, 0, "user", make_text_parts("b")),
        (1, 0, "user", make_text_parts("a")),
        *[(1, 1, "assistant", make_text_parts("x", "y"))] * 2,
        (1, 2, None, make_text_parts(None)),
        (None, 0, "user", None),
        (None, 1, "assistant", []),
        (None, 2, "assistant", [None, {"type": "unheard of", "text": "kept"}]),
    ]
    conversations = collect_conversations(format_conversations(turns(spark, rows)))
    assert list(map("".join, conversations[1].turns)) == [
        "usera",
        "userb",
        "assistantxy",
        "assistantxy",
        "",
        "userlast",
    ]
    assert list(map("".join, conversations[None].turns)) == [
        "user",
        "assistant",
        "assistantkept",
    ]
    assert format_conversations(turns(spark, [])).count() == 0


def test_formats_long_conversation_with_and_without_segmentation(spark):
    turns_df = turns(
        spark,
        [(1, turn, "assistant", make_text_parts("é" * 300)) for turn in range(6000)],
    )
    assert (
        collect_conversations(format_conversations(turns_df))[1].loss == "é" * 1_800_000
    )
    segments = (
        format_conversations(turns_df, turns_per_segment=2500)
        .select("segment", "n_turns")
        .collect()
    )
    assert sorted(segments) == [(0, 2500), (1, 2500), (2, 1000)]


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = get_executed_plan(
        format_conversations(turns(spark, [(1, 0, "user", make_text_parts("hello"))]))
    )
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_markers_must_be_reserved():
    with pytest.raises(ValueError, match="forge"):
        Template(turn_close="###")
