"""Tests for chat templating and loss masking. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.chat import ChatTemplate, build_chat_examples, extract_target_text
from tallyhouse.llm.inputs import CONVERSATIONS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    generate_text,
    records,
    table,
)


def conversations(spark, rows):
    extra_columns = (
        F.lit(1).alias(name) for name in ("end", "body", "n_turns", "cuts", "is_last")
    )
    return table(spark, rows, CONVERSATIONS.schema).select("*", *extra_columns)


def round_trip_conversations(spark, rows, template=ChatTemplate()) -> list[tuple]:
    examples_df = build_chat_examples(conversations(spark, rows), template)
    assert_no_python_udfs(examples_df)
    parsed_df = examples_df.select(
        "*",
        template.parse("text").alias("turns"),
        extract_target_text(template).alias("learned"),
    )
    return [
        (
            row["conv_id"],
            [tuple(turn.values()) for turn in row["turns"]],
            row["learned"],
            row["trainable"],
        )
        for row in records(parsed_df.drop("text").sort("conv_id", "n_turns"))
    ]


def test_builds_one_example_per_reply_with_loss_on_that_reply_only(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi 🫶"),
        ("assistant", "Hello"),
        ("user", "Bye"),
        ("assistant", "Ciao"),
    ]
    rows = [(1, 10 * i, *turn) for i, turn in enumerate(turns)][::-1]
    assert round_trip_conversations(spark, rows) == [
        (1, turns[:3], "Hello", True),
        (1, turns, "Ciao", True),
    ]
    first = records(
        build_chat_examples(conversations(spark, rows), learn_closer=True).sort(
            "n_turns"
        )
    )[0]
    context = "<turn>system<says>Be brief.</turn>\n<turn>user<says>Hi 🫶</turn>\n<turn>assistant<says>"
    assert first["text"] == f"{context}Hello</turn>\n" and not first["is_last"]
    assert (first["loss_start"], first["loss_end"]) == (
        len(context),
        len(first["text"]) - 1,
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("$start|", "$(text)", "$end|")]
)
def test_escaping_prevents_turn_injection_in_long_conversation(spark, template):
    delimiters = (template.opener, template.separator, template.closer)
    fragments = (
        *delimiters,
        *(delimiter[1:] for delimiter in delimiters),
        template.opener[0],
        "\\",
        "\\",
        "\n",
        "$1",
        "a",
    )
    rng = random.Random(0)
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(600)
    ]
    turns = [
        ("assistant" if i % 2 else fuzz_texts[-i], text)
        for i, text in enumerate(fuzz_texts[:300])
    ]
    expected = [
        (1, turns[: i + 1], text, True)
        for i, (role, text) in enumerate(turns)
        if role == "assistant"
    ]
    assert (
        round_trip_conversations(
            spark, [(1, i, *turn) for i, turn in enumerate(turns)], template
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 100_000)
    rows = [
        (None, 0, "assistant", long_text),
        *[(1, 0, "assistant", "again")] * 2,
        (1, None, None, None),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        *((3 + i, 0, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    duplicate_turn = ("assistant", "again")
    assert round_trip_conversations(spark, rows) == [
        (None, [("assistant", long_text)], long_text, True),
        (1, [duplicate_turn], "again", True),
        (1, [duplicate_turn, duplicate_turn], "again", True),
        (1, [duplicate_turn, duplicate_turn, ("", "")], "", False),
        (2, [("user", "a"), ("user", "b")], "", False),
        *(
            (3 + i, [("assistant", text or "")], text or "", True)
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ),
    ]


def test_handles_empty_table_and_rejects_unescapable_template(spark):
    assert round_trip_conversations(spark, []) == []
    with pytest.raises(ValueError, match="first character"):
        ChatTemplate(opener="### ")
