"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col

from fitloom.errors import InputError
from fitloom.llm.chat import (
    END_MARK,
    ESCAPE,
    ROLE_MARK,
    TEXT_MARK,
    ChatTemplate,
    conversation_digests,
    format_conversations,
)

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
ADVERSARIAL_FRAGMENTS = [
    ROLE_MARK,
    TEXT_MARK,
    END_MARK,
    ESCAPE,
    "A",
    "B",
    "<|",
    "end|>",
    "</s>",
    "[INST]",
    "<",
    "s>",
    "\n",
    "😀",
    " ",
]


def parse_formatted_chats(
    formatted_df, template: ChatTemplate = ChatTemplate()
) -> list:
    text = col("formatted")
    turns = template.read_turns(text, col("open_role"))
    parsed_cols = {
        "turns": turns,
        "learned": template.read_learned(text, col("loss_spans")),
    }
    return formatted_df.withColumns(parsed_cols).orderBy("conv_id", "part").collect()


def test_consecutive_turns_with_same_role_share_a_block(table):
    turns_df = table(
        TURN_SCHEMA,
        [(1, 2, "assistant", "Yes."), (1, 0, "user", "Hi"), (1, 1, "user", "There?")],
    )
    (row,) = format_conversations(turns_df).collect()
    assert (
        row.formatted
        == "<|role|>user<|text|>Hi<|text|>There?<|end|><|role|>assistant<|text|>Yes.<|end|>"
    )
    assert row.loss_spans == [(row.formatted.index("Yes."), 4)]
    template = ChatTemplate(learn_end=True)
    assert (
        parse_formatted_chats(format_conversations(turns_df, template), template)[
            0
        ].learned
        == "Yes.<|end|>"
    )


@pytest.mark.parametrize("max_turns", [1024, 4])
def test_adversarial_texts_round_trip(table, many_partitions, max_turns):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "", f"x{TEXT_MARK}"]
    conversations = {
        conv_id: [
            (
                rng.choice(roles),
                "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randint(0, 8))),
            )
            for _ in range(n_turns)
        ]
        for conv_id, n_turns in enumerate([*range(1, 12)] * 5 + [200])
    }
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    parts = parse_formatted_chats(
        format_conversations(
            table(TURN_SCHEMA, rows).repartition(3), max_turns=max_turns
        )
    )
    assert all(
        len(part.turns) <= max_turns and "</s>" not in part.formatted for part in parts
    )
    for conv_id, turns in conversations.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert [(part.part, part.n_parts) for part in conv_parts] == [
            (i, len(conv_parts)) for i in range(len(conv_parts))
        ]
        assert [turn for part in conv_parts for turn in part.turns] == turns
        assert "".join(part.learned for part in conv_parts) == "".join(
            text for role, text in turns if role == "assistant"
        )


@pytest.mark.parametrize("max_turns", [1, 3])
def test_concatenated_parts_match_unsplit_conversation(table, max_turns):
    roles = (
        ["user"] * 7
        + ["assistant"] * 2
        + ["user", "assistant", "assistant", "assistant", "assistant"]
    )
    turns_df = table(
        TURN_SCHEMA, [(1, i, role, f"t{i}") for i, role in enumerate(roles)]
    )
    template = ChatTemplate(learn_end=True)
    unsplit_df, parts_df = (
        format_conversations(turns_df, template, size) for size in (1024, max_turns)
    )
    assert (
        "".join(part.formatted for part in parts_df.orderBy("part").collect())
        == unsplit_df.first().formatted
    )
    assert (
        conversation_digests(parts_df, template).collect()
        == conversation_digests(unsplit_df, template).collect()
    )


def test_digests_cover_turns_and_loss_span_text(table):
    formatted_df = format_conversations(
        table(TURN_SCHEMA, [(1, 0, "user", "</s>"), (1, 1, "assistant", "né")])
    )
    digests = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in ("user\n</s>\nassistant\nné\n", "né")
    )
    assert conversation_digests(formatted_df).first()[:5] == (
        1,
        2,
        next(digests),
        2,
        next(digests),
    )


def test_handles_nulls_ties_and_duplicate_rows(table):
    long_text = "é" * 200_000
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", long_text),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    turns_df = table(TURN_SCHEMA, [*rows, (None, -1, None, None)]).selectExpr(
        "*", "1 AS part", "2 AS turns"
    )
    (row,) = parse_formatted_chats(format_conversations(turns_df))
    assert row.turns == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", long_text),
        ("user", "last"),
    ]
    assert (
        row.learned == "" and format_conversations(table(TURN_SCHEMA, [])).count() == 0
    )


def test_query_plan_has_no_python_udfs(table, capsys):
    format_conversations(
        table(TURN_SCHEMA, [(1, 0, "user", "a"), (1, 1, "user", "b")]), max_turns=1
    ).explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))


def test_rejects_reserved_strings_that_break_escaping():
    with pytest.raises(InputError):
        ChatTemplate(reserved=("Assistant:",))
