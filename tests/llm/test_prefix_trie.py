"""Tests for the prefix trie. All conversations are synthetic."""

import random

import pytest
from pyspark.sql.functions import size, split

from fitloom.errors import InputError
from fitloom.llm import prefix_trie as trie_module
from fitloom.llm.prefix_trie import build_prefix_trie, turns_to_steps, with_end_digests
from tests.llm import plain

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
SAMPLE_MESSAGES = [
    ("user", "hi"),
    ("assistant", "hi"),
    ("user", ""),
    ("", "user"),
    ("user", "naïve 😀"),
    ("use", "rhi"),
]


def branching_conversations() -> dict[int, list]:
    """Generate conversations that each extend a prefix of an earlier one; a third are duplicates of the first."""
    rng = random.Random(0)
    conversations = [rng.choices(SAMPLE_MESSAGES, k=30)]
    for _ in range(60):
        parent = rng.choice(conversations)
        conversations.append(
            parent[: rng.randint(0, len(parent))]
            + rng.choices(SAMPLE_MESSAGES, k=rng.choice([0, 1, 3, 9]))
        )
    return dict(
        zip(
            rng.sample(range(-500, 500), 92),
            [*conversations, [], *[conversations[0]] * 30],
        )
    )


@pytest.mark.parametrize("band_height", [3, 64])
def test_nodes_match_reference_trie(table, many_partitions, monkeypatch, band_height):
    monkeypatch.setattr(trie_module, "TURNS_PER_WINDOW", 7)
    monkeypatch.setattr(trie_module, "ID_RANGE_BITS", 6)
    conversations = branching_conversations()
    rows = [
        (conv_id, 10 * index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    trie = build_prefix_trie(
        turns_to_steps(table(TURN_SCHEMA, rows).repartition(3)),
        table("conv_id BIGINT", zip(conversations)),
        band_height,
    )
    assert sorted(with_end_digests(trie).collect()) == plain.trie_nodes(conversations)


def test_nodes_are_not_replicated_across_bands(table):
    steps = turns_to_steps(
        table(TURN_SCHEMA, [(1, turn, "user", "again") for turn in range(200)])
    )
    sizes = trie_module._build_node_visits(steps, max_depth=200, height=8).select(
        "node.depth", size("above")
    )
    assert sorted(sizes.collect()) == [
        (depth, (depth - 1) % 8 + 1) for depth in range(1, 201)
    ]


def test_handles_nulls_ties_and_duplicate_rows(table, salted_joins):
    long_text = "é" * 200_000
    rows = [
        (1, 5, "user", long_text),
        *[(1, 5, "user", "a")] * 2,
        (1, None, None, None),
        (None, 0, "user", ""),
    ]
    expected = [("", ""), ("user", "a"), ("user", "a"), ("user", long_text)]
    rows += [(2, index, *turn) for index, turn in enumerate(expected)]
    steps = turns_to_steps(
        table(TURN_SCHEMA, rows).selectExpr(
            "*", "1 AS depth", "2 AS count", "3 AS n_tokens"
        )
    )
    trie = build_prefix_trie(steps, table("conv_id BIGINT", [(None,), (3,), (3,)]))
    assert sorted(with_end_digests(trie).collect()) == plain.trie_nodes(
        {1: expected, 2: expected, 3: []}
    )


def test_supports_custom_token_count_expression(table):
    turns = table(
        TURN_SCHEMA, [(conv_id, 0, "user", "three short words") for conv_id in range(3)]
    )
    nodes = build_prefix_trie(turns_to_steps(turns, size(split("text", " ")))).nodes
    assert [row.saved_tokens for row in nodes.collect()] == [6, 6]


def test_handles_empty_input_and_rejects_band_height_of_one(table):
    steps = turns_to_steps(table(TURN_SCHEMA, []))
    assert with_end_digests(build_prefix_trie(steps)).count() == 0
    with pytest.raises(InputError):
        build_prefix_trie(steps, band_height=1)
