"""Test that corpus operators return the same rows when all executor state is lost after every checkpoint."""

from itertools import combinations

import pytest

from fitloom.llm import frames
from fitloom.llm.prefix_trie import build_prefix_trie, turns_to_steps, with_end_digests
from fitloom.llm.spelling import group_variants
from tests.llm import plain
from tests.test_cluster_behaviour import simulate_executor_loss


@pytest.fixture
def losses(spark, monkeypatch):
    """Simulate executor loss after each checkpoint and return a list that records the checkpointed DataFrames."""
    checkpointed_dfs = []
    original_checkpoint = frames.checkpoint

    def checkpoint_with_executor_loss(*args, **kwargs):
        checkpointed_dfs.append(original_checkpoint(*args, **kwargs))
        simulate_executor_loss(spark)
        return checkpointed_dfs[-1]

    monkeypatch.setattr(frames, "checkpoint", checkpoint_with_executor_loss)
    return checkpointed_dfs


def test_spelling_variants_tolerate_executor_loss(table, losses):
    counts = {
        "a" * length + suffix: 10**length for length in range(3, 7) for suffix in "abc"
    }
    variants_df = group_variants(
        table("word STRING, n BIGINT", counts.items()), max_group=4
    )
    assert (
        sorted(variants_df.collect())
        == plain.find_spelling_variants(counts, combinations(counts, 2))
        and len(losses) > 3
    )


def test_prefix_trie_tolerates_executor_loss(table, losses):
    # These conversations are synthetic test data.
    conversations = {
        conv_id: [("user", char) for char in chars]
        for conv_id, chars in enumerate(["abcde", "abcdf", "ab", "x"])
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    trie = build_prefix_trie(
        turns_to_steps(
            table("conv_id BIGINT, turn BIGINT, role STRING, text STRING", rows)
        ),
        band_height=3,
    )
    assert (
        sorted(with_end_digests(trie).collect()) == plain.trie_nodes(conversations)
        and len(losses) > 3
    )
