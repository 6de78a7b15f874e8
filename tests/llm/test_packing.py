import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fitloom.errors import InputError
from fitloom.llm import packing
from fitloom.llm.packing import (
    TierConfig,
    attention_cost,
    pack_documents,
    explode_pieces,
)
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_zipf_words, rows_of

SMALL_TIERS = TierConfig(sizes=(4, 16, 64), step_tokens=256, replicas=2)


@given(st.lists(st.integers(1, 20) | st.integers(1, 300), max_size=60))
def test_every_token_is_packed_once_and_at_most_one_window_needs_padding(lengths):
    windows = [
        (tier, window) for tier, step in SMALL_TIERS.steps(lengths) for window in step
    ]
    tokens = [
        (p.document, p.start + k)
        for _, window in windows
        for p in window
        for k in range(p.length)
    ]
    assert sorted(tokens) == [
        (doc_index, k)
        for doc_index, length in enumerate(lengths)
        for k in range(length)
    ]
    padding = [tier - sum(piece.length for piece in window) for tier, window in windows]
    assert min(padding, default=0) >= 0 and np.count_nonzero(padding) <= 1


def test_split_remainder_is_preserved_in_shortest_tier():
    windows = [window for _, step in SMALL_TIERS.steps([2, 3]) for window in step]
    assert windows == [[(3, 1, 0), (1, 0, 0)], [(1, 0, 1)]]


def test_documents_are_tiered_by_length_unless_they_fill_a_longer_window():
    steps = SMALL_TIERS.steps([50, 14, 16, 8, 8, 4, 3, 1])
    assert [
        (tier, [[piece.length for piece in window] for window in step])
        for tier, step in steps
    ] == [
        (64, [[50, 14]]),
        (16, [[16], [8, 8]]),
        (4, [[4], [3, 1]]),
    ]


def test_attention_cost_is_balanced_across_replicas():
    tiers, rng = TierConfig(), random.Random(0)
    total_max_load = total_mean_load = 0
    for _, step in tiers.steps(
        [1 + int(rng.lognormvariate(6, 1)) for _ in range(3000)]
    ):
        loads = np.bincount(
            [tiers.replica(n) for n in range(len(step))],
            list(map(attention_cost, step)),
            8,
        )
        total_max_load = total_max_load + loads.max()
        total_mean_load = total_mean_load + loads.mean()
    assert total_max_load < 1.06 * total_mean_load


def test_packed_sequences_preserve_token_ids(documents):
    rng = random.Random(1)
    rows = [
        *rows_of(
            [" ".join(generate_zipf_words(rng, rng.randint(1, 40))) for _ in range(200)]
            + EDGE_CASE_TEXTS
        ),
        (None, "no id", None),
    ]
    sequences = pack_documents(
        documents(rows).selectExpr("*", "1 AS ids"), 1, SMALL_TIERS, group_bytes=4000
    ).cache()
    tokens_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for piece in explode_pieces(sequences).orderBy("start").collect():
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    assert tokens_by_doc == {
        doc_id: plain.token_ids(text, 1) for doc_id, text, _ in rows
    }
    assert len(spans_by_sequence) == sequences.count()
    for sequence in sequences.collect():
        offsets, lengths = zip(*sorted(spans_by_sequence[sequence.sequence_id]))
        assert [*offsets, len(sequence.ids) // 4] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= sequence.tier
    assert (
        sequences.select("step_id", "tier").distinct().count()
        == sequences.select("step_id").distinct().count()
    )


def test_packing_is_independent_of_partitioning_with_at_most_one_partial_step_per_tier(
    documents, monkeypatch
):
    monkeypatch.setattr(packing, "GROUPS_MERGED", 4)
    rng = random.Random(2)
    rows = rows_of(
        " ".join(generate_zipf_words(rng, rng.choice([1, 5, 40]))) for _ in range(300)
    )
    rows += rows[:40] + rows[:1] * 100
    input_dfs = documents(rows), documents(rows[::-1]).repartition(7)
    first, second = (
        sorted(pack_documents(docs, 1, SMALL_TIERS, group_bytes=5000).collect())
        for docs in input_dfs
    )
    assert first == second
    window_counts = Counter((sequence.tier, sequence.step_id) for sequence in first)
    partial_steps = Counter(
        tier
        for (tier, _), n_windows in window_counts.items()
        if n_windows * tier < SMALL_TIERS.step_tokens
    )
    assert (
        max(partial_steps.values()) == 1
        and sum(len(sequence.ids) < 4 * sequence.tier for sequence in first) <= 1
    )
    packed_copies = [
        (piece.doc_id, piece.copy)
        for sequence in first
        for piece in sequence.pieces
        if piece.start == 0
    ]
    row_counts = Counter(doc_id for doc_id, *_ in rows)
    assert sorted(packed_copies) == [
        (doc_id, copy) for doc_id, n in row_counts.items() for copy in range(n)
    ]


def test_handles_duplicate_rows_and_empty_input(documents):
    pieces = (
        explode_pieces(pack_documents(documents([(1, None, None)] * 3), 1))
        .coalesce(1)
        .collect()
    )
    assert (
        len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces) == 3
    )
    assert pack_documents(documents([]), 1).count() == 0


def test_rejects_unsorted_tier_sizes():
    with pytest.raises(InputError):
        TierConfig(sizes=(512, 128))
