import random
from collections import Counter

import numpy as np
import pytest

from fitloom.llm.similarity.crowds import find_tile_candidates
from fitloom.llm.similarity.join import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from fitloom.llm.similarity.prefixes import (
    JoinPlan,
    build_adaptive_prefixes,
    find_candidate_pairs,
    choose_matches,
)
from fitloom.llm.similarity.sets import Similarity, shingle_sets
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_zipf_words,
    rows_of,
)

# Low limits force hot-key groups that span multiple blocks.
SMALL_JOIN_PLAN = JoinPlan(max_postings=6, block_sets=16)


@pytest.fixture(scope="module")
def rows():
    """Generate small and large near-duplicate groups, a long edit chain, and small-vocabulary texts that overlap by chance."""
    rng, texts = random.Random(0), []
    for n_copies in (2, 2, 3, 3, 4, 5, 6, 12, 150):
        base = generate_zipf_words(rng, rng.randint(40, 120))
        texts += [
            apply_random_edits(rng, base, rng.randint(1, 6)) for _ in range(n_copies)
        ]
    texts += [texts[0]] * 20 + [generate_zipf_words(rng, 100)]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    texts += [
        generate_zipf_words(rng, rng.randint(1, 40), n_distinct=3) for _ in range(100)
    ] + [generate_zipf_words(rng, 60) for _ in range(30)]
    rng.shuffle(texts)
    return rows_of(
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS
        + ["ONE", None, "two  WORDS"]
    )


@pytest.mark.parametrize(
    ("width", "threshold", "plan"),
    [(3, "0.9", SMALL_JOIN_PLAN), (5, "0.8", JoinPlan(waves=1))],
)
def test_groups_match_brute_force(documents, rows, width, threshold, plan):
    texts = {doc_id: text for doc_id, text, _ in rows}
    expected = plain.components(texts, plain.links(texts, width, threshold))
    sizes = Counter(expected.values())
    assert sorted(
        find_similar_groups(
            documents(rows), Similarity(width, float(threshold)), plan
        ).collect()
    ) == [
        (
            doc_id,
            len(plain.shingles(text, width)),
            expected[doc_id],
            sizes[expected[doc_id]],
        )
        for doc_id, text in texts.items()
    ]


def test_finds_all_similar_pairs_of_distinct_sets(documents, rows):
    pairs, members = find_similar_pairs(
        documents(rows), Similarity(2, 0.75), SMALL_JOIN_PLAN
    )
    set_ids = dict(members.collect())
    edges = plain.links({doc_id: text for doc_id, text, _ in rows}, 2, "0.75")
    expected = {
        tuple(sorted([set_ids[a], set_ids[b]]))
        for a, b in edges
        if set_ids[a] != set_ids[b]
    }
    assert sorted(pairs.collect()) == sorted(expected)


def test_longer_prefixes_produce_fewer_candidates(documents):
    rng = random.Random(1)
    similarity = Similarity(1, 0.7)
    _, sets = shingle_sets(
        documents(
            rows_of(" ".join(generate_zipf_words(rng, 80, 500)) for _ in range(150))
        ),
        similarity,
        waves=1,
    )
    baseline_count, adaptive_count = (
        find_candidate_pairs(
            build_adaptive_prefixes(
                sets, similarity, JoinPlan(max_matches=max_matches)
            ),
            similarity,
        ).count()
        for max_matches in (1, 8)
    )
    assert adaptive_count < baseline_count / 5


def test_templated_texts_produce_few_false_positive_candidates(documents):
    rng = random.Random(4)
    similarity = Similarity(3, 0.9)
    template = [f"t{index}" if index % 8 else "{}" for index in range(1, 100)]
    texts = [" ".join(template).format(*rng.choices("abcd", k=12)) for _ in range(600)]
    _, sets = shingle_sets(documents(rows_of(texts)), similarity, waves=1)
    prefixes = build_adaptive_prefixes(sets, similarity, JoinPlan())
    single_tile = prefixes.selectExpr("*", "0 AS block", "0 AS first", "0 AS second")
    n_true_pairs = len(plain.links(dict(enumerate(set(texts))), 3, "0.9"))
    assert (
        n_true_pairs
        <= len(find_tile_candidates(single_tile.toArrow(), similarity)[0])
        < 600 * 599 / 2 / 100
    )


def test_prefix_is_extended_only_while_cost_effective():
    plan = JoinPlan()
    assert choose_matches(np.ones(400, int), 40, plan) == 1
    assert choose_matches(np.full(400, 2), 40, plan) == plan.max_matches
    assert choose_matches(np.full(400, 5000), 40, plan) == plan.max_matches
    assert choose_matches(np.array([2] * 42 + [1000] * 358), 40, plan) == 3
    assert choose_matches(np.array([1] * 39 + [2] + [30] * 360), 40, plan) == 1


def test_deduplication_keeps_one_row_per_group(documents, salted_joins):
    text, other_text = (
        " ".join(generate_zipf_words(random.Random(seed), 100)) for seed in (2, 3)
    )
    expected = [
        (1, text, "a"),
        (5, None, None),
        (6, "", None),
        (7, "", None),
        (None, other_text, None),
    ]
    duplicates = [
        (1, text, "a"),
        (2, f"{text} more", "b"),
        (None, text, None),
        (5, None, None),
        (None, other_text, None),
    ]
    docs = documents(expected + duplicates).selectExpr(
        "*", "0 AS content", "'x' AS stays"
    )
    assert Counter(drop_near_duplicates(docs).collect()) == Counter(
        (*row, 0, "x") for row in expected
    )


def test_handles_empty_input(documents):
    assert drop_near_duplicates(documents([])).count() == 0
