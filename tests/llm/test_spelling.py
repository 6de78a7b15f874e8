import random
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fitloom.errors import InputError
from fitloom.llm import spelling
from fitloom.llm.spelling import (
    count_words,
    group_variants,
    extract_words,
    find_single_edit_pairs,
)
from tests.llm import plain

WORD_COUNT_SCHEMA = "word STRING, n BIGINT"


@given(
    st.sets(
        st.tuples(st.integers(0, 2), st.text("ab\0😀", min_size=3, max_size=4)),
        min_size=1,
        max_size=150,
    )
)
def test_single_edit_pairs_within_groups_match_brute_force(members):
    groups, words = map(list, zip(*sorted(members)))
    actual = [
        pair
        for a, b, _ in find_single_edit_pairs(words, np.array(groups), 4)
        for pair in zip(a, b)
    ]
    pairs = (
        (a, b)
        for a, b in combinations(range(len(words)), 2)
        if 4 in (len(words[a]), len(words[b]))
    )
    pairs = ((a, b) for a, b in pairs if groups[a] == groups[b])
    assert sorted(actual) == [
        (a, b) for a, b in pairs if plain.one_edit_apart(words[a], words[b])
    ]


@pytest.mark.parametrize("max_group", [256, 3])
def test_groups_match_brute_force(table, max_group):
    rng = random.Random(0)
    words = {"".join(rng.choices("aaabé😀", k=rng.randint(0, 8))) for _ in range(1200)}
    words |= {
        "x" * 3000,
        "x" * 2999,
        "x" * 1500 + "y" + "x" * 1499,
        *(f"stem{chr(0x4E00 + n)}" for n in range(100)),
    }
    counts = {
        word: rng.choice([1, 1, 9, 10, 100, 1000, 10_000]) for word in sorted(words)
    }
    actual = group_variants(
        table(WORD_COUNT_SCHEMA, counts.items()).repartition(3), max_group=max_group
    )
    assert sorted(actual.collect()) == plain.find_spelling_variants(
        counts, combinations(counts, 2)
    )


def test_long_variant_chain_resolves_to_root(table, salted_joins):
    actual = group_variants(
        table(WORD_COUNT_SCHEMA, [("a" * length, 10**length) for length in range(1, 7)])
    ).collect()
    assert {row.root for row in actual} == {"a" * 6}


def test_candidate_groups_respect_size_limit_for_long_common_prefix(table):
    words = [
        ("commonbeginning" + "".join(suffix), 1)
        for suffix in product("abcdefgh", repeat=3)
    ]
    sizes = (
        spelling._build_candidate_groups(table(WORD_COUNT_SCHEMA, words), max_group=20)
        .groupBy("group")
        .count()
    )
    assert max(size for _, size in sizes.collect()) <= 20


def test_extracts_words_as_maximal_letter_sequences(documents):
    docs = documents(
        [
            (1, "ÉCOLIERS, Écoliers;LEARNERS2learners short", None),
            (None, None, None),
            (2, "onlyonce", ""),
        ]
    )
    assert sorted(
        count_words(extract_words(docs.selectExpr("*", "1 AS word"))).collect()
    ) == [
        ("learners", 2),
        ("Écoliers", 2),
    ]


def test_handles_nulls_duplicates_ties_and_empty_input(table):
    rows = [
        ("cat", 1),
        ("cut", 5),
        ("cut", 5),
        ("cot", 10),
        (None, 99),
        ("cit", None),
        ("cet", 0),
    ]
    assert sorted(
        group_variants(
            table(WORD_COUNT_SCHEMA, rows).selectExpr("*", "1 AS form", "2 AS group")
        ).collect()
    ) == [
        ("cat", "cot", "cot", 1, 2, 10),
        ("cot", None, "cot", 10, 2, None),
        ("cut", None, "cut", 10, 2, None),
    ]
    assert group_variants(table(WORD_COUNT_SCHEMA, [])).count() == 0


def test_rejects_ratio_that_allows_cycles(table):
    with pytest.raises(InputError):
        group_variants(table(WORD_COUNT_SCHEMA, []), ratio=1)
