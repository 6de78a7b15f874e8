from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from fitloom.errors import InputError
from fitloom.operators import baskets

RNG = np.random.default_rng(0)
ITEMS = ["", "Tea", "tea", "tea ", "é", "milk", None]
BASKETS = [list(RNG.choice(ITEMS, RNG.integers(9))) for _ in range(97)] + [
    None,
    [],
    [f"rare {n}" for n in range(300)] + ITEMS,
]


def count_frequent_itemsets(min_count: int) -> dict[tuple, int]:
    transactions = [sorted(set(basket or []) & set(ITEMS[:-1])) for basket in BASKETS]
    counts = Counter(
        subset
        for items in transactions
        for size in range(1, 7)
        for subset in combinations(items, size)
    )
    return {itemset: n for itemset, n in counts.items() if n >= min_count}


@pytest.fixture
def deliveries(table):
    return table("id INT, products ARRAY<STRING>", enumerate(BASKETS)).repartition(3)


@pytest.mark.parametrize(
    ("method", "max_candidates"),
    [("apriori", 1000), ("apriori", 25), ("fp_growth", 1000)],
)
def test_itemsets_match_brute_force_at_min_support_boundary(
    deliveries, monkeypatch, method, max_candidates
):
    monkeypatch.setattr(baskets, "MAX_CANDIDATES", max_candidates)
    actual = baskets.frequent_itemsets(
        deliveries, "products", 0.07, method
    ).table.collect()
    assert {
        tuple(row.itemset): row.n_baskets for row in actual
    } == count_frequent_itemsets(7)
    assert 7 in count_frequent_itemsets(7).values()


def test_rules_allow_multi_item_antecedents_and_consequents(deliveries):
    counts = count_frequent_itemsets(5)
    expected = {
        (antecedent, tuple(item for item in itemset if item not in antecedent))
        for itemset, n in counts.items()
        for size in range(1, len(itemset))
        for antecedent in combinations(itemset, size)
        if Fraction(n, counts[antecedent]) >= Fraction(2, 5)
    }
    rules = baskets.frequent_itemsets(deliveries, "products", 0.05).rules(0.4).collect()
    assert {
        (tuple(rule.antecedent), tuple(rule.consequent)) for rule in rules
    } == expected
    assert max(len(rule.consequent) for rule in rules) > 1


def test_leverage_is_zero_for_independent_items_and_conviction_is_null_at_full_confidence(
    table,
):
    df = table("products ARRAY<STRING>", zip([["a", "b"], ["b"], ["b"]]))
    assert baskets.frequent_itemsets(df, "products", 0.1).rules(1.0).collect() == [
        (["a"], ["b"], 1 / 3, 1, 1, 0, None)
    ]


def test_empty_input_yields_no_rules(deliveries):
    assert (
        baskets.frequent_itemsets(deliveries.filter("id < 0"), "products", 0.5)
        .rules(0.5)
        .collect()
        == []
    )
    with pytest.raises(InputError):
        baskets.frequent_itemsets(deliveries, "products", 0)


def test_null_and_empty_baskets_encode_to_empty_indices(table):
    df = table(
        "id INT, products ARRAY<STRING>",
        enumerate([["b", None, "", "b"], None, [], [None], ["B"]]),
    )
    encoded_df = baskets.BasketEncoder("products", "id").fit(df).transform(df)
    assert sorted(encoded_df.collect()) == [
        (0, 3, [0, 2]),
        (1, 3, []),
        (2, 3, []),
        (3, 3, []),
        (4, 3, [1]),
    ]
