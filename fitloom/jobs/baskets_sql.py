"""DuckDB reference queries for the market basket jobs."""

_ITEMS_CTE = """items AS (
    SELECT DISTINCT * FROM (SELECT basket_id, unnest(products) AS item FROM baskets) WHERE item IS NOT NULL)"""

BASKET_INDICATORS = f"""
WITH {_ITEMS_CTE},
numbered AS (SELECT basket_id, (dense_rank() OVER (ORDER BY item) - 1)::INT AS number FROM items)
SELECT basket_id, (SELECT count(DISTINCT item) FROM items)::INT AS width, coalesce(positions, []) AS positions
FROM baskets
LEFT JOIN (SELECT basket_id, list(number ORDER BY number) AS positions FROM numbered GROUP BY ALL) USING (basket_id)"""


def _itemsets_cte(support_percent: int) -> str:
    """Build CTEs that grow each frequent ``itemset`` one item at a time, with its count ``n`` of ``total`` baskets."""
    is_frequent = f"100 * count(*) OVER (PARTITION BY longer) >= {support_percent} * (SELECT count(*) FROM baskets)"
    return f"""RECURSIVE {_ITEMS_CTE},
held(basket_id, itemset) AS (
    SELECT basket_id, [item] AS longer FROM items QUALIFY {is_frequent}
    UNION ALL
    SELECT basket_id, list_append(itemset, item) AS longer FROM held JOIN items USING (basket_id)
    WHERE item > itemset[-1] QUALIFY {is_frequent}),
itemsets AS (SELECT itemset, count(*) AS n, (SELECT count(*) FROM baskets) AS total FROM held GROUP BY itemset)"""


def _rules(
    support_percent: int, confidence_percent: int, extra_columns: str = ""
) -> str:
    return f"""
WITH {_itemsets_cte(support_percent)},
divisions AS (
    SELECT w.n, w.total, a.itemset AS antecedent, a.n AS n_a,
           list_filter(w.itemset, lambda item: NOT list_contains(a.itemset, item)) AS consequent
    FROM itemsets w JOIN itemsets a ON len(a.itemset) < len(w.itemset) AND list_has_all(w.itemset, a.itemset)
    WHERE 100 * w.n >= {confidence_percent} * a.n)
SELECT antecedent, consequent, n / total AS support, n / n_a AS confidence,
       n * total / (n_a * n_c) AS lift{extra_columns}
FROM divisions JOIN (SELECT itemset AS consequent, n AS n_c FROM itemsets) USING (consequent)"""


FREQUENT_ITEMSETS = f"WITH {_itemsets_cte(1)} SELECT itemset, n AS n_baskets, n / total AS support FROM itemsets"

COMMON_ITEMSETS = f"WITH {_itemsets_cte(5)} SELECT itemset, n AS n_baskets, n / total AS support FROM itemsets"

STAPLE_RULES = _rules(60, 70)

LONG_TAIL_RULES = _rules(
    1,
    80,
    ", (n * total - n_a * n_c) / total / total AS leverage, (1 - n_c / total) / nullif(1 - n / n_a, 0) AS conviction",
)
