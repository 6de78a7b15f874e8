"""Market basket analysis: indicator encoding, frequent itemsets and association rules."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations, groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    getbit,
    lit,
    sequence,
    size,
    sort_array,
    try_divide,
)

from fitloom.cluster import checkpoint, parallelism
from fitloom.errors import InputError, require_choice
from fitloom.functions.arrays import chunks, to_vector
from fitloom.functions.expressions import quote
from fitloom.models.blocks import Blocks
from fitloom.operators.dictionary import Dictionary, build_dictionary
from fitloom.operators.quantiles import exact
from fitloom.operators.validation import require_columns
from fitloom.sources.tables import small_table
from fitloom.stages import Fitted, Step

METHODS = ("apriori", "fp_growth")
MAX_CANDIDATES = 1_000_000
MAX_FREQUENT_ITEMS = math.isqrt(2 * MAX_CANDIDATES)
ITEMSET_SCHEMA = "itemset ARRAY<STRING>, n_baskets BIGINT"


def distinct_items(column: str) -> Column:
    """Return the distinct non-null items in a basket, treating a null basket as empty."""
    return array_compact(array_distinct(coalesce(quote(column), array())))


@dataclass(eq=False)
class BasketIndicators(Fitted):
    """Encode each basket as a sparse indicator vector: its key, the vector ``width`` and sorted item ``positions``."""

    column: str
    key: str
    dictionary: Dictionary

    def items(self) -> DataFrame:
        return self.dictionary.entries("item", "position")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        key = quote(self.key)
        items = dataset.select(
            key, explode_outer(distinct_items(self.column)).alias("item")
        )
        return (
            self.dictionary.add_codes(items, {"item": "position"})
            .groupBy(key)
            .agg(
                sort_array(collect_list(col("position").cast("int"))).alias("positions")
            )
            .select(
                key,
                lit(self.dictionary.size("item")).cast("int").alias("width"),
                "positions",
            )
        )


@dataclass(eq=False)
class BasketEncoder(Step):
    """Assign an index to each distinct item in ascending order."""

    column: str
    key: str

    def _fit(self, dataset: DataFrame) -> BasketIndicators:
        require_columns(dataset, [self.column, self.key])
        items = dataset.select(explode(quote(self.column)).alias("item")).filter(
            col("item").isNotNull()
        )
        return BasketIndicators(
            self.column, self.key, build_dictionary(items, ["item"])
        )


def _build_bitmaps(items: pa.Array, baskets: pa.Table) -> np.ndarray:
    """Build one bitmap per item, with a bit set for each basket that contains it."""
    item_lists = baskets["items"].combine_chunks()
    codes = to_vector(pc.index_in(pc.list_flatten(item_lists), items).fill_null(-1))
    basket_indices = to_vector(pc.list_parent_indices(item_lists))[codes >= 0].astype(
        np.uint64
    )
    bits = np.zeros((len(items), len(item_lists) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bits,
        (codes[codes >= 0], basket_indices // 64),
        np.uint64(1) << (basket_indices % 64),
    )
    return bits


def _count(candidates: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Count the baskets that contain each candidate itemset, given as a row of item codes."""
    batches = (
        candidates[rows] for rows in chunks(len(candidates), 2**16 // bits.shape[1])
    )
    return np.concatenate(
        [
            np.bitwise_count(np.bitwise_and.reduce(bits[batch.T])).sum(axis=1)
            for batch in batches
        ]
    )


def _generate_candidates(itemsets: Sequence[tuple]) -> Iterator[tuple]:
    """Yield the (k+1)-itemsets whose k-item subsets are all in ``itemsets``, which must be sorted."""
    frequent = set(itemsets)
    for _, prefix_group in groupby(itemsets, key=lambda itemset: itemset[:-1]):
        for first, second in combinations(prefix_group, 2):
            candidate = (*first, second[-1])
            if frequent.issuperset(combinations(candidate, len(first))):
                yield candidate


def _apriori(baskets: DataFrame, min_count: int) -> DataFrame | None:
    """Run Apriori (Agrawal and Srikant, 1994) over cached bitmaps. Return None if there are too many candidates.

    Baskets are never shuffled, and neither very frequent items nor very large baskets cause task skew.
    """
    item_counts = (
        baskets.select(explode("items").alias("item"))
        .groupBy("item")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_count)
    )
    frequent = sorted(item_counts.limit(MAX_FREQUENT_ITEMS + 1).collect())
    if len(frequent) > MAX_FREQUENT_ITEMS:
        return None
    names = [row.item for row in frequent]
    level_counts = {(code,): row.n for code, row in enumerate(frequent)}
    itemset_counts = dict(level_counts)
    with Blocks.of_tables(
        baskets, lambda rows: _build_bitmaps(pa.array(names), rows)
    ) as bitmaps:
        while candidates := list(
            islice(_generate_candidates(list(level_counts)), MAX_CANDIDATES + 1)
        ):
            if len(itemset_counts) + len(candidates) > MAX_CANDIDATES:
                return None
            counts = bitmaps.total(
                partial(_count, np.array(candidates, np.int16)), 8 * len(candidates)
            )
            level_counts = {
                itemset: n
                for itemset, n in zip(candidates, counts.tolist())
                if n >= min_count
            }
            itemset_counts |= level_counts
    rows = [
        ([names[code] for code in itemset], n) for itemset, n in itemset_counts.items()
    ]
    return small_table(baskets.sparkSession, rows, ITEMSET_SCHEMA)


def _fp_growth(baskets: DataFrame, min_count: int, n_baskets: int) -> DataFrame:
    # Subtract 0.5 so that MLlib's rounding does not drop itemsets exactly at the support threshold.
    model = FPGrowth(
        itemsCol="items", minSupport=(min_count - 0.5) / max(n_baskets, 1)
    ).fit(baskets)
    itemsets = model.freqItemsets.select(
        sort_array("items").alias("itemset"), col("freq").alias("n_baskets")
    )
    return checkpoint(itemsets)


@dataclass
class Itemsets:
    """A ``table`` of frequent itemsets (``itemset``, ``n_baskets``, ``support``) mined from ``n_baskets`` baskets."""

    table: DataFrame
    n_baskets: int

    def rules(self, min_confidence: float) -> DataFrame:
        """Generate all association rules with a confidence of at least ``min_confidence``.

        Both antecedent and consequent may contain multiple items; MLlib only supports single-item consequents.
        """
        total = self.n_baskets
        threshold = exact(min_confidence)
        max_mask = F.pow(lit(2), size("itemset")).cast("long") - 2
        candidate_rules = (
            self.table.filter(size("itemset") > 1)
            .repartition(parallelism(self.table.sparkSession), "itemset")
            .withColumn("mask", explode(sequence(lit(1), max_mask)))
            .select(
                col("n_baskets").alias("n"),
                F.filter("itemset", lambda _, index: getbit("mask", index) == 1).alias(
                    "antecedent"
                ),
                F.filter("itemset", lambda _, index: getbit("mask", index) == 0).alias(
                    "consequent"
                ),
            )
        )
        counts = self.table.select("itemset", "n_baskets")
        n = col("n")
        n_a = col("n_a")
        n_c = col("n_c")
        n_decimal = n.cast("decimal(18)")
        n_a_decimal = n_a.cast("decimal(18)")
        return (
            candidate_rules.join(counts.toDF("antecedent", "n_a"), "antecedent")
            .filter(
                n_decimal * threshold.denominator >= n_a_decimal * threshold.numerator
            )
            .join(counts.toDF("consequent", "n_c"), "consequent")
            .select(
                "antecedent",
                "consequent",
                (n / total).alias("support"),
                (n / n_a).alias("confidence"),
                (
                    (n_decimal * total).cast("double")
                    / (n_a_decimal * n_c).cast("double")
                ).alias("lift"),
                (
                    (n_decimal * total - n_a_decimal * n_c).cast("double")
                    / total
                    / total
                ).alias("leverage"),
                try_divide((total - n_c) / total, (n_a - n) / n_a).alias("conviction"),
            )
        )


def frequent_itemsets(
    df: DataFrame, column: str, min_support: float, method: str = "apriori"
) -> Itemsets:
    """Find all itemsets with a support of at least ``min_support``, compared exactly. Items are cast to strings.

    Both methods return the same itemsets. Apriori falls back to FP-growth when there are too many candidates to send
    to the executors.
    """
    require_choice("mining method", method, METHODS)
    require_columns(df, [column])
    if not 0 < min_support <= 1:
        raise InputError("The minimum support must be above 0 and at most 1")
    baskets = df.select(distinct_items(column).cast("array<string>").alias("items"))
    n_baskets = df.count()
    min_count = max(math.ceil(exact(min_support) * n_baskets), 1)
    itemsets = _apriori(baskets, min_count) if method == "apriori" else None
    itemsets = (
        _fp_growth(baskets, min_count, n_baskets) if itemsets is None else itemsets
    )
    return Itemsets(
        itemsets.withColumn("support", col("n_baskets") / max(n_baskets, 1)),
        max(n_baskets, 1),
    )
