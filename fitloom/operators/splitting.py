"""Deterministic train/test/validation splits and cross-validation fold assignment."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, col, lit, pmod, when

from fitloom.errors import InputError
from fitloom.functions.expressions import quote, quote_all
from fitloom.functions.randomness import (
    HASH_RANGE,
    random_bits,
    shuffle_rank,
    shuffle_rank_below,
)
from fitloom.operators.quantiles import SortedColumn, exact, lookup_order_statistics
from fitloom.operators.ranking import number_rows
from fitloom.sources.tables import collect_at_most
from fitloom.stages import ROW_KEY

FOLD_COLUMN = "fold"
MAX_CLASSES = 1000


@dataclass(frozen=True)
class Holdout:
    """A holdout split based on a hash of the row key. It needs no shuffle, but split sizes are approximate.

    Rows outside the training and validation sets form the test set.
    """

    train_share: float = 0.8
    seed: int = 42
    validation_share: float = 0.0
    key: str = ROW_KEY

    def __post_init__(self):
        if (
            self.train_share <= 0
            or self.validation_share < 0
            or self.train_share + self.validation_share > 1
        ):
            raise InputError("Shares must be positive and sum to at most 1")

    def _below(self, share: float) -> Column:
        return shuffle_rank_below(
            self.key, self.seed, math.ceil(exact(share) * HASH_RANGE)
        )

    @property
    def is_train(self) -> Column:
        return self._below(self.train_share)

    @property
    def is_validation(self) -> Column:
        return (
            ~self._below(1 - exact(self.validation_share))
            if self.validation_share
            else lit(False)
        )

    @property
    def is_test(self) -> Column:
        return ~self.is_train & ~self.is_validation

    def train(self, df: DataFrame) -> DataFrame:
        return df.filter(self.is_train)

    def test(self, df: DataFrame) -> DataFrame:
        return df.filter(self.is_test)


def _is_before_position(
    ranked_df: DataFrame, ranks: SortedColumn, position: int, key: str
) -> Column:
    """Return a predicate matching exactly the first ``position`` rows, ordered by rank and key."""
    if position >= ranks.n:
        return lit(True)
    rank = int(ranks.at(position))
    is_lower = col("_rank") < rank
    is_tied = col("_rank") == rank
    if position == 0 or ranks.at(position - 1) != rank:
        return is_lower
    n_ties_before = position - ranked_df.filter(is_lower).count()
    ties_df = ranked_df.filter(is_tied).select(quote(key)).orderBy(quote(key))
    return is_lower | (
        is_tied & (col(quote(key)) < ties_df.offset(n_ties_before).first()[0])
    )


def split_exactly(
    df: DataFrame,
    train: float,
    test: float,
    validation: float = 0.0,
    seed: int = 42,
    key: str = ROW_KEY,
) -> DataFrame:
    """Add a ``split_name`` column that assigns rows to exact-size splits in a seeded random order.

    Only the two boundary rows are looked up, which avoids a global sort.
    """
    train, test, validation = map(exact, (train, test, validation))
    if (
        min(train, test) <= 0
        or validation < 0
        or abs(train + test + validation - 1) > 1e-9
    ):
        raise InputError(
            "The training and test shares must be positive, and all shares must sum to 1"
        )
    ranked_df = df.withColumn("_rank", shuffle_rank(key, seed))
    n_rows = df.count()
    n_train = math.floor(train * n_rows)
    boundaries = [
        n_train,
        n_train + math.ceil((n_rows - n_train) * test / (test + validation)),
    ]
    quantile_levels = [
        (boundary + offset) / max(n_rows - 1, 1)
        for boundary in boundaries
        for offset in (-1, 0)
    ]
    (ranks,) = lookup_order_statistics(ranked_df, ["_rank"], quantile_levels)
    is_train, is_train_or_test = (
        _is_before_position(ranked_df, ranks, boundary, key) for boundary in boundaries
    )
    split_name = (
        when(is_train, "train").when(is_train_or_test, "test").otherwise("validation")
    )
    return ranked_df.select(*quote_all(df.columns), split_name.alias("split_name"))


def distinct_classes(df: DataFrame, target: str) -> list:
    """Return the distinct non-null target values in ascending order."""
    classes_df = (
        df.select(quote(target)).filter(col(quote(target)).isNotNull()).distinct()
    )
    return sorted(
        row[0]
        for row in collect_at_most(classes_df, MAX_CLASSES, f"classes in {target}")
    )


def assign_random_folds(
    df: DataFrame, n_folds: int, seed: int = 0, key: str = ROW_KEY
) -> DataFrame:
    """Add a ``fold`` column derived from a seeded hash of the row key."""
    return df.withColumn(
        FOLD_COLUMN, pmod(random_bits(key, "fold", seed), lit(n_folds)).cast("int")
    )


def assign_stratified_folds(
    df: DataFrame, target: str, n_folds: int, key: str = ROW_KEY
) -> DataFrame:
    """Add a ``fold`` column, assigning the rows of each class round-robin in key order."""
    class_index = array_position(lit(distinct_classes(df, target)), col(quote(target)))
    encoded_df = df.withColumn("_class", coalesce(class_index, lit(0)).cast("int"))
    numbered_df = number_rows(encoded_df, [key], "_turn", section="_class").rows
    return numbered_df.select(
        *quote_all(df.columns), (col("_turn") % n_folds).cast("int").alias(FOLD_COLUMN)
    )
