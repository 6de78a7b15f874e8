"""Exact quantiles that, unlike Spark's ``percentile``, never buffer all of a column's values on one node."""

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from fitloom.functions.expressions import any_of, array_literal, quote_all, sum_of
from fitloom.operators.ranking import with_running_totals
from fitloom.operators.validation import all_present, require_complete, require_numeric

SKETCH_ACCURACY = 2000
MAX_COLLECTED_VALUES = 100_000


def exact(share: float | Fraction) -> Fraction:
    """Convert a decimal such as 0.15 to an exact fraction, avoiding floating-point error."""
    return Fraction(str(share))


class RankRange(NamedTuple):
    """The half-open range of sorted positions ``[start, stop)``, with its first and last values."""

    start: int
    stop: int
    low: float
    high: float


@dataclass
class SortedColumn:
    """A column's non-null count and the rank ranges collected for it."""

    n: int
    stretches: list[RankRange]

    def stretch_at(self, position: int) -> RankRange:
        return self.stretches[
            bisect_right(
                self.stretches, position, key=lambda rank_range: rank_range.start
            )
            - 1
        ]

    def at(self, position: int) -> float:
        """Return the value at a zero-based sorted position."""
        start, stop, low, high = self.stretch_at(position)
        if position == start:
            return low
        if position == stop - 1 or (low == high and start < position < stop):
            return high
        raise LookupError(
            f"Position {position} is not near a quantile that was looked up"
        )

    def quantile(self, level: float | Fraction) -> float | None:
        """Return the value interpolated at position ``level * (n - 1)``, or None if the column has no values."""
        if not self.n:
            return None
        position = exact(level) * (self.n - 1)
        low = self.at(math.floor(position))
        high = self.at(math.ceil(position))
        return (
            low / 2 + high / 2
            if position % 1 == Fraction(1, 2)
            else low + (high - low) * float(position % 1)
        )


def _collect_cumulative_counts(
    counts_df: DataFrame, sizes: Sequence[int]
) -> list[SortedColumn]:
    """Collect value counts into rank ranges, using their precomputed cumulative counts."""
    columns = [SortedColumn(size, []) for size in sizes]
    for col_idx, stop, n, low, high in sorted(
        counts_df.select("slot", "n_so_far", "n", "low", "high").collect()
    ):
        columns[col_idx].stretches.append(RankRange(stop - n, stop, low, high))
    return columns


def _collect_full_counts(
    counts_df: DataFrame, sizes: Sequence[int]
) -> list[SortedColumn]:
    """Collect counts that cover every value and accumulate them into rank ranges on the driver."""
    columns = [SortedColumn(size, []) for size in sizes]
    for col_idx, low, high, n in sorted(
        counts_df.select("slot", "low", "high", "n").collect()
    ):
        rank_ranges = columns[col_idx].stretches
        start = rank_ranges[-1].stop if rank_ranges else 0
        rank_ranges.append(RankRange(start, start + n, low, high))
    return columns


def _bracket_gap_index(value: Column, brackets: Sequence[float]) -> Column:
    """Return 0 if the value is inside any bracket, otherwise the one-based index of the gap it falls in."""
    lows, highs = brackets[::2], brackets[1::2]
    in_bracket = any_of(value.between(low, high) for low, high in zip(lows, highs))
    return when(in_bracket, 0).otherwise(
        1 + sum_of((value > high).cast("int") for high in highs)
    )


def lookup_order_statistics(
    df: DataFrame,
    values: Sequence[Column | str],
    levels: Sequence[float],
    complete: Sequence[str] = (),
) -> list[SortedColumn]:
    """Compute each expression's order statistics near the quantile ``levels`` in two scans, ignoring nulls.

    The first scan brackets every level with a quantile sketch and validates that the ``complete`` columns are
    numeric with no missing values. The second counts the rows between brackets and computes per-value counts only
    for the few values inside them, which avoids sorting or shuffling the full table.
    """
    if not values:
        return []
    require_numeric(df, complete)
    names = [f"v{col_idx}" for col_idx in range(len(values))]
    values_df = df.select(*values, all_present(df, complete)).toDF(*names, "is_usable")
    values_df = values_df.withColumns(
        {name: col(name).cast("double") for name in names}
    )
    margin = 2 / SKETCH_ACCURACY
    probs = array_literal(
        min(max(float(level) + delta, 0.0), 1.0)
        for level in levels
        for delta in (-margin, margin)
    )
    sizes, brackets, n_invalid = values_df.agg(
        array(*map(F.count, names)),
        array(*(percentile_approx(name, probs, SKETCH_ACCURACY) for name in names)),
        count_if(~col("is_usable")),
    ).first()
    if n_invalid:
        require_complete(df, complete)

    def to_struct(col_idx: int, value: Column) -> Column:
        gap_index = _bracket_gap_index(value, brackets[col_idx] or [])
        return struct(
            lit(col_idx).alias("slot"), value.alias("value"), gap_index.alias("zone")
        )

    counts_df = (
        values_df.select(
            inline(
                array(
                    *(
                        to_struct(col_idx, col(name))
                        for col_idx, name in enumerate(names)
                    )
                )
            )
        )
        .filter(col("value").isNotNull())
        .groupBy("slot", "zone", when(col("zone") == 0, col("value")).alias("inside"))
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    max_bracketed_values = sum(sizes) * len(levels) * 3 * margin
    if max_bracketed_values <= MAX_COLLECTED_VALUES:
        return _collect_full_counts(counts_df, sizes)
    min_rank = col("n_so_far") - col("n") - 3
    max_rank = col("n_so_far") + 3
    is_near = any_of(
        (float(level) * col("n_total")).between(min_rank, max_rank) for level in levels
    )
    return _collect_cumulative_counts(
        with_running_totals(counts_df, ["slot"], "low", ["n"]).filter(is_near), sizes
    )


def quantiles(
    df: DataFrame, values: Sequence[Column | str], levels: Sequence[float]
) -> list[list[float | None]]:
    """Return the exact interpolated quantiles at ``levels``, as one list per expression."""
    return [
        [column.quantile(level) for level in levels]
        for column in lookup_order_statistics(df, values, levels)
    ]


def column_order_statistics(
    df: DataFrame, columns: Sequence[str], levels: Sequence[float]
) -> dict[str, SortedColumn]:
    """Run ``lookup_order_statistics`` on columns, rejecting missing values. Empty input returns an empty dict."""
    stats = lookup_order_statistics(df, quote_all(columns), levels, complete=columns)
    return {name: column for name, column in zip(columns, stats) if column.n}


def column_quantiles(
    df: DataFrame, columns: Sequence[str], levels: Sequence[float]
) -> dict[str, list[float]]:
    """Compute exact quantiles by column name, rejecting missing values. Empty input returns an empty dict."""
    return {
        name: list(map(column.quantile, levels))
        for name, column in column_order_statistics(df, columns, levels).items()
    }


def evenly_spaced_quantiles(
    df: DataFrame, values: Sequence[Column | str], n_rows: int, count: int
) -> list[list[float]]:
    """Return ``count`` evenly spaced exact quantiles, min to max, for expressions with ``n_rows`` values each."""
    exploded_df = df.select(posexplode(array(*values)).alias("slot", "low"))
    ranked_df = with_running_totals(
        exploded_df.groupBy("slot", "low").agg(F.count("*").alias("n")),
        ["slot"],
        "low",
        ["n"],
    )
    n_steps = max(count - 1, 1)
    span = max(n_rows - 1, 1)
    # The bounds round down to different multiples of span if and only if a quantile position lies between them.
    lower = (col("n_so_far") - col("n") - 2) * n_steps
    upper = (col("n_so_far") + 1) * n_steps
    is_near = (upper - upper % span > lower - lower % span) | (lower < 0)
    columns = _collect_cumulative_counts(
        ranked_df.filter(is_near).withColumn("high", col("low")), [n_rows] * len(values)
    )
    return [
        [column.quantile(Fraction(step, n_steps)) for step in range(count)]
        for column in columns
    ]


def grouped_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column | str,
    name: str,
    weight: str | None = None,
) -> DataFrame:
    """Compute the exact median of an expression per group, for any number and size of groups.

    ``weight`` names an optional column of frequency weights.
    """
    weighted_df = df.select(*quote_all(group_cols), value, weight or lit(1)).toDF(
        *group_cols, "_value", "_n"
    )
    counts_df = weighted_df.groupBy(*quote_all(group_cols), "_value").agg(
        F.sum("_n").alias("_n")
    )
    cumulative = col("_n_so_far")
    total = col("_n_total")
    return (
        with_running_totals(counts_df, group_cols, "_value", ["_n"])
        .filter((2 * cumulative >= total) & (2 * (cumulative - col("_n")) <= total))
        .groupBy(quote_all(group_cols))
        .agg((F.min("_value") / 2 + F.max("_value") / 2).alias(name))
    )
