"""Row selection: missing-value filtering, deduplication, positional selection and random sampling."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod

from fitloom.errors import InputError
from fitloom.functions.cells import is_present, nan_as_null
from fitloom.functions.expressions import all_of, any_of, quote, quote_all
from fitloom.functions.randomness import random_bits, uniform
from fitloom.operators.joins import lookup_join
from fitloom.operators.ranking import number_rows
from fitloom.operators.validation import require_columns
from fitloom.stages import ROW_KEY, Fitted

MAX_TOP_ROWS = 10_000


def drop_incomplete_rows(
    df: DataFrame, columns: Sequence[str] | None = None, marks: Sequence[str] = ()
) -> DataFrame:
    """Drop rows with a null, non-finite number or missing-value string (``marks``) in ``columns`` (default: all)."""
    columns = df.columns if columns is None else columns
    require_columns(df, columns)
    return df.filter(all_of(is_present(df.schema[name], marks) for name in columns))


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


@dataclass(eq=False)
class KeepColumns(Fitted):
    """Keep only ``columns``, in that order."""

    columns: Sequence[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.columns)
        return dataset.select(quote_all(self.columns))


@dataclass(eq=False)
class DropDuplicates(Fitted):
    """Deduplicate on all non-key columns, keeping the row with the smallest key. NaN is treated as null."""

    key: str = ROW_KEY
    drops_rows = True

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cleaned_df = dataset.select(
            *(nan_as_null(field).alias(field.name) for field in dataset.schema)
        )
        if self.key not in dataset.columns:
            return cleaned_df.distinct()
        non_key_cols = [name for name in dataset.columns if name != self.key]
        deduplicated_df = cleaned_df.groupBy(quote_all(non_key_cols)).agg(
            F.min(quote(self.key)).alias(self.key)
        )
        return deduplicated_df.select(quote_all(dataset.columns))


def take_first_rows(
    df: DataFrame, order: Sequence[str], limit: int, name: str
) -> DataFrame:
    """Return the first ``limit`` rows by ``order``, numbered from 0. Small limits avoid a full sort."""
    if limit > MAX_TOP_ROWS:
        return number_rows(df, order, name).rows.filter(col(quote(name)) < limit)
    top_df = (
        df.orderBy(*map(quote, order))
        .limit(limit)
        .coalesce(1)
        .sortWithinPartitions(*map(quote, order))
    )
    return top_df.withColumn(name, monotonically_increasing_id())


def select_rows_by_position(
    df: DataFrame,
    positions: Sequence[int | range],
    key: str = ROW_KEY,
    name: str = "row_no",
) -> DataFrame:
    """Select the rows at the given zero-based positions or position ranges when ordered by ``key``."""
    spans = [
        range(item, item + 1) if isinstance(item, int) else item for item in positions
    ]
    if any(span.start < 0 or span.step != 1 for span in spans):
        raise InputError("Positions count upwards from 0, one by one")
    is_selected = any_of(
        col(quote(name)).between(span.start, span.stop - 1) for span in spans
    )
    return take_first_rows(
        df, [key], max((span.stop for span in spans), default=0), name
    ).filter(is_selected)


def sample_without_replacement(
    df: DataFrame,
    size: int,
    seed: int = 0,
    key: str = ROW_KEY,
    n_rows: int | None = None,
) -> DataFrame:
    """Sample exactly ``size`` rows (all, if fewer) without replacement, numbered in random order by ``draw_no``."""
    n_rows = df.count() if n_rows is None else n_rows
    # Prefilter, as only the smallest random values are needed. P(fewer than ``size`` rows pass) is below 1e-20.
    threshold = (size + 10 * math.sqrt(size) + 100) / max(n_rows, 1)
    candidates_df = df.withColumn("_draw", uniform(key, "sample", seed)).filter(
        col("_draw") < threshold
    )
    return take_first_rows(candidates_df, ["_draw", key], size, "draw_no").drop("_draw")


def sample_with_replacement(
    df: DataFrame,
    size: int,
    seed: int = 0,
    key: str = ROW_KEY,
    n_rows: int | None = None,
) -> DataFrame:
    """Sample ``size`` rows independently with replacement, numbered by ``draw_no``.

    Random positions determine which draws share a row. The distinct positions are then mapped to a sample
    without replacement, which gives the same distribution and avoids numbering the whole table.
    """
    n_rows = df.count() if n_rows is None else n_rows
    position = pmod(random_bits("id", "position", seed), lit(max(n_rows, 1)))
    draws_df = df.sparkSession.range(size).select(
        col("id").alias("draw_no"), position.alias("_position")
    )
    lookup_df = take_first_rows(
        draws_df.select("_position").distinct(), ["_position"], size, "_slot"
    )
    sample_df = sample_without_replacement(
        df, size, ~seed, key, n_rows
    ).withColumnRenamed("draw_no", "_slot")
    return (
        lookup_join(draws_df, lookup_df, ["_position"], size)
        .join(sample_df, "_slot")
        .select(*quote_all(df.columns), "draw_no")
    )
