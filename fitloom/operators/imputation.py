"""Impute missing values (nulls, non-finite numbers and placeholder tokens) or drop the rows that contain them."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, greatest, least, lit, struct, when
from pyspark.sql.types import StructField

from fitloom.cluster import run_concurrently
from fitloom.errors import InputError, require_choice
from fitloom.functions.cells import (
    PLACEHOLDER_TOKENS,
    is_floating,
    is_numeric,
    is_text,
    present_value,
    parse_number,
)
from fitloom.functions.expressions import quote
from fitloom.functions.randomness import random_letters, uniform
from fitloom.operators.dictionary import stack_cells
from fitloom.operators.quantiles import quantiles
from fitloom.operators.rows import drop_incomplete_rows
from fitloom.operators.validation import require_columns
from fitloom.stages import ROW_KEY, Fitted, Step


def _fields(df: DataFrame, columns: Sequence[str]) -> list[StructField]:
    require_columns(df, columns)
    return [df.schema[name] for name in columns]


def missing_as_null(
    df: DataFrame, columns: Sequence[str], marks: Sequence[str] = PLACEHOLDER_TOKENS
) -> DataFrame:
    """Replace non-finite numbers and placeholder tokens (``marks``) with null, preserving column types."""
    return df.withColumns(
        {field.name: present_value(field, marks) for field in _fields(df, columns)}
    )


def most_frequent_values(df: DataFrame, columns: Sequence[str]) -> dict[str, Any]:
    """Return each column's most frequent non-null value, breaking ties by the smallest value.

    Values are counted with a shuffle because Spark's ``mode`` would hold all distinct values of a column in one task.
    """
    if not columns:
        return {}
    stacked = stack_cells(df, columns)
    counts_df = (
        stacked.rows.dropna("all", subset=stacked.value_columns)
        .groupBy(stacked.rows.columns)
        .count()
    )
    modes_df = counts_df.groupBy("slot").agg(
        F.min(struct((-col("count")).alias("rarity"), *stacked.value_columns))
    )
    modes = {
        columns[index]: mode_row[stacked.holders[index]]
        for index, mode_row in modes_df.collect()
    }
    return {name: modes.get(name) for name in columns}


@dataclass(eq=False)
class ImputerModel(Fitted):
    """Fill missing values with one value per column. ``widened`` columns are cast to double; others keep their type."""

    values: dict[str, Any]
    widened: Sequence[str] = ()
    marks: Sequence[str] = PLACEHOLDER_TOKENS

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def impute(field: StructField) -> Column:
            dtype = (
                "double"
                if field.name in self.widened
                else field.dataType.simpleString()
            )
            return coalesce(
                present_value(field, self.marks).cast(dtype),
                lit(self.values[field.name]).cast(dtype),
            )

        return dataset.withColumns(
            {field.name: impute(field) for field in _fields(dataset, list(self.values))}
        )


@dataclass(eq=False)
class Imputer(Step):
    """Learn numeric fill values using the ``mean``, exact ``median``, ``floored_median`` or ``most_frequent`` value.

    Non-numeric columns always use their most frequent value.
    """

    columns: Sequence[str]
    statistic: str = "mean"
    marks: Sequence[str] = PLACEHOLDER_TOKENS

    def _fit(self, dataset: DataFrame) -> ImputerModel:
        require_choice(
            "fill statistic",
            self.statistic,
            ("mean", "median", "floored_median", "most_frequent"),
        )
        cleaned_df = missing_as_null(dataset, self.columns, self.marks)
        numeric_cols = [
            field.name for field in _fields(dataset, self.columns) if is_numeric(field)
        ]
        averaged_cols = [] if self.statistic == "most_frequent" else numeric_cols
        averages, modes = run_concurrently(
            dataset.sparkSession,
            lambda: dict(zip(averaged_cols, self._centres(cleaned_df, averaged_cols))),
            lambda: most_frequent_values(
                cleaned_df, [name for name in self.columns if name not in averaged_cols]
            ),
        )
        return ImputerModel(averages | modes, averaged_cols, self.marks)

    def _centres(self, df: DataFrame, columns: Sequence[str]) -> list[float | None]:
        values = [col(quote(name)).cast("double") for name in columns]
        if self.statistic == "mean" and values:
            # Clamp the mean to [min, max] so that rounding error cannot add variance to a constant column.
            return list(
                df.agg(
                    *(least(greatest(avg(x), F.min(x)), F.max(x)) for x in values)
                ).first()
            )
        medians = [median for (median,) in quantiles(df, values, [0.5])]
        if self.statistic == "floored_median":
            return [
                None if median is None else float(math.floor(median))
                for median in medians
            ]
        return medians


@dataclass(eq=False)
class ConstantImputer(Step):
    """Impute string and numeric columns with a constant. Fitting fails if a numeric column cannot represent it."""

    columns: Sequence[str]
    value: str | float | None = None
    marks: Sequence[str] = PLACEHOLDER_TOKENS

    def _fit(self, dataset: DataFrame) -> ImputerModel:
        if self.value is None:
            raise InputError("Filling with a fixed value needs that value")
        text = str(self.value)
        fields = _fields(dataset, self.columns)
        fill_values = {field.name: text for field in fields if is_text(field)}
        numeric_fields = [field for field in fields if is_numeric(field)]
        if numeric_fields:
            casts = (
                self._without_loss(lit(text), field).alias(field.name)
                for field in numeric_fields
            )
            fill_values |= (
                dataset.sparkSession.range(1, numPartitions=1)
                .select(*casts)
                .first()
                .asDict()
            )
        incompatible_cols = [
            name for name, value in fill_values.items() if value is None
        ]
        if incompatible_cols:
            raise InputError(
                f"The value {text!r} does not fit the columns: {', '.join(incompatible_cols)}"
            )
        return ImputerModel(fill_values, (), self.marks)

    @staticmethod
    def _without_loss(text: Column, field: StructField) -> Column:
        number = parse_number(text)
        if is_floating(field):
            return number.try_cast(field.dataType)
        value = coalesce(text.try_cast(field.dataType), number.try_cast(field.dataType))
        return when(value.cast("double") == number, value)


@dataclass(eq=False)
class RandomImputer(Fitted):
    """Impute numeric columns with uniform samples from ``[low, high)`` and strings with random lowercase letters."""

    columns: Sequence[str]
    low: float = 0.0
    high: float = 1.0
    n_letters: int = 5
    seed: int = 0
    key: str = ROW_KEY
    marks: Sequence[str] = PLACEHOLDER_TOKENS

    def _transform(self, dataset: DataFrame) -> DataFrame:
        imputed_cols = {}
        for field in _fields(dataset, self.columns):
            value = present_value(field, self.marks)
            seed_args = (self.key, self.seed, field.name)
            if is_numeric(field):
                random_value = float(self.low) + float(self.high - self.low) * uniform(
                    *seed_args
                )
                imputed_cols[field.name] = coalesce(value.cast("double"), random_value)
            elif is_text(field):
                imputed_cols[field.name] = coalesce(
                    value, random_letters(self.n_letters, *seed_args)
                )
        return dataset.withColumns(imputed_cols)


@dataclass(eq=False)
class DropIncomplete(Fitted):
    """Drop rows with a missing value in any of ``columns``."""

    columns: Sequence[str]
    marks: Sequence[str] = PLACEHOLDER_TOKENS
    drops_rows = True

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return drop_incomplete_rows(dataset, self.columns, self.marks)
