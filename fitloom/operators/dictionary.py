"""Dictionary encoding of columns. Codes are stored in a DataFrame because cardinality can match the row count."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    inline,
    lit,
    octet_length,
    struct,
)

from fitloom.functions.cells import is_text
from fitloom.functions.expressions import quote, quote_all, sum_of
from fitloom.operators.joins import lookup_join
from fitloom.operators.ranking import number_rows


class StackedCells(NamedTuple):
    """Unpivoted data, one row per cell. ``slot`` indexes the source column; ``holders[slot]`` is its value column."""

    rows: DataFrame
    holders: list[str]

    @property
    def value_columns(self) -> list[str]:
        return list(dict.fromkeys(self.holders))


def stack_cells(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> StackedCells:
    """Unpivot mixed-type columns into one value column per type, so that they can be processed in a single shuffle."""
    dtypes = [df.schema[name].dataType.simpleString() for name in columns]
    column_by_dtype = {
        dtype: f"value_{index}" for index, dtype in enumerate(dict.fromkeys(dtypes))
    }
    typed_nulls = {
        dtype: lit(None).cast(dtype).alias(value_col)
        for dtype, value_col in column_by_dtype.items()
    }

    def build_struct(slot: int) -> Column:
        dtype = dtypes[slot]
        values = typed_nulls | {
            dtype: col(quote(columns[slot])).cast(dtype).alias(column_by_dtype[dtype])
        }
        return struct(lit(slot).alias("slot"), *values.values())

    unpivoted = df.select(
        *quote_all(id_columns), inline(array(*map(build_struct, range(len(columns)))))
    )
    return StackedCells(unpivoted, [column_by_dtype[dtype] for dtype in dtypes])


@dataclass
class Dictionary:
    """A mapping from each column's distinct values, including null, to zero-based codes."""

    columns: list[str]
    holders: list[str]
    sizes: list[int]
    text_bytes: list[int]
    table: DataFrame | None

    def size(self, column: str) -> int:
        return self.sizes[self.columns.index(column)]

    def entries(self, column: str, code_column: str = "code") -> DataFrame:
        slot = self.columns.index(column)
        return (
            self.table.filter(col("slot") == slot)
            .select(self.holders[slot], "code")
            .toDF(column, code_column)
        )

    def add_codes(self, df: DataFrame, outputs: Mapping[str, str]) -> DataFrame:
        """Add a code column, named in ``outputs``, for each input column. Values unseen during fitting map to null."""
        encoded = df
        for column, size, n_bytes in zip(self.columns, self.sizes, self.text_bytes):
            encoded = lookup_join(
                encoded,
                self.entries(column, outputs[column]),
                [column],
                size,
                n_bytes,
                keys_from=df,
            )
        return encoded


def build_dictionary(
    df: DataFrame, columns: Sequence[str], first_seen_by: str | None = None
) -> Dictionary:
    """Assign codes in ascending value order with nulls last, or by each value's minimum ``first_seen_by`` key."""
    if not columns:
        return Dictionary([], [], [], [], None)
    cells = stack_cells(df, columns, [first_seen_by] if first_seen_by else [])
    if first_seen_by:
        values = cells.rows.groupBy("slot", *cells.value_columns).agg(
            F.min(quote(first_seen_by)).alias("first_seen")
        )
        order = ["first_seen"]
    else:
        values = cells.rows.distinct()
        order = [asc_nulls_last(name) for name in cells.value_columns]
    text_bytes = sum_of(
        coalesce(octet_length(field.name), lit(0))
        for field in values.schema
        if is_text(field)
    )
    numbered = number_rows(values, order, "code", section="slot", weight=text_bytes)
    slots = range(len(columns))
    sizes = [numbered.sizes[slot] for slot in slots]
    byte_counts = [numbered.weights[slot] for slot in slots]
    return Dictionary(list(columns), cells.holders, sizes, byte_counts, numbered.rows)
