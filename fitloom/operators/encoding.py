"""Categorical encoders: label, one-hot, dummy, base-N and hashing."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, combinations_with_replacement, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    coalesce,
    col,
    concat,
    conv,
    floor,
    instr,
    lit,
    md5,
    size,
    when,
)

from fitloom.errors import InputError
from fitloom.functions.cells import numeric_columns
from fitloom.functions.expressions import quote, quote_all, sum_of
from fitloom.operators.dictionary import Dictionary, build_dictionary, stack_cells
from fitloom.operators.validation import require_columns, require_complete
from fitloom.sources.tables import collect_at_most
from fitloom.stages import ROW_KEY, Fitted, Step

NULL_LEVEL = "nan"


def _other_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    require_columns(df, columns)
    return [name for name in df.columns if name not in columns]


def _with_codes(
    df: DataFrame, dictionary: Dictionary
) -> tuple[DataFrame, dict[str, str]]:
    """Add a code column per dictionary column. Return the DataFrame and a map from input to code column names."""
    require_columns(df, dictionary.columns)
    code_cols = {
        name: f"_code_{index}" for index, name in enumerate(dictionary.columns)
    }
    return dictionary.add_codes(df, code_cols), code_cols


@dataclass(eq=False)
class LabelEncoderModel(Fitted):
    """Replace values with their label index. With ``ordinal``, encoded columns are cast to double and placed first."""

    dictionary: Dictionary
    ordinal: bool = False

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded_df, code_cols = _with_codes(dataset, self.dictionary)
        if not self.ordinal:
            return encoded_df.select(
                *(
                    col(quote(code_cols.get(name, name))).alias(name)
                    for name in dataset.columns
                )
            )
        ordinal_cols = (
            col(code).cast("double").alias(name) for name, code in code_cols.items()
        )
        return encoded_df.select(
            *ordinal_cols, *quote_all(_other_columns(dataset, list(code_cols)))
        )


@dataclass(eq=False)
class LabelEncoder(Step):
    """Index each column's distinct values from 0 in sort order: numbers by value, strings by code point, nulls last."""

    columns: Sequence[str]
    ordinal: bool = False

    def _fit(self, dataset: DataFrame) -> LabelEncoderModel:
        require_complete(
            dataset,
            numeric_columns(dataset, exclude=_other_columns(dataset, self.columns)),
        )
        return LabelEncoderModel(build_dictionary(dataset, self.columns), self.ordinal)


def _indicator_name(column: str) -> Column:
    return concat(
        lit(f"{column}_"), coalesce(col(quote(column)).cast("string"), lit(NULL_LEVEL))
    )


@dataclass(eq=False)
class OneHotEncoderModel(Fitted):
    """Replace columns with a sparse encoding: ``width``, the active ``positions`` and their ``indicator_names``."""

    dictionary: Dictionary

    @property
    def starts(self) -> dict[str, int]:
        return dict(
            zip(self.dictionary.columns, [0, *accumulate(self.dictionary.sizes)])
        )

    def names(self) -> DataFrame:
        """Return the ``position`` and ``indicator_name`` of every indicator."""
        indicator_dfs = (
            self.dictionary.entries(name).select(
                (col("code") + offset).alias("position"),
                _indicator_name(name).alias("indicator_name"),
            )
            for name, offset in self.starts.items()
        )
        return reduce(DataFrame.unionByName, indicator_dfs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded_df, code_cols = _with_codes(dataset, self.dictionary)
        positions = (
            (col(code_cols[name]) + offset).cast("int")
            for name, offset in self.starts.items()
        )
        names = (
            when(col(code).isNotNull(), _indicator_name(name))
            for name, code in code_cols.items()
        )
        return encoded_df.select(
            *quote_all(_other_columns(dataset, list(code_cols))),
            lit(sum(self.dictionary.sizes)).cast("int").alias("width"),
            array_compact(array(*positions)).alias("positions"),
            array_compact(array(*names)).alias("indicator_names"),
        )


@dataclass(eq=False)
class OneHotEncoder(Step):
    """Encode each distinct value, including null, as a sparse indicator. Supports any cardinality."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> OneHotEncoderModel:
        require_columns(dataset, self.columns)
        return OneHotEncoderModel(build_dictionary(dataset, self.columns))


@dataclass(eq=False)
class DummyEncoderModel(Fitted):
    """Replace columns with a 0/1 ``<column>_<level>`` column per level (possibly null). Unknown values get zeros."""

    levels: dict[str, list]

    def indicators(self) -> dict[str, Column]:
        """Return indicator expressions by name. Spark ignores case, so names that would collide get a ``_`` suffix."""
        indicators, used_names = {}, set()
        for column, levels in self.levels.items():
            for level in levels:
                name = f"{column}_{NULL_LEVEL if level is None else level}"
                while name.lower() in used_names:
                    name += "_"
                used_names.add(name.lower())
                indicators[name] = col(quote(column)).eqNullSafe(level).cast("int")
        return indicators

    def _transform(self, dataset: DataFrame) -> DataFrame:
        indicators = (
            indicator.alias(name) for name, indicator in self.indicators().items()
        )
        return dataset.select(
            *quote_all(_other_columns(dataset, list(self.levels))), *indicators
        )


@dataclass(eq=False)
class DummyEncoder(Step):
    """Create a named indicator column per sorted level, optionally dropping the first or adding one for null.

    Fitting fails if there are more than ``max_columns`` levels; use ``OneHotEncoder`` for higher cardinality.
    """

    columns: Sequence[str]
    drop_first: bool = False
    null_level: bool = False
    max_columns: int = 10_000

    def _fit(self, dataset: DataFrame) -> DummyEncoderModel:
        require_columns(dataset, self.columns)
        levels = {name: [] for name in self.columns}
        if self.columns:
            stacked = stack_cells(dataset, self.columns)
            values_df = (
                stacked.rows
                if self.null_level
                else stacked.rows.dropna("all", subset=stacked.value_columns)
            )
            for row in collect_at_most(
                values_df.distinct(),
                self.max_columns,
                "levels; use the sparse OneHotEncoder",
            ):
                levels[self.columns[row.slot]].append(row[stacked.holders[row.slot]])
        ordered = {
            name: sorted(values, key=lambda level: (level is None, level))
            for name, values in levels.items()
        }
        return DummyEncoderModel(
            {name: values[self.drop_first :] for name, values in ordered.items()}
        )


def extract_digits(code: Column, max_code: int, base: int) -> list[Column]:
    """Return the digits of ``code`` in ``base``, most significant first, zero-padded to the width of ``max_code``."""
    if base < 2:
        raise InputError("The base must be at least 2")
    place_values = [1]
    while place_values[0] * base <= max_code:
        place_values.insert(0, place_values[0] * base)
    return [
        (floor(code / place_value) % base).cast("int") for place_value in place_values
    ]


@dataclass(eq=False)
class BaseNEncoderModel(Fitted):
    """Replace columns with the digits ``<column>_0, <column>_1, ...`` of 1-based codes. Unseen values get code 0."""

    dictionary: Dictionary
    base: int = 2

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded_df, code_cols = _with_codes(dataset, self.dictionary)
        columns = {}
        for name in dataset.columns:
            if name in code_cols:
                digits = extract_digits(
                    coalesce(col(code_cols[name]) + 1, lit(0)),
                    self.dictionary.size(name),
                    self.base,
                )
                columns |= {
                    f"{name}_{index}": digit for index, digit in enumerate(digits)
                }
            else:
                columns[name] = col(quote(name))
        return encoded_df.select(
            *(column.alias(name) for name, column in columns.items())
        )


@dataclass(eq=False)
class BaseNEncoder(Step):
    """Index values by first appearance and encode the index as base-N digits. Compact for high-cardinality columns."""

    columns: Sequence[str]
    base: int = 2
    key: str = ROW_KEY

    def _fit(self, dataset: DataFrame) -> BaseNEncoderModel:
        require_columns(dataset, [*self.columns, self.key])
        return BaseNEncoderModel(
            build_dictionary(dataset, self.columns, first_seen_by=self.key), self.base
        )


@dataclass(eq=False)
class HashingEncoder(Fitted):
    """Replace columns with counts ``col_0, col_1, ...`` of non-null values, bucketed by MD5 modulo ``n_buckets``."""

    columns: Sequence[str]
    n_buckets: int = 8

    def _bucket(self, column: str) -> Column:
        """Compute the 128-bit digest modulo ``n_buckets`` from its last hex digit if possible, else by 32-bit words."""
        digest = md5(col(quote(column)).cast("string"))
        if 16 % self.n_buckets == 0:
            return (
                instr(lit("0123456789abcdef"), digest.substr(32, 1)) - 1
            ) % self.n_buckets
        weights = {
            25 - 8 * word_index: pow(2, 32 * word_index, self.n_buckets)
            for word_index in range(4)
        }
        terms = (
            conv(digest.substr(start, 8), 16, 10).cast("long") * weight
            for start, weight in weights.items()
        )
        return sum_of(terms) % self.n_buckets

    def _transform(self, dataset: DataFrame) -> DataFrame:
        passthrough_cols = quote_all(_other_columns(dataset, self.columns))
        hashed_df = dataset.select(
            *passthrough_cols, array(*map(self._bucket, self.columns)).alias("_buckets")
        )
        counts = (
            size("_buckets") - size(array_remove("_buckets", bucket))
            for bucket in range(self.n_buckets)
        )
        return hashed_df.select(
            *passthrough_cols,
            *(count.alias(f"col_{i}") for i, count in enumerate(counts)),
        )


def polynomial_terms(columns: Sequence[str], degree: int) -> dict[str, Column]:
    """Return every monomial of degree 1 to ``degree``, keyed by names such as ``a``, ``a^2`` and ``a*b``."""
    if degree < 1:
        raise InputError("The degree must be at least 1")
    terms = {}
    for term_degree in range(1, degree + 1):
        for factors in combinations_with_replacement(columns, term_degree):
            powers = ((name, len(list(repeats))) for name, repeats in groupby(factors))
            term_name = "*".join(
                name if power == 1 else f"{name}^{power}" for name, power in powers
            )
            terms[term_name] = reduce(
                operator.mul, (col(quote(name)).cast("double") for name in factors)
            )
    return terms
