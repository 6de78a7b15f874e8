"""Input validation for pipeline steps, with errors that list the invalid columns."""

from collections.abc import Callable, Sequence
from types import SimpleNamespace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    forall,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, NumericType, StructField

from fitloom.errors import InputError
from fitloom.functions.cells import is_finite, is_numeric, is_present
from fitloom.functions.expressions import all_of, quote
from fitloom.sources.tables import small_table
from fitloom.stages import ROW_KEY


def parse_names(names: str | Sequence[str]) -> list[str]:
    """Return deduplicated column names from a sequence, or by splitting and trimming a comma-separated string."""
    if isinstance(names, str):
        names = [name.strip() for name in names.split(",") if name.strip()]
    return list(dict.fromkeys(names))


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise InputError(f"The table lacks the columns: {', '.join(missing_columns)}")


def _is_numeric_or_numeric_array(field: StructField) -> bool:
    dtype = field.dataType
    return is_numeric(field) or (
        isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType)
    )


def _is_present(field: StructField) -> Column:
    """Return a predicate for non-missing values. In a numeric array, every element must be finite."""
    if _is_numeric_or_numeric_array(field) and not is_numeric(field):
        return coalesce(forall(quote(field.name), is_finite), lit(False))
    return is_present(field)


def all_present(df: DataFrame, columns: Sequence[str]) -> Column:
    return all_of(_is_present(df.schema[name]) for name in columns)


def _missing_value_stats(field: StructField, key: str | None) -> Column:
    """Aggregate the missing-value count and, if ``key`` is given, the smallest key among the affected rows."""
    is_missing = ~_is_present(field)
    first_key = F.min(when(is_missing, col(quote(key)))) if key else lit(None)
    return struct(count_if(is_missing).alias("n_rows"), first_key.alias("first_key"))


def _collect_violations(
    df: DataFrame, columns: Sequence[str], key: str | None = None
) -> list[tuple]:
    fields = [df.schema[name] for name in columns if name in df.columns]
    violations = [
        (name, "absent", None, None) for name in columns if name not in df.columns
    ]
    violations += [
        (field.name, "text", None, None)
        for field in fields
        if not _is_numeric_or_numeric_array(field)
    ]
    if fields:
        missing_stats = df.agg(
            *(_missing_value_stats(field, key) for field in fields)
        ).first()
        violations += [
            (field.name, "missing", *stats)
            for field, stats in zip(fields, missing_stats)
            if stats[0]
        ]
    return violations


def find_violations(
    df: DataFrame, target: str, features: str | Sequence[str], key: str = ROW_KEY
) -> DataFrame:
    """Return one row per requested column and violation that blocks fitting: ``absent``, ``text`` or ``missing``."""
    violations = _collect_violations(
        df, parse_names([target, *parse_names(features)]), key
    )
    key_type = df.schema[key].dataType.simpleString()
    schema = (
        f"column_name STRING, violation STRING, n_rows BIGINT, first_row_id {key_type}"
    )
    return small_table(df.sparkSession, violations, schema)


def require_complete(df: DataFrame, columns: Sequence[str]) -> None:
    """Scan the columns and raise an ``InputError`` listing all violations, if there are any."""
    messages = {
        "absent": "is absent",
        "text": "is text",
        "missing": "has missing values",
    }
    violations = _collect_violations(df, columns)
    if violations:
        raise InputError(
            "Unusable input: "
            + "; ".join(f"{name} {messages[kind]}" for name, kind, *_ in violations)
        )


def require_numeric(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise an ``InputError`` for absent or non-numeric columns. Valid input does not trigger a scan."""
    if not all(
        name in df.columns and _is_numeric_or_numeric_array(df.schema[name])
        for name in columns
    ):
        require_complete(df, columns)


def aggregate_with_validation(
    df: DataFrame, columns: Sequence[str], **agg_funcs: Callable[[Column], Column]
) -> SimpleNamespace:
    """Apply each aggregation, such as ``mean=F.avg``, to every column and reject missing values in the same scan.

    The result has ``n_rows`` and, under each aggregation's name, an array with one value per column.
    """
    require_numeric(df, columns)
    double_cols = [col(quote(name)).cast("double") for name in columns]
    agg_exprs = (
        array(*map(agg_func, double_cols)).alias(name)
        for name, agg_func in agg_funcs.items()
    )
    n_rows, n_incomplete, *values = df.agg(
        count("*"), count_if(~all_present(df, columns)), *agg_exprs
    ).first()
    if n_incomplete:
        require_complete(df, columns)
    return SimpleNamespace(
        n_rows=n_rows,
        **{name: np.array(row, float) for name, row in zip(agg_funcs, values)},
    )
