"""Column type checks, missing-value detection, and number and date parsing."""

import sys
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    isnan,
    lit,
    map_from_arrays,
    octet_length,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from fitloom.functions.expressions import quote

# Tokens that indicate a missing value when they match the entire string.
PLACEHOLDER_TOKENS = ("?", "!", "#", "@", "$", "%", "^", "&", "*", "~")
# Tokens parsed as null when reading an uploaded file.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")

DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
COMPACT_TIMESTAMP_PATTERN = (
    r"^([0-9]{4})([0-9]{2})([0-9]{2})T([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"
)


def is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


def is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))


def is_text(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    excluded = set(exclude)
    return [
        field.name
        for field in df.schema
        if is_numeric(field) and field.name not in excluded
    ]


def text_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    excluded = set(exclude)
    return [
        field.name
        for field in df.schema
        if is_text(field) and field.name not in excluded
    ]


def is_finite(number: Column) -> Column:
    """Return true where the value is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return number.isNotNull() & (F.abs(number.cast("double")) <= sys.float_info.max)


def is_present(field: StructField, placeholders: Sequence[str] = ()) -> Column:
    """Return true unless the value is null, a non-finite number or one of the ``placeholders`` strings."""
    column = col(quote(field.name))
    if is_floating(field):
        return is_finite(column)
    if is_text(field) and placeholders:
        # Avoid IN: it generates code per entry, and with a dozen columns the method is too large for the JIT.
        is_placeholder = array_contains(lit(list(placeholders)), column)
        max_bytes = max(len(token.encode()) for token in placeholders)
        return column.isNotNull() & (
            (octet_length(column) > max_bytes) | ~is_placeholder
        )
    return column.isNotNull()


def present_value(field: StructField, placeholders: Sequence[str] = ()) -> Column:
    """Return the column with non-finite numbers and ``placeholders`` replaced by null."""
    column = col(quote(field.name))
    return (
        when(is_present(field, placeholders), column)
        if is_floating(field) or (is_text(field) and placeholders)
        else column
    )


def nan_as_null(field: StructField) -> Column:
    column = col(quote(field.name))
    return when(~isnan(column), column) if is_floating(field) else column


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would also accept ``NaN`` and ``1d``."""
    value = text.try_cast("double")
    return when(
        text.rlike(DECIMAL_PATTERN) & (F.abs(value) <= sys.float_info.max), value
    )


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, returning null on invalid input or overflow."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def parse_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyyMMddTHHmmss`` as a date, or return null if invalid. No time zone is applied."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return (
        when(text.rlike(ISO_DATE_PATTERN), text)
        .when(text.rlike(COMPACT_TIMESTAMP_PATTERN), iso_date)
        .try_cast("date")
    )


def recode(column: Column, replacements: Mapping, keep_others: bool = False) -> Column:
    """Replace values that exactly match a mapping key. Unmapped values become null unless ``keep_others`` is set."""
    keys = lit(list(replacements))
    recoded = try_element_at(
        map_from_arrays(keys, lit(list(replacements.values()))), column
    )
    return (
        when(array_contains(keys, column), recoded).otherwise(column)
        if keep_others
        else recoded
    )
