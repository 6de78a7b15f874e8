"""Parse a string column as numbers and report the values that fail to parse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from fitloom.errors import InputError
from fitloom.functions.cells import parse_number
from fitloom.functions.expressions import quote
from fitloom.operators.validation import require_columns
from fitloom.stages import ROW_KEY


def parse_numbers(
    df: DataFrame, column: str, strict: bool = False, key: str = ROW_KEY
) -> DataFrame:
    """Return each row's key, ``raw_text``, parsed ``amount`` and ``status`` (``ok``, ``missing`` or ``bad``)."""
    require_columns(df, [key, column])
    text = col(quote(column))
    status = (
        when(col("raw_text").isNull(), "missing")
        .when(col("amount").isNull(), "bad")
        .otherwise("ok")
    )
    parsed = df.select(
        quote(key), text.alias("raw_text"), parse_number(text).alias("amount")
    ).withColumn("status", status)
    if strict:
        n_invalid, first_key = (
            parsed.filter(col("status") == "bad")
            .agg(count("*"), F.min(quote(key)))
            .first()
        )
        if n_invalid:
            raise InputError(
                f"{n_invalid} cells of {column} are not numbers; the first has {key} {first_key}"
            )
    return parsed
