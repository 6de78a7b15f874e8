"""Helpers for creating and collecting small DataFrames and fingerprinting input tables."""

import hashlib
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.errors import InputError


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a single-partition DataFrame from local rows, e.g. fitted statistics. Scans need no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``InputError`` rather than truncating if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise InputError(f"There are more than {limit} {description}")
    return rows


def table_fingerprint(df: DataFrame) -> dict[str, str]:
    """Fingerprint an input by its schema and a hash of its file paths, without reading the data."""
    paths = "\n".join(sorted(df.inputFiles()))
    return {
        "columns": df.schema.simpleString(),
        "files": hashlib.sha256(paths.encode()).hexdigest(),
    }
