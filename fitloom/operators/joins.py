"""Join helpers that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from fitloom.cluster import parallelism
from fitloom.errors import InputError
from fitloom.functions.expressions import quote, quote_all
from fitloom.operators.validation import require_columns
from fitloom.stages import ROW_KEY

MAX_BROADCAST_BYTES = 64 * 2**20
BYTES_PER_ENTRY = 64
HOT_KEY_FRACTION = 0.002


def _null_safe_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping a single copy of the join key columns."""
    key_aliases = {name: f"_match_{index}" for index, name in enumerate(on)}
    condition = [
        col(quote(name)).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Perform a shuffle join that salts hot keys in ``rows`` and replicates the matching ``table`` rows per salt.

    A single scan detects at most ``1 / HOT_KEY_FRACTION`` hot keys. Pass ``keys_from`` if a DataFrame with the
    same keys is cheaper to scan than ``rows``.
    """
    # The hash depends on the data type, so cast the join keys on both sides to their types in ``rows``.
    key_hash = xxhash64(
        *(
            col(quote(name)).try_cast(rows.schema[name].dataType.simpleString())
            for name in on
        )
    )
    hot_hashes = (
        (keys_from or rows)
        .select(key_hash.alias("digest"))
        .freqItems(["digest"], HOT_KEY_FRACTION)
        .first()[0]
    )
    is_hot = key_hash.isin(hot_hashes) if hot_hashes else lit(False)
    n_salts = min(parallelism(rows.sparkSession), round(1 / HOT_KEY_FRACTION))
    row_hash = xxhash64(
        *(
            quote(field.name)
            for field in rows.schema
            if isinstance(field.dataType, AtomicType)
        )
    )
    salted_df = rows.withColumn(
        "_salt", when(is_hot, pmod(row_hash, lit(n_salts)).cast("int")).otherwise(0)
    )
    replicated_df = table.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    )
    return _null_safe_join(salted_df, replicated_df, [*on, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    n_entries: int,
    extra_bytes: int = 0,
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``table`` to ``rows``, broadcasting it if small enough. Otherwise, non-streaming inputs use a salted join.

    ``extra_bytes`` is the total size of the lookup table's string and array values.
    """
    if n_entries * BYTES_PER_ENTRY + extra_bytes <= MAX_BROADCAST_BYTES:
        return _null_safe_join(rows, broadcast(table), on, how)
    if rows.isStreaming:
        return _null_safe_join(rows, table, on, how)
    return salted_join(rows, table, on, how, keys_from)


def align_by_key(
    left: DataFrame,
    right: DataFrame,
    key: str = ROW_KEY,
    sides: Sequence[str] = ("left", "right"),
) -> DataFrame:
    """Full outer join two DataFrames on the row key, adding ``in_<side>`` flags for the inputs containing each row."""
    require_columns(left, [key])
    require_columns(right, [key])
    overlapping_cols = sorted(set(left.columns) & set(right.columns) - {key})
    if overlapping_cols:
        raise InputError(f"Both tables have the columns: {', '.join(overlapping_cols)}")
    flags = [f"in_{side}" for side in sides]
    joined_df = left.withColumn(flags[0], lit(True)).join(
        right.withColumn(flags[1], lit(True)), key, "full"
    )
    data_cols = [name for name in joined_df.columns if name not in flags]
    return joined_df.select(
        *quote_all(data_cols),
        *(col(quote(flag)).isNotNull().alias(flag) for flag in flags),
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str = ROW_KEY) -> DataFrame:
    """Return the rows of ``df`` whose key appears in ``keys_df`` (left semi join), preserving all columns in order."""
    return df.join(keys_df.select(quote(key)), key, "left_semi").select(
        quote_all(df.columns)
    )
