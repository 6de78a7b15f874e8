"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log2, octet_length, struct

from fitloom.cluster import checkpoint, get_shared_dir
from fitloom.functions.arrays import apply_batch_udf, map_batches
from fitloom.functions.expressions import quote, sum_of
from fitloom.llm.words import SLICE_BYTES, text_slices
from fitloom.operators.joins import lookup_join
from fitloom.operators.ranking import number_rows

ROW_GROUP_BYTES = 32 * 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to about two text slices, unless a batch size is already configured.

    The JVM and the Python worker each hold several off-heap copies of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(SLICE_BYTES * 15 // 8))


def stored(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint and immediately free the upstream shuffle files."""
    return checkpoint(df, free_shuffles=True)


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Materialize as Parquet in the shared directory, which is far smaller than a checkpoint for text and token ids."""
    path = f"{get_shared_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_or_salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    row_bytes: Column | int = 0,
) -> DataFrame:
    """Null-safe join to a materialized table: broadcast it if its measured size allows, otherwise salt hot keys.

    ``row_bytes`` is the per-row size of the table's array and binary values; string columns are measured here.
    """
    string_sizes = (
        octet_length(coalesce(quote(name), lit("")))
        for name, dtype in table.dtypes
        if dtype == "string"
    )
    n_rows, n_bytes = table.agg(
        F.count("*"), F.sum(sum_of(string_sizes) + row_bytes)
    ).first()
    return lookup_join(rows, table, on, n_rows, n_bytes or 0, how)


def most_frequent(table: DataFrame, count: Column | str, limit: int) -> pa.Table:
    """Collect the top ``limit`` rows by ``count``, then by the first column. Only rows near the cutoff are sorted."""
    count = col(count) if isinstance(count, str) else count
    bucket = floor(16 * log2(count))
    for cutoff, n_rows in sorted(table.groupBy(bucket).count().collect(), reverse=True):
        if n_rows > limit:
            ranked = number_rows(
                table.filter(bucket == cutoff),
                [count.desc(), table.columns[0]],
                "_place",
            ).rows
            return (
                table.filter(bucket > cutoff)
                .union(ranked.filter(col("_place") < limit).drop("_place"))
                .toArrow()
            )
        limit -= n_rows
    return table.toArrow()


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield a task's rows in size-bounded batches, then release unused Arrow memory to the OS.

    Idle workers stay alive and would otherwise each retain their peak memory allocation.
    """
    yield from (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], n_bytes)
    )
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    n_bytes: int = SLICE_BYTES,
):
    """Apply ``func`` to size-bounded batches with a ``text`` column. It must return arrays keyed by column name."""
    return map_batches(
        df,
        lambda batches: map(
            pa.record_batch, map(func, iter_text_batches(batches, n_bytes))
        ),
        schema,
    )


def apply_text_udf(
    func: Callable[..., pa.Array], result_type: str, text: Column, *others: Column
) -> Column:
    """Compute a column by applying ``func`` to size-bounded slices of ``text`` and ``others``."""

    def apply_in_slices(args: pa.StructArray) -> pa.Array:
        slices = text_slices(args.field(0))
        return pa.concat_arrays(
            [func(*args[row_slice].flatten()) for row_slice in slices]
        )

    return apply_batch_udf(
        apply_in_slices, struct(text.cast("string"), *others), result_type
    )


def unpack_row_struct(df: DataFrame, **overrides: Column) -> DataFrame:
    """Select the fields of the ``row`` struct plus ``overrides``, which replace matching columns case-insensitively.

    Operators wrap each input row in this struct so its column names cannot collide with their intermediate columns.
    """
    names = df.schema["row"].dataType.names
    columns = {
        name.lower() if name.lower() in overrides else name: col("row")[name]
        for name in names
    }
    return df.select(
        *(column.alias(name) for name, column in (columns | overrides).items())
    )
