"""Row numbers and running totals over a global ordering.

A window over a whole table, or over one large group, runs in a single task. To avoid that, rows are split into
balanced range partitions; each is processed independently and then offset by the totals of the preceding ones.
The partitions are checkpointed because Spark samples the range boundaries, which would change on recomputation.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from fitloom.cluster import checkpoint
from fitloom.functions.expressions import array_literal, quote, quote_all
from fitloom.stages import ROW_KEY

# monotonically_increasing_id() stores the per-partition row index in this many low bits, and the partition ID above.
_POSITION_BITS = 33


class NumberedRows(NamedTuple):
    """Numbered rows, with the row count and total ``weight`` of each section."""

    rows: DataFrame
    sizes: Counter
    weights: Counter


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "position",
    section: str | None = None,
    weight: Column | str | None = None,
) -> NumberedRows:
    """Assign zero-based row numbers, sorted by ``order``.

    ``section`` names a low-cardinality column of small non-negative integers, such as a class index.
    Numbering restarts for each of its values.
    """
    sort_keys = [
        quote(key) if isinstance(key, str) else key
        for key in [*([section] if section else []), *order]
    ]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_df = checkpoint(
        sorted_df.withColumn("_serial", monotonically_increasing_id())
    )

    partition_id = shiftright("_serial", _POSITION_BITS).cast("int")
    section_id = col(quote(section)) if section else lit(0)
    subtotals_df = (
        sorted_df.select(partition_id, section_id, lit(0) if weight is None else weight)
        .toDF("part", "section", "weight")
        .groupBy("part", "section")
        .agg(count("*").alias("size"), F.sum("weight").alias("weight"))
    )
    partition_sizes = Counter()
    sizes = Counter()
    weights = Counter()
    for row in subtotals_df.collect():
        partition_sizes[row.part] += row.size
        sizes[row.section] += row.size
        weights[row.section] += row.weight or 0

    def get_offsets(counts: Counter) -> Column:
        return array_literal(
            [0, *accumulate(counts[i] for i in range(max(counts, default=0)))], "bigint"
        )

    position = (
        col("_serial").bitwiseAND(2**_POSITION_BITS - 1)
        + get_offsets(partition_sizes)[partition_id]
        - get_offsets(sizes)[section_id]
    )
    return NumberedRows(
        sorted_df.select(*quote_all(df.columns), position.alias(name)), sizes, weights
    )


def with_row_key(df: DataFrame, key: str = ROW_KEY) -> DataFrame:
    """Add a surrogate key in stored row order if ``key`` is missing. Checkpointing keeps the key stable."""
    if key in df.columns:
        return df
    return checkpoint(df.select(monotonically_increasing_id().alias(key), "*"))


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add an inclusive running total ``<name>_so_far`` and a total ``<name>_total`` per group for ``sum_cols``.

    Supports any number and size of groups. Rows in a group that tie on ``order`` share the same running total.
    """
    df = df.withColumn("_group", struct(quote_all(group_cols) or [lit(0)]))
    partitioned_df = df.repartitionByRange(*quote_all(group_cols), quote(order))
    partitioned_df = checkpoint(
        partitioned_df.withColumn("_part", spark_partition_id())
    )

    subtotals_df = partitioned_df.groupBy("_group", "_part").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    group_window = Window.partitionBy("_group")
    offsets_df = subtotals_df.select(
        "_group",
        "_part",
        *(
            (F.sum(name).over(group_window.orderBy("_part")) - col(name)).alias(
                f"{name}_so_far"
            )
            for name in sum_cols
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sum_cols),
    )
    running_window = Window.partitionBy("_group", "_part").orderBy(quote(order))
    totals = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(running_window)
        for name in sum_cols
    }
    return (
        partitioned_df.join(offsets_df, ["_group", "_part"])
        .withColumns(totals)
        .drop("_group", "_part")
    )
