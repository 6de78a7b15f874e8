"""Training rows cached on the executors as NumPy blocks, and aggregations over those blocks.

Iterative fits make dozens of passes over the same rows, so the rows are converted once. Tasks are stateless and
every cache can be rebuilt from its lineage, so losing an executor only costs time.
"""

import math
import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from fitloom.cluster import (
    CheckpointChain,
    checkpoint,
    resolve_hadoop_path,
    parallelism,
    get_shared_dir,
    with_small_batches,
)
from fitloom.functions.arrays import (
    chunks,
    map_batches,
    map_groups,
    to_matrix,
    to_vector,
    assemble_vector,
)
from fitloom.functions.expressions import quote
from fitloom.functions.randomness import random_bits

BLOCK_BYTES = 16 * 2**20
BATCH_BYTES = 2**20

# Limits for partitioning rows into shards.
MIN_SHARDS = 4
MIN_SHARD_ROWS = 10_000
MAX_SHARD_CELLS = 2**24
MAX_DEALT_SHARDS_PER_CORE = 8
TASKS_PER_CORE = 2
MAX_SHARDS_PER_TASK = 8
MIN_TASK_CELLS = 2**21

# Thresholds and fan-in for tree aggregation on the executors before a collect, which a fit repeats over many passes.
MAX_COLLECTED_BYTES = 2**19
MAX_DRIVER_FINALISE_BYTES = 32 * 2**20
FAN_IN = 32
# A fit whose rounds would send more than this to the driver in total stores its matrix in the shared directory.
MAX_COLLECTED_ROUNDS_BYTES = 64 * 2**20
SLICE_COLUMNS = 2**16

_ENTRY_SCHEMA = StructType(
    [StructField("key", LongType()), StructField("value", BinaryType())]
)
_SLICE_SCHEMA = "key BIGINT, value BINARY, n_rows BIGINT, n_steps DOUBLE"


@dataclass
class Block:
    """A batch of rows: random ``bits``, features ``x``, target ``y``, ``fold``, and extra training state in ``carries``."""

    bits: np.ndarray
    x: np.ndarray
    y: np.ndarray
    fold: np.ndarray
    carries: dict = field(default_factory=dict)


def add(first, second):
    """Add two numbers or arrays, recursing into tuples and lists of the same shape."""
    if isinstance(first, (tuple, list)):
        return [add(a, b) for a, b in zip(first, second, strict=True)]
    return first + second


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine Arrow batches into tables of about ``BLOCK_BYTES``."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(pending_batch.nbytes for pending_batch in pending) >= BLOCK_BYTES:
            yield pa.Table.from_batches(pending)
            pending = []
    if pending:
        yield pa.Table.from_batches(pending)


def select_block_columns(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    target: str | None = None,
    fold: str | None = None,
) -> DataFrame:
    """Select the columns needed to build a ``Block``."""
    return df.select(
        random_bits(key, "block").alias("bits"),
        assemble_vector(df, features).alias("x"),
        (col(quote(target)) if target else lit(0)).cast("double").alias("y"),
        (col(quote(fold)) if fold else lit(0)).cast("short").alias("fold"),
    )


def _block(rows: pa.Table) -> Block:
    bits, y, fold = (to_vector(rows[name]) for name in ("bits", "y", "fold"))
    return Block(bits.view(np.uint64), to_matrix(rows["x"]), y, fold)


def _entries(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Any]]:
    """Deserialize batches with ``_ENTRY_SCHEMA`` into key-value pairs."""
    for batch in batches:
        yield from zip(
            batch["key"].to_pylist(),
            (pickle.loads(value.as_buffer()) for value in batch["value"]),
        )


def _serialize_entries(entries: Iterable[tuple[int, Any]]) -> Iterator[pa.RecordBatch]:
    """Serialize key-value pairs into Arrow batches, the inverse of ``_entries``. Small entries share a batch."""
    keys, values, n_bytes = [], [], 0
    for key, value in entries:
        keys.append(key)
        values.append(pickle.dumps(value, pickle.HIGHEST_PROTOCOL))
        n_bytes += len(values[-1])
        if n_bytes >= BATCH_BYTES:
            yield pa.record_batch({"key": keys, "value": values})
            keys, values, n_bytes = [], [], 0
    if keys:
        yield pa.record_batch({"key": keys, "value": values})


def _map_entries(df: DataFrame, function: Callable[[Iterator], Iterable]) -> DataFrame:
    return map_batches(
        df,
        lambda batches: _serialize_entries(function(_entries(batches))),
        _ENTRY_SCHEMA,
    )


def _merged_by_key(
    entries: Iterable[tuple[int, Any]], merge: Callable
) -> Iterable[tuple[int, Any]]:
    totals = {}
    for key, value in entries:
        totals[key] = merge(totals[key], value) if key in totals else value
    return totals.items()


def _merge_in_tasks(partials: DataFrame, n_tasks: int, merge: Callable) -> DataFrame:
    return _map_entries(
        partials.repartition(n_tasks), partial(_merged_by_key, merge=merge)
    )


def _collect(df: DataFrame) -> Iterator[tuple[int, Any]]:
    """Run a pass and collect its entries. Workers receive one full block at a time, regardless of shard size."""
    with with_small_batches(df.sparkSession, BATCH_BYTES):
        return _entries(df.toArrow().to_batches())


def _total(
    entries: DataFrame,
    n_tasks: int,
    aggregate: Callable[[Block], Any],
    n_bytes: int,
    merge: Callable,
) -> Any:
    partials = _map_entries(
        entries,
        lambda partition: _merged_by_key(
            ((0, aggregate(block)) for _, block in partition), merge
        ),
    )
    while n_tasks > 1 and n_tasks * n_bytes > MAX_COLLECTED_BYTES:
        n_tasks = math.ceil(n_tasks / FAN_IN)
        partials = _merge_in_tasks(partials, n_tasks, merge)
    return reduce(merge, (total for _, total in _collect(partials)))


class Blocks:
    """A cached DataFrame with one pickled block per row. A shard is the set of blocks that one task aggregates.

    Spare cores run replicas of the shards, called lanes, each of which processes a different subset of a pass's items.
    If ``n_cells`` is known, a lane is only added when its work outweighs the task startup overhead.
    """

    def __init__(self, entries: DataFrame, n_shards: int, n_cells: float = math.inf):
        self._entries = entries.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._n_cores = parallelism(entries.sparkSession)
        # With many shards, each task aggregates several (up to a limit) so that fewer partial results are transferred.
        self.n_shards = max(
            min(n_shards, TASKS_PER_CORE * self._n_cores),
            math.ceil(n_shards / MAX_SHARDS_PER_TASK),
        )
        self.n_lanes = max(self._n_cores // self.n_shards, 1)
        self._n_cells, self._lanes = n_cells, {}

    @classmethod
    def of_tables(
        cls,
        df: DataFrame,
        to_block: Callable[[pa.Table], Any],
        n_shards: int | None = None,
        n_cells: float = math.inf,
    ) -> "Blocks":
        """Convert each chunk of rows with ``to_block`` and cache the results, without a shuffle."""

        def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _serialize_entries(
                (0, to_block(table)) for table in coalesce_batches(batches)
            )

        # Spark shares one cache between identical plans. A unique name stops one fit from unpersisting another's cache.
        pack.__name__ = f"pack_{uuid.uuid4().hex}"
        entries = map_batches(df, pack, _ENTRY_SCHEMA)
        blocks = cls(
            entries, n_shards or TASKS_PER_CORE * parallelism(df.sparkSession), n_cells
        )
        # Populate the cache now, as doing so in the first pass would need a second Python worker on every core.
        # With multiple lanes, populate it lazily so that each of their executors gets a copy.
        if blocks.n_lanes == 1:
            blocks._entries.count()
        return blocks

    @classmethod
    def pack(
        cls,
        rows: DataFrame,
        n_shards: int,
        prepare: Callable[[Block], Block] | None = None,
        n_cells: float = math.inf,
        deal: bool = True,
    ) -> "Blocks":
        """Cache the output of ``select_block_columns`` in ``n_shards`` even, randomly ordered shards of bounded size.

        The shuffle is skipped if ``deal`` is false, or if there are enough shards per core to balance the load anyway.
        """
        if deal and n_shards <= MAX_DEALT_SHARDS_PER_CORE * parallelism(
            rows.sparkSession
        ):
            rows = rows.repartition(n_shards, "bits").sortWithinPartitions("bits")
        return cls.of_tables(
            rows,
            (lambda table: prepare(_block(table))) if prepare else _block,
            n_shards,
            n_cells,
        )

    def map(
        self, function: Callable[[Block], Block], use_checkpoint: bool = False
    ) -> "Blocks":
        """Apply ``function`` to each block. With ``use_checkpoint``, checkpoint the result to truncate its lineage."""
        mapped = _map_entries(
            self._entries,
            lambda entries: ((key, function(block)) for key, block in entries),
        )
        return Blocks(
            checkpoint(mapped) if use_checkpoint else mapped,
            self.n_shards,
            self._n_cells,
        )

    def release(self) -> None:
        self._entries.unpersist()

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *_) -> None:
        self.release()

    def _lanes_for(self, n_items: int) -> int:
        return math.ceil(
            min(
                n_items,
                self.n_lanes,
                n_items * self._n_cells / (self.n_shards * MIN_TASK_CELLS),
            )
        )

    def _in_lanes(self, n_lanes: int) -> DataFrame:
        """Return the blocks replicated once per lane, keyed by lane index."""
        if n_lanes not in self._lanes:
            shards = self._entries.coalesce(self.n_shards)
            replicas = (
                shards.select(lit(lane).cast("long").alias("key"), "value")
                for lane in range(1, n_lanes)
            )
            self._lanes[n_lanes] = reduce(DataFrame.union, replicas, shards)
        return self._lanes[n_lanes]

    def total(
        self, aggregate: Callable[[Block], Any], n_bytes: int = 0, merge: Callable = add
    ) -> Any:
        """Apply ``aggregate`` to every block and merge the results in one pass. ``n_bytes`` is the size of one result."""
        return _total(self._in_lanes(1), self.n_shards, aggregate, n_bytes, merge)

    def emit(
        self,
        n_items: int,
        produce: Callable[[Block, int], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Return a DataFrame of the batches from ``produce(block, item_index)`` for all blocks and items, in one pass."""
        n_lanes = self._lanes_for(n_items)

        def produce_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for lane, block in _entries(batches):
                for index in range(lane, n_items, n_lanes):
                    yield from produce(block, index)

        return map_batches(
            self._entries if n_lanes == 1 else self._in_lanes(n_lanes),
            produce_batches,
            schema,
        )

    def total_each(
        self, items: Sequence, aggregate: Callable, finish: Callable, n_bytes: int
    ) -> list:
        """Sum ``aggregate(block, item)`` over all blocks in one pass and return ``finish(item, total)`` for each item.

        If the partial aggregates (``n_bytes`` per shard) are large in total, they are merged and finalised on the
        executors, and only the results are collected.
        """
        n_lanes = self._lanes_for(len(items))

        def aggregate_partition(entries: Iterator) -> Iterable:
            pairs = (
                (index, block)
                for lane, block in entries
                for index in range(lane, len(items), n_lanes)
            )
            return _merged_by_key(
                ((index, aggregate(block, items[index])) for index, block in pairs), add
            )

        def finalise_totals(entries: Iterator) -> Iterator:
            return (
                (index, finish(items[index], total))
                for index, total in _merged_by_key(entries, add)
            )

        partials = _map_entries(self._in_lanes(n_lanes), aggregate_partition)
        if n_bytes * self.n_shards <= MAX_DRIVER_FINALISE_BYTES:
            results = dict(finalise_totals(_collect(partials)))
        else:
            if self.n_shards > FAN_IN * len(items):
                partials = _merge_in_tasks(
                    partials, math.ceil(self.n_shards / FAN_IN), add
                )
            by_item = partials.repartition(min(len(items), self._n_cores), "key")
            results = dict(_collect(_map_entries(by_item, finalise_totals)))
        return [results[index] for index in range(len(items))]


class Progress(NamedTuple):
    """Row and step counts, with the trained ``values`` as a matrix or a checkpointed DataFrame of its slices."""

    n_rows: int
    n_steps: float
    values: np.ndarray | DataFrame | None


def _mean(first: Progress, second: Progress) -> Progress:
    """Average two states, weighted by row count. Double precision makes the effect of merge order negligible."""
    n_rows = first.n_rows + second.n_rows
    weight = np.float64(second.n_rows / max(n_rows, 1))
    return Progress(
        n_rows, *(a * (1 - weight) + b * weight for a, b in zip(first[1:], second[1:]))
    )


def _split_state(state: Progress) -> Iterator[tuple[int, Progress]]:
    column_slices = enumerate(chunks(state.values.shape[1], SLICE_COLUMNS))
    return (
        (index, state._replace(values=state.values[:, column_slice]))
        for index, column_slice in column_slices
    )


def _concat_slices(slices: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
    return np.hstack([values for _, values in sorted(dict(slices).items())])


def _colocate_blocks_and_slices(
    blocks: DataFrame, slices: DataFrame, n_tasks: int
) -> DataFrame:
    """Assign each block to one task and replicate all slices to every task, using a shuffle to bypass the driver."""
    assigned_blocks = blocks.select(
        spark_partition_id().alias("task"), col("value").alias("block")
    )
    replicated_slices = slices.select(
        explode(sequence(lit(0), lit(n_tasks - 1))).alias("task"), "key", "value"
    )
    return assigned_blocks.unionByName(
        replicated_slices, allowMissingColumns=True
    ).repartitionById(n_tasks, col("task"))


def _trained_slices(
    train: Callable, start: Progress, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train on a task's blocks and return slices of the mean state. If ``start`` has no values, read them from ``batches``."""
    blocks, slices = [], []
    for batch in batches:
        blocks += (
            pickle.loads(block.as_buffer())
            for block in batch["block"]
            if block.is_valid
        )
        if start.values is None:
            slices += _entries([batch.select(["key", "value"]).drop_null()])
    if slices:
        start = start._replace(values=_concat_slices(slices))
        slices.clear()
    return _serialize_entries(
        _merged_by_key(
            (entry for block in blocks for entry in _split_state(train(start, block))),
            _mean,
        )
    )


def _averaged_slices(
    finish: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for index, (n_rows, n_steps, values) in _merged_by_key(_entries(batches), _mean):
        payload = pickle.dumps(finish(values), pickle.HIGHEST_PROTOCOL)
        yield pa.record_batch(
            {
                "key": [index],
                "value": [payload],
                "n_rows": [n_rows],
                "n_steps": [float(n_steps)],
            }
        )


class Rounds:
    """Rows from ``select_block_columns``, hash-partitioned by row key into ``n_rounds`` rounds of ``n_blocks`` blocks.

    Each round has its own partition directory, so a pass over all rounds reads every block once. A round is cached on
    first read. The files are written to a new path in the shared directory and deleted when the context manager exits.
    """

    def __init__(
        self,
        rows: DataFrame,
        n_rounds: int,
        n_blocks: int,
        prepare: Callable[[Block], Block],
    ):
        def pack(group: pa.Table) -> pa.Table:
            entry = group["block"][0].as_py(), prepare(_block(group.sort_by("bits")))
            return pa.Table.from_batches(_serialize_entries([entry]))

        spark = self._spark = rows.sparkSession
        self._n_blocks = n_blocks
        self._folder = f"{get_shared_dir(spark)}/rounds-{uuid.uuid4().hex}"
        bucketed = rows.withColumn("block", pmod("bits", lit(n_rounds * n_blocks)))
        # A round waits for its slowest task, so write one file per core and spread the blocks evenly to avoid skew.
        n_files = min(n_blocks, parallelism(spark))
        blocks = map_groups(bucketed, ["block"], pack, _ENTRY_SCHEMA)
        blocks = blocks.repartitionById(n_files, (col("key") % n_blocks).cast("int"))
        blocks = blocks.withColumn("key", floor(col("key") / n_blocks))
        blocks.write.option("parquet.page.size.row.check.min", 1).partitionBy(
            "key"
        ).parquet(self._folder)
        stored_blocks = spark.read.schema(_ENTRY_SCHEMA).parquet(self._folder)
        keys = sorted(stored_blocks.select("key").distinct().collect())
        self._rounds = [
            stored_blocks.filter(col("key") == key).persist(StorageLevel.MEMORY_ONLY)
            for (key,) in keys
        ]
        self._relay, self._n_slices = CheckpointChain(), 1

    def __len__(self) -> int:
        return len(self._rounds)

    def total(
        self,
        number: int,
        train: Callable,
        start: Progress,
        finish: Callable,
        n_bytes: int,
    ) -> Progress:
        """Average ``train(start, block)`` over the blocks of round ``number`` and apply ``finish`` to the values.

        ``n_bytes`` is one block's output size across all passes. If the combined output is too large to collect, the
        executors average, finalise and checkpoint each column slice independently. Only the latest checkpoint is kept.
        """
        blocks = self._rounds[number]
        if n_bytes * self._n_blocks * len(self) <= MAX_COLLECTED_ROUNDS_BYTES:
            n_rows, n_steps, values = _total(
                blocks, self._n_blocks, partial(train, start), 0, _mean
            )
            return Progress(n_rows, float(n_steps), finish(values))

        if isinstance(start.values, DataFrame):
            task_inputs = _colocate_blocks_and_slices(
                blocks, start.values, min(self._n_blocks, parallelism(self._spark))
            )
            start = start._replace(values=None)
        else:
            task_inputs = blocks.select(col("value").alias("block"))
            self._n_slices = math.ceil(start.values.shape[1] / SLICE_COLUMNS)
        trained = map_batches(
            task_inputs, partial(_trained_slices, train, start), _ENTRY_SCHEMA
        )
        by_slice = trained.repartitionById(
            min(self._n_slices, parallelism(self._spark)), col("key").cast("int")
        )
        checkpointed = self._relay.store(
            map_batches(by_slice, partial(_averaged_slices, finish), _SLICE_SCHEMA)
        )
        return Progress(*checkpointed.select("n_rows", "n_steps").first(), checkpointed)

    @staticmethod
    def first_row(state: Progress) -> np.ndarray:
        """Return the first row of the state's values, whether they are local or distributed."""
        if isinstance(state.values, np.ndarray):
            return state.values[0].copy()
        rows = _map_entries(
            state.values, lambda slices: ((key, values[0]) for key, values in slices)
        )
        return _concat_slices(_collect(rows))

    def __enter__(self) -> "Rounds":
        return self

    def __exit__(self, *_) -> None:
        for cached in self._rounds:
            cached.unpersist()
        self._relay.clear()
        filesystem, path = resolve_hadoop_path(self._spark, self._folder)
        filesystem.delete(path, True)


def choose_shard_count(
    df: DataFrame,
    n_rows: int,
    width: int,
    min_rows: int = MIN_SHARD_ROWS,
    n_models: int = 1,
) -> int:
    """Choose a shard count that bounds shard size and uses every core when ``n_models`` are fitted in parallel.

    Each shard emits a partial aggregate per model, so fits of many models use only as many shards as they need to load
    the cores evenly, either in parallel lanes or in successive waves of tasks.
    """
    n_cores = parallelism(df.sparkSession)
    shards_for_size = max(math.ceil(n_rows * (width + 2) / MAX_SHARD_CELLS), 1)
    while n_models > 1 and n_cores % shards_for_size and shards_for_size % n_cores:
        shards_for_size += 1
    shards_for_parallelism = min(
        math.ceil(n_cores / n_models), math.ceil(n_rows / min_rows)
    )
    return max(shards_for_parallelism, shards_for_size, MIN_SHARDS // n_models, 2)


def pack_unlabelled_blocks(
    df: DataFrame, columns: Sequence[str], key: str, n_rows: int
) -> Blocks:
    return Blocks.pack(
        select_block_columns(df, columns, key),
        choose_shard_count(df, n_rows, len(columns)),
    )
