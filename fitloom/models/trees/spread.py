"""Score a forest too large to broadcast. Subtrees stay in a DataFrame, and rows are shuffled to each subtree group."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
)

from fitloom.cluster import checkpoint, checkpoint_and_count, parallelism
from fitloom.functions.arrays import (
    map_batches,
    pack_arrays,
    to_matrix,
    to_vector,
    unpack_arrays,
    assemble_vector,
)
from fitloom.models.base import Predictor
from fitloom.models.blocks import BLOCK_BYTES, coalesce_batches
from fitloom.models.trees.groves import (
    TopTree,
    rows_by_subtree_group,
    plan_shuffle_batches,
    waves,
)
from fitloom.models.trees.tree import Tree
from fitloom.operators.joins import lookup_join
from fitloom.operators.space import group_indices_by_label
from fitloom.operators.validation import all_present, require_numeric

# A subtree group is replicated across tasks only when the point count exceeds both this and the training row count.
MIN_POINTS_PER_COPY = 2**18
# Buffer this many bytes of points before scoring, so each subtree is deserialized once per flush.
MAX_BUFFERED_POINT_BYTES = 4 * BLOCK_BYTES
# Votes are shuffled as packed arrays and aggregated in buckets of this many consecutive point IDs.
POINTS_PER_BUCKET = 2**15
BUCKETS_PER_TASK = 32

_ROUTED_POINT_SCHEMA = "grove BIGINT, copy BIGINT, points BINARY"
_VOTE_SCHEMA = "tally BIGINT, votes BINARY"


def _to_vote_batch(ids: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    """Serialize the vote sums into one record per bucket. ``ids`` must be distinct."""
    buckets, offsets = np.divmod(ids, POINTS_PER_BUCKET)
    rows_by_bucket = dict(group_indices_by_label(buckets))
    payloads = [
        pack_arrays(offsets[rows].astype(np.uint16), sums.take(rows, axis=0))
        for rows in rows_by_bucket.values()
    ]
    return pa.record_batch({"tally": list(rows_by_bucket), "votes": payloads})


def _to_output_batch(ids: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"id": ids} | {f"output_{i}": column for i, column in enumerate(sums.T)}
    )


def _aggregate_votes(
    n_outputs: int, form: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the votes per point and yield ``form(ids, sums)`` for each bucket. The input must be grouped by bucket."""
    records = (
        record for batch in batches for record in zip(*batch.to_pydict().values())
    )
    for bucket, bucket_records in groupby(records, lambda record: record[0]):
        totals = np.zeros((POINTS_PER_BUCKET, n_outputs))
        has_votes = np.zeros(POINTS_PER_BUCKET, bool)
        for offsets, sums in (unpack_arrays(payload) for _, payload in bucket_records):
            totals[offsets], has_votes[offsets] = (
                totals.take(offsets, axis=0) + sums,
                True,
            )
        yield form(
            bucket * POINTS_PER_BUCKET + np.flatnonzero(has_votes), totals[has_votes]
        )


def _predict_top_trees(
    crowns: Mapping[int, TopTree], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum each point's predictions over the trees where it reaches a top-tree leaf that has no subtree group."""
    for table in coalesce_batches(batches):
        points = to_matrix(table["_point"])
        values_and_trees = (
            (top_tree.tree.value * (top_tree.groves < 0)[:, None], top_tree.tree)
            for top_tree in crowns.values()
        )
        yield _to_vote_batch(
            to_vector(table["id"]),
            sum(values[tree.leaves(points)] for values, tree in values_and_trees),
        )


def _route_points(
    crowns: Mapping[int, TopTree],
    shipment: Sequence[int],
    n_copies: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Route each coalesced batch's points to the subtree groups in ``shipment``, picking one replica of each group."""
    for table in coalesce_batches(batches):
        ids = to_vector(table["id"])
        points = np.asfortranarray(to_matrix(table["_point"]))
        for group_id, rows in rows_by_subtree_group(crowns.values(), shipment, points):
            replica_id = hash((int(ids[0]), group_id)) % n_copies
            payload = pack_arrays(ids[rows], points.T.take(rows, axis=1))
            yield pa.record_batch(
                {"grove": [group_id], "copy": [replica_id], "points": [payload]}
            )


def _flush_buffered_points(
    crowns: Mapping[int, TopTree], grove: int, subtrees: Mapping, buffer: list
) -> pa.RecordBatch:
    """Score the buffered points and clear the buffer.

    A top-tree leaf that received no rows from its tree's resample has no subtree, so its own value is used.
    """
    ids, columns = map(np.hstack, zip(*buffer))
    buffer.clear()
    sums = np.zeros((len(ids), next(iter(crowns.values())).tree.value.shape[1]))
    all_rows = np.arange(len(ids))
    for tree_id, top_tree in crowns.items():
        matched_rows, nodes = top_tree.buds_in([grove], columns.T, all_rows)
        for node, indices in group_indices_by_label(nodes):
            rows = matched_rows[indices]
            values = top_tree.tree.value[node]
            if node in subtrees[tree_id]:
                values = Tree.from_bytes(subtrees[tree_id][node]).values(
                    columns.take(rows, axis=1).T
                )
            sums[rows] = sums.take(rows, axis=0) + values
    return _to_vote_batch(ids, sums)


def _predict_subtree_groups(
    crowns: Mapping[int, TopTree], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum each routed point's predictions over its subtree group. A group's subtrees must precede its points."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for group_id, group_rows in groupby(rows, lambda row: row["grove"]):
        subtrees = defaultdict(dict)
        buffer = []
        n_bytes = 0
        for row in group_rows:
            if row["points"] is None:
                subtrees[row["tree"]][row["node"]] = row["nodes"]
                continue
            buffer.append(unpack_arrays(row["points"]))
            n_bytes += buffer[-1][1].nbytes
            if n_bytes >= MAX_BUFFERED_POINT_BYTES:
                yield _flush_buffered_points(crowns, group_id, subtrees, buffer)
                n_bytes = 0
        if buffer:
            yield _flush_buffered_points(crowns, group_id, subtrees, buffer)


@dataclass(eq=False)
class DistributedForestModel(Predictor):
    """Distributed equivalent of ``ForestModel``, with identical predictions. ``n_rows`` is the training row count."""

    scores_batches: ClassVar[bool] = False

    crowns: list[TopTree]
    branches: DataFrame
    importances: np.ndarray
    n_rows: int

    @property
    def _outputs(self) -> list[str]:
        return [f"output_{i}" for i in range(self.crowns[0].tree.value.shape[1])]

    def _votes_in(
        self,
        crowns: Mapping[int, TopTree],
        shipment: Sequence[int],
        points: DataFrame,
        n_points: int,
    ) -> DataFrame:
        """Compute the votes for ``points`` from the subtree groups in ``shipment``."""
        n_copies = max(math.ceil(n_points / max(self.n_rows, MIN_POINTS_PER_COPY)), 1)
        tree_filter = col("tree").between(min(crowns), max(crowns))
        subtrees_df = self.branches.filter(
            tree_filter & col("grove").between(shipment[0], shipment[-1])
        )
        replica_id = explode(sequence(lit(0).cast("long"), lit(n_copies - 1))).alias(
            "copy"
        )
        combined_df = map_batches(
            points,
            partial(_route_points, crowns, shipment, n_copies),
            _ROUTED_POINT_SCHEMA,
        ).unionByName(
            subtrees_df.select("grove", "tree", "node", "nodes", replica_id),
            allowMissingColumns=True,
        )
        n_partitions = max(
            min(
                len(shipment) * n_copies, n_points * len(crowns) // MIN_POINTS_PER_COPY
            ),
            1,
        )
        n_partitions = max(
            n_partitions, len(shipment) // parallelism(points.sparkSession)
        )
        partition_id = (col("copy") * len(shipment) + col("grove")).cast("int")
        combined_df = combined_df.repartitionById(
            n_partitions, partition_id
        ).sortWithinPartitions("grove", asc_nulls_last("tree"))
        return map_batches(
            combined_df, partial(_predict_subtree_groups, crowns), _VOTE_SCHEMA
        )

    def _summed_votes(self, points: DataFrame, n_points: int) -> DataFrame:
        """Sum each point's votes over all trees.

        Partial sums are checkpointed between shuffle batches, so only one batch's shuffle data is on disk at a time.
        """

        def sum_votes(
            vote_dfs: Sequence[DataFrame],
            form: Callable = _to_vote_batch,
            schema: str = _VOTE_SCHEMA,
        ) -> DataFrame:
            partitioned_df = (
                reduce(DataFrame.union, vote_dfs)
                .repartition(n_partitions, "tally")
                .sortWithinPartitions("tally")
            )
            return map_batches(
                partitioned_df,
                partial(_aggregate_votes, len(self._outputs), form),
                schema,
            )

        min_partitions = min(
            parallelism(points.sparkSession), n_points // POINTS_PER_BUCKET
        )
        n_partitions = max(
            min_partitions, n_points // (POINTS_PER_BUCKET * BUCKETS_PER_TASK), 1
        )
        accumulated_dfs, pending_dfs = [], []
        for top_trees in waves(self.crowns):
            if any(
                (top_tree.groves[top_tree.tree.is_leaf] < 0).any()
                for top_tree in top_trees.values()
            ):
                accumulated_dfs.append(
                    map_batches(
                        points, partial(_predict_top_trees, top_trees), _VOTE_SCHEMA
                    )
                )
            group_ids = np.setdiff1d(
                np.concatenate([top_tree.groves for top_tree in top_trees.values()]), -1
            ).tolist()
            for shuffle_batch in plan_shuffle_batches(
                points.sparkSession, group_ids, self.n_rows, len(self.features)
            ):
                if pending_dfs:
                    accumulated_dfs = [
                        checkpoint(
                            sum_votes(accumulated_dfs + pending_dfs), free_shuffles=True
                        )
                    ]
                pending_dfs = [
                    self._votes_in(top_trees, shuffle_batch, points, n_points)
                ]
        schema = ", ".join(["id BIGINT", *(f"{name} DOUBLE" for name in self._outputs)])
        return sum_votes(accumulated_dfs + pending_dfs, _to_output_batch, schema)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Add predictions to ``dataset``, deduplicating feature vectors first to avoid skew toward one subtree."""
        require_numeric(dataset, self.features)
        feature_vector = when(
            all_present(dataset, self.features), assemble_vector(dataset, self.features)
        )
        assembled_df = dataset.withColumn("_point", feature_vector)
        distinct_df = assembled_df.select("_point").dropna().distinct()
        points, n_points = checkpoint_and_count(
            distinct_df.withColumn("id", monotonically_increasing_id())
        )

        mean = array(*(col(name) / len(self.crowns) for name in self._outputs))
        means_df = self._summed_votes(points, n_points).select(
            "id", mean.alias("_mean")
        )

        n_bytes = 8 * (len(self.features) + len(self._outputs)) * n_points
        scored_df = lookup_join(
            assembled_df,
            checkpoint(points.join(means_df, "id").drop("id")),
            ["_point"],
            n_points,
            n_bytes,
        )
        if self.classes is None:
            return scored_df.withColumn("prediction", col("_mean")[0]).drop(
                "_point", "_mean"
            )
        return self.with_prediction(
            scored_df.withColumn("probabilities", col("_mean")).drop("_point", "_mean")
        )
