"""Train many trees without replicating the training data for each one.

Top trees (``crowns``) are grown from aggregates, without shuffling rows. Their subtree roots (``buds``), the nodes
small enough for a single task, are then assigned to subtree groups (``groves``): subtrees of different trees that cover
mostly the same rows. A row is shuffled once to each group that needs it, no matter how many of the group's trees use
it, because the task recomputes which subtrees the row belongs to and how many times each tree sampled it. A dataset
that fits in one task is therefore shuffled once per core. The larger the dataset, the less the subtrees of independent
trees overlap; trees that share a top tree share their rows at any size.

Groups are shuffled in batches, and each batch's shuffle files are freed before the next starts. This limits disk usage
to a few copies of the dataset, regardless of the number of trees.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fitloom.cluster import checkpoint, parallelism
from fitloom.functions.arrays import (
    map_batches,
    pack_arrays,
    to_list_array,
    unpack_arrays,
)
from fitloom.models.base import Sample, TrainingSet
from fitloom.models.blocks import Block, Blocks
from fitloom.models.passes import answer, batch_by_size, run_fit, combine_fits
from fitloom.models.trees.branches import RankedRows
from fitloom.models.trees.criteria import AbsoluteError
from fitloom.models.trees.growth import Frontier, TreeBuilder
from fitloom.models.trees.thresholds import SubtreeRoot, TreeSpec, grow_top_tree
from fitloom.models.trees.tree import CODES, Bins, Tree
from fitloom.operators.quantiles import grouped_median
from fitloom.operators.space import group_indices_by_label

# Limits per subtree group: the number of data cells, and the total row count across its subtrees.
MAX_GROVE_CELLS = 2**24
MAX_SUBTREE_GROUP_WORK = 2**24
# With few trees there is little row overlap, so groups are kept smaller.
MAX_SUBTREE_GROUP_WORK_PER_TREE = 2**18
# A group holding the full dataset may be larger, since its trees need no distributed passes.
MAX_WHOLE_TABLE_CELLS = 2**25
# Each additional full-dataset group is another copy to shuffle and rank, so these groups get a higher work limit.
MAX_WHOLE_TABLE_WORK = 2**26
# Maximum copies of the dataset per shuffle batch, unless that leaves too few groups to keep all cores busy.
MAX_SHUFFLE_COPIES = 3
MIN_SHIPPED_GROVES_PER_CORE = 4
# Trees are completed and scored in batches whose top trees take at most this many bytes per task.
MAX_WAVE_BYTES = 64 * 2**20
# Maximum cells in the pilot sample used to estimate overlap. The estimates affect task placement, never results.
MAX_PILOT_CELLS = 2**21
PILOT_ROWS_PER_SUBTREE = 256
TOP_TREES_PER_BATCH = 32

_SUBTREE_SCHEMA = "grove BIGINT, tree BIGINT, node BIGINT, n_bytes BIGINT, gains ARRAY<DOUBLE>, nodes BINARY"


@dataclass
class TopTree:
    """The upper levels of a tree. ``groves`` maps each node to the group that grows its subtree, or -1 if none."""

    tree: Tree
    groves: np.ndarray

    @property
    def routing(self) -> bytes:
        """Deduplication key. Top trees with equal keys route every row to the same subtree group."""
        return b"".join(
            array.tobytes()
            for array in (self.tree.feature, self.tree.threshold, self.groves)
        )

    def buds_in(
        self, groves: Sequence[int], x: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows that reach a subtree root in the given groups, and the node each one reaches.

        Traversal stops early for all other rows.
        """
        nodes = np.flatnonzero(np.isin(self.groves, groves))
        return (
            Frontier.of(self.tree, nodes, nodes).reach(x, rows)
            if len(nodes)
            else (rows[:0], nodes)
        )


def waves(crowns: Sequence[TopTree]) -> Iterator[dict[int, TopTree]]:
    """Yield top trees keyed by tree ID, in batches small enough to send to every task."""
    for batch in batch_by_size(
        (top_tree.tree.n_bytes for top_tree in crowns), MAX_WAVE_BYTES
    ):
        yield dict(enumerate(crowns[batch], batch.start))


def plan_shuffle_batches(
    spark: SparkSession, groves: Iterable[int], n_rows: int, width: int
) -> Iterator[Sequence[int]]:
    """Split subtree group IDs into batches, one per shuffle, sized for a dataset of the given dimensions."""
    max_groups_by_size = MAX_SHUFFLE_COPIES * n_rows * (width + 2) // MAX_GROVE_CELLS
    return batched(
        groves,
        max(max_groups_by_size, MIN_SHIPPED_GROVES_PER_CORE * parallelism(spark)),
    )


def rows_by_subtree_group(
    crowns: Iterable[TopTree], group_ids: Sequence[int], x: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each group in a shuffle batch with the deduplicated indices of the rows that reach its subtree roots."""
    distinct, x, all_rows = (
        {top.routing: top for top in crowns},
        np.asfortranarray(x),
        np.arange(len(x)),
    )

    def encode_group_row_keys(top_tree: TopTree) -> np.ndarray:
        rows, nodes = top_tree.buds_in(group_ids, x, all_rows)
        return top_tree.groves[nodes].astype(np.int64) * len(x) + rows

    keys = np.zeros(0, np.int64)
    for batch in batched(distinct.values(), TOP_TREES_PER_BATCH):
        keys = np.sort(np.concatenate([keys, *map(encode_group_row_keys, batch)]))
        keys = keys[np.diff(keys, prepend=-1) > 0]
    return (
        (group_id, keys[indices] % len(x))
        for group_id, indices in group_indices_by_label(keys // len(x))
    )


class _SubtreeRegion(NamedTuple):
    """A subtree root with its work across all trees sharing it, pilot rows, their mean ranks, and held-out fold."""

    crown: TopTree
    bud: SubtreeRoot
    work: float
    pilot_rows: np.ndarray
    centre: np.ndarray
    fold: int


class _SubtreeGroupPlanner:
    """Partitions subtree roots into groups by recursive bisection along the feature where their centroids vary most."""

    def __init__(self, data: TrainingSet, blocks: Blocks, n_roots_per_tree: float):
        self._n_rows = data.n_rows
        self._max_rows = MAX_GROVE_CELLS // (data.width + 2)
        self._n_folds = max(data.n_folds, 2)
        self._share = rate = (
            min(PILOT_ROWS_PER_SUBTREE * n_roots_per_tree, MAX_PILOT_CELLS / data.width)
            / data.n_rows
        )
        self._pilot = np.zeros((0, data.width))
        if n_roots_per_tree > 1 or data.n_rows > self._max_rows:
            self._pilot = blocks.total(
                lambda b: b.x[b.bits / 2.0**64 < rate],
                merge=lambda a, b: np.vstack([a, b]),
            )
        self._ranks = np.column_stack(
            [np.sort(column).searchsorted(column) for column in self._pilot.T]
        )

    def plots(
        self,
        top_tree: TopTree,
        buds: Sequence[SubtreeRoot],
        n_trees: int,
        sample: Sample,
    ) -> Iterator[_SubtreeRegion]:
        rows_by_leaf = dict(group_indices_by_label(top_tree.tree.leaves(self._pilot)))
        fold = sample.without_fold
        for root in buds:
            rows = rows_by_leaf.get(root.node, np.zeros(0, np.intp))
            # The size of a root that covers the full dataset includes the held-out fold, so discount those rows.
            fraction = (
                1 - 1 / self._n_folds
                if fold is not None and root.size == self._n_rows
                else 1
            )
            centroid = self._ranks[rows].sum(axis=0) / max(len(rows), 1)
            yield _SubtreeRegion(
                top_tree,
                root,
                root.size * n_trees * fraction,
                rows,
                centroid,
                -1 if fold is None else fold,
            )

    def _fits(self, regions: Sequence[_SubtreeRegion]) -> bool:
        if any(region.bud.size == self._n_rows for region in regions):
            return True
        n_sampled = len(
            np.unique(np.concatenate([region.pilot_rows for region in regions]))
        )
        upper_confidence_bound = (n_sampled + 3 * math.sqrt(n_sampled) + 9) / min(
            self._share, 1
        )
        return (
            min(
                self._n_rows,
                sum(region.bud.size for region in regions),
                upper_confidence_bound,
            )
            <= self._max_rows
        )

    def divide(
        self, regions: Sequence[_SubtreeRegion], n_groups: int
    ) -> Iterator[Sequence[_SubtreeRegion]]:
        """Yield at least ``n_groups`` groups of similar work, given enough regions, splitting any oversized ones."""
        if len(regions) == 1 or n_groups <= 1 and self._fits(regions):
            yield regions
            return
        axis = np.var([region.centre for region in regions], axis=0).argmax()
        regions, n_groups = sorted(
            regions, key=lambda region: region.centre[axis]
        ), max(n_groups, 2)
        cum_work = np.cumsum([region.work for region in regions])
        split_idx = (
            int(
                np.abs(
                    cum_work[:-1] - cum_work[-1] * (n_groups // 2) / n_groups
                ).argmin()
            )
            + 1
        )
        yield from self.divide(regions[:split_idx], n_groups // 2)
        yield from self.divide(regions[split_idx:], n_groups - n_groups // 2)


def _assemble_block(payloads: Sequence[bytes]) -> Block:
    """Merge a subtree group's serialized rows into one block, sorted by ``bits``.

    Each payload is deserialized twice so that only one copy of the feature matrix is held in memory.
    """
    row_metadata = [
        (bits, y, fold) for bits, _, y, fold in map(unpack_arrays, payloads)
    ]
    bits, y, fold = map(np.concatenate, zip(*row_metadata))
    order = bits.argsort()
    positions = np.empty(len(bits), np.intp)
    x = None
    positions[order] = np.arange(len(bits))
    for _, columns, _, _ in map(unpack_arrays, payloads):
        x = (
            np.empty((len(bits), len(columns)), columns.dtype, order="F")
            if x is None
            else x
        )
        payload_positions, positions = np.split(positions, [columns.shape[1]])
        for output_column, column in zip(x.T, columns):
            output_column[payload_positions] = column
    return Block(bits[order], x, y[order], fold[order])


@dataclass
class _TreeBatch:
    """The specs, top trees and subtree roots of a batch of trees, keyed by tree ID."""

    seedlings: dict[int, TreeSpec]
    crowns: dict[int, TopTree]
    buds: dict[int, list[SubtreeRoot]]
    # Seed offsets, so that trees sharing a top tree use different random states for their subtrees.
    luck_shifts: dict[int, int]

    def assign_groves(self, data: TrainingSet, blocks: Blocks, first: int) -> range:
        """Assign subtree group IDs starting at ``first``, record them in the top trees, and return the ID range."""
        ids_by_top_tree = [
            list(ids)
            for _, ids in groupby(self.crowns, lambda tree_id: id(self.buds[tree_id]))
        ]
        planner, regions = (
            _SubtreeGroupPlanner(data, blocks, max(map(len, self.buds.values()))),
            [],
        )
        for primary_id, *other_ids in ids_by_top_tree:
            sample = self.seedlings[primary_id].sample
            regions += planner.plots(
                self.crowns[primary_id],
                self.buds[primary_id],
                1 + len(other_ids),
                sample,
            )
            for tree_id in other_ids:
                self.crowns[tree_id].groves = self.crowns[primary_id].groves
        # Training time varies by learner, so randomize the order to balance the load. Keep each fold's trees together,
        # since its held-out rows must be sent to every group that contains one of them.
        regions = [
            regions[i] for i in np.random.default_rng(0).permutation(len(regions))
        ]
        regions.sort(key=lambda region: region.fold)
        n_cores = parallelism(data.spark)
        is_whole_table = all(region.bud.size == data.n_rows for region in regions)
        max_work = min(
            MAX_WHOLE_TABLE_WORK if is_whole_table else MAX_SUBTREE_GROUP_WORK,
            MAX_SUBTREE_GROUP_WORK_PER_TREE * len(self.crowns),
        )
        n_groups = n_cores * math.ceil(
            sum(region.work for region in regions) / max_work / n_cores
        )
        groups = list(planner.divide(regions, n_groups))
        for group_id, group in enumerate(groups, first):
            for region in group:
                region.crown.groves[region.bud.node] = group_id
        return range(first, first + len(groups))

    def parcels(
        self, group_chunks: Sequence[Sequence[int]], block: Block, chunk_idx: int
    ) -> Iterator[pa.RecordBatch]:
        """Serialize a block's rows for each subtree group in one chunk of a shuffle batch.

        Cores without a shard of their own process the additional chunks.
        """
        for group_id, rows in rows_by_subtree_group(
            self.crowns.values(), group_chunks[chunk_idx], block.x
        ):
            payload = pack_arrays(
                block.bits[rows],
                block.x.T.take(rows, axis=1),
                block.y[rows],
                block.fold[rows],
            )
            yield pa.record_batch({"grove": [group_id], "rows": [payload]})

    def _branches(self, grove: int, block: Block) -> Iterator[tuple[int, int, Tree]]:
        ranked = RankedRows(block.x, block.y)
        for tree_id, top_tree in self.crowns.items():
            if grove not in top_tree.groves:
                continue
            spec = self.seedlings[tree_id]
            counts = spec.counts(block)
            roots = {root.node: root for root in self.buds[tree_id]}
            rows, nodes = top_tree.buds_in([grove], block.x, np.flatnonzero(counts > 0))
            for node, indices in group_indices_by_label(nodes):
                builder = TreeBuilder(
                    spec.rules,
                    np.uint64(roots[node].luck ^ self.luck_shifts[tree_id]),
                    roots[node].depth,
                )
                yield tree_id, node, ranked.grow(
                    builder, rows[indices], counts[rows[indices]]
                )

    def grow(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Grow the subtrees of every group in a partition. Each group's payloads must be contiguous in the input."""
        records = (
            record for batch in batches for record in zip(*batch.to_pydict().values())
        )
        for group_id, group in groupby(records, lambda record: record[0]):
            for tree_id, node, subtree in self._branches(
                group_id, _assemble_block([payload for _, payload in group])
            ):
                rules = self.seedlings[tree_id].rules
                metadata = {
                    "grove": [group_id],
                    "tree": [tree_id],
                    "node": [node],
                    "n_bytes": [subtree.n_bytes],
                }
                gains = to_list_array(
                    np.bincount(subtree.feature, subtree.gain, rules.n_features)[None]
                )
                payload = subtree.to_bytes(whole=len(rules.shapes) > 1)
                yield pa.record_batch(metadata | {"gains": gains, "nodes": [payload]})

    def finish(self, blocks: Blocks, group_ids: Sequence[int]) -> DataFrame:
        """Shuffle rows to the given subtree groups, grow their subtrees, and checkpoint the result."""
        group_chunks = list(
            batched(group_ids, math.ceil(len(group_ids) / blocks.n_lanes))
        )
        rows_df = blocks.emit(
            len(group_chunks),
            partial(self.parcels, group_chunks),
            "grove BIGINT, rows BINARY",
        )
        sorted_df = rows_df.repartitionById(
            len(group_ids), rows_df["grove"].cast("int")
        ).sortWithinPartitions("grove")
        return checkpoint(
            map_batches(sorted_df, self.grow, _SUBTREE_SCHEMA), free_shuffles=True
        )

    def set_leaf_medians(self, blocks: Blocks) -> None:
        """Set the leaf values of absolute-error top trees to their exact medians, regardless of leaf size."""
        tree_ids = [
            tree_id
            for tree_id, top_tree in self.crowns.items()
            if isinstance(self.seedlings[tree_id].rules.criterion, AbsoluteError)
            and top_tree.tree.is_leaf.sum() > len(self.buds[tree_id])
        ]

        def emit_leaf_targets(block: Block, idx: int) -> Iterator[pa.RecordBatch]:
            top_tree = self.crowns[tree_ids[idx]]
            counts = self.seedlings[tree_ids[idx]].counts(block)
            nodes = top_tree.tree.leaves(block.x)
            columns = {
                "tree": np.full(len(nodes), tree_ids[idx]),
                "node": nodes,
                "y": block.y,
                "n": counts.astype(int),
            }
            yield pa.record_batch(columns).filter(
                (counts > 0) & (top_tree.groves[nodes] < 0)
            )

        if tree_ids:
            leaf_df = blocks.emit(
                len(tree_ids),
                emit_leaf_targets,
                "tree BIGINT, node BIGINT, y DOUBLE, n BIGINT",
            )
            for tree_id, node, median in grouped_median(
                leaf_df, ["tree", "node"], "y", "median", weight="n"
            ).collect():
                self.crowns[tree_id].tree.value[node] = median


def _prepare_blocks(data: TrainingSet, top_tree_specs: Sequence[TreeSpec]) -> Blocks:
    """Build column-major blocks, including bin codes if any top tree needs a distributed split search."""
    n_bins = [spec.n_bins for spec in top_tree_specs if data.n_rows > spec.bud_rows]
    if not n_bins:
        return data.blocks(recode=np.asfortranarray, deal=False)
    bins = Bins.learn(data, max(n_bins))
    return data.blocks(
        len(n_bins),
        recode=np.asfortranarray,
        carry=lambda x: {CODES: np.asfortranarray(bins.codes(x))},
    )


def grow_trees(
    data: TrainingSet,
    seedlings: Sequence[TreeSpec],
    top_tree_specs: Sequence[TreeSpec] | None = None,
) -> tuple[list[TopTree], DataFrame | None]:
    """Train the trees and return their top trees with a checkpointed DataFrame of their subtrees, if any.

    Each tree's top tree is grown from its entry in ``top_tree_specs``, which defaults to its own spec. The DataFrame
    has one row per subtree: its group (``grove``), its position (``tree``, ``node``), its serialized ``nodes``, their
    deserialized size (``n_bytes``), and its per-feature ``gains``.
    """
    data.require_plain_features()
    top_tree_specs = top_tree_specs or seedlings
    distinct_specs = list(dict.fromkeys(top_tree_specs))
    with _prepare_blocks(data, distinct_specs) as blocks:
        fits = combine_fits(grow_top_tree(spec, data.n_rows) for spec in distinct_specs)
        results_by_spec = dict(
            zip(distinct_specs, run_fit(fits, partial(answer, blocks)))
        )
        tops = [results_by_spec[spec][0] for spec in top_tree_specs]
        top_trees = [
            TopTree(
                replace(top, value=top.value.copy()),
                np.full(len(top.left), -1, np.int32),
            )
            for top in tops
        ]
        subtree_dfs, n_groups = [], 0
        for top_trees_by_id in waves(top_trees):
            batch = _TreeBatch(
                seedlings={i: seedlings[i] for i in top_trees_by_id},
                crowns=top_trees_by_id,
                buds={
                    i: results_by_spec[top_tree_specs[i]][1] for i in top_trees_by_id
                },
                luck_shifts={
                    i: seedlings[i].seed - top_tree_specs[i].seed
                    for i in top_trees_by_id
                },
            )
            if any(batch.buds.values()):
                group_ids = batch.assign_groves(data, blocks, n_groups)
                subtree_dfs += [
                    batch.finish(blocks, ids)
                    for ids in plan_shuffle_batches(
                        data.spark, group_ids, data.n_rows, data.width
                    )
                ]
                n_groups = group_ids.stop
            batch.set_leaf_medians(blocks)
    return top_trees, reduce(DataFrame.union, subtree_dfs) if subtree_dfs else None
