"""Hierarchical clustering with Ward linkage (Ward, 1963), partitioned into spatial tiles.

The lowest-cost merges are local, so each tile merges independently and outputs far fewer clusters. These are
repartitioned with new tile boundaries until merging stalls. Any remaining cross-tile pairs below the threshold are
merged last. A few early cross-tile merges are missed, which makes the clusters slightly less compact.
"""

import math
import warnings
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, sqrt, struct

from fitloom.cluster import checkpoint, checkpoint_and_count
from fitloom.clustering.summary import sums_by
from fitloom.errors import ConvergenceWarning, InputError
from fitloom.functions.arrays import (
    chunks,
    squared_distances,
    to_list_array,
    to_matrix,
    to_vector,
    assemble_vector,
)
from fitloom.operators.components import label_components
from fitloom.operators.joins import lookup_join
from fitloom.operators.neighbours import (
    NeighbourBatches,
    Tiling,
    to_points,
    search_within_radius,
)
from fitloom.operators.ranking import number_rows
from fitloom.operators.validation import require_complete
from fitloom.stages import ROW_KEY

REDUCTION_FACTOR = 16
STALL_RATIO = 0.9
_STEP_SCHEMA = "id BIGINT, parent BIGINT, size DOUBLE, point ARRAY<DOUBLE>"


def _find_nearest_clusters(
    centres: np.ndarray, sizes: np.ndarray, rows: np.ndarray, active: np.ndarray
) -> tuple:
    """For each cluster in ``rows``, return the nearest other ``active`` cluster and its squared Ward distance."""
    costs = squared_distances(centres[rows], centres[active])
    costs /= 0.5 / sizes[rows, None] + 0.5 / sizes[active]
    costs[np.arange(len(rows)), active.searchsorted(rows)] = np.inf
    return active[costs.argmin(axis=1)], costs.min(axis=1)


def _find_merge_pairs(
    centres: np.ndarray, sizes: np.ndarray, threshold: float
) -> np.ndarray:
    """Return all merges below the threshold as index pairs, sorted by ascending Ward distance.

    Mutual nearest neighbours can merge simultaneously, since a merge never brings a third cluster closer. For the
    same reason, only clusters whose nearest neighbour was merged are ``stale`` and need a new search.
    """
    centres, sizes = centres.copy(), sizes.copy()
    active = stale = np.arange(len(sizes))
    nearest = active.copy()
    costs = np.zeros(len(sizes))
    merges = [np.empty((0, 3))]
    while len(active) > 1:
        for rows in (stale[chunk] for chunk in chunks(len(stale), 128)):
            nearest[rows], costs[rows] = _find_nearest_clusters(
                centres, sizes, rows, active
            )
        candidates = active[costs[active] < threshold**2]
        if not len(candidates):
            break
        targets = candidates[
            (nearest[nearest[candidates]] == candidates)
            & (candidates < nearest[candidates])
        ]
        if not len(targets):
            # Tied distances can form a nearest-neighbour cycle with no mutual pair.
            targets = candidates[[costs[candidates].argmin()]]
        sources = nearest[targets]
        merges.append(np.column_stack([targets, sources, costs[targets]]))
        sizes[targets] += sizes[sources]
        centres[targets] += (centres[sources] - centres[targets]) * (
            sizes[sources] / sizes[targets]
        )[:, None]
        active = np.setdiff1d(active, sources, assume_unique=True)
        stale = active[np.isin(nearest[active], np.concatenate([targets, sources]))]
    merges = np.vstack(merges)
    return merges[np.argsort(merges[:, 2], kind="stable"), :2].astype(np.intp)


def _merge_tile(
    threshold: float, shrinkage: float, at_least: int, clusters: pa.Table
) -> pa.Table:
    """Merge one tile and return each cluster's ``parent`` (smallest member id) with the parent's size and centre."""
    clusters = clusters.sort_by("id")
    ids = to_vector(clusters["id"])
    sizes = to_vector(clusters["size"])
    centres = to_matrix(clusters["point"])
    n_merges = max(len(ids) - max(math.ceil(len(ids) / shrinkage), at_least), 0)
    roots = label_components(
        len(ids), *_find_merge_pairs(centres, sizes, threshold)[:n_merges].T
    )
    totals = np.bincount(roots, sizes, len(ids))[roots]
    means = sums_by(roots, centres * sizes[:, None], len(ids))[roots] / totals[:, None]
    return pa.table(
        {"id": ids, "parent": ids[roots], "size": totals, "point": to_list_array(means)}
    )


def _merge_within_tiles(
    clusters: DataFrame, tiling: Tiling, merge_tile: Callable
) -> DataFrame:
    def merge(tile: pa.Table) -> pa.Table:
        return merge_tile(tile)

    n_partitions = max(min(tiling.n_tiles, 32), tiling.n_tiles // 64)
    return (
        tiling.assign(clusters)
        .repartition(n_partitions, "tile")
        .groupBy("tile")
        .applyInArrow(merge, _STEP_SCHEMA)
    )


def _find_merge_candidates(
    own: pa.Table, asking: pa.Table, nearby: NeighbourBatches
) -> pa.Table:
    """For each query cluster, find the nearest cluster in the tile that sorts after it by size and id."""
    ids, sizes, query_ids, query_sizes = (
        to_vector(table[name]) for table in (own, asking) for name in ("id", "size")
    )
    min_costs = np.full(len(asking), np.inf)
    nearest_ids = query_ids.copy()
    for rows, ref_idx, distances in nearby:
        size_a = query_sizes[rows, None]
        size_b = sizes[ref_idx]
        sorts_after = (size_b > size_a) | (size_b == size_a) & (
            ids[ref_idx] > query_ids[rows, None]
        )
        costs = np.where(
            sorts_after,
            distances * np.sqrt(2 * size_a * size_b / (size_a + size_b)),
            np.inf,
        )
        nearest_ids[rows] = np.where(
            costs.min(axis=1) < min_costs[rows],
            ids[ref_idx[costs.argmin(axis=1)]],
            nearest_ids[rows],
        )
        min_costs[rows] = np.minimum(min_costs[rows], costs.min(axis=1))
    return pa.table(
        {
            "low": np.minimum(query_ids, nearest_ids),
            "high": np.maximum(query_ids, nearest_ids),
            "cost": min_costs,
        }
    )


def _merge_across_tiles(clusters: DataFrame, width: int, threshold: float) -> DataFrame:
    """Merge clusters that are each other's lowest-cost candidate below the threshold, regardless of tile."""
    # If the smaller cluster of such a pair has size a, the other lies within threshold / sqrt(a).
    queries = clusters.withColumn("radius", threshold / sqrt("size"))
    pairs = (
        search_within_radius(
            clusters,
            queries,
            width,
            _find_merge_candidates,
            "low BIGINT, high BIGINT, cost DOUBLE",
        )
        .filter(col("cost") < threshold)
        .withColumn("member", explode(array("low", "high")))
        .groupBy("member")
        .agg(F.min(struct("cost", "low", "high")).alias("best"))
        .groupBy(col("best.low").alias("low"), col("best.high").alias("id"))
        .count()
        .filter(col("count") == 2)
    )
    members = clusters.join(pairs, "id", "left").select(
        "id", "size", "point", coalesce("low", "id").alias("parent")
    )
    by_parent = Window.partitionBy("parent")
    size = F.sum("size").over(by_parent)
    mean = array(
        *(
            F.sum(col("point")[axis] * col("size")).over(by_parent) / size
            for axis in range(width)
        )
    )
    return members.select("id", "parent", size.alias("size"), mean.alias("point"))


class _Hierarchy:
    """The current clusters and their merge history, starting from the distinct points."""

    def __init__(self, points: DataFrame, width: int):
        unique_points = points.groupBy("point").agg(
            F.min("id").alias("id"), count("*").cast("double").alias("size")
        )
        self.sites, self.n_sites = checkpoint_and_count(unique_points)
        self._clusters, self._count = self.sites, self.n_sites
        self._width, self._steps = width, []

    def _take(self, step: DataFrame) -> float:
        """Apply a merge step and return the fraction of clusters remaining."""
        step = checkpoint(step)
        previous_count = self._count
        self._clusters = step.filter(col("id") == col("parent")).drop("parent")
        self._count = self._clusters.count()
        self._steps.append((step.select("id", "parent"), self._count))
        return self._count / max(previous_count, 1)

    def merge(
        self, threshold: float, at_least: int, tile_clusters: int, max_rounds: int
    ) -> None:
        """Merge in rounds, deferring higher-cost merges to later rounds when the clusters may share a tile."""
        remaining_ratio = 0.0
        while remaining_ratio <= STALL_RATIO or threshold == math.inf:
            tiling = Tiling.learn(
                self._clusters,
                self._count,
                self._width,
                tile_clusters,
                seed=len(self._steps),
            )
            is_multi_tile = self._count > tile_clusters
            limits = (
                (min(2 * self._count / tile_clusters, REDUCTION_FACTOR), 1)
                if is_multi_tile
                else (math.inf, at_least)
            )
            merge_tile = partial(_merge_tile, threshold, *limits)
            remaining_ratio = self._take(
                _merge_within_tiles(self._clusters, tiling, merge_tile)
            )
            if not is_multi_tile:
                return
        for _ in range(max_rounds):
            if (
                self._take(_merge_across_tiles(self._clusters, self._width, threshold))
                == 1
            ):
                return
        warnings.warn(
            "Some Ward clusters are still closer than the threshold",
            ConvergenceWarning,
            stacklevel=3,
        )

    def labelled_sites(self) -> DataFrame:
        """Return each distinct ``point`` with its ``cluster_id``, propagated backwards through the merge steps."""
        labels = number_rows(self._clusters.select("id"), ["id"], "cluster_id").rows
        for step, n_parents in reversed(self._steps):
            labels = lookup_join(
                step, labels.withColumnRenamed("id", "parent"), ["parent"], n_parents
            ).drop("parent")
        return self.sites.join(labels, "id").select(
            "point", col("cluster_id").cast("int")
        )


def ward_clusters(
    df: DataFrame,
    columns: Sequence[str],
    threshold: float | None = None,
    n_clusters: int | None = None,
    key: str = ROW_KEY,
    tile_clusters: int = 1024,
    max_rounds: int = 100,
) -> DataFrame:
    """Add ``cluster_id``, numbered by smallest key. Merging stops at Ward distance ``threshold`` or at ``n_clusters``.

    Merging is exact within each tile of about ``tile_clusters`` clusters, so larger tiles are more accurate.
    Cross-tile merging runs for at most ``max_rounds`` rounds and warns if it does not converge.
    """
    if (threshold is None) == (n_clusters is None):
        raise InputError("Give either a distance threshold or a number of clusters")
    if n_clusters is not None and not 1 <= n_clusters <= tile_clusters // 2:
        raise InputError(
            f"Ask for 1 to {tile_clusters // 2} clusters, or for larger tiles, or give a threshold"
        )
    require_complete(df, columns)
    hierarchy = _Hierarchy(to_points(df, columns, key), len(columns))
    hierarchy.merge(
        math.inf if threshold is None else float(threshold),
        n_clusters or 1,
        tile_clusters,
        max_rounds,
    )

    points = df.withColumn("_point", assemble_vector(df, columns))
    labels = hierarchy.labelled_sites().withColumnRenamed("point", "_point")
    return lookup_join(
        points,
        labels,
        ["_point"],
        hierarchy.n_sites,
        8 * len(columns) * hierarchy.n_sites,
    ).drop("_point")
