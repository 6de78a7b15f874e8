"""Exact DBSCAN for high-dimensional data, where a grid would have nearly one cell per row.

Rows are deduplicated into distinct points. Each point queries the spatial tiles within its radius, and the matches
are aggregated per tile: first into a count, then into at most one edge per point. Neighbour pairs are never
materialised as a table.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from fitloom.cluster import checkpoint, checkpoint_and_count
from fitloom.functions.arrays import to_vector
from fitloom.operators.components import connected_components, label_components
from fitloom.operators.joins import lookup_join
from fitloom.operators.neighbours import NeighbourBatches, search_within_radius
from fitloom.operators.ranking import number_rows


def _count_neighbours(
    own: pa.Table, asking: pa.Table, nearby: NeighbourBatches
) -> pa.Table:
    weights = to_vector(own["n"])
    counts = np.zeros(len(asking), np.int64)
    for query_idx, ref_idx, distances in nearby:
        counts[query_idx] += np.isfinite(distances) @ weights[ref_idx]
    return pa.table({"id": asking["id"], "n": counts}).filter(counts > 0)


def _find_spanning_edges(
    own: pa.Table, asking: pa.Table, nearby: NeighbourBatches
) -> pa.Table:
    """Return one edge per point, linking it to the smallest id in its tile-local connected component."""
    ids, node_idx = np.unique(
        np.append(to_vector(own["id"]), to_vector(asking["id"])), return_inverse=True
    )
    roots = np.arange(len(ids))
    for query_idx, ref_idx, distances in nearby:
        query_roots = roots[node_idx[len(own) + query_idx]]
        ref_roots = roots[node_idx[ref_idx]]
        rows, columns = np.nonzero(
            np.isfinite(distances) & (query_roots[:, None] != ref_roots)
        )
        if len(rows):
            roots = label_components(len(ids), query_roots[rows], ref_roots[columns])[
                roots
            ]
    return pa.table({"a": ids, "b": ids[roots]})


def _find_min_cluster_ids(
    own: pa.Table, asking: pa.Table, nearby: NeighbourBatches
) -> pa.Table:
    sentinel = np.iinfo(np.int64).max
    cluster_ids = to_vector(own["cluster_id"])
    min_ids = np.full(len(asking), sentinel)
    for query_idx, ref_idx, distances in nearby:
        min_ids[query_idx] = np.minimum(
            min_ids[query_idx],
            np.where(np.isfinite(distances), cluster_ids[ref_idx], sentinel).min(
                axis=1
            ),
        )
    return pa.table({"point": asking["point"], "cluster_id": min_ids}).filter(
        min_ids < sentinel
    )


class TiledDBSCAN:
    """DBSCAN over the distinct points of a DataFrame with ``point`` and ``id`` columns."""

    def __init__(
        self, points: DataFrame, width: int, radius: float, min_neighbours: int
    ):
        unique_points = points.groupBy("point").agg(
            F.min("id").alias("id"), count("*").alias("n")
        )
        unique_points, self._n_sites = checkpoint_and_count(
            unique_points.withColumn("radius", lit(radius))
        )
        counts = search_within_radius(
            unique_points,
            unique_points,
            width,
            _count_neighbours,
            "id BIGINT, n BIGINT",
        )
        core_flags = counts.groupBy("id").agg(
            (F.sum("n") >= min_neighbours).alias("is_core")
        )
        self._sites = checkpoint(unique_points.join(core_flags, "id"))
        self._width = width

    @cached_property
    def _cores(self) -> DataFrame:
        cores = self._sites.filter(col("is_core"))
        edges = search_within_radius(
            cores, cores, self._width, _find_spanning_edges, "a BIGINT, b BIGINT"
        )
        joined = cores.join(
            connected_components(edges).withColumnRenamed("node", "id"), "id", "left"
        )
        cores = checkpoint(
            joined.select("id", "point", coalesce("component", "id").alias("component"))
        )
        labels = number_rows(
            cores.groupBy("component").agg(F.min("id").alias("first")),
            ["first"],
            "cluster_id",
        )
        return lookup_join(cores, labels.rows, ["component"], labels.sizes[0]).select(
            "id", "point", "cluster_id"
        )

    def label(self, df: DataFrame, clusters: bool) -> DataFrame:
        """Add ``_core`` and ``_cluster`` columns by joining on ``_point``. Both are null for noise points."""
        is_core = col("is_core")
        cores = (
            self._cores
            if clusters
            else self._sites.filter(is_core).withColumn(
                "cluster_id", lit(0).cast("long")
            )
        )
        schema = "point ARRAY<DOUBLE>, cluster_id BIGINT"
        matches = search_within_radius(
            cores,
            self._sites.filter(~is_core),
            self._width,
            _find_min_cluster_ids,
            schema,
        )
        borders = (
            matches.groupBy("point")
            .agg(F.min("cluster_id"))
            .withColumn("is_core", lit(False))
        )
        labels = (
            cores.select("point", "cluster_id", lit(True))
            .union(borders)
            .toDF("_point", "_cluster", "_core")
        )
        return lookup_join(
            df, labels, ["_point"], self._n_sites, 8 * self._width * self._n_sites
        )
