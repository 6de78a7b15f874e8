"""Exact DBSCAN (Ester et al., 1996) that avoids enumerating point pairs in dense regions.

All points in a grid cell are neighbours. A cell with enough points is dense: its points are core points of the same
cluster and need no further computation. Only the few points in each sparse cell need a neighbour search, so the cost
per point falls as density increases. For more than three dimensions, ``tiled_density`` finds the same clusters
without a grid.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    rint,
    when,
)

from fitloom.cluster import checkpoint, checkpoint_and_count, run_concurrently
from fitloom.clustering.cell_grid import CellGrid
from fitloom.clustering.tiled_density import TiledDBSCAN
from fitloom.errors import InputError
from fitloom.functions.arrays import assemble_vector
from fitloom.functions.expressions import quote, quote_all
from fitloom.operators.components import connected_components
from fitloom.operators.joins import lookup_join
from fitloom.operators.neighbours import to_points
from fitloom.operators.ranking import number_rows
from fitloom.operators.validation import require_complete
from fitloom.stages import ROW_KEY

NOISE = -1
MAX_GRID_AXES = 3


class GridDBSCAN:
    """Grid-based DBSCAN over (``id``, ``point``) rows. Labels are assigned by cell if it is dense, otherwise by id."""

    def __init__(
        self, points: DataFrame, width: int, radius: float, min_neighbours: int
    ):
        self._min_neighbours = min_neighbours
        self._grid = grid = CellGrid(width, radius)
        binned_df = grid.locate(
            points.select(
                "id", *(col("point")[axis].alias(x) for axis, x in enumerate(grid.axes))
            )
        )
        cells = checkpoint(
            grid.cells_of(binned_df).withColumn("is_dense", col("n") >= min_neighbours)
        )
        is_dense = col("is_dense")
        n_sparse = coalesce(F.sum(when(~is_dense, col("n"))), lit(0))
        self._n_cells, self._n_sparse = cells.agg(count("*"), n_sparse).first()
        cell_ids = cells.select(*grid.places, "cell", "is_dense")
        self._rows = checkpoint(
            lookup_join(
                binned_df, cell_ids, grid.places, self._n_cells, how="inner"
            ).drop(*grid.places)
        )
        self._dense_cells = cells.filter(is_dense)
        self._dense_rows = self._rows.filter(is_dense).drop("is_dense")

    @cached_property
    def _attached(self) -> DataFrame:
        """Points in sparse cells that have a core neighbour, with ``is_core`` and those neighbours' ``core_cells``."""
        grid = self._grid
        columns = self._dense_rows.columns
        sparse_points = checkpoint(
            grid.neighbours(
                self._rows.filter(~col("is_dense")).drop("is_dense"),
                self._n_sparse,
                self._rows,
            )
            .groupBy([f"a_{name}" for name in columns])
            .agg(count("*") >= self._min_neighbours)
            .toDF(*columns, "is_core")
        )
        core_points = self._dense_rows.unionByName(
            sparse_points.filter(col("is_core")).drop("is_core")
        )
        return checkpoint(
            grid.neighbours(sparse_points, self._n_sparse, core_points)
            .groupBy("a_id", "a_cell", "a_is_core")
            .agg(collect_set("b_cell"))
            .toDF("id", "cell", "is_core", "core_cells")
        )

    def _dense_pairs(self) -> DataFrame:
        """Return candidate dense cell pairs (``a``, ``b``), flagging those whose central points are neighbours."""
        pairs = self._grid.touching_boxes(self._dense_cells)
        return checkpoint(
            pairs.select("a_cell", "b_cell", self._grid.rows_touch).toDF(
                "a", "b", "is_linked"
            )
        )

    def _with_component(
        self, df: DataFrame, components: DataFrame, cell_col: str, output_col: str
    ) -> DataFrame:
        """Add each cell's component id; isolated cells use their own id. Assumes few rows per cell in ``df``."""
        joined_df = df.join(
            components.select("node", "component").toDF(cell_col, "_component"),
            cell_col,
            "left",
        )
        return joined_df.select(
            *df.columns, coalesce("_component", cell_col).alias(output_col)
        )

    def _components(self) -> DataFrame:
        """Find connected components from the known edges, then check only dense pairs that are still disconnected."""
        attached, pairs = run_concurrently(
            self._rows.sparkSession, lambda: self._attached, self._dense_pairs
        )
        sparse_edges = (
            attached.filter(col("is_core"))
            .select("cell", explode("core_cells"))
            .toDF("a", "b")
        )
        components = checkpoint(
            connected_components(
                sparse_edges.union(pairs.filter(col("is_linked")).select("a", "b"))
            )
        )
        candidates = pairs.filter(~col("is_linked")).select("a", "b")
        for endpoint in "ab":
            candidates = self._with_component(
                candidates, components, endpoint, f"{endpoint}_component"
            )
        candidates, n_candidates = checkpoint_and_count(
            candidates.filter(col("a_component") != col("b_component"))
        )
        if not n_candidates:
            return components
        new_edges = self._grid.holding_neighbours(
            candidates, n_candidates, self._dense_rows
        )
        return checkpoint(
            connected_components(
                components.select("node", "component").toDF("a", "b").union(new_edges)
            )
        )

    def _clusters_of_cells(self) -> DataFrame:
        components = self._components()
        min_core_ids = (
            self._dense_cells.select("cell", col("cell").alias("id"))
            .union(self._attached.filter(col("is_core")).select("cell", "id"))
            .groupBy("cell")
            .agg(F.min("id").alias("id"))
        )
        core_cells = checkpoint(
            self._with_component(min_core_ids, components, "cell", "component")
        )
        cluster_ids = number_rows(
            core_cells.groupBy("component").agg(F.min("id").alias("first")),
            ["first"],
            "cluster_id",
        )
        return lookup_join(
            core_cells, cluster_ids.rows, ["component"], cluster_ids.sizes[0]
        ).select("cell", "cluster_id")

    def label(self, df: DataFrame, clusters: bool) -> DataFrame:
        """Add ``_core`` and ``_cluster`` to a DataFrame with ``_id`` and ``_point``; both are null for noise points."""
        if clusters:
            cell_clusters = self._clusters_of_cells()
            candidate_cells = when(col("is_core"), array("cell")).otherwise(
                col("core_cells")
            )
            candidates = self._attached.select(
                "id", "is_core", explode(candidate_cells).alias("cell")
            )
            candidates = lookup_join(candidates, cell_clusters, ["cell"], self._n_cells)
            sparse_labels = candidates.groupBy("id", "is_core").agg(
                F.min("cluster_id").alias("cluster_id")
            )
            dense_labels = self._dense_cells.join(cell_clusters, "cell")
        else:
            sparse_labels = self._attached.withColumn("cluster_id", lit(0).cast("long"))
            dense_labels = self._dense_cells.withColumn(
                "cluster_id", lit(0).cast("long")
            )
        grid = self._grid
        join_keys = {
            f"_{name}": rint(col("_point")[axis] / grid.side())
            for axis, name in enumerate(grid.places)
        }
        dense_labels = dense_labels.select(*grid.places, "cluster_id").toDF(
            *join_keys, "_of_cell"
        )
        sparse_labels = sparse_labels.select("id", "is_core", "cluster_id").toDF(
            "_id", "_core", "_cluster"
        )
        df = lookup_join(
            df.withColumns(join_keys), dense_labels, list(join_keys), self._n_cells
        )
        return (
            lookup_join(df, sparse_labels, ["_id"], self._n_sparse)
            .withColumn(
                "_core", when(col("_of_cell").isNotNull(), True).otherwise(col("_core"))
            )
            .withColumn("_cluster", coalesce("_of_cell", "_cluster"))
        )


class DBSCAN:
    """DBSCAN clustering. A core point has at least ``min_neighbours`` points within ``radius``, including itself."""

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        radius: float = 0.5,
        min_neighbours: int = 5,
        key: str = ROW_KEY,
    ):
        if radius <= 0 or min_neighbours < 1:
            raise InputError("The radius and the number of neighbours must be positive")
        require_complete(df, columns)
        search_cls = GridDBSCAN if len(columns) <= MAX_GRID_AXES else TiledDBSCAN
        self._search = search_cls(
            to_points(df, columns, key), len(columns), float(radius), min_neighbours
        )
        self._columns = df.columns
        self._rows = df.withColumns(
            {
                "_id": col(quote(key)).cast("long"),
                "_point": assemble_vector(df, columns),
            }
        )

    def without_noise(self) -> DataFrame:
        """Return the core and border points, with an ``is_core`` column."""
        labelled_df = self._search.label(self._rows, clusters=False).filter(
            col("_core").isNotNull()
        )
        return labelled_df.select(
            *quote_all(self._columns), col("_core").alias("is_core")
        )

    def clusters(self) -> DataFrame:
        """Return all rows with ``cluster_id`` and ``is_core`` columns.

        Clusters are numbered in order of their smallest core point key. Border points get the lowest neighbouring
        cluster id, and noise points get -1.
        """
        return self._search.label(self._rows, clusters=True).select(
            *quote_all(self._columns),
            coalesce("_cluster", lit(NOISE)).alias("cluster_id"),
            col("_core").eqNullSafe(True).alias("is_core"),
        )
