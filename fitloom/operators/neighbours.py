"""Distance joins implemented as equi-joins on spatial partitions (tiles).

Point DataFrames have a BIGINT ``id`` and an ARRAY<DOUBLE> ``point``. Tiles adapt to the data density, so they are
roughly equal in size. A query searches its own tile first, then only the tiles that could contain a closer point.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from fitloom.cluster import (
    checkpoint,
    checkpoint_and_count,
    parallelism,
    run_concurrently,
)
from fitloom.errors import InputError, require_choice
from fitloom.functions.arrays import (
    apply_batch_udf,
    chunks,
    to_list_array,
    to_matrix,
    to_ragged_list_array,
    to_vector,
    assemble_vector,
)
from fitloom.functions.expressions import quote, quote_all
from fitloom.functions.randomness import splitmix64, uniform
from fitloom.operators.joins import lookup_join
from fitloom.operators.space import (
    DISTANCE_DECIMALS,
    METRICS,
    TIE_MARGIN,
    LocalSearch,
    SpaceTree,
)

SAMPLE_POINTS_PER_TILE = 48
MAX_SAMPLE_CELLS = 2**23
MIN_TILE_POINTS = 1000
MAX_TILE_POINTS = 200_000
MAX_TASK_QUERIES = 100_000
QUERY_BATCH_SIZE = 4096
# Gives about 97% recall on a dozen standardised features.
APPROXIMATE_RADIUS_FACTOR = 0.5

NEIGHBOURS_TYPE = (
    "ARRAY<STRUCT<rounded: DOUBLE, id: BIGINT, distance: DOUBLE, label: INT>>"
)

# Bounded-size batches of search results: (query indices, point indices, distance matrix).
NeighbourBatches = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


def to_points(
    df: DataFrame, columns: Sequence[str], key: str, /, **extra_columns: Column
) -> DataFrame:
    if not isinstance(df.schema[key].dataType, IntegralType):
        raise InputError(f"The key {key} must be a whole number")
    return df.select(
        col(quote(key)).cast("long").alias("id"),
        assemble_vector(df, columns).cast("array<double>").alias("point"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


@dataclass
class Tiling:
    """A space-partitioning tree built from a bounded sample. Oversized leaves are hash-partitioned across tiles."""

    tree: SpaceTree
    first_tile: np.ndarray

    @classmethod
    def learn(
        cls,
        points: DataFrame,
        n_points: int,
        width: int,
        points_per_tile: int,
        seed: int = 0,
    ) -> "Tiling":
        sample_size = min(
            math.ceil(n_points / points_per_tile) * SAMPLE_POINTS_PER_TILE,
            MAX_SAMPLE_CELLS // width,
        )
        sample = np.zeros((1, width))
        if n_points > points_per_tile:
            sample_df = points.filter(
                uniform("id", "tiles", seed) < sample_size / n_points
            ).select("point")
            sample = to_matrix(sample_df.limit(2 * sample_size).toArrow().column(0))
        samples_per_tile = len(sample) * points_per_tile / max(n_points, 1)
        tree = SpaceTree.build(
            sample,
            max(samples_per_tile, min(SAMPLE_POINTS_PER_TILE / 2, points_per_tile)),
        )
        n_tiles = np.ceil(
            np.bincount(tree.locate(sample), minlength=tree.n_leaves) / samples_per_tile
        ).astype(np.int32)
        return cls(
            tree,
            np.concatenate([[0], np.maximum(n_tiles, 1).cumsum()]).astype(np.int32),
        )

    @property
    def n_tiles(self) -> int:
        return int(self.first_tile[-1])

    def _tiles_of(self, rows: pa.Array) -> pa.Array:
        leaves = self.tree.locate(to_matrix(rows.field("point")))
        buckets = splitmix64(to_vector(rows.field("id")).view(np.uint64)) % np.diff(
            self.first_tile
        )[leaves].astype(np.uint64)
        return pa.array(self.first_tile[leaves] + buckets.astype(np.int32))

    def assign(self, points: DataFrame) -> DataFrame:
        """Add a ``tile`` column with each point's tile id."""
        return points.withColumn(
            "tile", apply_batch_udf(self._tiles_of, struct("id", "point"), "int")
        )

    def tiles_within(
        self, points: np.ndarray, radii: np.ndarray, metric: str, exclude_tile: int = -1
    ) -> pa.Array:
        """Return the list of tiles within each point's radius, omitting ``exclude_tile``."""
        rows, leaves = self.tree.within(points, radii, metric)
        order = np.argsort(rows, kind="stable")
        rows, leaves = rows[order], leaves[order]
        counts = np.diff(self.first_tile)[leaves]
        tiles = (self.first_tile[leaves] - (counts.cumsum() - counts)).repeat(
            counts
        ) + np.arange(counts.sum())
        mask = tiles != exclude_tile
        return to_ragged_list_array(
            rows.repeat(counts)[mask], pa.array(tiles[mask], pa.int32()), len(points)
        )

    def meet(
        self,
        points: DataFrame,
        queries: DataFrame,
        n_queries: int,
        search_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema,
    ) -> DataFrame:
        """Cogroup points and queries by ``tile`` and apply ``search_fn`` to each group.

        ``n_queries`` is the number of distinct queries. Skewed tiles are salted: their queries are split by the
        ``lane`` salt column and their points are replicated for each salt value, so task size stays bounded.
        """
        # In a self-join both sides have the same column references, which cogroup does not allow, so re-alias them.
        queries = queries.toDF(*queries.columns)
        n_tasks = self.n_tiles + n_queries // MAX_TASK_QUERIES
        if n_queries <= MAX_TASK_QUERIES:
            points, queries = (
                df.withColumn("lane", lit(0)) for df in (points, queries)
            )
        else:
            n_salts = ceil(count("*") / MAX_TASK_QUERIES).cast("int")
            salts_df = checkpoint(queries.groupBy("tile").agg(n_salts.alias("n_lanes")))
            points, queries = (
                lookup_join(df, salts_df, ["tile"], self.n_tiles, how="inner")
                for df in (points, queries)
            )
            points = points.withColumn(
                "lane", explode(sequence(lit(0), col("n_lanes") - 1))
            ).drop("n_lanes")
            queries = queries.withColumn(
                "lane", pmod(xxhash64("id"), "n_lanes").cast("int")
            ).drop("n_lanes")

        def search_tile(tile_points: pa.Table, tile_queries: pa.Table) -> pa.Table:
            return (
                search_fn(tile_points, tile_queries)
                if tile_points.num_rows and tile_queries.num_rows
                else pa.table({})
            )

        points, queries = (
            df.repartition(2 * n_tasks, "tile", "lane").groupBy("tile", "lane")
            for df in (points, queries)
        )
        return points.cogroup(queries).applyInArrow(search_tile, schema)


def build_search_tiling(points: DataFrame, n_points: int, width: int) -> Tiling:
    """Build a tiling with roughly one tile per core, subject to the minimum and maximum tile size."""
    points_per_core = math.ceil(1.5 * n_points / parallelism(points.sparkSession))
    return Tiling.learn(
        points,
        n_points,
        width,
        min(max(points_per_core, MIN_TILE_POINTS), MAX_TILE_POINTS),
    )


@dataclass(frozen=True)
class _TileSearch:
    """Executor-side k-nearest-neighbour search over one tile's points and the queries routed to it."""

    tiling: Tiling
    k: int
    metric: str
    reach: float

    def _nearest(
        self,
        tile_points: pa.Table,
        search: LocalSearch,
        queries: np.ndarray,
        radii: np.ndarray,
    ) -> tuple:
        """Return up to ``k`` nearest points per query, and the k-th distance (infinity if fewer are found)."""
        query_idx, point_idx, distances = search.within(
            queries, radii, self.k, self.reach
        )
        rounded = distances.round(DISTANCE_DECIMALS)
        ids = to_vector(tile_points["id"])[point_idx]
        labels = to_vector(tile_points["label"])[point_idx]
        order = np.lexsort((ids, rounded, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[ranks < self.k]
        kth = order[ranks == self.k - 1]
        entries = pa.record_batch(
            {"rounded": rounded, "id": ids, "distance": distances, "label": labels}
        ).take(top_k)
        kth_distances = np.full(len(queries), np.inf)
        kth_distances[query_idx[kth]] = distances[kth] + TIE_MARGIN
        return (
            to_ragged_list_array(
                query_idx[top_k], entries.to_struct_array(), len(queries)
            ),
            kth_distances,
        )

    def _answer(
        self, tile_points: pa.Table, tile_queries: pa.Table, search_batch: Callable
    ) -> pa.Table:
        """Deduplicate the query points, search them in batches, and map the results back to every query id."""
        search = LocalSearch(to_matrix(tile_points["point"]), self.metric, self.k)
        _, indices, inverse = np.unique(
            to_matrix(tile_queries["point"]),
            axis=0,
            return_index=True,
            return_inverse=True,
        )
        results = (
            search_batch(search, tile_queries.take(indices[chunk]))
            for chunk in chunks(len(indices), QUERY_BATCH_SIZE)
        )
        return (
            pa.concat_tables(results)
            .take(inverse)
            .add_column(0, "id", tile_queries["id"])
        )

    def at_home(self, tile_points: pa.Table, tile_queries: pa.Table) -> pa.Table:
        """Search each query's own tile, also returning its ``radius`` and the tiles left to search (``others``)."""

        def search_batch(search: LocalSearch, batch: pa.Table) -> pa.Table:
            queries = to_matrix(batch["point"])
            neighbours, radii = self._nearest(
                tile_points, search, queries, search.kth_distance_bound(queries, self.k)
            )
            tiles = self.tiling.tiles_within(
                queries, radii * self.reach, self.metric, batch["tile"][0].as_py()
            )
            return pa.table(
                {
                    "found": neighbours,
                    "point": to_list_array(queries),
                    "radius": radii,
                    "others": tiles,
                }
            )

        return self._answer(tile_points, tile_queries, search_batch)

    def away(self, tile_points: pa.Table, tile_queries: pa.Table) -> pa.Table:
        """Search this tile for neighbours of queries from other tiles.

        Deduplication is safe because any radius known to contain ``k`` points is valid for all identical queries.
        """

        def search_batch(search: LocalSearch, batch: pa.Table) -> pa.Table:
            neighbours, _ = self._nearest(
                tile_points,
                search,
                to_matrix(batch["point"]),
                to_vector(batch["radius"]),
            )
            return pa.table({"found": neighbours})

        return self._answer(tile_points, tile_queries, search_batch)


class NeighbourIndex:
    """A tiled, checkpointed index of labelled points for queries of up to ``k`` neighbours; ``label`` is an INT."""

    def __init__(self, points: DataFrame, width: int, k: int):
        if k < 1:
            raise InputError("At least one neighbour is needed")
        # Ties are broken by smallest id, so only the first k duplicates of a point can be neighbours. Spark also
        # applies this limit before the shuffle, so a point with millions of duplicates does not cause skew.
        ranked_df = points.withColumn(
            "copy", row_number().over(Window.partitionBy("point").orderBy("id"))
        )
        capped_df, n_points = checkpoint_and_count(
            ranked_df.filter(col("copy") <= k).drop("copy")
        )
        self.k = k
        self._tiling = build_search_tiling(capped_df, n_points, width)
        self._points = checkpoint(self._tiling.assign(capped_df))

    def nearest(
        self, queries: DataFrame, metric: str = "euclidean", radius_factor: float = 1.0
    ) -> DataFrame:
        """Return each query's ``id`` and ``neighbours``, ordered by distance rounded to 9 decimals and then by id.

        The search is exact when ``radius_factor`` is 1 and approximate below 1: only leaves within that fraction of
        the k-th distance are searched, so no neighbour is more than ``1 / radius_factor`` times as far as the true one.
        """
        require_choice("metric", metric, METRICS)
        tiling = self._tiling
        search = _TileSearch(tiling, self.k, metric, radius_factor)
        n_queries = queries.count()
        result_schema = f"id BIGINT, found {NEIGHBOURS_TYPE}"
        local_schema = (
            f"{result_schema}, point ARRAY<DOUBLE>, radius DOUBLE, others ARRAY<INT>"
        )
        local_df = checkpoint(
            tiling.meet(
                self._points,
                tiling.assign(queries),
                n_queries,
                search.at_home,
                local_schema,
            )
        )
        cross_tile_queries = local_df.select(
            "id", "point", "radius", explode("others").alias("tile")
        )
        cross_tile_df = tiling.meet(
            self._points, cross_tile_queries, n_queries, search.away, result_schema
        )
        top_k = F.slice(sort_array(flatten(collect_list("found"))), 1, self.k)
        return (
            local_df.select("id", "found")
            .unionByName(cross_tile_df)
            .groupBy("id")
            .agg(top_k.alias("neighbours"))
        )


def search_within_radius(
    points: DataFrame,
    queries: DataFrame,
    width: int,
    aggregate_fn: Callable[[pa.Table, pa.Table, NeighbourBatches], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``aggregate_fn`` to each tile's distinct points, the queries that overlap it, and their pairwise distances.

    Distances are Euclidean and are reported as infinity beyond the query's ``radius``. Pairs are processed in
    bounded-size batches within each task and are never shuffled.
    """
    n_points, n_queries = run_concurrently(
        points.sparkSession, points.count, queries.count
    )
    tiling = build_search_tiling(points, n_points, width)

    def find_tiles(rows: pa.Array) -> pa.Array:
        return tiling.tiles_within(
            to_matrix(rows.field("point")), to_vector(rows.field("radius")), "euclidean"
        )

    def search_tile(tile_points: pa.Table, tile_queries: pa.Table) -> pa.Table:
        search = LocalSearch(to_matrix(tile_points["point"]), "euclidean")
        query_points = to_matrix(tile_queries["point"])
        radii = to_vector(tile_queries["radius"])
        neighbour_batches = (
            (chunk.start + query_idx, point_idx, distances)
            for chunk in chunks(len(query_points), QUERY_BATCH_SIZE)
            for query_idx, point_idx, distances in search.leaf_tables(
                query_points[chunk], radii[chunk]
            )
        )
        return aggregate_fn(tile_points, tile_queries, neighbour_batches)

    tiled_queries = queries.withColumn(
        "tiles", apply_batch_udf(find_tiles, struct("point", "radius"), "array<int>")
    )
    tiled_queries = tiled_queries.select(
        *quote_all(queries.columns), explode("tiles").alias("tile")
    )
    return tiling.meet(
        tiling.assign(points), tiled_queries, n_queries, search_tile, schema
    )
