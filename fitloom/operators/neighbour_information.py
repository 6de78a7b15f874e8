"""Mutual information estimated from k-nearest-neighbour distances, without binning.

Each row's radius is the distance to its k-th nearest neighbour. The estimator compares k with the number of rows
within that radius along a single column (Kraskov et al., 2004; Ross, 2014 for discrete targets).

Each column is range-partitioned into strips of roughly equal row count, and values are shuffled to their strips in
packed blocks. Most radii stay within one strip, so the neighbour search and range count run locally. The remaining
points query every strip their radius overlaps, and their counts are computed as the difference of two ranks, so
pairs are never materialised.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_remove,
    avg,
    broadcast,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    greatest,
    inline,
    lit,
    log,
    sort_array,
    stddev_pop,
    when,
)

from fitloom.cluster import checkpoint, repartition_if_small
from fitloom.errors import InputError
from fitloom.functions.arrays import (
    chunks,
    map_batches,
    map_groups,
    pack_arrays,
    to_list_array,
    to_matrix,
    to_vector,
    unpack_arrays,
)
from fitloom.functions.expressions import array_literal, quote
from fitloom.functions.randomness import HASH_RANGE, md5_prefix
from fitloom.models.blocks import coalesce_batches
from fitloom.operators.neighbours import MAX_SAMPLE_CELLS, SAMPLE_POINTS_PER_TILE
from fitloom.operators.space import LocalSearch, group_indices_by_label
from fitloom.operators.splitting import MAX_CLASSES
from fitloom.operators.validation import aggregate_with_validation, require_columns
from fitloom.sources.tables import collect_at_most
from fitloom.stages import ROW_KEY

# Maximum noise added to break ties, in standard deviations.
JITTER = 1e-6
# The neighbour search rounds distances. Scaling by a power of two is exact and keeps the jitter from rounding away.
SCALE_FACTOR = 2.0**40
DIGAMMA_TABLE_SIZE = 64
STRIP_ROWS = 2**18
QUERY_BATCH_SIZE = 2**15

_DIGAMMA_TABLE = (
    np.append(0, np.cumsum(1 / np.arange(1, DIGAMMA_TABLE_SIZE))) - np.euler_gamma
)
# A block holds either part of a strip's own data or, when is_visit is true, cross-strip queries.
_PACKED_BLOCK_SCHEMA = (
    "slot BIGINT, axis BIGINT, strip BIGINT, is_visit BOOLEAN, content BINARY"
)
_NEAREST_SCHEMA = "slot BIGINT, id BIGINT, x DOUBLE, y DOUBLE, distances ARRAY<DOUBLE>"
_COUNTS_SCHEMA = (
    "slot BIGINT, axis BIGINT, strip BIGINT, size BIGINT, digammas DOUBLE, "
    "ranks ARRAY<STRUCT<id: BIGINT, sign: BIGINT, rank: BIGINT>>"
)


def digamma(count: Column) -> Column:
    """Compute the digamma function of a positive integer column."""
    lookup_table = array_literal(_DIGAMMA_TABLE)
    series = log(count) - 0.5 / count - F.pow(count, -2) / 12 + F.pow(count, -4) / 120
    return when(
        count <= DIGAMMA_TABLE_SIZE, element_at(lookup_table, count.cast("int"))
    ).otherwise(series)


def _standardise_with_jitter(
    df: DataFrame, columns: Sequence[str], key: str
) -> tuple[list[Column], int]:
    """Return the standardised, jittered columns and the row count. Jitter is seeded by column name and row key."""
    require_columns(df, [key])
    stats = aggregate_with_validation(
        df, columns, mean=avg, spread=stddev_pop, low=F.min, high=F.max
    )
    expressions = []
    for name, mean, stddev, varies in zip(
        columns, stats.mean, stats.spread, stats.low < stats.high
    ):
        standardised = (
            (col(quote(name)).cast("double") - float(mean)) / float(stddev)
            if varies
            else lit(0.0)
        )
        hash_value = md5_prefix(concat(lit(f"{name}:"), col(quote(key)).cast("string")))
        expressions.append(
            (standardised + JITTER * hash_value / HASH_RANGE) * SCALE_FACTOR
        )
    return expressions, stats.n_rows


def _max_within_radius(values: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Find, by bisection, the largest float whose rounded difference from each value is less than its radius.

    A neighbour lies exactly at the radius, and ``value + radius`` may round to either side of it.
    """
    tolerance = 4 * np.spacing(np.abs(values) + radii)
    lower = values + radii - tolerance
    upper = values + radii + tolerance
    active = np.arange(len(values))
    while len(active):
        midpoints = lower[active] / 2 + upper[active] / 2
        is_between = (lower[active] < midpoints) & (midpoints < upper[active])
        active = active[is_between]
        midpoints = midpoints[is_between]
        is_within = midpoints - values[active] < radii[active]
        lower[active[is_within]], upper[active[~is_within]] = (
            midpoints[is_within],
            midpoints[~is_within],
        )
    return lower


def _radius_bounds(values: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Return the ``(lower, upper]`` bounds of the floats strictly within each value's radius."""
    return np.column_stack(
        [
            np.nextafter(-_max_within_radius(-values, radii), -np.inf),
            _max_within_radius(values, radii),
        ]
    )


def _digamma(count: np.ndarray | int) -> np.ndarray:
    series = np.log(count) - 0.5 / count - count**-2.0 / 12 + count**-4.0 / 120
    return np.where(
        count <= DIGAMMA_TABLE_SIZE, _DIGAMMA_TABLE.take(count - 1, mode="clip"), series
    )


def _pack_blocks(
    slot: int, axis: int, strips: np.ndarray, is_visit: bool, *arrays: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Pack the rows of ``arrays`` into one block per destination strip."""
    packed = {
        strip: pack_arrays(*(array[rows] for array in arrays))
        for strip, rows in group_indices_by_label(strips)
    }
    if n := len(packed):
        strip_keys = {"slot": [slot] * n, "axis": [axis] * n, "strip": list(packed)}
        yield pa.record_batch(
            strip_keys | {"is_visit": [is_visit] * n, "content": list(packed.values())}
        )


def _unpack_blocks(blocks: pa.Table, is_visit: bool) -> list[np.ndarray]:
    """Unpack and concatenate the arrays of all blocks matching ``is_visit``. Return an empty list if none match."""
    payloads = (
        blocks["content"].filter(to_vector(blocks["is_visit"]) == is_visit).to_pylist()
    )
    return [np.concatenate(parts) for parts in zip(*map(unpack_arrays, payloads))]


@dataclass(frozen=True)
class _StripSearch:
    """Per-strip neighbour search over (feature, target) points, with range counts along ``n_axes`` axes.

    ``slot`` is the feature index. ``edges`` holds the upper bound of every strip except the last, with one column
    per feature and a final one for the target. ``horizon`` is an upper bound on the distance to any neighbour.
    """

    edges: np.ndarray
    k: int
    horizon: float
    n_axes: int

    def _nearest(
        self, points: np.ndarray, queries: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        """Return the ``k + 1`` smallest distances within each query's radius, padded with infinity."""
        knn_distances = np.full((len(queries), self.k + 1), np.inf)
        if not len(points):
            return knn_distances
        distinct, counts = np.unique_counts(points[:, 0] + 1j * points[:, 1])
        capped_points = distinct.repeat(np.minimum(counts, self.k + 1))
        search = LocalSearch(
            np.column_stack([capped_points.real, capped_points.imag]),
            "chebyshev",
            self.k + 1,
        )
        for chunk in chunks(len(queries), QUERY_BATCH_SIZE):
            bounds = np.minimum(
                search.kth_distance_bound(queries[chunk], self.k + 1), radii[chunk]
            )
            query_idx, _, distances = search.within(queries[chunk], bounds, self.k + 1)
            order = np.lexsort((distances, query_idx))
            ranks = np.arange(len(order)) - query_idx[order].searchsorted(
                query_idx[order]
            )
            nearest = order[ranks <= self.k]
            knn_distances[chunk][query_idx[nearest], ranks[ranks <= self.k]] = (
                distances[nearest]
            )
        return knn_distances

    def dealt(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Range-partition each feature's (feature, target) points into that feature's strips."""
        for table in coalesce_batches(batches):
            matrix = to_matrix(table["cells"])
            for slot, edges in enumerate(self.edges.T[:-1]):
                yield from _pack_blocks(
                    slot,
                    0,
                    edges.searchsorted(matrix[:, slot]),
                    False,
                    matrix[:, [slot, -1]],
                )

    def at_home(self, blocks: pa.Table) -> pa.Table:
        """Search within one strip and return its sorted points and their radii as a single block.

        The radii are upper bounds, since other strips may contain closer neighbours.
        """
        (points,) = _unpack_blocks(blocks, False)
        points = points[points[:, 0].argsort()]
        distances = self._nearest(points, points, np.full(len(points), self.horizon))
        # If this strip has too few neighbours, the rest could be in any other strip.
        radii = np.where(
            distances < np.inf, distances, self.horizon if len(self.edges) else 0
        ).max(axis=1)
        return (
            blocks.slice(0, 1)
            .drop_columns("content")
            .append_column("content", [[pack_arrays(points, radii)]])
        )

    def _residents(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each strip's slot, point ids, coordinates, radii, and the first and last strip each radius overlaps."""
        for block in (row for batch in batches for row in batch.to_pylist()):
            points, radii = unpack_arrays(block["content"])
            first, last = (
                self.edges[:, block["slot"]]
                .searchsorted(_radius_bounds(points[:, 0], radii))
                .T
            )
            yield block["slot"], (block["strip"] << 32) + np.arange(
                len(points)
            ), points, radii, first, last

    def visits(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replicate each point whose radius crosses a boundary to every strip it overlaps, including its own."""
        for slot, ids, points, radii, first, last in self._residents(batches):
            rows = np.flatnonzero(first < last)
            rows = rows.repeat((last - first + 1)[rows])
            strips = first[rows] + np.arange(len(rows)) - rows.searchsorted(rows)
            yield from _pack_blocks(
                slot, 0, strips, True, ids[rows], points[rows], radii[rows]
            )

    def away(self, blocks: pa.Table) -> pa.Table:
        """Return the distances from each cross-strip query to its nearest points in this strip."""
        if not (query_arrays := _unpack_blocks(blocks, True)):
            return pa.table({})
        (points, _), (ids, queries, radii) = _unpack_blocks(blocks, False), query_arrays
        padded_radii = radii + 4 * np.spacing(np.abs(queries[:, 0]) + radii)
        n_started = np.sort(queries[:, 0] - padded_radii).searchsorted(
            points[:, 0], "right"
        )
        n_ended = np.sort(queries[:, 0] + padded_radii).searchsorted(points[:, 0])
        distances = to_list_array(
            self._nearest(points[n_started > n_ended], queries, radii)
        )
        slots = np.full(len(ids), blocks["slot"][0].as_py())
        return pa.table(
            {
                "slot": slots,
                "id": ids,
                "x": queries[:, 0],
                "y": queries[:, 1],
                "distances": distances,
            }
        )

    def _questions(
        self, slot: int, ids: np.ndarray, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Partition each axis's values by strip, and emit rank queries for both endpoints of cross-strip ranges."""
        for axis, edges in enumerate(self.edges.T[[slot, -1][: self.n_axes]]):
            bounds = _radius_bounds(points[:, axis], radii)
            strips = edges.searchsorted(bounds)
            crosses = strips[:, 0] < strips[:, 1]
            yield from _pack_blocks(
                slot,
                axis,
                edges.searchsorted(points[:, axis]),
                False,
                points[:, axis],
                radii,
                crosses,
            )
            rank_queries = (
                ids[crosses].repeat(2),
                np.tile([-1, 1], crosses.sum()),
                bounds[crosses].ravel(),
            )
            yield from _pack_blocks(
                slot, axis, strips[crosses].ravel(), True, *rank_queries
            )

    def questions_of_residents(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for slot, *columns, first, last in self._residents(batches):
            yield from self._questions(
                slot, *(column[first >= last] for column in columns)
            )

    def questions_of_visitors(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches):
            slots, ids, x, y, radii = map(to_vector, table.columns)
            for slot, rows in group_indices_by_label(slots):
                yield from self._questions(
                    slot, ids[rows], np.column_stack([x[rows], y[rows]]), radii[rows]
                )

    @staticmethod
    def tally(blocks: pa.Table) -> pa.Table:
        """Return a strip's size, the digamma sum of its local range counts, and local ranks for cross-strip queries."""
        values, radii, crosses = _unpack_blocks(blocks, False) or (
            np.zeros(0),
            np.zeros(0),
            np.zeros(0, bool),
        )
        ids, signs, bounds = _unpack_blocks(blocks, True) or np.zeros((3, 0), np.int64)
        order = values.argsort()
        sorted_values = values[order]
        local_idx = order[~crosses[order]]
        counts = np.diff(
            sorted_values.searchsorted(
                _radius_bounds(values[local_idx], radii[local_idx]), "right"
            )
        )
        ranks = pa.record_batch(
            {
                "id": ids,
                "sign": signs,
                "rank": sorted_values.searchsorted(bounds, "right"),
            }
        )
        strip_keys = {name: blocks[name][:1] for name in ("slot", "axis", "strip")}
        sums = {
            "size": [len(values)],
            "digammas": [_digamma(np.maximum(counts, 1)).sum()],
        }
        return pa.table(
            strip_keys
            | sums
            | {
                "ranks": pa.ListArray.from_arrays(
                    [0, len(ids)], ranks.to_struct_array()
                )
            }
        )


def _distance_upper_bound(n_rows: int) -> float:
    """Return a strict upper bound on the distance between any two values of a standardised column."""
    return 4 * (math.sqrt(n_rows) + 1) * SCALE_FACTOR


def _sum_digammas(
    df: DataFrame, columns: Sequence[Column], n_rows: int, k: int, n_axes: int
) -> dict[int, float]:
    """Sum, per feature, the digamma of the number of rows within each row's radius. The last column is the target.

    Rows are counted along the feature axis and, if ``n_axes`` is 2, along the target axis too. Strip boundaries come
    from a bounded sample, which affects only the partitioning and never the result.
    """
    vectors_df = checkpoint(df.select(F.array(*columns).alias("cells")))
    n_strips = math.ceil(n_rows / STRIP_ROWS)
    edges = np.zeros((0, len(columns)))
    fraction = (
        min(n_strips * SAMPLE_POINTS_PER_TILE, MAX_SAMPLE_CELLS // len(columns), n_rows)
        / n_rows
    )
    if n_strips > 1 and len(sample := vectors_df.sample(fraction, seed=0).toArrow()):
        edges = np.sort(to_matrix(sample["cells"]), axis=0)[
            np.arange(1, n_strips) * len(sample) // n_strips
        ]
    search = _StripSearch(edges, k, _distance_upper_bound(n_rows), n_axes)
    strip_keys = ["slot", "axis", "strip"]

    blocks_df = map_batches(vectors_df, search.dealt, _PACKED_BLOCK_SCHEMA)
    strips_df = checkpoint(
        map_groups(blocks_df, strip_keys, search.at_home, _PACKED_BLOCK_SCHEMA),
        free_shuffles=True,
    )
    distances_df = map_groups(
        strips_df.union(map_batches(strips_df, search.visits, _PACKED_BLOCK_SCHEMA)),
        strip_keys,
        search.away,
        _NEAREST_SCHEMA,
    )
    nearest = F.slice(
        sort_array(array_remove(flatten(collect_list("distances")), math.inf)), 1, k + 1
    )
    cross_strip_radii_df = distances_df.groupBy("slot", "id", "x", "y").agg(
        array_max(nearest).alias("radius")
    )
    range_queries_df = map_batches(
        strips_df, search.questions_of_residents, _PACKED_BLOCK_SCHEMA
    ).union(
        map_batches(
            cross_strip_radii_df, search.questions_of_visitors, _PACKED_BLOCK_SCHEMA
        )
    )
    counts_df = checkpoint(
        map_groups(range_queries_df, strip_keys, search.tally, _COUNTS_SCHEMA),
        free_shuffles=True,
    )

    running_total = F.sum("size").over(
        Window.partitionBy("slot", "axis").orderBy("strip")
    )
    # Broadcast the per-strip offsets explicitly: Spark underestimates the exploded side and might broadcast it instead.
    offsets_df = broadcast(
        counts_df.select(*strip_keys, (running_total - col("size")).alias("offset"))
    )
    ranks_df = counts_df.select(*strip_keys, inline("ranks")).join(
        offsets_df, strip_keys
    )
    count = F.sum(col("sign") * (col("offset") + col("rank")))
    cross_strip_df = ranks_df.groupBy("slot", "axis", "id").agg(
        digamma(greatest(count, lit(1))).alias("digammas")
    )
    terms_df = counts_df.select("slot", "digammas").union(
        cross_strip_df.select("slot", "digammas")
    )
    return dict(terms_df.groupBy("slot").agg(F.sum("digammas")).collect())


def information_with_value(
    df: DataFrame, features: Sequence[str], target: str, k: int = 3, key: str = ROW_KEY
) -> np.ndarray:
    """Estimate the mutual information between each feature and a continuous target, in nats.

    Negative estimates are clipped to 0. All estimates are 0 if there are at most k rows.
    """
    if k < 1:
        raise InputError("At least one neighbour is needed")
    (*xs, y), n_rows = _standardise_with_jitter(df, [*features, target], key)
    if n_rows <= k:
        return np.zeros(len(features))
    sums = _sum_digammas(repartition_if_small(df), [*xs, y], n_rows, k, n_axes=2)
    return np.maximum(
        [
            _digamma(n_rows) + _digamma(k) - sums[slot] / n_rows
            for slot in range(len(features))
        ],
        0,
    )


def information_with_class(
    df: DataFrame, features: Sequence[str], target: str, k: int = 3, key: str = ROW_KEY
) -> np.ndarray:
    """Estimate the mutual information between each feature and a class label, in nats, from within-class distances.

    Negative estimates are clipped to 0. Singleton classes are excluded, and in a class of at most k rows, each row
    uses all the others as neighbours.
    """
    if k < 1:
        raise InputError("At least one neighbour is needed")
    (*xs, _), n_rows = _standardise_with_jitter(df, [*features, target], key)
    label = col(quote(target)).cast("double")
    class_counts_df = df.groupBy(label).count().filter(col("count") > 1)
    sizes = dict(collect_at_most(class_counts_df, MAX_CLASSES, f"classes in {target}"))
    if not sizes:
        return np.zeros(len(features))
    class_index = array_position(lit(list(sizes)), label)
    valid_df = repartition_if_small(df).filter(class_index > 0)
    # Space the classes further apart than the maximum search radius, so neighbours always share a class.
    sums = _sum_digammas(
        valid_df,
        [*xs, class_index * 2 * _distance_upper_bound(n_rows)],
        n_rows,
        k,
        n_axes=1,
    )
    n_valid = sum(sizes.values())
    constant = (
        _digamma(n_valid)
        + sum(n * (_digamma(min(k, n - 1)) - _digamma(n)) for n in sizes.values())
        / n_valid
    )
    return np.maximum(
        [constant - sums[slot] / n_valid for slot in range(len(features))], 0
    )
