"""Spatial grid index with cells sized so that all points in a cell are within a given radius of each other.

Point DataFrames have an ``id`` and the coordinate columns ``x0, x1, ...``. In pairs of points or cells, the columns
of each side are prefixed with ``a_`` and ``b_``.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    rint,
    when,
)

from fitloom.cluster import checkpoint, checkpoint_and_count
from fitloom.operators.joins import lookup_join

MAX_DIRECT_ROWS = 64
# Relative margin that shrinks cells and widens search windows to allow for floating-point rounding errors.
GRID_MARGIN = 1e-6


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.toDF(*(prefix + name for name in df.columns))


@dataclass(frozen=True)
class CellGrid:
    width: int
    radius: float

    @property
    def axes(self) -> list[str]:
        return [f"x{axis}" for axis in range(self.width)]

    @property
    def places(self) -> list[str]:
        return [f"at_{x}" for x in self.axes]

    def side(self, level: int = 0) -> float:
        """Return the side length of a cell after halving it ``level`` times."""
        return self.radius / math.sqrt(self.width) * (1 - GRID_MARGIN) / 2**level

    def locate(self, rows: DataFrame, level: int = 0) -> DataFrame:
        """Add the grid coordinates of each row's cell, in the columns named by ``places``."""
        return rows.withColumns(
            {f"at_{x}": rint(col(x) / self.side(level)) for x in self.axes}
        )

    def cells_of(
        self, binned_df: DataFrame, level: int = 0, within: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate by cell: its id ``cell`` (the minimum point id), count ``n``, bounding box and most central point."""
        centre_distance = sum(
            F.abs(col(x) / self.side(level) - col(f"at_{x}")) for x in self.axes
        )
        return binned_df.groupBy(*within, *self.places).agg(
            F.min("id").alias("cell"),
            count("*").alias("n"),
            *(F.min(x).alias(f"low_{x}") for x in self.axes),
            *(F.max(x).alias(f"high_{x}") for x in self.axes),
            *(min_by(x, centre_distance).alias(x) for x in self.axes),
        )

    def _within_radius(self, deltas: Iterable[Column]) -> Column:
        return sum(delta * delta for delta in deltas) <= self.radius * self.radius

    @property
    def rows_touch(self) -> Column:
        return self._within_radius(col(f"a_{x}") - col(f"b_{x}") for x in self.axes)

    @property
    def boxes_touch(self) -> Column:
        def axis_distance(x: str) -> Column:
            above = col(f"a_low_{x}") - col(f"b_high_{x}")
            below = col(f"b_low_{x}") - col(f"a_high_{x}")
            return greatest(above, below, lit(0.0))

        return self._within_radius(map(axis_distance, self.axes))

    def neighbours(
        self, queries: DataFrame, n_queries: int, rows: DataFrame
    ) -> DataFrame:
        """Join each query point ``a`` to its neighbours ``b``. Queries must be few per cell; ``rows`` may be dense."""
        query_df = prefix_columns(queries, "a_")
        candidate_df = prefix_columns(rows, "b_")
        # The block size is the neighbourhood diameter, so each query has to probe two blocks per axis.
        block_size = 2 * self.radius * (1 + GRID_MARGIN)
        for x in self.axes:
            lower = rint(col(f"a_{x}") / block_size - 0.5)
            query_df = query_df.withColumn(
                f"block_{x}", explode(array_distinct(array(lower, lower + 1)))
            )
        blocks = {f"block_{x}": rint(col(f"b_{x}") / block_size) for x in self.axes}
        pairs = lookup_join(
            candidate_df.withColumns(blocks),
            query_df,
            list(blocks),
            n_queries * 2**self.width,
            how="inner",
        )
        return pairs.filter(self.rows_touch)

    def touching_boxes(self, cells: DataFrame) -> DataFrame:
        """Return each unordered pair of distinct cells whose bounding boxes are within the radius."""
        offsets = [
            list(offset)
            for offset in product(range(-2, 3), repeat=self.width)
            if offset > (0,) * self.width
        ]
        join_keys = {
            f"b_{name}": col(f"a_{name}") + col("step")[axis]
            for axis, name in enumerate(self.places)
        }
        return (
            prefix_columns(cells, "a_")
            .withColumn("step", explode(lit(offsets)))
            .withColumns(join_keys)
            .drop("step")
            .join(prefix_columns(cells, "b_"), list(join_keys))
            .filter(self.boxes_touch)
        )

    def holding_neighbours(
        self, pairs: DataFrame, n_pairs: int, rows: DataFrame
    ) -> DataFrame:
        """Return the cell ``pairs`` (``a``, ``b``) linked by neighbouring ``rows``, which need a ``cell`` column.

        Two subcells are compared point by point once either is small enough. Larger subcells are halved along every
        axis, and only the pairs that are neither out of range nor already linked go on to the next iteration.
        """
        rows = rows.select("id", *self.axes, col("cell").alias("part"))
        pairs = pairs.select(
            "a", "b", col("a").alias("a_whole"), col("b").alias("b_whole")
        )
        a_is_smaller = col("a_n") <= col("b_n")
        is_linked = col("is_linked")
        should_compare = col("is_small") & ~is_linked
        should_split = ~col("is_small") & ~is_linked
        edges, level = [], 0
        while n_pairs:
            active_cells = pairs.select(
                explode(array("a_whole", "b_whole")).alias("part")
            ).distinct()
            rows = lookup_join(
                rows, active_cells, ["part"], 2 * n_pairs, how="left_semi"
            ).withColumnRenamed("part", "whole")
            binned_df = self.locate(rows, level)
            subcells, n_subcells = checkpoint_and_count(
                self.cells_of(binned_df, level, within=["whole"])
            )
            join_keys = ["whole", *self.places]
            subcell_ids = subcells.select(*join_keys, col("cell").alias("part"))
            rows = checkpoint(
                lookup_join(binned_df, subcell_ids, join_keys, n_subcells).drop(
                    *join_keys
                )
            )

            subcell_pairs = checkpoint(
                pairs.join(prefix_columns(subcells, "a_"), "a_whole")
                .join(prefix_columns(subcells, "b_"), "b_whole")
                .filter(self.boxes_touch)
                .select(
                    "a",
                    "b",
                    when(a_is_smaller, col("a_cell"))
                    .otherwise(col("b_cell"))
                    .alias("a_part"),
                    when(a_is_smaller, col("b_cell"))
                    .otherwise(col("a_cell"))
                    .alias("b_part"),
                    (least("a_n", "b_n") <= MAX_DIRECT_ROWS).alias("is_small"),
                    bool_or(self.rows_touch)
                    .over(Window.partitionBy("a", "b"))
                    .alias("is_linked"),
                )
            )
            n_small, n_pairs = subcell_pairs.agg(
                count_if(should_compare), count_if(should_split)
            ).first()

            queries = lookup_join(
                prefix_columns(rows, "a_"),
                subcell_pairs.filter(should_compare),
                ["a_part"],
                n_small,
                how="inner",
            )
            point_pairs = lookup_join(
                prefix_columns(rows, "b_"),
                queries,
                ["b_part"],
                n_small * MAX_DIRECT_ROWS,
                how="inner",
            )
            edges += [
                subcell_pairs.filter(is_linked).select("a", "b"),
                point_pairs.filter(self.rows_touch).select("a", "b"),
            ]
            pairs = (
                subcell_pairs.filter(should_split)
                .select("a", "b", "a_part", "b_part")
                .toDF(*pairs.columns)
            )
            level += 1
        return reduce(DataFrame.unionByName, edges)
