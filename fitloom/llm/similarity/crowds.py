"""Find similar pairs whose prefixes match only on frequent shingles, as in templates and large near-duplicate groups.

Joining these postings would produce a row per pair and shingle. Instead, the sets of a hot-shingle group (``crowd``)
are hash-partitioned into bounded blocks, and each task counts the prefix matches of one tile (a pair of blocks) by
matrix multiplication. Only pairs with the required number of matches are verified. Finding connected components takes
few tiles: once most of a group is known to be connected, only the remaining members need to be matched.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from fitloom.functions.arrays import chunks, map_groups, to_vector
from fitloom.llm.frames import broadcast_or_salted_join, stored
from fitloom.llm.similarity.prefixes import JoinPlan
from fitloom.llm.similarity.sets import Similarity
from fitloom.operators.components import connected_components, label_components

COLUMNS_PER_PRODUCT = 2048
PAIRS_PER_BATCH = 2**14
MIN_BLOCK_SETS = 32


def _iter_incidence_chunks(lists: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Yield column chunks of the list-by-value incidence matrix, limited to values shared by multiple lists."""
    rows = np.repeat(np.arange(len(lists)), to_vector(pc.list_value_length(lists)))
    codes, _ = pd.factorize(to_vector(pc.list_flatten(lists)))
    is_shared = np.bincount(codes) > 1
    rows = rows[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    for start in range(0, is_shared.sum(), COLUMNS_PER_PRODUCT):
        incidence = np.zeros(
            (len(lists), min(COLUMNS_PER_PRODUCT, is_shared.sum() - start)), bool
        )
        in_chunk = (columns >= start) & (columns < start + COLUMNS_PER_PRODUCT)
        incidence[rows[in_chunk], columns[in_chunk] - start] = True
        yield incidence


def find_tile_candidates(
    tile: pa.Table, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return row index pairs that have enough prefix matches and whose overlap upper bound meets the threshold."""
    sizes, required_matches, suffix_lengths, blocks = (
        to_vector(tile[name]) for name in ("size", "matches", "unseen", "block")
    )
    left_block, right_block = (tile[side][0].as_py() for side in ("first", "second"))
    left = np.flatnonzero(blocks == left_block)
    right = np.flatnonzero(blocks == right_block)
    matches = np.zeros((len(left), len(right)), np.int64)
    for incidence in _iter_incidence_chunks(tile["frequent"]):
        matches += (
            incidence[left].astype(np.float32) @ incidence[right].astype(np.float32).T
        ).astype(np.int64)
    rows, columns = np.nonzero(
        matches >= np.minimum(required_matches[left, None], required_matches[right])
    )
    a, b = left[rows], right[columns]
    can_meet_threshold = similarity.reached(
        matches[rows, columns] + np.maximum(suffix_lengths[a], suffix_lengths[b]),
        sizes[a],
        sizes[b],
    )
    is_candidate = can_meet_threshold & ((a < b) | (left_block != right_block))
    return a[is_candidate], b[is_candidate]


def count_overlaps(sets: pa.ChunkedArray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of sets."""
    set_indices, (a, b) = np.unique([a, b], return_inverse=True)
    counts = np.zeros(len(a), np.int64)
    for incidence in _iter_incidence_chunks(sets.take(set_indices)):
        bitsets = np.packbits(
            np.pad(incidence, [(0, 0), (0, -incidence.shape[1] % 64)]), axis=1
        ).view(np.uint64)
        for batch in chunks(len(a), PAIRS_PER_BATCH):
            counts[batch] += np.bitwise_count(
                bitsets[a[batch]] & bitsets[b[batch]]
            ).sum(axis=1, dtype=np.int64)
    return counts


def _find_tile_links(
    tile: pa.Table, similarity: Similarity, spanning: bool
) -> pa.Table:
    """Return a tile's similarity links or, if ``spanning``, a forest with the same connected components."""
    nodes = to_vector(tile["node"])
    sizes = to_vector(tile["size"])
    a, b = find_tile_candidates(tile, similarity)
    is_similar = similarity.reached(
        count_overlaps(tile["shingles"], a, b), sizes[a], sizes[b]
    )
    a, b = a[is_similar], b[is_similar]
    if spanning:
        a, b = np.arange(len(nodes)), label_components(len(nodes), a, b)
    a, b = nodes[a[a != b]], nodes[b[a != b]]
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


class HotShingleGroups:
    """Groups of sets that share frequent prefix shingles.

    Members that cannot meet the similarity threshold even with their group's smallest set are pruned.
    """

    def __init__(
        self,
        prefixes: DataFrame,
        sets: DataFrame,
        similarity: Similarity,
        plan: JoinPlan,
    ):
        self.similarity, self.plan = similarity, plan
        hot_prefixes = prefixes.where(F.size("crowds") > 0).select(
            "node", "matches", "unseen", "frequent"
        )
        self.sets = hot_prefixes.join(sets.hint("merge"), "node")
        size = col("size")
        entries = prefixes.select("node", "size", inline("crowds"))
        members = stored(
            entries.groupBy("crowd", "node", "size").agg(F.max("rest").alias("rest"))
        )
        members = self._with_totals(members, F.min(size).alias("smallest"))
        self.members = members.where(
            similarity.reached(col("rest"), size, col("smallest"))
        ).drop("smallest")

    def _n_blocks(self, condition: Column, block_sets: Column) -> Column:
        """Return an aggregate expression for the number of blocks needed by members matching ``condition``.

        The target block size is ``block_sets`` sets, subject to the plan's limits.
        """
        clamped_block_sets = least(
            greatest(block_sets, lit(MIN_BLOCK_SETS)), lit(self.plan.block_sets)
        )
        blocks_by_sets = count_if(condition) / clamped_block_sets
        blocks_by_shingles = F.sum(
            when(condition, least(col("size") / self.plan.block_shingles, lit(1.0)))
        )
        return ceil(greatest(blocks_by_sets, blocks_by_shingles))

    def all_links(self) -> DataFrame:
        """Return all similarity links within the groups, possibly with duplicates."""
        return self._compare_outsiders(
            self.members.withColumn("outside", lit(True)), spanning=False
        )

    def with_spanning_links(self, links: DataFrame) -> DataFrame:
        """Extend ``links`` with enough edges to give the same connectivity as adding every link within the groups."""
        members = self._with_totals(
            self.members,
            self._n_blocks(lit(True), lit(MIN_BLOCK_SETS)).alias("n_blocks"),
            max_by("node", struct(col("rest") / col("size"), "node")).alias("hub"),
        )
        # Replicate the hub (the set with the lowest share of rarer shingles) to all its group's blocks to connect them.
        all_blocks = sequence(lit(0), col("n_blocks") - 1)
        hash_block = pmod(xxhash64("node"), "n_blocks")
        blocks = when(col("node") == col("hub"), all_blocks).otherwise(
            array(hash_block)
        )
        assignments = members.select("crowd", "node", explode(blocks).alias("block"))
        links = stored(
            links.union(
                self._compare(
                    assignments.withColumn("partners", array("block")), spanning=True
                )
            )
        )
        multi_block_members = members.where(col("n_blocks") > 1).select(
            "crowd", "node", "size"
        )
        if multi_block_members.isEmpty():
            return links
        labelled = multi_block_members.join(connected_components(links), "node", "left")
        labelled = stored(
            labelled.withColumn("component", coalesce("component", "node"))
        )
        component_sizes = labelled.groupBy("crowd", "component").count()
        largest_components = stored(
            component_sizes.groupBy("crowd").agg(
                max_by("component", "count").alias("largest")
            )
        )
        flagged_members = broadcast_or_salted_join(
            labelled, largest_components, ["crowd"]
        ).withColumn("outside", col("component") != col("largest"))
        return links.union(
            stored(self._compare_outsiders(flagged_members, spanning=True))
        )

    @staticmethod
    def _with_totals(members: DataFrame, *aggregates: Column) -> DataFrame:
        """Join per-group aggregates onto the members, dropping single-member groups."""
        group_stats = (
            members.groupBy("crowd")
            .agg(*aggregates, count("*").alias("n_members"))
            .where(col("n_members") > 1)
        )
        return broadcast_or_salted_join(
            members, stored(group_stats.drop("n_members")), ["crowd"], "inner"
        )

    def _compare_outsiders(self, members: DataFrame, spanning: bool) -> DataFrame:
        """Compare each member flagged ``outside`` with its whole group. Flagged members get the lowest block ids.

        Blocks are small enough to spread the tiles of a single group across all tasks.
        """
        is_outside = col("outside")
        n_outer = col("n_outer")
        n_inner = col("n_inner")
        n_tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        block_sets = sqrt(count_if(is_outside) / n_tasks * count("*"))
        members = self._with_totals(
            members,
            self._n_blocks(is_outside, block_sets).alias("n_outer"),
            self._n_blocks(~is_outside, block_sets).alias("n_inner"),
        )
        node_hash = xxhash64("node")
        assignments = members.where(n_outer > 0).select(
            "crowd",
            "node",
            when(is_outside, pmod(node_hash, n_outer))
            .otherwise(n_outer + pmod(node_hash, n_inner))
            .alias("block"),
            sequence(
                lit(0), n_outer + when(is_outside, n_inner).otherwise(0) - 1
            ).alias("partners"),
        )
        return self._compare(assignments, spanning)

    def _compare(self, assignments: DataFrame, spanning: bool) -> DataFrame:
        """Replicate each set to the tiles pairing its ``block`` with its ``partners``, and find each tile's links."""
        tiles = (
            assignments.join(self.sets.hint("merge"), "node")
            .withColumn("partner", explode("partners"))
            .withColumns(
                {
                    "first": least("block", "partner"),
                    "second": greatest("block", "partner"),
                }
            )
            .drop("partners", "partner")
        )
        find_links = partial(
            _find_tile_links, similarity=self.similarity, spanning=spanning
        )
        return map_groups(
            tiles, ["crowd", "first", "second"], find_links, "a BIGINT, b BIGINT"
        )
