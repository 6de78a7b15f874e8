"""Adaptive prefix filtering.

With shingles sorted by ascending frequency, a set of size n that needs an overlap of k has a basic prefix of length
n - k + 1, and two similar sets share a shingle in their basic prefixes. If both prefixes are extended by m - 1, they
share at least m. Longer prefixes produce more postings but fewer candidates to verify, so each set picks the m that
minimizes the estimated total cost. A pair's required match count is the smaller of its two values of m.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    coalesce,
    col,
    inline,
    least,
    lit,
    pmod,
    size,
    xxhash64,
)

from fitloom.functions.arrays import map_groups, to_ragged_list_array, to_vector
from fitloom.llm.frames import stored
from fitloom.llm.parcels import (
    PAYLOAD_SCHEMA,
    choose_bucket_count,
    assign_buckets,
    deserialize_records,
    map_buckets,
    serialize_buckets,
    to_records,
)
from fitloom.llm.similarity.sets import Similarity
from fitloom.llm.words import run_starts

# Approximate number of shingles that can be verified for the cost of joining and counting one posting.
SHINGLES_PER_POSTING = 8

# The number of sets containing a shingle and their minimum node id: either per block, or totals sent back to a block.
_COUNT_DTYPE = np.dtype(
    [("shingle", "<i8"), ("n_sets", "<i8"), ("lowest", "<i8"), ("block", "<i8")]
)
_PREFIX_SCHEMA = (
    "node BIGINT, size BIGINT, matches BIGINT, unseen BIGINT, postings ARRAY<STRUCT<shingle: BIGINT, rest: BIGINT>>, "
    "frequent ARRAY<BIGINT>, crowds ARRAY<STRUCT<crowd: BIGINT, rest: BIGINT>>"
)


@dataclass(frozen=True)
class JoinPlan:
    """Performance settings for the similarity join. None of them affects the result.

    A set requires at most ``max_matches`` prefix matches. Postings of a shingle found in more than ``max_postings``
    sets are split across tasks, in blocks of at most about ``block_sets`` sets or ``block_shingles`` shingles.
    Unshared shingles are counted in ``waves`` passes: each rereads the texts, but more passes lower peak shuffle size.
    """

    max_matches: int = 24
    max_postings: int = 32
    block_sets: int = 1024
    block_shingles: int = 2**19
    waves: int = 2


def choose_matches(frequencies: np.ndarray, basic_length: int, plan: JoinPlan) -> int:
    """Return the required match count with the lowest estimated cost, given a set's ascending shingle frequencies.

    A prefix that matches p postings of other sets has at most p / m candidates with m matches.
    """
    n_postings = np.cumsum(frequencies[: basic_length + plan.max_matches - 1] - 1)[
        basic_length - 1 :
    ]
    max_candidates = n_postings / np.arange(1, len(n_postings) + 1)
    return (
        int(
            np.argmin(
                n_postings + max_candidates * len(frequencies) / SHINGLES_PER_POSTING
            )
        )
        + 1
    )


def _aggregate_shingle_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the records sorted by shingle with per-shingle totals filled in, and each shingle's start offset."""
    counts = counts.take(np.argsort(counts["shingle"]))
    is_run_start = run_starts(counts["shingle"])
    starts = np.flatnonzero(is_run_start)
    run_ids = np.cumsum(is_run_start) - 1
    counts["n_sets"] = np.add.reduceat(counts["n_sets"], starts)[run_ids]
    counts["lowest"] = np.minimum.reduceat(counts["lowest"], starts)[run_ids]
    return counts, starts


def _count_block_shingles(block: pa.Table, n_buckets: int) -> pa.Table:
    shingles = to_vector(pc.list_flatten(block["shingles"]))
    block_id = block["block"][0].as_py()
    nodes = np.repeat(to_vector(block["node"]), to_vector(block["size"]))
    counts, starts = _aggregate_shingle_counts(
        to_records(
            _COUNT_DTYPE, shingle=shingles, n_sets=1, lowest=nodes, block=block_id
        )
    )
    return pa.table(
        serialize_buckets(
            counts.take(starts), assign_buckets(counts["shingle"][starts], n_buckets)
        )
    )


def _route_totals_to_blocks(counts: np.ndarray) -> dict:
    counts, _ = _aggregate_shingle_counts(counts)
    shared_counts = counts.compress(counts["n_sets"] > 1)
    return serialize_buckets(shared_counts, shared_counts["block"])


def _build_block_prefixes(
    block: pa.Table, counts: np.ndarray, similarity: Similarity, plan: JoinPlan
) -> pa.Table:
    shingles = to_vector(pc.list_flatten(block["shingles"]))
    sizes = to_vector(block["size"])
    count_indices = pd.Index(counts["shingle"].copy()).get_indexer(shingles)
    frequencies = np.append(counts["n_sets"], 1)[count_indices]
    basic_lengths = sizes - similarity.least_overlap(sizes) + 1
    required_matches, prefixes = [], []
    for (start, stop), basic_length in zip(
        pairwise([0, *np.cumsum(sizes)]), basic_lengths
    ):
        rarest_first = start + np.argsort(frequencies[start:stop], kind="stable")
        required_matches.append(
            choose_matches(frequencies[rarest_first], basic_length, plan)
        )
        prefixes.append(rarest_first[: basic_length + required_matches[-1] - 1])
    positions = np.concatenate(prefixes)
    lengths = basic_lengths + required_matches - 1
    set_indices = np.repeat(np.arange(len(sizes)), lengths)
    n_remaining = (sizes + np.cumsum(lengths) - lengths)[set_indices] - np.arange(
        len(positions)
    )
    is_frequent = frequencies[positions] > plan.max_postings

    def build_entry_lists(name: str, values: np.ndarray, mask: np.ndarray) -> pa.Array:
        entries = pa.record_batch(
            {name: values[mask], "rest": n_remaining[mask]}
        ).to_struct_array()
        return to_ragged_list_array(set_indices[mask], entries, len(sizes))

    in_basic_prefix = n_remaining > (sizes - basic_lengths)[set_indices]
    columns = {
        "postings": build_entry_lists(
            "shingle", shingles[positions], (frequencies[positions] > 1) & ~is_frequent
        ),
        "frequent": to_ragged_list_array(
            set_indices[is_frequent],
            pa.array(shingles[positions[is_frequent]]),
            len(sizes),
        ),
        "crowds": build_entry_lists(
            "crowd",
            np.append(counts["lowest"], 0)[count_indices[positions]],
            is_frequent & in_basic_prefix,
        ),
    }
    return pa.table(
        {
            "node": block["node"],
            "size": sizes,
            "matches": required_matches,
            "unseen": sizes - lengths,
        }
        | columns
    )


def build_adaptive_prefixes(
    sets: DataFrame, similarity: Similarity, plan: JoinPlan
) -> DataFrame:
    """Return each set's required ``matches``, shared prefix shingles, and suffix length (``unseen``).

    Rare shingles go in ``postings`` and the others in ``frequent``. Frequent shingles that could be a pair's first
    match assign the set to hot-shingle groups (``crowds``), each keyed by the minimum node id containing the shingle.
    ``rest`` counts the set's shingles from that position onward. Sets are hash-partitioned into blocks, and each block
    looks up each distinct shingle once, so common shingles do not become hot keys.
    """
    n_buckets = choose_bucket_count(
        sets.sparkSession, sets.agg(F.sum("size")).first()[0] or 0
    )

    def assign_blocks() -> DataFrame:
        return sets.withColumn("block", pmod(xxhash64("node"), lit(n_buckets)))

    def build_prefixes(block, serialized_counts):
        return _build_block_prefixes(
            block,
            deserialize_records(serialized_counts, _COUNT_DTYPE),
            similarity,
            plan,
        )

    partial_counts = map_groups(
        assign_blocks(),
        ["block"],
        partial(_count_block_shingles, n_buckets=n_buckets),
        PAYLOAD_SCHEMA,
    )
    totals_by_block = map_buckets(
        partial_counts, _COUNT_DTYPE, _route_totals_to_blocks
    ).groupBy("bucket")
    return stored(
        assign_blocks()
        .groupBy("block")
        .cogroup(totals_by_block)
        .applyInArrow(build_prefixes, _PREFIX_SCHEMA)
    )


def _suffix_columns(df: DataFrame, side: str) -> DataFrame:
    return df.toDF(
        *(side if name == "node" else f"{name}_{side}" for name in df.columns)
    )


def find_candidate_pairs(prefixes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return node pairs ``a`` < ``b`` that share a rare shingle and have enough matches, including frequent shingles.

    A rare match counts only if enough shingles remain after it to meet the threshold (positional filtering).
    """
    n_frequent = size("frequent").alias("n_frequent")
    n_rare = col("count")
    postings = prefixes.select(
        "node", "size", "matches", n_frequent, inline("postings")
    )
    required_matches = least("matches_a", "matches_b")
    max_overlap = least(
        least("rest_a", "rest_b") + required_matches - 1, "size_a", "size_b"
    )
    match_counts = (
        _suffix_columns(postings, "a")
        .join(
            _suffix_columns(postings, "b"),
            (col("shingle_a") == col("shingle_b")) & (col("a") < col("b")),
        )
        .where(similarity.reached(max_overlap, col("size_a"), col("size_b")))
        .groupBy(
            "a",
            "b",
            required_matches.alias("needed"),
            least("n_frequent_a", "n_frequent_b").alias("possible"),
        )
        .count()
        .where(n_rare + col("possible") >= col("needed"))
    )
    frequent_shingles = prefixes.select("node", "frequent").where(size("frequent") > 0)
    for side in "ab":
        match_counts = match_counts.join(
            _suffix_columns(frequent_shingles, side).hint("merge"), side, "left"
        )
    n_matches = n_rare + coalesce(
        array_size(array_intersect("frequent_a", "frequent_b")), lit(0)
    )
    return match_counts.where(n_matches >= col("needed")).select("a", "b")


def verify_candidates(
    candidates: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the candidate pairs whose full shingle sets meet the similarity threshold."""
    pairs = candidates.join(_suffix_columns(sets, "a").hint("merge"), "a").join(
        _suffix_columns(sets, "b").hint("merge"), "b"
    )
    overlap = size(array_intersect("shingles_a", "shingles_b")).cast("bigint")
    return pairs.where(
        similarity.reached(overlap, col("size_a"), col("size_b"))
    ).select("a", "b")
