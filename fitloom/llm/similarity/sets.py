"""Build shingle sets and prune those that cannot reach the similarity threshold.

Prefix filtering orders shingles by ascending frequency, so a prefix starts with the text's private shingles (those
that appear in no other text). A text whose prefix is entirely private has no candidate matches. This is true of most
texts, so their sets are never materialized: the private shingle count is enough to prune them.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    xxhash64,
)
from xxhash import xxh3_128_digest

from fitloom.errors import InputError
from fitloom.functions.arrays import to_ragged_list_array, to_vector
from fitloom.llm.frames import broadcast_or_salted_join, map_texts, stored
from fitloom.llm.parcels import (
    PAYLOAD_SCHEMA,
    assign_buckets,
    map_buckets,
    serialize_buckets,
    to_records,
    choose_word_bucket_count,
)
from fitloom.llm.words import LOWER_CASE, Words, run_starts

# Within a bucket, shingles are keyed by a 32-bit hash. Collisions only make private shingles look shared, so no match is lost.
_OCCURRENCE_DTYPE = np.dtype([("shingle", "<u4"), ("content", "<i8")])
_PRIVATE_COUNT_DTYPE = np.dtype([("content", "<i8"), ("n_private", "<i4")])
_SHARED = 0
_SET_SCHEMA = (
    "doc_id BIGINT, content BIGINT, size BIGINT, digest BINARY, shingles ARRAY<BIGINT>"
)


@dataclass(frozen=True)
class Similarity:
    """Match criterion: the Jaccard similarity of two texts' ``width``-word shingle sets is at least ``threshold``.

    A-Z is lowercased before shingling. Comparisons use integer arithmetic and work on scalars, NumPy arrays and
    Spark columns.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.fraction <= 1:
            raise InputError(
                "The shingle width must be at least 1, and the threshold above 0 and at most 1"
            )

    @cached_property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def reached(self, overlap, size, other_size):
        return (
            overlap * self.fraction.denominator
            >= (size + other_size - overlap) * self.fraction.numerator
        )

    def least_overlap(self, size):
        """Return the minimum number of shingles a set of this size must share with any match."""
        return -(-size * self.fraction.numerator // self.fraction.denominator)


def _find_shingle_owners(
    shingles: np.ndarray, content_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one occurrence index per shingle and the hash of its text, or ``_SHARED`` if several texts contain it."""
    order = np.argsort(shingles)
    starts = np.flatnonzero(run_starts(shingles[order]))
    owners = content_hashes[order]
    has_single_owner = np.minimum.reduceat(owners, starts) == np.maximum.reduceat(
        owners, starts
    )
    return order[starts], np.where(has_single_owner, owners[starts], _SHARED)


def _emit_shingle_occurrences(
    batch: pa.RecordBatch, width: int, wave: int, waves: int, n_buckets: int
) -> dict:
    """Emit this wave's shingles, deduplicated within the batch. Records stay in text order for better compression."""
    words = Words(batch["text"], LOWER_CASE)
    positions, hashes = words.windows(width, keep_short=True)
    in_wave = (hashes >> np.uint64(32)) % np.uint64(waves) == wave
    hashes = hashes[in_wave]
    content_hashes = to_vector(batch["content"])[words.owners[positions[in_wave]]]
    unique_indices, owners = _find_shingle_owners(hashes, content_hashes)
    content_hashes[unique_indices] = owners
    unique_indices.sort()
    occurrences = to_records(
        _OCCURRENCE_DTYPE,
        shingle=hashes[unique_indices].astype(np.uint32),
        content=content_hashes[unique_indices],
    )
    return serialize_buckets(
        occurrences, assign_buckets(hashes[unique_indices], n_buckets)
    )


def _emit_private_counts(claims: np.ndarray, n_buckets: int) -> dict:
    _, owners = _find_shingle_owners(claims["shingle"], claims["content"])
    content_hashes, counts = np.unique(owners[owners != _SHARED], return_counts=True)
    return serialize_buckets(
        to_records(_PRIVATE_COUNT_DTYPE, content=content_hashes, n_private=counts),
        assign_buckets(content_hashes, n_buckets),
    )


def _sum_private_counts(tallies: np.ndarray) -> dict:
    content_hashes, group_ids = np.unique(tallies["content"], return_inverse=True)
    return {
        "content": content_hashes,
        "n_private": np.bincount(group_ids, tallies["n_private"]).astype(np.int64),
    }


def _count_private_shingles(texts: DataFrame, width: int, waves: int) -> DataFrame:
    """Return a lower bound on the number of private shingles in each distinct text."""
    n_buckets = choose_word_bucket_count(texts, waves)

    def count_wave(wave: int) -> DataFrame:
        occurrences = map_texts(
            texts,
            partial(
                _emit_shingle_occurrences,
                width=width,
                wave=wave,
                waves=waves,
                n_buckets=n_buckets,
            ),
            PAYLOAD_SCHEMA,
        )
        partial_counts = map_buckets(
            occurrences,
            _OCCURRENCE_DTYPE,
            partial(_emit_private_counts, n_buckets=n_buckets),
        )
        return stored(
            map_buckets(
                partial_counts,
                _PRIVATE_COUNT_DTYPE,
                _sum_private_counts,
                "content BIGINT, n_private BIGINT",
            )
        )

    counts = reduce(DataFrame.union, map(count_wave, range(waves)))
    return stored(counts.groupBy("content").agg(F.sum("n_private").alias("n_private")))


def _build_shingle_sets(batch: pa.RecordBatch, similarity: Similarity) -> dict:
    row_indices, hashes = Words(batch["text"], LOWER_CASE).shingle_sets(
        similarity.width
    )
    offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
    sizes = np.diff(offsets)
    is_candidate = (
        sizes - to_vector(batch["n_private"].fill_null(0))
        >= similarity.least_overlap(sizes)
    )[row_indices]
    return {
        "doc_id": batch["doc_id"],
        "content": batch["content"],
        "size": sizes,
        "digest": [
            xxh3_128_digest(hashes[start:stop].tobytes())
            for start, stop in pairwise(offsets.tolist())
        ],
        "shingles": to_ragged_list_array(
            row_indices[is_candidate], pa.array(hashes[is_candidate]), len(batch)
        ),
    }


def shingle_sets(
    docs: DataFrame, similarity: Similarity, waves: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc_id``, ``content``, ``size`` and ``node``, and each candidate node's ``shingles``.

    Rows with identical shingle sets share a node, so duplicates are joined only once. Each row with no words gets
    its own node.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text).alias("content"),
        text.alias("text"),
    )
    texts_with_counts = broadcast_or_salted_join(
        texts, _count_private_shingles(texts, similarity.width, waves), ["content"]
    )
    rows = map_texts(
        texts_with_counts,
        partial(_build_shingle_sets, similarity=similarity),
        _SET_SCHEMA,
    )
    rows = stored(rows.withColumn("serial", monotonically_increasing_id()))
    duplicate_groups = stored(
        rows.filter(col("size") > 0)
        .groupBy("digest")
        .agg(F.min("serial").alias("original"), count("*").alias("n"))
        .filter(col("n") > 1)
        .drop("n")
    )
    rows = broadcast_or_salted_join(
        rows, duplicate_groups, ["digest"], row_bytes=16
    ).withColumn("node", coalesce("original", "serial"))
    candidate_sets = rows.filter(
        (col("node") == col("serial")) & (F.size("shingles") > 0)
    ).select("node", "size", "shingles")
    return stored(rows.select("doc_id", "content", "size", "node")), stored(
        candidate_sets
    )
