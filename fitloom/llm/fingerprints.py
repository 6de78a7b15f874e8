"""FracMinHash (scaled MinHash) document sketches (Irber et al., 2022).

A sketch holds every shingle hash in the lowest ``1 / scale`` of the hash range. Shingles are sampled consistently
across texts, so a sketch grows with its text and the sketch of a union is the union of the sketches. Sketches can
estimate containment (such as a paragraph within a book) as well as Jaccard similarity. No text is shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    col,
    explode,
    lower,
    lpad,
    size,
    sort_array,
    transform,
    try_divide,
)

from fitloom.errors import InputError
from fitloom.functions.arrays import to_ragged_list_array
from fitloom.functions.expressions import quote, quote_all
from fitloom.llm.frames import apply_text_udf
from fitloom.llm.words import LOWER_CASE, Words


@dataclass(frozen=True)
class ScaledSketch:
    """Builds sketches that sample one in ``scale`` distinct ``width``-word shingles, after ASCII lowercasing."""

    scale: int = 8
    width: int = 5

    def __post_init__(self):
        if self.scale < 1 or self.width < 1:
            raise InputError("The scale and the shingle width must be at least 1")

    @property
    def max_hash(self) -> int:
        return 2**64 // self.scale - 1 - 2**63

    def of(self, text: Column | str = "text") -> Column:
        """Compute the sketch of a text column as an ARRAY<BIGINT> in ascending order.

        The sketch is empty if the text is null, has fewer than ``width`` words, or has no hash within the threshold.
        """

        def compute_sketches(texts: pa.Array) -> pa.Array:
            words = Words(texts, LOWER_CASE)
            doc_idx, hashes = words.shingle_sets(self.width)
            is_sampled = (hashes <= np.int64(self.max_hash)) & (
                words.counts >= self.width
            )[doc_idx]
            return to_ragged_list_array(
                doc_idx[is_sampled], pa.array(hashes[is_sampled]), len(texts)
            )

        return apply_text_udf(
            compute_sketches,
            "ARRAY<BIGINT>",
            col(quote(text)) if isinstance(text, str) else text,
        )

    def merge(self, left: Column, right: Column) -> Column:
        """Return the union of two sketches. Higher-resolution sketches are downsampled to this scale."""
        return F.filter(
            sort_array(array_union(left, right)), lambda value: value <= self.max_hash
        )

    def merge_groups(
        self,
        sketches: DataFrame,
        by: Sequence[str],
        sketch_col: str = "sketch",
        hash_col: str = "hash",
    ) -> DataFrame:
        """Merge sketches by group, such as by source. Merged sketches are unbounded, so return one row per hash.

        Null is a valid grouping key. If ``hash_col`` collides with a key column, underscores are appended to it.
        """
        while hash_col.lower() in map(str.lower, by):
            hash_col += "_"
        hashes = sketches.select(
            *quote_all(by), explode(quote(sketch_col)).alias(hash_col)
        )
        return hashes.filter(col(quote(hash_col)) <= self.max_hash).distinct()


def min_shingle_hash(text: Column, width: int = 5) -> Column:
    """Return a text's MinHash, or null if it has no words. The collision probability equals the Jaccard similarity."""

    def compute_min_hashes(texts: pa.Array) -> pa.Array:
        words = Words(texts, LOWER_CASE)
        min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
        positions, hashes = words.windows(width, keep_short=True)
        np.minimum.at(min_hashes, words.owners[positions], hashes.view(np.int64))
        return pa.array(min_hashes, mask=words.counts == 0)

    return apply_text_udf(compute_min_hashes, "BIGINT", text)


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query`` shingles also in ``reference``; null if the ``query`` sketch is empty."""
    return try_divide(size(array_intersect(query, reference)), size(query))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two shingle sets; null if both sketches are empty."""
    return try_divide(
        size(array_intersect(left, right)), size(array_union(left, right))
    )


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )
