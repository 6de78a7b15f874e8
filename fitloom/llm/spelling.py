"""Group rare spelling variants under a frequent word at edit distance 1.

Two distinct words are one insertion, deletion or substitution apart if and only if their common prefix and suffix
lengths sum to at least the longer word's length minus one. Tasks compute both on padded code point matrices,
comparing one pair of word blocks (a tile) at a time.

Candidate grouping limits the number of comparisons. If the edit falls within a segment of the longer word, both words
are identical outside that segment and get the same group key. Segments start as word halves and are split again for
oversized groups. A pair is counted only in the segment containing its first mismatch, so it is found exactly once,
and the work scales linearly with vocabulary size.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    regexp_extract_all,
    shiftright,
    struct,
    when,
    xxhash64,
)

from fitloom.errors import InputError
from fitloom.functions.arrays import chunks, map_groups, to_vector
from fitloom.llm.frames import broadcast_or_salted_join, stored
from fitloom.llm.parcels import choose_bucket_count
from fitloom.llm.words import lower_case, run_starts

LETTERS = r"A-Za-zÀ-ÿ"
BLOCK_WORDS = 32
TILES_PER_BATCH = 256

_NEIGHBOURHOOD_SCHEMA = (
    "word STRING, n BIGINT, n_near BIGINT, form STRING, form_n BIGINT"
)


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, with A-Z lowercased.

    Null texts produce no rows, and other columns are ignored.
    """
    matches = regexp_extract_all(
        col("text").cast("string"), lit(f"[{letters}]{{{min_length},}}"), 0
    )
    return docs.select("doc_id", explode(matches).alias("word")).withColumn(
        "word", lower_case(col("word"))
    )


def count_words(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Return each ``word`` that meets ``min_length`` and ``min_count``, with its occurrence count ``n``."""
    long_words = occurrences.filter(F.length("word") >= min_length)
    return (
        long_words.groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_count)
    )


def _split_segments(members: DataFrame) -> DataFrame:
    """Emit a row per non-empty half of each segment, with a ``group`` key hashed from the text outside that half."""
    low, high = col("low"), col("high")
    middle = shiftright(low + high, 1)
    halves = array(struct(low, middle.alias("high")), struct(middle.alias("low"), high))
    affixes = F.left("word", low), F.right("word", col("longer") - high)
    segments = members.select("word", "n", "longer", inline(halves)).filter(low < high)
    return segments.withColumn("group", xxhash64("longer", low, high, *affixes))


def _build_candidate_groups(vocabulary: DataFrame, max_group: int) -> DataFrame:
    """Assign each word to candidate groups, both as the longer (or equal-length) word of a pair and as the shorter.

    A group can exceed ``max_group`` only if its segment is a single code point, where the alphabet bounds its size.
    """
    length = F.length("word")
    unsplit = vocabulary.select(
        "word", "n", explode(array(length, length + 1)).alias("longer")
    )
    members = _split_segments(
        unsplit.withColumns({"low": lit(0), "high": col("longer")})
    )
    finalized = []
    while True:
        sizes = members.filter(col("high") - col("low") > 1).groupBy("group").count()
        oversized = stored(sizes.filter(col("count") > max_group))
        if oversized.isEmpty():
            return reduce(DataFrame.union, [*finalized, members])
        flagged = broadcast_or_salted_join(members, oversized, ["group"])
        finalized.append(flagged.filter(col("count").isNull()).drop("count"))
        members = _split_segments(flagged.filter(col("count").isNotNull()))


def _encode_word_blocks(words: list[str], width: int) -> np.ndarray:
    """Encode words as code points plus one, indexed by (column, block, word). Zero-pad short words and the last block."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4") + np.uint32(1)
    matrix = np.zeros(
        (-(-len(words) // BLOCK_WORDS) * BLOCK_WORDS, width),
        np.min_scalar_type(codes.max(initial=0)),
    )
    matrix[: len(words)][
        np.arange(width) < np.fromiter(map(len, words), int)[:, None]
    ] = codes
    return np.ascontiguousarray(matrix.T).reshape(width, -1, BLOCK_WORDS)


def _common_prefix_lengths(
    blocks: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of every word pair across each tile's left and right blocks."""
    is_match = np.ones((BLOCK_WORDS, BLOCK_WORDS, len(left)), bool)
    lengths = np.zeros(is_match.shape, np.min_scalar_type(2 * len(blocks)))
    for column in blocks:
        is_match &= column[left].T.copy()[:, None] == column[right].T.copy()
        lengths += is_match
    return lengths


def find_single_edit_pairs(
    words: list[str], groups: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of indices a < b of same-group words at edit distance 1, with their first mismatch positions.

    ``groups`` must be sorted in ascending order. Words must have ``width`` or ``width - 1`` code points; pairs in
    which both words are shorter than ``width`` are skipped.
    """
    forward_blocks = _encode_word_blocks(words, width)
    reversed_blocks = _encode_word_blocks([word[::-1] for word in words], width)
    is_full_width = forward_blocks[-1].ravel() > 0
    # Compare each block with itself and with any later blocks that its last group spans.
    block_ids = np.arange(forward_blocks.shape[1])
    last_groups = groups.take((block_ids + 1) * BLOCK_WORDS - 1, mode="clip")
    tiles_per_block = (
        (groups.searchsorted(last_groups, "right") - 1) // BLOCK_WORDS - block_ids + 1
    )
    left_ids = block_ids.repeat(tiles_per_block)
    right_ids = left_ids + np.arange(len(left_ids)) - left_ids.searchsorted(left_ids)
    for batch_slice in chunks(len(left_ids), TILES_PER_BATCH):
        left = left_ids[batch_slice]
        right = right_ids[batch_slice]
        prefix_lengths = _common_prefix_lengths(forward_blocks, left, right)
        rows, columns, tiles = matches = np.nonzero(
            prefix_lengths + _common_prefix_lengths(reversed_blocks, left, right)
            >= width - 1
        )
        a = left[tiles] * BLOCK_WORDS + rows
        b = right[tiles] * BLOCK_WORDS + columns
        is_valid = (a < b) & (b < len(words)) & (is_full_width[a] | is_full_width[b])
        is_valid[is_valid] = groups[a[is_valid]] == groups[b[is_valid]]
        yield a[is_valid], b[is_valid], prefix_lengths[matches][is_valid]


def _summarise_neighbours(members: pa.Table) -> pa.Table:
    """Return each word's neighbour count and most frequent neighbour within its group. Groups must be complete."""
    members = members.sort_by(
        [("group", "ascending"), ("n", "descending"), ("word", "ascending")]
    )
    is_group_start = run_starts(to_vector(members["group"]))
    members = members.filter(~(is_group_start & np.append(is_group_start[1:], True)))
    groups, widths, lows, highs = (
        to_vector(members[name]) for name in ("group", "longer", "low", "high")
    )
    n_neighbours = np.zeros(len(members), np.int64)
    best_neighbour = np.full(len(members), len(members))
    for width in np.unique(widths).tolist():
        indices = np.flatnonzero(widths == width)
        for a, b, first_mismatch in find_single_edit_pairs(
            members["word"].take(indices).to_pylist(), groups[indices], width
        ):
            in_segment = (lows[indices[a]] <= first_mismatch) & (
                first_mismatch < highs[indices[a]]
            )
            a = indices[a[in_segment]]
            b = indices[b[in_segment]]
            for source, neighbour in ((a, b), (b, a)):
                np.add.at(n_neighbours, source, 1)
                np.minimum.at(best_neighbour, source, neighbour)
    words = members.filter(n_neighbours > 0)
    forms = members.take(best_neighbour[n_neighbours > 0])
    columns = (
        words["word"],
        words["n"],
        n_neighbours[n_neighbours > 0],
        forms["word"],
        forms["n"],
    )
    return pa.table(list(columns), ["word", "n", "n_near", "form", "form_n"])


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Resolve each ``form`` chain to its root by pointer jumping, iterating only over forms that have a form."""
    edges = words.filter(col("form").isNotNull())
    ancestors = edges.select(col("word").alias("form"), col("form").alias("root"))
    ancestors = stored(
        ancestors.join(edges.select("form").distinct(), "form", "left_semi")
    )
    while True:
        next_hops = broadcast_or_salted_join(
            ancestors, ancestors.toDF("root", "further"), ["root"]
        )
        if next_hops.filter(col("further").isNotNull()).isEmpty():
            break
        ancestors = stored(
            next_hops.select("form", coalesce("further", "root").alias("root"))
        )
    words_with_roots = broadcast_or_salted_join(words, ancestors, ["form"])
    return words_with_roots.withColumn("root", coalesce("root", "form", "word"))


def group_variants(
    counts: DataFrame, ratio: float = 10, max_group: int = 256
) -> DataFrame:
    """Compute ``form``, ``root``, ``n_near`` and ``form_n`` for each ``word`` with count ``n``.

    ``n_near`` is the number of words at edit distance 1. The most frequent of them, with ties broken by code point
    order, is the word's ``form`` if its count ``form_n`` is at least ``ratio`` times ``n``; otherwise both are null.
    ``root`` is the end of the chain of forms, or the word itself if it has no form. ``max_group`` does not affect the
    result.

    Counts of duplicate words are summed. Null words, counts that are null or below 1, and other columns are ignored.
    Words may be empty or very long, and empty input returns no rows.
    """
    if ratio <= 1 or max_group < 1:
        raise InputError(
            "A form must be commoner than its variants, and a group must hold a word"
        )
    valid_counts = (
        counts.select(col("word").cast("string"), col("n").cast("long"))
        .dropna()
        .filter(col("n") > 0)
    )
    vocabulary = stored(valid_counts.groupBy("word").agg(F.sum("n").alias("n")))
    n_code_points = vocabulary.agg(F.sum(F.length("word"))).first()[0] or 0
    bucket = pmod(
        "group", lit(choose_bucket_count(counts.sparkSession, 2 * n_code_points))
    )
    members = _build_candidate_groups(vocabulary, max_group).withColumn(
        "bucket", bucket
    )
    neighbour_stats = map_groups(
        members, ["bucket"], _summarise_neighbours, _NEIGHBOURHOOD_SCHEMA
    )

    eligible_form = when(
        col("form_n") >= ratio * col("n"),
        struct((-col("form_n")).alias("rarity"), "form"),
    )
    words = stored(
        neighbour_stats.unionByName(
            vocabulary.withColumn("n_near", lit(0)), allowMissingColumns=True
        )
        .groupBy("word", "n")
        .agg(F.sum("n_near").alias("n_near"), F.min(eligible_form).alias("best"))
        .select(
            "word", "n", "n_near", "best.form", (-col("best.rarity")).alias("form_n")
        )
    )
    return _resolve_roots(words).select("word", "form", "root", "n", "n_near", "form_n")
