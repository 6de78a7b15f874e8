"""Remove boilerplate: lines shared by many documents from one host, such as menus, footers and licence notices.

Line comparison ignores case, ASCII punctuation and whitespace differences, and treats all digits as equal.
Each text is scanned once into a compact profile with one hash per line; all aggregation runs on the profiles.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fitloom.functions.arrays import to_ragged_list_array
from fitloom.functions.expressions import quote
from fitloom.llm.frames import (
    broadcast_or_salted_join,
    map_texts,
    stored,
    unpack_row_struct,
)
from fitloom.llm.words import (
    Words,
    span_coverage_mask,
    hash_pairs,
    hash_spans,
    run_starts,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 3
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_KEY_COLUMNS = ["doc_id", "content"]
_PROFILE_SCHEMA = (
    f"doc_id BIGINT, content BIGINT, host BIGINT, {', '.join(f'{name} BIGINT' for name in STATISTICS)}, "
    "lines ARRAY<STRUCT<line: BIGINT, number: BIGINT, n_words: BIGINT>>"
)
_NORMALISATION_TABLE = bytes.maketrans(
    (string.digits + string.punctuation).encode(),
    b"0" * len(string.digits) + b" " * len(string.punctuation),
)


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for removing boilerplate lines and rejecting documents with too little text left.

    A line is removed if it appears in more than ``max_documents`` of its host's documents, or in more than
    ``max_share`` of them and at least ``min_documents``. A document with removed lines is rejected if fewer than
    ``min_kept_words`` words, or less than ``min_kept_share`` of its words, remain.
    """

    max_documents: int = 100
    max_share: float = 0.02
    min_documents: int = 5
    min_kept_words: int = 20
    min_kept_share: float = 0.5


def _find_duplicates_within_text(
    hashes: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two index arrays for hashes duplicated within a text: all but one occurrence, and all occurrences."""
    keys = hash_pairs(hashes, row_indices.astype(np.uint64))
    order = np.argsort(keys)
    duplicates = np.flatnonzero(~run_starts(keys[order]))
    return order[duplicates], np.concatenate([order[duplicates - 1], order[duplicates]])


def _line_ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset of each line end, and the cumulative word count before each line and after the last."""
    line_ends = np.flatnonzero(words.data == ord("\n"))
    return line_ends, np.append(0, np.searchsorted(words.starts, line_ends))


def _normalised_line_hashes(texts: pa.Array) -> np.ndarray:
    words = Words(pc.utf8_lower(texts), _NORMALISATION_TABLE)
    _, word_offsets = _line_ends(words)
    positions = np.arange(word_offsets[-1]) - np.repeat(
        word_offsets[:-1], np.diff(word_offsets)
    )
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(hash_pairs(words.hashes, positions.astype(np.uint64)))
    )
    return np.diff(prefix_sums[word_offsets]).view(np.int64)


def _profile_batch(batch: pa.RecordBatch) -> dict:
    words = Words(batch["text"])

    def sum_per_text(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(batch)).astype(np.int64)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.bounds))

    line_ends, word_offsets = _line_ends(words)
    nonblank_lines = np.flatnonzero(np.diff(word_offsets))
    row_indices = words.owners[word_offsets[nonblank_lines]]
    duplicate_lines, _ = _find_duplicates_within_text(
        hash_spans(
            words.data,
            np.append(0, line_ends + 1)[nonblank_lines],
            line_ends[nonblank_lines],
        ),
        row_indices,
    )
    ngram_starts, ngram_hashes = words.windows(REPEAT_WIDTH)
    repeat_starts = ngram_starts[
        _find_duplicates_within_text(ngram_hashes, words.owners[ngram_starts])[1]
    ]
    lines = {
        "line": _normalised_line_hashes(batch["text"])[nonblank_lines],
        "number": nonblank_lines
        - np.searchsorted(line_ends, words.bounds)[row_indices],
        "n_words": np.diff(word_offsets)[nonblank_lines],
    }
    continuation_bytes = count_bytes(words.data & 0xC0 == 0x80)
    return {name: batch[name] for name in (*_KEY_COLUMNS, "host")} | {
        "n_words": words.counts,
        "word_chars": sum_per_text(words.owners, words.ends - words.starts)
        - continuation_bytes,
        "n_symbols": count_bytes(
            np.isin(words.data, np.frombuffer(SYMBOLS, np.uint8), kind="sort")
        ),
        "n_dup_lines": sum_per_text(row_indices[duplicate_lines]),
        "n_repeat_words": sum_per_text(
            words.owners[
                span_coverage_mask(
                    len(words.starts), repeat_starts, repeat_starts + REPEAT_WIDTH
                )
            ]
        ),
        "lines": to_ragged_list_array(
            row_indices, pa.record_batch(lines).to_struct_array(), len(batch)
        ),
    }


def _document_key_columns(host: str) -> list[Column]:
    text = coalesce(col("text").cast("string"), lit(""))
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(quote(host), text).alias("content"),
    ]


def _find_boilerplate_lines(
    profiles: DataFrame, thresholds: BoilerplateThresholds
) -> DataFrame:
    """Return ``host`` and ``line`` for lines above the thresholds. Map-side aggregation avoids hot keys."""
    host_counts = stored(
        profiles.groupBy("host").agg(count("*").alias("host_documents"))
    )
    lines = profiles.select("host", explode(array_distinct("lines.line")).alias("line"))
    doc_frequency = col("count")
    candidates = (
        lines.groupBy("host", "line")
        .count()
        .filter(
            doc_frequency >= min(thresholds.min_documents, thresholds.max_documents + 1)
        )
    )
    is_boilerplate = (doc_frequency > thresholds.max_documents) | (
        doc_frequency > thresholds.max_share * col("host_documents")
    )
    return stored(
        broadcast_or_salted_join(candidates, host_counts, ["host"])
        .filter(is_boilerplate)
        .select("host", "line")
    )


def flag_boilerplate(
    docs: DataFrame,
    host: str = "source",
    thresholds: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Return ``doc_id``, the text ``STATISTICS``, ``removed_lines``, ``n_removed_words`` and ``kept`` for each row.

    ``removed_lines`` holds zero-based line numbers. The statistics count words, code points in words, ``SYMBOLS``,
    non-blank lines that duplicate an earlier line, and words covered by trigrams repeated within the text.

    A null host is treated as a regular host. Rows with the same id, host and text count as one document and get the
    same result; ids may be null. Blank lines are never removed, and a text with no removed lines is kept even if empty.
    """
    texts = docs.select(
        *_document_key_columns(host),
        xxhash64(quote(host)).alias("host"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    profiles = stored(map_texts(texts, _profile_batch, _PROFILE_SCHEMA))
    unique_profiles = stored(
        profiles.select(*_KEY_COLUMNS, "host", "lines").dropDuplicates(_KEY_COLUMNS)
    )
    lines = unique_profiles.select(*_KEY_COLUMNS, "host", inline("lines"))
    removals = stored(
        broadcast_or_salted_join(
            lines,
            _find_boilerplate_lines(unique_profiles, thresholds),
            ["host", "line"],
            "inner",
        )
        .groupBy(*_KEY_COLUMNS)
        .agg(
            sort_array(collect_list("number")).alias("numbers"),
            F.sum("n_words").alias("lost"),
        )
    )
    n_words = col("n_words")
    n_removed = col("lost")
    min_remaining = greatest(
        lit(thresholds.min_kept_words), thresholds.min_kept_share * n_words
    )
    return broadcast_or_salted_join(
        profiles.select(*_KEY_COLUMNS, *STATISTICS),
        removals,
        _KEY_COLUMNS,
        row_bytes=8 * size("numbers"),
    ).select(
        *_KEY_COLUMNS,
        *STATISTICS,
        coalesce("numbers", array()).alias("removed_lines"),
        coalesce(n_removed, lit(0)).alias("n_removed_words"),
        (n_removed.isNull() | (n_words - n_removed >= min_remaining)).alias("kept"),
    )


def remove_boilerplate(
    docs: DataFrame,
    host: str = "source",
    thresholds: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Return the rows ``flag_boilerplate`` keeps, with all columns and with boilerplate removed from ``text``."""
    flagged = flag_boilerplate(docs, host, thresholds).filter(
        col("n_removed_words") > 0
    )
    changes = stored(
        flagged.select(*_KEY_COLUMNS, "removed_lines", "kept").dropDuplicates(
            _KEY_COLUMNS
        )
    )
    rows = docs.select(struct("*").alias("row"), *_document_key_columns(host))
    is_kept = col("kept")
    rows = (
        broadcast_or_salted_join(
            rows, changes, _KEY_COLUMNS, row_bytes=8 * size("removed_lines")
        )
        .filter(is_kept.isNull() | is_kept)
        .withColumn("lines", when(is_kept, split("row.text", "\n")))
    )
    retained_indices = array_except(
        sequence(lit(0).cast("long"), size("lines") - 1), "removed_lines"
    )
    cleaned_text = array_join(
        transform(retained_indices, lambda index: col("lines")[index]), "\n"
    )
    return unpack_row_struct(
        rows, text=when(is_kept, cleaned_text).otherwise(col("row.text"))
    )
