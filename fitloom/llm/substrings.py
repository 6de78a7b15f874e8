"""Find and remove duplicate passages using prefix doubling (Karp, Miller and Rosenberg, 1972).

A window of words can only repeat if both of its halves do, so only the shortest windows are extracted from the texts.
Windows that occur at least twice are retained, and adjacent ones are combined into candidates of twice the length,
until no repeats remain. A candidate's hash is computed from the hashes of its halves, so later levels read no text,
and each level is smaller than the previous one.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    nullif,
    size,
    struct,
    when,
)

from fitloom.cluster import CheckpointChain
from fitloom.errors import InputError
from fitloom.functions.arrays import to_ragged_list_array, to_vector
from fitloom.llm.frames import (
    broadcast_or_salted_join,
    map_texts,
    stored,
    apply_text_udf,
    unpack_row_struct,
)
from fitloom.llm.parcels import (
    PAYLOAD_SCHEMA,
    assign_buckets,
    map_buckets,
    serialize_buckets,
    to_records,
    choose_word_bucket_count,
)
from fitloom.llm.words import (
    Words,
    pack_binary_array,
    span_coverage_mask,
    hash_pairs,
    run_starts,
)
from fitloom.sources.tables import small_table

# Window states: no duplicate found yet, also occurs elsewhere, or has an earlier occurrence.
ALONE, REPEATED, LATER = np.arange(3, dtype=np.uint8)

_WINDOW_DTYPE = np.dtype(
    [
        ("name", "<u8"),
        ("start", "<i4"),
        ("variant", "<i4"),
        ("order", "<i8"),
        ("state", "u1"),
    ]
)
_DOC_KEY = ("order", "variant")
_NULL_ID_ORDER = 2**63 - 1
_SPAN_SCHEMA = "order BIGINT, variant INT, spans ARRAY<STRUCT<start: INT, end: INT>>"


def _doc_key_columns(docs: DataFrame) -> list[Column]:
    """Return the document key: ``order`` sorts by id, nulls last, and ``variant`` distinguishes texts sharing an id."""
    order = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_ORDER))
    (has_unique_ids,) = docs.agg(count("*") == count_distinct(order)).first()
    variant = (
        lit(0)
        if has_unique_ids
        else F.hash(coalesce(col("text").cast("string"), lit("")))
    )
    return [order.alias("order"), variant.alias("variant")]


def _update_window_states(windows: np.ndarray) -> np.ndarray:
    """Mark duplicate windows in place. States never decrease, so it is safe to process any subset first."""
    order = np.argsort(windows["name"])
    is_group_start = run_starts(windows["name"][order])
    is_repeated = ~(is_group_start & np.append(is_group_start[1:], True))
    indices = order[is_repeated]
    group_starts = np.flatnonzero(is_group_start[is_repeated])
    group_ids = np.cumsum(is_group_start[is_repeated]) - 1
    is_earliest = np.ones(len(indices), bool)
    for field in ("order", "variant", "start"):
        values = windows[field][indices]
        masked_values = np.where(is_earliest, values, np.iinfo(values.dtype).max)
        is_earliest &= (
            values == np.minimum.reduceat(masked_values, group_starts)[group_ids]
        )
    windows["state"][indices] = np.maximum(
        windows["state"][indices], np.where(is_earliest, REPEATED, LATER)
    )
    return windows


def _hash_document_keys(windows: np.ndarray) -> np.ndarray:
    return hash_pairs(
        windows["order"].astype(np.uint64), windows["variant"].astype(np.uint64)
    )


def _partition_by_hash(windows: np.ndarray, n_buckets: int) -> dict:
    """Partition windows by their hash, except those with an earlier occurrence in this batch.

    Those can go to any bucket and are partitioned by document instead. This limits skew: even the most frequent
    passage sends only one window per batch to its hash bucket.
    """
    windows = _update_window_states(windows)
    keys = np.where(
        windows["state"] == LATER, _hash_document_keys(windows), windows["name"]
    )
    return serialize_buckets(windows, assign_buckets(keys, n_buckets))


def _partition_by_document(windows: np.ndarray, n_buckets: int) -> dict:
    repeated = windows.compress(_update_window_states(windows)["state"] != ALONE)
    return serialize_buckets(
        repeated, assign_buckets(_hash_document_keys(repeated), n_buckets)
    )


def _emit_seed_windows(
    batch: pa.RecordBatch, length: int, wave: int, waves: int, n_buckets: int
) -> dict:
    words = Words(batch["text"])
    positions, hashes = words.windows(length)
    in_wave = hashes % np.uint64(waves) == wave
    positions, row_indices = positions[in_wave], words.owners[positions[in_wave]]
    doc_keys = {field: to_vector(batch[field])[row_indices] for field in _DOC_KEY}
    windows = to_records(
        _WINDOW_DTYPE,
        name=hashes[in_wave],
        start=positions - words.first[row_indices],
        state=ALONE,
        **doc_keys
    )
    return _partition_by_hash(windows, n_buckets)


def _sort_and_deduplicate(windows: np.ndarray) -> np.ndarray:
    windows = windows.take(
        np.lexsort([windows["start"], windows["variant"], windows["order"]])
    )
    return windows.compress(
        run_starts(windows["order"], windows["variant"], windows["start"])
    )


def _extend_windows(windows: np.ndarray, step: int, n_buckets: int) -> dict:
    """Merge each repeated window with the one ``step`` words later, if that one and all in between also repeat."""
    windows = _sort_and_deduplicate(windows)
    left, right = windows[:-step], windows[step:]
    is_same_doc = (left["order"] == right["order"]) & (
        left["variant"] == right["variant"]
    )
    is_contiguous = is_same_doc & (left["start"] + step == right["start"])
    extended = left.compress(is_contiguous)
    extended["name"], extended["state"] = (
        hash_pairs(extended["name"], right["name"][is_contiguous]),
        ALONE,
    )
    return _partition_by_hash(extended, n_buckets)


def _levels(
    texts: DataFrame, length: int, waves: int, max_length: float
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each level's window length and its repeated windows, serialized and bucketed by document.

    Each DataFrame is only valid until the next iteration.
    """
    if min(length, waves) < 1:
        raise InputError("Window lengths and the number of waves must be at least 1")
    n_buckets = choose_word_bucket_count(texts, waves)
    checkpoints = CheckpointChain()

    def filter_repeated(candidates: DataFrame) -> DataFrame:
        return map_buckets(
            candidates,
            _WINDOW_DTYPE,
            partial(_partition_by_document, n_buckets=n_buckets),
        )

    seed_fns = (
        partial(
            _emit_seed_windows,
            length=length,
            wave=wave,
            waves=waves,
            n_buckets=n_buckets,
        )
        for wave in range(waves)
    )
    repeated = checkpoints.store(
        *(
            filter_repeated(map_texts(texts, seed_fn, PAYLOAD_SCHEMA))
            for seed_fn in seed_fns
        )
    )
    while not repeated.isEmpty():
        yield length, repeated
        step = min(length, max_length - length)
        if step == 0:
            return
        candidates = checkpoints.store(
            map_buckets(
                repeated,
                _WINDOW_DTYPE,
                partial(_extend_windows, step=step, n_buckets=n_buckets),
            )
        )
        repeated = checkpoints.store(filter_repeated(candidates))
        length += step


def _find_duplicate_spans(windows: np.ndarray, length: int) -> dict:
    """Merge each document's ``LATER`` windows into maximal word spans."""
    windows = _sort_and_deduplicate(windows.compress(windows["state"] == LATER))
    is_doc_start = run_starts(windows["order"], windows["variant"])
    is_span_start = is_doc_start | (np.diff(windows["start"], prepend=0) > length)
    spans = pa.record_batch(
        {
            "start": windows["start"][is_span_start],
            "end": windows["start"][np.roll(is_span_start, -1)] + length,
        }
    )
    span_lists = to_ragged_list_array(
        np.cumsum(is_doc_start)[is_span_start] - 1,
        spans.to_struct_array(),
        is_doc_start.sum(),
    )
    return {field: windows[field][is_doc_start] for field in _DOC_KEY} | {
        "spans": span_lists
    }


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each word span and its trailing whitespace from the corresponding text."""
    words = Words(texts)
    row_indices = np.repeat(
        np.arange(len(texts)), to_vector(pc.list_value_length(spans).fill_null(0))
    )
    start_words, end_words = (
        words.first[row_indices] + to_vector(column)
        for column in spans.flatten().flatten()
    )
    text_ends = words.bounds[1:] - 1
    starts = words.starts[start_words]
    ends = np.minimum(
        np.append(words.starts, len(words.data))[end_words], text_ends[row_indices]
    )
    is_removed = span_coverage_mask(
        len(words.data), np.append(starts, text_ends), np.append(ends, text_ends + 1)
    )
    lengths = (
        np.diff(words.bounds)
        - 1
        - np.bincount(row_indices, ends - starts, len(texts)).astype(np.int64)
    )
    cleaned = pack_binary_array(
        words.data[~is_removed], np.append(0, np.cumsum(lengths))
    ).cast(pa.string())
    return pa.record_batch({"text": cleaned, "n_words": words.counts}).to_struct_array()


def remove_repeats(
    docs: DataFrame, window: int = 20, seed_length: int = 5, waves: int = 2
) -> DataFrame:
    """Remove every sequence of ``window`` words that has an earlier occurrence in the corpus.

    An occurrence is earlier if it starts in a document with a smaller id, or at a lower position in the same document.
    Duplicates are detected on the original input. Returns every row with the deduplicated ``text``, the original
    ``n_words``, ``n_removed``, and ``removed_spans`` as half-open word index ranges. Doubling starts at
    ``seed_length`` and stops at ``window``, since windows of that length cover every longer repeat. The first level
    splits the hash range into ``waves`` passes, each of which rereads the texts, to reduce the peak shuffle size.

    Null, empty and short texts are unchanged. Rows with the same id and text count as one document and get the same
    result. Null ids sort last, and different texts sharing an id are ordered by their hash.
    """
    spans = small_table(docs.sparkSession, [], _SPAN_SCHEMA)
    key_columns = _doc_key_columns(docs)
    texts = docs.select(
        *key_columns, coalesce(col("text").cast("string"), lit("")).alias("text")
    )
    for length, repeated in _levels(texts, min(seed_length, window), waves, window):
        if length == window:
            spans = stored(
                map_buckets(
                    repeated,
                    _WINDOW_DTYPE,
                    partial(_find_duplicate_spans, length=window),
                    _SPAN_SCHEMA,
                )
            )
    rows = broadcast_or_salted_join(
        docs.select(struct("*").alias("row"), *key_columns),
        spans,
        _DOC_KEY,
        row_bytes=32 * size("spans"),
    )
    cleaned = apply_text_udf(
        _remove_spans,
        "STRUCT<text: STRING, n_words: BIGINT>",
        col("row.text"),
        col("spans"),
    )
    removed_spans = coalesce("spans", array())
    return unpack_row_struct(
        rows.withColumn("cut", cleaned),
        text=when(col("row.text").isNotNull(), col("cut.text")),
        n_words=col("cut.n_words"),
        n_removed=aggregate(
            removed_spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        removed_spans=removed_spans,
    )


def find_longest_repeats(
    docs: DataFrame, seed_length: int = 5, waves: int = 2
) -> DataFrame:
    """Return ``doc_id`` and ``repeat_length`` for documents with a repeated passage, doubling until no window repeats.

    A document's longest repeated passage has at least ``repeat_length`` words and fewer than twice that many. Use
    this to choose the ``window`` for ``remove_repeats``. Rows that share an id are reported together.
    """

    def get_distinct_doc_ids(windows: np.ndarray) -> dict:
        return {"order": np.unique(windows["order"])}

    repeat_lengths = small_table(docs.sparkSession, [], "order BIGINT, length INT")
    texts = docs.select(
        *_doc_key_columns(docs),
        coalesce(col("text").cast("string"), lit("")).alias("text")
    )
    for length, repeated in _levels(texts, seed_length, waves, np.inf):
        level = map_buckets(
            repeated, _WINDOW_DTYPE, get_distinct_doc_ids, "order BIGINT"
        ).withColumn("length", lit(length))
        repeat_lengths = repeat_lengths.union(stored(level))
    doc_id = nullif("order", lit(_NULL_ID_ORDER))
    return (
        repeat_lengths.withColumn("doc_id", doc_id)
        .groupBy("doc_id")
        .agg(F.max("length").alias("repeat_length"))
    )
