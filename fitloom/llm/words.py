"""Vectorised tokenisation of text batches into NumPy arrays of word offsets, word hashes and n-gram hashes."""

import string
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, octet_length, translate, when
from xxhash import xxh3_64_intdigest

from fitloom.functions.arrays import to_vector
from fitloom.functions.randomness import splitmix64

WHITE_SPACE = r"\x20\x09-\x0D"
LOWER_CASE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
SLICE_BYTES = 4 * 2**20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_SHORT_SPAN_BYTES = 24


def lower_case(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged. ASCII-only text takes a fast path."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == F.length(text), lower(text)).otherwise(translated)


def text_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at text boundaries into even slices of about ``n_bytes``, to bound a task's memory use."""
    if len(texts):
        ends = np.cumsum(
            to_vector(pc.binary_length(texts).fill_null(0)), dtype=np.int64
        )
        target_offsets = np.linspace(0, ends[-1], ends[-1] // n_bytes + 2)[1:-1]
        split_points = np.unique(
            [0, *np.searchsorted(ends, target_offsets) + 1, len(texts)]
        )
        yield from (
            slice(start, stop) for start, stop in pairwise(split_points.tolist())
        )


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of an Arrow array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert ``unpack_binary_array``. ``offsets`` are measured in elements of ``data``, not in bytes."""
    byte_offsets = np.asarray(offsets, np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data).view(np.uint8)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def unpack_with_newlines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Append a newline to each text, then apply ``unpack_binary_array``."""
    empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    return unpack_binary_array(
        pc.binary_join_element_wise(
            texts.cast(empty.type).fill_null(empty), empty, newline
        )
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span. Short spans take a vectorised path that reads eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) * _HASH_MULTIPLIER
    pending = slice(None)
    for offset in range(0, _SHORT_SPAN_BYTES, 8):
        chunk = uint64_view[starts[pending] + offset] & _BYTE_MASKS.take(
            lengths[pending] - offset, mode="clip"
        )
        hashes[pending] = splitmix64(hashes[pending] ^ chunk)
        pending = np.flatnonzero(lengths > offset + 8)
    view = data.data
    long_spans = zip(starts[pending].tolist(), ends[pending].tolist())
    hashes[pending] = np.fromiter(
        (xxh3_64_intdigest(view[start:end]) for start, end in long_spans), np.uint64
    )
    return hashes


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    return splitmix64(first * _HASH_MULTIPLIER + second)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column, including the first row."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_run_start


def span_coverage_mask(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of size ``length`` marking the positions covered by any half-open span. Spans may overlap."""
    deltas = np.zeros(length + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


class Words:
    """A batch of texts split on whitespace. ``fold`` is a byte translation table, such as ``LOWER_CASE``, applied first.

    ``starts`` and ``ends`` are the words' byte offsets in ``data``. Text i starts at byte ``bounds[i]`` and has
    ``counts[i]`` words, starting at word index ``first[i]``.
    """

    def __init__(self, texts: pa.Array, fold: bytes | None = None):
        self.data, self.bounds = unpack_with_newlines(texts)
        if fold:
            self.data = np.frombuffer(self.data.tobytes().translate(fold), np.uint8)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.first = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.first)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def beginnings(self, n_bytes: int) -> np.ndarray:
        """Hash each word's prefix of up to ``n_bytes`` bytes."""
        return hash_spans(
            self.data, self.starts, np.minimum(self.ends, self.starts + n_bytes)
        )

    def windows(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the hash of every n-gram of ``width`` words within a single text.

        With ``keep_short``, a text with fewer words produces one n-gram containing all of them.
        """
        n_remaining = np.repeat(self.first[1:], self.counts) - np.arange(
            len(self.starts)
        )
        hashes = self.hashes.copy()
        for shift in range(1, width):
            hashes *= _HASH_MULTIPLIER
            hashes[:-shift] += self.hashes[shift:] * (n_remaining[:-shift] > shift)
        is_valid = n_remaining >= width
        is_valid[self.first[:-1][self.counts > 0]] |= keep_short
        return np.flatnonzero(is_valid), splitmix64(hashes[is_valid])

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text indices and sorted signed hashes of each text's distinct shingles. A short text has one."""
        positions, hashes = self.windows(width, keep_short=True)
        text_indices = self.owners[positions]
        hashes = hashes.view(np.int64)
        for start, stop in pairwise(np.searchsorted(positions, self.first).tolist()):
            hashes[start:stop].sort()
        is_distinct = run_starts(text_indices, hashes)
        return text_indices[is_distinct], hashes[is_distinct]
