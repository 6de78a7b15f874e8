"""Tokenize text with a ``tokenizers`` file, encoding each distinct word once.

A byte-level tokenizer pre-tokenizes text with a regex and never merges across those splits. Texts are therefore
split into pieces where the regex is guaranteed to split, and the library encodes only the pieces missing from the
worker's cache. The resulting ids match those of encoding the whole text. Other tokenizer types receive whole texts.
"""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fitloom.functions.arrays import chunks, to_vector
from fitloom.llm.frames import use_small_batches
from fitloom.llm.words import (
    unpack_binary_array,
    pack_binary_array,
    unpack_with_newlines,
    hash_spans,
)

DEFAULT_FILE = "byte_bpe_50k.json"
CACHE_SLOTS = 2**20
PIECES_PER_TEXT = 64
TEXTS_PER_CALL = 64

_SPACES, _PUNCTUATION = " \t\n\r", ".,;:!?"
_UNSURE, _VISIBLE, _LETTER, _NEVER = range(4)
# Each slot is 16 uint32 values (one CPU cache line): the piece and its length, a token count, and the token ids.
_KEY_NUMBERS, _SLOT_IDS = 5, 10
_ID_LIST_TYPE = pa.large_list(pa.uint32())


def default_tokenizer() -> str:
    """Return the path of the default byte-level tokenizer, using the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


@cache
def _build_split_rules() -> tuple[np.ndarray, np.ndarray]:
    """Build the two lookup tables used to find safe split points.

    The first maps a byte to the minimum character class that must precede it for a split. The second maps the last
    two bytes of a character to its class.
    """
    required_class = np.full(256, _NEVER, np.uint8)
    (
        required_class[list(_SPACES.encode())],
        required_class[list(_PUNCTUATION.encode())],
    ) = (_VISIBLE, _LETTER)
    char_class = np.full((256, 256), _VISIBLE, np.uint8)
    for character in map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)):
        *leading_bytes, last_byte = character.encode()
        suffix = leading_bytes[-1] if leading_bytes else slice(None), last_byte
        if character.isspace() or not character.isprintable():
            char_class[suffix] = _UNSURE
        elif character.isalpha() and len(leading_bytes) < 2:
            char_class[suffix] = _LETTER
    return required_class, char_class


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the regex is guaranteed to split, with an extra entry for the end."""
    required_class, char_class = _build_split_rules()
    required = np.frombuffer(
        data.tobytes().translate(required_class.tobytes()), np.uint8
    )[2:]
    is_split = np.zeros(len(data) + 1, bool)
    positions = np.flatnonzero(required != _NEVER)
    is_split[2:][positions] = (
        char_class[data[positions], data[1:][positions]] >= required[positions]
    )
    return is_split


def _splits_between_words(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    uses_regex = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_spanning_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or {*token["content"]} & {*_SPACES, *_PUNCTUATION}
        for token in definition.get("added_tokens", ())
    )
    alters_text = pre_tokenizer.get("add_prefix_space") or definition.get("normalizer")
    has_every_byte = uses_regex and all(
        byte in definition["model"]["vocab"] for byte in ByteLevel.alphabet()
    )
    return has_every_byte and not alters_text and not has_spanning_tokens


class _PieceCache:
    """Fixed-size, direct-mapped cache of token ids for short pieces. A collision evicts the existing entry."""

    def __init__(self):
        self._table = np.zeros((CACHE_SLOTS, _KEY_NUMBERS + 1 + _SLOT_IDS), np.uint32)

    def ids_of(
        self, pieces: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return token ids for distinct, non-empty pieces. Misses are passed to ``encode`` and cached if they fit."""
        data, offsets = unpack_binary_array(pieces)
        lengths = np.diff(offsets)
        key_positions = np.arange(4 * _KEY_NUMBERS)
        keys = sliding_window_view(
            np.pad(data, (0, len(key_positions))), len(key_positions)
        )[offsets[:-1]]
        keys *= key_positions < lengths[:, None]
        keys[:, -1] = np.minimum(lengths, len(key_positions))
        keys = keys.view(np.uint32)
        slots = (hash_spans(data, offsets[:-1], offsets[1:]) % CACHE_SLOTS).astype(
            np.intp
        )
        entries = self._table.take(slots, axis=0)
        is_hit = (entries[:, :_KEY_NUMBERS] == keys).all(axis=1)
        counts = entries[is_hit, _KEY_NUMBERS]
        ids = entries[is_hit, -_SLOT_IDS:]
        in_use = np.arange(_SLOT_IDS) < counts[:, None]
        cached = pa.LargeListArray.from_arrays(
            np.append(0, counts).cumsum(), ids[in_use]
        )
        encoded = encode(pieces.filter(~is_hit))
        is_cacheable = (lengths[~is_hit] < len(key_positions)) & (
            to_vector(encoded.value_lengths()) <= _SLOT_IDS
        )
        self._store(
            slots[~is_hit][is_cacheable],
            keys[~is_hit][is_cacheable],
            encoded.filter(is_cacheable),
        )
        order = np.where(is_hit, is_hit.cumsum(), len(cached) + (~is_hit).cumsum()) - 1
        return pa.concat_arrays([cached, encoded]).take(order)

    def _store(self, slots: np.ndarray, keys: np.ndarray, id_lists: pa.Array) -> None:
        counts = to_vector(id_lists.value_lengths())
        ids = np.zeros((len(slots), _SLOT_IDS), np.uint32)
        ids[np.arange(_SLOT_IDS) < counts[:, None]] = id_lists.flatten()
        slots, first_indices = np.unique(slots, return_index=True)
        self._table[slots] = np.column_stack([keys, counts, ids])[first_indices]


class Encoder:
    """Batch text encoder with a bounded cache of token ids for short pieces."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_words = _splits_between_words(json.loads(definition))
        self._cache = _PieceCache()
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes = np.bincount(list(sizes), list(sizes.values())).astype(
            np.int64
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of uint32 token ids, with ``end_id`` after each text, and the texts' offsets into it."""
        data, offsets = unpack_with_newlines(texts)
        split_offsets = self._cuts(data, offsets)
        pieces = pack_binary_array(data, split_offsets).dictionary_encode()
        encoded = self._cache.ids_of(pieces.dictionary, self._encoded)
        encoded = pa.concat_arrays([encoded, pa.array([[end_id]], _ID_LIST_TYPE)])
        piece_indices = to_vector(pieces.indices).copy()
        first_pieces = np.searchsorted(split_offsets, offsets)
        piece_indices[first_pieces[1:] - 1] = len(encoded) - 1
        packed_ids = pack_binary_array(
            to_vector(encoded.values), to_vector(encoded.offsets)
        ).cast(pa.large_binary())
        id_bytes, piece_offsets = unpack_binary_array(packed_ids.take(piece_indices))
        return id_bytes.view(np.uint32), piece_offsets[first_pieces] // 4

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the piece offsets. Each text's trailing newline is its own piece, a placeholder for the end id."""
        is_split = (
            _find_safe_splits(data)
            if self._cuts_words
            else np.zeros(len(data) + 1, bool)
        )
        is_split[offsets] = is_split[offsets[1:] - 1] = True
        return np.flatnonzero(is_split)

    def _encoded(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces, concatenating those the tokenizer is guaranteed to re-split to reduce per-text overhead."""
        if not self._cuts_words:
            return self._by_library(pieces)
        data, offsets = unpack_binary_array(pieces)
        is_boundary = ~_find_safe_splits(data)[offsets]
        is_boundary[::PIECES_PER_TEXT] = True
        ids = to_vector(
            self._by_library(pack_binary_array(data, offsets[is_boundary])).flatten()
        )
        return pa.LargeListArray.from_arrays(
            self._token_bytes[ids].cumsum().searchsorted(offsets, "right"), ids
        )

    def _by_library(self, texts: pa.Array) -> pa.Array:
        texts = to_vector(texts.cast(pa.string())).tolist()
        id_batches = [pa.array([], _ID_LIST_TYPE)]
        for batch_slice in chunks(len(texts), TEXTS_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch_slice], add_special_tokens=False
            )
            id_batches.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(id_batches)


@dataclass
class _BroadcastEncoder:
    """Broadcast wrapper that lazily creates the encoder on each worker.

    Workers retain a broadcast value only while their tasks use it, so the encoder is released when the job finishes.
    """

    definition: str

    @cached_property
    def encoder(self) -> Encoder:
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Encoder(self.definition)


def make_encode_function(
    spark: SparkSession, tokenizer_file: str | None, end_id: int
) -> Callable:
    """Wrap ``Encoder.encode`` for use in tasks. The fixed-size tokenizer file is broadcast, so executors need no copy."""
    use_small_batches(spark)
    definition = Path(tokenizer_file or default_tokenizer()).read_text(encoding="utf-8")
    broadcast_encoder = spark.sparkContext.broadcast(_BroadcastEncoder(definition))
    return lambda texts: broadcast_encoder.value.encoder.encode(texts, end_id)
