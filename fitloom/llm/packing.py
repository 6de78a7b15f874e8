"""Hierarchical packing of documents into training sequences of several lengths (based on Yao et al., 2025).

Each document is routed to the smallest context size (tier) that fits it. Tiers are packed from longest to shortest
using best-fit decreasing, and gaps in their windows are filled from the shorter tiers. Windows of the same tier and
similar attention cost are then batched into training steps, so that all replicas finish a step together.

Documents are hash-partitioned by content into bounded groups, and each task packs one group at a time. Only full steps
are final. Pieces from incomplete steps are merged across groups and repacked until a single group remains.
"""

import math
from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from fitloom.cluster import parallelism
from fitloom.errors import InputError
from fitloom.functions.arrays import map_groups, to_ragged_list_array, to_vector
from fitloom.llm.frames import broadcast_or_salted_join, stored, materialize_as_table
from fitloom.llm.tokenizer import make_encode_function
from fitloom.llm.words import unpack_binary_array, pack_binary_array

GROUPS_PER_TASK = 8
# Per-row overhead added to each text's size, so that groups of empty texts are also bounded.
BYTES_PER_ROW = 64
# Merge fan-in: the number of groups whose leftover pieces are repacked as one group.
GROUPS_MERGED = 64

_SEQUENCE_SCHEMA = (
    "group INT, is_final BOOLEAN, sequence_id BIGINT, step_id BIGINT, replica BIGINT, tier BIGINT, ids BINARY, pieces "
    "ARRAY<STRUCT<doc_id: BIGINT, copy: BIGINT, start: BIGINT, length: BIGINT, doc_tokens: BIGINT, offset: BIGINT>>"
)
_LABEL_COLUMNS = ("sequence_id", "step_id", "replica", "tier")


class Piece(NamedTuple):
    """A span of ``length`` tokens in a document, beginning at ``start``. Pieces sort by length."""

    length: int
    document: int
    start: int

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(length=length), Piece(
            self.length - length, self.document, self.start + length
        )

    def parts(self, length: int) -> Iterator["Piece"]:
        """Yield consecutive pieces of ``length`` tokens; the last may be shorter."""
        for offset in range(0, self.length, length):
            yield Piece(
                min(length, self.length - offset), self.document, self.start + offset
            )


Window = list[Piece]


def attention_cost(window: Window) -> int:
    """Return the sum of squared piece lengths, since tokens attend only within their own piece."""
    return sum(piece.length**2 for piece in window)


def _pack_best_fit(pieces: Iterable[Piece], size: int) -> deque[tuple[int, Window]]:
    """Bin-pack pieces using best-fit decreasing. Return ``(gap, window)`` pairs, fullest first."""
    windows: list[Window] = []
    gaps: list[tuple[int, int]] = []
    for piece in sorted(pieces, reverse=True):
        gap_index = bisect_left(gaps, (piece.length,))
        if gap_index == len(gaps):
            gaps.append((size, len(windows)))
            windows.append([])
        gap, window_index = gaps.pop(gap_index)
        windows[window_index].append(piece)
        insort(gaps, (gap - piece.length, window_index))
    return deque((gap, windows[window_index]) for gap, window_index in gaps)


def _fill_gaps(
    unfilled: deque[tuple[int, Window]], candidates: list[Piece]
) -> Iterator[Window]:
    """Fill each gap by popping the longest pieces that fit from the sorted ``candidates``, splitting one if none fits.

    When the list is exhausted, the emptiest window is unpacked to refill it, so only the last window can have a gap.
    """
    while unfilled:
        gap, window = unfilled.popleft()
        while gap and (candidates or unfilled):
            if not candidates:
                candidates.extend(sorted(unfilled.pop()[1]))
            piece = candidates.pop(max(bisect_left(candidates, (gap + 1,)) - 1, 0))
            if piece.length > gap:
                piece, remainder = piece.split(gap)
                insort(candidates, remainder)
            window.append(piece)
            gap -= piece.length
        yield window


@dataclass(frozen=True)
class TierConfig:
    """Context ``sizes`` in ascending order, and the number of tokens and data-parallel replicas per training step."""

    sizes: tuple[int, ...] = (128, 512, 2048)
    step_tokens: int = 32768
    replicas: int = 8

    def __post_init__(self):
        if not self.sizes or any(
            shorter >= longer for shorter, longer in pairwise((0, *self.sizes))
        ):
            raise InputError("Context sizes must be positive and ascending")
        if self.replicas < 1 or self.step_tokens < self.sizes[-1] * self.replicas:
            raise InputError("A step must hold a longest window for each replica")

    def steps(self, lengths: Sequence[int]) -> Iterator[tuple[int, Sequence[Window]]]:
        """Pack documents of the given lengths. Yield each step's tier and windows, by descending attention cost."""
        pending = sorted(
            Piece(length, doc_index, 0) for doc_index, length in enumerate(lengths)
        )
        for size, next_size in pairwise((*reversed(self.sizes), 0)):
            split_index = bisect_left(pending, (next_size + 1,))
            tier_pieces = [
                part for piece in pending[split_index:] for part in piece.parts(size)
            ]
            del pending[split_index:]
            windows = list(_fill_gaps(_pack_best_fit(tier_pieces, size), pending))
            # Leftovers from an unpacked window carry over to the next tier, so flush them at the shortest tier.
            if not next_size and pending:
                windows.append(pending)
            windows.sort(key=attention_cost, reverse=True)
            yield from (
                (size, step) for step in batched(windows, self.step_tokens // size)
            )

    def replica(self, place: int) -> int:
        """Return the replica for window index ``place`` within a step, using snake order to balance attention cost."""
        round_index, offset = divmod(place, self.replicas)
        return self.replicas - 1 - offset if round_index % 2 else offset


def _build_sequence_columns(
    windows: Sequence[Window],
    doc_metadata: pa.Table,
    ids: np.ndarray,
    offsets: np.ndarray,
) -> dict:
    lengths, doc_indices, starts = np.array(
        [piece for window in windows for piece in window]
    ).T
    window_indices = np.repeat(
        np.arange(len(windows)), [len(window) for window in windows]
    )
    piece_offsets = np.append(0, np.cumsum(lengths))
    window_offsets = piece_offsets[
        np.searchsorted(window_indices, np.arange(len(windows) + 1))
    ]
    spans = zip((offsets[doc_indices] + starts).tolist(), lengths.tolist())
    (doc_metadata,) = doc_metadata.take(doc_indices).combine_chunks().to_batches()
    pieces = {
        "doc_id": doc_metadata["doc_id"],
        "copy": doc_metadata["copy"],
        "start": to_vector(doc_metadata["start"]) + starts,
        "length": lengths,
        "doc_tokens": doc_metadata["doc_tokens"],
        "offset": piece_offsets[:-1] - window_offsets[window_indices],
    }
    return {
        "ids": pack_binary_array(
            np.concatenate([ids[start : start + length] for start, length in spans]),
            window_offsets,
        ),
        "pieces": to_ragged_list_array(
            window_indices, pa.record_batch(pieces).to_struct_array(), len(windows)
        ),
    }


@dataclass(frozen=True)
class _Level:
    """One packing round over ``n_groups`` groups. ``n_earlier`` is the total group count of previous rounds."""

    tiers: TierConfig
    n_groups: int
    n_earlier: int = 0

    def following(self) -> "_Level":
        return _Level(
            self.tiers,
            math.ceil(self.n_groups / GROUPS_MERGED),
            self.n_earlier + self.n_groups,
        )

    def _pack(
        self, group: int, doc_metadata: pa.Table, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.Table:
        """Pack spans of token ids. ``doc_metadata`` holds each span's source document and ``start`` offset."""
        labels, windows = [], []
        for tier, step in self.tiers.steps(np.diff(offsets).tolist()):
            n_tokens = sum(piece.length for window in step for piece in window)
            is_final = (
                self.n_groups == 1 or n_tokens == self.tiers.step_tokens // tier * tier
            )
            step_id = (self.n_earlier + group << 32) + len(windows)
            labels += [
                (is_final, step_id + index, step_id, self.tiers.replica(index), tier)
                for index in range(len(step))
            ]
            windows += step
        columns = dict(
            zip(("is_final", *_LABEL_COLUMNS), zip(*labels))
        ) | _build_sequence_columns(windows, doc_metadata, ids, offsets)
        return pa.table({"group": np.full(len(windows), group, np.int32)} | columns)

    def pack_texts(self, encode, group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(name, "ascending") for name in ("content", "doc_id", "copy")]
        )
        ids, offsets = encode(group["text"].combine_chunks())
        full_spans = {
            "start": np.zeros(len(group), np.int64),
            "doc_tokens": np.diff(offsets),
        }
        doc_metadata = pa.table(
            {"doc_id": group["doc_id"], "copy": group["copy"]} | full_spans
        )
        return self._pack(group["group"][0].as_py(), doc_metadata, ids, offsets)

    def pack_pieces(self, group: pa.Table) -> pa.Table:
        group = group.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        id_bytes, byte_offsets = unpack_binary_array(group["ids"].combine_chunks())
        return self._pack(
            group["group"][0].as_py(),
            group.drop_columns("ids"),
            id_bytes.view("<u4"),
            byte_offsets // 4,
        )

    def run(self, rows: DataFrame, pack_fn) -> DataFrame:
        n_tasks = min(
            self.n_groups,
            max(parallelism(rows.sparkSession), self.n_groups // GROUPS_PER_TASK),
        )
        return map_groups(
            rows.repartitionById(n_tasks, col("group")),
            ["group"],
            pack_fn,
            _SEQUENCE_SCHEMA,
        )


def _number_copies(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return each row's ``doc_id``, ``text``, ``content`` hash and ``copy`` index, plus the estimated total bytes."""
    text = coalesce(col("text").cast("string"), lit(""))
    texts = docs.select(
        col("doc_id").cast("long"), xxhash64(text).alias("content"), text.alias("text")
    )
    key_columns = ["doc_id", "content"]
    n_rows = col("n_rows")
    size = F.sum(octet_length("text") + BYTES_PER_ROW).alias("size")
    doc_stats = stored(
        texts.groupBy(*key_columns).agg(count("*").alias("n_rows"), size)
    )
    n_bytes, max_copies = doc_stats.agg(F.sum("size"), F.max(n_rows)).first()
    first_copy = lit(0).cast("long").alias("copy")
    if (max_copies or 1) == 1:
        return texts.select("*", first_copy), n_bytes or 0
    with_counts = broadcast_or_salted_join(
        texts, doc_stats.filter(n_rows > 1).drop("size"), key_columns
    )
    copy_indices = explode(sequence(first_copy, n_rows - 1))
    copies = (
        with_counts.filter(n_rows > 1)
        .dropDuplicates(key_columns)
        .select(*texts.columns, copy_indices)
    )
    return (
        with_counts.filter(n_rows.isNull())
        .select(*texts.columns, first_copy)
        .union(copies),
        n_bytes,
    )


def pack_documents(
    docs: DataFrame,
    end_id: int,
    tiers: TierConfig = TierConfig(),
    tokenizer_file: str | None = None,
    group_bytes: int = 2**21,
) -> DataFrame:
    """Return ``sequence_id``, ``step_id``, ``replica``, ``tier``, token ``ids`` and ``pieces`` per packed sequence.

    Token ids are little-endian uint32, and ``step_id`` is the id of the step's first sequence. Each document is encoded
    as its token ids followed by ``end_id``, and every token belongs to exactly one piece. Documents are packed in groups
    of about ``group_bytes`` of text. Across the result, at most one sequence is shorter than its ``tier``, and at most
    one step per tier has too few windows. The output is independent of row order and partitioning.

    Every row is a document, even with a null id; rows with the same id and text get distinct zero-based ``copy``
    indices. A null or empty text encodes to just ``end_id``. Other columns are ignored; empty input returns no rows.
    """
    encode = make_encode_function(docs.sparkSession, tokenizer_file, end_id)
    texts, n_bytes = _number_copies(docs)
    level = _Level(tiers, n_bytes // group_bytes + 1)
    completed = []
    group = pmod(xxhash64("doc_id", "content", "copy"), lit(level.n_groups)).cast("int")
    packed = level.run(
        texts.withColumn("group", group), partial(level.pack_texts, encode)
    )
    while level.n_groups > 1:
        packed = materialize_as_table(packed)
        level = level.following()
        completed.append(packed.filter(col("is_final")))
        pending_pieces = explode_pieces(packed.filter(~col("is_final")), keep=["group"])
        packed = level.run(
            pending_pieces.withColumn("group", col("group") % level.n_groups),
            level.pack_pieces,
        )
    return reduce(DataFrame.union, [*completed, packed]).drop("group", "is_final")


def explode_pieces(sequences: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per piece, with its slice of the sequence's ``ids`` and the sequence columns named in ``keep``."""

    def with_ids(piece: Column) -> Column:
        ids = col("ids").substr(4 * piece["offset"] + 1, 4 * piece["length"])
        return struct(piece.alias("piece"), ids.alias("ids"))

    labels = (*_LABEL_COLUMNS, *keep)
    return sequences.select(*labels, inline(transform("pieces", with_ids))).select(
        "piece.*", *labels, "ids"
    )
