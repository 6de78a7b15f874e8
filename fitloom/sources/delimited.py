"""Parallel reader for CSV files of any size, including files with line breaks in quoted fields.

Spark reads a multiline CSV file in a single task, because a task starting mid-file cannot tell whether it is inside
quotes. This reader uses two passes instead. The first summarises each split for both possible initial quote states:
whether it ends inside quotes, and how many records start in it. Chaining these summaries gives each split its actual
initial state and first record number. The second pass assembles lines into records, shuffling only the few records
that cross a split or batch boundary.
"""

import codecs
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    get,
    is_valid_utf8,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    substr,
    transform,
    translate,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from fitloom.cluster import checkpoint, resolve_hadoop_path, parallelism, with_defaults
from fitloom.errors import InputError
from fitloom.functions.arrays import map_batches, to_vector
from fitloom.functions.cells import MISSING_TOKENS
from fitloom.functions.expressions import any_of
from fitloom.operators.joins import lookup_join
from fitloom.sources.listing import Folder, path_of
from fitloom.sources.tables import collect_at_most, small_table
from fitloom.sources.uploads import distinct_names, free_names

# Spark plans a scan from a list of its files and splits, so that list must already be bounded in size.
MAX_FILES = 200_000
MAX_SPLITS = 4_000_000
HEADER_RECORD_NO = -1

_SPLIT_SUMMARY_SCHEMA = (
    "path STRING, start BIGINT, ends_inside ARRAY<BOOLEAN>, n_records ARRAY<BIGINT>"
)
_RECORD_SCHEMA = (
    "file INT, record_no BIGINT, start BIGINT, is_whole BOOLEAN, record BINARY"
)


class CsvReadResult(NamedTuple):
    """The ``rows`` of all valid files, and the ``file_name`` and ``problem`` of each ``rejected`` file."""

    rows: DataFrame
    rejected: DataFrame


class _Split(NamedTuple):
    """Initial state of a split: its file ID, whether it starts inside quotes, and how many records start before it."""

    file: int
    is_inside: bool
    n_before: int


@dataclass(frozen=True)
class _Dialect:
    """RFC 4180 quoting with LF or CRLF line endings. A field is quoted only if its first character is a quote."""

    separator: str
    encoding: str

    def __post_init__(self):
        chars = f'{self.separator}"\r\n'
        try:
            is_valid = (
                len(set(chars)) == len(chars) == 4
                and chars.encode("ascii").decode(self.encoding) == chars
            )
        except (UnicodeError, LookupError):
            is_valid = False
        if not is_valid:
            raise InputError(
                "The separator must be one ASCII character, and the encoding must extend ASCII"
            )

    @property
    def _mark(self) -> str:
        return rf"\x{ord(self.separator):02x}"

    def ends_inside(self, lines: pa.Array) -> np.ndarray:
        """Flag lines that end inside quotes. Row 0 assumes the first line starts outside quotes, row 1 inside."""
        sep, quoted = self._mark, '(?:[^"]|"")*'
        unquoted = f'(?:[^"{sep}][^{sep}]*)?'
        unclosed = f'(?:(?:"{quoted}")?{unquoted}{sep})*"{quoted}'
        patterns = rf"^{unclosed}\z", rf'^{quoted}(?:"{unquoted}{sep}{unclosed})?\z'
        from_outside, from_inside = (
            to_vector(pc.match_substring_regex(lines, pattern)) for pattern in patterns
        )
        # Each line either resets the quote state to a fixed value, preserves it, or toggles it.
        toggled = np.logical_xor.accumulate(from_outside & ~from_inside)
        last_reset = np.maximum.accumulate(
            np.where(from_outside == from_inside, np.arange(len(lines)), -1)
        )
        return (
            np.where(
                last_reset < 0, [[False], [True]], (from_outside ^ toggled)[last_reset]
            )
            ^ toggled
        )

    def as_utf8(self, records: pa.Array) -> pa.Array:
        """Transcode records to UTF-8. Undecodable bytes become invalid UTF-8, so their file is rejected later."""
        if codecs.lookup(self.encoding).name == "utf-8":
            return records
        decoded = (
            record.decode(self.encoding, "surrogateescape")
            for record in records.to_pylist()
        )
        return pa.array(
            [text.encode("utf-8", "surrogatepass") for text in decoded], pa.binary()
        )

    def with_cells(self, records: DataFrame) -> DataFrame:
        """Add the ``cells`` of each ``record``; null if it cannot be decoded, or text follows a closing quote."""
        raw = col("record").cast("string")
        text = col("text")
        sep = self._mark
        fields = regexp_extract_all(
            text, lit(rf'\G("(?:[^"]++|"")*+"|(?!")[^{sep}]*+){sep}'), 1
        )

        def unquote(field: Column) -> Column:
            unescaped = replace(
                substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
            )
            return when(field.startswith('"'), unescaped).otherwise(field)

        without_cr = when(raw.endswith("\r"), left(raw, length(raw) - 1)).otherwise(raw)
        n_parsed_bytes = octet_length(array_join("fields", "")) + F.size("fields")
        is_valid = is_valid_utf8(raw) & (n_parsed_bytes == octet_length(text))
        terminated_df = records.withColumn(
            "text", concat(without_cr, lit(self.separator))
        )
        parsed_df = terminated_df.withColumn("fields", fields)
        return parsed_df.select(
            *records.columns,
            when(is_valid, transform("fields", unquote)).alias("cells"),
        )


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], Iterator[pa.Array]]]:
    """Group a task's lines by split, yielding each ``(path, start)`` key with an iterator over chunks of lines."""

    def iter_chunks() -> Iterator[tuple[tuple[str, int], pa.Array]]:
        for batch in batches:
            paths = batch["path"]
            starts = to_vector(batch["start"])
            bounds = (
                np.flatnonzero(
                    to_vector(pc.not_equal(paths[1:], paths[:-1]))
                    | (starts[1:] != starts[:-1])
                )
                + 1
            )
            for first, stop in pairwise([0, *bounds.tolist(), len(batch)]):
                yield (path_of(paths[first].as_py()), int(starts[first])), batch[
                    "line"
                ][first:stop]

    return (
        (split, (lines for _, lines in group))
        for split, group in groupby(iter_chunks(), lambda chunk: chunk[0])
    )


def _find_record_starts(
    lines: pa.Array, in_quotes: bool, ends_inside: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the lines that start outside quotes, and of the non-empty ones among them (record starts)."""
    starts_outside = ~np.append(in_quotes, ends_inside[:-1])
    return starts_outside, starts_outside & ~to_vector(
        pc.is_in(lines, pa.array([b"", b"\r"], lines.type))
    )


def _summarise_splits(
    dialect: _Dialect, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (path, start), chunks in _group_by_split(batches):
        states, counts = [False, True], [0, 0]
        for lines in chunks:
            ends_inside = dialect.ends_inside(lines)
            for i, state in enumerate(states):
                counts[i] += int(
                    _find_record_starts(lines, state, ends_inside[int(state)])[1].sum()
                )
                states[i] = bool(ends_inside[int(state), -1])
        yield pa.record_batch(
            {
                "path": [path],
                "start": [start],
                "ends_inside": [states],
                "n_records": [counts],
            }
        )


def _extract_records(
    dialect: _Dialect, plan: Mapping[tuple, _Split], batches: Iterable
) -> Iterator[pa.RecordBatch]:
    """Yield the records of a task's splits. A record spanning chunks is emitted as fragments ordered by ``start``."""
    for (path, start), chunks in _group_by_split(batches):
        file_id, in_quotes, n_before = plan[path, start]
        for lines in chunks if file_id >= 0 else ():
            ends_inside = dialect.ends_inside(lines)[int(in_quotes)]
            starts_outside, starts_record = _find_record_starts(
                lines, in_quotes, ends_inside
            )
            first_lines = np.flatnonzero(np.append(True, starts_outside[1:]))
            offsets = np.append(first_lines, len(lines)).astype(np.int32)
            records = pc.binary_join(
                pa.ListArray.from_arrays(offsets, lines), pa.scalar(b"\n", lines.type)
            )
            columns = {
                "file": np.full(len(first_lines), file_id, np.int32),
                "record_no": HEADER_RECORD_NO
                + n_before
                + np.cumsum(starts_record[first_lines])
                - 1,
                "start": np.full(len(first_lines), start),
                "is_whole": starts_outside[first_lines] & ~ends_inside[offsets[1:] - 1],
                "record": dialect.as_utf8(records),
            }
            yield pa.record_batch(columns).filter(
                starts_record[first_lines] | ~starts_outside[first_lines]
            )
            in_quotes = ends_inside[-1]
            n_before = n_before + int(starts_record.sum())
            start = start + len(lines)


def _resolve_split_states(
    summaries: DataFrame, file_ids: Mapping[str, int]
) -> tuple[dict[tuple, _Split], set[int]]:
    """Return each split's initial state and the IDs of files with an unclosed quote, whose splits get file ID -1."""
    plan, unclosed_ids = {}, set()
    for path, splits in groupby(
        sorted(collect_at_most(summaries, MAX_SPLITS, "splits")),
        lambda split: split.path,
    ):
        file_plan, in_quotes, n_before = {}, False, 0
        for split in splits:
            file_plan[path, split.start] = _Split(file_ids[path], in_quotes, n_before)
            in_quotes, n_before = (
                split.ends_inside[in_quotes],
                n_before + split.n_records[in_quotes],
            )
        if in_quotes:
            unclosed_ids.add(file_ids[path])
        plan |= (
            dict.fromkeys(file_plan, _Split(-1, False, 0)) if in_quotes else file_plan
        )
    return plan, unclosed_ids


def _cells(
    folder: Folder, file_ids: Mapping[str, int], dialect: _Dialect
) -> tuple[DataFrame, set[int]]:
    """Return checkpointed ``(file, record_no, cells)`` records and the IDs of files with an unclosed quote."""
    spark = folder.spark
    if not file_ids:
        return (
            small_table(spark, [], "file INT, record_no BIGINT, cells ARRAY<STRING>"),
            set(),
        )
    text_df, names = folder.load(
        spark.read.format("text").option("lineSep", "\n"), list(file_ids)
    )
    lines = text_df.select(
        "_metadata.file_path", "_metadata.file_block_start", col("value").cast("binary")
    )
    lines = lines.toDF("path", "start", "line")
    # Both passes must see the same splits, even if executors are added or removed between them.
    with with_defaults(
        spark, {"spark.sql.files.minPartitionNum": str(parallelism(spark))}
    ):
        summaries = map_batches(
            lines, partial(_summarise_splits, dialect), _SPLIT_SUMMARY_SCHEMA
        )
        plan, unclosed_ids = _resolve_split_states(
            checkpoint(summaries),
            {path: file_ids[name] for path, name in names.items()},
        )
        parsed_df = dialect.with_cells(
            map_batches(lines, partial(_extract_records, dialect, plan), _RECORD_SCHEMA)
        )
        parsed_df = checkpoint(
            parsed_df.withColumn("record", when(~col("is_whole"), col("record")))
        )
    fragments = sort_array(
        collect_list(struct("start", col("record").cast("string").alias("piece")))
    )["piece"]
    fragments_by_record = parsed_df.filter(~col("is_whole")).groupBy(
        "file", "record_no"
    )
    reassembled_df = fragments_by_record.agg(
        array_join(fragments, "\n").alias("record")
    )
    complete_df = parsed_df.filter(col("is_whole")).select("file", "record_no", "cells")
    return (
        complete_df.union(
            checkpoint(dialect.with_cells(reassembled_df).drop("record"))
        ),
        unclosed_ids,
    )


def _resolve_input_files(
    spark: SparkSession, path: str
) -> tuple[Folder, dict[str, int]]:
    """Resolve a file, directory or glob pattern to its base directory and the file sizes by relative path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    statuses = (
        [fs.getFileStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else list(fs.globStatus(hadoop_path) or [])
    )
    if not statuses:
        raise InputError(f"There is no file or folder {path}")
    base_dir = fs.makeQualified(hadoop_path)
    while not (fs.exists(base_dir) and fs.getFileStatus(base_dir).isDirectory()):
        base_dir = base_dir.getParent()
    sizes = {}
    prefix_len = len(base_dir.toUri().getPath().rstrip("/")) + 1
    for status in statuses:
        name = status.getPath().toUri().getPath()[prefix_len:]
        if status.isFile():
            sizes[name] = status.getLen()
            continue
        files = (
            Folder.at(spark, status.getPath().toString())
            .files()
            .filter(~col("name").rlike(r"(^|/)_SUCCESS\z"))
        )
        sizes |= {
            f"{name}/{child}".lstrip("/"): size
            for child, size in collect_at_most(files, MAX_FILES, "files")
        }
    return Folder.at(spark, base_dir.toString()), dict(sorted(sizes.items()))


def _find_file_errors(records: DataFrame, cast_failed: Column) -> dict[int, str]:
    """Return the first error in each invalid file. ``records`` must include the header's field count as ``width``."""
    preview = translate(left(array_join("cells", " | "), lit(200)), "\r\n", "  ")
    error = (
        when(
            col("cells").isNull(),
            lit("cannot be decoded, or has text after a closing quote"),
        )
        .when(
            F.size("cells") > col("width"),
            concat(lit("is longer than the header: "), preview),
        )
        .when(
            (col("record_no") > HEADER_RECORD_NO) & cast_failed,
            concat(lit("does not fit the schema: "), preview),
        )
    )
    errors_df = records.select("file", "record_no", error.alias("problem")).dropna()
    first_errors = (
        errors_df.groupBy("file").agg(F.min(struct("record_no", "problem"))).collect()
    )
    return {
        file_id: f"{'the header' if n == HEADER_RECORD_NO else f'record {n}'} {msg}"
        for file_id, (n, msg) in first_errors
    }


def _resolve_columns(
    schema: StructType | str | None,
    headers: Iterable[list[str]],
    lineage_cols: tuple[str, str],
) -> dict[str, StructField]:
    """Map header names to fields. Inferred names that collide (ignoring case, as Spark does) get an extra ``_``."""
    if schema is not None:
        return {
            field.name: field
            for field in (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
        }
    names = dict.fromkeys(name for header in headers for name in header)
    return {
        name: StructField(alias, StringType())
        for name, alias in zip(names, free_names(names, lineage_cols))
    }


def read_csv_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    separator: str = ",",
    encoding: str = "UTF-8",
    lineage_cols: tuple[str, str] = ("file_name", "record_no"),
) -> CsvReadResult:
    """Read CSV data from a file, a glob pattern or a directory tree. Each file must start with a header.

    Columns in ``schema`` are matched by name against each header, and missing columns are null. Without a schema,
    every header name becomes a string column. The ``lineage_cols`` come first: the file's relative path and the
    zero-based index of the data record in that file. Empty lines are skipped, short records are padded, and empty
    cells or missing-value tokens such as ``NA`` become null. All other text is preserved, including line breaks.

    An entire file is rejected if it has no header, an unclosed quote or bytes that are invalid in the encoding, or if
    any record has more fields than the header or a value that cannot be cast to its column's type.
    """
    dialect = _Dialect(separator, encoding)
    folder, sizes = _resolve_input_files(spark, path)
    file_names = list(sizes)
    records, unclosed_ids = _cells(
        folder, {name: i for i, name in enumerate(file_names) if sizes[name]}, dialect
    )

    header_rows = (
        records.filter(col("record_no") == HEADER_RECORD_NO)
        .select("file", "cells")
        .collect()
    )
    headers = {
        file_id: distinct_names(cells or []) for file_id, cells in sorted(header_rows)
    }
    fields = _resolve_columns(schema, headers.values(), lineage_cols)
    cells = (get("cells", col("places")[i]) for i in range(len(fields)))
    raw_values = [when(~cell.isin(*MISSING_TOKENS), cell) for cell in cells]
    values = [
        raw.try_cast(field.dataType) for raw, field in zip(raw_values, fields.values())
    ]

    def join_file_metadata(file_ids: Iterable[int]) -> DataFrame:
        """Return these files' records with the header ``width`` and each output column's position (``places``)."""
        positions = {
            file_id: {name: i for i, name in enumerate(headers[file_id])}
            for file_id in file_ids
        }
        rows = [
            (i, file_names[i], len(header), list(map(header.get, fields)))
            for i, header in positions.items()
        ]
        metadata_df = small_table(
            spark, rows, "file INT, file_name STRING, width INT, places ARRAY<INT>"
        )
        return lookup_join(
            records, metadata_df, ["file"], len(rows), len(repr(rows)), "inner"
        )

    cast_failed = any_of(
        raw.isNotNull() & value.isNull() for raw, value in zip(raw_values, values)
    )
    errors = {
        file_id: "there is no header"
        for file_id in range(len(file_names))
        if file_id not in headers
    }
    errors |= dict.fromkeys(
        unclosed_ids, "a quote is never closed"
    ) | _find_file_errors(join_file_metadata(headers), cast_failed)
    valid_df = join_file_metadata(headers.keys() - errors.keys()).filter(
        col("record_no") > HEADER_RECORD_NO
    )
    rows = valid_df.select("file_name", "record_no", *values).toDF(
        *lineage_cols, *(f.name for f in fields.values())
    )
    rejected = [
        (file_names[file_id], error) for file_id, error in sorted(errors.items())
    ]
    return CsvReadResult(
        rows, small_table(spark, rejected, "file_name STRING, problem STRING")
    )
