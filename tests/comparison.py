"""Helpers for comparing a job's output with the result of a DuckDB SQL query."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Register each Parquet table in ``data_dir`` as a view and run the query."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        return pa.table(connection.sql(query))


def _rounded_sort_key(value):
    """Return a sort key that is robust to floating-point rounding errors."""
    if isinstance(value, list):
        return 1, [_rounded_sort_key(item) for item in value]
    if value is None or value != value:
        return 0, str(value)
    return 1, float(f"{value:.5e}") if isinstance(value, float) else value


def _is_close(ours, theirs) -> bool:
    if ours == theirs:
        return True
    if isinstance(ours, list) and isinstance(theirs, list):
        return len(ours) == len(theirs) and all(map(_is_close, ours, theirs))
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-7, abs_tol=1e-9) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return False


def _sorted_rows(table: pa.Table) -> list[list]:
    rows = [list(row) for row in zip(*(column.to_pylist() for column in table.columns))]
    if "row_id" in table.column_names and len(table["row_id"].unique()) == len(rows):
        return sorted(rows, key=lambda row: row[table.column_names.index("row_id")])
    sort_col_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.field(i).type),
    )
    return sorted(
        rows, key=lambda row: [_rounded_sort_key(row[i]) for i in sort_col_indices]
    )


def assert_same_rows(ours: pa.Table, theirs: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to seven significant digits."""
    assert ours.column_names == theirs.column_names
    assert (
        ours.num_rows == theirs.num_rows
    ), f"{ours.num_rows} rows instead of {theirs.num_rows}"
    mismatches = [
        pair
        for pair in zip(_sorted_rows(ours), _sorted_rows(theirs))
        if not _is_close(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, the first being {mismatches[0]}"
