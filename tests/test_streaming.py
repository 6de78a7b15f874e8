"""Tests for restarting streams as new files arrive, including when the last checkpoint commit is missing."""

import math
import os
from pathlib import Path

import pytest
from fitloom.sources.keyed_table import KeyedTable


@pytest.fixture
def arrive(table, tmp_path):
    """Provide a helper that appends one Parquet file to a table and returns the data directory."""

    def append_rows(name: str, schema: str, rows: list) -> str:
        table(schema, rows).write.parquet(
            str(tmp_path / "data" / f"{name}.parquet"), mode="append"
        )
        return str(tmp_path / "data")

    return append_rows


def simulate_crash_before_commit(workspace, batch_id: int) -> None:
    """Delete a batch's checkpoint commit files to simulate a crash between the write and the commit."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (Path(workspace.path("checkpoint")) / "commits" / name).unlink()


def test_interrupted_upsert_completes_on_retry(table, workspace, monkeypatch):
    schema = "k INT, v STRING"
    original_move = KeyedTable._move
    move_counter = iter(range(100))

    def fail_on_second_move(*args):
        if next(move_counter) == 1:
            raise OSError("made-up failure between two moves")
        original_move(*args)

    def open_table() -> KeyedTable:
        return KeyedTable(workspace, "things", schema, "k", n_buckets=2)

    open_table().upsert(table(schema, [(k, "old") for k in range(20)]), 0)
    updates_df = table(schema, [(k, "new") for k in range(10, 30)])
    monkeypatch.setattr(KeyedTable, "_move", fail_on_second_move)
    with pytest.raises(OSError):
        open_table().upsert(updates_df, 1)
    keyed_table = open_table()
    keyed_table.upsert(updates_df, 1)
    for batch_id in (2, 3):
        keyed_table.upsert(table(schema, [(0, f"v{batch_id}")]), batch_id)
    assert sorted(keyed_table.read().collect()) == [
        (0, "v3"),
        *((k, "old" if k < 10 else "new") for k in range(1, 30)),
    ]
