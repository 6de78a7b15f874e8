"""Tests for reading large CSV files across multiple input splits. The malformed files are synthetic."""

import csv
import io
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fitloom.errors import InputError
from fitloom.sources import delimited
from fitloom.sources.delimited import read_csv_files

FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\r\n",
    "\r",
    "\n\n",
    " ",
    "\\",
    "é漢😀",
    "word",
    '\r\n7,"looks like",a record,1\r\n',
]


@pytest.fixture
def small_splits(spark):
    settings = {
        "spark.sql.files.maxPartitionBytes": "1500",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@given(st.lists(st.text('a",', max_size=6), min_size=1, max_size=8))
def test_quote_state_after_each_line_matches_reference_state_machine(lines):
    transitions = {
        "field start": {'"': "inside", ",": "field start", "a": "plain"},
        "plain": {'"': "plain", ",": "field start", "a": "plain"},
        "inside": {'"': "after quote", ",": "inside", "a": "inside"},
        "after quote": {'"': "inside", ",": "field start", "a": "plain"},
    }
    actual = delimited._Dialect(",", "UTF-8").ends_inside(
        pa.array(lines).cast(pa.binary())
    )
    for state, quote_flags in zip(("field start", "inside"), actual):
        for line, ends_in_quotes in zip(lines, quote_flags):
            for character in line + ",":
                state = transitions[state][character]
            assert ends_in_quotes == (state == "inside")


def test_each_file_is_parsed_with_its_own_header_or_rejected_entirely(spark, tmp_path):
    contents = {
        "plain.csv": b'\xef\xbb\xbf\n\r\nn,text\n1,5" nail\n\n2\n3,"NA"',
        "sub [1]/.swapped %41.csv": b'text,n,other\r\n"a\r\nb",4,x\r\n',
        "_metadata.csv": b"n\n5\n",
        "only header.csv": b"n,text\n",
        "_SUCCESS": b"",
        "empty.csv": b"",
        "blank.csv": b"\r\n\n",
        "unclosed.csv": b'n,text\n1,"a\n2,b\n3,c\n',
        "long.csv": b"n,text\n1,a\n2,b,c\n",
        "trailing.csv": b'n,text\n1,"a"b\n',
        "latin.csv": b"n,text\n1,\xe9\n",
        "unfit.csv": b"n,text\none,a\n",
    }
    for name, content in contents.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    valid_df, rejected_df = read_csv_files(
        spark, str(tmp_path / "in"), "n INT, text STRING"
    )
    assert sorted(valid_df.collect(), key=lambda row: row.n) == [
        ("plain.csv", 0, 1, '5" nail'),
        ("plain.csv", 1, 2, None),
        ("plain.csv", 2, 3, None),
        ("sub [1]/.swapped %41.csv", 0, 4, "a\r\nb"),
        ("_metadata.csv", 0, 5, None),
    ]
    reasons = {
        "empty": "no header",
        "blank": "no header",
        "unclosed": "never closed",
        "long": "record 1 is longer",
    }
    reasons |= {
        "trailing": "closing quote",
        "latin": "decoded",
        "unfit": "does not fit",
    }
    errors = dict(rejected_df.collect())
    assert len(errors) == len(reasons) and all(
        reason in errors[f"{name}.csv"] for name, reason in reasons.items()
    )


@pytest.mark.parametrize(
    ("separator", "encoding"),
    [('"', "UTF-8"), (";;", "UTF-8"), (",", "UTF-16"), (",", "none")],
)
def test_rejects_formats_not_splittable_on_newlines(spark, separator, encoding):
    with pytest.raises(InputError):
        read_csv_files(spark, "anywhere", None, separator, encoding)
