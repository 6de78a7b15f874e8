import csv
import io
import json
import zipfile
from math import inf, nan
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fitloom.errors import InputError
from fitloom.sources.database import Database

SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
SHEET_XML = """
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>Age</t></is></c></row><row r="2"/>
<row r="3"><c r="B3"><v>41.50</v></c></row>
<row r="7"><c t="inlineStr"><is><r><t> Zo</t></r><r><t>ë</t></r></is></c><c t="s"><v>1</v></c></row>"""
LONG_ROW_XML = '<row r="8"><c r="A8"><v>1</v></c><c r="C8"><v>99</v></c></row>'
FILE_SCHEMA = "upload_id BIGINT, file_name STRING, payload BINARY"


def workbook(extra_rows_xml: str = "") -> bytes:
    """Build an XLSX workbook whose first sheet is stored as sheet2.xml."""
    parts = {
        "workbook.xml": (
            f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NAMESPACE}"><sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>'
        ),
        "_rels/workbook.xml.rels": (
            '<Relationships><Relationship Id="a" Target="sheet1.xml"/><Relationship Id="b" Target="/xl/sheet2.xml"/>'
            f'<Relationship Id="c" Type="{RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="strings.xml"/></Relationships>'
        ),
        "strings.xml": f"<sst {SPREADSHEET_XMLNS}><si><t>Name</t></si><si><t>N/A</t></si></sst>",
        "sheet1.xml": f"<worksheet {SPREADSHEET_XMLNS}><sheetData/></worksheet>",
        "sheet2.xml": f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{SHEET_XML}{extra_rows_xml}</sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


# All personal data is synthetic. The last six files are intentionally malformed.
UPLOADS = {
    "desk 1/Income.csv": 'Name,Age,Income($)\r\n"Ørn, ""A""\r\nB", +7 ,NA\r\n\r\nback\\,?\r\n'.encode(
        "latin-1"
    ),
    "desk 1/old/income.csv": b"Income($),Name\n5, \n",
    "Income.xlsx": workbook(),
    "_Notes.v2.csv": b"only,a,header\n",
    "Income.CSV": b"Name\nx\n",
    "empty.csv": b"",
    "blank.csv": b"\n\r\n",
    "desk 2/Income.csv": b'Name,Age\nfine,1\n"never closed,2\n',
    "long.csv": b"a,b\n1,2\n1,2,3\n",
    "long.xlsx": workbook(LONG_ROW_XML),
    "cut.xlsx": workbook()[:200],
}


@pytest.fixture
def inbox(tmp_path) -> str:
    for name, content in UPLOADS.items():
        path = tmp_path / "inbox" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(tmp_path / "inbox")


def test_save_creates_appends_to_and_replaces_table(spark, table, tmp_path):
    database = Database.embedded(spark, str(tmp_path / "database"))
    df = table(
        "k BIGINT, x DOUBLE, s STRING",
        [(1, 0.1 + 0.2, " Mixed " * 99), (2, inf, None), (None, nan, "")],
    )
    database.save(df, "things")
    database.save(df, "things")
    stored_df = database.read("things", " s ,x", split_by="k")
    assert sorted(stored_df.collect(), key=str) == sorted(
        df.replace([inf, nan], None).select("s", "x").collect() * 2, key=str
    )
    database.save(df.limit(1), "things", "replace")
    assert database.read("things").count() == 1
    with pytest.raises(InputError, match="lacks the columns: X"):
        database.read("things", "X")


def test_task_retry_after_commit_does_not_duplicate_rows(
    spark, table, tmp_path, monkeypatch
):
    database = Database.embedded(spark, str(tmp_path / "database"))
    original_write = Database._write
    rows = [(n % 7, "equal rows must all stay") for n in range(50)]

    def write_with_retry(self, df, name, mode):
        for _ in range(2 if mode == "append" else 1):
            original_write(self, df, name, mode)

    monkeypatch.setattr(Database, "_write", write_with_retry)
    database.save(table("k BIGINT, s STRING", rows), "things")
    assert sorted(database.read("things").collect()) == sorted(rows)


def test_failed_save_leaves_table_unchanged(spark, table, tmp_path):
    database = Database.embedded(spark, str(tmp_path / "database"))
    database.save(table("k BIGINT", [(1,)]), "things")
    database._in_one_transaction('ALTER TABLE things ADD CHECK ("k" < 40)')
    with pytest.raises(Exception, match="check constraint"):
        database.save(table("k BIGINT", zip(range(50))), "things", "replace")
    assert database.read("things").collect() == [(1,)]
    assert database._ask(
        "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    ) == [("THINGS",)]
