"""Reference readers for uploaded files, implemented independently of the library."""

import html
import io
import re
import zipfile

from tests.brute_force import read

NULL_MARKERS = ("", "NA", "N/A", "NaN", "NULL", "null")
CSV_FIELD_PATTERN = re.compile(
    r'(?:"((?:[^"]|"")*)"|(?!")((?:[^,\r\n]|\r(?!\n))*))(,|\r?\n|\Z)'
)


def csv_rows(payload: bytes) -> list[list] | None:
    """Parse RFC 4180 CSV with a regular expression, independently of Python's csv module."""
    text, offset, rows, row = payload.decode("latin-1"), 0, [], []
    while offset < len(text) or row:
        field = CSV_FIELD_PATTERN.match(text, offset)
        if not field:
            return None
        offset = field.end()
        row.append(field[2] if field[1] is None else field[1].replace('""', '"'))
        if field[3] != ",":
            rows, row = rows + [row] * (row != [""] or field[1] is not None), []
    if not rows or max(map(len, rows)) > len(rows[0]):
        return None
    return rows[:1] + [
        [
            None if cell in NULL_MARKERS else cell
            for cell in row + [""] * (len(rows[0]) - len(row))
        ]
        for row in rows[1:]
    ]


def sheet_rows(payload: bytes, read_number=float) -> dict[int, dict] | None:
    try:
        workbook = zipfile.ZipFile(io.BytesIO(payload))
    except zipfile.BadZipFile:
        return None
    rel_id = re.search(r'r:id="(\w+)"', workbook.read("xl/workbook.xml").decode())[1]
    sheet_path = re.search(
        rf'Id="{rel_id}"[^>]*Target="([^"]+)"',
        workbook.read("xl/_rels/workbook.xml.rels").decode(),
    )[1]
    shared_strings = re.findall(
        r"<si>(.*?)</si>", workbook.read("xl/sharedStrings.xml").decode(), re.DOTALL
    )
    rows = {}
    for column_letter, row_number, attrs, body in re.findall(
        r'<c r="([A-Z])(\d+)"([^>]*)>(.*?)</c>',
        workbook.read(f"xl/{sheet_path}").decode(),
        re.DOTALL,
    ):
        body = (
            shared_strings[int(re.sub("<.*?>", "", body))] if '"s"' in attrs else body
        )
        value = html.unescape(re.sub("<.*?>", "", body))
        rows.setdefault(int(row_number), {})[ord(column_letter) - 65] = (
            (None if value in NULL_MARKERS else value) if attrs else read_number(value)
        )
    return rows


def whole(cell: str | None) -> int | None:
    return (
        int(cell)
        if cell
        and re.fullmatch(r" *[+-]?[0-9]+ *", cell)
        and -(2**63) <= int(cell) < 2**63
        else None
    )


def number(cell: str | None) -> float | None:
    is_numeric = cell and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", cell
    )
    return float(cell) if is_numeric else None


def column_type(cells: list) -> str:
    if cells and all(whole(cell) is not None for cell in cells):
        return "BIGINT"
    return (
        "DOUBLE"
        if cells and all(cell is None or number(cell) is not None for cell in cells)
        else "STRING"
    )


def uploads(data_dir: str) -> list[tuple[int, str, bytes]]:
    return list(read(data_dir, "uploads")[["file_name", "payload"]].itertuples())


def read_csv_records(data_dir: str, *base_names: str) -> list[tuple[int, dict]]:
    """Return (upload ID, record) pairs from the named CSV files, with each record keyed by lowercase column name."""
    tables = [
        (upload_id, csv_rows(payload))
        for upload_id, file_name, payload in uploads(data_dir)
        if file_name.split("/")[-1] in base_names
    ]
    return [
        (upload_id, dict(zip(map(str.lower, rows[0]), row)))
        for upload_id, rows in tables
        if rows
        for row in rows[1:]
    ]


def read_upload_statuses(data_dir: str) -> list[tuple]:
    """Return the ID, status, table name and record count of each upload."""
    statuses = []
    for upload_id, file_name, payload in uploads(data_dir):
        stem, _, extension = file_name.split("/")[-1].rpartition(".")
        reader = {"csv": csv_rows, "xlsx": sheet_rows}.get(extension)
        if rows := reader and reader(payload):
            statuses.append(
                (
                    upload_id,
                    "loaded",
                    f"{stem[0].lower()}{stem[1:]}_table",
                    len(rows) - 1,
                )
            )
        else:
            statuses.append(
                (upload_id, "unreadable" if reader else "unsupported", None, None)
            )
    return statuses


def read_upload_records(data_dir: str) -> list[tuple[int, str, dict]]:
    """Return (upload ID, table name, record) tuples from all readable files, with string values keyed by column name."""
    results = []
    for (upload_id, file_name, payload), (_, status, table_name, _) in zip(
        uploads(data_dir), read_upload_statuses(data_dir)
    ):
        if status == "loaded":
            is_csv = file_name.endswith(".csv")
            rows = (
                map(dict, map(enumerate, csv_rows(payload)))
                if is_csv
                else sheet_rows(payload, str).values()
            )
            header, *records = rows
            results += [
                (
                    upload_id,
                    table_name,
                    {column: row.get(index) for index, column in header.items()},
                )
                for row in records
            ]
    return results
