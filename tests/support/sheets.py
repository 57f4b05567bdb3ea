"""A minimal reference XLSX reader used to cross-check the library's workbook reader."""

import html
import io
import re
import zipfile
from contextlib import suppress
from datetime import date, datetime, timedelta

from cardwarden.sources.workbooks import TERMINAL_COLUMNS
from tests.support.compare import fetch_sql_rows


def _parse_sheet(content):
    package = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: package.read(name).decode() for name in package.namelist()}
    rel_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        rf'Id="{rel_id}"[^>]*(worksheets/\w+\.xml)', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
    )

    def parse_cell(attributes, body):
        text = html.unescape(re.sub("<[^>]*>", "", body))
        if 't="s"' in attributes:
            return parse_cell("inlineStr", shared_strings[int(text)])
        return text if "inlineStr" in attributes else float(text)

    cells = {}
    for column, row_num, attributes, body in re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', parts[f"xl/{sheet_path}"]
    ):
        if parse_cell(attributes, body) != "":
            cells.setdefault(int(row_num), {})[column] = parse_cell(attributes, body)
    header = cells.pop(1)
    return {
        row_num: {header[column]: cell for column, cell in row.items()}
        for row_num, row in cells.items()
    }


def _read_feed_files(data_dir, prefix):
    for path, content in fetch_sql_rows(
        data_dir, "SELECT file_path, file_bytes FROM inbox_files"
    ):
        if match := re.fullmatch(rf"{prefix}_(\d{{8}})\.xlsx", path.split("/")[-1]):
            with suppress(zipfile.BadZipFile):
                for row_num, row in _parse_sheet(content).items():
                    yield path, row_num, row, datetime.strptime(
                        match[1], "%d%m%Y"
                    ).date()


def terminal_rows(data_dir):
    return [
        (path, n, *map(row.get, TERMINAL_COLUMNS), day)
        for path, n, row, day in _read_feed_files(data_dir, "terminals")
    ]


def blacklist_rows(data_dir):
    def parse_entry_date(cell):
        if isinstance(cell, float):
            return date(1899, 12, 30) + timedelta(days=int(cell))
        return (
            date.fromisoformat(cell)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", cell or "")
            else None
        )

    rows = _read_feed_files(data_dir, "passport_blacklist")
    return [
        (path, n, parse_entry_date(row.get("date")), row.get("passport"), day)
        for path, n, row, day in rows
    ]
