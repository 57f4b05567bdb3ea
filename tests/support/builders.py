"""Builders for small test tables and source files. All names, numbers and passports in the tests are synthetic."""

import io
import zipfile
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from cardwarden.sources.transaction_files import FEED_COLUMNS
from cardwarden.tables import BANK_TABLES, INBOX_FILES

NOON = datetime(2024, 2, 10, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "smallint": pa.int16(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
}


def make_arrow_table(table, rows):
    """Build an Arrow table with the schema of ``table`` from dicts or tuples. Tuples may omit trailing columns."""
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, table.ddl.split(", "))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(spark, table, rows):
    return (
        spark.createDataFrame(make_arrow_table(table, rows), table.schema)
        if rows
        else table.empty(spark)
    )


def write_bank_tables(folder, rows_by_table):
    """Write all tables to ``folder`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for table in (*BANK_TABLES, INBOX_FILES):
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])), table.path_in(folder)
        )
    return str(folder)


def make_fact_row(
    trans_id,
    time,
    card="card",
    amt=100,
    result="SUCCESS",
    terminal="T1",
    oper_type="PAYMENT",
    batch=None,
):
    """Build a fact table row. A numeric ``time`` is an offset in minutes from ``NOON``."""
    if isinstance(time, (int, float)):
        time = NOON + timedelta(minutes=time)
    amount = None if amt is None else Decimal(amt)
    return (
        trans_id,
        time,
        card,
        oper_type,
        amount,
        result,
        terminal,
        batch or (time or NOON).date(),
    )


def parse_attempts(card, spec, start=NOON):
    """Parse a spec into fact rows. ``R100@0 S70@6`` is a rejection of 100 at minute 0 and a success of 70 at minute 6."""
    steps = (step.partition("@") for step in spec.split())
    results = {"R": "REJECT", "S": "SUCCESS", "T": "TIMEOUT"}
    return [
        make_fact_row(
            f"{card}/{index}",
            start + timedelta(minutes=float(minute)),
            card,
            attempt[1:],
            results[attempt[0]],
        )
        for index, (attempt, _, minute) in enumerate(steps)
    ]


def make_transaction_file(lines, header=";".join(FEED_COLUMNS), line_ending="\n"):
    return "".join(line + line_ending for line in [header, *lines]).encode()


_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_PACKAGE_RELS_XMLNS = (
    'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
)
_RELATIONSHIP_TYPES_URI = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def _links(*targets):
    relationships_xml = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIP_TYPES_URI}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in enumerate(targets, start=1)
    )
    return f"<Relationships {_PACKAGE_RELS_XMLNS}>{relationships_xml}</Relationships>"


def make_workbook_from_xml(rows_xml, strings_xml=""):
    """Build an XLSX workbook whose first sheet is stored as ``sheet2.xml``, with dummy data in ``sheet1.xml``."""
    dummy_rows_xml = '<row r="1"><c r="A1" t="inlineStr"><is><t>notes</t></is></c></row><row r="2"><c r="A2"><v>1</v></c></row>'
    sheets_xml = '<sheet name="data" sheetId="2" r:id="rId2"/><sheet name="notes" sheetId="1" r:id="rId1"/>'
    parts = {
        "_rels/.rels": _links(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIP_TYPES_URI}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _links(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{dummy_rows_xml}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{strings_xml}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, text in parts.items():
            package.writestr(name, text)
    return buffer.getvalue()


def make_workbook(rows, shared=False):
    """Build an XLSX workbook from rows of strings, numbers and dates. ``None`` omits the cell."""
    shared_strings = {}

    def build_cell_xml(address, value):
        if isinstance(value, date):
            value = (value - date(1899, 12, 30)).days
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if shared:
            return f'<c r="{address}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'

    def build_row_xml(row_number, row):
        cells = (
            build_cell_xml(f"{column}{row_number}", value)
            for column, value in zip("ABCDEFGH", row)
            if value is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    rows_xml = "".join(
        build_row_xml(row_number, row) for row_number, row in enumerate(rows, start=1)
    )
    return make_workbook_from_xml(
        rows_xml, "".join(f"<si><t>{escape(text)}</t></si>" for text in shared_strings)
    )


def write_folder(folder, files):
    for name, content in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(folder)


def read_folder(folder):
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
