"""The cells of a workbook's first sheet, for the tasks of ``workbooks``.

This module is sent to the executors by value, so it imports nothing from the rest of the package.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# What a damaged archive, a missing part or malformed XML raises.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    SyntaxError,
    LookupError,
    ValueError,
    EOFError,
    OSError,
    RuntimeError,
)

Cell = tuple[str | None, bool]
_EMPTY_CELL: Cell = (None, False)
_ESCAPED_CHARACTER = re.compile("_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")


def read_columns(
    content: bytes, names: Sequence[str], strict: bool = False
) -> list[tuple[int, list[Cell]]]:
    """Per non-empty row after the header: its number, and for each named column its text and whether it is a number.

    A header with none of the names raises ``ValueError``. So does, if ``strict``, an empty first row or any other name.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        rows = _rows(package)
        header_no, header = next(rows, (0, {}))
        places = {text: column for column, (text, _) in reversed(header.items())}
        unknown = sorted(places.keys() - set(names))
        if strict and header_no != 1:
            raise ValueError("the header row is empty")
        if unknown and (strict or len(unknown) == len(places)):
            raise ValueError(f"the header has the unknown columns {unknown}")
        return [
            (row_no, [cells.get(places.get(name), _EMPTY_CELL) for name in names])
            for row_no, cells in rows
        ]


def _links(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """The parts that ``part`` points to, by link id and also by kind of link."""
    folder, name = posixpath.split(part)
    links = {}
    for link in ElementTree.fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, link.attrib["Target"])
        ).lstrip("/")
        links[link.attrib["Id"]] = links[posixpath.basename(link.attrib["Type"])] = (
            target
        )
    return links


def _iter_elements(package: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    with package.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag == tag:
                yield element
                element.clear()


def _extract_text(item: Element, space: str) -> str:
    """Plain text or formatted runs, without phonetic hints."""
    text = "".join(
        holder.findtext(f"{space}t", "")
        for holder in (item, *item.findall(f"{space}r"))
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_cell(cell: Element, space: str, shared: list[str]) -> Cell:
    kind = cell.get("t", "n")
    value = cell.findtext(f"{space}v")
    if kind == "inlineStr":
        value = "".join(
            _extract_text(item, space) for item in cell.findall(f"{space}is")
        )
    elif value and kind == "s":
        value = shared[int(value)]
    elif value and kind == "b":
        value = "FALSE" if value == "0" else "TRUE"
    return (value, kind == "n") if value else _EMPTY_CELL


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _rows(package: zipfile.ZipFile) -> Iterator[tuple[int, dict[int, Cell]]]:
    """The first sheet's rows that hold a value. A row or cell without an address follows the one before it."""
    workbook = _links(package, "")["officeDocument"]
    parts = _links(package, workbook)
    first_sheet = ElementTree.fromstring(package.read(workbook)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    space = first_sheet.tag.removesuffix("sheet")
    (link_id,) = (value for name, value in first_sheet.items() if name.endswith("}id"))
    items = (
        _iter_elements(package, parts["sharedStrings"], f"{space}si")
        if "sharedStrings" in parts
        else ()
    )
    shared = [_extract_text(item, space) for item in items]

    row_no = 0
    for row in _iter_elements(package, parts[link_id], f"{space}row"):
        row_no = int(row.get("r", row_no + 1))
        column = 0
        cells = {}
        for cell in row.findall(f"{space}c"):
            column = _parse_column_number(cell.get("r", "")) or column + 1
            if (value := _parse_cell(cell, space, shared)) != _EMPTY_CELL:
                cells[column] = value
        if cells:
            yield row_no, cells
