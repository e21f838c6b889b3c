"""The rows of an OpenDocument spreadsheet's first sheet, streamed inside a task."""

import io
import itertools
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

from mastline.sources.delimited import MalformedFile

_OFFICE_NS = "{urn:oasis:names:tc:opendocument:xmlns:office:1.0}"
_TABLE_NS = "{urn:oasis:names:tc:opendocument:xmlns:table:1.0}"
_TEXT_NS = "{urn:oasis:names:tc:opendocument:xmlns:text:1.0}"
_WHITE_SPACE = {
    f"{_TEXT_NS}s": " ",
    f"{_TEXT_NS}tab": "\t",
    f"{_TEXT_NS}line-break": "\n",
}
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    KeyError,
    ValueError,
    ArithmeticError,
    ElementTree.ParseError,
)


def read_sheet(
    workbook: bytes, banner_rows: int
) -> tuple[list[str], Iterator[list[str]]]:
    """The header below the banner, and every later row that has a filled cell, cut to the header's width."""
    rows = itertools.dropwhile(
        lambda row: row[0] < banner_rows, _iter_non_empty_rows(workbook)
    )
    index, header = next(rows, (None, []))
    if index != banner_rows:
        raise MalformedFile(f"row {banner_rows + 1} holds no header")
    return header, (cells[: len(header)] for _, cells in rows)


def _iter_non_empty_rows(workbook: bytes) -> Iterator[tuple[int, list[str]]]:
    """Rows with their index. Empty ones are only counted: a sheet ends with a million of them."""
    index = 0
    try:
        with zipfile.ZipFile(io.BytesIO(workbook)) as package, package.open(
            "content.xml"
        ) as content:
            for _, element in ElementTree.iterparse(content):
                if element.tag == f"{_TABLE_NS}table":
                    return
                if element.tag == f"{_TABLE_NS}table-row":
                    repeats = int(element.get(f"{_TABLE_NS}number-rows-repeated", 1))
                    if cells := _read_cells(element):
                        yield from (
                            (index + offset, cells) for offset in range(repeats)
                        )
                    index += repeats
                    element.clear()
    except _CORRUPTION_ERRORS as error:
        raise MalformedFile(f"no readable workbook: {error}") from error


def _read_cells(row: ElementTree.Element) -> list[str]:
    """The row's values up to its last filled cell."""
    cells: list[str] = []
    width = 0
    for cell in row:
        repeats = int(cell.get(f"{_TABLE_NS}number-columns-repeated", 1))
        if value := _read_cell_value(cell):
            cells += [""] * (width - len(cells)) + [value] * repeats
        width += repeats
    return cells


def _read_cell_value(cell: ElementTree.Element) -> str:
    """A number as it is stored, since its display text has thousands dots; anything else as it is shown."""
    stored = cell.get(f"{_OFFICE_NS}value")
    if stored is None or cell.get(f"{_OFFICE_NS}value-type") == "string":
        return "\n".join(map(_extract_text, cell.findall(f"{_TEXT_NS}p")))
    number = Decimal(stored)
    return str(int(number)) if number == number.to_integral_value() else stored


def _extract_text(element: ElementTree.Element) -> str:
    if element.tag in _WHITE_SPACE:
        return _WHITE_SPACE[element.tag] * int(element.get(f"{_TEXT_NS}c", 1))
    return (element.text or "") + "".join(
        _extract_text(child) + (child.tail or "") for child in element
    )
