"""Decode the cells of a workbook's first sheet inside a Spark task.

This module only handles the XLSX format. Cell values are interpreted by Spark expressions.
"""

from __future__ import annotations

import posixpath
import re
import string
import zipfile
import zlib
from collections import deque
from collections.abc import Iterator
from decimal import Decimal
from io import BytesIO
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa

ROWS_PER_RUN = 2000

_ROW = pa.struct(
    {
        "row_no": pa.int64(),
        "texts": pa.list_(pa.string()),
        "numeric": pa.list_(pa.bool_()),
    }
)
RUNS = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "problem": pa.string(),
        "header": pa.list_(pa.string()),
        "first_run": pa.bool_(),
        "rows": pa.list_(_ROW),
    }
)

# Exceptions that a truncated or corrupt archive, or a malformed part inside it, can raise.
DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    NotImplementedError,
    OSError,
    RuntimeError,
    ValueError,
)

_ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Ca-c][0-9A-Fa-f]{3})_")

Cell = tuple[str, bool]


def _iter_children(
    archive: zipfile.ZipFile, part_name: str, path: str = "."
) -> Iterator[ElementTree.Element]:
    """Stream the children of the element at ``path`` in an XML part, freeing each after it is consumed."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part_name) as xml_file:
        while chunk := xml_file.read(2**16):
            parser.feed(chunk)
            # Hold back the last child, the only one that may be partially parsed.
            for parent in document.findall(f"*/{path}"):
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    for parent in document.findall(f"*/{path}"):
        yield from parent


def _get_namespace(element: ElementTree.Element) -> str:
    return element.tag[: element.tag.find("}") + 1]


def _extract_text(rich_text: ElementTree.Element, namespace: str) -> str:
    runs = [rich_text, *rich_text.findall(namespace + "r")]
    text = "".join([run.findtext(namespace + "t", "") for run in runs])
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _format_plain_decimal(raw_value: str) -> str:
    """Return the shortest decimal string without an exponent, preserving all digits of large integers."""
    if raw_value.isascii() and raw_value.isdigit():
        return raw_value.lstrip("0") or "0"
    number = Decimal(raw_value)
    if not number.is_finite() or abs(number.adjusted()) > 400:
        raise ValueError(f"Not a spreadsheet number: {raw_value}")
    if number == number.to_integral_value():
        return str(int(number))
    return format(Decimal(repr(float(number))).normalize(), "f")


def _parse_column_index(letters: str) -> int:
    index = 0
    for letter in letters:
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def _parse_cell(
    cell: ElementTree.Element, namespace: str, shared: list[str]
) -> Cell | None:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext(namespace + "v")
    if cell_type == "inlineStr":
        text = "".join(
            [
                _extract_text(inline, namespace)
                for inline in cell.findall(namespace + "is")
            ]
        )
    elif not raw_value or cell_type == "e":
        return None
    elif cell_type == "n":
        return _format_plain_decimal(raw_value), True
    elif cell_type == "s":
        text = shared[int(raw_value)]
    elif cell_type == "b":
        text = "TRUE" if raw_value == "1" else "FALSE"
    else:
        text = raw_value
    return (text, False) if text else None


def _read_workbook_metadata(archive: zipfile.ZipFile) -> tuple[str, list[str]]:
    parts_by_rel_id, shared_strings = {}, []
    for rel in _iter_children(archive, "xl/_rels/workbook.xml.rels"):
        part_name = posixpath.normpath(
            posixpath.join("/xl", rel.attrib["Target"])
        ).lstrip("/")
        parts_by_rel_id[rel.attrib["Id"]] = part_name
        if rel.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _extract_text(item, _get_namespace(item))
                for item in _iter_children(archive, part_name)
            ]
    sheets = list(_iter_children(archive, "xl/workbook.xml", "{*}sheets"))
    rel_ids = [value for name, value in sheets[0].items() if name.endswith("}id")]
    return parts_by_rel_id[rel_ids[0]], shared_strings


def read_first_sheet(workbook: bytes) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield the row number and cells by column index for each row of the first sheet in tab order.

    Each cell is a ``(text, is_numeric)`` tuple; empty and error cells are omitted. Only the shared strings
    and the current row are kept in memory, so a corrupt sheet may raise a ``DAMAGE`` exception after some
    rows have been yielded.
    """
    row_no = 0
    with zipfile.ZipFile(BytesIO(workbook)) as archive:
        sheet_part, shared_strings = _read_workbook_metadata(archive)
        for row in _iter_children(archive, sheet_part, "{*}sheetData"):
            namespace = _get_namespace(row)
            row_no = int(row.get("r", row_no + 1))
            cells, column_index = {}, -1
            for element in row.findall(namespace + "c"):
                cell_ref = element.get("r")
                column_index = (
                    _parse_column_index(cell_ref.rstrip(string.digits))
                    if cell_ref
                    else column_index + 1
                )
                if cell := _parse_cell(element, namespace, shared_strings):
                    cells[column_index] = cell
            yield row_no, cells


def _iter_unvalidated_chunks(workbook: bytes) -> Iterator[dict]:
    sheet_rows = read_first_sheet(workbook)
    _, header_cells = next(sheet_rows, (0, {}))
    header = [text for text, _ in header_cells.values()]
    non_empty_rows = (row for row in sheet_rows if row[1])

    def read_next_chunk() -> list[tuple]:
        rows = []
        for row_no, cells in islice(non_empty_rows, ROWS_PER_RUN):
            aligned_cells = [
                cells.get(column_index, (None, None)) for column_index in header_cells
            ]
            rows.append(
                (
                    row_no,
                    [cell[0] for cell in aligned_cells],
                    [cell[1] for cell in aligned_cells],
                )
            )
        return rows

    yield {"header": header, "first_run": True, "rows": read_next_chunk()}
    while rows := read_next_chunk():
        yield {"header": header, "first_run": False, "rows": rows}


def _iter_validated_chunks(workbook: bytes | None) -> Iterator[dict]:
    """Validate the whole sheet before streaming its chunks, so that a corrupt sheet yields no rows.

    The validation pass keeps only the last chunk, which avoids a second pass for single-chunk sheets.
    """
    try:
        (last_chunk,) = deque(_iter_unvalidated_chunks(workbook or b""), maxlen=1)
    except DAMAGE as error:
        last_chunk = {"problem": f"{type(error).__name__}: {error}", "first_run": True}
    return (
        iter([last_chunk])
        if last_chunk["first_run"]
        else _iter_unvalidated_chunks(workbook)
    )


def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode batches of (file ID, file name, bytes) into row chunks with the ``RUNS`` schema."""
    for batch in batches:
        for file_id, file_name, workbook in zip(*batch.columns):
            file_metadata = {"file_id": file_id.as_py(), "file_name": file_name.as_py()}
            for chunk in _iter_validated_chunks(workbook.as_py()):
                yield pa.RecordBatch.from_pylist([file_metadata | chunk], RUNS)
