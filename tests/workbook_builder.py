"""Build minimal XLSX workbooks for tests."""

from __future__ import annotations

import zipfile
from collections.abc import Sequence
from io import BytesIO
from xml.sax.saxutils import escape

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class RawCell(str):
    """The attributes and content of a cell, written as they are, such as ``t="e"><v>#N/A</v>``."""


def number(raw_value: str) -> RawCell:
    return RawCell(f"><v>{raw_value}</v>")


def _cell_address(column_index: int, row_no: int) -> str:
    first, second = divmod(column_index, 26)
    return f"{chr(64 + first) if first else ''}{chr(65 + second)}{row_no}"


def build_workbook(
    rows: Sequence[Sequence], shared: bool = True, notes: bool = False
) -> bytes:
    """Serialize ``rows`` as XLSX, omitting None cells. With ``notes``, ``sheet1.xml`` is an extra, second tab."""
    shared_strings: list[str] = []

    def render_cell(value: object, address: str) -> str:
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value!r}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_sheet(sheet_rows: Sequence[Sequence]) -> str:
        xml = ""
        for row_no, row in enumerate(sheet_rows, start=1):
            cells = [
                render_cell(v, _cell_address(i, row_no))
                for i, v in enumerate(row)
                if v is not None
            ]
            xml += f'<row r="{row_no}">{"".join(cells)}</row>'
        return f'<worksheet xmlns="{MAIN_NS}"><sheetData>{xml}</sheetData></worksheet>'

    sheets = (
        {"sheet2.xml": rows, "sheet1.xml": [["Checked"]]}
        if notes
        else {"sheet1.xml": rows}
    )
    parts = {
        f"xl/worksheets/{name}": render_sheet(sheet_rows)
        for name, sheet_rows in sheets.items()
    }
    sheets_xml = "".join(f'<sheet name="{name}" r:id="{name}"/>' for name in sheets)
    relationships = [(name, "worksheet", f"worksheets/{name}") for name in sheets]
    if shared:
        parts["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{MAIN_NS}">{"".join(shared_strings)}</sst>'
        )
        relationships.append(("strings", "sharedStrings", "/xl/sharedStrings.xml"))
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{MAIN_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f'<Relationships xmlns="{PACKAGE_RELS_NS}">'
        + "".join(
            f'<Relationship Id="{rel_id}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in relationships
        )
        + "</Relationships>"
    )
    buffer = BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
