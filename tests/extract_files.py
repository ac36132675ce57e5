"""Helpers for generating CSV and Excel extracts as test input."""

import csv
import io
import zipfile
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

from buyerlens.schema import EXTRACT_HEADERS

HEADER = list(EXTRACT_HEADERS)

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def lines_to_records(lines: list[dict], header: list[str] = HEADER) -> list[list]:
    """Return the header and one record per line, filling unknown columns with a placeholder."""
    columns = [EXTRACT_HEADERS.get(name) for name in header]
    return [header, *[[line.get(column, "x") for column in columns] for line in lines]]


def to_csv_bytes(records: list[list], encoding: str = "utf-8", **dialect) -> bytes:
    """Serialize records to CSV bytes."""
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue().encode(encoding)


def to_workbook_bytes(records: list[list], shared: bool = True) -> bytes:
    """Serialize records to XLSX bytes, writing dates as serial numbers and omitting None cells."""
    shared_strings = []

    def render_cell(address: str, value) -> str:
        if isinstance(value, datetime):
            value = (value - datetime(1899, 12, 30)) / timedelta(days=1)
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value!r}</v></c>'
        text = '<t xml:space="preserve">' + escape(value, {"\r": "_x000D_"}) + "</t>"
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    rows = [
        "".join(
            render_cell(f"{chr(ord('A') + column_index)}{row_number}", value)
            for column_index, value in enumerate(record)
            if value is not None
        )
        for row_number, record in enumerate(records, start=1)
    ]
    return make_workbook_from_xml(
        "".join(f"<row>{row}</row>" for row in rows), "".join(shared_strings)
    )


def make_workbook_from_xml(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build a workbook whose first sheet, 'Lines', holds ``rows_xml`` and is stored second."""

    def render_relationships(*entries: tuple[str, str, str]) -> str:
        elements = (
            f'<Relationship Id="{rel_id}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in entries
        )
        return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(elements)}</Relationships>'

    def render_sheet(content: str) -> str:
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{content}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": render_relationships(
            ("book", "officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets>'
        '<sheet name="Lines" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("a", "worksheet", "worksheets/sheet1.xml"),
            ("b", "worksheet", "/xl/worksheets/sheet2.xml"),
            ("c", "sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": render_sheet("<row><c><v>1</v></c></row>"),
        "xl/worksheets/sheet2.xml": render_sheet(rows_xml),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, part in parts.items():
            archive.writestr(name, part)
    return buffer.getvalue()


def write_files(output_dir: Path, files: list[dict]) -> str:
    """Write each file to its own subdirectory, since file names are not unique."""
    for file in files:
        (output_dir / str(file["file_id"])).mkdir(parents=True)
        (output_dir / str(file["file_id"]) / file["file_name"]).write_bytes(
            file["file_bytes"]
        )
    return str(output_dir)
