"""Read the first sheet of an Office Open XML workbook, for which Spark has no data source."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Errors raised by the zip and XML readers for truncated, encrypted or non-workbook content.
WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

_MAX_COLUMNS = 16_384
_BYTES_PER_READ = 16_384
# XML cannot contain control characters, so workbooks escape them, e.g. as _x000D_.
_ESCAPE = re.compile(r"_x(00[01][0-9A-F]|005F)_")


def read_first_sheet(content: bytes) -> tuple[str, Iterator[list[str]]]:
    """Return the name and non-empty rows of the first sheet in workbook order.

    Cells are returned as their raw stored text, and missing cells as empty strings.
    """
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook_part = _read_relationships(archive, "").get(
        "officeDocument", "xl/workbook.xml"
    )
    relationships = _read_relationships(archive, workbook_part)
    sheet = ElementTree.fromstring(archive.read(workbook_part)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    attributes = {name.rpartition("}")[2]: value for name, value in sheet.items()}
    shared_strings = []
    if "sharedStrings" in relationships:
        items = _iter_child_elements(archive, relationships["sharedStrings"], "{*}sst")
        shared_strings = [_extract_string_text(item) for item in items]
    rows = _iter_child_elements(
        archive, relationships[attributes["id"]], "*/{*}sheetData"
    )
    return attributes["name"], filter(any, _iter_row_values(rows, shared_strings))


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship ID and type."""
    part_dir, name = posixpath.split(part)
    rels_path = posixpath.join(part_dir, "_rels", f"{name}.rels")
    relationships = {}
    if rels_path in archive.namelist():
        for rel in ElementTree.fromstring(archive.read(rels_path)):
            target = posixpath.normpath(
                posixpath.join("/", part_dir, rel.attrib["Target"])
            )
            rel_type = posixpath.basename(rel.get("Type", ""))
            relationships[rel.attrib["Id"]] = relationships[rel_type] = target.lstrip(
                "/"
            )
    return relationships


def _iter_child_elements(
    archive: zipfile.ZipFile, part: str, xpath: str
) -> Iterator[Element]:
    """Yield the children of the element at ``xpath``, discarding them once read to bound memory."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while data := stream.read(_BYTES_PER_READ):
            parser.feed(data)
            for parent in document.findall(xpath):
                # The last child may not be fully parsed yet.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.findall(f"{xpath}/*")


def _iter_row_values(
    rows: Iterator[Element], shared_strings: list[str]
) -> Iterator[list[str]]:
    column_numbers: dict[str, int] = {}
    for row in rows:
        values: dict[int, str] = {}
        column = 0
        for cell in row:
            letters = cell.get("r", "").rstrip("0123456789")
            if letters not in column_numbers:
                column_numbers[letters] = _parse_column_number(letters)
            column = column_numbers[letters] or column + 1
            for child in cell:
                if child.text and child.tag.endswith("}v"):
                    is_shared = cell.get("t") == "s"
                    values[column] = (
                        shared_strings[int(child.text)] if is_shared else child.text
                    )
                elif child.tag.endswith("}is"):
                    values[column] = _extract_string_text(child)
        yield [
            values.get(column, "") for column in range(1, max(values, default=0) + 1)
        ]


def _parse_column_number(letters: str) -> int:
    """Convert column letters to a number: 1 for A, 27 for AA, 0 for a cell with no reference."""
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 <= number <= _MAX_COLUMNS:
        raise ValueError(f"no such column: {letters}")
    return number


def _extract_string_text(item: Element) -> str:
    """Concatenate and unescape a string item's text runs, excluding phonetic guides."""
    text_runs = [
        node.text or ""
        for child in item
        if not child.tag.endswith("}rPh")
        for node in child.iter()
        if node.tag.endswith("}t")
    ]
    return _ESCAPE.sub(lambda match: chr(int(match[1], 16)), "".join(text_runs))
