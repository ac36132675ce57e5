"""Parse raw file bytes into records of strings. This is the only ingestion step run in Python."""

import csv
import io
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain, islice

import numpy as np
import pyarrow as pa

from buyerlens.sources.workbook import WORKBOOK_ERRORS, read_first_sheet

CSV = "csv"
WORKBOOK_FORMAT = "workbook"

_RECORD_TYPE = pa.list_(pa.string())
CHUNK_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("file_name", pa.string()),
        ("file_format", pa.string()),
        ("problem", pa.string()),
        ("sheet_name", pa.string()),
        ("header", _RECORD_TYPE),
        ("first_row_no", pa.int64()),
        ("records", pa.list_(_RECORD_TYPE)),
    ]
)

_RECORDS_PER_CHUNK = 2_000
_READ_ERRORS = (csv.Error, UnicodeDecodeError, *WORKBOOK_ERRORS)
_HIDDEN_FILE_MESSAGE = (
    "the name of the file or its folder marks it as hidden; rename it to have it read"
)

# The csv module treats any carriage return as a record terminator. During parsing, bare carriage
# returns are replaced with a surrogate code point, which cannot occur in valid UTF-8.
_BARE_CR_PATTERN = r"\r(?!\n)"
_CR_PLACEHOLDER = "\ud800"


@dataclass(frozen=True)
class _Chunk:
    """Consecutive records from one file. Every file starts with an empty placeholder at row 0."""

    file_id: int
    file_name: str
    file_format: str
    problem: str | None = None
    sheet_name: str | None = None
    header: list[str] | None = None
    first_row_no: int = 0
    records: pa.Array | None = None


def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse (ID, name, content, declared format) rows into record chunks, for ``mapInArrow``.

    Small files share a batch and large ones span several, so batches stay about the same size.
    """
    csv.field_size_limit(2**31 - 1)
    pending_chunks, record_count = [], 0
    for batch in batches:
        for file_row in zip(*batch.columns):
            for chunk in _split(*(value.as_py() for value in file_row)):
                pending_chunks.append(chunk)
                record_count += len(chunk.records)
                if record_count >= _RECORDS_PER_CHUNK:
                    yield _to_record_batch(pending_chunks)
                    pending_chunks, record_count = [], 0
    if pending_chunks:
        yield _to_record_batch(pending_chunks)


def _split(
    file_id: int, name: str, content: bytes | None, file_format: str | None
) -> list[_Chunk]:
    """Parse one file into chunks, buffering them so a read error never emits partial data."""
    template = _Chunk(file_id, name, file_format or WORKBOOK_FORMAT)
    if content is None:
        return _split_into_chunks(
            replace(
                template, file_format=file_format or CSV, problem=_HIDDEN_FILE_MESSAGE
            ),
            iter(()),
        )
    try:
        if file_format == CSV:
            sheet_name, records = None, _parse_csv_records(content)
        else:
            sheet_name, records = read_first_sheet(content)
        header = next(records, None)
        if header is not None:
            return _split_into_chunks(
                replace(template, sheet_name=sheet_name, header=header), records
            )
        error_message = "there is no header"
    except _READ_ERRORS as error:
        if file_format is None:
            return _split(file_id, name, content, CSV)
        error_message = f"{type(error).__name__}: {error}"
    return _split_into_chunks(replace(template, problem=error_message), iter(()))


def _parse_csv_records(content: bytes) -> Iterator[list[str]]:
    text = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline="\n")
    has_bare_cr = re.search(_BARE_CR_PATTERN.encode(), content)
    lines = (
        (re.sub(_BARE_CR_PATTERN, _CR_PLACEHOLDER, line) for line in text)
        if has_bare_cr
        else text
    )
    reader = csv.reader(lines, strict=True)
    column_count = 0
    for record in filter(None, reader):
        column_count = column_count or len(record)
        if len(record) > column_count:
            raise csv.Error(f"line {reader.line_num} has more cells than the header")
        yield (
            [cell.replace(_CR_PLACEHOLDER, "\r") for cell in record]
            if has_bare_cr
            else record
        )


def _split_into_chunks(template: _Chunk, records: Iterator[list[str]]) -> list[_Chunk]:
    records, chunks = chain([[]], records), []
    while rows := list(islice(records, _RECORDS_PER_CHUNK)):
        first_row_no = len(chunks) * _RECORDS_PER_CHUNK
        chunks.append(
            replace(
                template,
                first_row_no=first_row_no,
                records=pa.array(rows, _RECORD_TYPE),
            )
        )
    return chunks


def _to_record_batch(chunks: Sequence[_Chunk]) -> pa.RecordBatch:
    columns = {
        name: [getattr(chunk, name) for chunk in chunks] for name in CHUNK_SCHEMA.names
    }
    offsets = np.cumsum([0, *map(len, columns["records"])])
    columns["records"] = pa.ListArray.from_arrays(
        offsets, pa.concat_arrays(columns["records"])
    )
    return pa.record_batch(columns, schema=CHUNK_SCHEMA)
