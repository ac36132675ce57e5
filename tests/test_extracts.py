"""Raw file ingestion: valid files round-trip exactly and invalid files get the correct status."""

from collections import Counter
from datetime import datetime

import pytest

from buyerlens import commands
from buyerlens.errors import DataQualityError
from buyerlens.plans import stages
from buyerlens.queries import extracts as queries
from buyerlens.queries.streams import stream_ingest_extracts
from buyerlens.schema import EXTRACT_HEADERS, FILE_TYPES
from buyerlens.sources import extracts
from tests.awkward_data import make_accepted_extracts, make_edge_case_files
from tests.brute_force import parse_csv_records, read_table
from tests.extract_files import (
    to_csv_bytes,
    lines_to_records,
    to_workbook_bytes,
    make_workbook_from_xml,
    write_files,
)
from tests.support import assert_same_rows, make_df, index_by_key, line, collect_rows


def ingest_records(spark, file_name: str, content: bytes) -> list[dict]:
    files_df = make_df(
        spark,
        [{"file_id": 1, "file_name": file_name, "file_bytes": content}],
        FILE_TYPES,
    )
    return collect_rows(extracts.records(extracts.land(files_df)).orderBy("row_no"))


@pytest.mark.parametrize("query", [queries.ingest_extracts, stream_ingest_extracts])
def test_lines_round_trip_in_every_file_layout(spark, awkward_dir, query):
    expected = [
        {"file_id": file_id, "row_no": row_no, **values}
        for file_id, lines in make_accepted_extracts().items()
        for row_no, values in enumerate(lines, start=1)
    ]
    assert_same_rows(query(spark, awkward_dir), expected)


def test_file_validation_results(spark, awkward_dir):
    file_names = {file["file_id"]: file["file_name"] for file in make_edge_case_files()}
    results = {
        file_names[row.pop("file_id")]: tuple(row.values())
        for row in collect_rows(queries.extract_file_verdicts(spark, awkward_dir))
    }
    row_counts = {
        file_names[file_id]: len(lines)
        for file_id, lines in make_accepted_extracts().items()
    }
    accepted = dict.fromkeys(row_counts, "csv")
    accepted |= dict.fromkeys(["book.xlsx", "book.XLS", "book"], "workbook")
    unreadable = {
        **dict.fromkeys(
            ["empty.csv", "wide.csv", "open quote.csv", "long record.csv"], "csv"
        ),
        **dict.fromkeys(["cut.xlsx", "text.xlsx", "blank"], "workbook"),
        "junk": "csv",
    }
    assert results == {
        **{
            name: (fmt, "accepted", "", row_counts[name], 0)
            for name, fmt in accepted.items()
        },
        **{
            name: (fmt, "unreadable", None, None, None)
            for name, fmt in unreadable.items()
        },
        "misspelt.csv": ("csv", "missing_columns", "InvoiceNo,Country", 1, None),
        "bad.csv": ("csv", "bad_cells", "", 2, 2),
        "bad.xlsx": ("workbook", "bad_cells", "", 1, 2),
    }


def test_rejected_files_include_reason(spark, awkward_dir):
    rejected = index_by_key(
        queries.rejected_extract_files(spark, awkward_dir), "file_name"
    )
    accepted = make_accepted_extracts()
    assert set(rejected) == {
        f["file_name"] for f in make_edge_case_files() if f["file_id"] not in accepted
    }
    assert all(row["reason"] for row in rejected.values())
    assert (
        rejected["long record.csv"]["reason"]
        == "Error: line 3 has more cells than the header"
    )
    assert rejected["bad.xlsx"]["reason"] == "2 cell(s) hold no valid number or time"


def test_bad_cells_are_reported_with_raw_values(spark, awkward_dir):
    bad_cells = collect_rows(queries.extract_bad_cells(spark, awkward_dir))
    assert sorted(tuple(row.values()) for row in bad_cells) == [
        (17, 2, "InvoiceDate", "45000"),
        (17, 2, "Quantity", " 1.5"),
        (18, 1, "CustomerID", "walk-in"),
        (18, 1, "UnitPrice", "1,5"),
    ]


def test_csv_records_match_reference_parser(spark, data_dir):
    expected = []
    for file in read_table(data_dir, "extract_files").itertuples():
        try:
            header, *records = parse_csv_records(file.file_bytes.decode("utf-8-sig"))
        except ValueError:
            continue
        if file.file_name.lower().endswith(".csv") and all(
            len(r) <= len(header) for r in records
        ):
            rows = [dict(reversed(list(zip(header, record)))) for record in records]
            expected += [
                {"file_id": file.file_id, "row_no": row_no}
                | {
                    column: record.get(name) or None
                    for name, column in EXTRACT_HEADERS.items()
                }
                for row_no, record in enumerate(rows, start=1)
            ]
    assert_same_rows(queries.read_csv_extracts(spark, data_dir), expected)


def test_workbook_rows_preserve_raw_text(spark, awkward_dir):
    rows = index_by_key(
        queries.read_workbook_extracts(spark, awkward_dir), "file_id", "row_no"
    )
    accepted = make_accepted_extracts()
    assert Counter(file_id for file_id, _ in rows) == {
        3: len(accepted[3]),
        4: len(accepted[4]),
        18: 1,
    }
    assert list(rows[18, 1].values())[2:] == [
        *["Lines", "1001", "85001", "TEA CADDY", "2"],
        *["45413.416666666664", "1,5", "walk-in", "Brelland"],
    ]


def test_row_and_bad_cell_counts_match_validation_results(spark, sample_dir):
    results = index_by_key(queries.extract_file_verdicts(spark, sample_dir), "file_id")
    accepted = {
        file_id: row for file_id, row in results.items() if row["status"] == "accepted"
    }
    rows_per_file = {
        queries.ingest_extracts: {
            file_id: row["data_rows"] for file_id, row in accepted.items()
        },
        queries.extract_bad_cells: {
            file_id: row["bad_cells"] or 0 for file_id, row in results.items()
        },
    }
    for query, expected in rows_per_file.items():
        actual = Counter(
            row["file_id"] for row in collect_rows(query(spark, sample_dir))
        )
        assert actual
        assert actual == Counter(expected)


def test_csv_handles_duplicate_headers_short_records_and_long_fields(spark):
    long_text = "x" * 300_000
    content = f"\nCountry,Description,Country\nA,{long_text},B\n\nC\n,,\n".encode()
    rows = ingest_records(spark, "a.csv", content)
    actual = [(row["country"], row["description"]) for row in rows]
    assert actual == [("A", long_text), ("C", None), (None, None)]


def test_large_csv_is_numbered_sequentially_and_rejected_atomically(spark):
    content = to_csv_bytes(
        lines_to_records([line(quantity=number) for number in range(1, 25_001)])
    )
    rows = ingest_records(spark, "a.csv", content)
    assert [row["row_no"] for row in rows] == [int(row["quantity"]) for row in rows]
    assert len(rows) == 25_000
    # Deliberately corrupt input: the last byte is invalid UTF-8.
    assert ingest_records(spark, "a.csv", content + b"\xff") == []


@pytest.mark.parametrize("shared", [True, False])
def test_large_sheet_preserves_rows_across_read_chunks(spark, shared):
    lines = [
        line(quantity=number, description=f"Émor {number}")
        for number in range(1, 4_001)
    ]
    rows = ingest_records(
        spark, "a.xlsx", to_workbook_bytes(lines_to_records(lines), shared)
    )
    actual = [(row["row_no"], row["description"]) for row in rows]
    assert actual == [(values["quantity"], values["description"]) for values in lines]


def test_truncated_sheet_is_rejected_atomically(spark):
    rows_xml = "<row><c><v>1</v></c></row>" * 3_000
    assert (
        len(ingest_records(spark, "a.xlsx", make_workbook_from_xml(rows_xml))) == 2_999
    )
    # Deliberately corrupt input: the last row has no closing tag.
    assert (
        ingest_records(spark, "a.xlsx", make_workbook_from_xml(rows_xml + "<row>"))
        == []
    )


def test_workbook_handles_rich_text_sparse_rows_and_missing_cell_refs(spark):
    def make_inline_cell(text: str, ref_attr: str = "") -> str:
        return f'<c {ref_attr} t="inlineStr"><is><t>{text}</t></is></c>'

    header_xml = (
        make_inline_cell("Description")
        + make_inline_cell("Quantity")
        + make_inline_cell("Country", 'r="AB1"')
    )
    data_xml = '<c t="s"><v>0</v></c><c r="AB9" t="str"><f>A1</f><v>Émor</v></c>'
    strings_xml = '<si><r><t xml:space="preserve">TEA </t></r><r><t>POT</t></r><rPh><t>x</t></rPh></si>'
    rows_xml = f'<row>{header_xml}</row><row><c r="A5"/></row><row>{data_xml}</row>'
    (row,) = ingest_records(
        spark, "a.xlsx", make_workbook_from_xml(rows_xml, strings_xml)
    )
    assert (row["description"], row["quantity"], row["country"]) == (
        "TEA POT",
        None,
        "Émor",
    )


def test_directory_ingestion_reports_rejected_files_and_overwrites_output(
    spark, tmp_path
):
    input_dir = write_files(tmp_path / "raw", make_edge_case_files())
    output_path = str(tmp_path / "lines")
    stages.ingest(spark, input_dir, output_path)
    report = stages.ingest(spark, input_dir, output_path)

    lines = [
        values
        for file_lines in make_accepted_extracts().values()
        for values in file_lines
    ]
    assert_same_rows(spark.read.parquet(output_path).drop("file_id", "row_no"), lines)
    assert report == {
        "files": 19,
        "raw_rows": len(lines) + 4,
        "rejected_files": 11,
        "validated_rows": len(lines),
    }
    rejected = collect_rows(spark.read.parquet(f"{output_path}_rejected"))
    reasons = {row["file_name"].rpartition("/")[2]: row["reason"] for row in rejected}
    assert reasons["misspelt.csv"] == "the header lacks InvoiceNo,Country"
    assert reasons["empty.csv"] == "there is no header"


def test_strict_ingestion_writes_no_lines_if_a_file_is_rejected(spark, tmp_path):
    files_df = make_df(spark, make_edge_case_files(), FILE_TYPES)
    with pytest.raises(DataQualityError, match="11 file"):
        stages.ingest(spark, files_df, str(tmp_path / "lines"), strict=True)
    assert not (tmp_path / "lines").exists()


def test_bare_carriage_return_is_not_a_line_terminator(spark):
    rows = ingest_records(
        spark, "a.csv", b'Description,Country\r\n"a\rb\r\n",X\rY\n\rc,\r\r\n'
    )
    actual = [(row["description"], row["country"]) for row in rows]
    assert actual == [("a\rb\r\n", "X\rY"), ("\rc", "\r")]


def test_every_file_on_disk_is_read_or_rejected(spark, tmp_path):
    hidden_files = [
        "_b.csv",
        ".c.csv",
        "_late/d.csv",
        "x/y/.z/_e.csv",
        "f.csv._COPYING_",
    ]
    valid_csv = to_csv_bytes(lines_to_records([line()]))
    contents = dict.fromkeys(["a+1 %.csv", "_day=1/g.csv", *hidden_files], valid_csv)
    for name, content in (contents | {"x/é + empty.csv": b""}).items():
        (tmp_path / "raw" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw" / name).write_bytes(content)
    input_dir = str(tmp_path / "raw")
    output_path = str(tmp_path / "lines")

    batch_report = stages.ingest(spark, input_dir, output_path)
    stream_report = commands.stream_ingest(spark, input_dir, str(tmp_path / "stream"))
    assert (
        batch_report["files"],
        batch_report["rejected_files"],
        batch_report["validated_rows"],
    ) == (8, 6, 2)
    assert stream_report == {"files": 8, "rejected_files": 6, "rows": 2}
    reasons = dict(
        spark.read.parquet(f"{output_path}_rejected")
        .select("file_name", "reason")
        .collect()
    )
    assert reasons.pop(f"file:{input_dir}/x/é + empty.csv") == "there is no header"
    assert all("hidden" in reasons[f"file:{input_dir}/{name}"] for name in hidden_files)


def test_only_configured_date_formats_are_added_and_take_precedence(spark, tmp_path):
    # The second timestamp falls in the session time zone's daylight saving gap.
    dates = {
        " 2024-05-01": datetime(2024, 5, 1),
        "2024-03-10T02:30:59": datetime(2024, 3, 10, 2, 30, 59),
        "1/5/2024 9:00": datetime(2024, 5, 1, 9),
        "2024-05-01 10:00:00": datetime(2024, 5, 1, 10),
        **dict.fromkeys(["2024-02-30", "2024-05-01x", "0000-05-01", "01.05.2024"]),
    }
    contents = [
        to_csv_bytes(lines_to_records([line(description=d, invoice_date=d)]))
        for d in dates
    ]
    files = [
        dict(zip(FILE_TYPES, (i, "a.csv", content)))
        for i, content in enumerate(contents)
    ]
    formats = ["yyyy-MM-dd", "yyyy-MM-dd'T'HH:mm:ss", "d/M/yyyy H:mm"]
    output_path = str(tmp_path / "out")
    stages.ingest(
        spark, make_df(spark, files, FILE_TYPES), output_path, date_forms=formats
    )
    actual = dict(
        spark.read.parquet(output_path).select("description", "invoice_date").collect()
    )
    assert actual == {text: timestamp for text, timestamp in dates.items() if timestamp}
