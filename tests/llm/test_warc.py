"""Tests for reading and writing WARC files. All corrupt inputs are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pytest
from pyspark.errors import PythonException

from buyerlens.llm import queries, queries_sql, warc_records
from buyerlens.llm.files import create_file
from buyerlens.llm.warc import read_warc, resolve_revisits, write_warc
from buyerlens.llm.warc_records import encode_record, read_records
from tests.llm.corpus import make_pages_df, generate_text
from tests.support import Stopped, assert_same_rows, collect_rows, run_sql


def member(payload: bytes) -> bytes:
    return encode_record({"WARC-Type": "resource"}, payload, level=6)


def make_edited_member(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(member(b"middle")).replace(old, new))


@pytest.mark.parametrize("read_bytes", [7, 1 << 20])
def test_records_are_framed_by_length_across_buffer_boundaries(monkeypatch, read_bytes):
    monkeypatch.setattr(warc_records, "_READ_BYTES", read_bytes)
    payloads = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        member(b"in"),
        random.Random(0).randbytes(70_000),
    ]
    archive = b"".join(map(member, payloads))
    records = list(read_records(io.BytesIO(archive)))
    assert [(record.payload, record.fault) for record in records] == [
        (p, None) for p in payloads
    ]
    assert all(
        archive.startswith(member(record.payload), record.offset) for record in records
    )


@pytest.mark.parametrize(
    ("damaged", "fault"),
    [
        (make_edited_member(b"middle", b"muddle"), "block-digest does not match"),
        (make_edited_member(b"Length: 6", b"Length: 5"), "Content-Length"),
        (make_edited_member(b"Length: 6", b"Length: 7"), "Content-Length"),
        (make_edited_member(b"WARC/1.1", b"HTTP/1.1"), "no WARC header"),
        (gzip.compress(2 * gzip.decompress(member(b"two in one"))), "Content-Length"),
        (member(b"middle")[:-8] + bytes(8), "incorrect data check"),
        (b"junk \x1f\x8b\x08 more junk", "incorrect header check"),
    ],
    ids=["digest", "short", "long", "header", "two records", "checksum", "junk"],
)
def test_corrupt_record_does_not_affect_adjacent_records(damaged, fault):
    first, middle, last = read_records(
        io.BytesIO(member(b"first") + damaged + member(b"last"))
    )
    assert (first.payload, first.fault, last.payload, last.fault) == (
        b"first",
        None,
        b"last",
        None,
    )
    assert fault in middle.fault


def test_verifies_base32_digests_in_third_party_archives():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    template = (
        b"WARC/1.0\r\nwarc-type: response\r\nContent-Type:\r\n application/http\r\n"
        b"WARC-Payload-Digest: sha1:%s\r\nContent-Length: 23\r\n\r\n"
        b"HTTP/1.1 200 OK\r\n\r\n%s\r\n\r\n"
    )
    archive = b"".join(
        gzip.compress(template % (digest, body)) for body in (b"body", b"Body")
    )
    valid, corrupt = read_records(io.BytesIO(archive))
    assert (valid.payload, valid.fault) == (b"body", None)
    assert corrupt.fault == "warc-payload-digest does not match"


def test_truncated_archive_fails_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(member(b"whole") + member(b"cut")[:-20])
    with pytest.raises(PythonException, match="ends inside a record"):
        read_warc(spark, str(tmp_path)).collect()
    records = collect_rows(read_warc(spark, str(tmp_path), strict=False))
    assert [row["payload"] for row in records] == [b"whole", None]


@pytest.mark.parametrize("setting", ["spark", "nothing_is_small"])
def test_edge_case_pages_round_trip(spark, tmp_path, request, setting):
    request.getfixturevalue(setting)
    large, small = "é" * 50, "x" * 99
    expected = [(1, None, None), (2, "", None), (3, small, None), (4, small, None)]
    expected += [
        (-5, large, None),
        (-5, large, None),
        (None, large, -5),
        (None, "own" * 50, None),
    ]
    expected += [
        (6, generate_text(300_000, 0), None),
        *((i, large, -5) for i in range(10, 60)),
    ]
    urls = {1: None, 2: "http://a.example/é x\r\nWARC-Type: revisit"}
    pages_df = make_pages_df(
        spark, [(i, urls.get(i, "http://a.example"), html) for i, html, _ in expected]
    )
    path = str(tmp_path / "50% of it")
    assert write_warc(pages_df, path) == {"records": len(expected), "revisits": 51}

    records = collect_rows(resolve_revisits(read_warc(spark, path), "payload"))
    actual = Counter(
        (row["page_id"], row["payload"].decode(), row["refers_to"]) for row in records
    )
    assert actual == Counter(
        (i, html or "", refers_to) for i, html, refers_to in expected
    )
    assert all(
        (row["record_type"] == "revisit") == (row["refers_to"] == -5) for row in records
    )
    assert "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20revisit" in {
        r["url"] for r in records
    }


def test_empty_input_produces_no_records(spark, tmp_path):
    assert write_warc(make_pages_df(spark, []), str(tmp_path / "none"))["records"] == 0
    assert (
        resolve_revisits(read_warc(spark, str(tmp_path / "none")), "payload").count()
        == 0
    )


def test_create_file_cleans_up_on_failure_and_is_idempotent(tmp_path):
    with pytest.raises(Stopped), create_file(f"file:{tmp_path}/a") as stream:
        stream.write(b"half")
        raise Stopped
    assert not list(tmp_path.iterdir())
    for _ in range(2):
        with create_file(f"file:{tmp_path}/a") as stream:
            stream.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.iterdir()] == [b"whole"]


def test_archived_pages_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.ARCHIVED_PAGES, sample_dir)
    assert_same_rows(queries.archived_pages(spark, sample_dir), expected)
