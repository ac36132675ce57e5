"""WARC source and sink for web pages, with payload deduplication through revisit records."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    make_valid_utf8,
    sha2,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from buyerlens.errors import DataQualityError, StorageError
from buyerlens.llm.files import create_file, open_file
from buyerlens.llm.rows import sanitize_text
from buyerlens.llm.warc_records import Record, encode_record, read_records
from buyerlens.operators.joins import Lookup
from buyerlens.sources.storage import Location

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload": pa.binary(),
        "fault": pa.string(),
    }
)

# Standard WARC profile for revisits whose payload is identical to that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 << 20
_BATCH_RECORDS = 4096


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    date: datetime | None = None,
    level: int = 4,
) -> dict[str, int]:
    """Write one record per page (``page_id``, ``url``, ``html``) to the new directory ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is written
    as the response, and the others as revisits that reference it. Each input partition becomes one
    archive, and ``_SUCCESS`` marks completion. Returns the record and revisit counts.

    Null html becomes an empty payload. A null url or id omits that header field, and invalid URL
    characters are percent-encoded. Pages with a null id are never referenced. Duplicate rows
    produce duplicate records. Empty input produces a directory with no archives.
    """
    folder = Location(pages.sparkSession, path).qualified()
    if folder.exists():
        raise StorageError(f"{folder.path} exists already")
    payloads_df = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    eligible_df = payloads_df.where(length("payload") >= min_revisit_bytes)
    digests_df = eligible_df.groupBy("digest").agg(
        F.min("page_id").alias("first"), count("*").alias("n")
    )
    canonical_lookup = Lookup.of(digests_df.where(col("n") > 1).drop("n"))
    records_df = canonical_lookup.join(payloads_df, ["digest"], "left")

    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    counts_df = records_df.withColumn("archive", spark_partition_id()).mapInArrow(
        partial(_write_archive, folder.path, timestamp, level),
        "records bigint, revisits bigint",
    )
    totals = counts_df.groupBy().sum().first()
    report = {
        name: total or 0 for name, total in zip(counts_df.columns, totals, strict=True)
    }
    (folder / "_SUCCESS").write_json(report)
    return report


def read_warc(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the ``*.warc.gz`` files under ``path`` into one row per record, streaming each file.

    Returns ``file``, ``offset``, ``record_id``, ``record_type``, ``refers_to_record``, ``page_id``,
    ``url``, ``date``, ``payload`` (without HTTP headers; empty for a revisit) and ``fault``. Every
    length and digest is verified. A corrupt record fails the job or, if not ``strict``, is returned
    with ``fault`` set. As with any Spark table, names starting with ``_`` or ``.`` are ignored.
    """
    reader = spark.read.format("binaryFile")
    files_df = reader.load(
        path, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    ).select("path")
    return files_df.mapInArrow(
        partial(_read_archives, strict), from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Populate each revisit's ``columns``, such as ``payload``, from the response it references.

    Adds ``refers_to``, that response's ``page_id``. Revisits with no matching response get nulls.
    ``records`` is scanned three times, so materialize it first.
    """
    refs_df = (
        records.where(col("record_type") == "revisit")
        .select("refers_to_record")
        .distinct()
    )
    responses_df = records.where(col("record_type") == "response").select(
        col("record_id").alias("refers_to_record"),
        struct("page_id", *columns).alias("_response"),
    )
    referenced_df = responses_df.join(refs_df, "refers_to_record").dropDuplicates(
        ["refers_to_record"]
    )
    joined_df = Lookup.of(referenced_df).join(records, ["refers_to_record"], "left")
    is_revisit = col("record_type") == "revisit"
    response_cols = {
        name: when(is_revisit, col("_response")[name]) for name in ("page_id", *columns)
    }
    resolved_cols = {name: response_cols[name].otherwise(col(name)) for name in columns}
    return joined_df.withColumns(
        {**resolved_cols, "refers_to": response_cols["page_id"]}
    ).drop("_response")


def _write_archive(
    folder: str, stamp: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    record_count = revisit_count = 0
    with create_file(
        f"{folder}/pages-{first_batch['archive'][0].as_py():07d}.warc.gz"
    ) as stream:
        for page in chain.from_iterable(
            batch.to_pylist() for batch in chain([first_batch], batches)
        ):
            is_revisit = page["first"] not in (None, page["page_id"])
            fields = {
                "WARC-Type": "revisit" if is_revisit else "response",
                "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
                "WARC-Date": stamp,
                "WARC-Target-URI": page["url"] and quote(page["url"], _URL_PUNCTUATION),
                "WARC-Page-ID": page["page_id"],
                "WARC-Payload-Digest": f"sha256:{page['digest']}",
                "Content-Type": "application/http; msgtype=response",
            }
            block = _HTTP_HEADER % len(page["payload"])
            if is_revisit:
                fields["WARC-Profile"] = _REVISIT_PROFILE
                fields["WARC-Refers-To"] = _record_id(page["first"], page["digest"])
            else:
                block += page["payload"]
            stream.write(encode_record(fields, block, level))
            record_count, revisit_count = record_count + 1, revisit_count + is_revisit
    yield pa.record_batch({"records": [record_count], "revisits": [revisit_count]})


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic id, so revisits can reference responses without task coordination."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _read_archives(
    strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for file in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with open_file(file) as stream:
            for record in read_records(stream):
                if strict and record.fault:
                    raise DataQualityError(
                        f"{file} at byte {record.offset}: {record.fault}"
                    )
                rows.append(_record_to_row(file, record))
                buffered_bytes += len(record.payload or b"")
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(file: str, record: Record) -> dict:
    page_id = record.fields.get("warc-page-id", "")
    return {
        "file": file,
        "offset": record.offset,
        "record_id": record.fields.get("warc-record-id"),
        "record_type": record.fields.get("warc-type"),
        "refers_to_record": record.fields.get("warc-refers-to"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": record.fields.get("warc-target-uri"),
        "date": record.fields.get("warc-date"),
        "payload": record.payload,
        "fault": record.fault,
    }
