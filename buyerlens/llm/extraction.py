"""Main text extraction from web pages, using wrapper induction over pages from the same host."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    every,
    isnull,
    length,
    lit,
    make_valid_utf8,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from buyerlens.llm.articles import extract_articles, placed_texts
from buyerlens.llm.batches import split_text_batches
from buyerlens.llm.rows import sanitize_text
from buyerlens.llm.urls import extract_host
from buyerlens.llm.wrappers import CONSTANT_SHARE, RECURRING_SHARE
from buyerlens.operators.joins import Lookup, hot_keys, with_salt_bucket_count
from buyerlens.sources.scratch import materialize

_TEXT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)
_PAGE_KEY = {"host": pa.string(), "draw": pa.int64(), "version": pa.int32()}
_OCCURRENCE_SCHEMA = pa.schema(
    _PAGE_KEY
    | dict.fromkeys(["article", "path", "digest", "chars"], pa.int64())
    | {"may_rotate": pa.bool_()}
)
_COHORT_CHARS = 8 << 20
_SLICE_BYTES = 1 << 20


def extract_main_text(pages: DataFrame, cohort_pages: int = 32) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and ``n_chars`` for each row of ``pages``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are
    removed. Character references are decoded, whitespace and ``<br>`` within a block collapse to a
    single space, and blocks are joined with newlines in document order.

    Pages are shuffled once, by host, and hot hosts are salted to avoid skew. Each host's pages are
    sorted by hash and split into cohorts of ``cohort_pages`` to twice that many. Each cohort
    induces its own extraction wrapper, so every page is aligned while memory stays bounded.

    A first pass counts each text by its slot path across all pages of the host. This removes a
    layout's boilerplate even when no other page in the cohort shares that layout.

    Null, empty or textless HTML yields an empty string. A page with no host, or the only page of
    its host, is extracted from its own markup alone. Duplicate articles are not mistaken for
    template text, and rows with null or duplicate ids are processed normally.
    """
    url = make_valid_utf8(col("url").cast("string"))
    keyed_pages = pages.select(
        col("page_id").cast("bigint"),
        url.alias("url"),
        extract_host(url).alias("host"),
        sanitize_text("html").alias("text"),
    ).withColumns({"draw": xxhash64("page_id", "url"), "version": F.hash("text")})
    # Add boilerplate digests as a row sorted just before each page to avoid shuffling pages twice.
    boilerplate = _find_host_boilerplate(keyed_pages).withColumn("text", lit(""))
    combined = keyed_pages.unionByName(boilerplate, allowMissingColumns=True)
    with_bucket_counts = with_salt_bucket_count(
        combined, hot_keys(keyed_pages.groupBy("host").count(), 2 * cohort_pages)
    )
    salted = with_bucket_counts.withColumn("salt", pmod("draw", "_pieces")).drop(
        "_pieces"
    )
    sorted_rows = salted.repartition("host", "salt").sortWithinPartitions(
        "host", "salt", "draw", "version", isnull("constants"), "text"
    )
    texts = sorted_rows.mapInArrow(
        partial(_extract_partition, cohort_pages), from_arrow_schema(_TEXT_SCHEMA)
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def _find_host_boilerplate(pages: DataFrame) -> DataFrame:
    """Collect each page's host-wide boilerplate digests in ``constants``, omitting pages with none."""
    pages_with_host = pages.where(col("host") != "").select(*_PAGE_KEY, "text")
    occurrences = materialize(
        pages_with_host.mapInArrow(
            _extract_text_occurrences, from_arrow_schema(_OCCURRENCE_SCHEMA)
        ),
        "placed-texts",
    )
    article_count = count_distinct("article")
    doc_frequency = col("holders")
    by_text = occurrences.groupBy("host", "path", "digest", "chars", "may_rotate")
    text_counts = materialize(
        by_text.agg(article_count.alias("holders")), "text-counts"
    )

    weighted_chars = col("chars") * doc_frequency
    is_mostly_recurring = F.sum(
        when(doc_frequency > 1, weighted_chars)
    ) >= RECURRING_SHARE * F.sum(weighted_chars)
    path_stats = text_counts.groupBy("host", "path").agg(
        (every("may_rotate") & is_mostly_recurring).alias("rotates"),
        F.max(doc_frequency).alias("most"),
    )
    articles_per_path = occurrences.groupBy("host", "path").agg(
        article_count.alias("fillers")
    )
    slot_lookup = Lookup.of(
        path_stats.where(col("most") > 1).join(articles_per_path, ["host", "path"])
    )
    recurring_texts = slot_lookup.join(
        text_counts.where(doc_frequency > 1), ["host", "path"]
    )
    boilerplate = recurring_texts.where(
        col("rotates") | (doc_frequency >= CONSTANT_SHARE * col("fillers"))
    )

    join_keys = ["host", "digest"]
    boilerplate_occurrences = Lookup.of(boilerplate.select(join_keys)).join(
        occurrences, join_keys, "left_semi"
    )
    digests_per_page = boilerplate_occurrences.groupBy(*_PAGE_KEY).agg(
        collect_set("digest").alias("constants")
    )
    return materialize(digests_per_page, "constants")


def _extract_text_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _SLICE_BYTES):
        rows = []
        for page in batch.to_pylist():
            article_key, occurrences = placed_texts(page["text"])
            page_key = [page[name] for name in _PAGE_KEY]
            rows += [
                (*page_key, article_key, *occurrence) for occurrence in occurrences
            ]
        if rows:
            yield pa.record_batch(
                list(zip(*rows, strict=True)), schema=_OCCURRENCE_SCHEMA
            )


def _extract_partition(
    cohort_pages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in split_text_batches(batches, _COHORT_CHARS)
        for row in batch.to_pylist()
    )
    pages = _attach_host_boilerplate(rows)
    for (host, _), host_pages in groupby(
        pages, lambda page: (page["host"], page["salt"])
    ):
        for cohort in _iter_cohorts(host_pages, cohort_pages if host else 1):
            boilerplate_digests = {
                digest for page in cohort for digest in page["constants"]
            }
            texts = extract_articles(
                [page["text"] for page in cohort], boilerplate_digests
            )
            output_rows = [
                page | {"text": text} for page, text in zip(cohort, texts, strict=True)
            ]
            yield pa.RecordBatch.from_pylist(output_rows, _TEXT_SCHEMA)


def _attach_host_boilerplate(rows: Iterable[dict]) -> Iterator[dict]:
    """Yield each page row with the digests from its preceding boilerplate row, if any."""
    for _, page_rows in groupby(rows, itemgetter(*_PAGE_KEY)):
        boilerplate_digests = []
        for row in page_rows:
            if row["constants"] is None:
                yield row | {"constants": boilerplate_digests}
            else:
                boilerplate_digests = row["constants"]


def _iter_cohorts(pages: Iterable[dict], size: int) -> Iterator[list[dict]]:
    """Yield cohorts of ``size`` pages (fewer if oversized). The last also includes the remainder."""
    buffer = []
    for page in pages:
        buffer.append(page)
        is_oversized = sum(len(page["text"]) for page in buffer) > 2 * _COHORT_CHARS
        if len(buffer) >= 2 * size or is_oversized and len(buffer) > 1:
            yield buffer[: len(buffer) // 2]
            buffer = buffer[len(buffer) // 2 :]
    yield buffer
