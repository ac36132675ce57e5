"""Tests for queries on empty tables, invalid UTF-8 input, and file writers under task retries."""

from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from buyerlens.llm import queries, token_store, warc
from buyerlens.llm.files import create_file
from buyerlens.llm.rows import select_keyed_texts
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, sample_dir) -> str:
    data_dir = tmp_path_factory.mktemp("no-corpus")
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.stored_tokens,
        queries.near_duplicate_groups,
        queries.url_verdicts,
        queries.archived_pages,
        queries.benchmark_leaks,
        queries.packed_pieces,
        queries.main_texts,
        queries.quality_scores,
        queries.nearest_vectors,
        queries.deduplicated_passages,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    # Synthetic text containing an invalid UTF-8 byte.
    invalid_df = (
        spark.range(1).toDF("doc_id").withColumn("text", lit(b"a\xffb").cast("string"))
    )
    assert select_keyed_texts(invalid_df).toArrow()["text"].to_pylist() == ["a\ufffdb"]


@pytest.mark.parametrize(
    ("writer", "query"),
    [(token_store, queries.stored_tokens), (warc, queries.archived_pages)],
)
def test_task_retry_after_file_write_is_idempotent(
    spark, sample_dir, monkeypatch, writer, query
):
    @contextmanager
    def create_file_then_fail_once(path: str):
        with create_file(path) as stream:
            yield stream
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    expected_df = query(spark, sample_dir)
    monkeypatch.setattr(writer, "create_file", create_file_then_fail_once)
    assert_same_rows(query(spark, sample_dir), expected_df)
