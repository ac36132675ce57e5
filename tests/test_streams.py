"""Tests that streams match batch results regardless of micro-batching, crashes and restarts."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from buyerlens.queries import streams_sql
from buyerlens.queries.cleaning_sql import CANCELLATION_MISMATCH_LINES
from buyerlens.queries.scoring_sql import SCORING_REQUEST_VALIDATION
from buyerlens.schema import LINE_TYPES, REQUEST_TYPES
from buyerlens.sources.extracts import read_file_stream
from buyerlens.sources.folder import DataFolder
from buyerlens.sources.packages import load_registered_model
from buyerlens.sources.parts import AppendOnlyTable
from buyerlens.streaming.extracts import ExtractStream
from buyerlens.streaming.feeds import backfill, read_parquet_stream
from buyerlens.streaming.lines import (
    CleaningStream,
    CustomerTotalsStream,
    DailyQualityStream,
)
from buyerlens.streaming.requests import ScoringStream
from tests.awkward_data import (
    make_accepted_extracts,
    make_edge_case_files,
    make_arrow_table,
)
from tests.extract_files import write_files
from tests.support import assert_same_rows, line, run_sql, stop


def crash_after_first_write(job, source_df, monkeypatch) -> None:
    """Fail the job after its first write, before the micro-batch is committed to the checkpoint."""
    original_add = AppendOnlyTable.add
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(AppendOnlyTable, "add", lambda *args: stop(original_add(*args)))
        job.catch_up(source_df)


@pytest.fixture
def run_unevenly(spark, tmp_path, monkeypatch, awkward_dir):
    """Return a runner that streams a table in uneven micro-batches, with a crash and restarts."""

    def run(job_class, table_name: str, column_types: dict, *job_args):
        rows = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        source_df = read_parquet_stream(
            spark, str(input_dir), column_types, files_per_batch=1
        )

        def create_job():
            return job_class(spark, str(tmp_path / "job"), *job_args)

        pq.write_table(rows[200:], input_dir / "first.parquet")
        assert create_job().catch_up(source_df).count() > 0
        pq.write_table(rows[1:200], input_dir / "second.parquet")
        crash_after_first_write(create_job(), source_df, monkeypatch)
        pq.write_table(rows[:1], input_dir / "decades-late.parquet")
        os.utime(input_dir / "decades-late.parquet", (1e9, 1e9))
        create_job().catch_up(source_df)
        return create_job()

    return run


def test_cleaning(run_unevenly, awkward_dir):
    job = run_unevenly(CleaningStream, "invoice_lines", LINE_TYPES)
    assert_same_rows(
        job.read(), run_sql(streams_sql.STREAM_CLEAN_TRANSACTIONS, awkward_dir)
    )
    assert (
        job.mismatch_count()
        == run_sql(CANCELLATION_MISMATCH_LINES, awkward_dir).num_rows
    )


def test_single_file_backfill_reports_mismatches_per_batch(
    spark, tmp_path, awkward_dir
):
    input_path = tmp_path / "lines.parquet"
    pq.write_table(pq.read_table(f"{awkward_dir}/invoice_lines.parquet"), input_path)
    job = CleaningStream(spark, str(tmp_path / "job"))
    query = job.start(backfill(spark, str(input_path), LINE_TYPES))
    query.awaitTermination()
    counts = [
        progress.observedMetrics["cleaning"].mismatched_rows
        for progress in query.recentProgress
    ]
    assert len(counts) == 3
    assert sum(counts) == run_sql(CANCELLATION_MISMATCH_LINES, awkward_dir).num_rows


def test_customer_totals(run_unevenly, awkward_dir):
    job = run_unevenly(CustomerTotalsStream, "invoice_lines", LINE_TYPES)
    assert_same_rows(job.read(), run_sql(streams_sql.STREAM_CUSTOMER_RFM, awkward_dir))


def test_daily_quality(run_unevenly, awkward_dir):
    job = run_unevenly(DailyQualityStream, "invoice_lines", LINE_TYPES)
    assert_same_rows(job.read(), run_sql(streams_sql.STREAM_DAILY_QUALITY, awkward_dir))


def test_scoring(spark, run_unevenly, awkward_dir):
    model = load_registered_model(DataFolder(spark, awkward_dir).model_packages(), "3")
    job = run_unevenly(ScoringStream, "scoring_requests", REQUEST_TYPES, model)
    assert_same_rows(
        job.read(), run_sql(streams_sql.STREAM_SCORE_REQUESTS, awkward_dir)
    )
    expected_errors = run_sql(
        f"{SCORING_REQUEST_VALIDATION} AND fault <> 'repeated'", awkward_dir
    )
    quarantined_df = job.quarantined().selectExpr("request_id", "inline(faults)")
    assert_same_rows(quarantined_df, expected_errors.drop("customer_id"))


def test_new_files_are_ingested_exactly_once(spark, tmp_path, monkeypatch):
    files = make_edge_case_files()
    source_df = read_file_stream(spark, write_files(tmp_path / "raw", files[::2]))
    job = ExtractStream(spark, str(tmp_path / "job"), str(tmp_path / "raw"))
    job.catch_up(source_df)
    write_files(tmp_path / "raw", files[1::2])
    crash_after_first_write(job, source_df, monkeypatch)

    expected = [
        row for file_rows in make_accepted_extracts().values() for row in file_rows
    ]
    assert_same_rows(job.catch_up(source_df).drop("file_id", "row_no"), expected)
    assert job.report() == {
        "rows": len(expected),
        "files": len(files),
        "rejected_files": 11,
    }
    assert ExtractStream(spark, str(tmp_path / "job")).rejected_files().count() == 11


def test_deduplicates_signed_zero_prices_across_micro_batches(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = CleaningStream(spark, str(tmp_path / "job"))
    query = job.start(
        read_parquet_stream(spark, str(tmp_path / "inbox"), LINE_TYPES),
        "100 milliseconds",
    )
    try:
        for price in (0.0, -0.0):
            pq.write_table(
                make_arrow_table([line(unit_price=price)], LINE_TYPES),
                tmp_path / "upload",
            )
            (tmp_path / "upload").rename(tmp_path / "inbox" / f"{price}.parquet")
            query.processAllAvailable()
            assert job.dataset("zero_price").count() == 1
    finally:
        query.stop()
