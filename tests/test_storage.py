"""Tests for the catalog, table storage, the scratch directory and overwrite protection."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from buyerlens.errors import DataQualityError, StorageError
from buyerlens.plans.reports import understand_transactions
from buyerlens.queries import transactions, transactions_sql
from buyerlens.sources.catalog import Catalog
from buyerlens.sources.parts import MergeOnReadTable
from buyerlens.sources.scratch import CHECKPOINT_SETTING, materialize, materialize_step
from buyerlens.sources.storage import Location
from buyerlens.sources.tables import write_table
from buyerlens.validation import collect_bounded
from tests.support import assert_same_rows, index_by_key, run_sql


def test_versions_are_immutable_and_persist_across_catalog_instances(spark, tmp_path):
    catalog = Catalog(spark, str(tmp_path))
    assert catalog.publish("numbers", "9", spark.range(3), "three numbers")
    assert not catalog.publish("numbers", "9", spark.range(4))
    assert catalog.publish("numbers", "10", spark.range(5))

    reopened = Catalog(spark, str(tmp_path))
    assert (
        reopened.load("numbers", "9").count(),
        reopened.load("numbers").count(),
    ) == (3, 5)
    assert (
        index_by_key(reopened.listing(), "dataset_version")["9"]["description"]
        == "three numbers"
    )
    reopened.create_view("numbers", "9")
    assert spark.sql("SELECT sum(id) FROM numbers").first()[0] == 3
    with pytest.raises(StorageError, match="has no version '1'"):
        reopened.load("numbers", "1")
    with pytest.raises(StorageError, match="cannot name"):
        reopened.publish("../outside", "1", spark.range(1))


def test_rejects_registered_dataset_with_schema_drift(spark, tmp_path):
    catalog = Catalog(spark, str(tmp_path / "catalog"))
    path = str(tmp_path / "data")
    write_table(spark.range(3), path)
    catalog.register("numbers", "1", path)
    write_table(spark.range(3).select(col("id").cast("string")), path)
    with pytest.raises(StorageError, match="recorded"):
        catalog.load("numbers", "1")


def test_write_table_does_not_overwrite_unrelated_files_or_its_input(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(StorageError, match="not an earlier output"):
            write_table(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"

    path = str(tmp_path / "table")
    assert write_table(spark.range(0), path) == {"rows": 0}
    assert write_table(spark.range(4), path, total=F.sum("id")) == {
        "rows": 4,
        "total": 6,
    }
    with pytest.raises(StorageError, match="both an input and an output"):
        write_table(spark.read.parquet(path).distinct(), path)


def test_merge_on_read_scans_only_latest_snapshot_and_later_updates(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = MergeOnReadTable(
        Location(spark, str(tmp_path)), {"id": "bigint", "n": "bigint"}, sum_by_id, 2
    )
    assert table.read().count() == 0
    for batch_id in (0, 1, 1, 2, 3, 4):
        table.add(
            batch_id, spark.range(batch_id + 1).withColumn("n", lit(1).cast("bigint"))
        )
    assert dict(table.read().collect()) == {0: 5, 1: 4, 2: 3, 3: 2, 4: 1}
    input_dirs = {tuple(file.split("/")[-3:-1]) for file in table.read().inputFiles()}
    parts = {(kind, int(part[-12:])) for kind, part in input_dirs}
    assert parts == {("snapshots", 3), ("updates", 4)}
    assert_same_rows(spark.read.parquet(table.snapshot()), table.read())


def test_materialize_writes_to_configured_checkpoint_directory(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files
    assert all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)


def test_materialize_step_deletes_intermediate_files(spark):
    source_df = materialize(spark.range(3), "numbers")
    intermediate_files = []

    def run_step():
        doubled_df = materialize(source_df.union(source_df), "doubled")
        intermediate_files.extend(doubled_df.inputFiles())
        return doubled_df

    assert materialize_step(spark, run_step, "result").count() == 2 * source_df.count()
    assert intermediate_files
    assert not any(Location(spark, file).exists() for file in intermediate_files)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(DataQualityError, match="more than 3 numbers"):
        collect_bounded(spark.range(4), 3, "numbers")


def test_findings_include_row_counts_and_descriptions(spark, data_dir):
    findings_df = transactions.data_understanding_report(spark, data_dir)
    expected = run_sql(transactions_sql.QUALITY_FINDING_SIZES, data_dir)
    assert_same_rows(findings_df.select(*expected.column_names), expected)
    for row in findings_df.collect():
        assert row.observation.startswith(
            f"{row.row_count:,} rows ({row.row_percent:.2f}%) "
        )
        assert row.interpretation and row.treatment


def test_report_writes_all_sections(spark, tmp_path, awkward_dir):
    catalog = Catalog(spark, str(tmp_path / "catalog"))
    catalog.register("lines", "1", f"{awkward_dir}/invoice_lines.parquet")
    understand_transactions(catalog, "lines", "1", str(tmp_path / "report"))
    row_counts = {
        path.name: spark.read.parquet(str(path)).count()
        for path in tmp_path.glob("report/*")
    }
    assert row_counts == {"findings": 5, "columns": 8, "coverage": 1, "profile": 8}
