"""Tests that partitions for full-row grouping stay bounded in size as the input grows."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from buyerlens.operators import accounts
from buyerlens.queries import (
    cleaning,
    cleaning_sql,
    scoring,
    scoring_sql,
    transactions,
    transactions_sql,
)
from buyerlens.schema import LINE_TYPES
from buyerlens.sources.folder import DataFolder
from tests.awkward_data import make_arrow_table
from tests.support import (
    assert_same_rows,
    line,
    get_physical_plan,
    run_sql,
    written_plans,
)

LINES_PER_TASK = 100
BASELINE_COUNT = 2_000


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(accounts, "_LINES_PER_TASK", LINES_PER_TASK)


@pytest.fixture
def folder(tmp_path) -> str:
    """Write invoice lines with regular, hot and null customer keys, all with duplicates."""
    rows = [
        line(customer_id=2 + n % 500, stock_code=str(n % 1_500))
        for n in range(BASELINE_COUNT)
    ]
    for customer_id in (1, None):
        rows += [line(customer_id=customer_id, invoice_no=str(n)) for n in range(600)]
        rows += [line(customer_id=customer_id, description=None)] * 300
    pq.write_table(
        make_arrow_table(rows, LINE_TYPES), tmp_path / "invoice_lines.parquet"
    )
    return str(tmp_path)


def assert_matches_sql_with_small_tasks(
    spark, folder: str, query, statement: str
) -> None:
    with written_plans() as plans:
        result_df = query(spark, folder)
    plan = "".join([*plans, get_physical_plan(result_df)])
    partition_counts = re.findall(
        r"hashpartitioning\(customer_id#\w+, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert max(map(int, partition_counts), default=0) >= BASELINE_COUNT / LINES_PER_TASK
    assert_same_rows(result_df, run_sql(statement, folder))


def test_distinct_rows_per_partition_are_bounded_for_hot_and_regular_keys(
    spark, folder
):
    lines_df = DataFolder(spark, folder).invoice_lines()
    partitioned_df = accounts.apply_per_customer(lines_df, lambda df: df)
    tagged_df = partitioned_df.withColumn("task", spark_partition_id())
    distinct_counts = (
        tagged_df.toArrow().to_pandas().drop_duplicates().groupby("task").size()
    )
    assert distinct_counts.max() <= 2 * LINES_PER_TASK


def test_missing_value_summary_uses_small_partitions(spark, folder):
    query = transactions.missing_value_summary
    statement = transactions_sql.MISSING_VALUE_SUMMARY
    assert_matches_sql_with_small_tasks(spark, folder, query, statement)


def test_cleaning_reconciliation_uses_small_partitions(spark, folder):
    query = cleaning.cleaning_reconciliation
    statement = cleaning_sql.CLEANING_RECONCILIATION
    assert_matches_sql_with_small_tasks(spark, folder, query, statement)


def test_duplicate_line_audit_uses_small_partitions(spark, folder):
    query = cleaning.duplicate_line_audit
    statement = cleaning_sql.DUPLICATE_LINE_AUDIT
    assert_matches_sql_with_small_tasks(spark, folder, query, statement)


def test_rescore_after_delivery_uses_small_partitions(spark, folder, awkward_dir):
    new_rows = [line(customer_id=n, stock_code=str(n - 2)) for n in range(1, 600, 7)]
    pq.write_table(
        make_arrow_table(new_rows, LINE_TYPES), f"{folder}/invoice_lines_next.parquet"
    )
    models = pq.read_table(f"{awkward_dir}/model_packages.parquet")
    pq.write_table(models, f"{folder}/model_packages.parquet")
    query = scoring.rescore_after_delivery
    statement = scoring_sql.RESCORE_AFTER_DELIVERY
    assert_matches_sql_with_small_tasks(spark, folder, query, statement)


def test_deduplicated_lines_cached_for_totals_use_small_partitions(spark, folder):
    lines_df = DataFolder(spark, folder).invoice_lines()
    with accounts.distinct_routes(lines_df, accounts.Accounts.of(lines_df)) as (
        regular_df,
        skewed_df,
    ):
        partition_sizes = regular_df.groupBy(spark_partition_id()).count().collect()
        assert max(row["count"] for row in partition_sizes) <= LINES_PER_TASK
        assert_same_rows(
            regular_df.union(skewed_df),
            lines_df.dropna(subset="customer_id").distinct(),
        )
