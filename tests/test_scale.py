"""Scalability tests: balanced partitions, JIT-compilable generated code and fault tolerance."""

import re
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id

from buyerlens.clustering.kmeans import fit_kmeans
from buyerlens.clustering.points import PointSet
from buyerlens.model import SegmentModel, TrainingSettings
from buyerlens.operators import (
    accounts,
    audits,
    behaviour,
    cleaning,
    features,
    findings,
    ingestion,
    profiling,
    requests,
    scoring,
)
from buyerlens.operators.accounts import Accounts, distinct_routes, apply_per_customer
from buyerlens.operators.preprocessing import build_clustering_matrix
from buyerlens.plans import stages
from buyerlens.queries import customers_sql
from buyerlens.schema import LINE_TYPES
from buyerlens.sources.extracts import land
from buyerlens.sources.folder import DataFolder
from buyerlens.sources.packages import load_registered_model
from tests.awkward_data import make_arrow_table
from tests.support import (
    assert_same_rows,
    with_read_counter,
    make_df,
    line,
    get_physical_plan,
    run_sql,
    session_settings,
)

# The JVM interprets larger methods instead of JIT-compiling them, which is many times slower.
JIT_METHOD_SIZE_LIMIT = 8_000
HOT_KEY_ROWS = 3_000


@pytest.fixture
def fixed_plans(spark):
    """Disable AQE so small shuffles, like large ones, are not coalesced into one partition."""
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


@pytest.fixture(scope="module")
def lopsided() -> list[dict]:
    """Return skewed rows in equal thirds: duplicates, a hot key with few timestamps, regular keys."""
    noon = datetime(2024, 5, 31, 12)
    times = [
        noon + timedelta(minutes=minutes) for minutes in (0, 0, 0, 1, 59, 60, 1_000)
    ]
    return [
        *[line(customer_id=1)] * HOT_KEY_ROWS,
        *[
            line(customer_id=2, invoice_no=str(n), invoice_date=times[n % 7])
            for n in range(HOT_KEY_ROWS)
        ],
        *[
            line(customer_id=3 + n % 500, stock_code=str(n))
            for n in range(HOT_KEY_ROWS)
        ],
    ]


@pytest.fixture(scope="module")
def lines(spark, lopsided) -> DataFrame:
    return make_df(spark, lopsided)


def get_max_partition_share(df: DataFrame) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_max_method_size(df: DataFrame, capsys) -> int:
    df.explain("codegen")
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
    )


def test_only_hot_keys_are_classified_as_large_accounts(lines):
    assert sorted(
        row.customer_id for row in Accounts.of(lines).large.rows.collect()
    ) == [1, 2]
    assert Accounts.of(lines.where("customer_id > 2")).large.rows.isEmpty()


def test_large_account_count_is_not_capped(spark, monkeypatch):
    monkeypatch.setattr(accounts, "_ALWAYS_LARGE", 1)
    lines_df = spark.range(30_000).select((col("id") % 15_000).alias("customer_id"))
    assert Accounts.of(lines_df).large.rows.count() == 15_000


@pytest.mark.usefixtures("fixed_plans")
def test_deduplication_shuffle_is_balanced_and_reused_for_totals(lines):
    with distinct_routes(lines, Accounts.of(lines)) as (regular_df, skewed_df):
        assert_same_rows(regular_df.union(skewed_df), lines.distinct())
        assert get_max_partition_share(skewed_df) < 1.25 / 8
        plan = get_physical_plan(
            features.customer_totals(features.activity_from_clean_lines(regular_df))
        )
        assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]


def test_cleaning_scans_input_once_after_counting(spark, lines, lopsided, tmp_path):
    source_df, rows_read = with_read_counter(lines)
    outputs = [str(tmp_path / name) for name in ("paid", "returns", "zero")]
    report = stages.clean(
        spark, source_df, *outputs, totals_output=str(tmp_path / "totals")
    )
    assert (report["source_rows"], report["repeated_rows"]) == (
        len(lopsided),
        HOT_KEY_ROWS - 1,
    )
    assert rows_read.value == 2 * len(lopsided)


def test_profile_alerts_overview_and_coverage_share_one_scan(spark, awkward_dir):
    lines_df = DataFolder(spark, awkward_dir).invoice_lines()
    source_df, rows_read = with_read_counter(lines_df)
    counts = profiling.ValueCounts(source_df, ["quantity"])
    assert_same_rows(counts.overview(), profiling.overview(lines_df))
    assert_same_rows(findings.coverage_of(counts), findings.coverage(lines_df))
    assert counts.profile().collect()
    assert counts.alerts().collect()
    assert rows_read.value == lines_df.count()


@pytest.mark.usefixtures("fixed_plans")
def test_hot_keys_span_partitions_and_regular_keys_are_colocated(lines):
    clean_df = apply_per_customer(lines, cleaning.clean_lines)
    assert_same_rows(clean_df, lines.distinct())
    assert get_max_partition_share(clean_df) < 1.25 / 8

    partitioned_pdf = (
        clean_df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    )
    partitions_per_customer = partitioned_pdf.groupby("customer_id").task.nunique()
    assert partitions_per_customer.pop(2) == 8
    assert set(partitions_per_customer) == {1}


@pytest.mark.usefixtures("fixed_plans")
def test_purchase_gaps_are_balanced_for_hot_key_with_tied_timestamps(spark):
    invoice_numbers = explode(sequence(lit(1), lit(60_000)))
    orders_df = make_df(spark, [line()]).withColumn("invoice_no", invoice_numbers)
    assert get_max_partition_share(behaviour.purchase_gaps(orders_df)) < 1.25 / 8


@pytest.mark.usefixtures("fixed_plans")
def test_duplicate_audit_spreads_identical_rows_across_partitions(lines):
    duplicates_df = audits.find_duplicate_lines(lines, chunk_size=10)
    assert duplicates_df.count() == HOT_KEY_ROWS
    assert get_max_partition_share(duplicates_df) < 2.5 / min(
        duplicates_df.rdd.getNumPartitions(), 8
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            features.features_from_lines,
            customers_sql.BUILD_CUSTOMER_FEATURES,
            id="all",
        ),
        pytest.param(
            behaviour.monthly_snapshots,
            customers_sql.MONTHLY_RFM_SNAPSHOTS,
            id="months",
        ),
        pytest.param(
            behaviour.purchase_gaps, customers_sql.INVOICE_PURCHASE_GAPS, id="gaps"
        ),
    ],
)
def test_results_match_sql_for_hot_and_regular_keys(
    lines, lopsided, tmp_path, job, statement
):
    expected = run_sql(
        statement, tmp_path, invoice_lines=make_arrow_table(lopsided, LINE_TYPES)
    )
    assert_same_rows(job(lines), expected)


@pytest.mark.usefixtures("fixed_plans")
def test_generated_methods_stay_below_jit_size_limit(spark, awkward_dir, capsys):
    data = DataFolder(spark, awkward_dir)
    model = load_registered_model(data.model_packages(), "3")
    large_model = SegmentModel(
        model.scaler, np.arange(160.0).reshape(20, 8).tolist(), ("any",) * 20
    )
    dataframes = {
        "typing": ingestion.cast_raw_columns(land(data.extract_files())),
        "declared": ingestion.cast_raw_columns(
            land(data.extract_files()), ["y-M-d", "d.M.y", "y/M/d"]
        ),
        "totals": features.totals_from_lines(data.invoice_lines()),
        "scoring": scoring.with_segment(data.customer_profiles(), large_model),
        "requests": requests.score_latest(data.scoring_requests(), model),
    }
    method_sizes = {
        name: get_max_method_size(df, capsys) for name, df in dataframes.items()
    }
    assert max(method_sizes.values()) < JIT_METHOD_SIZE_LIMIT, method_sizes


def test_kmeans_fit_is_unaffected_by_cache_eviction(spark, awkward_dir):
    class CacheClearingPointSet(PointSet):
        def total(self, summand):
            spark.catalog.clearCache()
            return super().total(summand)

    matrix_df = build_clustering_matrix(
        DataFolder(spark, awkward_dir).customer_profiles()
    )
    fits = []
    for point_set_class in (PointSet, CacheClearingPointSet):
        with point_set_class(matrix_df, cell_count=12, tasks=3) as points:
            fits += fit_kmeans(points, [TrainingSettings(4, starts=2)])
    assert fits[0].iterations > 1
    assert fits[1].centroids == pytest.approx(fits[0].centroids)


def test_cleaning_does_not_double_count_on_task_retry(spark, awkward_dir, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    def run_cleaning(df: DataFrame, name: str) -> dict:
        outputs = [
            str(tmp_path / name / dataset) for dataset in ("paid", "returns", "zero")
        ]
        return stages.clean(spark, df, *outputs, strict=False)

    lines_df = DataFolder(spark, awkward_dir).invoice_lines()
    assert run_cleaning(
        lines_df.mapInArrow(fail_first_attempt, lines_df.schema), "shaky"
    ) == run_cleaning(lines_df, "sound")
    assert_same_rows(
        *(spark.read.parquet(str(path)) for path in tmp_path.glob("*/paid"))
    )
