"""Query tests on small inputs with hand-calculated expected results."""

import math
from datetime import date, datetime

import pytest

from buyerlens.errors import DataQualityError
from buyerlens.model import FeatureSpec, Scaler, SegmentModel
from buyerlens.operators.profiling import ValueCounts
from buyerlens.plans.runs import fingerprint
from buyerlens.queries import scoring
from buyerlens.sources import packages
from buyerlens.sources.tables import create_small_table
from tests.support import make_df, line

# Assigns customers with monetary_value above 50 to the "large" segment.
SPEND_ONLY_MODEL = SegmentModel(
    Scaler(FeatureSpec(logged=(), features=("monetary_value",)), (0.0,), (1.0,)),
    ((0.0,), (100.0,)),
    ("small", "large"),
)
JUNE = datetime(2024, 6, 2)
LINES = [
    *[line(customer_id=1)] * 2,
    line(customer_id=1, invoice_date=JUNE),
    line(customer_id=2, unit_price=20.0),
    line(customer_id=2, invoice_no="C1", quantity=-1, invoice_date=JUNE),
    line(customer_id=3, unit_price=10.0),
    line(customer_id=3, unit_price=30.0, invoice_date=None),
    line(customer_id=3, stock_code="POST", invoice_date=JUNE),
]


@pytest.fixture
def folder_of(spark, tmp_path):
    def write_tables(lines: list[dict], delivery: list[dict]) -> str:
        packages.register_model(spark, SPEND_ONLY_MODEL, str(tmp_path), "model", "3")
        tables = {
            "model_packages": packages.read_registry(spark, str(tmp_path / "model")),
            "invoice_lines": make_df(spark, lines),
            "invoice_lines_next": make_df(spark, delivery),
        }
        for name, df in tables.items():
            df.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables


def test_segment_monthly_value(spark, folder_of):
    assert sorted(
        scoring.segment_monthly_value(spark, folder_of(LINES, [])).collect()
    ) == [
        (date(2024, 5, 1), 0, "small", 2, 2, 45.0, 0.0),
        (date(2024, 5, 1), 1, "large", 1, 1, 20.0, 0.0),
        (date(2024, 6, 1), 0, "small", 1, 1, 5.0, 2.5),
    ]


def test_rescore_after_delivery(spark, folder_of):
    delivery = [line(customer_id=1, unit_price=21.0), LINES[3], line(customer_id=4)]
    assert sorted(
        scoring.rescore_after_delivery(spark, folder_of(LINES, delivery)).collect()
    ) == [
        (1, 0, "small", 1, "large", "moved"),
        (2, 0, "small", 0, "small", "stayed"),
        (3, 1, "large", 1, "large", "stayed"),
        (4, None, None, 0, "small", "new"),
    ]


@pytest.mark.parametrize(
    "query",
    [
        scoring.score_transactions,
        scoring.segment_monthly_value,
        scoring.rescore_after_delivery,
    ],
)
def test_scoring_queries_reject_infinite_price(spark, folder_of, query):
    with pytest.raises(
        DataQualityError, match="monetary_value is missing or not finite in 1 row"
    ):
        query(spark, folder_of([*LINES, line(unit_price=math.inf)], []))


def test_column_alerts(spark):
    rows = [(1, "a", "x", 0), (2, "b", "x", 0), (3, "c", None, 0), (4, "c", "x", 8)]
    df = create_small_table(
        spark, rows, {"id": "int", "text": "string", "same": "string", "n": "int"}
    )
    alerts = ValueCounts(df, ["n"]).alerts(max_categories=2, max_skewness=1.5)
    assert sorted(alerts.collect()) == [
        ("id", "unique", 4.0),
        ("n", "skewed", 2.0),
        ("n", "zeros", 75.0),
        ("same", "constant", 1.0),
        ("same", "missing", 25.0),
        ("text", "high_cardinality", 3.0),
    ]


def test_fingerprint_distinguishes_duplicates_and_null_positions_but_ignores_row_order(
    spark,
):
    a, b = (1, 2), (3, 4)
    datasets = [[a, b], [b, a], [a, a], [b, b], [(1, None)], [(None, 1)]]
    fingerprints = [
        fingerprint(create_small_table(spark, rows, {"a": "int", "b": "int"}))
        for rows in datasets
    ]
    assert fingerprints[0] == fingerprints[1]
    assert len(set(fingerprints)) == 5
