"""Tests for customer features and the feature job, using handcrafted invoice lines."""

from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from buyerlens.errors import DataQualityError
from buyerlens.operators.cleaning import clean_lines, paid_purchases, returns
from buyerlens.operators.features import (
    activity_from_clean_lines,
    features_from_lines,
    require_complete_features,
    totals_from_lines,
)
from buyerlens.plans import stages
from buyerlens.schema import FEATURE_TYPES
from tests.awkward_data import make_edge_case_profiles, make_special_case_customers
from tests.support import (
    assert_same_rows,
    make_df,
    index_by_key,
    line,
    get_physical_plan,
)


def test_single_customer_features_match_manual_calculation(spark):
    first_purchase = datetime(2024, 1, 1, 23)
    last_purchase = datetime(2024, 1, 2, 1)
    lines = [
        *[line(invoice_no="1", invoice_date=first_purchase)] * 2,
        line(invoice_no="2", invoice_date=last_purchase, stock_code="7", quantity=6),
        line(
            invoice_no="2",
            invoice_date=last_purchase,
            stock_code="POST",
            quantity=1,
            unit_price=9.0,
        ),
        line(invoice_no="3", invoice_date=datetime(2024, 6, 1), stock_code="M"),
        line(invoice_no="4", unit_price=0.0),
        line(invoice_no="C5", quantity=-12),
        line(invoice_no="C6", quantity=-1, stock_code="D"),
    ]
    expected = {
        "customer_id": 1,
        "last_purchase_date": last_purchase,
        "recency": 1,
        "frequency": 2,
        "monetary_value": 20.0,
        "average_order_value": 10.0,
        "unique_products": 2,
        "first_purchase_date": first_purchase,
        "customer_tenure_days": 0,
        "total_quantity": 8,
        "average_quantity_per_order": 4.0,
        "average_days_between_purchases": 1 / 12,
        "repeat_customer": 1,
        "postage_spend": 9.0,
        "postage_invoices": 1,
        "paid_invoices": 3,
        "postage_invoice_share": 1 / 3,
        "has_postage": 1,
        "return_invoices": 2,
        "return_value": 32.5,
        "merchandise_return_value": 30.0,
        "observed_merchandise_return_value_rate": 1.5,
        "has_merchandise_return": 1,
    }
    features_df = features_from_lines(make_df(spark, lines))
    assert features_df.dtypes == list(FEATURE_TYPES.items())
    assert_same_rows(features_df, [expected])


def test_empty_input_returns_no_customers(spark):
    assert features_from_lines(make_df(spark, [])).count() == 0


def test_job_uses_as_of_for_recency_and_reports_excluded_customers(spark, tmp_path):
    lines_df = make_df(spark, make_special_case_customers())
    output_path = str(tmp_path / "features")
    as_of = datetime(2024, 5, 11, 9, 59)
    report = stages.build_features(
        spark, paid_purchases(lines_df), returns(lines_df), output_path, as_of
    )
    # Two customers paid only postage, and one has only returns.
    excluded_counts = {"no_merchandise": 3, "no_date": 1, "no_invoice_number": 1}
    assert report == {"customers": 5, "left_out": excluded_counts}
    total_customers = (
        activity_from_clean_lines(clean_lines(lines_df))
        .select("customer_id")
        .distinct()
        .count()
    )
    assert report["customers"] + sum(excluded_counts.values()) == total_customers
    assert (
        index_by_key(spark.read.parquet(output_path), "customer_id")[110]["recency"]
        == 9
    )


def test_validation_reports_every_failed_check(spark):
    profiles_df = make_df(spark, make_edge_case_profiles(4) * 2, FEATURE_TYPES)
    invalid_df = profiles_df.withColumns(
        {"recency": lit(None), "postage_invoice_share": lit(1.5)}
    )
    message = "recency is null in 8.*0 to 1.*repeated or null in 4"
    with pytest.raises(DataQualityError, match=message):
        require_complete_features(invalid_df)


def test_totals_use_one_shuffle_and_no_join_for_typical_customers(spark):
    plan = get_physical_plan(
        totals_from_lines(make_df(spark, make_special_case_customers()))
    )
    assert (plan.count("Scan"), plan.count("Exchange"), plan.count("Join")) == (1, 1, 0)
