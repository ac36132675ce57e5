"""Tests for the cleaning rules and the cleaning job, using hand-written invoice lines."""

import unicodedata

import pytest
from pyspark.errors import PySparkException

from buyerlens.errors import DataQualityError, SchemaError
from buyerlens.functions import lines as rules
from buyerlens.operators import audits, cleaning
from buyerlens.plans import stages
from buyerlens.schema import EXTRACT_HEADERS, LINE_COLUMNS, LINE_TYPES, PURCHASE_TYPES
from tests.support import (
    assert_same_rows,
    make_df,
    index_by_key,
    line,
    get_physical_plan,
    collect_rows,
)

MIXED_LINES = [
    *[line(description=None)] * 3,
    line(stock_code=" post "),
    line(customer_id=None, quantity=-4),
    line(invoice_no="C9", quantity=-1),
    line(invoice_no="C9", quantity=1),
    line(quantity=-5),
    line(unit_price=0.0),
    line(unit_price=-0.0),
    line(unit_price=-2.0),
]


@pytest.fixture
def outputs(tmp_path) -> list[str]:
    return [str(tmp_path / name) for name in ("paid", "returns", "zero")]


def test_stock_code_is_normalised_for_purchases_but_not_returns(spark):
    expected = {
        "POST": ("Postage", "Postage"),
        " post\t": ("Postage", "Merchandise"),
        "DOT　": ("Postage", "Merchandise"),
        "Bank Charges": ("Bank charge", "Merchandise"),
        "BANK  CHARGES": ("Merchandise", "Merchandise"),
        "D": ("Merchandise", "Discount"),
        "22POST": ("Merchandise", "Merchandise"),
        None: ("Merchandise", "Merchandise"),
    }
    lines_df = make_df(spark, [line(stock_code=code) for code in expected])
    actual_df = lines_df.select(
        "stock_code", rules.transaction_category(), rules.return_category()
    )
    assert {
        code: tuple(categories) for code, *categories in actual_df.collect()
    } == expected


def test_unicode_whitespace_around_stock_code_is_ignored(spark):
    separators = [
        c for c in map(chr, range(0x10000)) if unicodedata.category(c).startswith("Z")
    ]
    codes = [f"{space}dot{space * 2}" for space in [*separators, *"\t\n\v\f\r\x85"]]
    lines_df = make_df(spark, [line(stock_code=code) for code in [*codes, "\u200bDOT"]])
    categories = [
        row[0] for row in lines_df.select(rules.transaction_category()).collect()
    ]
    assert categories == ["Postage"] * len(codes) + ["Merchandise"]


def test_custom_charge_codes_can_start_with_digit(spark):
    category = rules.transaction_category({"9SHIP": "Freight"})
    assert (
        make_df(spark, [line(stock_code="9ship ")]).select(category).first()[0]
        == "Freight"
    )


def test_only_uppercase_c_prefix_marks_cancellation(spark):
    lines_df = make_df(
        spark, [line(invoice_no=number) for number in ("C1", "c1", " C1", "1C", None)]
    )
    assert list(index_by_key(cleaning.returns(lines_df), "invoice_no")) == ["C1"]
    assert cleaning.paid_purchases(lines_df).count() == 4


def test_job_reports_all_rows_and_rerun_overwrites_outputs(spark, outputs):
    stages.clean(spark, make_df(spark, [line(customer_id=77)]), *outputs)
    report = stages.clean(spark, make_df(spark, MIXED_LINES), *outputs, strict=False)

    category_counts = report.pop("paid_rows_by_category")
    assert {name: n for name, n in category_counts.items() if n} == {
        "Merchandise": 1,
        "Postage": 1,
    }
    assert report == {
        "source_rows": 11,
        "unidentified_rows": 1,
        "repeated_rows": 3,
        "clean_rows": 7,
        "mismatched_rows": 2,
        "paid_rows": 2,
        "return_rows": 2,
        "zero_price_rows": 1,
        "unassigned_rows": 2,
    }
    shapes = [(df.count(), df.columns) for df in map(spark.read.parquet, outputs)]
    assert shapes == [
        (2, list(PURCHASE_TYPES)),
        (2, list(LINE_COLUMNS)),
        (1, list(PURCHASE_TYPES)),
    ]


def test_strict_mode_raises_with_mismatch_count_before_writing(
    spark, outputs, tmp_path
):
    lines_df = make_df(spark, MIXED_LINES)
    with pytest.raises(DataQualityError, match="on 2 line"):
        stages.clean(spark, lines_df, *outputs)
    with pytest.raises(DataQualityError, match="on 2 line"):
        audits.find_cancellation_mismatches(lines_df, strict=True)
    assert not list(tmp_path.iterdir())


def test_schema_error_lists_all_missing_columns(spark, outputs):
    with pytest.raises(SchemaError, match="quantity, country"):
        stages.clean(
            spark, make_df(spark, [line()]).drop("country", "quantity"), *outputs
        )


def test_accepts_extract_headers_as_column_names(spark):
    lines_df = make_df(spark, [line()] * 2).toDF(*EXTRACT_HEADERS)
    assert_same_rows(cleaning.clean_lines(lines_df), [line()])


def test_ids_stored_as_doubles_must_be_whole_numbers(spark):
    column_types = LINE_TYPES | {"customer_id": "double"}
    valid_df = make_df(spark, [line(customer_id=1.0)], column_types)
    assert_same_rows(cleaning.clean_lines(valid_df), [line()])
    with pytest.raises(PySparkException, match="customer_id is not a bigint: 1.5"):
        cleaning.clean_lines(
            make_df(spark, [line(customer_id=1.5)], column_types)
        ).collect()


def test_large_duplicate_group_is_fully_listed_across_chunks(spark):
    lines_df = make_df(
        spark, [line()] * 25 + [line(country=None)] * 7 + [line(quantity=9)]
    )
    counts = [
        row["repeat_count"]
        for row in collect_rows(audits.find_duplicate_lines(lines_df, chunk_size=7))
    ]
    assert sorted(counts) == [7] * 7 + [25] * 25


def test_filters_are_pushed_down_to_scan(spark, sample_dir):
    lines_df = spark.read.parquet(f"{sample_dir}/invoice_lines.parquet")
    assert "StringStartsWith(invoice_no,C)" in get_physical_plan(
        cleaning.returns(lines_df)
    )
    assert "EqualTo(stock_code,PADS)" in get_physical_plan(
        audits.filter_paid_by_stock_code(lines_df, "PADS")
    )
