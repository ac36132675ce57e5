"""Strict parsing of extract cells into numbers and timestamps."""

import random
from datetime import datetime
from fractions import Fraction

from pyspark.sql.functions import array, col, lit, raise_error

from buyerlens.functions import parsing
from buyerlens.functions.parsing import parse_number, parse_time, parse_whole_number
from buyerlens.sources.tables import create_small_table
from tests.support import collect_rows

INVALID_NUMBERS = [
    " ",
    ".",
    "-",
    "e5",
    "1e",
    "1,5",
    "1 2",
    "0x10",
    "1d",
    "1_0",
    "NaN",
    "inf",
    "１２",
]
INVALID_NUMBERS += ["\t1", "1\n", "9 pcs", "1e999", "--1", None]


def run_parser(spark, parser, inputs) -> dict:
    input_df = create_small_table(
        spark, [(text,) for text in inputs], {"text": "string"}
    ).repartition(2)
    parsed_df = input_df.withColumn("value", parser(col("text")))
    return {row["text"]: row["value"] for row in collect_rows(parsed_df)}


def test_parse_number(spark):
    expected = {
        "2.55": 2.55,
        " -3 ": -3.0,
        "+.5": 0.5,
        "7.": 7.0,
        "1E-3": 0.001,
        "1e-999": 0.0,
    }
    expected |= dict.fromkeys(INVALID_NUMBERS)
    assert run_parser(spark, parse_number, expected) == expected


def test_integer_parsing_preserves_precision(spark):
    expected = {
        " 12 ": 12,
        "+012.00": 12,
        "-12.": -12,
        "1.2e1": 12,
        "1200E-2": 12,
        ".0": 0,
        "-0e99999999999999999999": 0,
        "0.0000000000000000000000000000000000000005e40": 5,
        "9223372036854775807.0": 2**63 - 1,
        "-9.223372036854775808e18": -(2**63),
        "9007199254740993": 2**53 + 1,
    }
    too_large_or_fractional = [
        "9223372036854775808",
        "1e19",
        "12.5",
        "1e-400",
        f"1.{'0' * 50}1",
    ]
    too_large_or_fractional += ["1e999999999", "1e-999999999", "1e2147483647", "0.95e1"]
    expected |= dict.fromkeys(INVALID_NUMBERS + too_large_or_fractional)
    assert run_parser(spark, parse_whole_number, expected) == expected


def test_integer_parsing_matches_exact_arithmetic(spark):
    rng = random.Random(0)

    def random_digits() -> str:
        return "".join(rng.choices("0000159", k=rng.choice([1, 1, 2, 4, 19, 45])))

    def parse_exact(text: str) -> int | None:
        number = Fraction(text)
        return (
            int(number)
            if number.denominator == 1 and -(2**63) <= number < 2**63
            else None
        )

    inputs = [
        f"{rng.choice('+- ')}{random_digits()}.{random_digits()}e{rng.randint(-25, 25)}"
        for _ in range(3_000)
    ]
    assert run_parser(spark, parse_whole_number, inputs) == {
        text: parse_exact(text) for text in inputs
    }


def test_parse_timestamp_strings(spark):
    expected = {
        " 2024-02-29 23:59:59 ": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "3/1/2024 8:05": datetime(2024, 3, 1, 8, 5),
        "12/31/2024 00:00": datetime(2024, 12, 31),
    }
    out_of_range = ["2023-02-29 10:00:00", "2024-01-01 24:00:00", "2024-01-01 23:59:60"]
    out_of_range += [
        "0000-01-01 00:00:00",
        "13/1/2024 8:05",
        "2/30/2024 8:05",
        "1/1/2024 8:60",
    ]
    unsupported_formats = [
        "2024-01-01",
        "2024-1-1 10:00:00",
        "2024-01-01T10:00:00",
        "1/1/24 8:05",
        "45000",
    ]
    expected |= dict.fromkeys(out_of_range + unsupported_formats)
    assert (
        run_parser(spark, lambda text: parse_time(text, lit(False)), expected)
        == expected
    )


def test_format_prefilter_skips_non_matching_strings(spark, monkeypatch):
    monkeypatch.setattr(parsing, "_in_form", lambda text, fmt: raise_error(text))
    formats = ["yyyy-MM-dd", "yyyy-MM-dd'T'HH:mm:ss", "yyyy/MM/dd HH:mm"]
    inputs = ["3/1/2024 8:05", "03/01/2024 08:05", "2024-03-01 08:05:00"]
    actual = run_parser(
        spark, lambda text: parse_time(text, lit(False), formats), inputs
    )
    assert actual == dict.fromkeys(inputs, datetime(2024, 3, 1, 8, 5))


def test_format_prefilter_never_rejects_parseable_strings(spark):
    examples = {
        "yyyy-MM-dd": " 2024-03-01 ",
        "yyyy-MM-dd'T'HH:mm:ss": "2024-03-01t08:05:09",
        "d.M.yy H:m": "01.3.24 8:05",
        "yyyyMMddHHmm": "202403010805",
        "d MMM yyyy": "1 mar 2024",
        "MMMM d, y": "March 1, 2024",
        "yyyy/MM/dd[ HH:mm]": "2024/03/01",
        "yyyy-MM-dd HH:mm:ss.SSS": "2024-03-01 08:05:09.5",
        "d/M/y h 'o''clock' a": "1/3/2024 8 o'clock PM",
    }
    inputs = [*examples.values(), "+02024-03-01", "0000-03-01", "2024-02-30", "", None]

    def parse_with_and_without_prefilter(text):
        prefiltered = [parse_time(text, lit(False), [fmt]) for fmt in examples]
        return array(
            array(prefiltered), array([parsing._in_form(text, fmt) for fmt in examples])
        )

    actual = run_parser(spark, parse_with_and_without_prefilter, inputs)
    assert all(prefiltered == unfiltered for prefiltered, unfiltered in actual.values())
    assert all(actual[text][0][i].day == 1 for i, text in enumerate(examples.values()))
    assert not any(actual["0000-03-01"][0])


def test_excel_serial_dates_round_to_nearest_second(spark):
    expected = {
        "45296.46736111111": datetime(2024, 1, 5, 11, 13),
        "45296.9999999": datetime(2024, 1, 6),
        "0": datetime(1899, 12, 30),
        "1e30": None,
        "-1e7": None,
        "soon": None,
    }
    assert (
        run_parser(spark, lambda text: parse_time(text, lit(True)), expected)
        == expected
    )
