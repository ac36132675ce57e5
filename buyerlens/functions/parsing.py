"""Strict parsers for the string columns of raw extracts.

Each parser ignores surrounding spaces and returns null for text that matches none of its formats.
Spark's built-in casts are too lenient for this: they accept ``NaN``, ``1d`` and partial dates.
"""

import math
import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    expr,
    get,
    lit,
    make_dt_interval,
    regexp_replace,
    rint,
    substring_index,
    trim,
    try_to_timestamp,
    unix_micros,
    when,
)

from buyerlens.functions.elapsed import SECONDS_PER_DAY, timestamp

_NUMBER_PATTERN = r"\A *[+-]?(?=\.?[0-9])[0-9]*+(?:\.[0-9]*+)?(?:[eE][+-]?[0-9]++)? *\z"
_PLAIN_INTEGER_PATTERN = r"\A *[+-]?[0-9]++(?:\.0*+)? *\z"
_EXPONENT_AND_PUNCTUATION_PATTERN = r"[eE].*|[^0-9]"

_ISO_TIME_PATTERN = (
    r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9] *\z"
)
# Capture groups: month, day, year, and hour with minute.
_MONTH_FIRST_TIME_PATTERN = (
    r"\A *([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) ([0-9]{1,2}:[0-9]{2}) *\z"
)
# Format tokens that translate directly to a regex: a numeric field, quoted word or separator.
_SIMPLE_FORMAT_TOKEN_PATTERN = re.compile(
    r"(?!MMM)(?P<field>[yMdHms])\1*|'(?P<word>[A-Za-z]+)'(?!')|[-/.:, ]"
)

_UNIX_EPOCH = datetime(1970, 1, 1)
# Day 0 of Excel serial dates.
_SERIAL_EPOCH = datetime(1899, 12, 30)
_SERIAL_SECONDS_RANGE = tuple(
    (limit.replace(microsecond=0) - _SERIAL_EPOCH).total_seconds()
    for limit in (datetime.min, datetime.max)
)


def parse_number(text: Column) -> Column:
    """Parse a finite double from ASCII digits with an optional sign, decimal point and exponent."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < math.inf), number)


def parse_whole_number(text: Column) -> Column:
    """Parse a 64-bit integer from any numeric notation: ``12``, ``12.0`` or ``1.2e1``."""
    return when(
        text.rlike(_PLAIN_INTEGER_PATTERN),
        substring_index(text, ".", 1).try_cast("bigint"),
    ).when(text.rlike(_NUMBER_PATTERN), _parse_if_integral(text))


def parse_time(
    text: Column, serials_allowed: Column, declared: Sequence[str] = ()
) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, ``M/d/yyyy H:mm`` or a serial date as ``timestamp_ntz``.

    ``declared`` lists additional formats as Spark datetime patterns without a time zone. They take
    precedence, so a source's ``d/M/yyyy H:mm`` is never parsed month first. Fields missing from a
    format default to 0.
    """
    reordered = regexp_replace(text, _MONTH_FIRST_TIME_PATTERN, "$3-$1-$2 $4:00")
    fallback = (
        when(text.rlike(_ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))
        .when(
            text.rlike(_MONTH_FIRST_TIME_PATTERN), reordered.try_cast("timestamp_ntz")
        )
        .when(
            serials_allowed & text.rlike(_NUMBER_PATTERN),
            _serial_to_timestamp(text.try_cast("double")),
        )
    )
    # A failed parse throws an exception inside Spark, which costs far more than a regex pre-check.
    attempts = [
        when(text.rlike(_format_to_regex(fmt)), _in_form(text, fmt)) for fmt in declared
    ]
    return coalesce(*attempts, fallback)


def _format_to_regex(fmt: str) -> str:
    """Build a regex that matches any text in the format, up to its first unsupported token."""
    regex, pos = r"\A *", 0
    while token := _SIMPLE_FORMAT_TOKEN_PATTERN.match(fmt, pos):
        pos, width = token.end(), len(token[0])
        if token["field"]:
            regex += "[0-9]{2}" if width == 2 else f"[+-]?[0-9]{{{width},19}}"
        else:
            regex += (
                r"\S" * len(token["word"]) if token["word"] else re.escape(token[0])
            )
    return regex + r" *\z" if pos == len(fmt) else regex


def _in_form(text: Column, fmt: str) -> Column:
    """Parse the text with a datetime pattern.

    Spark's try-parse only supports zoned timestamps, so the text is parsed as UTC, which has no
    daylight saving gaps.
    """
    instant = try_to_timestamp(concat(trim(text), lit(" Z")), lit(f"{fmt} X"))
    parsed_ntz = timestamp(_UNIX_EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(
        instant
    )
    # Using ``when`` would re-parse the text for each reference to ``parsed_ntz`` and generate a
    # method too large for the JVM to compile.
    bounds = timestamp(datetime.min), timestamp(datetime.max)
    return get(F.filter(array(parsed_ntz), lambda ts: ts.between(*bounds)), 0)


def _parse_if_integral(number: Column) -> Column:
    """Parse a bigint if rounding preserves all significant digits, which a double cannot verify."""
    digits = btrim(
        regexp_replace(number, _EXPONENT_AND_PUNCTUATION_PATTERN, ""), lit("0")
    )
    rounded = number.try_cast("decimal(19, 0)")
    # Check the range first: the decimal cast would hang or crash on exponents such as 2147483647.
    in_range = F.abs(number.try_cast("double")).between(1.0, 1e19)
    is_lossless = btrim(rounded.cast("string"), lit("-0")) == digits
    return when(digits == "", 0).when(
        in_range & is_lossless, rounded.try_cast("bigint")
    )


def _serial_to_timestamp(days: Column) -> Column:
    seconds = rint(days * SECONDS_PER_DAY)
    offset = make_dt_interval(secs=seconds.cast("bigint").cast("decimal(18, 6)"))
    return when(
        seconds.between(*_SERIAL_SECONDS_RANGE), timestamp(_SERIAL_EPOCH) + offset
    )
