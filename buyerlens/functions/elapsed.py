"""Elapsed time between timezone-naive (``timestamp_ntz``) timestamps.

These functions subtract the timestamps directly. ``datediff`` counts date boundaries rather than
elapsed days, and ``timestampdiff`` depends on the session time zone and its daylight-saving gaps.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, extract, lit, trunc

SECONDS_PER_DAY = 86_400
MAX_CALENDAR_MONTHS = 12 * 10_000


def timestamp(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def epoch_seconds(moment: Column) -> Column:
    """Return the seconds since 1970-01-01 00:00, with no time zone conversion."""
    return seconds_between(timestamp(datetime(1970, 1, 1)), moment)


def days_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional days."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def whole_days_between(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods; for example, 23:00 to 01:00 the next day is 0."""
    return extract(lit("DAY"), end - start).cast("bigint")


def day_after(moment: Column) -> Column:
    """Add one day to the timestamp."""
    return moment + expr("INTERVAL 1 DAY")


def month_start(moment: Column) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return trunc(moment.cast("date"), "month")
