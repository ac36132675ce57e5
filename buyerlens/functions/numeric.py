"""Numeric expressions and aggregates with well-defined edge cases."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    lit,
    skewness,
    sqrt,
    try_divide,
    when,
)


def is_finite(value: Column) -> Column:
    """Check that the value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return value.isNotNull() & (F.abs(value.cast("double")) < math.inf)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null when ``total`` is 0."""
    return try_divide(part * 100.0, total)


def flag(condition: Column) -> Column:
    """Cast a boolean condition to a 0/1 indicator."""
    return condition.cast("int")


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0, treating a missing value as no activity."""
    return coalesce(value, lit(0))


def is_constant(value: Column) -> Column:
    """Aggregate: check that all non-null values are equal, without a variance's rounding error."""
    return F.min(value) == F.max(value)


def exact_mean(value: Column) -> Column:
    """Aggregate: compute the mean, with no rounding error when all values are equal."""
    return when(is_constant(value), F.min(value)).otherwise(avg(value))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate: compute :func:`exact_mean` with ``weight`` as the frequency weight."""
    mean = try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))
    return when(is_constant(value), F.min(value)).otherwise(mean)


def sample_skewness(value: Column) -> Column:
    """Aggregate: compute bias-corrected skewness; null if n < 3, otherwise 0 if constant."""
    n = count(value).cast("double")
    corrected = skewness(value) * try_divide(sqrt(n * (n - 1)), n - 2)
    return when(n >= 3, when(is_constant(value), 0.0).otherwise(corrected))
