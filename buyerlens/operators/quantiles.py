"""Compute exact quantiles for groups of any size.

Spark's ``percentile`` and ``median`` collect all of a group's distinct values in one task. This
module instead counts values per band (a histogram bucket). Cumulative counts identify the bands
containing the target ranks, and only those are refined: large bands are split further and small
ones are sorted. This takes two passes for up to a few hundred million values per group, and one
more beyond that.

Each band is a row with its minimum and maximum (``low``, ``high``), its row count (``rows``), the
number of smaller values (``before``) and its group's ``total``. It can be split while low < high.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    isnan,
    lit,
    log2,
    stddev_samp,
    when,
)

from buyerlens.functions.numeric import exact_mean, is_constant, null_to_zero
from buyerlens.operators.joins import Lookup, join_null_safe, estimate_size_bytes
from buyerlens.sources.scratch import materialize_with_metrics

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}

SORTABLE_ROWS = 1_000_000
_BANDS_PER_DOUBLING = 128
_SLICES_PER_BAND = 16_384
# The smallest positive double is 2**-1074, so this offset keeps every logarithm positive.
_EXPONENT_OFFSET = 1_100


def exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    max_sort_rows: int = SORTABLE_ROWS,
    copies: str | None = None,
) -> DataFrame:
    """Compute quantiles of the ``value`` column per group, with one named column per probability.

    Quantile p is interpolated linearly at position p(n - 1) of the sorted values. Nulls and NaN
    are ignored, and groups with no other values are omitted. For pre-aggregated input, ``copies``
    names the column containing each value's frequency.
    """
    value = col("value")
    weight = col(copies) if copies else lit(1)
    values = values.select(*keys, value.cast("double"), weight.alias("copies"))
    values = values.where(value.isNotNull() & ~isnan(value))
    is_splittable = col("low") < col("high")
    has_target_rank = reduce(
        or_,
        [_contains_rank(rank) for p in probabilities.values() for rank in _ranks(p)],
    )

    bands = _logarithmic_bands(values, keys).where(has_target_rank)
    while True:
        bands, metrics = materialize_with_metrics(
            bands,
            "bands",
            size=estimate_size_bytes(bands),
            widest=null_to_zero(F.max(when(is_splittable, col("rows")))),
        )
        if metrics["widest"]:
            bands_to_split = Lookup(bands, metrics["size"]).where(is_splittable)
            sub_bands = _split_bands(values, bands_to_split, keys, max_sort_rows).where(
                has_target_rank
            )
            bands = bands.where(~is_splittable).unionByName(sub_bands)
        if metrics["widest"] <= max_sort_rows:
            break
    quantiles = [
        _interpolate_quantile(p).alias(name) for name, p in probabilities.items()
    ]
    return bands.groupBy(*keys).agg(*quantiles)


def describe(values: DataFrame, keys: Sequence[str], **extra_aggs: Column) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and quartiles of ``value`` per group.

    Any ``extra_aggs`` are included as additional columns.
    """
    value = col("value")
    stddev = when(is_constant(value), 0.0).otherwise(stddev_samp(value))
    stats = values.groupBy(*keys).agg(
        count(value).alias("value_count"),
        exact_mean(value).alias("mean_value"),
        when(count(value) > 1, stddev).alias("std_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        *[agg.alias(name) for name, agg in extra_aggs.items()],
    )
    stat_columns = ["mean_value", "std_value", "min_value", *QUARTILES, "max_value"]
    joined = join_null_safe(
        stats, exact_quantiles(values, keys, QUARTILES), keys, "left"
    )
    return joined.select(*keys, "value_count", *extra_aggs, *stat_columns)


def _band_index() -> Column:
    """Return a band index that is non-decreasing in ``value`` and independent of the data range."""
    value = col("value")
    magnitude = floor((log2(F.abs(value)) + _EXPONENT_OFFSET) * _BANDS_PER_DOUBLING)
    return when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def _band_aggregates() -> list[Column]:
    return [
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("copies").alias("rows"),
    ]


def _rows_before(keys: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("rows").over(window) - col("rows")


def _logarithmic_bands(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    band_counts = values.groupBy(*keys, _band_index().alias("band")).agg(
        *_band_aggregates()
    )
    total = F.sum("rows").over(Window.partitionBy(*keys))
    return band_counts.withColumns({"before": _rows_before(keys), "total": total})


def _split_bands(
    values: DataFrame, bands: Lookup, keys: Sequence[str], max_sort_rows: int
) -> DataFrame:
    value = col("value")
    low = col("low")
    high = col("high")
    band_values = bands.join(values.withColumn("band", _band_index()), [*keys, "band"])
    equal_width_bin = floor((value - low) / (high - low) * _SLICES_PER_BAND)
    sub_band = when(col("rows") <= max_sort_rows, value).otherwise(equal_width_bin)
    sub_band_counts = (
        band_values.where(value.between(low, high))
        .groupBy(*keys, "band", "before", "total", sub_band.alias("piece"))
        .agg(*_band_aggregates())
    )
    rank_offset = col("before") + _rows_before([*keys, "before"])
    return sub_band_counts.withColumn("before", rank_offset).drop("piece")


def _position(probability: float) -> Column:
    return (col("total") - 1) * float(probability)


def _ranks(probability: float) -> tuple[Column, Column]:
    return floor(_position(probability)), ceil(_position(probability))


def _contains_rank(rank: Column) -> Column:
    return (rank >= col("before")) & (rank < col("before") + col("rows"))


def _interpolate_quantile(probability: float) -> Column:
    lower, upper = (
        F.max(when(_contains_rank(rank), col("low"))) for rank in _ranks(probability)
    )
    weight = F.max(_position(probability) % 1)
    return when(lower == upper, lower).otherwise(lower + (upper - lower) * weight)
