"""Profile a table's columns: types, completeness, cardinality and distribution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    try_divide,
    when,
)

from buyerlens.functions.elapsed import epoch_seconds
from buyerlens.functions.numeric import is_finite, null_to_zero, percent, weighted_mean
from buyerlens.operators.quantiles import QUARTILES, exact_quantiles
from buyerlens.operators.shapes import labelled_aggregates, unpivot_values, rank_top_n
from buyerlens.sources.scratch import materialize, materialize_with_metrics
from buyerlens.sources.tables import materialize_for_broadcast, create_small_table

COLUMN = "column_name"


def overview(frame: DataFrame) -> DataFrame:
    """Return each column's position, data type, and non-null and null counts."""
    rows = {
        name: {
            "column_no": lit(position),
            "data_type": lit(dtype),
            "row_count": F.count("*"),
            "filled_count": F.count(name),
            "missing_count": F.count("*") - F.count(name),
            "missing_percent": percent(F.count("*") - F.count(name), F.count("*")),
        }
        for position, (name, dtype) in enumerate(frame.dtypes)
    }
    return labelled_aggregates(frame, COLUMN, rows)


def missing_values(frame: DataFrame) -> DataFrame:
    """Return the number and percentage of nulls in each column."""
    return overview(frame).select(COLUMN, "missing_count", "missing_percent")


class ValueCounts:
    """Value frequencies for every column, computed in one pass and reused for all statistics.

    Only ``measures`` retain their values. Strings are grouped by length, and every other column is
    aggregated to a single row.
    """

    def __init__(self, frame: DataFrame, measures: Sequence[str]) -> None:
        counts, metrics = materialize_with_metrics(
            _value_counts(frame, measures),
            "value-counts",
            cells=null_to_zero(F.sum("copies")),
        )
        self.rows = lit(metrics["cells"] // len(frame.columns)).cast("bigint")
        self._counts = counts.where(isnotnull(COLUMN))
        self._measures = measures
        column_metadata = create_small_table(
            frame.sparkSession,
            [
                (name, position, dtype)
                for position, (name, dtype) in enumerate(frame.dtypes)
            ],
            {COLUMN: "string", "column_no": "int", "data_type": "string"},
        )
        stats = column_metadata.join(
            _compute_column_stats(self._counts), COLUMN, "left"
        )
        count_columns = [
            "filled_count",
            "distinct_count",
            "zero_count",
            "negative_count",
        ]
        self.figures = materialize(
            stats.fillna(0, count_columns).coalesce(1), "figures"
        )

    def overview(self) -> DataFrame:
        """Return the table's :func:`overview` from the precomputed statistics."""
        missing_count = self.rows - col("filled_count")
        return self.figures.select(
            *[
                COLUMN,
                "column_no",
                "data_type",
                self.rows.alias("row_count"),
                "filled_count",
            ],
            missing_count.alias("missing_count"),
            percent(missing_count, self.rows).alias("missing_percent"),
        )

    def profile(self) -> DataFrame:
        """Return exact cardinality per column, plus measure statistics and string lengths."""
        quartiles = exact_quantiles(self._counts, [COLUMN], QUARTILES, copies="copies")
        is_measure = col(COLUMN).isin(*self._measures)
        sign_counts = [
            when(is_measure, col(n)).alias(n) for n in ("zero_count", "negative_count")
        ]
        return self.figures.join(quartiles, COLUMN, "left").select(
            *[COLUMN, "filled_count", "distinct_count", *sign_counts],
            *["mean_value", "std_value", "min_value", *QUARTILES, "max_value"],
            *["min_length", "mean_length", "max_length"],
        )

    def alerts(
        self,
        max_percent: float = 1.0,
        max_categories: int = 50,
        max_skewness: float = 20.0,
    ) -> DataFrame:
        """Flag columns for review, one row per ``alert`` with the metric that triggered it.

        The alerts are ``missing`` and ``zeros`` (percent of rows), ``constant``, ``unique`` and
        ``high_cardinality`` (distinct values), and ``skewed`` (skewness).
        """
        missing_percent = percent(self.rows - col("filled_count"), self.rows)
        zero_percent = percent(col("zero_count"), self.rows)
        distinct_count = col("distinct_count")
        is_string = col("data_type") == "string"
        alerts = {
            "missing": when(missing_percent > max_percent, missing_percent),
            "zeros": when(zero_percent > max_percent, zero_percent),
            "constant": when(distinct_count == 1, distinct_count),
            "unique": when(
                (distinct_count > 1) & (distinct_count == self.rows), distinct_count
            ),
            "high_cardinality": when(
                is_string & (distinct_count > max_categories), distinct_count
            ),
            "skewed": when(F.abs("skewness") > max_skewness, col("skewness")),
        }
        return unpivot_values(self.figures, alerts, [COLUMN], "alert").where(
            isnotnull("value")
        )


def frequent_values(
    frame: DataFrame, columns: Sequence[str], limit: int = 10
) -> DataFrame:
    """Return each column's most frequent non-null values, as strings, with exact counts."""
    strings_df = frame.select([col(name).cast("string") for name in columns])
    counts = (
        strings_df.unpivot([], list(columns), COLUMN, "value_text")
        .where(col("value_text").isNotNull())
        .groupBy(COLUMN, "value_text")
        .agg(F.count("*").alias("row_count"))
    )
    # Spark applies the rank limit in each task before shuffling a column's values to one partition.
    rank_window = Window.partitionBy(COLUMN).orderBy(desc("row_count"), "value_text")
    ranked = counts.withColumn("rank_no", row_number().over(rank_window))
    row_percent = percent(col("row_count"), frame.agg(F.count("*")).scalar())
    return ranked.where(col("rank_no") <= limit).select(
        COLUMN, "rank_no", "value_text", "row_count", row_percent.alias("row_percent")
    )


def top_values(frame: DataFrame, column: str, count: str, limit: int = 10) -> DataFrame:
    """Rank the most frequent non-null values of one column."""
    counts = (
        frame.where(col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias(count))
    )
    return rank_top_n(counts, [desc(count), asc(column)], limit)


def histograms(frame: DataFrame, columns: Sequence[str], bins: int = 50) -> DataFrame:
    """Compute equal-width histograms of the finite values, including empty bins.

    Timestamps are converted to epoch seconds.
    """
    dtypes = dict(frame.dtypes)
    numeric_columns = {
        name: epoch_seconds(col(name)) if dtypes[name] == "timestamp_ntz" else col(name)
        for name in columns
    }
    value = col("value")
    low = col("low")
    high = col("high")
    values = unpivot_values(frame, numeric_columns, name=COLUMN).where(is_finite(value))
    bounds = values.groupBy(COLUMN).agg(
        F.min(value).alias("low"), F.max(value).alias("high")
    )
    ranges = materialize_for_broadcast(bounds, len(columns), "columns")

    last_bin = when(low < high, bins - 1).otherwise(0)
    bin_no = least(floor(try_divide(bins * (value - low), high - low)), last_bin)
    counts = (
        values.join(broadcast(ranges), COLUMN)
        .groupBy(COLUMN, bin_no.cast("int").alias("bin_no"))
        .count()
    )
    all_bins = ranges.withColumn("bin_no", explode(sequence(lit(0), last_bin)))
    return all_bins.join(counts, [COLUMN, "bin_no"], "left").select(
        COLUMN,
        "bin_no",
        (low + col("bin_no") * (high - low) / bins).alias("lower_edge"),
        (low + (col("bin_no") + 1) * (high - low) / bins).alias("upper_edge"),
        null_to_zero("count").alias("row_count"),
    )


def _finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def _value_counts(frame: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Count rows and distinct values per column, string ``length`` and measure ``value``.

    The counts are in ``copies`` and ``distinct``. Nulls are counted under a null column name.
    """

    def coalesce_grouped_columns(exprs: dict[str, Column], dtype: str) -> Column:
        candidates = [
            when(isnotnull(name), expr.cast(dtype)) for name, expr in exprs.items()
        ]
        return coalesce(*candidates, lit(None).cast(dtype))

    names = {name: lit(name) for name in frame.columns}
    lengths = {
        name: F.length(name) for name, dtype in frame.dtypes if dtype == "string"
    }
    measure_values = {name: _finite_or_null(col(name)) for name in measures}
    timestamps = {
        name: col(name) for name, dtype in frame.dtypes if dtype == "timestamp_ntz"
    }
    timestamp = coalesce_grouped_columns(timestamps, "timestamp_ntz")
    return (
        frame.groupingSets([[name] for name in frame.columns], *frame.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(
            coalesce_grouped_columns(names, "string").alias(COLUMN),
            coalesce_grouped_columns(lengths, "int").alias("length"),
            coalesce_grouped_columns(measure_values, "double").alias("value"),
        )
        .agg(
            F.sum("_copies").alias("copies"),
            F.count("*").alias("distinct"),
            F.min(timestamp).alias("earliest"),
            F.max(timestamp).alias("latest"),
        )
    )


def _compute_column_stats(counts: DataFrame) -> DataFrame:
    """Compute one row of statistics for each column with at least one non-null value."""
    value = col("value")
    length = col("length")
    weight = col("copies")
    column_means = counts.groupBy(COLUMN).agg(
        weighted_mean(value, weight).alias("mean")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, weight))

    n = count_rows_where(value.isNotNull()).cast("double")
    sum_squares, sum_cubes = (
        F.sum(weight * F.pow(value - col("mean"), power)) for power in (2, 3)
    )
    stddev = sqrt(try_divide(sum_squares, n - 1))
    return (
        counts.join(broadcast(column_means), COLUMN)
        .groupBy(COLUMN)
        .agg(
            F.sum(weight).alias("filled_count"),
            F.sum("distinct").alias("distinct_count"),
            count_rows_where(value == 0).alias("zero_count"),
            count_rows_where(value < 0).alias("negative_count"),
            F.max("mean").alias("mean_value"),
            stddev.alias("std_value"),
            try_divide(n * sum_cubes, (n - 1) * (n - 2) * stddev**3).alias("skewness"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.min(length).alias("min_length"),
            weighted_mean(length, weight).alias("mean_length"),
            F.max(length).alias("max_length"),
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
        )
    )
