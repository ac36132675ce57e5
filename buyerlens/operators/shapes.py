"""DataFrame reshaping helpers shared across reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, row_number, struct

from buyerlens.functions.numeric import percent
from buyerlens.sources.tables import create_small_table


def unpivot_values(
    df: DataFrame,
    values: Mapping[str, Column] | Sequence[str],
    id_columns: Sequence[str] = (),
    name: str = "feature",
) -> DataFrame:
    """Unpivot ``values`` to long format: the ID columns, a ``name`` column and a double ``value``."""
    if not isinstance(values, Mapping):
        values = {column: col(column) for column in values}
    value_columns = [
        value.cast("double").alias(label) for label, value in values.items()
    ]
    return df.select(*id_columns, *value_columns).unpivot(
        list(id_columns), list(values), name, "value"
    )


def labelled_aggregates(
    df: DataFrame, label_column: str, aggs_by_label: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute all aggregates in a single pass and return one row per label.

    A field defined for only some labels is null for the others.
    """
    fields = dict.fromkeys(field for aggs in aggs_by_label.values() for field in aggs)
    row_structs = [
        struct(
            lit(label).alias(label_column),
            *[aggs.get(field, lit(None)).alias(field) for field in fields],
        )
        for label, aggs in aggs_by_label.items()
    ]
    return df.agg(array(*row_structs).alias("rows")).select(inline("rows"))


def labelled_counts(
    df: DataFrame,
    label_column: str,
    count_column: str,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Return one row per named condition, with the count of matching rows."""
    aggs_by_label = {
        label: {count_column: count_if(condition)}
        for label, condition in conditions.items()
    }
    return labelled_aggregates(df, label_column, aggs_by_label)


def fill_missing_labels(
    report: DataFrame, label_column: str, labels: Sequence[str]
) -> DataFrame:
    """Reindex the report to ``labels``. Added rows have zero counts and nulls elsewhere."""
    expected = create_small_table(
        report.sparkSession, zip(labels), {label_column: "string"}
    )
    count_columns = [column for column in report.columns if column.endswith("_count")]
    return expected.join(report, label_column, "left").fillna(0, count_columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    label_column: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union DataFrames, adding a leading column that identifies each row's source."""
    return union_all(
        df.select(lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )


def rank_top_n(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows by ``order_by``, numbered from 1 in a leading ``rank_no``."""
    # The unpartitioned window only processes the rows left after the distributed top-k.
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(rank.alias("rank_no"), "*")


def percent_of_group(count_column: str, keys: Sequence[str]) -> Column:
    """Return a count as a percentage of its group total. Intended for small, aggregated tables."""
    return percent(
        col(count_column), F.sum(count_column).over(Window.partitionBy(*keys))
    )
