"""Single-pass Pearson correlations for many features, using pairwise-complete observations.

MLlib's correlation does not support pairwise deletion of nulls, and a query with hundreds of
``corr`` aggregates is too wide for code generation. Instead, a few matrix products reduce each
Arrow batch to the centred moments of all pairs, which Spark then merges.
"""

from collections.abc import Iterator, Mapping
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, signum, sqrt, try_divide, when

from buyerlens.arrays import to_point_matrix
from buyerlens.functions.numeric import null_to_zero
from buyerlens.operators.preprocessing import transformed
from buyerlens.schema import CANDIDATE_FEATURES, NUMERIC_FEATURES
from buyerlens.sources.tables import create_small_table

REDUNDANCY_THRESHOLD = 0.8

_GRID_TYPES = {
    "pair": "bigint",
    "feature_space": "string",
    "feature_1": "string",
    "feature_2": "string",
    "in_column_order": "boolean",
}
# Per-batch statistics for a feature pair. The _x and _y suffixes identify its two features.
_MOMENTS = (
    *["rows", "products", "mean_x", "mean_y", "squares_x", "squares_y"],
    *["least_x", "least_y", "most_x", "most_y"],
)


def correlation_matrix(features: DataFrame) -> DataFrame:
    """Compute the correlation of every ordered pair of raw numeric customer features."""
    spaces = {"raw": {name: col(name) for name in NUMERIC_FEATURES}}
    return compute_correlations(features, spaces).drop(
        "feature_space", "in_column_order"
    )


def redundant_pairs(
    features: DataFrame, threshold: float = REDUNDANCY_THRESHOLD
) -> DataFrame:
    """Find strongly correlated pairs within the raw features and the transformed candidates."""
    spaces = {
        "raw": {name: col(name) for name in NUMERIC_FEATURES},
        "transformed": transformed(CANDIDATE_FEATURES),
    }
    return (
        compute_correlations(features, spaces)
        .withColumn("absolute_correlation", F.abs("correlation"))
        .where(col("in_column_order") & (col("absolute_correlation") >= threshold))
        .drop("in_column_order", "pair_count")
    )


def compute_correlations(
    df: DataFrame, spaces: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute the correlation of every ordered pair within each feature space.

    The correlation is null if either feature is constant.
    """
    names = [(space, name) for space, features in spaces.items() for name in features]
    # (i, j) and (j, i) share a join key: the flat index of their cell in the upper triangle.
    grid = [
        (min(i, j) * len(names) + max(i, j), space, first, second, i < j)
        for (i, (space, first)), (j, (other_space, second)) in product(
            enumerate(names), repeat=2
        )
        if space == other_space
    ]
    columns = [
        spaces[space][name].cast("double").alias(f"{space}_{name}")
        for space, name in names
    ]
    schema = ", ".join(["pair bigint", *(f"{name} double" for name in _MOMENTS)])
    batch_moments = df.select(columns).mapInArrow(_compute_pairwise_moments, schema)

    count = col("rows")
    pair_window = Window.partitionBy("pair")
    means = {axis: col(f"mean_{axis}") for axis in "xy"}
    mean_offsets = {
        axis: mean
        - F.sum(count * mean).over(pair_window) / F.sum(count).over(pair_window)
        for axis, mean in means.items()
    }
    x, y = (
        sqrt(F.sum(col(f"squares_{axis}") + count * col(axis) ** 2)) for axis in "xy"
    )
    coefficient = try_divide(
        F.sum(col("products") + count * col("x") * col("y")), x * y
    )
    clamped = signum(coefficient) * least(F.abs(coefficient), lit(1.0))
    both_vary = (F.min("least_x") < F.max("most_x")) & (
        F.min("least_y") < F.max("most_y")
    )
    correlations = (
        batch_moments.withColumns(mean_offsets)
        .groupBy("pair")
        .agg(F.sum(count).alias("count"), when(both_vary, clamped).alias("correlation"))
    )
    pairs = create_small_table(df.sparkSession, grid, _GRID_TYPES).join(
        correlations, "pair", "left"
    )
    pair_count = null_to_zero(col("count").cast("bigint")).alias("pair_count")
    return pairs.select(*list(_GRID_TYPES)[1:], pair_count, "correlation")


def _compute_pairwise_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the pairwise moments of each non-empty batch.

    Entry (i, j) of each matrix describes feature i over the rows where feature j is also non-null.
    """
    for batch in filter(len, batches):
        is_valid = to_point_matrix([column.is_valid() for column in batch.columns])
        values = np.where(is_valid, to_point_matrix(batch.columns), 0)
        mask = is_valid.astype(float)
        # Subtract the batch means first to avoid catastrophic cancellation in the sums of squares.
        shift = values.sum(axis=0) / np.maximum(mask.sum(axis=0), 1)
        centred = (values - shift) * mask
        counts = mask.T @ mask
        means = centred.T @ mask / np.maximum(counts, 1)
        sum_squares = np.maximum((centred**2).T @ mask - counts * means**2, 0)
        sum_products = centred.T @ centred - counts * means * means.T
        extrema = _pairwise_min(values, is_valid), -_pairwise_min(-values, is_valid)
        stats = [means + shift[:, None], sum_squares, *extrema]
        matrices = [
            counts,
            sum_products,
            *(view for matrix in stats for view in (matrix, matrix.T)),
        ]
        pair_indices = np.flatnonzero(np.triu(counts))
        moments = [matrix.take(pair_indices) for matrix in matrices]
        yield pa.record_batch([pair_indices, *moments], ["pair", *_MOMENTS])


def _pairwise_min(values: np.ndarray, is_valid: np.ndarray) -> np.ndarray:
    masked = np.where(is_valid, values, np.inf)
    minima = np.tile(masked.min(axis=0)[:, None], values.shape[1])
    for j in np.flatnonzero(~is_valid.all(axis=0)):
        minima[:, j] = masked[is_valid[:, j]].min(axis=0, initial=np.inf)
    return minima
