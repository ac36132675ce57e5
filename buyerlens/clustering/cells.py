"""Quantisation of the feature space into a fixed number of small Voronoi cells.

Cells are defined by anchor points sampled as in k-means|| (Bahmani et al., 2012): first uniformly,
then weighted by squared distance to the nearest existing anchor. Dense regions get many cells and
outliers get their own. Sampling only positions the cells; every customer is assigned to one. It
uses a hash of the customer ID, so it is independent of row order and partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, log, shiftrightunsigned, xxhash64

from buyerlens.arrays import Moments, to_point_matrix, moments, nearest, squared_norms
from buyerlens.schema import CUSTOMER_ID

CELL_COUNT = 900

_SAMPLING_ROUNDS = 3
# A round may sample many duplicates of one point, but it always adds at least one new point.
_MAX_SAMPLING_ROUNDS = 12
_SAME_POINT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Cells(Moments):
    """The point count, mean and anchor of each cell."""

    anchors: np.ndarray

    @classmethod
    def around(cls, anchors: np.ndarray, summed_moments: np.ndarray) -> "Cells":
        """Build the cells, dropping empty ones, which near-duplicate anchors can produce."""
        is_nonempty = Moments(summed_moments).sizes > 0
        return cls(summed_moments[is_nonempty], anchors[is_nonempty])


def draw_anchors(
    matrix: DataFrame, features: Sequence[str], count: int = CELL_COUNT
) -> np.ndarray:
    """Sample about ``count`` distinct points from the matrix, or all if there are fewer."""
    sample_size = max(1, count // _SAMPLING_ROUNDS)
    anchors = np.empty((0, len(features)))
    for round_no in range(_MAX_SAMPLING_ROUNDS):
        weight = (
            _squared_distance_to_nearest_anchor(features, anchors)
            if len(anchors)
            else lit(1.0)
        )
        # Taking the smallest exponential keys gives a weighted sample without replacement.
        sort_key = -log(_hash_uniform(round_no)) / col("weight")
        eligible_df = matrix.withColumn("weight", weight).where(
            col("weight") > _SAME_POINT_TOLERANCE
        )
        sample = (
            eligible_df.orderBy(sort_key).limit(sample_size).select(*features).toArrow()
        )
        anchors = np.unique(
            np.vstack([anchors, to_point_matrix(sample.columns)]), axis=0
        )
        if sample.num_rows < sample_size or len(anchors) > count - sample_size // 2:
            break
    return anchors


def assign_cell(features: Sequence[str], anchors: np.ndarray) -> Column:
    """Return a column with the index of the cell that contains each row's point."""

    @arrow_udf("int")
    def cell_index_udf(*columns: pa.Array) -> pa.Array:
        return pa.array(nearest(to_point_matrix(columns), anchors))

    return cell_index_udf(*features)


def moments_by_cell(points: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Aggregate the point count, coordinate sums and sum of squared norms by cell."""
    cell_indices = nearest(points, anchors)
    sums = [
        np.bincount(cell_indices, column, len(anchors)) for column in moments(points).T
    ]
    return np.column_stack(sums)


def _squared_distance_to_nearest_anchor(
    features: Sequence[str], anchors: np.ndarray
) -> Column:
    @arrow_udf("double")
    def squared_distance_udf(*columns: pa.Array) -> pa.Array:
        points = to_point_matrix(columns)
        return pa.array(squared_norms(points - anchors[nearest(points, anchors)]))

    # Mark the UDF nondeterministic so Spark doesn't evaluate it for both the filter and the sort.
    return squared_distance_udf.asNondeterministic()(*features)


def _hash_uniform(seed: int) -> Column:
    return (shiftrightunsigned(xxhash64(CUSTOMER_ID, lit(seed)), 12) + 0.5) / 2.0**52
