"""Assigning customers to the segments of a stored model: a projection, with no shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    get,
    lit,
    sort_array,
    sqrt,
    when,
)

from buyerlens.functions.geometry import array_argmin, squared_distances
from buyerlens.model import SegmentModel
from buyerlens.operators.preprocessing import (
    select_candidate_features,
    scaled_feature_columns,
    transformed,
)
from buyerlens.schema import CUSTOMER_ID, SEGMENT_COLUMNS
from buyerlens.validation import build_non_finite_checks, require_valid_customers

_SQUARED_DISTANCES_COLUMN = "_squared_distances"


def require_scorable(
    features: DataFrame, model: SegmentModel, within: Sequence[str] = ()
) -> None:
    """Fail unless each customer occurs once, with candidates that stay finite all the way."""
    spec = model.scaler.spec
    values = {
        **transformed(spec.candidates, spec),
        **scaled_feature_columns(model.scaler),
    }
    candidates = select_candidate_features(features, spec, keep=within)
    require_valid_customers(
        candidates, build_non_finite_checks(values), "customer features", within
    )


def scored(features: DataFrame, model: SegmentModel) -> DataFrame:
    """The rows with their segments, once :func:`require_scorable` has passed them."""
    require_scorable(features, model)
    return with_segment(features, model)


def assign_segments(features: DataFrame, model: SegmentModel) -> DataFrame:
    """Each customer's ``cluster_no`` and ``segment_name``."""
    return with_segment(
        select_candidate_features(features, model.scaler.spec), model
    ).select(*SEGMENT_COLUMNS)


def with_segment(features: DataFrame, model: SegmentModel) -> DataFrame:
    """The rows, plus the ``cluster_no`` and ``segment_name`` of their nearest centroid."""
    coordinates = _scaled_coordinates(model)
    assigned = with_nearest_centroid(
        features.withColumns(coordinates), list(coordinates), model.centroids
    )
    named = assigned.withColumn("segment_name", segment_name(model.segment_names))
    return named.drop(*coordinates)


def with_nearest_centroid(
    points: DataFrame, columns: Sequence[str], centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Scaled points, plus the ``cluster_no`` of their nearest centroid; the lowest on ties."""
    measured = _with_squared_distances(points, columns, centroids)
    return measured.withColumn(
        "cluster_no", array_argmin(col(_SQUARED_DISTANCES_COLUMN))
    ).drop(_SQUARED_DISTANCES_COLUMN)


def segment_name(names: Sequence[str], cluster: str = "cluster_no") -> Column:
    """The name that belongs to the cluster number."""
    return get(lit(list(names)), col(cluster))


def two_nearest_centroids(features: DataFrame, model: SegmentModel) -> DataFrame:
    """Each customer's nearest and second-nearest centroid, with the Euclidean distances."""
    require_scorable(features, model)
    coordinates = _scaled_coordinates(model)
    points = select_candidate_features(features, model.scaler.spec).withColumns(
        coordinates
    )
    numbers = lit(list(range(len(model.centroids))))
    options = arrays_zip(
        col(_SQUARED_DISTANCES_COLUMN).alias("squared"), numbers.alias("cluster_no")
    )
    measured = _with_squared_distances(points, list(coordinates), model.centroids)
    ranked = measured.withColumn("ranking", sort_array(options))
    first = get("ranking", 0)
    second = get("ranking", 1)
    return ranked.select(
        CUSTOMER_ID,
        first["cluster_no"].alias("cluster_no"),
        sqrt(first["squared"]).alias("distance"),
        second["cluster_no"].alias("second_cluster_no"),
        sqrt(second["squared"]).alias("second_distance"),
    )


def segment_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """For each customer of ``after``: both segments, and whether they are new, moved or stayed."""

    def side(segments: DataFrame, suffix: str) -> DataFrame:
        names = {"cluster_no": f"cluster_{suffix}", "segment_name": f"segment_{suffix}"}
        return segments.select(*SEGMENT_COLUMNS).withColumnsRenamed(names)

    movement = (
        when(col("cluster_before").isNull(), "new")
        .when(col("cluster_before") != col("cluster_after"), "moved")
        .otherwise("stayed")
    )
    both = side(before, "before").join(side(after, "after"), CUSTOMER_ID, "right")
    return both.withColumn("movement", movement)


def _scaled_coordinates(model: SegmentModel) -> dict[str, Column]:
    return {
        f"_scaled_{name}": value
        for name, value in scaled_feature_columns(model.scaler).items()
    }


def _with_squared_distances(
    points: DataFrame, columns: Sequence[str], centroids: Sequence[Sequence[float]]
) -> DataFrame:
    # With NaN for null, the generated code need not check every term for null.
    filled = {f"_filled_{name}": coalesce(name, lit(math.nan)) for name in columns}
    distances = squared_distances(list(filled), centroids)
    return (
        points.withColumns(filled)
        .withColumn(_SQUARED_DISTANCES_COLUMN, distances)
        .drop(*filled)
    )
