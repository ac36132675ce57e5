"""Log-transform and standardise customer features to build the clustering matrix."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log1p, stddev_pop, when

from buyerlens.errors import DataQualityError
from buyerlens.functions.numeric import exact_mean, is_constant
from buyerlens.model import DEFAULT_FEATURE_SPEC, FeatureSpec, Scaler
from buyerlens.operators.shapes import labelled_aggregates
from buyerlens.schema import CUSTOMER_ID
from buyerlens.validation import (
    conform_to_schema,
    build_non_finite_checks,
    require_valid_customers,
)


def select_candidate_features(
    features: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the customer ID and the candidate features as doubles. Fails on missing columns."""
    types = {
        CUSTOMER_ID: "bigint",
        **dict.fromkeys([*spec.candidates, *spec.features], "double"),
    }
    passthrough_types = {name: dtype for name, dtype in features.dtypes if name in keep}
    return conform_to_schema(features, passthrough_types | types, "customer features")


def transformed(
    names: Sequence[str], spec: FeatureSpec = DEFAULT_FEATURE_SPEC
) -> dict[str, Column]:
    """Return an expression per feature: ln(1 + x) if in ``spec.logged``, otherwise unchanged."""
    return {name: log1p(name) if name in spec.logged else col(name) for name in names}


def scaled_feature_columns(scaler: Scaler) -> dict[str, Column]:
    """Return the model features, transformed and standardised with the fitted scaler."""
    values = transformed(scaler.spec.features, scaler.spec)
    parameters = zip(values.items(), scaler.means, scaler.scales, strict=True)
    return {name: (value - mean) / scale for (name, value), mean, scale in parameters}


def fit_scaler(features: DataFrame, spec: FeatureSpec = DEFAULT_FEATURE_SPEC) -> Scaler:
    """Fit each model feature's mean and population standard deviation; constants get scale 1.

    Fails on duplicate customers, or if any candidate is missing or non-finite once transformed.
    """
    values = transformed(spec.features, spec).values()
    stats = require_valid_customers(
        select_candidate_features(features, spec),
        build_non_finite_checks(transformed(spec.candidates, spec)),
        "customer features",
        means=array(*map(exact_mean, values)),
        deviations=array(
            *[when(~is_constant(value), stddev_pop(value)) for value in values]
        ),
    )
    if not stats.customers:
        raise DataQualityError(
            "customer features: there are no customers to fit the scaler on"
        )
    scales = tuple(stddev or 1.0 for stddev in stats.deviations)
    return Scaler(spec, tuple(stats.means), scales)


def apply_scaler(features: DataFrame, scaler: Scaler) -> DataFrame:
    """Return the clustering matrix (customer ID and scaled model features) without refitting."""
    columns = [
        value.alias(name) for name, value in scaled_feature_columns(scaler).items()
    ]
    return select_candidate_features(features, scaler.spec).select(
        CUSTOMER_ID, *columns
    )


def build_clustering_matrix(features: DataFrame) -> DataFrame:
    """Fit a scaler on ``features`` and apply it to build the clustering matrix."""
    return apply_scaler(features, fit_scaler(features))


def summarize_scaling(features: DataFrame, scaler: Scaler) -> DataFrame:
    """Report the scaler parameters and statistics of the scaled values for each model feature.

    On the training data the mean is 0 and the standard deviation is 1. On other data, the distance
    from those values measures drift.
    """
    rows = {
        name: {
            "feature_no": lit(position),
            "logged": lit(name in scaler.spec.logged),
            "customers": count("*"),
            "scaler_mean": lit(scaler.means[position]),
            "scaler_scale": lit(scaler.scales[position]),
            "scaled_mean": avg(name),
            "scaled_std": stddev_pop(name),
            "scaled_min": F.min(name),
            "scaled_max": F.max(name),
        }
        for position, name in enumerate(scaler.spec.features)
    }
    return labelled_aggregates(apply_scaler(features, scaler), "feature", rows)
