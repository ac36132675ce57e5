"""Save, load and validate model packages.

A package is a directory of JSON files or a row in the registry table. Both forms must pass the
same validation checks before being used for scoring.
"""

import json
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    json_array_length,
    lit,
    transform,
    try_element_at,
    when,
)

from buyerlens.errors import ModelPackageError
from buyerlens.model import FeatureSpec, Scaler, SegmentModel
from buyerlens.schema import PACKAGE_TYPES
from buyerlens.sources.storage import Location
from buyerlens.sources.tables import create_small_table

FEATURE_ORDER_FILE = "feature_order.json"
SCALER_FILE = "scaler.json"
PREPROCESSING_FILE = "preprocessing_metadata.json"
CENTROIDS_FILE = "centroids.json"
MODEL_FILE = "model_metadata.json"

PACKAGE_CHECKS = (
    "preprocessing_matches",
    "model_matches",
    "scaler_matches",
    "centroids_match",
    "names_complete",
)


def save_scaler(spark: SparkSession, scaler: Scaler, path: str) -> None:
    """Save the fitted preprocessing artifacts: feature order, scaler parameters and feature sets."""
    folder = Location(spark, path)
    (folder / FEATURE_ORDER_FILE).write_json(scaler.spec.features)
    (folder / SCALER_FILE).write_json({"mean": scaler.means, "scale": scaler.scales})
    (folder / PREPROCESSING_FILE).write_json(_build_preprocessing_metadata(scaler.spec))


def load_scaler(spark: SparkSession, path: str) -> Scaler:
    """Load and validate a scaler saved by :func:`save_scaler`."""
    folder = Location(spark, path)
    spec = _parse_feature_spec(
        _require_package_file(folder, PREPROCESSING_FILE).read_json(), path
    )
    scaler_params = _require_package_file(folder, SCALER_FILE).read_json()
    feature_order = _require_package_file(folder, FEATURE_ORDER_FILE).read_json()
    param_lengths = {len(scaler_params.get(name, ())) for name in ("mean", "scale")}
    if tuple(feature_order) != spec.features or param_lengths != {len(feature_order)}:
        raise ModelPackageError(
            f"the preprocessing files in {path} disagree about the features"
        )
    return Scaler(spec, tuple(scaler_params["mean"]), tuple(scaler_params["scale"]))


def save_model(spark: SparkSession, model: SegmentModel, path: str) -> None:
    """Save a self-contained package: preprocessing artifacts, centroids and model metadata."""
    folder = Location(spark, path)
    # Clear the metadata first so an interrupted save fails validation instead of pairing
    # a new scaler with stale centroids from the previous package.
    (folder / MODEL_FILE).write_json({})
    save_scaler(spark, model.scaler, path)
    (folder / CENTROIDS_FILE).write_json(model.centroids)
    (folder / MODEL_FILE).write_json(_build_model_metadata(model))


def load_model(spark: SparkSession, path: str) -> SegmentModel:
    """Load and validate a model package from a directory."""
    row = _read_package_row(Location(spark, path), str(path))
    return load_registered_model(
        create_small_table(spark, [row], PACKAGE_TYPES), str(path)
    )


def find_model(
    spark: SparkSession, registry: str | DataFrame, name: str, version: str
) -> SegmentModel:
    """Load and validate a version from a registry directory or a single-model registry table."""
    if isinstance(registry, DataFrame):
        return load_registered_model(registry, version)
    return load_model(spark, (Location(spark, registry) / name / version).path)


def register_model(
    spark: SparkSession, model: SegmentModel, registry: str, name: str, version: str
) -> bool:
    """Save a package to ``<registry>/<name>/<version>``; return False if it already exists.

    Versions are immutable, so this raises if the version already holds a different model.
    """
    version_dir = Location(spark, registry) / name / version
    is_new = version_dir.publish(
        lambda staging_dir: save_model(spark, model, staging_dir.path)
    )
    if not is_new and load_model(spark, version_dir.path) != model:
        raise ModelPackageError(f"{name} version {version} is another model already")
    return is_new


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Build the registry table from a directory with one package subdirectory per version."""
    model_dir = Location(spark, path)
    rows = [
        _read_package_row(model_dir / version, version) for version in model_dir.names()
    ]
    return create_small_table(spark, rows, PACKAGE_TYPES)


def load_registered_model(registry: DataFrame, version: str) -> SegmentModel:
    """Load a version from the registry table. Raise if it is missing, duplicated or invalid."""
    matching_rows = (
        registry.where(col("model_version") == version)
        .withColumns(_build_package_checks())
        .take(2)
    )
    if len(matching_rows) != 1:
        reason = (
            "is registered more than once" if matching_rows else "is not registered"
        )
        raise ModelPackageError(f"model package {version!r} {reason}")
    package = matching_rows[0]
    if failed_checks := [check for check in PACKAGE_CHECKS if not package[check]]:
        raise ModelPackageError(
            f"model package {version!r} fails the checks {', '.join(failed_checks)}"
        )
    spec = _parse_feature_spec(json.loads(package.preprocessing_metadata), version)
    training_metadata = json.loads(package.model_metadata)
    segment_names = training_metadata.pop("segment_names")
    del training_metadata["model_features"]
    return SegmentModel(
        Scaler(spec, tuple(package.scaler_mean), tuple(package.scaler_scale)),
        tuple(map(tuple, package.centroids)),
        tuple(
            segment_names[str(cluster_no)]
            for cluster_no in range(len(package.centroids))
        ),
        training_metadata,
    )


def get_next_version(registry: DataFrame) -> str:
    """Return the highest numeric version in the registry table plus one."""
    (max_version,) = registry.agg(
        F.max(col("model_version").try_cast("bigint"))
    ).first()
    return str((max_version or 0) + 1)


def validate_packages(registry: DataFrame) -> DataFrame:
    """Return each package's feature and cluster counts, check results and overall consistency."""
    return registry.withColumns(_build_package_checks()).select(
        "model_version",
        array_size("feature_order").alias("feature_count"),
        array_size("centroids").alias("cluster_count"),
        *PACKAGE_CHECKS,
        reduce(and_, map(col, PACKAGE_CHECKS)).alias("consistent"),
    )


def _build_package_checks() -> dict[str, Column]:
    feature_order = col("feature_order")
    centroids = col("centroids")

    def matches_feature_count(vector: Column) -> Column:
        return array_size(vector) == array_size(feature_order)

    segment_names = _extract_json_field(
        "model_metadata", "segment_names", "map<string,string>"
    )
    centroid_names = transform(
        centroids, lambda _, index: try_element_at(segment_names, index.cast("string"))
    )
    conditions = (
        _extract_json_field(
            "preprocessing_metadata", "final_model_features", "array<string>"
        )
        == feature_order,
        _extract_json_field("model_metadata", "model_features", "array<string>")
        == feature_order,
        matches_feature_count(col("scaler_mean"))
        & matches_feature_count(col("scaler_scale")),
        (array_size(centroids) > 0) & forall(centroids, matches_feature_count),
        segment_names.isNotNull()
        & forall(centroid_names, lambda name: name.isNotNull()),
    )
    return {
        name: coalesce(condition, lit(False))
        for name, condition in zip(PACKAGE_CHECKS, conditions)
    }


def _extract_json_field(column: str, field_name: str, kind: str) -> Column:
    """Extract a field from a JSON object, or null if it is missing or the JSON is malformed."""
    # from_json alone ignores trailing content after the closing brace.
    is_valid_json = json_array_length(concat(lit("["), column, lit("]"))) == 1
    parsed = from_json(column, f"{field_name} {kind}", {"allowSingleQuotes": "false"})
    return when(is_valid_json, parsed[field_name])


def _require_package_file(folder: Location, name: str) -> Location:
    file = folder / name
    if not file.exists():
        raise ModelPackageError(f"{folder.path} has no {name}")
    return file


def _read_package_row(folder: Location, version: str) -> tuple:
    scaler_params = _require_package_file(folder, SCALER_FILE).read_json()
    return (
        version,
        _require_package_file(folder, FEATURE_ORDER_FILE).read_json(),
        scaler_params.get("mean"),
        scaler_params.get("scale"),
        _require_package_file(folder, CENTROIDS_FILE).read_json(),
        _require_package_file(folder, PREPROCESSING_FILE).read_text(),
        _require_package_file(folder, MODEL_FILE).read_text(),
    )


def _build_preprocessing_metadata(spec: FeatureSpec) -> dict:
    return {
        "model_feature_candidates": spec.candidates,
        "log_transform_features": spec.logged,
        "final_model_features": spec.features,
    }


def _parse_feature_spec(metadata: dict, package_id: str) -> FeatureSpec:
    try:
        return FeatureSpec(
            candidates=tuple(metadata["model_feature_candidates"]),
            logged=tuple(metadata["log_transform_features"]),
            features=tuple(metadata["final_model_features"]),
        )
    except KeyError as missing_key:
        raise ModelPackageError(
            f"model package {package_id!r} does not list {missing_key}"
        ) from None


def _build_model_metadata(model: SegmentModel) -> dict:
    segment_names = {
        str(cluster_no): name for cluster_no, name in enumerate(model.segment_names)
    }
    return {
        **model.training,
        "model_features": model.features,
        "segment_names": segment_names,
    }
