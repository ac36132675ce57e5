"""Model parameters and settings shared by training and scoring."""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

from buyerlens.errors import BuyerlensError, ModelPackageError
from buyerlens.schema import CANDIDATE_FEATURES, LOG_TRANSFORM_FEATURES, MODEL_FEATURES


@dataclass(frozen=True)
class FeatureSpec:
    """The features to validate, to log-transform with ln(1 + x), and to cluster on."""

    candidates: tuple[str, ...] = CANDIDATE_FEATURES
    logged: tuple[str, ...] = LOG_TRANSFORM_FEATURES
    features: tuple[str, ...] = MODEL_FEATURES


@dataclass(frozen=True)
class Scaler:
    """The mean and scale of each model feature after any log transform, in feature order."""

    spec: FeatureSpec
    means: tuple[float, ...]
    scales: tuple[float, ...]

    def __post_init__(self) -> None:
        if not _all_finite([*self.means, *self.scales]) or any(
            scale <= 0 for scale in self.scales
        ):
            raise ModelPackageError(
                "a scaler needs finite means and positive, finite scales"
            )


@dataclass(frozen=True)
class SegmentModel:
    """A fitted model for scoring. Cluster ids index into ``centroids`` and ``segment_names``."""

    scaler: Scaler
    centroids: tuple[tuple[float, ...], ...]
    segment_names: tuple[str, ...]
    training: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not all(map(_all_finite, self.centroids)):
            raise ModelPackageError("a model needs finite centroids")

    @property
    def features(self) -> tuple[str, ...]:
        """The model features, in centroid coordinate order."""
        return self.scaler.spec.features


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for fitting the k-means model."""

    clusters: int = 6
    seed: int = 42
    starts: int = 50

    def __post_init__(self) -> None:
        if self.clusters < 1 or self.starts < 1 or self.seed < 0:
            raise BuyerlensError(f"cannot train with {self}")


DEFAULT_FEATURE_SPEC = FeatureSpec()
DEFAULT_TRAINING_SETTINGS = TrainingSettings()


def _all_finite(numbers: Iterable[float | None]) -> bool:
    return all(number is not None and math.isfinite(number) for number in numbers)
