"""NumPy steps that tasks apply to their own share of the points."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Intermediate arrays of about this many doubles stay in a core's cache.
_MAX_DOUBLES_PER_SLICE = 1 << 17
_MIN_ROWS = 256


def to_point_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Arrow columns as one row per point. Nulls become NaN."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )


def iter_row_slices(rows: int, width: int) -> Iterator[slice]:
    """Cut ``rows`` rows into runs short enough to work on ``width`` numbers for each row."""
    step = max(_MIN_ROWS, _MAX_DOUBLES_PER_SLICE // width)
    return (slice(start, start + step) for start in range(0, rows, step))


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """The squared Euclidean length along the last axis."""
    return np.einsum("...i,...i->...", vectors, vectors)


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The position of each point's nearest centre; the first on ties."""
    offsets = squared_norms(centres)
    # A nudge just above rounding error decides ties the same way in every task.
    offsets += np.arange(len(centres)) * 1e-13
    found = np.empty(len(points), dtype=np.int32)
    for rows in iter_row_slices(len(points), len(centres)):
        scores = points[rows] @ (-2 * centres.T)
        scores += offsets
        found[rows] = scores.argmin(axis=1)
    return found


def moments(points: np.ndarray) -> np.ndarray:
    """Per point: 1, its coordinates and its squared length. Their sums describe any group."""
    return np.column_stack([np.ones(len(points)), points, squared_norms(points)])


@dataclass(frozen=True)
class Moments:
    """Groups of points, each given by its members' summed :func:`moments` along the last axis."""

    moments: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of points in each group."""
        return self.moments[..., 0]

    @property
    def means(self) -> np.ndarray:
        """Each group's mean point; the origin for an empty group."""
        return self.moments[..., 1:-1] / np.maximum(self.moments[..., :1], 1)

    def squared_distances_to(self, centres: np.ndarray) -> np.ndarray:
        """Per group, the summed squared distance of its points to the given centre."""
        pull = (self.moments[..., 1:-1] * centres).sum(axis=-1)
        summed = self.moments[..., -1] - 2 * pull + self.sizes * squared_norms(centres)
        return np.maximum(summed, 0)
