"""The customer matrix, partitioned and cached for iterative algorithms.

K-means and mixture fitting only need sums over the points. Each pass sends the current parameters
for all starts and cluster counts to the tasks, which return partial sums for all of them at once.
Fifty starts therefore share a single set of passes.
"""

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

from buyerlens.arrays import to_point_matrix, nearest
from buyerlens.clustering.cells import CELL_COUNT, Cells, draw_anchors, moments_by_cell
from buyerlens.errors import DataQualityError
from buyerlens.schema import CUSTOMER_ID, to_ddl
from buyerlens.session import run_concurrently

_MIN_POINTS_PER_TASK = 2_500
_MAX_POINTS_PER_TASK = 1_000_000
# Collect partial sums directly for up to this many tasks; beyond that, reduce with a shuffle first.
_MAX_FETCHED_SUMS = 64


class Segmentation(Protocol):
    """A fitted model that can label points."""

    def label(self, points: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return each point's cluster number, given the points and their cell indices."""


class PointSet:
    """A matrix of ``customer_id`` and finite features, cached until the ``with`` block exits.

    Points are cached as raw array blocks of a few thousand rows, so passes need no row conversion.
    Lineage is preserved, so Spark can recompute blocks after an executor is lost.
    """

    def __init__(
        self, matrix: DataFrame, cell_count: int = CELL_COUNT, tasks: int | None = None
    ) -> None:
        self.matrix = matrix
        self.spark = matrix.sparkSession
        self.features = tuple(name for name in matrix.columns if name != CUSTOMER_ID)
        self.size = matrix.count()
        if not self.size:
            raise DataQualityError(
                "clustering matrix: there are no customers to cluster"
            )
        self._cell_count = cell_count
        self._cells: Cells | None = None
        self._lock = threading.Lock()
        self._tasks = tasks or _choose_task_count(
            self.size, self.spark.sparkContext.defaultParallelism
        )
        partitioned_df = matrix.repartition(self._tasks, CUSTOMER_ID).select(
            CUSTOMER_ID, *self.features
        )
        self._blocks = partitioned_df.mapInArrow(
            _pack_blocks, "customers binary, points binary"
        ).persist()

    def __enter__(self) -> "PointSet":
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    @property
    def cells(self) -> Cells:
        """Per-cell statistics for all points, computed once and shared by concurrent fits."""
        with self._lock:
            self._cells = self._cells or self._summarise()
        return self._cells

    def total(self, block_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply ``block_fn`` to every block in one pass and sum its fixed-shape results."""
        n_features = len(self.features)
        shape = block_fn(np.empty((0, n_features))).shape

        def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape)
            for batch in batches:
                for block in batch["points"]:
                    sums += block_fn(_unpack_block(block, n_features))
            yield pa.record_batch({"sums": [sums.ravel()]})

        partial_sums_df = self._blocks.select("points").mapInArrow(
            sum_blocks, "sums array<double>"
        )
        if self._tasks <= _MAX_FETCHED_SUMS:
            return (
                np.stack(partial_sums_df.toArrow()["sums"].to_numpy())
                .sum(axis=0)
                .reshape(shape)
            )
        totals_df = (
            partial_sums_df.select(posexplode("sums"))
            .groupBy("pos")
            .agg(F.sum("col").alias("sum"))
        )
        return totals_df.toArrow().sort_by("pos")["sum"].to_numpy().reshape(shape)

    def label(self, segmentations: Sequence[Segmentation]) -> DataFrame:
        """Return the matrix with each customer's ``cell`` and ``labels`` (one per segmentation)."""
        anchors = self.cells.anchors
        features = self.features
        schema = {CUSTOMER_ID: "bigint", **dict.fromkeys(features, "double")}
        schema |= {"cell": "int", "labels": "array<int>"}

        def label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for packed_ids, block in zip(batch["customers"], batch["points"]):
                    customer_ids = np.frombuffer(packed_ids.as_buffer(), np.int64)
                    points = _unpack_block(block, len(features))
                    cells = nearest(points, anchors)
                    labels = _to_list_array(
                        [model.label(points, cells) for model in segmentations]
                    )
                    yield pa.record_batch(
                        [customer_ids, *points.T, cells, labels], list(schema)
                    )

        return self._blocks.mapInArrow(label_blocks, to_ddl(schema))

    def _summarise(self) -> Cells:
        sample_anchors = partial(
            draw_anchors, self.matrix, self.features, self._cell_count
        )
        anchors, _ = run_concurrently(self.spark, [sample_anchors, self._blocks.count])
        return Cells.around(
            anchors, self.total(partial(moments_by_cell, anchors=anchors))
        )


def explode_labels(labelled_df: DataFrame) -> DataFrame:
    """Explode ``labels`` into ``model_no`` (the segmentation's index) and ``cluster_no``."""
    exploded = posexplode("labels").alias("model_no", "cluster_no")
    return labelled_df.select("*", exploded).drop("labels")


def _choose_task_count(n_points: int, n_cores: int) -> int:
    parallelism = min(n_cores, math.ceil(n_points / _MIN_POINTS_PER_TASK))
    return max(parallelism, math.ceil(n_points / _MAX_POINTS_PER_TASK))


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        customer_ids = batch[CUSTOMER_ID].to_numpy().astype(np.int64)
        points = to_point_matrix(batch.columns[1:]).astype(np.float64)
        yield pa.record_batch(
            {"customers": [customer_ids.tobytes()], "points": [points.tobytes()]}
        )


def _unpack_block(block: pa.BinaryScalar, n_features: int) -> np.ndarray:
    return np.frombuffer(block.as_buffer(), np.float64).reshape(-1, n_features)


def _to_list_array(columns: Sequence[np.ndarray]) -> pa.ListArray:
    values = np.column_stack(columns).astype(np.int32)
    return pa.ListArray.from_arrays(
        np.arange(0, values.size + 1, len(columns)), values.ravel()
    )
