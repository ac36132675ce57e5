"""One-to-one matching of clusters between two models."""

from functools import cache, partial

import numpy as np
from pyspark.sql import DataFrame

from buyerlens.errors import BuyerlensError
from buyerlens.model import SegmentModel
from buyerlens.operators.scoring import require_scorable, with_segment
from buyerlens.session import run_concurrently
from buyerlens.sources.tables import create_small_table
from buyerlens.validation import collect_bounded

MAX_CLUSTERS = 20


def align_clusters(
    features_df: DataFrame, new_model: SegmentModel, old_model: SegmentModel
) -> DataFrame:
    """Match new clusters to old ones, maximising the number of customers who keep their segment."""
    overlap = shared_customers(features_df, new_model, old_model)
    names = old_model.segment_names
    new_sizes = overlap.sum(axis=1)
    old_sizes = overlap.sum(axis=0)
    rows = [
        (
            new_no,
            old_no,
            names[old_no],
            new_sizes[new_no],
            old_sizes[old_no],
            overlap[new_no, old_no],
        )
        for new_no, old_no in enumerate(solve_assignment(overlap))
    ]
    schema = {
        "new_cluster_no": "int",
        "old_cluster_no": "int",
        "inherited_name": "string",
        "new_customers": "bigint",
        "old_customers": "bigint",
        "shared_customers": "bigint",
    }
    return create_small_table(features_df.sparkSession, rows, schema)


def shared_customers(
    features_df: DataFrame, new_model: SegmentModel, old_model: SegmentModel
) -> np.ndarray:
    """Return a contingency table of customers by new cluster (rows) and old cluster (columns)."""
    checks = [
        partial(require_scorable, features_df, model)
        for model in (new_model, old_model)
    ]
    run_concurrently(features_df.sparkSession, checks)
    scored_df = with_segment(features_df, new_model).withColumnRenamed(
        "cluster_no", "new_cluster_no"
    )
    crosstab_df = (
        with_segment(scored_df, old_model)
        .groupBy("new_cluster_no", "cluster_no")
        .count()
    )
    overlap = np.zeros(
        (len(new_model.centroids), len(old_model.centroids)), dtype=np.int64
    )
    for new_no, old_no, count in collect_bounded(
        crosstab_df, overlap.size, "pairs of clusters"
    ):
        overlap[new_no, old_no] = count
    return overlap


def align_to_previous_model(
    features_df: DataFrame, new_model: SegmentModel, old_model: SegmentModel
) -> SegmentModel:
    """Relabel the new model with the old cluster numbers and names, maximising customer overlap."""
    overlap = shared_customers(features_df, new_model, old_model)
    order = np.argsort(solve_assignment(overlap))
    sizes = {
        str(cluster_no): int(size)
        for cluster_no, size in enumerate(overlap[order].sum(axis=1))
    }
    centroids = tuple(new_model.centroids[new_no] for new_no in order)
    training = {**new_model.training, "cluster_sizes": sizes}
    return SegmentModel(new_model.scaler, centroids, old_model.segment_names, training)


def solve_assignment(gains: np.ndarray) -> tuple[int, ...]:
    """Assign a distinct column to each row of a square matrix, maximising the total gain.

    Ties go to the lexicographically first assignment. Uses exact dynamic programming over column
    subsets, which is fast for the small number of clusters in a segmentation.
    """
    n_rows, n_columns = gains.shape
    if n_rows != n_columns or n_rows > MAX_CLUSTERS:
        raise BuyerlensError(
            f"can match equal numbers of up to {MAX_CLUSTERS} clusters, not {n_rows} with {n_columns}"
        )
    gain_table = gains.tolist()

    @cache
    def solve(unassigned: tuple[int, ...]) -> tuple[float, tuple[int, ...]]:
        candidates = []
        for i, column in enumerate(unassigned):
            gain, rest = solve(unassigned[:i] + unassigned[i + 1 :])
            candidates.append(
                (gain_table[n_rows - len(unassigned)][column] + gain, (column, *rest))
            )
        return max(candidates, key=lambda candidate: candidate[0], default=(0, ()))

    return solve(tuple(range(n_columns)))[1]
