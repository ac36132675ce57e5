"""Jobs that evaluate candidate models. The final model selection is left to the analyst."""

from collections.abc import Mapping, Sequence
from dataclasses import fields
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from buyerlens.clustering import studies
from buyerlens.clustering.evaluation import SCORES, evaluate_labelled
from buyerlens.clustering.kmeans import NearestCentroid
from buyerlens.clustering.mixture import Mixture
from buyerlens.clustering.points import PointSet
from buyerlens.clustering.training import validate_feature_matrix
from buyerlens.clustering.ward import WardLevel
from buyerlens.operators.preprocessing import build_clustering_matrix
from buyerlens.operators.shapes import union_with_label
from buyerlens.plans.runs import OutputPath, Run, fingerprint, log_job_metrics
from buyerlens.schema import CUSTOMER_ID
from buyerlens.session import cached, run_concurrently
from buyerlens.sources.scratch import materialize
from buyerlens.sources.storage import Location
from buyerlens.sources.tables import (
    Source,
    read_table,
    materialize_for_broadcast,
    write_table,
)

_COMPARISON_COLUMNS = ("cluster_sizes", "cluster_means", "inertia", *SCORES)
# The fields of each class are the fitted parameters that must be persisted to label customers.
_MODEL_CLASSES = {
    "kmeans": NearestCentroid,
    "gaussian_mixture": Mixture,
    "ward": WardLevel,
}
_PARAMETERS_FILE = "parameters.json"


def run_model_selection(
    spark: SparkSession,
    matrix: Source,
    output: str,
    cluster_counts: Sequence[int] = studies.CLUSTER_COUNTS,
    algorithms: Sequence[str] = tuple(studies.ALGORITHMS),
) -> Run:
    """Fit each algorithm for each cluster count and evaluate all models on the same metrics.

    Writes ``<algorithm>/labels``, ``<algorithm>/scores`` and the combined scores in
    ``comparison/table``. An algorithm's fits share passes over the data, so they complete together
    in the ``<algorithm>-fits`` stage. A resumed run skips completed stages.
    """
    matrix = read_table(spark, matrix)
    validate_feature_matrix(matrix)
    settings = {"cluster_counts": list(cluster_counts), "algorithms": list(algorithms)}
    run = Run(spark, output, {"customers": fingerprint(matrix), **settings})
    with PointSet(matrix) as points:
        run_sweep = partial(_run_sweep_stage, run, points, cluster_counts)
        run_concurrently(
            spark, [partial(run_sweep, algorithm) for algorithm in algorithms]
        )
    scores_df = union_with_label(
        "algorithm", {name: run.read(name, "scores") for name in algorithms}
    )
    run.stage("comparison", lambda out: write_table(scores_df, out("table")))
    return run


def compare_candidates(
    spark: SparkSession,
    customer_features: Source,
    profiles_output: str,
    candidates: Mapping[str, tuple[str, int]] = studies.CANDIDATES,
) -> DataFrame:
    """Fit the candidate models, write their cluster sizes and medians, and return the labels.

    The result has one row per candidate and customer, with the cluster's customer count and share.
    """
    customers_df = read_table(spark, customer_features)
    with PointSet(build_clustering_matrix(customers_df)) as points:
        models = run_concurrently(
            spark,
            [
                partial(studies.ALGORITHMS[name], points, [k])
                for name, k in candidates.values()
            ],
        )
        labelled_df = materialize(
            points.label([model for (model,) in models]), "labels"
        )
    model_names = list(candidates)
    write_table(
        studies.build_profiles_by_model(
            labelled_df, customers_df, "model_name", model_names
        ),
        profiles_output,
    )

    join_keys = ["model_name", "cluster_no"]
    size_columns = ["customer_count", "customer_percent"]
    total_clusters = sum(k for _, k in candidates.values())
    profiles_df = materialize_for_broadcast(
        read_table(spark, profiles_output), total_clusters, "clusters"
    )
    log_job_metrics(
        "candidate comparison",
        {"clusters": [row.asDict() for row in profiles_df.collect()]},
    )
    return (
        studies.get_labels_by_model(labelled_df, "model_name", model_names)
        .join(broadcast(profiles_df), join_keys)
        .select("model_name", CUSTOMER_ID, "cluster_no", *size_columns)
    )


def _run_sweep_stage(
    run: Run, points: PointSet, cluster_counts: Sequence[int], algorithm: str
) -> None:
    model_class = _MODEL_CLASSES[algorithm]

    def fit(out: OutputPath) -> dict:
        field_names = [field.name for field in fields(model_class)]
        models = studies.ALGORITHMS[algorithm](points, cluster_counts)
        parameters = [
            {name: np.array(vars(model)[name]).tolist() for name in field_names}
            for model in models
        ]
        Location(points.spark, out(_PARAMETERS_FILE)).write_json(parameters)
        return {"fits": len(models)}

    def write_labels(labelled_df: DataFrame, path: str) -> None:
        labels_df = studies.get_labels_by_model(labelled_df, "k", cluster_counts)
        write_table(labels_df.select("k", CUSTOMER_ID, "cluster_no"), path)

    def write_scores(labelled_df: DataFrame, path: str) -> list[dict]:
        k = studies.lookup_by_model_no(cluster_counts).alias("k")
        metrics_df = evaluate_labelled(labelled_df, points.features).select(
            k, *_COMPARISON_COLUMNS
        )
        scores_df = materialize_for_broadcast(
            metrics_df, len(cluster_counts), "candidates"
        )
        write_table(scores_df.coalesce(1), path)
        return [
            row.asDict() for row in sorted(scores_df.select("k", *SCORES).collect())
        ]

    def evaluate(out: OutputPath) -> dict:
        parameters = Location(
            points.spark, run.path(f"{algorithm}-fits", _PARAMETERS_FILE)
        ).read_json()
        models = [
            model_class(*map(np.array, model_params.values()))
            for model_params in parameters
        ]
        with cached(points.label(models)) as labelled_df:
            write_tasks = [
                partial(write_labels, labelled_df, out("labels")),
                partial(write_scores, labelled_df, out("scores")),
            ]
            _, scores = run_concurrently(points.spark, write_tasks)
        return log_job_metrics(algorithm, {"customers": points.size, "scores": scores})

    run.stage(f"{algorithm}-fits", fit)
    run.stage(algorithm, evaluate)
