"""End-to-end workflows, from raw extract files to named customer segments."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyerlens.errors import DataQualityError
from buyerlens.model import DEFAULT_TRAINING_SETTINGS, TrainingSettings
from buyerlens.operators.agreement import compare_assignments
from buyerlens.plans import reports, stages
from buyerlens.plans.runs import OutputPath, Run, fingerprint, log_job_metrics
from buyerlens.sources import packages
from buyerlens.sources.extracts import read_files
from buyerlens.sources.tables import Source, read_table, write_table

DEFAULT_MODEL_NAME = "customer-segments"


def run_training(
    spark: SparkSession,
    files: Source,
    output: str,
    *,
    model_name: str = DEFAULT_MODEL_NAME,
    model_version: str = "1",
    registry: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
    strict: bool = False,
    date_forms: Sequence[str] = (),
    as_of: datetime | None = None,
    profile: bool = False,
) -> Run:
    """Ingest, clean, build features, preprocess and train, saving every intermediate dataset.

    The model is registered at ``<registry>/<model_name>/<model_version>``; ``registry`` defaults to
    ``<output>/models``. Segments are written to the run's ``training/segments`` and, if ``profile``
    is set, their business profiles to ``profiling/segments``. Recency is relative to ``as_of``.
    """
    run = _run_feature_stages(
        spark, files, output, asdict(settings), strict, date_forms, as_of
    )
    features_path = run.path("features", "customers")
    segments_path = run.path("training", "segments")
    _run_training_stages(spark, run, features_path, settings)

    def write_profiles(out: OutputPath) -> dict:
        profiles_df = reports.profile_segments(
            spark, segments_path, features_path
        ).coalesce(1)
        return write_table(
            profiles_df, out("segments"), customers=F.sum("customer_count")
        )

    if profile:
        run.stage("profiling", write_profiles)
    model = packages.load_model(spark, run.path("training", "model"))
    registry = registry or (run.folder / "models").path
    packages.register_model(spark, model, registry, model_name, model_version)
    return run


def run_scoring(
    spark: SparkSession,
    files: Source,
    registry: str | DataFrame,
    model_version: str,
    output: str,
    *,
    model_name: str = DEFAULT_MODEL_NAME,
    strict: bool = False,
    date_forms: Sequence[str] = (),
    as_of: datetime | None = None,
) -> Run:
    """Build features from new files the same way as in training, and score with a saved model.

    ``registry`` is a model registry directory or a DataFrame of model packages. Segments are
    written to the run's ``scoring/segments``. Recency is relative to ``as_of``.
    """
    model = packages.find_model(spark, registry, model_name, model_version)
    job_config = {"model": asdict(model)}
    run = _run_feature_stages(
        spark, files, output, job_config, strict, date_forms, as_of
    )
    features_path = run.path("features", "customers")
    run.stage(
        "scoring",
        lambda out: stages.score(spark, features_path, model, out("segments")),
    )
    return run


def check_parity(
    spark: SparkSession,
    customer_features: Source,
    output: str,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> Run:
    """Train, score the same customers with the reloaded model, and fail on any mismatch."""
    features_df = read_table(spark, customer_features)
    run = Run(
        spark, output, {"customers": fingerprint(features_df), **asdict(settings)}
    )
    _run_training_stages(spark, run, features_df, settings)
    model_path = run.path("training", "model")
    run.stage(
        "scoring",
        lambda out: stages.score(spark, features_df, model_path, out("segments")),
    )
    training_df = run.read("training", "segments")
    scoring_df = run.read("scoring", "segments")
    run.stage("parity", lambda _: require_same_segments(training_df, scoring_df))
    return run


def require_same_segments(training_df: DataFrame, scoring_df: DataFrame) -> dict:
    """Return agreement metrics for two segment tables, raising unless every customer matches."""
    metrics = compare_assignments(training_df, scoring_df).first().asDict()
    total_customers = (
        metrics["shared_customers"] + metrics["only_first"] + metrics["only_second"]
    )
    if not metrics["same_cluster"] == metrics["same_name"] == total_customers:
        raise DataQualityError(
            f"scoring does not reproduce the training segments: {metrics}"
        )
    return log_job_metrics("parity check", metrics)


def _run_feature_stages(
    spark: SparkSession,
    files: Source,
    output: str,
    job_config: Mapping,
    strict: bool,
    date_forms: Sequence[str],
    as_of: datetime | None,
) -> Run:
    """Initialise the run and execute the ingestion, cleaning and feature stages."""
    files = read_files(spark, files)
    options = {
        "strict": strict,
        "date_forms": date_forms,
        "as_of": as_of and as_of.isoformat(),
    }
    run = Run(spark, output, {"files": fingerprint(files), **options, **job_config})

    def ingest(out: OutputPath) -> dict:
        return stages.ingest(
            spark, files, out("lines"), out("rejected_files"), strict, date_forms
        )

    def clean(out: OutputPath) -> dict:
        output_paths = map(out, ["paid", "returns", "zero_price"])
        return stages.clean(
            spark, run.path("ingestion", "lines"), *output_paths, strict, out("totals")
        )

    def build_features(out: OutputPath) -> dict:
        return stages.write_features(
            run.read("cleaning", "totals"), out("customers"), as_of
        )

    run.stage("ingestion", ingest)
    run.stage("cleaning", clean)
    run.stage("features", build_features)
    return run


def _run_training_stages(
    spark: SparkSession, run: Run, customer_features: Source, settings: TrainingSettings
) -> None:
    def preprocess(out: OutputPath) -> dict:
        return stages.preprocess(
            spark, customer_features, out("matrix"), out("artefacts")
        )

    def train(out: OutputPath) -> dict:
        matrix_path, artefacts_path = (
            run.path("preprocessing", name) for name in ("matrix", "artefacts")
        )
        return stages.train(
            spark, matrix_path, artefacts_path, out("model"), out("segments"), settings
        )

    run.stage("preprocessing", preprocess)
    run.stage("training", train)
