"""The six batch stages from raw extracts to customer segments.

Each stage accepts paths or DataFrames, validates before writing, overwrites its previous output,
and logs and returns its metrics.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit

from buyerlens.clustering.training import (
    validate_feature_matrix,
    assign_matrix_segments,
    train_model,
)
from buyerlens.errors import DataQualityError, ModelPackageError
from buyerlens.functions import lines as rules
from buyerlens.functions.numeric import null_to_zero
from buyerlens.model import DEFAULT_TRAINING_SETTINGS, SegmentModel, TrainingSettings
from buyerlens.operators import cleaning, features, ingestion, preprocessing, scoring
from buyerlens.operators.accounts import Accounts, distinct_routes, apply_per_customer
from buyerlens.operators.shapes import union_all
from buyerlens.plans.runs import log_job_metrics
from buyerlens.schema import LINE_COLUMNS, MODEL_FEATURES
from buyerlens.session import cached, run_concurrently
from buyerlens.sources import extracts, packages
from buyerlens.sources.scratch import materialize_with_metrics
from buyerlens.sources.splitting import WORKBOOK_FORMAT
from buyerlens.sources.tables import (
    Source,
    read_with_schema,
    read_table,
    write_table,
    write_verified,
)
from buyerlens.validation import conform_lines, require_named_segments

_CATEGORIES = (rules.MERCHANDISE, *dict.fromkeys(rules.PURCHASE_CHARGES.values()))


def land_raw(
    spark: SparkSession,
    files: Source,
    file_format: str,
    output: str,
    unreadable_output: str,
) -> dict:
    """Land files of the given format as raw strings and write a list of the unreadable files."""
    files_df = extracts.read_files(spark, files).where(
        extracts.infer_format_from_extension() == file_format
    )
    sheet_columns = ["sheet_name"] if file_format == WORKBOOK_FORMAT else []
    with cached(extracts.land(files_df)) as raw_df:
        records_df = extracts.records(raw_df).select(
            "file_id", "row_no", *sheet_columns, *LINE_COLUMNS
        )
        row_count = write_verified(records_df, output)
        unreadable_metrics = write_table(
            extracts.unreadable_files(raw_df), unreadable_output
        )
    return log_job_metrics(
        "landing", {"rows": row_count, "unreadable_files": unreadable_metrics["rows"]}
    )


def ingest(
    spark: SparkSession,
    files: Source,
    output: str,
    rejected_output: str | None = None,
    strict: bool = False,
    date_forms: Sequence[str] = (),
) -> dict:
    """Validate and cast a folder of CSV and workbook extracts, and write one Parquet dataset.

    A file is rejected entirely if it is unreadable, lacks a column or has an invalid value.
    Rejected files and their reasons are listed at ``rejected_output`` (``<output>_rejected`` by
    default). In strict mode, any rejection then fails the job before the dataset is written.
    ``date_forms`` lists date formats to accept besides the standard ones, e.g. ``yyyy-MM-dd``.
    """
    rejected_output = rejected_output or f"{str(output).rstrip('/')}_rejected"
    raw_df = extracts.land(extracts.read_files(spark, files))
    observation = Observation()
    count_exprs = F.count("*").alias("files"), null_to_zero(F.sum("data_rows")).alias(
        "raw_rows"
    )
    with cached(ingestion.cast_raw_columns(raw_df, date_forms)) as typed_df:
        validation_df = ingestion.validate_typed_files(typed_df).observe(
            observation, *count_exprs
        )
        rejected_count = write_table(
            validation_df.where(ingestion.is_rejected()), rejected_output
        )["rows"]
        if strict and rejected_count:
            raise DataQualityError(
                f"{rejected_count} file(s) were rejected; see {rejected_output}"
            )
        rejected_df = read_with_schema(
            spark, rejected_output, ingestion.FILE_VALIDATION_TYPES
        )
        write_metrics = write_table(
            ingestion.accepted_lines(typed_df, rejected_df, rejected_count), output
        )
    metrics = observation.get | {
        "rejected_files": rejected_count,
        "validated_rows": write_metrics["rows"],
    }
    return log_job_metrics("ingestion", metrics)


def clean(
    spark: SparkSession,
    lines: Source,
    paid_output: str,
    returns_output: str,
    zero_price_output: str,
    strict: bool = True,
    totals_output: str | None = None,
) -> dict:
    """Drop duplicates and lines with no customer ID; write paid, returns and zero-price datasets.

    In strict mode, a mismatch between a line's cancellation flag and quantity sign fails the job
    before anything is written. All outputs share one scan and one deduplication, including the
    customer totals at ``totals_output``, which let :func:`write_features` avoid a second shuffle.
    """
    lines = conform_lines(read_table(spark, lines))
    accounts = Accounts.of(lines)
    conditions = {
        "clean_rows": lit(True),
        "mismatched_rows": rules.has_sign_mismatch(),
        "return_rows": rules.is_cancellation(),
        "zero_price_rows": rules.is_zero_price(),
        "unassigned_rows": rules.dataset() == rules.UNASSIGNED,
    }
    category_counts = {name: count_if(rules.in_category(name)) for name in _CATEGORIES}
    with distinct_routes(lines, accounts) as branches:
        deduplicated_df = union_all(branches)
        count_exprs = [
            count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        counts = deduplicated_df.agg(*count_exprs).first()
        if strict:
            cleaning.require_no_mismatches(counts["mismatched_rows"])
        classified_df = cleaning.classify_lines(deduplicated_df)
        write_tasks = [
            partial(
                write_table,
                classified_df.where(rules.is_paid()),
                paid_output,
                **category_counts,
            ),
            partial(
                write_table,
                deduplicated_df.where(rules.is_cancellation()),
                returns_output,
            ),
            partial(
                write_table,
                classified_df.where(rules.is_zero_price()),
                zero_price_output,
            ),
        ]
        if totals_output:
            branch_totals = (
                features.customer_totals(features.activity_from_clean_lines(df))
                for df in branches
            )
            write_tasks.append(
                partial(write_table, union_all(branch_totals), totals_output)
            )
        paid_metrics, *_ = run_concurrently(spark, write_tasks)
    metrics = {
        "source_rows": accounts.all_lines,
        "unidentified_rows": accounts.all_lines - accounts.identified_lines,
        "repeated_rows": accounts.identified_lines - counts["clean_rows"],
        **counts.asDict(),
        "paid_rows": paid_metrics["rows"],
        "paid_rows_by_category": {name: paid_metrics[name] for name in _CATEGORIES},
    }
    return log_job_metrics("cleaning", metrics)


def build_features(
    spark: SparkSession,
    paid: Source,
    returns: Source,
    output: str,
    as_of: datetime | None = None,
) -> dict:
    """Write one feature row per customer and count the excluded customers."""
    activity_df = features.activity_from_datasets(
        read_table(spark, paid), read_table(spark, returns)
    )
    return write_features(
        apply_per_customer(activity_df, features.customer_totals), output, as_of
    )


def write_features(
    totals: DataFrame, output: str, as_of: datetime | None = None
) -> dict:
    """Write the feature table as :func:`build_features` does, from precomputed customer totals."""
    reason = features.exclusion_reason()
    count_exprs = {
        name: count_if(reason == name) for name in features.EXCLUSION_REASONS
    }
    totals, counts = materialize_with_metrics(totals, "totals", **count_exprs)
    features_df = features.build_feature_table(totals, as_of)
    features.require_complete_features(features_df)
    write_metrics = write_table(features_df, output)
    exclusion_counts = {name: count for name, count in counts.items() if count}
    return log_job_metrics(
        "features", {"customers": write_metrics["rows"], "left_out": exclusion_counts}
    )


def preprocess(
    spark: SparkSession, customer_features: Source, output: str, artefacts: str
) -> dict:
    """Write the clustering matrix and save the fitted scaler for training and scoring."""
    features_df = read_table(spark, customer_features)
    scaler = preprocessing.fit_scaler(features_df)
    write_metrics = write_table(preprocessing.apply_scaler(features_df, scaler), output)
    packages.save_scaler(spark, scaler, artefacts)
    return log_job_metrics(
        "preprocessing",
        {"customers": write_metrics["rows"], "features": len(scaler.means)},
    )


def train(
    spark: SparkSession,
    matrix: Source,
    artefacts: str,
    model_output: str,
    segments_output: str,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> dict:
    """Fit and evaluate k-means; save the model package and write each customer's segment."""
    matrix = read_table(spark, matrix)
    scaler = packages.load_scaler(spark, artefacts)
    if scaler.spec.features != MODEL_FEATURES:
        raise ModelPackageError(
            f"the preprocessing in {artefacts} is for other features"
        )
    validate_feature_matrix(matrix)
    model = train_model(matrix, scaler, settings)
    segments_df = assign_matrix_segments(matrix, model)
    require_named_segments(segments_df)
    packages.save_model(spark, model, model_output)
    write_metrics = write_segments(segments_df, model, segments_output)
    return log_job_metrics("training", {**model.training, **write_metrics})


def score(
    spark: SparkSession,
    customer_features: Source,
    model: SegmentModel | str,
    output: str,
) -> dict:
    """Score customers with a saved model, without refitting, and write their segments."""
    if not isinstance(model, SegmentModel):
        model = packages.load_model(spark, model)
    features_df = read_table(spark, customer_features)
    scoring.require_scorable(features_df, model)
    segments_df = scoring.assign_segments(features_df, model)
    return log_job_metrics("scoring", write_segments(segments_df, model, output))


def write_segments(segments: DataFrame, model: SegmentModel, output: str) -> dict:
    """Write segment assignments and return the total and per-segment customer counts."""
    segment_names = model.segment_names
    sizes = array(*[count_if(col("segment_name") == name) for name in segment_names])
    write_metrics = write_table(segments, output, sizes=sizes)
    counts_by_segment = dict(zip(segment_names, write_metrics["sizes"]))
    return {
        "customers": write_metrics["rows"],
        "customers_by_segment": counts_by_segment,
    }
