"""Backfill point-in-time customer segments from raw extracts, without look-ahead bias."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col

from buyerlens.functions import lines as rules
from buyerlens.functions.elapsed import MAX_CALENDAR_MONTHS, month_start
from buyerlens.operators import cleaning, features, scoring
from buyerlens.operators.accounts import apply_per_customer
from buyerlens.plans import stages
from buyerlens.plans.runs import log_job_metrics
from buyerlens.plans.workflows import DEFAULT_MODEL_NAME
from buyerlens.schema import LINE_TYPES, MATRIX_COLUMNS
from buyerlens.sources import packages
from buyerlens.sources.scratch import materialize
from buyerlens.sources.storage import Location
from buyerlens.sources.tables import Source, read_with_schema, write_table
from buyerlens.validation import collect_bounded, require_named_segments

_DATE_COLUMN = "reference_date"


def backfill_segments(
    spark: SparkSession,
    files: Source,
    registry: str | DataFrame,
    model_version: str,
    output: str,
    reference_dates: Sequence[date] = (),
    model_name: str = DEFAULT_MODEL_NAME,
    date_forms: Sequence[str] = (),
) -> dict:
    """Score every customer as of each reference date, using only lines dated before that day.

    Reference dates default to the first day after each month with merchandise sales. Recency is
    relative to the reference date, and undated lines are excluded. All dates are computed in one
    pass over the lines. Overwrites ``history``, ``lines`` and ``rejected_files`` under ``output``.
    """
    model = packages.find_model(spark, registry, model_name, model_version)
    output_dir = Location(spark, output)
    lines_path, rejected_path = (
        (output_dir / name).path for name in ("lines", "rejected_files")
    )
    ingest_metrics = stages.ingest(
        spark, files, lines_path, rejected_path, date_forms=date_forms
    )
    lines = cleaning.identified_lines(read_with_schema(spark, lines_path, LINE_TYPES))
    cutoffs = {
        datetime.combine(day, time()) for day in reference_dates or _month_ends(lines)
    }

    def compute_running_totals(customer_lines: DataFrame) -> DataFrame:
        return features.running_totals(
            features.activity_from_clean_lines(customer_lines.distinct()), list(cutoffs)
        )

    totals = materialize(apply_per_customer(lines, compute_running_totals), "totals")
    dated_totals = totals.withColumn(_DATE_COLUMN, col("as_of").cast("date"))
    feature_table = features.build_feature_table(
        dated_totals, col("as_of"), keep=[_DATE_COLUMN]
    )
    scoring.require_scorable(feature_table, model, within=[_DATE_COLUMN])
    history = scoring.with_segment(feature_table, model)
    history = history.select(
        _DATE_COLUMN, *MATRIX_COLUMNS, "cluster_no", "segment_name"
    )
    require_named_segments(history, within=[_DATE_COLUMN])
    write_metrics = write_table(history, (output_dir / "history").path)
    return log_job_metrics(
        "backfill", ingest_metrics | {"reference_dates": len(cutoffs), **write_metrics}
    )


def _month_ends(lines: DataFrame) -> list[date]:
    merchandise = cleaning.merchandise(
        cleaning.classify_lines(lines.where(rules.is_paid()))
    )
    next_month_starts = (
        merchandise.select(add_months(month_start(col("invoice_date")), 1))
        .dropna()
        .distinct()
    )
    return [
        day
        for (day,) in collect_bounded(next_month_starts, MAX_CALENDAR_MONTHS, "months")
    ]
