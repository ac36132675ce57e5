"""Validate and score external feature rows, which may be duplicated, late-arriving or invalid."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    isnan,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from buyerlens.model import SegmentModel
from buyerlens.operators.preprocessing import summarize_scaling
from buyerlens.operators.scoring import with_segment
from buyerlens.schema import (
    CANDIDATE_FEATURES,
    CUSTOMER_ID,
    LOG_TRANSFORM_FEATURES,
    REQUEST_TYPES,
)
from buyerlens.validation import conform_to_schema

SCORED_REQUEST_TYPES = {
    "customer_id": "bigint",
    "request_id": "bigint",
    "submitted_at": "timestamp_ntz",
    "cluster_no": "int",
    "segment_name": "string",
}
QUARANTINE_TYPES = {
    **REQUEST_TYPES,
    "faults": "array<struct<column_name:string,fault:string>>",
}


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return requests that have a customer ID and whose features can all be transformed."""
    return _conform_requests(requests).where(_is_valid())


def filter_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return deduplicated invalid requests, with their validation errors in ``faults``."""
    error_structs = [
        when(
            error.isNotNull(),
            struct(lit(name).alias("column_name"), error.alias("fault")),
        )
        for name, error in _validation_errors().items()
    ]
    invalid = (
        _conform_requests(requests).where(~coalesce(_is_valid(), lit(False))).distinct()
    )
    return invalid.withColumn("faults", array_compact(array(*error_structs)))


def list_validation_errors(requests: DataFrame) -> DataFrame:
    """Return all errors that would fail batch scoring, one row per request and invalid column."""
    request_keys = (
        _conform_requests(requests).select("request_id", CUSTOMER_ID).dropna()
    )
    # Find duplicates by anti-joining the single-request customers. This puts request_id in the
    # join key, which avoids skew no matter how many requests one customer sends.
    single_requests = (
        request_keys.groupBy(CUSTOMER_ID)
        .agg(
            F.min("request_id").alias("request_id"),
            F.max("request_id").alias("highest"),
        )
        .where(col("request_id") == col("highest"))
    )
    duplicate_errors = (
        request_keys.distinct()
        .join(single_requests, ["request_id", CUSTOMER_ID], "left_anti")
        .withColumns({"column_name": lit(CUSTOMER_ID), "fault": lit("repeated")})
    )
    value_errors = filter_invalid_requests(requests).select(
        "request_id", CUSTOMER_ID, inline("faults")
    )
    return value_errors.unionByName(duplicate_errors).select(
        "request_id", "column_name", CUSTOMER_ID, "fault"
    )


def score_latest(requests: DataFrame, model: SegmentModel) -> DataFrame:
    """Assign each customer a segment based on their latest valid request."""
    return latest_per_customer(with_segment(filter_valid_requests(requests), model))


def latest_per_customer(scored: DataFrame) -> DataFrame:
    """Return each customer's latest scored request, breaking ties by highest ``request_id``."""
    latest = F.max(struct("submitted_at", "request_id", "cluster_no", "segment_name"))
    latest_requests = (
        scored.groupBy(CUSTOMER_ID)
        .agg(latest.alias("latest"))
        .select(CUSTOMER_ID, "latest.*")
    )
    return latest_requests.select(*SCORED_REQUEST_TYPES)


def feature_drift(requests: DataFrame, model: SegmentModel) -> DataFrame:
    """Summarize the scaled features of valid requests; mean 0 and stddev 1 indicate no drift."""
    return summarize_scaling(
        filter_valid_requests(requests).distinct(), model.scaler
    ).select(
        "feature",
        col("customers").alias("request_count"),
        "scaled_mean",
        "scaled_std",
        "scaled_min",
        "scaled_max",
    )


def _conform_requests(requests: DataFrame) -> DataFrame:
    return conform_to_schema(requests, REQUEST_TYPES, "scoring requests")


def _validation_errors() -> dict[str, Column]:
    """Map each validated column to an expression giving its error code, or null if it is valid."""
    errors = {CUSTOMER_ID: when(isnull(CUSTOMER_ID), "missing")}
    for name in CANDIDATE_FEATURES:
        value = col(name)
        errors[name] = (
            when(value.isNull() | isnan(value), "missing")
            .when(F.abs(value) == math.inf, "infinite")
            .when(value <= _lower_limit(name), "outside_log_domain")
        )
    return errors


def _is_valid() -> Column:
    """Build a predicate: true if a request has no :func:`_validation_errors`, else false or null."""
    # Spark orders NaN above infinity, so the upper bound excludes both.
    range_checks = [
        (col(name) > _lower_limit(name)) & (col(name) < math.inf)
        for name in CANDIDATE_FEATURES
    ]
    return reduce(and_, range_checks, isnotnull(CUSTOMER_ID))


def _lower_limit(feature: str) -> float:
    return -1.0 if feature in LOG_TRANSFORM_FEATURES else -math.inf
