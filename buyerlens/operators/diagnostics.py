"""Customer feature diagnostics: integrity, sparsity, skewness, outliers and tails."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_distinct,
    count_if,
    inline,
    isnan,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from buyerlens.functions.numeric import is_finite, percent, sample_skewness
from buyerlens.operators.preprocessing import transformed
from buyerlens.operators.quantiles import describe, exact_quantiles
from buyerlens.operators.shapes import (
    labelled_aggregates,
    unpivot_values,
    fill_missing_labels,
)
from buyerlens.schema import (
    CANDIDATE_FEATURES,
    CUSTOMER_ID,
    FEATURE_COLUMNS,
    NUMERIC_FEATURES,
    PURCHASE_INTERVAL,
)
from buyerlens.sources.tables import materialize_for_broadcast

# Candidate features that are 0 for most customers.
SPARSE_FEATURES = (
    "postage_spend",
    "postage_invoices",
    "postage_invoice_share",
    "return_invoices",
    "merchandise_return_value",
    "observed_merchandise_return_value_rate",
)

# Candidate features with extreme values for the largest customers.
VOLUME_FEATURES = (
    "frequency",
    "monetary_value",
    "average_order_value",
    "unique_products",
    "total_quantity",
    "average_quantity_per_order",
)

_IQR_MULTIPLIER = 1.5


def audit_feature_table(features: DataFrame) -> DataFrame:
    """Report the count and percentage of customers for each integrity and behaviour check."""
    required_cols = [name for name in FEATURE_COLUMNS if name != PURCHASE_INTERVAL]
    not_finite = [isnotnull(name) & ~is_finite(col(name)) for name in NUMERIC_FEATURES]
    share = col("postage_invoice_share")
    findings = {
        "customers": F.count("*"),
        "repeated_ids": F.count("*")
        - features.agg(count_distinct(CUSTOMER_ID)).scalar(),
        "incomplete": count_if(reduce(or_, map(isnull, required_cols))),
        "not_finite": count_if(reduce(or_, not_finite)),
        "share_out_of_range": count_if(~isnan(share) & ~share.between(0, 1)),
        "non_positive_spend": count_if(col("monetary_value") <= 0),
        "zero_tenure": count_if(col("customer_tenure_days") == 0),
        "no_interval": count_if(isnull(PURCHASE_INTERVAL)),
        "repeat_customers": count_if(col("repeat_customer") == 1),
        "with_postage": count_if(col("has_postage") == 1),
        "with_returns": count_if(col("return_invoices") > 0),
        "with_merchandise_returns": count_if(col("has_merchandise_return") == 1),
    }
    aggregates = {
        finding: {
            "customer_count": count,
            "customer_percent": percent(count, F.count("*")),
        }
        for finding, count in findings.items()
    }
    return labelled_aggregates(features, "finding", aggregates)


def summary_statistics(features: DataFrame) -> DataFrame:
    """Compute count, nulls, mean, stddev, min, max and exact quartiles per numeric feature."""
    missing_count = F.count("*") - F.count("value")
    statistics = describe(
        unpivot_values(features, NUMERIC_FEATURES),
        ["feature"],
        missing_count=missing_count,
        missing_percent=percent(missing_count, F.count("*")),
    )
    return fill_missing_labels(statistics, "feature", NUMERIC_FEATURES)


def sparsity(features: DataFrame) -> DataFrame:
    """Count zero and positive values for each candidate feature.

    For sparse features, also compute the skewness of the positive values.
    """
    value = col("value")
    zero_count = count_if(value == 0)
    positive_count = count_if(value > 0)
    skewness = sample_skewness(when(value > 0, value))
    report = (
        unpivot_values(features, CANDIDATE_FEATURES)
        .groupBy("feature")
        .agg(
            zero_count.alias("zero_count"),
            percent(zero_count, F.count("*")).alias("zero_percent"),
            positive_count.alias("positive_count"),
            percent(positive_count, F.count("*")).alias("positive_percent"),
            when(col("feature").isin(*SPARSE_FEATURES), skewness).alias(
                "positive_skewness"
            ),
        )
    )
    return fill_missing_labels(report, "feature", CANDIDATE_FEATURES)


def compare_skewness(features: DataFrame) -> DataFrame:
    """Compare each candidate feature's skewness before and after the log transform step."""
    pairs = [
        struct(
            lit(name).alias("feature"),
            col(name).cast("double").alias("before"),
            value.cast("double").alias("after"),
        )
        for name, value in transformed(CANDIDATE_FEATURES).items()
    ]
    before = sample_skewness(col("before"))
    after = sample_skewness(col("after"))
    report = (
        features.select(inline(array(*pairs)))
        .groupBy("feature")
        .agg(
            before.alias("skewness_before"),
            after.alias("skewness_after"),
            F.abs(before).alias("absolute_before"),
            F.abs(after).alias("absolute_after"),
            (F.abs(before) - F.abs(after)).alias("improvement"),
        )
    )
    return fill_missing_labels(report, "feature", CANDIDATE_FEATURES)


def iqr_outliers(features: DataFrame) -> DataFrame:
    """Compute IQR bounds per transformed candidate and count customers strictly outside them."""
    values = unpivot_values(features, transformed(CANDIDATE_FEATURES))
    quartiles = exact_quantiles(values, ["feature"], {"q1": 0.25, "q3": 0.75})
    margin = (col("q3") - col("q1")) * _IQR_MULTIPLIER
    bounds = materialize_for_broadcast(
        quartiles, len(CANDIDATE_FEATURES), "candidates"
    ).withColumns(
        {"lower_bound": col("q1") - margin, "upper_bound": col("q3") + margin}
    )
    outlier_count = count_if(
        ~col("value").between(col("lower_bound"), col("upper_bound"))
    )
    report = (
        values.join(broadcast(bounds), "feature")
        .groupBy(*bounds.columns)
        .agg(
            outlier_count.alias("outlier_count"),
            percent(outlier_count, F.count("*")).alias("outlier_percent"),
        )
    )
    return fill_missing_labels(report, "feature", CANDIDATE_FEATURES)


def upper_tails(features: DataFrame) -> DataFrame:
    """Compute upper percentiles and the max-to-p99 ratio for each transformed volume feature."""
    probabilities = {"p95": 0.95, "p99": 0.99, "p99_5": 0.995, "maximum": 1.0}
    values = unpivot_values(features, transformed(VOLUME_FEATURES))
    quantiles = exact_quantiles(values, ["feature"], probabilities)
    tails = fill_missing_labels(quantiles, "feature", VOLUME_FEATURES)
    return tails.withColumn("max_to_p99", try_divide("maximum", "p99"))
