"""Agreement metrics for comparing segmentations of the same customers."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from buyerlens.functions.numeric import null_to_zero
from buyerlens.operators.shapes import percent_of_group
from buyerlens.schema import CUSTOMER_ID
from buyerlens.sources.tables import create_small_table
from buyerlens.validation import collect_bounded

# Runs are identified by their date, so this allows for centuries of daily runs.
MAX_RUNS = 100_000


def adjusted_rand_index(
    crosstab: DataFrame,
    keys: Sequence[str],
    first_col: str,
    second_col: str,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute the adjusted Rand index between two label columns for each group.

    ``crosstab`` holds the number of ``customers`` for each label combination. Customer pairs are
    counted as exact decimals because the counts can easily overflow 64-bit integers.
    """
    count = col("customers")

    def count_pairs(group_size: Column) -> Column:
        return F.sum(
            count.cast("decimal(18, 0)") * (group_size - 1).cast("decimal(18, 0)")
        )

    partitioned = crosstab.repartition(*keys) if keys else crosstab
    with_sizes = partitioned.withColumns(
        {
            f"{label}_size": F.sum(count).over(Window.partitionBy(*keys, label))
            for label in (first_col, second_col)
        }
    )
    customers = F.sum(count).cast("decimal(18, 0)")
    both = count_pairs(count)
    only_first = count_pairs(col(f"{first_col}_size")) - both
    only_second = count_pairs(col(f"{second_col}_size")) - both
    neither = customers * (customers - 1) - both - only_first - only_second
    a, b, c, d = (
        pairs.cast("double") for pairs in (both, only_first, only_second, neither)
    )
    ari = try_divide(2 * (a * d - b * c), (a + b) * (b + d) + (a + c) * (c + d))
    return with_sizes.groupBy(*keys).agg(
        *[agg.alias(name) for name, agg in extra_aggs.items()],
        when(customers > 1, coalesce(ari, lit(1.0))).alias("adjusted_rand_index"),
    )


def compare_assignments(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return a one-row summary of customer, cluster and name agreement for two segment tables."""

    def select_labels(segments: DataFrame, side: str) -> DataFrame:
        return segments.select(
            CUSTOMER_ID,
            col("cluster_no").alias(side),
            col("segment_name").alias(f"{side}_name"),
        )

    def count_customers(condition: Column) -> Column:
        return null_to_zero(F.sum(when(condition, col("count"))))

    in_first = col("first").isNotNull()
    in_second = col("second").isNotNull()
    crosstab = (
        select_labels(first, "first")
        .join(select_labels(second, "second"), CUSTOMER_ID, "full")
        .withColumn("named_alike", col("first_name") == col("second_name"))
        .groupBy("first", "second", "named_alike")
        .count()
        .withColumn("customers", when(in_first & in_second, col("count")).otherwise(0))
    )
    return adjusted_rand_index(
        crosstab,
        [],
        "first",
        "second",
        shared_customers=count_customers(in_first & in_second),
        only_first=count_customers(~in_second),
        only_second=count_customers(~in_first),
        same_cluster=count_customers(col("first") == col("second")),
        same_name=count_customers(col("named_alike")),
    )


def run_agreement(history: DataFrame) -> DataFrame:
    """Compare each pair of runs by shared customers, clusters, names and adjusted Rand index.

    Customers with the same sequence of assignments (``path``) are aggregated first. Runs are then
    compared once per distinct path instead of per customer, and the history is shuffled only once.
    """
    assignment = struct("run_date", "cluster_no", "segment_name")
    paths = (
        history.groupBy(CUSTOMER_ID)
        .agg(sort_array(collect_list(assignment)).alias("path"))
        .groupBy("path")
        .count()
    )
    names_match = col("earlier.segment_name") == col("later.segment_name")
    crosstab = (
        _explode_run_pairs(paths)
        .groupBy(
            col("earlier.run_date").alias("earlier_run"),
            col("later.run_date").alias("later_run"),
            col("earlier.cluster_no").alias("before"),
            col("later.cluster_no").alias("after"),
        )
        .agg(
            F.sum("count").alias("customers"),
            F.sum(when(names_match, col("count"))).alias("named_alike"),
        )
    )
    run_keys = ["earlier_run", "later_run"]
    agreement = adjusted_rand_index(
        crosstab,
        run_keys,
        "before",
        "after",
        shared=F.sum("customers"),
        same_cluster=F.sum(when(col("before") == col("after"), col("customers"))),
        same_name=F.sum("named_alike"),
    )
    sizes = history.groupBy("run_date").count()
    all_runs = sizes.agg(
        sort_array(collect_list(struct("run_date", "count"))).alias("path")
    )
    run_pairs = _explode_run_pairs(all_runs).withColumns(
        {"earlier_run": col("earlier.run_date"), "later_run": col("later.run_date")}
    )
    shared_count = null_to_zero("shared")
    return run_pairs.join(agreement, run_keys, "left").select(
        *run_keys,
        shared_count.alias("shared_customers"),
        (col("earlier.count") - shared_count).alias("only_earlier"),
        (col("later.count") - shared_count).alias("only_later"),
        null_to_zero("same_cluster").alias("same_cluster"),
        null_to_zero("same_name").alias("same_name"),
        "adjusted_rand_index",
    )


def segment_migration(history: DataFrame) -> DataFrame:
    """Count customers per cluster transition between consecutive runs.

    A null cluster means the customer is absent from that run.
    """
    runs = collect_bounded(history.select("run_date").distinct(), MAX_RUNS, "runs")
    dates = sorted(run.run_date for run in runs)
    # Each run belongs to at most two pairs, so this table has at most two rows per run.
    run_pairs = create_small_table(
        history.sparkSession,
        [(run, *pair) for pair in pairwise(dates) for run in pair],
        {"run_date": "date", "from_run": "date", "to_run": "date"},
    )

    def get_cluster(run_col: str) -> Column:
        return F.max(when(col("run_date") == col(run_col), col("cluster_no")))

    from_percent = percent_of_group("customer_count", ["from_run", "from_cluster_no"])
    return (
        history.join(broadcast(run_pairs), "run_date")
        .groupBy("from_run", "to_run", CUSTOMER_ID)
        .agg(
            get_cluster("from_run").alias("from_cluster_no"),
            get_cluster("to_run").alias("to_cluster_no"),
        )
        .groupBy("from_run", "to_run", "from_cluster_no", "to_cluster_no")
        .agg(F.count("*").alias("customer_count"))
        .withColumn("from_percent", from_percent)
    )


def _explode_run_pairs(paths: DataFrame) -> DataFrame:
    """Explode ``path`` (at most one entry per run date) into ``earlier`` and ``later`` pairs."""
    later_runs = F.slice("path", col("position") + 2, array_size("path"))
    return (
        paths.select("*", posexplode("path").alias("position", "earlier"))
        .withColumn("later", explode(later_runs))
        .drop("path", "position")
    )
