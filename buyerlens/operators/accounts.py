"""Skew-aware per-customer transformations of invoice lines with a single shuffle.

By default, Spark deduplicates by shuffling on all columns. That is robust to skew, but it spreads
each customer across all partitions, so every later step keyed by invoice, product or customer
reshuffles nearly all rows. Partitioning by customer first avoids those shuffles, but would put a
large account in one task. The input is therefore split into two branches that run the same logic:

* regular customers are partitioned by customer, once;
* large (skewed) accounts use Spark's default plan, which deduplicates map-side and then shuffles.

The branch affects only performance. Both produce the same rows.

Nearly all lines are distinct, so an aggregating task holds its entire input in memory, at roughly
twenty times its stored size. Both branches therefore derive their partition count from row count.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    least,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from buyerlens.functions.numeric import null_to_zero
from buyerlens.operators.joins import Lookup
from buyerlens.schema import CUSTOMER_ID
from buyerlens.session import cached
from buyerlens.sources.scratch import materialize_with_metrics

# An account is skewed above this share of identified lines, clamped to the two row counts below.
_SKEW_SHARE_THRESHOLD = 0.01
_SKEW_ROW_THRESHOLD = 250
_ALWAYS_LARGE = 1_000_000

_LINES_PER_TASK = 400_000


@dataclass(frozen=True)
class Accounts:
    """Skew statistics: a lookup of customers too large for a single task, plus row counts."""

    large: Lookup
    large_lines: int
    all_lines: int
    identified_lines: int

    @classmethod
    def of(cls, lines: DataFrame) -> "Accounts":
        """Count rows and detect skewed accounts in one job over the customer column."""
        counts_df = lines.groupBy(CUSTOMER_ID).count()
        observation = Observation()
        row_count = col("count")
        is_identified = isnotnull(CUSTOMER_ID)
        identified_count = null_to_zero(F.sum(when(is_identified, row_count)))
        raw_threshold = counts_df.agg(identified_count).scalar() * _SKEW_SHARE_THRESHOLD
        threshold = least(
            greatest(raw_threshold, lit(_SKEW_ROW_THRESHOLD)), lit(_ALWAYS_LARGE)
        )
        totals = null_to_zero(F.sum(row_count)).alias(
            "all_lines"
        ), identified_count.alias("identified_lines")
        skewed_df = counts_df.observe(observation, *totals).where(row_count > threshold)
        materialized_df, metrics = materialize_with_metrics(
            skewed_df,
            "accounts",
            accounts=F.count("*"),
            lines=null_to_zero(F.sum(row_count)),
        )
        keys_df = materialized_df.select(
            CUSTOMER_ID, col(CUSTOMER_ID).alias("_account")
        )
        return cls(
            Lookup.of_numbers(keys_df, metrics["accounts"]),
            metrics["lines"],
            **observation.get,
        )


def apply_per_customer(
    lines: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to lines with a customer id. It must process customers independently.

    This eagerly runs a job over the customer column. Each regular customer's rows stay co-located,
    so the result compresses well and later aggregations reduce it within each partition.
    """
    return apply_per_account(lines.where(isnotnull(CUSTOMER_ID)), transform)


def apply_per_account(
    lines: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """As :func:`per_customer`, with the lines that name no customer as one more account."""
    accounts = Accounts.of(lines)
    regular_count = accounts.all_lines - accounts.large_lines
    if not accounts.large_lines:
        return transform(_repartition_by_customer(lines, regular_count))
    regular_df = _repartition_by_customer(
        accounts.large.join(lines, [CUSTOMER_ID], "left_anti"), regular_count
    )
    skewed_df = accounts.large.join(lines, [CUSTOMER_ID], "left_semi")
    if accounts.large_lines > _LINES_PER_TASK:
        skewed_df = skewed_df.repartition(
            _choose_partition_count(lines, accounts.large_lines), _salt_key(lines)
        )
    return transform(regular_df).unionByName(transform(skewed_df))


@contextmanager
def distinct_routes(lines: DataFrame, accounts: Accounts) -> Iterator[list[DataFrame]]:
    """Yield each branch's deduplicated lines with a customer id, cached so actions share one scan.

    Skewed customer ids are salted to spread their lines across partitions. That leaves at most one
    copy of a line per input partition, so the skewed branch deduplicates again after unsalting.
    """
    skewed_id = col("_account")
    flagged_df = accounts.large.join(
        lines.where(isnotnull(CUSTOMER_ID)), [CUSTOMER_ID], "left"
    )
    salt = _salt_key(lines)
    salted_df = flagged_df.withColumn(
        CUSTOMER_ID, when(skewed_id.isNull(), col(CUSTOMER_ID)).otherwise(salt)
    )
    with cached(
        _repartition_by_customer(salted_df, accounts.identified_lines).distinct()
    ) as cached_df:
        regular_df = cached_df.where(skewed_id.isNull())
        skewed_df = cached_df.where(skewed_id.isNotNull()).withColumn(
            CUSTOMER_ID, skewed_id
        )
        yield [regular_df.drop("_account"), skewed_df.drop("_account").distinct()]


def _repartition_by_customer(lines: DataFrame, count: int) -> DataFrame:
    """Repartition by customer. Spark picks the partition count if ``count`` rows fit one task."""
    if count <= _LINES_PER_TASK:
        return lines.repartition(CUSTOMER_ID)
    return lines.repartition(_choose_partition_count(lines, count), CUSTOMER_ID)


def _choose_partition_count(lines: DataFrame, count: int) -> int:
    """Return the partition count for ``count`` rows, rounded up to a multiple of the core count."""
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return cores * math.ceil(count / (cores * _LINES_PER_TASK))


def _salt_key(lines: DataFrame) -> Column:
    """Build a salt that spreads even duplicate rows and is stable across task retries."""
    return xxhash64(*lines.columns, spark_partition_id())
