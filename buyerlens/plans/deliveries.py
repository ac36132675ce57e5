"""Incrementally updated tables of clean lines, customer features and segments.

Each change is committed atomically as a new numbered part, so readers never see a partial write
and an interrupted run can safely be retried.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from buyerlens.functions import lines as rules
from buyerlens.functions.elapsed import MAX_CALENDAR_MONTHS, month_start
from buyerlens.model import SegmentModel
from buyerlens.operators import cleaning, features, requests
from buyerlens.operators.accounts import apply_per_customer
from buyerlens.operators.joins import semi_join
from buyerlens.plans.runs import log_job_metrics
from buyerlens.schema import (
    CUSTOMER_ID,
    FEATURE_TYPES,
    LINE_TYPES,
    SEGMENT_COLUMNS,
    SEGMENT_TYPES,
)
from buyerlens.session import run_concurrently
from buyerlens.sources.parts import AppendOnlyTable, SnapshotTable
from buyerlens.sources.scratch import materialize
from buyerlens.sources.storage import Location
from buyerlens.sources.tables import Source, read_table
from buyerlens.validation import (
    collect_bounded,
    conform_to_schema,
    conform_lines,
    require_named_segments,
)

_UPSERT_OUTCOMES = ("inserted", "changed", "confirmed", "kept")
_MONTH_COLUMN = "invoice_month"


class LineStore:
    """Deduplicated store of all identified lines received so far. Part 0 is the initial load.

    Parts are partitioned by invoice month, with undated lines in their own partition. Duplicate
    lines have the same date, so a merge only reads the months present in its delivery.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self.parts = AppendOnlyTable(
            Location(spark, root), LINE_TYPES | {_MONTH_COLUMN: "date"}, [_MONTH_COLUMN]
        )

    def start(self, lines: Source) -> None:
        """Write the initial table if it does not exist."""
        if not self.parts.numbers():
            identified = cleaning.identified_lines(read_table(self._spark, lines))
            self.parts.add(
                0, _with_month(apply_per_customer(identified, cleaning.clean_lines))
            )

    def merge(self, delivery: Source) -> dict:
        """Insert the delivery's identified lines that are not yet stored, and return row counts."""
        delivery = conform_lines(read_table(self._spark, delivery), "delivery")
        part_number = self.parts.last_number() + 1
        self.parts.add(
            part_number,
            _with_month(cleaning.find_new_lines(delivery, self._near(delivery))),
        )

        counts = delivery.agg(count("*"), count_if(rules.is_identified()))
        (received_count, identified_count), inserted_count = run_concurrently(
            self._spark, [counts.first, self.parts.read([part_number]).count]
        )
        metrics = {
            "inserted": inserted_count,
            "skipped": identified_count - inserted_count,
            "unidentified": received_count - identified_count,
        }
        return log_job_metrics("merge", metrics)

    def read(self) -> DataFrame:
        """Return all lines, with ``origin`` 'stored' for the initial load, otherwise 'inserted'."""
        part_numbers = self.parts.numbers()
        initial = self.parts.read(part_numbers[:1]).withColumn("origin", lit("stored"))
        inserted = self.parts.read(part_numbers[1:]).withColumn(
            "origin", lit("inserted")
        )
        return initial.union(inserted).drop(_MONTH_COLUMN)

    def _near(self, delivery: DataFrame) -> DataFrame:
        """Read stored lines, pruned to the month partitions of the delivery's identified lines."""
        delivery_months = (
            _with_month(cleaning.identified_lines(delivery))
            .select(_MONTH_COLUMN)
            .distinct()
        )
        months = [
            month
            for (month,) in collect_bounded(
                delivery_months, MAX_CALENDAR_MONTHS, "months"
            )
        ]
        partition_filter = col(_MONTH_COLUMN).isin(months) | (
            isnull(_MONTH_COLUMN) & lit(None in months)
        )
        return self.parts.read().where(partition_filter).drop(_MONTH_COLUMN)


class FeatureStore:
    """Incrementally maintained customer feature table, equivalent to a full rebuild from all lines.

    Feature version n covers line parts up to n. ``is_new`` flags customers absent from the initial
    table. Each version also stores ``as_of``, the reference timestamp for recency.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        root_dir = Location(spark, root)
        self.lines = LineStore(spark, (root_dir / "lines").path)
        column_types = FEATURE_TYPES | {"is_new": "boolean", "as_of": "timestamp_ntz"}
        self.versions = SnapshotTable(root_dir / "features", column_types)

    def start(self, lines: Source) -> None:
        """Write the initial lines and their feature table if they do not exist."""
        self.lines.start(lines)
        if not self.versions.numbers():
            totals = _materialize_customer_totals(self.lines.parts.read([0]))
            table = features.build_feature_table(totals).withColumn(
                "is_new", lit(False)
            )
            self._publish(0, table, features.default_as_of(totals))

    def refresh(self, delivery: Source) -> dict:
        """Merge a delivery, rebuild features for affected customers and update recency for all."""
        metrics = self.lines.merge(delivery)
        parts = self.lines.parts
        previous = self.versions.read_last()
        # Includes any lines that an interrupted refresh merged but did not apply.
        pending_lines = parts.read(parts.numbers(after=self.versions.last_number()))
        affected_lines = materialize(
            semi_join(parts.read(), pending_lines.select(CUSTOMER_ID)), "touched"
        )
        # An empty snapshot has no row to store as_of in, so recompute it from all lines.
        totals = _materialize_customer_totals(
            parts.read() if previous.isEmpty() else affected_lines
        )

        rebuilt = (
            features.build_feature_table(totals)
            .join(previous.select(CUSTOMER_ID, "is_new"), CUSTOMER_ID, "left")
            .fillna({"is_new": True})
        )
        unaffected = previous.drop("as_of").join(
            totals.select(CUSTOMER_ID), CUSTOMER_ID, "left_anti"
        )
        as_of = greatest(
            previous.agg(F.max("as_of")).scalar(), features.default_as_of(totals)
        )
        self._publish(parts.last_number(), unaffected.unionByName(rebuilt), as_of)
        return metrics | {"rebuilt_customers": totals.count()}

    def read(self) -> DataFrame:
        """Return the current feature table."""
        return self.versions.read_last().drop("as_of")

    def _publish(self, version: int, table: DataFrame, as_of: Column) -> None:
        snapshot = table.withColumns(
            {"as_of": as_of, "recency": features.recency(as_of)}
        )
        self.versions.add(version, snapshot, check=features.require_complete_features)


class SegmentStore:
    """Published segment assignments, with each customer's outcome from the latest upsert."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        root_dir = Location(spark, root)
        column_types = SEGMENT_TYPES | {
            "previous_cluster_no": "int",
            "outcome": "string",
        }
        self.versions = SnapshotTable(root_dir / "segments", column_types)
        self._quarantine = AppendOnlyTable(
            root_dir / "quarantine", requests.QUARANTINE_TYPES
        )

    def start(self, assignments: Source) -> None:
        """Write the initial table if it does not exist."""
        if self.versions.numbers():
            return
        table = conform_to_schema(
            read_table(self._spark, assignments), SEGMENT_TYPES, "segments"
        )
        audit_columns = {
            "previous_cluster_no": col("cluster_no"),
            "outcome": lit("kept"),
        }
        self.versions.add(
            0, table.withColumns(audit_columns), check=require_named_segments
        )

    def upsert(self, scoring_requests: Source, model: SegmentModel) -> dict:
        """Score and upsert each customer's latest valid request, and quarantine invalid requests."""
        incoming = read_table(self._spark, scoring_requests)
        table = _upsert_segments(self.read(), requests.score_latest(incoming, model))
        invalid = requests.filter_invalid_requests(incoming)
        self._quarantine.add(self._quarantine.last_number() + 1, invalid)
        self.versions.add(
            self.versions.last_number() + 1, table, check=require_named_segments
        )
        outcome_counts = [
            count_if(col("outcome") == name).alias(name) for name in _UPSERT_OUTCOMES
        ]
        return log_job_metrics(
            "upsert", self.read().agg(*outcome_counts).first().asDict()
        )

    def read(self) -> DataFrame:
        """Return the current segment table."""
        return self.versions.read_last()

    def quarantined(self) -> DataFrame:
        """Return all quarantined requests, deduplicated, with their validation errors."""
        return self._quarantine.read().distinct()


def _with_month(lines: DataFrame) -> DataFrame:
    return lines.withColumn(_MONTH_COLUMN, month_start(col("invoice_date")))


def _materialize_customer_totals(stored_lines: DataFrame) -> DataFrame:
    activity = features.activity_from_clean_lines(stored_lines)
    return materialize(apply_per_customer(activity, features.customer_totals), "totals")


def _upsert_segments(existing: DataFrame, updates: DataFrame) -> DataFrame:
    def select_segment_struct(segments: DataFrame, alias: str) -> DataFrame:
        return segments.select(CUSTOMER_ID, struct(*SEGMENT_COLUMNS[1:]).alias(alias))

    old, new = col("old"), col("new")
    outcome = (
        when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .when(old == new, "confirmed")
        .otherwise("changed")
    )
    return (
        select_segment_struct(existing, "old")
        .join(select_segment_struct(updates, "new"), CUSTOMER_ID, "full")
        .withColumns({"current": coalesce(new, old), "outcome": outcome})
        .select(
            CUSTOMER_ID,
            "current.*",
            old["cluster_no"].alias("previous_cluster_no"),
            "outcome",
        )
    )
