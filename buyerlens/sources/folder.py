"""Readers for the standard input tables used by the built-in queries."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from buyerlens import schema
from buyerlens.sources.storage import Location
from buyerlens.sources.tables import read_table
from buyerlens.validation import conform_to_schema

# Paths of standard tables relative to the output directory of a training or scoring run.
_RUN_TABLE_PATHS = {
    "invoice_lines": "ingestion/lines",
    "customer_profiles": "features/customers",
}


@dataclass(frozen=True)
class DataFolder:
    """A directory containing the standard tables as ``<name>.parquet``, or the output of a run."""

    spark: SparkSession
    root: str

    def path(self, table_name: str) -> str:
        """Resolve a table's path, preferring run output if it exists."""
        if table_name in _RUN_TABLE_PATHS:
            run_location = Location(
                self.spark, f"{self.root}/{_RUN_TABLE_PATHS[table_name]}"
            )
            if run_location.exists():
                return run_location.path
        return f"{self.root}/{table_name}.parquet"

    def invoice_lines(self) -> DataFrame:
        """Read the typed but uncleaned invoice lines."""
        return self._read("invoice_lines", schema.LINE_TYPES)

    def next_delivery(self) -> DataFrame:
        """Read the next batch of invoice lines, which may overlap the first."""
        return self._read("invoice_lines_next", schema.LINE_TYPES)

    def extract_files(self) -> DataFrame:
        """Read the raw CSV and Excel extracts, one row per received file."""
        return self._read("extract_files", schema.FILE_TYPES)

    def customer_profiles(self) -> DataFrame:
        """Read the stored customer feature table."""
        return self._read("customer_profiles", schema.FEATURE_TYPES)

    def scoring_requests(self) -> DataFrame:
        """Read the unvalidated feature rows submitted for scoring."""
        return self._read("scoring_requests", schema.REQUEST_TYPES)

    def segment_history(self) -> DataFrame:
        """Read historical segment assignments, one row per customer and run date."""
        return self._read("segment_history", schema.HISTORY_TYPES)

    def model_packages(self) -> DataFrame:
        """Read the model registry, one row per version."""
        return self._read("model_packages", schema.PACKAGE_TYPES)

    def _read(self, table_name: str, column_types: Mapping[str, str]) -> DataFrame:
        return conform_to_schema(
            read_table(self.spark, self.path(table_name)), column_types, table_name
        )
