"""Streaming job that scores requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from buyerlens.model import SegmentModel
from buyerlens.operators import requests
from buyerlens.schema import REQUEST_TYPES
from buyerlens.sources.parts import AppendOnlyTable, MergeOnReadTable
from buyerlens.streaming.job import StreamJob
from buyerlens.validation import conform_to_schema


class ScoringStream(StreamJob):
    """Assigns each customer a segment from their latest valid request and quarantines invalid ones.

    The output table deduplicates by submission time rather than arrival order, so the stream is
    stateless and a late-arriving request never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, root: str, model: SegmentModel) -> None:
        super().__init__(spark, root)
        self._model = model
        self._segments = MergeOnReadTable(
            self.folder / "segments",
            requests.SCORED_REQUEST_TYPES,
            requests.latest_per_customer,
        )
        self._quarantine = AppendOnlyTable(
            self.folder / "quarantine", requests.QUARANTINE_TYPES
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        """Conform the requests to their declared schema."""
        return conform_to_schema(source_df, REQUEST_TYPES, "scoring requests")

    def store(self, batch_df: DataFrame, batch_id: int) -> bool:
        """Quarantine invalid requests and upsert the segments for valid ones."""
        self._quarantine.add(batch_id, requests.filter_invalid_requests(batch_df))
        return self._segments.add(
            batch_id, requests.score_latest(batch_df, self._model)
        )

    def read(self) -> DataFrame:
        """Return one row per customer with a valid request."""
        return self._segments.read()

    def report(self) -> dict:
        """Return counts of scored customers and quarantined requests.

        ``table`` holds the snapshot path for downstream jobs.
        """
        snapshot_path = self._segments.snapshot()
        quarantine_count = self.quarantined().count()
        return super().report() | {
            "table": snapshot_path,
            "quarantined_requests": quarantine_count,
        }

    def quarantined(self) -> DataFrame:
        """Return all distinct invalid requests with their validation errors."""
        return self._quarantine.read().distinct()
