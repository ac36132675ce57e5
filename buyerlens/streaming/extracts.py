"""Streaming ingestion of extract files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from buyerlens.operators import ingestion
from buyerlens.schema import FILE_TYPES
from buyerlens.session import cached
from buyerlens.sources.extracts import land, skipped_files
from buyerlens.sources.parts import AppendOnlyTable
from buyerlens.streaming.job import StreamJob
from buyerlens.validation import conform_to_schema


class ExtractStream(StreamJob):
    """Appends accepted files' lines to the validated dataset and records all validation results.

    Spark's file source skips empty and hidden files. Set ``watched_folder`` to record results for
    those files too, at startup and on every micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        watched_folder: str | None = None,
        date_forms: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, root)
        self._watched_folder = watched_folder
        self._date_forms = date_forms
        self._lines = AppendOnlyTable(self.folder / "lines", ingestion.VALIDATED_TYPES)
        self._verdicts = AppendOnlyTable(
            self.folder / "verdicts", ingestion.FILE_VALIDATION_TYPES
        )
        self._skipped = AppendOnlyTable(
            self.folder / "skipped", ingestion.FILE_VALIDATION_TYPES
        )

    def start(
        self, source_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Validate the files that the file source skips, then start the streaming query."""
        self._judge_skipped_files()
        return super().start(source_df, interval)

    def transform(self, source_df: DataFrame) -> DataFrame:
        """Conform to the file schema. The source checkpoint deduplicates files with no shuffle."""
        return conform_to_schema(source_df, FILE_TYPES, "extract files")

    def store(self, batch_df: DataFrame, batch_id: int) -> bool:
        """Validate files with the batch ingestion rules; write the results and accepted lines."""
        self._judge_skipped_files()
        with cached(
            ingestion.cast_raw_columns(land(batch_df), self._date_forms)
        ) as typed_df:
            self._verdicts.add(batch_id, ingestion.validate_typed_files(typed_df))
            rejected_df = self._verdicts.read([batch_id]).where(ingestion.is_rejected())
            accepted_df = ingestion.accepted_lines(
                typed_df, rejected_df, rejected_df.count()
            )
            return self._lines.add(batch_id, accepted_df)

    def read(self) -> DataFrame:
        """Return the validated lines."""
        return self._lines.read()

    def report(self) -> dict:
        """Return cumulative counts of validated lines, all files and rejected files."""
        counts = {
            "files": self.verdicts().count(),
            "rejected_files": self.rejected_files().count(),
        }
        return super().report() | counts

    def verdicts(self) -> DataFrame:
        """Return one validation result per file.

        The result for an empty file is superseded if the file is later ingested with content.
        """
        results_df = self._verdicts.read()
        return results_df.unionByName(
            self._skipped.read().join(results_df, "file_id", "left_anti")
        )

    def rejected_files(self) -> DataFrame:
        """Return the rejected files with their rejection reasons."""
        return self.verdicts().where(ingestion.is_rejected())

    def _judge_skipped_files(self) -> None:
        if not self._watched_folder:
            return
        skipped_df = skipped_files(self.spark, self._watched_folder)
        pending_df = skipped_df.join(
            self._skipped.read().select("file_id"), "file_id", "left_anti"
        )
        if not pending_df.isEmpty():
            results_df = ingestion.validate_typed_files(
                ingestion.cast_raw_columns(land(pending_df))
            )
            self._skipped.add(self._skipped.last_number() + 1, results_df)
