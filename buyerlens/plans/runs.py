"""Output directories for resumable multi-stage jobs, and job metrics reporting."""

import json
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from buyerlens.errors import StorageError
from buyerlens.sources.storage import Location

logger = logging.getLogger(__name__)

REPORT_FILE = "report.json"
_SETTINGS_FILE = "settings.json"

# Resolves an output name to the path that a stage should write it to.
OutputPath = Callable[[str], str]


class Run:
    """A resumable run with one directory per stage, committed only when the stage completes.

    Rerunning with the same output skips stages whose directories exist. The settings are saved
    at the start, with a :func:`fingerprint` of the input data, so that stages from different
    inputs or models are never mixed.
    """

    def __init__(self, spark: SparkSession, output: str, settings: Mapping) -> None:
        self.folder = Location(spark, output)
        self._finished: list[str] = []
        settings_file = self.folder / _SETTINGS_FILE
        settings_file.publish(lambda staging_file: staging_file.write_json(settings))
        if settings_file.read_json() != json.loads(json.dumps(settings)):
            raise StorageError(
                f"{output} belongs to a run with other inputs or settings"
            )

    def stage(self, name: str, stage_fn: Callable[[OutputPath], dict]) -> None:
        """Run a stage unless already complete. ``stage_fn`` writes outputs and returns metrics."""

        def write_stage(staging_dir: Location) -> None:
            metrics = stage_fn(lambda output: (staging_dir / output).path)
            (staging_dir / REPORT_FILE).write_json(metrics)

        if not (self.folder / name).publish(write_stage):
            logger.info("%s is finished already", name)
        self._finished.append(name)

    def path(self, stage: str, output: str) -> str:
        """Return the path to an output of a completed stage."""
        return (self.folder / stage / output).path

    def read(self, stage: str, output: str) -> DataFrame:
        """Read a table written by a completed stage."""
        return self.folder.spark.read.parquet(self.path(stage, output))

    def reports(self) -> dict[str, dict]:
        """Return the metrics reported by each stage, in completion order."""
        return {
            stage: (self.folder / stage / REPORT_FILE).read_json()
            for stage in self._finished
        }


def log_job_metrics(job_name: str, metrics: dict) -> dict:
    """Log a completed job's metrics and return them unchanged."""
    logger.info("%s finished: %s", job_name, metrics)
    return metrics


def fingerprint(df: DataFrame) -> str:
    """Return a checksum string that reflects all values and duplicate rows but ignores row order."""
    # xxhash64 skips nulls, so also hash each column's null flag to capture their positions.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    row_count, digest = df.agg(
        count("*"), F.sum(row_hash.cast("decimal(38, 0)"))
    ).first()
    return f"{row_count} rows, hash {digest}"
