"""Shared logic for streaming jobs: checkpointing, exactly-once output and deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from buyerlens.sources.storage import Location

# Lines can arrive arbitrarily late, so state is never evicted and belongs on disk, not on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job whose checkpoint and tables are stored under ``root`` on shared storage.

    Writes are idempotent: each micro-batch is committed under its batch ID, and committed IDs are
    skipped. Restarting a job with the same ``root`` therefore neither loses nor duplicates data.
    """

    state_settings: ClassVar[Mapping[str, str]] = _ROCKSDB_STATE_SETTINGS

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Location(spark, root)

    def start(
        self, source_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that processes available data and stops, or triggers every ``interval``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(source_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(**trigger)
            .foreachBatch(self._process)
        )
        with _apply_default_settings(self.spark, self.state_settings):
            return writer.start()

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Process all available data and return the output table."""
        self.start(source_df).awaitTermination()
        return self.read()

    def report(self) -> dict:
        """Return summary metrics for the job's output so far."""
        return {"rows": self.read().count()}

    @abstractmethod
    def transform(self, source_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operations."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> bool:
        """Write one transformed micro-batch; return False if it was already committed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output table as of the last committed micro-batch."""

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.store(batch_df, batch_id):
            # State is only updated when a batch is evaluated, so a replayed batch must still run.
            batch_df.write.format("noop").mode("append").save()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    This uses an aggregation because streaming ``dropDuplicates`` shuffles every duplicate of a row
    to one task. Partial aggregation combines duplicates within each task before the shuffle.
    """
    seen_df = (
        stream_df.withColumn("batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(
            F.min("batch_time").alias("first_seen"),
            F.max("batch_time").alias("last_seen"),
        )
    )
    return seen_df.where(col("first_seen") == col("last_seen")).select(
        *stream_df.columns
    )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so a starting query can copy them."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
