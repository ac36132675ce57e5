"""Intermediate tables, stored in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss and supports column pruning. Scratch
data lives in a temporary directory that the application creates and deletes on exit.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from buyerlens.errors import StorageError
from buyerlens.sources.storage import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, str] = {}
_lock = threading.Lock()
_step_folder: ContextVar[str] = ContextVar("step_folder")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise StorageError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the application or current step ends."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            shared_dir = Location(spark, get_shared_folder(spark))
            _application_folders[app_id] = shared_dir.make_temporary_folder(
                "buyerlens"
            ).path
    return (
        f"{_step_folder.get(_application_folders[app_id])}/{prefix}-{uuid.uuid4().hex}"
    )


def new_scratch_paths(spark: SparkSession, *prefixes: str) -> list[str]:
    """Return one :func:`new_scratch_path` for each prefix."""
    return [new_scratch_path(spark, prefix) for prefix in prefixes]


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, so it is computed only once."""
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_step(
    spark: SparkSession, step: Callable[[], DataFrame], prefix: str
) -> DataFrame:
    """Materialize the result of ``step``, then delete the intermediate tables it created."""
    path = new_scratch_path(spark, prefix)
    with Location(spark, get_shared_folder(spark)).working_folder(
        "buyerlens"
    ) as step_dir:
        token = _step_folder.set(step_dir.path)
        try:
            step().write.parquet(path)
        finally:
            _step_folder.reset(token)
    return spark.read.parquet(path)


def materialize_with_metrics(
    df: DataFrame, prefix: str, **measures: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and collect the named aggregate metrics during the same write."""
    observation = Observation()
    observed_df = df.observe(
        observation, *[expr.alias(name) for name, expr in measures.items()]
    )
    return materialize(observed_df, prefix), observation.get
