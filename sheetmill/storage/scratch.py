"""Intermediate data, stored in a shared directory so that it survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from sheetmill.storage.filesystem import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the shared directory configured for intermediate data.

    The setting is optional only in local mode, which falls back to a temporary
    directory.
    """
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if scratch_dir is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="sheetmill-")
    if checkpoint_dir is None:
        context.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to the scratch directory, preserving partitioning and order."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def spooled(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the rows as temporary Parquet files, which are far smaller than a checkpoint."""
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession, "spool")
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        Location(spark, path).delete()


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Return the rows and an observation that collects the metrics during their first action."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_columns), observation


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`checkpoint`, but also return aggregate metrics computed in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return checkpoint(rows), observation.get
