"""Checkpointing of intermediate results to the shared ``spark.checkpoint.dir`` so they survive executor loss."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

CHECKPOINT_DIR = "spark.checkpoint.dir"

_MIN_ROWS_PER_TASK = 10_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="seriesmill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage and avoid recomputation across consumers or iterations."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and collect aggregate metrics in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return checkpointed(observed_df), observation.get


def compact_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`checkpoint_with_metrics` with an extra ``count`` metric, then coalesce small partitions.

    Use this for results that may be much smaller than their input. A checkpoint retains even empty partitions, and
    every consumer would launch a task for each. Coalescing never reduces the partition count below the core count.
    """
    rows, metric_values = checkpoint_with_metrics(rows, count=count("*"), **metrics)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.coalesce(max(cores, metric_values["count"] // _MIN_ROWS_PER_TASK)),
        metric_values,
    )


def checkpoint_and_compact(rows: DataFrame) -> DataFrame:
    """Checkpoint and coalesce ``rows`` using :func:`compact_with_metrics`, discarding the metrics."""
    return compact_with_metrics(rows)[0]
