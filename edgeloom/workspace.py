"""Checkpoints and staging tables for intermediate results that must survive executor loss.

All data is written under the shared directory configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from edgeloom.sources.files import Folder

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Maximum consecutive checkpoints in an iterative self-join before staging to Parquet.
_CHECKPOINTS_BETWEEN_STAGES = 5


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder shared by all executors"
            )
        shared_dir = tempfile.mkdtemp(prefix="edgeloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory without creating it."""
    return f"{get_shared_dir(spark).rstrip('/')}/edgeloom/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate lineage with a reliable checkpoint."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet and read the result back. ``path`` must not already exist."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` to Parquet to truncate lineage and give Spark accurate size statistics.

    The staging table is deleted when the application exits.
    """
    path = new_shared_path(rows.sparkSession, "stage")
    staged = write_table(rows, path)
    parent, name = path.rsplit("/", 1)
    Folder(rows.sparkSession, parent).remove_at_exit(name)
    return staged


def cut_self_join(rows: DataFrame, iteration: int) -> DataFrame:
    """Truncate the lineage of an iterative self-join.

    Checkpoints preserve the plan's size estimate and each self-join squares it, until big-integer
    arithmetic dominates planning time. Periodically staging to Parquet resets the estimate.
    """
    return (
        checkpoint(rows)
        if iteration % (_CHECKPOINTS_BETWEEN_STAGES + 1)
        else stage(rows)
    )
