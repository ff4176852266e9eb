"""Scratch space in a directory shared by all executors.

Intermediate results are stored here rather than on executors, so they survive executor loss.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from careatlas.session import map_concurrently
from careatlas.sources.files import join_path, literal_path, resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_step_folders: ContextVar[list[str]] = ContextVar("step_folders")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    app_folder = f"careatlas-{spark.sparkContext.applicationId}"
    return join_path(
        _get_shared_folder(spark), app_folder, f"{prefix}-{uuid.uuid4().hex}"
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return a job's output directory, defaulting to a new scratch path."""
    return output_dir or new_scratch_path(spark, "output")


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, computing it once and truncating its lineage.

    Unlike ``checkpoint()``, this gives later steps column pruning and accurate size statistics.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "step")
    frame.write.parquet(path)
    _step_folders.get([]).append(path)
    return spark.read.schema(frame.schema).parquet(literal_path(path))


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return map_concurrently(frames[0].sparkSession, materialize, frames)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that ``materialize`` created inside the ``with`` block.

    The block must write out its results, because its DataFrames cannot be read after cleanup.
    """
    created_folders: list[str] = []
    token = _step_folders.set(created_folders)
    try:
        yield
    finally:
        _step_folders.reset(token)
        for folder in created_folders:
            file_system, hadoop_path = resolve_hadoop_path(spark, folder)
            file_system.delete(hadoop_path, True)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    # Fall back to the warehouse, the only other directory a session configures for all executors.
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return join_path(warehouse_dir, "checkpoints")
