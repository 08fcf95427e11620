"""Intermediate results, written to the cluster's shared storage to survive executor loss."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from sitewarden.sources.filesystem import (
    create_temp_folder,
    is_same_path,
    temporary_folder,
    unique_path,
)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_log = logging.getLogger(__name__)
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


@cache
def _session_folder(spark: SparkSession, parent: str) -> str:
    return create_temp_folder(spark, parent, "sitewarden")


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured outside local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _session_folder(spark, f"file://{tempfile.gettempdir()}")


def output_folder(
    spark: SparkSession, job: str, data_dir: str, output_dir: str | None
) -> str:
    """Return `output_dir`, defaulting to a new path for the job under the shared directory."""
    # Spark deletes a table before overwriting it, so writing in place would destroy the input.
    if output_dir and is_same_path(spark, data_dir, output_dir):
        raise ValueError(
            f"{job} cannot write into the folder that it reads: {output_dir}"
        )
    resolved_dir = output_dir or unique_path(shared_folder(spark), job)
    _log.info("%s writes to %s", job, resolved_dir)
    return resolved_dir


def _scratch_folder(spark: SparkSession) -> str:
    return _step_folder.get() or _session_folder(spark, shared_folder(spark))


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path, cleaned up when the application or enclosing `scratch_scope` exits."""
    return unique_path(_scratch_folder(spark), "table")


def materialize(
    df: DataFrame, reader: SparkSession | None = None, *, compression: str | None = None
) -> DataFrame:
    """Write `df` to a scratch table and read it back in its own session, or `reader` if given.

    This truncates lineage like a checkpoint, but also allows downstream column pruning and
    gives Spark accurate size statistics for choosing broadcast joins.
    """
    spark = reader or df.sparkSession
    path = scratch_path(spark)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block when it exits."""
    with temporary_folder(spark, _scratch_folder(spark)) as scratch_dir:
        token = _step_folder.set(scratch_dir)
        try:
            yield
        finally:
            _step_folder.reset(token)
