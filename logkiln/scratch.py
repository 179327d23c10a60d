"""Intermediate tables, kept in the shared folder named by ``spark.checkpoint.dir``.

A written table outlives any executor, cuts the lineage of loops, spares a second parse of the raw text,
and tells the planner its true size, so that it is broadcast only while it really is small.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from logkiln.paths import Location, ManagedFolder, literal_path

_application_folders: dict[str, ManagedFolder] = {}
_temporary_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "temporary_folders", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder. Only local sessions fall back to the system temp folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return the path of a new folder that is removed when the application or ``temporary_tables`` block exits."""
    return _create_folder(spark, prefix).path


def get_application_folder(spark: SparkSession) -> ManagedFolder:
    """Return this application's folder under the checkpoint root. It is removed when the application exits."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = ManagedFolder(Location(spark, get_checkpoint_root(spark)), "logkiln")
        folder.remove_at_exit()
        _application_folders[app_id] = folder
    return _application_folders[app_id]


def _create_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    folder = ManagedFolder(get_application_folder(spark), prefix)
    if (tracked_folders := _temporary_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Remove scratch folders created inside the block on exit, so they do not accumulate in long-running jobs."""
    folders: list[ManagedFolder] = []
    token = _temporary_folders.set(folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Eagerly write ``df`` to Parquet and return a scan of the result. ``path`` must not already exist."""
    path = path or create_scratch_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


def materialize_with_metric(
    df: DataFrame, metric: Column, path: str | None = None
) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and return it with the value of ``metric``, a small aggregate observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, metric.alias("measure")), path
    )
    return materialized_df, observation.get["measure"]


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    return materialize_with_metric(df, count("*"))


class IterationCheckpoint:
    """Checkpoint for the state of an iterative computation. Only the latest iteration is retained."""

    def __init__(self) -> None:
        self._folder: ManagedFolder | None = None

    def store(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Checkpoint ``df`` with ``materialize_with_metric``, then remove the previous checkpoint."""
        previous_folder, self._folder = self._folder, _create_folder(
            df.sparkSession, "step"
        )
        result = materialize_with_metric(df, metric, self._folder.path)
        if previous_folder:
            previous_folder.remove()
        return result
