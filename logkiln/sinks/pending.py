"""Durable staging for a batch's results, retained until all downstream outputs are written.

A job writes its documents and its report in separate steps. If it failed between them and re-read its input files on
restart, the files could have changed, and the report would be inconsistent with the published documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logkiln.paths import Location, ManagedFolder, literal_path
from logkiln.scratch import materialize


class PendingResultStore:
    """Stages the results of one ``step`` of a ``batch`` in the folder ``root``, which must outlive the application."""

    def __init__(
        self, spark: SparkSession, root: str, batch: int, step: str = "results"
    ):
        self._root = Location(spark, root)
        self._name = f"{step}-{batch:09d}"
        self._written: ManagedFolder | None = None

    def exists(self) -> bool:
        return bool(self._root.published(f"{self._name}-"))

    def read(self) -> DataFrame:
        """Read the results staged by an interrupted run."""
        [folder_name] = self._root.published(f"{self._name}-")
        return self._root.spark.read.parquet(
            literal_path(f"{self._root.path}/{folder_name}")
        )

    def write(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and return a scan of the staged result. A failed write is safe to retry."""
        with self._root.publishing(self._name) as folder:
            staged_df = materialize(rows, folder.path)
        self._written = folder
        return staged_df

    def release(self) -> None:
        """Remove the results if this run staged them. Results from an interrupted run are left to the storage owner."""
        if self._written:
            self._written.remove()
