"""Append-only output with one folder per numbered batch.

Spark's native writer writes to ``batch=<n>/attempt-<random>``, then a marker file commits it (see ``paths``). Nothing
is rewritten or deleted, and a write checks only its own and adjacent batches, so its cost does not grow with history.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from contextlib import AbstractContextManager
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession

from logkiln.paths import Location, ManagedFolder, literal_path

CombineFunction = Callable[[DataFrame], DataFrame]


class BatchFolders:
    """Manages the batch folders under ``root``, independent of file format."""

    def __init__(self, root: Location):
        self.root = root
        self._compacted = root / "compacted"

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed or already compacted."""
        return bool(self.find(batch_id)) or batch_id <= self.compactions()[1]

    def find(self, batch_id: int) -> str | None:
        """Return the path of the batch's files, or None if it is not committed."""
        folder = self._folder(batch_id)
        return next((f"{folder.path}/{name}" for name in folder.published()), None)

    def complete(self, after: int) -> dict[int, str]:
        """Return the paths of committed batches with an ID greater than ``after``, keyed and ordered by ID."""
        matches = (
            re.search(r"batch=(\d+)/_([^/]+)\.done$", path)
            for path in self.root.glob("batch=*/_*.done")
        )
        return {
            int(m[1]): f"{self.root.path}/batch={m[1]}/{m[2]}"
            for m in matches
            if int(m[1]) > after
        }

    def writing(self, batch_id: int) -> AbstractContextManager[ManagedFolder]:
        """Return a context manager that yields a new folder and commits it as the batch on success."""
        return self._folder(batch_id).publishing("attempt")

    def compacting(
        self, first_id: int, last_id: int
    ) -> AbstractContextManager[ManagedFolder]:
        """Return a context manager that yields a new folder, which supersedes the inclusive batch range on success."""
        return self._compacted.publishing(f"to-{last_id:09d}-from-{first_id:09d}")

    def compactions(self) -> tuple[list[str], int]:
        """Return the non-overlapping compacted folders and the last batch ID they cover (-1 if there are none)."""
        ranges: list[tuple[int, int, str]] = []
        for name in reversed(self._compacted.published()):
            last_id, first_id = map(int, name.split("-")[1:4:2])
            if not ranges or last_id < ranges[-1][0]:
                ranges.append((first_id, last_id, f"{self._compacted.path}/{name}"))
        return [path for *_, path in ranges], ranges[0][1] if ranges else -1

    def unneeded(self) -> list[str]:
        """Return the leftover folders of already compacted batches, including all their attempts."""
        last_compacted_id = self.compactions()[1]
        batch_ids = (
            int(name.removeprefix("batch=")) for name in self.root.names("batch=")
        )
        return [
            self._folder(batch_id).path
            for batch_id in batch_ids
            if batch_id <= last_compacted_id
        ]

    def _folder(self, batch_id: int) -> Location:
        return self.root / f"batch={batch_id:09d}"


class BatchTable:
    """An append-only Parquet table of consecutive batches, numbered from 0.

    For running aggregates, each batch stores partial results, and ``combine`` merges any number of them into rows
    with the same schema. This merge-on-read makes each key's row appear to have been updated in place.
    ``columns`` is a DDL schema that allows reads before the first batch and avoids a schema inference job per read.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        combine: CombineFunction | None = None,
        columns: str | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self._batches = BatchFolders(self.root)
        self._combine = combine
        self._columns = columns

    def has(self, batch_id: int) -> bool:
        return self._batches.has(batch_id)

    def last_batch(self) -> int:
        """Return the latest batch ID, or -1 if there is none."""
        _, last_compacted_id, recent_paths = self._folders()
        return last_compacted_id + len(recent_paths)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the next batch, whose rows must already be combined. Replaying the latest batch is a no-op."""
        if self.has(batch_id + 1) or not self.has(batch_id - 1):
            raise ValueError(
                f"batch {batch_id} is not the next of {self.root.path}; is this another stream's checkpoint?"
            )
        if not self.has(batch_id):
            with self._batches.writing(batch_id) as folder:
                df.write.parquet(folder.path, compression="zstd")

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later appends do not affect the returned DataFrame."""
        compacted_paths, _, recent_paths = self._folders()
        if compacted_paths or recent_paths:
            return self._scan(compacted_paths + recent_paths)
        if self._columns is None:
            raise FileNotFoundError(f"no table at {self.root.path}")
        return self.spark.createDataFrame([], self._columns)

    def compact(self) -> list[str]:
        """Compact the recent batches into a few large files, and return the folders that readers no longer need.

        Running aggregates are merged with earlier compactions. Compaction is a separate job that can run concurrently
        with the writer. Deleting the returned folders is left to the storage owner.
        """
        compacted_paths, last_compacted_id, recent_paths = self._folders()
        input_paths, first_id = (
            (compacted_paths + recent_paths, 0)
            if self._combine
            else (recent_paths, last_compacted_id + 1)
        )
        if len(input_paths) < 2:
            return []
        with self._batches.compacting(
            first_id, last_compacted_id + len(recent_paths)
        ) as folder:
            self._scan(input_paths).hint("rebalance").write.parquet(
                folder.path, compression="zstd"
            )
        return input_paths

    def _folders(self) -> tuple[list[str], int, list[str]]:
        """Return the compacted paths, last compacted batch ID and later batch paths, without listing older batches."""
        compacted_paths, last_compacted_id = self._batches.compactions()
        return (
            compacted_paths,
            last_compacted_id,
            list(
                takewhile(bool, map(self._batches.find, count(last_compacted_id + 1)))
            ),
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._columns) if self._columns else self.spark.read
        )
        df = reader.parquet(*map(literal_path, paths), recursiveFileLookup=True)
        return self._combine(df) if self._combine and len(paths) > 1 else df
