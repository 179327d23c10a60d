"""A versioned Parquet table with atomic commits.

Overwriting a Parquet directory in place corrupts it if the job fails midway. Here each commit is written to its
own directory, with a small manifest of the directories that now make up the table, and is then published as
``version=<n>`` (see ``paths``). A table supports one writer at a time. Append-only output needs none of this; see
``batches``.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, substring_index
from pyspark.sql.types import StructType

from logkiln.paths import Location, ManagedFolder, literal_path
from logkiln.scratch import materialize

MANIFEST_FILE = "_manifest.json"

Validator = Callable[[DataFrame], None]


@dataclass(frozen=True)
class _Manifest:
    partition_by: list[str]
    sort_by: list[str]
    version: int = 0
    schema: str | None = None
    folders: list[str] = field(default_factory=list)
    last_batch: int = -1


class Table:
    """A versioned table at ``root``. The first write fixes its partition columns and the sort order within files."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self._known = _Manifest(list(partition_by), list(sort_by))
        self._known_name: str | None = None
        self.last_written: ManagedFolder | None = None

    def exists(self) -> bool:
        return self._manifest().version > 0

    def last_batch(self) -> int:
        """Return the highest committed batch ID, or -1 if there is none."""
        return self._manifest().last_batch

    def folders(self) -> list[str]:
        """Return the data directories of the current version, relative to ``root``."""
        return self._manifest().folders

    def read(self) -> DataFrame:
        """Return a snapshot of the current version. Later commits do not affect the returned DataFrame."""
        manifest = self._manifest()
        if manifest.schema is None:
            raise FileNotFoundError(f"no table at {self.root.path}")
        return self._scan(self.root, manifest.folders, manifest.schema)

    def replace(self, df: DataFrame, batch: int | None = None) -> Table:
        """Overwrite the table with ``df``."""
        self._commit(self._manifest(), [], df, batch)
        return self

    def merge(
        self,
        add: DataFrame | None = None,
        remove: DataFrame | None = None,
        batch: int | None = None,
        check: Validator | None = None,
    ) -> Table:
        """Atomically delete the rows that match ``remove`` on all of its columns, and insert ``add``.

        Only directories with some but not all of their rows deleted are rewritten. Replaying the last ``batch`` is
        a no-op. ``check`` validates the newly written rows before they are published, and rejects them by raising.
        """
        manifest = self._manifest()
        if batch == manifest.last_batch:
            return self
        if batch is not None and batch < manifest.last_batch:
            raise ValueError(
                f"{self.root.path} is already past batch {batch}; was the stream's checkpoint lost?"
            )
        unchanged_folders, output_df = manifest.folders, add
        if remove is not None and manifest.folders:
            remove = materialize(remove.distinct())
            remaining_counts = self._survivors(manifest, remove)
            unchanged_folders = [
                folder for folder in unchanged_folders if folder not in remaining_counts
            ]
            if folders_to_rewrite := [
                folder for folder, count in remaining_counts.items() if count
            ]:
                remaining_df = self._scan(
                    self.root, folders_to_rewrite, manifest.schema
                )
                remaining_df = remaining_df.join(
                    remove, remove.columns, "left_anti"
                ).select(*remaining_df.columns)
                output_df = (
                    remaining_df if add is None else remaining_df.unionByName(add)
                )
        if output_df is not None or unchanged_folders != manifest.folders:
            self._commit(manifest, unchanged_folders, output_df, batch, check)
        return self

    def _manifest(self) -> _Manifest:
        latest = max(self.root.published("version="), default=None)
        if latest not in (None, self._known_name):
            self._known = _Manifest(
                **json.loads((self.root / f"{latest}/{MANIFEST_FILE}").read_text())
            )
            self._known_name = latest
        return self._known

    def _scan(
        self, base: Location, folders: Sequence[str], schema_json: str
    ) -> DataFrame:
        schema = StructType.fromJson(json.loads(schema_json))
        paths = [literal_path(f"{base.path}/{folder}") for folder in folders]
        return (
            self.spark.read.schema(schema)
            .option("basePath", base.path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def _survivors(self, manifest: _Manifest, remove: DataFrame) -> dict[str, int]:
        """Count the remaining rows in each directory affected by the delete. Only the key columns are read."""
        current_df = self._scan(self.root, manifest.folders, manifest.schema)
        depth = len(manifest.partition_by) + 1
        folder = substring_index(
            substring_index("_metadata.file_path", "/", -depth - 1), "/", depth
        )
        key_counts_df = current_df.groupBy(
            folder.alias("_folder"), *remove.columns
        ).agg(F.count("*").alias("_rows"))
        flagged_df = key_counts_df.join(
            remove.withColumn("_removed", lit(True)), remove.columns, "left"
        )
        counts_df = flagged_df.groupBy("_folder").agg(
            expr("sum(if(_removed, _rows, 0)) as removed"), F.sum("_rows")
        )
        return {
            unquote(name): total - removed
            for name, removed, total in counts_df.filter("removed > 0").collect()
        }

    def _partitions(self, version_dir: Location) -> list[str]:
        """List a version's partition directories, each with a leading slash. Return ``[""]`` if unpartitioned."""
        paths = [""]
        for column in self._known.partition_by:
            paths = [
                f"{parent}/{name}"
                for parent in paths
                for name in (version_dir / parent).names(f"{column}=")
            ]
        return paths

    def _commit(
        self,
        previous: _Manifest,
        unchanged_folders: list[str],
        df: DataFrame | None,
        batch: int | None,
        check: Validator | None = None,
    ) -> None:
        version = previous.version + 1
        schema, partitions = previous.schema, []
        with self.root.publishing(f"version={version:09d}") as version_dir:
            if df is not None:
                self._write(df, version_dir)
                schema, partitions = df.schema.json(), self._partitions(version_dir)
                if check:
                    check(self._scan(version_dir, partitions, schema))
            folders = unchanged_folders + [
                version_dir.name + partition for partition in partitions
            ]
            last_batch = previous.last_batch if batch is None else batch
            manifest = _Manifest(
                previous.partition_by,
                previous.sort_by,
                version,
                schema,
                folders,
                last_batch,
            )
            (version_dir / MANIFEST_FILE).write_text(json.dumps(asdict(manifest)))
        self._known, self._known_name, self.last_written = (
            manifest,
            version_dir.name,
            version_dir,
        )

    def _write(self, df: DataFrame, folder: Location) -> None:
        partition_by = self._known.partition_by
        sort_by = self._known.sort_by
        if partition_by:
            # Rebalance to avoid small files and to split skewed partitions across tasks.
            df = df.hint("rebalance", *partition_by)
        if sort_by:
            df = df.sortWithinPartitions(*partition_by, *sort_by)
        df.write.partitionBy(*partition_by).parquet(folder.path, compression="zstd")
