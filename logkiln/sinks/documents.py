"""JSON Lines sink for summaries, written in batches under ``<destination>/processed/<log_type>/<job>/``.

Each batch is a folder that is committed once its marker exists (see ``batches``) and is immutable after that.
A long-running job produces many small batches, which a separate job compacts into folders under ``compacted/``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, desc, lit, regexp_extract, sha2, struct

from logkiln.functions import keys
from logkiln.functions.columns import once
from logkiln.functions.json_values import to_compact_json, from_json_with_count_maps
from logkiln.functions.times import format_iso_timestamp
from logkiln.operators.grouping import first_per_group
from logkiln.operators.summaries import (
    COLLECTION_TYPES,
    SUMMARY_FIELDS,
    published_fields,
)
from logkiln.paths import Location, literal_path
from logkiln.scratch import materialize_with_count
from logkiln.sinks.batches import BatchFolders

METADATA_COLUMNS = ["log_type", "source_file", "processed_at"]

_SUMMARY_COLUMN_TYPES = {
    "total": "bigint",
    "errors": "bigint",
    "mean": "double",
    **COLLECTION_TYPES,
}
_BATCH_ID_PATTERN = r"/(?:batch=|compacted/to-)(\d+)[/-][^/]*/[^/]*$"


def with_metadata(summaries: DataFrame, processing_time: Column) -> DataFrame:
    """Add the ``processed_at`` and timestamp-based ``output_key`` columns to the summaries."""
    metadata = {
        "processed_at": format_iso_timestamp(processing_time),
        "output_key": keys.output_key("log_type", processing_time),
    }
    return summaries.withColumns(metadata)


class SummaryDocumentSink:
    """Reads and writes one ``job``'s summary documents at a destination. Several jobs can share a destination.

    A document contains its log type's summary fields followed by ``METADATA_COLUMNS``. Jobs that summarise a key more
    than once pass additional key columns and their types as ``identity``. Summaries processed in the same second
    share an ``output_key``, so it is reported but not used as a storage path.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        job: str,
        identity: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        processed_root = Location(spark, f"{destination}/processed")
        self._folders = {
            log_type: BatchFolders(processed_root / f"{log_type}/{job}")
            for log_type in SUMMARY_FIELDS
        }
        self.identity = dict(identity or {})

    def write_batch(self, summaries: DataFrame, batch_id: int) -> None:
        """Write summaries with metadata as one batch, skipping log types committed by an earlier attempt."""
        for log_type, folders in self._folders.items():
            if (
                not folders.has(batch_id)
                and not summaries.filter(col("log_type") == log_type).isEmpty()
            ):
                self._publish(summaries, log_type, batch_id)

    def write_changes(self, summaries: DataFrame) -> None:
        """Write only the summaries that are new or differ from their latest document. They must include metadata."""
        for log_type in self._folders:
            existing_paths, last_batch_id = self._stored(log_type)
            if not existing_paths:
                self._publish(summaries, log_type, 0)
                continue
            content_hash = sha2(
                to_compact_json(struct(*published_fields(log_type))), 256
            )
            join_keys = ["source_file", *self.identity, "content"]
            existing_df = (
                self._latest(log_type, existing_paths)
                .withColumn("content", content_hash)
                .select(*join_keys)
            )
            incoming_df = summaries.filter(col("log_type") == log_type).withColumn(
                "content", content_hash
            )
            changes_df, change_count = materialize_with_count(
                incoming_df.join(existing_df, join_keys, "left_anti")
            )
            if change_count:
                self._publish(changes_df, log_type, last_batch_id + 1)

    def last_batch(self) -> int:
        """Return the ID of the latest batch that has documents, or -1 if there is none."""
        return max(self._stored(log_type)[1] for log_type in self._folders)

    def read(self) -> DataFrame:
        """Return every stored ``document`` with its summary and metadata columns and the ``batch`` that wrote it.

        Documents that were compacted together all report the last batch ID of the compacted range.
        """
        return reduce(
            DataFrame.unionByName,
            (
                self._read(log_type, self._stored(log_type)[0])
                for log_type in self._folders
            ),
        )

    def latest(self) -> DataFrame:
        """Return the same columns as ``read``, excluding documents superseded by a later batch."""
        return reduce(
            DataFrame.unionByName,
            (
                self._latest(log_type, self._stored(log_type)[0])
                for log_type in self._folders
            ),
        )

    def compact(self) -> list[str]:
        """Compact the recent batches into a few large files, and return the folders that readers no longer need.

        Each document is copied byte for byte, unless it is superseded within those batches. Compaction is a separate
        job that can run concurrently with the writer. Deleting the returned folders is left to the storage owner.
        """
        for log_type, folders in self._folders.items():
            last_compacted_id = folders.compactions()[1]
            if len(recent_batches := folders.complete(after=last_compacted_id)) > 1:
                documents = self._latest(
                    log_type, list(recent_batches.values())
                ).select("document")
                with folders.compacting(
                    last_compacted_id + 1, max(recent_batches)
                ) as folder:
                    documents.hint("rebalance").write.text(folder.path)
        return [
            path for folders in self._folders.values() for path in folders.unneeded()
        ]

    def _publish(self, summaries: DataFrame, log_type: str, batch_id: int) -> None:
        filtered_df = summaries.filter(col("log_type") == log_type)
        documents = filtered_df.select(
            *published_fields(log_type), *METADATA_COLUMNS, *self.identity
        )
        with self._folders[log_type].writing(batch_id) as folder:
            documents.write.json(folder.path, ignoreNullFields=False)

    def _stored(self, log_type: str) -> tuple[list[str], int]:
        """Return the paths that cover each committed batch exactly once, and the last batch ID."""
        compacted_paths, last_compacted_id = self._folders[log_type].compactions()
        recent_batches = self._folders[log_type].complete(after=last_compacted_id)
        return [*compacted_paths, *recent_batches.values()], max(
            recent_batches, default=last_compacted_id
        )

    def _latest(self, log_type: str, folders: list[str]) -> DataFrame:
        documents = self._read(log_type, folders)
        if len(folders) <= 1:
            return documents
        return first_per_group(
            documents, ["source_file", *self.identity], [desc("batch")]
        )

    def _read(self, log_type: str, folders: list[str]) -> DataFrame:
        fields = SUMMARY_FIELDS[log_type]
        field_types = {
            name: _SUMMARY_COLUMN_TYPES[column] for name, column in fields.items()
        }
        field_types |= dict.fromkeys(METADATA_COLUMNS, "string") | self.identity
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in field_types.items()
        )
        map_fields = [
            name
            for name, data_type in field_types.items()
            if data_type.startswith("map")
        ]

        paths = [literal_path(path) for path in folders]
        parsed_df = self.spark.read.text(
            paths, lineSep="\n", recursiveFileLookup=True
        ).select(
            col("value").alias("document"),
            once(from_json_with_count_maps("value", schema, map_fields)).alias(
                "members"
            ),
            regexp_extract("_metadata.file_path", _BATCH_ID_PATTERN, 1)
            .cast("bigint")
            .alias("batch"),
        )
        column_exprs = {
            column: f"cast(null as {data_type})"
            for column, data_type in _SUMMARY_COLUMN_TYPES.items()
        }
        column_exprs |= {column: f"members.{name}" for name, column in fields.items()}
        if log_type == keys.APP:
            column_exprs["errors"] = "bigint(size(members.errors))"
        column_exprs |= {
            name: f"members.{name}" for name in [*METADATA_COLUMNS, *self.identity]
        }
        flattened_df = parsed_df.selectExpr(
            *[f"{expr} as {name}" for name, expr in column_exprs.items()],
            "document",
            "batch",
        )
        processing_time = concat("processed_at", lit("Z")).cast("timestamp")
        return flattened_df.withColumn(
            "output_key", keys.output_key("log_type", processing_time)
        )
