"""Readers for a log store: a directory with a ``<table>.parquet`` file or directory for each table in ``SCHEMAS``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logkiln.paths import Location, literal_path
from logkiln.session import apply_tuning

SCHEMAS = {
    # The lines of the stored files. pos is increasing and unique within a file.
    "log_lines": "source_file string, pos bigint, line string",
    # The listing of the stored files, one row per key.
    "log_files": "source_file string, size_bytes bigint, modified_at timestamp",
    # Raw uploaded files, one row per version. The content is null if it could not be fetched.
    "log_uploads": "upload_id bigint, source_file string, uploaded_at timestamp, file_content binary",
    # Object-created messages. A redelivered message appears as an exact duplicate row.
    "upload_notifications": "message_id bigint, sent_at timestamp, body string",
    # The file versions processed by previous incremental runs.
    "seen_files": "source_file string, size_bytes bigint, modified_at timestamp, run_at timestamp",
}

# By default a file stream ignores files that are a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"


def read_table(spark: SparkSession, store: str, table: str) -> DataFrame:
    return (
        apply_tuning(spark)
        .read.schema(SCHEMAS[table])
        .parquet(literal_path(f"{store}/{table}.parquet"))
    )


def stream_table(
    spark: SparkSession, store: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a stream, picking up Parquet files as they arrive."""
    reader = (
        apply_tuning(spark)
        .readStream.schema(SCHEMAS[table])
        .option("maxFileAge", UNLIMITED_FILE_AGE)
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal streaming path must be a directory; a glob pattern also matches a single-file table.
    return reader.parquet(f"{literal_path(str(store))}/{{{table}}}.parquet")


def read_lines(spark: SparkSession, store: str) -> DataFrame:
    return read_table(spark, store, "log_lines")


def read_files(spark: SparkSession, store: str) -> DataFrame:
    return read_table(spark, store, "log_files")


def read_uploads(spark: SparkSession, store: str) -> DataFrame:
    return read_table(spark, store, "log_uploads")


def read_notifications(spark: SparkSession, store: str) -> DataFrame:
    return read_table(spark, store, "upload_notifications")


def read_seen_files(spark: SparkSession, store: str) -> DataFrame | None:
    """Read the ``seen_files`` table, or return None if the store has had no incremental run."""
    return (
        read_table(spark, store, "seen_files")
        if Location(spark, f"{store}/seen_files.parquet").exists()
        else None
    )
