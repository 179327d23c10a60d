"""Streaming jobs that process all available data in a store. Rerun with the same ``destination`` to resume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logkiln.queries.inputs import destination_or_scratch
from logkiln.sources.store import stream_table
from logkiln.streaming.activity import UserActivityStream
from logkiln.streaming.arrivals import (
    NewFiles,
    NotifiedFilesStream,
    NotifiedKeys,
    RecordIngestStream,
)
from logkiln.streaming.failures import ErrorRegistry, FailurePairs
from logkiln.streaming.windows import ErrorAlertsStream, StatusWindows


def stream_new_files(
    spark: SparkSession, store: str, destination: str | None = None, **options
) -> DataFrame:
    """Summarise each uploaded log file as it arrives."""
    job = NewFiles(spark, destination_or_scratch(spark, destination), **options)
    return job.catch_up(stream_table(spark, store, job.source))


def stream_notified_files(
    spark: SparkSession, store: str, destination: str | None = None, **options
) -> DataFrame:
    """Fetch and summarise the files referenced by each notification as it arrives."""
    source_options = {} if "folder" in options else {"store": store}
    job = NotifiedFilesStream(
        spark, destination_or_scratch(spark, destination), **source_options, **options
    )
    return job.catch_up(stream_table(spark, store, job.source))


def stream_record_ingest(
    spark: SparkSession, store: str, destination: str | None = None
) -> DataFrame:
    """Parse incoming lines into request, event and quarantine tables."""
    job = RecordIngestStream(spark, destination_or_scratch(spark, destination))
    return job.catch_up(stream_table(spark, store, job.source))


def stream_notified_keys(
    spark: SparkSession, store: str, destination: str | None = None
) -> DataFrame:
    """Maintain a table of notified files, deduplicating redelivered messages."""
    job = NotifiedKeys(spark, destination_or_scratch(spark, destination))
    return job.catch_up(stream_table(spark, store, job.source))


def stream_status_windows(
    spark: SparkSession, store: str, destination: str | None = None
) -> DataFrame:
    """Aggregate request counts and response times by five-minute window and status class."""
    job = StatusWindows(spark, destination_or_scratch(spark, destination))
    return job.catch_up(stream_table(spark, store, job.source))


def stream_error_alerts(
    spark: SparkSession, store: str, destination: str | None = None, **options
) -> DataFrame:
    """Raise and retract alerts based on each action's error rate."""
    job = ErrorAlertsStream(
        spark, destination_or_scratch(spark, destination), **options
    )
    return job.catch_up(stream_table(spark, store, job.source))


def stream_user_activity(
    spark: SparkSession, store: str, destination: str | None = None, **options
) -> DataFrame:
    """Sessionise each user's activity."""
    job = UserActivityStream(
        spark, destination_or_scratch(spark, destination), **options
    )
    return job.catch_up(stream_table(spark, store, job.source))


def stream_error_registry(
    spark: SparkSession, store: str, destination: str | None = None
) -> DataFrame:
    """Maintain a registry of error types."""
    job = ErrorRegistry(spark, destination_or_scratch(spark, destination))
    return job.catch_up(stream_table(spark, store, job.source))


def stream_failure_pairs(
    spark: SparkSession, store: str, destination: str | None = None, **options
) -> DataFrame:
    """Join failed requests with application errors."""
    job = FailurePairs(spark, destination_or_scratch(spark, destination), **options)
    return job.catch_up(stream_table(spark, store, job.source))
