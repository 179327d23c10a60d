"""Data quality checks and log search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logkiln.analytics import correlation, history, quality, search
from logkiln.plans import tables
from logkiln.plans.backfill import backfill_records
from logkiln.queries.inputs import (
    SEARCH_PHRASES,
    destination_or_scratch,
    read_events,
    read_records,
)
from logkiln.sources.store import read_files, read_lines, read_uploads


def fatal_record_check(
    spark: SparkSession, store: str, destination: str | None = None
) -> DataFrame:
    """Quarantine every line that causes its entire file to fail."""
    return tables.quarantine_fatal_lines(
        read_lines(spark, store), destination_or_scratch(spark, destination)
    ).read()


def dropped_line_quarantine(
    spark: SparkSession, store: str, destination: str | None = None
) -> DataFrame:
    """Quarantine every line that is dropped from the summaries."""
    return tables.quarantine_dropped_lines(
        read_lines(spark, store), destination_or_scratch(spark, destination)
    ).read()


def recovered_requests(spark: SparkSession, store: str) -> DataFrame:
    """Recover valid requests that are dropped only because access log parsing is strict."""
    return quality.recovered_requests(read_lines(spark, store))


def host_log_gaps(spark: SparkSession, store: str, **options) -> DataFrame:
    """Find long gaps in each host's logs."""
    return quality.host_log_gaps(
        read_files(spark, store), read_lines(spark, store), **options
    )


def host_clock_skew(spark: SparkSession, store: str, **options) -> DataFrame:
    """Estimate each application host's clock skew by correlating its events with their originating requests."""
    return correlation.host_clock_skew(read_records(spark, store), **options)


def lost_record_backfill(
    spark: SparkSession, store: str, destination: str | None = None
) -> DataFrame:
    """Rebuild a clean record table, backfilling records the summaries missed and removing reshipped duplicates."""
    return backfill_records(
        read_files(spark, store),
        read_lines(spark, store),
        destination_or_scratch(spark, destination),
    )


def log_version_history(spark: SparkSession, store: str) -> DataFrame:
    """List every version of each key, and whether it was append-only or overwrote existing lines."""
    return history.version_history(
        read_files(spark, store), read_lines(spark, store), read_uploads(spark, store)
    )


def misrouted_files(spark: SparkSession, store: str) -> DataFrame:
    """Find files whose name routes them to the wrong parser or to no parser."""
    return quality.misrouted_files(read_lines(spark, store))


def reshipped_file_overlap(spark: SparkSession, store: str) -> DataFrame:
    """Find files that duplicate or overlap an earlier file."""
    return quality.reshipped_file_overlap(
        read_files(spark, store), read_lines(spark, store)
    )


def app_schema_drift(spark: SparkSession, store: str) -> DataFrame:
    """List the fields observed in application logs and when each first appeared."""
    return quality.app_schema_drift(read_events(spark, store))


def delivery_lag_daily(spark: SparkSession, store: str, **options) -> DataFrame:
    """Measure daily delivery lag and out-of-order arrival of records."""
    return quality.delivery_lag_daily(
        read_files(spark, store), read_lines(spark, store), **options
    )


def log_search_context(
    spark: SparkSession, store: str, phrases: Sequence[str] = SEARCH_PHRASES, **options
) -> DataFrame:
    """Return raw lines that contain any of the phrases, with surrounding context lines."""
    return search.log_search_context(read_lines(spark, store), phrases, **options)
