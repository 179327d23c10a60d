"""Queries on stored files, uploads, notifications and per-file summaries."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from logkiln.analytics import inventory
from logkiln.functions import keys
from logkiln.functions.json_values import to_compact_json
from logkiln.functions.times import timestamp_literal
from logkiln.operators.outcomes import (
    SummaryFunction,
    file_outcomes,
    is_processed,
    upload_outcomes,
)
from logkiln.operators.summaries import (
    COLLECTION_TYPES,
    METRIC_COLUMNS,
    app_summaries,
    collect_errors_by_file,
    figures,
    published_fields,
    summaries,
)
from logkiln.plans.tables import report_unreadable_uploads
from logkiln.queries.inputs import RUN_CLOCK, destination_or_scratch, read_manifest
from logkiln.sinks.documents import METADATA_COLUMNS, with_metadata
from logkiln.sources.store import read_files, read_lines, read_uploads
from logkiln.sources.uploads import split_upload_lines


def log_file_listing(spark: SparkSession, store: str) -> DataFrame:
    """List the log files in the store, with their log types."""
    return inventory.log_file_listing(read_files(spark, store))


def log_type_routing(spark: SparkSession, store: str) -> DataFrame:
    """List the log files that are routed to a parser, with the log type that selects it."""
    routed = read_files(spark, store).filter(keys.is_routed())
    return routed.select("source_file", keys.log_type().alias("log_type"))


def storage_by_folder(spark: SparkSession, store: str) -> DataFrame:
    """Return storage usage rolled up at every folder level."""
    return inventory.storage_by_folder(read_files(spark, store))


def storage_held_daily(spark: SparkSession, store: str, **options) -> DataFrame:
    """Return daily storage usage under a thirty-day retention policy."""
    return inventory.storage_held_daily(read_files(spark, store), **options)


def notification_manifest(spark: SparkSession, store: str) -> DataFrame:
    """Return one row per notified file, with its decoded key."""
    return read_manifest(spark, store)


def notification_reconciliation(spark: SparkSession, store: str) -> DataFrame:
    """Find files that have no notification, have duplicate notifications, or are missing from the store."""
    return inventory.notification_reconciliation(
        read_manifest(spark, store), read_files(spark, store)
    )


def log_line_scan(
    spark: SparkSession, store: str, destination: str | None = None
) -> DataFrame:
    """Return the numbered lines of uploaded log files, and report unreadable uploads under ``destination``."""
    uploads = read_uploads(spark, store).filter(keys.is_selected())
    report_unreadable_uploads(uploads, destination_or_scratch(spark, destination))
    return split_upload_lines(uploads).selectExpr(
        "upload_id", "pos as line_no", "source_file", "line"
    )


def _flat_summaries(
    spark: SparkSession, store: str, log_type: str, summary_fn: SummaryFunction
) -> DataFrame:
    files = read_files(spark, store).filter(keys.is_routed(log_type))
    outcomes = file_outcomes(files, read_lines(spark, store), summary_fn)
    flattened = outcomes.filter(is_processed()).withColumns(
        {name: to_compact_json(name) for name in COLLECTION_TYPES}
    )
    return flattened.select("source_file", *published_fields(log_type))


def access_summary(spark: SparkSession, store: str) -> DataFrame:
    """Summarise each access log: requests, statuses, errors, mean response time and top five URLs."""
    return _flat_summaries(
        spark, store, keys.ACCESS, partial(summaries, only=keys.ACCESS)
    )


def app_summary(spark: SparkSession, store: str) -> DataFrame:
    """Summarise each application log: events, levels, actions, error list and mean duration."""
    return _flat_summaries(spark, store, keys.APP, app_summaries)


def app_error_list(spark: SparkSession, store: str) -> DataFrame:
    """Return the errors of each summarised application log that has any, as a JSON array in line order."""
    file_errors = collect_errors_by_file(read_lines(spark, store)).join(
        read_files(spark, store), "source_file"
    )
    return file_errors.select(
        "source_file", to_compact_json("error_records").alias("errors")
    )


def _metrics_with_metadata(
    spark: SparkSession, store: str, clock: datetime
) -> DataFrame:
    outcomes = file_outcomes(
        read_files(spark, store), read_lines(spark, store), figures
    )
    return with_metadata(outcomes.filter(is_processed()), timestamp_literal(clock))


def summary_metadata(
    spark: SparkSession, store: str, clock: datetime = RUN_CLOCK
) -> DataFrame:
    """Return each summarised file's metrics with its log type, key and run timestamp."""
    return _metrics_with_metadata(spark, store, clock).select(
        *METADATA_COLUMNS, *METRIC_COLUMNS
    )


def summary_output_key(
    spark: SparkSession, store: str, clock: datetime = RUN_CLOCK
) -> DataFrame:
    """Return the timestamp-based output key of each stored file's summary."""
    return _metrics_with_metadata(spark, store, clock).select(
        "source_file", "log_type", "output_key"
    )


def summary_output_keys(spark: SparkSession, store: str) -> DataFrame:
    """Report collisions between the timestamp-based output keys of uploads from the same second."""
    return inventory.summary_output_keys(
        upload_outcomes(read_uploads(spark, store), figures).filter(is_processed())
    )
