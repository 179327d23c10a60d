"""Individual summary metrics, each computed per file. Unlisted files and files with a fatal line are included.

Totals and means are 0 for a listed file with no records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logkiln.functions.keys import ACCESS, APP
from logkiln.operators import metrics
from logkiln.queries.inputs import read_events, read_requests
from logkiln.sources.store import read_files


def access_total_requests(spark: SparkSession, store: str) -> DataFrame:
    """Count the requests in each file."""
    totals = metrics.count_totals(read_requests(spark, store)).selectExpr(
        "source_file", "total as total_requests"
    )
    return metrics.fill_empty_files(totals, read_files(spark, store), ACCESS)


def access_error_count(spark: SparkSession, store: str) -> DataFrame:
    """Count the client and server errors in each file."""
    error_counts = metrics.count_totals(read_requests(spark, store)).select(
        "source_file", "errors"
    )
    return metrics.fill_empty_files(error_counts, read_files(spark, store), ACCESS)


def access_status_counts(spark: SparkSession, store: str) -> DataFrame:
    """Count requests by file and status."""
    return metrics.counts(read_requests(spark, store), "status")


def access_avg_response_time(spark: SparkSession, store: str) -> DataFrame:
    """Compute each file's mean response time in seconds."""
    means = metrics.mean_response_time(read_requests(spark, store))
    return metrics.fill_empty_files(means, read_files(spark, store), ACCESS)


def access_url_hits(spark: SparkSession, store: str) -> DataFrame:
    """Rank all URLs in each file by request count."""
    return metrics.rank_urls(read_requests(spark, store))


def access_top_urls(spark: SparkSession, store: str, **options) -> DataFrame:
    """Return the five most requested URLs in each file."""
    return metrics.top_urls(read_requests(spark, store), **options)


def app_field_defaults(spark: SparkSession, store: str) -> DataFrame:
    """Return each event's level, action and duration, flagging the values that were defaulted."""
    return metrics.flag_applied_defaults(read_events(spark, store))


def app_total_events(spark: SparkSession, store: str) -> DataFrame:
    """Count the events in each file."""
    totals = metrics.count_totals(read_events(spark, store)).selectExpr(
        "source_file", "total as total_events"
    )
    return metrics.fill_empty_files(totals, read_files(spark, store), APP)


def app_level_counts(spark: SparkSession, store: str) -> DataFrame:
    """Count events by file and level."""
    return metrics.counts(read_events(spark, store), "level")


def app_action_counts(spark: SparkSession, store: str) -> DataFrame:
    """Count events by file and action."""
    return metrics.counts(read_events(spark, store), "action")


def app_avg_duration(spark: SparkSession, store: str) -> DataFrame:
    """Compute each file's mean duration in milliseconds."""
    return metrics.fill_empty_files(
        metrics.mean_duration(read_events(spark, store)), read_files(spark, store), APP
    )


def app_error_records(spark: SparkSession, store: str) -> DataFrame:
    """Return one row per application error, numbered sequentially within its file."""
    return metrics.number_errors(read_events(spark, store))
