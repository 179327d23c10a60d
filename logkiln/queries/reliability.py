"""Reliability queries: failure timing, causes and impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logkiln.analytics import correlation, errors, reliability, sessions
from logkiln.queries.inputs import read_events, read_records, read_requests


def server_error_incidents(spark: SparkSession, store: str, **options) -> DataFrame:
    """Detect periods of elevated server error rates, with their time range and impact."""
    return reliability.server_error_incidents(read_requests(spark, store), **options)


def route_rolling_availability(spark: SparkSession, store: str, **options) -> DataFrame:
    """Compare each route's rolling seven-day availability with its error budget."""
    return reliability.route_rolling_availability(
        read_requests(spark, store), **options
    )


def route_health_daily(spark: SparkSession, store: str) -> DataFrame:
    """Combine web server and application metrics per route and day."""
    return reliability.route_health_daily(read_records(spark, store))


def error_signatures(spark: SparkSession, store: str) -> DataFrame:
    """Group application errors by type and message, ignoring numbers in the message."""
    return errors.error_signatures(read_events(spark, store))


def error_recovery_time(spark: SparkSession, store: str) -> DataFrame:
    """For each error, find when the user next performed the same action without an error."""
    return errors.error_recovery_time(read_events(spark, store))


def error_lead_up(spark: SparkSession, store: str) -> DataFrame:
    """Find the three-action sequences that end in an error."""
    return sessions.error_lead_up(read_events(spark, store))


def failing_session_patterns(spark: SparkSession, store: str, **options) -> DataFrame:
    """Find frequent combinations of actions and their association with errors."""
    return sessions.failing_session_patterns(read_events(spark, store), **options)


def failed_request_causes(spark: SparkSession, store: str, **options) -> DataFrame:
    """Match each server error to the nearest application error."""
    return correlation.failed_request_causes(read_records(spark, store), **options)
