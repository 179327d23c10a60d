"""Predictions and scores from models trained on the log store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logkiln.models import effects, forecast, root_causes, segments, templates, unusual
from logkiln.queries.inputs import (
    TRAINING_CUTOFF,
    read_events,
    read_records,
    read_requests,
)


def server_error_model(
    spark: SparkSession, store: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of a server error for each request at or after the cutoff."""
    return effects.server_error_risk(read_requests(spark, store), cutoff)


def response_time_model(
    spark: SparkSession, store: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the response time of each request at or after the cutoff."""
    return effects.expected_response_times(read_requests(spark, store), cutoff)


def traffic_forecast(
    spark: SparkSession, store: str, cutoff: datetime = TRAINING_CUTOFF, **options
) -> DataFrame:
    """Return forecast and actual hourly requests per high-traffic route for the week starting at the cutoff."""
    return forecast.traffic_forecast(read_requests(spark, store), cutoff, **options)


def client_segments(spark: SparkSession, store: str, **options) -> DataFrame:
    """Cluster clients by behaviour."""
    return segments.client_segments(read_requests(spark, store), **options)


def message_template_mining(spark: SparkSession, store: str, **options) -> DataFrame:
    """Split each event's message into a mined template and its parameters."""
    return templates.mine_message_templates(read_events(spark, store), **options)


def unusual_sessions(spark: SparkSession, store: str, **options) -> DataFrame:
    """Compute an anomaly score for each session from its action sequence, timing and errors."""
    return unusual.unusual_sessions(read_events(spark, store), **options)


def incident_root_causes(spark: SparkSession, store: str, **options) -> DataFrame:
    """Find the hosts, routes, client software and error types that best explain each incident."""
    return root_causes.incident_root_causes(read_records(spark, store), **options)
