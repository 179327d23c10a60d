"""Server errors over time: incidents, availability and the health of each route."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    countDistinct,
    count_if,
    desc,
    expr,
    isnotnull,
    struct,
    timestamp_seconds,
    unix_date,
    when,
)

from logkiln.functions.numbers import meets_min_share, sum_where
from logkiln.functions.times import MINUTE, time_bucket, utc_day
from logkiln.functions.urls import is_server_error
from logkiln.operators.grouping import first_per_group, lookup
from logkiln.operators.ordered import with_row_number
from logkiln.operators.records import (
    filter_not_null,
    is_error_event,
    is_request,
    filter_timestamped,
)
from logkiln.scratch import materialize

INCIDENT_WINDOW = 5 * MINUTE


def server_error_incidents(
    requests: DataFrame, min_errors: int = 3, min_share: float = 0.2
) -> DataFrame:
    """Group consecutive unhealthy five-minute windows into incidents, with their time range, impact and worst route.

    A window is unhealthy if it has at least ``min_errors`` server errors that make up at least ``min_share`` of
    its requests.
    """
    # Only server errors are grouped by client and route; other requests are just counted per window.
    failure = when(is_server_error(), struct("ip", "route")).alias("failure")
    window = time_bucket("event_time", INCIDENT_WINDOW).alias("window")
    hit_counts = materialize(
        filter_timestamped(requests)
        .groupBy(window, failure)
        .agg(count("*").alias("hits"))
    )
    count_aggs = [
        F.sum("hits").alias("requests"),
        sum_where(isnotnull("failure"), "hits").alias("server_errors"),
    ]

    is_unhealthy = (col("server_errors") >= min_errors) & meets_min_share(
        "server_errors", "requests", min_share
    )
    unhealthy = with_row_number(
        hit_counts.groupBy("window").agg(*count_aggs).filter(is_unhealthy),
        [],
        ["window"],
        "number",
    )
    # Gaps and islands: the window index minus the row number is constant across consecutive unhealthy windows.
    incident_hits = lookup(
        hit_counts,
        unhealthy.selectExpr("window", "window - number as incident"),
        ["window"],
    )

    incidents = incident_hits.groupBy("incident").agg(
        timestamp_seconds(F.min("window") * INCIDENT_WINDOW).alias("started_at"),
        timestamp_seconds((F.max("window") + 1) * INCIDENT_WINDOW).alias("ended_at"),
        *count_aggs,
        countDistinct("failure.ip").alias("affected_clients"),
    )
    route_counts = incident_hits.groupBy(
        "incident", col("failure.route").alias("worst_route")
    ).agg(*count_aggs)
    worst_routes = first_per_group(
        route_counts, ["incident"], [desc("server_errors"), "worst_route"]
    )
    return incidents.join(
        worst_routes.select("incident", "worst_route"), "incident"
    ).drop("incident")


def route_rolling_availability(requests: DataFrame, target: float = 0.99) -> DataFrame:
    """Compute each route's rolling seven-day availability. A ``budget_used`` above 1 means the target was missed."""
    if not 0 <= target < 1:
        raise ValueError("target must be at least 0 and below 1")
    requests_per_allowed_error = float(1 / (1 - Decimal(str(target))))
    window_7d = (
        Window.partitionBy("route").orderBy(unix_date("day")).rangeBetween(-6, 0)
    )
    return (
        filter_timestamped(requests)
        .groupBy("route", utc_day("event_time").alias("day"))
        .agg(
            count("*").alias("requests"),
            count_if(is_server_error()).alias("server_errors"),
        )
        .withColumns(
            {
                f"{name}_7d": F.sum(name).over(window_7d)
                for name in ("requests", "server_errors")
            }
        )
        .withColumn(
            "availability_7d", expr("(requests_7d - server_errors_7d) / requests_7d")
        )
        .withColumn(
            "budget_used",
            requests_per_allowed_error * col("server_errors_7d") / col("requests_7d"),
        )
    )


def route_health_daily(records: DataFrame) -> DataFrame:
    """Aggregate access log and application log metrics by route and day. The input is ``records.counted``."""
    return (
        filter_not_null(records, "event_time", "route")
        .groupBy(utc_day("event_time").alias("day"), "route")
        .agg(
            count_if(is_request()).alias("requests"),
            count_if(is_server_error()).alias("server_errors"),
            (avg("response_time") * 1000).alias("mean_response_ms"),
            count_if(~is_request()).alias("events"),
            count_if(is_error_event()).alias("error_events"),
            avg("duration_ms").alias("mean_duration_ms"),
        )
    )
