"""Latency percentiles, slowest requests and regressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    isnotnull,
    least,
    try_divide,
    unix_date,
    zeroifnull,
)

from logkiln.functions.numbers import EXACT_DECIMAL_TYPE, meets_min_share
from logkiln.functions.times import utc_day, utc_week
from logkiln.operators import quantiles
from logkiln.operators.grouping import top_k
from logkiln.operators.records import LOG_ORDER, filter_timestamped

# Log levels that get their own count column in the action profile.
PROFILED_LEVELS = ("INFO", "WARNING", "ERROR")


def route_latency_percentiles(
    requests: DataFrame, percents: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Compute exact percentiles, mean and maximum of the response time for each route and method."""
    group_cols = ["route", "method"]
    return (
        quantiles.cumulative_distribution(requests, group_cols, "response_time")
        .groupBy(*group_cols)
        .agg(
            F.sum("frequency").alias("requests"),
            *[
                quantiles.percentile("response_time", percent).alias(f"p{percent}")
                for percent in percents
            ],
            quantiles.mean("response_time").alias("mean_response_time"),
            F.max("response_time").alias("max_response_time"),
        )
    )


def slowest_requests(requests: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` slowest requests per route, with the source file and position of each log line."""
    detail_cols = [*LOG_ORDER, "event_time", "url", "status", "response_time"]
    slowest = top_k(
        requests, ["route"], [desc("response_time"), *LOG_ORDER], k, "slow_rank"
    )
    return slowest.select("route", "slow_rank", *detail_cols)


def route_weekly_regressions(
    requests: DataFrame, min_requests: int = 10, min_ratio: float = 1.5
) -> DataFrame:
    """Compare each route's weekly median response time with that of the previous calendar week.

    A week has ``regressed`` if both weeks have at least ``min_requests`` and their median ratio is at least ``min_ratio``.
    """
    weekly = filter_timestamped(requests).withColumn("week", utc_week("event_time"))
    medians = (
        quantiles.cumulative_distribution(weekly, ["route", "week"], "response_time")
        .groupBy("route", "week")
        .agg(
            F.sum("frequency").alias("requests"),
            quantiles.percentile("response_time", 50).alias("median"),
        )
    )
    previous_week_window = (
        Window.partitionBy("route").orderBy(unix_date("week")).rangeBetween(-7, -7)
    )
    previous_week_cols = {
        "previous_requests": zeroifnull(F.max("requests").over(previous_week_window)),
        "previous_median": F.max("median").over(previous_week_window),
    }
    # Compare as decimals, because 0.3 / 0.2 is slightly less than 1.5 in floating point.
    meets_ratio = meets_min_share(
        col("median").try_cast(EXACT_DECIMAL_TYPE),
        col("previous_median").try_cast(EXACT_DECIMAL_TYPE),
        min_ratio,
    )
    is_slower = isnotnull("ratio") & coalesce(meets_ratio, col("ratio") >= min_ratio)
    return (
        medians.withColumns(previous_week_cols)
        .withColumn("ratio", try_divide("median", "previous_median"))
        .withColumn(
            "regressed",
            is_slower & (least("requests", "previous_requests") >= min_requests),
        )
    )


def action_daily_profile(events: DataFrame) -> DataFrame:
    """Compute event counts by log level, and the mean and 95th percentile duration, for each day and action."""
    group_cols = ["day", "action"]
    level_conditions = {
        f"{level.lower()}_events": col("level") == level for level in PROFILED_LEVELS
    }
    level_conditions["other_events"] = ~col("level").isin(*PROFILED_LEVELS)
    daily = filter_timestamped(events).withColumn("day", utc_day("event_time"))
    level_counts = [
        count_if(condition).alias(name) for name, condition in level_conditions.items()
    ]
    return (
        quantiles.cumulative_distribution(
            daily, group_cols, "duration_ms", *level_counts
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("frequency").alias("events"),
            *[F.sum(name).alias(name) for name in level_conditions],
            quantiles.mean("duration_ms").alias("mean_duration_ms"),
            quantiles.percentile("duration_ms", 95).alias("p95_duration_ms"),
        )
    )
