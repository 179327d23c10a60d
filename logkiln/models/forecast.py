"""Forecast next week's hourly request counts per route."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    sqrt,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from logkiln.functions.numbers import sum_where
from logkiln.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    timestamp_literal,
    micros_between,
)
from logkiln.operators.records import filter_timestamped
from logkiln.scratch import materialize

WEEK_HOURS = 7 * 24

# Hourly site traffic is capped at this multiple of its median for that hour of day, plus a noise margin.
BURST_LIMIT = 1.75

# A route's own daily seasonality outweighs the site's once its requests for an hour of day exceed this count.
PRIOR_REQUESTS = 50.0

# Each weekday factor is smoothed with this many recent pseudo-hours of average traffic.
PRIOR_HOURS = 1.0


def _calendar_features(offset_col: str) -> dict[str, Column]:
    """Derive the hour of day and day of week, relative to the cutoff, from an offset in hours."""
    return {
        "clock_hour": expr(f"pmod({offset_col}, 24)"),
        "weekday": expr(f"pmod({offset_col}, {WEEK_HOURS}) div 24"),
    }


def _site_history(history: DataFrame, half_life_days: float) -> DataFrame:
    """Return one row per hour of each day that has logs, so the row count scales with days and not traffic volume.

    ``weight`` decays exponentially with age, ``damping`` is the factor that caps bursts, ``site`` is the capped
    traffic, and ``day_factor`` is the weekday's traffic relative to an average day.
    """
    totals = history.groupBy("offset").agg(F.sum("requests").alias("total"))
    days = totals.selectExpr("offset - pmod(offset, 24) as first").distinct()
    weight = F.pow(lit(2), col("first") / (24 * half_life_days)).alias("weight")
    hours = days.select(expr("explode(sequence(first, first + 23)) as offset"), weight)
    hours = (
        hours.join(totals, "offset", "left")
        .fillna(0)
        .withColumns(_calendar_features("offset"))
    )

    # The baseline for each hour of day is its weighted median traffic.
    hour_window = Window.partitionBy("clock_hour")
    in_upper_half = 2 * F.sum("weight").over(hour_window.orderBy("total")) >= F.sum(
        "weight"
    ).over(hour_window)
    hours = hours.withColumn("upper", when(in_upper_half, col("total")))
    median = F.min("upper").over(hour_window)
    # The square root term allows for noise in small counts.
    cap = BURST_LIMIT * median + 2 * sqrt(median) + 2
    hours = materialize(hours.withColumn("site", least("total", cap)))

    weekday_window = Window.partitionBy("weekday")
    mean_df = hours.selectExpr("try_divide(sum(weight * site), sum(weight))")
    relative_traffic = zeroifnull(
        try_divide(F.sum(expr("weight * site")).over(weekday_window), mean_df.scalar())
    )
    day_factor = (relative_traffic + PRIOR_HOURS) / (
        F.sum("weight").over(weekday_window) + PRIOR_HOURS
    )
    return materialize(
        hours.withColumns(
            {"damping": try_divide("site", "total"), "day_factor": day_factor}
        )
    )


def traffic_forecast(
    requests: DataFrame,
    cutoff: datetime,
    min_requests: int = 100,
    half_life_days: float = 28,
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` request counts per high-traffic route for the 168 hours from ``cutoff``.

    The forecast is the route's hour-of-day rate times the site's weekday factor, both fitted on all earlier
    requests. A day's weight halves every ``half_life_days``, so decades-old timestamps caused by clock resets
    have effectively zero weight.
    """
    offset = floor(
        micros_between(timestamp_literal(cutoff), "event_time")
        / (HOUR * MICROS_PER_SECOND)
    ).alias("offset")
    counts = materialize(
        filter_timestamped(requests)
        .groupBy("route", offset)
        .agg(count("*").alias("requests"))
    )
    history = counts.filter("offset < 0")
    site_history = _site_history(history, half_life_days)

    route_profiles = history.join(site_history, "offset").groupBy("route", "clock_hour")
    route_profiles = route_profiles.agg(expr("sum(weight * requests * damping) as own"))
    site_profile = site_history.groupBy("clock_hour")
    site_profile = site_profile.agg(
        expr("sum(weight * site) as site"), expr("sum(weight * day_factor) as exposure")
    )
    eligible_routes = counts.groupBy("route").agg(
        sum_where(col("offset") < 0, "requests").alias("earlier")
    )
    eligible_routes = eligible_routes.filter(col("earlier") >= min_requests)

    # Each route has 24 rows here. ``baseline`` is its expected traffic in each under the site's daily seasonality.
    route_window = Window.partitionBy("route")
    baseline = F.sum("own").over(route_window) * try_divide(
        "site", F.sum("site").over(route_window)
    )
    smoothed = baseline * (col("own") + PRIOR_REQUESTS) / (baseline + PRIOR_REQUESTS)
    rates = (
        eligible_routes.selectExpr("route", "explode(sequence(0L, 23L)) as clock_hour")
        .join(route_profiles, ["route", "clock_hour"], "left")
        .join(broadcast(site_profile), "clock_hour", "left")
        .fillna(0)
        .select("route", "clock_hour", try_divide(smoothed, "exposure").alias("rate"))
    )

    weekday_factors = site_history.groupBy("weekday").agg(
        F.max("day_factor").alias("day_factor")
    )
    return (
        rates.selectExpr("*", "explode(sequence(0L, 6L)) as weekday")
        .withColumn("offset", expr("24 * weekday + clock_hour"))
        .join(broadcast(weekday_factors), "weekday", "left")
        .join(counts, ["route", "offset"], "left")
        .select(
            "route",
            timestamp_micros(
                unix_micros(timestamp_literal(cutoff))
                + col("offset") * HOUR * MICROS_PER_SECOND
            ).alias("hour"),
            zeroifnull("requests").alias("actual"),
            expr("zeroifnull(rate) * coalesce(day_factor, 1) as forecast"),
        )
    )
