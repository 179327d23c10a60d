"""Client activity by IP address. The input is ``records.requests``; addresses are compared as strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    count_if,
    explode,
    floor,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from logkiln.functions.numbers import meets_min_share
from logkiln.functions.times import HOUR, MINUTE, utc_day
from logkiln.functions.urls import subnet_of
from logkiln.operators.ordered import with_running_aggregates
from logkiln.operators.records import TIME_ORDER, filter_timestamped
from logkiln.operators.spells import sessionize

VISIT_TIMEOUT_SECONDS = 30 * MINUTE


def client_visits(
    requests: DataFrame, max_pause: int = VISIT_TIMEOUT_SECONDS
) -> DataFrame:
    """Sessionize each client's requests across files into one row per visit, split at gaps over ``max_pause`` seconds."""
    timestamped = filter_timestamped(requests).select(
        "ip", *TIME_ORDER, "path", "is_error"
    )
    visits = sessionize(
        timestamped, "ip", "event_time", "event_time", max_pause
    ).groupBy("ip", "spell")
    return visits.agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        count("*").alias("requests"),
        count_if("is_error").alias("errors"),
        countDistinct("path").alias("paths"),
        min_by("path", struct(*TIME_ORDER)).alias("entry_path"),
        max_by("path", struct(*TIME_ORDER)).alias("exit_path"),
    ).drop("spell")


def client_peak_rate(requests: DataFrame, limit: int = 20) -> DataFrame:
    """Return each client's peak rate in a sliding one-minute window, and its requests made at over ``limit`` per minute."""
    second = col("second")
    per_second = (
        filter_timestamped(requests)
        .groupBy("ip", unix_seconds("event_time").alias("second"))
        .count()
    )

    # The window is partitioned by client and hour, so replicate each hour's last seconds into the next partition.
    event_hour = floor(second / HOUR)
    hour_buckets = sequence(event_hour, floor((second + MINUTE - 1) / HOUR))
    minute_window = (
        Window.partitionBy("ip", "hour").orderBy("second").rangeBetween(1 - MINUTE, 0)
    )
    return (
        per_second.withColumn("hour", explode(hour_buckets))
        .withColumn("load", F.sum("count").over(minute_window))
        .filter(col("hour") == event_hour)
        .groupBy("ip")
        .agg(
            F.sum("count").alias("requests"),
            F.max("load").alias("peak_load"),
            timestamp_seconds(max_by(second, struct("load", -second))).alias("peak_at"),
            F.sum(when(col("load") > limit, col("count")).otherwise(0)).alias(
                "over_limit"
            ),
        )
    )


def abusive_clients(
    requests: DataFrame,
    min_missing_paths: int = 10,
    min_denied: int = 10,
    min_share: float = 0.5,
) -> DataFrame:
    """Return the days on which a client mostly gets 404s on many paths (``scanning``) or 401/403s (``guessing``)."""
    is_not_found = col("status") == "404"
    is_scanning = (col("missing_paths") >= min_missing_paths) & meets_min_share(
        "not_found", "requests", min_share
    )
    is_brute_force = (col("denied") >= min_denied) & meets_min_share(
        "denied", "requests", min_share
    )
    return (
        filter_timestamped(requests)
        .groupBy("ip", utc_day("event_time").alias("day"))
        .agg(
            count("*").alias("requests"),
            count_if(is_not_found).alias("not_found"),
            countDistinct(when(is_not_found, col("path"))).alias("missing_paths"),
            count_if(col("status").isin("401", "403")).alias("denied"),
        )
        .withColumns({"scanning": is_scanning, "guessing": is_brute_force})
        .filter("scanning or guessing")
    )


def subnet_bandwidth(requests: DataFrame) -> DataFrame:
    """Rank client /24 subnets by bytes served, with their cumulative share of total bytes."""
    per_client = requests.groupBy("ip").agg(
        count("*").alias("requests"),
        F.sum(zeroifnull("size").cast("decimal(19,0)")).alias("bytes"),
    )
    subnets = per_client.groupBy(subnet_of("ip").alias("subnet")).agg(
        F.sum("requests").alias("requests"),
        count("*").alias("clients"),
        F.sum("bytes").alias("bytes"),
    )
    ranked = with_running_aggregates(
        subnets.withColumn("most_first", -col("bytes")),
        by=[],
        order=["most_first", "subnet"],
        running={"bytes_rank": (F.sum, lit(1)), "bytes_so_far": (F.sum, "bytes")},
        totals={"all_bytes": "bytes"},
    )
    return ranked.selectExpr(
        "subnet",
        "requests",
        "clients",
        "try_cast(bytes as bigint) as bytes",
        "bytes_rank",
        "try_divide(double(bytes_so_far), double(all_bytes)) as cumulative_share",
    )
