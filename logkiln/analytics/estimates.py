"""Approximate aggregations with known error bounds, using sketches and sampling. The input is ``records.requests``."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from logkiln.functions.access_format import SERVER_ERROR_MARKER
from logkiln.functions.times import week_start, utc_day
from logkiln.functions.urls import is_server_error
from logkiln.operators.records import LOG_ORDER, line_may_contain, filter_timestamped

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
REGISTER_BITS = 14

# Frequent-item sketches are first merged into this many groups, so that no single task has to merge all of them.
MERGE_GROUPS = 256

SAMPLING_HASH_BUCKETS = 2**40


def daily_sketches(requests: DataFrame) -> DataFrame:
    """Build daily HyperLogLog sketches, so distinct clients and URLs can be counted without rereading the raw logs."""
    return (
        filter_timestamped(requests)
        .groupBy(utc_day("event_time").alias("day"))
        .agg(
            count("*").alias("requests"),
            hll_sketch_agg("ip", REGISTER_BITS).alias("clients"),
            hll_sketch_agg("url", REGISTER_BITS).alias("urls"),
        )
    )


def distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients and URLs per day, per week and overall by merging the output of ``daily_sketches``."""

    def build_period(grain: str, start: Column) -> Column:
        return struct(lit(grain).alias("grain"), start.alias("start"))

    periods = array(
        build_period("day", col("day")),
        build_period("week", week_start("day")),
        build_period("all", lit(None)),
    )
    by_period = sketches.select("*", inline(periods)).groupBy("grain", "start")
    return by_period.agg(
        coalesce("start", F.min("day")).alias("period_start"),
        F.sum("requests").alias("requests"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in ("clients", "urls")
        ],
    ).drop("start")


def approx_latency_quantiles(
    requests: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate daily response time quantiles per route. Each is an observed value with rank error at most ``rank_error``."""
    return (
        filter_timestamped(requests)
        .groupBy(utc_day("event_time").alias("day"), "route")
        .agg(
            count("*").alias("requests"),
            percentile_approx(
                "response_time", [0.5, 0.95, 0.99], math.ceil(1 / rank_error)
            ).alias("at"),
            F.max("response_time").alias("max_response_time"),
        )
        .selectExpr(
            "day",
            "route",
            "requests",
            "at[0] as p50",
            "at[1] as p95",
            "at[2] as p99",
            "max_response_time",
        )
    )


def approx_heavy_urls(
    requests: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find heavy hitters: every URL with at least ``share`` of all requests, and none with less than ``share - error``.

    Fixed-size frequent-item sketches are built in a single pass. With ``6 / error`` counters, the error in ``hits``
    is less than ``error / 2`` times the number of requests.
    """
    if not 0 < error < share:
        raise ValueError("error must be above 0 and below share")
    num_counters = math.ceil(6 / error)
    max_urls = min(math.ceil(1 / (share - error)), num_counters)
    return (
        requests.select("url", (spark_partition_id() % MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(url, {num_counters}) as sketch"),
            count("*").alias("requests"),
        )
        # Spark cannot combine zero sketches. Grouping by a constant avoids that, as empty input yields no groups.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters}) as sketch"),
            expr("sum(requests) as total_requests"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_urls})) as (url, hits)",
            "total_requests",
        )
        .filter(col("hits") >= (share - error / 2) * col("total_requests"))
    )


def request_sample(
    requests: DataFrame, chance: float = 0.1, seed: int = 0
) -> DataFrame:
    """Keep all server errors and sample other requests with probability ``chance``; ``weight`` gives unbiased totals.

    Sampling hashes each line's file and position, so it is deterministic across task retries and reruns.
    """
    if not 0 < chance <= 1:
        raise ValueError("chance must be above 0 and at most 1")
    is_sampled = pmod(
        xxhash64(lit(seed), *LOG_ORDER), lit(SAMPLING_HASH_BUCKETS)
    ) < round(chance * SAMPLING_HASH_BUCKETS)
    weight = when(is_server_error(), 1.0).otherwise(1 / chance).alias("weight")
    sampled = requests.filter(
        is_sampled | line_may_contain(requests, SERVER_ERROR_MARKER)
    ).filter(is_sampled | is_server_error())
    return sampled.select(
        *LOG_ORDER, "event_time", "url", "status", "response_time", weight
    )
