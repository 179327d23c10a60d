"""Traffic and response time queries across all access logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logkiln.analytics import caching, clients, estimates, latency, traffic
from logkiln.plans.tables import update_daily_sketches
from logkiln.queries.inputs import destination_or_scratch, read_requests
from logkiln.sources.store import read_lines


def traffic_hourly(spark: SparkSession, store: str) -> DataFrame:
    """Aggregate requests, errors, clients, bytes and response times by hour."""
    return traffic.traffic_hourly(read_requests(spark, store))


def status_cube(spark: SparkSession, store: str) -> DataFrame:
    """Aggregate requests by day, method and status class, including all subtotals."""
    return traffic.status_cube(read_requests(spark, store))


def top_urls_daily(spark: SparkSession, store: str, **options) -> DataFrame:
    """Return the five most requested URLs for each day."""
    return traffic.top_urls_daily(read_requests(spark, store), **options)


def top_query_values(spark: SparkSession, store: str, **options) -> DataFrame:
    """Return the most frequent values of each URL query parameter, such as search terms."""
    return traffic.top_query_values(read_requests(spark, store), **options)


def traffic_spikes(spark: SparkSession, store: str, **options) -> DataFrame:
    """Detect hours in which a route's traffic far exceeds its baseline for that time of day."""
    return traffic.traffic_spikes(read_requests(spark, store), **options)


def peak_concurrency(spark: SparkSession, store: str) -> DataFrame:
    """Compute the peak number of concurrent requests for each day."""
    return traffic.peak_concurrency(read_requests(spark, store))


def subnet_bandwidth(spark: SparkSession, store: str) -> DataFrame:
    """Rank client subnets by bytes served."""
    return clients.subnet_bandwidth(read_requests(spark, store))


def route_latency_percentiles(spark: SparkSession, store: str, **options) -> DataFrame:
    """Compute exact median and tail response times per route and method."""
    return latency.route_latency_percentiles(read_requests(spark, store), **options)


def slowest_requests(spark: SparkSession, store: str, **options) -> DataFrame:
    """Return the ten slowest requests for each route."""
    return latency.slowest_requests(read_requests(spark, store), **options)


def route_weekly_regressions(spark: SparkSession, store: str, **options) -> DataFrame:
    """Compare each route's median response time week over week."""
    return latency.route_weekly_regressions(read_requests(spark, store), **options)


def approx_distinct_clients(
    spark: SparkSession, store: str, destination: str | None = None
) -> DataFrame:
    """Estimate distinct clients and URLs per day, per week and overall from stored daily sketches."""
    sketch_table = update_daily_sketches(
        read_lines(spark, store), destination_or_scratch(spark, destination)
    )
    return estimates.distinct_counts(sketch_table.read())


def approx_latency_quantiles(spark: SparkSession, store: str, **options) -> DataFrame:
    """Estimate median and tail response times per day and route."""
    return estimates.approx_latency_quantiles(read_requests(spark, store), **options)


def approx_heavy_urls(spark: SparkSession, store: str, **options) -> DataFrame:
    """Find heavy hitters, the URLs with a large share of all traffic, without counting every URL."""
    return estimates.approx_heavy_urls(read_requests(spark, store), **options)


def request_sample(spark: SparkSession, store: str, **options) -> DataFrame:
    """Return every server error and a weighted, deterministic 10% sample of the other requests."""
    return estimates.request_sample(read_requests(spark, store), **options)


def response_cache_savings(spark: SparkSession, store: str, **options) -> DataFrame:
    """Compute the requests, bytes and server time that a response cache would have saved per route."""
    return caching.response_cache_savings(read_requests(spark, store), **options)
