"""Queries on client, user and session behaviour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logkiln.analytics import (
    attribution,
    clients,
    correlation,
    latency,
    navigation,
    sessions,
    users,
)
from logkiln.queries.inputs import (
    ORDER_PATH,
    PURCHASE_FUNNEL,
    SITE,
    SITE_NAME,
    read_events,
    read_records,
    read_requests,
)


def client_visits(spark: SparkSession, store: str, **options) -> DataFrame:
    """Sessionise each client's requests into visits."""
    return clients.client_visits(read_requests(spark, store), **options)


def client_peak_rate(spark: SparkSession, store: str, **options) -> DataFrame:
    """Return each client's peak requests per minute and the impact of a rate limit."""
    return clients.client_peak_rate(read_requests(spark, store), **options)


def abusive_clients(spark: SparkSession, store: str, **options) -> DataFrame:
    """Detect clients that scan for nonexistent pages or brute-force passwords."""
    return clients.abusive_clients(read_requests(spark, store), **options)


def order_source_attribution(
    spark: SparkSession,
    store: str,
    site: str = SITE_NAME,
    order_path: str = ORDER_PATH,
    **options,
) -> DataFrame:
    """Attribute each day's orders to external referrers."""
    return attribution.order_source_attribution(
        read_requests(spark, store), site, order_path, **options
    )


def page_transitions(spark: SparkSession, store: str, **options) -> DataFrame:
    """Return visitors' transitions between routes, including entries and exits."""
    return navigation.page_transitions(read_requests(spark, store), **options)


def page_importance(spark: SparkSession, store: str, **options) -> DataFrame:
    """Rank pages by their centrality in the navigation graph."""
    return navigation.page_importance(read_requests(spark, store), **options)


def click_depth(spark: SparkSession, store: str, site: str = SITE) -> DataFrame:
    """Return each page's click depth from the home page, based on the links visitors followed."""
    return navigation.click_depth(read_requests(spark, store), site)


def broken_links(spark: SparkSession, store: str) -> DataFrame:
    """Find pages that refer visitors to missing pages."""
    return navigation.broken_links(read_requests(spark, store))


def active_users(spark: SparkSession, store: str, **options) -> DataFrame:
    """Return exact daily, weekly and four-week active user counts."""
    return users.active_users(read_events(spark, store), **options)


def user_retention_cohorts(spark: SparkSession, store: str) -> DataFrame:
    """Return weekly retention, segmented by whether users encountered an error in their first week."""
    return users.user_retention_cohorts(read_events(spark, store))


def user_address_groups(spark: SparkSession, store: str) -> DataFrame:
    """Group accounts that are linked through shared IP addresses."""
    return users.user_address_groups(read_events(spark, store))


def request_user_attribution(spark: SparkSession, store: str, **options) -> DataFrame:
    """Attribute each request to the user last seen at its IP address."""
    return correlation.request_user_attribution(read_records(spark, store), **options)


def app_sessions(spark: SparkSession, store: str) -> DataFrame:
    """Return one row per application session."""
    return sessions.app_sessions(read_events(spark, store))


def action_funnel(
    spark: SparkSession, store: str, actions: Sequence[str] = PURCHASE_FUNNEL
) -> DataFrame:
    """Return the daily session funnel for an ordered list of actions."""
    return sessions.action_funnel(read_events(spark, store), actions)


def action_daily_profile(spark: SparkSession, store: str) -> DataFrame:
    """Summarise log levels and durations per day and action."""
    return latency.action_daily_profile(read_events(spark, store))
