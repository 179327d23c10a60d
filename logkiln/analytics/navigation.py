"""Site navigation analytics. The input is ``records.requests``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lag,
    lead,
    lit,
    struct,
    substr,
    when,
)

from logkiln.analytics.clients import VISIT_TIMEOUT_SECONDS
from logkiln.functions.times import seconds_between
from logkiln.functions.urls import extract_path
from logkiln.operators import graphs
from logkiln.operators.grouping import lookup
from logkiln.operators.ordered import with_neighbours
from logkiln.operators.records import TIME_ORDER, filter_timestamped
from logkiln.scratch import materialize

VISIT_START = "visit start"
VISIT_END = "visit end"


def _build_page_views(requests: DataFrame, page_col: str, max_pause: int) -> DataFrame:
    """Return each request's ``page``, ``opens_visit`` flag, and the visit's ``next_page`` and ``seconds`` until it."""

    def build_visit_columns(window: WindowSpec) -> dict[str, Column]:
        since_previous = seconds_between(lag("event_time").over(window), "event_time")
        until_next = seconds_between("event_time", lead("event_time").over(window))
        return {
            "opens_visit": coalesce(since_previous > max_pause, lit(True)),
            "next_page": when(until_next <= max_pause, lead("page").over(window)),
            "seconds": when(until_next <= max_pause, until_next),
        }

    pages = filter_timestamped(requests).select(
        "ip", *TIME_ORDER, col(page_col).alias("page")
    )
    return with_neighbours(
        pages, ["ip"], TIME_ORDER, build_visit_columns, before=1, after=1
    )


def page_transitions(
    requests: DataFrame, max_pause: int = VISIT_TIMEOUT_SECONDS
) -> DataFrame:
    """Count route-to-route transitions within visits, including those from ``VISIT_START`` and to ``VISIT_END``."""

    def build_transition(source: Column, target: Column, seconds: Column) -> Column:
        return struct(
            source.alias("from_route"),
            target.alias("to_route"),
            seconds.alias("seconds"),
        )

    outgoing = build_transition(
        col("page"), coalesce("next_page", lit(VISIT_END)), col("seconds")
    )
    entry = build_transition(lit(VISIT_START), col("page"), lit(None))
    transitions = when(col("opens_visit"), array(entry, outgoing)).otherwise(
        array(outgoing)
    )
    transition_counts = materialize(
        _build_page_views(requests, "route", max_pause)
        .select(inline(transitions))
        .groupBy("from_route", "to_route")
        .agg(count("*").alias("moves"), avg("seconds").alias("mean_seconds"))
    )
    totals = transition_counts.groupBy("from_route").agg(
        F.sum("moves").alias("all_moves")
    )
    return lookup(transition_counts, totals, ["from_route"]).selectExpr(
        "from_route", "to_route", "moves", "moves / all_moves as share", "mean_seconds"
    )


def page_importance(
    requests: DataFrame, damping: float = 0.85, max_pause: int = VISIT_TIMEOUT_SECONDS
) -> DataFrame:
    """Compute each path's PageRank, with edges weighted by the number of observed visitor transitions."""
    transitions = materialize(
        _build_page_views(requests, "path", max_pause)
        .groupBy("page", "next_page")
        .count()
    )
    nodes = transitions.groupBy(col("page").alias("node")).agg(
        F.sum("count").alias("requests")
    )
    edges = transitions.filter("page != next_page").toDF("source", "target", "weight")
    return nodes.join(
        graphs.page_rank(nodes, edges, damping), "node"
    ).withColumnRenamed("node", "path")


def click_depth(requests: DataFrame, site: str) -> DataFrame:
    """Return the minimum number of followed links from ``/`` to each path, and its ``parent`` on a shortest path.

    A link counts as followed when a request with a referer on ``site`` (scheme and host) returns 2xx or 3xx.
    """
    internal_referrals = requests.filter(
        col("status").rlike("^[23]") & col("referer").startswith(f"{site}/")
    )
    source = extract_path(substr("referer", lit(len(site) + 1)))
    edges = internal_referrals.select(
        source.alias("source"), col("path").alias("target")
    )
    return graphs.shortest_hops_from(edges, "/").withColumnRenamed("node", "path")


def broken_links(requests: DataFrame) -> DataFrame:
    """Return paths that gave a 404, with their referers and the time each path was last served, if ever."""
    is_broken = (col("status") == "404") & ~col("referer").isin("", "-")
    # Include successful requests with a null link so that the logs are parsed only once.
    link = when(is_broken, struct("referer", "ip")).alias("link")
    relevant_requests = requests.filter(is_broken | col("status").startswith("2"))
    hit_counts = materialize(
        relevant_requests.groupBy("path", link).agg(
            count("*").alias("hits"), F.max("event_time").alias("last_at")
        )
    )
    broken_link_stats = (
        hit_counts.filter("link is not null")
        .groupBy("path", "link.referer")
        .agg(
            F.sum("hits").alias("hits"),
            count("*").alias("clients"),
            F.max("last_at").alias("last_hit_at"),
        )
    )
    last_served = hit_counts.filter("link is null").selectExpr(
        "path", "last_at as last_served_at"
    )
    return broken_link_stats.join(last_served, "path", "left")
