"""Root cause analysis: find the dimension combinations in which each incident's errors are concentrated."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from logkiln.analytics.correlation import with_error_cause
from logkiln.analytics.reliability import INCIDENT_WINDOW, server_error_incidents
from logkiln.functions import keys, urls
from logkiln.functions.times import time_bucket
from logkiln.operators.grouping import first_per_group, lookup, top_k
from logkiln.operators.records import TIME_ORDER, is_request, filter_timestamped
from logkiln.scratch import materialize, materialize_with_metric

SOURCE_DIMENSIONS = ["host", "route", "software"]
DIMENSIONS = [*SOURCE_DIMENSIONS, "error_type"]

# Placeholders for an unconstrained dimension, and for a server error with no matching application error.
ANY, NO_CAUSE = "*", "(none)"

# A route's baseline error rate is smoothed with this many pseudo-requests at the site-wide rate.
PRIOR_REQUESTS = 50.0

# Some of the many narrow combinations fit by chance, so each condition must raise the likelihood by a factor of e^3.
CONDITION_PENALTY = 3.0


def _count_by_dimensions(requests: DataFrame, errors: DataFrame) -> DataFrame:
    """Count requests by ``incident`` (null outside incidents) and all dimensions; ``error_type`` is null on success."""
    incidents = server_error_incidents(requests)
    windows = sequence(
        time_bucket("started_at", INCIDENT_WINDOW),
        time_bucket("ended_at", INCIDENT_WINDOW) - 1,
    )
    windows = incidents.select(
        struct("started_at", "ended_at").alias("incident"),
        explode(windows).alias("window"),
    )

    failed = with_error_cause(requests.filter(urls.is_server_error()), errors)
    failed = failed.withColumn(
        "error_type", coalesce("cause.error_type", lit(NO_CAUSE))
    ).drop("cause")
    enriched = failed.unionByName(requests.filter(~urls.is_server_error()))
    enriched = enriched.withColumns(
        {"host": keys.host(), "window": time_bucket("event_time", INCIDENT_WINDOW)}
    )
    return (
        lookup(enriched, windows, ["window"], "left")
        .groupBy("incident", *DIMENSIONS)
        .agg(count("*").alias("n"), count("error_type").alias("failures"))
    )


def _cube_by_incident(
    counts: DataFrame, dimensions: list[str], *aggs: Column
) -> DataFrame:
    """Aggregate per incident over every subset of the dimensions; rolled-up dimensions are null."""
    subsets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    grouping_sets = [["incident", *subset] for subset in subsets]
    return (
        counts.groupingSets(grouping_sets, "incident", *dimensions)
        .agg(*aggs)
        .withColumn("place", struct(*SOURCE_DIMENSIONS))
    )


def incident_root_causes(records: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` combinations of host, route, client software and error type that best explain each incident.

    The input is ``records.counted``. A failed request takes the error type of the nearest application error.
    Traffic outside incidents provides each route's baseline error rate and the baseline error type distribution,
    which determine each combination's ``expected_errors``. Its ``score`` is the Poisson log-likelihood ratio of
    observed to expected errors, which is highest for the smallest slice of traffic that contains the excess.
    A combination with the same request and error counts as a simpler one is dropped as redundant.
    """
    columns = [
        "log_type",
        *TIME_ORDER,
        "ip",
        "route",
        "status",
        "error_type",
        "error_message",
    ]
    path = coalesce("path", "endpoint").alias("path")
    software = urls.extract_agent_product("agent").alias("software")
    events = materialize(
        filter_timestamped(records.filter(is_request() | col("is_error"))).select(
            *columns, path, software
        )
    )
    counts, baseline = materialize_with_metric(
        _count_by_dimensions(events.filter(is_request()), events.filter(~is_request())),
        expr(
            "struct(zeroifnull(sum(if(incident is null, n, 0))) as requests,"
            " zeroifnull(sum(if(incident is null, failures, 0))) as failures)"
        ),
    )
    baseline_counts = counts.filter("incident is null")
    incident_counts = counts.filter("incident is not null")

    site_rate = (baseline.failures + 0.5) / (baseline.requests + PRIOR_REQUESTS)
    rate = (F.sum("failures") + PRIOR_REQUESTS * site_rate) / (
        F.sum("n") + PRIOR_REQUESTS
    )
    with_rates = lookup(
        incident_counts,
        baseline_counts.groupBy("route").agg(rate.alias("rate")),
        ["route"],
        "left",
    ).fillna({"rate": site_rate})
    expected = _cube_by_incident(
        with_rates,
        SOURCE_DIMENSIONS,
        F.sum("n").alias("requests"),
        expr("sum(n * rate) as expected"),
    )
    observed = _cube_by_incident(
        incident_counts.filter("failures > 0"),
        DIMENSIONS,
        F.sum("failures").alias("server_errors"),
    )
    baseline_type_counts = baseline_counts.groupBy("error_type").agg(
        F.sum("failures").alias("usual")
    )
    type_share = when(isnull("error_type"), 1.0).otherwise(
        (zeroifnull("usual") + 1) / (baseline.failures + 1)
    )

    num_conditions = F.size(array_compact(array(*DIMENSIONS)))
    log_likelihood_ratio = expr(
        "server_errors * (ln(server_errors / expected_errors) - 1) + expected_errors"
    )
    scored = (
        lookup(observed, baseline_type_counts, ["error_type"], "left")
        .join(expected.drop(*SOURCE_DIMENSIONS), ["incident", "place"])
        .withColumn("expected_errors", col("expected") * type_share)
        .filter("server_errors > greatest(expected_errors, 1)")
        .withColumn("score", log_likelihood_ratio - CONDITION_PENALTY * num_conditions)
    )
    deduplicated = first_per_group(
        scored,
        ["incident", "error_type", "requests", "server_errors"],
        [num_conditions, *SOURCE_DIMENSIONS],
    )
    top_causes = top_k(
        deduplicated,
        ["incident"],
        [F.round("score", 6).desc(), num_conditions, *DIMENSIONS],
        k,
        "cause_rank",
    )
    incident_totals = incident_counts.groupBy("incident").agg(
        F.sum("failures").alias("incident_errors")
    )
    return (
        top_causes.join(incident_totals, "incident")
        .fillna(ANY, DIMENSIONS)
        .selectExpr(
            "incident.*",
            "cause_rank",
            *DIMENSIONS,
            "requests",
            "server_errors",
            "expected_errors",
            "server_errors / incident_errors as error_share",
            "score",
        )
    )
