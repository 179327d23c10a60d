"""Anomaly scoring for sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    lit,
    log1p,
    sqrt,
    struct,
    zeroifnull,
)

from logkiln.analytics.sessions import session_events
from logkiln.functions.times import seconds_between
from logkiln.operators.grouping import lookup
from logkiln.operators.ordered import with_neighbours
from logkiln.operators.records import TIME_ORDER
from logkiln.scratch import materialize, materialize_with_metric

SCORE_COMPONENTS = ("order", "timing", "error")

# Added to the variance of log pauses so that rarely observed transitions do not get near-zero variance.
MIN_PAUSE_VARIANCE = 0.05


def _aggregate_transitions(events: DataFrame) -> DataFrame:
    """Aggregate events by session and action transition. A session's first transition has a null previous action."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        pause = seconds_between(lag("event_time").over(window), "event_time")
        return {
            "previous": struct(lag("action").over(window).alias("action")),
            "log_pause": log1p(zeroifnull(pause)),
        }

    actions = session_events(events).select(
        "session_id", *TIME_ORDER, "action", "failed"
    )
    return (
        with_neighbours(
            actions, ["session_id"], TIME_ORDER, build_lag_columns, before=1
        )
        .groupBy("session_id", "previous", "action")
        .agg(
            count("*").alias("n"),
            count_if("failed").alias("failures"),
            F.sum("log_pause").alias("pauses"),
            expr("sum(log_pause * log_pause) as squared_pauses"),
            F.min("event_time").alias("started_at"),
        )
    )


def _compute_baselines(transitions: DataFrame) -> DataFrame:
    """Compute each transition's probability, log pause mean and variance, and failure rate across all sessions."""
    transition_stats = materialize(
        transitions.groupBy("previous", "action").agg(
            F.sum("n").alias("seen"),
            expr("sum(pauses) / sum(n) as usual_pause"),
            expr(
                "sum(squared_pauses) / sum(n) - pow(sum(pauses) / sum(n), 2) as pause_variance"
            ),
            expr("(sum(failures) + 0.5d) / (sum(n) + 1) as failure_rate"),
        )
    )
    outgoing = transition_stats.groupBy("previous").agg(
        F.sum("seen").alias("departures")
    )
    # Discount each count by 0.5 so that the session being scored does not inflate its own transition probabilities.
    return lookup(transition_stats, outgoing, ["previous"]).withColumn(
        "chance", expr("(seen - 0.5d) / departures")
    )


def unusual_sessions(events: DataFrame, min_score: float = 4.0) -> DataFrame:
    """Return each session's anomaly ``score``, its largest component, and whether the score reaches ``min_score``.

    The baseline is fitted on all sessions: a Markov chain of actions, with a log-normal pause and a failure rate
    for each transition. Each component is the session's negative log-likelihood under that baseline, as a z-score
    relative to sessions of the same length. ``score`` is the Euclidean norm of the positive components.
    """
    transitions = materialize(_aggregate_transitions(events))
    squared_deviations = expr(
        "squared_pauses - 2 * usual_pause * pauses + n * usual_pause * usual_pause"
    )
    neg_log_likelihoods = {
        "order": expr("-n * ln(chance)"),
        "timing": squared_deviations
        / (2 * (col("pause_variance") + MIN_PAUSE_VARIANCE)),
        "error": expr(
            "-failures * ln(failure_rate) - (n - failures) * ln(1 - failure_rate)"
        ),
    }
    sessions = lookup(
        transitions, _compute_baselines(transitions), ["previous", "action"]
    ).groupBy("session_id")
    sessions = sessions.agg(
        F.min("started_at").alias("started_at"),
        F.sum("n").alias("events"),
        F.sum("failures").alias("error_events"),
        *[
            F.sum(neg_log_likelihoods[component]).alias(component)
            for component in SCORE_COMPONENTS
        ],
    )

    # Assume that a sum over n events has n times the mean and n times the variance of a single event.
    def compute_moments(component: str) -> Column:
        total = col(component)
        event_count = col("events")
        mean = F.sum(total) / F.sum(event_count)
        variance = avg(total * total / event_count) - mean * avg(total)
        return array(zeroifnull(mean), greatest(variance, lit(1e-9))).alias(component)

    sessions, moments = materialize_with_metric(
        sessions, struct(*map(compute_moments, SCORE_COMPONENTS))
    )
    z_scores = {
        component: (col(component) - mean * col("events"))
        / sqrt(variance * col("events"))
        for component, (mean, variance) in moments.asDict().items()
    }
    score = sqrt(sum(greatest(value, lit(0.0)) ** 2 for value in z_scores.values()))
    named_scores = [
        struct(value.alias("value"), lit(name).alias("name"))
        for name, value in z_scores.items()
    ]
    return sessions.select(
        "session_id",
        "started_at",
        "events",
        "error_events",
        *[value.alias(f"{component}_score") for component, value in z_scores.items()],
        score.alias("score"),
        greatest(*named_scores)["name"].alias("main_aspect"),
        (score >= min_score).alias("is_unusual"),
    )
