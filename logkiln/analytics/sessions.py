"""Application sessions, reconstructed from events spread over many files. The input is ``records.events``."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    countDistinct,
    count_if,
    expr,
    inline,
    isnotnull,
    lag,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from logkiln.functions.json_values import to_compact_json
from logkiln.functions.times import seconds_between, utc_day
from logkiln.operators.itemsets import find_frequent_itemsets
from logkiln.operators.ordered import with_neighbours
from logkiln.operators.records import TIME_ORDER, filter_not_null, is_error_event
from logkiln.scratch import materialize, materialize_with_metric


def session_events(events: DataFrame) -> DataFrame:
    """Return timestamped events that have a session ID, with a ``failed`` flag for those at level ERROR."""
    return filter_not_null(events, "event_time", "session_id").withColumn(
        "failed", is_error_event()
    )


def app_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session. First and last events are found by aggregation to avoid sorting whole sessions."""
    event = struct(*TIME_ORDER, "action", "failed")
    sessions = (
        session_events(events)
        .groupBy("session_id")
        .agg(
            F.min(when(isnotnull("user_id"), struct(*TIME_ORDER, "user_id"))).alias(
                "first_known"
            ),
            F.min(event).alias("first"),
            F.max(event).alias("last"),
            count("*").alias("events"),
            count_if("failed").alias("error_events"),
            F.sum("duration_ms").alias("total_duration_ms"),
        )
    )
    return sessions.selectExpr(
        "session_id",
        "first_known.user_id",
        "first.event_time as started_at",
        "last.event_time as ended_at",
        "events",
        "error_events",
        "total_duration_ms",
        "first.action as first_action",
        "last.action as last_action",
        "last.failed as ended_in_error",
    )


def action_funnel(events: DataFrame, actions: Sequence[str]) -> DataFrame:
    """Count the sessions that complete each of the ordered ``actions`` without an error, by funnel entry day.

    A session reaches a step at the first matching event after the one that reached the previous step. Each step
    costs one join and one aggregation over the remaining sessions.
    """
    if not actions or isinstance(actions, str):
        raise ValueError("a funnel needs a list of at least one action")
    funnel_events = events.filter(col("action").isin(*actions) & ~is_error_event())
    steps = materialize(
        session_events(funnel_events).select(
            "session_id", "action", struct(*TIME_ORDER).alias("at")
        )
    )

    step_dfs: list[DataFrame] = []
    for step, action in enumerate(actions, start=1):
        candidates = steps.filter(col("action") == action)
        if step_dfs:
            candidates = candidates.join(step_dfs[-1], "session_id").filter(
                "at > reached_at"
            )
        else:
            candidates = candidates.withColumn("began_at", col("at.event_time"))
        first_matches = candidates.groupBy("session_id").agg(
            F.min("began_at").alias("began_at"),
            F.min("at").alias("reached_at"),
            lit(step).alias("step"),
        )
        step_dfs.append(materialize(first_matches))

    def build_step_metrics(step: int, action: str) -> Column:
        seconds = when(
            col("step") == step, seconds_between("began_at", "reached_at.event_time")
        )
        return struct(
            lit(step).alias("step"),
            lit(action).alias("action"),
            count(seconds).alias("sessions"),
            (count(seconds) / count_if(col("step") == 1)).alias("share"),
            avg(seconds).alias("mean_seconds"),
        )

    metrics = array(
        *[
            build_step_metrics(step, action)
            for step, action in enumerate(actions, start=1)
        ]
    )
    daily = (
        reduce(DataFrame.union, step_dfs)
        .groupBy(utc_day("began_at").alias("day"))
        .agg(metrics.alias("rows"))
    )
    return daily.select("day", inline("rows"))


def error_lead_up(events: DataFrame) -> DataFrame:
    """Return the three-action sequences within sessions that have ended in an error, with their failure rates."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "first_action": lag("third_action", 2).over(window),
            "second_action": lag("third_action", 1).over(window),
        }

    steps = session_events(events).selectExpr(
        "session_id", *TIME_ORDER, "action as third_action", "failed"
    )
    return (
        with_neighbours(steps, ["session_id"], TIME_ORDER, build_lag_columns, before=2)
        .filter("first_action is not null")
        .groupBy("first_action", "second_action", "third_action")
        .agg(
            count("*").alias("occurrences"),
            count_if("failed").alias("failures"),
            (count_if("failed") / count("*")).alias("failure_rate"),
            countDistinct(when(col("failed"), col("session_id"))).alias("sessions"),
        )
        .filter("failures > 0")
    )


def failing_session_patterns(
    events: DataFrame, min_share: float = 0.02, min_sessions: int = 5
) -> DataFrame:
    """Find frequent itemsets of actions across sessions. A ``lift`` above 1 indicates an association with errors."""
    actions = materialize(
        filter_not_null(events, "session_id")
        .groupBy(col("session_id").alias("basket"), col("action").alias("item"))
        .agg(F.max(is_error_event().cast("int")).alias("failed"))
    )
    sessions, overall_stats = materialize_with_metric(
        actions.groupBy("basket").agg(
            lit(1).alias("sessions"), F.max("failed").alias("failing_sessions")
        ),
        expr("struct(count(*) as sessions, avg(failing_sessions) as failing_share)"),
    )
    min_support = max(
        min_sessions, math.ceil(Decimal(str(min_share)) * overall_stats.sessions), 1
    )
    patterns = find_frequent_itemsets(
        actions.join(sessions, "basket"), ["sessions", "failing_sessions"], min_support
    )
    return patterns.select(
        to_compact_json("items").alias("actions"),
        size("items").alias("set_size"),
        "sessions",
        "failing_sessions",
        try_divide(
            expr("failing_sessions / sessions"), lit(overall_stats.failing_share)
        ).alias("lift"),
    )
