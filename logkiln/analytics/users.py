"""Active users, retention and linked accounts. The input is ``records.events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    expr,
    first,
    lag,
    lead,
    least,
    lit,
)

from logkiln.functions.numbers import sum_where
from logkiln.functions.times import utc_day, utc_week
from logkiln.operators.graphs import connected_components
from logkiln.operators.grouping import lookup
from logkiln.operators.records import filter_not_null, is_error_event
from logkiln.scratch import materialize


def active_users(events: DataFrame, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """For each day with activity, count the exact distinct users in each trailing window of ``spans`` days.

    Each user is counted only under their most recent active day, so the counts are additive and user rows are
    never exploded across overlapping windows.
    """
    user_days = filter_not_null(events, "event_time", "user_id").select(
        "user_id", utc_day("event_time").alias("day")
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_covered = least(
        datediff(lead("day").over(user_window), "day"), lit(max(spans))
    )
    age = col("age")
    return (
        user_days.distinct()
        .select(
            "day",
            days_covered.alias("stands_for"),
            lag("day").over(user_window).isNull().alias("is_new"),
        )
        .groupBy("day", "stands_for")
        .agg(count("*").alias("users"), count_if("is_new").alias("new_users"))
        .withColumn("age", expr("explode(sequence(0, stands_for - 1))"))
        .groupBy(date_add("day", age).alias("day"))
        .agg(
            *[sum_where(age < span, "users").alias(f"users_{span}d") for span in spans],
            sum_where(age == 0, "new_users").alias("new_users"),
            F.min(age).alias("youngest"),
        )
        .filter("youngest = 0")
        .drop("youngest")
    )


def user_retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, split by whether the user had an error in their first week."""
    user_weeks = (
        filter_not_null(events, "event_time", "user_id")
        .groupBy("user_id", utc_week("event_time").alias("week"))
        .agg(bool_or(is_error_event()).alias("had_error"))
    )
    user_window = Window.partitionBy("user_id").orderBy("week")
    cohort_window = Window.partitionBy("cohort_week", "met_error").orderBy(
        "weeks_later"
    )
    return (
        user_weeks.withColumn("cohort_week", first("week").over(user_window))
        .withColumn("met_error", first("had_error").over(user_window))
        .groupBy(
            "cohort_week",
            "met_error",
            expr("int(datediff(week, cohort_week) div 7) as weeks_later"),
        )
        .agg(count("*").alias("users"))
        .withColumn("cohort_size", first("users").over(cohort_window))
        .withColumn("retention", expr("users / cohort_size"))
    )


def user_address_groups(events: DataFrame) -> DataFrame:
    """Group users linked by shared IP addresses, using each group's smallest user ID as the group ID."""
    user_ips = materialize(
        filter_not_null(events, "user_id", "ip").select("user_id", "ip").distinct()
    )
    # Linking an IP's users to one anchor user gives the same connected components as linking every pair.
    anchors = materialize(user_ips.groupBy("ip").agg(F.min("user_id").alias("anchor")))
    edges = user_ips.join(anchors, "ip")
    components = connected_components(
        edges.selectExpr("user_id as source", "anchor as target")
    )

    members = materialize(
        edges.groupBy("user_id")
        .agg(expr("count_if(user_id = anchor) as anchored_addresses"))
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .withColumn("component", coalesce("component", "user_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        count("*").alias("group_users"),
        F.sum("anchored_addresses").alias("group_addresses"),
    )
    return lookup(members.drop("anchored_addresses"), groups, ["component"]).drop(
        "component"
    )
