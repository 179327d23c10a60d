"""Application error signatures and recovery times. The input is ``records.events``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    lit,
    min_by,
    regexp_replace,
    struct,
    when,
)

from logkiln.functions.times import micros_between
from logkiln.operators.ordered import with_running_aggregates
from logkiln.operators.records import (
    LOG_ORDER,
    TIME_ORDER,
    error_records,
    filter_not_null,
    is_error_event,
)


def error_signatures(events: DataFrame) -> DataFrame:
    """Group error records by type and normalized message, in which each number is replaced by ``#``."""
    return (
        error_records(events)
        .fillna("", ["error_type", "error_message"])
        .groupBy(
            "error_type",
            regexp_replace("error_message", "[0-9]+", "#").alias("signature"),
        )
        .agg(
            count("*").alias("records"),
            countDistinct("source_file").alias("files"),
            countDistinct("user_id").alias("users"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            min_by("error_message", struct(*LOG_ORDER)).alias("example"),
        )
    )


def error_recovery_time(events: DataFrame) -> DataFrame:
    """Return each ERROR event with the time of the user's next success at that action and the error count in between."""
    keys = ["user_id", "action"]
    attempts = filter_not_null(events, "event_time", "user_id").select(
        *keys, *TIME_ORDER, is_error_event().alias("failed")
    )
    success = when(~col("failed"), struct(*TIME_ORDER))
    errors = with_running_aggregates(
        attempts, keys, TIME_ORDER, {"recovery": (F.min, success)}, backwards=True
    ).filter("failed")
    errors = with_running_aggregates(
        errors,
        [*keys, "recovery"],
        TIME_ORDER,
        {"left": (F.sum, lit(1))},
        backwards=True,
    )
    return errors.select(
        *LOG_ORDER,
        *keys,
        col("event_time").alias("failed_at"),
        col("recovery.event_time").alias("recovered_at"),
        micros_between("event_time", "recovery.event_time").alias("recovery_micros"),
        (col("left") - 1).alias("further_errors"),
    )
