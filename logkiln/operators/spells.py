"""Sessionization: split activity into sessions at inactivity gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from logkiln.functions.columns import ColumnOrName
from logkiln.functions.times import MICROS_PER_SECOND, micros_between, time_bucket
from logkiln.operators.grouping import lookup
from logkiln.scratch import materialize


def session_time_bucket(time_col: ColumnOrName, max_pause: int) -> Column:
    """Return a time bucket too short to contain a session gap, so a key's rows starting in it share a session."""
    if max_pause < 1:
        raise ValueError("max_pause must be at least one second")
    return time_bucket(time_col, max_pause)


def sessionize(
    intervals: DataFrame, key: str, start: str, end: str, max_pause: int
) -> DataFrame:
    """Add ``spell``, the start time of the session that each ``start`` to ``end`` interval belongs to.

    A key's session ends after more than ``max_pause`` seconds of inactivity. Intervals may overlap and be of
    any length. The window runs over one row per key and time bucket, so its size scales with the time range
    rather than the traffic volume.
    """
    intervals = materialize(intervals).withColumn(
        "stretch", session_time_bucket(start, max_pause)
    )
    buckets = intervals.groupBy(key, "stretch").agg(
        F.min(start).alias("started_at"), F.max(end).alias("ended_at")
    )
    key_window = Window.partitionBy(key).orderBy("stretch")
    last_activity = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        micros_between(last_activity, "started_at") <= max_pause * MICROS_PER_SECOND
    )
    boundaries = buckets.withColumn(
        "opening", when(is_same_session, None).otherwise(col("started_at"))
    )
    session_start = F.max("opening").over(
        key_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    bucket_sessions = boundaries.select(key, "stretch", session_start.alias("spell"))
    return lookup(intervals, bucket_sessions, [key, "stretch"]).drop("stretch")
