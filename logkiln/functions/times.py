"""Date and time arithmetic in UTC. Uses epoch offsets, so results do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

from logkiln.functions.columns import ColumnOrName

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal, treating a naive datetime as UTC."""
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc))


def time_bucket(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the index of the fixed-width bucket that contains ``timestamp``, counted from the epoch."""
    return floor(unix_seconds(timestamp) / seconds)


def period_start(timestamp: ColumnOrName, seconds: int) -> Column:
    return timestamp_seconds(time_bucket(timestamp, seconds) * seconds)


def range_join_buckets(timestamp: ColumnOrName, seconds: int) -> tuple[Column, Column]:
    """Return join keys for a range join: the bucket of ``timestamp``, and the two candidate buckets for its matches.

    If two timestamps are at most ``seconds`` apart, each one's bucket is among the other's candidates, so the
    range join can run as an equi-join.
    """
    bucket_width = 2 * seconds + 1
    first_bucket = floor((unix_seconds(timestamp) - seconds) / bucket_width)
    return time_bucket(timestamp, bucket_width), array(first_bucket, first_bucket + 1)


def utc_day(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def hour_of_day(timestamp: ColumnOrName) -> Column:
    return pmod(time_bucket(timestamp, HOUR), lit(24))


def week_start(day: ColumnOrName) -> Column:
    return trunc(day, "week")


def utc_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the UTC week that contains ``timestamp``."""
    return week_start(utc_day(timestamp))


def add_seconds(timestamp: ColumnOrName, seconds: int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional seconds; negative if ``end`` is before ``start``."""
    return micros_between(start, end) / MICROS_PER_SECOND


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss.SSSSSS`` in UTC."""
    return format_string(
        "%sT%02d:%02d:%02d.%06d",
        utc_day(timestamp).cast("string"),
        hour_of_day(timestamp),
        pmod(time_bucket(timestamp, MINUTE), lit(60)),
        pmod(unix_seconds(timestamp), lit(60)),
        pmod(unix_micros(timestamp), lit(MICROS_PER_SECOND)),
    )
