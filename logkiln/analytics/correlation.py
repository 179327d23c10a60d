"""Correlation of requests with application events by IP address and time. The input is ``records.counted``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    isnotnull,
    lit,
    min_by,
    struct,
    transform,
    unix_micros,
    unix_seconds,
    when,
)

from logkiln.functions.access_format import SERVER_ERROR_MARKER
from logkiln.functions.app_format import ERROR_LEVEL
from logkiln.functions.keys import host
from logkiln.functions.numbers import sum_where
from logkiln.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    range_join_buckets,
    utc_day,
)
from logkiln.functions.urls import is_server_error
from logkiln.operators.grouping import lookup
from logkiln.operators.ordered import with_running_aggregates
from logkiln.operators.quantiles import cumulative_distribution, percentile
from logkiln.operators.records import (
    LOG_ORDER,
    TIME_ORDER,
    filter_not_null,
    is_request,
    line_may_contain,
    filter_timestamped,
)
from logkiln.scratch import materialize

MAX_GAP_SECONDS = 10


def failures(records: DataFrame) -> DataFrame:
    """Return timestamped server errors and application errors in one narrow table; an event's ``path`` is its endpoint."""
    candidates = records.filter(
        line_may_contain(records, SERVER_ERROR_MARKER, ERROR_LEVEL)
    )
    failed = candidates.filter(
        when(is_request(), is_server_error()).otherwise(col("is_error"))
    )
    path = coalesce("path", "endpoint").alias("path")
    return filter_timestamped(failed).select(
        "log_type", *TIME_ORDER, "ip", path, "status", "error_type", "error_message"
    )


def with_error_cause(
    requests: DataFrame, errors: DataFrame, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Add a ``cause`` column holding the error record nearest in time with the same ``ip`` and ``path``.

    It is null if there is no match within ``max_gap`` seconds; ties go to the earlier record. Request timestamps
    have one-second precision, so only the first and last error of each second can be nearest. This bounds the
    candidates per request, however many errors an outage produces.
    """
    error_record = struct(*TIME_ORDER, "error_type", "error_message")
    latest_first = struct(-unix_micros("event_time"), *LOG_ORDER)
    per_second = (
        errors.dropna(subset=["ip", "path"])
        .groupBy("ip", "path", unix_seconds("event_time"))
        .agg(
            F.min(error_record).alias("first"),
            min_by(error_record, latest_first).alias("last"),
        )
    )
    candidates = (
        per_second.withColumn(
            "period", explode(range_join_buckets("first.event_time", max_gap)[1])
        )
        .groupBy("ip", "path", "period")
        .agg(
            expr(
                "flatten(collect_list(array_distinct(array(first, last)))) as candidates"
            )
        )
    )

    def with_distance(candidate: Column) -> Column:
        distance = F.abs(micros_between("event_time", candidate["event_time"]))
        return struct(distance.alias("distance"), candidate.alias("record"))

    requests = requests.withColumn(
        "period", range_join_buckets("event_time", max_gap)[0]
    )
    return (
        lookup(requests, candidates, ["ip", "path", "period"], "left")
        .withColumn("nearest", array_min(transform("candidates", with_distance)))
        .withColumn(
            "cause",
            when(
                col("nearest.distance") <= max_gap * MICROS_PER_SECOND,
                col("nearest.record"),
            ),
        )
        .drop("period", "candidates", "nearest")
    )


def failed_request_causes(
    records: DataFrame, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Return every timestamped server error with its matching application error, if any."""
    failed = materialize(failures(records))
    return with_error_cause(
        failed.filter(is_request()), failed.filter(~is_request()), max_gap
    ).selectExpr(
        *LOG_ORDER,
        "event_time",
        "path",
        "status",
        "cause.source_file as cause_file",
        "cause.pos as cause_pos",
        "cause.error_type",
        "cause.error_message",
    )


def failure_pairs(
    requests: DataFrame, errors: DataFrame, max_gap: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Join server errors to application errors (both from ``failures``) on IP and path, within ``max_gap`` seconds.

    The join key includes a short time bucket, so rows of a hot IP address only join errors from the same few seconds.
    """
    bucket, nearby_buckets = range_join_buckets("event_time", max_gap)
    join_keys = ["ip", "path", "period"]
    left = requests.withColumn("period", bucket).selectExpr(
        *join_keys,
        "source_file as request_file",
        "pos as request_pos",
        "event_time as requested_at",
        "status",
    )
    right = errors.withColumn("period", explode(nearby_buckets)).selectExpr(
        *join_keys,
        "source_file as error_file",
        "pos as error_pos",
        "event_time",
        "error_type",
    )
    gap = micros_between("requested_at", "event_time").alias("gap_micros")
    return (
        left.join(right, join_keys)
        .select(
            "request_file",
            "request_pos",
            "error_file",
            "error_pos",
            "status",
            "error_type",
            gap,
        )
        .filter(F.abs("gap_micros") <= max_gap * MICROS_PER_SECOND)
    )


def request_user_attribution(
    records: DataFrame, max_age: int = 30 * MINUTE
) -> DataFrame:
    """Return every timestamped request with the user last seen at its IP address within ``max_age`` seconds, if any.

    This is an as-of join: requests and user events share one timeline per IP, and the latest user event is forward-filled.
    """
    timeline = (
        filter_not_null(records, "event_time", "ip")
        .filter(is_request() | isnotnull("user_id"))
        .select(
            "ip", *TIME_ORDER, is_request().alias("is_request"), "user_id", "session_id"
        )
    )
    user_event = when(~col("is_request"), struct(*TIME_ORDER, "user_id", "session_id"))
    order_cols = ["event_time", "is_request", *LOG_ORDER]
    is_recent = (
        micros_between("seen.event_time", "event_time") <= max_age * MICROS_PER_SECOND
    )
    return (
        with_running_aggregates(
            timeline, ["ip"], order_cols, {"seen": (F.max, user_event)}
        )
        .filter("is_request")
        .withColumn("seen", when(is_recent, col("seen")))
        .selectExpr(
            *LOG_ORDER,
            "ip",
            "event_time",
            "seen.user_id",
            "seen.session_id",
            "seen.event_time as matched_at",
        )
    )


def host_clock_skew(records: DataFrame, max_gap: int = MINUTE) -> DataFrame:
    """Estimate each application host's daily clock skew. A positive skew means its clock is ahead of the other hosts.

    An event's offset is its timestamp minus that of the nearest request with the same IP and path within ``max_gap``
    seconds; ties go to the earlier request. A host's skew is its median offset minus the median over all hosts.
    Request timestamps have one-second precision, which bounds the number of candidates per event.
    """
    path = coalesce("path", "endpoint").alias("path")
    timestamped = materialize(
        filter_timestamped(records).select(
            "log_type", "source_file", "event_time", "ip", path
        )
    )
    bucket, nearby_buckets = range_join_buckets("event_time", max_gap)
    requests = timestamped.filter(is_request()).withColumn(
        "period", explode(nearby_buckets)
    )
    candidates = requests.groupBy("ip", "path", "period").agg(
        collect_set("event_time").alias("requested")
    )

    def with_distance(requested_at: Column) -> Column:
        offset = micros_between(requested_at, "event_time")
        return struct(
            F.abs(offset).alias("distance"),
            requested_at.alias("at"),
            offset.alias("offset"),
        )

    events = lookup(
        timestamped.filter(~is_request()).withColumn("period", bucket),
        candidates,
        ["ip", "path", "period"],
        "left",
    )
    offsets = events.withColumn(
        "nearest", array_min(transform("requested", with_distance))
    ).select(
        utc_day("event_time").alias("day"),
        when(
            col("nearest.distance") <= max_gap * MICROS_PER_SECOND,
            col("nearest.offset"),
        ).alias("offset"),
        # Also emit each event with a null host, which serves as the rollup over all hosts.
        explode(array(host(), lit(None))).alias("host"),
    )
    is_matched = col("is_matched")
    medians = materialize(
        cumulative_distribution(
            offsets.withColumn("is_matched", isnotnull("offset")),
            ["day", "host", "is_matched"],
            "offset",
        )
        .groupBy("day", "host")
        .agg(
            F.sum("frequency").alias("events"),
            sum_where(is_matched, "frequency").alias("matched"),
            percentile("offset", 50).alias("median_offset_micros"),
        )
    )
    overall_medians = medians.filter("host is null").selectExpr(
        "day", "median_offset_micros as overall"
    )
    host_medians = medians.filter("host is not null").join(overall_medians, "day")
    return host_medians.withColumn(
        "skew_micros", expr("median_offset_micros - overall")
    ).drop("overall")
