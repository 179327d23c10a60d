"""Parse raw log lines into typed records.

The input is any batch or streaming DataFrame with ``source_file``, ``pos`` (increasing within a file) and ``line``;
other columns are passed through. Each line of a selected access or application log gets one of three verdicts:

* ``counted``: the line is a valid request or event;
* ``dropped``: the line does not match the file's format and is excluded from summaries;
* ``fatal``: the line is null or contains a value that cannot be summarised, which fails the whole file. A null
  line represents bytes that are not valid UTF-8 or, at a negative position, bytes that could not be read.

Both record types have ``event_time`` (null if unparseable), ``ip``, ``route``, ``exact_latency`` (the
response time or duration as a decimal) and ``is_error`` (a 4xx or 5xx request, or an error record: an ERROR
event with an ``error`` field). Columns that a query does not use are pruned and never computed.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, contains, isnotnull, isnull, lit, when

from logkiln.functions import access_format, app_format, keys
from logkiln.functions.columns import once, reused

COUNTED = "counted"
DROPPED = "dropped"
FATAL = "fatal"

UNREADABLE = "unreadable"
INVALID_UTF8 = "invalid_utf8"
FATAL_REASONS = (
    UNREADABLE,
    INVALID_UTF8,
    *access_format.FATAL_REASONS,
    *app_format.FATAL_REASONS,
)

LOG_ORDER = ["source_file", "pos"]
TIME_ORDER = ["event_time", *LOG_ORDER]

# Core columns of the request and event tables.
REQUEST_COLUMNS = [
    *LOG_ORDER,
    "ip",
    "time_text",
    "event_time",
    "method",
    "url",
    "status",
    "size",
    "response_time",
]
EVENT_COLUMNS = [
    *LOG_ORDER,
    "time_text",
    "event_time",
    "level",
    "action",
    "user_id",
    "session_id",
    "message",
    "duration_ms",
    "ip",
    "endpoint",
    "error_type",
    "error_message",
]

# Batch jobs also persist the extra columns that reports need and cannot derive.
STORED_COLUMNS = {
    keys.ACCESS: [*REQUEST_COLUMNS, "referer", "agent"],
    keys.APP: [*EVENT_COLUMNS, "is_error"],
}

_FORMATS = {keys.ACCESS: access_format, keys.APP: app_format}


def _parse_records(lines: DataFrame, log_type: str) -> DataFrame:
    log_format = _FORMATS[log_type]
    parsed = log_format.parse(lines.filter(keys.is_routed(log_type))).filter(
        log_format.problem().isNull()
    )
    return parsed.select(*lines.columns, *_field_columns(log_type))


@reused
def _field_columns(log_type: str) -> list[Column]:
    return [field.alias(name) for name, field in _FORMATS[log_type].fields().items()]


def requests(lines: DataFrame) -> DataFrame:
    """Parse the valid lines of access logs, adding the columns of ``access_format.fields``."""
    return _parse_records(lines, keys.ACCESS)


def events(lines: DataFrame) -> DataFrame:
    """Parse the valid lines of application logs, adding the columns of ``app_format.fields``."""
    return _parse_records(lines, keys.APP)


def from_table(table_df: DataFrame, log_type: str) -> DataFrame:
    """Add the derived fields to a stored request or event table, so that reports can run without reparsing."""
    return table_df.withColumns(
        _FORMATS[log_type].derived_fields(
            {name: col(name) for name in table_df.columns}
        )
    )


def null_line_reason(pos: Column) -> Column:
    """Return the failure reason for a null line at the given position."""
    return when(pos < 0, UNREADABLE).otherwise(INVALID_UTF8)


@reused
def _problem() -> Column:
    format_error = when(is_request(), access_format.problem()).otherwise(
        app_format.problem()
    )
    return when(isnull("line"), null_line_reason(col("pos"))).otherwise(format_error)


@reused
def _classified_columns() -> list[Column]:
    parse_error = col("_problem")
    verdict = (
        when(parse_error.isNull(), COUNTED)
        .when(parse_error.isin(*FATAL_REASONS), FATAL)
        .otherwise(DROPPED)
    )
    reason = when(
        parse_error.isNotNull() & col("line").rlike(r"^[ \t\r]*\z"), "blank"
    ).otherwise(parse_error)
    access = access_format.fields()
    app = app_format.fields()
    fields = [
        when(parse_error.isNotNull(), None)
        .when(is_request(), access.get(name))
        .otherwise(app.get(name))
        .alias(name)
        for name in access | app
    ]
    return [verdict.alias("verdict"), reason.alias("reason"), *fields]


def classify(lines: DataFrame, only: str | None = None) -> DataFrame:
    """Add ``log_type``, ``verdict`` and ``reason`` to every access and application log line in a single scan.

    ``only`` restricts the result to one log type. Request or event columns are populated for counted lines and
    are null otherwise.
    """
    if only:
        parsed = lines.filter(keys.is_routed(only)).withColumn("log_type", lit(only))
    else:
        parsed = lines.filter(keys.is_selected()).withColumn(
            "log_type", once(keys.log_type())
        )
        parsed = parsed.filter(col("log_type") != keys.UNKNOWN)
    parsed = access_format.parse(parsed, is_request())
    parsed = (
        app_format.skip_parsing(parsed)
        if only == keys.ACCESS
        else app_format.parse(parsed, ~is_request())
    )
    return parsed.withColumn("_problem", once(_problem())).select(
        *lines.columns, "log_type", *_classified_columns()
    )


def counted(lines: DataFrame) -> DataFrame:
    """Return all valid requests and events from a single scan, distinguished by ``log_type``."""
    return classify(lines).filter(col("verdict") == COUNTED).drop("verdict", "reason")


def filter_not_null(records: DataFrame, *column_names: str) -> DataFrame:
    """Keep the records where all given columns are non-null. Each column is still evaluated only once."""
    for name in column_names:
        records = records.withColumn(name, once(name)).filter(isnotnull(name))
    return records


def filter_timestamped(records: DataFrame) -> DataFrame:
    """Keep the records with a valid ``event_time``."""
    return filter_not_null(records, "event_time")


def line_may_contain(records: DataFrame, *substrings: str) -> Column:
    """Build a raw-line prefilter that matches every record containing one of the substrings, even if JSON-escaped.

    Combine it with a selective predicate on parsed fields: Spark applies it first, so most lines are never parsed.
    """
    if "line" not in records.columns:
        return lit(True)
    return reduce(
        operator.or_,
        [contains("line", lit(substring)) for substring in (*substrings, "\\")],
    )


def error_records(events: DataFrame) -> DataFrame:
    """Return the ERROR events that have an ``error`` field."""
    return events.filter(
        line_may_contain(events, app_format.ERROR_LEVEL) & col("is_error")
    )


def is_request() -> Column:
    """Return whether a record from ``counted`` is a request rather than an event."""
    return col("log_type") == keys.ACCESS


def is_error_event() -> Column:
    """Return whether an event's level is exactly ERROR, with or without an ``error`` field."""
    return col("level") == app_format.ERROR_LEVEL
