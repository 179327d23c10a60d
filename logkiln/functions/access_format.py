"""Parser for the access log format: Nginx's combined format followed by the response time.

    IP - - [TIME] "METHOD URL PROTOCOL" STATUS SIZE "REFERER" "AGENT" rt=SECONDS

``parse`` adds one intermediate column; the other functions build expressions on it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    try_to_timestamp,
    when,
)

from logkiln.functions import urls
from logkiln.functions.columns import once, reused
from logkiln.functions.numbers import EXACT_DECIMAL_TYPE

# Regex for the start of a line, and the names of its capture groups. Trailing text is allowed.
LINE_PATTERN = r'([0-9.]+) - - \[([^\]]+)\] "(\w+) (\S+) [^"]*" ([0-9]+) ([0-9]+) "([^"]*)" "([^"]*)" rt=([0-9.]+)'
CAPTURE_GROUPS = (
    "ip",
    "time_text",
    "method",
    "url",
    "status",
    "size",
    "referer",
    "agent",
    "response_time",
)

TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss xx"
TIME_PATTERN = r"^\d\d/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/(?!0000)\d{4}:\d\d:\d\d:\d\d [+-]\d{4}\z"

# Nginx's combined format without the extra requirements of the strict pattern. Captures the
# client, time, method, URL, status, size and response time.
LENIENT_PATTERN = (
    r'^[ \t]*([^ \t]+) [^ ]+ [^ ]+ \[([^\]]+)\] "([A-Za-z]+) ([^ "]+)[^"]*" ([0-9]+) ([0-9]+|-)'
    r'(?: "[^"]*" "[^"]*" rt=([0-9.]+))?'
)

# Substring of every 5xx line: the closing quote of the request, then the first digit of the status.
SERVER_ERROR_MARKER = '" 5'

DROP_REASON = "no_match"
FATAL_REASONS = ("bad_response_time",)

_CAPTURES_COL = "_captures"


def parse(lines_df: DataFrame, only_if: Column | None = None) -> DataFrame:
    """Extract all capture groups from the ``line`` column, optionally only for rows that satisfy ``only_if``.

    ``regexp_extract`` would rerun the regex for each group. Instead, the match is replaced with its groups
    delimited by newlines, the one character a line cannot contain, and then split.
    """
    replacement = "\n".join(
        f"${group_index}" for group_index in range(1, len(CAPTURE_GROUPS) + 1)
    )
    captures = split(
        regexp_replace("line", f"(?Us)^{LINE_PATTERN}.*", replacement), "\n"
    )
    return lines_df.withColumn(
        _CAPTURES_COL, once(captures if only_if is None else when(only_if, captures))
    )


def _group(name: str) -> Column:
    return get(_CAPTURES_COL, CAPTURE_GROUPS.index(name))


@reused
def problem() -> Column:
    """Return the rejection reason, or null if valid. Unmatched lines are dropped; a non-numeric response time is fatal."""
    matches_pattern = array_size(_CAPTURES_COL).eqNullSafe(len(CAPTURE_GROUPS))
    is_numeric = _group("response_time").try_cast("double").isNotNull()
    return when(~matches_pattern, DROP_REASON).when(~is_numeric, FATAL_REASONS[0])


def event_time(time_text: Column) -> Column:
    """Parse the time field as a timestamp. Return null if it is malformed or not a valid time."""
    return when(
        time_text.rlike(TIME_PATTERN), try_to_timestamp(time_text, lit(TIME_FORMAT))
    )


@reused
def fields() -> dict[str, Column]:
    """Return the request columns. Only the time, size and response time are converted from strings."""
    raw_fields = {name: _group(name) for name in CAPTURE_GROUPS}
    return _cast_fields(raw_fields) | derived_fields(raw_fields)


def is_lenient_request() -> Column:
    """Check whether ``line`` matches ``LENIENT_PATTERN``. Does not require ``parse``."""
    return col("line").rlike(LENIENT_PATTERN)


def lenient_fields() -> dict[str, Column]:
    """Return the request columns extracted with ``LENIENT_PATTERN``; ``ip`` may be any client name."""
    group_names = (
        "ip",
        "time_text",
        "method",
        "url",
        "status",
        "size",
        "response_time",
    )
    return _cast_fields(
        {
            name: regexp_extract("line", LENIENT_PATTERN, group_index)
            for group_index, name in enumerate(group_names, start=1)
        }
    )


def _cast_fields(text: dict[str, Column]) -> dict[str, Column]:
    return text | {
        "event_time": event_time(text["time_text"]),
        "size": text["size"].try_cast("bigint"),
        "response_time": text["response_time"].try_cast("double"),
    }


def derived_fields(request: Mapping[str, Column]) -> dict[str, Column]:
    """Return the columns that are derived from other fields rather than stored."""
    return {
        "exact_latency": request["response_time"].try_cast(EXACT_DECIMAL_TYPE),
        "path": urls.extract_path(request["url"]),
        "route": urls.extract_route(request["url"]),
        "is_error": urls.is_error(request["status"]),
    }
