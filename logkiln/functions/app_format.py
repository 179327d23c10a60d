"""Parser for the application log format: one JSON object per line.

Every line is parsed with ``SCHEMA``. This is fast, but cannot distinguish a missing field from a null one, or malformed
JSON from a type mismatch. The few lines where that matters are also parsed as a variant, which can.
The rare lines that both parsers reject or parse incorrectly fall back to ``rare_json``. All three only extract values;
``problem`` and ``fields`` validate and interpret them.

``parse`` adds one intermediate column; the other functions build expressions on it.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    get,
    lit,
    octet_length,
    struct,
    substring,
    transform,
    try_parse_json,
    try_to_timestamp,
    when,
)

from logkiln.functions import rare_json
from logkiln.functions.columns import let, once, reused
from logkiln.functions.json_values import (
    NESTED_TYPES,
    SHORTEST_REFUSED,
    allow_duplicate_keys,
    matches_schema,
    json_type,
    member,
    build_parse_schema,
    parse_strict_json,
    parse_json_object,
)
from logkiln.functions.numbers import EXACT_DECIMAL_TYPE
from logkiln.functions.urls import extract_route
from logkiln.workers import distribute_package

# Fields parsed as strings, at the top level and in the two nested objects.
STRING_FIELDS = ["timestamp", "level", "action", "user_id", "session_id", "message"]
NESTED_STRING_FIELDS = {"metadata": ["ip", "endpoint"], "error": ["type", "message"]}

SCHEMA = (
    "timestamp string, level string, action string, user_id string, session_id string, message string,"
    " duration_ms double, metadata struct<ip: string, endpoint: string>, error struct<type: string, message: string>"
)

# Defaults for a missing level or action, and the level that indicates a failure.
DEFAULT_LEVEL = "UNKNOWN"
DEFAULT_ACTION = "unknown"
ERROR_LEVEL = "ERROR"
FIELDS_WITH_DEFAULTS = ["level", "action", "duration_ms"]

# Applications log local time without a time zone.
TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"
UTC_OFFSET = "+09:00"

DROP_REASON = "invalid_json"
FATAL_REASONS = ("not_an_object", "bad_group_key", "bad_duration", "bad_error_object")

# A parse result holds the field values, plus the JSON types of the root value and of the type-checked fields.
# The root type is null for invalid JSON. A field's type is null if the field is missing or has its expected type.
_PARSE_RESULT_SCHEMA = (
    f"struct<members struct<{build_parse_schema(SCHEMA)}>, types array<string>>"
)
_TYPE_CHECKED_FIELDS = [*FIELDS_WITH_DEFAULTS, "error"]
_EVENT_COL = "_event"


def parse(lines_df: DataFrame, only_if: Column | None = None) -> DataFrame:
    """Parse the ``line`` column in time linear in its length, optionally only for rows that satisfy ``only_if``."""
    allow_duplicate_keys(lines_df.sparkSession)
    distribute_package(lines_df.sparkSession)
    spark_result = (
        _parse_with_spark() if only_if is None else when(only_if, _parse_with_spark())
    )
    return lines_df.withColumn(_EVENT_COL, once(spark_result)).withColumn(
        _EVENT_COL, once(_parse_with_fallback())
    )


def skip_parsing(lines_df: DataFrame) -> DataFrame:
    """Add a null parse result. Use instead of ``parse`` when the input is known to have no application log lines."""
    return lines_df.withColumn(_EVENT_COL, lit(None).cast(_PARSE_RESULT_SCHEMA))


@reused
def _parse_with_spark() -> Column:
    def build_parse_result(members: Column) -> Column:
        schema_result = struct(members.alias("members"), lit(["object"]).alias("types"))
        variant_result = let(
            parse_strict_json(line), partial(_parse_from_variant, members)
        )
        return when(_is_well_formed_event(line, members), schema_result).otherwise(
            variant_result
        )

    line = col("line")
    return let(parse_json_object(line, SCHEMA), build_parse_result)


def _is_well_formed_event(text: Column, members: Column) -> Column:
    """Check whether the schema-based parse alone proves that the event is valid and its null fields are missing."""
    level = members["level"]
    action = members["action"]
    may_be_nested = substring(level, 1, 1).isin("[", "{") | substring(
        action, 1, 1
    ).isin("[", "{")
    is_complete = (
        level.isNotNull() & action.isNotNull() & members["duration_ms"].isNotNull()
    )
    is_complete &= (level != ERROR_LEVEL) | members["error"].isNotNull()
    has_no_nulls = ~text.contains("null")
    return (
        matches_schema(members, text)
        & ~may_be_nested.eqNullSafe(True)
        & (is_complete | has_no_nulls)
    )


def _parse_from_variant(members: Column, value: Column) -> Column:
    types = transform(
        array(value, *(member(value, name) for name in _TYPE_CHECKED_FIELDS)),
        lambda x: json_type(x),
    )
    # If a duplicate key has the wrong type, the struct keeps the earlier value, so the variant takes precedence.
    metadata = when(
        json_type(member(value, "metadata")) == "object", members["metadata"]
    )
    corrected = members.withField(
        "duration_ms", member(value, "duration_ms", "double")
    ).withField("metadata", metadata)
    return struct(corrected.alias("members"), types.alias("types"))


@reused
def _parse_with_fallback() -> Column:
    fallback_result = rare_json.decode_json_where(
        _needs_fallback_parse(), col("line"), _parse_from_decoded, _PARSE_RESULT_SCHEMA
    )
    return coalesce(get(fallback_result, 0), _EVENT_COL)


def _needs_fallback_parse() -> Column:
    """Check whether Spark may have rejected the line only for a size limit, or kept duplicate keys in a string field."""
    paths = [
        *STRING_FIELDS,
        *(
            f"{parent}.{child}"
            for parent, children in NESTED_STRING_FIELDS.items()
            for child in children
        ),
    ]

    def has_nested_value(value: Column) -> Column:
        return exists(
            array(*(member(value, path) for path in paths)),
            lambda x: json_type(x).isin(*NESTED_TYPES),
        )

    may_have_duplicate_keys = concat_ws(
        "", *(f"{_EVENT_COL}.members.{path}" for path in paths)
    ).contains(',"')
    may_be_misparsed = when(
        may_have_duplicate_keys, let(try_parse_json("line"), has_nested_value)
    )
    return when(
        _get_field_type().isNull(), octet_length("line") >= SHORTEST_REFUSED
    ).otherwise(may_be_misparsed)


def _parse_from_decoded(value: Any) -> list[dict]:
    def extract_strings(obj: Any, field_names: list[str]) -> dict | None:
        return (
            {name: rare_json.to_text(obj.get(name)) for name in field_names}
            if isinstance(obj, dict)
            else None
        )

    event = value if isinstance(value, dict) else {}
    members = extract_strings(event, STRING_FIELDS) | {
        parent: extract_strings(event.get(parent), children)
        for parent, children in NESTED_STRING_FIELDS.items()
    }
    if isinstance(event.get("duration_ms"), (rare_json.RawNumber, bool)):
        members["duration_ms"] = float(event["duration_ms"])
    types = [
        rare_json.get_json_type(event[name]) if name in event else None
        for name in _TYPE_CHECKED_FIELDS
    ]
    return [{"members": members, "types": [rare_json.get_json_type(value), *types]}]


def _get_field_type(name: str | None = None) -> Column:
    """Return a field's JSON type from the parse result, or the root value's type if ``name`` is None."""
    return get(f"{_EVENT_COL}.types", [None, *_TYPE_CHECKED_FIELDS].index(name))


@reused
def problem() -> Column:
    """Return the first applicable rejection reason, or null if valid. Invalid JSON is dropped; other reasons are fatal."""
    not_an_object, bad_group_key, bad_duration, bad_error_object = FATAL_REASONS
    return (
        when(_get_field_type().isNull(), DROP_REASON)
        .when(_get_field_type() != "object", not_an_object)
        .when(
            _get_field_type("level").isin(*NESTED_TYPES)
            | _get_field_type("action").isin(*NESTED_TYPES),
            bad_group_key,
        )
        .when(~_get_field_type("duration_ms").isin("number", "boolean"), bad_duration)
        .when(
            (col(f"{_EVENT_COL}.members.level") == ERROR_LEVEL)
            & (_get_field_type("error") != "object"),
            bad_error_object,
        )
    )


@reused
def fields() -> dict[str, Column]:
    """Return the event columns. A JSON null level or action becomes ``"null"``; boolean durations become 1 or 0."""
    members = col(_EVENT_COL)["members"]
    time_text = members["timestamp"]
    metadata = members["metadata"]
    timestamp = try_to_timestamp(concat(time_text, lit(UTC_OFFSET)))
    is_error = members["level"].eqNullSafe(ERROR_LEVEL) & members["error"].isNotNull()
    raw_values = {
        name: coalesce(members[name], _get_field_type(name))
        for name in ("level", "action")
    }
    raw_values["duration_ms"] = members["duration_ms"]
    event = {
        "time_text": time_text,
        "event_time": when(time_text.rlike(TIME_PATTERN), timestamp),
        "level": coalesce(raw_values["level"], lit(DEFAULT_LEVEL)),
        "action": coalesce(raw_values["action"], lit(DEFAULT_ACTION)),
        "duration_ms": coalesce(raw_values["duration_ms"], lit(0.0)),
        "absent": struct(
            *(raw_values[name].isNull().alias(name) for name in FIELDS_WITH_DEFAULTS)
        ),
        **{name: members[name] for name in ("user_id", "session_id", "message")},
        "ip": metadata["ip"],
        "endpoint": metadata["endpoint"],
        "is_error": is_error,
        "error_type": when(is_error, members["error"]["type"]),
        "error_message": when(is_error, members["error"]["message"]),
    }
    return event | derived_fields(event)


def derived_fields(event: Mapping[str, Column]) -> dict[str, Column]:
    """Return the columns that are derived from other fields rather than stored."""
    return {
        "exact_latency": event["duration_ms"].try_cast(EXACT_DECIMAL_TYPE),
        "route": extract_route(event["endpoint"]),
    }
