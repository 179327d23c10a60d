"""Tests for the application log parser, using synthetic lines, many of them deliberately malformed."""

import json
import random
import time
from datetime import datetime, timezone

import pytest

from logkiln.analytics.quality import app_schema_drift
from logkiln.functions import app_format, rare_json
from logkiln.operators import records
from tests.support import APP_FILE, app_line, make_lines_df, collect_rows

VALID_LINE = app_line(
    level="ERROR",
    duration_ms=12,
    metadata={"ip": "10.0.0.1"},
    error={"type": "T", "message": "m"},
)

REJECT_REASON_BY_LINE = {
    VALID_LINE: None,
    f" \t{VALID_LINE} \r": None,
    "{}": None,
    '{"level": "[INFO]", "action": "{x}", "duration_ms": 1}': None,
    '{"level": [], "level": "INFO"}': None,
    '{"level": "error", "error": "only ERROR needs an object"}': None,
    '{"_seal": "mine", "_misfit": 1}': None,
    VALID_LINE + " junk": "invalid_json",
    VALID_LINE + VALID_LINE: "invalid_json",
    VALID_LINE + ',"more": {}': "invalid_json",
    VALID_LINE + "]": "invalid_json",
    VALID_LINE[:-1]: "invalid_json",
    VALID_LINE[:-1] + ",}": "invalid_json",
    VALID_LINE.replace('"', "'"): "invalid_json",
    VALID_LINE.replace("12", "NaN"): "invalid_json",
    VALID_LINE.replace("12", "012"): "invalid_json",
    VALID_LINE.replace('"m"', '"\t"'): "invalid_json",
    "\N{BYTE ORDER MARK}" + VALID_LINE: "invalid_json",
    "1, 2": "invalid_json",
    "\r": "blank",
    "42": "not_an_object",
    "null": "not_an_object",
    "[{}]": "not_an_object",
    '{"level": [], "duration_ms": null}': "bad_group_key",
    '{"level": "INFO", "action": {}, "duration_ms": 1}': "bad_group_key",
    '{"duration_ms": null, "level": "ERROR", "error": 1}': "bad_duration",
    VALID_LINE.replace("12", '"12"'): "bad_duration",
    VALID_LINE.replace("12", '"NaN"'): "bad_duration",
    VALID_LINE[:-1] + ', "duration_ms": ""}': "bad_duration",
    VALID_LINE[:-1] + ', "error": null}': "bad_error_object",
    VALID_LINE[:-1] + ', "error": "x"}': "bad_error_object",
}

FIELDS = [
    "level",
    "action",
    "duration_ms",
    "time_text",
    "user_id",
    "ip",
    "error_type",
    "error_message",
]


def parse_single_line(spark, line, *columns):
    [row] = collect_rows(
        records.events(make_lines_df(spark, {APP_FILE: [line]})), *columns
    )
    return row


def test_assigns_first_matching_reject_reason(spark):
    classified_df = records.classify(
        make_lines_df(spark, {APP_FILE: REJECT_REASON_BY_LINE})
    )
    assert dict(collect_rows(classified_df, "line", "reason")) == REJECT_REASON_BY_LINE


def test_defaults_apply_to_missing_fields_but_not_nulls(spark):
    assert parse_single_line(spark, "{}", *FIELDS) == (
        "UNKNOWN",
        "unknown",
        0.0,
        None,
        None,
        None,
        None,
        None,
    )
    line_with_nulls = (
        '{"level": null, "action": null, "duration_ms": true, "user_id": null}'
    )
    assert parse_single_line(spark, line_with_nulls, *FIELDS) == (
        "null",
        "null",
        1.0,
        None,
        None,
        None,
        None,
        None,
    )


def test_serializes_non_string_values_as_compact_json_preserving_key_order(spark):
    line = (
        '{"level": 30, "action": false, "user_id": 1%s, "message": {"z": [1, null], "a": "é"}}'
        % ("0" * 40)
    )
    expected = ("30", "false", str(10**40), '{"z":[1,null],"a":"é"}')
    assert (
        parse_single_line(spark, line, "level", "action", "user_id", "message")
        == expected
    )


def test_classifies_lines_exceeding_parser_limits(spark):
    deep_json = '{"a":[' * 700 + "]}" * 700
    long_number = "1" * 1200
    long_key = "n" * 60_000
    fields_by_line = {
        f'{{"message": {deep_json.replace(":", " : ")}, "duration_ms": 3}}': (
            deep_json,
            3.0,
            None,
        ),
        f'{{"message": {long_number}, "duration_ms": 0.5{"0" * 1200}}} ': (
            long_number,
            0.5,
            None,
        ),
        f'{{"{long_key}": 1, "message": {{"{long_key}": "\\u0041"}}}}': (
            f'{{"{long_key}":"A"}}',
            0.0,
            None,
        ),
        f'{{"level": "ERROR", "error": {{"trace": {deep_json}, "type": [{long_number}]}}}}': (
            None,
            0.0,
            f"[{long_number}]",
        ),
    }
    reason_by_line = {
        f"[{deep_json}]": "not_an_object",
        long_number: "not_an_object",
        f'{{"level": {deep_json}}}': "bad_group_key",
        f'{{"duration_ms": {deep_json}}}': "bad_duration",
        f'{{"level": "ERROR", "error": [{deep_json}]}}': "bad_error_object",
        **dict.fromkeys(
            [deep_json[:-1], deep_json + "}", deep_json + " x"], "invalid_json"
        ),
        **dict.fromkeys(
            [f"{{{long_number}: 1}}", f'{{"a": 0{long_number}}}'], "invalid_json"
        ),
        **{
            deep_json.replace("[]", inner): "invalid_json"
            for inner in ("[1,]", "[}", "[1 2]", "[é]", '["\t"]', "{1: 2}")
        },
    }
    classified_df = records.classify(
        make_lines_df(spark, {APP_FILE: [*fields_by_line, *reason_by_line]})
    )
    expected = [(None, *values) for values in fields_by_line.values()] + [
        (reason, None, None, None) for reason in reason_by_line.values()
    ]
    assert [
        row[1:]
        for row in collect_rows(
            classified_df, "pos", "reason", "message", "duration_ms", "error_type"
        )
    ] == expected


def test_duplicate_keys_keep_last_value_at_any_depth(spark):
    rng = random.Random(3)

    def generate_json(depth):
        if not depth or rng.random() < 0.2:
            return rng.choice(["1", "null", '"]"', '"\\"},\\n"', '"\\u00e9"', "true"])
        values = [generate_json(depth - 1) for _ in range(rng.randrange(4))]
        members = (
            f'"{rng.choice(["a", "b", r"\u0061"])}": {value}' for value in values
        )
        return (
            f"[{', '.join(values)}]"
            if rng.random() < 0.3
            else f"{{{', '.join(members)}}}"
        )

    def to_text(value):
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=",:", ensure_ascii=False)
        )

    lines = [
        f'{{"message": {generate_json(3)}, "metadata": {{"ip": 1, "ip": {generate_json(2)}}}}}'
        for _ in range(300)
    ]
    actual = collect_rows(
        records.events(make_lines_df(spark, {APP_FILE: lines})), "pos", "message", "ip"
    )
    expected = [
        (to_text(event["message"]), to_text(event["metadata"]["ip"]))
        for event in map(json.loads, lines)
    ]
    assert [row[1:] for row in actual] == expected


def test_parses_deep_nesting_without_stack_overflow(spark):
    deepest, too_deep = (
        "[" * depth + "]" * depth
        for depth in (rare_json.MAX_DEPTH - 1, 2 * rare_json.MAX_DEPTH)
    )
    malformed = deepest.replace("[]", "[1\N{FULLWIDTH DIGIT ONE}]")
    lines = [f'{{"message": {value}}}' for value in (deepest, malformed, too_deep)]
    classified_df = records.classify(make_lines_df(spark, {APP_FILE: lines}))
    expected = [
        (1, None, deepest),
        (2, "invalid_json", None),
        (3, "invalid_json", None),
    ]
    assert collect_rows(classified_df, "pos", "reason", "message") == expected


def test_fallback_parser_is_used_only_for_lines_spark_may_misparse(spark):
    embedded_json = json.dumps(
        {f"name{n}": "value" for n in range(8000)}, separators=",:"
    )
    needs_fallback_by_line = {
        VALID_LINE: False,
        VALID_LINE[:-1]: False,
        app_line(message=embedded_json): False,
        app_line(message='row "a","b"', context={"a": 1, "b": 2}): False,
        app_line(message=[1, 2]): False,
        app_line(message={"a": 1, "b": 2}): True,
        app_line(message=embedded_json)[:-1]: True,
    }
    parsed_df = app_format.parse(
        make_lines_df(spark, {APP_FILE: needs_fallback_by_line})
    )
    assert (
        dict(
            collect_rows(
                parsed_df, "line", app_format._needs_fallback_parse().eqNullSafe(True)
            )
        )
        == needs_fallback_by_line
    )


WIDE_LINE_BUILDERS = {
    "quoted": lambda fields: app_line(message=json.dumps(fields, separators=",:")),
    "nested": lambda fields: app_line(message=fields),
    "flat": lambda fields: app_line(**fields, user_id=None),
    "listed": lambda fields: app_line(
        error=[{name: value} for name, value in fields.items()]
    ),
    "refused": lambda fields: app_line(**fields, **{"n" * 60_000: 1}),
}


@pytest.mark.parametrize(
    "job", [lambda events_df: events_df, app_schema_drift], ids=["events", "schema"]
)
def test_runtime_scales_linearly_with_fields_per_line(spark, job):
    def time_job(num_objects, num_fields):
        objects = [
            {f"name{i}_{n}": "value" for n in range(num_fields)}
            for i in range(num_objects)
        ]
        lines_df = make_lines_df(
            spark,
            {
                APP_FILE: [
                    build_line(obj)
                    for obj in objects
                    for build_line in WIDE_LINE_BUILDERS.values()
                ]
            },
        )
        start_time = time.perf_counter()
        job(records.events(lines_df.coalesce(1))).write.format("noop").mode(
            "append"
        ).save()
        return time.perf_counter() - start_time

    # Both runs have the same total field count. Quadratic scaling would make the wide lines 40x slower.
    baseline_seconds = time_job(160, 200)
    assert time_job(4, 8000) < 3 * baseline_seconds


def test_detects_error_level_with_unicode_escapes(spark):
    lines_df = make_lines_df(
        spark,
        {
            APP_FILE: [
                VALID_LINE.replace("ERROR", r"\u0045RROR"),
                VALID_LINE.replace("ERROR", "NO ERROR"),
            ]
        },
    )
    assert collect_rows(records.error_records(records.events(lines_df)), "pos") == [
        (1,)
    ]


def test_parses_timestamps_strictly_as_local_time(spark):
    expected_times = {
        "2025-03-01T00:00:00": datetime(2025, 2, 28, 15, tzinfo=timezone.utc),
        "2025-03-09T02:30:00.25": datetime(
            2025, 3, 8, 17, 30, 0, 250000, tzinfo=timezone.utc
        ),
        "2025-03-01T00:00:00.1234567": None,
        "2025-03-01T00:00:00Z": None,
        "2025-03-01T00:00:00\n": None,
        "2025-03-01 00:00:00": None,
        "2025-02-30T00:00:00": None,
        "2025-03-01T24:00:00": None,
        "2025-03-01T00:00:60": None,
    }
    events_df = records.events(
        make_lines_df(
            spark, {APP_FILE: [app_line(timestamp=text) for text in expected_times]}
        )
    )
    assert dict(collect_rows(events_df, "time_text", "event_time")) == expected_times


def _reference_parse_event(line):
    """Parse a line in pure Python and return its ``FIELDS`` values, or its verdict if it is not a valid event."""

    def get_text(obj, name):
        value = obj.get(name) if isinstance(obj, dict) else None
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )

    try:
        value = json.loads(line)
    except ValueError:
        return "dropped"
    if not isinstance(value, dict):
        return "fatal"
    event = {
        "level": "UNKNOWN",
        "action": "unknown",
        "duration_ms": 0,
        "error": {},
    } | value
    error = event["error"] if event["level"] == "ERROR" else {}
    has_nested_group_key = any(
        isinstance(event[name], (list, dict)) for name in ("level", "action")
    )
    if (
        has_nested_group_key
        or not isinstance(event["duration_ms"], (int, float))
        or not isinstance(error, dict)
    ):
        return "fatal"
    group_keys = [
        "null" if event[name] is None else get_text(event, name)
        for name in ("level", "action")
    ]
    text_fields = [
        get_text(event, "timestamp"),
        get_text(event, "user_id"),
        get_text(event.get("metadata"), "ip"),
    ]
    return (
        *group_keys,
        float(event["duration_ms"]),
        *text_fields,
        get_text(error, "type"),
        get_text(error, "message"),
    )


@pytest.mark.parametrize(
    "first", ["", f'"beyond_spark": {"1" * 1200}, '], ids=["by_spark", "decoded_again"]
)
def test_fuzzed_lines_match_reference_parser(spark, first):
    valid_values = {
        "level": '"ERROR"',
        "action": '"pay"',
        "duration_ms": "7",
        "timestamp": '"t"',
        "user_id": '"u"',
        "metadata": '{"ip": "a"}',
        "error": '{"type": "T", "message": 5}',
    }
    edge_values = ["null", "true", "8", '""', '"9"', '"INFO"', '"[x]"']
    edge_values += ["[]", '[{"ip": 1}]', "{}", '{"ip": [2], "type": null}']
    rng, lines = random.Random(11), set()
    while len(lines) < 6000:
        names = rng.sample(list(valid_values), rng.choice([0, 3, 7, 7])) + rng.choices(
            list(valid_values), k=rng.randrange(3)
        )
        members = (
            f'"{name}": {valid_values[name] if rng.random() < 0.8 else rng.choice(edge_values)}'
            for name in names
        )
        line = "{" + ", ".join(members) + "}" + rng.choice(["", "", "\r", " "])
        if rng.random() < 0.3:
            offset = rng.randrange(len(line) + 1)
            line = (
                line[:offset]
                + rng.choice([*'"{}[],: \t\\', ""])
                + line[offset + rng.choice([0, 1, 999]) :]
            )
        lines.add(line.replace("{", "{" + first, 1) if line.startswith('{"') else line)
    classified_df = records.classify(make_lines_df(spark, {APP_FILE: lines}))
    for line, verdict, *fields in collect_rows(
        classified_df, "line", "verdict", *FIELDS
    ):
        assert (
            tuple(fields) if verdict == "counted" else verdict
        ) == _reference_parse_event(line), line
