"""Test report boundary conditions and non-default parameters on synthetic lines with hand-computed results."""

from logkiln.analytics import (
    clients,
    correlation,
    errors,
    latency,
    quality,
    reliability,
    search,
    sessions,
    traffic,
    users,
)
from logkiln.operators import records
from tests.support import (
    ACCESS_FILE,
    APP_FILE,
    access_line,
    app_line,
    at,
    make_lines_df,
    collect_rows,
    table,
)

SECONDS_PER_DAY = 86_400
DEFAULT_REQUEST_FIELDS = {"ip": "10.0.0.1", "endpoint": "/"}


def make_requests_df(spark, lines):
    return records.requests(make_lines_df(spark, {ACCESS_FILE: lines}))


def make_events_df(spark, lines):
    return records.events(make_lines_df(spark, {APP_FILE: lines}))


def test_visit_continues_when_gap_equals_max_pause(spark):
    lines = [
        access_line(second, url)
        for second, url in [(121, "/d"), (0, "/b"), (0, "/a"), (60, "/b?again")]
    ]
    visits_df = clients.client_visits(make_requests_df(spark, lines), max_pause=60)
    assert collect_rows(
        visits_df, "started_at", "requests", "paths", "entry_path", "exit_path"
    ) == [
        (at(0), 3, 2, "/b", "/b"),
        (at(121), 1, 1, "/d", "/d"),
    ]


def test_peak_rate_sliding_window_spans_hour_boundary(spark):
    rates_df = clients.client_peak_rate(
        make_requests_df(spark, map(access_line, [3540, 3541, 3600, 3600])), limit=2
    )
    assert collect_rows(rates_df) == [("10.0.0.1", 4, 3, at(3600), 2)]


def test_peak_concurrency_spans_midnight_with_exclusive_end_times(spark):
    lines = [
        access_line(SECONDS_PER_DAY - 2, rt=2),
        access_line(SECONDS_PER_DAY - 2, rt=2.001),
        access_line(SECONDS_PER_DAY),
        access_line(SECONDS_PER_DAY, rt=0),
    ]
    peaks_df = traffic.peak_concurrency(make_requests_df(spark, lines))
    assert collect_rows(peaks_df, "peak_at", "requests", "peak_in_flight") == [
        (at(SECONDS_PER_DAY - 2), 2, 2),
        (at(SECONDS_PER_DAY), 1, 2),
    ]


def test_median_increase_at_exact_threshold_is_regression(spark):
    lines = [
        access_line(week * 7 * SECONDS_PER_DAY, rt=rt)
        for week, rt in [(0, 0.2), (1, 0.3), (3, 9)]
    ]
    weekly_df = latency.route_weekly_regressions(
        make_requests_df(spark, lines), min_requests=1
    )
    assert [
        row[1:]
        for row in collect_rows(weekly_df, "week", "previous_requests", "regressed")
    ] == [
        (0, False),
        (1, True),
        (0, False),
    ]


def test_incident_spans_midnight_but_ends_at_empty_window(spark):
    lines = [
        access_line(second, url, 500)
        for second, url in [
            (SECONDS_PER_DAY - 1, "/b"),
            (SECONDS_PER_DAY, "/a"),
            (SECONDS_PER_DAY + 600, "/c"),
        ]
    ]
    incidents_df = reliability.server_error_incidents(
        make_requests_df(spark, lines), min_errors=1
    )
    assert collect_rows(incidents_df, "started_at", "ended_at", "worst_route") == [
        (at(SECONDS_PER_DAY - 300), at(SECONDS_PER_DAY + 300), "/a"),
        (at(SECONDS_PER_DAY + 600), at(SECONDS_PER_DAY + 900), "/c"),
    ]


def test_failure_cause_is_nearest_error_with_ties_broken_by_earliest(spark):
    failure_lines = [access_line(second, status=500) for second in (100, 200, 300)]
    error_lines = [
        app_line(second, level="ERROR", error={}, metadata=DEFAULT_REQUEST_FIELDS)
        for second in (102, 98, 98, 203, 303.000001)
    ]
    records_df = records.counted(
        make_lines_df(spark, {ACCESS_FILE: failure_lines, APP_FILE: error_lines})
    )
    assert collect_rows(
        correlation.failed_request_causes(records_df, 3), "pos", "cause_pos"
    ) == [(1, 2), (2, 4), (3, None)]


def test_request_is_attributed_to_preceding_user_event_within_max_age(spark):
    event_lines = [
        app_line(second, user_id=user, metadata=DEFAULT_REQUEST_FIELDS)
        for second, user in [(0, "a"), (1, None), (61.5, "b")]
    ]
    records_df = records.counted(
        make_lines_df(
            spark,
            {ACCESS_FILE: map(access_line, [0, 60, 61, 62]), APP_FILE: event_lines},
        )
    )
    attributed_df = correlation.request_user_attribution(records_df, max_age=60)
    assert collect_rows(attributed_df, "pos", "user_id") == [
        (1, "a"),
        (2, "a"),
        (3, None),
        (4, "b"),
    ]


def test_consecutive_errors_share_recovery_and_count_subsequent_errors(spark):
    levels = ["ERROR", "ERROR", "INFO", "ERROR", "ERROR"]
    recoveries_df = errors.error_recovery_time(
        make_events_df(spark, [app_line(level=level, user_id="u") for level in levels])
    )
    expected = [(1, 0, 1), (2, 0, 0), (4, None, 1), (5, None, 0)]
    assert (
        collect_rows(recoveries_df, "pos", "recovery_micros", "further_errors")
        == expected
    )


def test_funnel_supports_repeated_actions(spark):
    actions_by_session = {"twice": "aba", "once": "bab"}
    lines = [
        app_line(i, action, session_id=session_id)
        for session_id, actions in actions_by_session.items()
        for i, action in enumerate(actions)
    ]
    funnel_df = sessions.action_funnel(make_events_df(spark, lines), ["a", "a", "b"])
    assert collect_rows(funnel_df, "step", "sessions", "mean_seconds") == [
        (1, 2, 0.0),
        (2, 1, 2.0),
        (3, 0, None),
    ]


def test_user_id_and_ip_with_same_value_are_distinct_nodes(spark):
    user_ip_pairs = [("b", "1"), ("c", "1"), ("c", "2"), ("d", "2"), ("1", "b")]
    groups_df = users.user_address_groups(
        make_events_df(
            spark, [app_line(user_id=u, metadata={"ip": ip}) for u, ip in user_ip_pairs]
        )
    )
    assert collect_rows(groups_df) == [
        ("1", "1", 1, 1),
        ("b", "b", 3, 2),
        ("c", "b", 3, 2),
        ("d", "b", 3, 2),
    ]


def test_schema_drift_preserves_field_names_and_counts_once_per_event(spark):
    line = r'{"a.b": {"c": 1}, "a": {"b.c": -2.5e3}, "x": 1, "x": "\": {\"y", "two words" : [{"z": null}]}'
    fields_df = quality.app_schema_drift(make_events_df(spark, [line, "{}"]))
    assert collect_rows(fields_df, "depth", "field", "json_type", "share") == [
        (1, "a", "object", 0.5),
        (1, "a.b", "object", 0.5),
        (1, "two words", "array", 0.5),
        (1, "x", "string", 0.5),
        (2, "a.b.c", "number", 0.5),
    ]


def test_schema_drift_profiles_fields_exceeding_parser_limits(spark):
    nested_array = "[" * 1100 + "]" * 1100
    long_name = "n" * 50_001
    lines = [
        rf' {{"x": 1, "\u0078": "s", "a": {{"b": 1, "b": {nested_array}, "c": null, "d": {{"e": 1}}}}, "none": {{}}}} ',
        f'{{"{long_name}": false, "x": "", "y": -2.5e3}}',
        '{"x": "plain"}',
        "{}",
    ]
    assert collect_rows(
        quality.app_schema_drift(make_events_df(spark, lines)),
        "depth",
        "field",
        "json_type",
        "share",
    ) == [
        (1, "a", "object", 0.25),
        (1, long_name, "boolean", 0.25),
        (1, "none", "object", 0.25),
        (1, "x", "string", 0.75),
        (1, "y", "number", 0.25),
        (2, "a.b", "array", 0.25),
        (2, "a.c", "null", 0.25),
        (2, "a.d", "object", 0.25),
    ]


def test_search_is_literal_and_context_spans_position_gaps_but_not_files(spark):
    texts = ["far", "axb*", "the A.B* line", "É", "far"]
    rows = [("logs/a.log", 10**i, text) for i, text in enumerate(texts)] + [
        ("logs/b.log", 101, "other file")
    ]
    results_df = search.log_search_context(
        table(spark, "log_lines", rows), ["a.b*", "é"], context=1
    )
    assert collect_rows(results_df, "pos", "is_hit") == [
        (10, False),
        (100, True),
        (1000, False),
    ]
    assert collect_rows(
        search.log_search_context(table(spark, "log_lines", rows), "the a", context=0),
        "pos",
    ) == [(100,)]
