"""Test the access log parser on synthetic lines, many of them deliberately malformed."""

import random
import re
from datetime import datetime, timezone

from logkiln.functions.access_format import LINE_PATTERN
from logkiln.operators import records
from tests.support import ACCESS_FILE, access_line, make_lines_df, collect_rows

VALID_LINE = access_line()

REJECT_REASON_BY_LINE = {
    VALID_LINE: None,
    VALID_LINE + "\r": None,
    VALID_LINE + " upstream=3": None,
    access_line(ip="999.999"): None,
    access_line('any [" text'): None,
    access_line(method="取得"): None,
    access_line(url='/"quoted"'): None,
    access_line(rt=".5"): None,
    access_line(rt="5."): None,
    access_line(rt="."): "bad_response_time",
    access_line(rt="1.2.3"): "bad_response_time",
    " " + VALID_LINE: "no_match",
    "\N{BYTE ORDER MARK}" + VALID_LINE: "no_match",
    VALID_LINE[:30]: "no_match",
    VALID_LINE.replace("- -", "- someone"): "no_match",
    VALID_LINE.replace(" HTTP/1.1", ""): "no_match",
    VALID_LINE.replace(" rt=0.1", ""): "no_match",
    access_line(ip="::ffff:10.0.0.1"): "no_match",
    access_line(size="-"): "no_match",
    access_line(rt="-"): "no_match",
    access_line(url="/a\N{IDEOGRAPHIC SPACE}b"): "no_match",
    "": "blank",
    " \t\r": "blank",
}


def test_classifies_lines_as_counted_dropped_or_fatal(spark):
    verdict_by_reason = {
        None: "counted",
        "bad_response_time": "fatal",
        "no_match": "dropped",
        "blank": "dropped",
    }
    classified_df = records.classify(
        make_lines_df(spark, {ACCESS_FILE: REJECT_REASON_BY_LINE})
    )
    assert collect_rows(classified_df, "line", "verdict", "reason") == sorted(
        (line, verdict_by_reason[reason], reason)
        for line, reason in REJECT_REASON_BY_LINE.items()
    )


def test_preserves_string_fields_and_casts_numeric_fields(spark):
    line = access_line(
        url="/A/12/b3/4?q=%20/5",
        status="0404",
        size=10**23,
        rt="2e2",
        method="get",
        agent="",
    )
    [request] = records.requests(make_lines_df(spark, {ACCESS_FILE: [line]})).collect()
    assert (request.method, request.status, request.agent) == ("get", "0404", "")
    assert (request.url, request.path, request.route) == (
        "/A/12/b3/4?q=%20/5",
        "/A/12/b3/4",
        "/A/{id}/b3/{id}",
    )
    assert (request.size, request.response_time, request.is_error) == (None, 2.0, False)


def test_timestamp_is_parsed_with_utc_offset_or_null_if_invalid(spark):
    expected_timestamps = {
        "01/Mar/2025:00:30:00 +0900": datetime(
            2025, 2, 28, 15, 30, tzinfo=timezone.utc
        ),
        "29/Feb/2024:23:59:59 -0330": datetime(
            2024, 3, 1, 3, 29, 59, tzinfo=timezone.utc
        ),
        "29/Feb/2025:00:00:00 +0000": None,
        "01/mar/2025:00:00:00 +0000": None,
        "1/Mar/2025:00:00:00 +0000": None,
        "01/Mar/2025:24:00:00 +0000": None,
        "01/Mar/2025:00:00:60 +0000": None,
        "01/Mar/2025:00:00:00 +0960": None,
        "01/Mar/2025:00:00:00": None,
        "-": None,
    }
    requests_df = records.requests(
        make_lines_df(spark, {ACCESS_FILE: map(access_line, expected_timestamps)})
    )
    assert (
        dict(collect_rows(requests_df, "time_text", "event_time"))
        == expected_timestamps
    )


def test_parser_matches_python_regex_on_fuzzed_lines(spark):
    rng, lines = random.Random(7), set()
    while len(lines) < 3000:
        characters = list(VALID_LINE)
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(characters))
            characters[index : index + rng.randrange(2)] = rng.choice(
                [*' "[].-0é\t\r$\\', ""]
            )
        lines.add("".join(characters))
    matches = {line: match for line in lines if (match := re.match(LINE_PATTERN, line))}
    expected = [
        (line, *match.group(1, 2, 3, 4, 5, 7, 8), float(match[9]))
        for line, match in matches.items()
        if match[9].count(".") < 2 and match[9] != "."
    ]
    requests_df = records.requests(make_lines_df(spark, {ACCESS_FILE: lines}))
    columns = [
        "line",
        "ip",
        "time_text",
        "method",
        "url",
        "status",
        "referer",
        "agent",
        "response_time",
    ]
    assert collect_rows(requests_df, *columns) == sorted(expected)
