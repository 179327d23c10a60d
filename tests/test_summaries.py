"""Tests for per-file summaries and outcomes, using synthetic lines and hand-computed expected results."""

import json

from logkiln.functions.json_values import to_compact_json
from logkiln.operators import outcomes
from logkiln.operators.summaries import (
    COLLECTION_TYPES,
    METRIC_COLUMNS,
    figures,
    summaries,
)
from logkiln.sources.notifications import manifest
from logkiln.sources.uploads import (
    LARGE_UPLOAD_BYTES,
    get_unreadable_uploads,
    split_upload_lines,
)
from tests.support import (
    ACCESS_FILE,
    APP_FILE,
    START,
    access_line,
    make_lines_df,
    make_listing_df,
    make_notification,
    collect_rows,
    table,
)


def get_summary_row(spark, key, lines):
    outcomes_df = outcomes.file_outcomes(
        make_listing_df(spark, [key]), make_lines_df(spark, {key: lines}).repartition(3)
    )
    return outcomes_df.withColumns(
        {name: to_compact_json(name) for name in COLLECTION_TYPES}
    ).first()


def test_access_summary_orders_counts_and_breaks_ties_by_first_occurrence(spark):
    requests = [
        ("/z", 200),
        ("/y", 404),
        ("/x", 500),
        ("/w", 304),
        ("/z?q", 200),
        ("/a", 200),
    ]
    requests += [("/b", "4000"), ("/b", "0404")]
    lines = [
        access_line(url=url, status=status, rt="0.0005") for url, status in requests
    ] + ["dropped"]
    summary = get_summary_row(spark, ACCESS_FILE, lines)
    assert (summary.total, summary.errors, summary.mean) == (8, 3, 0.0)
    assert summary.counts == '{"200":3,"404":1,"500":1,"304":1,"4000":1,"0404":1}'
    assert summary.top_urls == '{"/b":2,"/z":1,"/y":1,"/x":1,"/w":1}'


def test_app_summary_counts_defaults_and_lists_every_error(spark):
    error_line = '{"timestamp":"t","level":"ERROR","action":"pay","duration_ms":10,"error":{"type":"T","message":"遅延"}}'
    lines = [
        '{"level":"INFO","action":"view","duration_ms":10}',
        "{}",
        '{"level":null,"action":null,"duration_ms":1.5}',
        error_line,
        '{"level":"ERROR","error":{}}',
        error_line,
        '{"level":"ERROR"}',
        '{"level":"error","error":"ignored","duration_ms":1.5}',
        "dropped",
    ]
    summary = get_summary_row(spark, APP_FILE, lines)
    assert (summary.total, summary.errors, summary.mean) == (8, 3, 4.12)
    assert summary.counts == '{"INFO":1,"UNKNOWN":1,"null":1,"ERROR":4,"error":1}'
    assert summary.actions == '{"view":1,"unknown":4,"null":1,"pay":2}'
    error_record = '{"timestamp":"t","type":"T","message":"遅延"}'
    assert (
        summary.error_records
        == f'[{error_record},{{"timestamp":null,"type":null,"message":null}},{error_record}]'
    )


def test_file_without_valid_lines_has_empty_summary(spark):
    for lines in ([], ["", "junk"]):
        summary = get_summary_row(spark, APP_FILE, lines)
        assert (summary.outcome, summary.total, summary.errors, summary.mean) == (
            "processed",
            0,
            0,
            0.0,
        )
        assert (summary.counts, summary.actions, summary.error_records) == (
            "{}",
            "{}",
            "[]",
        )


def test_file_fails_at_first_fatal_line(spark):
    summary = get_summary_row(spark, APP_FILE, ["{}", "42", '{"duration_ms": null}'])
    assert (summary.outcome, summary.reason, summary.fatal_pos) == (
        "failed",
        "not_an_object",
        2,
    )
    assert (summary.total, summary.counts) == (None, None)


def test_mean_handles_decimal_overflow(spark):
    lines_df = make_lines_df(
        spark, {ACCESS_FILE: [access_line(rt=10**30), access_line(rt=0, status=404)]}
    )
    for aggregate in (figures, summaries):
        assert collect_rows(aggregate(lines_df), *METRIC_COLUMNS) == [(2, 1, 5e29)]


def test_uploads_are_trimmed_then_split_on_line_feeds_only(spark):
    texts = [
        "\N{IDEOGRAPHIC SPACE}\n a\r\n\n b\rc \x85\x1f",
        "\N{BYTE ORDER MARK}d",
        " \n",
    ]
    contents = [*map(str.encode, texts), b"\xed\xa0\x80", None]
    uploads_df = table(
        spark,
        "log_uploads",
        [(n, APP_FILE, START, content) for n, content in enumerate(contents)],
    )
    expected_lines = [(0, 1, "a\r"), (0, 2, ""), (0, 3, " b\rc"), (1, 1, texts[1])]
    assert (
        collect_rows(split_upload_lines(uploads_df), "upload_id", "pos", "line")
        == expected_lines
    )
    assert collect_rows(get_unreadable_uploads(uploads_df), "upload_id", "reason") == [
        (3, "invalid_utf8"),
        (4, "unreadable"),
    ]


def test_large_upload_preserves_line_order_across_partitions(spark):
    content = "\n".join(
        access_line(url=f"/{n}") for n in range(9999, 4999, -1)
    ).encode()
    assert len(content) > LARGE_UPLOAD_BYTES
    outcomes_df = outcomes.upload_outcomes(
        table(spark, "log_uploads", [(1, ACCESS_FILE, START, content)])
    )
    expected_top_urls = ",".join(f'"/{n}":1' for n in range(9999, 9994, -1))
    assert collect_rows(outcomes_df.select("total", to_compact_json("top_urls"))) == [
        (5000, f"{{{expected_top_urls}}}")
    ]


def test_invalid_utf8_upload_fails_even_with_unknown_log_type(spark):
    rows = [
        (1, "logs/x.log", START, b"\xff"),
        (2, "logs/x.log", START, b"text"),
        (3, "other/app.log", START, None),
    ]
    outcomes_df = outcomes.upload_outcomes(table(spark, "log_uploads", rows), figures)
    assert collect_rows(outcomes_df, "upload_id", "outcome", "reason") == [
        (1, "failed", "invalid_utf8"),
        (2, "skipped", None),
    ]


def test_manifest_decodes_keys_once_and_keeps_malformed_records(spark):
    valid_body = make_notification("logs/my+app%2B%2520.log", "logs/100%.log", 7)
    bodies = [
        valid_body,
        valid_body + "}",
        json.dumps({"records": [{}]}),
        json.dumps({"Records": "[{}]"}),
        None,
    ]
    messages = [(n, START, body) for n, body in enumerate(bodies)] * 2
    manifest_df = manifest(table(spark, "upload_notifications", messages))
    assert collect_rows(manifest_df, "message_id", "record_no", "source_file") == [
        (0, 1, "logs/my app+%20.log"),
        (0, 2, "logs/100%.log"),
        (0, 3, None),
    ]
