"""Tests for batch jobs, focusing on failure recovery and idempotency. All inputs are synthetic."""

import json
import os
import shutil
from pathlib import Path

import pytest

from logkiln.analytics.errors import error_signatures
from logkiln.analytics.navigation import broken_links
from logkiln.operators import records
from logkiln.plans import summarise, tables
from logkiln.plans.versions import VersionedStore
from logkiln.sinks.documents import SummaryDocumentSink
from logkiln.sources.folder import LogFolder
from logkiln.sources.store import read_lines
from tests.support import (
    ACCESS_FILE,
    APP_FILE,
    START,
    access_line,
    app_line,
    at,
    read_published_documents,
    make_lines_df,
    make_listing_df,
    make_notification,
    collect_rows,
    stopped_at,
    table,
    write_files,
)

SECONDS_PER_DAY = 86_400
CLOCK = at(3.5)
LINES_BY_FILE = {
    ACCESS_FILE: [access_line(url="/é", status=500, rt=2)],
    APP_FILE: ['{"level": "ERROR", "error": {}}'],
}
FILE_CONTENTS = {key: "\n".join(lines).encode() for key, lines in LINES_BY_FILE.items()}


def make_uploads_df(spark, *uploads):
    """Build a log_uploads DataFrame from (upload ID, key, offset in seconds, lines) tuples."""
    rows = [
        (upload_id, key, at(seconds), "\n".join(lines).encode())
        for upload_id, key, seconds, lines in uploads
    ]
    return table(spark, "log_uploads", rows)


def test_folder_run_writes_documents_and_reports_every_file(
    spark, tmp_path, destination
):
    extra_files = {
        "logs/app-bytes.log": b"{}\n\xff",
        "logs/app-42.log": b"42",
        "logs/system.log": b"x",
        "app.txt": b"{}",
    }
    extra_files |= {
        "logs/app.txt": b"{}",
        os.fsdecode(b"logs/\xff/app.log"): b"{}",
        os.fsdecode(b"\xff"): b"",
    }
    run = summarise.process_logs(
        spark,
        write_files(tmp_path / "access", FILE_CONTENTS | extra_files),
        destination,
        CLOCK,
    )
    timestamp_field = '"processed_at":"2025-03-03T00:00:03.500000"'
    assert read_published_documents(destination) == [
        '{"total_requests":1,"status_codes":{"500":1},"avg_response_time":2.0,"errors":1,"top_urls":{"/é":1},'
        f'"log_type":"access","source_file":"logs/access.log",{timestamp_field}}}',
        '{"total_events":1,"log_levels":{"ERROR":1},"actions":{"unknown":1},'
        '"errors":[{"timestamp":null,"type":null,"message":null}],"avg_duration_ms":0.0,'
        f'"log_type":"app","source_file":"logs/app.log",{timestamp_field}}}',
    ]
    assert collect_rows(run.report.read(), "source_file", "outcome", "reason") == [
        (r"logs/\xff/*.log", "failed", "unreadable"),
        (ACCESS_FILE, "processed", None),
        ("logs/app-42.log", "failed", "not_an_object"),
        ("logs/app-bytes.log", "failed", "invalid_utf8"),
        (APP_FILE, "processed", None),
        ("logs/app.txt", "ignored", None),
        ("logs/system.log", "skipped", None),
    ]
    fatal_lines_df = summarise.locate_fatal_lines(
        LogFolder(spark, tmp_path / "access"), run.report.read()
    )
    assert collect_rows(fatal_lines_df, "source_file", "pos") == [
        ("logs/app-42.log", 0),
        ("logs/app-bytes.log", 3),
    ]


def test_strict_run_fails_before_writing_documents(spark, tmp_path, destination):
    folder = write_files(tmp_path / "in", FILE_CONTENTS | {"logs/app-42.log": b"42"})
    with pytest.raises(summarise.FatalLogError, match="logs/app-42.log: not_an_object"):
        summarise.process_logs(spark, folder, destination, CLOCK, strict=True)
    assert read_published_documents(destination) == []


def test_rerun_completes_interrupted_run_and_reprocesses_changed_files(
    spark, tmp_path, destination
):
    folder = write_files(tmp_path / "in", FILE_CONTENTS | {"logs/empty-app.log": b""})
    with stopped_at("processed/app"):
        summarise.process_logs(spark, folder, destination, CLOCK)
    assert len(read_published_documents(destination)) == 1
    summarise.process_logs(spark, folder, destination, at(60))
    assert len(read_published_documents(destination)) == 3

    write_files(tmp_path / "in", {APP_FILE: b"{}\n{}"})
    run = summarise.process_logs(spark, folder, destination, at(120))
    assert len(read_published_documents(destination)) == 4
    totals = collect_rows(run.documents.latest(), "source_file", "total")
    assert totals == [(ACCESS_FILE, 1), (APP_FILE, 2), ("logs/empty-app.log", 0)]


def test_partially_written_batch_is_ignored_and_completed_on_rerun(spark, destination):
    files_df = make_listing_df(spark, LINES_BY_FILE)
    lines_df = make_lines_df(spark, LINES_BY_FILE)
    with stopped_at("processed/app"):
        summarise.process_files(files_df, lines_df, destination, CLOCK)
    for file in Path(destination).glob("processed/app/*/*.json"):
        file.write_bytes(file.read_bytes()[:20])
    assert collect_rows(
        SummaryDocumentSink(spark, destination, "files").read(), "source_file"
    ) == [(ACCESS_FILE,)]
    run = summarise.process_files(files_df, lines_df, destination, CLOCK)
    assert collect_rows(run.documents.read(), "source_file", "total") == [
        (ACCESS_FILE, 1),
        (APP_FILE, 1),
    ]


def test_summaries_include_hidden_files_and_exclude_files_that_become_invalid(
    spark, tmp_path, destination
):
    keys = ["logs/.app.log", "logs/_app.log", "logs/_old/app.log", "logs/app-10:00.log"]
    folder = write_files(tmp_path / "in", dict.fromkeys(keys, b"{}"))
    run = summarise.process_logs(spark, folder, destination, CLOCK)
    assert collect_rows(run.summaries(), "source_file", "total") == [
        (key, 1) for key in keys
    ]
    write_files(tmp_path / "in", {keys[0]: b"42"})
    run = summarise.process_logs(spark, folder, destination, CLOCK)
    assert collect_rows(run.summaries(), "source_file", "total") == [
        (key, 1) for key in keys[1:]
    ]


def test_documents_with_very_long_urls_round_trip(spark, destination):
    url_counts = {"/" + "x" * 60_000: 2, '/"top_urls":{"a":1}\\': 1}
    lines_df = make_lines_df(
        spark,
        {
            ACCESS_FILE: [
                access_line(url=url)
                for url, count in url_counts.items()
                for _ in range(count)
            ]
        },
    )
    for _ in range(2):
        run = summarise.process_files(
            make_listing_df(spark, [ACCESS_FILE]), lines_df, destination, CLOCK
        )
    [document] = run.documents.read().collect()
    assert (document.total, document.counts, document.top_urls) == (
        3,
        {"200": 3},
        url_counts,
    )


def test_message_processing_stops_at_first_failure_and_keeps_earlier_documents(
    spark, destination
):
    body = make_notification(
        APP_FILE,
        "logs/system.log",
        APP_FILE,
        "logs/gone.log",
        "x.txt",
        ACCESS_FILE,
        None,
    )
    messages_df = table(
        spark,
        "upload_notifications",
        [(1, START, body), (2, START, make_notification(ACCESS_FILE))],
    )
    files_df = make_listing_df(spark, [*LINES_BY_FILE, "logs/system.log"])
    lines_df = make_lines_df(spark, LINES_BY_FILE)
    for _ in range(2):
        run = summarise.process_notifications(
            messages_df, files_df, lines_df, destination, CLOCK
        )
    assert [
        row[2:]
        for row in collect_rows(
            run.report.read(), "message_id", "record_no", "outcome", "reason"
        )
    ] == [
        ("processed", None),
        ("skipped", None),
        ("processed", None),
        ("failed", "missing_file"),
        ("ignored", None),
        ("abandoned", None),
        ("abandoned", None),
        ("processed", None),
    ]
    documents = map(json.loads, read_published_documents(destination))
    assert sorted(
        (document["message_id"], document["record_no"]) for document in documents
    ) == [(1, 1), (1, 3), (2, 1)]


@pytest.mark.parametrize(
    "step", ["pending/changes/results", "processed/app", "seen_files/batch=000000001"]
)
def test_incremental_run_resumes_with_its_original_file_list(spark, destination, step):
    later_key = "logs/app-later.log"
    lines_df = make_lines_df(spark, LINES_BY_FILE)
    extended_listing_df = make_listing_df(spark, [*LINES_BY_FILE, later_key])
    with stopped_at(step):
        summarise.process_changed_files(
            make_listing_df(spark, LINES_BY_FILE), lines_df, destination, CLOCK
        )
    for expected_keys in ([ACCESS_FILE, APP_FILE], [later_key], []):
        run = summarise.process_changed_files(
            extended_listing_df, lines_df, destination, CLOCK
        )
        assert collect_rows(run.report.read(), "source_file", "change") == [
            (key, "new") for key in expected_keys
        ]
    summarised_files = [
        json.loads(text)["source_file"]
        for text in read_published_documents(destination)
    ]
    assert sorted(summarised_files) == sorted([*LINES_BY_FILE, later_key])


def test_parsed_table_writes_are_partitioned_by_day_and_idempotent(spark, destination):
    lines_df = make_lines_df(
        spark,
        {
            ACCESS_FILE: map(access_line, [SECONDS_PER_DAY - 1, SECONDS_PER_DAY, "-"]),
            APP_FILE: [app_line(0), "{}"],
        },
    )
    for _ in range(2):
        requests_table, events_table = tables.write_requests(
            lines_df, destination
        ), tables.write_events(lines_df, destination)
    assert collect_rows(requests_table.read(), "pos", "day") == [
        (1, START.date()),
        (2, at(SECONDS_PER_DAY).date()),
        (3, None),
    ]
    assert collect_rows(events_table.read(), "pos", "day") == [
        (1, START.date()),
        (2, None),
    ]
    assert any(
        "/day=2025-03-04/" in path for path in requests_table.read().inputFiles()
    )


def test_reports_from_stored_tables_match_reports_from_raw_lines(
    spark, crowded, destination
):
    lines_df = read_lines(spark, crowded)
    requests_df = records.from_table(
        tables.write_requests(lines_df, destination).read(), "access"
    )
    events_df = records.from_table(
        tables.write_events(lines_df, destination).read(), "app"
    )
    assert collect_rows(broken_links(requests_df)) == collect_rows(
        broken_links(records.requests(lines_df))
    )
    assert collect_rows(error_signatures(events_df)) == collect_rows(
        error_signatures(records.events(lines_df))
    )


def test_upsert_keeps_latest_valid_upload_regardless_of_merge_order(spark, destination):
    latest_summaries = tables.LatestSummaries(spark, destination)
    latest_summaries.start(
        make_listing_df(spark, LINES_BY_FILE), make_lines_df(spark, LINES_BY_FILE)
    )
    new_key = "logs/new-app.log"
    first_batch_df = make_uploads_df(
        spark,
        (5, APP_FILE, 9, []),
        (1, new_key, 1, ["{}"]),
        (2, ACCESS_FILE, 1, [access_line(rt=".")]),
    )
    second_batch_df = make_uploads_df(
        spark,
        (4, APP_FILE, 9, ["{}"]),
        (6, APP_FILE, 8, ["{}"]),
        (3, new_key, 2, ["{}", "{}"]),
    )
    with stopped_at("latest_summaries"):
        latest_summaries.apply(first_batch_df)
    assert collect_rows(latest_summaries.read(), "state") == [("kept",), ("kept",)]
    for uploads_df in (first_batch_df, second_batch_df, first_batch_df):
        latest_summaries.apply(uploads_df)
    assert collect_rows(
        latest_summaries.read(), "source_file", "upload_id", "state", "total"
    ) == [
        (ACCESS_FILE, None, "kept", 1),
        (APP_FILE, 5, "updated", 0),
        (new_key, 3, "inserted", 2),
    ]


def test_refresh_replaces_key_in_all_partitions_and_ignores_stale_upload_for_emptied_key(
    spark, destination
):
    emptied_key = "logs/emptied-access.log"
    current_requests = tables.CurrentRequests(spark, destination)
    current_requests.start(
        make_lines_df(
            spark,
            {
                ACCESS_FILE: map(access_line, [0, SECONDS_PER_DAY]),
                emptied_key: [access_line(0)],
            },
        )
    )
    uploads_df = make_uploads_df(
        spark,
        (2, ACCESS_FILE, 5, [access_line(SECONDS_PER_DAY, status=404)] * 2),
        (3, emptied_key, 5, []),
    )
    with stopped_at("applied_uploads"):
        current_requests.apply(uploads_df)
    current_requests.apply(uploads_df)
    current_requests.apply(
        make_uploads_df(spark, (9, emptied_key, 4, [access_line(0)]))
    )
    assert collect_rows(current_requests.daily_counts()) == [
        (at(SECONDS_PER_DAY).date(), ACCESS_FILE, 2, 2, 2)
    ]


@pytest.mark.parametrize("step", ["/versions/", "/reports/lifecycle/"])
def test_versions_expire_independently_and_interrupted_run_is_completed(
    spark, destination, step
):
    uploads_df = table(
        spark,
        "log_uploads",
        [
            (1, APP_FILE, at(SECONDS_PER_DAY), b"\xff"),
            (2, APP_FILE, at(SECONDS_PER_DAY), None),
        ],
    )
    source_dfs = (
        make_listing_df(spark, [APP_FILE]),
        make_lines_df(spark, {APP_FILE: ["é", ""]}),
        uploads_df,
    )
    store = VersionedStore(spark, destination)
    store.run(*source_dfs, at(0))
    with stopped_at(step):
        store.run(*source_dfs, at(30 * SECONDS_PER_DAY))
    for day in (30, 0, 31):
        store.run(*source_dfs, at(day * SECONDS_PER_DAY))
    assert collect_rows(
        store.report.read().filter("log_type = 'app'").drop("log_type")
    ) == [
        (at(0), 1, 0, 0, 1, 1, 4),
        (at(30 * SECONDS_PER_DAY), 1, 1, 4, 1, 1, 1),
        (at(31 * SECONDS_PER_DAY), 0, 1, 1, 0, 0, 0),
    ]
    remaining_partitions = sorted(
        str(folder) for folder in Path(destination).glob("versions/*/day=*")
    )
    assert remaining_partitions == [path for path, _ in collect_rows(store.held.read())]


def test_bytes_on_disk_are_retained_or_reported_for_cleanup_after_each_run(
    spark, destination
):
    def get_bytes_on_disk():
        return sum(
            file.stat().st_size
            for file in Path(destination, "versions").rglob("*.parquet")
        )

    upload_size = 100_000
    uploads_df = table(
        spark,
        "log_uploads",
        [
            (day, APP_FILE, at(day * SECONDS_PER_DAY), os.urandom(upload_size))
            for day in (0, 10, 20)
        ],
    )
    for day, num_retained, num_expired in [
        (10, 2, 0),
        (30, 2, 1),
        (40, 1, 1),
        (50, 0, 1),
    ]:
        store = VersionedStore(spark, destination)
        store.run(
            make_listing_df(spark, []),
            make_lines_df(spark, {}),
            uploads_df,
            at(day * SECONDS_PER_DAY),
        )
        expired_bytes_by_path = dict(collect_rows(store.held.read()))
        assert (
            get_bytes_on_disk() // upload_size,
            sum(expired_bytes_by_path.values()) // upload_size,
        ) == (num_retained + num_expired, num_expired)
        for path in expired_bytes_by_path:
            shutil.rmtree(path)
        assert (
            get_bytes_on_disk() // upload_size
            == store.contents.read().count()
            == num_retained
        )


def test_daily_sketches_are_retained_for_days_missing_from_new_input(
    spark, destination
):
    for seconds in ([0, SECONDS_PER_DAY], [SECONDS_PER_DAY, SECONDS_PER_DAY + 1]):
        sketches_table = tables.update_daily_sketches(
            make_lines_df(spark, {ACCESS_FILE: map(access_line, seconds)}), destination
        )
    assert collect_rows(sketches_table.read(), "day", "requests") == [
        (START.date(), 1),
        (at(SECONDS_PER_DAY).date(), 2),
    ]
