"""Streaming results must match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import json
import random
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest import mock

import pytest

from logkiln.queries import duckdb_sql, streams
from logkiln.session import settings
from logkiln.sinks.batches import BatchTable
from logkiln.sources.store import SCHEMAS, stream_table
from logkiln.streaming.arrivals import NewFiles, NotifiedKeys
from logkiln.streaming.failures import ErrorRegistry, FailurePairs
from logkiln.streaming.windows import StatusWindows
from tests import crowded_store
from tests.support import (
    ACCESS_FILE,
    APP_FILE,
    access_line,
    app_line,
    assert_same_rows,
    at,
    read_published_documents,
    connect_duckdb,
    make_notification,
    collect_rows,
    stopped_at,
)

# (streaming query, source table, last table it writes)
STREAMS = [
    (streams.stream_new_files, "log_uploads", "/report/"),
    (streams.stream_record_ingest, "log_lines", "/quarantine/"),
    (streams.stream_notified_keys, "upload_notifications", "/keys/"),
    (streams.stream_status_windows, "log_lines", "/windows/"),
    (streams.stream_error_alerts, "log_lines", "/alerts/"),
    (streams.stream_user_activity, "log_lines", "/spells/"),
    (streams.stream_error_registry, "log_lines", "/registry/"),
    (streams.stream_failure_pairs, "log_lines", "/pairs/"),
]


@pytest.mark.parametrize(
    ("query", "source", "last_table"),
    STREAMS,
    ids=[query.__name__ for query, *_ in STREAMS],
)
def test_stream_matches_batch_result_despite_out_of_order_data_and_crashes(
    spark, crowded, tmp_path, query, source, last_table
):
    rows = crowded_store.tables()[source]
    random.Random(0).shuffle(rows)
    store = tmp_path / "store"
    destination = str(tmp_path / "out")

    crowded_store.write(store, {source: rows[::2]}, "first")
    query(spark, store, destination)
    crowded_store.write(store, {source: rows[1::2]}, "second")
    with stopped_at(last_table):
        query(spark, store, destination)
    with stopped_at(last_table, published=True):
        query(spark, store, destination)
    result_df = query(spark, store, destination)

    assert_same_rows(
        result_df.toArrow(),
        connect_duckdb(crowded).sql(duckdb_sql(query.__name__)).to_arrow_table(),
    )
    if query is streams.stream_new_files:
        summarised_ids = sorted(
            (json.loads(text)["upload_id"],)
            for text in read_published_documents(destination)
        )
        assert summarised_ids == collect_rows(
            result_df.filter("outcome = 'processed'"), "upload_id"
        )


def write_log_lines_part(store, part, lines):
    crowded_store.write(
        store,
        {"log_lines": [(f"{APP_FILE}/{part}.log", *line) for line in enumerate(lines)]},
        part,
    )


def make_small_batch(batch_id):
    """Build a micro-batch with new event times, late records for the earliest times, and a redelivered message."""
    error_fields = {
        "level": "ERROR",
        "error": {},
        "metadata": {"ip": "10.0.0.1", "endpoint": "/"},
    }
    seconds = [600 * batch_id, 600 * batch_id + 300, 5]
    lines = [(ACCESS_FILE, access_line(second, status=500)) for second in seconds]
    lines += [
        (APP_FILE, app_line(second, user_id=batch_id % 5, **error_fields))
        for second in seconds[:2]
    ]
    return dict.fromkeys(SCHEMAS, []) | {
        "log_lines": [
            (key, 10 * batch_id + n, line) for n, (key, line) in enumerate(lines)
        ],
        "log_uploads": [(batch_id, APP_FILE, at(-batch_id), b"{}\n" * batch_id)],
        "upload_notifications": [
            (message_id, at(message_id), make_notification(APP_FILE))
            for message_id in (batch_id, batch_id // 2)
        ],
    }


def test_restarted_streams_do_not_read_or_rewrite_earlier_batches(spark, tmp_path):
    job_classes = [NewFiles, NotifiedKeys, StatusWindows, ErrorRegistry, FailurePairs]
    destination = str(tmp_path / "out")

    def run_stream(job_cls):
        job_cls(spark, destination).start(
            stream_table(spark, tmp_path, job_cls.source)
        ).awaitTermination()

    def assert_results():
        for job_cls in job_classes:
            expected = (
                connect_duckdb(tmp_path)
                .sql(duckdb_sql(f"stream_{job_cls.name}"))
                .to_arrow_table()
            )
            assert_same_rows(job_cls(spark, destination).read().toArrow(), expected)

    fail_on_read = mock.patch.object(BatchTable, "_folders", side_effect=AssertionError)
    with fail_on_read, settings(
        spark, {"spark.sql.shuffle.partitions": "2"}
    ), ThreadPoolExecutor(len(job_classes)) as pool:
        for batch_id in range(20):
            crowded_store.write(
                tmp_path, make_small_batch(batch_id), f"part-{batch_id}"
            )
            list(pool.map(run_stream, job_classes))
    assert_results()

    for job in (job_cls(spark, destination) for job_cls in job_classes):
        assert all(
            table.root.names() == [f"batch={batch_id:09d}" for batch_id in range(20)]
            for table in job.tables
        )
        for folder in job.compact():
            shutil.rmtree(folder)
        for table in job.tables:
            [file] = Path(table.root.path).rglob("*.parquet")
            assert (table.last_batch(), table.read().count()) == (
                19,
                spark.read.parquet(str(file)).count(),
            )
    assert_results()


def test_late_events_retract_alerts(spark, tmp_path):
    write_log_lines_part(
        tmp_path, "errors", [app_line(level="ERROR")] * 3 + [app_line()] * 12
    )
    alerts_df = streams.stream_error_alerts(spark, tmp_path, str(tmp_path / "out"))
    assert collect_rows(alerts_df, "window_start") == [
        (at(-600),),
        (at(-300),),
        (at(0),),
    ]
    write_log_lines_part(tmp_path, "late", [app_line(-1)])
    alerts_df = streams.stream_error_alerts(spark, tmp_path, str(tmp_path / "out"))
    assert collect_rows(alerts_df, "window_start") == [(at(0),)]


def test_late_event_merges_sessions_across_week_boundary(spark, tmp_path):
    def ingest_and_collect_sessions(part, lines):
        write_log_lines_part(tmp_path, part, lines)
        sessions_df = streams.stream_user_activity(
            spark, tmp_path, str(tmp_path / "out")
        )
        return collect_rows(sessions_df, "started_at", "ended_at", "events")

    separate_sessions = ingest_and_collect_sessions(
        "apart", [app_line(second, user_id="u") for second in (-1800, 1800)]
    )
    assert len(separate_sessions) == 2
    assert ingest_and_collect_sessions("nothing", ["dropped"]) == separate_sessions
    assert ingest_and_collect_sessions("bridge", [app_line(0, user_id="u")]) == [
        (at(-1800), at(1800), 3)
    ]


def test_stream_handles_year_one_timestamps(spark, tmp_path):
    write_log_lines_part(
        tmp_path,
        "reset",
        [app_line(timestamp="0001-01-01T00:00:00", level="ERROR")] * 3,
    )
    assert streams.stream_error_alerts(spark, tmp_path).count() == 3
