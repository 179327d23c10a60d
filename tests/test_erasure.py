"""Tests for erasing user data from raw logs. Users and lines are synthetic, and some lines are deliberately malformed."""

import json
from collections import Counter

import pytest

from logkiln.plans.erasure import ERASURE_KINDS, ErasureJob
from logkiln.queries import duckdb_sql, jobs, with_common_tables
from logkiln.sources.store import read_lines
from tests.support import (
    ACCESS_FILE,
    APP_FILE,
    START,
    access_line,
    app_line,
    assert_same_rows,
    get_data_folder,
    read_published_documents,
    connect_duckdb,
    make_lines_df,
    make_listing_df,
    collect_rows,
    stopped_at,
)


def test_output_store_and_report_match_reference_sql(spark, destination):
    store = get_data_folder("sf0.01")
    report = collect_rows(jobs.user_data_erasure(spark, store, destination))
    conn = connect_duckdb(store)
    conn.sql(f"""CREATE TABLE erased AS {duckdb_sql("lines_of_inactive_users")};
        CREATE TABLE remaining AS FROM log_lines ANTI JOIN erased USING (source_file, pos);
        CREATE OR REPLACE VIEW log_lines AS FROM remaining""")
    remaining_df = read_lines(spark, ErasureJob(spark, destination).store)
    assert_same_rows(
        remaining_df.toArrow(), conn.sql("FROM remaining").to_arrow_table()
    )

    erased_counts = Counter(conn.sql("SELECT source_file, kind FROM erased").fetchall())
    remaining_counts = Counter(
        key for (key,) in conn.sql("SELECT source_file FROM remaining").fetchall()
    )
    outcomes = conn.sql(
        with_common_tables("SELECT source_file, total, errors, mean FROM file_outcomes")
    ).fetchall()
    metrics_by_file = {key: metrics for key, *metrics in outcomes}
    assert len(report) > 10 and report == [
        (
            key,
            *(erased_counts[key, kind] for kind in ERASURE_KINDS),
            remaining_counts[key],
            *metrics_by_file.get(key, [None] * 3),
        )
        for key in sorted({key for key, _ in erased_counts})
    ]


def test_erases_all_kinds_of_user_data_and_resumes_after_interruption(
    spark, destination
):
    lines_by_file = {
        APP_FILE: [
            app_line(user_id="ann", session_id="s", metadata={"ip": "10.0.0.1"}),
            app_line(session_id="s"),
            app_line(user_id="bob", session_id="s", message="'ann'"),
            '{"user_id": "ann", "duration_ms": "fatal"}',
        ],
        ACCESS_FILE: [access_line(1800), access_line(1801)],
        "notes.txt": ["'ann'", "\"ann'", '"anna"', "ann", "x 'o'neil' y", "'o'neil"],
    }
    users_df = spark.createDataFrame(
        [("ann",), ("ann",), ("o'neil",), (None,)], "user_id string"
    )
    source_dfs = (
        make_listing_df(spark, lines_by_file),
        make_lines_df(spark, lines_by_file),
    )
    job = ErasureJob(spark, destination)
    with stopped_at("processed/app"):
        job.run(*source_dfs, users_df, START)
    assert collect_rows(job.run(*source_dfs, users_df, START)) == [
        (ACCESS_FILE, 0, 0, 1, 0, 1, 1, 0, 0.1),
        (APP_FILE, 1, 1, 0, 1, 1, 1, 0, 0.0),
        ("notes.txt", 0, 0, 0, 2, 4, None, None, None),
    ]
    remaining_rows = collect_rows(read_lines(spark, job.store), "source_file", "pos")
    assert remaining_rows == [
        (ACCESS_FILE, 2),
        (APP_FILE, 3),
        *(("notes.txt", pos) for pos in (2, 3, 4, 6)),
    ]
    assert [
        json.loads(text)["source_file"]
        for text in read_published_documents(destination)
    ] == [ACCESS_FILE, APP_FILE]
    with pytest.raises(ValueError, match="other users"):
        job.run(*source_dfs, users_df.limit(1), START)
