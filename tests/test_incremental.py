"""Tests for the state that the incremental job persists across runs, using synthetic logs."""

import json
from pathlib import Path

import pytest

from logkiln.plans import summarise
from logkiln.sources.folder import LogFolder
from tests.support import (
    APP_FILE,
    START,
    read_published_documents,
    make_lines_df,
    make_listing_df,
    collect_rows,
    stopped_at,
    table,
    write_files,
)


def run_incremental(spark, destination, *keys, **options):
    lines_df = make_lines_df(spark, dict.fromkeys(keys, ["{}"]))
    return summarise.process_changed_files(
        make_listing_df(spark, keys), lines_df, destination, START, **options
    ).report.read()


def read_summarised_files(destination):
    return sorted(
        json.loads(text)["source_file"]
        for text in read_published_documents(destination)
    )


def test_runs_without_changes_leave_no_new_files(spark, destination):
    first_report_df, empty_report_df = (
        run_incremental(spark, destination, APP_FILE) for _ in range(2)
    )
    assert (
        first_report_df.count(),
        empty_report_df.count(),
        empty_report_df.schema,
    ) == (1, 0, first_report_df.schema)
    paths_before = set(Path(destination).rglob("*"))
    assert run_incremental(spark, destination, APP_FILE).count() == 0
    assert set(Path(destination).rglob("*")) == paths_before and not list(
        Path(destination).glob("pending/*/*")
    )


def test_empty_pending_list_from_interrupted_run_does_not_block_later_files(
    spark, destination
):
    with stopped_at("pending/changes/due", published=True):
        run_incremental(spark, destination)
    assert [
        run_incremental(spark, destination, APP_FILE).count() for _ in range(2)
    ] == [0, 1]
    assert read_summarised_files(destination) == [APP_FILE]


def test_compacted_seen_files_replace_batches_and_preserve_all_versions(
    spark, tmp_path, destination
):
    folder = LogFolder(
        spark,
        write_files(tmp_path / "in", {APP_FILE: b"{}", "logs/app-new.log": b"{}"}),
    )

    def run_job(**options):
        report = summarise.process_changed_files(
            folder.listing(), folder, destination, START, **options
        ).report
        return collect_rows(report.read(), "source_file", "change")

    seen_df = table(spark, "seen_files", [(APP_FILE, None, None, START)])
    assert run_job(seen=seen_df) == [("logs/app-new.log", "new"), (APP_FILE, "changed")]
    seen_table = summarise.seen_files(spark, destination)
    rows_before = collect_rows(seen_table.read())
    assert len(summarise.compact(spark, destination)) == 2 and len(rows_before) == 3
    [input_file] = seen_table.read().inputFiles()
    assert (
        "/compacted/" in input_file and collect_rows(seen_table.read()) == rows_before
    )

    write_files(tmp_path / "in", {APP_FILE: b"{}\n{}"})
    assert run_job() == [(APP_FILE, "changed")]
    assert read_summarised_files(destination) == [
        "logs/app-new.log",
        APP_FILE,
        APP_FILE,
    ]


def test_raises_when_summaries_exist_without_seen_files_state(spark, destination):
    write_files(
        Path(destination),
        {"processed/app/changes/batch=000000000/_attempt-1.done": b""},
    )
    with pytest.raises(FileNotFoundError, match="no record of the earlier runs"):
        run_incremental(spark, destination, APP_FILE)
