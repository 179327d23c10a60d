"""Tests for folder jobs during partial storage outages or concurrent file changes, using synthetic logs."""

import json
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest

from logkiln.cli import main
from logkiln.plans.summarise import process_changed_files
from logkiln.plans.watch import FolderWatcher
from logkiln.sources.folder import LogFolder
from tests.support import (
    START,
    read_published_documents,
    collect_rows,
    stopped_at,
    write_files,
)

AWAY = "logs/away/app.log"
BAD = "logs/bad-app.log"
GOOD = "logs/good-app.log"


@pytest.fixture
def root(tmp_path):
    write_files(tmp_path / "in", {AWAY: b"{}\n{}", BAD: b"42", GOOD: b"{}"})
    return tmp_path / "in"


@contextmanager
def outage(root):
    """Make one folder unavailable right after it is listed. Its file's size, mtime and ctime are unchanged."""
    original_listing = LogFolder.listing

    def list_then_move_folder(folder):
        files_df = original_listing(folder)
        (root / "logs/away").rename(root / "away")
        return files_df

    with mock.patch.object(LogFolder, "listing", list_then_move_folder):
        yield
    (root / "away").rename(root / "logs/away")


def read_totals(destination):
    return sorted(
        (document["source_file"], document["total_events"])
        for document in map(json.loads, read_published_documents(destination))
    )


def test_incremental_run_retries_only_unreadable_files(
    spark, root, destination, capsys
):
    def run_cli(*options):
        assert main(["summarise", str(root), destination, *options]) == 0
        return capsys.readouterr().out

    retry_flags = ["--changed-only", "--retry-unreadable"]
    with outage(root):
        assert run_cli(*retry_flags) == "failed: 2\nprocessed: 1\n"
    assert [run_cli(*retry_flags), run_cli(*retry_flags)] == ["processed: 1\n", ""]
    assert read_totals(destination) == [(AWAY, 2), (GOOD, 1)]
    obsolete_paths_output = run_cli("--compact")
    assert [
        obsolete_paths_output.count(f"{folder}/batch=")
        for folder in ("/changes", "/seen_files", "")
    ] == [2, 3, 5]


def test_watcher_retries_only_when_enabled_and_stops_after_success(
    spark, root, destination
):
    def poll(retry_unreadable):
        watcher = FolderWatcher(LogFolder(spark, root), destination, retry_unreadable)
        watcher.look(START)
        return collect_rows(
            watcher.report.read(), "delivery", "source_file", "change", "reason"
        )

    expected = [
        (0, AWAY, "created", "unreadable"),
        (0, BAD, "created", "not_an_object"),
        (0, GOOD, "created", None),
    ]
    with outage(root):
        assert poll(False) == expected
    assert poll(False) == expected
    assert poll(True) == poll(True) == [*expected, (1, AWAY, "retried", None)]
    assert read_totals(destination) == [(AWAY, 2), (GOOD, 1)]


def watch_once(folder, destination):
    watcher = FolderWatcher(folder, destination, retry_unreadable=True)
    watcher.look(START)
    return watcher


def run_once(folder, destination):
    return process_changed_files(
        folder.listing(), folder, destination, START, retry_unreadable=True
    )


PRE_REPORT_FAILURE_CASES = [(watch_once, "watch/report"), (run_once, "reports/changes")]


@pytest.mark.parametrize(("job", "step"), PRE_REPORT_FAILURE_CASES)
def test_file_restored_before_restart_is_summarised(
    spark, root, destination, job, step
):
    folder = LogFolder(spark, root)
    with outage(root), stopped_at(step):
        job(folder, destination)
    for _ in range(2):
        job(folder, destination)
    assert read_totals(destination) == [(AWAY, 2), (GOOD, 1)]
    # Only the interrupted run's staged results remain.
    assert len(list(Path(destination).glob("pending/*/results-*"))) == 1


@pytest.mark.parametrize(("job", "step"), PRE_REPORT_FAILURE_CASES)
def test_report_matches_documents_when_file_grows_before_restart(
    spark, root, destination, job, step
):
    folder = LogFolder(spark, root)
    with stopped_at(step):
        job(folder, destination)
    write_files(root, {GOOD: b"{}\n{}\n{}"})
    resumed_run = job(folder, destination)
    reported_totals = collect_rows(
        resumed_run.report.read().filter("outcome = 'processed'"),
        "source_file",
        "total",
    )
    assert reported_totals == read_totals(destination)
    job(folder, destination)
    assert read_totals(destination) == [(AWAY, 2), (GOOD, 1), (GOOD, 3)]
