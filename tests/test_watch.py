"""Tests for the folder watcher, using synthetic files, some of which deliberately contain invalid bytes."""

import json
import os
import shutil
from pathlib import Path

import pytest

from logkiln.plans.watch import FolderWatcher
from logkiln.sources.folder import LogFolder
from tests.support import (
    ACCESS_FILE,
    APP_FILE,
    START,
    access_line,
    read_published_documents,
    collect_rows,
    stopped_at,
    write_files,
)

REPORT_COLUMNS = ["delivery", "source_file", "change", "outcome", "reason", "total"]


@pytest.fixture
def look(spark, tmp_path, destination):
    """Return a function that writes files and polls the folder with a new watcher, simulating a process restart.

    The split size is small so that large files span many splits.
    """

    def write_and_poll(files):
        (tmp_path / "in").mkdir(exist_ok=True)
        watcher = FolderWatcher(
            LogFolder(spark, write_files(tmp_path / "in", files), split_bytes=500),
            destination,
        )
        watcher.look(START)
        return collect_rows(watcher.report.read(), *REPORT_COLUMNS)

    return write_and_poll


def read_summarised_files(destination):
    return sorted(
        (doc["delivery"], doc["source_file"])
        for doc in map(json.loads, read_published_documents(destination))
    )


def test_created_overwritten_and_truncated_files_are_summarised_exactly_once(
    look, destination
):
    assert look({}) == []
    large_content = "  " + "\n".join([access_line()] * 100)
    initial_files = {
        ACCESS_FILE: large_content.encode(),
        APP_FILE: b"{}",
        "logs/_app:1.log": b"",
        "logs/x.log": b"\xff",
        "x": b"",
    }
    expected = [
        (0, "logs/_app:1.log", "created", "processed", None, 0),
        (0, ACCESS_FILE, "created", "processed", None, 100),
        (0, APP_FILE, "created", "processed", None, 1),
        (0, "logs/x.log", "created", "failed", "invalid_utf8", None),
    ]
    assert look(initial_files) == expected

    paths_before = sorted(Path(destination).rglob("*"))
    assert look({}) == expected and sorted(Path(destination).rglob("*")) == paths_before

    expected += [
        (1, "logs/.app.log", "created", "failed", "not_an_object", None),
        (1, ACCESS_FILE, "overwritten", "processed", None, 0),
        (1, APP_FILE, "overwritten", "processed", None, 1),
        (1, "logs/x.log", "overwritten", "skipped", None, None),
    ]
    assert (
        look(
            {
                ACCESS_FILE: b"",
                APP_FILE: b"{}",
                "logs/.app.log": b"42",
                "logs/x.log": b"x",
            }
        )
        == expected
    )
    assert read_summarised_files(destination) == [
        row[:2] for row in expected if row[3] == "processed"
    ]


@pytest.mark.parametrize("step", ["processed/app", "watch/report"])
def test_interrupted_poll_is_completed_before_next_poll(look, destination, step):
    with stopped_at(step):
        look({ACCESS_FILE: b"", APP_FILE: b"{}"})
    expected = [(0, ACCESS_FILE), (0, APP_FILE), (1, "logs/later-app.log")]
    assert (
        [row[:2] for row in look({"logs/later-app.log": b"{}"})]
        == read_summarised_files(destination)
        == expected
    )


def test_overwrite_with_same_size_and_mtime_is_detected_after_compaction(
    spark, look, tmp_path, destination
):
    look({APP_FILE: b"{}\n{}"})
    look({ACCESS_FILE: b""})
    for folder in FolderWatcher(
        LogFolder(spark, tmp_path / "in"), destination
    ).compact():
        shutil.rmtree(folder)
    file = tmp_path / "in" / APP_FILE
    original_stat = file.stat()
    file.write_bytes(b"{   }")
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert [(row[0], row[1], row[-1]) for row in look({})] == [
        (0, APP_FILE, 2),
        (1, ACCESS_FILE, 0),
        (2, APP_FILE, 1),
    ]


def test_non_utf8_paths_are_reported_once_without_blocking_other_files(look):
    latin1_name = os.fsdecode(b"caf\xe9")
    files = dict.fromkeys(
        [
            APP_FILE,
            f"{latin1_name}.txt",
            f"logs/{latin1_name}-app.log",
            f"logs/{latin1_name}/app.log",
        ],
        b"{}",
    )
    expected = [
        (0, APP_FILE, "created", "processed", None, 1),
        (0, r"logs/caf\xe9-app.log", "created", "failed", "unreadable", None),
        (0, r"logs/caf\xe9/*.log", "created", "failed", "unreadable", None),
    ]
    assert look(files) == look({}) == expected
