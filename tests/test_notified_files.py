"""Tests for summarising files named in notifications without listing the store. Logs and messages are synthetic."""

import json
import os
from pathlib import Path
from unittest import mock
from urllib.parse import unquote

import pytest
from pyarrow import fs
from pyspark.errors import StreamingQueryException

from logkiln.cli import main
from logkiln.plans.summarise import process_notifications
from logkiln.sources.files import FileReader
from logkiln.sources.folder import LogFolder
from logkiln.sources.store import stream_table
from logkiln.streaming.arrivals import NotifiedFilesStream
from tests import crowded_store
from tests.support import (
    ACCESS_FILE,
    APP_FILE,
    START,
    access_line,
    read_published_documents,
    make_notification,
    collect_rows,
    stopped_at,
    table,
    write_files,
)

FILES = {
    ACCESS_FILE: access_line(status=500).encode(),
    APP_FILE: b"{}\n{}",
    "logs/_old/app 10:00+é.log": b"{}",
    "logs/empty-app.log": b"",
    "logs/bad-app.log": b"42",
    "logs/system.log": b"x",
    "logs/folder.log/notes.txt": b"x",
    "outside-app.log": b"{}",
}


@pytest.fixture
def root(tmp_path):
    write_files(tmp_path / "in", FILES)
    (tmp_path / "in/logs/broken-app.log").symlink_to(tmp_path / "away.log")
    return tmp_path / "in"


@pytest.fixture
def without_listing():
    with mock.patch.object(
        LogFolder, "listing", side_effect=AssertionError("the folder was listed")
    ):
        yield


def send_messages(root, part_name, *messages):
    """Write one part file to the queue directory next to the logs. Each message is a (message_id, *keys) tuple."""
    rows = [
        (message_id, START, make_notification(*keys)) for message_id, *keys in messages
    ]
    crowded_store.write(
        root.parent / "queue", {"upload_notifications": rows}, part_name
    )


def catch_up(spark, root, destination, **options):
    job = NotifiedFilesStream(spark, destination, str(root), clock=START, **options)
    report_df = job.catch_up(stream_table(spark, root.parent / "queue", job.source))
    return collect_rows(
        report_df, "message_id", "record_no", "outcome", "reason", "total"
    )


def read_totals(destination):
    documents = map(json.loads, read_published_documents(destination))
    return sorted(
        (document["message_id"], document["record_no"], next(iter(document.values())))
        for document in documents
    )


def test_key_lookup_matches_folder_listing(spark, root):
    os.mkfifo(root / "logs/pipe.log")
    non_file_keys = [
        None,
        "logs/gone.log",
        "logs/folder.log",
        "logs/pipe.log",
        f"{APP_FILE}/a.log",
        f"logs/{'x' * 999}.log",
    ]
    malformed_keys = [
        "logs/../outside-app.log",
        "logs/./app.log",
        "logs//app.log",
        "logs/_old/../app.log",
        "logs/\0.log",
    ]
    keys = [*FILES, *FILES, "logs/broken-app.log", *non_file_keys, *malformed_keys]
    keys_df = spark.createDataFrame([(key,) for key in keys], "source_file string")
    folder = LogFolder(spark, root)
    mapped_folder = LogFolder(spark, root, name_to_key=lambda name: name)
    listed_rows = collect_rows(folder.listing().filter("source_file like '%.log'"))
    assert (
        collect_rows(folder.find(keys_df))
        == collect_rows(mapped_folder.find(keys_df))
        == listed_rows
        and len(listed_rows) == 7
    )
    assert collect_rows(folder.find(keys_df.limit(0))) == []
    with pytest.raises(FileNotFoundError):
        LogFolder(spark, root / "not mounted").find(keys_df)


def test_object_store_lookup_matches_listing(root):
    reader = FileReader(
        fs.SubTreeFileSystem(str(root.parent), fs.LocalFileSystem()), root.name
    )
    entries_by_name = {
        entry["name"]: entry for entry in reader.below([{"name": "logs/"}], seconds=60)
    }
    names = [APP_FILE, "logs/gone.log", "logs/folder.log", "logs/empty-app.log"]
    assert list(reader.looked_up({"name": name} for name in names)) == [
        entries_by_name[names[0]],
        entries_by_name[names[-1]],
    ]


def test_scan_of_large_flat_folder_includes_only_requested_files(spark, tmp_path):
    keys = [
        f"logs/app [{i}].log" if i % 100 == 0 else f"logs/app-{i}.log"
        for i in range(1500)
    ]
    folder = LogFolder(spark, write_files(tmp_path, dict.fromkeys(keys, b"{}")))
    files_df = folder.find(
        spark.createDataFrame([(key,) for key in keys[::3]], "source_file string")
    )
    (tmp_path / keys[3]).rename(tmp_path / "logs/app-3.rotated")
    lines_df = folder.lines(files_df, by_name=True)
    scanned_keys = [
        unquote(path[path.index("/logs/") + 1 :])
        for path in lines_df.inputFiles()
        if "/logs/" in path
    ]
    assert sorted(scanned_keys) == sorted(set(keys[::3]) - {keys[3]})
    assert dict(collect_rows(lines_df, "source_file", "line")) == dict.fromkeys(
        keys[::3], "{}"
    ) | {keys[3]: None}


def test_streaming_and_batch_results_match_without_listing_folder(
    spark, root, destination, without_listing
):
    first_batch = [
        (1, ACCESS_FILE, "logs/system.log", "logs/bad-app.log", APP_FILE),
        (2, "logs/../outside-app.log"),
    ]
    second_batch = [
        (3, "logs/_old/app+10%3A00%2B%C3%A9.log", "logs/empty-app.log", "x.txt"),
        (4, "logs/broken-app.log"),
    ]
    expected = [
        (1, 1, "processed", None, 1),
        (1, 2, "skipped", None, None),
        (1, 3, "failed", "not_an_object", None),
        (1, 4, "abandoned", None, None),
        (2, 1, "failed", "missing_file", None),
        (3, 1, "processed", None, 1),
        (3, 2, "processed", None, 0),
        (3, 3, "ignored", None, None),
        (4, 1, "failed", "unreadable", None),
    ]
    send_messages(root, "first", *first_batch)
    options = [f"folder={root}", f"clock={START.isoformat()}"]
    assert (
        main(
            [
                "stream",
                "notified_files",
                str(root.parent / "queue"),
                destination,
                *options,
            ]
        )
        == 0
    )
    send_messages(root, "second", *second_batch, *second_batch, *first_batch)
    assert catch_up(spark, root, destination) == expected
    assert read_totals(destination) == [(1, 1, 1), (3, 1, 1), (3, 2, 0)]
    assert not list(Path(destination).glob("notified_files/pending/*results-*"))

    job = NotifiedFilesStream(spark, destination)
    assert len(job.compact()) == 2
    messages_df = table(
        spark,
        "upload_notifications",
        [
            (message_id, START, make_notification(*keys))
            for message_id, *keys in first_batch + second_batch
        ],
    )
    batch_run = process_notifications(
        messages_df, None, LogFolder(spark, root), f"{destination}/batch", START
    )
    assert collect_rows(batch_run.report.read()) == collect_rows(job.read())
    assert collect_rows(batch_run.documents.read(), "document") == collect_rows(
        job.documents.read(), "document"
    )


def test_report_matches_documents_when_file_grows_before_restart(
    spark, root, destination
):
    send_messages(root, "first", (1, APP_FILE))
    with stopped_at("notified_files/report"):
        catch_up(spark, root, destination)
    write_files(root, {APP_FILE: b"{}\n{}\n{}"})
    send_messages(root, "second", (1, APP_FILE), (2, APP_FILE))
    assert catch_up(spark, root, destination) == [
        (1, 1, "processed", None, 2),
        (2, 1, "processed", None, 3),
    ]
    assert read_totals(destination) == [(1, 1, 2), (2, 1, 3)]


def test_stream_recovers_from_outage_without_losing_summaries(spark, root, destination):
    send_messages(
        root,
        "first",
        (1, APP_FILE),
        (2, "logs/broken-app.log"),
        (3, "logs/bad-app.log"),
    )
    with pytest.raises(
        StreamingQueryException, match="cannot read logs/broken-app.log"
    ):
        catch_up(spark, root, destination, stop_if_unreadable=True)
    assert read_totals(destination) == []
    (root.parent / "away.log").write_bytes(b"{}")
    outcomes = [
        row[2] for row in catch_up(spark, root, destination, stop_if_unreadable=True)
    ]
    assert (outcomes, read_totals(destination)) == (
        ["processed", "processed", "failed"],
        [(1, 1, 2), (2, 1, 1)],
    )


def test_stream_requires_folder_or_store(spark, root, destination):
    send_messages(root, "first")
    with pytest.raises(ValueError, match="either folder or store"):
        NotifiedFilesStream(spark, destination).start(
            stream_table(spark, root.parent / "queue", NotifiedFilesStream.source)
        )
