"""Tests for reading folders of text files. The files are synthetic, and some deliberately contain invalid bytes."""

import os
import random
from itertools import accumulate
from unittest import mock

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import col, url_decode

from logkiln.operators.outcomes import arrival_outcomes, file_outcomes
from logkiln.operators.summaries import figures, summaries
from logkiln.paths import Location
from logkiln.session import settings
from logkiln.sources.files import FileReader
from logkiln.sources.folder import FOLDERS_PER_TASK, MAX_PATHS, LogFolder
from logkiln.sources.uploads import WHITESPACE
from tests.support import collect_rows, write_files

SPLIT_SIZES = [10**6, 700, 3]


def group_lines_by_file(lines_df):
    lines_by_file = {}
    for key, _, line in collect_rows(lines_df):
        lines_by_file.setdefault(key, []).append(line)
    return lines_by_file


@pytest.fixture(params=[MAX_PATHS, 1], ids=["named files", "whole folders"])
def either_way(request, monkeypatch):
    monkeypatch.setattr("logkiln.sources.folder.MAX_PATHS", request.param)


def test_keys_are_relative_undecoded_and_include_empty_and_hidden_files(
    spark, tmp_path, either_way
):
    log_keys = [
        "logs/a b+c%20%/記録-app.log",
        "logs/_app.log",
        "logs/_old/app.log",
        "logs/.app.log",
        "logs/app-10:00.log",
    ]
    log_keys += ["logs/day=1/app.log", "logs/_a=1/app.log", "logs/x._COPYING_/app.log"]
    log_keys += ["logs/e\u0301\n?#\\*\u3000 /app.log"]
    files = dict.fromkeys(log_keys, b"x") | {
        "logs/day=1/[empty].log": b"",
        "notes.txt": b"12345",
    }
    folder = LogFolder(spark, write_files(tmp_path / "access é {root}", files))
    listing_rows = collect_rows(
        folder.listing(prefix="").drop("problem").dropna(), "source_file", "size_bytes"
    )
    assert listing_rows == sorted((key, len(content)) for key, content in files.items())
    assert (
        collect_rows(folder.listing(), "source_file", "size_bytes") == listing_rows[:-1]
    )
    assert group_lines_by_file(folder.lines()) == dict.fromkeys(log_keys, ["x"])


def test_listing_is_complete_when_tree_spans_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("logkiln.sources.folder.LISTING_SECONDS", 0)
    files = {f"logs/{n % 300}/{n}/app.log": b"" for n in range(3 * FOLDERS_PER_TASK)}
    listing_df = LogFolder(spark, write_files(tmp_path, files)).listing()
    assert collect_rows(listing_df, "source_file") == [(key,) for key in sorted(files)]


@pytest.mark.parametrize("split_bytes", SPLIT_SIZES)
def test_lines_and_offsets_are_independent_of_split_size(spark, tmp_path, split_bytes):
    lines_by_file = {
        "logs/app-long.log": [f"line {n} " + "x" * (n % 40) for n in range(400)]
        + ["é" * 9000, "last"],
        "logs/app-marked.log": ["\N{BYTE ORDER MARK}first", "second"],
        "logs/app-returns.log": ["a\r", "", "", "b\rc", " ", ""],
    }
    files = {
        key: "".join(line + "\n" for line in lines).encode()
        for key, lines in lines_by_file.items()
    }
    files |= {"logs/app-unended.log": b"a\nb", "logs/app-bytes.log": b"{}\n42\n\xff\n"}
    lines_by_file |= {
        "logs/app-unended.log": ["a", "b"],
        "logs/app-bytes.log": ["{}", "42", None],
    }
    # Add a hidden copy of each file. Hidden files are read directly and must yield the same lines as Spark's reader.
    for mapping in (files, lines_by_file):
        mapping |= {key.replace("/", "/_"): content for key, content in mapping.items()}
    offsets = {
        key: accumulate((len(part) + 1 for part in data.split(b"\n")), initial=0)
        for key, data in files.items()
    }

    folder = LogFolder(spark, write_files(tmp_path, files), split_bytes)
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(max(split_bytes, 397))}
    ):
        assert group_lines_by_file(folder.lines()) == lines_by_file
    lines_df = folder.lines(byte_offsets=True).cache()
    assert collect_rows(lines_df) == sorted(
        (key, *offset_and_line)
        for key in files
        for offset_and_line in zip(offsets[key], lines_by_file[key])
    )
    for aggregate in (figures, summaries):
        failed_rows = collect_rows(
            aggregate(lines_df).filter("reason is not null"),
            "source_file",
            "reason",
            "fatal_pos",
        )
        assert failed_rows == [
            ("logs/_app-bytes.log", "invalid_utf8", 6),
            ("logs/app-bytes.log", "invalid_utf8", 6),
        ]
    lines_df.unpersist()


@pytest.mark.parametrize("split_bytes", SPLIT_SIZES)
def test_trim_strips_whitespace_only_at_file_boundaries(spark, tmp_path, split_bytes):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a", " ", "\n", "\n", "　", "\x1c"], k=n % 12))
        for n in range(100)
    ]
    texts.append("　\n" * 1500 + " a \n b " + "\n　" * 1500)
    files = {f"logs/app-{n}.log": text for n, text in enumerate(texts)}
    root = write_files(tmp_path, {key: text.encode() for key, text in files.items()})
    expected = {
        key: trimmed.split("\n")
        for key, text in files.items()
        if (trimmed := text.strip(WHITESPACE))
    }
    assert (
        group_lines_by_file(LogFolder(spark, root, split_bytes).lines(trim=True))
        == expected
    )


def test_large_selection_does_not_open_unselected_files(spark, tmp_path):
    files = {f"logs/app-{n}.log": b"a" for n in range(10_500)}
    folder = LogFolder(
        spark, write_files(tmp_path, files | {"logs/app-other.log": b"b"})
    )
    listing_df = folder.listing()
    lines_df = folder.lines(listing_df.filter("source_file != 'logs/app-other.log'"))
    (tmp_path / "logs/app-other.log").unlink()
    assert collect_rows(lines_df.groupBy("line").count()) == [("a", len(files))]


@pytest.mark.parametrize(
    ("max_paths", "known_to_spark"), [(13, 13), (12, 17), (4, 21), (1, 101)]
)
def test_spark_lists_only_selected_files_or_nearest_parent_folders(
    spark, tmp_path, max_paths, known_to_spark
):
    names = [
        f"logs/day-{day}/web-{host}/app-{n}.log"
        for day in range(5)
        for host in range(5)
        for n in range(4)
    ]
    folder = LogFolder(
        spark,
        write_files(
            tmp_path, {name: name.encode() for name in [*names, "logs/edge-app.log"]}
        ),
    )
    selected_df = folder.listing().filter(
        col("name").rlike("day-4/web-[0-3]/app-[0-2]|edge")
    )
    with mock.patch("logkiln.sources.folder.MAX_PATHS", max_paths):
        lines_df = folder.lines(selected_df)
    assert len(lines_df.inputFiles()) == known_to_spark
    assert group_lines_by_file(lines_df) == {
        name: [name] for (name,) in collect_rows(selected_df, "name")
    }


@pytest.mark.parametrize("by_name", [False, True])
def test_large_listing_is_not_collected_to_driver(
    spark, tmp_path, monkeypatch, capsys, by_name
):
    monkeypatch.setattr("logkiln.sources.folder.MAX_NAMED_FILES", 5)
    deleted_key, appended_key, *unchanged_keys = keys = [
        f"logs/day-{n % 2}/app-{n}.log" for n in range(6)
    ]
    folder = LogFolder(spark, write_files(tmp_path, dict.fromkeys(keys, b"a\nb")))
    listing_df = folder.listing()
    (tmp_path / deleted_key).unlink()
    (tmp_path / appended_key).write_bytes(b"a\nbc\n")
    lines_df = folder.lines(listing_df, trim=True, by_name=by_name)
    assert group_lines_by_file(lines_df) == dict.fromkeys(
        unchanged_keys, ["a", "b"]
    ) | {deleted_key: [None], appended_key: ["a", "bc"]}
    assert not [path for path in lines_df.inputFiles() if path.endswith(".log")]
    for compute_outcomes in (file_outcomes, arrival_outcomes):
        compute_outcomes(listing_df, lines_df).explain()
        assert "BroadcastExchange" not in capsys.readouterr().out


@pytest.mark.parametrize(("batch_bytes", "batches"), [(1 << 20, 1), (1, 4001)])
def test_combines_lines_from_many_files_into_bounded_batches(
    tmp_path, monkeypatch, batch_bytes, batches
):
    monkeypatch.setattr("logkiln.sources.files.BATCH_BYTES", batch_bytes)
    keys = [f"logs/app-{n}.log" for n in range(1000)]
    reader = FileReader(
        fs.LocalFileSystem(),
        write_files(tmp_path, dict.fromkeys(keys, b"ab\r\n\n\xff\nc")),
    )
    splits = [
        {"source_file": key, "name": key, "first": 0, "start": 0, "end": 8, "last": 8}
        for key in ["gone", *keys]
    ]
    record_batches = list(reader.lines([pa.RecordBatch.from_pylist(splits)]))
    expected = [
        (key, *line)
        for key in keys
        for line in [(0, b"ab\r"), (4, b""), (5, b"\xff"), (7, b"c")]
    ]
    assert [
        tuple(row.values()) for batch in record_batches for row in batch.to_pylist()
    ] == [("gone", -1, None), *expected]
    assert len(record_batches) == batches


def test_unreadable_file_does_not_fail_other_files(spark, tmp_path, either_way):
    folder = LogFolder(
        spark,
        write_files(tmp_path, {"logs/app-here.log": b"{}", "logs/app-gone.log": b"{}"}),
    )
    listing_df = folder.listing()
    (tmp_path / "logs/app-gone.log").unlink()
    summary_rows = collect_rows(
        summaries(folder.lines(listing_df)), "source_file", "reason", "total"
    )
    assert summary_rows == [
        ("logs/app-gone.log", "unreadable", 0),
        ("logs/app-here.log", None, 1),
    ]


def test_regular_files_use_native_scan_without_python_or_shuffle(
    spark, tmp_path, capsys
):
    files = {
        "logs/é app+%.log": b"{}\r\n",
        "logs/app-empty.log": b"",
        "logs/day=1/access.log": b"a\n\xff",
    }
    for trim in (False, True):
        lines_df = LogFolder(spark, write_files(tmp_path, files)).lines(trim=trim)
        lines_df.explain()
        plan = capsys.readouterr().out
        assert "FileScan text" in plan and not any(
            node in plan for node in ("Arrow", "Python", "Exchange")
        )
        assert lines_df.count() == 3


def test_files_deleted_or_corrupted_during_scan_do_not_fail_other_files(
    spark, tmp_path, either_way
):
    # Hadoop writes a checksum sidecar file, and rejects the data file once another program has modified it.
    Location(spark, tmp_path / "logs/app-changed.log").write_bytes(b"[]")
    keys = ["logs/app-changed.log", "logs/app-gone.log", "logs/app-here.log"]
    folder = LogFolder(spark, write_files(tmp_path, dict.fromkeys(keys, b"{}")))

    def delete_file_and_summarise(lines_df):
        (tmp_path / "logs/app-gone.log").unlink(missing_ok=True)
        return collect_rows(summaries(lines_df), "source_file", "reason", "total")

    assert folder.run(folder.listing(), delete_file_and_summarise) == [
        (keys[0], None, 1),
        (keys[1], "unreadable", 0),
        (keys[2], None, 1),
    ]


def test_falls_back_to_direct_read_when_spark_cannot_list_folder(spark, tmp_path):
    folder = LogFolder(spark, write_files(tmp_path, {"logs/app.log": b"a\nb"}))
    with mock.patch.object(
        DataFrameReader, "text", side_effect=PySparkException("permission denied")
    ):
        assert group_lines_by_file(folder.lines()) == {"logs/app.log": ["a", "b"]}


def test_listing_flags_inaccessible_entries_as_unreadable(spark, tmp_path):
    write_files(tmp_path, {"logs/app.log": b"{}", "logs/locked/app.log": b"{}"})
    os.symlink("nowhere", tmp_path / "logs/dangling.log")
    os.mkfifo(tmp_path / "logs/pipe.log")
    original_scandir = os.scandir

    def fake_scandir(path):
        if b"locked" in path:
            raise PermissionError(path)
        return original_scandir(path)

    with mock.patch("os.scandir", fake_scandir):
        entries = list(
            FileReader.at(Location(spark, tmp_path)).below([{"name": "logs/"}], 60)
        )
    problems = {entry["name"]: entry.get("problem") for entry in entries}
    assert problems == {
        "logs/app.log": None,
        "logs/dangling.log": "unreadable",
        "logs/locked/*.log": "unreadable",
    }


def test_follows_folder_symlinks_unless_cyclic(spark, tmp_path):
    write_files(tmp_path, {"logs/a/app.log": b"a", "mounted/app.log": b"b"})
    for link, target in {
        "logs/a/here": ".",
        "logs/a/up": "..",
        "logs/b": "../mounted",
        "mounted/c": "../logs",
    }.items():
        os.symlink(target, tmp_path / link)
    folder = LogFolder(spark, tmp_path)
    listing_df = folder.listing()
    cyclic_links = collect_rows(listing_df.filter("problem is not null"), "source_file")
    assert cyclic_links == [
        ("logs/a/here/*.log",),
        ("logs/a/up/*.log",),
        ("logs/b/c/*.log",),
    ]
    assert group_lines_by_file(folder.lines()) == {
        "logs/a/app.log": ["a"],
        "logs/b/app.log": ["b"],
    }


def test_arrow_filesystem_listing_matches_local_listing(tmp_path):
    write_files(
        tmp_path,
        {
            "bucket/logs/_a/app.log": b"{}",
            "bucket/logs/b.log": b"",
            "bucket/other.log": b"",
        },
    )
    local_reader = FileReader(fs.LocalFileSystem(), f"{tmp_path}/bucket")
    arrow_reader = FileReader(
        fs.SubTreeFileSystem(str(tmp_path), local_reader.system), "bucket"
    )
    local_entries, arrow_entries = (
        {entry["name"]: entry for entry in reader.below([{"name": "logs/"}], 60)}
        for reader in (local_reader, arrow_reader)
    )
    assert len(arrow_entries) == 2 and arrow_entries == {
        name: entry | {"change_tag": 0} for name, entry in local_entries.items()
    }


def test_reads_log_whose_file_extension_differs_from_its_key(spark, tmp_path):
    root = write_files(tmp_path, {"logs/app%2Elog": b"a", "logs/app-2.log": b"b"})
    lines_df = LogFolder(spark, root, name_to_key=url_decode).lines()
    assert group_lines_by_file(lines_df) == {
        "logs/app.log": ["a"],
        "logs/app-2.log": ["b"],
    }
