"""End-to-end CLI tests, using a folder of synthetic logs."""

import json

from logkiln.cli import main
from logkiln.streaming.windows import StatusWindows
from tests import crowded_store
from tests.support import (
    ACCESS_FILE,
    APP_FILE,
    access_line,
    read_published_documents,
    collect_rows,
    write_files,
)

FILES = {
    ACCESS_FILE: "\n".join(access_line(url=url) for url in ("/a", "/b", "/b")).encode(),
    APP_FILE: b"42",
    "logs/empty-app.log": b"",
}


def test_summarise_reports_outcomes_and_skips_unchanged_files(
    spark, tmp_path, destination, capsys
):
    args = ["summarise", write_files(tmp_path / "in", FILES), destination]
    assert main([*args, "--strict"]) == 1
    for expected in ("failed: 1\nprocessed: 2\n", ""):
        assert main([*args, "--changed-only"]) == 0
        assert capsys.readouterr().out == expected


def test_watch_processes_only_new_files(spark, tmp_path):
    destination = str(tmp_path / "out")
    for files in (FILES, {"logs/new folder/app.log": b" {}"}):
        assert main(["watch", write_files(tmp_path / "in", files), destination]) == 0
    summarised_files = [
        json.loads(text)["source_file"]
        for text in read_published_documents(destination)
    ]
    assert summarised_files == [
        ACCESS_FILE,
        "logs/empty-app.log",
        "logs/new folder/app.log",
    ]


def test_runs_parameterized_query_on_imported_folder(spark, tmp_path):
    store = str(tmp_path / "store")
    output_dir = tmp_path / "top"
    assert main(["import", write_files(tmp_path / "in", FILES), store]) == 0
    assert (
        main(
            [
                "run",
                "top_urls_daily",
                store,
                "k=1",
                "--output",
                str(output_dir),
                "--format",
                "json",
            ]
        )
        == 0
    )
    rows = [
        json.loads(line)
        for file in output_dir.glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert [(row["day"], row["url"], row["hits"]) for row in rows] == [
        ("2025-03-03", "/b", 2)
    ]


def test_streams_one_file_per_batch_and_compacts_output(spark, tmp_path, capsys):
    for pos in range(2):
        crowded_store.write(
            tmp_path,
            {"log_lines": [(ACCESS_FILE, pos, access_line(pos))]},
            f"part-{pos}",
        )
    assert (
        main(
            [
                "stream",
                "status_windows",
                str(tmp_path),
                str(tmp_path / "out"),
                "--files-per-batch",
                "1",
            ]
        )
        == 0
    )
    assert main(["compact", "status_windows", str(tmp_path / "out")]) == 0
    assert capsys.readouterr().out.count("/batch=") == 2
    windows = StatusWindows(spark, f"{tmp_path}/out").windows
    assert (
        windows.last_batch(),
        collect_rows(windows.read(), "status_class", "requests"),
    ) == (1, [("2xx", 2)])


def test_reports_missing_folder_without_traceback(spark, tmp_path, capsys):
    assert main(["summarise", str(tmp_path / "nowhere"), str(tmp_path / "out")]) == 2
    assert "nowhere" in capsys.readouterr().err


def test_lists_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert "access_summary" in descriptions and "None" not in descriptions.values()
