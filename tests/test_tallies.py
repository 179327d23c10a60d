"""Tests for map-side pre-aggregation of log lines. All lines are synthetic, and many are deliberately malformed."""

import random
from unittest import mock

import pyarrow as pa
import pytest

from logkiln.operators import records, tallies
from logkiln.operators.outcomes import arrival_outcomes, file_outcomes
from logkiln.operators.summaries import summaries
from logkiln.plans import summarise
from logkiln.plans.watch import FolderWatcher
from logkiln.sources.folder import LogFolder
from tests.support import (
    ACCESS_FILE,
    APP_FILE,
    START,
    access_line,
    app_line,
    collect_rows,
    write_files,
)

LATENCIES = [
    "0",
    "0.0005",
    "007.50",
    "1.",
    ".5",
    "1.2.3",
    ".",
    "0.0000005",
    "999999.999999",
    "1000000",
    "9" * 30,
]
JSON_KEYS = ["level", "action", "duration_ms", "error", "tags", r"\u006cevel"]
JSON_VALUES = [
    *LATENCIES,
    "-0",
    "-2.125",
    "1e3",
    "NaN",
    "true",
    "null",
    "[]",
    "[1,]",
    "[[1]]",
    '{"level": "inner"}',
    '""',
    '"ERROR"',
    r'"\u0045RROR"',
    r'"\ud800"',
    r'"\ud83d\ude00"',
    r'"\u0000\n\/"',
    r'"\x"',
    '"\t"',
    '"[é"',
    r'"\"level\": 1"',
]


@pytest.fixture(autouse=True)
def every_folder_is_large(monkeypatch):
    monkeypatch.setattr("logkiln.sources.folder.MAX_NAMED_FILES", 1)


def encode_lines(lines):
    return "".join(f"{line}\n" for line in lines).encode()


def make_edge_case_files():
    request = access_line(url="/a", status=503, rt="0.125")
    event = app_line(duration_ms=2.5, metadata={"ip": "10.0.0.1"}, tags=[1, "a"])
    variants_by_line = {
        request: [
            *(access_line(rt=latency) for latency in LATENCIES),
            *(
                access_line(url=f"/a{char}b")
                for char in "é\x00\x0b\x1c\x85\xa0\u180e\u200b\u2028\u3000"
            ),
            access_line(method="G\u00c9T"),
        ],
        event: [
            *(f'{{"{key}": {value}}}' for key in JSON_KEYS for value in JSON_VALUES),
            *(f'{event[:-1]}, "{key}": "z"}}' for key in JSON_KEYS),
            app_line(level="ERROR", error={"type": "Timeout"}),
            "{}",
        ],
    }
    rng, files = random.Random(1), {}
    for log_type, (line, variants) in zip(("access", "app"), variants_by_line.items()):
        variants += [
            "",
            f" {line}",
            f"\ufeff{line}",
            f"{line}\r",
            f"{line} x",
            line * 2,
        ]
        for pos in range(len(line)):
            variants += [
                line[:pos] + line[pos + 1 :],
                line[:pos] + rng.choice(' ",:{}[]\\0.-é\r') + line[pos:],
            ]
        files |= {
            f"logs/{log_type}-{index}.log": encode_lines([variant, line, variant])
            for index, variant in enumerate(variants)
        }
        files[f"logs/{log_type}-long.log"] = encode_lines(rng.choices(variants, k=500))
        files[f"logs/{log_type}-bytes.log"] = (
            encode_lines([line]) + b"\xff\n" + encode_lines([line]) + b"\xed\xa0\x80"
        )
    files["logs/access-busy.log"] = encode_lines(
        access_line(url=f"/{rng.randrange(40)}") for _ in range(900)
    )
    return files | {
        "logs/app-empty.log": b"",
        "logs/other.log": encode_lines([event]),
        "logs/other-bytes.log": b"\xff",
    }


@pytest.mark.parametrize(
    ("outcomes", "trim"), [(file_outcomes, False), (arrival_outcomes, True)]
)
def test_preaggregated_summaries_match_raw_line_summaries(
    spark, tmp_path, outcomes, trim
):
    files = make_edge_case_files() | {"logs/app-gone.log": b"{}"}
    folder = LogFolder(spark, write_files(tmp_path, files), split_bytes=5000)
    listing_df = folder.listing()
    (tmp_path / "logs/app-gone.log").unlink()
    baseline_df, preaggregated_df = (
        outcomes(listing_df, folder.lines(listing_df, trim, tallied=preaggregate))
        for preaggregate in (False, True)
    )
    assert collect_rows(preaggregated_df) == collect_rows(baseline_df)


@pytest.mark.parametrize("job", ["run", "watch"])
def test_spark_parses_only_error_and_irregular_lines_in_large_folder(
    spark, tmp_path, destination, job
):
    error_line = app_line(level="ERROR", duration_ms=7, error={"type": "Timeout"})
    files = {
        ACCESS_FILE: encode_lines(
            [
                *(access_line(n, f"/{n}", 200 + n % 2 * 300) for n in range(300)),
                "cut off",
            ]
        ),
        APP_FILE: encode_lines(
            [*(app_line(n, duration_ms=7) for n in range(300)), error_line]
        ),
    }
    folder = LogFolder(spark, write_files(tmp_path / "store", files))
    parsed_lines = []
    original_classify = records.classify

    def classify_spy(lines_df, *args):
        parsed_lines.extend(collect_rows(lines_df, "line"))
        return original_classify(lines_df, *args)

    with mock.patch.object(records, "classify", classify_spy):
        if job == "run":
            result = summarise.process_logs(spark, folder, destination, START)
        else:
            (result := FolderWatcher(folder, destination)).look(START)
    metrics = collect_rows(
        result.report.read(), "source_file", "total", "errors", "mean"
    )
    assert metrics == [(ACCESS_FILE, 300, 150, 0.1), (APP_FILE, 301, 1, 7.0)]
    assert parsed_lines == [("cut off",), (error_line,)]


def test_unsplit_file_keeps_top_urls_and_candidates_from_irregular_lines(
    spark, tmp_path
):
    lines = [
        *(access_line(url=f"/{n}") for n in range(20)),
        access_line(url="/17", rt=".5"),
    ]
    preaggregated_df = LogFolder(
        spark, write_files(tmp_path, {ACCESS_FILE: encode_lines(lines), APP_FILE: b""})
    ).lines(tallied=True)
    assert preaggregated_df.filter("facet = 'top_urls'").count() == 6
    assert collect_rows(summaries(preaggregated_df), "top_urls") == [
        ([("/17", 2), ("/0", 1), ("/1", 1), ("/2", 1), ("/3", 1)],)
    ]
    with pytest.raises(ValueError, match="busiest URLs"):
        summaries(preaggregated_df, top_urls=6)


def test_many_short_events_preaggregate_to_two_rows():
    count = 150_000
    lines = pa.table(
        {"passage": [0] * count, "pos": range(count), "line": ["{}"] * count}
    )
    aggregates = tallies.tallied(
        pa.table({"log_type": ["app"], "is_whole": [True]}), lines, 5
    )
    assert aggregates.select(["name", "hits"]).to_pydict() == {
        "name": ["UNKNOWN", "unknown"],
        "hits": [count, count],
    }
