"""Helpers for building small test inputs and comparing results. All log lines built here are synthetic."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from logkiln.paths import ManagedFolder
from logkiln.queries import with_common_tables
from logkiln.sources.store import SCHEMAS

# Midnight on a Monday. Test log timestamps are given as offsets in seconds from this time.
START = datetime(2025, 3, 3, tzinfo=timezone.utc)

ACCESS_FILE = "logs/access.log"
APP_FILE = "logs/app.log"


def get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample store {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def access_line(
    second: int | str = 0,
    url: str = "/",
    status: int | str = 200,
    rt: float | str = 0.1,
    ip: str = "10.0.0.1",
    method: str = "GET",
    size: int | str = 100,
    referer: str = "-",
    agent: str = "test/1.0",
) -> str:
    """Build an access log line. ``second`` is either an offset from ``START`` or a raw timestamp string."""
    timestamp = (
        second
        if isinstance(second, str)
        else at(second).strftime("%d/%b/%Y:%H:%M:%S +0000")
    )
    return f'{ip} - - [{timestamp}] "{method} {url} HTTP/1.1" {status} {size} "{referer}" "{agent}" rt={rt}'


def app_line(
    second: float = 0, action: str = "view", level: str = "INFO", **members
) -> str:
    local_time = (at(second) + timedelta(hours=9)).replace(tzinfo=None).isoformat()
    return json.dumps(
        {"timestamp": local_time, "level": level, "action": action, **members}
    )


def make_notification(*keys) -> str:
    """Build an S3 event notification body for the given object keys, which must already be URL-encoded."""
    return json.dumps(
        {
            "Records": [
                {"s3": {"bucket": {"name": "raw"}, "object": {"key": key}}}
                for key in keys
            ]
        }
    )


def write_files(root: Path, files: Mapping[str, bytes]) -> str:
    for key, content in files.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(content)
    return str(root)


def read_published_documents(destination: str) -> list[str]:
    """Read all published summaries under ``destination`` without using logkiln, access log summaries first."""
    markers = sorted(Path(destination).glob("processed/*/*/batch=*/_*.done"))
    files = [
        file
        for marker in markers
        for file in sorted(marker.with_name(marker.stem[1:]).glob("*.json"))
    ]
    return [line.decode() for file in files for line in file.read_bytes().splitlines()]


@contextmanager
def stopped_at(path_part: str, published: bool = False) -> Iterator[None]:
    """Inject a failure just before a matching folder is published, or just after if ``published`` is true."""
    original_mark_complete = ManagedFolder.mark_complete

    def failing_mark_complete(folder: ManagedFolder) -> None:
        if published or path_part not in folder.path:
            original_mark_complete(folder)
        if path_part in folder.path:
            raise RuntimeError("stopped by the test")

    with mock.patch.object(
        ManagedFolder, "mark_complete", failing_mark_complete
    ), pytest.raises(Exception, match="by the test"):
        yield


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), SCHEMAS[name])


def make_lines_df(spark: SparkSession, files: Mapping[str, Iterable[str]]) -> DataFrame:
    """Build a ``log_lines`` DataFrame in which ``pos`` is the 1-based line number."""
    rows = (
        (key, pos, line)
        for key, lines in files.items()
        for pos, line in enumerate(lines, start=1)
    )
    return table(spark, "log_lines", rows)


def make_listing_df(spark: SparkSession, keys: Iterable[str]) -> DataFrame:
    return table(spark, "log_files", ((key, 1, START) for key in keys))


def _to_sorted_tuples(arrow_table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is not None, value)
            for value in row
            if not isinstance(value, (float, list, dict))
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    float_mask = [pa.types.is_floating(field.type) for field in arrow_table.schema]
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(
        rows,
        key=lambda row: sort_key(
            [-math.inf if f and v is None else v for v, f in zip(row, float_mask)]
        ),
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and floating-point rounding."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected)
    ):
        for left, right in zip(actual_row, expected_row):
            is_close = (
                isinstance(left, float)
                and isinstance(right, float)
                and math.isclose(left, right, abs_tol=1e-9)
            )
            assert is_close or left == right, f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"


def connect_duckdb(store_path: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the store."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(store_path, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def run_reference_sql(store_path: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the store's parsed logs and return the sorted rows."""
    return sorted(connect_duckdb(store_path).sql(with_common_tables(sql)).fetchall())
