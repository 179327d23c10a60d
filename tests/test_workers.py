"""Tests for the Python worker utilities."""

import zipfile
from pathlib import Path

import pyarrow as pa
import pytest

from logkiln import workers
from logkiln.scratch import get_application_folder, temporary_tables


def make_record_batches(*key_lists):
    return [pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in key_lists]


def test_distributed_package_survives_temporary_table_cleanup(spark, monkeypatch):
    monkeypatch.setattr(workers, "_supplied_applications", set())
    folder = Path(get_application_folder(spark).absolute_path())
    existing_archives = set(folder.glob("*.zip"))
    for _ in range(2):
        with temporary_tables():
            workers.distribute_package(spark)
    [archive] = set(folder.glob("*.zip")) - existing_archives
    assert "logkiln/workers.py" in zipfile.ZipFile(archive).namelist()


def test_rebatch_by_size_ignores_input_batch_boundaries():
    batches = workers.rebatch_by_size(
        make_record_batches([1], [], [2, 3, 4, 5, 6, 7], [8]), 3
    )
    assert [batch["key"].to_pylist() for batch in batches] == [
        [1, 2, 3],
        [4, 5, 6],
        [7, 8],
    ]


@pytest.mark.parametrize(
    ("parts", "expected"),
    [
        ([[1, 2], [2], [], [2, 3], [4]], [[1], [2, 2, 2], [3], [4]]),
        ([[1], [1]], [[1, 1]]),
        ([[]], []),
    ],
)
def test_rebatch_by_key_does_not_split_groups(parts, expected):
    assert [
        batch["key"].to_pylist()
        for batch in workers.rebatch_by_key(make_record_batches(*parts), "key")
    ] == expected
