"""Tests for tables with atomic commits, append-only batch tables and scratch folders."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import rand

from logkiln.paths import Location
from logkiln.scratch import materialize, get_checkpoint_root, temporary_tables
from logkiln.sinks.batches import BatchTable
from logkiln.sinks.table import Table
from tests.support import collect_rows, stopped_at

ROWS = [("a", 1, "x"), ("b", 1, "x"), ("c", 2, "x"), ("d", None, "x")]


def make_df(spark, rows):
    return spark.createDataFrame(rows, "key string, part int, value string")


def keys(spark, *key_values):
    return spark.createDataFrame([(key,) for key in key_values], "key string")


@pytest.fixture
def filled(spark, destination):
    return Table(spark, destination, ["part"]).replace(make_df(spark, ROWS))


def test_merge_rewrites_only_partitions_with_deleted_rows(spark, filled):
    before_df = filled.read()
    filled.merge(add=make_df(spark, [("a", 3, "y")]), remove=keys(spark, "a", "c", "c"))
    assert collect_rows(filled.read()) == [
        ("a", 3, "y"),
        ("b", 1, "x"),
        ("d", None, "x"),
    ]
    assert len(set(before_df.inputFiles()) & set(filled.read().inputFiles())) == 1
    assert collect_rows(before_df) == ROWS


def test_deleting_all_rows_preserves_schema(spark, filled):
    filled.merge(remove=keys(spark, *"abcd"))
    assert (filled.read().columns, filled.read().count()) == (
        ["key", "part", "value"],
        0,
    )


def test_failed_merge_is_rolled_back(spark, filled):
    def failing_check(_):
        raise ValueError("rejected")

    entries_before = filled.root.names()
    with pytest.raises(ValueError, match="rejected"):
        filled.merge(
            add=make_df(spark, [("e", 1, "y")]),
            remove=keys(spark, "a"),
            check=failing_check,
        )
    assert collect_rows(filled.read()) == ROWS
    assert filled.root.names() == entries_before


def test_uncommitted_files_from_crashed_writer_are_ignored(spark, filled, destination):
    with stopped_at("version="):
        filled.merge(add=make_df(spark, [("half", 1, "done")]))
    reopened = Table(spark, destination)
    assert collect_rows(reopened.read()) == ROWS
    assert collect_rows(reopened.merge(add=make_df(spark, [("e", 1, "y")])).read()) == [
        *ROWS,
        ("e", 1, "y"),
    ]


def test_merge_is_idempotent_for_replayed_batch(spark, filled):
    for _ in range(2):
        filled.merge(add=make_df(spark, [("e", 1, "y")]), batch=0)
    assert collect_rows(filled.read()) == [*ROWS, ("e", 1, "y")]


def test_merge_raises_when_batch_ids_reset(spark, filled):
    filled.merge(add=make_df(spark, []), batch=5)
    with pytest.raises(ValueError, match="checkpoint"):
        filled.merge(add=make_df(spark, ROWS), batch=0)


def test_reopened_table_preserves_partitioning(spark, destination):
    Table(spark, destination, ["value"]).replace(
        make_df(spark, [("a", 1, "x y:%"), ("b", 1, "x y:%")])
    )
    reopened = Table(spark, destination)
    reopened.replace(reopened.read()).merge(remove=keys(spark, "a"))
    assert collect_rows(reopened.read()) == [("b", 1, "x y:%")]
    assert all("/value=" in path for path in reopened.read().inputFiles())


def test_merge_and_replace_do_not_delete_files(spark, filled, destination):
    paths_before = set(Path(destination).rglob("*"))
    Table(spark, destination).merge(remove=keys(spark, "c")).replace(make_df(spark, []))
    assert paths_before < set(Path(destination).rglob("*"))


def test_append_writes_one_folder_per_batch_despite_crashes_and_replays(
    spark, destination
):
    table = BatchTable(spark, destination, columns="key string")
    assert (table.last_batch(), collect_rows(table.read())) == (-1, [])
    table.append(keys(spark, "a"), 0)
    with stopped_at("batch=000000001"):
        table.append(keys(spark, "half done"), 1)
    assert (table.last_batch(), collect_rows(table.read())) == (0, [("a",)])
    for key in ("b", "replayed"):
        BatchTable(spark, destination).append(keys(spark, key), 1)
    assert (table.last_batch(), collect_rows(table.read())) == (1, [("a",), ("b",)])
    assert table.root.names() == ["batch=000000000", "batch=000000001"]
    for out_of_order_id in (0, 3):
        with pytest.raises(ValueError, match="checkpoint"):
            table.append(keys(spark, "c"), out_of_order_id)


def totals(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


@pytest.mark.parametrize("combine", [None, totals])
def test_compacted_batches_can_be_deleted_and_append_does_not_list_old_batches(
    spark, destination, combine
):
    table = BatchTable(spark, destination, combine)
    for batch_id in range(7):
        with mock.patch.object(
            Location, "names", autospec=True, side_effect=Location.names
        ) as names_spy:
            table.append(spark.sql(f"select 'k' as key, {2**batch_id}L as n"), batch_id)
        allowed_folders = {
            "compacted",
            *(
                f"batch={nearby_id:09d}"
                for nearby_id in range(batch_id - 1, batch_id + 2)
            ),
        }
        assert {
            Path(call.args[0].path).name for call in names_spy.call_args_list
        } <= allowed_folders
        if batch_id % 3 == 2:
            for folder in table.compact():
                shutil.rmtree(folder)
            assert table.compact() == []
    assert table.last_batch() == 6
    assert collect_rows(table.read(), "n") == (
        [(127,)] if combine else [(2**batch_id,) for batch_id in range(7)]
    )
    assert len(table.read().inputFiles()) == (2 if combine else 3)


def test_publishing_does_not_overwrite_existing_folder(spark, tmp_path):
    with Location(spark, tmp_path).publishing("taken") as first_staging_dir:
        (first_staging_dir / "old").write_text("")
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(FileExistsError), Location(spark, tmp_path).publishing(
        "taken"
    ) as second_staging_dir:
        (second_staging_dir / "new").write_text("")
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_temporary_tables_use_checkpoint_root_and_are_deleted_on_exit(spark):
    with temporary_tables():
        materialized_df = materialize(spark.range(3).withColumn("draw", rand()))
        file = Path(urlparse(materialized_df.inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            urlparse(get_checkpoint_root(spark)).path
        )
    assert not file.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
