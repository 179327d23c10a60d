"""Tests for file versioning in a large store."""

from logkiln.plans.versions import VersionedStore
from tests.shuffles import (
    run_and_capture_plan_nodes,
    make_incompressible_texts,
    sum_shuffle_bytes,
)
from tests.support import APP_FILE, at, make_lines_df, collect_rows, table


def test_incremental_run_does_not_shuffle_previously_ingested_content(
    spark, destination
):
    texts = make_incompressible_texts(100, 3000)
    later_file = "logs/later/app.log"
    files_df = table(spark, "log_files", [(APP_FILE, 1, at(0)), (later_file, 1, at(1))])
    lines_df = make_lines_df(spark, {APP_FILE: texts, later_file: ["a"]})
    uploads_df = table(
        spark,
        "log_uploads",
        [(1, APP_FILE, at(0), "".join(texts).encode()), (2, later_file, at(1), b"b")],
    )
    store = VersionedStore(spark, destination)

    def run_as_of(second):
        store.run(files_df, lines_df, uploads_df, at(second))
        return store.report.read().filter("log_type = 'app'")

    run_as_of(0)
    report_df, plan_nodes = run_and_capture_plan_nodes(spark, lambda: run_as_of(1))
    assert collect_rows(report_df, "added_versions", "kept_versions", "kept_bytes") == [
        (2, 2, 600_100),
        (2, 4, 600_103),
    ]
    assert sum_shuffle_bytes(plan_nodes) < 60_000
