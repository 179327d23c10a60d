"""Tests for computing file version history on a large store."""

from logkiln.analytics.history import version_history
from tests.shuffles import run_and_capture_plan_nodes, sum_shuffle_bytes
from tests.support import at, make_lines_df, make_listing_df, collect_rows, table


def test_counts_lines_of_single_version_files_without_shuffling_them(spark):
    lines_by_file = {"a": ["x", "y"], "b": [*map(str, range(10_000)), ""], "c": ["x"]}
    uploads_df = table(
        spark, "log_uploads", [(1, "a", at(1), b"x\ny\nz"), (2, "c", at(1), b"y")]
    )
    source_dfs = (
        make_listing_df(spark, lines_by_file),
        make_lines_df(spark, lines_by_file),
        uploads_df,
    )
    history_df, plan_nodes = run_and_capture_plan_nodes(
        spark, lambda: version_history(*source_dfs)
    )
    assert collect_rows(
        history_df,
        "source_file",
        "version_no",
        "lines",
        "change",
        "added_lines",
        "lost_lines",
    ) == [
        ("a", 1, 2, "first", 2, 0),
        ("a", 2, 3, "appended", 1, 0),
        ("b", 1, 10_000, "first", 10_000, 0),
        ("c", 1, 1, "first", 1, 0),
        ("c", 2, 1, "rewritten", 1, 1),
    ]
    assert sum_shuffle_bytes(plan_nodes) < 20_000
