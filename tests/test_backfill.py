"""Tests for backfilling the record table from a large store."""

from logkiln.plans.backfill import backfill_records
from logkiln.sinks.table import Table
from tests.shuffles import (
    run_and_capture_plan_nodes,
    make_incompressible_texts,
    sum_shuffle_bytes,
)
from tests.support import (
    APP_FILE,
    START,
    app_line,
    make_lines_df,
    make_listing_df,
    collect_rows,
)


def test_deduplicates_without_shuffling_unique_records(spark, destination):
    messages = make_incompressible_texts(300, 3000)
    events = [app_line(message=text) for text in messages]
    redelivered_file = "logs/later/app.log"
    lines_df = make_lines_df(
        spark,
        {
            APP_FILE: [events[0], *events[:-1]],
            redelivered_file: events[:2],
            "backup": events[-2:],
        },
    )
    listing_df = make_listing_df(spark, [APP_FILE, redelivered_file])
    totals_df, plan_nodes = run_and_capture_plan_nodes(
        spark, lambda: backfill_records(listing_df, lines_df, destination)
    )
    assert collect_rows(totals_df) == [(START.date(), "app", 302, 2, 1, 301)]
    record_counts_df = (
        Table(spark, f"{destination}/clean_records")
        .read()
        .groupBy("source_file")
        .count()
    )
    assert collect_rows(record_counts_df) == [("backup", 1), (APP_FILE, 300)]
    assert sum_shuffle_bytes(plan_nodes) < 0.1 * sum(map(len, messages))
