"""Tests for summary document compaction, using synthetic logs."""

import shutil
from pathlib import Path

from pyspark.sql.functions import lit

from logkiln.functions.times import timestamp_literal
from logkiln.operators.outcomes import file_outcomes
from logkiln.scratch import materialize
from logkiln.sinks.documents import SummaryDocumentSink, with_metadata
from tests.support import (
    ACCESS_FILE,
    APP_FILE,
    START,
    access_line,
    app_line,
    make_lines_df,
    make_listing_df,
    collect_rows,
    stopped_at,
)

LINES_BY_FILE = {
    ACCESS_FILE: [access_line(url=url) for url in ("/z", "/記録", "/z")],
    APP_FILE: [
        app_line(level="ERROR", error={"message": 'two\r\nlines\u2028 and "quotes"'})
    ],
}


def make_summaries_with_metadata(spark):
    return materialize(
        with_metadata(
            file_outcomes(
                make_listing_df(spark, LINES_BY_FILE),
                make_lines_df(spark, LINES_BY_FILE),
            ),
            timestamp_literal(START),
        )
    )


def test_compaction_is_lossless_and_batch_replay_is_idempotent(spark, destination):
    sink = SummaryDocumentSink(spark, destination, "uploads", {"upload_id": "bigint"})
    summaries_df = make_summaries_with_metadata(spark)

    def write_batch(batch_id):
        # Odd batches have no application log, which leaves gaps in that log type's batch folders.
        batch_df = (
            summaries_df.filter("log_type = 'access'") if batch_id % 2 else summaries_df
        )
        sink.write_batch(batch_df.withColumn("upload_id", lit(batch_id)), batch_id)

    assert sink.compact() == []
    for batch_id in range(4):
        write_batch(batch_id)
    original_rows = collect_rows(sink.read(), "document")
    with stopped_at("app/uploads/compacted"):
        sink.compact()
    assert (
        collect_rows(sink.read(), "document") == original_rows
        and len(original_rows) == 6
    )

    obsolete_folders = sink.compact()
    for folder in obsolete_folders:
        shutil.rmtree(folder)
    write_batch(3)
    assert len(obsolete_folders) == 6 and not list(Path(destination).rglob("batch=*"))
    assert (
        collect_rows(sink.read(), "document") == original_rows
        and len(sink.read().inputFiles()) == 2
    )

    write_batch(4)
    assert sink.compact() == []
    app_rows = collect_rows(
        sink.latest().filter("log_type = 'app'"), "upload_id", "batch"
    )
    assert app_rows == [(0, 2), (2, 2), (4, 4)]


def test_returns_latest_document_across_compactions(spark, destination):
    sink = SummaryDocumentSink(spark, destination, "files")
    summary_df = make_summaries_with_metadata(spark).filter("log_type = 'app'")
    for totals in ([7, 5], [5, 9, 6]):
        for total in totals:
            sink.write_changes(summary_df.withColumn("total", lit(total)))
        for folder in sink.compact():
            shutil.rmtree(folder)
        assert collect_rows(sink.latest(), "total") == [(totals[-1],)]
    assert collect_rows(sink.read(), "batch", "total") == [(1, 5), (3, 6)]
