"""Batch jobs that run against a log store. Each job reads back and returns its output."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logkiln.analytics import inventory
from logkiln.functions.times import timestamp_literal
from logkiln.operators.records import EVENT_COLUMNS, REQUEST_COLUMNS
from logkiln.operators.summaries import METRIC_COLUMNS
from logkiln.plans import erasure, lifecycle, summarise, tables
from logkiln.plans.mart import RequestMart
from logkiln.plans.versions import VersionedStore
from logkiln.queries.inputs import (
    EXPIRY_CLOCK,
    INACTIVE_SINCE,
    LIFECYCLE_CLOCKS,
    RUN_CLOCK,
    SECOND_LOAD_FROM,
    destination_or_scratch,
    read_events,
)
from logkiln.sources.store import (
    read_files,
    read_lines,
    read_notifications,
    read_seen_files,
    read_uploads,
)


def access_log_parse(
    spark: SparkSession, store: str, destination: str | None = None
) -> DataFrame:
    """Parse the access logs into a request table partitioned by day."""
    request_table = tables.write_requests(
        read_lines(spark, store), destination_or_scratch(spark, destination)
    )
    return request_table.read().select(*REQUEST_COLUMNS)


def app_log_parse(
    spark: SparkSession, store: str, destination: str | None = None
) -> DataFrame:
    """Parse the application logs into an event table partitioned by day."""
    event_table = tables.write_events(
        read_lines(spark, store), destination_or_scratch(spark, destination)
    )
    return event_table.read().select(*EVENT_COLUMNS)


def _write_summaries(
    spark: SparkSession, store: str, destination: str | None, clock: datetime
) -> DataFrame:
    files = read_files(spark, store)
    lines = read_lines(spark, store)
    return summarise.process_files(
        files, lines, destination_or_scratch(spark, destination), clock
    ).summaries()


def summary_json_sink(
    spark: SparkSession,
    store: str,
    destination: str | None = None,
    clock: datetime = RUN_CLOCK,
) -> DataFrame:
    """Write one JSON summary for every stored log file."""
    documents = _write_summaries(spark, store, destination, clock)
    return documents.select(
        "source_file", "log_type", "processed_at", "output_key", *METRIC_COLUMNS
    )


def summary_daily_rollup(
    spark: SparkSession,
    store: str,
    destination: str | None = None,
    clock: datetime = RUN_CLOCK,
) -> DataFrame:
    """Write the JSON summaries and aggregate them into daily totals."""
    return inventory.summary_daily_rollup(
        _write_summaries(spark, store, destination, clock), read_files(spark, store)
    )


def file_run_report(
    spark: SparkSession,
    store: str,
    destination: str | None = None,
    clock: datetime = RUN_CLOCK,
) -> DataFrame:
    """Report the processing outcome of every stored file and its lines."""
    files = read_files(spark, store)
    lines = read_lines(spark, store)
    return summarise.write_run_report(
        files, lines, destination_or_scratch(spark, destination), clock
    ).read()


def process_notifications(
    spark: SparkSession,
    store: str,
    destination: str | None = None,
    clock: datetime = RUN_CLOCK,
) -> DataFrame:
    """Summarise the files referenced by notifications, stopping each message at its first failure."""
    sources = (
        read_notifications(spark, store),
        read_files(spark, store),
        read_lines(spark, store),
    )
    return summarise.process_notifications(
        *sources, destination_or_scratch(spark, destination), clock
    ).report.read()


def reprocess_changed_files(
    spark: SparkSession,
    store: str,
    destination: str | None = None,
    clock: datetime = RUN_CLOCK,
) -> DataFrame:
    """Incrementally summarise the files that were added or re-uploaded since previous runs."""
    files = read_files(spark, store)
    lines = read_lines(spark, store)
    seen_files = read_seen_files(spark, store)
    run = summarise.process_changed_files(
        files, lines, destination_or_scratch(spark, destination), clock, seen_files
    )
    return run.report.read().drop("reason")


def latest_summary_upsert(
    spark: SparkSession, store: str, destination: str | None = None
) -> DataFrame:
    """Upsert uploads into the stored files' summaries, keeping the latest valid summary per key."""
    summary_table = tables.LatestSummaries(
        spark, destination_or_scratch(spark, destination)
    )
    summary_table.start(read_files(spark, store), read_lines(spark, store))
    summary_table.apply(read_uploads(spark, store))
    return summary_table.read()


def request_table_refresh(
    spark: SparkSession, store: str, destination: str | None = None
) -> DataFrame:
    """Apply new and re-uploaded access files to a request table, and return row counts by day and file."""
    request_table = tables.CurrentRequests(
        spark, destination_or_scratch(spark, destination)
    )
    request_table.start(read_lines(spark, store))
    request_table.apply(read_uploads(spark, store))
    return request_table.daily_counts()


def raw_log_retention(
    spark: SparkSession,
    store: str,
    destination: str | None = None,
    clock: datetime = EXPIRY_CLOCK,
) -> DataFrame:
    """Expire files from the job's own copy of the raw lines 30 days after upload."""
    raw_logs = lifecycle.RawLogs(spark, destination_or_scratch(spark, destination))
    files = read_files(spark, store)
    raw_logs.take_in(files, read_lines(spark, store))
    return raw_logs.expire(files, clock)


def raw_store_lifecycle(
    spark: SparkSession,
    store: str,
    destination: str | None = None,
    clocks: Sequence[datetime] = LIFECYCLE_CLOCKS,
) -> DataFrame:
    """Retain every file version for 30 days, ingesting new versions and expiring old ones at each run time."""
    destination = destination_or_scratch(spark, destination)
    for clock in [clocks] if isinstance(clocks, datetime) else clocks:
        sources = (
            read_files(spark, store),
            read_lines(spark, store),
            read_uploads(spark, store),
        )
        VersionedStore(spark, destination).run(*sources, clock)
    return VersionedStore(spark, destination).report.read()


def log_archive_compaction(
    spark: SparkSession, store: str, destination: str | None = None, **options
) -> DataFrame:
    """Compact the raw files into a few large compressed files and verify the result."""
    archive = lifecycle.Archive(spark, destination_or_scratch(spark, destination))
    archive.add(read_files(spark, store), read_lines(spark, store), **options)
    return archive.contents()


def dashboard_mart_load(
    spark: SparkSession,
    store: str,
    destination: str | None = None,
    second_load_from: datetime = SECOND_LOAD_FROM,
) -> DataFrame:
    """Load a star schema in two batches, earlier files first, and return usage counts per dimension member."""
    files = read_files(spark, store)
    lines = read_lines(spark, store)
    destination = destination_or_scratch(spark, destination)
    initial_files = files.filter(
        files["modified_at"] < timestamp_literal(second_load_from)
    ).select("source_file")
    for load_id, load_files in enumerate(
        [initial_files, lines.select("source_file").distinct().subtract(initial_files)],
        start=1,
    ):
        RequestMart(spark, destination).load(lines, load_files, load_id)
    return RequestMart(spark, destination).usage()


def user_data_erasure(
    spark: SparkSession,
    store: str,
    destination: str | None = None,
    inactive_since: datetime = INACTIVE_SINCE,
    clock: datetime = RUN_CLOCK,
) -> DataFrame:
    """Copy the store with all data of inactive users erased, and recompute the affected summaries."""
    inactive_users = erasure.find_inactive_users(
        read_events(spark, store), inactive_since
    )
    job = erasure.ErasureJob(spark, destination_or_scratch(spark, destination))
    return job.run(
        read_files(spark, store), read_lines(spark, store), inactive_users, clock
    )
