"""Jobs that turn log files into JSON summaries.

Each job writes its documents under ``<destination>/processed/<log_type>/`` and records every file's outcome in a
table under ``<destination>/reports/``. The run timestamp is passed in as ``clock`` to make runs reproducible.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, struct, when
from pyspark.sql.types import StructType

from logkiln.analytics.quality import fatal_lines
from logkiln.functions.times import timestamp_literal
from logkiln.operators import outcomes
from logkiln.operators.records import UNREADABLE
from logkiln.operators.summaries import METRIC_COLUMNS
from logkiln.scratch import materialize, materialize_with_metric
from logkiln.sinks.batches import BatchTable
from logkiln.sinks.documents import SummaryDocumentSink, with_metadata
from logkiln.sinks.pending import PendingResultStore
from logkiln.sinks.table import Table
from logkiln.sources.folder import LogFolder, run_on_lines
from logkiln.sources.notifications import manifest
from logkiln.sources.store import SCHEMAS

_FILES, _CHANGES = "files", "changes"
_STEPS = ("due", "results")
_SEEN_FILES_SCHEMA = f"{SCHEMAS['seen_files']}, change_tag bigint"
_CHANGE_REPORT_SCHEMA = """source_file string, log_type string, change string, outcome string, reason string,
    total bigint, errors bigint, mean double"""


class FatalLogError(ValueError):
    """Raised in strict mode when a file cannot be summarised."""


@dataclass(frozen=True)
class RunOutput:
    """The summary documents and report table written by a job."""

    documents: SummaryDocumentSink
    report: Table

    def summaries(self) -> DataFrame:
        """Return the latest document for each entry reported as processed, excluding files that have since failed."""
        processed = self.report.read().filter(outcomes.is_processed())
        return self.documents.latest().join(
            processed, ["source_file", *self.documents.identity], "left_semi"
        )


def _processed_with_metadata(results: DataFrame, clock: datetime) -> DataFrame:
    return with_metadata(
        results.filter(outcomes.is_processed()), timestamp_literal(clock)
    )


def process_files(
    files: DataFrame,
    lines: DataFrame,
    destination: str,
    clock: datetime,
    strict: bool = False,
) -> RunOutput:
    """Write one document for every access and application log in ``files``, including empty ones.

    A file with a fatal line is reported and gets no document. In ``strict`` mode, such a file raises
    ``FatalLogError`` after the report is written and before any document is written. A rerun writes only missing
    or changed documents.
    """
    spark = files.sparkSession
    output = RunOutput(
        SummaryDocumentSink(spark, destination, _FILES),
        Table(spark, f"{destination}/reports/files"),
    )
    failure_message = when(
        col("outcome") == outcomes.FAILED, concat_ws(": ", "source_file", "reason")
    )
    results, failures = materialize_with_metric(
        outcomes.file_outcomes(files, lines),
        struct(
            count(failure_message).alias("files"), F.min(failure_message).alias("first")
        ),
    )
    output.report.replace(
        results.select(
            "source_file", "log_type", "outcome", "reason", "fatal_pos", *METRIC_COLUMNS
        )
    )
    if strict and failures.files:
        raise FatalLogError(
            f"{failures.files} file(s) failed, such as {failures.first}; see {output.report.root.path}"
        )
    output.documents.write_changes(_processed_with_metadata(results, clock))
    return output


def process_logs(
    spark: SparkSession,
    folder: str | LogFolder,
    destination: str,
    clock: datetime,
    strict: bool = False,
) -> RunOutput:
    """Run ``process_files`` on a folder of text files, treating those that match ``logs/**.log`` as log files.

    The report's ``fatal_pos`` only orders lines within a file; use ``locate_fatal_lines`` for byte offsets.
    """
    source = folder if isinstance(folder, LogFolder) else LogFolder(spark, folder)
    files = source.listing()
    return run_on_lines(
        source,
        files,
        lambda lines: process_files(files, lines, destination, clock, strict),
    )


def locate_fatal_lines(folder: LogFolder, report: DataFrame) -> DataFrame:
    """Return the fatal lines of the files marked as failed in ``report``, with their starting byte offset as ``pos``."""
    failed_files = folder.listing().join(
        report.filter(col("outcome") == outcomes.FAILED), "source_file", "left_semi"
    )
    return fatal_lines(folder.lines(failed_files, byte_offsets=True)).join(
        failed_files, "source_file", "left_semi"
    )


def process_notifications(
    notifications: DataFrame,
    files: DataFrame | None,
    lines: DataFrame | LogFolder,
    destination: str,
    clock: datetime,
) -> RunOutput:
    """Write one document for every successfully processed notification record.

    Processing of a message stops at its first failure; documents for its earlier records are kept. The report gets
    one row per record. Reprocessing a message replaces its report rows and does not duplicate documents. When
    reading from a folder, pass ``files=None`` to skip listing it.
    """
    spark = notifications.sparkSession
    documents = SummaryDocumentSink(
        spark, destination, "notifications", outcomes.RECORD_KEY_TYPES
    )
    results = materialize(
        outcomes.notification_outcomes(
            materialize(manifest(notifications)), files, lines
        )
    )
    documents.write_changes(_processed_with_metadata(results, clock))
    report_rows = results.select(*outcomes.RECORD_REPORT_COLUMNS)
    report = Table(spark, f"{destination}/reports/notifications")
    return RunOutput(
        documents,
        report.merge(add=report_rows, remove=report_rows.select("message_id")),
    )


def process_changed_files(
    files: DataFrame,
    lines: DataFrame | LogFolder,
    destination: str,
    clock: datetime,
    seen: DataFrame | None = None,
    retry_unreadable: bool = False,
) -> RunOutput:
    """Incrementally summarise new and re-uploaded files. The report covers only this run's files.

    Unchanged files are filtered out at the scan, and file content is never shuffled, however many files changed.

    ``seen`` seeds the job's state table, ``seen_files``. A run checkpoints the list of changed files, then their
    results, and finally appends the files to the state table. An interrupted run resumes from its checkpoints.
    A run that finds no changes only clears the report, so the job can be scheduled at any frequency.

    With ``retry_unreadable``, unreadable files are left out of the state table, so a storage outage only delays
    their summaries. A file that failed because of its content is not retried until it changes.
    """
    spark = files.sparkSession
    output = RunOutput(
        SummaryDocumentSink(spark, destination, _CHANGES),
        Table(spark, f"{destination}/reports/changes"),
    )
    state_table = seen_files(spark, destination)
    if (batch_id := state_table.last_batch()) < 0:
        # Without the state table, new summaries would reuse existing batch IDs and never be written.
        if output.documents.last_batch() >= 0:
            raise FileNotFoundError(
                f"no record of the earlier runs at {state_table.root.path}; use a new destination"
            )
        state_table.append(
            _to_seen_schema(
                _empty_df(spark, SCHEMAS["seen_files"]) if seen is None else seen
            ),
            batch_id := 0,
        )

    pending_files, pending_results = (
        PendingResultStore(spark, f"{destination}/pending/changes", batch_id, step)
        for step in _STEPS
    )
    if pending_files.exists():
        changed_files = pending_files.read()
    elif (
        changed_files := pending_files.write(
            outcomes.find_changed_files(files, state_table.read())
        )
    ).isEmpty():
        pending_files.release()
        if not (output.report.exists() and output.report.read().isEmpty()):
            output.report.replace(_empty_df(spark, _CHANGE_REPORT_SCHEMA))
        return output

    def write_outcomes(changed_lines: DataFrame) -> DataFrame:
        return pending_results.write(
            outcomes.file_outcomes(changed_files, changed_lines)
        )

    results = (
        pending_results.read()
        if pending_results.exists()
        else run_on_lines(lines, changed_files, write_outcomes, by_name=True)
    )
    output.documents.write_batch(_processed_with_metadata(results, clock), batch_id)
    output.report.replace(results.to(StructType.fromDDL(_CHANGE_REPORT_SCHEMA)))
    if retry_unreadable:
        results = results.filter(~col("reason").eqNullSafe(UNREADABLE))
    state_table.append(
        _to_seen_schema(results.withColumn("run_at", timestamp_literal(clock))),
        batch_id + 1,
    )
    pending_results.release()
    pending_files.release()
    return output


def seen_files(spark: SparkSession, destination: str) -> BatchTable:
    """Return the state table of ``process_changed_files``: the seed file versions, followed by those of each run."""
    return BatchTable(spark, f"{destination}/seen_files", columns=_SEEN_FILES_SCHEMA)


def _to_seen_schema(files: DataFrame) -> DataFrame:
    """Conform ``files`` to the schema shared by all batches, whether or not the listing has a ``change_tag``."""
    return files.to(StructType.fromDDL(_SEEN_FILES_SCHEMA))


def _empty_df(spark: SparkSession, schema: str) -> DataFrame:
    return spark.range(0).to(StructType.fromDDL(schema))


def compact(spark: SparkSession, destination: str) -> list[str]:
    """Compact the document and ``seen_files`` batches written by ``process_files`` and ``process_changed_files``.

    Safe to run concurrently with those jobs. Returns the folders that can be deleted afterwards.
    """
    sinks = [
        *(SummaryDocumentSink(spark, destination, job) for job in (_FILES, _CHANGES)),
        seen_files(spark, destination),
    ]
    return [folder for sink in sinks for folder in sink.compact()]


def write_run_report(
    files: DataFrame, lines: DataFrame, destination: str, clock: datetime
) -> Table:
    """Write the output of ``outcomes.build_run_report``, which accounts for every line of every listed file."""
    report = Table(files.sparkSession, f"{destination}/reports/lines")
    return report.replace(outcomes.build_run_report(files, lines, clock))
