"""Poll a folder and summarise every created or overwritten log file, including empty ones."""

from __future__ import annotations

import time
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnull, lit

from logkiln.functions.times import timestamp_literal
from logkiln.operators import outcomes
from logkiln.operators.grouping import first_per_group
from logkiln.operators.records import UNREADABLE
from logkiln.operators.summaries import METRIC_COLUMNS
from logkiln.scratch import materialize_with_count, temporary_tables
from logkiln.sinks.batches import BatchTable
from logkiln.sinks.documents import SummaryDocumentSink, with_metadata
from logkiln.sinks.pending import PendingResultStore
from logkiln.sources.folder import LogFolder

_REPORT_SCHEMA = """delivery int, source_file string, change string, log_type string, outcome string, reason string,
    total bigint, errors bigint, mean double"""


def _latest_versions(files: DataFrame) -> DataFrame:
    return first_per_group(files, ["source_file"], [desc("batch")])


class FolderWatcher:
    """Processes the files whose size, modification time or ``change_tag`` has changed since the previous poll.

    The files found by one poll form a *delivery*. They are validated like uploads, their summaries are written to
    ``<destination>/processed/<log_type>/``, and one row per file is appended to ``report``. Earlier output is kept.

    With ``retry_unreadable``, an unreadable file is retried on every poll until it can be read, with ``change`` set
    to ``retried``. A storage outage therefore only delays its summary.
    """

    def __init__(
        self, folder: LogFolder, destination: str, retry_unreadable: bool = False
    ):
        self._folder = folder
        self._retry_unreadable = retry_unreadable
        self._pending = f"{destination}/pending/watch"
        self.documents = SummaryDocumentSink(
            folder.spark, destination, "watch", {"delivery": "int"}
        )
        self.report = BatchTable(
            folder.spark, f"{destination}/watch/report", columns=_REPORT_SCHEMA
        )
        self._delivered = BatchTable(
            folder.spark, f"{destination}/watch/delivered_files", _latest_versions
        )

    def look(self, clock: datetime, delivery: int | None = None) -> None:
        """Poll once and process the changed files. Deliveries are numbered from 0 unless ``delivery`` is given.

        The file list is persisted first, then the results, and the report last. An interrupted poll is therefore
        completed by the next one, even if its files have since changed or been deleted. A poll that finds no
        changes writes nothing.
        """
        with temporary_tables():
            last_batch_id = self._delivered.last_batch()
            if not self.report.has(last_batch_id):
                self._summarise(
                    self._delivered.read().filter(col("batch") == last_batch_id),
                    last_batch_id,
                    clock,
                )
            listing = self._folder.listing()
            batch_id = last_batch_id + 1
            batch_files = outcomes.find_changed_files(
                listing, self._delivered.read() if batch_id else listing.limit(0)
            )
            if batch_id and self._retry_unreadable:
                batch_files = batch_files.unionByName(
                    self._unread(listing).join(batch_files, "source_file", "left_anti")
                )
            id_columns = {
                "batch": lit(batch_id),
                "delivery": lit(batch_id if delivery is None else delivery),
            }
            batch_files, file_count = materialize_with_count(
                batch_files.withColumns(id_columns)
            )
            if file_count:
                self._delivered.append(batch_files, batch_id)
                self._summarise(batch_files, batch_id, clock)

    def run(self, every: timedelta) -> None:
        """Poll indefinitely, sleeping for ``every`` between polls."""
        while True:
            self.look(datetime.now(timezone.utc))
            time.sleep(every.total_seconds())

    def compact(self) -> list[str]:
        """Compact the batches of the documents, the report and the delivered-files table, which every poll reads.

        Returns the folders that can be deleted afterwards.
        """
        return (
            self.documents.compact() + self.report.compact() + self._delivered.compact()
        )

    def _unread(self, listing: DataFrame) -> DataFrame:
        """Return the files that were unreadable in their latest delivery.

        Listing entries with a ``problem`` are skipped, because they are detected as changed once they are fixed.
        """
        failures = self.report.read().filter(col("reason") == UNREADABLE)
        unreadable = self._delivered.read().join(
            failures, ["source_file", "delivery"], "left_semi"
        )
        files = listing.filter(isnull("problem")).join(
            unreadable, "source_file", "left_semi"
        )
        return files.withColumn("change", lit("retried"))

    def _summarise(
        self, batch_files: DataFrame, batch_id: int, clock: datetime
    ) -> None:
        def write_outcomes(lines: DataFrame) -> DataFrame:
            return pending_results.write(outcomes.arrival_outcomes(batch_files, lines))

        pending_results = PendingResultStore(
            self._folder.spark, self._pending, batch_id
        )
        read_options = {"trim": True, "by_name": batch_id > 0, "tallied": True}
        results = (
            pending_results.read()
            if pending_results.exists()
            else self._folder.run(batch_files, write_outcomes, **read_options)
        )
        self.documents.write_batch(
            with_metadata(
                results.filter(outcomes.is_processed()), timestamp_literal(clock)
            ),
            batch_id,
        )
        report_rows = results.select(
            "delivery",
            "source_file",
            "change",
            "log_type",
            "outcome",
            "reason",
            *METRIC_COLUMNS,
        )
        self.report.append(
            report_rows.replace(
                {"new": "created", "changed": "overwritten"}, subset="change"
            ),
            batch_id,
        )
        pending_results.release()
