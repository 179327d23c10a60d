"""Streaming jobs that ingest uploaded files, log lines and upload notifications."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    current_timestamp,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from logkiln.analytics.quality import QUARANTINE_COLUMNS
from logkiln.functions import keys
from logkiln.functions.times import timestamp_literal
from logkiln.operators import records
from logkiln.operators.outcomes import (
    RECORD_KEY_TYPES,
    RECORD_REPORT_COLUMNS,
    is_processed,
    notification_outcomes,
    upload_outcomes,
)
from logkiln.operators.summaries import METRIC_COLUMNS
from logkiln.plans.tables import select_with_day
from logkiln.scratch import materialize
from logkiln.sinks.documents import SummaryDocumentSink, with_metadata
from logkiln.sinks.pending import PendingResultStore
from logkiln.sources.folder import LogFolder
from logkiln.sources.notifications import manifest
from logkiln.sources.store import read_files, read_lines
from logkiln.streaming.job import StreamJob


class NewFiles(StreamJob):
    """Summarises each upload in a ``log_uploads`` stream. Failed uploads are reported without stopping the stream.

    Documents are written to ``<destination>/processed/<log_type>/`` and timestamped with ``clock``, which defaults to
    the current time.
    """

    name = "new_files"
    source = "log_uploads"

    def __init__(
        self, spark: SparkSession, destination: str, clock: datetime | None = None
    ):
        super().__init__(spark, destination)
        self.documents = SummaryDocumentSink(
            spark, destination, "uploads", {"upload_id": "bigint"}
        )
        self.report = self._table("report")
        self._clock = clock

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        results_df = materialize(upload_outcomes(batch_df))
        processed_at = (
            timestamp_literal(self._clock) if self._clock else current_timestamp()
        )
        self.documents.write_batch(
            with_metadata(results_df.filter(is_processed()), processed_at), batch_id
        )
        report_df = results_df.select(
            "upload_id", "source_file", "log_type", "outcome", "reason", *METRIC_COLUMNS
        )
        self.report.append(report_df, batch_id)

    def read(self) -> DataFrame:
        return self.report.read()

    def compact(self) -> list[str]:
        """Compact the report table and the summary documents."""
        return super().compact() + self.documents.compact()


class NotifiedFilesStream(StreamJob):
    """Fetches and summarises the files referenced by each message in an ``upload_notifications`` stream.

    Files are read as of processing time, from either a ``folder`` of text files or the tables of a ``store``. Unlike
    a folder watch, this looks up only the notified keys. Unlike uploads, files are read in splits, so they can be any
    size. Processing of a message stops at its first failure, and redelivered messages are ignored no matter how late
    they arrive. Documents are timestamped with ``clock``, which defaults to the current time.

    A file that exists but cannot be read is treated like any other failure. With ``stop_if_unreadable``, it fails the
    stream before the batch writes any output, so no summaries are lost when restarting after a storage outage.
    """

    name = "notified_files"
    source = "upload_notifications"

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        folder: str | None = None,
        store: str | None = None,
        clock: datetime | None = None,
        stop_if_unreadable: bool = False,
    ):
        super().__init__(spark, destination)
        self.documents = SummaryDocumentSink(
            spark, destination, "notified", RECORD_KEY_TYPES
        )
        self.report = self._table("report")
        self._log_folder, self._store = folder, store
        self._clock = clock
        self._stop_if_unreadable = stop_if_unreadable

    def start(
        self, source_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        if (self._log_folder is None) == (self._store is None):
            raise ValueError(
                "say where the notified files are: give either folder or store"
            )
        return super().start(source_df, trigger_interval)

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return source_df.dropDuplicates(["message_id"])

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate the batch even if its results are already stored, or Spark won't commit its message IDs to state.
        manifest_df = materialize(manifest(batch_df))
        pending = PendingResultStore(
            batch_df.sparkSession, f"{self.folder}/pending", batch_id
        )
        results_df = (
            pending.read()
            if pending.exists()
            else pending.write(self._outcomes(manifest_df))
        )
        processed_at = (
            timestamp_literal(self._clock) if self._clock else current_timestamp()
        )
        self.documents.write_batch(
            with_metadata(results_df.filter(is_processed()), processed_at), batch_id
        )
        self.report.append(results_df.select(*RECORD_REPORT_COLUMNS), batch_id)
        pending.release()

    def read(self) -> DataFrame:
        return self.report.read()

    def compact(self) -> list[str]:
        """Compact the report table and the summary documents."""
        return super().compact() + self.documents.compact()

    def _outcomes(self, manifest_df: DataFrame) -> DataFrame:
        spark = manifest_df.sparkSession
        if self._store is None:
            df = notification_outcomes(
                manifest_df, None, LogFolder(spark, self._log_folder)
            )
        else:
            df = notification_outcomes(
                manifest_df,
                read_files(spark, self._store),
                read_lines(spark, self._store),
            )
        if not self._stop_if_unreadable:
            return df
        reason = col("reason")
        read_error = raise_error(concat(lit("cannot read "), "source_file"))
        return df.withColumn(
            "reason", when(reason == records.UNREADABLE, read_error).otherwise(reason)
        )


class RecordIngestStream(StreamJob):
    """Parses a ``log_lines`` stream into ``requests``, ``events`` and ``quarantine`` tables, writing each line once."""

    name = "record_ingest"

    def __init__(self, spark: SparkSession, destination: str):
        super().__init__(spark, destination)
        self.requests = self._table("requests")
        self.events = self._table("events")
        self.quarantine = self._table("quarantine")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_invalid = col("verdict") != records.COUNTED
        columns = dict.fromkeys(
            [
                *QUARANTINE_COLUMNS,
                "verdict",
                *records.REQUEST_COLUMNS,
                *records.EVENT_COLUMNS,
            ]
        )
        parsed_df = materialize(
            records.classify(batch_df)
            .select(*columns)
            .withColumn("line", when(is_invalid, col("line")))
        )
        valid_df = parsed_df.filter(~is_invalid)
        self.requests.append(
            select_with_day(
                valid_df.filter(records.is_request()), records.REQUEST_COLUMNS
            ),
            batch_id,
        )
        self.events.append(
            select_with_day(
                valid_df.filter(~records.is_request()), records.EVENT_COLUMNS
            ),
            batch_id,
        )
        self.quarantine.append(
            parsed_df.filter(is_invalid).select(*QUARANTINE_COLUMNS, "verdict"),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the row count, position range and latest event time for each table and source file."""
        tables = {
            "requests": self.requests.read(),
            "events": self.events.read(),
            "quarantine": self.quarantine.read().withColumn("event_time", lit(None)),
        }
        tagged_dfs = [
            df.select(lit(name).alias("target"), *records.TIME_ORDER)
            for name, df in tables.items()
        ]
        return (
            reduce(DataFrame.union, tagged_dfs)
            .groupBy("target", "source_file")
            .agg(
                count("*").alias("records"),
                F.min("pos").alias("first_pos"),
                F.max("pos").alias("last_pos"),
                F.max("event_time").alias("last_event_time"),
            )
        )


class NotifiedKeys(StreamJob):
    """Maintains one row per log file referenced in an ``upload_notifications`` stream.

    Spark's state store retains every message ID, so redelivered messages are ignored no matter how late they arrive.
    """

    name = "notified_keys"
    source = "upload_notifications"

    def __init__(self, spark: SparkSession, destination: str):
        super().__init__(spark, destination)
        self.keys = self._table("keys", self._combine)

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return source_df.dropDuplicates(["message_id"])

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        notifications_df = (
            manifest(batch_df)
            .filter(keys.is_selected())
            .selectExpr(
                "source_file",
                "1L as notices",
                "sent_at as first_sent_at",
                "sent_at as last_sent_at",
                "message_id as last_message_id",
            )
        )
        self.keys.append(self._combine(notifications_df), batch_id)

    def read(self) -> DataFrame:
        return self.keys.read()

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return df.groupBy("source_file", keys.log_type().alias("log_type")).agg(
            F.sum("notices").alias("notices"),
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
            F.max(struct("last_sent_at", "last_message_id"))["last_message_id"].alias(
                "last_message_id"
            ),
        )
