"""Jobs that maintain typed tables, so that downstream queries do not have to re-parse the raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnull, lit, struct, when

from logkiln.analytics import estimates, quality
from logkiln.functions import keys, urls
from logkiln.functions.times import utc_day, utc_week
from logkiln.operators import records
from logkiln.operators.grouping import first_per_group
from logkiln.operators.outcomes import file_outcomes, is_processed, upload_outcomes
from logkiln.operators.summaries import METRIC_COLUMNS, figures
from logkiln.scratch import materialize, materialize_with_count
from logkiln.sinks.table import Table
from logkiln.sources.uploads import (
    split_and_repartition_uploads,
    get_unreadable_uploads,
)

# Ordering columns for uploads of the same key; greater values mean a newer upload.
UPLOAD_VERSION_COLUMNS = ["uploaded_at", "upload_id"]


def daily_table(spark: SparkSession, root: str) -> Table:
    """Return a table partitioned by UTC ``day``, which is null for records without a timestamp."""
    return Table(spark, root, partition_by=["day"])


def select_with_day(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns, utc_day("event_time").alias("day"))


def write_requests(lines: DataFrame, destination: str) -> Table:
    """Write all requests to ``<destination>/requests``."""
    requests = select_with_day(
        records.requests(lines), records.STORED_COLUMNS[keys.ACCESS]
    )
    return daily_table(lines.sparkSession, f"{destination}/requests").replace(requests)


def write_events(lines: DataFrame, destination: str) -> Table:
    """Write all events to ``<destination>/events``."""
    events = select_with_day(records.events(lines), records.STORED_COLUMNS[keys.APP])
    return daily_table(lines.sparkSession, f"{destination}/events").replace(events)


def quarantine_fatal_lines(lines: DataFrame, destination: str) -> Table:
    return Table(lines.sparkSession, f"{destination}/fatal_lines").replace(
        quality.fatal_lines(lines)
    )


def quarantine_dropped_lines(lines: DataFrame, destination: str) -> Table:
    return Table(lines.sparkSession, f"{destination}/dropped_lines").replace(
        quality.dropped_lines(lines)
    )


def report_unreadable_uploads(uploads: DataFrame, destination: str) -> Table:
    return Table(uploads.sparkSession, f"{destination}/reports/unreadable").replace(
        get_unreadable_uploads(uploads)
    )


def update_daily_sketches(lines: DataFrame, destination: str) -> Table:
    """Upsert the sketches for the days in ``lines``. Other days' sketches are kept, even after their raw logs expire."""
    sketches = materialize(estimates.daily_sketches(records.requests(lines)))
    return Table(lines.sparkSession, f"{destination}/daily_sketches").merge(
        add=sketches, remove=sketches.select("day")
    )


def _latest_valid_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload that can be summarised for each key, with its metrics."""
    processed = upload_outcomes(uploads, figures).filter(is_processed())
    return first_per_group(
        processed, ["source_file"], [*map(desc, UPLOAD_VERSION_COLUMNS)]
    )


def _newer_than_stored(uploads: DataFrame, stored: DataFrame) -> DataFrame:
    """Return uploads newer than their key's ``stored`` row, if any. Rows with no ``upload_id`` are always superseded."""
    current = stored.select(
        "source_file", struct(*stored.drop("source_file").columns).alias("stored")
    )
    is_newer = struct(*UPLOAD_VERSION_COLUMNS) > struct(
        *[f"stored.{name}" for name in UPLOAD_VERSION_COLUMNS]
    )
    return uploads.join(current, "source_file", "left").filter(
        isnull("stored.upload_id") | is_newer
    )


class LatestSummaries:
    """Metrics for the latest valid version of each key, stored in ``<destination>/latest_summaries``.

    The table is partitioned by the week of that version, so merging recent uploads rewrites few partitions.
    """

    def __init__(self, spark: SparkSession, destination: str):
        self.table = Table(
            spark, f"{destination}/latest_summaries", partition_by=["week"]
        )

    def start(self, files: DataFrame, lines: DataFrame) -> None:
        """Initialise the table from the stored files, unless it already exists."""
        if self.table.exists():
            return
        processed = file_outcomes(files, lines, figures).filter(is_processed())
        lineage_exprs = [
            "bigint(null) as upload_id",
            "timestamp(null) as uploaded_at",
            "'kept' as state",
        ]
        with_week = processed.withColumn("week", utc_week("modified_at"))
        self.table.replace(
            with_week.selectExpr(
                "source_file", "log_type", *lineage_exprs, *METRIC_COLUMNS, "week"
            )
        )

    def apply(self, uploads: DataFrame) -> None:
        """Upsert uploads idempotently, in any order. An invalid upload leaves the existing row unchanged."""
        stored = self.table.read()
        updates = _newer_than_stored(
            _latest_valid_uploads(uploads),
            stored.select("source_file", *UPLOAD_VERSION_COLUMNS, "state"),
        )
        state = when(col("stored.state").isin("kept", "updated"), "updated").otherwise(
            "inserted"
        )
        updates = updates.withColumns({"state": state, "week": utc_week("uploaded_at")})
        updates, update_count = materialize_with_count(updates.select(*stored.columns))
        if update_count:
            self.table.merge(add=updates, remove=updates.select("source_file"))

    def read(self) -> DataFrame:
        return self.table.read().drop("uploaded_at", "week")


class CurrentRequests:
    """Timestamped requests from the latest valid version of each access log, in ``<destination>/current_requests``.

    A second table tracks the last applied upload per key, because an empty upload leaves no request rows to
    identify it.
    """

    def __init__(self, spark: SparkSession, destination: str):
        self.table = daily_table(spark, f"{destination}/current_requests")
        self._applied = Table(spark, f"{destination}/applied_uploads")

    def start(self, lines: DataFrame) -> None:
        """Initialise the table from the stored lines, unless it already exists."""
        if not self.table.exists():
            self.table.replace(
                self._rows(lines.withColumn("upload_id", lit(None).cast("bigint")))
            )

    def apply(self, uploads: DataFrame) -> None:
        """Atomically replace all rows of each key that has a newer valid upload, across all day partitions."""
        updates = _latest_valid_uploads(uploads.filter(keys.is_routed(keys.ACCESS)))
        if self._applied.exists():
            updates = _newer_than_stored(updates, self._applied.read())
        updates, update_count = materialize_with_count(
            updates.select("source_file", *UPLOAD_VERSION_COLUMNS)
        )
        if update_count:
            lines = split_and_repartition_uploads(
                uploads.join(updates, "upload_id", "left_semi")
            )
            self.table.merge(
                add=self._rows(lines), remove=updates.select("source_file")
            )
            # If the job is interrupted here, the next run replaces the same rows again.
            self._applied.merge(add=updates, remove=updates.select("source_file"))

    def daily_counts(self) -> DataFrame:
        """Return request and error counts per day and file, with the source upload ID."""
        return (
            self.table.read()
            .groupBy("day", "source_file")
            .agg(
                count("*").alias("requests"),
                count_if(urls.is_error()).alias("errors"),
                F.max("upload_id").alias("upload_id"),
            )
        )

    @staticmethod
    def _rows(lines: DataFrame) -> DataFrame:
        return select_with_day(
            records.filter_timestamped(records.requests(lines)),
            [*records.REQUEST_COLUMNS, "upload_id"],
        )
