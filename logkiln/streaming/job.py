"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logkiln.scratch import temporary_tables
from logkiln.session import settings
from logkiln.sinks.batches import BatchTable, CombineFunction


class StreamJob(ABC):
    """A streaming job over the store table ``source``, with output tables and checkpoint in ``<destination>/<name>``.

    Each micro-batch appends one folder to each table without reading earlier ones, so its cost does not grow over
    time. If a job stops before Spark commits a batch, the batch is replayed and appended only to the tables that do
    not have it yet.
    """

    name: str
    source = "log_lines"

    def __init__(self, spark: SparkSession, destination: str):
        self.spark = spark
        self.folder = f"{destination}/{self.name}"
        self.tables: list[BatchTable] = []

    def prepare(self, source_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return source_df

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of the output of ``prepare`` and append the results to every table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result from its output tables."""

    def start(
        self, source_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` if none is given."""
        writer = self.prepare(source_df).writeStream.foreachBatch(self._run_batch)
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Process all available data, wait for the query to finish, and return the result."""
        self.start(source_df).awaitTermination()
        return self.read()

    def compact(self) -> list[str]:
        """Call ``BatchTable.compact`` on every table. Run this periodically to keep reads fast."""
        with temporary_tables():
            return [folder for table in self.tables for folder in table.compact()]

    def _table(self, name: str, combine: CombineFunction | None = None) -> BatchTable:
        self.tables.append(BatchTable(self.spark, f"{self.folder}/{name}", combine))
        return self.tables[-1]

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if all(
            table.has(batch_id) and not table.has(batch_id + 1) for table in self.tables
        ):
            # The batch is already written, but Spark commits its state only if the DataFrame is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        # AQE may be disabled in the stream's session, and the joins in a batch rely on it to handle skew.
        with temporary_tables(), settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            self.apply_batch(batch_df, batch_id)
