"""Streaming jobs that track and correlate errors in a ``log_lines`` stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    expr,
    lit,
    sequence,
    struct,
    unix_date,
    zeroifnull,
)

from logkiln.analytics.correlation import MAX_GAP_SECONDS, failure_pairs, failures
from logkiln.functions.times import add_seconds, utc_day
from logkiln.operators import records
from logkiln.paths import Location, literal_path
from logkiln.scratch import materialize
from logkiln.streaming.job import StreamJob


class ErrorRegistry(StreamJob):
    """Maintains one row per error type with its record count, exact distinct user count and latest message.

    Spark's state store holds one entry per (error type, user) pair, so each batch looks up only the pairs it contains.
    """

    name = "error_registry"

    def __init__(self, spark: SparkSession, destination: str):
        super().__init__(spark, destination)
        self.registry = self._table("registry", self._combine)

    def prepare(self, source_df: DataFrame) -> DataFrame:
        errors_df = records.filter_timestamped(
            records.error_records(records.events(source_df))
        ).fillna("", ["error_type"])
        last = struct(*records.TIME_ORDER, "error_message").alias("last")
        occurrences_df = errors_df.select(
            "error_type", expr("1 as records"), expr("event_time as first_seen"), last
        )
        new_users_df = (
            errors_df.select("error_type", "user_id").dropna().dropDuplicates()
        )
        return occurrences_df.unionByName(
            new_users_df.selectExpr("error_type", "1 as users"),
            allowMissingColumns=True,
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.registry.append(self._combine(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self.registry.read().selectExpr(
            "error_type",
            "records",
            "users",
            "first_seen",
            "last.event_time as last_seen",
            "last.error_message as last_message",
            "last.source_file as last_source_file",
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return df.groupBy("error_type").agg(
            F.sum("records").alias("records"),
            zeroifnull(F.sum("users")).alias("users"),
            F.min("first_seen").alias("first_seen"),
            F.max("last").alias("last"),
        )


class FailurePairs(StreamJob):
    """Appends each pair from ``correlation.failure_pairs`` exactly once, as soon as both sides have arrived.

    Earlier failures are stored as Parquet partitioned by day, and each batch lists and reads only the partitions it
    needs. A stream-stream join would keep them all in state, with all failures for a hot IP address in a single task.
    """

    name = "failure_pairs"

    def __init__(
        self, spark: SparkSession, destination: str, max_gap: int = MAX_GAP_SECONDS
    ):
        super().__init__(spark, destination)
        self.pairs = self._table("pairs")
        self._failures = Location(spark, f"{self.folder}/failures")
        self._max_gap = max_gap

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = (
            failures(records.counted(batch_df))
            .dropna(subset=["ip", "path"])
            .drop("error_message")
        )
        new_df = materialize(new_df.withColumn("batch", lit(batch_id).cast("bigint")))
        partitions = [self._failures / f"day={day}" for day in self._days_near(new_df)]
        if paths := [
            literal_path(partition.path)
            for partition in partitions
            if partition.exists()
        ]:
            # An interrupted batch may have written some or all of its failures before being retried.
            history_df = (
                self.spark.read.schema(new_df.schema)
                .parquet(*paths)
                .filter(col("batch") < batch_id)
                .distinct()
            )
            pairs_df = self._pairs(new_df, new_df.unionByName(history_df)).union(
                self._pairs(history_df, new_df)
            )
        else:
            pairs_df = self._pairs(new_df, new_df)
        partitioned_df = new_df.withColumn(
            "day", utc_day("event_time").cast("string")
        ).hint("rebalance", "day")
        partitioned_df.write.partitionBy("day").parquet(
            self._failures.path, mode="append", compression="zstd"
        )
        self.pairs.append(pairs_df, batch_id)

    def read(self) -> DataFrame:
        return self.pairs.read()

    def _days_near(self, new_df: DataFrame) -> list[str]:
        """Return the days that may contain a match for a new failure, as strings: a bad clock can produce any year."""
        first, last = (
            unix_date(utc_day(add_seconds("event_time", gap)))
            for gap in (-self._max_gap, self._max_gap)
        )
        days_df = new_df.select(explode(sequence(first, last)).alias("day")).distinct()
        return [
            day
            for (day,) in days_df.select(
                date_from_unix_date("day").cast("string")
            ).collect()
        ]

    def _pairs(self, request_side_df: DataFrame, error_side_df: DataFrame) -> DataFrame:
        is_request = records.is_request()
        return failure_pairs(
            request_side_df.filter(is_request),
            error_side_df.filter(~is_request),
            self._max_gap,
        )
