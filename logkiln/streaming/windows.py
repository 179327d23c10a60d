"""Windowed aggregations over a ``log_lines`` stream.

Each batch writes partial aggregates, which are merged on read and during compaction. Spark keeps no state, so
late-arriving records are still counted in the correct window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, window, zeroifnull

from logkiln.functions.numbers import meets_min_share
from logkiln.functions.urls import status_class
from logkiln.operators import records
from logkiln.streaming.job import StreamJob


class StatusWindows(StreamJob):
    """Aggregates request counts, bytes and response times by five-minute tumbling window and status class."""

    name = "status_windows"

    def __init__(self, spark: SparkSession, destination: str):
        super().__init__(spark, destination)
        self.windows = self._table("windows", self._combine)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        windowed_df = records.filter_timestamped(records.requests(batch_df)).select(
            window("event_time", "5 minutes")["start"].alias("window_start"),
            status_class().alias("status_class"),
            lit(1).alias("requests"),
            zeroifnull("size").cast("decimal(38,0)").alias("bytes"),
            col("response_time").alias("total_time"),
            col("response_time").alias("longest_time"),
        )
        self.windows.append(self._combine(windowed_df), batch_id)

    def read(self) -> DataFrame:
        """Return the window metrics. ``bytes`` is stored as an exact decimal and cast to bigint (null on overflow)."""
        return self.windows.read().selectExpr(
            "window_start",
            "status_class",
            "requests",
            "try_cast(bytes as bigint) as bytes",
            "total_time / requests as mean_response_time",
            "longest_time as max_response_time",
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("requests", "bytes", "total_time")]
        return df.groupBy("window_start", "status_class").agg(
            *sums, F.max("longest_time").alias("longest_time")
        )


class ErrorAlertsStream(StreamJob):
    """Reports an alert for each action and 15-minute sliding window that meets both error thresholds.

    A window needs at least ``min_errors`` errors and an error rate of at least ``min_share``. The table stores counts
    for every window, so late events can trigger an alert, or clear one by bringing the error rate below the threshold.
    """

    name = "error_alerts"

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        min_errors: int = 3,
        min_share: float = 0.2,
    ):
        super().__init__(spark, destination)
        self.alerts = self._table("alerts", self._combine)
        self._is_alert = (col("error_events") >= min_errors) & meets_min_share(
            "error_events", "events", min_share
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        windowed_df = records.filter_timestamped(records.events(batch_df)).select(
            window("event_time", "15 minutes", "5 minutes")["start"].alias(
                "window_start"
            ),
            "action",
            lit(1).alias("events"),
            records.is_error_event().cast("int").alias("error_events"),
        )
        self.alerts.append(self._combine(windowed_df), batch_id)

    def read(self) -> DataFrame:
        return (
            self.alerts.read()
            .filter(self._is_alert)
            .withColumn("error_rate", expr("error_events / events"))
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("events", "error_events")]
        return df.groupBy("window_start", "action").agg(*sums)
