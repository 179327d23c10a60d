"""Streaming sessionization of user activity from ``log_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from logkiln.functions.times import MINUTE
from logkiln.operators import records
from logkiln.operators.spells import session_time_bucket, sessionize
from logkiln.streaming.job import StreamJob


def _merge_sessions(sessions_df: DataFrame, group_col: str) -> DataFrame:
    merged_df = sessions_df.groupBy("user_id", group_col).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("events").alias("events"),
        F.sum("error_events").alias("error_events"),
    )
    return merged_df.drop(group_col)


class UserActivityStream(StreamJob):
    """Maintains one row per user session. A session ends after an inactivity gap of more than ``max_pause`` seconds.

    A late event can extend a session or bridge two, so each batch's sessions are merged with the stored sessions
    within that gap. Spark's session windows cannot do this without a watermark, which would drop such events.
    """

    name = "user_activity"

    def __init__(
        self, spark: SparkSession, destination: str, max_pause: int = 30 * MINUTE
    ):
        super().__init__(spark, destination)
        self.spells = self._table("spells", self._combine)
        self._max_pause = max_pause

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df = records.filter_not_null(
            records.events(batch_df), "event_time", "user_id"
        ).select(
            "user_id",
            session_time_bucket("event_time", self._max_pause).alias("stretch"),
            col("event_time").alias("started_at"),
            col("event_time").alias("ended_at"),
            lit(1).alias("events"),
            records.is_error_event().cast("int").alias("error_events"),
        )
        self.spells.append(
            self._combine(_merge_sessions(events_df, "stretch")), batch_id
        )

    def read(self) -> DataFrame:
        return self.spells.read()

    def _combine(self, sessions_df: DataFrame) -> DataFrame:
        return _merge_sessions(
            sessionize(
                sessions_df, "user_id", "started_at", "ended_at", self._max_pause
            ),
            "spell",
        )
