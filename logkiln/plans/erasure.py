"""Erase user data from the raw logs: the users' own events and any other lines that can be linked to them."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bit_xor,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    greatest,
    lit,
    regexp_count,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from logkiln.analytics.correlation import request_user_attribution
from logkiln.functions import keys
from logkiln.functions.columns import let
from logkiln.functions.times import timestamp_literal
from logkiln.operators import records
from logkiln.operators.grouping import lookup
from logkiln.operators.membership import bloom_might_contain
from logkiln.operators.records import LOG_ORDER
from logkiln.operators.summaries import METRIC_COLUMNS
from logkiln.paths import Location, literal_path
from logkiln.plans.summarise import process_files
from logkiln.scratch import materialize, materialize_with_metric
from logkiln.sources.folder import filter_lines_by_files
from logkiln.sources.store import read_files, read_lines

ERASURE_KINDS = ["user_events", "session_events", "requests", "other_lines"]
QUOTES = "\"'"


def find_inactive_users(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the users whose latest timestamped event is before ``cutoff``."""
    last_seen = (
        records.filter_not_null(events, "user_id")
        .groupBy("user_id")
        .agg(F.max("event_time").alias("latest"))
    )
    return last_seen.filter(col("latest") < timestamp_literal(cutoff)).select("user_id")


def _find_lines_to_erase(
    lines: DataFrame, users: DataFrame, user_count: int
) -> DataFrame:
    """Return the ``source_file``, ``pos`` and ``kind`` of each line to erase, parsing the logs only once."""

    def filter_by_users(df: DataFrame) -> DataFrame:
        return lookup(df, users, ["user_id"], "left_semi", user_count)

    is_record = col("verdict") == records.COUNTED
    fields = ["verdict", "log_type", "event_time", "ip", "user_id", "session_id"]
    raw_line = when(~is_record, col("line")).alias("line")
    parsed = materialize(records.classify(lines).select(*LOG_ORDER, *fields, raw_line))

    events = parsed.filter(is_record & ~records.is_request())
    sessions = filter_by_users(events).select("session_id").distinct()
    anonymous_events = lookup(
        events.filter("user_id is null"), sessions, ["session_id"], "left_semi"
    )
    unparsed_lines = (
        parsed.filter(~is_record)
        .select(*LOG_ORDER, "line")
        .unionByName(lines.filter(~keys.is_routed()))
    )
    quoted_ids = unparsed_lines.withColumn(
        "user_id", explode(_extract_quoted_ids(users))
    )
    matches = [
        filter_by_users(events),
        anonymous_events,
        filter_by_users(request_user_attribution(parsed.filter(is_record))),
        filter_by_users(quoted_ids),
    ]
    positions = [
        df.select(*LOG_ORDER, lit(kind).alias("kind"))
        for kind, df in zip(ERASURE_KINDS, matches)
    ]
    return reduce(DataFrame.union, positions).distinct()


def _extract_quoted_ids(users: DataFrame) -> Column:
    """Extract candidate user IDs from between matching quotes in ``line``. IDs may themselves contain quotes."""

    def extract_quoted(quote: str, inner_quotes: int) -> Column:
        def join_segments(segments: Column) -> Column:
            starts = F.slice(
                segments, 1, greatest(size(segments) - inner_quotes - 2, lit(0))
            )
            return transform(
                starts,
                lambda _, i: array_join(
                    F.slice(segments, i + 2, inner_quotes + 1), quote
                ),
            )

        return let(split("line", quote), join_segments)

    quote_counts = users.agg(
        *(collect_set(regexp_count("user_id", lit(quote))) for quote in QUOTES)
    ).first()
    return array_distinct(
        concat(
            *(
                extract_quoted(quote, n)
                for quote, counts in zip(QUOTES, quote_counts)
                for n in {0, *counts}
            )
        )
    )


class ErasureJob:
    """A single erasure that writes a new ``store`` and recomputed summaries to a dedicated ``destination``."""

    def __init__(self, spark: SparkSession, destination: str):
        self._place = Location(spark, destination)

    @property
    def store(self) -> str | None:
        """The directory with the remaining ``log_lines`` and the ``log_files``, or None until it is published."""
        return next(
            (f"{self._place.path}/{name}" for name in self._place.published("store-")),
            None,
        )

    def run(
        self, files: DataFrame, lines: DataFrame, users: DataFrame, clock: datetime
    ) -> DataFrame:
        """Copy the logs without the lines linked to ``users`` (by ``user_id``), and return a row per affected file.

        The ``ERASURE_KINDS`` are: the users' events; anonymous events in their sessions; requests attributed to them;
        and lines in any file that are not valid records but contain a user ID directly enclosed in quotes.
        ``kept_lines`` is counted from the new store, and files that can now be summarised get recomputed metrics.

        The input is not modified; its owner is responsible for replacing it. Rerunning resumes an interrupted run.
        """
        spark = self._place.spark
        users = users.select("user_id").dropna().distinct()
        checksum = F.hex(zeroifnull(bit_xor(xxhash64("user_id"))))
        users, (user_count, checksum) = materialize_with_metric(
            users, struct(count("*"), checksum)
        )
        if not self.store:
            with self._place.publishing(f"store-{checksum}") as folder:
                self._write_store(
                    folder.path,
                    files,
                    lines,
                    _find_lines_to_erase(lines, users, user_count),
                )
        elif not self._place.published(f"store-{checksum}-"):
            raise ValueError(f"{self._place.path} holds the erasure of other users")

        erased_by_file = spark.read.parquet(
            literal_path(f"{self.store}/erased_places.parquet")
        ).groupBy("source_file")
        affected_files = materialize(
            erased_by_file.agg(
                *(count_if(col("kind") == kind).alias(kind) for kind in ERASURE_KINDS)
            )
        )
        remaining_lines = filter_lines_by_files(
            read_lines(spark, self.store), affected_files
        )
        file_listing = read_files(spark, self.store).join(
            affected_files, "source_file", "left_semi"
        )
        recomputed_metrics = process_files(
            file_listing, remaining_lines, self._place.path, clock
        ).report.read()
        line_counts = affected_files.join(
            remaining_lines.groupBy("source_file").count(), "source_file", "left"
        )
        columns = [
            "source_file",
            *ERASURE_KINDS,
            "zeroifnull(count) as kept_lines",
            *METRIC_COLUMNS,
        ]
        return line_counts.join(recomputed_metrics, "source_file", "left").selectExpr(
            *columns
        )

    @staticmethod
    def _write_store(
        store: str, files: DataFrame, lines: DataFrame, lines_to_erase: DataFrame
    ) -> None:
        lines_to_erase, erase_count = materialize_with_metric(
            lines_to_erase, count("*"), f"{store}/erased_places.parquet"
        )
        line_key = struct(*LOG_ORDER)
        # The Bloom filter lets nearly all lines bypass the anti join and go straight from the scan to the output.
        is_candidate = bloom_might_contain(
            line_key, lines_to_erase.select(line_key), erase_count
        )
        false_positives = lookup(
            lines.filter(is_candidate),
            lines_to_erase,
            LOG_ORDER,
            "left_anti",
            erase_count,
        )
        lines.filter(~is_candidate).unionByName(false_positives).write.parquet(
            f"{store}/log_lines.parquet", compression="zstd"
        )
        files.write.parquet(f"{store}/log_files.parquet")
