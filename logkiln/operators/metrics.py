"""Individual summary metrics as standalone tables, grouped by file or by any other columns.

These functions take parsed requests or events, so they also cover files that have no summary due to a fatal line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from logkiln.functions.app_format import FIELDS_WITH_DEFAULTS
from logkiln.functions.keys import ACCESS, APP, is_routed
from logkiln.functions.numbers import rounded_mean, split_for_exact_sum
from logkiln.operators.grouping import top_k
from logkiln.operators.ordered import with_row_number
from logkiln.operators.records import error_records
from logkiln.operators.summaries import MEAN_DECIMAL_PLACES, TOP_URLS

PER_FILE = ("source_file",)


def fill_empty_files(metrics: DataFrame, files: DataFrame, log_type: str) -> DataFrame:
    """Add zero-filled metrics for each listed file of ``log_type`` that has no records, matching its summary."""
    return metrics.join(
        files.filter(is_routed(log_type)).select("source_file"), "source_file", "full"
    ).fillna(0)


def count_totals(records: DataFrame, by: Sequence[str] = PER_FILE) -> DataFrame:
    """Count the ``total`` records and the ``errors`` in each group."""
    return records.groupBy(*by).agg(
        count("*").alias("total"), count_if("is_error").alias("errors")
    )


def counts(records: DataFrame, field: str, by: Sequence[str] = PER_FILE) -> DataFrame:
    """Count the ``records`` for each value of a field, such as ``status``, ``level`` or ``action``."""
    return records.groupBy(*by, field).agg(count("*").alias("records"))


def _mean_by_group(
    records: DataFrame, by: Sequence[str], field: str, decimal_places: int
) -> DataFrame:
    mean = rounded_mean(
        *map(F.sum, split_for_exact_sum("exact_latency", field)),
        count("*"),
        decimal_places,
    )
    return records.groupBy(*by).agg(mean.alias(f"avg_{field}"))


def mean_response_time(requests: DataFrame, by: Sequence[str] = PER_FILE) -> DataFrame:
    """Compute ``avg_response_time`` in seconds, rounded as in summaries."""
    return _mean_by_group(requests, by, "response_time", MEAN_DECIMAL_PLACES[ACCESS])


def mean_duration(events: DataFrame, by: Sequence[str] = PER_FILE) -> DataFrame:
    """Compute ``avg_duration_ms``, rounded as in summaries. An event without a duration counts as 0 ms."""
    return _mean_by_group(events, by, "duration_ms", MEAN_DECIMAL_PLACES[APP])


def _count_url_hits(requests: DataFrame) -> DataFrame:
    return requests.groupBy("source_file", "url").agg(
        count("*").alias("hits"), F.min("pos").alias("first_pos")
    )


def rank_urls(requests: DataFrame) -> DataFrame:
    """Rank each file's URLs by ``hits`` in the ``url_rank`` column, breaking ties by first occurrence."""
    hits = _count_url_hits(requests).withColumn("most_first", -col("hits"))
    return with_row_number(
        hits, ["source_file"], ["most_first", "first_pos"], "url_rank"
    ).drop("most_first")


def top_urls(requests: DataFrame, k: int = TOP_URLS) -> DataFrame:
    """Return each file's top ``k`` URLs, ordered as in ``rank_urls``, without ranking the rest."""
    return top_k(
        _count_url_hits(requests),
        ["source_file"],
        [desc("hits"), "first_pos"],
        k,
        "url_rank",
    )


def number_errors(events: DataFrame) -> DataFrame:
    """Return one row per application error, numbered from 1 by position within its file."""
    fields = ["time_text", "error_type", "error_message"]
    errors = error_records(events).select("source_file", "pos", *fields)
    numbered = with_row_number(errors, ["source_file"], ["pos"], "error_no")
    return numbered.select("source_file", "pos", "error_no", *fields)


def flag_applied_defaults(events: DataFrame) -> DataFrame:
    """Return each event's level, action and duration, with flags for the fields that were missing and defaulted."""
    flags = [
        col("absent")[field].alias(f"{field}_defaulted")
        for field in FIELDS_WITH_DEFAULTS
    ]
    return events.select("source_file", "pos", *FIELDS_WITH_DEFAULTS, *flags)
