"""Metadata derived from a file's object key. File content never determines whether or how a file is parsed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    contains,
    endswith,
    format_string,
    lit,
    lower,
    nullif,
    regexp_extract,
    startswith,
    substring_index,
    translate,
    when,
)

from logkiln.functions.columns import ColumnOrName, reused
from logkiln.functions.times import format_iso_timestamp

ACCESS, APP, UNKNOWN = LOG_TYPES = ["access", "app", "unknown"]

LOG_PREFIX, LOG_SUFFIX = "logs/", ".log"


def is_selected(key: ColumnOrName = "source_file") -> Column:
    """Check whether the key is a log file: under ``logs/`` at any depth, and ending in ``.log``."""
    return startswith(key, lit(LOG_PREFIX)) & endswith(key, lit(LOG_SUFFIX))


@reused
def log_type(key: str = "source_file") -> Column:
    """Classify the key as ``access`` or ``app`` by case-insensitive substring match, in that order; else ``unknown``."""

    def key_contains(keyword: str) -> Column:
        # Try an exact-case match first: this runs for every line, and most keys do not need lowercasing.
        return contains(key, lit(keyword)) | lower(key).contains(keyword)

    return (
        when(key_contains(ACCESS), ACCESS)
        .when(key_contains(APP), APP)
        .otherwise(UNKNOWN)
    )


@reused
def is_routed(*log_types: str) -> Column:
    """Check whether ``source_file`` is a log file of one of the given types (by default, any known type)."""
    return is_selected() & log_type().isin(*(log_types or (ACCESS, APP)))


def host(key: ColumnOrName = "source_file") -> Column:
    """Extract the host that wrote a file: the directory after the date in the key, or else the parent directory."""
    dir_after_date = regexp_extract(key, r"/[0-9]{4}-[0-9]{2}-[0-9]{2}/([^/]+)/", 1)
    return coalesce(
        nullif(dir_after_date, lit("")), regexp_extract(key, r"([^/]*)/[^/]*\z", 1)
    )


def output_key(summary_type: ColumnOrName, timestamp: ColumnOrName) -> Column:
    """Build a summary's output key: ``processed/<type>/<yyyyMMdd_HHmmss>_<type>_summary.json``, in UTC."""
    formatted_time = translate(
        substring_index(format_iso_timestamp(timestamp), ".", 1), "T-:", "_"
    )
    return format_string(
        "processed/%s/%s_%s_summary.json", summary_type, formatted_time, summary_type
    )
