"""Aggregate log lines into one summary per file.

``by`` lists the grouping columns that identify a file: its key or an upload ID. Lines are partially aggregated in
the tasks that read them, so a file of any size is summarised in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    expr,
    inline,
    isnull,
    lit,
    map_from_entries,
    min_by,
    sort_array,
    struct,
    try_element_at,
    when,
)

from logkiln.functions import keys, urls
from logkiln.functions.columns import reused
from logkiln.functions.keys import ACCESS, APP
from logkiln.functions.numbers import (
    EXACT_DECIMAL_TYPE,
    rounded_mean,
    split_for_exact_sum,
    sum_where,
)
from logkiln.operators import records
from logkiln.operators.tallies import MILLION

TOP_URLS = 5

# Decimal places of the mean response time (seconds) and of the mean duration (milliseconds).
MEAN_DECIMAL_PLACES = {ACCESS: 3, APP: 2}

METRIC_COLUMNS = ["total", "errors", "mean"]
_LATENCY_PARTS = ["latency_bulk", "latency_rest"]

COLLECTION_TYPES = {
    "counts": "map<string,bigint>",
    "top_urls": "map<string,bigint>",
    "actions": "map<string,bigint>",
    "error_records": "array<struct<timestamp:string,type:string,message:string>>",
}

# Published summary fields for each log type, in output order, mapped to their source columns.
SUMMARY_FIELDS = {
    ACCESS: {
        "total_requests": "total",
        "status_codes": "counts",
        "avg_response_time": "mean",
        "errors": "errors",
        "top_urls": "top_urls",
    },
    APP: {
        "total_events": "total",
        "log_levels": "counts",
        "actions": "actions",
        "errors": "error_records",
        "avg_duration_ms": "mean",
    },
}


def error_record() -> Column:
    """Build the struct that represents an application error in a summary."""
    return expr(
        "named_struct('timestamp', time_text, 'type', error_type, 'message', error_message)"
    )


@reused
def _latency_parts() -> dict[str, Column]:
    return dict(
        zip(
            _LATENCY_PARTS,
            split_for_exact_sum(
                "exact_latency", coalesce("response_time", "duration_ms")
            ),
        )
    )


def _latency_sums() -> list[Column]:
    """Return latency sums aliased to their input column names, so the results can be re-aggregated."""
    return [F.sum(part).alias(part) for part in _LATENCY_PARTS]


@reused
def _mean_latency() -> Column:
    sums = [col(name) for name in (*_LATENCY_PARTS, "total")]
    access_mean, app_mean = (
        rounded_mean(*sums, MEAN_DECIMAL_PLACES[log_type]) for log_type in (ACCESS, APP)
    )
    return when(records.is_request(), access_mean).otherwise(app_mean)


def _finalize_summaries(aggregated: DataFrame) -> DataFrame:
    # A file must be decoded before it can be parsed, so a null line takes precedence over other fatal lines.
    null_pos = col("no_text_pos")
    reason = when(null_pos.isNotNull(), records.null_line_reason(null_pos)).otherwise(
        col("reason")
    )
    result = aggregated.withColumns(
        {
            "mean": _mean_latency(),
            "reason": reason,
            "fatal_pos": coalesce(null_pos, "fatal_pos"),
        }
    )
    return result.drop(*_LATENCY_PARTS, "log_type", "no_text_pos")


@reused
def _metric_aggregates() -> list[Column]:
    verdict = col("verdict")
    fatal_pos = when(verdict == records.FATAL, col("pos"))
    # Aggregate the reason as an index, since a string in the aggregation buffer would force a sort of all lines.
    reasons = lit(list(records.FATAL_REASONS))
    first_reason_index = min_by(array_position(reasons, col("reason")), fatal_pos)
    return [
        count_if(verdict == records.COUNTED).alias("total"),
        count_if("is_error").alias("errors"),
        count_if(verdict == records.DROPPED).alias("dropped_lines"),
        count(fatal_pos).alias("fatal_lines"),
        F.min(fatal_pos).alias("fatal_pos"),
        try_element_at(reasons, first_reason_index.cast("int")).alias("reason"),
        F.min(when(isnull("line"), col("pos"))).alias("no_text_pos"),
        *_latency_sums(),
    ]


def figures(lines: DataFrame, by: Sequence[str] = ("source_file",)) -> DataFrame:
    """Compute the metrics of each non-empty file in a single aggregation.

    ``total``, ``errors`` and ``mean`` cover counted lines; ``dropped_lines`` and ``fatal_lines`` count the rest.
    ``fatal_pos`` and ``reason`` describe the first null line or, if there is none, the first fatal line.
    """
    classified = records.classify(lines).withColumns(_latency_parts())
    return _finalize_summaries(
        classified.groupBy(*by, "log_type").agg(*_metric_aggregates())
    )


@reused
def _facet_entries(list_errors: bool) -> Column:
    """Build an array with one entry for each summary facet that a line contributes to.

    Every record has exactly one ``counts`` entry, so that entry also carries the error flag and latency.
    """

    def make_entry(facet: str, name_col: str | None = None, **values: Column) -> Column:
        field_names = ("record", "is_error", *_LATENCY_PARTS)
        fields = [values.get(field, lit(None)).alias(field) for field in field_names]
        return struct(
            lit(facet).alias("facet"), expr(name_col or "null").alias("name"), *fields
        )

    measures = {"is_error": col("is_error"), **_latency_parts()}
    request_entries = [
        make_entry("counts", "status", **measures),
        make_entry("top_urls", "url"),
    ]
    event_entries = [
        make_entry("counts", "level", **measures),
        make_entry("actions", "action"),
    ]
    error_entry = make_entry(
        "error_records", record=struct("pos", error_record().alias("error"))
    )
    return (
        when(col("verdict") == records.FATAL, array(make_entry("fatal", "reason")))
        .when(records.is_request(), array(*request_entries))
        .when(col("is_error") & lit(list_errors), array(*event_entries, error_entry))
        .otherwise(array(*event_entries))
    )


@reused
def _summary_aggregates() -> list[Column]:
    def when_facet(facet: str, value: Column) -> Column:
        return when(col("facet") == facet, value)

    def collect_counts(facet: str, sort_col: str) -> Column:
        entries = collect_list(
            when_facet(facet, struct(sort_col, struct("name", "hits").alias("entry")))
        )
        return map_from_entries(sort_array(entries)["entry"]).alias(facet)

    fatal_pos = when_facet("fatal", col("first_pos"))
    return [
        sum_where(col("facet") == "counts", "hits").alias("total"),
        F.sum("errors").alias("errors"),
        F.min(fatal_pos).alias("fatal_pos"),
        min_by("name", fatal_pos).alias("reason"),
        F.min(
            when(col("name").isin(records.UNREADABLE, records.INVALID_UTF8), fatal_pos)
        ).alias("no_text_pos"),
        collect_counts("counts", "first_pos"),
        collect_counts("top_urls", "rank"),
        collect_counts("actions", "first_pos"),
        sort_array(collect_list("record"))["error"].alias("error_records"),
        *_latency_sums(),
    ]


def summaries(
    lines: DataFrame,
    by: Sequence[str] = ("source_file",),
    top_urls: int = TOP_URLS,
    only: str | None = None,
    list_errors: bool = True,
) -> DataFrame:
    """Compute the full summary of each file that has a counted or fatal line, in a single scan.

    ``only`` restricts the result to one log type. In addition to ``total``, ``errors``, ``mean``, ``fatal_pos``
    and ``reason`` (see ``figures``), the result has:

    * ``counts`` (by status or by level) and ``actions``: maps ordered by first occurrence;
    * ``top_urls``: a map ordered by descending request count, with ties broken by first occurrence;
    * ``error_records``: all error records in line order, or empty if ``list_errors`` is false. This is the only
      value that grows with file size; ``metrics.number_errors`` returns the same data as one row per record.

    Input with a ``facet`` column was partially pre-aggregated at read time; see ``tallies``.
    """
    if "facet" not in lines.columns:
        entries = _line_entries(lines, by, only, list_errors)
    elif top_urls > TOP_URLS:
        raise ValueError(
            f"tallied lines keep only the {TOP_URLS} busiest URLs of a file"
        )
    else:
        is_raw_line = isnull("facet")
        entries = _line_entries(lines.filter(is_raw_line), by, only, list_errors)
        entries = entries.unionByName(
            _preaggregated_entries(lines.filter(~is_raw_line), by, only),
            allowMissingColumns=True,
        )
    facet_counts = entries.groupBy(*by, "log_type", "facet", "name", "record").agg(
        F.sum("hits").alias("hits"),
        F.min("pos").alias("first_pos"),
        F.sum(when(col("is_error"), col("hits")).otherwise(0)).alias("errors"),
        *_latency_sums(),
    )
    facet_counts = (
        facet_counts.withColumn("rank", lit(1))
        if only == APP
        else _keep_top_urls(facet_counts, by, top_urls)
    )
    return _finalize_summaries(
        facet_counts.groupBy(*by, "log_type").agg(*_summary_aggregates())
    )


def _line_entries(
    lines: DataFrame, by: Sequence[str], only: str | None, list_errors: bool
) -> DataFrame:
    classified = records.classify(lines, only).filter(col("verdict") != records.DROPPED)
    return classified.select(
        *by,
        "log_type",
        "pos",
        lit(1).alias("hits"),
        inline(_facet_entries(list_errors)),
    )


def _preaggregated_entries(
    partial_counts: DataFrame, by: Sequence[str], only: str | None
) -> DataFrame:
    """Convert pre-aggregated rows to the columns of ``_line_entries``. These rows are never error records."""
    typed = partial_counts.withColumn("log_type", keys.log_type())
    is_status = records.is_request() & (col("facet") == "counts")
    latency = (
        lit(0.0),
        (col("millionths") * lit(Decimal(1) / MILLION)).cast(EXACT_DECIMAL_TYPE),
    )
    return (typed.filter(col("log_type") == only) if only else typed).select(
        *by,
        *("log_type", "pos", "hits", "facet", "name"),
        when(is_status, urls.is_error("name")).alias("is_error"),
        *(value.alias(part) for part, value in zip(_LATENCY_PARTS, latency)),
    )


def _keep_top_urls(
    facet_counts: DataFrame, by: Sequence[str], top_urls: int
) -> DataFrame:
    """Add a per-file ``rank`` and keep the top URLs. Non-URL entries all tie at rank 1, and the URLs follow.

    Spark also applies the rank limit before the shuffle, and the final per-file aggregation needs no extra shuffle.
    """
    is_url = col("facet") == "top_urls"
    file_window = Window.partitionBy(*by).orderBy(
        when(is_url, -col("hits")), when(is_url, col("first_pos"))
    )
    return facet_counts.withColumn("rank", dense_rank().over(file_window)).filter(
        col("rank") <= 1 + top_urls
    )


def _collect_error_records() -> Column:
    """Return an aggregate that collects a file's ``error_records`` in line order."""
    record = when(col("is_error"), struct("pos", error_record().alias("error")))
    return sort_array(collect_list(record))["error"].alias("error_records")


def collect_errors_by_file(lines: DataFrame) -> DataFrame:
    """Collect ``error_records`` for each application log with errors and no fatal line, in one scan and one shuffle."""
    is_fatal = col("verdict") == records.FATAL
    error_lines = records.classify(lines, APP).filter(is_fatal | col("is_error"))
    errors_by_file = error_lines.groupBy("source_file").agg(
        _collect_error_records(), bool_or(is_fatal).alias("has_failed")
    )
    return errors_by_file.filter("not has_failed").drop("has_failed")


def app_summaries(lines: DataFrame, by: Sequence[str] = ("source_file",)) -> DataFrame:
    """Compute ``summaries`` for application logs whose lines are stored and therefore cheap to rescan.

    A second scan parses only the lines that may contain an error and groups them directly by file.
    """
    counts = summaries(lines, by, only=APP, list_errors=False).drop("error_records")
    # A sort-merge join keeps the error lists partitioned by file, so a later join to the listing does not reshuffle them.
    errors = (
        records.error_records(records.events(lines))
        .groupBy(*by)
        .agg(_collect_error_records())
        .hint("merge")
    )
    return counts.join(errors, list(by), "left").withColumn(
        "error_records", coalesce("error_records", array())
    )


def published_fields(log_type: str) -> list[Column]:
    """Return the summary columns for a log type, aliased and ordered to match its published schema."""
    return [
        col(column).alias(name) for name, column in SUMMARY_FIELDS[log_type].items()
    ]
