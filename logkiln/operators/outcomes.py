"""Processing outcomes and summaries for files, uploads and notified keys.

The outcomes are ``ignored`` (not a log file), ``skipped`` (a log of unknown type), ``failed`` (with a
``reason``), ``abandoned`` (notifications only) and ``processed``. Only processed rows have a summary; if no
lines were counted, it contains zeros and empty collections.

``measure`` is ``summaries.summaries`` for full summaries, or the cheaper ``summaries.figures``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from logkiln.functions import keys
from logkiln.functions.columns import reused
from logkiln.functions.times import timestamp_literal
from logkiln.operators.grouping import lookup
from logkiln.operators.summaries import (
    COLLECTION_TYPES,
    METRIC_COLUMNS,
    figures,
    summaries,
)
from logkiln.scratch import materialize
from logkiln.sources.folder import LogFolder, run_on_lines
from logkiln.sources.uploads import get_content_error, split_and_repartition_uploads

IGNORED = "ignored"
SKIPPED = "skipped"
FAILED = "failed"
ABANDONED = "abandoned"
PROCESSED = "processed"

FILE_VERSION_COLUMNS = ["source_file", "size_bytes", "modified_at"]

# The unique key of a notification record, and the columns reported for each record.
RECORD_KEY_TYPES = {"message_id": "bigint", "record_no": "int"}
RECORD_REPORT_COLUMNS = [
    *RECORD_KEY_TYPES,
    "source_file",
    "outcome",
    "reason",
    *METRIC_COLUMNS,
]

SummaryFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


def is_processed() -> Column:
    return col("outcome") == PROCESSED


@reused
def _outcome() -> Column:
    return (
        when(~keys.is_selected(), IGNORED)
        .when(isnotnull("reason"), FAILED)
        .when(col("log_type") == keys.UNKNOWN, SKIPPED)
        .otherwise(PROCESSED)
    )


@reused
def _summary_if_processed() -> dict[str, Column]:
    defaults = {name: lit(0) for name in METRIC_COLUMNS}
    for name, data_type in COLLECTION_TYPES.items():
        defaults[name] = (
            create_map() if data_type.startswith("map") else array()
        ).cast(data_type)
    processed = is_processed()
    return {
        name: when(processed, coalesce(name, default))
        for name, default in defaults.items()
    }


def _with_outcome(df: DataFrame, outcome: Column) -> DataFrame:
    if "problem" in df.columns:
        df = df.withColumn("reason", coalesce("problem", "reason")).drop("problem")
    summary_cols = {
        name: value
        for name, value in _summary_if_processed().items()
        if name in df.columns
    }
    return (
        df.withColumn("log_type", keys.log_type())
        .withColumn("outcome", outcome)
        .withColumns(summary_cols)
    )


def _join_summaries(files: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Left-join summaries to files using a sort-merge join.

    Summaries are never broadcast: when tasks read files directly, Spark's size estimate covers only the listing.
    """
    return files.join(summary_df.hint("merge"), "source_file", "left")


def file_outcomes(
    files: DataFrame, lines: DataFrame, measure: SummaryFunction = summaries
) -> DataFrame:
    """Add ``log_type``, ``outcome`` and summary columns to ``files``. Lines from unlisted files are excluded.

    If the listing has a ``problem`` column, a non-null value fails the file with that reason.
    """
    return _with_outcome(
        _join_summaries(files, measure(lines, ["source_file"])), _outcome()
    )


def upload_outcomes(
    uploads: DataFrame, measure: SummaryFunction = summaries
) -> DataFrame:
    """Return one row per log file upload, without its content. Each version of a key is processed independently."""
    selected = uploads.filter(keys.is_selected())
    summary_df = measure(
        split_and_repartition_uploads(selected.filter(keys.is_routed())), ["upload_id"]
    )
    validated = selected.withColumn("problem", get_content_error()).drop("file_content")
    return _with_outcome(validated.join(summary_df, "upload_id", "left"), _outcome())


def arrival_outcomes(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Like ``file_outcomes``, but a log of unknown type fails if any line is not valid text, as an upload would."""
    # Lines are only validated for known log types. A non-text line fails both types, so route it as an app log.
    routing_key = when(keys.is_routed(), col("source_file")).when(
        isnull("line"), f"logs/{keys.APP}.log"
    )
    summary_df = summaries(
        lines.withColumns({"key": col("source_file"), "source_file": routing_key}),
        ["key"],
    )
    return _with_outcome(
        _join_summaries(files, summary_df.withColumnRenamed("key", "source_file")),
        _outcome(),
    )


def notification_outcomes(
    manifest: DataFrame, files: DataFrame | None, lines: DataFrame | LogFolder
) -> DataFrame:
    """Return one row per notification record. Records after the first failure in a message are abandoned.

    Only notified files are parsed, each once, regardless of how many records reference it. If ``lines`` is a folder,
    ``files`` may be None, in which case only the notified keys are looked up. The ``manifest`` is read twice.
    """
    notified = (
        lines.find(manifest)
        if files is None
        else materialize(files.join(manifest, "source_file", "left_semi"))
    )

    def with_summaries(lines_df: DataFrame) -> DataFrame:
        summary_df = _join_summaries(
            notified.selectExpr("source_file", "true as found"), summaries(lines_df)
        )
        return lookup(manifest, summary_df, ["source_file"], "left")

    is_selected = keys.is_selected()
    failure_reason = (
        when(~is_selected, None)
        .when(isnull("bucket") | isnull("source_file"), "malformed_record")
        .when(isnull("found"), "missing_file")
        .otherwise(col("reason"))
    )
    records = run_on_lines(lines, notified, with_summaries, by_name=True).withColumn(
        "reason", failure_reason
    )

    # Each window partition holds only the records of a single message body.
    preceding = (
        Window.partitionBy("message_id")
        .orderBy("record_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_prior_failure = col("stopped")
    records = records.withColumn("stopped", count("reason").over(preceding) > 0)
    records = records.withColumns(
        {name: when(~has_prior_failure, col(name)) for name in ("reason", "fatal_pos")}
    )
    outcome = (
        when(~is_selected, IGNORED)
        .when(has_prior_failure, ABANDONED)
        .otherwise(_outcome())
    )
    return _with_outcome(records, outcome).drop("found", "stopped")


def build_run_report(
    files: DataFrame, lines: DataFrame, run_time: datetime
) -> DataFrame:
    """Report each file's outcome and its number of counted, dropped and fatal lines."""

    def count_lines(lines_df: DataFrame, by: Sequence[str]) -> DataFrame:
        return figures(lines_df, by).withColumn("counted_lines", col("total"))

    is_parsed = col("outcome").isin(PROCESSED, FAILED)
    count_cols = ("counted_lines", "dropped_lines", "fatal_lines")
    return file_outcomes(files, lines, count_lines).select(
        "source_file",
        "log_type",
        "outcome",
        "reason",
        "fatal_pos",
        when(
            is_processed(), keys.output_key("log_type", timestamp_literal(run_time))
        ).alias("output_key"),
        *[when(is_parsed, zeroifnull(name)).alias(name) for name in count_cols],
    )


def version_columns(files: DataFrame) -> list[str]:
    """Return the listing columns that identify a file version."""
    return [
        name for name in [*FILE_VERSION_COLUMNS, "change_tag"] if name in files.columns
    ]


def find_changed_files(files: DataFrame, seen: DataFrame) -> DataFrame:
    """Return log files whose size and modification time are not in ``seen``, with ``change`` set to new or changed.

    If both sides have a ``change_tag``, it must also match. A row of ``seen`` without a tag matches any tag.
    """
    join_conditions = [
        col(f"files.{name}") == col(f"seen.{name}") for name in FILE_VERSION_COLUMNS
    ]
    if "change_tag" in set(files.columns) & set(seen.columns):
        join_conditions.append(
            expr("coalesce(files.change_tag = seen.change_tag, true)")
        )
    seen_versions = seen.select(*version_columns(seen)).distinct().alias("seen")
    unseen = (
        files.filter(keys.is_selected())
        .alias("files")
        .join(seen_versions, join_conditions, "left_anti")
    )
    seen_files = (
        seen.select("source_file").distinct().withColumn("change", lit("changed"))
    )
    return unseen.join(seen_files, "source_file", "left").fillna({"change": "new"})
