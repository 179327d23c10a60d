"""Reports built from file metadata and summaries, without reading log contents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    date_add,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from logkiln.functions import keys
from logkiln.functions.json_values import to_compact_json
from logkiln.functions.numbers import sum_or_zero, sum_where
from logkiln.functions.times import utc_day


def log_file_listing(files: DataFrame) -> DataFrame:
    """List the log files among the storage keys, with the log type inferred from each name."""
    log_type = keys.log_type().alias("log_type")
    return files.filter(keys.is_selected()).select(
        "source_file", log_type, "size_bytes", "modified_at"
    )


def storage_by_folder(files: DataFrame) -> DataFrame:
    """Return recursive file and byte totals for every folder, including how many bytes no job processes."""
    path_parts = split("source_file", "/")
    folder = concat(array_join(F.slice(path_parts, 1, "depth"), "/"), lit("/"))
    return (
        files.filter(col("source_file").contains("/"))
        .withColumn("depth", explode(sequence(lit(1), size(path_parts) - 1)))
        .groupBy(folder.alias("folder"), "depth")
        .agg(
            count("*").alias("files"),
            sum_or_zero("size_bytes").alias("bytes"),
            sum_where(~keys.is_routed(), "size_bytes").alias("unprocessed_bytes"),
            F.max("modified_at").alias("last_modified_at"),
        )
    )


def storage_held_daily(files: DataFrame, retention_days: int = 30) -> DataFrame:
    """Return end-of-day file and byte totals if files expire after ``retention_days``, to estimate that policy's cost."""
    daily_uploads = files.groupBy(utc_day("modified_at").alias("upload_day")).agg(
        count("*").alias("files"), sum_or_zero("size_bytes").alias("bytes")
    )
    return (
        daily_uploads.withColumn(
            "age", explode(sequence(lit(0), lit(retention_days - 1), lit(1)))
        )
        .groupBy(date_add("upload_day", "age").alias("day"))
        .agg(
            sum_where(col("age") == 0, "bytes").alias("uploaded_bytes"),
            F.sum("files").alias("held_files"),
            sum_or_zero("bytes").alias("held_bytes"),
        )
    )


def notification_reconciliation(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Reconcile notifications with log files, setting ``state`` to no_file, never_notified, stale, repeated or ok."""
    notifications = (
        manifest.filter(keys.is_selected())
        .groupBy("source_file")
        .agg(
            count("*").alias("notices"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
    state = (
        when(isnull("modified_at"), "no_file")
        .when(isnull("notices"), "never_notified")
        .when(col("last_sent_at") < col("modified_at"), "stale")
        .when(col("notices") > 1, "repeated")
        .otherwise("ok")
    )
    return notifications.join(
        files.filter(keys.is_selected()), "source_file", "full"
    ).select(
        "source_file",
        zeroifnull("notices").alias("notices"),
        "first_sent_at",
        "last_sent_at",
        state.alias("state"),
    )


def summary_output_keys(processed_uploads: DataFrame) -> DataFrame:
    """Return each time-based output key, its visible upload under last-write-wins, and the line total overwritten."""
    return (
        processed_uploads.groupBy(
            keys.output_key("log_type", "uploaded_at").alias("output_key"), "log_type"
        )
        .agg(
            count("*").alias("summaries"),
            F.sum("total").alias("total"),
            F.max(struct("uploaded_at", "upload_id", "source_file", "total")).alias(
                "last"
            ),
        )
        .selectExpr(
            "output_key",
            "log_type",
            "summaries",
            "last.upload_id as visible_upload_id",
            "last.source_file as visible_source_file",
            "total - last.total as hidden_total",
        )
    )


def summary_daily_rollup(summaries: DataFrame, files: DataFrame) -> DataFrame:
    """Roll up per-file summaries by upload day and log type; ``mean`` is weighted by each file's total."""
    dated = summaries.join(
        files.select("source_file", utc_day("modified_at").alias("upload_day")),
        "source_file",
    )
    group_cols = ["upload_day", "log_type"]

    # Explode to one row per entry in counts. Only a file's first row contributes file-level metrics, to avoid double counting.
    exploded = dated.select(
        "*", posexplode_outer("counts").alias("index", "name", "hits")
    )
    file_metrics = {
        "files": lit(1),
        "zero_files": (col("total") == 0).cast("int"),
        "total": col("total"),
        "errors": col("errors"),
        "weighted": col("mean") * col("total"),
    }
    is_first = zeroifnull("index") == 0
    per_name = exploded.groupBy(*group_cols, "name").agg(
        F.sum("hits").alias("hits"),
        *[
            sum_where(is_first, value).alias(name)
            for name, value in file_metrics.items()
        ],
    )
    entries = sort_array(collect_list(when(isnotnull("name"), struct("name", "hits"))))
    daily = per_name.groupBy(*group_cols).agg(
        *[F.sum(name).alias(name) for name in file_metrics],
        to_compact_json(map_from_entries(entries)).alias("counts"),
    )
    mean = try_divide("weighted", "total").alias("mean")
    return daily.select(
        *group_cols, "files", "zero_files", "total", "errors", mean, "counts"
    )
