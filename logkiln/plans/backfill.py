"""Backfill a clean records table from the raw store, recovering records the summaries missed and removing duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from logkiln.functions import access_format, app_format, keys
from logkiln.functions.columns import once
from logkiln.functions.numbers import sum_or_zero, sum_where
from logkiln.functions.times import utc_day
from logkiln.operators.grouping import lookup
from logkiln.operators.membership import bloom_might_contain
from logkiln.operators.records import (
    EVENT_COLUMNS,
    FATAL_REASONS,
    LOG_ORDER,
    REQUEST_COLUMNS,
)
from logkiln.scratch import materialize, materialize_with_count
from logkiln.sinks.table import Table

GROUP_COLUMNS = ["day", "record_type"]
FIELDS = [
    name
    for name in dict.fromkeys(REQUEST_COLUMNS + EVENT_COLUMNS)
    if name not in LOG_ORDER
]


def _classify_by_content(lines: DataFrame) -> DataFrame:
    """Parse each line by its content, regardless of its file key, and add the ``is_counted`` and ``is_fatal`` flags."""
    is_app_candidate = keys.is_routed(keys.APP) | col("line").rlike(r"^\s*\{")
    parsed = app_format.parse(access_format.parse(lines), only_if=is_app_candidate)
    access_error = access_format.problem()
    app_error = app_format.problem()
    is_recovered = (
        access_error == access_format.DROP_REASON
    ) & access_format.is_lenient_request()
    line_format = (
        when(access_error.isNull(), "strict")
        .when(app_error.isNull(), "event")
        .when(is_recovered, "lenient")
    )
    fields_by_format = {
        "strict": access_format.fields(),
        "event": app_format.fields(),
        "lenient": access_format.lenient_fields(),
    }
    fields = [
        coalesce(
            *(
                when(col("form") == fmt, cols[name])
                for fmt, cols in fields_by_format.items()
                if name in cols
            )
        ).alias(name)
        for name in FIELDS
    ]
    routed_error = when(keys.is_routed(keys.ACCESS), access_error).when(
        keys.is_routed(keys.APP), app_error
    )
    parsed = parsed.withColumn("form", once(line_format)).withColumn(
        "problem", once(routed_error.otherwise("not_routed"))
    )
    return parsed.select(
        *LOG_ORDER,
        *fields,
        when(col("form") == "event", keys.APP)
        .otherwise(keys.ACCESS)
        .alias("record_type"),
        unhex(sha2("line", 256)).alias("digest"),
        isnull("problem").alias("is_counted"),
        (isnull("line") | col("problem").isin(*FATAL_REASONS)).alias("is_fatal"),
    )


def _flag_reported(records: DataFrame, summarised_files: DataFrame) -> DataFrame:
    """Add ``is_reported``, which is true for counted rows whose file is in ``summarised_files``."""
    joined = records.join(
        summarised_files.withColumn("has_summary", lit(True)), "source_file", "left"
    )
    return joined.withColumn(
        "is_reported", col("is_counted") & isnotnull("has_summary")
    )


def _flag_kept_after_dedup(
    records: DataFrame, summarised_files: DataFrame
) -> DataFrame:
    """Add ``is_kept``, which is true for records that survive deduplication across files.

    Unique lines are always kept, so they bypass the joins. A Bloom filter on 64-bit hashes finds the candidate
    duplicates, which are then compared by full digest.
    """
    fingerprint = xxhash64("digest")
    occurrences = records.groupBy(fingerprint.alias("fingerprint")).count()
    may_be_duplicate = bloom_might_contain(
        fingerprint,
        *materialize_with_count(occurrences.filter("count > 1").drop("count")),
    )
    candidates = records.filter(may_be_duplicate)

    priority = struct(~col("is_reported"), "source_file")
    owners = _flag_reported(candidates, summarised_files).groupBy("digest")
    owners = owners.agg(F.min(priority).alias("owner"), F.max(priority).alias("last"))
    duplicate_owners = owners.filter("owner < last").selectExpr(
        "digest", "owner.source_file as owner"
    )
    candidates = lookup(candidates, duplicate_owners, ["digest"], "left")
    candidates = candidates.withColumn(
        "is_kept", expr("coalesce(owner = source_file, true)")
    ).drop("owner")
    return (
        records.filter(~may_be_duplicate)
        .withColumn("is_kept", lit(True))
        .unionByName(candidates)
    )


def backfill_records(files: DataFrame, lines: DataFrame, destination: str) -> DataFrame:
    """Store the clean, timed records in ``<destination>/clean_records``, and restate the totals by day and type.

    Records were ``reported`` if a summary counts them. Where several files hold the same line, only one keeps its
    occurrences: one in which it was reported, and then that with the smallest key. ``duplicates`` were reported but
    are not kept, ``restored`` records are kept but were not reported, and ``corrected`` counts the table's rows.
    """
    classified = materialize(_classify_by_content(lines))
    summarised_files = materialize(
        files.join(classified.filter("is_fatal"), "source_file", "left_anti").select(
            "source_file"
        )
    )
    records = _flag_kept_after_dedup(
        classified.filter("event_time is not null"), summarised_files
    ).withColumn("day", utc_day("event_time"))

    table = Table(
        lines.sparkSession,
        f"{destination}/clean_records",
        partition_by=["record_type", "day"],
    )
    table.replace(records.filter("is_kept").select(*LOG_ORDER, *FIELDS, *GROUP_COLUMNS))
    conditions = {
        "reported": "is_reported",
        "duplicates": "is_reported and not is_kept",
        "restored": "is_kept and not is_reported",
    }
    file_counts = _flag_reported(
        records.groupBy("source_file", *GROUP_COLUMNS, "is_counted", "is_kept").count(),
        summarised_files,
    )
    totals = file_counts.groupBy(*GROUP_COLUMNS).agg(
        *(sum_where(expr(conditions[name]), "count").alias(name) for name in conditions)
    )
    totals = totals.unionByName(
        table.read().selectExpr(*GROUP_COLUMNS, "1 as corrected"),
        allowMissingColumns=True,
    )
    return totals.groupBy(*GROUP_COLUMNS).agg(
        *(sum_or_zero(name).alias(name) for name in [*conditions, "corrected"])
    )
