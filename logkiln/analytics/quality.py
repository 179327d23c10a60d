"""Data quality checks for logs: malformed lines, misnamed or duplicate files, schema drift and late records."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    flatten,
    isnull,
    lead,
    lit,
    sha2,
    split,
    struct,
    transform,
    try_parse_json,
    unhex,
    when,
)

from logkiln.functions import access_format, app_format, keys, rare_json
from logkiln.functions.columns import once
from logkiln.functions.json_values import json_type, skeleton, get_variant_fields
from logkiln.functions.times import DAY, HOUR, seconds_between, utc_day
from logkiln.operators import records
from logkiln.operators.grouping import lookup
from logkiln.operators.ordered import with_running_aggregates
from logkiln.operators.spells import session_time_bucket
from logkiln.scratch import materialize

QUARANTINE_COLUMNS = ["source_file", "pos", "log_type", "reason", "line"]


def fatal_lines(lines: DataFrame) -> DataFrame:
    """Return every line that causes its file to fail, with the reason."""
    return (
        records.classify(lines)
        .filter(col("verdict") == records.FATAL)
        .select(*QUARANTINE_COLUMNS)
    )


def dropped_lines(lines: DataFrame) -> DataFrame:
    """Return every line excluded from summaries, with the reason and the share of its file that is dropped."""
    dropped = (
        records.classify(lines)
        .filter(col("verdict") == records.DROPPED)
        .select(*QUARANTINE_COLUMNS)
    )
    dropped = materialize(dropped)
    drop_counts = dropped.groupBy("source_file").agg(count("*").alias("lost"))
    # This second scan reads only the file keys, not the line text.
    line_counts = lines.groupBy("source_file").agg(count("*").alias("lines"))
    shares = drop_counts.join(line_counts, "source_file").selectExpr(
        "source_file", "lost / lines as file_drop_share"
    )
    return lookup(dropped, shares, ["source_file"])


def recovered_requests(lines: DataFrame) -> DataFrame:
    """Recover valid requests from dropped access log lines, which are excluded from all totals.

    These lines have an IPv6 or hostname client or an authenticated user, or lack a size or a response time.
    """
    dropped = records.classify(lines, keys.ACCESS).filter(
        col("verdict") == records.DROPPED
    )
    recoverable = dropped.withColumn("line", once("line")).filter(
        access_format.is_lenient_request()
    )
    fields = [
        "ip as client",
        "event_time",
        "method",
        "url",
        "status",
        "size",
        "response_time",
    ]
    return recoverable.withColumns(access_format.lenient_fields()).selectExpr(
        *records.LOG_ORDER, *fields
    )


def misrouted_files(lines: DataFrame) -> DataFrame:
    """Find files in which most lines parse as a different log type than the file name indicates."""
    parsed = access_format.parse(lines.filter(keys.is_selected()))
    parsed = app_format.parse(parsed, only_if=col("line").rlike(r"^\s*\{"))
    counts = parsed.groupBy("source_file").agg(
        count("*").alias("lines"),
        count_if(access_format.problem().isNull()).alias("access_lines"),
        count_if(app_format.problem().isNull()).alias("app_lines"),
    )
    half = col("lines") / 2
    content_type = when(col("access_lines") > half, keys.ACCESS).when(
        col("app_lines") > half, keys.APP
    )
    type_cols = [keys.log_type().alias("log_type"), content_type.alias("content_type")]
    file_types = counts.select(
        "source_file", *type_cols, "lines", "access_lines", "app_lines"
    )
    return file_types.filter("content_type != log_type")


def reshipped_file_overlap(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Find listed files that duplicate timestamped records from an earlier file, which inflates all totals.

    Each line is compared only with the earliest file that contains it, avoiding pairwise file comparisons.
    Lines are shuffled as SHA-256 digests.
    """
    digest = unhex(sha2("line", 256)).alias("digest")
    line_digests = records.filter_timestamped(records.counted(lines)).select(
        "source_file", digest
    )
    line_digests = materialize(
        line_digests.join(files.select("source_file", "modified_at"), "source_file")
    )
    file_order = struct("modified_at", "source_file")
    origins = line_digests.groupBy("digest").agg(
        F.min(file_order).alias("origin"), F.max(file_order).alias("last")
    )
    earlier_file = when(col("origin") < file_order, col("origin"))
    return (
        lookup(
            line_digests,
            origins.filter("origin < last").drop("last"),
            ["digest"],
            "left",
        )
        .groupBy("source_file")
        .agg(
            count("*").alias("timed_lines"),
            count(earlier_file).alias("reshipped_lines"),
            F.min(earlier_file)["source_file"].alias("first_source"),
        )
        .filter("reshipped_lines > 0")
        .withColumn("all_reshipped", expr("reshipped_lines = timed_lines"))
    )


def _with_field_signatures(skeletons: DataFrame) -> DataFrame:
    """Add one ``label`` row, ``<depth> <type> <field>``, for each root object (depth 0) and its fields up to depth 2.

    The rare objects that Spark's parser rejects because of nesting depth or key length are decoded in Python.
    """
    parsed = skeletons.withColumn(
        "label", once(_variant_field_signatures(try_parse_json("skeleton")))
    )
    fallback = rare_json.decode_json_where(
        isnull("label"), col("skeleton"), _fallback_field_signatures, "string"
    )
    # Deduplicate: keys may contain dots, so two nested fields of one event can have the same signature.
    signatures = array_prepend(array_distinct(coalesce("label", fallback)), "0 object ")
    return parsed.withColumn("label", explode(signatures))


def _variant_field_signatures(value: Column) -> Column:
    def build_signature(*entries: Column) -> Column:
        field = concat_ws(".", *[entry["key"] for entry in entries])
        return concat_ws(
            " ", lit(str(len(entries))), json_type(entries[-1]["value"]), field
        )

    def build_nested_signatures(parent: Column) -> Column:
        children = transform(
            get_variant_fields(parent["value"]),
            lambda child: build_signature(parent, child),
        )
        return array_prepend(coalesce(children, array()), build_signature(parent))

    return flatten(transform(get_variant_fields(value), build_nested_signatures))


def _fallback_field_signatures(event: dict[str, Any]) -> list[str]:
    objects = {name: value for name, value in event.items() if isinstance(value, dict)}
    fields = [(1, name, value) for name, value in event.items()]
    fields += [
        (2, f"{parent}.{name}", value)
        for parent, inner in objects.items()
        for name, value in inner.items()
    ]
    return [
        f"{depth} {rare_json.get_json_type(value)} {rare_json.to_text(field)}"
        for depth, field, value in fields
    ]


def app_schema_drift(events: DataFrame) -> DataFrame:
    """Return the fields observed in events, two levels deep, with their JSON types and first and last seen times.

    Events are pre-aggregated by JSON skeleton, so only the few distinct structures are parsed.
    """
    occurrence_aggs = [
        F.sum("events").alias("events"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    fields = materialize(
        events.selectExpr(
            "line", "1 as events", "event_time as first_seen", "event_time as last_seen"
        )
        .groupBy(skeleton("line").alias("skeleton"))
        .agg(*occurrence_aggs)
        .transform(_with_field_signatures)
        .withColumn("label", split("label", " ", 3))
        .groupBy(
            *map(
                expr,
                [
                    "int(label[0]) as depth",
                    "label[2] as field",
                    "label[1] as json_type",
                ],
            )
        )
        .agg(*occurrence_aggs)
    )
    share = col("events") / fields.filter("depth = 0").select("events").scalar()
    return fields.filter("depth > 0").select(
        "depth",
        "field",
        "json_type",
        "events",
        share.alias("share"),
        "first_seen",
        "last_seen",
    )


def delivery_lag_daily(
    files: DataFrame, lines: DataFrame, late_after: int = HOUR
) -> DataFrame:
    """Compute daily ingestion lag and disorder (how far a record's time is behind earlier lines in its file)."""
    times = records.filter_timestamped(records.counted(lines)).select(
        "log_type", *records.TIME_ORDER
    )
    times = with_running_aggregates(
        times, ["source_file"], ["pos"], {"latest_so_far": (F.max, "event_time")}
    )
    lag = seconds_between("event_time", "modified_at")
    disorder = seconds_between("event_time", "latest_so_far")
    return (
        times.join(files, "source_file")
        .groupBy(utc_day("event_time").alias("day"), "log_type")
        .agg(
            count("*").alias("records"),
            avg(lag).alias("mean_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
            count_if(lag > late_after).alias("late_records"),
            count_if(disorder > 0).alias("out_of_order_records"),
            F.max(disorder).alias("max_disorder_seconds"),
        )
    )


def host_log_gaps(
    files: DataFrame,
    lines: DataFrame,
    max_silence: int = 6 * HOUR,
    max_age: int = 365 * DAY,
    max_lead: int = DAY,
) -> DataFrame:
    """Find gaps of more than ``max_silence`` seconds in a host's logs, which indicate downtime or lost logs.

    If a host never resumes logging, its gap is marked ``is_ongoing`` and ends at the last record of any host. Records
    more than ``max_age`` seconds before their file's upload, or ``max_lead`` after it, are excluded as clock skew:
    they do not show when the host was up. Unlisted files use the upload time of the latest listed file.
    """
    partition_cols = ["host", "log_type"]
    uploaded_at = coalesce(
        "modified_at", files.agg(F.max("modified_at")).scalar(), "event_time"
    )
    times = records.filter_timestamped(records.counted(lines)).select(
        "source_file", "log_type", "event_time"
    )
    intervals = materialize(
        lookup(
            times, files.select("source_file", "modified_at"), ["source_file"], "left"
        )
        .filter(seconds_between("event_time", uploaded_at).between(-max_lead, max_age))
        .groupBy(
            "source_file",
            "log_type",
            session_time_bucket("event_time", max_silence).alias("stretch"),
        )
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
        .groupBy(keys.host().alias("host"), "log_type", "stretch")
        .agg(F.min("first").alias("first"), F.max("last").alias("silent_from"))
    )
    gap_end = coalesce("returned_at", intervals.agg(F.max("silent_from")).scalar())
    return (
        intervals.withColumn(
            "returned_at",
            lead("first").over(Window.partitionBy(*partition_cols).orderBy("stretch")),
        )
        .withColumn("silent_until", gap_end)
        .withColumn("seconds", seconds_between("silent_from", "silent_until"))
        .filter(col("seconds") > max_silence)
        .selectExpr(
            *partition_cols,
            "silent_from",
            "silent_until",
            "seconds",
            "returned_at is null as is_ongoing",
        )
    )
