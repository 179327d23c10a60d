"""Raw store that retains every version of every file for thirty days."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnull,
    length,
    lit,
    trunc,
    when,
)

from logkiln.analytics.history import versions
from logkiln.functions import keys
from logkiln.functions.numbers import sum_or_zero
from logkiln.functions.times import timestamp_literal, utc_day
from logkiln.operators.grouping import lookup
from logkiln.operators.membership import bloom_might_contain
from logkiln.plans.lifecycle import KEEP, report_held_space
from logkiln.scratch import materialize, materialize_with_count
from logkiln.sinks.table import Table
from logkiln.sources.folder import filter_lines_by_files

_VERSION_STRUCT_EXPR = "struct(source_file, upload_id, stored_at) as stored"
_LEDGER_SCHEMA = """stored struct<source_file string, upload_id bigint, stored_at timestamp>,
    bytes bigint, added_at timestamp, expired_at timestamp, month date"""
_METRIC_COLUMNS = [
    "added_versions",
    "expired_versions",
    "freed_bytes",
    "kept_versions",
    "kept_keys",
    "kept_bytes",
]


class VersionedStore:
    """Ingested, unexpired file versions, stored in ``<destination>/versions`` and partitioned by day.

    A version's content is the concatenation of its rows ordered by ``pos``. Every version has one row with a null
    ``pos``; a listed file also has one row per line, so it never has to fit in a single row. A ledger table records
    when each version was added and expired.
    """

    def __init__(self, spark: SparkSession, destination: str):
        self.contents = Table(spark, f"{destination}/versions", partition_by=["day"])
        self.report = Table(spark, f"{destination}/reports/lifecycle")
        self.held = Table(spark, f"{destination}/reports/held_versions")
        self._ledger = Table(
            spark, f"{destination}/version_ledger", partition_by=["month"]
        )

    def run(
        self,
        files: DataFrame,
        lines: DataFrame,
        uploads: DataFrame,
        clock: datetime,
        retention: timedelta = KEEP,
    ) -> None:
        """Ingest versions stored up to ``clock``, expire those at least ``retention`` old, and report by log type.

        Every step is idempotent and the report is written last, so a rerun completes an interrupted run and is a
        no-op after a finished one. See ``report_held_space`` for what happens to expired data.
        """
        now = timestamp_literal(clock)
        if (
            self.report.exists()
            and not self.report.read().filter(col("run_at") == now).isEmpty()
        ):
            return
        incoming = (
            versions(files, uploads)
            .filter(col("stored_at") <= now)
            .selectExpr(_VERSION_STRUCT_EXPR, "content")
        )
        if not self._ledger.exists():
            self._ledger.replace(
                files.sparkSession.createDataFrame([], _LEDGER_SCHEMA).limit(0)
            )
        ledger = self._ledger.read()

        is_expired = col("stored.stored_at") <= timestamp_literal(clock - retention)
        size = length("content").alias("bytes")
        new_versions, new_count = materialize_with_count(
            incoming.select("stored", size).join(ledger, "stored", "left_anti")
        )
        listed_files = new_versions.filter("stored.upload_id is null").select(
            "stored.source_file", "stored"
        )
        # Filter out other versions' content at the scan, and aggregate sizes before joining them to their versions.
        line_rows = filter_lines_by_files(lines, listed_files).selectExpr(
            "source_file", r"binary(line || '\n') as content", "pos"
        )
        version_rows = incoming.filter(
            bloom_might_contain(col("stored"), new_versions.select("stored"), new_count)
        )
        sizes = (
            line_rows.select("source_file", size)
            .groupBy("source_file")
            .agg(F.sum("bytes").alias("bytes"))
        )
        sizes = new_versions.unionByName(
            sizes.join(listed_files, "source_file").drop("source_file")
        )
        entries = sizes.groupBy("stored").agg(
            F.sum("bytes").alias("bytes"), now.alias("added_at")
        )
        entries = entries.unionByName(
            ledger.filter(is_expired & isnull("expired_at")).select(*entries.columns)
        )
        month = trunc(utc_day("stored.stored_at"), "month")
        entries = materialize(
            entries.withColumns({"expired_at": when(is_expired, now), "month": month})
        )

        rows = lookup(line_rows, listed_files, ["source_file"], size=new_count).select(
            "stored", "content", "pos"
        )
        rows = rows.unionByName(
            lookup(version_rows, new_versions, ["stored"], "left_semi", new_count),
            allowMissingColumns=True,
        )
        merge_keys = entries.select("stored")
        self.contents.merge(
            rows.filter(~is_expired).withColumn("day", utc_day("stored.stored_at")),
            remove=merge_keys,
        )
        self._ledger.merge(entries, remove=merge_keys)
        report_held_space(self.contents, self.held)
        self.report.merge(self._figures(clock))

    def _figures(self, clock: datetime) -> DataFrame:
        now = timestamp_literal(clock)
        expired_this_run = col("expired_at") == now
        changes = self._ledger.read().select(
            "stored.source_file",
            (col("added_at") == now).cast("int").alias("added_versions"),
            expired_this_run.cast("int").alias("expired_versions"),
            when(expired_this_run, col("bytes")).alias("freed_bytes"),
        )
        retained = (
            self.contents.read()
            .groupBy("stored.source_file")
            .agg(
                count_if(isnull("pos")).alias("kept_versions"),
                lit(1).alias("kept_keys"),
                F.sum(length("content")).alias("kept_bytes"),
            )
        )
        all_log_types = changes.sparkSession.range(1).select(
            explode(lit(keys.LOG_TYPES)).alias("log_type")
        )
        return (
            changes.unionByName(retained, allowMissingColumns=True)
            .withColumn("log_type", keys.log_type())
            .unionByName(all_log_types, allowMissingColumns=True)
            .groupBy(now.alias("run_at"), "log_type")
            .agg(*(sum_or_zero(name).alias(name) for name in _METRIC_COLUMNS))
        )
