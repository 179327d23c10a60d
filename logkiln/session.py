"""Spark session settings."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPLITS_PER_CORE = 4


def get_tuning_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings tuned for log data. They affect performance only, not results."""
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return {
        # Split skewed join partitions even if that adds an extra shuffle downstream.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Use small input splits: parsing costs far more than I/O, and a query may parse all or none of a split's lines.
        "spark.sql.files.minPartitionNum": str(
            max(SPLITS_PER_CORE * cores, shuffle_partitions)
        ),
        "spark.sql.files.openCostInBytes": "1m",
        # Log records are highly compressible, so 1 MB of shuffle data is a lot of work for one task, and
        # on-disk file size underestimates the broadcast size.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.sql.sources.fileCompressionFactor": "4",
        # Each Arrow batch sent to Python is held in several copies outside the executor heap.
        "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    }


def get_session(app_name: str = "logkiln") -> SparkSession:
    """Get or create a session and apply the tuning settings. The master comes from ``spark-submit``."""
    return apply_tuning(SparkSession.builder.appName(app_name).getOrCreate())


def apply_tuning(spark: SparkSession) -> SparkSession:
    """Apply the settings from ``get_tuning_settings`` that are not already set on the session."""
    for key, value in get_tuning_settings(spark).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
