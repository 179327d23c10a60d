"""Input readers and default settings for the predefined queries."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from logkiln.operators import records
from logkiln.scratch import create_scratch_folder
from logkiln.sources.notifications import manifest
from logkiln.sources.store import read_lines, read_notifications

# Fixed timestamps keep results reproducible. The CLI passes the current time to the jobs it runs.
RUN_CLOCK = datetime(2025, 4, 10, 3, 4, 5, 678901, tzinfo=timezone.utc)
EXPIRY_CLOCK = datetime(2025, 4, 10, tzinfo=timezone.utc)
LIFECYCLE_CLOCKS = [
    datetime(2025, *month_day, tzinfo=timezone.utc)
    for month_day in ((4, 1), (4, 8), (4, 15), (5, 8))
]
SECOND_LOAD_FROM = datetime(2025, 3, 24, tzinfo=timezone.utc)
INACTIVE_SINCE = datetime(2025, 3, 17, tzinfo=timezone.utc)
TRAINING_CUTOFF = datetime(2025, 3, 31, tzinfo=timezone.utc)

SITE_NAME = "shop.example"
ORDER_PATH = "/pay/done"
SITE = f"https://{SITE_NAME}"
PURCHASE_FUNNEL = ("view_item", "add_to_basket", "start_payment", "confirm_order")
SEARCH_PHRASES = ("gatewaytimeout", "/pay/done")


def read_requests(spark: SparkSession, store: str) -> DataFrame:
    return records.requests(read_lines(spark, store))


def read_events(spark: SparkSession, store: str) -> DataFrame:
    return records.events(read_lines(spark, store))


def read_records(spark: SparkSession, store: str) -> DataFrame:
    return records.counted(read_lines(spark, store))


def read_manifest(spark: SparkSession, store: str) -> DataFrame:
    return manifest(read_notifications(spark, store))


def destination_or_scratch(spark: SparkSession, destination: str | None) -> str:
    return destination or create_scratch_folder(spark, "run")
