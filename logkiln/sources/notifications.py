"""Object-created notifications: ``{"Records": [{"s3": {"bucket": {"name": ...}, "object": {"key": ...}}}]}``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from logkiln.functions.json_values import (
    allow_duplicate_keys,
    member,
    parse_strict_json,
    get_string_field,
)
from logkiln.functions.urls import form_decode

# JSON paths to the records in a message body, and to the bucket and form-encoded key in a record.
RECORDS = "Records"
BUCKET = "s3.bucket.name"
KEY = "s3.object.key"


def manifest(notifications_df: DataFrame) -> DataFrame:
    """Explode messages into one row per record, with its ``bucket`` and its decoded key as ``source_file``.

    Redelivered messages are deduplicated, and a malformed body produces no rows. If a record's bucket or key is
    missing or not a string, the row is kept with a null in that column.
    """
    allow_duplicate_keys(notifications_df.sparkSession)
    indexed_records = posexplode(
        member(parse_strict_json("body"), RECORDS, "array<variant>")
    ).alias("index", "record")
    records_df = notifications_df.select(
        "message_id", "sent_at", indexed_records
    ).select(
        "message_id",
        (col("index") + 1).alias("record_no"),
        "sent_at",
        get_string_field("record", BUCKET).alias("bucket"),
        form_decode(get_string_field("record", KEY)).alias("source_file"),
    )
    return records_df.distinct()
