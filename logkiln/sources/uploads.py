"""Validate and split uploads: whole files that arrive as raw bytes, one row per version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    floor,
    is_valid_utf8,
    isnotnull,
    lit,
    nullif,
    octet_length,
    posexplode,
    split,
    when,
)

from logkiln.operators.records import INVALID_UTF8, UNREADABLE

# The characters with Unicode's White_Space property and the four ASCII separators, in code point order.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

LARGE_UPLOAD_BYTES = 256 * 2**10
LINES_PER_BLOCK = 1024


def get_content_error() -> Column:
    """Return ``unreadable`` if the content could not be fetched, ``invalid_utf8`` if it is not UTF-8, else null."""
    content = col("file_content")
    return when(content.isNull(), UNREADABLE).when(
        ~is_valid_utf8(content.cast("string")), INVALID_UTF8
    )


def get_unreadable_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return the uploads whose content is missing or not valid UTF-8, with a ``reason`` column."""
    return (
        uploads_df.withColumn("reason", get_content_error())
        .filter(isnotnull("reason"))
        .drop("file_content")
    )


def split_upload_lines(uploads_df: DataFrame) -> DataFrame:
    """Explode each readable upload into one row per ``line``, with a 1-based ``pos``.

    Leading and trailing whitespace is stripped from the whole file, and lines are split on line feeds only.
    """
    text = btrim(col("file_content").cast("string"), lit(WHITESPACE))
    indexed_lines = posexplode(split(nullif(text, lit("")), "\n")).alias("pos", "line")
    lines_df = (
        uploads_df.filter(get_content_error().isNull())
        .select("*", indexed_lines)
        .drop("file_content")
    )
    return lines_df.withColumn("pos", col("pos").cast("bigint") + 1)


def split_and_repartition_uploads(uploads_df: DataFrame) -> DataFrame:
    """Apply ``split_upload_lines``, repartitioning large uploads in blocks of lines so they are parsed in parallel."""
    is_large = octet_length("file_content") > LARGE_UPLOAD_BYTES
    repartitioned_df = split_upload_lines(uploads_df.filter(is_large)).repartition(
        "upload_id", floor(col("pos") / LINES_PER_BLOCK)
    )
    return split_upload_lines(uploads_df.filter(~is_large)).union(repartitioned_df)
