"""Version history of each storage key, with line-level changes between consecutive versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    count,
    decode,
    encode,
    expr,
    isnotnull,
    lead,
    posexplode,
    sha2,
    split,
    struct,
    unhex,
    when,
)

from logkiln.operators.grouping import lookup
from logkiln.operators.ordered import with_neighbours, with_row_number
from logkiln.scratch import materialize
from logkiln.sources.folder import filter_lines_by_files

# This charset maps each byte to one character, so arbitrary binary content can be split as a string.
_RAW_BYTES_CHARSET = "ISO-8859-1"


def versions(files: DataFrame, uploads: DataFrame) -> DataFrame:
    """Union listed files and uploads that have content into ``source_file``, ``upload_id``, ``stored_at`` and ``content``.

    Listed files have a null upload id and empty ``content``; their content is in the lines table.
    """
    listed = files.selectExpr(
        "source_file",
        "bigint(null) as upload_id",
        "modified_at as stored_at",
        "x'' as content",
    )
    fetched = uploads.filter("file_content is not null")
    return listed.union(
        fetched.select("source_file", "upload_id", "uploaded_at", "file_content")
    )


def version_history(
    files: DataFrame, lines: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Return every version of each key, numbered from the listed file, with counts of added and removed lines.

    Lines are compared as bytes, and empty lines are ignored. A version's ``change`` is ``first``, ``unchanged``,
    ``emptied``, ``appended`` (the previous version is a prefix of it) or ``rewritten``. Only digests are shuffled,
    and only for keys with multiple versions. No version has to fit in a single task.
    """

    def next_version_cols(window: WindowSpec) -> dict[str, Column]:
        return {
            "replaced_at": lead("stored_at").over(window),
            "next_no": lead("version_no").over(window),
        }

    version_cols = ["source_file", "version_no"]
    all_versions = (
        versions(files, uploads)
        .drop("content")
        .withColumn("is_upload", isnotnull("upload_id"))
    )
    numbered = with_row_number(
        all_versions,
        ["source_file"],
        ["is_upload", "stored_at", "upload_id"],
        "version_no",
    )
    numbered = materialize(
        with_neighbours(
            numbered, ["source_file"], ["version_no"], next_version_cols, after=1
        )
    )

    # Each line counts as +1 in its own version (unless that is the first) and as -1 in the next version, if any.
    line_deltas = expr("stack(2, version_no, 1, next_no, -1) as (version_no, gain)")
    digests = _line_digests(
        numbered.filter("version_no > 1 or next_no is not null"), lines, uploads
    )
    diffs = (
        with_row_number(digests, version_cols, ["pos"], "line_no")
        .select("source_file", "digest", "line_no", line_deltas)
        .filter("version_no > 1")
        .groupBy(*version_cols, "digest", "line_no")
        .agg(expr("count_if(gain > 0) as now"), expr("count_if(gain < 0) as before"))
        .groupBy(*version_cols, "digest")
        .agg(
            expr("sum(now) as now"),
            expr("sum(before) as before"),
            expr("sum(now * before) as in_place"),
        )
        .groupBy(*version_cols)
        .agg(
            expr("sum(before - in_place) as displaced"),
            expr("sum(greatest(now - before, 0)) as added_lines"),
            expr("sum(greatest(before - now, 0)) as lost_lines"),
        )
    )
    change_type = (
        when(expr("version_no = 1"), "first")
        .when(expr("displaced = 0 and added_lines = 0"), "unchanged")
        .when(expr("lines = 0"), "emptied")
        .when(expr("displaced = 0"), "appended")
        .otherwise("rewritten")
    )
    added_lines = expr("if(version_no = 1, lines, added_lines) as added_lines")
    line_counts = (
        _non_empty_lines(lines, uploads).groupBy("which").agg(count("*").alias("lines"))
    )
    history = (
        numbered.select("*", _version_key())
        .join(line_counts, "which", "left")
        .join(diffs, version_cols, "left")
    )
    history = history.fillna(0, ["lines", *diffs.columns])
    metadata_cols = ["upload_id", "stored_at", "replaced_at"]
    return history.select(
        *version_cols,
        *metadata_cols,
        "lines",
        change_type.alias("change"),
        added_lines,
        "lost_lines",
    )


def _version_key() -> Column:
    """Return the join key for unnumbered versions. The struct makes the join null-safe for a listed file's upload id."""
    return struct("source_file", "upload_id").alias("which")


def _non_empty_lines(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    split_lines = posexplode(
        split(decode("file_content", _RAW_BYTES_CHARSET), "\n")
    ).alias("pos", "line")
    uploaded = uploads.select("source_file", "upload_id", split_lines).withColumn(
        "line", encode("line", _RAW_BYTES_CHARSET)
    )
    listed = lines.selectExpr(
        "source_file", "bigint(null) as upload_id", "pos", "binary(line) as line"
    )
    return (
        listed.union(uploaded)
        .filter("length(line) > 0")
        .select(_version_key(), "pos", "line")
    )


def _line_digests(
    numbered: DataFrame, lines: DataFrame, uploads: DataFrame
) -> DataFrame:
    non_empty = _non_empty_lines(
        filter_lines_by_files(lines, numbered.filter("upload_id is null")), uploads
    )
    digests = non_empty.select("which", "pos", unhex(sha2("line", 256)).alias("digest"))
    return lookup(
        digests,
        numbered.select(_version_key(), "source_file", "version_no", "next_no"),
        ["which"],
    ).drop("which")
