"""Read a directory of plain-text log files with Spark's text source.

Executors list the directory and probe the first three bytes of each requested file. Only files that Spark would skip,
fail on or read differently fall back to ``files.FileReader``. Spark is given only the requested files or their nearest
parent directories, so reading one day's files does not make the driver list every other day.

Spark's text source keeps an entry for every file on the driver. When more than ``MAX_NAMED_FILES`` are requested, the
listing therefore stays in a distributed DataFrame and all files are read through ``files.FileReader``.
"""

from __future__ import annotations

import logging
import math
import os
from collections.abc import Callable
from contextlib import suppress
from functools import partial, reduce
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    isnull,
    least,
    length,
    lit,
    octet_length,
    replace,
    sequence,
    substr,
    substring_index,
    try_validate_utf8,
    url_decode,
    when,
)

from logkiln.functions import keys
from logkiln.functions.columns import let
from logkiln.functions.numbers import sum_where
from logkiln.operators import tallies
from logkiln.operators.membership import KeyBloomFilter, bloom_might_contain
from logkiln.operators.ordered import with_running_aggregates
from logkiln.operators.summaries import TOP_URLS
from logkiln.paths import Location, literal_path
from logkiln.scratch import materialize, materialize_with_count, materialize_with_metric
from logkiln.session import settings, apply_tuning
from logkiln.sources.files import FileReader
from logkiln.workers import map_partition_rows, distribute_package

BLOCK_BYTES = 16 << 20
TASK_BYTES = 128 << 20
FILES_PER_TASK = 2000
# A listing task recurses into subdirectories for this long, then returns the rest to be redistributed.
LISTING_SECONDS, FOLDERS_PER_TASK = 5.0, 256
# The file name Bloom filter is embedded in the query plan. This size holds a million names at full precision.
NAME_FILTER_BYTES = 4 << 20
# Maximum number of paths (files or directories) passed to Spark, and maximum number of files when reading by name.
MAX_PATHS, MAX_NAMED_FILES = 128, 10_000
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Names that Spark treats as hidden or cannot parse as a path.
_SPARK_UNSUPPORTED_PATH_PATTERN = r"(?:^|/)[_./]|:|\._COPYING_/"
# Names that never appear in a listing and could resolve to another file, even outside the root (path traversal).
_INVALID_PATH_PATTERN = r"/\.{0,2}/|\x00"
_FILE_ENTRY_SCHEMA = "name string, size_bytes bigint, modified_at timestamp, change_tag bigint, problem string"
_PROBE_SCHEMA = "source_file string, name string, size_bytes bigint, first bigint, last bigint, has_plain_ends boolean"

Result = TypeVar("Result")
_log = logging.getLogger(__name__)


class LogFolder:
    """A source of log files under ``root``, keyed by their path relative to ``root``.

    Files that Spark cannot read are distributed in blocks of ``split_bytes``; the block size does not affect results.
    ``name_to_key`` maps relative paths to keys, for stores that escape file names.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        split_bytes: int = BLOCK_BYTES,
        name_to_key: Callable[[Column], Column] | None = None,
    ):
        self.spark = apply_tuning(spark)
        self._root = Location(spark, root)
        self._files = FileReader.at(self._root)
        self._split_bytes = split_bytes
        self._escapes_names = name_to_key is not None
        self._name_to_key = name_to_key or (lambda name: name)

    def listing(self, prefix: str = keys.LOG_PREFIX) -> DataFrame:
        """Recursively list the files currently under ``prefix``. Nothing else under the root is accessed.

        The result has the columns of a store's ``log_files``, plus the relative path as ``name`` and a ``change_tag``
        that changes on any write to a file on a mounted disk, even one that preserves its size and mtime. Inaccessible
        entries and non-UTF-8 names have ``problem`` set; for a directory, the key then ends in ``/*.log``.
        """
        self._require_root()
        folders_df = self.spark.range(1, numPartitions=1).select(
            lit(prefix).alias("name")
        )
        listing_df = None
        is_folder = isnull("size_bytes")
        while True:
            entries_df = map_partition_rows(
                folders_df,
                partial(self._files.below, seconds=LISTING_SECONDS),
                _FILE_ENTRY_SCHEMA,
            )
            entries_df = entries_df.select(
                self._name_to_key(col("name")).alias("source_file"), "*"
            )
            entries_df, pending_count = materialize_with_metric(
                entries_df, count_if(is_folder)
            )
            listing_df = (
                entries_df if listing_df is None else listing_df.union(entries_df)
            )
            if not pending_count:
                return listing_df.filter(~is_folder)
            folders_df = (
                entries_df.filter(is_folder)
                .select("name")
                .repartition(self._tasks(pending_count / FOLDERS_PER_TASK))
            )

    def find(self, keys_df: DataFrame) -> DataFrame:
        """Return the ``listing`` row for each distinct log file in the ``source_file`` column of ``keys_df``.

        Executors look up each key, so the cost scales with the number of keys rather than the size of the store. Only
        a store that escapes its names needs a full listing. Keys may be untrusted: one with an empty, ``.`` or ``..``
        path segment matches nothing.
        """
        keys_df = keys_df.filter(keys.is_selected()).select("source_file").distinct()
        if self._escapes_names:
            return materialize(self.listing().join(keys_df, "source_file", "left_semi"))
        self._require_root()
        names_df, count = materialize_with_count(
            keys_df.toDF("name").filter(~col("name").rlike(_INVALID_PATH_PATTERN))
        )
        names_df = names_df.repartition(self._tasks(count / FILES_PER_TASK), "name")
        return materialize(
            map_partition_rows(names_df, self._files.looked_up, _FILE_ENTRY_SCHEMA)
        ).selectExpr("name as source_file", "*")

    def lines(
        self,
        files: DataFrame | None = None,
        trim: bool = False,
        byte_offsets: bool = False,
        careful: bool = False,
        by_name: bool = False,
        tallied: bool = False,
    ) -> DataFrame:
        """Read ``source_file``, ``pos`` and ``line`` for files from the ``listing``, by default those of a known type.

        Up to about 0.1% of other files are also read (Bloom filter false positives), so join results to ``files``.
        Lines are split on line feeds only. With ``trim``, each file's leading and trailing whitespace is stripped, as
        for uploads; the last line may keep its carriage return. ``pos`` increases within a file. With ``byte_offsets``
        it is the offset of the line's first byte, which requires a shuffle.

        A line that is not valid UTF-8 is null. A file that cannot be opened gives a null line at a negative position.
        Both fail only the affected file. With ``careful``, so does an error partway through a file; see ``run``.

        Use ``by_name`` to read a few files out of many, so that Spark lists no directories. Above ``MAX_NAMED_FILES``,
        the driver collects only the file count and total size. If that many files are read only for ``summaries``, set
        ``tallied``: they are then read eagerly and their regular lines are pre-aggregated (see ``tallies``).
        """
        files = self.listing().filter(keys.is_routed()) if files is None else files
        files = files.select("source_file", "name", "size_bytes")
        visible_name = when(self._is_visible(), col("name"))
        count, min_name, max_name = files.agg(
            F.count("*"), F.min(visible_name), F.max(visible_name)
        ).first()
        scan_paths = []
        if min_name and count <= MAX_NAMED_FILES:
            common_dir = os.path.dirname(os.path.commonprefix([min_name, max_name]))
            scan_paths = _get_covering_paths(
                files.filter(self._is_visible()), count, common_dir, by_name
            )
        # Let Spark list before probing, so a file missing from its listing is not mistaken for an empty one.
        text_df = self._text_source(scan_paths)
        probed_df = files.repartition(self._tasks(count / FILES_PER_TASK), "name")
        probed_df = map_partition_rows(
            probed_df, partial(self._files.probed, trim=trim), _PROBE_SCHEMA
        )
        if tallied and count > MAX_NAMED_FILES:
            return self._read_tallied(probed_df, count)
        is_spark_readable = (
            col("has_plain_ends") & self._is_visible() & lit(text_df is not None)
        )
        probed_df = probed_df.withColumn("is_ordinary", is_spark_readable)
        if careful and text_df is not None:
            probed_df = self._tried(probed_df, scan_paths)

        probed_df, is_scanned, fallback_tasks = self._divided(probed_df)
        line_dfs = (
            [] if text_df is None else [self._scan(text_df, is_scanned, byte_offsets)]
        )
        if fallback_tasks or not line_dfs:
            line_dfs.append(
                self._read_directly(
                    probed_df.filter(~is_scanned(col("name"))), fallback_tasks or 1
                )
            )
        return reduce(DataFrame.union, line_dfs).withColumn(
            "line", try_validate_utf8("line")
        )

    def run(
        self, files: DataFrame, job: Callable[[DataFrame], Result], **options
    ) -> Result:
        """Run ``job`` on the ``lines`` of ``files``. The job must be idempotent.

        Spark fails if a file is deleted or becomes unreadable during the read. The job is then retried once, after a
        ``careful`` read has identified all such files.
        """
        try:
            return job(self.lines(files, **options))
        except (Py4JJavaError, PySparkException) as error:
            if "FAILED_READ_FILE" not in str(error):
                raise
            _log.warning(
                "a file below %s could not be read; trying each before the next attempt",
                self._root.path,
            )
        return job(self.lines(files, careful=True, **options))

    def _require_root(self) -> None:
        """Raise if the root is missing, so an unmounted disk is not mistaken for an empty store."""
        if not self._root.exists():
            raise FileNotFoundError(f"no folder at {self._root.path}")

    def _is_visible(self) -> Column:
        supports_utf8_paths = (
            self.spark._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"
        )
        is_hidden = col("name").rlike(
            _SPARK_UNSUPPORTED_PATH_PATTERN
            if supports_utf8_paths
            else rf"{_SPARK_UNSUPPORTED_PATH_PATTERN}|\P{{ASCII}}"
        )
        return col("name").endswith(keys.LOG_SUFFIX) & ~is_hidden

    def _text_source(
        self, scan_paths: list[str], lenient: bool = False
    ) -> DataFrame | None:
        """Read the log files at or under ``scan_paths`` with Spark. Return None if no path exists or listing fails."""
        reader = self.spark.read.options(
            ignoreMissingFiles=lenient, ignoreCorruptFiles=lenient, lineSep="\n"
        )
        reader = reader.options(
            recursiveFileLookup=True, pathGlobFilter=f"*{keys.LOG_SUFFIX}"
        )

        def read_text(names: list[str]) -> DataFrame | None:
            # Limit listing parallelism: by default Spark starts one task per path.
            with settings(
                self.spark,
                {
                    _LISTING_PARALLELISM_KEY: str(
                        self._tasks(len(names) / FOLDERS_PER_TASK)
                    )
                },
            ):
                return (
                    reader.text(
                        [literal_path(f"{self._root.path}/{name}") for name in names]
                    )
                    if names
                    else None
                )

        try:
            # Spark rejects the whole read if any path is missing, so retry with the paths that still exist.
            with suppress(AnalysisException):
                return read_text(scan_paths)
            return read_text(
                [name for name in scan_paths if (self._root / name).exists()]
            )
        except (Py4JJavaError, PySparkException) as error:
            _log.warning(
                "Spark cannot list the logs of %s, so they are read directly: %s",
                self._root.path,
                error,
            )
        return None

    def _divided(
        self, probed_df: DataFrame
    ) -> tuple[DataFrame, Callable[[Column], Column], int]:
        """Return the materialized rows, a predicate for the names Spark should scan, and the fallback task count."""
        is_spark_readable = col("is_ordinary")
        metrics = array(
            count_if(is_spark_readable),
            count_if(~is_spark_readable),
            sum_where(~is_spark_readable, "size_bytes"),
        )
        probed_df, (scan_count, fallback_count, fallback_bytes) = (
            materialize_with_metric(probed_df, metrics)
        )
        scan_filter = KeyBloomFilter(
            probed_df.filter(is_spark_readable).select("name"),
            scan_count,
            NAME_FILTER_BYTES,
        )
        fallback_filter = KeyBloomFilter(
            probed_df.filter(~is_spark_readable).select("name"),
            scan_count and fallback_count,
            NAME_FILTER_BYTES,
        )

        def is_scanned(name: Column) -> Column:
            # A false positive in the fallback filter only causes a direct read, which is always correct.
            return scan_filter.may_hold(
                name, as_literal=True
            ) & ~fallback_filter.may_hold(name, as_literal=True)

        return (
            probed_df,
            is_scanned,
            fallback_count
            and self._tasks(
                fallback_bytes / TASK_BYTES + fallback_count / FILES_PER_TASK
            ),
        )

    def _tried(self, probed_df: DataFrame, scan_paths: list[str]) -> DataFrame:
        """Run a trial scan and clear ``is_ordinary`` for files where Spark reads fewer bytes than the file size."""
        probed_df, is_scanned, _ = self._divided(probed_df)
        if (text_df := self._text_source(scan_paths, lenient=True)) is None:
            return probed_df.withColumn("is_ordinary", lit(False))
        bytes_read_df = (
            self._scan(text_df, is_scanned)
            .groupBy("source_file")
            .agg(F.sum(octet_length("line") + 1).alias("read"))
        )
        is_fully_read = expr("is_ordinary and zeroifnull(read) >= size_bytes")
        return (
            probed_df.join(bytes_read_df, "source_file", "left")
            .withColumn("is_ordinary", is_fully_read)
            .drop("read")
        )

    def _scan(
        self,
        text_df: DataFrame,
        is_scanned: Callable[[Column], Column],
        byte_offsets: bool = False,
    ) -> DataFrame:
        """Select the lines of files matching ``is_scanned``. The path filter prunes files before any is opened."""
        path = replace("_metadata.file_path", lit("://"), lit(":"))
        root = substring_index(
            path, "/", self._root.absolute_path().rstrip("/").count("/") + 1
        )
        encoded = substr(path, length(root) + 2)
        name = when(
            path.contains("%"), url_decode(replace(encoded, lit("+"), lit("%2B")))
        ).otherwise(encoded)
        # The row number within a task orders lines within a split, and is far smaller than the gap to the next split.
        pos = expr(
            "shiftleft(_metadata.file_block_start, 20) + monotonically_increasing_id() % shiftleft(1L, 33)"
        )
        lines_df = text_df.filter(let(name, is_scanned)).select(
            self._name_to_key(name), pos, "value"
        )
        lines_df = lines_df.toDF("source_file", "pos", "line")
        if not byte_offsets:
            return lines_df
        line_bytes = octet_length("line") + 1
        offsets_df = with_running_aggregates(
            lines_df, ["source_file"], ["pos"], {"end": (F.sum, line_bytes)}
        )
        return offsets_df.select(
            "source_file", (col("end") - line_bytes).alias("pos"), "line"
        )

    def _read_directly(self, probed_df: DataFrame, num_tasks: int) -> DataFrame:
        lines_df = self._blocks(probed_df, num_tasks).mapInArrow(
            self._files.lines, "source_file string, pos bigint, line binary"
        )
        return lines_df.withColumn("line", col("line").cast("string"))

    def _read_tallied(self, probed_df: DataFrame, file_count: int) -> DataFrame:
        """Read and pre-aggregate files. The result is materialized, as its counts and lines are consumed separately."""
        probed_df = probed_df.withColumn(
            "log_type", when(keys.is_selected(), keys.log_type())
        )
        probed_df, total_bytes = materialize_with_metric(probed_df, F.sum("last"))
        blocks_df = self._blocks(
            probed_df,
            self._tasks(total_bytes / TASK_BYTES + file_count / FILES_PER_TASK),
        )
        return materialize(
            blocks_df.mapInArrow(
                partial(self._files.tallied_lines, top_urls=TOP_URLS),
                tallies.PARTIAL_COUNTS_SCHEMA,
            )
        )

    def _blocks(self, probed_df: DataFrame, num_tasks: int) -> DataFrame:
        starts = sequence(
            "first", expr("greatest(last - 1, first)"), lit(self._split_bytes)
        )
        blocks_df = probed_df.withColumn("start", explode(starts))
        blocks_df = blocks_df.withColumn(
            "end", least(col("start") + self._split_bytes, "last")
        )
        distribute_package(self.spark)
        return blocks_df.repartition(num_tasks, "name", "start")

    def _tasks(self, min_tasks: float) -> int:
        return max(self.spark.sparkContext.defaultParallelism, math.ceil(min_tasks))


def _get_covering_paths(
    files: DataFrame, file_count: int, common_dir: str, by_name: bool
) -> list[str]:
    """Return a bounded list of non-overlapping paths that cover the ``file_count`` files under ``common_dir``.

    The paths are the file names truncated to the deepest level that stays within the limit.
    """
    if file_count <= (MAX_NAMED_FILES if by_name else MAX_PATHS):
        return sorted({name for (name,) in files.select("name").collect()})
    paths = [common_dir]
    depth = common_dir.count("/") + bool(common_dir)
    while True:
        depth += 1
        prefixes_df = files.select(substring_index("name", "/", depth)).distinct()
        deeper_paths = sorted(path for (path,) in prefixes_df.take(MAX_PATHS + 1))
        if len(deeper_paths) > MAX_PATHS or deeper_paths == paths:
            return paths
        paths = deeper_paths


def filter_lines_by_files(lines_df: DataFrame, files: DataFrame) -> DataFrame:
    """Filter ``lines_df`` to the given files with a Bloom filter, which also passes about 0.1% of other files.

    The filter runs at the scan, so no text is shuffled regardless of the file count. Join results to ``files`` to
    remove the false positives.
    """
    key = col("source_file")
    count, min_key, max_key = files.agg(F.count("*"), F.min(key), F.max(key)).first()
    return lines_df.filter(
        key.between(min_key, max_key)
        & bloom_might_contain(key, files.select(key), count)
    )


def run_on_lines(
    source: DataFrame | LogFolder,
    files: DataFrame,
    job: Callable[[DataFrame], Result],
    by_name: bool = False,
) -> Result:
    """Run ``job`` on the lines of the routed ``files``, read from a table or from the folder that was listed.

    Lines from a folder may be pre-aggregated (``tallied``), so the job must pass them to ``summaries``.
    """
    routed_df = files.filter(keys.is_routed())
    if isinstance(source, LogFolder):
        return source.run(routed_df, job, by_name=by_name, tallied=True)
    return job(filter_lines_by_files(source, routed_df))
