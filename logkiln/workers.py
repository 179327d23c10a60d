"""Utilities for functions that run in Python workers on the executors."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logkiln.scratch import get_application_folder

_supplied_applications: set[str] = set()


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on every executor, including executors added later."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    # If the package is not a directory, it was loaded from an archive, which spark-submit already distributes.
    if sc.applicationId in _supplied_applications or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    archive_path = (
        get_application_folder(spark) / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    archive_path.write_bytes(buffer.getvalue())
    sc.addPyFile(archive_path.uri())
    _supplied_applications.add(sc.applicationId)


def map_partition_rows(
    rows: DataFrame,
    func: Callable[[Iterator[dict]], Iterable[dict]],
    columns: str,
    batch_rows: int = 2048,
) -> DataFrame:
    """Apply ``func`` to each partition's rows, streaming input and output. ``columns`` is the output schema in DDL."""
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(
            func(row for batch in batches for row in batch.to_pylist()), batch_rows
        ):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    distribute_package(rows.sparkSession)
    return rows.mapInArrow(map_batches, schema)


def rebatch_by_size(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``rows`` rows each. The last table may be smaller."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        remainder_start = table.num_rows - table.num_rows % rows
        for start in range(0, remainder_start, rows):
            yield table.slice(start, rows)
        buffered = [
            chunk
            for chunk in table.slice(remainder_start).to_batches()
            if chunk.num_rows
        ]
    if buffered:
        yield pa.Table.from_batches(buffered)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup record batches so that no group spans two batches. The input must be sorted by ``key``."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = pc.index(batch[key], batch[key][-1]).as_py()
        if last_group_start or (buffered and buffered[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)
