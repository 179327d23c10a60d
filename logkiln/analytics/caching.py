"""Response cache simulation, for choosing which routes to cache and with what TTL."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    lit,
    min_by,
    posexplode,
    struct,
    unix_seconds,
    zeroifnull,
)
from pyspark.sql.types import StructType

from logkiln.functions.urls import extract_route
from logkiln.operators import records
from logkiln.workers import distribute_package

CACHE_TTLS_SECONDS = (60, 600, 3600)

# In seconds; larger than the gap between any two log timestamps.
_INFINITE_TTL = 1 << 40


def response_cache_savings(
    requests: DataFrame, lifetimes: Sequence[int] = CACHE_TTLS_SECONDS
) -> DataFrame:
    """Return the hits and savings of a single shared cache for successful GET requests, per TTL (in seconds) and route.

    A request is a hit if its URL was cached less than one TTL earlier; otherwise it is a miss and caches the URL. Only
    the first request in a second can miss, so requests are pre-aggregated by URL and second. This bounds the rows to
    sort per URL by the time range rather than the traffic volume, even for hot URLs.
    """
    lifetimes = sorted(set(lifetimes))
    if not lifetimes or not 0 < lifetimes[0] <= lifetimes[-1] < 2**31:
        raise ValueError("lifetimes must be positive numbers of seconds")
    cacheable = records.filter_timestamped(
        requests.filter("method = 'GET' and status = '200'")
    )
    size = zeroifnull("size").cast("decimal(19,0)").alias("bytes")
    per_second = cacheable.groupBy(
        "url", unix_seconds("event_time").alias("second")
    ).agg(
        count("*").alias("requests"),
        F.sum(size).alias("bytes"),
        F.sum("response_time").alias("time"),
        min_by(
            struct(size, col("response_time").alias("time")), struct(*records.LOG_ORDER)
        ).alias("first"),
    )
    distribute_package(requests.sparkSession)
    output_schema = StructType(
        [*per_second.schema, *StructType.fromDDL("misses array<boolean>")]
    )
    sorted_df = per_second.repartition("url").sortWithinPartitions("url", "second")
    outcomes = sorted_df.mapInArrow(
        partial(_flag_cache_misses, lifetimes=lifetimes), output_schema
    )
    outcomes = outcomes.withColumn("route", extract_route("url")).select(
        "*", posexplode("misses").alias("index", "miss")
    )
    hits_sql = "sum(requests - int(miss))"
    return outcomes.groupBy(
        get(lit(lifetimes), "index").alias("lifetime_seconds"), "route"
    ).agg(
        expr("sum(requests) as requests"),
        expr(f"{hits_sql} as hits"),
        expr(f"{hits_sql} / sum(requests) as hit_share"),
        expr(
            "try_cast(sum(bytes - if(miss, first.bytes, 0)) as bigint) as saved_bytes"
        ),
        expr(
            "sum(if(miss, if(requests > 1, time - first.time, 0), time)) as saved_seconds"
        ),
    )


def _flag_cache_misses(
    batches: Iterator[pa.RecordBatch], lifetimes: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Append a ``misses`` array with one cache-miss flag per TTL. Rows must be sorted by ``url`` and ``second``."""
    last_url, expiry_by_ttl = None, {}
    for batch in filter(len, batches):
        # Offset each URL's timestamps into a disjoint range so the whole batch forms one sorted array.
        url_offsets = (
            batch["url"].dictionary_encode().indices.to_numpy().astype(np.int64)
            * _INFINITE_TTL
        )
        times = url_offsets + batch["second"].to_numpy()
        misses = []
        for ttl in lifetimes:
            expiry = expiry_by_ttl[ttl] if batch["url"][0] == last_url else times[0]
            is_miss = _reachable_mask(
                np.searchsorted(times, times + ttl), np.searchsorted(times, expiry)
            )
            expiry_by_ttl[ttl] = (times + ttl).max(
                where=is_miss, initial=expiry
            ) - url_offsets[-1]
            misses.append(is_miss)
        last_url = batch["url"][-1]
        list_offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(lifetimes)
        yield batch.append_column(
            "misses",
            pa.ListArray.from_arrays(list_offsets, np.column_stack(misses).ravel()),
        )


def _reachable_mask(next_index: np.ndarray, start: int) -> np.ndarray:
    """Return a mask of the rows reachable from ``start`` via ``next_index``, computed by pointer doubling."""
    next_index = np.append(next_index, len(next_index))
    visited = np.arange(len(next_index)) == start
    while not visited[-1]:
        visited[next_index[visited]] = True
        next_index = next_index[next_index]
    return visited[:-1]
