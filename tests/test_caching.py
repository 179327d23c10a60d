"""Tests comparing cache savings with a sequential TTL cache simulation, using synthetic requests."""

import random

import pytest

from logkiln.analytics.caching import response_cache_savings
from logkiln.operators import records
from logkiln.session import settings
from tests.support import ACCESS_FILE, access_line, make_lines_df, collect_rows


@pytest.mark.parametrize("batch_rows", [10_000, 7])
def test_hits_match_reference_cache_for_any_batch_size(spark, batch_rows):
    rng = random.Random(1)
    ttls = [1, 10, 60, 10**6]
    expected = []
    requests = [
        (rng.randrange(-900, 900), f"/?{int(rng.expovariate(0.5))}", size)
        for size in range(2000)
    ]
    for ttl in ttls:
        cached_at, hit_sizes = {}, []
        for second, url, size in sorted(requests):
            if url in cached_at and second - cached_at[url] < ttl:
                hit_sizes.append(size)
            else:
                cached_at[url] = second
        expected.append(
            (
                ttl,
                "/",
                2000,
                len(hit_sizes),
                len(hit_sizes) / 2000,
                sum(hit_sizes),
                sum(hit_sizes),
            )
        )

    lines = [
        access_line(second, url, size=size, rt=size) for second, url, size in requests
    ]
    lines += [access_line(method="POST"), access_line(status=304), access_line("-")]
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        savings_df = response_cache_savings(
            records.requests(make_lines_df(spark, {ACCESS_FILE: lines})), ttls
        )
        assert collect_rows(savings_df) == expected
