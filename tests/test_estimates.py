"""Tests comparing sketches and samples with exact results from DuckDB."""

import math

import numpy as np
import pytest

from logkiln.analytics import estimates
from logkiln.queries import behaviour, traffic
from logkiln.queries.inputs import read_requests
from tests.support import get_data_folder, run_reference_sql, collect_rows


@pytest.fixture(scope="module")
def store():
    return get_data_folder("sf0.01")


def test_approx_distinct_counts_are_within_tolerance_at_every_grain(spark, store):
    exact_rows = run_reference_sql(
        store,
        """SELECT ['day', 'week', 'all'][grouping(day, week)], coalesce(day, week, min(day)),
                  count(*), count(DISTINCT ip), count(DISTINCT url)
           FROM timed_requests GROUP BY GROUPING SETS (day, week, ())""",
    )
    for actual, expected in zip(
        collect_rows(traffic.approx_distinct_clients(spark, store)),
        exact_rows,
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, store):
    exact_rows = run_reference_sql(
        store,
        "SELECT day, route, list_sort(list(response_time)) FROM timed_requests GROUP BY ALL",
    )
    for actual, (day, route, latencies) in zip(
        collect_rows(traffic.approx_latency_quantiles(spark, store)),
        exact_rows,
        strict=True,
    ):
        count = len(latencies)
        assert (*actual[:3], actual[6]) == (day, route, count, latencies[-1])
        for quantile, value in zip((0.5, 0.95, 0.99), actual[3:6]):
            ranks = [
                rank
                for rank, latency in enumerate(latencies, start=1)
                if latency == value
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_finds_heavy_hitters_when_url_cardinality_exceeds_sketch_capacity(spark):
    # "/" is spread evenly, "/burst" is in a single partition and just above the threshold, and "/light" is just below it.
    url_expr = "case when id < 1000 then '/burst' when id < 1799 then '/light' when id % 10 = 0 then '/' else id || '' end"
    requests_df = spark.range(200_000, numPartitions=6).selectExpr(f"{url_expr} as url")
    actual = collect_rows(estimates.approx_heavy_urls(requests_df))
    assert {url: hits for url, hits, _ in actual} == pytest.approx(
        {"/": 19_820, "/burst": 1000}, abs=200
    )
    assert {total for *_, total in actual} == {200_000}


def test_sample_keeps_all_server_errors_and_ten_percent_of_other_requests_per_file(
    spark, store
):
    sample_df = traffic.request_sample(spark, store)
    sample_counts = {
        (key, weight): count
        for key, weight, count in collect_rows(
            sample_df.groupBy("source_file", "weight").count()
        )
    }
    exact_rows = run_reference_sql(
        store,
        "SELECT source_file, count_if(failed), count_if(NOT failed) FROM requests GROUP BY ALL",
    )
    for key, failed_count, other_count in exact_rows:
        assert sample_counts.get((key, 1), 0) == failed_count
        assert (
            abs(sample_counts.get((key, 10), 0) - other_count / 10)
            <= 1.8 * math.sqrt(other_count) + 3
        )
    assert collect_rows(
        estimates.request_sample(read_requests(spark, store).repartition(5))
    ) == collect_rows(sample_df)


def test_page_importance_matches_exact_page_rank_of_transition_graph(spark, store):
    paths, request_counts = zip(
        *run_reference_sql(
            store, "SELECT path, count(*) FROM timed_requests GROUP BY ALL"
        )
    )
    index_by_path = {path: index for index, path in enumerate(paths)}
    transitions = np.zeros((len(paths), len(paths)))
    transitions_sql = "SELECT path, lead(path) OVER (PARTITION BY ip, visit ORDER BY place) AS next FROM visit_requests"
    for path, next_path in run_reference_sql(
        store, f"{transitions_sql} QUALIFY next <> path"
    ):
        transitions[index_by_path[path], index_by_path[next_path]] += 1
    transitions[transitions.sum(axis=1) == 0] = 1
    scores = np.linalg.solve(
        np.eye(len(paths)) - 0.85 * transitions.T / transitions.sum(axis=1),
        np.ones(len(paths)),
    )

    actual_paths, actual_counts, actual_scores = zip(
        *collect_rows(behaviour.page_importance(spark, store))
    )
    assert (actual_paths, actual_counts) == (paths, request_counts)
    assert actual_scores == pytest.approx(scores / scores.sum(), rel=0.001)
