"""Compare each query that has an exact result with its DuckDB SQL, and run every query on an empty store."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from logkiln.queries import catalog, duckdb_sql, jobs, quality, with_common_tables
from tests import crowded_store
from tests.support import assert_same_rows, get_data_folder, connect_duckdb

QUERIES = catalog()
QUERIES_WITH_SQL = [name for name in QUERIES if duckdb_sql(name)]


@pytest.fixture(scope="module")
def stores(crowded, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    crowded_store.write(empty_dir, dict.fromkeys(crowded_store.tables(), []))
    return {
        "shop": get_data_folder("sf0.01"),
        "crowded": crowded,
        "empty": str(empty_dir),
    }


@pytest.fixture(scope="module")
def results(spark, stores, request):
    """Yield futures for the selected tests' queries, run concurrently because planning dominates their runtime."""

    def run_query(store, name):
        return QUERIES[name](spark, stores[store]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["store"], case["name"]): pool.submit(
            run_query, case["store"], case["name"]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("store", ["shop", "crowded", "empty"])
def test_query_matches_duckdb_sql(results, stores, store, name):
    expected = connect_duckdb(stores[store]).sql(duckdb_sql(name)).to_arrow_table()
    assert expected.num_rows or store == "empty"
    assert_same_rows(results[store, name].result(), expected)


def test_archive_contents_match_source_store(spark, crowded):
    contents = jobs.log_archive_compaction(spark, crowded).toArrow()
    expected = (
        connect_duckdb(crowded).sql(duckdb_sql("archive_contents")).to_arrow_table()
    )
    assert_same_rows(contents.drop_columns("archive_files"), expected)
    assert set(contents["archive_files"].to_pylist()) == {1}


@pytest.mark.parametrize("store", ["shop", "crowded"])
def test_backfill_recovers_records_parseable_as_any_log_type(
    spark, stores, destination, store
):
    # Duplicate each line under one file key per log type, embedding the original key as the middle path segment.
    rekeyed_conn = connect_duckdb(stores[store])
    rekeyed_conn.sql("""CREATE TABLE offered AS
        SELECT 'logs/' || hex(source_file) || unnest(['/access.log', '/app.log']) AS source_file, pos, line
        FROM log_lines;
        CREATE OR REPLACE VIEW log_lines AS FROM offered""")
    rekeyed_conn.sql(f"CREATE TABLE recovered AS {duckdb_sql('recovered_requests')}")
    found_records_sql = """SELECT decode(unhex(split_part(source_file, '/', 2))) AS source_file, pos, line, log_type AS record_type,
            timezone('UTC', event_time)::DATE AS day
        FROM (SELECT source_file, pos, event_time FROM records UNION SELECT source_file, pos, event_time FROM recovered)
        JOIN log_lines USING (source_file, pos) JOIN file_keys USING (source_file)
        WHERE event_time IS NOT NULL"""
    conn = connect_duckdb(stores[store])
    conn.register(
        "found_records",
        rekeyed_conn.sql(with_common_tables(found_records_sql)).to_arrow_table(),
    )
    expected = conn.sql(duckdb_sql("restated_totals")).to_arrow_table()
    for _ in range(2):
        assert_same_rows(
            quality.lost_record_backfill(spark, stores[store], destination).toArrow(),
            expected,
        )
