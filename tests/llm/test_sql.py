"""Compare queries that have a SQL equivalent with DuckDB, on a sample corpus and on synthetic edge cases."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logkiln.llm import queries, sql
from tests.llm.support import generate_text
from tests.support import assert_same_rows, get_data_folder

SQL_BY_QUERY = {
    queries.near_duplicates: sql.NEAR_DUPLICATES_SQL,
    queries.benchmark_contamination: sql.BENCHMARK_CONTAMINATION_SQL,
}


def make_distinct_words(count):
    return " ".join(f"w{i}" for i in range(count))


@pytest.fixture(scope="module")
def edges(tmp_path_factory):
    quote = generate_text(1, 13)
    texts = [
        None,
        "",
        " \n",
        "One Two",
        "one\ttwo",
        "É one two",
        "é one two",
        "x " * 300,
        "x x x x x",
    ]
    # The texts with 17 and 20 shingles are exactly at the similarity threshold; the one with 28 has no near-duplicate.
    texts += [
        make_distinct_words(num_shingles + 4) for num_shingles in (17, 20, 23, 28)
    ]
    # The quote makes up exactly 5% of the first text and just under 5% of the second.
    texts += [
        f"{quote.replace(' ', ', ')} {generate_text(seed, num_words)}"
        for seed, num_words in ((2, 247), (3, 248))
    ]
    benchmark_rows = [
        (10, quote),
        (9, f"{quote} more"),
        (9, "ONE two"),
        (9, "ONE two"),
        (None, "x"),
        (3, None),
        (4, "?!"),
    ]
    data_dir = tmp_path_factory.mktemp("edges")
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table(list(zip(*benchmark_rows)), ["item_id", "text"]),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def assert_matches_sql(spark, query, data_dir):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    assert_same_rows(
        query(spark, data_dir).toArrow(),
        connection.sql(SQL_BY_QUERY[query]).to_arrow_table(),
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_duckdb_on_sample_corpus(spark, query):
    assert_matches_sql(spark, query, get_data_folder("sf0.01"))


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_duckdb_on_edge_cases(spark, edges, query):
    assert_matches_sql(spark, query, edges)
