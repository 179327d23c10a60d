"""Tests for query plan properties that matter at scale but do not show up in results on small inputs."""

import base64
import random
import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, count, count_if

from logkiln.analytics import search
from logkiln.operators import graphs
from logkiln.operators.grouping import lookup
from logkiln.operators.membership import KeyBloomFilter
from logkiln.operators.summaries import summaries
from logkiln.queries import files, jobs, quality, reliability, traffic
from logkiln.session import settings, apply_tuning, get_tuning_settings
from logkiln.sources.folder import filter_lines_by_files
from logkiln.sources.store import SCHEMAS, read_lines
from tests import crowded_store
from tests.support import APP_FILE, START, app_line, make_notification


def get_explain_output(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_summaries_share_one_scan_and_send_only_rare_lines_to_python_udf(
    spark, crowded, capsys
):
    plan = get_explain_output(summaries(read_lines(spark, crowded)), capsys)
    assert plan.count("ReadSchema") == 1
    assert "StringStartsWith(source_file,logs/)" in plan
    [udf_arguments] = re.findall(
        r"\) \w*(?:Python|Arrow|Pandas)\w*\nInput.*\nArguments: (.*)", plan
    )
    assert udf_arguments.startswith("[read_rare_json(CASE WHEN ")


def test_top_urls_are_limited_before_shuffle(spark, crowded, capsys):
    assert re.search(
        r"dense_rank\(.*\), 6, Partial",
        get_explain_output(summaries(read_lines(spark, crowded)), capsys),
    )


def test_url_ranking_and_summary_aggregation_share_one_shuffle(spark, crowded, capsys):
    assert (
        len(
            get_shuffled_columns(
                get_explain_output(summaries(read_lines(spark, crowded)), capsys)
            )
        )
        == 2
    )


def test_filters_on_parsed_fields_do_not_repeat_parsing(spark, crowded, capsys):
    plan = get_explain_output(reliability.route_health_daily(spark, crowded), capsys)
    assert (
        plan.count("from_json("),
        plan.count("regexp_replace(line"),
        plan.count("gettimestamp("),
    ) == (1, 1, 1)


def test_unused_parsers_and_fields_are_pruned(spark, crowded, capsys):
    plan = get_explain_output(files.access_summary(spark, crowded), capsys)
    assert (
        "from_json" not in plan and "gettimestamp" not in plan and "Python" not in plan
    )
    assert "ReadSchema: struct<source_file:string,line:string>" in get_explain_output(
        traffic.status_cube(spark, crowded), capsys
    )


def test_error_query_pushes_text_filter_down_to_scan(spark, crowded, capsys):
    assert "StringContains(line,ERROR)" in get_explain_output(
        reliability.error_signatures(spark, crowded), capsys
    )


def get_shuffled_columns(plan):
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)


def sum_shuffle_bytes(node):
    shuffle_metric = node.metrics().get("shuffleBytesWritten")
    children = node.children()
    child_bytes = sum(
        sum_shuffle_bytes(children.apply(index)) for index in range(children.size())
    )
    return child_bytes + (
        shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
    )


@pytest.mark.parametrize("query", [files.app_summary, files.app_error_list])
def test_error_messages_are_shuffled_once(spark, tmp_path, capsys, query):
    rng = random.Random(1)
    messages = [base64.b64encode(rng.randbytes(3000)).decode() for _ in range(200)]
    lines = [
        (APP_FILE, pos, app_line(level="ERROR", error={"message": text}))
        for pos, text in enumerate(messages)
    ]
    crowded_store.write(
        tmp_path, {"log_lines": lines, "log_files": [(APP_FILE, 1, START)]}
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = query(spark, tmp_path)
        assert len(result_df.collect()) == 1 and "Window" not in get_explain_output(
            result_df, capsys
        )
        assert (
            0.9
            < sum_shuffle_bytes(result_df._jdf.queryExecution().executedPlan())
            / sum(map(len, messages))
            < 1.2
        )


@pytest.fixture(scope="module")
def few_wanted_files(tmp_path_factory):
    """Create a store of 300 files where only the first, middle and last are unprocessed, notified and match a search."""
    keys = [f"logs/app-{i:03d}.log" for i in range(300)]
    target_keys = [keys[0], keys[150], keys[-1]]
    tables = {
        "log_lines": [
            (key, pos, app_line(message="/pay/done" * (key in target_keys)))
            for key in keys
            for pos in range(5)
        ],
        "log_files": [(key, 1, START) for key in keys],
        "seen_files": [
            (key, 1, START, START) for key in keys if key not in target_keys
        ],
        "upload_notifications": [(1, START, make_notification(*target_keys))],
    }
    folder = tmp_path_factory.mktemp("wanted")
    crowded_store.write(folder, dict.fromkeys(SCHEMAS, []) | tables)
    return str(folder)


def get_plans_without_broadcast(spark, capsys, query, store_path):
    """Return the plans of a query's intermediate Parquet writes and final result, with auto-broadcast disabled."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        plans.append(get_explain_output(writer._df, capsys))
        original_write(writer, *args, **kwargs)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with mock.patch.object(DataFrameWriter, "parquet", explain_and_write):
            result_df = query(spark, store_path)
        assert result_df.select("source_file").distinct().count() == 3
        return [*plans, get_explain_output(result_df, capsys)]


@pytest.mark.parametrize(
    "query", [jobs.reprocess_changed_files, jobs.process_notifications]
)
def test_summarising_file_subset_avoids_shuffling_raw_lines_without_broadcast(
    spark, few_wanted_files, capsys, query
):
    plans = get_plans_without_broadcast(spark, capsys, query, few_wanted_files)
    [parsing_plan] = [plan for plan in plans if "line:string" in plan]
    assert not [
        columns
        for columns in get_shuffled_columns(parsing_plan)
        if re.search(r"\bline#", columns)
    ]
    assert re.search(
        r"Input \[3\]: .*line#\d+\]\nCondition : .*xxhash64\(source_file", parsing_plan
    )


def test_search_filters_raw_lines_before_shuffle_without_broadcast(
    spark, few_wanted_files, capsys
):
    *intermediate_plans, final_plan = get_plans_without_broadcast(
        spark, capsys, quality.log_search_context, few_wanted_files
    )
    assert not re.search(
        r"\bline#", str([get_shuffled_columns(plan) for plan in intermediate_plans])
    )
    assert re.search(
        r"Condition : .*xxhash64\(struct\(source_file.*\n\n\(\d+\) Exchange\nInput.*line#",
        final_plan,
    )


def test_filter_lines_by_files_returns_only_lines_of_requested_files(
    spark, few_wanted_files
):
    lines_df = read_lines(spark, few_wanted_files)
    files_df = (
        lines_df.where("line like '%/pay/done%'").select("source_file").distinct()
    )
    assert (
        filter_lines_by_files(lines_df, files_df).count(),
        filter_lines_by_files(lines_df, files_df.limit(0)).count(),
    ) == (15, 0)


@pytest.mark.parametrize(
    ("max_bytes", "most_others"),
    [(1 << 20, 0.002), (8000, 0.08), (2000, 0.5), (1000, 1)],
)
def test_bloom_filter_has_bounded_false_positives_and_no_false_negatives(
    spark, max_bytes, most_others
):
    bloom_filter = KeyBloomFilter(spark.range(8000), 8000, max_bytes)
    for as_literal in (False, True):
        filtered_df = spark.range(108_000).where(
            bloom_filter.may_hold(col("id"), as_literal)
        )
        true_positives, false_positives = filtered_df.agg(
            count_if(col("id") < 8000), count_if(col("id") >= 8000)
        ).first()
        assert true_positives == 8000 and false_positives <= most_others * 100_000


def test_search_sorts_only_lines_near_matches(spark, capsys):
    lines_df = spark.range(200_000).selectExpr(
        "'logs/a.log' as source_file", "id as pos", "string(id) || ';' as line"
    )
    with mock.patch.object(
        search, "with_neighbours", wraps=search.with_neighbours
    ) as neighbours_spy:
        empty_df = search.log_search_context(lines_df, "absent")
        assert (
            not neighbours_spy.called
            and "Sort" not in get_explain_output(empty_df, capsys)
            and empty_df.isEmpty()
        )
        assert search.log_search_context(lines_df, "122880;").count() == 5
        assert (
            sum(call.args[0].count() for call in neighbours_spy.call_args_list)
            < 6 * search.BLOCK_POSITIONS
        )


def test_graph_edges_are_partitioned_into_blocks_and_not_reshuffled(spark, capsys):
    edges_df = spark.range(100).selectExpr(
        "string(id) as source", "string(id + 1) as target", "1 as weight"
    )
    with graphs._partition_edges(edges_df, graphs.EDGES_PER_BLOCK) as blocks:
        assert blocks.links.select("block").distinct().count() >= min(
            spark.sparkContext.defaultParallelism, 8
        )
        step_df = blocks.follow(
            blocks.sources, lambda _, nodes: nodes.select(["node"]), "node string"
        )
        # The edges are shuffled only once, to populate the cache.
        assert (
            sum(
                "share" in columns
                for columns in set(
                    get_shuffled_columns(get_explain_output(step_df, capsys))
                )
            )
            == 1
        )
        assert "ENSURE_REQUIREMENTS" not in "".join(
            re.findall(
                r"hashpartitioning\(block.*", get_explain_output(step_df, capsys)
            )
        )


def test_lookup_too_large_to_broadcast_uses_skew_join(spark, capsys):
    skewed_df = (
        apply_tuning(spark)
        .range(30_000, numPartitions=8)
        .selectExpr("if(id % 2 = 0, 0, id) as key", "md5(string(id)) text")
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_settings):
        joined_df = lookup(
            skewed_df, skewed_df.groupBy("key").agg(count("*").alias("n")), ["key"]
        )
        assert joined_df.toArrow().num_rows == 30_000
        assert "skew=true" in get_explain_output(joined_df, capsys)


def test_tuning_applies_defaults_without_overriding_explicit_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "7m")
    expected = get_tuning_settings(session) | {"spark.sql.files.openCostInBytes": "7m"}
    assert {key: apply_tuning(session).conf.get(key) for key in expected} == expected
