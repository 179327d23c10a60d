"""Tests for the pipeline on a small corpus with a synthetic case for each stage."""

import pytest
from pyspark.sql.functions import col, length, lit, when

import corpus_pipeline
from logkiln.llm.near_duplicates import near_duplicate_groups
from logkiln.llm.queries import read_table
from logkiln.scratch import get_application_folder, materialize
from logkiln.workers import distribute_package
from tests.llm.support import corpus, make_edge_case_rows, generate_text, records
from tests.support import get_data_folder, collect_rows

FOOTER = "\n".join(generate_text(500 + line, 8) for line in range(20))
ITEM = generate_text(600, 30)
VERSES = [generate_text(700 + line, 60) for line in range(10)]
CLEAN_DOC_IDS = range(200)
JUNK_DOC_IDS = range(200, 260)
INJECTED_DOCS = {
    300: f"{generate_text(300, 80)}\n{FOOTER}",
    301: f"{generate_text(301, 80)}\n{FOOTER}",
    302: f"{generate_text(300, 80)}\n{FOOTER}",
    303: generate_text(303, 200),
    304: generate_text(303, 200) + " and a little more",
    305: f"{generate_text(305, 100)} {ITEM}",
    306: "\n".join(VERSES),
    307: "\n".join([*VERSES[:5], VERSES[5] + " changed", *VERSES[6:]]),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = (
        {n: generate_text(n + 1000, 60) for n in CLEAN_DOC_IDS}
        | {n: generate_text(n, 60).replace(" ", "$$$ ") for n in JUNK_DOC_IDS}
        | INJECTED_DOCS
    )
    docs = corpus(spark, [*texts.items(), *make_edge_case_rows()], clashing=True)
    tables = {
        "documents": docs.withColumns(
            {"lang": when(col("doc_id") < 9000, "aa"), "n_chars": length("text")}
        ),
        "labels": spark.createDataFrame(
            [(n, int(n in CLEAN_DOC_IDS)) for n in [*CLEAN_DOC_IDS, *JUNK_DOC_IDS]],
            "doc_id bigint, quality int",
        ),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id bigint, text string"),
    }
    root = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        table.write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    input_dtypes, dropped_ids = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, folder))
        assert output_df.dtypes == input_dtypes
        dropped_ids[name] = [
            doc_id
            for (doc_id,) in collect_rows(
                docs.select("doc_id").exceptAll(output_df.select("doc_id"))
            )
        ]
        docs = output_df
    assert dropped_ids == {
        "quality_rules": [None, *JUNK_DOC_IDS, *range(9000, 9007)],
        "line_dedup": [302],
        "near_dedup": [304, 307, 9020],
        "decontamination": [305],
    }
    remaining = {row["doc_id"]: row for row in records(docs)}
    assert (
        remaining[300]["text"] == INJECTED_DOCS[300]
        and len(remaining[301]["text"]) < len(INJECTED_DOCS[301]) - len(FOOTER) / 2
    )
    assert all(
        row["n_chars"] == len(row["text"]) and row["removed"] == "own"
        for row in remaining.values()
    )


def test_run_packs_remaining_documents_and_cleans_up_intermediate_tables(spark, folder):
    distribute_package(spark)
    existing_names = set(get_application_folder(spark).names(""))
    packed_df = corpus_pipeline.run(spark, folder)
    assert [
        name.split("-")[0]
        for name in set(get_application_folder(spark).names("")) - existing_names
    ] == ["packing"]
    packed_doc_ids = [
        doc_id for (doc_id,) in collect_rows(packed_df.filter("start = 0"), "doc_id")
    ]
    assert packed_doc_ids == [
        None,
        *CLEAN_DOC_IDS,
        300,
        301,
        303,
        306,
        9007,
        9020,
        9020,
    ]
    assert packed_df.filter("length(ids) != 4 * length").isEmpty()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_empty_input(spark, folder, stage):
    assert (
        stage(
            spark,
            spark.read.parquet(f"{folder}/documents.parquet").filter("doc_id < 0"),
            folder,
        ).collect()
        == []
    )


# IDs of the edge-case rows that each stage drops.
DROPPED_EDGE_CASE_IDS = {
    "quality_rules": [None, *range(9000, 9007)],
    "near_dedup": [9020],
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, folder, name, stage):
    # The last two rows reuse the IDs of near duplicates in the input folder but have unrelated texts.
    rows = [
        *make_edge_case_rows(),
        (303, generate_text(1, 60)),
        (304, generate_text(2, 60)),
    ]
    docs = corpus(spark, rows, clashing=True).withColumn(
        "lang", lit(None).cast("string")
    )
    result = materialize(stage(spark, docs, folder))
    if name == "packing":
        assert collect_rows(result.filter("start = 0"), "doc_id") == collect_rows(
            docs, "doc_id"
        )
    else:
        assert result.dtypes == docs.dtypes and result.count() == len(rows) - len(
            DROPPED_EDGE_CASE_IDS.get(name, [])
        )
        assert collect_rows(docs.exceptAll(result), "doc_id") == [
            (doc_id,) for doc_id in DROPPED_EDGE_CASE_IDS.get(name, [])
        ]


def test_drops_sample_near_duplicates_left_over_from_line_deduplication(spark):
    folder = get_data_folder("sf0.1")
    docs = read_table(spark, folder)
    duplicate_ids = set(
        collect_rows(near_duplicate_groups(docs).filter("not kept"), "doc_id")
    )
    line_dedup_df = materialize(corpus_pipeline.deduplicate_lines(spark, docs, folder))
    doc_dedup_df = corpus_pipeline.deduplicate_documents(spark, line_dedup_df, folder)
    ids_before = set(collect_rows(line_dedup_df, "doc_id"))
    ids_after = set(collect_rows(doc_dedup_df, "doc_id"))
    assert (
        len(duplicate_ids & ids_before) > 30
        and not duplicate_ids & ids_after
        and len(ids_before - ids_after - duplicate_ids) <= 0.001 * len(ids_before)
    )
