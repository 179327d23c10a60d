"""Helpers for building small test corpora. All generated text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_data_folder

SYLLABLES = "ba be bi bo bu ka ke ki ko ku la le li lo lu ma me mi mo mu né ño ta te ti to tu".split()

# Output and intermediate column names used by the operators, plus names that require quoting.
CONFLICTING_COLUMN_NAMES = """doc_key fields hash start end digest node group original kept score n_words removed repeated spans
    content stratum level partition ids N_TOKENS a.b `c`""".split()


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows with null, blank, non-ASCII and very long texts, a duplicate row, a duplicate ID and null IDs."""
    texts = [
        None,
        "",
        " \t\r\n",
        "\n\n",
        "one",
        "日本語　😀 İß x y\x00z",
        "x" * 70_000,
        generate_text(9001, 200_000),
    ]
    rows = list(enumerate(texts, first_id))
    duplicate = (first_id + 20, generate_text(9002, 70) + "\n" + generate_text(9003, 9))
    return [
        *rows,
        duplicate,
        duplicate,
        (duplicate[0], generate_text(9004, 60)),
        (None, generate_text(9005, 60)),
        (None, None),
    ]


def corpus(
    spark: SparkSession,
    rows: Iterable[tuple],
    extra_schema: str = "",
    clashing: bool = False,
) -> DataFrame:
    docs_df = spark.createDataFrame(
        list(rows), f"doc_id bigint, text string{extra_schema}"
    )
    return (
        docs_df.withColumns({name: lit("own") for name in CONFLICTING_COLUMN_NAMES})
        if clashing
        else docs_df
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_sample_table(name: str = "documents", scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(Path(get_data_folder(scale), f"{name}.parquet")).to_pylist()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def deduplicate_and_sort(rows: Iterable[tuple]) -> list[tuple]:
    """Return the distinct rows sorted by ID, with null IDs last."""
    return sorted(dict.fromkeys(rows), key=lambda row: (row[0] is None, row[0] or 0))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
