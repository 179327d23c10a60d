"""Test secret scanning against reference regexes and on held-out strings. All credentials are synthetic."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logkiln.llm import queries, secret_scan
from tests.llm.support import (
    corpus,
    make_edge_case_rows,
    generate_text,
    records,
    read_sample_table,
)
from tests.support import get_data_folder

REFERENCE_RULES = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    docs_df = queries.read_table(spark, get_data_folder("sf0.01"))
    return secret_scan.train(
        secret_scan.generate_training_samples(
            docs_df, max_documents=300, random_strings=3000
        )
    )


def test_fixed_rules_match_reference_regexes(spark, model):
    parts = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "toKen",
        "=",
        " : ",
        '"',
        "AKIA",
        "ABCD1234",
        "0123abcd" * 2,
    ]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices([*parts, "short", " ", "é", "😀", "\n"], k=25))
        for _ in range(600)
    ]
    rows = [
        *enumerate(texts),
        (700, "token=short token=" + "ab" * 16),
        (701, "a" * 100_000),
        *make_edge_case_rows(),
    ]
    results = records(
        secret_scan.find_secrets(corpus(spark, rows, clashing=True), model)
    )
    assert len(results) == len(rows)
    for row in results:
        rule_spans = [
            (span["kind"], span["start"], span["end"])
            for span in row["secrets"]
            if span["kind"] != "random"
        ]
        assert rule_spans == reference_spans(row["text"])
    assert {span["kind"] for row in results for span in row["secrets"]} >= {
        "assign",
        "access",
        "hex",
    }


def test_model_distinguishes_held_out_keys_from_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 31)))
        for alphabet in alphabets
        for _ in range(100)
    ]
    held_out_text = " ".join(
        row["text"] for row in read_sample_table(scale="sf0.1")[-50:]
    )
    words = sorted(set(re.findall(r"\b[a-z]{6,}\b", held_out_text)))
    identifiers = [
        separator.join(rng.sample(words, 3)) for separator in "_-/" for _ in range(70)
    ]
    identifiers += [
        "".join(word.title() for word in rng.sample(words, 3)) for _ in range(90)
    ] + ["1234567890" * 2]

    texts = [f"é {value} é" for value in keys + identifiers]
    scanned_df = secret_scan.find_secrets(corpus(spark, enumerate(texts)), model)
    spans_by_value = {row["text"][2:-2]: row["secrets"] for row in records(scanned_df)}
    detected_keys = [
        key
        for key in keys
        if [(span["start"], span["end"]) for span in spans_by_value[key]]
        == [(2, 2 + len(key))]
    ]
    assert len(detected_keys) >= 0.98 * len(keys)
    assert sum(
        bool(spans_by_value[identifier]) for identifier in identifiers
    ) <= 0.01 * len(identifiers)


@pytest.mark.parametrize(
    "size", [1000, 6000], ids=["all_in_the_sample", "most_outside_it"]
)
def test_detects_keys_injected_into_training_corpus(
    spark, tmp_path, record_property, size
):
    rng = random.Random(4)
    docs = read_sample_table(scale="sf0.1")[:size]
    letters = string.ascii_letters
    digits = string.digits
    alphabets = [
        letters + digits,
        letters + digits + "+/",
        letters[:26] + digits,
        letters[26:] + digits,
        letters,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(60)
    ]
    words = sorted(
        set(re.findall(r"\b[a-z]{6,}\b", " ".join(doc["text"] for doc in docs[:200])))
    )
    identifiers = [
        separator.join(rng.sample(words, 3)) for separator in "_-/" for _ in range(100)
    ]
    identifiers += [
        "".join(word.title() for word in rng.sample(words, 3)) for _ in range(100)
    ]
    injected_values = {}
    for doc, value in zip(
        rng.sample(docs, len(keys + identifiers)), keys + identifiers
    ):
        doc["text"], injected_values[doc["doc_id"]] = f"{value} {doc['text']}", value
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")

    spans_by_doc = {
        row["doc_id"]: row["spans"].split(",")
        for row in records(queries.document_secrets(spark, tmp_path))
    }
    flagged = {
        value
        for doc_id, value in injected_values.items()
        if f"random:0:{len(value)}" in spans_by_doc[doc_id]
    }
    recall, false_positive_rate = (
        len(flagged.intersection(values)) / len(values)
        for values in (keys, identifiers)
    )
    extra_span_count = sum(
        span.startswith("random:")
        for doc_spans in spans_by_doc.values()
        for span in doc_spans
    ) - len(flagged)
    record_property("rates", (recall, false_positive_rate, extra_span_count))
    assert (
        recall >= 0.98
        and false_positive_rate <= 0.01
        and extra_span_count <= 0.002 * size
    )


def test_scores_match_reference_markov_models(spark):
    rng = random.Random(6)
    keys = ["".join(rng.choices(secret_scan.ALPHABET, k=20)) for _ in range(60)]
    samples = [(key, True) for key in keys[:50]]
    samples += [
        (word, False) for word in generate_text(1, 300, ["ba", "Lo", "_t"]).split()
    ]
    ngram_counts = Counter(
        (is_random, f"  {value}"[end - order : end], next_symbol)
        for value, is_random in samples
        for end in range(2, len(value) + 2)
        for order in range(3)
        for next_symbol in (value[end - 2], None)
    )

    def probability(is_random, context, symbol):
        lower_order_prob = (
            probability(is_random, context[1:], symbol)
            if context
            else 1 / len(secret_scan.ALPHABET)
        )
        return (ngram_counts[is_random, context, symbol] + 20 * lower_order_prob) / (
            ngram_counts[is_random, context, None] + 20
        )

    def score(token):
        transitions = [
            (f"  {token}"[i : i + 2], symbol) for i, symbol in enumerate(token)
        ]
        return sum(
            math.log(probability(True, *transition) / probability(False, *transition))
            for transition in transitions
        )

    model = secret_scan.train(
        spark.createDataFrame(samples, "value string, is_random boolean")
    )
    tokens = [*keys[50:], "baLo_tbabaLoLo_tba"]
    [row] = records(
        secret_scan.find_secrets(
            corpus(spark, [(1, " ".join(tokens))]), model, min_score=-math.inf
        )
    )
    assert [span["score"] for span in row["secrets"]] == pytest.approx(
        list(map(score, tokens)), abs=1e-3
    )


def test_training_samples_from_edge_case_rows_exclude_candidate_secrets(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "plain aB3dE5 qwertzuiopasdfghjkl token=lowercase"),
    ]
    samples_df = secret_scan.generate_training_samples(
        corpus(spark, rows, clashing=True), random_strings=2
    )
    negative_samples = [
        row["value"] for row in records(samples_df.filter("not is_random"))
    ]
    assert "plain" in negative_samples and len(set(negative_samples)) == len(
        negative_samples
    )
    assert not re.search("(?i)ab3de5|qwertz|lowercase|xxx", " ".join(negative_samples))


def test_report_counts_and_hashes_fixed_rule_spans(spark):
    texts = {row["doc_id"]: row["text"] for row in read_sample_table()}
    report = records(queries.document_secrets(spark, get_data_folder("sf0.01")))
    assert len(report) == len(texts)
    for row in report:
        spans = reference_spans(texts[row["doc_id"]])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind, *_ in REFERENCE_RULES
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("random")
        ] == serialized_spans
        assert not row["spans"] or re.search("[0-9]", texts[row["doc_id"]])


def test_training_handles_empty_corpus(spark):
    empty_df = corpus(spark, [])
    untrained_model = secret_scan.train(
        spark.createDataFrame(
            [(None, True), ("x", None)], "value string, is_random boolean"
        )
    )
    assert not untrained_model.log_ratio.any()
    model = secret_scan.train(
        secret_scan.generate_training_samples(empty_df, random_strings=10)
    )
    assert secret_scan.find_secrets(empty_df, model).collect() == []
