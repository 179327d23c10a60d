"""Tests for PII detection against reference regexes and injected examples. All names and numbers here are fictitious."""

import hashlib
import random
import re

import numpy as np
import pytest

from logkiln.llm import label_model, personal_data, queries
from tests.llm.support import (
    corpus,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    records,
    read_sample_table,
)
from tests.support import get_data_folder, collect_rows


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    digits = extract_digits(value)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
]

EXPECTED_PII_BY_TEXT = {
    "Please call (415) 555-0199 today": [("local_phone", "(415) 555-0199")],
    "é +1 (415) 555-0199 é": [("phone", "+1 (415) 555-0199")],
    "write to jane.doe [at] example [dot] org now": [
        ("spelled_email", "jane.doe [at] example [dot] org")
    ],
    "my SSN is 123-45-6789.": [("national_id", "123-45-6789")],
    "pay to DE89 3704 0044 0532 0130 00 soon": [
        ("iban", "DE89 3704 0044 0532 0130 00")
    ],
    "they live at 12 Quiet Meadow Street, nearby": [
        ("street_address", "12 Quiet Meadow Street")
    ],
    "I met Maria Garcia and Dr. Zorblat Quuxley there": [
        ("name", "Maria Garcia"),
        ("name", "Zorblat Quuxley"),
    ],
    "my visa card 4111 1111 1111 1112 was mistyped": [
        ("card_like", "4111 1111 1111 1112")
    ],
    "order 9111111111111112 of part 000-12-3456, build 1.2.300.4": [],
    "under the Apache License and the General Public License, Version Two": [],
    "Bake Lomu is no name, and The The The is none either": [],
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in REFERENCE_RULES
        for match in re.finditer(
            pattern, text or "" if re.search("[@0-9]", text or "") else ""
        )
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return personal_data.train(corpus(spark, enumerate([*EXPECTED_PII_BY_TEXT] * 30)))


def test_certain_spans_match_reference_regexes(spark, model):
    fragments = [
        "a",
        "_b",
        "@",
        "x.y",
        ".",
        "1",
        "255",
        "256",
        "007",
        "10.0",
        "4111 1111",
        "1111-1111",
        "+4",
        *"()-",
    ]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices([*fragments, " ", " ", "😀", "\n", ".1.2"], k=30))
        for _ in range(1500)
    ]
    texts += [
        "a@b.c_d@e.f",
        "+4111111111117",
        "7" * 50_000,
        "7 " * 50_000,
        "a@b" + ".c" * 50_000,
        "1.2.3.4 x " * 3000,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    results = records(
        personal_data.find_personal_data(corpus(spark, rows, clashing=True), model)
    )
    assert len(results) == len(rows)
    for row in results:
        certain_spans = [
            (span["kind"], span["start"], span["end"])
            for span in row["personal_data"]
            if span["certain"]
        ]
        assert certain_spans == (
            [] if row["text"] == "7" * 50_000 else reference_spans(row["text"])
        )
    assert {span["kind"] for row in results for span in row["personal_data"]} >= {
        kind for kind, *_ in REFERENCE_RULES
    }


def test_classifier_detects_injected_pii_and_ignores_lookalikes(spark, model):
    untrained_model = personal_data.train(corpus(spark, []))
    for classifier in (model, untrained_model):
        results = personal_data.find_personal_data(
            corpus(spark, enumerate(EXPECTED_PII_BY_TEXT)), classifier
        ).collect()
        pii_by_text = {
            text: [(span.kind, text[span.start : span.end]) for span in spans]
            for _, text, spans in results
        }
        assert pii_by_text == EXPECTED_PII_BY_TEXT
    assert (
        personal_data.find_personal_data(corpus(spark, []), untrained_model).collect()
        == []
    )


def detect_pii_values(spark, texts, model):
    results = records(
        personal_data.find_personal_data(corpus(spark, enumerate(texts)), model)
    )
    return {
        (span["kind"], row["text"][span["start"] : span["end"]])
        for row in results
        for span in row["personal_data"]
    }


def test_trained_model_detects_held_out_names_missing_from_gazetteer(
    spark, record_property
):
    rng = random.Random(3)
    # Probability that each context precedes a person's name. Only "Dear" is covered by a labeling function.
    person_probabilities = {
        "was written by": 0.95,
        "we thank": 0.95,
        "as told to": 0.9,
        "Dear": 1,
        "made in": 0,
        "they like": 0.1,
    }

    def generate_sentences(count, gazetteer_fraction):
        texts, true_names = [], set()
        for context in rng.choices(list(person_probabilities), k=count):
            first_name, last_name = (
                word.title()
                for word in generate_text(
                    rng.random(), 2, ["pri", "ya", "rag", "hav"]
                ).split()
            )
            if rng.random() < person_probabilities[context] and first_name != last_name:
                first_name = (
                    rng.choice(["Anna", "Peter", "Yuki"])
                    if rng.random() < gazetteer_fraction
                    else first_name
                )
                true_names.add(("name", f"{first_name} {last_name}"))
            texts.append(
                f"{generate_text(len(texts), 3)} {context} {first_name} {last_name} today."
            )
        return texts, true_names

    training_rows, (texts, true_names), scores = (
        [*enumerate(generate_sentences(3000, 0.25)[0]), *make_edge_case_rows()],
        generate_sentences(600, 0),
        [],
    )
    for rows in ([], training_rows):
        detected = detect_pii_values(
            spark, texts, personal_data.train(corpus(spark, rows, clashing=True))
        )
        scores.append(
            (
                len(detected & true_names) / len(detected),
                len(detected & true_names) / len(true_names),
            )
        )
    record_property("rates", scores)
    (_, untrained_recall), (precision, recall) = scores
    assert untrained_recall < 0.35 and precision > 0.9 and recall > 0.9


def test_detects_european_addresses_and_national_phone_numbers(spark, model):
    addresses = ["Hauptstraße 12, 10115 Berlin", "Calle de Alcalá 5", "Lindenweg 3a"]
    phones = ["020 7946 0958", "01 99 00 12 34", "030/23125123"]
    texts = [f"wohnt: {address}." for address in addresses] + [
        f"Telefon {phone}." for phone in phones
    ]
    texts += ["on 01.02.2025 10", "order 020 7946 0959", "Holzweg 2019", "Via Email 2"]
    expected = {("european_address", address) for address in addresses} | {
        ("national_phone", phone) for phone in phones
    }
    assert detect_pii_values(spark, texts, model) == expected


def test_ip_address_labeling_functions_match_reference(spark):
    rng = random.Random(2)
    cues = ["Server", "the host is", "ip, or else at last", "version", "v", "x", ""]
    ip_candidates = [
        ".".join(rng.choices(["0", "10", "127", "255", "256", "8"], k=4))
        for _ in range(300)
    ]
    separators = [" ", ": ", ""]
    suffixes = ["", " x", "x", "."]
    cases = [
        (rng.choice(cues) + rng.choice(separators), ip, rng.choice(suffixes))
        for ip in ip_candidates
    ]

    def reference_votes(prefix, value, suffix):
        words = re.findall("[a-z]+", prefix.lower())
        octets = list(map(int, value.split(".")))
        return [
            max(octets) < 256,
            -(max(octets) > 255),
            -(octets[0] in (0, 10, 127, 255)),
            bool({"server", "host", "ip"} & set(words[-4:])),
            -(words[-1:] in (["version"], ["v"])),
            -(prefix[-1:].isalpha() or suffix[:1].isalpha()),
        ]

    candidates_df = personal_data._with_candidates(
        corpus(spark, enumerate(map("".join, cases))), "found"
    )
    actual_votes = collect_rows(
        candidates_df.selectExpr(
            "doc_id", "slice(filter(found, one -> one.rank = 1)[0].evidence, 1, 6)"
        )
    )
    assert actual_votes == [
        (doc_id, reference_votes(*case)) for doc_id, case in enumerate(cases)
    ]


def test_expectation_maximisation_recovers_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(1)
    accuracy = np.array([0.95, 0.9, 0.6, 0.6, 0.55])
    labels = rng.choice([-1, 1], 20_000)
    accuracy_draws, coverage_draws = rng.random((2, len(labels), 5))
    votes = (
        labels[:, None]
        * np.where(accuracy_draws < accuracy, 1, -1)
        * (coverage_draws < 0.7)
    )
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated_accuracy, positive_probs = label_model.estimate_reliability(
        vote_patterns, counts
    )
    assert estimated_accuracy == pytest.approx(accuracy, abs=0.03)
    weights = label_model.fit_classifier(
        vote_patterns.astype(float), positive_probs, counts, np.zeros(5)
    )
    assert (
        np.mean((votes @ weights > 0) == (labels > 0))
        > np.mean((votes.sum(axis=1) > 0) == (labels > 0)) + 0.05
    )


def test_report_avoids_python_udfs_and_shuffles_and_hashes_certain_spans(spark):
    texts = {row["doc_id"]: row["text"] for row in read_sample_table()}
    result = queries.document_personal_data(spark, get_data_folder("sf0.01"))
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result))
    report = records(result)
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
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert not row["spans"] or re.search("[0-9]{2}", texts[row["doc_id"]])
