"""Tests for language identification on held-out documents and synthetic mixed-language texts."""

import math
import random
import string

import numpy as np
import pytest

from logkiln.llm import language, queries
from tests.llm.support import (
    corpus,
    make_edge_case_rows,
    generate_text,
    records,
    read_sample_table,
)
from tests.support import get_data_folder

# Three synthetic languages that share some syllables.
SYLLABLES = {
    "aa": "ba ka la ma ta an al".split(),
    "bb": "bo ko lö mo to an ol".split(),
    "cc": "жи ки ли ми an".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 200, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(10)
    ]
    rows += [(1, None, "aa"), (2, "zzz", None), (3, "12 34", "dd")]
    return language.train(corpus(spark, rows, ", lang string"))


def test_identifies_language_of_held_out_sample_documents(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_table()}
    predictions = records(queries.document_languages(spark, get_data_folder("sf0.01")))
    held_out_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert (
        len(predictions) == len(labels)
        and 0.25 < len(held_out_correct) / len(labels) < 0.4
    )
    assert sum(held_out_correct) / len(held_out_correct) > 0.98
    assert (
        sum(len(row["languages"]) == 1 for row in predictions) / len(predictions) > 0.85
    )


def test_estimates_language_shares_of_mixed_texts(spark, model):
    mixtures = [
        {"aa": 300},
        {"aa": 210, "bb": 90},
        {"cc": 150, "bb": 100, "aa": 50},
        {"bb": 299, "aa": 1},
    ]
    texts = [
        " ".join(
            generate_text(77, num_words, SYLLABLES[lang])
            for lang, num_words in mixture.items()
        )
        for mixture in mixtures
    ]
    predictions = sorted(
        records(language.identify_languages(corpus(spark, enumerate(texts)), model)),
        key=lambda row: row["doc_id"],
    )
    for row, mixture in zip(predictions, [*mixtures[:3], {"bb": 300}]):
        shares = {lang: num_words / 300 for lang, num_words in mixture.items()}
        assert {
            entry["lang"]: entry["share"] for entry in row["languages"]
        } == pytest.approx(shares, abs=0.04)
        assert row["lang_pred"] == next(iter(mixture))
        assert row["score"] == pytest.approx(max(shares.values()), abs=0.04)


def test_preserves_edge_case_rows_and_marks_texts_without_letters_undetermined(
    spark, model
):
    rows = [*make_edge_case_rows(), (1, "12 34 … —"), (2, "ЖИКИ ЛИМИ")]
    predictions = records(
        language.identify_languages(corpus(spark, rows, clashing=True), model)
    )
    assert model.languages == list(SYLLABLES) and len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (SYLLABLES if has_letter else ["und"])
        assert (
            (0 < row["score"] <= 1)
            if has_letter
            else (row["score"], row["languages"]) == (0, [])
        )
        assert row["fields"] == row["a.b"] == "own"
    assert [row["lang_pred"] for row in predictions if row["doc_id"] == 2] == ["cc"]


def test_handles_empty_training_and_inference_input(spark, model):
    empty_df = corpus(spark, [], ", lang string")
    assert language.identify_languages(empty_df, model).collect() == []
    assert (
        language.identify_languages(
            corpus(spark, [(1, "text")]), language.train(empty_df)
        )
        .first()
        .lang_pred
        == "und"
    )


def test_distinguishes_300_languages_within_model_size_limit(spark):
    rng = random.Random(3)
    syllables_by_lang = {
        f"l{n}": ["".join(rng.choices(string.ascii_lowercase, k=3)) for _ in range(6)]
        for n in range(300)
    }
    train_df, test_df = (
        corpus(
            spark,
            [
                (0, generate_text(seed, 60, syllables), lang)
                for lang, syllables in syllables_by_lang.items()
            ],
            ", lang string",
        ).coalesce(2)
        for seed in (1, 2)
    )
    model = language.train(train_df)
    assert (
        len(model.languages) == 300
        and model.log_frequencies.nbytes <= language.MAX_MODEL_BYTES
    )
    assert (
        language.identify_languages(test_df, model).filter("lang_pred = lang").count()
        == 300
    )


def test_trains_on_edge_case_rows_and_breaks_ties_alphabetically(spark):
    rows = [
        (*row, lang) for row in make_edge_case_rows() for lang in ("zz", "yy", None)
    ]
    tied_model = language.train(corpus(spark, rows, ", lang string", clashing=True))
    [prediction] = records(
        language.identify_languages(
            corpus(spark, [(1, generate_text(1, 50))]), tied_model
        )
    )
    assert tied_model.languages == ["yy", "zz"] and (
        prediction["lang_pred"],
        prediction["score"],
    ) == ("yy", 0.5)


def reference_mixture(word_likelihoods, penalty):
    """Return the best-scoring language shares for one text, given each word's likelihood in each language."""

    def fit_shares(shares):
        shares = [share / sum(shares) for share in shares]
        while True:
            totals = [
                sum(map(math.prod, zip(shares, likelihoods)))
                for likelihoods in word_likelihoods
            ]
            updated = [
                sum(
                    share * likelihoods[index] / total
                    for likelihoods, total in zip(word_likelihoods, totals)
                )
                / len(word_likelihoods)
                for index, share in enumerate(shares)
            ]
            if (
                max(abs(new - old) for new, old in zip(updated, shares))
                <= language.SHARE_TOLERANCE
            ):
                return (
                    sum(map(math.log, totals))
                    - sum(map(bool, shares))
                    * penalty
                    * math.log(2 + len(word_likelihoods)),
                    updated,
                )
            shares = updated

    _, unpruned_shares = fit_shares([1] * len(word_likelihoods[0]))
    initializations = [
        [
            (share + language.SHARE_TOLERANCE) * (share >= threshold)
            for share in unpruned_shares
        ]
        for threshold in unpruned_shares
    ]
    return max(map(fit_shares, initializations))[1]


def test_mixture_inference_matches_reference():
    rng = np.random.default_rng(4)
    word_counts = rng.integers(1, 120, 40)
    word_languages = np.concatenate(
        [rng.choice(4, count, p=rng.dirichlet([0.4] * 4)) for count in word_counts]
    )
    likelihoods = np.maximum(
        np.eye(4)[word_languages], rng.random((len(word_languages), 4)) ** 8
    ).astype(np.float32)
    expected = [
        reference_mixture(text_likelihoods.tolist(), 1.0)
        for text_likelihoods in np.split(likelihoods, word_counts.cumsum()[:-1])
    ]
    assert language._select_languages(
        likelihoods.T, word_counts, 1.0
    ).T == pytest.approx(np.array(expected), abs=2e-3)
    assert {sum(map(bool, shares)) for shares in expected} >= {1, 2, 3}


def test_model_is_independent_of_fetch_batch_size(spark, monkeypatch):
    docs = corpus(
        spark,
        [(1, "uno dos", "es"), (2, "one two", "en"), (3, "eins zwei", "de")],
        ", lang string",
    )
    single_batch_model = language.train(docs)
    monkeypatch.setattr(language, "LANGUAGES_PER_FETCH", 2)
    multi_batch_model = language.train(docs)
    assert (
        multi_batch_model.languages
        == single_batch_model.languages
        == ["de", "en", "es"]
    )
    assert (
        multi_batch_model.log_frequencies == single_batch_model.log_frequencies
    ).all()
