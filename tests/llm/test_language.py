"""Tests for language identification. The languages are synthetic; only their codes are real."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    create_documents_df,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import frame, read_table_rows
from tradeloom.llm import language, queries

NORTHERN = ["sk", "en", "ut", "or", "hv", "ig"]
SOUTHERN = ["la", "do", "mi", "que", "ra", "bo"]
SYLLABLES = {
    "da": [*NORTHERN, "øj"],
    "sv": [*NORTHERN, "äck"],
    "no": [*NORTHERN, "åy"],
    "es": [*SOUTHERN, "ñ"],
    "pt": [*SOUTHERN, "ão"],
    "tlh": ["tlh", "gh", "qa", "wi"],
}


def labelled(spark, rows):
    return with_conflicting_columns(
        frame(spark, {"doc_id": "bigint", "text": "string", "lang": "string"}, rows)
    )


def examples(doc_ids):
    lang_codes = list(SYLLABLES)
    return [
        (
            doc_id,
            random_text(doc_id, 60, SYLLABLES[lang_codes[doc_id % 6]]),
            lang_codes[doc_id % 6],
        )
        for doc_id in doc_ids
    ]


def predict_languages(model, docs):
    return [
        row.guess
        for row in docs.select(model.predict(docs.text).alias("guess")).collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, "text", "xx"),
        (1, None, "yy"),
        (2, "123", "yy"),
        (3, "text", None),
        (4, "a", "zz"),
        (4, "a", "da"),
    ]
    training_df = labelled(
        spark, [*examples(range(100, 700)), *examples([100]), *edge_case_rows]
    )
    return language.fit_language_model(training_df, max_examples_per_language=60)


def test_related_languages_are_compared_only_within_their_family(model):
    hierarchy = model.hierarchy.value
    assert hierarchy.families == [("da", "no", "sv"), ("es", "pt"), ("tlh",)]
    assert [
        stage.weights.shape[1] for stage in (hierarchy.between, *hierarchy.within)
    ] == [3, 3, 1, 0]


def test_distinguishes_similar_languages_on_held_out_texts(spark, model):
    held_out_rows = examples(range(1000, 1180))
    predictions = predict_languages(model, labelled(spark, held_out_rows))
    assert [prediction.lang for prediction in predictions] == [
        lang for _, _, lang in held_out_rows
    ]
    assert all(0.5 < prediction.score <= 1 for prediction in predictions)


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [*edge_case_documents(), (7, "12 + 34 … 😀")]
    for (_, text), prediction in zip(
        rows, predict_languages(model, create_documents_df(spark, rows)), strict=True
    ):
        assert (
            prediction.lang in SYLLABLES
            if any(map(str.isalpha, text or ""))
            else prediction == ("und", 0)
        )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "word", "en")], ("en", 1))]
)
def test_handles_zero_or_one_training_language(spark, rows, expected):
    trivial_model = language.fit_language_model(labelled(spark, rows))
    assert predict_languages(
        trivial_model, create_documents_df(spark, [(1, "text")])
    ) == [expected]
    assert predict_languages(trivial_model, create_documents_df(spark, [])) == []


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a", "", "Ça va", "b"]
    unbatched_features = np.vstack(
        [language.ngram_features(pa.array([text])) for text in texts]
    )
    assert np.array_equal(language.ngram_features(pa.array(texts)), unbatched_features)


def test_svm_minimizes_squared_hinge_loss(monkeypatch):
    monkeypatch.setattr(language, "SVM_TOLERANCE", 1e-8)
    monkeypatch.setattr(language, "SVM_MAX_PASSES", 5000)
    rng = np.random.default_rng(0)
    features = rng.random((40, 3)) / 2
    labels = np.sign(features @ [2, -1, 0] - 0.2 + rng.normal(0, 0.1, 40))
    weights = language.train_svm([np.arange(3)] * 40, list(features), labels)[
        [0, 1, 2, -1]
    ]
    design_matrix = np.column_stack([features, np.ones(40)])
    hinge_losses = np.maximum(1 - labels * (design_matrix @ weights), 0)
    assert weights == pytest.approx(
        2 * language.SVM_COST * (hinge_losses * labels) @ design_matrix, abs=1e-4
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_labels = {
        doc_id: lang for doc_id, _, lang, *_ in read_table_rows(sample_dir, "documents")
    }
    rows = queries.document_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert (
        len(rows) == len(true_labels)
        and len(is_correct) > 200
        and np.mean(is_correct) > 0.98
    )
