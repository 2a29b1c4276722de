"""Tests for toxicity filtering. The insults are made-up words."""

import math
import random
from collections import Counter

import pytest

from tests.llm.support import (
    create_documents_df,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, read_table_rows
from tradeloom.llm import queries, toxicity
from tradeloom.llm.sampling import sample_labelled

INSULTS = ["xwarp", "xyzzle", "quux", "wrox", "jyx"]
LABEL_COLUMNS = {"doc_id": "bigint", "toxic": "int"}


def generate_text(doc_id):
    rng = random.Random(doc_id)
    insults = rng.choices(INSULTS, k=rng.randint(2, 6)) if doc_id % 4 == 0 else []
    return " ".join([random_text(doc_id, rng.randint(20, 150)), *insults])


CORPUS = {doc_id: generate_text(doc_id) for doc_id in range(100, 500)}
LABELLED_IDS = range(100, 400)


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (None, 1),
        (1, 0),
        (2, None),
        (5, 7),
        (6, 0),
        (6, 1),
        (101, 0),
        (9999, 1),
    ]
    labels_df = frame(
        spark,
        LABEL_COLUMNS,
        [
            *((doc_id, int(doc_id % 4 == 0)) for doc_id in LABELLED_IDS),
            *edge_case_labels,
        ],
    )
    return toxicity.fit_toxicity(
        create_documents_df(spark, [*CORPUS.items(), (1, None)]),
        with_conflicting_columns(labels_df),
    )


def collect_assessments(model, docs_df):
    return (
        docs_df.select("doc_id", model.assess(docs_df.text).alias("result"))
        .select("doc_id", "result.*")
        .collect()
    )


def test_evidence_and_votes_match_brute_force_knn(spark, model):
    vocabulary = set(model.examples.value.space.terms)
    assert set(INSULTS) <= vocabulary

    def extract_terms(word):
        return {
            word,
            *(word[:length] + "*" for length in (4, 6) if len(word) >= length),
        } & vocabulary or {"(other)"}

    term_freqs = {
        doc_id: Counter(term for word in text.split() for term in extract_terms(word))
        for doc_id, text in CORPUS.items()
    }
    doc_freqs = Counter(term for counts in term_freqs.values() for term in counts)

    def compute_tfidf(counts):
        weights = {
            t: math.sqrt(n) * (1 + math.log((2 + len(CORPUS)) / (1 + doc_freqs[t])))
            for t, n in counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    vectors = {doc_id: compute_tfidf(counts) for doc_id, counts in term_freqs.items()}
    for row in collect_assessments(model, create_documents_df(spark, CORPUS.items())):
        query_vector = vectors[row.doc_id].items()
        similarities = {
            doc_id: sum(
                weight * vectors[doc_id].get(term, 0) for term, weight in query_vector
            )
            for doc_id in LABELLED_IDS
        }
        actual = [example.similarity for example in row.evidence]
        assert actual == pytest.approx(
            sorted(similarities.values(), reverse=True)[: toxicity.NEIGHBOURS]
        )
        assert actual == pytest.approx(
            [similarities[example.doc_id] for example in row.evidence]
        )
        weights = {
            example.doc_id: 1 / (1.05 - example.similarity) for example in row.evidence
        }
        assert row.vote == pytest.approx(
            sum(weights[n] for n in weights if n % 4 == 0) / sum(weights.values())
        )
        assert (row.score >= 0.5) == (row.doc_id % 4 == 0)
        assert 0 < row.vote < 1 or abs(row.score - row.vote) < 0.1


def test_edge_case_documents_pass_toxicity_filter_unchanged(spark, model):
    docs_df = create_documents_df(
        spark,
        [
            *edge_case_documents(),
            (6, generate_text(600)),
            (None, generate_text(604).upper()),
        ],
    )
    assert_same_rows(
        toxicity.drop_toxic(docs_df, model).collect(),
        create_documents_df(spark, edge_case_documents()).collect(),
    )
    blank_doc_results = collect_assessments(model, docs_df.where("doc_id < 4"))
    assert len(blank_doc_results) == 3 and all(
        row.evidence == [] and 0 < row.score < 0.1 for row in blank_doc_results
    )


@pytest.mark.parametrize(
    ("rows", "labels"), [([], []), ([(1, "quux")], []), ([(1, "quux")], [(1, 0)])]
)
def test_model_without_toxic_examples_drops_no_documents(spark, rows, labels):
    fitted_model = toxicity.fit_toxicity(
        create_documents_df(spark, rows), frame(spark, LABEL_COLUMNS, labels)
    )
    assert (
        toxicity.drop_toxic(
            create_documents_df(spark, [(1, "quux"), (2, None)]), fitted_model
        ).count()
        == 2
    )


def test_stratified_sample_respects_max_per_class(spark):
    docs_df = create_documents_df(
        spark,
        [
            *((doc_id, "text") for doc_id in range(3000)),
            *((7, str(n)) for n in range(500)),
        ],
    )
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id < 30) AS toxic")
    sample = sample_labelled(docs_df, labels_df, "toxic", max_per_class=200)
    class_counts = dict(sample.examples.groupBy("label").count().collect())
    assert (
        class_counts == sample.drawn
        and class_counts[1] == 30
        and 185 <= class_counts[0] <= 200
    )
    assert sample.weight(0) == 2970 / class_counts[0] and sample.weight(1) == 1


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {doc_id: toxic for doc_id, _, toxic in read_table_rows(data_dir, "labels")}
    scores = queries.toxicity_scores(spark, data_dir).collect()
    held_out = [row for row in scores if row.held_out and row.doc_id in labels]
    confusion_matrix = Counter((labels[row.doc_id], row.predicted) for row in held_out)
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 200 * confusion_matrix[0, 1]
    )
    assert sum(row.score for row in held_out) == pytest.approx(
        confusion_matrix[1, 1] + confusion_matrix[1, 0], rel=0.1
    )
    assert not {example.doc_id for row in scores for example in row.evidence} & {
        row.doc_id for row in held_out
    }
