"""Tests for quality filtering. The low-quality text is synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    assert_matches_named_sql,
    create_documents_df,
    edge_case_documents,
    random_text,
)
from tests.support import assert_same_rows, frame, read_table_rows
from tradeloom.llm import quality, queries
from tradeloom.llm.decision_list import DecisionList, learn_decision_list

LABEL_COLUMNS = {"doc_id": "bigint", "quality": "int"}


def reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated),
        len(set(words)),
        len(words) >= 50 and 2 * len(repeated) <= len(words),
    )


def test_quality_counts_match_reference_implementation(spark):
    rng = random.Random(1)
    noise = [
        "".join(rng.choices("ab é#  \n\n\r\x0b\u00a0😀", k=rng.randint(0, 60)))
        for _ in range(400)
    ]
    rows = [
        *edge_case_documents(),
        *enumerate(noise),
        (0, "a a a"),
        (0, "a a a a"),
        (0, "a b"),
        (0, "c a b c"),
    ]
    verdicts_df = quality.evaluate_quality(
        create_documents_df(spark, rows), DecisionList(())
    )
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_distinct_words",
        "kept",
    )
    assert_same_rows(
        verdicts_df.select("doc_id", *columns).collect(),
        [(n, *reference_counts(text or "")) for n, text in rows],
    )


def test_decision_list_recovers_known_conjunctions_from_noisy_labels(spark):
    rng = np.random.default_rng(3)

    def generate_examples(count):
        features = {name: rng.random(count) for name in ("a", "b", "c", "irrelevant")}
        return features, (features["a"] >= 0.6) & (features["b"] < 0.4) | (
            features["c"] >= 0.9
        )

    features, labels = generate_examples(4000)
    model = learn_decision_list(
        features, labels ^ (rng.random(4000) < 0.03), np.ones(4000)
    )
    assert {
        frozenset(condition[:2] for condition in rule) for rule in model.rules[:2]
    } == {
        frozenset({("a", True), ("b", False)}),
        frozenset({("c", True)}),
    }
    features, labels = generate_examples(2000)
    test_df = frame(
        spark, dict.fromkeys(features, "double"), list(zip(*features.values()))
    )
    predictions = np.array(
        [row[0] is not None for row in test_df.selectExpr(model.first_rule()).collect()]
    )
    assert (predictions == labels).mean() > 0.98


def test_learned_rules_reject_unseen_low_quality_documents(spark):
    def generate_text(doc_id):
        text = random_text(doc_id, 60 + doc_id % 50)
        return {0: text.upper(), 1: re.sub("[aeiou]", "7", text)}.get(doc_id % 8, text)

    docs_df = create_documents_df(
        spark,
        [
            *((doc_id, generate_text(doc_id)) for doc_id in range(100, 500)),
            *edge_case_documents(),
        ],
    )
    edge_case_labels = [(None, 0), (1, 1), (2, None), (6, 0), (6, 1)]
    labels_df = frame(
        spark,
        LABEL_COLUMNS,
        [
            *((doc_id, int(doc_id % 8 > 1)) for doc_id in range(100, 350)),
            *edge_case_labels,
        ],
    )
    rules = quality.fit_quality_rules(docs_df, labels_df)
    assert sorted(rule.split()[0] for rule in rules.conjunctions()) == [
        "capital_share",
        "digit_share",
    ]
    for row in quality.evaluate_quality(
        docs_df.where("doc_id >= 350"), rules
    ).collect():
        assert row.kept == (row.rule is None) == (row.doc_id % 8 > 1)


@pytest.mark.parametrize("rows", [[], [(1, random_text(1, 80))]])
def test_only_base_rule_applies_without_labels(spark, rows):
    docs_df = create_documents_df(spark, rows)
    rules = quality.fit_quality_rules(docs_df, frame(spark, LABEL_COLUMNS, []))
    assert rules.conjunctions() == [] and quality.evaluate_quality(
        docs_df, rules
    ).where("kept").count() == len(rows)


def test_sample_data_matches_reference_sql_and_labels(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    assert_matches_named_sql(verdicts_df, "base_quality_counts", sample_dir)
    labels = {
        doc_id: label for doc_id, label, _ in read_table_rows(sample_dir, "labels")
    }
    is_correct = [
        row.kept == labels[row.doc_id]
        for row in verdicts_df.collect()
        if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean(is_correct) > 0.99
