"""Tests for licence detection. The documents are synthetic, built around public licence texts."""

import re

import pytest

from tests.llm.support import (
    assert_matches_named_sql,
    create_documents_df,
    edge_case_documents,
    random_text,
)
from tests.support import assert_same_rows
from tradeloom.llm import licenses, queries
from tradeloom.llm.license_templates import TEMPLATES, Template

MIT_GRANT_TEXT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the Software), to deal in the Software without restriction"
)


def matches(spark, texts, *scan_args):
    scanned_df = licenses.scan_licenses(
        create_documents_df(spark, enumerate(texts)), *scan_args
    )
    return [row.matches for row in sorted(scanned_df.collect())]


def test_each_template_matches_only_itself(spark):
    actual = matches(
        spark,
        [
            f"{random_text(1, 7)}\n# {template.wording.upper()}. {random_text(2, 9)}"
            for template in TEMPLATES
        ],
    )
    assert actual == [
        [(index, template.label, 7, 1, True)]
        for index, template in enumerate(TEMPLATES)
    ]


def test_reworded_text_matches_once_unless_key_phrase_is_missing(spark):
    texts = [
        MIT_GRANT_TEXT.replace("this software and", "this fine library and"),
        MIT_GRANT_TEXT.removeprefix("Permission is "),
        MIT_GRANT_TEXT.replace("free of charge", "for a charge"),
        " ".join(reversed(MIT_GRANT_TEXT.split())),
        "granted free of charge " + random_text(1, 20) + " without restriction",
    ]
    reworded, truncated, *unmatched = matches(spark, texts)
    for [match] in (reworded, truncated):
        assert (match.label, match.start, match.exact) == (
            "mit",
            0,
            False,
        ) and 0.7 < match.score <= 1
    assert unmatched == [[], [], []]


def test_reports_every_occurrence_and_matches_whole_words_only(spark):
    texts = [
        "CC_BY-NC cc by nc " * 5000,
        "cc by ncé, écc by nc, cc\u00a0by nc, under the MİT license",
        "cc by",
    ]
    repeated_matches, *unmatched = matches(spark, texts)
    assert [match.start for match in repeated_matches] == list(
        range(0, 30_000, 3)
    ) and unmatched == [[], []]


def test_custom_templates_are_matched_and_validated(spark):
    assert matches(spark, ["o'k ${a} o'k o'k"], [Template("it's", "o'k o'k")]) == [
        [(0, "it's", 3, 1, True)]
    ]
    with pytest.raises(ValueError):
        matches(spark, [], [Template("short", "word")])


def test_handles_edge_case_documents_and_empty_input(spark):
    actual = licenses.scan_licenses(
        create_documents_df(spark, edge_case_documents())
    ).collect()
    expected = [
        (doc_id, len(re.findall(r"[A-Za-z0-9\x80-\U0010ffff]+", text or "")), [])
        for doc_id, text in edge_case_documents()
    ]
    assert_same_rows(actual, expected)
    assert matches(spark, []) == []


def test_sample_findings_match_reference_sql_in_single_jvm_pass(spark, sample_dir):
    findings_df = queries.license_findings(spark, sample_dir)
    assert_matches_named_sql(findings_df, "base_license_mentions", sample_dir)
    assert (
        findings_df.where("labels = 'gpl-3' AND base_labels = '' AND score = 1").count()
        > 0
    )
    plan = findings_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow", plan) and plan.count("lower(") == 1
