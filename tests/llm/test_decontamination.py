"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import math
import re
from collections import Counter
from itertools import pairwise

import pytest

from tests.llm.support import (
    create_documents_df,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, read_table_rows
from tradeloom.llm import decontamination, queries

ITEM_COLUMNS = {"item_id": "bigint", "question": "string", "answer": "string"}
ITEMS = {
    item_id: (
        random_text(f"question {item_id}", 30),
        random_text(f"answer {item_id}", 12),
    )
    for item_id in range(30)
}
ITEMS[30] = ("Which river flows through Zembla?", "The Onhava")
ITEMS[31] = (random_text("essay", 700), "yes")
EDGE_CASE_ITEMS = [(None, None, None), (40, "", ""), (41, "ka", "ba"), (3, *ITEMS[3])]


def items(spark):
    rows = [*((item_id, *parts) for item_id, parts in ITEMS.items()), *EDGE_CASE_ITEMS]
    return with_conflicting_columns(frame(spark, ITEM_COLUMNS, rows))


def embed_in_random_text(text, words_before=100):
    return f"{random_text(text, words_before)} {text} {random_text(text[::-1], 150)}"


@pytest.mark.parametrize("shard_words", [10**6, 800], ids=["one index", "three shards"])
def test_detects_and_classifies_each_leak_type(spark, cluster_like, shard_words):
    question_words = ITEMS[4][0].split()
    answer = ITEMS[4][1]
    cases = {
        100: (
            embed_in_random_text(" ".join(ITEMS[3]).upper().replace(" ", ",\n")),
            3,
            "question_and_answer",
        ),
        101: (
            embed_in_random_text(
                " ".join(
                    [
                        *question_words[:15],
                        "changed",
                        *question_words[16:],
                        "A:",
                        answer,
                    ]
                )
            ),
            4,
            "question_and_answer",
        ),
        102: (embed_in_random_text(ITEMS[5][0]), 5, "question"),
        103: (embed_in_random_text(ITEMS[6][1]), 6, "answer"),
        104: (embed_in_random_text(" ".join(ITEMS[7][0].split()[5:18])), 7, "excerpt"),
        105: (
            embed_in_random_text(
                "“Which river flows through Zembla?” It is the Onhava."
            ),
            30,
            "question_and_answer",
        ),
        106: (
            embed_in_random_text(" ".join(ITEMS[31]), words_before=50_000),
            31,
            "question_and_answer",
        ),
    }
    clean_texts = {
        200: embed_in_random_text(" ".join(sorted(question_words))),
        201: embed_in_random_text(" ".join(question_words[:9])),
        202: embed_in_random_text("Which river flows through Zembla? Nobody knows."),
    }
    docs = create_documents_df(
        spark,
        [*((doc_id, case[0]) for doc_id, case in cases.items()), *clean_texts.items()],
    )
    leaks_df = decontamination.find_leaks(docs, items(spark), shard_words=shard_words)
    assert sorted(leaks_df.select("doc_id", "item_id", "found").collect()) == [
        (doc_id, *case[1:]) for doc_id, case in cases.items()
    ]


def test_excerpt_bm25_score_is_independent_of_passage_boundaries(spark):
    bigram_counts = {
        item_id: Counter(pairwise(re.findall(r"\w+", " ".join(parts).lower())))
        for item_id, parts in ITEMS.items()
    }
    doc_freq = Counter(bigram for counts in bigram_counts.values() for bigram in counts)
    length_norm = 1.2 * (
        0.25
        + 0.75
        * bigram_counts[8].total()
        * len(bigram_counts)
        / sum(counts.total() for counts in bigram_counts.values())
    )
    weights = {
        bigram: math.log(
            1 + (len(bigram_counts) - doc_freq[bigram] + 0.5) / (doc_freq[bigram] + 0.5)
        )
        * count
        * 2.2
        / (count + length_norm)
        for bigram, count in bigram_counts[8].items()
    }
    excerpt = ITEMS[8][0].split()[:14]
    expected = sum(weights[bigram] for bigram in set(pairwise(excerpt))) / (
        16 * sum(weights.values()) / len(weights)
    )

    docs = create_documents_df(
        spark, [(offset, "x " * offset + " ".join(excerpt)) for offset in range(200)]
    )
    scores = decontamination.find_leaks(docs, items(spark)).select("score").collect()
    assert [row.score for row in scores] == pytest.approx([expected] * 200)


def test_edge_case_documents_are_evaluated_per_row(spark):
    contaminated_rows = [
        (6, embed_in_random_text(ITEMS[9][0])),
        (None, embed_in_random_text(ITEMS[9][0])),
        (None, embed_in_random_text(ITEMS[9][0])),
    ]
    docs = create_documents_df(spark, [*edge_case_documents(), *contaminated_rows])
    flags_df = decontamination.flag_contaminated(docs, items(spark)).select(
        "doc_id", "contaminated", "item_ids"
    )
    expected = [(doc_id, False, []) for doc_id, _ in edge_case_documents()] + [
        (doc_id, True, [9]) for doc_id, _ in contaminated_rows
    ]
    assert_same_rows(flags_df.collect(), expected)
    assert_same_rows(
        decontamination.drop_contaminated(docs, items(spark)).collect(),
        create_documents_df(spark, edge_case_documents()).collect(),
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        decontamination.flag_contaminated(
            create_documents_df(spark, []), items(spark)
        ).collect()
        == []
    )
    decontaminated_df = decontamination.drop_contaminated(
        create_documents_df(spark, [(1, "some text")]), frame(spark, ITEM_COLUMNS, [])
    )
    assert decontaminated_df.count() == 1


def test_splits_item_text_into_question_and_answer(spark):
    rows = [(1, "Why?\nOr how? So."), (2, "a b c d e f g h"), (3, None), (4, "")]
    split_df = decontamination.split_items(
        frame(spark, {"item_id": "bigint", "text": "string"}, rows)
    )
    expected = [
        (1, "Why?\nOr how?", " So."),
        (2, "a b c d e f", "g h"),
        (3, None, None),
        (4, "", ""),
    ]
    assert sorted(split_df.collect()) == expected


def test_sample_leaks_match_brute_force_13_gram_overlap(spark, sample_dir):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    item_ngrams = {
        item_id: extract_ngrams(text)
        for item_id, text in read_table_rows(sample_dir, "benchmark")
    }
    doc_ngrams = {
        doc_id: extract_ngrams(text)
        for doc_id, text, *_ in read_table_rows(sample_dir, "documents")
    }
    expected = {
        doc_id: sorted(
            item_id for item_id in item_ngrams if item_ngrams[item_id] & ngrams
        )
        for doc_id, ngrams in doc_ngrams.items()
    }
    assert (
        dict(
            queries.benchmark_leaks(spark, sample_dir)
            .select("doc_id", "item_ids")
            .collect()
        )
        == expected
    )
    assert any(expected.values())
