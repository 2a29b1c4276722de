import random
from itertools import groupby

import numpy as np
import pytest

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    edge_case_documents,
    random_text,
)
from tests.support import assert_same_rows, read_table_rows
from tradeloom.llm import queries, substrings
from tradeloom.llm.substrings import chunk_text


def reference_substring_dedup(rows):
    """Deduplicate substrings sequentially in ID order, tracking the chunk digests of earlier documents."""
    seen_digests, results = set(), []
    for doc_id, text in sorted(rows):
        data = text.encode()
        byte_bounds, word_bounds, digests = chunk_text(data)
        retained_bytes = data[: byte_bounds[0]]
        for is_duplicate, run in groupby(
            range(len(digests)), lambda i: digests[i] in seen_digests
        ):
            start, *_ = run = list(run)
            end = run[-1] + 1
            if (
                not is_duplicate
                or word_bounds[end] - word_bounds[start] < substrings.MIN_WORDS
            ):
                retained_bytes += data[byte_bounds[start] : byte_bounds[end]]
        seen_digests.update(digests)
        results.append((doc_id, retained_bytes.decode()))
    return results


@pytest.mark.parametrize("size", [0, 1, 5, 300])
def test_gear_hashes_match_rolling_hash_reference(size):
    data = random.Random(size).randbytes(size)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = (
            (rolling_hash << 1) + int(substrings.GEAR[byte])
        ) % 2**substrings.HASH_BITS
        expected.append(rolling_hash)
    assert substrings.gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    prefix = random_text(1, 500)
    suffix = random_text(2, 500)
    original, edited = (
        set(chunk_text(f"{prefix} {insertion}{suffix}".encode()).digests)
        for insertion in ("", "two more ")
    )
    assert len(original) > 150 and 1 <= len(original - edited) <= 4


def test_chunk_digests_ignore_line_wrapping():
    text = random_text(1, 200).encode()
    assert (
        chunk_text(text).digests.tolist()
        == chunk_text(text.replace(b"a ", b"a\n")).digests.tolist()
    )


@pytest.mark.parametrize(
    "syllables", [list("abcdefgh"), ["the", "tion", "über", "é"]], ids=["short", "long"]
)
def test_shared_51_word_passage_meets_dedup_threshold(syllables):
    for seed in range(300):
        passage = random_text(seed, 51, syllables)
        texts = (
            f"{random_text(offset + seed, 30)} {passage} {random_text(-offset - seed, 30)}"
            for offset in (1, 999)
        )
        first, second = (chunk_text(text.encode()) for text in texts)
        assert (
            np.diff(second.word_bounds)[np.isin(second.digests, first.digests)].sum()
            >= substrings.MIN_WORDS
        )


def test_duplicate_passage_is_kept_only_in_first_document(spark, cluster_like):
    passage = random_text("passage", 70, ["é", "ka", "ßo", "tu", "mi"])
    footer = random_text("footer", 15)
    texts = {
        doc_id: f"😀 {random_text(doc_id, 40)} {passage} {random_text(f'end {doc_id}', 40)}\n{footer}"
        for doc_id in range(60)
    }
    results = substrings.remove_duplicate_spans(
        create_documents_df(spark, texts.items()).repartition(4)
    ).collect()
    assert (
        sorted(row.doc_id for row in results if not row.removed) == [0]
        and len(results) == 60
    )
    for row in results:
        for start, end in row.removed:
            original = texts[row.doc_id]
            assert (
                original[start:end] in passage + " "
                and row.text == original[:start] + original[end:]
            )


def test_text_without_spaces_is_chunked_by_character(spark):
    def random_cjk_text(seed, length):
        return "".join(
            map(chr, random.Random(seed).choices(range(0x4E00, 0x5E00), k=length))
        )

    rows = [
        (doc_id, random_cjk_text(doc_id, 40) + random_cjk_text("shared", 80))
        for doc_id in (1, 2)
    ]
    lengths = dict(
        substrings.remove_duplicate_spans(create_documents_df(spark, rows))
        .selectExpr("doc_id", "length(text)")
        .collect()
    )
    assert lengths[1] == 120 and 40 <= lengths[2] <= 56


def test_edge_case_documents_are_unchanged_and_null_ids_sort_last(spark):
    repetitive_doc = (7, " ".join([random_text("echo", 60)] * 3))
    docs_df = create_documents_df(
        spark,
        [*edge_case_documents(), repetitive_doc, (None, random_text("twice", 80))],
    )
    deduplicated_df = substrings.remove_duplicate_spans(docs_df, spans_column="score")
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    expected = [
        *((*row, 0) for row in (*edge_case_documents(), repetitive_doc)),
        (None, "", 1),
    ]
    assert_same_rows(
        deduplicated_df.selectExpr("doc_id", "text", "size(score)").collect(), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        substrings.remove_duplicate_spans(create_documents_df(spark, [])).collect()
        == []
    )


def test_sample_data_matches_sequential_reference(spark, sample_dir):
    texts = dict(row[:2] for row in read_table_rows(sample_dir, "documents"))
    expected = [
        (doc_id, text, len(texts[doc_id]) - len(text))
        for doc_id, text in reference_substring_dedup(texts.items())
    ]
    actual = (
        queries.deduplicated_texts(spark, sample_dir)
        .select("doc_id", "text", "removed_chars")
        .collect()
    )
    assert sorted(actual) == expected and any(
        removed_chars for _, _, removed_chars in expected
    )
