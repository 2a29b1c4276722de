"""Tests for Bloom prefiltering before an exact join, both standalone and in the operators that drop rows."""

from functools import partial

import pytest

from tests.llm.support import create_documents_df, random_text
from tests.support import assert_same_rows, frame
from tradeloom.llm import bloom, decontamination, simhash

# For 120 keys, these sizes give almost no false positives, many false positives, and no filter at all.
FILTER_BYTES = [bloom.MAX_BYTES, 64, 8]


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).unionByName(
        frame(spark, {"id": "bigint"}, [(None,), (0,)])
    )
    non_matches, candidates = (
        split_df.collect()
        for split_df in bloom.screen(df, spark.range(0, 20_000, 10), "id")
    )
    assert_same_rows(non_matches + candidates, df.collect())
    assert (
        sum(row.id % 10 == 0 for row in candidates) == 2001 and len(candidates) < 2100
    )


def test_skips_filter_when_too_small_to_be_selective(spark):
    non_matches_df, candidates_df = bloom.screen(
        spark.range(1000), spark.range(129), "id", max_bytes=64
    )
    assert (non_matches_df.count(), candidates_df.count()) == (0, 1000)


@pytest.mark.parametrize("max_bytes", FILTER_BYTES)
def test_false_positives_do_not_affect_deduplication(spark, monkeypatch, max_bytes):
    monkeypatch.setattr(simhash, "screen", partial(bloom.screen, max_bytes=max_bytes))
    originals = [(doc_id, random_text(doc_id, 30)) for doc_id in range(200)]
    duplicates = [
        (1000 + doc_id, text) for doc_id, text in originals[:110]
    ] + originals[105:115]
    deduplicated_df = simhash.drop_near_duplicates(
        create_documents_df(spark, duplicates + originals)
    )
    assert_same_rows(deduplicated_df.select("doc_id", "text").collect(), originals)


@pytest.mark.parametrize("max_bytes", FILTER_BYTES)
def test_false_positives_do_not_affect_decontamination(
    spark, cluster_like, monkeypatch, max_bytes
):
    monkeypatch.setattr(
        decontamination, "screen", partial(bloom.screen, max_bytes=max_bytes)
    )
    item_text = random_text("item", 40)
    clean_rows = [(doc_id, random_text(doc_id, 30)) for doc_id in [*range(200), 0]] + [
        (None, None)
    ]
    contaminated_rows = [
        (doc_id, f"{random_text(doc_id, 30)} {item_text}") for doc_id in range(200, 320)
    ]
    items_df = decontamination.split_items(
        frame(spark, {"item_id": "bigint", "text": "string"}, [(1, item_text)])
    )
    decontaminated_df = decontamination.drop_contaminated(
        create_documents_df(spark, clean_rows + contaminated_rows), items_df
    )
    assert_same_rows(decontaminated_df.select("doc_id", "text").collect(), clean_rows)
