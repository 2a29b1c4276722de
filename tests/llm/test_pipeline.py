"""End-to-end pipeline tests on a synthetic corpus with test cases injected for each stage."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import edge_case_documents, random_text, with_conflicting_columns
from tests.support import to_arrow_table
from tradeloom.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tradeloom.sources.workspace import materialize_as_parquet

ITEM = random_text("item", 40)
PASSAGE = random_text("passage", 90)
ORIGINAL = random_text("original", 3000)
TOXIC = {
    doc_id: f"{random_text(doc_id, 50)} xwarp quux xwarp" for doc_id in range(100, 130)
}
CLEAN = {doc_id: random_text(doc_id, 70) for doc_id in range(200, 290)}
INJECTED_DOCS = {
    300: ORIGINAL,
    301: ORIGINAL,
    302: "start " + ORIGINAL,
    310: f"{random_text(310, 200)} {PASSAGE}",
    311: f"{random_text(311, 200)} {PASSAGE} {random_text(312, 30)}",
    320: f"{random_text(320, 200)} {ITEM}",
}


def write_corpus(data_dir, texts, labels, benchmark_items):
    documents = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    for spec, rows in (
        (DOCUMENTS, documents),
        (LABELS, labels),
        (BENCHMARK, benchmark_items),
    ):
        pq.write_table(
            to_arrow_table(spec.columns, rows), data_dir / f"{spec.name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the input rows and each stage's output rows, keyed by stage name."""
    texts = [
        *TOXIC.items(),
        *CLEAN.items(),
        *INJECTED_DOCS.items(),
        *edge_case_documents(),
    ]
    labels = [
        (doc_id, 1, int(doc_id in TOXIC)) for doc_id in (*TOXIC, *CLEAN) if doc_id % 5
    ]
    data_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"), texts, labels, [(1, ITEM)]
    )
    docs_df = with_conflicting_columns(DOCUMENTS.read(spark, data_dir))
    results = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize_as_parquet(stage(spark, docs_df, data_dir))
        results[name] = docs_df.collect()
    return results


def test_each_stage_drops_expected_documents(outputs):
    ids = [{row.doc_id for row in rows} for rows in outputs.values()]
    dropped_ids = [before - after for before, after in zip(ids, ids[1:])]
    assert dropped_ids == [set(TOXIC), {2, 3, 301, 302}, set(), {320}, set()]


def test_stages_before_packing_preserve_all_columns(outputs):
    *tables, _ = outputs.values()
    assert len({tuple(rows[0].asDict()) for rows in tables}) == 1
    assert {(row.key, row.row, row.edit, row.source) for row in tables[-1]} == {
        ("mine", "mine", "mine", "web")
    }


def test_substring_dedup_removes_only_later_occurrence(outputs):
    [changed] = set(outputs["substring_dedup"]) - set(outputs["simhash_near_dedup"])
    assert (
        changed.doc_id == 311
        and changed.n_chars
        == len(changed.text)
        < len(INJECTED_DOCS[311]) - len(PASSAGE) / 2
    )


def test_every_remaining_row_is_packed(outputs):
    first_pieces = [piece for piece in outputs["packing"] if piece.start == 0]
    assert len(first_pieces) == len(outputs["benchmark_decontamination"])
    assert sum(len(piece.ids) // 4 for piece in outputs["packing"]) == sum(
        piece.doc_tokens for piece in first_pieces
    )


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).collect() == []
    )
