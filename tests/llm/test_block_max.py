"""Tests that block-max pruning never changes search results."""

import numpy as np
import pytest

from tradeloom.llm import block_max
from tradeloom.llm.block_max import BlockMaxIndex, Sparse


def to_sparse(matrix):
    rows, columns = np.nonzero(matrix)
    return Sparse(rows, columns, matrix[rows, columns])


@pytest.fixture(
    params=[(0, 1), (1, 4), (2, 7), (3, 500)], ids=lambda case: f"blocks of {case[1]}"
)
def search(request, monkeypatch):
    """Return an index, queries, and the full score matrix. Weights are multiples of 0.25 so that many scores tie."""
    seed, block_size = request.param
    monkeypatch.setattr(block_max, "POSTINGS_AT_ONCE", 700)
    rng = np.random.default_rng(seed)
    density = 0.7 / np.arange(1, 41)
    entries, queries = (
        rng.integers(1, 5, (num_rows, 40)) / 4 * (rng.random((num_rows, 40)) < density)
        for num_rows in (200, 80)
    )
    entries[:, 5] = 0
    return (
        BlockMaxIndex(to_sparse(entries), 40, block_size),
        to_sparse(queries),
        queries @ entries.T,
    )


@pytest.mark.parametrize("threshold", [0.0625, 1.0, 1.75, 50])
def test_wand_finds_all_scores_above_threshold(search, threshold):
    index, queries, scores = search
    assert list(index.above(queries, threshold)) == list(
        zip(*to_sparse(scores * (scores >= threshold)))
    )


@pytest.mark.parametrize("count", [1, 5, 300])
def test_top_k_matches_full_scan(search, count):
    index, queries, scores = search
    expected = [
        (query, entry, row[entry])
        for query, row in enumerate(scores)
        for entry in np.argsort(-row, kind="stable")[:count]
        if row[entry]
    ]
    assert list(zip(*index.top(queries, count))) == expected


def test_empty_index_returns_no_results():
    index = BlockMaxIndex(Sparse.joined([]), 2, 8)
    queries = to_sparse(np.ones((3, 2)))
    assert (
        list(index.above(queries, 0.1)) == [] and len(index.top(queries, 2).rows) == 0
    )
