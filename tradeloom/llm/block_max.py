"""A block-max inverted index, which stores each block's maximum weight for exact search with pruning.

Entries have integer IDs, and a block is a fixed range of IDs. Summing the block maxima of a query's
terms gives an upper bound on the score of every entry in the block, so one vectorized operation finds
the candidate blocks for many queries at once (Ding and Suel, "Faster Top-k Document Retrieval Using
Block-Max Indexes", 2011; Dimopoulos et al., "Optimizing Top-k Document Retrieval Strategies for
Block-Max Indexes", 2013). All weights must be positive.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from tradeloom.llm.ragged import (
    parent_indices,
    slice_by_size,
    concat_ranges,
    ranks_within_groups,
)

# Approximate number of postings per batch of queries.
POSTINGS_AT_ONCE = 1_000_000
# Round scores to this many decimals so that floating-point summation order never breaks a tie.
SCORE_DECIMALS = 9
_ROUNDING = 10.0**-SCORE_DECIMALS


class Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def select(self, indexer: np.ndarray | slice) -> "Sparse":
        return Sparse(self.rows[indexer], self.columns[indexer], self.values[indexer])

    @staticmethod
    def joined(parts: list["Sparse"]) -> "Sparse":
        empty = Sparse(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        return Sparse(*map(np.concatenate, zip(empty, *parts)))


class _QueryBlocks(NamedTuple):
    """Upper `bounds` on the score per (query, block) pair, and the posting `runs` that contribute to each."""

    bounds: Sparse
    runs: Sparse


@dataclass(slots=True)
class _Cursor:
    entry: int
    position: int
    end: int
    query_weight: float
    list_bound: float


class BlockMaxIndex:
    """An inverted index that scores entries by the dot product of query weights and posting weights."""

    def __init__(self, vectors: Sparse, term_count: int, block_size: int):
        """Build the index from `vectors`, which has one row per entry and one column per term."""
        entries, terms, weights = vectors.select(
            np.lexsort((vectors.rows, vectors.columns))
        )
        blocks = entries // block_size
        self._entries = entries
        self._weights = weights
        self._block_size = block_size
        self._block_count = int(blocks.max(initial=0)) + 1
        self._list_bounds = np.searchsorted(terms, np.arange(term_count + 1))

        # A run is the postings of one term within one block.
        run_starts = np.flatnonzero(
            np.diff(terms * self._block_count + blocks, prepend=-1)
        )
        self._run_bounds = np.append(run_starts, len(entries))
        self._run_blocks = blocks[run_starts]
        self._run_maxima = np.maximum.reduceat(weights, run_starts)
        self._term_runs = np.searchsorted(run_starts, self._list_bounds)
        self._list_maxima = np.zeros(term_count)
        np.maximum.at(self._list_maxima, terms, weights)

    def above(
        self, queries: Sparse, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query, entry, score) for every score of at least `threshold`, using block-max WAND."""
        for batch in self._groups(queries):
            bounds = self._visits(batch).bounds
            candidates = bounds.select(bounds.values >= threshold - _ROUNDING)
            for query in np.unique(candidates.rows).tolist():
                terms = batch.select(
                    slice(*np.searchsorted(batch.rows, [query, query + 1]))
                )
                blocks = candidates.columns[
                    slice(*np.searchsorted(candidates.rows, [query, query + 1]))
                ]
                yield from (
                    (query, *hit)
                    for hit in self._wand(terms, blocks.tolist(), threshold)
                )

    def top(self, queries: Sparse, count: int) -> Sparse:
        """Return each query's top `count` entries that share a term with it, by descending score, then entry ID.

        The `count` blocks with the highest upper bounds are scored first. Other blocks are read only if
        their upper bound is at least the current k-th best score.
        """
        results = []
        for batch in self._groups(queries):
            query_blocks = self._visits(batch)
            bounds = query_blocks.bounds
            is_top_block = np.zeros(len(bounds.rows), bool)
            is_top_block[
                np.lexsort((-bounds.values, bounds.rows))[
                    ranks_within_groups(bounds.rows) < count
                ]
            ] = True
            thresholds = np.zeros(batch.rows[-1] + 1)
            top_hits = _top_k(
                self._score(query_blocks, is_top_block, thresholds), count
            )
            kth_hits = top_hits.select(ranks_within_groups(top_hits.rows) == count - 1)
            thresholds[kth_hits.rows] = kth_hits.values
            other_hits = self._score(
                query_blocks,
                ~is_top_block & (bounds.values >= thresholds[bounds.rows] - _ROUNDING),
                thresholds,
            )
            results.append(_top_k(Sparse.joined([top_hits, other_hits]), count))
        return Sparse.joined(results)

    def _groups(self, queries: Sparse) -> Iterator[Sparse]:
        posting_counts = (
            self._list_bounds[queries.columns + 1] - self._list_bounds[queries.columns]
        )
        starts = np.flatnonzero(np.diff(queries.rows, prepend=-1))
        offsets = np.append(starts, len(posting_counts))
        for chunk in slice_by_size(
            np.add.reduceat(posting_counts, starts), POSTINGS_AT_ONCE
        ):
            yield queries.select(slice(offsets[chunk.start], offsets[chunk.stop]))

    def _visits(self, queries: Sparse) -> _QueryBlocks:
        first_runs = self._term_runs[queries.columns]
        run_counts = self._term_runs[queries.columns + 1] - first_runs
        query_terms = queries.select(parent_indices(run_counts))
        runs = concat_ranges(first_runs, run_counts)
        pair_keys, run_to_pair = np.unique(
            query_terms.rows * self._block_count + self._run_blocks[runs],
            return_inverse=True,
        )
        bounds = np.bincount(run_to_pair, query_terms.values * self._run_maxima[runs])
        block_bounds = Sparse(*np.divmod(pair_keys, self._block_count), bounds)
        return _QueryBlocks(block_bounds, Sparse(run_to_pair, runs, query_terms.values))

    def _score(
        self, query_blocks: _QueryBlocks, mask: np.ndarray, thresholds: np.ndarray
    ) -> Sparse:
        """Compute exact scores in the blocks selected by `mask`, keeping positive ones that meet the query's threshold."""
        size = self._block_size
        blocks = query_blocks.bounds.select(mask)
        run_to_pair, runs, query_weights = query_blocks.runs.select(
            mask[query_blocks.runs.rows]
        )
        lengths = self._run_bounds[runs + 1] - self._run_bounds[runs]
        postings = concat_ranges(self._run_bounds[runs], lengths)
        slots = (
            np.repeat((np.cumsum(mask) - 1)[run_to_pair] * size, lengths)
            + self._entries[postings] % size
        )
        products = np.repeat(query_weights, lengths) * self._weights[postings]
        scores = (
            np.bincount(slots, products, len(blocks.rows) * size)
            .round(SCORE_DECIMALS)
            .reshape(-1, size)
        )
        pairs, offsets = np.nonzero(
            scores >= np.maximum(thresholds[blocks.rows], _ROUNDING)[:, None]
        )
        return Sparse(
            blocks.rows[pairs],
            blocks.columns[pairs] * size + offsets,
            scores[pairs, offsets],
        )

    def _wand(
        self, query: Sparse, candidate_blocks: list[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Traverse the query's posting lists with WAND, scoring only pivots in candidate blocks."""
        starts = self._list_bounds[query.columns].tolist()
        ends = self._list_bounds[query.columns + 1].tolist()
        upper_bounds = (query.values * self._list_maxima[query.columns]).tolist()
        cursors = [
            _Cursor(-1, *state)
            for state in zip(starts, ends, query.values.tolist(), upper_bounds)
        ]
        entries = memoryview(self._entries)
        target = candidate_blocks[0] * self._block_size
        while True:
            for cursor in cursors:
                if cursor.entry < target:
                    cursor.position = bisect_left(
                        entries, target, cursor.position, cursor.end
                    )
                    cursor.entry = (
                        entries[cursor.position] if cursor.position < cursor.end else -1
                    )
            cursors = sorted(
                (cursor for cursor in cursors if cursor.entry >= 0),
                key=attrgetter("entry"),
            )

            # Entries before the pivot appear in too few posting lists to reach the threshold.
            pivot_index = bisect_left(
                list(accumulate(cursor.list_bound for cursor in cursors)),
                threshold - _ROUNDING,
            )
            if pivot_index == len(cursors):
                return
            pivot = cursors[pivot_index].entry
            next_block_index = bisect_left(candidate_blocks, pivot // self._block_size)
            if next_block_index == len(candidate_blocks):
                return
            target = max(pivot, candidate_blocks[next_block_index] * self._block_size)
            if target == cursors[0].entry:
                term_scores = (
                    cur.query_weight * self._weights[cur.position]
                    for cur in cursors
                    if cur.entry == pivot
                )
                if (
                    score := round(float(sum(term_scores)), SCORE_DECIMALS)
                ) >= threshold:
                    yield pivot, score
                target += 1


def _top_k(scores: Sparse, count: int) -> Sparse:
    sorted_scores = scores.select(
        np.lexsort((scores.columns, -scores.values, scores.rows))
    )
    return sorted_scores.select(ranks_within_groups(sorted_scores.rows) < count)
