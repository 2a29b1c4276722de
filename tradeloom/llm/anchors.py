"""Hamming-distance similarity join on 64-bit fingerprints, using a covering code as anchor points.

In a code of covering radius r, every word is within r bits of its nearest codeword, its home anchor.
Any word within t bits of that word is within r + t bits of the same anchor. Replicating each word to
every codeword within r + t bits therefore co-locates all matching pairs (Afrati et al., "Anchor-Points
Algorithms for Hamming and Edit Distances Using MapReduce", 2014).

Covering all 64 bits would require thousands of replicas. The fingerprint is instead split into segments,
each covered by its own Hamming code. Thresholds are chosen so that a matching pair is within the
threshold of at least one segment, so there are no false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradeloom.llm.batches import Columns, map_batches
from tradeloom.llm.components import EDGE_SCHEMA, star_forest
from tradeloom.llm.ragged import (
    sizes_to_offsets,
    parent_indices,
    slice_by_size,
    concat_ranges,
)
from tradeloom.operators.frames import aggregate, project
from tradeloom.operators.joins import join_dimension
from tradeloom.sources.workspace import materialize_as_parquet

COVERING_RADIUS = 1

# Anchors with more fingerprints than this are split into tiles of about this many per side.
TILE_SIDE = 2048
COMPARISON_BATCH_SIZE = 500_000
# Approximate cost of shuffling one replica, measured in comparisons.
COMPARISONS_PER_COPY = 200


@dataclass(frozen=True)
class AnchorCode:
    """A covering code for `width` bits starting at `first_bit`: the longest Hamming code that fits, plus free bits."""

    first_bit: int
    width: int
    threshold: int

    @property
    def check_bits(self) -> int:
        return (self.width + 1).bit_length() - 1

    @property
    def codewords(self) -> int:
        return 2 ** (self.width - self.check_bits)

    @property
    def mean_copies(self) -> float:
        radius = COVERING_RADIUS + self.threshold
        return (
            sum(math.comb(self.width, distance) for distance in range(radius + 1))
            / 2**self.check_bits
        )

    def flips_by_syndrome(self) -> list[list[int]]:
        """Return, per syndrome, the XOR masks from a word to codewords within the search radius, nearest first."""
        masks: list[list[int]] = [[] for _ in range(2**self.check_bits)]
        for distance in range(COVERING_RADIUS + self.threshold + 1):
            for bits in combinations(range(self.width), distance):
                masks[reduce(xor, map(self._syndrome_of_bit, bits), 0)].append(
                    sum(1 << bit for bit in bits)
                )
        return masks

    def anchors(self, fingerprint: str) -> str:
        """Build SQL for the codewords within a fingerprint's search radius, nearest first, tagged by segment."""
        word = f"(shiftrightunsigned({fingerprint}, {self.first_bit}) & {2**self.width - 1}L)"
        syndrome = " + ".join(
            f"{2**check} * (bit_count({word} & {self._checked_by(check)}L) % 2)"
            for check in range(self.check_bits)
        )
        mask_table = ", ".join(
            f"array({', '.join(f'{mask}L' for mask in masks)})"
            for masks in self.flips_by_syndrome()
        )
        return f"transform(array({mask_table})[{syndrome}], mask -> ({word} ^ mask) | {self.first_bit << 32}L)"

    def _syndrome_of_bit(self, bit: int) -> int:
        return bit + 1 if bit + 1 < 2**self.check_bits else 0

    def _checked_by(self, check: int) -> int:
        return sum(
            1 << bit
            for bit in range(self.width)
            if self._syndrome_of_bit(bit) >> check & 1
        )


def build_covering_codes(max_distance: int, num_segments: int) -> list[AnchorCode]:
    """Build codes for an even split of the 64 bits. Exceeding every threshold takes `max_distance + 1` bit flips."""
    bounds = [64 * segment // num_segments for segment in range(num_segments + 1)]
    budgets = [
        (max_distance + 1 + segment) // num_segments for segment in range(num_segments)
    ]
    return [
        AnchorCode(low, high - low, budget - 1)
        for low, high, budget in zip(bounds, bounds[1:], budgets)
        if budget
    ]


def select_cheapest_covering(
    max_distance: int, num_fingerprints: int
) -> list[AnchorCode]:
    """Select the covering with the lowest estimated cost.

    Wider segments need more replicas but have fewer fingerprints per anchor.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("the distance must lie between 0 and 31 bits")

    def estimate_cost(codes: list[AnchorCode]) -> float:
        return sum(
            code.mean_copies
            * (COMPARISONS_PER_COPY + num_fingerprints / code.codewords)
            for code in codes
        )

    min_segments, max_segments = (
        max(2, math.ceil((max_distance + 1) / budget)) for budget in (3, 2)
    )
    return min(
        (
            build_covering_codes(max_distance, n)
            for n in range(min_segments, max_segments + 1)
        ),
        key=estimate_cost,
    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    codes: list[AnchorCode],
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return edges (`node`, `parent`) between near-duplicate values of `fingerprint`.

    The edges yield the same connected components as all pairs of distinct values within `max_distance`.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _spanning_forest_edges(batch["residents"], batch["visitors"], max_distance)
            for batch in batches
        )

    return map_batches(
        _build_tiles(_replicate_to_anchors(fingerprints_df, codes), tile_side),
        compare_tiles,
        EDGE_SCHEMA,
    )


def _replicate_to_anchors(
    fingerprints_df: DataFrame, codes: list[AnchorCode]
) -> DataFrame:
    """Replicate each fingerprint to every anchor in its search radius, plus a `resident` row per home anchor."""
    num_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned_df = fingerprints_df.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    anchors_sql = ", ".join(code.anchors("fingerprint") for code in codes)
    segments_df = project(
        repartitioned_df, "fingerprint", anchors=f"explode(array({anchors_sql}))"
    )
    exploded_df = segments_df.selectExpr(
        "fingerprint",
        "posexplode(array_prepend(anchors, anchors[0])) AS (place, anchor)",
    )
    return project(exploded_df, "anchor", "fingerprint", resident="place = 0")


def _build_tiles(replicas_df: DataFrame, tile_side: int) -> DataFrame:
    """Collect each anchor's home fingerprints (`residents`) and candidate matches (`visitors`).

    Skewed anchors are split into a grid of tiles, with each home-candidate pair in exactly one tile.
    """
    grid_sizes_df = aggregate(
        replicas_df,
        "anchor",
        down=f"greatest(int(ceil(count_if(resident) / {tile_side})), 1)",
        across=f"int(ceil(count_if(NOT resident) / {tile_side}))",
    )
    skewed_df = materialize_as_parquet(grid_sizes_df.where("across > 1"))
    joined_df = join_dimension(
        replicas_df, skewed_df, "anchor", spread_by="fingerprint", how="left"
    ).fillna(1, ["down", "across"])
    row = "pmod(hash(fingerprint), down)"
    column = "pmod(hash(fingerprint), across)"
    row_tiles = f"sequence({row} * across, {row} * across + across - 1)"
    column_tiles = f"sequence({column}, down * across - 1, across)"
    exploded_df = project(
        joined_df,
        "anchor",
        "fingerprint",
        "resident",
        tile=f"explode(if(resident, {row_tiles}, {column_tiles}))",
    )
    tiles_df = aggregate(
        exploded_df.repartition("anchor", "tile"),
        "anchor",
        "tile",
        residents="collect_list(fingerprint) FILTER (WHERE resident)",
        visitors="collect_list(fingerprint) FILTER (WHERE NOT resident)",
    )
    # Sort so that task retries emit the same edges: row order determines which tiles share a spanning forest.
    return (
        tiles_df.where("size(residents) > 0")
        .sortWithinPartitions("anchor", "tile")
        .select("residents", "visitors")
    )


def _spanning_forest_edges(
    home_lists: pa.ListArray, candidate_lists: pa.ListArray, max_distance: int
) -> Columns:
    """Compare each tile's home fingerprints with its candidates, keeping a spanning forest instead of all matches."""
    home_values = home_lists.flatten().to_numpy()
    candidates = candidate_lists.flatten().to_numpy()
    tile_indices = parent_indices(home_lists.value_lengths().to_numpy())
    candidate_counts = candidate_lists.value_lengths().to_numpy()
    starts = sizes_to_offsets(candidate_counts)[tile_indices]
    sizes = candidate_counts[tile_indices]
    nodes = parents = np.empty(0, np.int64)
    for chunk in slice_by_size(sizes, COMPARISON_BATCH_SIZE):
        left = np.repeat(home_values[chunk], sizes[chunk])
        right = candidates[concat_ranges(starts[chunk], sizes[chunk])]
        is_match = (
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        ) & (left < right)
        nodes, parents = star_forest(
            np.append(nodes, left[is_match]), np.append(parents, right[is_match])
        )
    return {"node": nodes, "parent": parents}
