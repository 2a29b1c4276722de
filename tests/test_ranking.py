"""Compare the ranking operators with plain Python, using enough partitions that groups and ties span boundaries."""

import random
import statistics
from itertools import accumulate

import pandas as pd
import pytest

from tests.support import frame, temporary_settings
from tradeloom.operators.ranking import (
    Tiling,
    rank_within_groups,
    medians,
    filter_top_ranks,
    with_position,
    with_tiles,
)

pytestmark = pytest.mark.usefixtures("cluster_like")

COLUMNS = {"team": "string", "id": "string", "points": "bigint"}


def make_skewed_players(count):
    """Generate skewed rows where most players share one team and most have one point."""
    rng = random.Random(count)
    return [
        (rng.choice("aaaaaabbc"), f"p{n}", rng.choice([1, 1, 1, rng.randint(-5, 30)]))
        for n in range(count)
    ]


def compute_tiles(spark, rows, tiling, tie_break=None):
    tiled_df = with_tiles(
        frame(spark, COLUMNS, rows), {"tile": "points"}, tiling, tie_break
    )
    return {row.id: row.tile for row in tiled_df.collect()}


def ids_sorted_by_points(rows):
    return [
        player_id for _, player_id, _ in sorted(rows, key=lambda row: (row[2], row[1]))
    ]


@pytest.mark.parametrize("count", [1, 2, 6, 11, 500])
def test_percent_rank_assigns_ties_to_same_tile(spark, count):
    rows = make_skewed_players(count)
    zero_based_ranks = {
        player_id: sum(other[2] < points for other in rows)
        for _, player_id, points in rows
    }
    expected = {
        player_id: min(5, 1 + 5 * rank // max(count - 1, 1))
        for player_id, rank in zero_based_ranks.items()
    }
    assert compute_tiles(spark, rows, Tiling.PERCENT_RANK) == expected


@pytest.mark.parametrize("count", [1, 3, 7, 13, 500])
def test_equal_size_tiling_assigns_remainder_to_first_tiles(spark, count):
    rows = make_skewed_players(count)
    expected_tiles = [
        tile + 1 for tile in range(5) for _ in range(count // 5 + (tile < count % 5))
    ]
    assert compute_tiles(spark, rows, Tiling.EQUAL_SIZE, "id") == dict(
        zip(ids_sorted_by_points(rows), expected_tiles)
    )


@pytest.mark.parametrize("count", [2, 5, 7, 12, 13, 500])
def test_rank_quantile_tiles_match_pandas_qcut(spark, count):
    rows = make_skewed_players(count)
    expected_tiles = pd.qcut(range(1, count + 1), 5, labels=False) + 1
    assert compute_tiles(spark, rows, Tiling.RANK_QUANTILE, "id") == dict(
        zip(ids_sorted_by_points(rows), expected_tiles)
    )


@pytest.mark.parametrize("slices", [1, 5, 37])
def test_group_ranks_are_independent_of_partition_count(spark, slices):
    rows, expected = make_skewed_players(400), []
    for team in "abc":
        members = sorted(
            (row for row in rows if row[0] == team), key=lambda row: (-row[2], row[1])
        )
        points = [row[2] for row in members]
        distinct_points = sorted(set(points), reverse=True)
        expected += [
            (
                *row,
                len(members),
                len(distinct_points),
                sum(points),
                position,
                running_total,
                distinct_points.index(row[2]) + 1,
            )
            for position, (row, running_total) in enumerate(
                zip(members, accumulate(points)), 1
            )
        ]
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": str(slices)}):
        assert sorted(
            rank_within_groups(
                frame(spark, COLUMNS, rows), ["team"], "points", "id"
            ).collect()
        ) == sorted(expected)


def test_skewed_group_is_ranked_across_multiple_partitions(spark):
    df = spark.range(30_000).selectExpr("'everyone' AS team", "id", "1L AS points")
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        ranked_df = rank_within_groups(df, ["team"], "points", "id").selectExpr(
            "spark_partition_id() AS task", "position"
        )
        assert (
            max(
                row[1]
                for row in ranked_df.groupBy("task")
                .agg({"position": "count"})
                .collect()
            )
            < 30_000 / 4
        )


def test_medians_of_odd_even_and_tied_groups(spark):
    rows = [
        *make_skewed_players(301),
        ("pair", "x", 1),
        ("pair", "y", 4),
        ("single", "z", 9),
    ]
    rows += [("spread", f"s{n}", n * n) for n in range(60_000)]
    expected = {
        team: statistics.median(row[2] for row in rows if row[0] == team)
        for team in {row[0] for row in rows}
    }
    assert (
        dict(medians(frame(spark, COLUMNS, rows), "team", ["points"], "id").collect())
        == expected
    )


def test_positions_are_consecutive(spark):
    rows = make_skewed_players(700)
    numbered_df = with_position(frame(spark, COLUMNS, rows), ["points", "id"])
    assert sorted(numbered_df.select("position", "id").collect()) == list(
        enumerate(ids_sorted_by_points(rows), 1)
    )


@pytest.mark.parametrize("dense", [True, False])
def test_top_ranks_keep_all_ties(spark, dense):
    rows = make_skewed_players(300)

    def compute_rank(team, points):
        higher_points = [
            other[2] for other in rows if other[0] == team and other[2] > points
        ]
        return 1 + len(set(higher_points) if dense else higher_points)

    expected = {
        player_id: compute_rank(team, points)
        for team, player_id, points in rows
        if compute_rank(team, points) <= 10
    }
    actual_df = filter_top_ranks(
        frame(spark, COLUMNS, rows), ["team"], "points", 10, dense
    )
    assert dict(actual_df.select("id", "rank").collect()) == expected
