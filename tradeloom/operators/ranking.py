"""Exact ranks, running totals and quantiles for groups of any size.

A plain window function sends an entire group to one task. Here the rows are range-partitioned
(`_slice` is the partition ID), and each window stays within one partition. A table with one row per
group and partition then supplies the offsets. The results don't depend on the partition boundaries.
"""

from collections.abc import Mapping, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.expressions import literal, partition_by
from tradeloom.operators.frames import aggregate, project, to_rows
from tradeloom.operators.joins import join_dimension, materialize_if_large
from tradeloom.sources.workspace import checkpoint_frame


class Tiling(Enum):
    """Strategies for binning `total` sorted rows into `tiles` tiles, as SQL for the last position in a `tile`."""

    # 1 + floor(tiles * PERCENT_RANK), capped at `tiles`.
    PERCENT_RANK = "greatest(1, ({tile} * (total - 1) + {tiles} - 1) DIV {tiles})"
    # NTILE: equal sizes, with the remainder assigned to the first tiles.
    EQUAL_SIZE = "{tile} * (total DIV {tiles}) + least({tile}, mod(total, {tiles}))"
    # Interpolated quantiles of the row positions, which distribute the remainder across the tiles.
    RANK_QUANTILE = "{tile} * (total - 1) DIV {tiles} + 1"


def with_tiles(
    df: DataFrame,
    metrics: Mapping[str, str],
    tiling: Tiling,
    tie_break: str | None = None,
    num_tiles: int = 5,
) -> DataFrame:
    """Add a global tile number from 1 to `num_tiles` for each non-null numeric expression in `metrics`.

    With `tie_break`, a unique column, tied values may fall into different tiles. Without it they
    all get the lowest tile they span. Only the boundary rows are collected; every row is then
    compared with them, so `df` itself is neither sorted nor joined. It is scanned more than once,
    so materialize it if it is expensive to compute.
    """
    order_by = ["_value", tie_break] if tie_break else ["_value"]
    unpivoted = to_rows(
        df, ("_metric", "_value"), enumerate(metrics.values()), *order_by[1:]
    )
    weighted = (
        project(unpivoted, "*", _rows="1")
        if tie_break
        else aggregate(unpivoted, "_metric", *order_by, _rows="count(*)")
    )
    end_positions = [
        tiling.value.format(tile=tile, tiles=num_tiles) for tile in range(1, num_tiles)
    ]
    boundaries = select_rows_at_positions(
        weighted, ["_metric"], order_by, "_rows", end_positions, few_groups=True
    ).collect()

    def exceeds_boundary(value: str, boundary: Mapping[str, object]) -> str:
        threshold = literal(boundary["_value"])
        tie_clause = (
            f" OR ({value} = {threshold} AND {tie_break} > {literal(boundary[tie_break])})"
            if tie_break
            else ""
        )
        return f"int({value} > {threshold}{tie_clause})"

    tile_exprs = {
        name: " + ".join(
            [
                "1",
                *(
                    exceeds_boundary(value, boundary)
                    for boundary in boundaries
                    if boundary["_metric"] == index
                ),
            ]
        )
        for index, (name, value) in enumerate(metrics.items())
    }
    return project(df, "*", **tile_exprs)


def with_group_tiles(
    df: DataFrame,
    key: str,
    metrics: Mapping[str, str],
    tiling: Tiling,
    num_tiles: int = 5,
) -> DataFrame:
    """Add tile numbers per `key`, like `with_tiles` without a tiebreaker. Boundaries are joined, not collected."""
    unpivoted = to_rows(df, ("_metric", "_value"), enumerate(metrics.values()), key)
    value_counts = aggregate(unpivoted, key, "_metric", "_value", _rows="count(*)")
    end_positions = [
        tiling.value.format(tile=tile, tiles=num_tiles) for tile in range(1, num_tiles)
    ]
    boundary_exprs = {
        f"_{name}": f"collect_list(if(_metric = {index}, _value, NULL))"
        for index, name in enumerate(metrics)
    }
    boundaries = aggregate(
        select_rows_at_positions(
            value_counts, [key, "_metric"], ["_value"], "_rows", end_positions
        ),
        key,
        **boundary_exprs,
    )
    tile_exprs = {
        name: f"1 + size(filter(_{name}, edge -> {value} > edge))"
        for name, value in metrics.items()
    }
    return project(
        join_dimension(
            df, materialize_if_large(boundaries), key, ", ".join(df.columns)
        ),
        *df.columns,
        **tile_exprs,
    )


def medians(
    df: DataFrame, key: str, columns: Sequence[str], spread_by: str
) -> DataFrame:
    """Compute the exact median of each of the non-null `columns` per `key`.

    Approximate percentiles first bound each median, with a margin of ten times their maximum error.
    Clamping values to those bounds preserves the median and leaves few distinct values to sort.
    `df` is scanned twice, so materialize it if it is expensive to compute. See `join_dimension` for `spread_by`.
    """
    bound_exprs = {
        f"_{name}": f"percentile_approx({name}, array(0.49, 0.51), 1000)"
        for name in columns
    }
    with_bounds = join_dimension(
        df, materialize_if_large(aggregate(df, key, **bound_exprs)), key, spread_by
    )
    clamp_exprs = [
        (literal(name), f"least(greatest({name}, _{name}[0]), _{name}[1])")
        for name in columns
    ]
    value_counts = aggregate(
        to_rows(with_bounds, ("_name", "_value"), clamp_exprs, key),
        key,
        "_name",
        "_value",
        _rows="count(*)",
    )
    middle_rows = select_rows_at_positions(
        value_counts,
        [key, "_name"],
        ["_value"],
        "_rows",
        ["(total + 1) DIV 2", "total DIV 2 + 1"],
    )
    return aggregate(
        middle_rows,
        key,
        **{
            name: f"sum(_value / 2) FILTER (WHERE _name = {literal(name)})"
            for name in columns
        },
    )


def select_rows_at_positions(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weight: str,
    positions: Sequence[str],
    few_groups: bool = False,
) -> DataFrame:
    """Select the row at each of `positions` within each group, sorted by `order_by` ascending.

    A row occupies `weight` positions. Positions are 1-based SQL expressions over the group's
    `total` weight. Set `few_groups` if the number of groups is fixed and doesn't grow with the data:
    only the partitions that contain a requested position are then shuffled.
    """
    partitioned = _with_range_partition_id(df, [*group_by, *order_by])
    group_keys = ", ".join(group_by)
    offsets = project(
        aggregate(partitioned, *group_by, "_slice", _size=f"sum({weight})"),
        "*",
        _before=f"sum(_size) OVER (PARTITION BY {group_keys} ORDER BY _slice) - _size",
        total=f"sum(_size) OVER (PARTITION BY {group_keys})",
    )
    local_positions = ", ".join(f"{position} - _before" for position in positions)
    target_partitions = project(
        offsets,
        *group_by,
        "_slice",
        _wanted=f"filter(array({local_positions}), p -> p BETWEEN 1 AND _size)",
    )
    target_partitions = target_partitions.where("size(_wanted) > 0")
    partition_rows = partitioned.join(
        F.broadcast(target_partitions) if few_groups else target_partitions,
        [*group_by, "_slice"],
    )
    running_window = f"PARTITION BY {group_keys}, _slice ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    cumulative_weights = project(
        partition_rows, "*", _last=f"sum({weight}) OVER ({running_window})"
    )
    candidates = project(cumulative_weights, "*", _position="explode(_wanted)")
    return candidates.where(
        f"_position > _last - {weight} AND _position <= _last"
    ).selectExpr(*df.columns)


def with_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a global 1-based row number, `position`, by `order_by` ascending. The sort key must be unique."""
    # Row IDs are consecutive within a partition, which avoids a second shuffle for a window.
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = checkpoint_frame(
        project(
            sorted_df,
            "*",
            _slice="spark_partition_id()",
            _id="monotonically_increasing_id()",
        )
    )
    partition_stats = aggregate(
        partitioned, "_slice", _rows="count(*)", _last_id="max(_id)"
    )
    offsets = project(
        partition_stats, "_slice", _shift="sum(_rows) OVER (ORDER BY _slice) - _last_id"
    )
    return project(
        partitioned.join(F.broadcast(offsets), "_slice"),
        *df.columns,
        position="_id + _shift",
    )


def rank_within_groups(
    df: DataFrame, group_by: Sequence[str], value: str, tie_break: str
) -> DataFrame:
    """Rank the rows of each group by a non-null `value` descending, then by a unique `tie_break` ascending.

    Adds `position`, `dense_rank`, `running_total`, `group_size`, `group_ranks` and `group_total`.
    """
    partitioned = _with_range_partition_id(df, [*group_by, F.desc(value), tie_break])
    group_keys = ", ".join(group_by)
    partition_stats = aggregate(
        partitioned,
        *group_by,
        "_slice",
        _rows="count(*)",
        _sum=f"sum({value})",
        _values=f"count(DISTINCT {value})",
        _top=f"max({value})",
        _bottom=f"min({value})",
    )
    partition_window = f"PARTITION BY {group_keys} ORDER BY _slice"
    preceding_window = (
        f"({partition_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    # Ties that span a partition boundary must count as one rank.
    partition_stats = project(
        partition_stats,
        "*",
        _continues=f"int(_top <=> lag(_bottom) OVER ({partition_window}))",
    )
    offsets = project(
        partition_stats,
        *group_by,
        "_slice",
        _rows_before=f"coalesce(sum(_rows) OVER {preceding_window}, 0)",
        _ranks_before=f"coalesce(sum(_values - _continues) OVER {preceding_window}, 0) - _continues",
        _sum_before=f"coalesce(sum(_sum) OVER {preceding_window}, 0)",
        group_size=f"sum(_rows) OVER (PARTITION BY {group_keys})",
        group_ranks=f"sum(_values - _continues) OVER (PARTITION BY {group_keys})",
        group_total=f"sum(_sum) OVER (PARTITION BY {group_keys})",
    )
    rank_window = f"PARTITION BY {group_keys}, _slice ORDER BY {value} DESC"
    return project(
        partitioned.join(offsets, [*group_by, "_slice"]),
        *df.columns,
        "group_size",
        "group_ranks",
        "group_total",
        position=f"_rows_before + row_number() OVER ({rank_window}, {tie_break})",
        running_total=f"_sum_before + sum({value}) OVER ({rank_window}, {tie_break} ROWS UNBOUNDED PRECEDING)",
        dense_rank=f"_ranks_before + dense_rank() OVER ({rank_window})",
    )


def filter_top_ranks(
    df: DataFrame, group_by: Sequence[str], value: str, limit: int, dense: bool = True
) -> DataFrame:
    """Return the rows whose `rank` by `value` descending is at most `limit` within their group, including ties.

    Only distinct values are ranked, and Spark keeps the top `limit` per group in each task before
    the shuffle. Ranks are then joined back to the rows, so ties don't accumulate in one window
    task. `df` is scanned twice.
    """
    rank_window = f"{partition_by(group_by)} ORDER BY {value} DESC"
    value_counts = aggregate(df, *group_by, value, _rows="count(*)")
    top_values = project(
        value_counts, "*", _place=f"row_number() OVER ({rank_window})"
    ).where(f"_place <= {limit}")
    rank_expr = (
        "bigint(_place)" if dense else f"sum(_rows) OVER ({rank_window}) - _rows + 1"
    )
    ranks = project(top_values, *group_by, value, rank=rank_expr).where(
        f"rank <= {limit}"
    )
    return df.join(ranks, [*group_by, value])


def _with_range_partition_id(
    df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Add the range partition ID as `_slice`. Spark samples the bounds randomly, so the result must be checkpointed."""
    return checkpoint_frame(
        project(df.repartitionByRange(*order_by), "*", _slice="spark_partition_id()")
    )
