"""Fact-to-dimension joins that handle skewed join keys."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.expressions import is_in
from tradeloom.operators.frames import aggregate, project
from tradeloom.sources.workspace import materialize_as_parquet

# Maximum number of keys to salt. Any other key accounts for under 1/1000 of the rows and is left to
# the skew join handling in adaptive query execution (AQE).
MAX_HOT_KEYS = 1000
SALTS_PER_PARTITION = 4


def fits_broadcast(frame: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def materialize_if_large(aggregated_df: DataFrame) -> DataFrame:
    """Materialize an aggregate as Parquet if its estimated size exceeds the broadcast threshold.

    Spark estimates an aggregate to be about as large as its input. Writing it out lets the
    optimizer choose the join strategy based on its actual size.
    """
    return (
        aggregated_df
        if fits_broadcast(aggregated_df)
        else materialize_as_parquet(aggregated_df)
    )


class HotKeys:
    """Lazily detects skewed values, including null, in the given key columns.

    The first lookup scans all key columns in a single pass, with one frequent-items sketch per column.
    No input rows are shuffled. A table small enough to broadcast is treated as having no hot keys.
    """

    def __init__(self, frame: DataFrame, *keys: str):
        self._frame, self._keys = frame, keys
        self.salts = SALTS_PER_PARTITION * int(
            frame.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )

    def of(self, key: str) -> list[object]:
        return self._found[key]

    @cached_property
    def _found(self) -> dict[str, list[object]]:
        if fits_broadcast(self._frame):
            return {key: [] for key in self._keys}
        return hot_keys(self._frame, self._keys, min(self.salts, MAX_HOT_KEYS))


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    keys_from: HotKeys | None = None,
) -> DataFrame:
    """Join a fact table to a dimension on `key`, using an `inner` or `left` join.

    A dimension within the broadcast threshold is broadcast. Otherwise, one pass over the join key
    detects hot keys. Their fact rows are salted across partitions by a hash of `spread_by` (columns
    that vary within a key), and only their dimension rows are replicated for each salt. The salt is
    deterministic, so a retried task sends its rows to the same partitions.

    Pass `keys_from` to detect hot keys on a table that is cheaper to scan than `fact_df`, such as its
    upstream source, or to share that scan across several joins.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is an inner or left join, not {how!r}")
    if fits_broadcast(dimension_df):
        return fact_df.join(F.broadcast(dimension_df), key, how)

    skew_detector = keys_from or HotKeys(fact_df, key)
    hot_values = skew_detector.of(key)
    num_salts = skew_detector.salts
    if not hot_values:
        return fact_df.join(dimension_df, key, how)

    is_hot = is_in(key, [value for value in hot_values if value is not None])
    salted_df = project(
        fact_df,
        "*",
        _salt=f"if({key} IS NULL OR {is_hot}, pmod(hash({spread_by}), {num_salts}), 0)",
    )
    replicated_df = project(
        dimension_df,
        "*",
        _salt=f"explode(if({is_hot}, sequence(0, {num_salts - 1}), array(0)))",
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def flag_matched(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    flag_column: str,
    spread_by: str,
    keys_from: HotKeys | None = None,
) -> DataFrame:
    """Add a boolean `flag_column` marking rows whose key exists in `lookup_df`, which must be unique on `key`."""
    joined_df = join_dimension(
        fact_df,
        project(lookup_df, key, _known="true"),
        key,
        spread_by,
        "left",
        keys_from,
    )
    return project(
        joined_df, "* EXCEPT (_known)", **{flag_column: "_known IS NOT NULL"}
    )


def hot_keys(
    frame: DataFrame, keys: Sequence[str], parts: int
) -> dict[str, list[object]]:
    """Return the values in each key column that are estimated to account for more than `1 / parts` of the rows."""

    def build_sketch_expr(key: str) -> str:
        top_k_expr = f"approx_top_k({key}, {parts}, {max(10 * parts, 1000)}) FILTER (WHERE {key} IS NOT NULL)"
        return f"struct(count_if({key} IS NULL) AS nulls, {top_k_expr} AS frequent)"

    total_rows, *sketches = aggregate(
        frame, _total="count(*)", **{f"_{key}": build_sketch_expr(key) for key in keys}
    ).first()
    return {
        key: [
            value
            for value, count in [(None, sketch.nulls), *sketch.frequent]
            if count * parts > total_rows
        ]
        for key, sketch in zip(keys, sketches, strict=True)
    }
