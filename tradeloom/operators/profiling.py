"""Data profiling for columns, candidate keys and foreign key relations.

Each profile covers any number of tables with one scan per table and one large shuffle: values are
tagged and partially aggregated within each task before the shuffle. The input tables are never
joined to each other, so skewed values add no cost.

Quality gates, which rarely find violations, pass `expect_clean`. The results are the same, but hashes
are shuffled instead of values, and a second scan fetches the values only if there are violations.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.expressions import (
    any_null,
    compact_key,
    literal,
    literals,
    ratio,
    integer_sum,
)
from tradeloom.operators.frames import (
    aggregate,
    constant_table,
    project,
    to_rows,
    union_all,
)
from tradeloom.operators.joins import fits_broadcast
from tradeloom.sources.workspace import checkpoint_frame, materialize_as_parquet

# 2^14 HyperLogLog registers give a standard error under 1%.
SKETCH_PRECISION = 14

_KEY_HASH = "xxhash64(_key)"

# A table name and its key columns.
Key = tuple[str, tuple[str, ...]]


class Relation(NamedTuple):
    """A foreign key relation: every child row should have a matching parent row."""

    name: str
    child: Key
    parent: Key

    @classmethod
    def on(cls, name: str, child: str, parent: str, *columns: str) -> "Relation":
        """Create a relation whose key columns have the same names in both tables."""
        return cls(name, (child, columns), (parent, columns))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, null count and exact distinct count of every column."""
    agg_templates = {
        "data_type": "'{1}'",
        "row_count": "count(*)",
        "missing": "count_if({0} IS NULL)",
        "missing_rate": f"coalesce({ratio('count_if({0} IS NULL)', 'count(*)')}, 0D)",
        "distinct_non_null": "count(DISTINCT {0})",
    }
    return union_all(
        _with_source_name(name, aggregate_per_column(df, df.columns, agg_templates))
        for name, df in tables.items()
    )


def approx_column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, null count and approximate distinct count of every column, shuffling only sketches."""
    sketch = (
        f"hll_sketch_agg(if({{0}} IS NULL, NULL, xxhash64({{0}})), {SKETCH_PRECISION})"
    )
    agg_templates = {
        "row_count": "count(*)",
        "missing": "count(*) - count({0})",
        "approx_distinct": f"hll_sketch_estimate({sketch})",
    }
    return union_all(
        _with_source_name(name, aggregate_per_column(df, df.columns, agg_templates))
        for name, df in tables.items()
    )


def time_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the non-null count, null count, minimum and maximum of every `timestamp_ntz` column."""
    agg_templates = {
        "valid_rows": "count({0})",
        "missing_rows": "count(*) - count({0})",
        "min_time": "min({0})",
        "max_time": "max({0})",
    }
    time_columns = {
        name: [c for c, dtype in df.dtypes if dtype == "timestamp_ntz"]
        for name, df in tables.items()
    }
    return union_all(
        _with_source_name(
            name, aggregate_per_column(tables[name], time_columns[name], agg_templates)
        )
        for name in time_columns
        if time_columns[name]
    )


def cardinalities(parents: DataFrame, *relations: str) -> DataFrame:
    """Summarize the number of children per parent. Each of `relations` names a child count column in `parents`."""
    agg_templates = {
        "parents": "count(*)",
        "with_none": "count_if({0} = 0)",
        "with_one": "count_if({0} = 1)",
        "with_many": "count_if({0} > 1)",
        "max_children": "coalesce(max({0}), 0)",
    }
    return aggregate_per_column(parents, relations, agg_templates).withColumnRenamed(
        "column_name", "relation"
    )


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], figures: Mapping[str, str]
) -> DataFrame:
    """Return one row of aggregates per `column_name`. In `figures`, `{0}` is the column and `{1}` its data type."""
    dtypes = dict(df.dtypes)
    struct_template = (
        "struct("
        + ", ".join(f"{template} AS {name}" for name, template in figures.items())
        + ")"
    )
    summary = aggregate(
        df,
        **{
            column: struct_template.format(column, dtypes[column]) for column in columns
        },
    )
    unpivoted = to_rows(
        summary,
        ("column_name", "_figures"),
        [(literal(column), column) for column in columns],
    )
    return unpivoted.selectExpr("column_name", "_figures.*")


def key_profile(
    tables: Mapping[str, DataFrame],
    candidates: Iterable[Key],
    expect_clean: bool = False,
) -> DataFrame:
    """Count nulls and duplicates for each candidate key.

    Key comparison is null-safe. `duplicate_rows` counts every row with a duplicated key, while
    `complete_duplicate_rows` excludes keys that contain a null.
    """
    candidates = list(candidates)
    projections = [
        (
            source,
            (
                str(tag),
                f"array({', '.join(_cast_to_strings(tables[source], columns))})",
                any_null(columns),
            ),
        )
        for tag, (source, columns) in enumerate(candidates)
    ]
    tagged_keys = _union_projections(tables, ("_tag", "_key", "_has_null"), projections)
    counts = aggregate(
        (
            _hash_prefiltered_key_counts(tagged_keys)
            if expect_clean
            else _key_counts(tagged_keys)
        ),
        "_tag",
        row_count="sum(_rows)",
        distinct_keys="sum(_keys)",
        missing_rows=integer_sum("_rows", "_has_null"),
        duplicate_excess="sum(_rows - _keys)",
        duplicate_rows=integer_sum("_rows", "_rows > _keys"),
        complete_duplicate_rows=integer_sum("_rows", "_rows > _keys AND NOT _has_null"),
    )
    labels = [(source, ",".join(columns)) for source, columns in candidates]
    profile = _replace_tags_with_labels(counts, ("source_name", "key_columns"), labels)
    return project(
        profile, "*", unique_non_null="missing_rows = 0 AND duplicate_excess = 0"
    )


def relation_profile(
    tables: Mapping[str, DataFrame],
    relations: Sequence[Relation],
    sample_size: int = 0,
    expect_clean: bool = False,
) -> DataFrame:
    """Compute referential integrity metrics for each relation.

    `null_rows` counts child rows with a null in the foreign key; all other counts exclude nulls. If
    `sample_size` is set, `sample_keys` lists up to that many of the smallest orphan keys.
    """
    value_counts = _count_relation_values(tables, relations, compact=expect_clean)
    in_child = "_value IS NOT NULL AND _children > 0"
    in_parent = "_value IS NOT NULL AND _parents > 0"
    is_orphan = f"{in_child} AND _parents = 0"
    count_exprs = {
        "null_rows": integer_sum("_children", "_value IS NULL"),
        "child_rows": integer_sum("_children", in_child),
        "child_distinct": f"count_if({in_child})",
        "orphan_rows": integer_sum("_children", is_orphan),
        "orphan_distinct": f"count_if({is_orphan})",
        "parent_rows": integer_sum("_parents", in_parent),
        "parent_distinct": f"count_if({in_parent})",
    }
    labels = [(relation.name,) for relation in relations]
    if not sample_size:
        return _replace_tags_with_labels(
            aggregate(value_counts, "_tag", **count_exprs), ("relation",), labels
        )
    if expect_clean:
        totals = checkpoint_frame(
            aggregate(value_counts, "_tag", **count_exprs, sample_keys="string(NULL)")
        )
        if totals.where("orphan_rows > 0").isEmpty():
            return _replace_tags_with_labels(totals, ("relation",), labels)
        return relation_profile(tables, relations, sample_size)

    # Pre-aggregate to one row per orphan key and one for all other keys, so counts and samples share one scan.
    partial_counts = checkpoint_frame(
        aggregate(
            value_counts,
            "_tag",
            f"if({is_orphan}, _value, NULL) AS _orphan",
            **count_exprs,
        )
    )
    row_number_expr = "row_number() OVER (PARTITION BY _tag ORDER BY _orphan)"
    orphan_sample = project(
        partial_counts.where("_orphan IS NOT NULL"), "*", _place=row_number_expr
    ).where(f"_place <= {sample_size}")
    totals = aggregate(
        partial_counts.drop("_orphan").unionByName(
            orphan_sample.select("_tag", "_orphan"), allowMissingColumns=True
        ),
        "_tag",
        **{name: f"sum({name})" for name in count_exprs},
        sample_keys="if(count(_orphan) = 0, NULL, array_join(sort_array(collect_list(_orphan)), ','))",
    )
    return _replace_tags_with_labels(totals, ("relation",), labels)


def _key_counts(tagged_keys: DataFrame) -> DataFrame:
    """Count the rows per key as `_rows`."""
    return aggregate(
        tagged_keys, "_tag", "_has_null", "_key", _keys="1L", _rows="count(*)"
    ).drop("_key")


def _hash_prefiltered_key_counts(tagged_keys: DataFrame) -> DataFrame:
    """Count rows like `_key_counts`, except that one output row may represent `_keys` keys that each occur once.

    A unique hash implies a unique key. Rows with a duplicate hash are recounted by their actual
    keys, so hash collisions don't affect the result.
    """
    hashed = project(tagged_keys, "*", _hash=_KEY_HASH)
    group_columns = ["_tag", "_has_null", "_hash"]
    hash_counts = aggregate(hashed, *group_columns, _rows="count(*)")
    hash_summary = materialize_as_parquet(
        aggregate(
            hash_counts,
            "_tag",
            "_has_null",
            "if(_rows > 1, _hash, NULL) AS _hash",
            _keys="count(*)",
        )
    )
    unique_counts = project(
        hash_summary.where("_hash IS NULL"), "_tag", "_has_null", "_keys", _rows="_keys"
    )
    duplicate_hashes = hash_summary.where("_hash IS NOT NULL")
    if duplicate_hashes.isEmpty():
        return unique_counts
    if not fits_broadcast(duplicate_hashes):
        return _key_counts(tagged_keys)
    return unique_counts.unionByName(
        _key_counts(
            hashed.join(F.broadcast(duplicate_hashes), group_columns, "left_semi")
        )
    )


def _count_relation_values(
    tables: Mapping[str, DataFrame], relations: Sequence[Relation], compact: bool
) -> DataFrame:
    """Count child rows (`_children`) and parent rows (`_parents`) per relation `_tag` and key `_value`.

    Relations that reference the same parent key are grouped under one `_family`, so its values are shuffled once.
    """
    tags_by_parent = defaultdict(list)
    for tag, relation in enumerate(relations):
        tags_by_parent[relation.parent].append(tag)
    projections = [
        (
            source,
            (
                str(parent_index),
                _encode_composite_key(tables[source], columns),
                str(role),
            ),
        )
        for parent_index, (parent, tags) in enumerate(tags_by_parent.items())
        for role, (source, columns) in enumerate(
            [parent, *(relations[tag].child for tag in tags)]
        )
    ]
    child_roles = range(1, max(map(len, tags_by_parent.values())) + 1)
    value_counts = aggregate(
        _union_projections(tables, ("_family", "_value", "_role"), projections),
        "_family",
        f"{compact_key('_value')} AS _value" if compact else "_value",
        _parents="count_if(_role = 0)",
        _by_child=f"array({', '.join(f'count_if(_role = {role})' for role in child_roles)})",
    )
    tag_arrays = ", ".join(
        f"array({literals(tags)})" for tags in tags_by_parent.values()
    )
    by_relation = value_counts.selectExpr(
        "*", f"posexplode(array({tag_arrays})[_family]) AS (_child, _tag)"
    )
    return project(
        by_relation, "_tag", "_value", "_parents", _children="_by_child[_child]"
    )


def _union_projections(
    tables: Mapping[str, DataFrame],
    columns: Sequence[str],
    rows: Iterable[tuple[str, Sequence[str]]],
) -> DataFrame:
    """Union the projections in `rows`, given as (table name, expressions) pairs, scanning each table once."""
    by_table = defaultdict(list)
    for source, expressions in rows:
        by_table[source].append(expressions)
    return union_all(
        to_rows(tables[source], columns, projections)
        for source, projections in by_table.items()
    )


def _cast_to_strings(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Build string casts that preserve value equality. Adding zero normalizes -0.0 to 0.0."""
    dtypes = dict(df.dtypes)
    return [
        f"string({name} + 0D)" if dtypes[name] == "double" else f"string({name})"
        for name in columns
    ]


def _encode_composite_key(df: DataFrame, columns: Iterable[str]) -> str:
    """Build SQL that encodes a key as one string, or null if any part is null. Length prefixes prevent collisions."""
    *leading, last = _cast_to_strings(df, columns)
    return " || ".join(
        [*(f"octet_length({part}) || ':' || {part}" for part in leading), last]
    )


def _with_source_name(name: str, profile: DataFrame) -> DataFrame:
    return profile.selectExpr(f"{literal(name)} AS source_name", "*")


def _replace_tags_with_labels(
    counts: DataFrame, columns: Sequence[str], labels: Sequence[Sequence[str]]
) -> DataFrame:
    """Replace each `_tag` with its labels. `counts` has at most one row per tag; missing tags are zero-filled."""
    schema = {"_tag": "int", **dict.fromkeys(columns, "string")}
    labels_df = constant_table(
        counts.sparkSession, schema, [(tag, *label) for tag, label in enumerate(labels)]
    )
    return labels_df.join(F.broadcast(counts), "_tag", "left").fillna(0).drop("_tag")
