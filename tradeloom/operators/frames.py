"""Helpers for transforming DataFrames with named SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.expressions import literal, literals


def project(df: DataFrame, /, *kept: str, **derived: str) -> DataFrame:
    """Select the `kept` columns followed by the `derived` columns, which may reference earlier ones."""
    return df.selectExpr(*kept, *_alias_expressions(derived))


def aggregate(df: DataFrame, /, *keys: str, **measures: str) -> DataFrame:
    """Group by `keys` and compute the named aggregates. Returns exactly one row if no keys are given."""
    return df.groupBy(*map(F.expr, keys)).agg(
        *map(F.expr, _alias_expressions(measures))
    )


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the first row in ascending order of `order_by`.

    Unlike a ranking window, this partially aggregates hot keys within each task before the shuffle.
    """
    value_columns = ", ".join(column for column in df.columns if column not in key)
    return aggregate(
        df,
        *key,
        _first=f"min_by(struct({value_columns}), struct({', '.join(order_by)}))",
    ).selectExpr(*key, "_first.*")


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. If `fill_missing` is set, missing columns are filled with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=fill_missing), dfs)


def count_by_key(key: str, /, **dfs: DataFrame) -> DataFrame:
    """Count rows per `key` in each named DataFrame using a single shuffle."""
    tagged_df = union_all(
        project(df, key, _frame=str(index)) for index, df in enumerate(dfs.values())
    )
    return aggregate(
        tagged_df,
        key,
        **{name: f"count_if(_frame = {index})" for index, name in enumerate(dfs)},
    )


def attach_row(df: DataFrame, single_row_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row using a scalar subquery."""
    row_struct = single_row_df.selectExpr("struct(*)").scalar()
    return df.withColumn("_row", row_struct).selectExpr("* EXCEPT (_row)", "_row.*")


def to_rows(
    df: DataFrame, columns: Sequence[str], rows: Iterable[Sequence[str]], *kept: str
) -> DataFrame:
    """Explode each input row into one row per entry in `rows`. Each entry holds one SQL expression per column."""
    structs = ", ".join(
        f"struct({', '.join(_alias_expressions(dict(zip(columns, row, strict=True))))})"
        for row in rows
    )
    return df.selectExpr(*kept, f"inline(array({structs}))")


def summarize_findings(
    df: DataFrame,
    label_column: str,
    picks: Mapping[str, str] | None = None,
    figures: Mapping[str, str] | None = None,
) -> DataFrame:
    """Summarize a DataFrame in a single pass as rows of `label_column`, `subject` and `value`.

    `picks` are aggregates built with `arg_max` or `arg_min`. `figures` are scalar aggregates, whose
    `subject` is null.
    """
    picks, figures = picks or {}, figures or {}
    rows = [(literal(name), f"{name}.subject", f"{name}.value") for name in picks]
    rows += [(literal(name), "string(NULL)", f"double({name})") for name in figures]
    return to_rows(
        aggregate(df, **picks, **figures), (label_column, "subject", "value"), rows
    )


def project_once(df: DataFrame, /, *kept: str, **derived: str) -> DataFrame:
    """Select columns like `project`, but avoid re-evaluating expensive expressions.

    Predicate pushdown inlines a projected expression into every filter that references it. Wrapping
    the expression in a generator prevents this.
    """
    return to_rows(df, list(derived), [list(derived.values())], *kept)


def constant_table(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame with the given schema from Python values, without needing a Python worker."""
    values = [f"({literals(row)})" for row in rows]
    values_sql = ", ".join(values) or f"({literals([None] * len(schema))})"
    casts = ", ".join(
        f"CAST({name} AS {data_type}) AS {name}" for name, data_type in schema.items()
    )
    return spark.sql(
        f"SELECT {casts} FROM VALUES {values_sql} AS t({', '.join(schema)}) WHERE {bool(values)}"
    )


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]
