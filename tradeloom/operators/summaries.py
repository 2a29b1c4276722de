"""Table-level aggregates, computed once and shared across reports."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators.frames import aggregate, constant_table, union_all


@dataclass(frozen=True)
class Summary:
    """Data types and values of a table's precomputed aggregates, keyed by SQL expression."""

    spark: SparkSession
    types: Mapping[str, str]
    values: Mapping[str, object]


Summaries = Mapping[str, Summary]


def summarize(
    tables: Mapping[str, DataFrame], aggregates: Mapping[str, Iterable[str]]
) -> Summaries:
    """Compute `count(*)` and the given aggregates for each named table, in one pass per table."""
    exprs_by_table = {
        name: list(dict.fromkeys(["count(*)", *exprs]))
        for name, exprs in aggregates.items()
    }
    aggregate_dfs = (
        aggregate(tables[name], **{name: f"struct({', '.join(exprs)})"})
        for name, exprs in exprs_by_table.items()
    )
    combined_df = union_all(aggregate_dfs, fill_missing=True)
    values_by_table = {
        name: values
        for row in combined_df.collect()
        for name, values in row.asDict().items()
        if values
    }

    def build_summary(name: str) -> Summary:
        dtypes = [
            field.dataType.simpleString() for field in combined_df.schema[name].dataType
        ]
        return Summary(
            combined_df.sparkSession,
            dict(zip(exprs_by_table[name], dtypes, strict=True)),
            dict(zip(exprs_by_table[name], values_by_table[name], strict=True)),
        )

    return {name: build_summary(name) for name in exprs_by_table}


def aggregate_table(table: DataFrame | Summary, /, **measures: str) -> DataFrame:
    """Return one row of table-level aggregates. A `Summary` avoids the scan, but must contain every measure."""
    if isinstance(table, DataFrame):
        return aggregate(table, **measures)
    schema = {name: table.types[sql] for name, sql in measures.items()}
    return constant_table(
        table.spark, schema, [[table.values[sql] for sql in measures.values()]]
    )
