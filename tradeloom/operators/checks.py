"""Building blocks for data quality gates. A gate is a set of small reports, each with a `status` column."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession

from tradeloom.functions.expressions import violates, case_of, literal
from tradeloom.operators.concurrency import map_concurrently
from tradeloom.operators.frames import (
    aggregate,
    constant_table,
    project,
    to_rows,
    union_all,
)
from tradeloom.operators.profiling import Relation, key_profile, relation_profile
from tradeloom.operators.summaries import Summaries, Summary, aggregate_table

PASSED = "passed"
FAILED = "failed"

# Represents counts and monetary totals exactly, and means with more decimal places than a double.
_METRIC_TYPE = "decimal(38,16)"

log = logging.getLogger(__name__)


class GateFailed(RuntimeError):
    """Raised when data fails a quality gate."""


@dataclass(frozen=True)
class Report:
    """A report collected to the driver, with one row per check regardless of input size."""

    columns: Mapping[str, str]
    rows: Sequence[Row]

    @classmethod
    def of(cls, df: DataFrame) -> "Report":
        return cls(dict(df.dtypes), df.collect())

    def frame(self, spark: SparkSession) -> DataFrame:
        return constant_table(spark, self.columns, self.rows)


@dataclass(frozen=True)
class GateResult:
    """The result of a quality gate, with its reports by name and any table summaries it computed."""

    gate: str
    reports: Mapping[str, Report]
    summaries: Summaries = field(default_factory=dict)

    @property
    def failures(self) -> list[Row]:
        return [
            row
            for report in self.reports.values()
            for row in report.rows
            if row.status == FAILED
        ]

    @property
    def passed(self) -> bool:
        return not self.failures

    @property
    def error(self) -> GateFailed | None:
        """An exception listing the failed checks, or None if the gate passed."""
        details = (
            " ".join(
                f"{name}={value}"
                for name, value in row.asDict().items()
                if name != "status" and value is not None
            )
            for row in self.failures
        )
        return None if self.passed else GateFailed(f"{self.gate}: {'; '.join(details)}")


def evaluate_gate(
    spark: SparkSession,
    gate_name: str,
    report_builders: Mapping[str, Callable[[], DataFrame]],
) -> GateResult:
    """Evaluate a gate's reports concurrently and log the result."""
    result = GateResult(
        gate_name,
        map_concurrently(
            spark, report_builders, lambda name: Report.of(report_builders[name]())
        ),
    )
    log.info(
        "%s: %s, with %d failed checks",
        gate_name,
        PASSED if result.passed else FAILED,
        len(result.failures),
    )
    return result


def status(condition: str) -> str:
    """Build a SQL expression that evaluates to `passed` if the condition is true and `failed` otherwise."""
    return f"if({condition}, '{PASSED}', '{FAILED}')"


def violation_count_expressions(rules: Mapping[str, str]) -> dict[str, str]:
    """Map each rule name to an aggregate expression that counts the rows violating it."""
    return {name: f"count_if({violates(rule)})" for name, rule in rules.items()}


def to_violation_report(
    counts_df: DataFrame, table: str, rule: str, rows_checked: str, violation_count: str
) -> DataFrame:
    """Project counts onto the standard violation report schema, given a SQL expression for each column."""
    report_df = project(
        counts_df,
        table_name=table,
        rule_name=rule,
        rows_checked=rows_checked,
        violations=violation_count,
    )
    return project(report_df, "*", status=status("violations = 0"))


def violations(
    table_name: str, table: DataFrame | Summary, count_exprs: Mapping[str, str]
) -> DataFrame:
    """Compute violation counts in a single pass and return one row per rule."""
    counts_df = aggregate_table(
        table,
        _rows="count(*)",
        **{f"_{name}": expr for name, expr in count_exprs.items()},
    )
    per_rule_df = to_rows(
        counts_df,
        ("_rule", "_found"),
        [(literal(name), f"bigint(_{name})") for name in count_exprs],
        "_rows",
    )
    return to_violation_report(
        per_rule_df, literal(table_name), "_rule", "_rows", "_found"
    )


def key_violations(
    tables: Mapping[str, DataFrame], keys: Mapping[str, tuple[str, ...]]
) -> DataFrame:
    """Count rows with a null or duplicate key in each table that defines one."""
    profile_df = key_profile(
        tables, [(name, key) for name, key in keys.items() if key], expect_clean=True
    )
    return to_violation_report(
        profile_df,
        "source_name",
        "'unique_key'",
        "row_count",
        "missing_rows + complete_duplicate_rows",
    )


def foreign_key_violations(
    tables: Mapping[str, DataFrame], relations: Sequence[Relation]
) -> DataFrame:
    """Count child rows with a null or orphaned foreign key for each relation."""
    child_table_expr = case_of(
        "relation",
        {relation.name: literal(relation.child[0]) for relation in relations},
    )
    profile_df = relation_profile(tables, relations, expect_clean=True)
    return to_violation_report(
        profile_df,
        child_table_expr,
        "relation",
        "child_rows + null_rows",
        "orphan_rows + null_rows",
    )


def aggregate_check_totals(
    table: DataFrame | Summary,
    expected: Mapping[str, str] | None = None,
    actual: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute a table's contribution to the expected and actual totals of the named checks in a single pass."""
    aggregates, rows = {}, []
    for is_actual, metric_exprs in ((False, expected), (True, actual)):
        for check_name, expr in (metric_exprs or {}).items():
            column = f"_{len(aggregates)}"
            aggregates[column] = expr
            rows.append(
                (
                    literal(check_name),
                    literal(is_actual),
                    f"CAST({column} AS {_METRIC_TYPE})",
                )
            )
    return to_rows(
        aggregate_table(table, **aggregates),
        ("check_name", "is_actual", "figure"),
        rows,
    )


def combine_check_totals(
    partial_totals: Iterable[DataFrame], data_type: str
) -> DataFrame:
    """Sum partial totals into one row per check: `check_name`, `expected` and `actual`. Missing totals default to 0."""
    return aggregate(
        union_all(partial_totals),
        "check_name",
        expected=f"CAST(coalesce(sum(figure) FILTER (WHERE NOT is_actual), 0) AS {data_type})",
        actual=f"CAST(coalesce(sum(figure) FILTER (WHERE is_actual), 0) AS {data_type})",
    )
