"""Test that a summary produces the same reports as its source table in a single scan."""

from decimal import Decimal

import pytest

from tests.support import frame, measure_rows_read
from tradeloom.marketplace.dimensions import date_span
from tradeloom.marketplace.snapshot import read_snapshot
from tradeloom.marketplace.warehouse import summarize_sources
from tradeloom.operators.checks import (
    violation_count_expressions,
    aggregate_check_totals,
    violations,
)
from tradeloom.operators.frames import project
from tradeloom.operators.summaries import summarize
from tradeloom.sources.workspace import materialize_as_parquet

COLUMNS = {"id": "string", "price": "decimal(12,2)", "rate": "double"}
EDGE_CASE_ROWS = [
    *[("a", Decimal("9999999999.99"), 0.1)] * 2,
    ("", Decimal("-0.01"), 1 / 3),
    (None, None, None),
]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[-1:], []])
def test_summary_reports_match_source_table_reports(spark, rows):
    df = materialize_as_parquet(frame(spark, COLUMNS, rows))
    totals = {
        "ids": "count(id)",
        "price": "sum(price)",
        "price_again": "sum(price)",
        "rate": "max(rate)",
    }
    rules = violation_count_expressions(
        {"named": "id <> ''", "not_negative": "price >= 0"}
    )

    def collect_reports(source):
        return (
            aggregate_check_totals(source, actual=totals).collect(),
            violations("t", source, rules).collect(),
        )

    aggregates = {"t": [*totals.values(), *rules.values()]}
    assert measure_rows_read(
        spark, lambda: collect_reports(summarize({"t": df}, aggregates)["t"])
    ) == (collect_reports(df), len(rows))


def test_summarized_sources_preserve_dates_outside_python_range(spark, awkward_dir):
    raw_tables = dict(read_snapshot(spark, awkward_dir))
    far_future_expr = "TIMESTAMP_NTZ'+10000-01-02 03:00:00'"
    raw_tables["orders"] = project(
        raw_tables["orders"],
        "* EXCEPT (order_approved_at)",
        order_approved_at=far_future_expr,
    )
    raw_span, summary_span = (
        date_span(sources).selectExpr("string(first_day)", "string(last_day)").first()
        for sources in (raw_tables, summarize_sources(raw_tables))
    )
    assert summary_span == raw_span and raw_span[1] == "+10000-01-02"
