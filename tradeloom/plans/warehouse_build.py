"""Rebuild the star schema from the raw layer and publish it if it passes the quality gate."""

from tradeloom.marketplace import warehouse
from tradeloom.marketplace.snapshot import CURRENCY, SOURCES
from tradeloom.marketplace.warehouse_gate import quality_gate
from tradeloom.operators.checks import Report
from tradeloom.operators.concurrency import map_concurrently
from tradeloom.plans.outcome import (
    COMPLETED,
    Outcome,
    conclude,
    write_gate_reports,
    status_from_error,
)
from tradeloom.sources.store import Layer, Store

SUMMARY_TABLE = "warehouse_summary"


def build_warehouse(store: Store, raw: Layer | None = None) -> Outcome:
    """Write the nine tables, validate the output, and publish it atomically if validation passes.

    `raw` defaults to the store's own raw layer. The report contains each table's row count and
    control total.
    """
    with store.begin("warehouse build") as build:
        raw = raw or build.inputs
        raw.require(SOURCES, load_status=COMPLETED, currency_code=CURRENCY)
        raw_summaries = warehouse.summarize_sources(raw.tables)
        tables = warehouse.warehouse_tables(raw.tables, raw_summaries)
        written_tables = map_concurrently(
            store.spark,
            tables,
            lambda name: build.write(name, build.stamped(tables[name])),
        )
        gate_result = quality_gate(raw.tables, written_tables, raw_summaries)
        totals = Report.of(warehouse.control_totals(gate_result.summaries))
        write_gate_reports(build, "warehouse_check", gate_result)
        summary_df = build.write_rows(
            SUMMARY_TABLE,
            {**totals.columns, "build_status": "string", "build_id": "string"},
            [
                (*row, status_from_error(gate_result.error), build.id)
                for row in totals.rows
            ],
        )
        build.upsert_metadata(
            currency_code=CURRENCY,
            warehouse_status=COMPLETED,
            warehouse_build_id=build.id,
            warehouse_built_at=build.started_at,
            warehouse_table_count=len(written_tables),
            warehouse_built_from=raw.metadata.get("load_batch_id"),
        )
        conclude(build, gate_result.error)
        return Outcome(summary_df, gate_result.error, gate_result)
