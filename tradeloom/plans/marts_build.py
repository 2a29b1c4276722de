"""Rebuild the marts from the warehouse, reconcile and publish them, and export them as CSV."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tradeloom.functions.expressions import MONEY_TOTAL, case_of, literal, money
from tradeloom.marketplace import definitions, marts
from tradeloom.marketplace.reconciliation import reconciliation_gate
from tradeloom.marketplace.snapshot import CURRENCY, ORDER_SCOPE
from tradeloom.operators.checks import Report
from tradeloom.operators.concurrency import map_concurrently, run_concurrently
from tradeloom.operators.frames import project, union_all
from tradeloom.operators.summaries import Summary, aggregate_table
from tradeloom.plans.outcome import (
    COMPLETED,
    Outcome,
    conclude,
    write_gate_reports,
    status_from_error,
)
from tradeloom.sources.exports import Export
from tradeloom.sources.store import Build, Layer, Store
from tradeloom.sources.workspace import materialize_as_parquet

KEYS = {**marts.KEYS, definitions.TABLE: definitions.KEY}
SUMMARY = "marts_summary"

# The column in each mart that sums to the GMV of delivered orders.
GMV_COLUMNS = {
    marts.OVERVIEW: "merchandise_gmv_brl",
    marts.MONTHLY: "merchandise_gmv_brl",
    marts.CATEGORY: "merchandise_gmv_brl",
    marts.RFM: "monetary_value_brl",
    marts.SEGMENTS: "total_monetary_value_brl",
}


def build_and_export_marts(
    store: Store, export_dir: str, warehouse: Layer | None = None
) -> Outcome:
    """Run `build_marts`, export the marts if it succeeds, and add `exported_rows` to the report."""
    result = build_marts(store, warehouse)
    row_counts = (
        dict.fromkeys(KEYS, 0)
        if result.error
        else export_published_marts(store, export_dir)
    )
    exported_rows_expr = case_of(
        "table_name", {name: f"{count}L" for name, count in row_counts.items()}
    )
    report = project(
        result.report,
        "* EXCEPT (build_id)",
        f"{exported_rows_expr} AS exported_rows",
        "build_id",
    )
    return Outcome(report, result.error, result.verdict)


def build_marts(store: Store, warehouse: Layer | None = None) -> Outcome:
    """Write the marts and the metric dictionary, reconcile the output, and publish it atomically.

    `warehouse` defaults to the store's own warehouse layer. The report contains each table's row
    count and GMV.
    """
    with store.begin("marts build") as build:
        warehouse = warehouse or build.inputs
        warehouse.require(
            marts.INPUTS, warehouse_status=COMPLETED, currency_code=CURRENCY
        )
        written_tables = _write_marts(build, warehouse)
        gate_result, overview = run_concurrently(
            store.spark,
            lambda: reconciliation_gate(warehouse.tables, written_tables),
            written_tables[marts.OVERVIEW].first,
        )
        totals = Report.of(
            union_all(
                _summarize_mart(name, gate_result.summaries[name])
                for name in written_tables
            )
        )
        write_gate_reports(build, "marts_check", gate_result)
        summary_df = build.write_rows(
            SUMMARY,
            {**totals.columns, "build_status": "string", "build_id": "string"},
            [
                (*row, status_from_error(gate_result.error), build.id)
                for row in totals.rows
            ],
        )
        build.upsert_metadata(
            currency_code=CURRENCY,
            marts_status=COMPLETED,
            marts_build_id=build.id,
            marts_built_at=build.started_at,
            marts_table_count=len(written_tables),
            marts_built_from=warehouse.metadata.get("warehouse_build_id"),
            order_scope=ORDER_SCOPE,
            as_of_date=overview.as_of_date,
        )
        conclude(build, gate_result.error)
        return Outcome(summary_df, gate_result.error, gate_result)


def read_published_marts(store: Store) -> Layer:
    """Return the store's current release, which must contain the marts and the metric dictionary."""
    layer = store.layer()
    layer.require(KEYS, marts_status=COMPLETED)
    return layer


def export_published_marts(store: Store, export_dir: str) -> dict[str, int]:
    """Export the store's current marts and metric dictionary."""
    layer = read_published_marts(store)
    tables = {name: layer.tables[name] for name in KEYS}
    return export_marts(
        store.spark, tables, export_dir, layer.metadata["marts_build_id"]
    )


def export_marts(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    export_dir: str,
    build_id: str | None = None,
) -> dict[str, int]:
    """Write each table as CSV sorted by key, replace the previous export, and return the row counts.

    The build ID is stored in the receipt rather than the rows, so identical data exports identical records.
    """
    export = Export(spark, export_dir)

    def export_table(name: str) -> int:
        df = tables[name].drop("_build_id", "_built_at")
        return export.write_csv(name, df.orderBy(*KEYS[name]) if KEYS[name] else df)

    row_counts = map_concurrently(spark, tables, export_table)
    export.publish(marts_build_id=build_id, exported_rows=row_counts)
    return row_counts


def _write_marts(build: Build, warehouse: Layer) -> dict[str, DataFrame]:
    spark = build.store.spark

    def materialize_table(name: str, df: DataFrame) -> DataFrame:
        return (
            build.write(name, build.stamped(df))
            if name in KEYS
            else materialize_as_parquet(df)
        )

    tables = marts.mart_tables(warehouse.tables, materialize_table)
    written_tables, definitions_df = run_concurrently(
        spark,
        lambda: map_concurrently(spark, tables, tables.get),
        lambda: materialize_table(
            definitions.TABLE, definitions.metric_definitions(spark)
        ),
    )
    return {**written_tables, definitions.TABLE: definitions_df}


def _summarize_mart(name: str, summary: Summary) -> DataFrame:
    sales_aggs = {"_sales": f"sum({GMV_COLUMNS[name]})"} if name in GMV_COLUMNS else {}
    gmv_expr = money("_sales") if sales_aggs else f"CAST(NULL AS {MONEY_TOTAL})"
    return project(
        aggregate_table(summary, _rows="count(*)", **sales_aggs),
        table_name=literal(name),
        row_count="_rows",
        gmv_brl=gmv_expr,
    )
