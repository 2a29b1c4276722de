"""Atomically load the marketplace's nine CSV sources into the raw layer."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tradeloom.functions.expressions import literal, integer_sum
from tradeloom.marketplace import validation
from tradeloom.marketplace.snapshot import CURRENCY, ORIGIN_COLUMNS, SOURCES, Snapshot
from tradeloom.operators.checks import GateFailed, GateResult, evaluate_gate, status
from tradeloom.operators.concurrency import map_concurrently, run_concurrently
from tradeloom.operators.frames import aggregate, constant_table, project, union_all
from tradeloom.plans.outcome import (
    COMPLETED,
    Outcome,
    conclude,
    write_gate_reports,
    status_from_error,
)
from tradeloom.sources.csv_source import (
    CsvSource,
    compute_file_hashes,
    list_source_files,
    compute_manifest_fingerprint,
    build_manifest,
    require_sources,
)
from tradeloom.sources.store import Build, Store
from tradeloom.sources.workspace import materialize_as_parquet

MANIFEST_TABLE = "source_manifest"
AUDIT_TABLE = "load_audit"
AUDIT_COLUMNS = {
    "source_name": "string",
    "source_row_count": "bigint",
    "loaded_row_count": "bigint",
    "null_cells": "bigint",
    "source_date_min": "timestamp_ntz",
    "source_date_max": "timestamp_ntz",
    "load_status": "string",
    "load_batch_id": "string",
}


@dataclass(frozen=True)
class StagedLoad:
    """A load that has been written and validated but is not yet visible to readers."""

    build: Build
    outcome: Outcome

    def conclude(self) -> Outcome:
        """Publish the load if it is valid; otherwise keep the previous snapshot and record the failure."""
        with self.build:
            conclude(self.build, self.outcome.error)
        return self.outcome


def load_snapshot(store: Store, sources: Mapping[str, CsvSource]) -> Outcome:
    """Load, validate and publish the sources. The report is the audit table, with one row per source."""
    return stage_snapshot(store, sources).conclude()


def stage_snapshot(store: Store, sources: Mapping[str, CsvSource]) -> StagedLoad:
    """Write the raw tables, manifest and audit table without publishing them.

    Checks and file hashes run on the written Parquet, so they reflect exactly what readers would
    see. Source file records are counted independently, and a row count mismatch fails the load.
    """
    spark = store.spark
    with store.begin("raw load") as build:
        require_sources(sources, SOURCES)
        raw_tables = map_concurrently(
            spark,
            SOURCES,
            lambda name: build.write(name, _with_lineage(build, sources[name], name)),
        )
        files_df, file_stats_df = run_concurrently(
            spark,
            lambda: materialize_as_parquet(list_source_files(sources)),
            lambda: materialize_as_parquet(_compute_file_stats(raw_tables)),
        )
        gate_result, loaded_fingerprint, sources_changed = run_concurrently(
            spark,
            lambda: _validate(files_df, file_stats_df, raw_tables),
            lambda: compute_manifest_fingerprint(
                build.write(MANIFEST_TABLE, build_manifest(files_df, file_stats_df))
            ),
            lambda: any(
                map_concurrently(
                    spark, sources, lambda name: sources[name].has_changed()
                ).values()
            ),
        )
        error = (
            GateFailed("the source files changed during the load")
            if sources_changed
            else gate_result.error
        )

        purchase_stats = next(
            row
            for row in gate_result.reports["values"].rows
            if row.column_name == validation.PURCHASE_TIME
        )
        counts_by_source = {
            row.source_name: row for row in gate_result.reports["records"].rows
        }
        audit_rows = [
            (row.source_name, row.records, 0 if error else row.written, row.null_cells)
            + (
                purchase_stats.min_time,
                purchase_stats.max_time,
                status_from_error(error),
                build.id,
            )
            for row in map(counts_by_source.get, SOURCES)
        ]
        audit_df = build.write_rows(AUDIT_TABLE, AUDIT_COLUMNS, audit_rows)
        write_gate_reports(build, "source_check", gate_result)
        build.upsert_metadata(
            currency_code=CURRENCY,
            load_status=COMPLETED,
            load_batch_id=build.id,
            loaded_at=build.started_at,
            source_count=len(SOURCES),
            source_fingerprint=loaded_fingerprint,
            date_min=purchase_stats.min_time,
            date_max=purchase_stats.max_time,
            # The marketplace has no ad, cost or refund data, so reports must not expose these metrics.
            ads_available="false",
            cost_available="false",
            refund_status_available="false",
        )
        return StagedLoad(build, Outcome(audit_df, error, gate_result))


def _with_lineage(build: Build, source: CsvSource, name: str) -> DataFrame:
    return project(
        source.typed_records(SOURCES[name]),
        *SOURCES[name].columns,
        **ORIGIN_COLUMNS,
        _load_batch_id=literal(build.id),
        _loaded_at=literal(build.started_at),
        _record_hash="record_hash",
        _unreadable_fields="unreadable_fields",
    )


def _with_source_lineage_names(raw_tables: Snapshot) -> Snapshot:
    """Add copies of each raw table's lineage columns under their original source names."""
    lineage_aliases = {
        source_column: raw_column
        for raw_column, source_column in ORIGIN_COLUMNS.items()
    }
    return {
        name: project(df, "*", **lineage_aliases, record_hash="_record_hash")
        for name, df in raw_tables.items()
    }


def _compute_file_stats(raw_tables: Snapshot) -> DataFrame:
    """Compute per-file statistics for the manifest, record checks and value checks in a single pass."""
    count_aggs = {
        "row_count": "count(*)",
        "null_cells": "sum(nulls - unreadable)",
        "unreadable_cells": "sum(unreadable)",
    }
    stats_dfs, count_only_tables = [], {}
    for name, df in _with_source_lineage_names(raw_tables).items():
        null_count_expr = " + ".join(
            f"int({column} IS NULL)" for column in SOURCES[name].columns
        )
        unreadable_count_expr = (
            "coalesce(array_size(split(_unreadable_fields, ',')), 0)"
        )
        records_by_source = {
            name: project(
                df, "*", nulls=null_count_expr, unreadable=unreadable_count_expr
            )
        }
        # Aggregate each source with value checks separately to avoid evaluating them on other sources' rows.
        if value_aggs := validation.value_check_aggregates(name, df):
            stats_dfs.append(
                compute_file_hashes(
                    records_by_source,
                    "nulls",
                    "unreadable",
                    *value_aggs,
                    **count_aggs,
                    **value_aggs,
                )
            )
        else:
            count_only_tables |= records_by_source
    return union_all(
        [
            *stats_dfs,
            compute_file_hashes(count_only_tables, "nulls", "unreadable", **count_aggs),
        ],
        fill_missing=True,
    )


def _validate(
    files_df: DataFrame, file_stats_df: DataFrame, raw_tables: Snapshot
) -> GateResult:
    # Add a row per source so that empty sources still appear in the reports.
    source_names_df = constant_table(
        file_stats_df.sparkSession,
        {"source_name": "string"},
        [(name,) for name in SOURCES],
    )
    stats_df = union_all([file_stats_df, source_names_df], fill_missing=True)
    checks = {
        "headers": lambda: _check_headers(files_df),
        "records": lambda: _check_records(files_df, stats_df),
        "keys": lambda: validation.check_keys(
            raw_tables, expect_clean=True, counted=stats_df
        ),
        "foreign_keys": lambda: validation.check_foreign_keys(
            raw_tables, expect_clean=True
        ),
        "values": lambda: validation.check_values(raw_tables, counted=stats_df),
    }
    return evaluate_gate(files_df.sparkSession, "source validation", checks)


def _check_headers(files_df: DataFrame) -> DataFrame:
    """Check that every file with a header has all of its source's columns. Extra columns are ignored."""
    return aggregate(
        project(files_df, "*", missing=validation.missing_columns("source_name")),
        "source_name",
        incomplete_files="count(missing)",
        example="min(concat(file_name, ' lacks ', missing))",
        status=status("count(missing) = 0"),
    )


def _check_records(files_df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Check that each source is non-empty and fully written, and that every value parses as its declared type."""
    totals_df = aggregate(
        union_all(
            [files_df.select("source_name", "records"), stats_df], fill_missing=True
        ),
        "source_name",
        records=integer_sum("records"),
        written=integer_sum("row_count"),
        null_cells=integer_sum("null_cells"),
        unreadable_cells=integer_sum("unreadable_cells"),
    )
    return project(
        totals_df,
        "*",
        status=status("records > 0 AND written = records AND unreadable_cells = 0"),
    )
