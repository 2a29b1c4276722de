"""Run the shop pipeline in stages, from CSV load to quality gate."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame

from tradeloom.functions.expressions import MONEY_TOTAL, money_sum
from tradeloom.operators.frames import aggregate
from tradeloom.plans.outcome import COMPLETED, Outcome, stages_up_to, status_from_error
from tradeloom.plans.shop_load import TABLE_SPECS, load_shop, read_published_shop
from tradeloom.plans.shop_reports import analyze_shop, extract_dashboard
from tradeloom.shop.quality import MIN_ROW_COUNTS, run_quality_gate
from tradeloom.sources.csv_source import (
    CsvSource,
    compute_source_fingerprint,
    require_sources,
)
from tradeloom.sources.exports import Export
from tradeloom.sources.store import Store

STAGES = ("load", "analysis", "dashboard", "quality")
SKIPPED = "skipped"
PENDING = "pending"

PROGRESS_TABLE = "refresh_stages"
PROGRESS_COLUMNS = {
    "stage_number": "int",
    "stage": "string",
    "status": "string",
    "output_rows": "bigint",
    "net_sales": MONEY_TOTAL,
}


class StageResult(NamedTuple):
    output_rows: int | None = None
    net_sales: Decimal | None = None
    error: Exception | None = None


@dataclass(frozen=True)
class ShopRefresh:
    """A pipeline that loads the tables into `store` and writes reports and a dashboard extract under its root."""

    store: Store
    sources: Mapping[str, CsvSource]
    minimum_rows: Mapping[str, int] = field(default_factory=MIN_ROW_COUNTS.copy)

    @property
    def report_dir(self) -> str:
        return (self.store.root / "reports").path

    @property
    def dashboard_dir(self) -> str:
        return (self.store.root / "dashboard").path

    def run(self, last_stage: str = STAGES[-1]) -> Outcome:
        """Run the stages through `last_stage`, stopping at the first failure. The report has one row per stage.

        Progress is published after every stage. A rerun skips completed stages as long as the source
        files are unchanged.
        """
        require_sources(self.sources, TABLE_SPECS)
        source_fingerprint = compute_source_fingerprint(
            self.store.spark, self.sources, TABLE_SPECS
        )
        results = self._completed_stages(source_fingerprint)
        stage_runners = dict(
            zip(
                STAGES,
                (self._load, self._analysis, self._dashboard, self._quality),
                strict=True,
            )
        )
        for stage in stages_up_to(last_stage, STAGES)[len(results) :]:
            try:
                results.append(stage_runners[stage]())
            except Exception as error:
                self._record([*results, StageResult(error=error)], source_fingerprint)
                raise
            self._record(results, source_fingerprint)
            if results[-1].error:
                break
        return Outcome(self.progress(), results[-1].error)

    def progress(self) -> DataFrame:
        """Return the recorded status of each stage."""
        return self.store.read(PROGRESS_TABLE)

    def _completed_stages(self, source_fingerprint: str) -> list[StageResult]:
        if self.store.layer().metadata.get("refresh_fingerprint") != source_fingerprint:
            return []
        rows = sorted(self.progress().collect())
        return [
            StageResult(row.output_rows, row.net_sales)
            for row in rows
            if row.status == COMPLETED
        ]

    def _record(self, results: list[StageResult], source_fingerprint: str) -> None:
        states = [
            (status_from_error(result.error), result.output_rows, result.net_sales)
            for result in results
        ]
        states += [(SKIPPED if results[-1].error else PENDING, None, None)] * (
            len(STAGES) - len(results)
        )
        rows = [
            (number, stage, *state)
            for number, (stage, state) in enumerate(zip(STAGES, states, strict=True), 1)
        ]
        with self.store.begin("shop refresh") as build:
            build.write_rows(PROGRESS_TABLE, PROGRESS_COLUMNS, rows)
            build.upsert_metadata(refresh_fingerprint=source_fingerprint)
            build.publish()

    def _load(self) -> StageResult:
        result = load_shop(self.store, self.sources)
        return StageResult(
            aggregate(result.report, rows="sum(loaded_rows)").first().rows,
            error=result.error,
        )

    def _analysis(self) -> StageResult:
        result = analyze_shop(read_published_shop(self.store), self.report_dir)
        row_counts = Export(self.store.spark, self.report_dir).receipt()["report_rows"]
        return StageResult(
            row_counts["product_performance"],
            result.report.first().net_sales,
            result.error,
        )

    def _dashboard(self) -> StageResult:
        panels_df = extract_dashboard(
            read_published_shop(self.store), self.dashboard_dir
        ).report
        return StageResult(
            *aggregate(
                panels_df,
                rows="count(*)",
                sales=money_sum("net_sales", "panel = 'overview'"),
            ).first()
        )

    def _quality(self) -> StageResult:
        gate_result = run_quality_gate(
            read_published_shop(self.store), minimum_rows=self.minimum_rows
        )
        return StageResult(len(gate_result.failures), error=gate_result.error)
