"""The job result type and shared helpers for finalizing jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tradeloom.operators.checks import GateResult
from tradeloom.sources.store import Build

COMPLETED = "completed"
FAILED = "failed"


@dataclass(frozen=True)
class Outcome:
    """A job's report, validation error (if any) and quality gate result.

    Invalid data is an expected outcome and is described in the report. A job raises only if it
    cannot run at all.
    """

    report: DataFrame
    error: Exception | None = None
    verdict: GateResult | None = None

    @property
    def status(self) -> str:
        return status_from_error(self.error)

    def or_raise(self) -> DataFrame:
        """Return the report, or raise the error if the job failed."""
        if self.error:
            raise self.error
        return self.report


def status_from_error(error: Exception | None) -> str:
    return FAILED if error else COMPLETED


def stages_up_to(last_stage: str, stages: tuple[str, ...]) -> tuple[str, ...]:
    """Return the stages up to and including `last_stage`."""
    if last_stage not in stages:
        raise ValueError(f"{last_stage!r} is none of the stages {', '.join(stages)}")
    return stages[: stages.index(last_stage) + 1]


def write_gate_reports(build: Build, prefix: str, gate_result: GateResult) -> None:
    """Write each quality gate report to the build as a table named `<prefix>_<report>`."""
    for name, report in gate_result.reports.items():
        build.write_rows(f"{prefix}_{name}", report.columns, report.rows)


def conclude(build: Build, error: Exception | None) -> None:
    """Publish the build, or record a failure if `error` is set."""
    if error:
        build.record_failure(error)
    else:
        build.publish()
