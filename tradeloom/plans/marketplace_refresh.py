"""Refresh the marketplace pipeline from CSV sources to exported marts."""

import logging
from collections.abc import Mapping

from tradeloom.marketplace.snapshot import SOURCES
from tradeloom.operators.frames import constant_table
from tradeloom.plans.marts_build import build_marts, export_published_marts
from tradeloom.plans.outcome import Outcome, stages_up_to, status_from_error
from tradeloom.plans.raw_load import load_snapshot
from tradeloom.plans.warehouse_build import build_warehouse
from tradeloom.sources.csv_source import CsvSource, compute_source_fingerprint
from tradeloom.sources.exports import Export
from tradeloom.sources.store import Store

STAGES = ("raw", "warehouse", "marts", "export")
UP_TO_DATE = "up_to_date"

log = logging.getLogger(__name__)


def refresh_marketplace(
    store: Store,
    sources: Mapping[str, CsvSource],
    export_dir: str,
    last_stage: str = STAGES[-1],
) -> Outcome:
    """Run the stages through `last_stage`, stopping at the first failure. The report lists each stage reached.

    Each stage records the version of its input and is skipped if that input is unchanged. An
    interrupted run therefore resumes where it stopped, and new source files trigger a full rebuild.
    """
    stage_statuses, error = [], None
    for stage in stages_up_to(last_stage, STAGES):
        if _is_up_to_date(stage, store, sources, export_dir):
            log.info("stage %s is up to date", stage)
            stage_statuses.append((stage, UP_TO_DATE))
            continue
        error = _run_stage(stage, store, sources, export_dir)
        stage_statuses.append((stage, status_from_error(error)))
        if error:
            break
    return Outcome(
        constant_table(
            store.spark, {"stage": "string", "status": "string"}, stage_statuses
        ),
        error,
    )


def _is_up_to_date(
    stage: str, store: Store, sources: Mapping[str, CsvSource], export_dir: str
) -> bool:
    metadata = store.layer().metadata
    match stage:
        case "raw":
            loaded_fingerprint = metadata.get("source_fingerprint")
            return bool(
                loaded_fingerprint and sources
            ) and loaded_fingerprint == compute_source_fingerprint(
                store.spark, sources, SOURCES
            )
        case "warehouse":
            return metadata.get("warehouse_built_from") == metadata["load_batch_id"]
        case "marts":
            return metadata.get("marts_built_from") == metadata["warehouse_build_id"]
    return (
        Export(store.spark, export_dir).receipt().get("marts_build_id")
        == metadata["marts_build_id"]
    )


def _run_stage(
    stage: str, store: Store, sources: Mapping[str, CsvSource], export_dir: str
) -> Exception | None:
    match stage:
        case "raw":
            return load_snapshot(store, sources).error
        case "warehouse":
            return build_warehouse(store).error
        case "marts":
            return build_marts(store).error
    export_published_marts(store, export_dir)
    return None
