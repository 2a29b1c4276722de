"""Backfill monthly partitions of the customer RFM segment history."""

import re
from collections.abc import Collection

from tradeloom.marketplace import marts, rfm_history
from tradeloom.marketplace.snapshot import CURRENCY
from tradeloom.plans.outcome import COMPLETED, Outcome
from tradeloom.sources.store import Layer, Store
from tradeloom.sources.workspace import materialize_as_parquet

HISTORY = "customer_rfm_history"


def backfill_rfm_history(
    store: Store, months: Collection[str] = (), warehouse: Layer | None = None
) -> Outcome:
    """Write snapshots for `months` (`yyyy-MM`, all by default) and report segment transitions over the full history.

    The table is partitioned by month, so rerunning a month overwrites only that partition.
    Reads from the store's own warehouse unless `warehouse` is given.
    """
    if malformed := [
        month
        for month in months
        if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month)
    ]:
        raise ValueError(f"months are written yyyy-MM, unlike {', '.join(malformed)}")
    with store.begin("rfm history") as build:
        warehouse = warehouse or build.inputs
        warehouse.require(
            marts.FACTS, warehouse_status=COMPLETED, currency_code=CURRENCY
        )
        totals = materialize_as_parquet(
            rfm_history.running_totals(marts.build_order_level(warehouse.tables))
        )
        months = months or rfm_history.list_months(totals)
        history = build.replace_partitions(
            HISTORY,
            rfm_history.build_rfm_snapshots(totals, months),
            "month_key",
            months,
        )
        build.publish()
        return Outcome(rfm_history.segment_transitions(history))
