"""Maintain purchase totals per marketplace customer from separate order and item streams.

An item may arrive long before or after its order, so a stream-stream join would need unbounded
state. The streams are instead merged into a stored ledger with one row per order.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradeloom.functions.expressions import MONEY_TOTAL, money_sum
from tradeloom.marketplace.facts import with_customer_unique_id
from tradeloom.marketplace.snapshot import DELIVERED, SOURCES
from tradeloom.operators.concurrency import run_concurrently
from tradeloom.operators.frames import aggregate, project
from tradeloom.operators.upsert import KeyedTable
from tradeloom.sources.store import Build, Store
from tradeloom.sources.tables import TableSpec
from tradeloom.sources.workspace import checkpoint_frame
from tradeloom.streaming.runner import Pace, read_stream, start

# `customer_id` and `purchase_date` stay null until a delivered order arrives.
ORDER_LEDGER = KeyedTable(
    TableSpec(
        "order_ledger",
        {
            "order_id": "string",
            "customer_id": "string",
            "purchase_date": "date",
            "amount": MONEY_TOTAL,
        },
        key=("order_id",),
    )
)

CUSTOMER_TOTALS = KeyedTable(
    TableSpec(
        "customer_totals",
        {
            "customer_unique_id": "string",
            "first_purchase_date": "date",
            "last_purchase_date": "date",
            "frequency": "bigint",
            "monetary_value_brl": MONEY_TOTAL,
        },
        key=("customer_unique_id",),
    )
)

_TOTALS_MERGE_EXPRS = {
    "first_purchase_date": "min(first_purchase_date)",
    "last_purchase_date": "max(last_purchase_date)",
    "frequency": "sum(frequency)",
    "monetary_value_brl": money_sum("monetary_value_brl"),
}


def start_customer_totals(
    store: Store,
    orders_dir: str,
    items_dir: str,
    customers: DataFrame,
    trigger: Pace = Pace(),
) -> StreamingQuery:
    """Start a query that upserts changed customers into `CUSTOMER_TOTALS`. Only delivered orders count."""
    orders = read_stream(store.spark, SOURCES["orders"], orders_dir, trigger).where(
        DELIVERED
    )
    items = read_stream(store.spark, SOURCES["order_items"], items_dir, trigger)
    events = project(
        orders,
        "order_id",
        "customer_id",
        purchase_date="date(order_purchase_timestamp)",
    ).unionByName(project(items, "order_id", amount="price"), allowMissingColumns=True)
    return start(
        store,
        "customer_totals",
        events,
        partial(apply_events, customers=customers),
        trigger,
    )


def apply_events(build: Build, events: DataFrame, customers: DataFrame) -> None:
    """Upsert a micro-batch of orders and items into the ledger and apply the deltas to customer totals."""
    order_updates = checkpoint_frame(
        aggregate(
            events,
            "order_id",
            new_customer="max(customer_id)",
            new_date="max(purchase_date)",
            added=money_sum("amount"),
        )
    )
    existing_entries = ORDER_LEDGER.read(build.store, build.base, keys=order_updates)
    merged_entries = checkpoint_frame(
        project(
            order_updates.join(existing_entries, "order_id", "left"),
            "order_id",
            "added",
            was_counted="customer_id IS NOT NULL",
            customer_id="coalesce(customer_id, new_customer)",
            purchase_date="coalesce(purchase_date, new_date)",
            amount="coalesce(amount, 0) + added",
        )
    )

    def update_totals() -> None:
        # A new order contributes its full ledger amount, including items that arrived before it.
        purchases = project(
            with_customer_unique_id(
                merged_entries.where("customer_id IS NOT NULL"), customers
            ),
            "customer_unique_id",
            first_purchase_date="purchase_date",
            last_purchase_date="purchase_date",
            frequency="if(was_counted, 0L, 1L)",
            monetary_value_brl="if(was_counted, added, amount)",
        )
        deltas = checkpoint_frame(
            aggregate(purchases, "customer_unique_id", **_TOTALS_MERGE_EXPRS)
        )
        totals = CUSTOMER_TOTALS.read(build.store, build.base, keys=deltas)
        CUSTOMER_TOTALS.upsert(
            build,
            aggregate(
                deltas.unionByName(totals), "customer_unique_id", **_TOTALS_MERGE_EXPRS
            ),
        )

    run_concurrently(
        build.store.spark,
        lambda: ORDER_LEDGER.upsert(build, merged_entries),
        update_totals,
    )
