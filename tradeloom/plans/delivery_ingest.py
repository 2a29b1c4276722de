"""Ingest review and order files from the landing zone into stored tables."""

from pyspark.sql import DataFrame

from tradeloom.functions.expressions import literal
from tradeloom.marketplace import deliveries
from tradeloom.marketplace.deliveries import ORDER_COLUMNS, VERSION_COLUMNS
from tradeloom.operators.concurrency import run_concurrently
from tradeloom.operators.frames import project
from tradeloom.operators.upsert import KeyedTable
from tradeloom.plans.outcome import Outcome
from tradeloom.sources.store import Build, Store
from tradeloom.sources.tables import TableSpec
from tradeloom.sources.workspace import checkpoint_frame

REVIEWS = "delivered_reviews"

ORDERS = KeyedTable(
    TableSpec(
        "current_orders",
        {
            **ORDER_COLUMNS,
            **VERSION_COLUMNS,
            "versions": "bigint",
            "merge_action": "string",
        },
        ("order_id",),
    )
)
QUARANTINE = KeyedTable(
    TableSpec(
        "quarantined_orders",
        {
            "source_file_id": "bigint",
            "source_record_number": "bigint",
            "reason": "string",
            "record": "string",
        },
        ("source_file_id", "source_record_number"),
    )
)


def ingest_reviews(store: Store, landing: DataFrame) -> Outcome:
    """Publish all landed reviews with source file, row, batch ID and load time, and return that table as the report."""
    with store.begin("review ingest") as build:
        records = deliveries.parse_review_records(landing)
        reviews = build.write(
            REVIEWS,
            project(
                records,
                "*",
                load_batch_id=literal(build.id),
                loaded_at=literal(build.started_at),
            ),
        )
        build.publish()
        return Outcome(reviews)


def seed_orders(store: Store, orders: DataFrame) -> None:
    """Initialize the stored order table from `orders`, unless it already exists."""
    with store.begin("order seed") as build:
        if ORDERS.spec.name not in build.base.tables:
            null_versions = dict.fromkeys(VERSION_COLUMNS, "NULL")
            ORDERS.upsert(
                build,
                project(
                    orders, "*", **null_versions, versions="0", merge_action="'kept'"
                ),
            )
            build.publish()


def upsert_orders(store: Store, landing: DataFrame) -> Outcome:
    """Merge landed order files into the stored order table, and return the merged table as the report."""
    with store.begin("order upsert") as build:
        merge_order_files(build, landing)
        build.publish()
    return Outcome(ORDERS.read(store))


def merge_order_files(build: Build, landing: DataFrame) -> None:
    """Upsert valid records from the order files in `landing`, and quarantine invalid ones.

    Each order is stored with its version, so a late-arriving older file can't overwrite newer data.
    Only orders present in the files are written.
    """
    records = checkpoint_frame(deliveries.validate_records(landing, "orders"))
    valid_records = records.where("reason IS NULL")
    merged_orders = deliveries.merge_order_versions(
        ORDERS.read(build.store, build.base, keys=valid_records), valid_records
    )
    run_concurrently(
        build.store.spark,
        lambda: ORDERS.upsert(build, merged_orders),
        lambda: QUARANTINE.upsert(build, records.where("reason IS NOT NULL")),
    )
