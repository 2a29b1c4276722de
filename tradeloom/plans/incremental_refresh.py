"""Merge the four delivery feeds into stored tables, and recompute the affected months of the monthly mart."""

from collections import ChainMap
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tradeloom.functions.dates import month_key, month_start
from tradeloom.functions.expressions import case_when, money, is_in
from tradeloom.marketplace import deliveries, marts
from tradeloom.marketplace.deliveries import VERSION_COLUMNS
from tradeloom.marketplace.reconciliation import check_monthly
from tradeloom.marketplace.snapshot import DELIVERY_FEEDS, SOURCES, Snapshot
from tradeloom.marketplace.warehouse import Warehouse, warehouse_tables
from tradeloom.operators.checks import evaluate_gate
from tradeloom.operators.concurrency import map_concurrently, run_concurrently
from tradeloom.operators.frames import aggregate, attach_row, project, union_all
from tradeloom.operators.joins import HotKeys, flag_matched, join_dimension
from tradeloom.operators.upsert import KeyedTable
from tradeloom.plans.outcome import Outcome, conclude, write_gate_reports
from tradeloom.sources.store import Build, Store
from tradeloom.sources.tables import TableSpec
from tradeloom.sources.workspace import materialize_as_parquet

MONTHLY = "merged_monthly_performance"
CHILD_FEEDS = DELIVERY_FEEDS[1:]

# Columns of the order fact table used by the mart and its reconciliation.
_ORDER_FACT_COLUMNS = (
    "order_id",
    "customer_unique_id",
    "order_status",
    "purchase_timestamp",
)

TABLES = {
    name: KeyedTable(
        TableSpec(
            f"merged_{name}",
            {**SOURCES[name].columns, **VERSION_COLUMNS},
            SOURCES[name].key,
        )
    )
    for name in DELIVERY_FEEDS
}
_RECORD_KEY_COLUMNS = {"source_file_id": "bigint", "source_record_number": "bigint"}
QUARANTINE = KeyedTable(
    TableSpec(
        "quarantined_records",
        {**_RECORD_KEY_COLUMNS, "reason": "string", "record": "string"},
        tuple(_RECORD_KEY_COLUMNS),
    )
)


def seed_tables(store: Store, snapshot: Snapshot) -> None:
    """Initialize the four feed tables and the monthly mart from `snapshot`, unless the mart already exists."""
    with store.begin("delivery seed") as build:
        if MONTHLY in build.base.tables:
            return

        def seed_table(name: str) -> None:
            TABLES[name].upsert(
                build,
                project(snapshot[name], "*", **dict.fromkeys(VERSION_COLUMNS, "NULL")),
            )

        run_concurrently(
            store.spark,
            lambda: map_concurrently(store.spark, TABLES, seed_table),
            lambda: build.write(
                MONTHLY, _build_monthly_mart(warehouse_tables(snapshot))
            ),
        )
        build.publish()


def merge_deliveries(store: Store, landing: DataFrame, snapshot: Snapshot) -> Outcome:
    """Upsert valid `landing` records, quarantine invalid ones, refresh the mart, and publish if it reconciles.

    `snapshot` supplies the customers, products and sellers. Rows are versioned, so older or replayed
    files don't change them. The report contains the mart, each month's change in GMV and the number
    of quarantined records.
    """
    spark = store.spark
    with store.begin("delivery merge") as build:
        build.inputs.require([MONTHLY])
        records = map_concurrently(
            spark,
            DELIVERY_FEEDS,
            lambda name: materialize_as_parquet(
                deliveries.validate_records(landing, name)
            ),
        )
        changed = {"orders": _upsert_records(build, "orders", records["orders"])}
        referenced_order_ids = union_all(
            records[name].select("order_id") for name in CHILD_FEEDS
        )
        known_orders = materialize_as_parquet(
            TABLES["orders"]
            .read(store, build.pending(), keys=referenced_order_ids)
            .select("order_id")
        )
        records |= map_concurrently(
            spark,
            CHILD_FEEDS,
            lambda name: _flag_orphan_records(records, name, known_orders, snapshot),
        )
        changed |= map_concurrently(
            spark, CHILD_FEEDS, lambda name: _upsert_records(build, name, records[name])
        )
        invalid_records = (
            df.where("reason IS NOT NULL").select(*QUARANTINE.spec.columns)
            for df in records.values()
        )
        QUARANTINE.upsert(build, union_all(invalid_records))

        merged_tables = {
            name: table.read(store, build.pending()) for name, table in TABLES.items()
        }
        merged_tables["customers"] = snapshot["customers"]
        # Build the order fact table and detect hot keys once, for both the mart and its reconciliation.
        warehouse = warehouse_tables(merged_tables)
        fact_orders = materialize_as_parquet(
            warehouse["fact_orders"].select(*_ORDER_FACT_COLUMNS)
        )
        hot_keys = {
            name: HotKeys(TABLES[name].all_versions(store, build.pending()), "order_id")
            for name in CHILD_FEEDS
        }
        previous_mart = build.inputs.tables[MONTHLY]
        mart = build.write(
            MONTHLY,
            _recompute_months(
                previous_mart,
                merged_tables,
                fact_orders,
                hot_keys,
                _touched_months(build, changed),
            ),
        )
        facts = ChainMap({"fact_orders": fact_orders}, warehouse)
        gate_result = evaluate_gate(
            spark,
            "monthly mart",
            {"totals": lambda: check_monthly(facts, mart, hot_keys["order_items"])},
        )
        write_gate_reports(build, "merge_check", gate_result)
        conclude(build, gate_result.error)

        with_previous_gmv = mart.join(
            project(previous_mart, "month_key", _before="merchandise_gmv_brl"),
            "month_key",
            "left",
        )
        report = project(
            with_previous_gmv,
            *mart.columns,
            gmv_change_brl=money("merchandise_gmv_brl - coalesce(_before, 0)"),
        )
        quarantine_count = aggregate(
            QUARANTINE.read(store, build.pending()), quarantined_records="count(*)"
        )
        return Outcome(
            attach_row(report, quarantine_count), gate_result.error, gate_result
        )


def _build_monthly_mart(warehouse: Warehouse) -> DataFrame:
    return marts.monthly_performance(marts.build_order_level(warehouse))


def _flag_orphan_records(
    records_by_feed: Snapshot, feed: str, known_orders: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Flag child records that reference an unknown order, product or seller, preserving any existing `reason`."""
    flagged = records = records_by_feed[feed]
    parents = {"order_id": known_orders}
    if feed == "order_items":
        parents |= {
            "product_id": snapshot["products"],
            "seller_id": snapshot["sellers"].select("seller_id").distinct(),
        }
    hot_keys = HotKeys(records, *parents)
    for key, parent in parents.items():
        flagged = flag_matched(
            flagged,
            parent.select(key),
            key,
            f"_{key}_known",
            ", ".join(_RECORD_KEY_COLUMNS),
            keys_from=hot_keys,
        )
    orphan_reason = case_when(
        {f"unknown_{key.removesuffix('_id')}": f"NOT _{key}_known" for key in parents}
    )
    return materialize_as_parquet(
        project(
            flagged,
            *records.drop("reason").columns,
            reason=f"coalesce(reason, {orphan_reason})",
        )
    )


def _upsert_records(build: Build, feed: str, records: DataFrame) -> DataFrame:
    """Upsert and return the valid records that are newer than the stored row with the same key."""
    table = TABLES[feed]
    valid_records = records.where("reason IS NULL")
    updates = materialize_as_parquet(
        deliveries.select_newer_versions(
            table.read(build.store, build.base, keys=valid_records),
            valid_records,
            table.spec.key,
        )
    )
    table.upsert(build, updates)
    return updates


def _touched_months(
    build: Build, changed: Mapping[str, DataFrame]
) -> dict[str, object]:
    """Map month key to start date for the old and new purchase months of orders that changed or have changed children."""
    order_ids = union_all(df.select("order_id") for df in changed.values())
    previous_orders = TABLES["orders"].read(build.store, build.base, keys=order_ids)
    months = project(
        previous_orders.unionByName(changed["orders"]),
        month=month_start("order_purchase_timestamp"),
    ).distinct()
    return dict(months.selectExpr(month_key("month"), "month").collect())


def _recompute_months(
    mart: DataFrame,
    merged_tables: Snapshot,
    fact_orders: DataFrame,
    hot: Mapping[str, HotKeys],
    months: Mapping[str, object],
) -> DataFrame:
    """Return the mart with `months` recomputed, using only those months' orders and their child records."""

    def in_months(timestamp_column: str) -> str:
        return is_in(month_start(timestamp_column), months.values())

    order_ids = materialize_as_parquet(
        merged_tables["orders"]
        .where(in_months("order_purchase_timestamp"))
        .select("order_id")
    )
    child_tables = {
        name: join_dimension(
            merged_tables[name],
            order_ids,
            "order_id",
            ", ".join(SOURCES[name].key),
            keys_from=hot[name],
        )
        for name in CHILD_FEEDS
    }
    facts = ChainMap(
        {"fact_orders": fact_orders.where(in_months("purchase_timestamp"))},
        warehouse_tables(child_tables),
    )
    unaffected_months = mart.where(f"NOT {is_in('month_key', months)}")
    return unaffected_months.unionByName(_build_monthly_mart(facts))
