"""Test that streams converge to the batch result regardless of file arrival order or where a run fails."""

import shutil
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    SQL,
    to_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    frame,
    read_table_rows,
)
from tradeloom.marketplace.deliveries import ORDER_COLUMNS
from tradeloom.marketplace.snapshot import SOURCES
from tradeloom.plans.delivery_ingest import (
    ORDERS,
    QUARANTINE,
    seed_orders,
    upsert_orders,
)
from tradeloom.shop.tables import TABLES
from tradeloom.sources.landing import LANDING_FILES
from tradeloom.sources.store import Build, LayerNotReady, Store
from tradeloom.streaming.customer_totals import CUSTOMER_TOTALS, start_customer_totals
from tradeloom.streaming.daily_sales import (
    DAILY_SALES,
    STATE_PARTITIONS,
    start_daily_sales,
)
from tradeloom.streaming.order_versions import start_order_upsert
from tradeloom.streaming.runner import Pace


def write_input_batch(input_dir, spec, rows):
    Path(input_dir).mkdir(exist_ok=True)
    pq.write_table(
        to_arrow_table(spec.columns, rows),
        Path(input_dir) / f"{len(list(Path(input_dir).iterdir()))}.parquet",
    )


@pytest.fixture
def crash(monkeypatch):
    """Return a helper that runs a stream and injects a failure just before or after it publishes its next batch."""

    def run_until_failure(start_stream, after_publishing):
        original_publish = Build.publish

        def failing_publish(build):
            if after_publishing:
                original_publish(build)
            raise OSError("lost power")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost power"
        ):
            patch.setattr(Build, "publish", failing_publish)
            start_stream().awaitTermination()

    return run_until_failure


def test_daily_sales_count_late_rows_exactly_once_across_crashes(
    store, tmp_path, crash
):
    orders_dir = str(tmp_path / "orders")
    ads_dir = str(tmp_path / "ads")
    old_date = date(2020, 1, 1)
    recent_date = date(2025, 12, 1)
    ads_only_date = date(2025, 12, 2)

    def make_order(order_date, status):
        amounts = {
            "gross_amount": Decimal(10),
            "net_sales": Decimal(9),
            "cost": Decimal(4),
        }
        return {"order_date": order_date, "status": status, **amounts}

    def start_stream():
        return start_daily_sales(store, orders_dir, ads_dir)

    write_input_batch(
        orders_dir,
        TABLES["orders"],
        [make_order(recent_date, "completed"), make_order(old_date, "refunded")],
    )
    write_input_batch(
        ads_dir,
        TABLES["ads"],
        [
            {
                "ad_date": ads_only_date,
                "spend": Decimal(3),
                "attributed_revenue": Decimal(7),
            }
        ],
    )
    crash(start_stream, after_publishing=True)
    write_input_batch(
        orders_dir,
        TABLES["orders"],
        [make_order(old_date, "completed"), make_order(recent_date, "Completed")],
    )
    crash(start_stream, after_publishing=False)
    start_stream().awaitTermination()
    assert sorted(DAILY_SALES.read(store).collect()) == [
        (old_date, 2, 1, 20, 9, 5, 0, 0),
        (recent_date, 2, 1, 10, 9, 5, 0, 0),
        (ads_only_date, 0, 0, 0, 0, 0, 3, 7),
    ]
    assert (
        len(list(Path(store.root.path).glob("streams/*/state/0/[0-9]*")))
        == STATE_PARTITIONS
    )
    assert store.spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_stream_cannot_resume_without_its_checkpoint(spark, store, tmp_path):
    orders_dir = str(tmp_path / "orders")
    ads_dir = str(tmp_path / "ads")
    write_input_batch(
        orders_dir,
        TABLES["orders"],
        [{"order_date": date(2025, 1, 1), "status": "cancelled"}],
    )
    write_input_batch(ads_dir, TABLES["ads"], [])
    start_daily_sales(store, orders_dir, ads_dir).awaitTermination()
    restored_dir = shutil.copytree(
        store.root.path, tmp_path / "restored", ignore=shutil.ignore_patterns("streams")
    )
    with pytest.raises(LayerNotReady, match="not the checkpoint that fed this store"):
        start_daily_sales(Store(spark, str(restored_dir)), orders_dir, ads_dir)
    assert not (restored_dir / "streams").exists()


def test_items_are_counted_once_whether_they_arrive_before_or_after_their_order(
    spark, store, tmp_path, crash
):
    orders_dir = str(tmp_path / "orders")
    items_dir = str(tmp_path / "items")
    customers_df = frame(
        spark,
        {"customer_id": "string", "customer_unique_id": "string"},
        [("c1", "p"), ("c2", "p"), ("c3", "q")],
    )

    def write_orders_and_items(new_orders, new_items):
        write_input_batch(
            orders_dir,
            SOURCES["orders"],
            [
                (order_id, customer_id, status, datetime(2024, 1, day, 23))
                for order_id, customer_id, status, day in new_orders
            ],
        )
        write_input_batch(
            items_dir,
            SOURCES["order_items"],
            [
                {"order_id": order_id, "price": Decimal(price)}
                for order_id, price in new_items
            ],
        )

    def start_stream():
        return start_customer_totals(store, orders_dir, items_dir, customers_df)

    write_orders_and_items(
        [("o1", "c1", "delivered", 20), ("o4", "c1", "canceled", 1)],
        [("o2", 1), ("o2", 2), ("never", 500)],
    )
    crash(start_stream, after_publishing=True)
    write_orders_and_items(
        [("o2", "c2", "delivered", 10), ("o5", "unknown", "delivered", 2)],
        [("o2", 4), ("o4", 500), ("o5", 500)],
    )
    crash(start_stream, after_publishing=False)
    write_orders_and_items([("o3", "c3", "delivered", 15)], [("o1", 8), ("o2", 16)])
    start_stream().awaitTermination()
    assert sorted(CUSTOMER_TOTALS.read(store).collect()) == [
        ("p", date(2024, 1, 10), date(2024, 1, 20), 2, 31),
        ("q", date(2024, 1, 15), date(2024, 1, 15), 1, 0),
    ]


def test_late_arriving_order_files_do_not_overwrite_newer_versions(
    store, awkward_dir, tmp_path, crash
):
    landing_dir = str(tmp_path / "landing")
    files_newest_first = sorted(
        read_table_rows(awkward_dir, "landing_files"),
        key=lambda row: (row[3], row[0]),
        reverse=True,
    )
    for offset in range(0, len(files_newest_first), 18):
        write_input_batch(
            landing_dir, LANDING_FILES, files_newest_first[offset : offset + 18]
        )

    def start_stream():
        return start_order_upsert(store, landing_dir, Pace(files_per_batch=1))

    crash(start_stream, after_publishing=True)
    start_stream().awaitTermination()
    latest_orders_df = ORDERS.read(store).select(
        *ORDER_COLUMNS, "source_file_id", "versions"
    )
    assert_matches_sql(latest_orders_df, SQL["latest_order_versions"], awkward_dir)
    quarantine_sql = f"SELECT * EXCLUDE (order_id) FROM ({SQL['order_feed_rejects']})"
    assert_matches_sql(
        QUARANTINE.read(store).drop("record"), quarantine_sql, awkward_dir
    )


def test_order_upsert_is_idempotent(spark, store, awkward_dir):
    def run_upsert():
        seed_orders(store, SOURCES["orders"].read(spark, awkward_dir))
        merged_df = upsert_orders(store, LANDING_FILES.read(spark, awkward_dir)).report
        return (
            merged_df.select(*ORDER_COLUMNS, "source_file_id").collect(),
            QUARANTINE.read(store).collect(),
        )

    for first_run_rows, second_run_rows in zip(run_upsert(), run_upsert()):
        assert_same_rows(second_run_rows, first_run_rows)
