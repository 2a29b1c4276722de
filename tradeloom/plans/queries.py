"""Query entry points that run jobs on a directory of Parquet tables.

Each query runs a job and returns its report. Job output is written to `target`, which defaults to a
new directory under the cluster's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.catalog.feed import FEED
from tradeloom.marketplace import marts
from tradeloom.marketplace.deliveries import ORDER_COLUMNS
from tradeloom.marketplace.snapshot import CURRENCY, read_snapshot
from tradeloom.marketplace.warehouse import warehouse_tables
from tradeloom.operators.concurrency import map_concurrently
from tradeloom.plans import delivery_ingest, incremental_refresh, product_intake
from tradeloom.plans.history_backfill import backfill_rfm_history
from tradeloom.plans.marts_build import (
    build_and_export_marts,
    build_marts,
    export_marts,
)
from tradeloom.plans.outcome import COMPLETED
from tradeloom.plans.source_profile import profile_sources
from tradeloom.plans.warehouse_build import build_warehouse
from tradeloom.shop.tables import read_shop
from tradeloom.sources.landing import LANDING_FILES, read_feed
from tradeloom.sources.store import Layer, Store
from tradeloom.sources.workspace import (
    checkpoint_frame,
    new_scratch_path,
    materialize_as_parquet,
)


def source_profile_run(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all marketplace source profiles, and return one summary row per source."""
    return profile_sources(
        _open_store(spark, target), read_snapshot(spark, data_dir)
    ).report


def warehouse_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build, validate and publish the star schema, and return each table's row count and control total."""
    return build_warehouse(
        _open_store(spark, target), _load_raw_layer(spark, data_dir)
    ).report


def warehouse_quality_gate(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the star schema, and return the expected and actual totals from its quality gate."""
    return (
        build_warehouse(_open_store(spark, target), _load_raw_layer(spark, data_dir))
        .verdict.reports["totals"]
        .frame(spark)
    )


def marts_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build, reconcile, publish and export the marts, and return each table's row count and GMV."""
    store = _open_store(spark, target)
    return build_and_export_marts(
        store, (store.root / "export").path, _build_warehouse_layer(spark, data_dir)
    ).report


def mart_reconciliation_gate(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the marts, and return their totals alongside totals computed directly from the fact tables."""
    return (
        build_marts(_open_store(spark, target), _build_warehouse_layer(spark, data_dir))
        .verdict.reports["totals"]
        .frame(spark)
    )


def review_lineage_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest all landed review records, and return them with their source file and row lineage."""
    result = delivery_ingest.ingest_reviews(
        _open_store(spark, target), LANDING_FILES.read(spark, data_dir)
    )
    return result.report.drop("loaded_at")


def orders_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the landed order files into a stored copy of the orders, and return the merged table."""
    store = _open_store(spark, target)
    delivery_ingest.seed_orders(store, read_snapshot(spark, data_dir)["orders"])
    merged_df = delivery_ingest.upsert_orders(
        store, LANDING_FILES.read(spark, data_dir)
    ).report
    return merged_df.selectExpr(*ORDER_COLUMNS, "source_file_id", "merge_action")


def marketplace_incremental_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the four incremental feeds into stored copies of their tables, and return the restated monthly mart."""
    store = _open_store(spark, target)
    snapshot = read_snapshot(spark, data_dir)
    incremental_refresh.seed_tables(store, snapshot)
    return incremental_refresh.merge_deliveries(
        store, LANDING_FILES.read(spark, data_dir), snapshot
    ).or_raise()


def rfm_history_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill each buyer's RFM segment as of every month end, and return the segment transitions."""
    return backfill_rfm_history(
        _open_store(spark, target),
        warehouse=_build_warehouse_layer(spark, data_dir, marts.FACTS),
    ).report


def product_feed_normalize(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the external product files as one normalized table, and return the accepted products."""
    return product_intake.normalize_products(
        read_feed(spark, data_dir, FEED), _resolve_output_dir(spark, target)
    ).products


def product_feed_rejects(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine the rejected external product records, and return them with their rejection reasons."""
    return product_intake.normalize_products(
        read_feed(spark, data_dir, FEED), _resolve_output_dir(spark, target)
    ).rejects


def build_product_master(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overlay external products on the catalog, then score, publish and return the product master."""
    catalog_df = read_shop(spark, data_dir)["products"]
    files_df = read_feed(spark, data_dir, FEED)
    return product_intake.build_product_master(
        _open_store(spark, target), catalog_df, files_df
    ).or_raise()


def _resolve_output_dir(spark: SparkSession, target: str | None) -> str:
    return target or new_scratch_path(spark, "run")


def _open_store(spark: SparkSession, target: str | None) -> Store:
    return Store(spark, _resolve_output_dir(spark, target))


def _load_raw_layer(spark: SparkSession, data_dir: str) -> Layer:
    """Wrap the unmodified source tables in a raw layer marked as completed."""
    return Layer(
        read_snapshot(spark, data_dir),
        {"load_status": COMPLETED, "currency_code": CURRENCY},
    )


def _build_warehouse_layer(
    spark: SparkSession, data_dir: str, names: tuple[str, ...] = marts.INPUTS
) -> Layer:
    """Return the named warehouse tables as a layer marked as completed, materializing those built from joins."""
    tables = warehouse_tables(read_snapshot(spark, data_dir))
    required_columns = {
        "fact_orders": (
            "order_id",
            "customer_unique_id",
            "order_status",
            "purchase_timestamp",
        ),
        "dim_product": (
            "product_id",
            "category_pt",
            "category_en",
            "category_translation_status",
        ),
    }
    inputs = map_concurrently(
        spark,
        names,
        lambda name: (
            materialize_as_parquet(tables[name].select(*required_columns[name]))
            if name in required_columns
            else tables[name]
        ),
    )
    return Layer(inputs, {"warehouse_status": COMPLETED, "currency_code": CURRENCY})
