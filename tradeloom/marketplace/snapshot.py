"""Schemas and readers for the nine sources that make up a marketplace snapshot."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tradeloom.functions.expressions import MONEY
from tradeloom.operators.frames import project
from tradeloom.sources.landing import parse_csv_records, read_feed
from tradeloom.sources.tables import LazyTables, TableSpec

Snapshot = Mapping[str, DataFrame]

CURRENCY = "BRL"

# Only delivered orders count as sales.
ORDER_SCOPE = "delivered"
DELIVERED = f"order_status = '{ORDER_SCOPE}'"
CANCELED = "order_status = 'canceled'"

SOURCES = {
    "orders": TableSpec(
        "mk_orders",
        {
            "order_id": "string",
            "customer_id": "string",
            "order_status": "string",
            "order_purchase_timestamp": "timestamp_ntz",
            "order_approved_at": "timestamp_ntz",
            "order_delivered_carrier_date": "timestamp_ntz",
            "order_delivered_customer_date": "timestamp_ntz",
            "order_estimated_delivery_date": "timestamp_ntz",
        },
        key=("order_id",),
    ),
    "order_items": TableSpec(
        "mk_order_items",
        {
            "order_id": "string",
            "order_item_id": "int",
            "product_id": "string",
            "seller_id": "string",
            "shipping_limit_date": "timestamp_ntz",
            "price": MONEY,
            "freight_value": MONEY,
        },
        key=("order_id", "order_item_id"),
    ),
    "payments": TableSpec(
        "mk_payments",
        {
            "order_id": "string",
            "payment_sequential": "int",
            "payment_type": "string",
            "payment_installments": "int",
            "payment_value": MONEY,
        },
        key=("order_id", "payment_sequential"),
    ),
    "reviews": TableSpec(
        "mk_reviews",
        {
            "review_id": "string",
            "order_id": "string",
            "review_score": "int",
            "review_comment_title": "string",
            "review_comment_message": "string",
            "review_creation_date": "timestamp_ntz",
            "review_answer_timestamp": "timestamp_ntz",
        },
        key=("review_id", "order_id"),
    ),
    "customers": TableSpec(
        "mk_customers",
        {
            "customer_id": "string",
            "customer_unique_id": "string",
            "customer_zip_code_prefix": "bigint",
            "customer_city": "string",
            "customer_state": "string",
        },
        key=("customer_id",),
    ),
    "products": TableSpec(
        "mk_products",
        {
            "product_id": "string",
            "product_category_name": "string",
            # These two column names are misspelled in the source data.
            "product_name_lenght": "double",
            "product_description_lenght": "double",
            "product_photos_qty": "double",
            "product_weight_g": "double",
            "product_length_cm": "double",
            "product_height_cm": "double",
            "product_width_cm": "double",
        },
        key=("product_id",),
    ),
    # Observed locations per zip prefix. Duplicates are allowed, so there is no primary key.
    "geolocation": TableSpec(
        "mk_geolocation",
        {
            "geolocation_zip_code_prefix": "bigint",
            "geolocation_lat": "double",
            "geolocation_lng": "double",
            "geolocation_city": "string",
            "geolocation_state": "string",
        },
    ),
    "sellers": TableSpec(
        "sellers",
        {
            "seller_id": "string",
            "seller_zip_code_prefix": "string",
            "seller_city": "string",
            "seller_state": "string",
        },
        key=("seller_id",),
    ),
    "category_translation": TableSpec(
        "category_translation",
        {"product_category_name": "string", "product_category_name_english": "string"},
        key=("product_category_name",),
    ),
}

# These two sources exist only as landing files; the others are tables.
FEED_SOURCES = ("sellers", "category_translation")
TABLE_SOURCES = tuple(name for name in SOURCES if name not in FEED_SOURCES)

# Feeds of new, unvalidated records for the source of the same name.
DELIVERY_FEEDS = ("orders", "order_items", "payments", "reviews")

# Lineage of a raw row. Sorting by the first three columns, in this order, gives arrival order.
ORIGIN_COLUMNS = {
    "_source_file_id": "file_id",
    "_source_file": "file_name",
    "_source_row_number": "record_number",
}
LINEAGE_COLUMNS = (*ORIGIN_COLUMNS, "_load_batch_id", "_loaded_at")


def read_snapshot(spark: SparkSession, data_dir: str) -> Snapshot:
    """Read the nine sources from a directory of Parquet tables, without validation."""
    readers = {
        name: partial(SOURCES[name].read, spark, data_dir) for name in TABLE_SOURCES
    }
    return LazyTables(
        readers
        | {
            name: partial(_read_feed_records, spark, data_dir, name)
            for name in FEED_SOURCES
        }
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> Snapshot:
    """Read the four delivery feeds, keeping the source columns as strings."""
    return LazyTables(
        {
            name: partial(_read_feed_records, spark, data_dir, name)
            for name in DELIVERY_FEEDS
        }
    )


def select_declared_columns(
    snapshot: Snapshot, names: tuple[str, ...] = tuple(SOURCES)
) -> dict[str, DataFrame]:
    """Select the declared columns of the named sources, dropping lineage columns."""
    return {name: snapshot[name].selectExpr(*SOURCES[name].columns) for name in names}


def get_lineage_columns(df: DataFrame) -> list[str]:
    """Return the lineage columns present in `df`."""
    return [column for column in LINEAGE_COLUMNS if column in df.columns]


def _read_feed_records(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    files = read_feed(spark, data_dir, name)
    columns = SOURCES[name].columns
    return project(
        parse_csv_records(files, columns, "file_id", "file_name"),
        *columns,
        **ORIGIN_COLUMNS,
    )
