"""Shop table schemas and the order status filters that determine what counts as a sale."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tradeloom.functions.expressions import MONEY
from tradeloom.sources.tables import LazyTables, TableSpec

Shop = Mapping[str, DataFrame]

CURRENCY = "TWD"
TIME_ZONE = "Asia/Taipei"

STATUSES = ("completed", "refunded", "cancelled")
COMPLETED = "status = 'completed'"
REFUNDED = "status = 'refunded'"
CANCELLED = "status = 'cancelled'"

TABLES = {
    "products": TableSpec(
        "shop_products",
        {
            "product_id": "string",
            "product_name": "string",
            "category": "string",
            "price": MONEY,
            "sold_count": "int",
            "rating": "decimal(3,2)",
            "review_count": "int",
            "shop_name": "string",
            "location": "string",
            "crawl_time": "string",
            "source_url": "string",
            "data_source_type": "string",
        },
        key=("product_id",),
    ),
    "users": TableSpec(
        "shop_users",
        {
            "user_id": "string",
            "age_group": "string",
            "region": "string",
            "register_date": "date",
            "acquisition_channel": "string",
            "repeat_propensity": "decimal(6,4)",
            "data_source_type": "string",
        },
        key=("user_id",),
    ),
    "orders": TableSpec(
        "shop_orders",
        {
            "order_id": "string",
            "user_id": "string",
            "product_id": "string",
            "order_date": "date",
            "quantity": "int",
            "unit_price": MONEY,
            "discount_amount": MONEY,
            "gross_amount": MONEY,
            "refund_amount": MONEY,
            "net_sales": MONEY,
            "cost": MONEY,
            "status": "string",
            "currency": "string",
            "data_source_type": "string",
        },
        key=("order_id",),
    ),
    "ads": TableSpec(
        "shop_ads",
        {
            "ad_date": "date",
            "campaign_id": "string",
            "campaign_name": "string",
            "channel": "string",
            "impressions": "int",
            "clicks": "int",
            "spend": MONEY,
            "conversions": "int",
            "attributed_revenue": MONEY,
            "currency": "string",
            "data_source_type": "string",
        },
        key=("ad_date", "campaign_id"),
    ),
}


def read_shop(spark: SparkSession, data_dir: str) -> Shop:
    """Lazily read the four shop tables from a directory of Parquet tables."""
    return LazyTables(
        {name: partial(spec.read, spark, data_dir) for name, spec in TABLES.items()}
    )
