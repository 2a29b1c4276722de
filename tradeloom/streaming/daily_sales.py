"""Streaming aggregation of the shop's daily sales and ad spend."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradeloom.functions.expressions import MONEY_TOTAL
from tradeloom.operators.frames import aggregate, project
from tradeloom.operators.upsert import KeyedTable
from tradeloom.session import clone_session
from tradeloom.shop.metrics import ADVERTISING_METRICS, SALES_METRICS, pick
from tradeloom.shop.tables import TABLES
from tradeloom.sources.store import Store
from tradeloom.sources.tables import TableSpec
from tradeloom.streaming.runner import Pace, read_stream, start

# Each state store partition writes files in every micro-batch. Rows are partially aggregated by day before
# the shuffle, so a few partitions handle any volume; the session's thousands would only add overhead.
STATE_PARTITIONS = 4

DAILY_SALES = KeyedTable(
    TableSpec(
        "daily_sales",
        {
            "activity_date": "date",
            "placed_orders": "bigint",
            "completed_orders": "bigint",
            "gmv": MONEY_TOTAL,
            "net_sales": MONEY_TOTAL,
            "gross_profit": MONEY_TOTAL,
            "ad_spend": MONEY_TOTAL,
            "attributed_revenue": MONEY_TOTAL,
        },
        key=("activity_date",),
    )
)


def aggregate_daily_activity(orders: DataFrame, ads: DataFrame) -> DataFrame:
    """Aggregate sales and advertising metrics by day. Inputs must be both batch or both streaming."""
    events = project(
        orders, "*", activity_date="order_date", is_order="true"
    ).unionByName(
        project(ads, "*", activity_date="ad_date", is_order="false"),
        allowMissingColumns=True,
    )
    return aggregate(
        events,
        "activity_date",
        placed_orders="count_if(is_order)",
        **pick(SALES_METRICS, "completed_orders", "gmv", "net_sales", "gross_profit"),
        **pick(ADVERTISING_METRICS, "attributed_revenue", ad_spend="spend"),
    )


def start_daily_sales(
    store: Store, orders_dir: str, ads_dir: str, trigger: Pace = Pace()
) -> StreamingQuery:
    """Start a query that upserts the days changed by each micro-batch into `DAILY_SALES`.

    There is no watermark, so late data is never dropped. The state holds one row per day.
    """
    spark = clone_session(
        store.spark, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
    )
    orders = read_stream(spark, TABLES["orders"], orders_dir, trigger)
    ads = read_stream(spark, TABLES["ads"], ads_dir, trigger)
    return start(
        store,
        "daily_sales",
        aggregate_daily_activity(orders, ads),
        DAILY_SALES.upsert,
        trigger,
    )
