"""Sales, shipping and review metrics per seller."""

from pyspark.sql import DataFrame

from tradeloom.functions.dates import days_between
from tradeloom.functions.expressions import money, ratio
from tradeloom.marketplace import facts
from tradeloom.marketplace.dimensions import deduplicate_sellers
from tradeloom.marketplace.snapshot import DELIVERED, Snapshot
from tradeloom.operators.frames import aggregate, project
from tradeloom.operators.joins import HotKeys, join_dimension


def scorecard(snapshot: Snapshot) -> DataFrame:
    """Compute sales, late shipping, delivery time and review metrics per seller from delivered orders.

    Covers every seller that is listed in `sellers` or has sales. An order and its reviews count once for
    each of its sellers, and late shipping is measured against that seller's earliest shipping deadline in
    the order. Rates exclude orders that are missing the required timestamps.
    """
    items = snapshot["order_items"]
    seller_orders = aggregate(
        items,
        "order_id",
        "seller_id",
        units="count(*)",
        price="sum(price)",
        freight="sum(freight_value)",
        deadline="min(shipping_limit_date)",
    )
    orders = project(
        facts.with_customer_unique_id(
            snapshot["orders"].where(DELIVERED), snapshot["customers"]
        ),
        "order_id",
        shipped="order_delivered_carrier_date",
        days_taken=days_between(
            "order_purchase_timestamp", "order_delivered_customer_date"
        ),
        days_late=days_between(
            "order_estimated_delivery_date", "order_delivered_customer_date"
        ),
    ).join(facts.review_totals(snapshot["reviews"]), "order_id", "left")
    rate_exprs = {
        "freight_ratio": ratio("sum(freight)", "sum(price)"),
        "late_shipping_rate": "avg(int(shipped > deadline))",
        "late_delivery_rate": "avg(int(days_late > 0))",
        "average_delivery_days": "avg(days_taken)",
        "review_coverage": "count(review_count) / count(*)",
        "average_review_score": ratio("sum(review_score_sum)", "sum(review_count)"),
        "low_rating_rate": ratio("sum(low_ratings)", "sum(review_count)"),
    }
    delivered_orders = join_dimension(
        seller_orders,
        orders,
        "order_id",
        "seller_id",
        keys_from=HotKeys(items, "order_id"),
    )
    seller_metrics = aggregate(
        delivered_orders,
        "seller_id",
        orders="count(*)",
        units="sum(units)",
        sales="sum(price)",
        **rate_exprs,
    )
    return project(
        deduplicate_sellers(snapshot["sellers"]).join(
            seller_metrics, "seller_id", "full"
        ),
        "seller_id",
        "seller_state",
        "coalesce(orders, 0) AS orders",
        "coalesce(units, 0) AS units_sold",
        f"{money('sales')} AS merchandise_gmv_brl",
        *rate_exprs,
    )
