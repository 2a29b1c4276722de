"""The four warehouse fact tables and their order-level aggregates."""

from pyspark.sql import DataFrame

from tradeloom.functions.dates import date_key
from tradeloom.functions.expressions import literal
from tradeloom.marketplace.snapshot import CURRENCY, Snapshot, get_lineage_columns
from tradeloom.operators.frames import aggregate, count_by_key
from tradeloom.operators.joins import join_dimension

LOW_RATING = "review_score <= 2"

_CURRENCY_CODE = f"{literal(CURRENCY)} AS currency_code"


def with_customer_unique_id(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `customer_unique_id` to each order. Orders without a matching customer record are dropped."""
    return join_dimension(
        orders,
        customers.selectExpr("customer_id", "customer_unique_id"),
        "customer_id",
        "order_id",
    )


def orders(snapshot: Snapshot) -> DataFrame:
    """Build the order fact table: one row per order with a known customer, with customer IDs and child row counts."""
    child_specs = (
        ("order_items", "item_count", "has_items"),
        ("payments", "payment_record_count", "has_payment"),
        ("reviews", "review_record_count", "has_review"),
    )
    counts = count_by_key(
        "order_id",
        **{count_col: snapshot[source] for source, count_col, _ in child_specs},
    )
    joined = with_customer_unique_id(snapshot["orders"], snapshot["customers"]).join(
        counts, "order_id", "left"
    )
    return joined.selectExpr(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "order_status",
        "order_purchase_timestamp AS purchase_timestamp",
        "order_approved_at AS approved_timestamp",
        "order_delivered_carrier_date AS delivered_carrier_timestamp",
        "order_delivered_customer_date AS delivered_timestamp",
        "order_estimated_delivery_date AS estimated_delivery_timestamp",
        f"{date_key('order_purchase_timestamp')} AS purchase_date_key",
        *(
            f"coalesce({count_col}, 0) AS {count_col}"
            for _, count_col, _ in child_specs
        ),
        *(
            f"if({count_col} > 0, 1, 0) AS {flag_col}"
            for _, count_col, flag_col in child_specs
        ),
        _CURRENCY_CODE,
        *get_lineage_columns(snapshot["orders"]),
    )


def items(source: DataFrame) -> DataFrame:
    """Build the order item fact table: one row per unit sold, with currency-suffixed amount columns."""
    return source.selectExpr(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price AS price_brl",
        "freight_value AS freight_value_brl",
        "shipping_limit_date",
        _CURRENCY_CODE,
        *get_lineage_columns(source),
    )


def build_fact_payments(source: DataFrame) -> DataFrame:
    """Build the payment fact table: one row per payment, with a currency-suffixed amount column."""
    return source.selectExpr(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value AS payment_value_brl",
        _CURRENCY_CODE,
        *get_lineage_columns(source),
    )


def build_fact_reviews(source: DataFrame) -> DataFrame:
    """Build the review fact table: one row per review and order.

    The key includes `order_id` because a source review ID can appear on multiple orders.
    """
    return source.withColumnRenamed("review_id", "source_review_id").selectExpr(
        "concat(source_review_id, ':', order_id) AS review_id",
        "source_review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
        *get_lineage_columns(source),
    )


def item_totals(item_fact: DataFrame, *group_cols: str, **extra_aggs: str) -> DataFrame:
    """Aggregate units, price, freight and any `extra_aggs` by order and optional `group_cols`."""
    return aggregate(
        item_fact,
        "order_id",
        *group_cols,
        units_sold="count(*)",
        merchandise_gmv_brl="sum(price_brl)",
        freight_value_brl="sum(freight_value_brl)",
        **extra_aggs,
    )


def payment_totals(payment_fact: DataFrame) -> DataFrame:
    """Return the payment count and total amount paid for each order."""
    return aggregate(
        payment_fact,
        "order_id",
        payment_records="count(*)",
        paid_value_brl="sum(payment_value_brl)",
    )


def review_totals(review_fact: DataFrame) -> DataFrame:
    """Return review counts and the score sum per order, so review-weighted averages can be computed downstream."""
    return aggregate(
        review_fact,
        "order_id",
        review_count="count(*)",
        review_score_sum="sum(review_score)",
        low_ratings=f"count_if({LOW_RATING})",
    )
