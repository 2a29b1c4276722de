"""Metric definitions published alongside the data marts."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tradeloom.functions.expressions import literal
from tradeloom.marketplace.snapshot import CURRENCY, ORDER_SCOPE
from tradeloom.operators.frames import constant_table, project

TABLE = "analytics_metric_definitions"
KEY = ("metric_name",)


class Metric(NamedTuple):
    metric_name: str
    definition: str
    formula: str
    grain: str
    order_scope: str = ORDER_SCOPE


METRICS = (
    Metric(
        "orders", "How many orders reached the buyer.", "rows of fact_orders", "order"
    ),
    Metric(
        "purchasing_customers",
        "How many persons bought, whatever records they used.",
        "distinct customer_unique_id",
        "person",
    ),
    Metric(
        "repeat_customers",
        "How many persons came back for another order.",
        "persons with orders >= 2",
        "person",
    ),
    Metric(
        "repeat_purchase_rate",
        "The share of buyers who came back.",
        "repeat_customers / purchasing_customers",
        "person",
    ),
    Metric(
        "merchandise_gmv_brl",
        "What the goods cost, without freight.",
        "sum(price_brl)",
        "item",
    ),
    Metric(
        "paid_value_brl",
        "What buyers paid, with freight and any interest.",
        "sum(payment_value_brl)",
        "payment",
    ),
    Metric(
        "units_sold",
        "How many units were sold; every item row is one.",
        "rows of fact_order_items",
        "item",
    ),
    Metric(
        "aov_brl",
        "The goods in a typical order, empty orders included.",
        "merchandise_gmv_brl / orders",
        "order",
    ),
    Metric(
        "average_review_score",
        "The mean score, weighing each review alike.",
        "sum(review_score) / reviews",
        "review",
    ),
    Metric(
        "cancel_rate",
        "The share of placed orders that were canceled.",
        "canceled_orders / total_placed_orders",
        "order",
        "all",
    ),
    Metric(
        "customer_recency_days",
        "How long ago a person last bought.",
        "as_of_date - last_purchase_date",
        "person",
    ),
    Metric(
        "customer_frequency",
        "How often a person has bought.",
        "a person's rows of fact_orders",
        "person",
    ),
    Metric(
        "customer_monetary_value_brl",
        "What a person has spent on goods.",
        "a person's sum(price_brl)",
        "person",
    ),
    Metric(
        "rfm_score",
        "A person's three scores as the digits of one number.",
        "100 * r_score + 10 * f_score + m_score",
        "person",
    ),
    Metric(
        "freight_ratio",
        "How much freight comes on top of the goods.",
        "freight_value_brl / merchandise_gmv_brl",
        "category",
    ),
    Metric(
        "low_rating_rate",
        "The share of reviews that give one or two stars.",
        "reviews scoring <= 2 / reviews",
        "category",
    ),
)


def metric_definitions(spark: SparkSession) -> DataFrame:
    """Build the metric definitions table, with one row per metric."""
    metrics = constant_table(
        spark, dict.fromkeys(Metric._fields, "string"), METRICS
    ).coalesce(1)
    return project(
        metrics,
        "*",
        currency_code=f"if(endswith(metric_name, '_brl'), {literal(CURRENCY)}, NULL)",
    )
