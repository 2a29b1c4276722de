"""The five analytics marts."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.dates import month_key, month_start
from tradeloom.functions.expressions import (
    literal,
    money,
    money_sum,
    ratio,
    integer_sum,
)
from tradeloom.marketplace import customers, facts
from tradeloom.marketplace.snapshot import CANCELED, CURRENCY, DELIVERED
from tradeloom.marketplace.warehouse import Warehouse
from tradeloom.operators.frames import aggregate, project
from tradeloom.operators.joins import HotKeys, join_dimension
from tradeloom.sources.tables import LazyTables, memoize

Marts = Mapping[str, DataFrame]

OVERVIEW = "mart_business_overview"
MONTHLY = "mart_monthly_performance"
RFM = "mart_customer_rfm"
SEGMENTS = "mart_customer_segments"
CATEGORY = "mart_category_performance"

KEYS = {
    OVERVIEW: (),
    MONTHLY: ("month_key",),
    RFM: ("customer_unique_id",),
    SEGMENTS: ("rfm_segment",),
    CATEGORY: ("category_id",),
}

FACTS = ("fact_orders", "fact_order_items", "fact_payments", "fact_reviews")
INPUTS = (*FACTS, "dim_product")

# Additive order measures. Unlike ratios and averages, they can be rolled up to any coarser grain.
_ORDER_AGGREGATES = {
    "total_placed_orders": "count(*)",
    "orders": f"count_if({DELIVERED})",
    "canceled_orders": f"count_if({CANCELED})",
    "merchandise_gmv_brl": money_sum("merchandise_gmv_brl", DELIVERED),
    "paid_value_brl": money_sum("paid_value_brl", DELIVERED),
    "freight_value_brl": money_sum("freight_value_brl", DELIVERED),
    "units_sold": integer_sum("units_sold", DELIVERED),
    "review_count": integer_sum("review_count", DELIVERED),
    "review_score_sum": integer_sum("review_score_sum", DELIVERED),
}
_AOV = ratio("merchandise_gmv_brl", "orders")


def build_order_level(warehouse: Warehouse) -> DataFrame:
    """Return one row per order with its item, payment and review totals.

    Joining the three facts directly would fan out each item once per payment and review. Each fact
    is therefore pre-aggregated to order grain, which also removes hot keys from the joins. Spark
    prunes the facts whose totals a query doesn't use.
    """
    joined = (
        warehouse["fact_orders"]
        .join(facts.item_totals(warehouse["fact_order_items"]), "order_id", "left")
        .join(facts.payment_totals(warehouse["fact_payments"]), "order_id", "left")
        .join(facts.review_totals(warehouse["fact_reviews"]), "order_id", "left")
    )
    return project(
        joined,
        "order_id",
        "customer_unique_id",
        "order_status",
        "purchase_timestamp",
        units_sold="coalesce(units_sold, 0)",
        merchandise_gmv_brl=money("merchandise_gmv_brl"),
        freight_value_brl=money("freight_value_brl"),
        paid_value_brl=money("paid_value_brl"),
        review_count="coalesce(review_count, 0)",
        review_score_sum="coalesce(review_score_sum, 0)",
    )


def mart_tables(
    warehouse: Warehouse, keep: Callable[[str, DataFrame], DataFrame] = lambda _, df: df
) -> Marts:
    """Return the marts, each built lazily on first access.

    Jobs that need several marts should pass `keep`, a callback that persists a named table and
    returns the persisted copy. It is called for each mart and for the intermediate `order_level`
    table that three of them share.
    """
    get_orders = memoize(
        lambda: keep("order_level", build_order_level(warehouse).drop("order_id"))
    )
    get_rfm = memoize(lambda: keep(RFM, customers.score_rfm(get_orders())))
    return LazyTables(
        {
            OVERVIEW: lambda: keep(OVERVIEW, business_overview(get_orders())),
            MONTHLY: lambda: keep(MONTHLY, monthly_performance(get_orders())),
            RFM: get_rfm,
            SEGMENTS: lambda: keep(SEGMENTS, customers.summarize_segments(get_rfm())),
            CATEGORY: lambda: keep(CATEGORY, category_performance(warehouse)),
        }
    )


def business_overview(orders: DataFrame) -> DataFrame:
    """Aggregate the output of `build_order_level` into a single row of all-time KPIs."""
    customer_totals = aggregate(
        orders,
        "customer_unique_id",
        **_ORDER_AGGREGATES,
        last_purchase=f"max(purchase_timestamp) FILTER (WHERE {DELIVERED})",
    )
    totals = aggregate(
        customer_totals,
        **{
            name: money_sum(name) if name.endswith("_brl") else integer_sum(name)
            for name in _ORDER_AGGREGATES
        },
        as_of_date="date_add(date(max(last_purchase)), 1)",
        purchasing_customers="count_if(orders >= 1)",
        repeat_customers="count_if(orders >= 2)",
    )
    return totals.selectExpr(
        "as_of_date",
        "total_placed_orders",
        "orders",
        "purchasing_customers",
        "repeat_customers",
        f"{ratio('repeat_customers', 'purchasing_customers')} AS repeat_purchase_rate",
        *_sales_columns(_AOV),
    )


def monthly_performance(orders: DataFrame) -> DataFrame:
    """Aggregate orders, sales, payments, freight, reviews and cancellations by purchase month."""
    monthly_totals = aggregate(
        orders,
        f"{month_start('purchase_timestamp')} AS month",
        **_ORDER_AGGREGATES,
        # With a filter on the distinct count, Spark shuffles the sums once per month instead of once per customer.
        purchasing_customers=f"count(DISTINCT customer_unique_id) FILTER (WHERE {DELIVERED})",
    )
    return monthly_totals.selectExpr(
        f"{month_key('month')} AS month_key",
        "total_placed_orders",
        "orders",
        "purchasing_customers",
        *_sales_columns(f"coalesce({_AOV}, 0D)"),
    )


def category_id(name_col: str) -> str:
    """Return a SQL expression for the category key: the category name, or a placeholder if it is null."""
    return f"coalesce({name_col}, '__missing__')"


def category_performance(warehouse: Warehouse) -> DataFrame:
    """Aggregate sales, freight and review metrics of delivered orders by category.

    Reviews apply to orders, not items. Each counts once for every category in its order, so review
    metrics and order counts are not additive across categories.
    """
    products = project(
        warehouse["dim_product"], "*", category_id=category_id("category_pt")
    )
    categories = project(
        products, "product_id", "category_id", is_named="category_pt IS NOT NULL"
    )
    reviews = facts.review_totals(warehouse["fact_reviews"])
    delivered = warehouse["fact_orders"].where(DELIVERED).select("order_id").distinct()
    items = warehouse["fact_order_items"]
    hot_keys = HotKeys(items, "product_id", "order_id")
    # Join orders last so the basket aggregation can reuse that shuffle.
    for key, dimension in {
        "product_id": categories,
        "order_id": delivered.join(reviews, "order_id", "left"),
    }.items():
        items = join_dimension(
            items, dimension, key, "order_id, order_item_id", keys_from=hot_keys
        )
    baskets = facts.item_totals(
        items,
        "category_id",
        *reviews.drop("order_id").columns,
        any_named="max(is_named)",
        all_named="min(is_named)",
    )
    sales = aggregate(
        baskets,
        "category_id",
        orders="count(*)",
        units_sold="sum(units_sold)",
        merchandise_gmv_brl=money_sum("merchandise_gmv_brl"),
        average_item_price_brl=ratio("sum(merchandise_gmv_brl)", "sum(units_sold)"),
        freight_value_brl=money_sum("freight_value_brl"),
        freight_ratio=f"coalesce({ratio('sum(freight_value_brl)', 'sum(merchandise_gmv_brl)')}, 0D)",
        average_review_score=ratio("sum(review_score_sum)", "sum(review_count)"),
        low_rating_rate=ratio("sum(low_ratings)", "sum(review_count)"),
        any_named="max(any_named)",
        all_named="min(all_named)",
    )
    # The placeholder key of uncategorized sold products can collide with a real category of the same name.
    names = project(
        products, "category_pt", "category_en", _status="category_translation_status"
    ).distinct()
    return sales.join(
        names, F.expr("any_named AND category_pt = category_id"), "left"
    ).selectExpr(
        "category_id",
        "category_pt",
        "category_en",
        "greatest(coalesce(category_en, category_pt), if(all_named, NULL, 'Uncategorized')) AS category_display_name",
        "greatest(_status, if(all_named, NULL, 'missing')) AS category_translation_status",
        *sales.drop("category_id", "any_named", "all_named").columns,
    )


def _sales_columns(aov_expr: str) -> list[str]:
    """Return the trailing column expressions shared by the overview and monthly marts."""
    return [
        "merchandise_gmv_brl",
        "paid_value_brl",
        "units_sold",
        "freight_value_brl",
        f"{aov_expr} AS aov_brl",
        f"{ratio('review_score_sum', 'review_count')} AS average_review_score",
        "canceled_orders",
        f"{ratio('canceled_orders', 'total_placed_orders')} AS cancel_rate",
        f"{literal(CURRENCY)} AS currency_code",
    ]
