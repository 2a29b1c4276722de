"""Order fulfilment analysis: status funnel, payment reconciliation and delivery performance."""

from pyspark.sql import DataFrame

from tradeloom.functions.dates import days_between, month_key, month_start
from tradeloom.functions.expressions import (
    all_of,
    case_when,
    money,
    money_sum,
    is_in,
    ratio,
    integer_sum,
)
from tradeloom.functions.geometry import is_finite
from tradeloom.marketplace import facts
from tradeloom.marketplace.geography import shipping_distances
from tradeloom.marketplace.snapshot import DELIVERED, Snapshot
from tradeloom.operators.frames import aggregate, constant_table, project, to_rows
from tradeloom.operators.joins import HotKeys, join_dimension
from tradeloom.operators.regression import fit_least_squares, fit_logistic
from tradeloom.sources.workspace import checkpoint_frame

# Source order statuses grouped by realization status.
STATUS_GROUPS = {
    "realized": ("delivered",),
    "canceled": ("canceled",),
    "unfulfilled": ("unavailable",),
    "in_flight": ("shipped", "invoiced", "processing", "approved", "created"),
}

DISTANCE_BANDS = {
    "0-100": "distance_km < 100",
    "100-500": "distance_km < 500",
    "500-1500": "distance_km < 1500",
    "1500+": "distance_km >= 1500",
}


def status_funnel(orders: DataFrame, item_fact: DataFrame) -> DataFrame:
    """Aggregate placed orders and their GMV by purchase month and realization status."""
    stage = case_when(
        {
            name: is_in("order_status", statuses)
            for name, statuses in STATUS_GROUPS.items()
        },
        "unknown",
    )
    stage_totals = aggregate(
        orders.join(facts.item_totals(item_fact), "order_id", "left"),
        f"{month_start('order_purchase_timestamp')} AS month",
        f"{stage} AS realization_status",
        orders="count(*)",
        placed_gmv_brl=money_sum("merchandise_gmv_brl"),
    )
    return project(
        stage_totals,
        f"{month_key('month')} AS month_key",
        "* EXCEPT (month)",
        order_share="orders / sum(orders) OVER (PARTITION BY month)",
    )


def month_coverage(orders: DataFrame) -> DataFrame:
    """Count days with orders for every month in the date range, to expose sparse months that could distort trends."""
    daily_counts = aggregate(
        orders,
        "date(order_purchase_timestamp) AS day",
        placed="count(*)",
        delivered=f"count_if({DELIVERED})",
    )
    daily_counts = checkpoint_frame(daily_counts)
    bounds = aggregate(daily_counts, first_day="min(day)", last_day="max(day)")
    months = project(
        bounds,
        "*",
        month=f"explode(sequence({month_start('first_day')}, last_day, INTERVAL 1 MONTH))",
    )
    return aggregate(
        months.join(
            project(daily_counts, "*", month=month_start("day")), "month", "left"
        ),
        f"{month_key('month')} AS month_key",
        "day(last_day(month)) AS calendar_days",
        "month < first_day OR last_day(month) > last_day AS is_cut_off",
        days_with_orders="count(day)",
        placed_orders=integer_sum("placed"),
        delivered_orders=integer_sum("delivered"),
    )


def payment_gaps(
    orders: DataFrame, item_fact: DataFrame, payment_fact: DataFrame
) -> DataFrame:
    """Return delivered orders whose payment total differs from item price plus freight."""
    delivered = orders.where(DELIVERED).select("order_id")
    totals = project(
        delivered.join(facts.item_totals(item_fact), "order_id", "left").join(
            facts.payment_totals(payment_fact), "order_id", "left"
        ),
        "order_id",
        **{
            column: money(column)
            for column in ("merchandise_gmv_brl", "freight_value_brl", "paid_value_brl")
        },
        payment_records="coalesce(payment_records, 0)",
    )
    gaps = project(
        totals,
        "*",
        gap_brl=money("paid_value_brl - merchandise_gmv_brl - freight_value_brl"),
    )
    return gaps.where("gap_brl <> 0")


def delivery_times(orders: DataFrame) -> DataFrame:
    """Compute `delivery_days` and `is_late` for delivered orders that have a delivery timestamp."""
    delivery_col = "order_delivered_customer_date"
    return project(
        orders.where(f"{DELIVERED} AND {delivery_col} IS NOT NULL"),
        "order_id",
        "customer_id",
        delivery_days=days_between("order_purchase_timestamp", delivery_col),
        is_late=f"{days_between('order_estimated_delivery_date', delivery_col)} > 0",
    )


def delivery_experience(snapshot: Snapshot) -> DataFrame:
    """Aggregate delivery time and review scores by distance band and lateness.

    An order's distance is the maximum shipping distance of its items.
    """
    deliveries = delivery_times(snapshot["orders"])
    distances = aggregate(
        shipping_distances(snapshot, deliveries),
        "order_id",
        distance_km="max(distance_km)",
    )
    orders = (
        join_dimension(
            deliveries,
            snapshot["customers"].select("customer_id"),
            "customer_id",
            "order_id",
        )
        .join(distances, "order_id", "left")
        .join(facts.review_totals(snapshot["reviews"]), "order_id", "left")
    )
    return aggregate(
        orders,
        f"{case_when(DISTANCE_BANDS, 'unknown')} AS distance_band",
        "is_late",
        orders="count(*)",
        average_delivery_days="avg(delivery_days)",
        reviews=integer_sum("review_count"),
        average_review_score=ratio("sum(review_score_sum)", "sum(review_count)"),
        low_rating_rate=ratio("sum(low_ratings)", "sum(review_count)"),
    )


def low_rating_model(snapshot: Snapshot, reg_param: float = 0.0005) -> DataFrame:
    """Fit a logistic regression of low review scores on lateness, delivery time, basket size and freight share."""
    orders = (
        delivery_times(snapshot["orders"])
        .join(facts.item_totals(facts.items(snapshot["order_items"])), "order_id")
        .join(facts.review_totals(snapshot["reviews"]), "order_id")
        .where("merchandise_gmv_brl + freight_value_brl > 0")
    )
    features = {
        "is_late": "double(is_late)",
        "delivery_weeks": "delivery_days / 7D",
        "item_count": "double(units_sold)",
        "freight_share": ratio(
            "freight_value_brl", "merchandise_gmv_brl + freight_value_brl"
        ),
    }
    # Reviews of the same order have identical features, so collapse them into at most two weighted examples.
    label_weights = [("1D", "low_ratings"), ("0D", "review_count - low_ratings")]
    examples = to_rows(
        project(orders, "low_ratings", "review_count", **features),
        ("label", "weight"),
        label_weights,
        *features,
    )
    model = fit_logistic(
        examples.where("weight > 0"), list(features), "label", "weight", reg_param
    )
    return constant_table(
        orders.sparkSession,
        {
            "term": "string",
            "coefficient": "double",
            "examples": "bigint",
            "low_ratings": "bigint",
        },
        [
            (term, coefficient, model.examples, model.positives)
            for term, coefficient in model.coefficients.items()
        ],
    )


def freight_model(snapshot: Snapshot) -> DataFrame:
    """Fit a linear regression of item freight on weight, volume, price and shipping distance."""
    product_sizes = project(
        snapshot["products"],
        "product_id",
        weight_kg="product_weight_g / 1000",
        volume_l="product_length_cm * product_height_cm * product_width_cm / 1000",
    ).where(all_of(map(is_finite, ("weight_kg", "volume_l"))))
    delivered_items = shipping_distances(snapshot, snapshot["orders"].where(DELIVERED))
    hot_keys = HotKeys(snapshot["order_items"], "product_id")
    items = join_dimension(
        delivered_items,
        product_sizes,
        "product_id",
        "order_id, order_item_id",
        keys_from=hot_keys,
    )
    examples = project(items, "*", distance_1000km="distance_km / 1000")
    model = fit_least_squares(
        examples, ["weight_kg", "volume_l", "price", "distance_1000km"], "freight_value"
    )
    return constant_table(
        items.sparkSession,
        {
            "term": "string",
            "coefficient": "double",
            "examples": "bigint",
            "r_squared": "double",
        },
        [
            (term, coefficient, model.examples, model.r_squared)
            for term, coefficient in model.coefficients.items()
        ],
    )
