"""Product opportunity scores from 0 to 100, based on delivered orders.

Scores describe historical data, not current market conditions. Products without delivered sales
have a null score, because a lack of observed sales does not imply a lack of demand.
"""

from pyspark.sql import DataFrame

from tradeloom.functions.expressions import (
    money,
    money_sum,
    ratio,
    min_max_scale,
    integer_sum,
)
from tradeloom.marketplace import facts
from tradeloom.marketplace.assortment import product_categories
from tradeloom.marketplace.snapshot import DELIVERED, Snapshot
from tradeloom.operators.frames import aggregate, attach_row, project
from tradeloom.operators.joins import HotKeys, join_dimension, materialize_if_large
from tradeloom.operators.ranking import rank_within_groups
from tradeloom.sources.workspace import checkpoint_frame

# Bayesian smoothing: the number of pseudo-reviews that shrink a product's mean score towards the global mean.
PRIOR_REVIEWS = 5
_SMOOTHED_REVIEW_SCORE = (
    f"(review_score_sum + {PRIOR_REVIEWS} * usual_score) / (reviews + {PRIOR_REVIEWS})"
)

# Each signal's weight (maximum points) and SQL expression, which is clamped to [0, 1] when scoring.
SIGNALS = {
    "sells much": (
        20,
        min_max_scale(
            "log1p(greatest(sales, 0))", "0", "log1p(greatest(top_sales, 0))"
        ),
    ),
    "sells to many": (15, min_max_scale("log1p(buyers)", "0", "log1p(top_buyers)")),
    "pleases its buyers": (20, min_max_scale(_SMOOTHED_REVIEW_SCORE, "1", "5")),
    "has few sellers": (10, "1 / sellers"),
    "ships cheaply": (10, "1 - coalesce(freight_ratio, 1)"),
    "leads its category": (10, "1 - (dense_rank - 1) / group_ranks"),
    "outgrows its category": (15, "0.5 + (growth - category_growth) / 2"),
}

# Ranges from -1 (sales stopped) to 1 (sales began). Unlike a standard growth rate, it is defined for new products.
_GROWTH = f"coalesce({ratio('sum(recent_units - earlier_units)', 'sum(recent_units + earlier_units)')}, 0D)"

_ORDER_COLUMNS = ("order_id", "customer_unique_id", "review_count", "review_score_sum")


def historical_opportunity(snapshot: Snapshot, period_days: int = 180) -> DataFrame:
    """Compute each product's score and supporting metrics. Growth compares the last two periods of `period_days`."""
    catalog = product_categories(snapshot["products"])
    metrics = checkpoint_frame(
        _product_history(_order_lines(snapshot, period_days)).join(
            catalog, "product_id"
        )
    )
    score_expr = " + ".join(
        f"{weight} * greatest(0, least(1, {signal}))"
        for weight, signal in SIGNALS.values()
    )
    scored = project(
        _with_peer_benchmarks(metrics),
        "* EXCEPT (category_id)",
        opportunity_score=score_expr,
    )
    return catalog.join(scored, "product_id", "left").selectExpr(
        "product_id",
        "category_id",
        "sales IS NOT NULL AS sales_observed",
        f"{money('sales')} AS merchandise_gmv_brl",
        *(
            f"coalesce({count_col}, 0) AS {count_col}"
            for count_col in ("orders", "buyers", "sellers", "reviews")
        ),
        f"{ratio('review_score_sum', 'reviews')} AS average_review_score",
        f"{ratio('reviewed_orders', 'orders')} AS review_coverage",
        "freight_ratio",
        "dense_rank AS category_rank",
        "growth",
        "category_growth",
        "opportunity_score",
    )


def _order_lines(snapshot: Snapshot, period_days: int) -> DataFrame:
    """Return one row per delivered order, product and seller, with the order's customer and review totals."""
    delivered = snapshot["orders"].where(DELIVERED)
    last_day = aggregate(delivered, last_day="date(max(order_purchase_timestamp))")
    enriched_orders = facts.with_customer_unique_id(
        delivered, snapshot["customers"]
    ).join(facts.review_totals(snapshot["reviews"]), "order_id", "left")
    periods_ago = (
        f"datediff(last_day, date(order_purchase_timestamp)) DIV {period_days}"
    )
    orders = project(
        attach_row(enriched_orders, last_day), *_ORDER_COLUMNS, periods_ago=periods_ago
    )
    return aggregate(
        join_dimension(snapshot["order_items"], orders, "order_id", "order_item_id"),
        "product_id",
        "seller_id",
        *_ORDER_COLUMNS,
        sales="sum(price)",
        freight="sum(freight_value)",
        recent_units="count_if(periods_ago = 0)",
        earlier_units="count_if(periods_ago = 1)",
    )


def _product_history(order_lines: DataFrame) -> DataFrame:
    """Aggregate order lines to one row per sold product. A review counts once for every product in its order."""
    order_lines = checkpoint_frame(order_lines)
    sales_metrics = aggregate(
        order_lines,
        "product_id",
        sellers="count(DISTINCT seller_id)",
        sales=money_sum("sales"),
        freight_ratio=ratio("sum(freight)", "sum(sales)"),
        recent_units="sum(recent_units)",
        earlier_units="sum(earlier_units)",
        growth=_GROWTH,
    )
    order_metrics = aggregate(
        order_lines.select("product_id", *_ORDER_COLUMNS).distinct(),
        "product_id",
        orders="count(*)",
        buyers="count(DISTINCT customer_unique_id)",
        reviewed_orders="count(review_count)",
        reviews=integer_sum("review_count"),
        review_score_sum=integer_sum("review_score_sum"),
    )
    return sales_metrics.join(order_metrics, "product_id")


def _with_peer_benchmarks(metrics: DataFrame) -> DataFrame:
    """Add each product's sales rank within its category, the category's growth and the global benchmarks."""
    trends = materialize_if_large(
        aggregate(metrics, "category_id", category_growth=_GROWTH)
    )
    global_benchmarks = aggregate(
        metrics,
        top_sales="max(sales)",
        top_buyers="max(buyers)",
        usual_score=f"coalesce({ratio('sum(review_score_sum)', 'sum(reviews)')}, 3D)",
    )
    ranked = rank_within_groups(metrics, ["category_id"], "sales", "product_id")
    with_trends = join_dimension(
        ranked,
        trends,
        "category_id",
        "product_id",
        keys_from=HotKeys(metrics, "category_id"),
    )
    return attach_row(with_trends, global_benchmarks)
