"""Product and category performance, rankings and recommended actions.

Orders are aggregated by product before joining to the catalog, so best sellers don't cause
join skew.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from tradeloom.functions.expressions import literal, money_sum, ratio, integer_sum
from tradeloom.operators.frames import (
    aggregate,
    attach_row,
    first_per_key,
    project,
    to_rows,
    union_all,
)
from tradeloom.operators.measures import ALL
from tradeloom.operators.ranking import rank_within_groups, filter_top_ranks
from tradeloom.shop.metrics import (
    ASSORTMENT_METRICS,
    HIGH_OPPORTUNITY_THRESHOLD,
    SALES_METRICS,
    pick,
)
from tradeloom.shop.scoring import SCORE_COLUMNS, with_scores
from tradeloom.shop.tables import COMPLETED
from tradeloom.sources.workspace import checkpoint_frame

_MARGIN = ratio("sum(gross_profit)", "sum(net_sales)")


def with_sales(products: DataFrame, orders: DataFrame, how: str = "inner") -> DataFrame:
    """Join each product to its completed order totals. An inner join drops unsold products."""
    metrics = pick(
        SALES_METRICS,
        "net_sales",
        "cost",
        "gross_profit",
        "gross_margin",
        units="units_sold",
    )
    return products.join(
        aggregate(orders.where(COMPLETED), "product_id", **metrics), "product_id", how
    )


def compute_category_performance(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales, profit, margin and units by category."""
    return aggregate(
        with_sales(products, orders),
        "category",
        net_sales=money_sum("net_sales"),
        gross_profit=money_sum("gross_profit"),
        gross_margin=_MARGIN,
        units="sum(units)",
    )


def compute_product_performance(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute sales, cost, profit, margin and scores for each sold product."""
    return with_sales(with_scores(products), orders).selectExpr(
        "product_id",
        "product_name",
        "category",
        "price",
        *SCORE_COLUMNS,
        "net_sales",
        "units",
        "cost",
        "gross_profit",
        "gross_margin",
    )


def rank_within_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each sold product's dense sales rank and cumulative sales share within its category."""
    product_sales = with_sales(products, orders).selectExpr(
        "product_id", "category", "product_name", "net_sales", "units"
    )
    return project(
        rank_within_groups(product_sales, ["category"], "net_sales", "product_id"),
        *product_sales.columns,
        sales_rank="dense_rank",
        cumulative_share=ratio("running_total", "group_total"),
    )


def find_high_volume_low_margin(
    orders: DataFrame, products: DataFrame, margin_threshold: Decimal = Decimal("0.30")
) -> DataFrame:
    """Return products with at least average unit sales and a margin below `margin_threshold`."""
    product_sales = with_sales(products, orders)
    totals = aggregate(
        product_sales,
        all_units="sum(units)",
        all_products="CAST(count(*) AS decimal(19,0))",
    )
    # Cross-multiply both comparisons to avoid rounding errors at the thresholds.
    is_high_volume = "units * all_products >= all_units"
    is_low_margin = f"(gross_profit - {literal(margin_threshold)} * net_sales) * int(signum(net_sales)) < 0"
    flagged = attach_row(product_sales, totals).where(
        f"{is_high_volume} AND {is_low_margin}"
    )
    return project(
        flagged,
        "product_id",
        "product_name",
        "category",
        "units",
        margin="gross_margin",
    )


def summarize_by_price_band(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate product counts, scores and sales by category and price band, including unsold products."""
    return aggregate(
        with_sales(with_scores(products), orders, "left"),
        "category",
        "price_band",
        **ASSORTMENT_METRICS,
        units_sold=integer_sum("units"),
        net_sales=money_sum("net_sales"),
    )


def rank_best_sellers(
    orders: DataFrame, products: DataFrame, top_n: int = 10, per_category: bool = True
) -> DataFrame:
    """Return the top product names by net sales, overall and optionally per category. Ties share a rank."""
    product_sales = with_sales(products, orders)
    sum_exprs = {name: money_sum(name) for name in ("net_sales", "gross_profit")}
    scopes = [(literal(ALL),), ("category",)] if per_category else [(literal(ALL),)]
    scoped_sales = to_rows(
        product_sales, ["selection"], scopes, "product_name", *sum_exprs
    )
    sales_by_name = aggregate(scoped_sales, "selection", "product_name", **sum_exprs)
    return filter_top_ranks(
        checkpoint_frame(sales_by_name), ["selection"], "net_sales", top_n
    ).selectExpr(
        "selection", "product_name", "rank AS sales_rank", "net_sales", "gross_profit"
    )


def rank_opportunities(scored_products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top product names by average opportunity score. Ties share a rank."""
    metrics = pick(ASSORTMENT_METRICS, "average_opportunity_score", "average_hot_score")
    scores_by_name = checkpoint_frame(
        aggregate(scored_products, "product_name", **metrics)
    )
    return filter_top_ranks(
        scores_by_name, [], "average_opportunity_score", top_n
    ).selectExpr("product_name", "rank AS opportunity_rank", *metrics)


def recommend_product_actions(
    orders: DataFrame, scored_products: DataFrame, by: Sequence[str] = ("category",)
) -> DataFrame:
    """Select the top candidate for each action (highlight, invest, watch, optimize) in each `by` group."""
    metrics = {
        **pick(
            ASSORTMENT_METRICS,
            hot="average_hot_score",
            opportunity="average_opportunity_score",
        ),
        "net_sales": money_sum("net_sales"),
        "margin": _MARGIN,
    }
    product_stats = checkpoint_frame(
        aggregate(
            with_sales(scored_products, orders, "left"), *by, "product_name", **metrics
        )
    )
    top_sellers = filter_top_ranks(
        product_stats.where("net_sales > 0"), by, "net_sales", 10, dense=False
    )
    # Map each action to (candidates, primary sort key, secondary sort key). Both keys sort ascending.
    action_rules = {
        "highlight": (product_stats, "-opportunity", "-hot"),
        "invest": (
            product_stats.where(f"opportunity >= {HIGH_OPPORTUNITY_THRESHOLD}"),
            "-opportunity",
            "-double(net_sales)",
        ),
        "watch": (
            product_stats.where(f"opportunity < {HIGH_OPPORTUNITY_THRESHOLD}"),
            "-hot",
            "-opportunity",
        ),
        "optimize": (top_sellers, "margin", "-double(net_sales)"),
    }
    candidates = union_all(
        project(
            df,
            *product_stats.columns,
            action=literal(action),
            _first_by=primary_sort,
            _then_by=secondary_sort,
        )
        for action, (df, primary_sort, secondary_sort) in action_rules.items()
    )
    recommendations = first_per_key(
        candidates, [*by, "action"], ["_first_by", "_then_by", "product_name"]
    )
    return recommendations.drop("_first_by", "_then_by")
