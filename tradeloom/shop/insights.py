"""Headline KPIs, highlights and recommendations for shop reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.dates import month_key, month_start
from tradeloom.functions.expressions import (
    case_of,
    arg_max,
    literal,
    arg_min,
    money_sum,
    ratio,
)
from tradeloom.functions.text import format_millions
from tradeloom.operators.frames import (
    aggregate,
    attach_row,
    summarize_findings,
    project,
    to_rows,
    union_all,
)
from tradeloom.operators.measures import Model, Selection
from tradeloom.shop import advertising, customers, products
from tradeloom.shop.metrics import (
    ADVERTISING_METRICS,
    ASSORTMENT_METRICS,
    SALES_METRICS,
    pick,
)
from tradeloom.shop.scoring import SCORE_COLUMNS, with_scores
from tradeloom.shop.tables import COMPLETED, CURRENCY, Shop
from tradeloom.sources.workspace import checkpoint_frame


def build_report_facts(shop: Shop) -> DataFrame:
    """Summarize sales concentration, the top category, the best and worst campaigns, and the top opportunity."""
    product_sales = checkpoint_frame(
        products.with_sales(shop["products"], shop["orders"]).select(
            "category", "net_sales"
        )
    )
    category_sales = aggregate(product_sales, "category", net_sales="sum(net_sales)")
    campaign_exprs = {
        "best_campaign": arg_max("roas", "campaign_id"),
        "worst_campaign": arg_min("roas", "campaign_id"),
    }
    return union_all(
        [
            _compute_top_product_shares(
                product_sales, {"top_six_share": 6, "top_twenty_share": 20}
            ),
            summarize_findings(
                category_sales,
                "fact",
                picks={"best_category": arg_max("net_sales", "category")},
            ),
            summarize_findings(
                advertising.compute_campaign_funnel(shop["ads"]),
                "fact",
                picks=campaign_exprs,
            ),
            summarize_findings(
                with_scores(shop["products"]),
                "fact",
                picks={"top_opportunity": arg_max("opportunity_score", "product_id")},
                figures=pick(ASSORTMENT_METRICS, "high_opportunity_products"),
            ),
        ]
    )


def build_executive_cards(shop: Shop) -> DataFrame:
    """Build overview cards: amounts with display text, the best month, and categories to invest in and watch."""
    monthly_orders = _aggregate_by_month_and_product(shop["orders"])
    sales_totals = aggregate(
        monthly_orders, **pick(SALES_METRICS, "gmv", "net_sales", "gross_profit")
    )
    ad_totals = aggregate(
        shop["ads"], **pick(ADVERTISING_METRICS, "attributed_revenue", ad_spend="spend")
    )
    cards = [
        _build_amount_cards(project(sales_totals, "*", sales_gap="gmv - net_sales")),
        _build_amount_cards(ad_totals),
        _select_overview_highlights(monthly_orders, shop["products"], "card"),
    ]
    return union_all(cards, fill_missing=True)


def select_highlights(model: Model, selection: Selection) -> DataFrame:
    """Return top-ten rankings and month, category, product and channel highlights for a selection.

    Each row has `pick`, `subject`, `pick_rank` and the `value` it was ranked by. Highlights with no
    candidate are omitted. The selection filters orders, products and ads the same way it filters
    their measures. Scores remain relative to the full catalog.
    """
    monthly_orders = _aggregate_by_month_and_product(
        model.rows_behind("net_sales", selection).where(COMPLETED)
    )
    catalog = model.rows_behind("product_count", selection)
    scored_products = checkpoint_frame(
        catalog.select("product_id", "product_name", "category", *SCORE_COLUMNS)
    )
    rankings = [
        products.rank_best_sellers(
            monthly_orders, scored_products, per_category=False
        ).selectExpr("'top_sales'", "product_name", "sales_rank", "double(net_sales)"),
        products.rank_opportunities(scored_products).selectExpr(
            "'top_opportunity'",
            "product_name",
            "opportunity_rank",
            "average_opportunity_score",
        ),
    ]
    highlights = [
        _select_overview_highlights(monthly_orders, scored_products, "action").where(
            "subject IS NOT NULL"
        ),
        _select_product_highlights(monthly_orders, scored_products),
        _select_channel_highlights(model.rows_behind("roas", selection)).withColumn(
            "action", F.expr("action || '_channel'")
        ),
    ]
    ranked_dfs = [
        *rankings,
        *(df.selectExpr("action", "subject", "1L", "value") for df in highlights),
    ]
    return union_all(
        df.toDF("pick", "subject", "pick_rank", "value") for df in ranked_dfs
    )


def build_recommendations(shop: Shop) -> DataFrame:
    """Recommend product, channel and segment actions from unfiltered data, each with its supporting metric."""
    product_actions = _select_product_highlights(
        shop["orders"], with_scores(shop["products"])
    ).selectExpr("'product' AS topic", "*")
    channel_actions = _select_channel_highlights(shop["ads"]).selectExpr(
        "'channel' AS topic", "*"
    )
    users = customers.join_rfm_scores(
        shop["users"], customers.compute_rfm_scores(shop["orders"])
    ).where("rfm_segment IS NOT NULL")
    segment_actions = aggregate(
        users,
        "rfm_segment AS subject",
        topic="'segment'",
        action=customers.segment_action_expr("rfm_segment"),
        figure="'registered_users'",
        value="double(count(*))",
    )
    return union_all([product_actions, channel_actions, segment_actions])


def _aggregate_by_month_and_product(orders: DataFrame) -> DataFrame:
    """Pre-aggregate orders by month, product and status. The result can replace raw orders when summing amounts."""
    sum_exprs = {
        name: money_sum(name) for name in ("gross_amount", "net_sales", "cost")
    }
    month_expr = f"{month_start('order_date')} AS order_date"
    return checkpoint_frame(
        aggregate(
            orders,
            month_expr,
            "product_id",
            "status",
            **sum_exprs,
            quantity="sum(quantity)",
        )
    )


def _select_overview_highlights(
    orders: DataFrame, catalog: DataFrame, label_col: str
) -> DataFrame:
    """Select the best month by net sales and the categories to invest in and watch."""
    monthly_sales = aggregate(
        orders.where(COMPLETED),
        f"{month_start('order_date')} AS month",
        **pick(SALES_METRICS, "net_sales"),
    )
    category_sales = products.compute_category_performance(orders, catalog).where(
        "net_sales > 0"
    )
    category_exprs = {
        "invest_category": arg_max("net_sales", "category"),
        "watch_category": arg_min("gross_margin", "category"),
    }
    best_month = summarize_findings(
        monthly_sales,
        label_col,
        picks={"best_month": arg_max("net_sales", month_key("month"))},
    )
    return best_month.unionByName(
        summarize_findings(category_sales, label_col, picks=category_exprs)
    )


def _select_product_highlights(
    orders: DataFrame, scored_products: DataFrame
) -> DataFrame:
    metric_by_action = {
        "highlight": "opportunity",
        "invest": "opportunity",
        "watch": "hot",
        "optimize": "margin",
    }
    return project(
        products.recommend_product_actions(orders, scored_products, by=()),
        "action",
        subject="product_name",
        figure=case_of(
            "action",
            {action: literal(metric) for action, metric in metric_by_action.items()},
        ),
        value=case_of("action", metric_by_action),
    )


def _select_channel_highlights(ads: DataFrame) -> DataFrame:
    action_flags = [
        (literal(action), f"is_{action}") for action in ("increase", "watch", "reduce")
    ]
    channel_actions = to_rows(
        advertising.recommend_budget_actions(ads),
        ("action", "applies"),
        action_flags,
        "channel",
        "roas",
    )
    return project(
        channel_actions.where("applies"),
        "action",
        subject="channel",
        figure="'roas'",
        value="roas",
    )


def _compute_top_product_shares(
    product_sales: DataFrame, top_n_by_name: Mapping[str, int]
) -> DataFrame:
    """Compute the top N products' share of total sales for each entry in `top_n_by_name`."""
    top_products = product_sales.orderBy(F.desc("net_sales")).limit(
        max(top_n_by_name.values())
    )
    ranked = project(
        top_products, "*", place="row_number() OVER (ORDER BY net_sales DESC)"
    )
    share_exprs = {
        name: ratio(money_sum("net_sales", f"place <= {top_n}"), "max(total)")
        for name, top_n in top_n_by_name.items()
    }
    return summarize_findings(
        attach_row(ranked, aggregate(product_sales, total="sum(net_sales)")),
        "fact",
        figures=share_exprs,
    )


def _build_amount_cards(totals: DataFrame) -> DataFrame:
    """Unpivot a single-row DataFrame into one card per column."""
    rows = [
        (
            literal(name),
            "string(NULL)",
            f"double({name})",
            format_millions(name, CURRENCY),
        )
        for name in totals.columns
    ]
    return to_rows(totals, ("card", "subject", "value", "display"), rows)
