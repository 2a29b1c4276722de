"""Sales KPIs by period, acquisition channel and promotion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.dates import month_key, month_start
from tradeloom.functions.expressions import (
    MONEY_TOTAL,
    literal,
    money,
    money_sum,
    ratio,
)
from tradeloom.operators.frames import aggregate, attach_row, constant_table, project
from tradeloom.shop.calendar import FISCAL_YEAR, FiscalYear, build_fiscal_calendar
from tradeloom.shop.metrics import ADVERTISING_METRICS, SALES_METRICS, pick
from tradeloom.shop.tables import COMPLETED

NO_PROMOTION = "none"


def compute_overall_kpis(orders: DataFrame, ads: DataFrame) -> DataFrame:
    """Return a single row of sales, repeat purchase and advertising KPIs across all dates."""
    sales_kpis = aggregate(
        orders,
        **pick(SALES_METRICS, "gmv", "net_sales", orders="completed_orders"),
        **pick(SALES_METRICS, "gross_profit", "gross_margin", "aov"),
    )
    buyer_kpis = project(
        compute_repeat_rate(orders), "purchasing_users AS users", "repeat_rate"
    )
    ad_kpis = aggregate(
        ads, **pick(ADVERTISING_METRICS, "ctr", "cvr", "cpc", "cpa", "roas")
    )
    return attach_row(attach_row(sales_kpis, buyer_kpis), ad_kpis)


def compute_monthly_kpis(orders: DataFrame) -> DataFrame:
    """Compute monthly sales, profit and order value, with growth relative to the previous month that has orders."""
    monthly = aggregate(
        orders,
        f"{month_start('order_date')} AS month",
        **pick(
            SALES_METRICS, "gmv", orders="completed_orders", users="purchasing_users"
        ),
        **pick(
            SALES_METRICS, "net_sales", "cost", "gross_profit", "gross_margin", "aov"
        ),
    )
    # An unpartitioned window is safe here because there is only one row per month.
    with_prior_sales = project(
        monthly, "*", prior_net_sales="lag(net_sales) OVER (ORDER BY month)"
    )
    return project(
        with_prior_sales,
        f"{month_key('month')} AS month_key",
        "* EXCEPT (month)",
        mom_net_sales=ratio("net_sales - prior_net_sales", "prior_net_sales"),
    )


def compute_repeat_rate(orders: DataFrame, year: FiscalYear | None = None) -> DataFrame:
    """Return the buyer count and the share with at least two completed orders, in `year` or across all dates."""
    completed_orders = orders.where(
        f"{COMPLETED} AND {year.contains('order_date')}" if year else COMPLETED
    )
    return aggregate(
        aggregate(completed_orders, "user_id", purchases="count(*)"),
        purchasing_users="count(*)",
        repeat_users="count_if(purchases >= 2)",
        repeat_rate=ratio("count_if(purchases >= 2)", "count(*)"),
    )


def compute_channel_quality(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Compute buyer count, net sales and revenue per buyer by acquisition channel."""
    sales_by_buyer = aggregate(
        orders.where(COMPLETED), "user_id", net_sales="sum(net_sales)"
    )
    return aggregate(
        sales_by_buyer.join(users, "user_id"),
        "acquisition_channel",
        buyers="count(*)",
        net_sales=money_sum("net_sales"),
        revenue_per_buyer=ratio("sum(net_sales)", "count(*)"),
    )


def compute_uplift_by_day_type(
    orders: DataFrame, year: FiscalYear = FISCAL_YEAR
) -> DataFrame:
    """Compute average daily sales by weekend and promotion flag, including days without orders."""
    daily_sales = build_fiscal_calendar(orders.sparkSession, year).join(
        F.broadcast(_aggregate_daily_sales(orders, year)), "calendar_date", "left"
    )
    return aggregate(
        daily_sales,
        "is_weekend",
        "is_promotion",
        day_count="count(*)",
        net_sales=f"CAST(sum(net_sales) AS {MONEY_TOTAL})",
        avg_daily_net_sales=ratio("sum(net_sales)", "count(*)"),
    )


def compute_promotion_uplift(
    orders: DataFrame, year: FiscalYear = FISCAL_YEAR
) -> DataFrame:
    """Compute the uplift in mean daily sales on promotion days over regular days, excluding days without sales."""
    is_promotion = year.is_promotion("calendar_date")
    daily_means = aggregate(
        _aggregate_daily_sales(orders, year),
        promo_days=f"count_if({is_promotion})",
        regular_days=f"count_if(NOT {is_promotion})",
        promo_mean=ratio(
            money_sum("net_sales", is_promotion), f"count_if({is_promotion})"
        ),
        regular_mean=ratio(
            money_sum("net_sales", f"NOT {is_promotion}"),
            f"count_if(NOT {is_promotion})",
        ),
    )
    return project(daily_means, "*", uplift="try_divide(promo_mean, regular_mean) - 1")


def summarize_promotion_windows(
    orders: DataFrame, ads: DataFrame, year: FiscalYear = FISCAL_YEAR
) -> DataFrame:
    """Summarize sales and ad spend per promotion (including the day before and after) and for all other days."""

    def promotion_label_expr(date_column: str) -> str:
        return f"coalesce({year.nearby_promotion(date_column)}, {literal(NO_PROMOTION)}) AS promotion"

    amounts = ("net_sales", "discount_amount", "gross_profit")
    rates = ("aov", "cancel_rate", "refund_rate")
    sales = aggregate(
        orders,
        promotion_label_expr("order_date"),
        **pick(SALES_METRICS, "placed_orders", *amounts, *rates),
    )
    ad_spend = aggregate(
        ads, promotion_label_expr("ad_date"), **pick(ADVERTISING_METRICS, "spend")
    )
    promotion_rows = [(str(name),) for name in (*year.promotions, NO_PROMOTION)]
    promotions = constant_table(
        orders.sparkSession, {"promotion": "string"}, promotion_rows
    )
    return project(
        promotions.join(F.broadcast(sales), "promotion", "left").join(
            F.broadcast(ad_spend), "promotion", "left"
        ),
        "promotion",
        "coalesce(placed_orders, 0) AS placed_orders",
        *(f"{money(amount)} AS {amount}" for amount in amounts),
        *rates,
        ad_spend=money("spend"),
    )


def _aggregate_daily_sales(orders: DataFrame, year: FiscalYear) -> DataFrame:
    """Sum daily net sales of completed orders in `year`. At most one row per day, so small enough to broadcast."""
    completed_orders = orders.where(f"{COMPLETED} AND {year.contains('order_date')}")
    return aggregate(
        completed_orders, "order_date AS calendar_date", net_sales="sum(net_sales)"
    )
