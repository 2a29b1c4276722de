"""Approximate distinct buyer counts for any period, using mergeable daily HyperLogLog sketches."""

from pyspark.sql import DataFrame

from tradeloom.functions import dates
from tradeloom.operators.frames import aggregate, to_rows
from tradeloom.operators.joins import join_dimension
from tradeloom.operators.profiling import SKETCH_PRECISION
from tradeloom.shop.tables import COMPLETED


def build_daily_buyer_sketches(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return the completed order count and a HyperLogLog buyer sketch (at most 16 KB) per category and day."""
    completed_orders = join_dimension(
        orders.where(COMPLETED),
        products.select("product_id", "category"),
        "product_id",
        "order_id",
    )
    return aggregate(
        completed_orders,
        "category",
        "order_date",
        orders="count(*)",
        buyers=f"hll_sketch_agg(xxhash64(user_id), {SKETCH_PRECISION})",
    )


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up order counts and approximate distinct buyers per category by month, quarter and year."""
    merge_exprs = {"orders": "sum(orders)", "buyers": "hll_union_agg(buyers)"}
    monthly = aggregate(
        sketches,
        "category",
        f"{dates.month_start('order_date')} AS month",
        **merge_exprs,
    )
    period_exprs = [
        (dates.month_key("month"),),
        (dates.quarter_key("month"),),
        ("string(year(month))",),
    ]
    periods = aggregate(
        to_rows(monthly, ["period"], period_exprs, "category", *merge_exprs),
        "category",
        "period",
        **merge_exprs,
    )
    return periods.selectExpr(
        "category", "period", "orders", "hll_sketch_estimate(buyers) AS approx_buyers"
    )
