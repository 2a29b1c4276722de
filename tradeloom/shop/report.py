"""Tables and charts for the shop report, defined as queries against the measure model."""

from datetime import date

from pyspark.sql import DataFrame

from tradeloom.functions import dates
from tradeloom.operators.measures import Between, Chart, Model
from tradeloom.shop import customers
from tradeloom.shop.measures import FISCAL_YEAR_REPEAT_MEASURES
from tradeloom.shop.metrics import CUSTOMER_METRICS

CHARTS = {
    "months": Chart("month_key", ["net_sales", "gross_profit", "spend", "roas"]),
    "categories": Chart("category", ["net_sales", "gross_margin", "units_sold"]),
    "price_bands": Chart("price_band", ["product_count", "high_opportunity_products"]),
    "segments": Chart("segment", ["registered_users", "customer_sales"]),
    "regions": Chart("region", ["registered_users"]),
    "channels": Chart("channel", ["spend", "conversions", "cpa", "roas"]),
}

# Sales page definition: measures, cards and charts, and the default slicer selection.
SALES_PAGE_MEASURES = (
    "gmv",
    "net_sales",
    "gross_profit",
    "gross_margin",
    "completed_orders",
    "aov",
    "purchasing_users",
    "net_sales_pm",
    "net_sales_mom",
    "repeat_rate_fy",
    "champion_sales",
    "roas",
)
SALES_PAGE = {
    "total": Chart(None, SALES_PAGE_MEASURES),
    "month": Chart("month_key", SALES_PAGE_MEASURES),
    "category": Chart("category", SALES_PAGE_MEASURES, order_by="net_sales"),
    "segment": Chart("segment", SALES_PAGE_MEASURES, order_by="net_sales"),
}
DEFAULT_SELECTION = {
    "day": Between(date(2025, 3, 15), date(2025, 9, 20)),
    "category": ["Skincare", "Makeup", "Hair Care"],
    "region": ["Norvale", "Eastmere"],
}

_COMPLETED_ONLY = {"status": ["completed"]}


def build_sales_matrix(model: Model) -> DataFrame:
    """Return quarterly sales measures by category and region, with subtotals and a total per quarter."""
    return model.evaluate(
        [
            "gmv",
            "net_sales",
            "completed_orders",
            "gross_profit",
            "gross_margin",
            "aov",
            "purchasing_users",
            "registered_users",
        ],
        by=["quarter_key", "category", "region"],
        levels={
            "cell": ["quarter_key", "category", "region"],
            "category": ["quarter_key", "category"],
            "region": ["quarter_key", "region"],
            "total": ["quarter_key"],
        },
    ).selectExpr("quarter_key", "* EXCEPT (quarter_key)")


def compute_monthly_buyers_with_repeat_rate(model: Model) -> DataFrame:
    """Return buyer counts per category and month of the fiscal year, with the category's full-year repeat rate."""
    measures = ["purchasing_users", *FISCAL_YEAR_REPEAT_MEASURES]
    monthly = model.evaluate(
        measures, ["category", "month"], {**_COMPLETED_ONLY, "in_fiscal_year": [True]}
    )
    return monthly.selectExpr(
        "category", f"{dates.month_key('month')} AS month_key", *measures
    )


def compare_sales_to_prior_month(
    model: Model, by: tuple[str, ...] = ("product_id",)
) -> DataFrame:
    """Compare monthly net sales with the prior calendar month. The comparison is null if that month is missing."""
    measures = ["net_sales", "net_sales_pm", "net_sales_mom"]
    monthly = model.evaluate(measures, [*by, "month"], _COMPLETED_ONLY)
    return monthly.selectExpr(
        *by, f"{dates.month_key('month')} AS month_key", *measures
    )


def summarize_segments_by_region(model: Model) -> DataFrame:
    """Return customer measures and the recommended action per region and segment, with region-level totals."""
    region_measures = ("champions", "at_risk", "champion_sales")
    segment_metrics = model.evaluate(
        ["registered_users", *CUSTOMER_METRICS, *region_measures],
        by=["region", "segment"],
    )
    renamed = segment_metrics.withColumnsRenamed(
        {
            "customer_sales": "net_sales",
            **{name: f"region_{name}" for name in region_measures},
        }
    )
    return renamed.selectExpr(
        "region",
        "segment",
        f"{customers.segment_action_expr('segment')} AS action",
        "* EXCEPT (region, segment)",
    )
