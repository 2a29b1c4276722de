"""Semantic model that lets reports group and filter shop measures by dimension."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tradeloom.functions import dates
from tradeloom.functions.expressions import MONEY_TOTAL, literal, money_sum, ratio
from tradeloom.operators.frames import aggregate, project
from tradeloom.operators.joins import HotKeys, join_dimension
from tradeloom.operators.measures import BLANK, Formula, MeasureGroup, Model
from tradeloom.shop import customers
from tradeloom.shop.calendar import FISCAL_YEAR, FiscalYear
from tradeloom.shop.metrics import (
    ADVERTISING_METRICS,
    ASSORTMENT_METRICS,
    CUSTOMER_METRICS,
    SALES_METRICS,
)
from tradeloom.shop.scoring import PRICE_BAND, with_scores
from tradeloom.shop.tables import COMPLETED, Shop
from tradeloom.sources.tables import memoize

DATE_DIMENSIONS = (
    "day",
    "month",
    "month_key",
    "month_name",
    "quarter_key",
    "year",
    "is_weekend",
    "is_promotion",
    "in_fiscal_year",
)
PRODUCT_DIMENSIONS = ("product_name", "category", "price_band")
USER_DIMENSIONS = ("region", "age_group", "acquisition_channel")
SEGMENT_DIMENSIONS = ("segment", "customer_type")
CAMPAIGN_DIMENSIONS = ("campaign_id", "campaign_name", "channel")

# Computed from each buyer's completed order count for the fiscal year. Date filters are ignored.
FISCAL_YEAR_REPEAT_MEASURES = {
    "purchasing_users_fy": "count(*)",
    "repeat_users_fy": "count_if(occurrences >= 2)",
    "repeat_rate_fy": ratio("count_if(occurrences >= 2)", "count(*)"),
}

# User count for each segment. The segment filter is ignored.
SEGMENT_SIZE_MEASURES = {
    "champions": "count_if(rfm_segment = 'Champions')",
    "loyal": "count_if(rfm_segment = 'Loyal')",
    "potential_loyalists": "count_if(rfm_segment = 'Potential Loyalists')",
    "new_and_promising": "count_if(rfm_segment = 'New & Promising')",
    "at_risk": "count_if(rfm_segment = 'At Risk')",
    "hibernating": "count_if(rfm_segment = 'Hibernating')",
}

# Computed from orders in the Champions segment. The segment filter is ignored.
CHAMPION_SALES_MEASURES = {"champion_sales": money_sum("net_sales")}

# Computed from completed orders one month before the selected dates; null if there are none.
PRIOR_MONTH_MEASURES = {"net_sales_pm": f"CAST(sum(amount) AS {MONEY_TOTAL})"}
FORMULAS = {
    "net_sales_mom": Formula(
        ["net_sales", "net_sales_pm"], ratio("net_sales - net_sales_pm", "net_sales_pm")
    )
}


def build_shop_model(shop: Shop, year: FiscalYear = FISCAL_YEAR) -> Model:
    """Build the semantic model containing all shop measures.

    Filters propagate in one direction: from products, users and dates to orders, and from dates to
    ads. For example, filtering by month doesn't change the registered user count. Unmatched or null
    attributes appear as `(blank)`.
    """
    get_users_with_rfm = memoize(
        lambda: customers.join_rfm_scores(
            shop["users"],
            customers.compute_rfm_scores(shop["orders"], as_of=year.last_day),
        )
    )
    hot_keys = HotKeys(shop["orders"], "product_id", "user_id")

    def load_products(_: Collection[str]) -> DataFrame:
        return with_scores(shop["products"])

    def load_scored_users(_: Collection[str]) -> DataFrame:
        segmented = project(
            get_users_with_rfm(),
            "*",
            segment=f"coalesce(rfm_segment, {literal(customers.NO_SEGMENT)})",
        )
        return _fill_null_attributes(segmented, USER_DIMENSIONS)

    def load_users(dimensions: Collection[str]) -> DataFrame:
        needs_segments = any(name in dimensions for name in SEGMENT_DIMENSIONS)
        return (
            load_scored_users(dimensions)
            if needs_segments
            else _fill_null_attributes(shop["users"], USER_DIMENSIONS)
        )

    def load_orders(dimensions: Collection[str]) -> DataFrame:
        df = _with_date_dimensions(shop["orders"], "order_date", dimensions, year)
        if product_cols := [name for name in PRODUCT_DIMENSIONS if name in dimensions]:
            catalog = project(shop["products"], "*", price_band=PRICE_BAND).select(
                "product_id", *product_cols
            )
            df = join_dimension(
                df, catalog, "product_id", "order_id", "left", keys_from=hot_keys
            )
        if user_cols := [
            name
            for name in (*USER_DIMENSIONS, *SEGMENT_DIMENSIONS)
            if name in dimensions
        ]:
            users = load_users(dimensions).select("user_id", *user_cols)
            df = join_dimension(
                df, users, "user_id", "order_id", "left", keys_from=hot_keys
            )
        return _fill_null_attributes(df, [*product_cols, *user_cols])

    def load_fiscal_year_orders(dimensions: Collection[str]) -> DataFrame:
        return load_orders(dimensions).where(
            f"{COMPLETED} AND {year.contains('order_date')}"
        )

    def load_champion_orders(dimensions: Collection[str]) -> DataFrame:
        return load_orders({*dimensions, "segment"}).where(
            f"{COMPLETED} AND segment = 'Champions'"
        )

    def load_prior_month_sales(dimensions: Collection[str]) -> DataFrame:
        """Shift daily sales forward one month. Month-end sales also map to any extra days in the next month."""
        group_cols = [
            "order_date",
            *(name for name in dimensions if name not in DATE_DIMENSIONS),
        ]
        daily_sales = aggregate(
            load_orders(group_cols).where(COMPLETED),
            *group_cols,
            amount="sum(net_sales)",
        )
        shifted_date = "add_months(order_date, 1)"
        comparison_dates = f"sequence({shifted_date}, if(order_date = last_day(order_date), last_day({shifted_date}), {shifted_date}))"
        shifted_sales = project(
            daily_sales,
            "*",
            origin=f"struct({', '.join(group_cols)})",
            compared_day=f"explode({comparison_dates})",
        )
        return _with_date_dimensions(shifted_sales, "compared_day", dimensions, year)

    def load_ads(dimensions: Collection[str]) -> DataFrame:
        return _with_date_dimensions(shop["ads"], "ad_date", dimensions, year)

    product_dims = ("product_id", *PRODUCT_DIMENSIONS)
    user_dims = (*USER_DIMENSIONS, *SEGMENT_DIMENSIONS)
    order_dims = ("status", *DATE_DIMENSIONS, *product_dims, *user_dims)
    order_counts = {"occurrences": "count(*)"}
    deduplicated_amounts = {"amount": "max(amount)"}
    return Model(
        [
            MeasureGroup(load_orders, order_dims, SALES_METRICS),
            MeasureGroup(
                load_prior_month_sales,
                order_dims,
                PRIOR_MONTH_MEASURES,
                "origin",
                deduplicated_amounts,
                null_if_empty=True,
            ),
            MeasureGroup(
                load_champion_orders,
                set(order_dims) - {"segment"},
                CHAMPION_SALES_MEASURES,
            ),
            MeasureGroup(
                load_fiscal_year_orders,
                product_dims + user_dims,
                FISCAL_YEAR_REPEAT_MEASURES,
                "user_id",
                order_counts,
            ),
            MeasureGroup(
                load_ads, (*DATE_DIMENSIONS, *CAMPAIGN_DIMENSIONS), ADVERTISING_METRICS
            ),
            MeasureGroup(load_products, product_dims, ASSORTMENT_METRICS),
            MeasureGroup(load_users, user_dims, {"registered_users": "count(*)"}),
            MeasureGroup(load_scored_users, user_dims, CUSTOMER_METRICS),
            MeasureGroup(
                load_scored_users,
                (*USER_DIMENSIONS, "customer_type"),
                SEGMENT_SIZE_MEASURES,
            ),
        ],
        FORMULAS,
    )


def _with_date_dimensions(
    df: DataFrame, date_col: str, dimensions: Collection[str], year: FiscalYear
) -> DataFrame:
    date_exprs = {
        "day": date_col,
        "month": dates.month_start(date_col),
        "month_key": dates.month_key(date_col),
        "month_name": f"date_format({date_col}, 'MMMM')",
        "quarter_key": dates.quarter_key(date_col),
        "year": f"year({date_col})",
        "is_weekend": dates.weekend_flag(date_col),
        "is_promotion": f"int({year.is_promotion(date_col)})",
        "in_fiscal_year": year.contains(date_col),
    }
    return project(
        df,
        "*",
        **{name: date_exprs[name] for name in DATE_DIMENSIONS if name in dimensions},
    )


def _fill_null_attributes(df: DataFrame, attributes: Collection[str]) -> DataFrame:
    return df.fillna(BLANK, list(attributes)) if attributes else df
