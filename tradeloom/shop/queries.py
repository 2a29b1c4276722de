"""Read-only shop queries. Each takes a SparkSession and a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators.measures import Selection
from tradeloom.operators.ranking import Tiling
from tradeloom.shop import (
    advertising,
    calendar,
    customers,
    insights,
    products,
    quality,
    report,
    sales,
    scoring,
)
from tradeloom.shop.measures import build_shop_model
from tradeloom.shop.tables import read_shop


def dim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily calendar spanning the years with activity, with ISO weeks and weekend and promotion flags."""
    return calendar.build_activity_calendar(
        *_read_tables(spark, data_dir, "users", "orders")
    )


def shop_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension with price bands and crawl timestamps in the shop's local time."""
    return scoring.build_product_dimension(*_read_tables(spark, data_dir, "products"))


def product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's popularity and opportunity scores, relative to the full catalog."""
    scored_products = scoring.with_scores(*_read_tables(spark, data_dir, "products"))
    return scored_products.selectExpr(
        "product_id",
        "category",
        "price_band",
        "category_count",
        "band_count",
        *scoring.SCORE_COLUMNS
    )


def monthly_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, profit, margin, order value and growth by month."""
    return sales.compute_monthly_kpis(*_read_tables(spark, data_dir, "orders"))


def repeat_rate_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of the fiscal year's buyers with at least two purchases in that year."""
    return sales.compute_repeat_rate(
        *_read_tables(spark, data_dir, "orders"), calendar.FISCAL_YEAR
    )


def channel_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer count, sales and revenue per buyer by acquisition channel."""
    return sales.compute_channel_quality(
        *_read_tables(spark, data_dir, "orders", "users")
    )


def promo_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average daily sales by weekend and promotion flag, over all days of the fiscal year."""
    return sales.compute_uplift_by_day_type(*_read_tables(spark, data_dir, "orders"))


def promo_uplift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales uplift of promotion days over non-promotion days with sales."""
    return sales.compute_promotion_uplift(*_read_tables(spark, data_dir, "orders"))


def promo_window_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit, order value, cancellations, refunds and ad spend for each three-day promotion window."""
    return sales.summarize_promotion_windows(
        *_read_tables(spark, data_dir, "orders", "ads")
    )


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, profit, margin and units by category."""
    return products.compute_category_performance(
        *_read_tables(spark, data_dir, "orders", "products")
    )


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, cost, profit, margin and scores for each sold product."""
    return products.compute_product_performance(
        *_read_tables(spark, data_dir, "orders", "products")
    )


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's sales rank and cumulative share within its category."""
    return products.rank_within_category(
        *_read_tables(spark, data_dir, "orders", "products")
    )


def products_low_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-volume products with a margin below 30%."""
    return products.find_high_volume_low_margin(
        *_read_tables(spark, data_dir, "orders", "products")
    )


def measure_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product counts, scores and sales by category and price band."""
    return products.summarize_by_price_band(
        *_read_tables(spark, data_dir, "orders", "products")
    )


def top_ten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product names by sales, overall and per category."""
    return products.rank_best_sellers(
        *_read_tables(spark, data_dir, "orders", "products")
    )


def top_ten_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten product names by opportunity score."""
    return products.rank_opportunities(
        scoring.with_scores(*_read_tables(spark, data_dir, "products"))
    )


def product_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products to highlight, invest in, watch and optimize in each category."""
    orders, catalog = _read_tables(spark, data_dir, "orders", "products")
    return products.recommend_product_actions(orders, scoring.with_scores(catalog))


def rfm_equal_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment buyers using five equal-sized buckets each for recency, frequency and monetary value."""
    return customers.compute_rfm_scores(
        *_read_tables(spark, data_dir, "orders"), Tiling.EQUAL_SIZE
    )


def users_with_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all registered users with their RFM quintile scores, segment and customer type."""
    users, orders = _read_tables(spark, data_dir, "users", "orders")
    rfm_scores = customers.compute_rfm_scores(orders)
    customers.require_one_to_one(users, rfm_scores)
    return customers.join_rfm_scores(users.select("user_id"), rfm_scores)


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer count, revenue and average order count by RFM segment."""
    return customers.summarize_segments(
        customers.compute_rfm_scores(*_read_tables(spark, data_dir, "orders"))
    )


def customer_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's rule-based segment and k-means cluster assignment."""
    return customers.cluster_customers_by_value(rfm_equal_buckets(spark, data_dir))


def ads_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return impressions, clicks, conversions, spend, revenue and derived ratios by campaign."""
    return advertising.compute_campaign_funnel(*_read_tables(spark, data_dir, "ads"))


def campaigns_low_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaigns with above-average spend and a return on ad spend (ROAS) below 2."""
    return advertising.find_low_roas_campaigns(*_read_tables(spark, data_dir, "ads"))


def channel_budget_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ad metrics by month and channel, flagging budgets to increase, watch or reduce."""
    return advertising.recommend_monthly_budget_actions(
        *_read_tables(spark, data_dir, "ads")
    )


def measure_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly sales measures by category and region, with subtotals."""
    return report.build_sales_matrix(build_shop_model(read_shop(spark, data_dir)))


def measure_repeat_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly buyer counts by category, with each category's repeat rate for the full fiscal year."""
    return report.compute_monthly_buyers_with_repeat_rate(
        build_shop_model(read_shop(spark, data_dir))
    )


def measure_prior_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's monthly sales with the prior calendar month."""
    return report.compare_sales_to_prior_month(
        build_shop_model(read_shop(spark, data_dir))
    )


def measure_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer measures and the recommended action by region and segment."""
    return report.summarize_segments_by_region(
        build_shop_model(read_shop(spark, data_dir))
    )


def shop_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report chart data by month, category, price band, segment, region and channel."""
    return build_shop_model(read_shop(spark, data_dir)).chart_data(report.CHARTS)


def shop_selection_report(
    spark: SparkSession, data_dir: str, selection: Selection = report.DEFAULT_SELECTION
) -> DataFrame:
    """Return the sales page's cards and sorted chart data, filtered by date range, category and region."""
    return build_shop_model(read_shop(spark, data_dir)).ordered_charts(
        report.SALES_PAGE, selection
    )


def shop_selection_picks(
    spark: SparkSession, data_dir: str, selection: Selection = report.DEFAULT_SELECTION
) -> DataFrame:
    """Return top-ten rankings and month, category, product and channel highlights for a selection."""
    return insights.select_highlights(
        build_shop_model(read_shop(spark, data_dir)), selection
    )


def insight_report_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales concentration, the top category, the best and worst campaigns, and the top opportunity."""
    return insights.build_report_facts(read_shop(spark, data_dir))


def shop_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommended product, channel and segment actions with no category or month filter."""
    return insights.build_recommendations(read_shop(spark, data_dir))


def executive_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overview cards for total amounts, the best month, and categories to invest in and watch."""
    return insights.build_executive_cards(read_shop(spark, data_dir))


def order_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose stored amounts are inconsistent with their quantity, price, discount and status."""
    return quality.find_amount_mismatches(*_read_tables(spark, data_dir, "orders"))


def shop_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate, log the result, and return the violation count for each rule."""
    return (
        quality.run_quality_gate(read_shop(spark, data_dir))
        .reports["rules"]
        .frame(spark)
    )


def kpi_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile seven KPIs, log the result, and return the reported and control values for each."""
    orders, ads = _read_tables(spark, data_dir, "orders", "ads")
    return (
        quality.reconcile_kpis(sales.compute_overall_kpis(orders, ads), orders, ads)
        .reports["figures"]
        .frame(spark)
    )


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    shop = read_shop(spark, data_dir)
    return [shop[name] for name in names]
