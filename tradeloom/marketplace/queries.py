"""Read-only marketplace queries. Each takes a SparkSession and a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.marketplace import (
    assortment,
    customers,
    deliveries,
    fulfilment,
    geography,
    marts,
    measures,
    opportunity,
    profiles,
    sellers,
    validation,
)
from tradeloom.marketplace.snapshot import (
    TABLE_SOURCES,
    Snapshot,
    select_declared_columns,
    read_deliveries,
    read_snapshot,
)
from tradeloom.marketplace.warehouse import Warehouse, warehouse_tables
from tradeloom.operators import profiling
from tradeloom.operators.concurrency import map_concurrently
from tradeloom.sources.landing import LANDING_FILES
from tradeloom.sources.workspace import checkpoint_frame

REPORT_MEASURES = (
    "monthly_gmv",
    "monthly_review_score",
    "monthly_cancel_rate",
    "category_orders",
    "category_item_price",
    "category_low_rating_rate",
    "category_freight_ratio",
    "rfm_customers",
    "rfm_repeat_rate",
    "rfm_average_monetary",
)
REPORT_SELECTIONS = {
    "all": {},
    "sliced": {
        "year": [2023],
        "category_translation_status": ["translated"],
        "rfm_segment": ["Champions", "Loyal Customers", "At Risk"],
    },
}


def source_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, hash, record count and missing columns of each marketplace landing file."""
    return validation.check_files(LANDING_FILES.read(spark, data_dir))


def source_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and duplicate keys in the sources with the new deliveries appended."""
    return validation.check_keys(_next_snapshot(spark, data_dir))


def source_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys in the sources with the new deliveries appended."""
    return validation.check_foreign_keys(_next_snapshot(spark, data_dir))


def source_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable and out-of-range amounts, scores and timestamps in the sources and new deliveries."""
    return validation.check_values(
        read_snapshot(spark, data_dir), read_deliveries(spark, data_dir)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and distinct values in every source column."""
    return profiles.columns(read_snapshot(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing and approximate distinct counts per column, scanning each large table once."""
    return profiling.approx_column_profile(
        select_declared_columns(read_snapshot(spark, data_dir), TABLE_SOURCES)
    )


def time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the coverage and range of every timestamp column."""
    return profiles.times(read_snapshot(spark, data_dir))


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which candidate keys are unique and non-null."""
    return profiles.keys(read_snapshot(spark, data_dir))


def relation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the referential integrity of the nine relationships between the sources."""
    return profiles.relations(read_snapshot(spark, data_dir))


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the number of items, payments and reviews per order, and of records per unique customer."""
    return profiles.cardinalities(read_snapshot(spark, data_dir))


def unmatched_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories without a translation and translations without a product."""
    return profiles.unmatched_categories(read_snapshot(spark, data_dir))


def source_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three rows of each source, sorted by its columns, as JSON."""
    return profiles.sample_rows(read_snapshot(spark, data_dir))


def source_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a content hash per source, for checking whether two snapshots contain the same rows."""
    return profiles.fingerprints(read_snapshot(spark, data_dir))


def order_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed order records that a merge would quarantine, with the rejection reason."""
    rejected = deliveries.validate_records(
        LANDING_FILES.read(spark, data_dir), "orders"
    ).where("reason IS NOT NULL")
    return rejected.select(
        "source_file_id", "source_record_number", "order_id", "reason"
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per unique customer, with their latest address and order history."""
    return _warehouse(spark, data_dir)["dim_customer"]


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product with its English category name and translation status."""
    return _warehouse(spark, data_dir)["dim_product"]


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every seller, flagged by whether its zip prefix appears in the geolocation data."""
    return _warehouse(spark, data_dir)["dim_seller"]


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per day from the earliest to the latest date in orders, items and reviews."""
    return _warehouse(spark, data_dir)["dim_date"]


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per zip prefix, with its median coordinates and most frequent place name."""
    return geography.build_dim_geography(read_snapshot(spark, data_dir)["geolocation"])


def bridge_customer_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer record to its unique customer ID."""
    return _warehouse(spark, data_dir)["bridge_customer_identity"]


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with their buyer and their item, payment and review counts."""
    return _warehouse(spark, data_dir)["fact_orders"]


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per unit sold."""
    return _warehouse(spark, data_dir)["fact_order_items"]


def fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per payment."""
    return _warehouse(spark, data_dir)["fact_payments"]


def fact_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order review, identified by a surrogate key."""
    return _warehouse(spark, data_dir)["fact_reviews"]


def order_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item, payment and review totals per order, without double counting."""
    return marts.build_order_level(_warehouse(spark, data_dir))


def mart_business_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time KPIs as a single row."""
    return _marts(spark, data_dir)[marts.OVERVIEW]


def mart_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders, sales, payments, freight, reviews and cancellations by purchase month."""
    return _marts(spark, data_dir)[marts.MONTHLY]


def mart_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary (RFM) scores and segment."""
    return _marts(spark, data_dir)[marts.RFM]


def mart_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, repeat purchase rate and monetary value of each RFM segment."""
    return _marts(spark, data_dir)[marts.SEGMENTS]


def mart_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales, freight and review scores by category."""
    return _marts(spark, data_dir)[marts.CATEGORY]


def marketplace_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the best month, top and bottom categories, repeat rate, segment concentration and payment gap."""
    names = (marts.SEGMENTS, marts.CATEGORY, marts.MONTHLY, marts.OVERVIEW)
    return measures.headline_findings(_pinned_marts(spark, data_dir, names))


def marketplace_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the main report measures, both unfiltered and filtered by period, category and segment."""
    tables = _pinned_marts(spark, data_dir, (marts.RFM, marts.CATEGORY, marts.MONTHLY))
    return measures.evaluate_selections(tables, REPORT_MEASURES, REPORT_SELECTIONS)


def marketplace_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all report measures for the KPI cards and the month, category and segment charts."""
    tables = _pinned_marts(
        spark, data_dir, (marts.RFM, marts.CATEGORY, marts.MONTHLY, marts.OVERVIEW)
    )
    return measures.report_model(tables).chart_data(measures.CHARTS)


def marketplace_conclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline sentence for each report page."""
    return measures.page_conclusions(
        _pinned_marts(spark, data_dir, (marts.CATEGORY, marts.OVERVIEW))
    )


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days with orders in each month and flag partially covered months."""
    return fulfilment.month_coverage(read_snapshot(spark, data_dir)["orders"])


def order_status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and value of placed orders by month and fulfilment stage."""
    snapshot = read_snapshot(spark, data_dir)
    return fulfilment.status_funnel(
        snapshot["orders"], warehouse_tables(snapshot)["fact_order_items"]
    )


def payment_gap_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders whose payment total differs from price plus freight."""
    snapshot = read_snapshot(spark, data_dir)
    warehouse = warehouse_tables(snapshot)
    return fulfilment.payment_gaps(
        snapshot["orders"], warehouse["fact_order_items"], warehouse["fact_payments"]
    )


def delivery_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery time and review scores by shipping distance and lateness."""
    return fulfilment.delivery_experience(read_snapshot(spark, data_dir))


def low_rating_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how lateness, delivery time, basket size and freight share affect the odds of a low rating."""
    return fulfilment.low_rating_model(read_snapshot(spark, data_dir))


def freight_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how weight, volume, price and distance affect an item's freight cost."""
    return fulfilment.freight_model(read_snapshot(spark, data_dir))


def cohort_second_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repeat buyers and time to second order for each monthly first-purchase cohort."""
    return customers.second_order_cohorts(_warehouse(spark, data_dir)["fact_orders"])


def approx_rfm_cutpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quintile thresholds for recency and monetary value."""
    return customers.approx_cutpoints(order_level(spark, data_dir))


def category_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each category's sales concentration across products and sellers."""
    return assortment.sales_concentration(read_snapshot(spark, data_dir))


def category_attach_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the attach rate and added value of each category pair to identify bundle candidates."""
    return assortment.attach_rates(read_snapshot(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, late shipping, delivery time and review metrics for each seller."""
    return sellers.scorecard(read_snapshot(spark, data_dir))


def historical_opportunity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's sales, review, seller, freight, rank and growth metrics, with a composite score."""
    return opportunity.historical_opportunity(read_snapshot(spark, data_dir))


def _next_snapshot(spark: SparkSession, data_dir: str) -> Snapshot:
    return validation.with_deliveries(
        read_snapshot(spark, data_dir), read_deliveries(spark, data_dir)
    )


def _warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return warehouse_tables(read_snapshot(spark, data_dir))


def _marts(spark: SparkSession, data_dir: str) -> marts.Marts:
    return marts.mart_tables(_warehouse(spark, data_dir))


def _pinned_marts(
    spark: SparkSession, data_dir: str, names: tuple[str, ...]
) -> marts.Marts:
    """Compute the named marts concurrently, using checkpoints to avoid recomputing shared inputs."""
    tables = marts.mart_tables(
        _warehouse(spark, data_dir), keep=lambda _, df: checkpoint_frame(df)
    )
    return map_concurrently(spark, names, tables.get)
