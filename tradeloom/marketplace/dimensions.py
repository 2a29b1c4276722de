"""Warehouse dimension tables, and the bridge table from customer records to unique customers."""

from pyspark.sql import DataFrame

from tradeloom.functions import dates
from tradeloom.functions.expressions import case_when, integer_sum
from tradeloom.functions.parsing import parse_postal_prefix
from tradeloom.marketplace.snapshot import (
    DELIVERED,
    ORIGIN_COLUMNS,
    SOURCES,
    Snapshot,
    get_lineage_columns,
)
from tradeloom.operators.frames import aggregate, first_per_key, project, union_all
from tradeloom.operators.joins import flag_matched, join_dimension, materialize_if_large
from tradeloom.operators.summaries import Summaries, aggregate_table

# Aggregate expressions for the min and max date of each source with timestamp columns. Dates are expressed
# as epoch days so that they can be collected to the driver regardless of year.
DAY_BOUNDS = {
    name: {
        "earliest": f"unix_date(date(array_min(array({', '.join(f'min({column})' for column in spec.time_columns)}))))",
        "latest": f"unix_date(date(array_max(array({', '.join(f'max({column})' for column in spec.time_columns)}))))",
    }
    for name, spec in SOURCES.items()
    if spec.time_columns
}


def build_dim_customer(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the customer dimension: one row per unique customer, with order history and latest order's address.

    The marketplace creates a new customer record for nearly every order, so only
    `customer_unique_id` identifies a customer.
    """
    order_history = aggregate(
        orders,
        "customer_id",
        first_purchase="min(order_purchase_timestamp)",
        last_purchase="max(order_purchase_timestamp)",
        orders="count(*)",
        delivered=f"count_if({DELIVERED})",
    )
    address_columns = ("customer_zip_code_prefix", "customer_city", "customer_state")
    recency_sort_key = (
        "last_purchase IS NULL, TIMESTAMP_NTZ'1970-01-01' - last_purchase, customer_id"
    )
    unique_customers = aggregate(
        customers.join(order_history, "customer_id", "left"),
        "customer_unique_id",
        preferred=f"min(struct({recency_sort_key}, {', '.join(address_columns)}))",
        customer_record_count="count(*)",
        first_order_date="date(min(first_purchase))",
        last_order_date="date(max(last_purchase))",
        total_order_count=integer_sum("orders"),
        delivered_order_count=integer_sum("delivered"),
    )
    address_exprs = [
        f"preferred.{column} AS preferred_{column}" for column in address_columns
    ]
    return unique_customers.selectExpr(
        "customer_unique_id", *address_exprs, "* EXCEPT (customer_unique_id, preferred)"
    )


def build_dim_product(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Build the product dimension, adding the English category name where a translation exists."""
    translation_lookup = first_per_key(
        project(
            translations,
            *ORIGIN_COLUMNS,
            category_pt="product_category_name",
            category_en="product_category_name_english",
        ),
        ["category_pt"],
        ORIGIN_COLUMNS,
    )
    renamed_products = products.withColumnRenamed(
        "product_category_name", "category_pt"
    )
    status_rules = {
        "missing": "coalesce(trim(category_pt), '') = ''",
        "untranslated": "category_en IS NULL",
    }
    return join_dimension(
        renamed_products,
        materialize_if_large(translation_lookup.drop(*ORIGIN_COLUMNS)),
        "category_pt",
        "product_id",
        "left",
    ).selectExpr(
        "product_id",
        "category_pt",
        "category_en",
        f"{case_when(status_rules, 'translated')} AS category_translation_status",
        "product_name_lenght AS product_name_length",
        "product_description_lenght AS product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def distinct_zip_prefixes(geolocation: DataFrame) -> DataFrame:
    """Return the zip code prefixes in `geolocation`, deduplicated to avoid join fan-out."""
    return materialize_if_large(
        project(geolocation, prefix="geolocation_zip_code_prefix").distinct()
    )


def deduplicate_sellers(sellers: DataFrame) -> DataFrame:
    """Keep the first record per seller and parse the zip code prefix as a number."""
    deduplicated = first_per_key(
        sellers.where("seller_id IS NOT NULL"), ["seller_id"], ORIGIN_COLUMNS
    )
    prefix_expr = (
        f"{parse_postal_prefix('seller_zip_code_prefix')} AS seller_zip_code_prefix"
    )
    return deduplicated.selectExpr(
        "seller_id", prefix_expr, "seller_city", "seller_state"
    )


def build_dim_seller(sellers: DataFrame, zip_prefixes: DataFrame) -> DataFrame:
    """Build the seller dimension, flagging whether each seller's zip code prefix is in `distinct_zip_prefixes`."""
    unique_sellers = deduplicate_sellers(sellers)
    return _with_geography_match(
        unique_sellers, zip_prefixes, "seller_zip_code_prefix", "seller_id"
    )


def build_identity_bridge(customers: DataFrame, zip_prefixes: DataFrame) -> DataFrame:
    """Map each customer record to its unique customer, with the same geography flag as `build_dim_seller`."""
    records = customers.selectExpr(
        *SOURCES["customers"].columns, *get_lineage_columns(customers)
    )
    return _with_geography_match(
        records, zip_prefixes, "customer_zip_code_prefix", "customer_id"
    )


def date_span(snapshot: Snapshot | Summaries) -> DataFrame:
    """Return one row with the `first_day` and `last_day` of all timestamp columns, reading each source at most once."""
    date_ranges = union_all(
        aggregate_table(snapshot[name], **bounds) for name, bounds in DAY_BOUNDS.items()
    )
    return aggregate(
        date_ranges,
        first_day="date_from_unix_date(min(earliest))",
        last_day="date_from_unix_date(max(latest))",
    )


def date(snapshot: Snapshot | Summaries) -> DataFrame:
    """Build the date dimension: one row per day in `date_span`, without gaps."""
    date_column = "calendar_date"
    return project(
        project(
            date_span(snapshot), calendar_date="explode(sequence(first_day, last_day))"
        ),
        f"{dates.date_key(date_column)} AS date_key",
        date_column,
        year=f"year({date_column})",
        quarter=dates.quarter_name(date_column),
        month=dates.month_key(date_column),
        month_number=f"month({date_column})",
        week=dates.monday_week(date_column),
        weekday=f"weekday({date_column}) + 1",
        is_weekend=dates.weekend_flag(date_column),
    )


def _with_geography_match(
    df: DataFrame, zip_prefixes: DataFrame, prefix_column: str, id_column: str
) -> DataFrame:
    flagged = flag_matched(
        df, zip_prefixes.toDF(prefix_column), prefix_column, "_matched", id_column
    )
    return project(
        flagged,
        *df.columns,
        geography_match_status="if(_matched, 'matched', 'unmatched')",
    )
