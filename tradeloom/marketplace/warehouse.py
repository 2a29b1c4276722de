"""Tables, primary keys and control totals of the marketplace star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tradeloom.functions.expressions import MONEY_TOTAL, literal
from tradeloom.marketplace import dimensions, facts
from tradeloom.marketplace.snapshot import SOURCES, Snapshot
from tradeloom.operators.frames import project, union_all
from tradeloom.operators.summaries import Summaries, aggregate_table, summarize
from tradeloom.sources.tables import LazyTables, memoize

Warehouse = Mapping[str, DataFrame]

BRIDGE = "bridge_customer_identity"

KEYS = {
    "dim_customer": ("customer_unique_id",),
    "dim_product": ("product_id",),
    "dim_seller": ("seller_id",),
    "dim_date": ("date_key",),
    BRIDGE: ("customer_id",),
    "fact_orders": ("order_id",),
    "fact_order_items": ("order_id", "order_item_id"),
    "fact_payments": ("order_id", "payment_sequential"),
    "fact_reviews": ("review_id",),
}

# One aggregate per table, to detect differences between builds with matching row counts.
CONTROL_TOTALS = {
    "dim_customer": "sum(delivered_order_count)",
    "dim_product": "count_if(category_translation_status = 'translated')",
    "dim_seller": "count_if(geography_match_status = 'matched')",
    "dim_date": "sum(is_weekend)",
    BRIDGE: "count_if(geography_match_status = 'matched')",
    "fact_orders": "sum(item_count)",
    "fact_order_items": "sum(price_brl)",
    "fact_payments": "sum(payment_value_brl)",
    "fact_reviews": "sum(review_score)",
}


def summarize_sources(raw: Snapshot) -> Summaries:
    """Summarize each source's row count and date range, for reuse by the date dimension and the quality gate."""
    return summarize(
        raw, {name: dimensions.DAY_BOUNDS.get(name, {}).values() for name in SOURCES}
    )


def warehouse_tables(
    raw: Snapshot, raw_summaries: Summaries | None = None
) -> Warehouse:
    """Return the nine warehouse tables, built lazily from the sources."""
    get_zip_prefixes = memoize(
        lambda: dimensions.distinct_zip_prefixes(raw["geolocation"])
    )
    return LazyTables(
        {
            "dim_customer": lambda: dimensions.build_dim_customer(
                raw["customers"], raw["orders"]
            ),
            "dim_product": lambda: dimensions.build_dim_product(
                raw["products"], raw["category_translation"]
            ),
            "dim_seller": lambda: dimensions.build_dim_seller(
                raw["sellers"], get_zip_prefixes()
            ),
            "dim_date": lambda: dimensions.date(raw_summaries or raw),
            BRIDGE: lambda: dimensions.build_identity_bridge(
                raw["customers"], get_zip_prefixes()
            ),
            "fact_orders": lambda: facts.orders(raw),
            "fact_order_items": lambda: facts.items(raw["order_items"]),
            "fact_payments": lambda: facts.build_fact_payments(raw["payments"]),
            "fact_reviews": lambda: facts.build_fact_reviews(raw["reviews"]),
        }
    )


def control_totals(warehouse: Warehouse | Summaries) -> DataFrame:
    """Return the row count and control total of each warehouse table."""
    return union_all(
        project(
            aggregate_table(warehouse[name], _rows="count(*)", _total=total_expr),
            table_name=literal(name),
            row_count="_rows",
            control_total=f"CAST(coalesce(_total, 0) AS {MONEY_TOTAL})",
        )
        for name, total_expr in CONTROL_TOTALS.items()
    )
