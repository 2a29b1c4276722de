"""Data quality gate for the star schema."""

from collections import ChainMap
from dataclasses import replace

from pyspark.sql import DataFrame

from tradeloom.functions.expressions import (
    MONEY_TOTAL,
    all_of,
    compact_key,
    literal,
    integer_sum,
)
from tradeloom.marketplace.dimensions import date_span
from tradeloom.marketplace.snapshot import CURRENCY, SOURCES, Snapshot
from tradeloom.marketplace.validation import SCORE_RANGE
from tradeloom.marketplace.warehouse import (
    BRIDGE,
    CONTROL_TOTALS,
    KEYS,
    Warehouse,
    summarize_sources,
)
from tradeloom.operators import checks
from tradeloom.operators.checks import Report, GateResult, aggregate_check_totals
from tradeloom.operators.concurrency import run_concurrently
from tradeloom.operators.frames import aggregate, project, union_all
from tradeloom.operators.joins import HotKeys, join_dimension
from tradeloom.operators.profiling import Relation
from tradeloom.operators.summaries import Summaries, summarize
from tradeloom.sources.store import Layer

# Warehouse tables that map one-to-one to the rows of a source table.
SOURCE_BY_TABLE = {
    "dim_product": "products",
    "dim_seller": "sellers",
    BRIDGE: "customers",
    "fact_orders": "orders",
    "fact_order_items": "order_items",
    "fact_payments": "payments",
    "fact_reviews": "reviews",
}

MAPPINGS = (
    Relation.on(
        "same_person_as_source",
        BRIDGE,
        "customers",
        "customer_id",
        "customer_unique_id",
    ),
    Relation.on(
        "same_person_as_record",
        "fact_orders",
        "customers",
        "customer_id",
        "customer_unique_id",
    ),
    Relation.on("person_known", BRIDGE, "dim_customer", "customer_unique_id"),
    Relation(
        "date_known",
        ("fact_orders", ("purchase_date_key",)),
        ("dim_date", ("date_key",)),
    ),
    Relation(
        "review_in_source",
        ("fact_reviews", ("source_review_id", "order_id")),
        ("reviews", ("review_id", "order_id")),
    ),
    Relation.on("status_in_source", "fact_orders", "orders", "order_status"),
    Relation.on("status_in_warehouse", "orders", "fact_orders", "order_status"),
)

# Maps each child fact table to its count and flag columns in `fact_orders`.
CHILD_FACTS = {
    "fact_order_items": ("item_count", "has_items"),
    "fact_payments": ("payment_record_count", "has_payment"),
    "fact_reviews": ("review_record_count", "has_review"),
}

_CURRENCY_RULE = {"currency": f"currency_code = {literal(CURRENCY)}"}
_MATCH_STATUS_RULE = {
    "match_status": "geography_match_status IN ('matched', 'unmatched')"
}
ROW_RULES = {
    "dim_customer": {
        "counts": "customer_record_count > 0 AND delivered_order_count BETWEEN 0 AND total_order_count"
    },
    "dim_product": {
        "translation_status": "category_translation_status IN ('translated', 'untranslated', 'missing')"
    },
    "dim_seller": _MATCH_STATUS_RULE,
    "dim_date": {
        "date_parts": "month_number BETWEEN 1 AND 12 AND weekday BETWEEN 1 AND 7 AND is_weekend IN (0, 1)"
    },
    BRIDGE: _MATCH_STATUS_RULE,
    "fact_orders": {
        **_CURRENCY_RULE,
        "flags": all_of(
            f"{flag} = int({count} > 0)" for count, flag in CHILD_FACTS.values()
        ),
    },
    "fact_order_items": _CURRENCY_RULE,
    "fact_payments": _CURRENCY_RULE,
}

# Checks in `totals` that expect a fact table's full row count, and the actual-value aggregates for some of them.
_EXPECT_ALL_ROWS = {
    "fact_orders": ("order_status",),
    "fact_order_items": ("item_links", "item_amounts", "child_counts"),
    "fact_payments": ("payment_links", "payment_amounts", "child_counts"),
    "fact_reviews": ("review_links", "review_scores", "review_keys", "child_counts"),
}
_ACTUAL_AGGREGATES = {
    "fact_orders": {
        # These statuses are specific to the shop, so they would indicate shop data leaking into the marketplace.
        "order_status": "count_if(order_status NOT IN ('completed', 'refunded'))",
        "child_counts": "sum(item_count + payment_record_count + review_record_count)",
    },
    "fact_order_items": {
        "item_amounts": "count_if(price_brl >= 0 AND freight_value_brl >= 0)"
    },
    "fact_payments": {"payment_amounts": "count_if(payment_value_brl >= 0)"},
    "fact_reviews": {"review_scores": f"count_if(review_score {SCORE_RANGE})"},
}


def quality_gate(
    raw: Snapshot, warehouse: Warehouse, raw_summaries: Summaries | None = None
) -> GateResult:
    """Check the warehouse for missing, duplicate and orphaned rows. Raises if a table is missing.

    The `totals` report reconciles row counts with the sources and checks that all fact rows have
    matching parents and in-range values. The `keys`, `mappings` and `rules` reports count violations.

    Pass `raw_summaries` to reuse a `summarize_sources` result. The returned summaries feed `control_totals`.
    """
    Layer(raw, {}).require(SOURCES)
    Layer(warehouse, {}).require(KEYS)
    spark = warehouse[BRIDGE].sparkSession
    source_summaries, summaries, recount_df, key_report, mapping_report = (
        run_concurrently(
            spark,
            lambda: raw_summaries or summarize_sources(raw),
            lambda: summarize(
                warehouse, {name: _required_aggregates(name) for name in KEYS}
            ),
            lambda: Report.of(_recount_children(warehouse)).frame(spark),
            lambda: Report.of(checks.key_violations(warehouse, KEYS)),
            lambda: Report.of(
                checks.foreign_key_violations(ChainMap(warehouse, raw), MAPPINGS)
            ),
        )
    )
    report_builders = {
        "totals": lambda: _check_totals(
            raw,
            source_summaries,
            summaries,
            recount_df,
            _count_review_keys(warehouse, summaries, key_report),
        ),
        "keys": lambda: key_report.frame(spark),
        "mappings": lambda: mapping_report.frame(spark),
        "rules": lambda: _check_rules(summaries, recount_df),
    }
    return replace(
        checks.evaluate_gate(spark, "warehouse quality gate", report_builders),
        summaries=summaries,
    )


def _required_aggregates(table: str) -> list[str]:
    """Return the table-level aggregates needed for a table's reconciliation, row rules and control total."""
    expected, actual = _expected_and_actual_aggregates(table)
    violation_exprs = checks.violation_count_expressions(ROW_RULES.get(table, {}))
    return [
        *expected.values(),
        *actual.values(),
        *violation_exprs.values(),
        CONTROL_TOTALS[table],
    ]


def _expected_and_actual_aggregates(
    table: str,
) -> tuple[dict[str, str], dict[str, str]]:
    """Return the aggregates that a table contributes to the expected and actual values in `totals`."""
    expected = dict.fromkeys(_EXPECT_ALL_ROWS.get(table, ()), "count(*)")
    if table == "fact_order_items":
        expected["gmv_join_safety"] = "sum(price_brl)"
    return expected, {f"rows:{table}": "count(*)", **_ACTUAL_AGGREGATES.get(table, {})}


def _count_review_keys(
    warehouse: Warehouse, summaries: Summaries, key_report: Report
) -> DataFrame:
    """Count distinct review keys, reusing the row count if `key_report` shows no null or duplicate keys."""
    if any(
        row.violations for row in key_report.rows if row.table_name == "fact_reviews"
    ):
        return aggregate_check_totals(
            warehouse["fact_reviews"],
            actual={"review_keys": f"count(DISTINCT {compact_key('review_id')})"},
        )
    return aggregate_check_totals(
        summaries["fact_reviews"], actual={"review_keys": "count(*)"}
    )


def _check_totals(
    raw: Snapshot,
    source_summaries: Summaries,
    summaries: Summaries,
    recount_df: DataFrame,
    review_key_count_df: DataFrame,
) -> DataFrame:
    partial_totals = [
        *(
            aggregate_check_totals(
                source_summaries[source], expected={f"rows:{table}": "count(*)"}
            )
            for table, source in SOURCE_BY_TABLE.items()
        ),
        # Run the distinct count separately, or the summary's other aggregates would be buffered and shuffled per customer.
        aggregate_check_totals(
            raw["customers"],
            expected={"rows:dim_customer": "count(DISTINCT customer_unique_id)"},
        ),
        aggregate_check_totals(
            date_span(source_summaries),
            expected={"rows:dim_date": "max(datediff(last_day, first_day) + 1)"},
        ),
        *(
            aggregate_check_totals(
                summaries[table], *_expected_and_actual_aggregates(table)
            )
            for table in KEYS
        ),
        review_key_count_df,
        aggregate_check_totals(
            recount_df,
            actual={
                "item_links": "sum(linked_items)",
                "gmv_join_safety": "sum(linked_price)",
                "payment_links": "sum(linked_payments)",
                "review_links": "sum(linked_reviews)",
            },
        ),
    ]
    return project(
        checks.combine_check_totals(partial_totals, MONEY_TOTAL),
        "*",
        status=checks.status("actual = expected"),
    )


def _check_rules(summaries: Summaries, recount_df: DataFrame) -> DataFrame:
    rule_reports = [
        checks.violations(
            name, summaries[name], checks.violation_count_expressions(rules)
        )
        for name, rules in ROW_RULES.items()
    ]
    child_count_report = checks.to_violation_report(
        recount_df, "'fact_orders'", "'child_counts'", "orders", "miscounted_orders"
    )
    return union_all([*rule_reports, child_count_report])


def _join_item_dimensions(warehouse: Warehouse) -> DataFrame:
    """Join order items to their dimensions as a report would, so duplicate dimension keys show up as join fan-out."""
    dimension_by_key = {"seller_id": "dim_seller", "product_id": "dim_product"}
    items_df = warehouse["fact_order_items"]
    hot_keys = HotKeys(items_df, *dimension_by_key)
    for join_key, dimension in dimension_by_key.items():
        items_df = join_dimension(
            items_df,
            warehouse[dimension].select(join_key),
            join_key,
            "order_id, order_item_id",
            keys_from=hot_keys,
        )
    return items_df


def _recount_children(warehouse: Warehouse) -> DataFrame:
    """Return one row: the order count, orders with mismatched child counts, and child totals after joining to orders."""
    tables = ["fact_orders", *CHILD_FACTS]
    count_columns = [column for column, _ in CHILD_FACTS.values()]
    tagged_df = union_all(
        project(
            warehouse[name],
            "order_id",
            _table=str(index),
            **{column: "0L" if index else column for column in count_columns},
        )
        for index, name in enumerate(tables)
    )
    joined_items_df = project(
        _join_item_dimensions(warehouse).where("order_id IS NOT NULL"),
        "order_id",
        "price_brl",
        _linked="true",
    )
    row_count_exprs = {
        name: f"count_if(_table = {index})" for index, name in enumerate(tables)
    }
    counts_match = all_of(
        f"{column} <=> {child}" for child, (column, _) in CHILD_FACTS.items()
    )
    per_order_df = aggregate(
        union_all([tagged_df, joined_items_df], fill_missing=True),
        f"{compact_key('order_id')} AS _order",
        **row_count_exprs,
        **{column: f"sum({column})" for column in count_columns},
        items="count(_linked)",
        price="sum(price_brl)",
    )
    return aggregate(
        per_order_df,
        orders=integer_sum("fact_orders"),
        miscounted_orders=f"count_if(fact_orders > 0 AND NOT {counts_match})",
        linked_items=integer_sum("items * fact_orders"),
        linked_price="sum(price * fact_orders)",
        linked_payments=integer_sum("fact_payments * fact_orders"),
        linked_reviews=integer_sum("fact_reviews * fact_orders"),
    )
