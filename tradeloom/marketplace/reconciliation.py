"""Quality gate that reconciles the marts against the fact tables.

Expected values are computed directly from the facts. They are aggregated independently of the marts, so
that the same bug can't affect both sides and go undetected.
"""

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from tradeloom.functions.dates import month_start
from tradeloom.functions.expressions import compact_key, literal, is_in
from tradeloom.marketplace import definitions
from tradeloom.marketplace.mart_rules import declared_rules
from tradeloom.marketplace.marts import (
    CATEGORY,
    KEYS,
    MONTHLY,
    OVERVIEW,
    RFM,
    SEGMENTS,
    Marts,
    category_id,
)
from tradeloom.marketplace.snapshot import CANCELED, DELIVERED
from tradeloom.marketplace.warehouse import Warehouse
from tradeloom.operators.checks import (
    GateResult,
    combine_check_totals,
    violation_count_expressions,
    evaluate_gate,
    key_violations,
    status,
    aggregate_check_totals,
    violations,
)
from tradeloom.operators.frames import aggregate, project, union_all
from tradeloom.operators.joins import HotKeys, join_dimension
from tradeloom.operators.summaries import Summaries, summarize
from tradeloom.sources.tables import memoize
from tradeloom.sources.workspace import checkpoint_frame

# Status for rule violations that don't fail the build.
WARNING_STATUS = "noted"

# Table name -> rule name -> aggregate expression that counts the rule's violations.
_Rules = Mapping[str, Mapping[str, str]]

_ADDITIVE_MEASURES = (
    "total_placed_orders",
    "orders",
    "canceled_orders",
    "merchandise_gmv_brl",
    "paid_value_brl",
    "units_sold",
    "freight_value_brl",
)


def _sum_expressions(*measures: str) -> dict[str, str]:
    return {measure: f"sum({measure})" for measure in measures}


# Mart -> (table name, aggregate expression for each measure).
MART_TOTALS = {
    "overview": (
        OVERVIEW,
        _sum_expressions(
            *_ADDITIVE_MEASURES,
            "average_review_score",
            "purchasing_customers",
            "repeat_customers",
        ),
    ),
    "monthly": (MONTHLY, _sum_expressions(*_ADDITIVE_MEASURES)),
    "category": (
        CATEGORY,
        _sum_expressions("merchandise_gmv_brl", "units_sold", "freight_value_brl"),
    ),
    "rfm": (
        RFM,
        {
            "purchasing_customers": "count(*)",
            "repeat_customers": "sum(is_repeat_customer)",
            "merchandise_gmv_brl": "sum(monetary_value_brl)",
            "orders": "sum(frequency)",
        },
    ),
    "segments": (
        SEGMENTS,
        {
            "purchasing_customers": "sum(customers)",
            "repeat_customers": "sum(repeat_customers)",
            "merchandise_gmv_brl": "sum(total_monetary_value_brl)",
        },
    ),
}


def reconciliation_gate(warehouse: Warehouse, marts: Marts) -> GateResult:
    """Reconcile the marts and the metric dictionary.

    The `totals` report compares each mart with the facts; `keys`, `recounts` and `rules` count violations.
    The result's summaries contain each table's row count and its `MART_TOTALS`.
    """
    warning_rules = {name: declared_rules(name, marts[name]) for name in KEYS}
    rules = {
        name: {**exprs, **warning_rules.get(name, {})}
        for name, exprs in _build_rules(warehouse).items()
    }
    totals = dict(MART_TOTALS.values())
    summaries = summarize(
        marts,
        {
            name: [*exprs.values(), *totals.get(name, {}).values()]
            for name, exprs in rules.items()
        },
    )
    get_buyers = memoize(lambda: checkpoint_frame(_aggregate_buyers(warehouse)))
    get_product_sales = memoize(
        lambda: checkpoint_frame(_aggregate_product_sales(warehouse))
    )
    reports = {
        "totals": lambda: _check_totals(
            warehouse, summaries, sold=get_product_sales(), buyers=get_buyers()
        ),
        "recounts": lambda: _check_recounts(
            warehouse, marts, buyers=get_buyers(), sold=get_product_sales()
        ),
        "keys": lambda: key_violations(
            marts, {**KEYS, definitions.TABLE: definitions.KEY}
        ),
        "rules": lambda: _check_rules(summaries, rules, warning_rules),
    }
    return replace(
        evaluate_gate(
            warehouse["fact_orders"].sparkSession, "mart reconciliation", reports
        ),
        summaries=summaries,
    )


def check_monthly(
    warehouse: Warehouse, monthly: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the gate's `totals` report for the monthly mart only.

    `fact_orders` is read more than once, so materialize it first if it is expensive to compute.
    `hot_keys` provides the skewed order IDs in the order items.
    """
    return _check_totals(
        warehouse,
        {MONTHLY: monthly},
        _aggregate_buyers(warehouse),
        _aggregate_product_sales(warehouse, hot_keys),
    )


def _check_totals(
    warehouse: Warehouse, marts: Marts | Summaries, buyers: DataFrame, sold: DataFrame
) -> DataFrame:
    """Compare each mart's totals with those of the fact tables."""
    marts_to_check = {
        mart: (table, totals)
        for mart, (table, totals) in MART_TOTALS.items()
        if table in marts
    }
    check_totals = [
        aggregate_check_totals(
            marts[table],
            actual={f"{mart}.{name}": expr for name, expr in totals.items()},
        )
        for mart, (table, totals) in marts_to_check.items()
    ]

    def add_expected_totals(get_df: Callable[[], DataFrame], **measures: str) -> None:
        checks = {
            f"{mart}.{name}": expr
            for mart, (_, totals) in marts_to_check.items()
            for name, expr in measures.items()
            if name in totals
        }
        if checks:
            check_totals.append(aggregate_check_totals(get_df(), expected=checks))

    add_expected_totals(
        lambda: warehouse["fact_orders"],
        total_placed_orders="count(*)",
        orders=f"count_if({DELIVERED})",
        canceled_orders=f"count_if({CANCELED})",
    )
    add_expected_totals(
        lambda: buyers,
        purchasing_customers="count(*)",
        repeat_customers="count_if(purchases > 1)",
    )
    add_expected_totals(
        lambda: sold,
        merchandise_gmv_brl="sum(price)",
        freight_value_brl="sum(freight)",
        units_sold="sum(units)",
    )
    review_columns = {"fact_reviews": "review_score"} if OVERVIEW in marts else {}
    add_expected_totals(
        lambda: _aggregate_per_order(
            warehouse, fact_payments="payment_value_brl", **review_columns
        ),
        paid_value_brl="sum(delivered * fact_payments.total)",
        average_review_score="try_divide(sum(delivered * fact_reviews.total), sum(delivered * fact_reviews.filled))",
    )
    return project(
        combine_check_totals(check_totals, "double"),
        mart="split_part(check_name, '.', 1)",
        measure="split_part(check_name, '.', 2)",
        mart_value="actual",
        fact_value="expected",
        status=status("abs(actual - expected) <= greatest(1e-6, 1e-9 * abs(expected))"),
    )


def _check_recounts(
    warehouse: Warehouse, marts: Marts, buyers: DataFrame, sold: DataFrame
) -> DataFrame:
    """Verify each buyer's order count and last purchase date, and the monthly and category mart row counts."""
    recount_rules = violation_count_expressions(
        {"recount": "frequency = purchases AND last_purchase_date = last_day"}
    )
    rfm = _with_compact_key(marts[RFM], "customer_unique_id")
    products = _with_compact_key(warehouse["dim_product"], "product_id")
    categories = (
        products.join(sold, "product_id")
        .selectExpr(category_id("category_pt"))
        .distinct()
    )
    months = (
        warehouse["fact_orders"]
        .selectExpr(month_start("purchase_timestamp"))
        .distinct()
    )
    return union_all(
        [
            violations(
                RFM, rfm.join(buyers, "customer_unique_id", "full"), recount_rules
            ),
            _check_row_count(MONTHLY, marts[MONTHLY], months),
            _check_row_count(CATEGORY, marts[CATEGORY], categories),
        ]
    )


def _check_rules(
    summaries: Summaries, rules: _Rules, warning_rules: _Rules
) -> DataFrame:
    """Count violations of all `rules`. Those also in `warning_rules` produce a warning instead of a failure."""
    violation_counts = union_all(
        violations(name, summaries[name], exprs) for name, exprs in rules.items()
    )
    is_warning = is_in(
        "rule_name",
        {rule for table_rules in warning_rules.values() for rule in table_rules},
    )
    return project(
        violation_counts,
        "* EXCEPT (status)",
        status=f"if(violations > 0 AND {is_warning}, '{WARNING_STATUS}', status)",
    )


def _build_rules(warehouse: Warehouse) -> dict[str, Mapping[str, str]]:
    """Build per-table aggregates that count out-of-range values, shares not summing to 1 and missing definitions."""
    # The warehouse gate validates individual scores; any average must lie between their min and max.
    min_score, max_score = aggregate(
        warehouse["fact_reviews"], low="min(review_score)", high="max(review_score)"
    ).first()

    def build_range_rules(
        lower: object, upper: object, *columns: str
    ) -> dict[str, str]:
        return {
            name: f"count_if({name} NOT BETWEEN {literal(lower)} AND {literal(upper)})"
            for name in columns
        }

    review_rules = build_range_rules(min_score, max_score, "average_review_score")
    is_known_metric = is_in(
        "metric_name", [metric.metric_name for metric in definitions.METRICS]
    )
    return {
        OVERVIEW: {
            "row_count": "abs(count(*) - 1)",
            **build_range_rules(0, 1, "repeat_purchase_rate", "cancel_rate"),
            **review_rules,
        },
        MONTHLY: {**build_range_rules(0, 1, "cancel_rate"), **review_rules},
        CATEGORY: {**build_range_rules(0, 1, "low_rating_rate"), **review_rules},
        RFM: {
            **build_range_rules(1, 5, "r_score", "f_score", "m_score"),
            **violation_count_expressions(
                {
                    "rfm_score": "rfm_score = 100 * r_score + 10 * f_score + m_score",
                    "recency": "recency_days > 0",
                }
            ),
            "one_as_of_date": "int(NOT min(as_of_date) <=> max(as_of_date))",
        },
        SEGMENTS: {
            **build_range_rules(0, 1, "repeat_purchase_rate", "customer_share"),
            "shares_sum_to_one": "int(abs(coalesce(sum(customer_share), 1) - 1) > 1e-9)",
        },
        definitions.TABLE: {
            "complete": f"{len(definitions.METRICS)} - count(DISTINCT if({is_known_metric}, metric_name, NULL))"
        },
    }


def _aggregate_buyers(warehouse: Warehouse) -> DataFrame:
    delivered_orders = _with_compact_key(
        warehouse["fact_orders"].where(DELIVERED), "customer_unique_id"
    )
    return aggregate(
        delivered_orders,
        "customer_unique_id",
        purchases="count(*)",
        last_day="max(date(purchase_timestamp))",
    )


def _aggregate_product_sales(
    warehouse: Warehouse, hot_keys: HotKeys | None = None
) -> DataFrame:
    delivered_orders = warehouse["fact_orders"].where(DELIVERED).select("order_id")
    items = _with_compact_key(warehouse["fact_order_items"], "product_id")
    items = join_dimension(
        items, delivered_orders, "order_id", "order_item_id", keys_from=hot_keys
    )
    return aggregate(
        items,
        "product_id",
        units="count(*)",
        price="sum(price_brl)",
        freight="sum(freight_value_brl)",
    )


def _with_compact_key(df: DataFrame, key: str) -> DataFrame:
    """Replace the `key` column with its `compact_key` encoding."""
    return project(df, f"* EXCEPT ({key})", **{key: compact_key(key)})


def _aggregate_per_order(warehouse: Warehouse, **columns: str) -> DataFrame:
    """Aggregate the given column of each named fact table by order ID.

    Each fact yields a struct of the column's sum (`total`) and non-null count (`filled`).
    `delivered` is the number of delivered orders with that ID.
    """
    orders = project(
        warehouse["fact_orders"].where(DELIVERED), "order_id", _delivered="true"
    )
    child_facts = [
        warehouse[fact].select("order_id", column) for fact, column in columns.items()
    ]
    return aggregate(
        union_all([orders, *child_facts], fill_missing=True).where(
            "order_id IS NOT NULL"
        ),
        f"{compact_key('order_id')} AS _order",
        delivered="count(_delivered)",
        **{
            fact: f"struct(sum({column}) AS total, count({column}) AS filled)"
            for fact, column in columns.items()
        },
    )


def _check_row_count(name: str, mart: DataFrame, expected_rows: DataFrame) -> DataFrame:
    signed_rows = project(mart, surplus="1").unionByName(
        project(expected_rows, surplus="-1")
    )
    return violations(
        name, signed_rows, {"row_count": "abs(coalesce(sum(surplus), 0))"}
    )
