"""Data quality rules for the shop tables and the quality gates that count violations."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tradeloom.functions.expressions import (
    concat_matching_labels,
    all_of,
    any_null,
    literal,
    money,
    is_in,
)
from tradeloom.operators.checks import (
    GateResult,
    violation_count_expressions,
    evaluate_gate,
    key_violations,
    foreign_key_violations,
    status,
    violations,
)
from tradeloom.operators.frames import attach_row, project, to_rows, union_all
from tradeloom.operators.profiling import Relation
from tradeloom.shop.calendar import FISCAL_YEAR, FiscalYear
from tradeloom.shop.tables import COMPLETED, CURRENCY, REFUNDED, STATUSES, TABLES, Shop
from tradeloom.sources.tables import TableSpec

# SQL expressions for the expected value of each order amount column.
_PAID_AMOUNT = "quantity * unit_price - discount_amount"
EXPECTED_AMOUNTS = {
    "gross_amount": "quantity * unit_price",
    "net_sales": f"if({COMPLETED}, {_PAID_AMOUNT}, 0)",
    "refund_amount": f"if({REFUNDED}, {_PAID_AMOUNT}, 0)",
    "cost": f"if({COMPLETED}, cost, 0)",
}

# Minimum row counts for report segments and rankings to be meaningful.
MIN_ROW_COUNTS = {"products": 500, "users": 8000, "orders": 50000}

ORDER_FOREIGN_KEYS = (
    Relation.on("user_known", "orders", "users", "user_id"),
    Relation.on("product_known", "orders", "products", "product_id"),
)

REQUIRED_FIELDS = {
    "products": ("product_id", "product_name", "category", "price"),
    "users": ("user_id", "region"),
    "orders": ("order_id", "user_id", "product_id", "order_date", "status"),
    "ads": ("ad_date", "campaign_id", "impressions", "clicks", "spend"),
}

# Intentionally independent of the metric definitions. Net sales and profit are summed over all
# statuses here, so reconciliation also detects amounts on orders that aren't completed.
CONTROL_TOTALS_SQL = """
    SELECT
        coalesce(sum(CASE WHEN status IN ('completed', 'refunded') THEN gross_amount END), 0) AS gmv,
        coalesce(sum(net_sales), 0) AS net_sales,
        count(CASE WHEN status = 'completed' THEN order_id END) AS orders,
        coalesce(sum(net_sales) - sum(cost), 0) AS gross_profit,
        (SELECT try_divide(sum(clicks), sum(impressions)) FROM {ads}) AS ctr,
        (SELECT try_divide(sum(conversions), sum(clicks)) FROM {ads}) AS cvr,
        (SELECT try_divide(double(sum(attributed_revenue)), double(sum(spend))) FROM {ads}) AS roas
    FROM {orders}
"""


def build_row_rules(year: FiscalYear = FISCAL_YEAR) -> dict[str, dict[str, str]]:
    """Return row-level validation predicates, keyed by table and rule name."""
    date_rule_name = f"date_in_{year.last_day.year}"
    currency_rule_name = f"currency_{CURRENCY.lower()}"
    return {
        "products": {
            "price_positive": "price > 0",
            "rating_range": "rating BETWEEN 1 AND 5",
        },
        "users": {
            "region_present": "region IS NOT NULL",
            "propensity_range": "repeat_propensity BETWEEN 0 AND 1",
        },
        "orders": {
            "quantity_range": "quantity BETWEEN 1 AND 4",
            "gross_equation": f"gross_amount = {EXPECTED_AMOUNTS['gross_amount']}",
            "discount_range": "discount_amount BETWEEN 0 AND gross_amount",
            "status_known": is_in("status", STATUSES),
            "amounts_fit": all_of(
                f"{column} = {expected}"
                for column, expected in EXPECTED_AMOUNTS.items()
            ),
            date_rule_name: year.contains("order_date"),
            currency_rule_name: f"currency = {literal(CURRENCY)}",
        },
        "ads": {
            "clicks_within_impressions": "clicks <= impressions",
            "conversions_within_clicks": "conversions <= clicks",
            "amounts_not_negative": "spend >= 0 AND attributed_revenue >= 0",
            date_rule_name: year.contains("ad_date"),
            currency_rule_name: f"currency = {literal(CURRENCY)}",
        },
    }


def find_amount_mismatches(orders: DataFrame) -> DataFrame:
    """Return orders whose stored amounts are inconsistent with their quantity, price, discount and status."""
    mismatch_conditions = {
        column: f"{column} <> {expected}"
        for column, expected in EXPECTED_AMOUNTS.items()
    }
    return project(
        orders.where(f"NOT {build_row_rules()['orders']['amounts_fit']}"),
        "order_id",
        "status",
        expected_gross=money(EXPECTED_AMOUNTS["gross_amount"]),
        expected_net_sales=money(EXPECTED_AMOUNTS["net_sales"]),
        expected_refund=money(EXPECTED_AMOUNTS["refund_amount"]),
        expected_cost=money(EXPECTED_AMOUNTS["cost"]),
        mismatches=concat_matching_labels(mismatch_conditions),
    )


def run_quality_gate(
    shop: Shop,
    year: FiscalYear = FISCAL_YEAR,
    minimum_rows: Mapping[str, int] = MIN_ROW_COUNTS,
) -> GateResult:
    """Validate the shop tables and return a result with `rules`, `keys` and `fields` reports."""
    checks = {
        "rules": lambda: check_rules(shop, year, minimum_rows),
        "keys": lambda: check_keys(shop),
        "fields": lambda: check_required_fields(shop),
    }
    return evaluate_gate(shop["orders"].sparkSession, "shop quality gate", checks)


def check_rules(
    shop: Shop,
    year: FiscalYear = FISCAL_YEAR,
    minimum_rows: Mapping[str, int] = MIN_ROW_COUNTS,
) -> DataFrame:
    """Count violations of row-level rules, order foreign keys and minimum row counts."""
    count_exprs = {
        table: violation_count_expressions(rules)
        for table, rules in build_row_rules(year).items()
    }
    for table, minimum in minimum_rows.items():
        count_exprs[table]["minimum_rows"] = f"int(count(*) < {minimum})"
    violation_dfs = [
        violations(table, shop[table], count_exprs[table]) for table in count_exprs
    ]
    return union_all([*violation_dfs, foreign_key_violations(shop, ORDER_FOREIGN_KEYS)])


def check_keys(tables: Shop, specs: Mapping[str, TableSpec] = TABLES) -> DataFrame:
    """Count rows with a null or duplicate key."""
    return key_violations(tables, {name: spec.key for name, spec in specs.items()})


def check_required_fields(shop: Shop) -> DataFrame:
    """Count rows with a null in any required field."""
    return union_all(
        violations(
            table, shop[table], {"required_fields": f"count_if({any_null(fields)})"}
        )
        for table, fields in REQUIRED_FIELDS.items()
    )


def reconcile_kpis(
    reported_kpis: DataFrame, orders: DataFrame, ads: DataFrame
) -> GateResult:
    """Reconcile seven reported KPIs against control totals and return a result with a `figures` report."""
    spark = orders.sparkSession
    control_totals = spark.sql(CONTROL_TOTALS_SQL, orders=orders, ads=ads)
    joined = attach_row(
        project(control_totals, control="struct(*)"),
        reported_kpis.selectExpr(*control_totals.columns),
    )
    comparisons = [
        (literal(name), f"double({name})", f"double(control.{name})")
        for name in control_totals.columns
    ]
    tolerance = "0.02 + 1e-9 * abs(reported_value)"
    within_tolerance = f"reported_value <=> control_value OR abs(reported_value - control_value) <= {tolerance}"
    report = project(
        to_rows(joined, ("metric", "reported_value", "control_value"), comparisons),
        "*",
        status=status(within_tolerance),
    )
    return evaluate_gate(
        spark, "reconciliation of the headline figures", {"figures": lambda: report}
    )
