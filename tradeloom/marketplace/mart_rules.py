"""Data quality rules for mart columns. Violations are reported but never fail a build."""

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from tradeloom.functions.expressions import any_null, any_of, literal, ratio
from tradeloom.marketplace.marts import (
    CATEGORY,
    MONTHLY,
    OVERVIEW,
    RFM,
    SEGMENTS,
    Marts,
)
from tradeloom.marketplace.snapshot import CURRENCY
from tradeloom.operators.checks import violations
from tradeloom.operators.frames import union_all

SHORT_NAMES = {
    OVERVIEW: "overview",
    MONTHLY: "monthly",
    CATEGORY: "category",
    RFM: "rfm",
    SEGMENTS: "segments",
}
NULLABLE_COLUMNS = (
    "average_review_score",
    "low_rating_rate",
    "category_pt",
    "category_en",
)

# Denominator column of the repeat purchase rate, for each mart that reports it.
_CUSTOMER_COUNT_COLUMNS = {OVERVIEW: "purchasing_customers", SEGMENTS: "customers"}


def declared_rules(name: str, mart: DataFrame) -> dict[str, str]:
    """Map each of a mart's rules to an aggregate that counts violating rows. Nulls violate only `not_null`."""
    fields = [field for field in mart.schema if not field.name.startswith("_")]
    violation_conditions = {
        "not_negative": any_of(
            f"{field.name} < 0"
            for field in fields
            if isinstance(field.dataType, NumericType)
        ),
        "not_null": any_null(
            field.name for field in fields if field.name not in NULLABLE_COLUMNS
        ),
    }
    if "currency_code" in mart.columns:
        violation_conditions["currency_brl"] = f"currency_code <> {literal(CURRENCY)}"
    if name in _CUSTOMER_COUNT_COLUMNS:
        violation_conditions["repeat_rate_ratio"] = (
            f"abs(repeat_purchase_rate - {ratio('repeat_customers', _CUSTOMER_COUNT_COLUMNS[name])}) > 1e-6"
        )
    return {
        rule: f"count_if({condition})"
        for rule, condition in violation_conditions.items()
    }


def check_rules(marts: Marts) -> DataFrame:
    """Return checked and violating row counts per `mart` and rule, scanning each mart once."""
    reports = (
        violations(alias, marts[name], declared_rules(name, marts[name]))
        for name, alias in SHORT_NAMES.items()
    )
    return union_all(reports).withColumnRenamed("table_name", "mart")
