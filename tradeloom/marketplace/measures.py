"""Measures and headline findings for the marketplace report, computed from the marts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tradeloom.functions.expressions import arg_max, literal, is_in, ratio
from tradeloom.functions.text import format_percent, format_millions
from tradeloom.marketplace.marts import (
    CATEGORY,
    MONTHLY,
    OVERVIEW,
    RFM,
    SEGMENTS,
    Marts,
)
from tradeloom.marketplace.snapshot import CURRENCY
from tradeloom.operators.frames import (
    aggregate,
    attach_row,
    summarize_findings,
    project,
    to_rows,
    union_all,
)
from tradeloom.operators.measures import Chart, MeasureGroup, Model, Selection

OVERVIEW_MEASURES = {
    "merchandise_gmv": "sum(merchandise_gmv_brl)",
    "orders": "sum(orders)",
    "purchasing_customers": "sum(purchasing_customers)",
    "repeat_customers": "sum(repeat_customers)",
    "aov": "avg(aov_brl)",
    "repeat_purchase_rate": "avg(repeat_purchase_rate)",
    "review_score": "avg(average_review_score)",
    "canceled_orders": "sum(canceled_orders)",
    "cancel_rate": "avg(cancel_rate)",
    "freight_value": "sum(freight_value_brl)",
    "freight_ratio": ratio("sum(freight_value_brl)", "sum(merchandise_gmv_brl)"),
}

# The averages below are unweighted across months or categories. The marts' own metrics are weighted.
MONTHLY_MEASURES = {
    "monthly_gmv": "sum(merchandise_gmv_brl)",
    "monthly_orders": "sum(orders)",
    "monthly_review_score": "avg(average_review_score)",
    "monthly_cancel_rate": ratio("sum(canceled_orders)", "sum(total_placed_orders)"),
}

CATEGORY_MEASURES = {
    "category_gmv": "sum(merchandise_gmv_brl)",
    "category_orders": "sum(orders)",
    "category_units": "sum(units_sold)",
    "category_item_price": "avg(average_item_price_brl)",
    "category_freight": "sum(freight_value_brl)",
    "category_freight_ratio": ratio(
        "sum(freight_value_brl)", "sum(merchandise_gmv_brl)"
    ),
    "category_review_score": "avg(average_review_score)",
    "category_low_rating_rate": "avg(low_rating_rate)",
}

RFM_MEASURES = {
    "rfm_customers": "count(*)",
    "rfm_repeat_customers": "sum(is_repeat_customer)",
    "rfm_repeat_rate": "avg(is_repeat_customer)",
    "rfm_average_recency": "avg(recency_days)",
    "rfm_average_frequency": "avg(frequency)",
    "rfm_average_monetary": ratio("sum(monetary_value_brl)", "count(*)"),
    "rfm_monetary": "sum(monetary_value_brl)",
}

CHARTS = {
    "headline": Chart(None, list(OVERVIEW_MEASURES)),
    "months": Chart("month_key", list(MONTHLY_MEASURES)),
    "categories": Chart("category_display_name", list(CATEGORY_MEASURES)),
    "segments": Chart("rfm_segment", list(RFM_MEASURES)),
}


def report_model(marts: Marts) -> Model:
    """Build the report's semantic model. The marts have no relationships, so a selection filters only its own mart."""
    return Model(
        [
            MeasureGroup(lambda _: marts[OVERVIEW], (), OVERVIEW_MEASURES),
            MeasureGroup(
                lambda _: project(
                    marts[MONTHLY], "*", year="int(substring_index(month_key, '-', 1))"
                ),
                ("year", "month_key"),
                MONTHLY_MEASURES,
            ),
            MeasureGroup(
                lambda _: marts[CATEGORY],
                ("category_id", "category_display_name", "category_translation_status"),
                CATEGORY_MEASURES,
            ),
            MeasureGroup(lambda _: marts[RFM], ("rfm_segment",), RFM_MEASURES),
        ]
    )


def evaluate_selections(
    marts: Marts, measures: Sequence[str], selections: Mapping[str, Selection]
) -> DataFrame:
    """Evaluate each measure under each named selection, returning rows of `selection`, `measure` and `value`."""
    model = report_model(marts)
    results = []
    for group in model.groups:
        names = [name for name in measures if name in group.measures]
        for label, selection in selections.items() if names else ():
            rows = [
                (literal(label), literal(name), f"double({name})") for name in names
            ]
            results.append(
                to_rows(
                    model.evaluate(names, selection=selection),
                    ("selection", "measure", "value"),
                    rows,
                )
            )
    return union_all(results)


def headline_findings(
    marts: Marts, min_rating_orders: int = 1000, min_freight_orders: int = 500
) -> DataFrame:
    """Compute the report's headline findings.

    Low-volume categories are excluded from the rating and freight rankings because their metrics are too noisy.
    """
    gmv_col = "merchandise_gmv_brl"
    category_findings = {
        "top_category": arg_max(gmv_col, "category_id"),
        "worst_rated_category": arg_max(
            "low_rating_rate", "category_id", f"orders >= {min_rating_orders}"
        ),
        "highest_freight_category": arg_max(
            "freight_ratio", "category_id", f"orders >= {min_freight_orders}"
        ),
    }
    overall_metrics = {
        "repeat_rate": "max(repeat_purchase_rate)",
        "payment_gap": f"max(paid_value_brl - {gmv_col} - freight_value_brl)",
    }
    is_one_time_buyer = is_in("rfm_segment", ["Hibernating", "New Customers"])
    concentration = {
        "two_segment_share": f"coalesce(sum(customer_share) FILTER (WHERE {is_one_time_buyer}), 0)"
    }
    return union_all(
        [
            summarize_findings(marts[CATEGORY], "finding", picks=category_findings),
            summarize_findings(
                marts[MONTHLY],
                "finding",
                picks={"best_month": arg_max(gmv_col, "month_key")},
            ),
            summarize_findings(marts[OVERVIEW], "finding", figures=overall_metrics),
            summarize_findings(marts[SEGMENTS], "finding", figures=concentration),
        ]
    )


def page_conclusions(marts: Marts, min_rating_orders: int = 1000) -> DataFrame:
    """Return the summary `sentence` for each report `page`, or null where there is no finding.

    Categories are grouped by display name, so those that share an English name are merged.
    """
    name_col = "category_display_name"
    categories = report_model(marts).evaluate(
        ["category_gmv", "category_orders", "category_low_rating_rate"], [name_col]
    )
    category_findings = aggregate(
        categories,
        leader=arg_max("category_gmv", name_col),
        leader_gmv="max(category_gmv)",
        weakest=arg_max(
            "category_low_rating_rate",
            name_col,
            f"category_orders >= {min_rating_orders}",
        ),
    )
    sentences = {
        "overview": f"""orders || ' delivered orders sold ' || {format_millions("merchandise_gmv_brl", CURRENCY)}
            || ' of goods, and ' || {format_percent("repeat_purchase_rate")} || ' of buyers came back.'""",
        "categories": f"leader.subject || ' leads with ' || {format_millions('leader_gmv', CURRENCY)} || '.'",
        "customers": "repeat_customers || ' of ' || purchasing_customers || ' buyers ordered at least twice.'",
        "experience": f"weakest.subject || ' has the most low ratings, at ' || {format_percent('weakest.value')} || '.'",
    }
    rows = [(literal(page), sentence) for page, sentence in sentences.items()]
    return to_rows(
        attach_row(marts[OVERVIEW], category_findings), ("page", "sentence"), rows
    )
