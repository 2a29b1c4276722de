"""Customer analytics: recency, frequency and monetary (RFM) scores, segments and repeat-purchase cohorts."""

from pyspark.sql import DataFrame

from tradeloom.functions.dates import month_key, month_start
from tradeloom.functions.expressions import case_when, literal, money_sum, ratio
from tradeloom.marketplace.snapshot import DELIVERED
from tradeloom.operators.frames import aggregate, attach_row, project, to_rows
from tradeloom.operators.ranking import Tiling, with_tiles
from tradeloom.sources.workspace import checkpoint_frame

# Segment rules are evaluated in order; the first match wins.
SEGMENT_RULES = {
    "Champions": "r_score >= 4 AND f_score >= 4 AND m_score >= 4",
    "Loyal Customers": "r_score >= 3 AND f_score >= 4",
    "Potential Loyalists": "r_score >= 4 AND f_score IN (2, 3)",
    "New Customers": "r_score >= 4 AND f_score = 1",
    "Big Spenders": "m_score >= 4 AND f_score >= 2",
    "At Risk": "r_score <= 2 AND f_score >= 3",
    "Hibernating": "r_score <= 2 AND f_score <= 2",
}
DEFAULT_SEGMENT = "Needs Attention"

# Input expressions for the percent-rank scores, and the expression for the frequency score.
RANKED_SCORE_INPUTS = {
    "r_score": "unix_date(last_purchase_date)",
    "m_score": "monetary_value_brl",
}
F_SCORE = "int(least(frequency, 5))"


def purchase_history(order_level: DataFrame) -> DataFrame:
    """Aggregate delivered orders into each customer's last purchase date, order count and total item price."""
    return aggregate(
        order_level.where(DELIVERED),
        "customer_unique_id",
        last_purchase_date="date(max(purchase_timestamp))",
        frequency="count(*)",
        monetary_value_brl=money_sum("merchandise_gmv_brl"),
    )


def score_rfm(order_level: DataFrame) -> DataFrame:
    """Compute RFM scores from 1 to 5 for each customer and assign a segment.

    Recency and monetary scores use percent rank across all customers, so ties get the same score. Most customers
    order only once, which would make frequency ranks meaningless, so that score is the order count capped at 5.
    """
    history = checkpoint_frame(purchase_history(order_level))
    scored = project(
        with_tiles(history, RANKED_SCORE_INPUTS, Tiling.PERCENT_RANK),
        "*",
        f_score=F_SCORE,
    )
    return attach_row(
        scored, aggregate(history, as_of_date="date_add(max(last_purchase_date), 1)")
    ).selectExpr(
        "customer_unique_id",
        "as_of_date",
        "last_purchase_date",
        "datediff(as_of_date, last_purchase_date) AS recency_days",
        "frequency",
        "monetary_value_brl",
        "int(frequency >= 2) AS is_repeat_customer",
        "r_score",
        "f_score",
        "m_score",
        "100 * r_score + 10 * f_score + m_score AS rfm_score",
        f"{case_when(SEGMENT_RULES, DEFAULT_SEGMENT)} AS rfm_segment",
    )


def summarize_segments(rfm_scores: DataFrame) -> DataFrame:
    """Summarize the size, repeat purchase rate and monetary value of each segment from `score_rfm`."""
    segment_metrics = aggregate(
        rfm_scores,
        "rfm_segment",
        customers="count(*)",
        repeat_customers="sum(is_repeat_customer)",
        repeat_purchase_rate="avg(is_repeat_customer)",
        average_recency_days="avg(recency_days)",
        average_frequency="avg(frequency)",
        total_monetary_value_brl=money_sum("monetary_value_brl"),
        average_monetary_value_brl=ratio("sum(monetary_value_brl)", "count(*)"),
    )
    # The unpartitioned window is safe: there is one row per segment, so at most eight.
    return project(
        segment_metrics, "*", customer_share="customers / sum(customers) OVER ()"
    )


def approx_cutpoints(
    order_level: DataFrame,
    percentiles: tuple[int, ...] = (20, 40, 60, 80),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate the score thresholds in one pass, with a relative rank error of at most 1/`accuracy`."""

    def approx_quantiles(expr: str) -> str:
        return f"percentile_approx(double({expr}), array({', '.join(str(p / 100) for p in percentiles)}), {accuracy})"

    # Recency is a constant minus the last purchase day, so the constant can be added after aggregation.
    quantiles = aggregate(
        purchase_history(order_level),
        customers="count(*)",
        as_of_day="unix_date(max(last_purchase_date)) + 1",
        negated_days=approx_quantiles("-unix_date(last_purchase_date)"),
        amounts=approx_quantiles("monetary_value_brl"),
    )
    rows = [
        (literal(metric), str(percentile), "customers", cutpoint)
        for index, percentile in enumerate(percentiles)
        for metric, cutpoint in (
            ("recency_days", f"as_of_day + negated_days[{index}]"),
            ("monetary_value_brl", f"amounts[{index}]"),
        )
    ]
    return to_rows(
        quantiles.where("customers > 0"),
        ("metric", "percent", "customers", "cutpoint"),
        rows,
    )


def second_order_cohorts(order_fact: DataFrame) -> DataFrame:
    """Compute repeat-purchase conversion and days to second order for each monthly first-purchase cohort."""
    # Pre-aggregate by customer and day to bound the window partition size, even for very active customers.
    daily_orders = aggregate(
        order_fact.where(DELIVERED),
        "customer_unique_id",
        "date(purchase_timestamp) AS day",
        orders="count(*)",
    )
    window = "OVER (PARTITION BY customer_unique_id ORDER BY day)"
    first_purchases = project(
        daily_orders,
        "day",
        place=f"row_number() {window}",
        gap=f"if(orders > 1, 0, datediff(lead(day) {window}, day))",
    ).where("place = 1")
    cohorts = aggregate(
        first_purchases,
        f"{month_start('day')} AS month",
        customers="count(*)",
        repeat_customers="count(gap)",
        within_30_days="count_if(gap <= 30)",
        within_60_days="count_if(gap <= 60)",
        conversion_rate="count(gap) / count(*)",
        average_gap_days="avg(gap)",
    )
    return cohorts.selectExpr(
        f"{month_key('month')} AS cohort_month", "* EXCEPT (month)"
    )
