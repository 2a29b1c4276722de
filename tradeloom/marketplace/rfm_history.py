"""Month-end RFM snapshots and month-over-month segment transitions."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from tradeloom.functions.dates import month_key, month_start
from tradeloom.functions.expressions import case_when, literal, money, money_sum, is_in
from tradeloom.marketplace.customers import (
    F_SCORE,
    DEFAULT_SEGMENT,
    RANKED_SCORE_INPUTS,
    SEGMENT_RULES,
)
from tradeloom.marketplace.snapshot import DELIVERED
from tradeloom.operators.frames import aggregate, project
from tradeloom.operators.ranking import Tiling, with_group_tiles

NEW_SEGMENT = "(new)"
NOT_BACKFILLED_SEGMENT = "(not filled)"

_CUSTOMER_WINDOW = "(PARTITION BY customer_unique_id ORDER BY month)"


def running_totals(order_level: DataFrame) -> DataFrame:
    """Compute each buyer's running totals per purchase `month`, with their next purchase month as `next_month`.

    Orders are pre-aggregated by month, so even the most active buyer's window has at most one row per month.
    """
    monthly_totals = aggregate(
        order_level.where(DELIVERED),
        "customer_unique_id",
        f"{month_start('purchase_timestamp')} AS month",
        last_purchase_date="date(max(purchase_timestamp))",
        orders="count(*)",
        amount="sum(merchandise_gmv_brl)",
    )
    return project(
        monthly_totals,
        "customer_unique_id",
        "month",
        "last_purchase_date",
        first_month=f"min(month) OVER {_CUSTOMER_WINDOW}",
        next_month=f"lead(month) OVER {_CUSTOMER_WINDOW}",
        frequency=f"sum(orders) OVER {_CUSTOMER_WINDOW}",
        monetary_value_brl=money(f"sum(amount) OVER {_CUSTOMER_WINDOW}"),
    )


def list_months(totals: DataFrame) -> list[str]:
    """List every month from the first purchase to the last, formatted as `yyyy-MM`."""
    month_keys_expr = f"transform(sequence(min(month), max(month), INTERVAL 1 MONTH), start -> {month_key('start')})"
    return aggregate(totals, months=month_keys_expr).first().months or []


def build_rfm_snapshots(totals: DataFrame, months: Collection[str]) -> DataFrame:
    """Build an RFM snapshot for each of `months`, covering all buyers with a purchase by that month's end.

    Buyers are scored within each snapshot, as of the first day of the following month.
    """
    last_month = f"to_date({literal(max(months, default=None))}, 'yyyy-MM')"
    effective_months = f"sequence(month, least(add_months(next_month, -1), {last_month}), INTERVAL 1 MONTH)"
    forward_filled = project(
        totals.where(f"month <= {last_month}"),
        "* EXCEPT (month, next_month)",
        month=f"explode({effective_months})",
    )
    snapshot_totals = project(forward_filled, "*", month_key=month_key("month")).where(
        is_in("month_key", months)
    )
    return project(
        with_group_tiles(
            snapshot_totals, "month", RANKED_SCORE_INPUTS, Tiling.PERCENT_RANK
        ),
        "month_key",
        "customer_unique_id",
        "last_purchase_date",
        "frequency",
        "monetary_value_brl",
        "r_score",
        "m_score",
        f_score=F_SCORE,
        rfm_segment=case_when(SEGMENT_RULES, DEFAULT_SEGMENT),
        as_of_date="add_months(month, 1)",
        recency_days="datediff(as_of_date, last_purchase_date)",
        is_new="month = first_month",
    )


def segment_transitions(history: DataFrame) -> DataFrame:
    """Aggregate buyer count, monetary value and recency by month, previous segment and current segment.

    The previous segment is `(new)` in a buyer's first month, and `(not filled)` if `history` lacks the prior month.
    """
    window = "(PARTITION BY customer_unique_id ORDER BY as_of_date)"
    has_previous_month = f"lag(as_of_date) OVER {window} = add_months(as_of_date, -1)"
    previous_segment = f"if(is_new, '{NEW_SEGMENT}', if({has_previous_month}, lag(rfm_segment) OVER {window}, '{NOT_BACKFILLED_SEGMENT}'))"
    return aggregate(
        project(history, "*", from_segment=previous_segment),
        "month_key",
        "from_segment",
        "rfm_segment AS to_segment",
        customers="count(*)",
        monetary_value_brl=money_sum("monetary_value_brl"),
        average_recency_days="avg(recency_days)",
    )
