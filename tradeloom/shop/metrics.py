"""Canonical shop metric definitions, as SQL aggregate expressions that work at any grain.

Ratios are computed from sums rather than by averaging ratios, and are null when the denominator is zero.
"""

from collections.abc import Mapping

from tradeloom.functions.expressions import money, money_sum, ratio, integer_sum
from tradeloom.shop.tables import CANCELLED, COMPLETED, REFUNDED

HIGH_OPPORTUNITY_THRESHOLD = 70

_NET_SALES = money_sum("net_sales", COMPLETED)
_COST = money_sum("cost", COMPLETED)
_PROFIT = money(f"{_NET_SALES} - {_COST}")
_COMPLETED_ORDER_COUNT = f"count_if({COMPLETED})"

# Aggregated over orders.
SALES_METRICS = {
    "gmv": money_sum("gross_amount", f"{COMPLETED} OR {REFUNDED}"),
    "net_sales": _NET_SALES,
    "cost": _COST,
    "discount_amount": money_sum("discount_amount", COMPLETED),
    "gross_profit": _PROFIT,
    "gross_margin": ratio(_PROFIT, _NET_SALES),
    "placed_orders": "count(*)",
    "completed_orders": _COMPLETED_ORDER_COUNT,
    "aov": ratio(_NET_SALES, _COMPLETED_ORDER_COUNT),
    "units_sold": integer_sum("quantity", COMPLETED),
    "purchasing_users": f"count(DISTINCT if({COMPLETED}, user_id, NULL))",
    "cancel_rate": ratio(f"count_if({CANCELLED})", "count(*)"),
    "refund_rate": ratio(f"count_if({REFUNDED})", "count(*)"),
}

# Aggregated over daily campaign records.
ADVERTISING_METRICS = {
    "impressions": integer_sum("impressions"),
    "clicks": integer_sum("clicks"),
    "conversions": integer_sum("conversions"),
    "spend": money_sum("spend"),
    "attributed_revenue": money_sum("attributed_revenue"),
    "ctr": ratio("sum(clicks)", "sum(impressions)"),
    "cvr": ratio("sum(conversions)", "sum(clicks)"),
    "cpc": ratio("sum(spend)", "sum(clicks)"),
    "cpa": ratio("sum(spend)", "sum(conversions)"),
    "roas": ratio("sum(attributed_revenue)", "sum(spend)"),
}

# Aggregated over scored products.
ASSORTMENT_METRICS = {
    "product_count": "count(*)",
    "high_opportunity_products": f"count_if(opportunity_score >= {HIGH_OPPORTUNITY_THRESHOLD})",
    "average_hot_score": ratio("sum(hot_score)", "count(*)"),
    "average_opportunity_score": ratio("sum(opportunity_score)", "count(*)"),
}

# Aggregated over registered users joined to their RFM scores.
CUSTOMER_METRICS = {
    "new_customers": "count_if(customer_type = 'New')",
    "repeat_customers": "count_if(customer_type = 'Repeat')",
    "average_recency": "avg(recency)",
    "average_frequency": "avg(frequency)",
    "average_monetary": ratio("sum(monetary)", "count(monetary)"),
    "customer_sales": money_sum("monetary"),
}


def pick(metrics: Mapping[str, str], *names: str, **aliases: str) -> dict[str, str]:
    """Select metrics in the given order. Keyword arguments define aliases, e.g. `units="units_sold"`."""
    return {name: metrics[name] for name in names} | {
        alias: metrics[name] for alias, name in aliases.items()
    }
