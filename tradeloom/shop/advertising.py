"""Advertising efficiency by campaign and by channel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tradeloom.functions.dates import month_key, month_start
from tradeloom.functions.expressions import literal, partition_by
from tradeloom.operators.frames import aggregate, attach_row, project
from tradeloom.shop.metrics import ADVERTISING_METRICS, pick


def compute_campaign_funnel(ads_df: DataFrame) -> DataFrame:
    """Compute funnel metrics from impressions to revenue per campaign. A renamed campaign has one row per name."""
    return aggregate(
        ads_df, "campaign_id", "campaign_name", "channel", **ADVERTISING_METRICS
    )


def find_low_roas_campaigns(
    ads_df: DataFrame, roas_threshold: float = 2.0
) -> DataFrame:
    """Return campaigns with above-average spend and ROAS below `roas_threshold`."""
    campaigns_df = aggregate(
        ads_df,
        "campaign_id",
        "campaign_name",
        **pick(ADVERTISING_METRICS, "spend", "roas"),
    )
    totals_df = aggregate(
        campaigns_df, all_spend="sum(spend)", all_campaigns="count(*)"
    )
    low_roas_df = attach_row(campaigns_df, totals_df).where(
        f"spend * all_campaigns > all_spend AND roas < {literal(roas_threshold)}"
    )
    return low_roas_df.selectExpr(*campaigns_df.columns)


def recommend_monthly_budget_actions(ads_df: DataFrame) -> DataFrame:
    """Apply `recommend_budget_actions` to each month."""
    actions_df = recommend_budget_actions(
        project(ads_df, "*", month=month_start("ad_date")), by=["month"]
    )
    return actions_df.selectExpr(
        f"{month_key('month')} AS month_key", "* EXCEPT (month)"
    )


def recommend_budget_actions(ads_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank channels by ROAS per `by` group and flag budgets to increase (best), watch (second) or reduce (worst)."""
    # The windows run on aggregated data, with one row per channel in each group.
    group_partition = partition_by(by)
    tie_partition = partition_by([*by, "roas"])
    ranked_df = project(
        aggregate(ads_df, *by, "channel", **ADVERTISING_METRICS),
        "*",
        roas_rank=f"if(roas IS NULL, NULL, bigint(dense_rank() OVER ({group_partition} ORDER BY roas DESC)))",
        _worst=f"min(roas) OVER ({group_partition})",
        _wins_ties=f"roas IS NOT NULL AND channel = min(channel) OVER ({tie_partition})",
    )
    return project(
        ranked_df,
        "* EXCEPT (_worst, _wins_ties)",
        is_increase="_wins_ties AND roas_rank = 1",
        is_watch="_wins_ties AND roas_rank = 2",
        is_reduce="_wins_ties AND roas = _worst",
    )
