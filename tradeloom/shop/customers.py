"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.sql import DataFrame

from tradeloom.functions.expressions import case_of, case_when, literal, money_sum
from tradeloom.operators.checks import GateFailed
from tradeloom.operators.clustering import run_seeded_kmeans, standardize_features
from tradeloom.operators.concurrency import run_concurrently
from tradeloom.operators.frames import aggregate, project
from tradeloom.operators.ranking import Tiling, with_tiles
from tradeloom.shop.calendar import FISCAL_YEAR
from tradeloom.shop.tables import COMPLETED
from tradeloom.sources.workspace import checkpoint_frame

# Rules are evaluated in order; the first match determines the segment.
SEGMENT_RULES = {
    "Champions": "r_score >= 4 AND f_score >= 4",
    "Loyal": "f_score >= 4",
    "New & Promising": "r_score >= 4 AND f_score <= 2",
    "At Risk": "r_score <= 2 AND f_score >= 3",
    "Hibernating": "r_score <= 2 AND f_score <= 2",
}
DEFAULT_SEGMENT = "Potential Loyalists"

# Chinese report labels for the non-buyer segment and each segment's recommended action.
NO_SEGMENT = "未购买 / 未分群"
SEGMENT_ACTIONS = {
    "Champions": "重点维护",
    "Loyal": "会员深化",
    "Potential Loyalists": "促进复购",
    "New & Promising": "首购培育",
    "At Risk": "流失召回",
    "Hibernating": "低成本唤醒",
    NO_SEGMENT: "未购买用户培育",
}

RFM_COLUMNS = (
    "recency",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "rfm_segment",
)


def compute_rfm_scores(
    orders: DataFrame,
    tiling: Tiling = Tiling.RANK_QUANTILE,
    as_of: date = FISCAL_YEAR.last_day,
) -> DataFrame:
    """Assign RFM quintile scores (1 to 5) and a segment to every buyer, including unregistered ones.

    Ties are broken by `user_id` to keep quintiles balanced even when most buyers share a value.
    """
    buyers = aggregate(
        orders.where(COMPLETED),
        "user_id",
        recency=f"datediff({literal(as_of)}, max(order_date))",
        frequency="count(*)",
        monetary=money_sum("net_sales"),
    )
    quintile_cols = {
        "_staleness": "recency",
        "f_score": "frequency",
        "m_score": "monetary",
    }
    scored = project(
        with_tiles(
            checkpoint_frame(buyers), quintile_cols, tiling, tie_break="user_id"
        ),
        "*",
        r_score="6 - _staleness",
    )
    segmented = project(
        scored, "*", rfm_segment=case_when(SEGMENT_RULES, DEFAULT_SEGMENT)
    )
    return segmented.selectExpr("user_id", *RFM_COLUMNS)


def summarize_segments(rfm_scores: DataFrame) -> DataFrame:
    """Aggregate buyer count, revenue and average order count by RFM segment."""
    return aggregate(
        rfm_scores,
        "rfm_segment",
        users="count(*)",
        revenue=money_sum("monetary"),
        avg_frequency="avg(frequency)",
    )


def join_rfm_scores(users: DataFrame, rfm_scores: DataFrame) -> DataFrame:
    """Left join users to their RFM scores and add `customer_type`. Scores are null for non-buyers."""
    type_rules = {"Repeat": "frequency >= 2", "New": "frequency = 1"}
    return project(
        users.join(rfm_scores, "user_id", "left"),
        "*",
        customer_type=case_when(type_rules, "No Purchase"),
    )


def require_one_to_one(users: DataFrame, rfm_scores: DataFrame) -> None:
    """Raise `GateFailed` if either side has duplicate `user_id` values, which would fan out the join."""

    def count_duplicate_keys(df: DataFrame) -> int:
        return aggregate(df, "user_id", copies="count(*)").where("copies > 1").count()

    user_duplicates, score_duplicates = run_concurrently(
        users.sparkSession,
        lambda: count_duplicate_keys(users),
        lambda: count_duplicate_keys(rfm_scores),
    )
    if user_duplicates or score_duplicates:
        raise GateFailed(
            f"{user_duplicates} ids repeat among the users and {score_duplicates} among the scores"
        )


def segment_action_expr(segment_col: str) -> str:
    """Return a SQL expression that maps a segment to its recommended action."""
    return case_of(
        segment_col, {name: literal(action) for name, action in SEGMENT_ACTIONS.items()}
    )


def cluster_customers_by_value(
    rfm_scores: DataFrame, iterations: int = 10
) -> DataFrame:
    """Run k-means seeded from the RFM segments to identify buyers who are closer to another segment."""
    features = {
        "_recency": "double(recency)",
        "_frequency": "ln(frequency)",
        "_monetary": "ln(1 + greatest(monetary, 0))",
    }
    standardized = checkpoint_frame(
        standardize_features(rfm_scores, features).selectExpr(
            "user_id", "rfm_segment", *features
        )
    )
    return run_seeded_kmeans(
        standardized, "rfm_segment", list(features), iterations
    ).drop(*features)
