"""Product price bands, plus popularity and opportunity scores normalized across the catalog."""

from pyspark.sql import DataFrame

from tradeloom.functions.expressions import case_when, literal, min_max_scale
from tradeloom.functions.parsing import parse_to_local_time
from tradeloom.operators.frames import aggregate, attach_row, project
from tradeloom.operators.joins import join_dimension, materialize_if_large
from tradeloom.shop.tables import TIME_ZONE

# Inclusive upper bound of each price band.
PRICE_BANDS = {"0-100": 100, "101-300": 300, "301-500": 500}
TOP_PRICE_BAND = "501+"
PRICE_BAND = case_when(
    {band: f"price <= {limit}" for band, limit in PRICE_BANDS.items()}, TOP_PRICE_BAND
)

# Score formulas. Input features are min-max scaled to [0, 1] across the catalog.
HOT_SCORE = "100 * (0.50 * _sold + 0.20 * _rating + 0.30 * _reviews)"
DEMAND = "0.65 * _sold + 0.35 * _reviews"
COMPETITION = "0.55 * _category + 0.45 * _band"
OPPORTUNITY_SCORE = f"100 * (0.65 * ({DEMAND}) + 0.35 * (1 - ({COMPETITION})))"

SCORE_COLUMNS = ("hot_score", "opportunity_score")


def build_product_dimension(products: DataFrame) -> DataFrame:
    """Build the product dimension for reporting, with price bands and crawl times in the shop's local time."""
    return project(
        products,
        "product_id",
        "product_name",
        "category",
        "price",
        price_band=PRICE_BAND,
        crawl_time=parse_to_local_time("crawl_time", TIME_ZONE),
    )


def with_scores(products: DataFrame) -> DataFrame:
    """Add `price_band`, `category_count`, `band_count` and two scores from 0 to 100.

    `hot_score` measures popularity. `opportunity_score` is high when demand is strong and few products
    share the category and price band.
    """
    banded = project(products, "*", price_band=PRICE_BAND)
    product_features = ("sold_count", "review_count", "rating")
    band_count_entries = ", ".join(
        f"{literal(band)}, nullif(count_if(price_band = {literal(band)}), 0)"
        for band in (*PRICE_BANDS, TOP_PRICE_BAND)
    )
    category_stats = materialize_if_large(
        aggregate(
            banded,
            "category",
            category_count="count(*)",
            band_counts=f"map({band_count_entries})",
            **{
                f"{agg}_{name}": f"{agg}({name})"
                for name in product_features
                for agg in ("min", "max")
            },
        )
    )
    bound_exprs = {}
    for agg in ("min", "max"):
        bound_exprs |= {
            f"{agg}_{name}": f"{agg}({agg}_{name})" for name in product_features
        }
        bound_exprs[f"{agg}_category_count"] = f"{agg}(category_count)"
        bound_exprs[f"{agg}_band_count"] = (
            f"{agg}(array_{agg}(map_values(band_counts)))"
        )

    def scale_feature(name: str, transform: str = "{}") -> str:
        return min_max_scale(
            *(transform.format(f"{prefix}{name}") for prefix in ("", "min_", "max_"))
        )

    # Counts span orders of magnitude. Log-transform them so a single best seller doesn't dominate the scale.
    log_transform = "ln(1D + greatest({}, 0))"
    with_counts = join_dimension(
        banded,
        category_stats.select("category", "category_count", "band_counts"),
        "category",
        "product_id",
    )
    scaled_features = project(
        attach_row(
            project(with_counts, "*", band_count="band_counts[price_band]"),
            aggregate(category_stats, **bound_exprs),
        ),
        "*",
        _sold=scale_feature("sold_count", log_transform),
        _reviews=scale_feature("review_count", log_transform),
        _rating=scale_feature("rating"),
        _category=scale_feature("category_count"),
        _band=scale_feature("band_count"),
    )
    return project(
        scaled_features,
        *banded.columns,
        "category_count",
        "band_count",
        hot_score=f"CAST(bround({HOT_SCORE}, 2) AS decimal(6,2))",
        opportunity_score=f"CAST(bround({OPPORTUNITY_SCORE}, 2) AS decimal(6,2))",
    )
