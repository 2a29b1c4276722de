"""Build the product master by overlaying external products on the shop's catalog."""

from pyspark.sql import DataFrame

from tradeloom.catalog.categories import map_categories
from tradeloom.functions.expressions import literal
from tradeloom.operators.checks import (
    GateResult,
    violation_count_expressions,
    evaluate_gate,
    violations,
)
from tradeloom.operators.concurrency import run_concurrently
from tradeloom.operators.frames import aggregate, project
from tradeloom.operators.ranking import with_position
from tradeloom.shop.scoring import SCORE_COLUMNS, with_scores
from tradeloom.sources.landing import FEED_SORT_COLUMNS
from tradeloom.sources.workspace import materialize_as_parquet

TABLE = "product_master"

MAX_ID_LENGTH = 16
MAX_NAME_LENGTH = 255
SCORE_TOLERANCE = 0.011

# Column values that identify a row as an external product.
EXTERNAL_LABELS = {
    "shop_name": "External Market Dataset",
    "location": "External Market",
    "data_source_type": "external_market",
}

COLUMNS = (
    "product_id",
    "product_name",
    "category",
    "price",
    "sold_count",
    "rating",
    "review_count",
    *EXTERNAL_LABELS,
)


def filter_mappable_products(normalized: DataFrame) -> DataFrame:
    """Return the normalized products from files in which every category can be mapped."""
    return (
        map_categories(normalized)
        .where("batch_accepted")
        .drop("batch_accepted", "source_category")
    )


def overlay_external_products(
    catalog: DataFrame, external_products: DataFrame
) -> DataFrame:
    """Replace catalog rows (in id order) with external products (in feed order) and score the result.

    The catalog keeps its row count and its sales counts, which external feeds don't provide. An external
    id that is too long or collides with a retained catalog id is replaced with its truncated hash.
    """
    indexed_catalog, indexed_external = run_concurrently(
        catalog.sparkSession,
        lambda: with_position(catalog.selectExpr(*COLUMNS), ["product_id"]),
        lambda: with_position(external_products, FEED_SORT_COLUMNS),
    )
    retained_ids = project(
        indexed_catalog.where(f"position > {indexed_external.count()}"),
        "product_id",
        _taken="true",
    )
    hashed_id = f"concat('E', left(sha1(product_id), {MAX_ID_LENGTH - 1}))"
    replacements = {
        "product_id": f"if(_taken OR length(product_id) > {MAX_ID_LENGTH}, {hashed_id}, product_id)",
        "product_name": f"left(product_name, {MAX_NAME_LENGTH})",
        **{name: name for name in ("category", "price", "rating", "review_count")},
        **{name: literal(label) for name, label in EXTERNAL_LABELS.items()},
    }
    update_exprs = {f"_{name}": expr for name, expr in replacements.items()}
    updates = project(
        indexed_external.join(retained_ids, "product_id", "left"),
        "position",
        **update_exprs,
    )
    merged = indexed_catalog.join(updates, "position", "left").selectExpr(
        "product_id AS catalog_product_id",
        *(
            f"coalesce(_{name}, {name}) AS {name}" if name in replacements else name
            for name in COLUMNS
        ),
    )
    return with_scores(materialize_as_parquet(merged)).selectExpr(
        *merged.columns, *SCORE_COLUMNS
    )


def validate_master(master: DataFrame) -> GateResult:
    """Check that a written product master has unique ids and that its stored scores match recomputed ones."""

    def check_unique_ids() -> DataFrame:
        id_counts = aggregate(master, "product_id", copies="count(*)")
        return violations(
            TABLE, id_counts, violation_count_expressions({"unique_id": "copies = 1"})
        )

    def check_scores() -> DataFrame:
        recomputed = with_scores(
            master.withColumnsRenamed(
                {score: f"stored_{score}" for score in SCORE_COLUMNS}
            )
        )
        tolerance_rules = {
            score: f"abs({score} - stored_{score}) <= {SCORE_TOLERANCE}"
            for score in SCORE_COLUMNS
        }
        return violations(
            TABLE, recomputed, violation_count_expressions(tolerance_rules)
        )

    return evaluate_gate(
        master.sparkSession,
        "product master gate",
        {"ids": check_unique_ids, "scores": check_scores},
    )
