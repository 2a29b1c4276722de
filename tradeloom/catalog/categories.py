"""Map free-text categories to the shop's six standard categories."""

from pyspark.sql import DataFrame

from tradeloom.functions.expressions import case_when, literal
from tradeloom.operators.frames import project
from tradeloom.operators.joins import flag_matched

# Keywords per shop category. Order matters: the first category with a substring match is used.
KEYWORDS = {
    "Skincare": ("skin", "facial", "beauty care"),
    "Makeup": ("makeup", "cosmetic", "lipstick", "foundation", "mascara"),
    "Hair Care": ("hair", "shampoo", "conditioner"),
    "Feminine Care": ("feminine", "menstrual", "sanitary", "period care"),
    "Fashion Accessories": (
        "fashion",
        "accessor",
        "clothing",
        "jewelry",
        "jewellery",
        "handbag",
    ),
    "Wellness": ("wellness", "health", "supplement", "vitamin", "fitness"),
}


def match_shop_category(text: str) -> str:
    """Build SQL that maps text to a shop category, case-insensitively; null if no keyword matches."""
    return case_when(
        {
            category: f"lower({text}) RLIKE {literal('|'.join(keywords))}"
            for category, keywords in KEYWORDS.items()
        }
    )


def map_categories(products: DataFrame) -> DataFrame:
    """Map `category` to a shop category, keeping the original value as `source_category`.

    Files are accepted or rejected as a whole: if any product is unmapped, `batch_accepted` is false
    for every product in its file. The input is scanned twice.
    """
    mapped = project(
        products.withColumnRenamed("category", "source_category"),
        "*",
        category=match_shop_category("source_category"),
    )
    rejected_files = mapped.where("category IS NULL").select("file_id").distinct()
    flagged = flag_matched(mapped, rejected_files, "file_id", "_refused", "product_id")
    return project(flagged, *mapped.columns, batch_accepted="NOT _refused")
