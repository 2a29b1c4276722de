"""Read-only queries over external product feeds. Each takes a SparkSession and a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.catalog import categories, feed, json_feed, strict
from tradeloom.sources.landing import read_feed
from tradeloom.sources.workspace import checkpoint_frame


def product_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse collected JSON product records into typed rows with a validation status."""
    return json_feed.typed_records(read_feed(spark, data_dir, json_feed.FEED))


def product_strict_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an all-or-nothing validation result for each external product file."""
    return strict.validate_files(read_feed(spark, data_dir, feed.FEED))


def feed_category_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each external product's shop category and whether its entire file could be mapped."""
    validated = feed.validate_records(read_feed(spark, data_dir, feed.FEED))
    products = checkpoint_frame(
        feed.get_accepted_records(validated.drop("product_name", *feed.NUMBER_FIELDS))
    )
    return categories.map_categories(products).selectExpr(
        "product_id", "file_id", "source_category", "category", "batch_accepted"
    )
