"""Document keys that tolerate null or duplicate ids and arbitrary input column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ID = 2**63 - 1


def document_key() -> Column:
    """Return a non-null key that sorts by `doc_id`, nulls last. Rows with the same id and text share a key."""
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID)).alias("id"),
        F.xxhash64("text").alias("text_hash"),
    )


def key_documents(docs: DataFrame) -> DataFrame:
    """Return each document's `key`, with its columns nested in a `row` struct to avoid name collisions."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)
