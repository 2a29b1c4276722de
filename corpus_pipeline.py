"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Intermediate
results are materialized as Parquet in the shared directory. `sf_dir` is the directory of the input tables.
All stages except the last preserve their input columns; empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm import decontamination, packing, simhash, substrings, toxicity
from tradeloom.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tradeloom.sources.workspace import materialize_as_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled neighbours are toxic. Null and empty texts get the lowest score."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, LABELS.read(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per group of exact or near duplicates. Texts without words form one group."""
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and recompute `n_chars` for the modified rows.

    A document is dropped if the removal leaves only whitespace. Null and empty texts are kept unchanged.
    """
    spans_column = max(docs.columns, key=len) + "_removed"
    deduplicated_df = substrings.remove_duplicate_spans(docs, spans_column=spans_column)
    is_unchanged = F.size(f"`{spans_column}`") == 0
    updated_df = deduplicated_df.withColumn(
        "n_chars", F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    )
    # Filter with a generator: predicate pushdown would copy the span removal into the filter and evaluate it twice.
    retained_rows = F.when(
        is_unchanged | F.col("text").rlike(r"\S"), F.array(F.struct("*"))
    )
    return updated_df.select(F.inline(retained_rows)).drop(spans_column)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or a long excerpt of one. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, decontamination.split_items(BENCHMARK.read(spark, sf_dir))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into chunks, each with its sequence and offset. Null text is packed as empty."""
    return packing.pack(docs).withColumn("ids_crc32", F.crc32("ids")).drop("copy")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. `packing.assemble_sequences` turns the result into padded rows."""
    *cleaning_stages, (_, last_stage) = STAGES
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in cleaning_stages:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)
