"""Queries that run each operator on its full input table with default settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm import (
    decontamination,
    language,
    licenses,
    packing,
    quality,
    simhash,
    substrings,
    toxicity,
)
from tradeloom.llm.license_templates import BASE_TEMPLATES
from tradeloom.llm.rows import in_fold
from tradeloom.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tradeloom.operators.frames import project


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 1,024-token sequences, with a checksum of its token ids."""
    docs = DOCUMENTS.read(spark, sf_dir)
    pieces = (
        packing.split_documents(docs)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    packed_df = packing.assign_sequences(pieces, docs.count())
    return packed_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents is held out for evaluation."""
    docs = DOCUMENTS.read(spark, sf_dir)
    held_out = in_fold(4, 2)
    prediction = language.fit_language_model(docs.where(~held_out)).predict(
        F.col("text")
    )
    predictions_df = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return project(
        predictions_df,
        "doc_id",
        "held_out",
        lang_pred="guess.lang",
        score="guess.score",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the matched items and the amount of overlap."""
    items = decontamination.split_items(BENCHMARK.read(spark, sf_dir))
    return decontamination.flag_contaminated(DOCUMENTS.read(spark, sf_dir), items)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(DOCUMENTS.read(spark, sf_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is kept, and the learned rule that rejects it, if any."""
    docs = DOCUMENTS.read(spark, sf_dir)
    quality_df = quality.evaluate_quality(
        docs, quality.fit_quality_rules(docs, LABELS.read(spark, sf_dir))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def deduplicated_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages that occur in earlier documents, returning each text with its removed spans."""
    deduplicated_df = substrings.remove_duplicate_spans(
        DOCUMENTS.read(spark, sf_dir).select("doc_id", "text")
    )
    return project(
        deduplicated_df,
        "*",
        has_repeats="size(removed) > 0",
        removed_chars="aggregate(removed, 0L, (total, span) -> total + span.end - span.start)",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and nearest examples. A fifth of the labels is held out for evaluation."""
    docs = DOCUMENTS.read(spark, sf_dir)
    held_out = in_fold(5, 0)
    model = toxicity.fit_toxicity(docs, LABELS.read(spark, sf_dir).where(~held_out))
    scored_df = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        model.assess(F.col("text")).alias("toxicity"),
    )
    return project(
        scored_df,
        "doc_id",
        "held_out",
        "toxicity.score",
        predicted=f"int(toxicity.score >= {toxicity.THRESHOLD})",
        evidence="toxicity.evidence",
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licences, with the count and positions of exact matches to the three base templates."""

    def build_labels_expr(matches_col: str) -> str:
        return f"array_join(sort_array(array_distinct({matches_col}.label)), ',')"

    scanned_df = licenses.scan_licenses(DOCUMENTS.read(spark, sf_dir))
    base_matches = (
        f"filter(matches, hit -> hit.exact AND hit.template < {len(BASE_TEMPLATES)})"
    )
    return project(
        project(scanned_df, "*", base=base_matches),
        "doc_id",
        "n_words",
        n_base="bigint(size(base))",
        first_word="bigint(array_min(base.start))",
        last_word="bigint(array_max(base.start))",
        base_labels=build_labels_expr("base"),
        labels=build_labels_expr("matches"),
        score="coalesce(array_max(matches.score), 0D)",
    )
