"""Size-capped stratified sampling of labelled documents for classifier training."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.expressions import literal
from tradeloom.operators.frames import aggregate, first_per_key, project
from tradeloom.sources.workspace import materialize_as_parquet

MAX_CLASSES = 500

# Documents are bucketed by a hash of their id. Each bucket is about 2% less likely than the previous one,
# so fewer than 2,000 buckets can downsample a class of any size to just below the cap.
_SAMPLING_BUCKET = "int(-32 * log2((shiftrightunsigned(xxhash64(doc_id, 'lot'), 11) + 1) / pow(2, 53)))"


@dataclass(frozen=True)
class LabelledSample:
    """Sampled `examples` (`doc_id`, `text`, `label`), with total (`labelled`) and sampled (`drawn`) class counts."""

    examples: DataFrame
    labelled: dict[object, int]
    drawn: dict[object, int]

    def weight(self, label: object) -> float:
        """Return the sample weight for this class: the number of labelled documents per sampled example."""
        return self.labelled[label] / self.drawn[label]


def sample_labelled(
    docs: DataFrame, labels: DataFrame, label_col: str, max_per_class: int
) -> LabelledSample:
    """Sample at most `max_per_class` documents per value of `label_col` in `labels`, using a hash of `doc_id`.

    Ids are sampled first and then broadcast, so no text outside the sample is shuffled. Null ids, null
    labels and ids with conflicting labels are excluded. Rows are deduplicated by id.
    """
    non_null_labels = labels.select("doc_id", F.col(label_col).alias("given")).dropna()
    valid_labels = aggregate(
        non_null_labels, "doc_id", label="min(given)", other="max(given)"
    ).where("label = other")
    bucketed_df = project(valid_labels, "doc_id", "label", lot=_SAMPLING_BUCKET)
    counts_df = aggregate(bucketed_df, "label", "lot", documents="count(*)")
    classes = aggregate(
        counts_df,
        "label",
        lots="sort_array(collect_list(struct(lot, documents)), false)",
    )

    total_counts = Counter()
    sampled_counts = Counter()
    min_buckets = {}
    for label, buckets_desc in (
        classes.orderBy("label").limit(MAX_CLASSES + 1).collect()
    ):
        for bucket, doc_count in buckets_desc:
            total_counts[label] += doc_count
            if total_counts[label] <= max_per_class:
                sampled_counts[label], min_buckets[label] = total_counts[label], bucket
    if len(total_counts) > MAX_CLASSES:
        raise ValueError(
            f"{label_col} has more than {MAX_CLASSES} values, too many for the classes of a model"
        )

    when_clauses = " ".join(
        f"WHEN label = {literal(label)} THEN lot >= {bucket}"
        for label, bucket in min_buckets.items()
    )
    sampled_ids = bucketed_df.where(
        f"lot >= {min(min_buckets.values())} AND CASE {when_clauses} END"
        if min_buckets
        else "false"
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ids.drop("lot")), "doc_id"
    )
    examples = first_per_key(texts, ["doc_id"], ["xxhash64(text)"])
    return LabelledSample(
        materialize_as_parquet(examples), dict(total_counts), dict(sampled_counts)
    )
