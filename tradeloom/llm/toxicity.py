"""k-nearest-neighbour toxicity scoring using exact TF-IDF cosine similarity over a block-max index.

Toxic content is often just a few words in a long text, so similarity over the full vocabulary mostly
reflects topic. Terms are therefore selected by their association with the label, as is standard for
k-NN text classifiers (Yang and Pedersen, 1997). A term is a word or a word prefix. All other words share
one out-of-vocabulary (OOV) term, which distinguishes an isolated match in a long text from sustained abuse.

Neighbour votes are weighted by inverse distance. A logistic regression fitted on the examples'
leave-one-out votes calibrates the vote into a probability (Platt scaling).

    model = fit_toxicity(docs, labels)
    docs.select("doc_id", model.assess(docs.text).alias("toxicity"))
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.batches import (
    Columns,
    split_batches,
    map_batches,
    map_texts,
    sanitize_text,
)
from tradeloom.llm.block_max import BlockMaxIndex, Sparse
from tradeloom.llm.ragged import sizes_to_offsets, parent_indices, ranks_within_groups
from tradeloom.llm.sampling import LabelledSample, sample_labelled
from tradeloom.llm.words import Words
from tradeloom.operators.frames import aggregate, project
from tradeloom.sources.workspace import materialize_as_parquet

MAX_EXAMPLES_PER_CLASS = 10_000
MAX_TERMS = 2048
NEIGHBOURS = 5
THRESHOLD = 0.5

STEM_LENGTHS = (4, 6)
# A term is selected if it is more than MIN_LIFT times as frequent in toxic texts as in clean ones and its
# G statistic is significant at p = 0.0001.
MIN_LIFT = 8
MIN_G_STATISTIC = 15.1
BLOCK_EXAMPLES = 32
# Added to every cosine distance, so that an identical example doesn't get infinite weight.
DISTANCE_FLOOR = 0.05


@dataclass(frozen=True)
class TermSpace:
    """The selected terms and their inverse document frequencies. The last `idf` entry is for the OOV term."""

    terms: list[str]
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> Sparse:
        """Return L2-normalized TF-IDF vectors, using the square root of each count as the term frequency."""
        rows, term_ids, counts = _term_counts(texts, self.terms)
        weights = np.sqrt(counts) * self.idf[term_ids]
        return Sparse(
            rows, term_ids, weights / np.sqrt(np.bincount(rows, weights**2))[rows]
        )


@dataclass(frozen=True)
class ExampleIndex:
    """A search index of labelled examples, with the document ID and label of each entry."""

    space: TermSpace
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray

    def votes(self, neighbours: Sparse, num_texts: int) -> np.ndarray:
        """Return each text's distance-weighted fraction of toxic neighbours, or 0 if it has no neighbours."""
        weights = 1 / (1 + DISTANCE_FLOOR - neighbours.values)
        toxic_weights = np.bincount(
            neighbours.rows, weights * self.labels[neighbours.columns], num_texts
        )
        return toxic_weights / np.maximum(
            np.bincount(neighbours.rows, weights, num_texts), np.finfo(float).tiny
        )


@dataclass(frozen=True)
class ToxicityModel:
    spark: SparkSession
    examples: Broadcast
    neighbours: int
    slope: float
    intercept: float

    def assess(self, text: Column) -> Column:
        """Return a struct of the `score` (0 to 1), the raw `vote`, and the nearest examples as `evidence`.

        Evidence entries contain `doc_id`, `toxic` and `similarity`, sorted nearest first with deterministic
        tie-breaking. Null texts and texts without words have no neighbours and get the lowest score.
        """
        broadcast_index = self.examples
        k = self.neighbours
        slope = self.slope
        intercept = self.intercept

        def score_batch(texts: pa.Array) -> Columns:
            examples: ExampleIndex = broadcast_index.value
            nearest = examples.index.top(examples.space.vectors(texts), k)
            votes = examples.votes(nearest, len(texts))
            evidence = pa.StructArray.from_arrays(
                [
                    examples.doc_ids[nearest.columns],
                    examples.labels[nearest.columns],
                    nearest.values,
                ],
                ["doc_id", "toxic", "similarity"],
            )
            evidence_lists = pa.ListArray.from_arrays(
                sizes_to_offsets(np.bincount(nearest.rows, minlength=len(texts))),
                evidence,
            )
            return {
                "score": _sigmoid(slope * votes + intercept),
                "vote": votes,
                "evidence": evidence_lists,
            }

        schema = "score double, vote double, evidence array<struct<doc_id: long, toxic: int, similarity: double>>"
        return map_texts(self.spark, text, score_batch, schema)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    num_neighbours: int = NEIGHBOURS,
    max_examples_per_class: int = MAX_EXAMPLES_PER_CLASS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a toxicity model on a sample of the documents labelled in `labels` (`doc_id`, `toxic` 0 or 1).

    The sample has at most `max_examples_per_class` documents per class, each with at most
    `max_terms + 1` weights, which bounds the broadcast size. Document frequencies are computed over
    all of `docs`. Null, conflicting and invalid labels are ignored, as are extra columns. If there are no
    toxic examples (e.g. the inputs are empty), every text scores below 0.5.
    """
    spark = docs.sparkSession
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    sample = sample_labelled(docs, valid_labels, "toxic", max_examples_per_class)
    terms = _select_toxic_terms(sample, max_terms)
    space = TermSpace(terms, _compute_idf(docs, terms))
    vectors = materialize_as_parquet(_vectorize_examples(sample, space))
    broadcast_index = spark.sparkContext.broadcast(
        _build_example_index(vectors, space, num_neighbours)
    )
    return ToxicityModel(
        spark,
        broadcast_index,
        num_neighbours,
        *_fit_calibration(vectors, broadcast_index, sample, num_neighbours),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below `threshold`, preserving all columns. Each row is scored on its own `text`."""
    return docs.where(model.assess(F.col("text"))["score"] < threshold)


def _expand_terms(vocabulary: pa.Array) -> list[pa.Array]:
    """Expand each word into terms: the word itself and each stem suffixed with `*` (null if the word is too short)."""
    words = vocabulary.cast(pa.string())
    lengths = pc.utf8_length(words)
    stems = (
        pc.utf8_replace_slice(words, length, 2**31, "*") for length in STEM_LENGTHS
    )
    return [
        words,
        *(
            pc.if_else(pc.less(lengths, length), None, stem)
            for length, stem in zip(STEM_LENGTHS, stems)
        ),
    ]


def _term_counts(texts: pa.Array, terms: list[str]) -> Sparse:
    """Build a sparse document-term count matrix whose last column counts OOV words."""
    words = Words.normalized(texts)
    selected_terms = pa.array(terms, pa.string())
    num_columns = len(terms) + 1
    term_ids = np.array(
        [
            pc.index_in(form, selected_terms).fill_null(-1)
            for form in _expand_terms(words.vocabulary)
        ],
        np.int64,
    )
    match_positions = np.flatnonzero((term_ids >= 0).any(axis=0)[words.codes])
    rows = np.searchsorted(words.bounds, match_positions, "right") - 1
    matched_ids = term_ids[:, words.codes[match_positions]]
    flat_indices, counts = np.unique(
        (rows * num_columns + matched_ids)[matched_ids >= 0], return_counts=True
    )
    oov_counts = words.counts - np.bincount(rows, minlength=len(texts))
    flat_indices = np.append(
        flat_indices, np.flatnonzero(oov_counts) * num_columns + len(terms)
    )
    counts = np.append(counts, oov_counts[oov_counts > 0])
    return Sparse(*np.divmod(flat_indices, num_columns), counts).select(
        np.argsort(flat_indices)
    )


def _select_toxic_terms(sample: LabelledSample, max_terms: int) -> list[str]:
    """Select the terms most associated with the toxic label, using the likelihood-ratio (G) test of independence."""
    class_counts = dict(aggregate(sample.examples, "label", texts="count(*)").collect())
    if len(class_counts) < 2:
        return []

    def count_docs_per_term(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            words = Words.normalized(batch["text"])
            labels = batch["label"].to_numpy()
            for form in map(pc.dictionary_encode, _expand_terms(words.vocabulary)):
                term_ids = (
                    form.indices.fill_null(-1).to_numpy().astype(np.int64)[words.codes]
                )
                term_ids, rows = np.divmod(
                    pc.unique((term_ids * len(batch) + words.rows)[term_ids >= 0]),
                    len(batch),
                )
                yield {
                    "term": form.dictionary,
                    "texts": np.bincount(term_ids),
                    "toxic": np.bincount(term_ids, labels[rows]),
                }

    partial_counts = map_batches(
        sample.examples.select("label", sanitize_text("text")),
        count_docs_per_term,
        "term string, texts long, toxic long",
    )
    counts = aggregate(partial_counts, "term", texts="sum(texts)", toxic="sum(toxic)")
    toxic_rate = class_counts[1] / (class_counts[0] + class_counts[1])
    texts_without_term = f"({class_counts[0] + class_counts[1]} - texts)"
    observed_to_expected = {
        "toxic": f"texts * {toxic_rate}D",
        "texts - toxic": f"texts * {1 - toxic_rate}D",
        f"{class_counts[1]} - toxic": f"{texts_without_term} * {toxic_rate}D",
        f"{class_counts[0]} - texts + toxic": f"{texts_without_term} * {1 - toxic_rate}D",
    }
    g_statistic = " + ".join(
        f"if({observed} = 0, 0, 2 * ({observed}) * ln(try_divide({observed}, {expected})))"
        for observed, expected in observed_to_expected.items()
    )
    high_lift_terms = counts.where(
        f"toxic / {class_counts[1]} > {MIN_LIFT} * (texts - toxic) / {class_counts[0]}"
    )
    significant_terms = project(high_lift_terms, "term", g=g_statistic).where(
        f"g >= {MIN_G_STATISTIC}"
    )
    return [
        row.term
        for row in significant_terms.orderBy(F.desc("g"), "term")
        .limit(max_terms)
        .collect()
    ]


def _compute_idf(docs: DataFrame, terms: list[str]) -> np.ndarray:
    """Compute smoothed IDF over all documents for each selected term and the OOV term."""
    num_columns = len(terms) + 1

    def count_docs_per_term(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # The extra last element holds the total document count.
        doc_freqs = np.zeros(num_columns + 1, np.int64)
        for batch in split_batches(batches):
            doc_freqs += np.append(
                np.bincount(
                    _term_counts(batch["text"], terms).columns, minlength=num_columns
                ),
                len(batch),
            )
        yield {"term": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}

    partial_counts = map_batches(
        docs.select(sanitize_text("text")), count_docs_per_term, "term long, texts long"
    )
    doc_freqs = np.zeros(num_columns + 1)
    for term_id, doc_count in aggregate(
        partial_counts, "term", texts="sum(texts)"
    ).collect():
        doc_freqs[term_id] = doc_count
    return 1 + np.log((1 + doc_freqs[num_columns]) / (1 + doc_freqs[:num_columns]))


def _vectorize_examples(sample: LabelledSample, space: TermSpace) -> DataFrame:
    def vectorize(texts: pa.Array) -> Columns:
        rows, term_ids, weights = space.vectors(texts)
        offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
        return {
            "terms": pa.ListArray.from_arrays(offsets, term_ids),
            "weights": pa.ListArray.from_arrays(offsets, weights),
        }

    examples = sample.examples
    vector = map_texts(
        examples.sparkSession,
        F.col("text"),
        vectorize,
        "terms array<short>, weights array<double>",
    )
    with_vectors = examples.select(
        F.col("doc_id").cast("long"), "label", vector.alias("vector")
    )
    return with_vectors.select(
        "doc_id", "label", "vector.*", F.xxhash64("doc_id").alias("turn")
    )


def _as_sparse(term_ids: pa.ListArray, weights: pa.ListArray) -> Sparse:
    rows = parent_indices(term_ids.value_lengths().to_numpy())
    return Sparse(
        rows,
        term_ids.flatten().to_numpy().astype(np.int64),
        weights.flatten().to_numpy(),
    )


def _build_example_index(vectors: DataFrame, space: TermSpace, k: int) -> ExampleIndex:
    """Index the examples sorted by vector, so that similar examples share blocks and block bounds stay tight.

    Ties go to the earlier entry, so only the first `k + 1` copies of a vector can ever be neighbours, even
    in leave-one-out scoring. Further duplicates are not indexed.
    """
    table = vectors.toArrow()
    # For positive numbers, sorting by big-endian bytes matches numeric order.
    sort_keys = [
        (term_ids.astype(">i2").tobytes(), weights.astype(">f8").tobytes())
        for term_ids, weights in zip(
            table["terms"].to_numpy(), table["weights"].to_numpy(), strict=True
        )
    ]
    sorted_rows = sorted(
        np.argsort(table["turn"].to_numpy()).tolist(), key=sort_keys.__getitem__
    )
    rows_to_index = [
        row
        for _, duplicates in groupby(sorted_rows, sort_keys.__getitem__)
        for row in islice(duplicates, k + 1)
    ]
    table = table.take(pa.array(rows_to_index, pa.int64()))
    matrix = _as_sparse(
        table["terms"].combine_chunks(), table["weights"].combine_chunks()
    )
    index = BlockMaxIndex(matrix, len(space.idf), BLOCK_EXAMPLES)
    return ExampleIndex(
        space, index, table["doc_id"].to_numpy(), table["label"].to_numpy()
    )


def _fit_calibration(
    vectors: DataFrame, broadcast_index: Broadcast, sample: LabelledSample, k: int
) -> tuple[float, float]:
    """Fit Platt scaling on the examples' leave-one-out votes and return the slope and intercept."""

    def compute_leave_one_out_votes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        examples: ExampleIndex = broadcast_index.value
        for batch in batches:
            nearest = examples.index.top(
                _as_sparse(batch["terms"], batch["weights"]), k + 1
            )
            without_self = nearest.select(
                examples.doc_ids[nearest.columns]
                != batch["doc_id"].to_numpy()[nearest.rows]
            )
            top_k = without_self.select(ranks_within_groups(without_self.rows) < k)
            yield {"label": batch["label"], "vote": examples.votes(top_k, len(batch))}

    votes = map_batches(vectors, compute_leave_one_out_votes, "label int, vote double")
    vote_counts = sorted(
        aggregate(votes, "label", "round(vote, 3) AS vote", texts="count(*)").collect()
    )
    class_counts = Counter()
    for row in vote_counts:
        class_counts[row.label] += row.texts
    # Platt's smoothed targets lie strictly between 0 and 1, which keeps the fit finite for separable classes.
    # One clean pseudo-example with a zero vote makes the model predict "clean" when there are no examples.
    targets = {
        0: 1 / (class_counts[0] + 3),
        1: (class_counts[1] + 1) / (class_counts[1] + 2),
    }
    points = [
        (row.vote, targets[row.label], row.texts * sample.weight(row.label))
        for row in vote_counts
    ]
    return _fit_logistic(*np.array([(0.0, targets[0], 1.0), *points]).T)


def _fit_logistic(
    votes: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a weighted logistic regression with damped Newton steps. A negative slope falls back to intercept only."""
    features = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(100):
        predicted = _sigmoid(features @ coefficients)
        hessian = features.T * (
            weights * predicted * (1 - predicted)
        ) @ features + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (weights * (targets - predicted)))
        coefficients += step / max(1.0, np.abs(step).max())
    if coefficients[0] < 0:
        base_rate = np.average(targets, weights=weights)
        return 0.0, float(np.log(base_rate / (1 - base_rate)))
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values))
