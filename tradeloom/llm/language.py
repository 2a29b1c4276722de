"""Hierarchical language identification: predict the language family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams of the
whole text. A within-family SVM is trained on just two related languages, so its weights focus on
the features that distinguish them. Each SVM is trained in a separate task.

    model = fit_language_model(docs)
    docs.select("doc_id", model.predict(docs.text).alias("language"))
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.expressions import case_of
from tradeloom.llm.batches import Columns, flatten_bytes, map_texts
from tradeloom.llm.ragged import sizes_to_offsets
from tradeloom.llm.sampling import sample_labelled
from tradeloom.operators.frames import project_once

UNDETERMINED = "und"
MAX_EXAMPLES_PER_LANGUAGE = 1000

# Closely related languages by ISO 639-1 code. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
}

FEATURE_BITS = 13
FEATURES = 2**FEATURE_BITS
# Caps the model size at 64 MB.
MAX_SVMS = 2048
SVM_COST = 10.0
SVM_TOLERANCE = 0.01
SVM_MAX_PASSES = 50
# A text exactly on an SVM's margin gets 95% confidence.
LOG_ODDS_AT_MARGIN = 3.0

_ASCII_NON_LETTERS_TO_ZERO = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)
)

Languages = tuple[str, ...]


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One SVM per class pair, stored as a weight column with the bias last. Positive margins favour the first class."""

    rivals: int
    weights: np.ndarray

    def play(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most-voted class and confidence. The minimum margin sets confidence and breaks ties."""
        margins = np.full((len(features), self.rivals, self.rivals), np.inf)
        first, second = np.triu_indices(self.rivals, 1)
        margins[:, first, second] = features @ self.weights[:-1] + self.weights[-1]
        margins[:, second, first] = -margins[:, first, second]
        confidence = 1 / (1 + np.exp(-LOG_ODDS_AT_MARGIN * margins.min(axis=2)))
        preds = ((margins > 0).sum(axis=2) + confidence).argmax(axis=1)
        return preds, confidence[np.arange(len(features)), preds]


@dataclass(frozen=True)
class HierarchicalClassifier:
    families: list[Languages]
    between: OneVsOneClassifier
    within: list[OneVsOneClassifier]

    def classify(self, texts: pa.Array) -> Columns:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            features = ngram_features(texts)
            has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            family_preds, family_confidence = self.between.play(features)
            for family_index, (members, classifier) in enumerate(
                zip(self.families, self.within, strict=True)
            ):
                mask = has_letter & (family_preds == family_index)
                preds, confidence = classifier.play(features[mask])
                languages[mask], scores[mask] = (
                    np.array(members, object)[preds],
                    family_confidence[mask] * confidence,
                )
        return {"lang": languages, "score": scores.round(4)}


@dataclass(frozen=True)
class LanguageModel:
    spark: SparkSession
    hierarchy: Broadcast

    def predict(self, text: Column) -> Column:
        """Return a struct of `lang` and a `score` in [0, 1]. Null texts and texts without letters get `und` and 0."""
        classifier = self.hierarchy
        return map_texts(
            self.spark,
            text,
            lambda texts: classifier.value.classify(texts),
            "lang string, score double",
        )


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, Languages] = FAMILIES,
    max_examples_per_language: int = MAX_EXAMPLES_PER_LANGUAGE,
) -> LanguageModel:
    """Train on the `text` and `lang` columns, sampling at most `max_examples_per_language` documents per language.

    Rows with a null id or language, ids with conflicting labels and texts without letters are excluded,
    and duplicate rows count once. With no training examples, the model always predicts `und`.
    """
    sample = sample_labelled(docs, docs, "lang", max_examples_per_language)
    examples = sample.examples.where(F.col("text").rlike(r"\p{L}"))
    family_by_language = {
        language: name for name, members in families.items() for language in members
    }
    languages_by_family = defaultdict(list)
    for (language,) in sorted(examples.select("label").distinct().collect()):
        languages_by_family[family_by_language.get(language, (language,))].append(
            language
        )
    family_classes = [tuple(members) for members in languages_by_family.values()]

    class_groups = [
        family_classes,
        *([(language,) for language in members] for members in family_classes),
    ]
    svm_weights = _train_pairwise_svms(
        examples,
        [pair for classes in class_groups for pair in combinations(classes, 2)],
    )

    def build_classifier(classes: list[Languages]) -> OneVsOneClassifier:
        weights = np.array(
            [svm_weights[pair] for pair in combinations(classes, 2)], np.float32
        )
        return OneVsOneClassifier(len(classes), weights.reshape(-1, FEATURES + 1).T)

    family_clf, *language_clfs = map(build_classifier, class_groups)
    spark = docs.sparkSession
    return LanguageModel(
        spark,
        spark.sparkContext.broadcast(
            HierarchicalClassifier(family_classes, family_clf, language_clfs)
        ),
    )


def ngram_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: square roots of the relative frequencies of hashed byte bigrams and trigrams."""
    padded = pc.binary_join_element_wise(
        "  ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
    )
    data, offsets = flatten_bytes(padded)
    letters = np.frombuffer(
        data.tobytes().translate(_ASCII_NON_LETTERS_TO_ZERO) + bytes(2), np.uint8
    ).astype(np.uint32)
    bigrams = letters[:-2] << 8 | letters[1:-1]
    buckets = (
        np.array([bigrams, bigrams << 16 | letters[2:]]) * np.uint32(0x9E3779B1)
        >> 32 - FEATURE_BITS
    )
    buckets += np.repeat(
        np.arange(len(texts), dtype=np.uint32) * FEATURES, np.diff(offsets)
    )
    counts = (
        np.bincount(buckets.ravel(), minlength=len(texts) * FEATURES)
        .astype(np.float32)
        .reshape(-1, FEATURES)
    )
    # N-grams without letters hash to bucket 0.
    counts[:, 0] = 0
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)


def train_svm(
    columns: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Fit a squared-hinge SVM by dual coordinate descent (Hsieh et al., 2008) and return its weights, bias last."""
    weights = np.zeros(FEATURES + 1)
    duals = np.zeros(len(labels))
    diagonal_term = 1 / (2 * SVM_COST)
    hessian_diagonal = [row @ row + 1 + diagonal_term for row in values]
    rng = np.random.default_rng(0)
    for _ in range(SVM_MAX_PASSES):
        max_gradient = 0.0
        for i in rng.permutation(len(labels)):
            gradient = (
                labels[i] * (weights[columns[i]] @ values[i] + weights[-1])
                - 1
                + diagonal_term * duals[i]
            )
            if duals[i] > 0 or gradient < 0:
                max_gradient = max(max_gradient, abs(gradient))
                step = max(-gradient / hessian_diagonal[i], -duals[i])
                duals[i] += step
                weights[columns[i]] += step * labels[i] * values[i]
                weights[-1] += step * labels[i]
        if max_gradient < SVM_TOLERANCE:
            break
    return weights


def _train_pairwise_svms(
    examples: DataFrame, pairs: list[tuple[Languages, Languages]]
) -> dict[tuple[Languages, Languages], list[float]]:
    """Train one SVM per class pair. A class of n languages uses every n-th example of each language."""
    if len(pairs) > MAX_SVMS:
        raise ValueError(
            f"{len(pairs)} pairs of rivals are too many; group the languages into families of like size"
        )
    if not pairs:
        return {}

    def extract_sparse_features(texts: pa.Array) -> Columns:
        features = ngram_features(texts)
        rows, columns = np.nonzero(features)
        offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
        flat_arrays = {"columns": columns, "shares": features[rows, columns]}
        return {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in flat_arrays.items()
        }

    def train_group(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        columns, values = (
            list(table[name].to_numpy()) for name in ("columns", "shares")
        )
        weights = train_svm(columns, values, table["sign"].to_numpy())
        return pa.table({"machine": table["machine"][:1], "weights": [weights]})

    assignments = defaultdict(list)
    for svm_id, pair in enumerate(pairs):
        for sign, members in zip((1, -1), pair, strict=True):
            for lang in members:
                assignments[lang].append(
                    f"named_struct('machine', {svm_id}, 'sign', {sign}, 'one_in', {len(members)})"
                )
    assignments_expr = case_of(
        "label",
        {lang: f"array({', '.join(structs)})" for lang, structs in assignments.items()},
    )

    features = map_texts(
        examples.sparkSession,
        F.col("text"),
        extract_sparse_features,
        "columns array<short>, shares array<float>",
    )
    numbered_df = examples.select(
        "doc_id", "label", features.alias("features")
    ).withColumn(
        "place", F.expr("row_number() OVER (PARTITION BY label ORDER BY doc_id) - 1")
    )
    assigned_df = project_once(
        numbered_df,
        "doc_id",
        "features",
        roles=f"filter({assignments_expr}, role -> place % role.one_in = 0)",
    )
    grouped_by_svm = assigned_df.selectExpr(
        "doc_id", "features.*", "inline(roles)"
    ).groupBy("machine")
    trained_svms = grouped_by_svm.applyInArrow(
        train_group, "machine int, weights array<double>"
    ).collect()
    return {pairs[svm_id]: weights for svm_id, weights in trained_svms}
