"""Interpretable quality rules learned from labelled documents, such as `symbols_per_word >= 0.4`.

rules = fit_quality_rules(docs, labels)
print(*rules.conjunctions(), sep="\\n")
evaluate_quality(docs, rules).where("kept")
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.batches import Columns, flatten_bytes, map_texts
from tradeloom.llm.decision_list import DecisionList, learn_decision_list
from tradeloom.llm.ragged import parent_indices
from tradeloom.llm.sampling import sample_labelled
from tradeloom.llm.words import Words
from tradeloom.operators.frames import project

MAX_EXAMPLES_PER_CLASS = 10_000

# Applied before any learned rule: rejects texts with too few words, or over half of them in repeated n-grams.
BASE_RULE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
REPEAT_WINDOW = 3

# Byte values included in each count. Code points are counted by skipping UTF-8 continuation bytes.
_COUNTED_BYTES = {
    "word_chars": bytes(
        byte for byte in range(256) if byte >> 6 != 2 and not bytes([byte]).isspace()
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_sentence_ends": b".!?",
}
COUNTS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_distinct_words",
    "n_short_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)

# Features available to rules in addition to `n_words`, as (numerator, denominator) pairs of counts.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "words_per_sentence": ("n_words", "n_sentence_ends"),
}


def text_statistics(docs: DataFrame, *keep_cols: str) -> DataFrame:
    """Return `keep_cols`, the `COUNTS` and `RATIOS` computed over each full `text`, and `base_failed`.

    Words are split on ASCII whitespace; short words have at most three characters. Blank lines are ignored,
    and `n_dup_lines` counts lines that duplicate an earlier one. `n_repeat_words` counts words covered by a
    trigram that occurs more than once in the text. All statistics are 0 for null or empty text.
    """
    counts = map_texts(
        docs.sparkSession,
        F.col("text"),
        _counts,
        ", ".join(f"{name} long" for name in COUNTS),
    )
    counts_df = docs.select(*keep_cols, counts.alias("counts")).select(
        *keep_cols, "counts.*"
    )
    ratios = {
        name: f"{numerator} / greatest({denominator}, 1)"
        for name, (numerator, denominator) in RATIOS.items()
    }
    return project(counts_df, "*", **ratios, base_failed=f"({BASE_RULE})")


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples_per_class: int = MAX_EXAMPLES_PER_CLASS,
) -> DecisionList:
    """Learn rules to reject documents that pass the base rule but are marked 0 in `labels` (`doc_id`, `quality`).

    Rules are fitted on the statistics of at most `max_examples_per_class` documents per class. Null,
    conflicting and non-binary labels are ignored. No rules are learned without low-quality examples.
    """
    valid_labels = labels.select("doc_id", F.col("quality").cast("int")).where(
        "quality IN (0, 1)"
    )
    sample = sample_labelled(docs, valid_labels, "quality", max_examples_per_class)
    stats_df = text_statistics(sample.examples, "doc_id", "label").withColumn(
        "turn", F.xxhash64("doc_id")
    )
    table = stats_df.toArrow().filter(~pc.field("base_failed")).sort_by("turn")
    features = {
        name: table[name].to_numpy().astype(float) for name in (*RATIOS, "n_words")
    }
    weights = np.array([sample.weight(label) for label in table["label"].to_pylist()])
    return learn_decision_list(features, table["label"].to_numpy() == 0, weights)


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return each row's `doc_id`, its `text_statistics`, the first learned `rule` that rejects it, and `kept`.

    A row is kept if it passes the base rule and all learned rules, so null and empty texts are rejected.
    Each row is evaluated on its own text, regardless of its id. Other columns are ignored.
    """
    return project(
        text_statistics(docs, "doc_id"),
        "*",
        rule=rules.first_rule(),
        kept="NOT base_failed AND rule IS NULL",
    )


def _counts(texts: pa.Array) -> Columns:
    def count_per_text(row_indices: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, minlength=len(texts))

    data, offsets = flatten_bytes(texts)
    byte_counts = np.bincount(
        parent_indices(np.diff(offsets)) << 8 | data, minlength=256 * len(texts)
    ).reshape(-1, 256)

    words = Words.between_spaces(texts)
    is_short = pc.utf8_length(words.vocabulary).to_numpy() <= 3
    doc_words = _dictionary_encode(words.rows << 32 | words.codes)

    line_lists = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(line_lists.flatten()), "")
    line_rows = pc.list_parent_indices(line_lists).filter(has_word).to_numpy()
    line_codes = (
        line_lists.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    )
    return {
        **{
            name: byte_counts[:, list(byte_values)].sum(axis=1)
            for name, byte_values in _COUNTED_BYTES.items()
        },
        "n_words": words.counts,
        "n_distinct_words": count_per_text(doc_words.dictionary.to_numpy() >> 32),
        "n_short_words": count_per_text(words.rows[is_short[words.codes]]),
        "n_repeat_words": count_per_text(
            words.rows[_in_repeated_window(words, doc_words.indices.to_numpy())]
        ),
        "n_lines": count_per_text(line_rows),
        "n_dup_lines": count_per_text(line_rows)
        - count_per_text(np.unique(line_rows << 32 | line_codes) >> 32),
    }


def _dictionary_encode(keys: np.ndarray) -> pa.DictionaryArray:
    return pa.array(keys).dictionary_encode()


def _in_repeated_window(words: Words, doc_word_codes: np.ndarray) -> np.ndarray:
    """Flag words covered by an n-gram that repeats within their text. Only repeated prefixes are extended."""
    starts = np.arange(len(doc_word_codes))
    ngrams = doc_word_codes.astype(np.int64)
    remaining_words = words.bounds[words.rows + 1] - starts
    for offset in range(1, REPEAT_WINDOW):
        can_extend = (np.bincount(ngrams)[ngrams] > 1) & (
            remaining_words[starts] > offset
        )
        starts = starts[can_extend]
        ngrams = (
            _dictionary_encode(ngrams[can_extend] << 32 | words.codes[starts + offset])
            .indices.to_numpy()
            .astype(np.int64)
        )
    covered = np.zeros(len(doc_word_codes), bool)
    covered[
        starts[np.bincount(ngrams)[ngrams] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True
    return covered
