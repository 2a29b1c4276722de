"""Detect benchmark contamination in training documents using BM25 retrieval and overlap verification.

Benchmark items are indexed by word bigrams, which prune far better than unigrams. Each document is
split into overlapping passages that serve as queries, and block-max WAND retrieves all items that
score above a threshold. Each candidate is then verified against the text around the passage. Matching
ignores case, punctuation and whitespace.

Spark computes the BM25 weights over all items. The index is broadcast, so the search never shuffles
the documents. A benchmark too large for one index is split into shards that are searched sequentially.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.batches import Columns, split_batches, map_batches, sanitize_text
from tradeloom.llm.block_max import BlockMaxIndex, Sparse
from tradeloom.llm.bloom import screen
from tradeloom.llm.ragged import sizes_to_offsets, parent_indices
from tradeloom.llm.rows import document_key, key_documents
from tradeloom.llm.words import Words, ngram_hashes
from tradeloom.operators.frames import aggregate, project, union_all
from tradeloom.operators.joins import (
    HotKeys,
    fits_broadcast,
    join_dimension,
    materialize_if_large,
)
from tradeloom.sources.workspace import materialize_as_parquet

BM25_K1 = 1.2
BM25_B = 0.75
TERM_WORDS = 2
BLOCK_ITEMS = 8

# A passage is two strides long, so any span of up to one stride is fully contained in some passage.
PASSAGE_STRIDE = 64
# Scores are normalized so that an item scores 1 on its own text, or on this many average-weight terms if it has more.
FULL_SCORE_TERMS = 16
# Overlap counts the words covered by a shared n-gram of this length. Shorter items would match any text.
VERIFIED_RUN = 4
# Target number of item words per index shard, which gives an index of about 80 MB.
SHARD_WORDS = 1_000_000

_LEAK_SCHEMA = (
    "doc_id long, key struct<id: long, text_hash: long>, item_id long, first_word long, score double, "
    "question_overlap double, answer_overlap double, found string"
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for candidate retrieval and leak verification."""

    min_score: float = 0.4
    min_overlap: float = 0.6
    min_words_alone: int = 8
    excerpt_words: int = 13


@dataclass(frozen=True)
class _ItemIndex:
    """Inverted index for one shard: sorted term hashes, their postings, and each entry's id and word hashes."""

    terms: np.ndarray
    postings: BlockMaxIndex
    item_ids: list[int | None]
    words: np.ndarray
    word_bounds: np.ndarray
    question_lengths: np.ndarray


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's `text` into `question` and `answer` columns.

    The answer is the text after the last question mark. A text without one is treated as a completion task,
    with the last quarter of its words as the answer.
    """
    parsed_df = project(
        benchmark.select("item_id", "text"),
        "*",
        asked=r"regexp_extract(text, '(?s)^.*\\?', 0)",
        words=r"regexp_extract_all(text, '\\S+', 0)",
        given="size(words) - int(size(words) / 4)",
    )
    return project(
        parsed_df,
        "item_id",
        question="if(asked = '', array_join(slice(words, 1, given), ' '), asked)",
        answer="if(asked = '', array_join(slice(words, given + 1, given), ' '), substring(text, length(asked) + 1))",
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Return one row per `docs` row and leaked benchmark item from `items` (`item_id`, `question`, `answer`).

    Each row has `doc_id`, the document's `key`, `item_id`, the best passage's `first_word` and `score`, the
    fractions of question and answer words matched around that passage, and the match type in `found`:

    - `question_and_answer`: both reach `min_overlap` (an empty part counts as matched);
    - `question` or `answer`: only that part does, with at least `min_words_alone` matched words;
    - `excerpt`: none of the above, but `excerpt_words` consecutive words of the item match.

    Null texts, questions and answers are treated as empty. Items under four words never match. Null and
    duplicate ids are passed through, other columns are ignored, and empty input returns no rows.
    """
    entries_df = materialize_as_parquet(_entries(items))
    stats = aggregate(
        entries_df,
        items="count(*)",
        words="sum(size(words))",
        mean_terms="avg(size(terms))",
    ).first()
    n_shards = max(1, math.ceil((stats.words or 0) / shard_words))
    bm25_df = _with_bm25_weights(entries_df, stats["items"], stats.mean_terms or 1.0)
    bm25_df = bm25_df if n_shards == 1 else materialize_as_parquet(bm25_df)
    texts = docs.select(
        F.col("doc_id").cast("long"), document_key().alias("key"), sanitize_text("text")
    )
    return union_all(
        _search_shard(texts, bm25_df.where(f"pmod(entry, {n_shards}) = {shard}"), rules)
        for shard in range(n_shards)
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag, the leaked `item_ids`, and the maximum score and overlaps."""
    doc_leaks_df = aggregate(
        find_leaks(docs, items, rules),
        "key",
        leaked="sort_array(collect_set(item_id))",
        score="max(score)",
        question_overlap="max(question_overlap)",
        answer_overlap="max(answer_overlap)",
    )
    joined_df = docs.select("doc_id", document_key().alias("key")).join(
        materialize_if_large(doc_leaks_df), "key", "left"
    )
    metrics = {
        name: f"coalesce({name}, 0D)"
        for name in ("score", "question_overlap", "answer_overlap")
    }
    return project(
        joined_df,
        "doc_id",
        contaminated="leaked IS NOT NULL",
        item_ids="coalesce(leaked, array())",
        **metrics,
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak, preserving all columns.

    If the leak keys are too large to broadcast, a Bloom filter keeps nearly all clean rows out of the shuffle.
    """
    leak_keys_df = materialize_if_large(
        find_leaks(docs, items, rules).select("key").distinct()
    )
    if fits_broadcast(leak_keys_df):
        return (
            key_documents(docs).join(leak_keys_df, "key", "left_anti").select("row.*")
        )
    clean_df, candidates_df = screen(key_documents(docs), leak_keys_df, "key")
    return clean_df.unionByName(
        candidates_df.join(leak_keys_df, "key", "left_anti")
    ).select("row.*")


def _entries(items: DataFrame) -> DataFrame:
    """Deduplicate items and return each with an `entry` hash key and its hashed `words` and `terms`."""
    sanitized_df = items.select(
        F.col("item_id").cast("long"),
        sanitize_text("question").alias("question"),
        sanitize_text("answer"),
    )
    distinct_df = sanitized_df.withColumn(
        "text", F.concat_ws(" ", "question", "text")
    ).distinct()

    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            words = Words.normalized(batch["text"])
            hashes_per_item = np.split(words.hashes(), words.bounds[1:-1])
            yield {
                "entry": batch["entry"],
                "item_id": batch["item_id"],
                "question_length": Words.normalized(batch["question"]).counts,
                "words": hashes_per_item,
                "terms": [
                    ngram_hashes(hashes, TERM_WORDS) for hashes in hashes_per_item
                ],
            }

    schema = "entry long, item_id long, question_length long, words array<long>, terms array<long>"
    keyed_df = distinct_df.withColumn(
        "entry", F.xxhash64("item_id", "question", "text")
    )
    return map_batches(keyed_df, hash_items, schema).where(
        f"size(words) >= {VERIFIED_RUN}"
    )


def _with_bm25_weights(
    entries_df: DataFrame, items: int, mean_terms: float
) -> DataFrame:
    """Replace each entry's terms with its `postings` (`term`, `weight`) and the `full_score` that normalizes them."""
    terms_df = project(entries_df, "entry", length="size(terms)", term="explode(terms)")
    term_freq_df = aggregate(terms_df, "entry", "length", "term", frequency="count(*)")
    idf_df = aggregate(
        term_freq_df,
        "term",
        idf=f"ln(1 + ({items} - count(*) + 0.5D) / (count(*) + 0.5D))",
    )
    length_norm = f"{BM25_K1}D * (1 - {BM25_B}D + {BM25_B}D * length / {mean_terms}D)"
    postings_df = project(
        join_dimension(
            term_freq_df,
            idf_df,
            "term",
            spread_by="entry",
            keys_from=HotKeys(terms_df, "term"),
        ),
        "entry",
        "term",
        weight=f"idf * frequency * (1 + {BM25_K1}D) / (frequency + {length_norm})",
    )
    entry_postings_df = aggregate(
        postings_df,
        "entry",
        postings="collect_list(struct(term, weight))",
        full_score=f"avg(weight) * least(count(*), {FULL_SCORE_TERMS})",
    )
    return entries_df.drop("terms").join(entry_postings_df, "entry")


def _index(shard: DataFrame) -> _ItemIndex:
    table = shard.toArrow().sort_by("entry")
    posting_lists = table["postings"].combine_chunks()
    word_lists = table["words"].combine_chunks()
    entry_indices = parent_indices(posting_lists.value_lengths().to_numpy())
    postings = posting_lists.flatten()
    terms, term_indices = np.unique(
        postings.field("term").to_numpy(), return_inverse=True
    )
    weights = (
        postings.field("weight").to_numpy()
        / table["full_score"].to_numpy()[entry_indices]
    )
    return _ItemIndex(
        terms,
        BlockMaxIndex(
            Sparse(entry_indices, term_indices, weights), len(terms), BLOCK_ITEMS
        ),
        table["item_id"].to_pylist(),
        word_lists.flatten().to_numpy(),
        sizes_to_offsets(word_lists.value_lengths().to_numpy()),
        table["question_length"].to_numpy(),
    )


def _search_shard(texts: DataFrame, shard: DataFrame, rules: LeakRules) -> DataFrame:
    """Find leaks for one shard of items. The result is materialized so the broadcast index can be destroyed."""
    broadcast_index = texts.sparkSession.sparkContext.broadcast(_index(shard))

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            if leaks := _verified_leaks(
                Words.normalized(batch["text"]), broadcast_index.value, rules
            ):
                cols = {name: [leak[name] for leak in leaks] for name in leaks[0]}
                yield {
                    "doc_id": batch["doc_id"].take(cols["row"]),
                    "key": batch["key"].take(cols["row"]),
                    **cols,
                }

    leaks_df = materialize_as_parquet(map_batches(texts, search_batches, _LEAK_SCHEMA))
    broadcast_index.destroy()
    return leaks_df


def _verified_leaks(words: Words, index: _ItemIndex, rules: LeakRules) -> list[dict]:
    """Return the highest-scoring verified passage for each (text, item) pair."""
    hashes = words.hashes()
    passage_offsets = sizes_to_offsets(words.counts // PASSAGE_STRIDE + 1)
    candidates = index.postings.above(
        _passage_queries(words, hashes, passage_offsets, index.terms), rules.min_score
    )
    leaks = {}
    for passage, entry, score in sorted(candidates, key=lambda hit: -hit[2]):
        row = int(np.searchsorted(passage_offsets, passage, "right")) - 1
        if (row, entry) in leaks:
            continue
        item = index.words[index.word_bounds[entry] : index.word_bounds[entry + 1]]
        start = int(passage - passage_offsets[row]) * PASSAGE_STRIDE
        text = hashes[words.bounds[row] : words.bounds[row + 1]]
        context = text[
            max(start - len(item), 0) : start + 2 * PASSAGE_STRIDE + len(item)
        ]
        if overlap_fields := _verify(
            item, index.question_lengths[entry], context, rules
        ):
            hit_fields = {
                "row": row,
                "item_id": index.item_ids[entry],
                "first_word": start,
                "score": score,
            }
            leaks[row, entry] = hit_fields | overlap_fields
    return list(leaks.values())


def _passage_queries(
    words: Words,
    hashes: np.ndarray,
    passage_offsets: np.ndarray,
    vocabulary: np.ndarray,
) -> Sparse:
    """Build a sparse query from each passage's distinct indexed terms. Passages are numbered across all texts."""
    if not len(vocabulary):
        return Sparse.joined([])
    term_hashes = ngram_hashes(hashes, TERM_WORDS)
    term_indices = np.searchsorted(vocabulary, term_hashes).clip(
        max=len(vocabulary) - 1
    )
    positions = np.flatnonzero(vocabulary[term_indices] == term_hashes)
    positions = positions[
        words.rows[positions] == words.rows[positions + TERM_WORDS - 1]
    ]
    rows = words.rows[positions]
    strides = (positions - words.bounds[rows]) // PASSAGE_STRIDE
    passages = passage_offsets[rows] + np.array([strides, np.maximum(strides - 1, 0)])
    flat_indices = np.unique(passages * len(vocabulary) + term_indices[positions])
    return Sparse(*np.divmod(flat_indices, len(vocabulary)), np.ones(len(flat_indices)))


def _verify(
    item: np.ndarray, question_length: int, text: np.ndarray, rules: LeakRules
) -> dict | None:
    question_mask = _overlap_mask(item[:question_length], text)
    answer_mask = _overlap_mask(item[question_length:], text)
    overlaps = [
        float(mask.mean()) if len(mask) else 1.0
        for mask in (question_mask, answer_mask)
    ]
    has_question, has_answer = (overlap >= rules.min_overlap for overlap in overlaps)
    if has_question and has_answer:
        match_type = "question_and_answer"
    elif has_question and question_mask.sum() >= rules.min_words_alone:
        match_type = "question"
    elif has_answer and answer_mask.sum() >= rules.min_words_alone:
        match_type = "answer"
    elif np.isin(
        ngram_hashes(item, rules.excerpt_words), ngram_hashes(text, rules.excerpt_words)
    ).any():
        match_type = "excerpt"
    else:
        return None
    return {
        "question_overlap": overlaps[0],
        "answer_overlap": overlaps[1],
        "found": match_type,
    }


def _overlap_mask(part: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Return a mask of the question or answer words covered by an n-gram that also occurs in `text`."""
    ngram_size = min(VERIFIED_RUN, len(part))
    if not ngram_size:
        return np.zeros(0, bool)
    return np.convolve(
        np.isin(ngram_hashes(part, ngram_size), ngram_hashes(text, ngram_size)),
        np.ones(ngram_size, bool),
    )
