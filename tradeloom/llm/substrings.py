"""Cross-document substring deduplication using content-defined chunking.

A rolling gear hash is computed over the bytes of a text: `hash = (hash << 1) + GEAR[byte]`. In each sliding
window of `CUT_WINDOW` word starts, the one with the smallest hash becomes a chunk boundary. Boundaries thus
depend only on local content, and an insertion shifts only those nearby. Each chunk is assigned to the first
document containing its digest and is a duplicate in all others. Runs of duplicate chunks spanning at least
`min_words` words are removed; shorter runs are treated as common phrases and kept.

The hash covers 16 bytes, or at most 8 words, and no chunk exceeds `CUT_WINDOW` words. A shared passage
is therefore chunked identically in every document, except for at most 27 words at its ends. With the
default settings, every duplicate passage of over 50 words is found, and about six words remain at each end.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

from tradeloom.llm.batches import Columns, split_batches, map_batches, sanitize_text
from tradeloom.llm.ragged import parent_indices
from tradeloom.llm.rows import document_key, key_documents
from tradeloom.operators.frames import aggregate
from tradeloom.sources.workspace import materialize_as_parquet

CUT_WINDOW = 10
MIN_WORDS = 24

HASH_BITS = 16
GEAR = np.array(
    [xxh3_64_intdigest(bytes([byte])) % 2**HASH_BITS for byte in range(256)], np.uint16
)

# UTF-8 lead bytes of Chinese and Japanese characters. Each character counts as a word, as these scripts use no spaces.
_FIRST_UNSPACED, _LAST_UNSPACED = 0xE3, 0xE9
_BREAKS_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")


class Chunks(NamedTuple):
    """Byte offsets, word offsets and digests of a text's chunks."""

    byte_bounds: np.ndarray
    word_bounds: np.ndarray
    digests: np.ndarray


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash after each byte. Doubling the span at each step avoids a per-byte loop."""
    hashes = GEAR.take(data)
    for step in range(HASH_BITS.bit_length() - 1):
        hashes[2**step :] += hashes[: -(2**step)] << 2**step
    return hashes


def chunk_text(text: bytes) -> Chunks:
    """Split a UTF-8 text into chunks at word boundaries. Any whitespace is attached to the preceding word."""
    text = text.translate(_BREAKS_TO_SPACES)
    data = np.frombuffer(text, np.uint8)
    is_word = data > 0x20
    is_cjk_start = (data >= _FIRST_UNSPACED) & (data <= _LAST_UNSPACED)
    starts = np.flatnonzero(
        (is_word > np.append(False, is_word[:-1])[: len(data)]) | is_cjk_start
    )
    is_boundary = np.zeros(len(starts) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    if len(starts) >= CUT_WINDOW:
        min_positions = sliding_window_view(
            gear_hashes(data)[starts], CUT_WINDOW
        ).argmin(axis=1)
        is_boundary[min_positions + np.arange(len(min_positions))] = True
    word_bounds = np.flatnonzero(is_boundary)
    byte_bounds = np.append(starts, len(text))[word_bounds]
    digests = [
        xxh3_64_intdigest(text[start:end])
        for start, end in pairwise(byte_bounds.tolist())
    ]
    return Chunks(byte_bounds, word_bounds, np.array(digests, np.uint64).view(np.int64))


def find_duplicate_chunks(docs: DataFrame) -> DataFrame:
    """Return the `digests` of chunks that also occur in an earlier document, for each document `key` that has any.

    Duplicates are first resolved within each batch, so only a batch's first occurrence of a digest is
    ranked against other batches. This limits skew: even a passage in a third of all documents sends just
    one row per batch to its digest's task, and already resolved (`settled`) rows are salted by document.
    """
    texts = docs.select(document_key().alias("key"), sanitize_text("text")).select(
        "key.*", "text"
    )
    # Row order determines which documents share a batch, and a retried task must mark the same rows as `settled`.
    sorted_df = texts.sortWithinPartitions("id", "text_hash")
    occurrences = map_batches(
        sorted_df,
        _chunk_occurrences,
        "digest long, id long, text_hash long, settled boolean",
    )
    salt = F.when(F.col("settled"), F.hash("id", "text_hash"))
    rank = F.rank().over(Window.partitionBy("digest", salt).orderBy("id", "text_hash"))
    duplicates = occurrences.withColumn("place", rank).where("settled OR place > 1")
    return aggregate(
        duplicates, "struct(id, text_hash) AS key", digests="collect_set(digest)"
    )


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, spans_column: str = "removed"
) -> DataFrame:
    """Remove passages from `text` that also occur in a document with a smaller `doc_id`, keeping all rows and columns.

    `spans_column` overwrites any column of that name and lists the removed spans as `start` and `end`
    code point offsets into the original text. Null ids sort last, with ties broken by a hash of the text.
    Rows with the same id and text count as one document and get the same result. Repetition within a single
    document is kept. Null and empty texts are unchanged, and empty input produces empty output.
    """
    result_type = DataType.fromDDL(
        "text string, spans array<struct<start: long, end: long>>"
    )
    arrow_type = to_arrow_type(result_type)

    def remove_spans(texts: pa.Array, digests: pa.Array) -> pa.Array:
        results = [
            (
                _remove_repeated_spans(
                    text.as_py(), duplicates.values.to_numpy(), min_words
                )
                if duplicates.is_valid
                else (None, [])
            )
            for text, duplicates in zip(
                texts.cast(pa.large_binary()), digests, strict=True
            )
        ]
        return pa.array(results, arrow_type)

    # Materialize the right side so that AQE can split a partition skewed by a heavily duplicated row.
    joined_df = key_documents(docs).join(
        materialize_as_parquet(find_duplicate_chunks(docs)), "key", "left"
    )
    candidate_text = F.when(F.col("digests").isNotNull(), sanitize_text("row.text"))
    edited_df = joined_df.select(
        "row",
        F.arrow_udf(remove_spans, result_type)(candidate_text, "digests").alias("edit"),
    )
    row = F.col("row").withField("text", F.coalesce("edit.text", "row.text"))
    return edited_df.select(
        row.withField(f"`{spans_column}`", F.col("edit.spans")).alias("row")
    ).select("row.*")


def _chunk_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Emit one row per document and distinct digest, marked `settled` if an earlier document in the batch has it."""
    for batch in batches:
        texts = (
            text
            for sub_batch in split_batches([batch])
            for text in sub_batch["text"].cast(pa.binary()).to_pylist()
        )
        digests_per_text = [chunk_text(text).digests for text in texts]
        keys, doc_indices = np.unique(
            np.array([batch["id"], batch["text_hash"]]).T, axis=0, return_inverse=True
        )
        digests = np.concatenate(digests_per_text)
        doc_indices = doc_indices[parent_indices(list(map(len, digests_per_text)))]
        order = np.lexsort((doc_indices, digests))
        digests = digests[order]
        doc_indices = doc_indices[order]
        seen_in_batch = np.diff(digests, prepend=digests[:1] + 1) == 0
        is_distinct = ~seen_in_batch | (np.diff(doc_indices, prepend=-1) != 0)
        ids, text_hashes = keys[doc_indices[is_distinct]].T
        yield {
            "digest": digests[is_distinct],
            "id": ids,
            "text_hash": text_hashes,
            "settled": seen_in_batch[is_distinct],
        }


def _remove_repeated_spans(
    text: bytes, duplicate_digests: np.ndarray, min_words: int
) -> tuple[bytes | None, list[tuple[int, int]]]:
    """Remove long runs of duplicate chunks. Return the text (None if unchanged) and removed spans in code points."""
    chunks = chunk_text(text)
    runs = np.flatnonzero(
        np.diff(np.isin(chunks.digests, duplicate_digests), prepend=False, append=False)
    ).reshape(-1, 2)
    long_runs = runs[np.diff(chunks.word_bounds[runs]).ravel() >= min_words]
    if not len(long_runs):
        return None, []
    offsets = [0, *chunks.byte_bounds[long_runs].ravel().tolist(), len(text)]
    segments = [text[start:end] for start, end in pairwise(offsets)]
    ends = np.cumsum([len(segment.decode()) for segment in segments]).tolist()
    return b"".join(segments[::2]), list(zip(ends[::2], ends[1::2]))
