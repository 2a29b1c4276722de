"""Pack documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006) tracks how many
open sequences are at each fill level (1, 2, 3, ... tokens). Each incoming chunk is assigned to the level
that minimizes the sum of the squared counts. This keeps open sequences spread across all levels, so
most later chunks fill a sequence exactly.

    chunks = pack(docs)                       # the sequence and offset of each document chunk
    sequences = assemble_sequences(chunks)    # the padded token ids of each sequence
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.batches import (
    Columns,
    to_binary_array,
    split_batches,
    map_batches,
    prepare_workers,
    sanitize_text,
)
from tradeloom.llm.ragged import sizes_to_offsets, parent_indices, concat_ranges
from tradeloom.llm.tokenizer import broadcast_encoder
from tradeloom.operators.frames import aggregate, project

WINDOW = 1024
END_ID = 0

# Only sequences still open at the end of a shard need padding. To keep their number low, the chunks of the
# shard's last documents are packed in descending length order.
DOCUMENTS_PER_SHARD = 20_000
CLOSING_DOCUMENTS = 1000

_PIECE_SCHEMA = (
    "doc_id long, copy long, start long, length long, doc_tokens long, ids binary"
)


class LevelPacker:
    """Online sum-of-squares bin packer. Sequence ids start at 0, and ties go to the highest fill level."""

    def __init__(self, window: int):
        self._window = window
        self._counts = np.zeros(window + 1, np.int64)
        self._open: list[list[int]] = [[] for _ in range(window)]
        self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to a sequence and return the sequence id and the chunk's offset in it."""
        level = self._best_level(length) if length < self._window else 0
        if level:
            sequence_id = self._open[level].pop()
            self._counts[level] -= 1
        else:
            sequence_id, self._started = self._started, self._started + 1
        if level + length < self._window:
            self._open[level + length].append(sequence_id)
            self._counts[level + length] += 1
        return sequence_id, level

    def _best_level(self, length: int) -> int:
        max_level = self._window - length
        source_counts = self._counts[1 : max_level + 1]
        # Incrementing a count n adds 2n + 1 to the sum of squares; decrementing it subtracts 2n - 1.
        # Empty and full sequences aren't counted.
        cost_delta = 2.0 * self._counts[length:] + 1
        cost_delta[max_level] = 0
        cost_delta[1:] += np.where(source_counts, 1 - 2 * source_counts, np.inf)
        return max_level - int(cost_delta[::-1].argmin())


def split_documents(
    docs: DataFrame,
    window: int = WINDOW,
    eos_id: int = END_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split the tokens into `window`-sized chunks plus any remainder.

    Each chunk has `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens` and `ids`
    (little-endian uint32 token ids). Null or empty text yields only the EOS token. Rows with null or
    duplicate ids are processed normally; `copy` numbers identical rows within a task so that they can
    be assigned to different shards. Other columns are ignored.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        hash_counts = Counter()
        for batch in split_batches(batches):
            copy_indices = []
            for row_hash in batch["row_hash"].to_pylist():
                copy_indices.append(hash_counts[row_hash])
                hash_counts[row_hash] += 1
            ids, offsets = encoder.value.encode(batch["text"])
            doc_tokens = np.diff(offsets) + 1
            chunk_counts = -(-doc_tokens // window)
            rows = parent_indices(chunk_counts)
            starts = concat_ranges(0, chunk_counts) * window
            lengths = np.minimum(doc_tokens[rows] - starts, window)
            yield {
                "doc_id": batch["doc_id"].take(rows),
                "copy": np.array(copy_indices)[rows],
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[rows],
                "ids": to_binary_array(
                    np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False),
                    sizes_to_offsets(lengths),
                ),
            }

    row_hash = F.xxhash64("doc_id", "text").alias("row_hash")
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), sanitize_text("text"), row_hash),
        tokenize_and_chunk,
        _PIECE_SCHEMA,
    )


def assign_sequences(
    chunks_df: DataFrame,
    n_documents: int,
    window: int = WINDOW,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
) -> DataFrame:
    """Add `sequence_id` and `offset` to the chunks from `split_documents`, replacing those columns if present.

    `n_documents` determines the number of independently packed shards. A hash of each chunk's key sets
    its shard and its order within the shard. The result is therefore independent of input order and
    task retries, and long documents or large sources don't cause skew. All columns are shuffled, so
    drop `ids` first if only the layout is needed.
    """
    prepare_workers(chunks_df.sparkSession)
    n_shards = max(1, math.ceil(n_documents / documents_per_shard))
    chunk_hash = "xxhash64(doc_id, copy, start, doc_tokens)"
    is_shard_tail = f"pmod(xxhash64({chunk_hash}), {max(n_documents, 1)}) < {CLOSING_DOCUMENTS * n_shards}"
    keyed_df = project(
        chunks_df.drop("sequence_id", "offset"),
        piece="struct(*)",
        shard=f"int(pmod({chunk_hash}, {n_shards}))",
        delay=f"if({is_shard_tail}, {window} - length, -1)",
        turn=chunk_hash,
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, packer = None, None
        for batch in batches:
            assignments = []
            for shard, length in zip(
                batch["shard"].to_pylist(), batch["piece"].field("length").to_pylist()
            ):
                if shard != current_shard:
                    current_shard, packer = shard, LevelPacker(window)
                sequence_id, offset = packer.place(length)
                assignments.append((sequence_id * n_shards + shard, offset))
            yield pa.record_batch(
                [batch["piece"], *np.array(assignments).T],
                ["piece", "sequence_id", "offset"],
            )

    output_schema = keyed_df.selectExpr(
        "piece", "turn AS sequence_id", "turn AS offset"
    ).schema
    sorted_df = keyed_df.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", "delay", "turn", "piece"
    )
    return sorted_df.mapInArrow(pack_partition, output_schema).select(
        "piece.*", "sequence_id", "offset"
    )


def pack(
    docs: DataFrame,
    window: int = WINDOW,
    eos_id: int = END_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Chunk documents and assign the chunks to sequences. Each token is in one chunk; empty input returns no rows."""
    return assign_sequences(
        split_documents(docs, window, eos_id, tokenizer_path), docs.count(), window
    )


def assemble_sequences(
    packed_df: DataFrame, window: int = WINDOW, pad_id: int = END_ID
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `n_tokens`, `input_ids` (encoded like `ids`) and `pieces`.

    Sequences are padded to `window`, except those whose length is a power of two, which can be
    batched with others of the same length.
    """
    sequences_df = aggregate(
        packed_df,
        "sequence_id",
        n_tokens="sum(length)",
        parts="sort_array(collect_list(struct(offset, doc_id, start, length, ids)))",
    )
    concatenated_ids = "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids))"
    padded_length = f"if(bit_count(n_tokens) = 1, n_tokens, {window})"
    return project(
        sequences_df,
        "sequence_id",
        "n_tokens",
        input_ids=f"rpad({concatenated_ids}, int(4 * {padded_length}), X'{pad_id.to_bytes(4, 'little').hex()}')",
        pieces="transform(parts, part -> struct(part.doc_id, part.start, part.length, part.offset))",
    )
