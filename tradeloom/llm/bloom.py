"""A blocked Bloom filter (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).

Each key hashes to one block of eight 64-bit words, the size of a cache line, and sets one bit in each word.
Spark builds the blocks with a bitwise aggregate; a probe reads only the key's own block.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.batches import prepare_workers
from tradeloom.operators.frames import aggregate

BLOCK_WORDS = 8
# Gives a false positive rate of about 0.1%.
BITS_PER_KEY = 16
MAX_BYTES = 64 << 20
# Below this many bits per key, the false positive rate exceeds 30%.
MIN_BITS_PER_KEY = 4


@dataclass(frozen=True)
class BlockedBloomFilter:
    block_count: int
    blocks: Broadcast

    def might_contain(self, key: Column) -> Column:
        """Test membership, with possible false positives but no false negatives. Null keys return false."""
        broadcast_blocks = self.blocks

        def probe(block: pa.Array, pattern: pa.Array) -> pa.Array:
            bit_positions = (
                pattern.to_numpy()[:, None] >> 6 * np.arange(BLOCK_WORDS) & 63
            )
            return pa.array(
                (broadcast_blocks.value[block.to_numpy()] >> bit_positions & 1).all(
                    axis=1
                )
            )

        return key.isNotNull() & F.arrow_udf(probe, "boolean")(
            *_block_and_pattern(key, self.block_count)
        )


def build_filter(
    keys: DataFrame,
    column: str,
    bits_per_key: int = BITS_PER_KEY,
    max_bytes: int = MAX_BYTES,
) -> BlockedBloomFilter:
    """Build a Bloom filter on `column`, capped at `max_bytes`. Excess keys increase the false positive rate."""
    prepare_workers(keys.sparkSession)
    target_bytes = math.ceil(keys.count() * bits_per_key / 8)
    block_count = max(1, min(target_bytes, max_bytes) // (8 * BLOCK_WORDS))
    word_aggs = {
        f"word_{word}": f"bit_or(shiftleft(1L, int(shiftright(pattern, {6 * word}) & 63)))"
        for word in range(BLOCK_WORDS)
    }
    block_table = aggregate(
        keys.select(*_block_and_pattern(F.col(column), block_count)),
        "block",
        **word_aggs,
    ).toArrow()
    blocks = np.zeros((block_count, BLOCK_WORDS), np.int64)
    blocks[block_table["block"].to_numpy()] = np.column_stack(
        [block_table[name].to_numpy() for name in word_aggs]
    )
    return BlockedBloomFilter(
        block_count, keys.sparkSession.sparkContext.broadcast(blocks)
    )


def screen(
    rows: DataFrame, keys: DataFrame, column: str, max_bytes: int = MAX_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without a shuffle, into definite non-matches and candidate matches against `keys` on `column`.

    Only the candidates need an exact join. Each output scans `rows` once, and `keys` should be materialized.
    If there are too many keys for a filter of `max_bytes` to justify the second scan, all rows are candidates.
    """
    if keys.count() * MIN_BITS_PER_KEY > 8 * max_bytes:
        return rows.where("false"), rows
    is_candidate = build_filter(keys, column, max_bytes=max_bytes).might_contain(
        F.col(column)
    )
    return rows.where(~is_candidate), rows.where(is_candidate)


def _block_and_pattern(key: Column, block_count: int) -> tuple[Column, Column]:
    """Return a key's block index and a second hash whose 6-bit fields each select the bit in one word."""
    return F.pmod(F.xxhash64(key), F.lit(block_count)).alias("block"), F.xxhash64(
        key, F.lit(1)
    ).alias("pattern")
