"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002), matched through anchor points.

Documents are deduplicated by fingerprint before any comparison, so a group of exact duplicates
costs the same as a single document.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tradeloom.llm.anchors import select_cheapest_covering, find_near_duplicate_edges
from tradeloom.llm.batches import Columns, map_texts
from tradeloom.llm.bloom import screen
from tradeloom.llm.components import connected_components
from tradeloom.llm.rows import document_key, key_documents
from tradeloom.operators.frames import aggregate, count_by_key
from tradeloom.operators.joins import HotKeys, join_dimension
from tradeloom.sources.workspace import materialize_as_parquet

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the unsigned SimHash of a UTF-8 text: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words`
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(bit_counts > len(hashes) // 2).tobytes(), "big")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (64 bits stored as a long) and `component_id`.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the smallest
    id in the connected component. Null and empty texts have fingerprint 0 and match like any other.
    Duplicate rows are preserved. Null ids are ignored in the minimum, so `component_id` is null only if
    every id in the group is null. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints, groups = _grouped_fingerprints(docs, shingle_words, max_distance)
    joined_df = join_dimension(
        fingerprints,
        groups.select("fingerprint", "component_id"),
        "fingerprint",
        spread_by="key",
    )
    return joined_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the `near_duplicate_groups`.

    The smallest id is kept, with nulls last and ties broken by a hash of the text. Rows with the
    same id and text are deduplicated by a hash of the whole row. A Bloom filter on the keys of the
    rows to drop lets nearly all other rows bypass the shuffle.
    """
    fingerprints, groups = _grouped_fingerprints(docs, shingle_words, max_distance)
    duplicate_keys = materialize_as_parquet(
        count_by_key(
            "key", given=fingerprints, kept=groups.where("key = first_key")
        ).where("given > kept")
    )
    passthrough_df, candidates_df = screen(key_documents(docs), duplicate_keys, "key")
    deduplicated_df = aggregate(
        candidates_df, "key", row="min_by(row, xxhash64(string(row)))"
    )
    return passthrough_df.unionByName(
        deduplicated_df.join(duplicate_keys.where("kept = 0"), "key", "left_anti")
    ).select("row.*")


def _grouped_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and distinct fingerprints with their own and their group's minimum id and key."""

    def compute_fingerprints(texts: pa.Array) -> Columns:
        values = [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return {"bits": np.array(values, np.uint64).view(np.int64)}

    bits = map_texts(
        docs.sparkSession, F.col("text"), compute_fingerprints, "bits long"
    )["bits"]
    fingerprints = materialize_as_parquet(
        docs.select("doc_id", document_key().alias("key"), bits.alias("fingerprint"))
    )
    distinct_df = materialize_as_parquet(
        aggregate(fingerprints, "fingerprint", doc_id="min(doc_id)", key="min(key)")
    )

    edges = find_near_duplicate_edges(
        distinct_df,
        max_distance,
        select_cheapest_covering(max_distance, distinct_df.count()),
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = distinct_df.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    representatives = aggregate(
        members, "root", component_id="min(doc_id)", first_key="min(key)"
    )
    return fingerprints, join_dimension(
        members,
        representatives,
        "root",
        spread_by="fingerprint",
        keys_from=HotKeys(roots, "root"),
    )
