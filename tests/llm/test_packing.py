import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import create_documents_df, edge_case_documents, random_text
from tests.support import read_table_rows
from tradeloom.llm import packing, queries
from tradeloom.llm.tokenizer import DEFAULT_FILE, Encoder

FRAGMENTS = [*"  \n\n\t\r  　\x1c.,", "'s", "'", "a", "Zo", "é", "7"]
TEXTS = st.lists(
    st.lists(
        st.sampled_from([*FRAGMENTS, "<|endoftext|>", "<", "😀", "—"]), max_size=14
    ).map("".join)
)


def read_tokenizer_file(name=DEFAULT_FILE):
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=[DEFAULT_FILE, "word_bpe_49k.json"])
def encoders(request):
    return Encoder(read_tokenizer_file(request.param)), Tokenizer.from_str(
        read_tokenizer_file(request.param)
    )


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def sequence_lengths(pieces, max_length):
    """Return each sequence's length, asserting that its pieces are contiguous and fit in `max_length`."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= max_length
    return lengths


@given(TEXTS)
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert encoder.decode(ids) == tokenizer.decode(
        ids.tolist(), skip_special_tokens=False
    )


def test_packer_selects_level_minimizing_sum_of_squares():
    max_length, rng, levels = 12, random.Random(1), {}
    packer = packing.LevelPacker(max_length)

    def sum_of_squares_after(level, length):
        counts = Counter(levels.values())
        counts.update({level: -1, level + length: 1})
        return sum(counts[open_level] ** 2 for open_level in range(1, max_length))

    for length in (rng.randint(1, max_length) for _ in range(1500)):
        candidates = {
            level for level in (0, *levels.values()) if level + length <= max_length
        }
        best_level = min(
            candidates, key=lambda level: (sum_of_squares_after(level, length), -level)
        )
        sequence_id, offset = packer.place(length)
        assert offset == best_level == levels.get(sequence_id, 0)
        levels[sequence_id] = offset + length


def test_edge_case_documents_round_trip_through_packing(spark, cluster_like, ids_of):
    max_length = 96
    packed_df = packing.pack(
        create_documents_df(spark, edge_case_documents()), max_length
    ).checkpoint()
    sequence_lengths(packed_df.collect(), max_length)

    actual = Counter()
    for sequence in packing.assemble_sequences(
        packed_df, max_length, pad_id=7
    ).collect():
        ids = np.frombuffer(sequence.input_ids, "<u4").tolist()
        padding = (
            0 if sequence.n_tokens.bit_count() == 1 else max_length - sequence.n_tokens
        )
        assert ids[sequence.n_tokens :] == [7] * padding
        actual.update(
            (p.doc_id, p.start, tuple(ids[p.offset : p.offset + p.length]))
            for p in sequence.pieces
        )
    assert actual == Counter(
        (doc_id, start, tuple(ids[start : start + max_length]))
        for doc_id, ids in (
            (doc_id, ids_of(text)) for doc_id, text in edge_case_documents()
        )
        for start in range(0, len(ids), max_length)
    )


def test_sequence_assignment_is_independent_of_partitioning(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, random_text(doc_id, doc_id % 37)) for doc_id in range(300)]
    )
    assignments = [
        sorted(
            packing.assign_sequences(
                packing.split_documents(df, 64), 300, 64, documents_per_shard=100
            ).collect()
        )
        for df in (docs_df.coalesce(1), docs_df.repartition(4))
    ]
    assert assignments[0] == assignments[1]


def test_duplicate_rows_do_not_skew_shards(spark):
    pieces_df = packing.split_documents(
        create_documents_df(spark, [(None, "again")] * 400).coalesce(1)
    )
    packed_df = packing.assign_sequences(pieces_df, 400, documents_per_shard=100)
    shard_counts = Counter(piece.sequence_id % 4 for piece in packed_df.collect())
    assert sum(shard_counts.values()) == 400 and max(shard_counts.values()) < 150


def test_empty_input_returns_no_sequences(spark):
    assert (
        packing.assemble_sequences(
            packing.pack(create_documents_df(spark, []))
        ).collect()
        == []
    )


def test_sample_data_packs_losslessly_with_little_padding(spark, sample_dir, ids_of):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    pieces_by_doc = defaultdict(list)
    for piece in sorted(pieces):
        pieces_by_doc[piece.doc_id].append(
            (piece.start, piece.length, piece.ids_crc32, piece.doc_tokens)
        )
    for doc_id, text, *_ in read_table_rows(sample_dir, "documents"):
        ids = np.array(ids_of(text), "<u4")
        chunks = {
            start: ids[start : start + 1024] for start in range(0, len(ids), 1024)
        }
        assert pieces_by_doc[doc_id] == [
            (start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks.items()
        ]
    lengths = sequence_lengths(pieces, 1024)
    assert sum(lengths.values()) > 0.97 * 1024 * len(lengths)
