"""Tokenization with a `tokenizers` vocabulary file, computing token ids once per distinct word."""

import json
import os
import re
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tradeloom.llm.batches import to_binary_array, flatten_bytes
from tradeloom.llm.ragged import sizes_to_offsets

DEFAULT_FILE = "byte_bpe_50k.json"

# Limits for each Python worker's token id cache: the number of words and the length of a cached word.
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 2048

# A byte-level vocabulary maps visible Latin-1 bytes to themselves, and the rest to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_UNICODE_TO_BYTE = {
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    ): byte
    for byte in range(256)
}

# In UTF-8, a whitespace character starts with a byte <= 0x20 or with one of these lead bytes.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_BREAK, _VISIBLE, _LETTER, _STOP = 1, 2, 4, 8
_BYTE_CLASS_FLAGS = bytes(
    _BREAK * (byte in b" \n")
    + _VISIBLE * (byte > 0x20 and byte not in _UNICODE_SPACE_LEAD_BYTES)
    + _LETTER * bytes([byte]).isalpha()
    + _STOP * (byte in b".,")
    for byte in range(256)
)


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding."""

    def __init__(self, definition: str):
        self._definition = definition
        self._by_words = _supports_per_word_encoding(json.loads(definition))
        self._remembered: dict[str, bytes] = {}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        if not self._by_words:
            return self._encode_whole(texts.to_pylist())
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = (
            to_binary_array(data, word_offsets)
            .view(pa.large_string())
            .dictionary_encode()
        )
        distinct_ids = pa.array(
            self._ids_of(words.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        id_bytes, id_offsets = flatten_bytes(distinct_ids.take(words.indices))
        return (
            id_bytes.view(np.uint32),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def decode(self, ids: np.ndarray) -> str:
        if self._by_words:
            return b"".join(self._spellings[ids]).decode(errors="replace")
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    @cached_property
    def _spellings(self) -> np.ndarray:
        """Lookup table from token id to decoded bytes."""
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in self.tokenizer.get_added_tokens_decoder().items()
        }
        id_to_bytes = {
            token_id: bytes(map(_UNICODE_TO_BYTE.get, token))
            for token, token_id in vocabulary.items()
            if token_id not in added_tokens
        } | added_tokens
        return np.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            object,
        )

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        return np.array(list(map(len, self._spellings)))

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), sizes_to_offsets(
            list(map(len, ids))
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words as a few long texts for speed. A word with a leading space can safely follow any other."""
        starts = [
            i
            for i, word in enumerate(words)
            if not (i and word[0] == " " and word[1:2].isalnum())
        ]
        ids, _ = self._encode_whole(
            [
                "".join(words[start:end])
                for start, end in pairwise([*starts, len(words)])
            ]
        )
        byte_offsets = sizes_to_offsets([len(word.encode()) for word in words])
        id_offsets = np.searchsorted(
            sizes_to_offsets(self._token_sizes[ids]), byte_offsets
        )
        return to_binary_array(ids, id_offsets).to_numpy(zero_copy_only=False).tolist()

    def _ids_of(self, words: np.ndarray) -> list[bytes]:
        ids_per_word = list(map(self._remembered.get, words))
        cache_misses = [i for i, ids in enumerate(ids_per_word) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + _WORDS_PER_CALL]
            new_words = words[batch_indices].tolist()
            if len(self._remembered) > MAX_CACHED_WORDS:
                # Evict the newest entries, since frequent words tend to be cached early.
                for _ in range(MAX_CACHED_WORDS // 8):
                    self._remembered.popitem()
            for i, word, ids in zip(
                batch_indices, new_words, self._encode_words(new_words), strict=True
            ):
                ids_per_word[i] = ids
                if len(word) <= MAX_CACHED_WORD_LENGTH:
                    self._remembered[word] = ids
        return ids_per_word


def broadcast_encoder(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast an `Encoder` loaded from a file on the driver, by default `DEFAULT_FILE` in `$TOKENIZER_DIR`."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"give the path of a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_FILE}"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    return spark.sparkContext.broadcast(Encoder(Path(path).read_text(encoding="utf-8")))


def _supports_per_word_encoding(definition: dict) -> bool:
    """Check for a plain byte-level tokenizer whose tokens cannot span a boundary from `_find_word_boundaries`."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and model["vocab"].keys() >= _UNICODE_TO_BYTE.keys()
        and all(
            re.fullmatch(r"<[^\s.,]*", token["content"])
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in definition.get("added_tokens", [])
        )
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which the byte-level pre-tokenizer always starts a new word.

    Boundaries fall before the last space or newline preceding a visible character, after such a
    newline, and between a letter and a full stop or comma. Whitespace before `<` is not split, as
    a special token may follow.
    """
    flags = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_FLAGS), np.uint8)
    current_flags, next_flags = flags[:-1], flags[1:]
    is_last_break = (
        (current_flags & _BREAK > 0)
        & (next_flags & _VISIBLE > 0)
        & (data[1:] != ord("<"))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_last_break
    is_boundary[1:-1] |= (is_last_break & (data[:-1] == ord("\n"))) | (
        (current_flags & _LETTER > 0) & (next_flags & _STOP > 0)
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
