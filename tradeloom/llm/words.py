"""Word tokenization for batches of texts, dictionary-encoded for counting and comparison in NumPy."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tradeloom.llm.batches import to_binary_array, flatten_bytes
from tradeloom.llm.ragged import sizes_to_offsets, parent_indices

_ASCII_SYMBOLS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_NON_ASCII_SYMBOLS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}]"


@dataclass(frozen=True)
class Words:
    """A tokenized batch: each word's index into `vocabulary`, in text order, and the word count of each text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace without normalizing."""
        trimmed = pc.ascii_trim_whitespace(texts)
        token_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = token_lists.flatten().dictionary_encode()
        counts = pc.list_value_length(token_lists).fill_null(0)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            counts.to_numpy().astype(np.int64),
        )

    @classmethod
    def normalized(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase alphanumeric words. Each Chinese or Japanese character is a separate word."""
        lowercased = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SYMBOLS, " "
        )
        data, offsets = flatten_bytes(
            pc.replace_substring_regex(lowercased, _UNSPACED_SCRIPTS, r" \0 ")
        )
        cleaned_bytes = np.frombuffer(
            data.tobytes().translate(_ASCII_SYMBOLS_TO_SPACES), np.uint8
        )
        return cls.between_spaces(
            to_binary_array(cleaned_bytes, offsets).view(pa.large_string())
        )

    @cached_property
    def bounds(self) -> np.ndarray:
        return sizes_to_offsets(self.counts)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return parent_indices(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        vocabulary_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, vocabulary_bytes), np.uint64, len(vocabulary_bytes)
        ).view(np.int64)[self.codes]


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a hash for each n-gram of `n` consecutive words."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:num_ngrams]
    for offset in range(1, n):
        hashes = hashes * 0x2545F4914F6CDD1D + word_hashes[offset : offset + num_ngrams]
    return hashes
