"""Tokenize batches of texts into flat arrays. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# SplitMix64 constants.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection in which every input bit affects every output bit."""
    mixed = values + _GOLDEN
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash by one word."""
    return (prefix_hashes ^ (prefix_hashes >> 29)) * _GOLDEN + word_hashes


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a batch of texts, in reading order.

    For each word, ``codes`` holds its index in ``vocabulary`` and ``owners`` the index of its text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.dictionary_encode()
        text_indices = np.repeat(
            np.arange(len(texts)), pc.list_value_length(token_lists).to_numpy()
        )
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy()[is_non_empty],
            text_indices[is_non_empty],
            len(texts),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.bincount(self.owners, minlength=self.n_texts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across processes."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        prefix_sums = np.concatenate(([0], np.cumsum(word_values, dtype=np.int64)))
        return np.diff(prefix_sums[np.cumsum(self.counts)], prepend=0)

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every word n-gram that lies within a single text."""
        n = max(len(self.codes) - ngram_size + 1, 0)
        hashes = self.hashes[:n]
        for offset in range(1, ngram_size):
            hashes = extend_hashes(hashes, self.hashes[offset : offset + n])
        starts = np.flatnonzero(
            self.owners[:n] == self.owners[ngram_size - 1 : ngram_size - 1 + n]
        )
        return starts, hashes[starts]
