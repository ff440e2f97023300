"""Numerical routines for a MinHash LSH forest (Bawa, Condie and Ganesan, 2005) over word shingles.

Each text has one label per tree: a sequence of digits, each from a separate MinHash, packed into an
integer. Sorting a tree's labels puts them in prefix trie order. Two texts with Jaccard similarity s
share a d-digit prefix in a given tree with probability at least s**d.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from motorbook.llm.words import TokenizedTexts, extend_hashes, run_start_mask, mix64

# Leading digits use more bits so that short prefixes rarely collide, even across billions of texts.
_DIGIT_BITS = (12, 12, 12, 12, 4, 4, 4, 3)
DIGITS = len(_DIGIT_BITS)

SIMILARITY_BANDS = 10
_SHINGLE_BATCH_SIZE = 4096


def bits_below(depth: int) -> int:
    """Return the number of bits in a label after its first ``depth`` digits."""
    return sum(_DIGIT_BITS[depth:])


def common_prefix_length(label_xors: np.ndarray) -> np.ndarray:
    """Return the common prefix length, in digits, of each pair of labels given their XOR."""
    return DIGITS - np.searchsorted(
        [1 << bits_below(depth) for depth in range(DIGITS, 0, -1)], label_xors, "right"
    )


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters, including the similarity threshold and the minimum probability of finding each match."""

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 32
    target_recall: float = 0.999999

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self._miss_chance(self.threshold, 1) > 1 - self.target_recall
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], with enough trees to reach the target recall"
            )

    def shingles(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's text index and hash, ordered by text.

        A non-empty text with fewer than ``shingle_words`` words forms a single shingle.
        """
        starts, hashes = words.windows(self.shingle_words)
        short_text_ids = np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        )
        short_starts = np.searchsorted(words.owners, short_text_ids)
        short_hashes = words.hashes[short_starts]
        for offset in range(1, self.shingle_words - 1):
            has_more = words.counts[short_text_ids] > offset
            short_hashes[has_more] = extend_hashes(
                short_hashes[has_more], words.hashes[short_starts[has_more] + offset]
            )
        insert_positions = np.searchsorted(starts, short_starts)
        return np.insert(words.owners[starts], insert_positions, short_text_ids), mix64(
            np.insert(hashes, insert_positions, short_hashes)
        )

    def labels(self, words: TokenizedTexts) -> np.ndarray:
        """Return a label matrix of shape (texts, trees). Texts without words get all zeros."""
        text_ids, hashes = self.shingles(words)
        starts = np.flatnonzero(run_start_mask(text_ids))
        values = (hashes >> 32).astype(np.uint32)
        multipliers = (
            mix64(np.arange(DIGITS * self.trees, dtype=np.uint64)).astype(np.uint32) | 1
        )
        permuted = np.empty_like(values)
        minhashes = [
            np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
            for multiplier in multipliers
        ]
        digits = mix64(np.array(minhashes, np.uint64)).reshape(
            DIGITS, self.trees, len(starts)
        )
        labels = np.zeros((words.n_texts, self.trees), np.int64)
        for depth, bits in enumerate(_DIGIT_BITS):
            labels[text_ids[starts]] |= (digits[depth].T >> 64 - bits).astype(
                np.int64
            ) << bits_below(depth + 1)
        return labels

    def similarities(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the exact pairwise Jaccard similarities between the ``left`` and ``right`` texts."""
        text_ids, hashes = self.shingles(TokenizedTexts.of(texts))
        shingle_text_keys = np.sort(
            pa.array(hashes).dictionary_encode().indices.to_numpy().astype(np.int64)
            << 32
            | text_ids
        )
        shingles, text_ids = np.divmod(
            shingle_text_keys[run_start_mask(shingle_text_keys)], 1 << 32
        )
        sizes = np.bincount(text_ids, minlength=len(texts))
        is_shared = np.bincount(shingles)[shingles] > 1
        columns = np.cumsum(run_start_mask(shingles[is_shared])) - 1
        text_ids = text_ids[is_shared]
        intersections = np.zeros((len(left), len(right)))
        n_columns = columns.max(initial=-1) + 1
        for batch_start in range(0, n_columns, _SHINGLE_BATCH_SIZE):
            batch = slice(
                *np.searchsorted(
                    columns, [batch_start, batch_start + _SHINGLE_BATCH_SIZE]
                )
            )
            incidence = np.zeros(
                (len(texts), min(_SHINGLE_BATCH_SIZE, n_columns - batch_start)),
                np.float32,
            )
            incidence[text_ids[batch], columns[batch] - batch_start] = 1
            intersections += incidence[left] @ incidence[right].T
        return intersections / (sizes[left, None] + sizes[right] - intersections)

    @property
    def band_floors(self) -> np.ndarray:
        """Lower bounds of the similarity bands, each of which must meet the target recall independently."""
        return np.linspace(self.threshold, 1, SIMILARITY_BANDS, endpoint=False)

    @property
    def shortest_prefix(self) -> int:
        """Prefix length that meets the target recall in every band, since any band may contain undiscovered matches."""
        return self.prefix_for(np.ones(SIMILARITY_BANDS), DIGITS)

    def prefix_for(self, match_counts: np.ndarray, max_depth: int) -> int:
        """Return the longest prefix length, up to ``max_depth``, that meets the target recall in each band with matches.

        Recall is checked per band so that easily found high-similarity pairs can't mask a missed low-similarity pair.
        """
        lower_bounds = self.band_floors[match_counts > 0]
        for depth in range(max_depth, 1, -1):
            if (self._miss_chance(lower_bounds, depth) <= 1 - self.target_recall).all():
                return depth
        return 1

    def _miss_chance(self, similarity, depth: int):
        return (1 - similarity**depth) ** self.trees
