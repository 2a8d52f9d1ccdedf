"""Core b-bit MinHash computations: shingle sets, LSH band buckets, packed signatures and similarity estimates."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_SHINGLES = 1024


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for matching texts whose ``shingle_words``-word shingles reach ``min_percent`` Jaccard similarity.

    With the defaults, a pair exactly at the threshold shares no band with probability 3 in a million, and is
    underestimated by more than ``slack`` standard deviations about as often. At 85% similarity, both probabilities are
    below 1 in a hundred million.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_rows: int = 5
    bits: int = 4
    slack: float = 5.0
    seed: int = 0

    @property
    def n_minima(self) -> int:
        return self.bands * self.band_rows

    @cached_property
    def _permutations(self) -> np.ndarray:
        """The odd multiplier and the offset of each hash permutation."""
        return (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=(2, self.n_minima, 1), dtype=np.uint32
            )
            | 1
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes of ``text``.

        Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single shingle.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = max(1, min(self.shingle_words, len(word_hashes)))
        hashes = np.sort(
            _combine_hashes(
                [
                    word_hashes[i : len(word_hashes) - width + 1 + i]
                    for i in range(width)
                ]
            )
        )
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    def sketch(self, shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
        """Return the LSH bucket of each band and the b-bit signature.

        The signature holds the low ``bits`` bits of each min-hash, packed as bit planes into 64-bit words.
        """
        multipliers, offsets = self._permutations
        values = shingles.astype(np.uint32)
        min_hashes = np.full(self.n_minima, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(values), _BLOCK_SHINGLES):
            permuted = multipliers * values[start : start + _BLOCK_SHINGLES]
            permuted += offsets
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        buckets = _combine_hashes(
            [
                np.arange(self.bands, dtype=np.uint64),
                *min_hashes.reshape(self.band_rows, self.bands),
            ]
        )
        bit_planes = np.zeros((self.bits, math.ceil(self.n_minima / 64) * 64), np.uint8)
        # The low bits of a product depend only on the low bits of its factors, so rehash the min-hashes first.
        bit_planes[:, : self.n_minima] = (
            _combine_hashes([min_hashes])
            >> np.arange(self.bits, dtype=np.uint64)[:, None]
            & 1
        )
        return buckets.view(np.int64), np.packbits(bit_planes).tobytes()

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of each left/right signature pair, correcting for b-bit hash collisions."""
        n_words = left.shape[1] // self.bits
        mismatch_counts = np.zeros((len(left), len(right)), np.uint16)
        for word in range(n_words):
            mismatch_bits = np.zeros(mismatch_counts.shape, np.uint64)
            for column in range(word, left.shape[1], n_words):
                mismatch_bits |= left[:, column, None] ^ right[:, column]
            mismatch_counts += np.bitwise_count(mismatch_bits)
        return 1 - mismatch_counts / np.float32(self.n_minima * (1 - 0.5**self.bits))

    def screen(
        self,
        left_sizes: np.ndarray,
        left: np.ndarray,
        right_sizes: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return pairwise similarity estimates, with 0 for pairs ruled out by their set sizes or a low estimate."""
        threshold = self.min_percent / 100
        no_collision_prob = 1 - 0.5**self.bits
        mismatch_prob = (1 - threshold) * no_collision_prob
        min_estimate = (
            threshold
            - self.slack
            * math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.n_minima)
            / no_collision_prob
        )
        estimates = self.estimate(left, right)
        sizes_compatible = 100 * np.minimum.outer(
            left_sizes, right_sizes
        ) >= self.min_percent * np.maximum.outer(left_sizes, right_sizes)
        return np.where(
            sizes_compatible & (estimates >= min_estimate),
            np.maximum(estimates, 1e-6),
            0,
        )

    def spanning_links(
        self, shingle_sets: list[np.ndarray], components: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield index pairs, verified by exact Jaccard similarity, that form a spanning forest over ``components``."""
        components = components.copy()
        sizes = np.array(list(map(len, shingle_sets)))
        vocabulary, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        starts = np.cumsum(sizes) - sizes
        for i in range(1, len(shingle_sets)):
            if (components[:i] == components[i]).all():
                continue
            in_current_set = np.zeros(len(vocabulary), bool)
            in_current_set[shingle_ids[starts[i] : starts[i] + sizes[i]]] = True
            overlaps = np.add.reduceat(
                in_current_set.take(shingle_ids[: starts[i]]),
                starts[:i],
                dtype=np.int64,
            )
            for j in np.flatnonzero(
                100 * overlaps >= self.min_percent * (sizes[:i] + sizes[i] - overlaps)
            ).tolist():
                if components[i] != components[j]:
                    components[components == components[i]] = components[j]
                    yield i, j


def _combine_hashes(arrays: list[np.ndarray]) -> np.ndarray:
    """Combine equal-length arrays element-wise into 64-bit hashes."""
    hashes = np.zeros(len(arrays[0]), np.uint64)
    for array in arrays:
        hashes += array
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes
