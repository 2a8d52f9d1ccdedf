"""Hashed subword and word features for the trained classifiers."""

import sys
from collections.abc import Iterator

import numpy as np

SUBWORD_CHARS = 4
STEM_CHARS = 5

_BLOCK_CHARS = 1 << 16
_ODD32 = np.uint32(0x9E3779B1)
_ODD64 = np.uint64(0x9E3779B97F4A7C15)


def build_letter_table() -> np.ndarray:
    """Build a lookup table that maps letter code points to themselves and all others to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    return code_points * np.strings.isalpha(code_points.view("<U1"))


def to_letter_code_points(text: str, table: np.ndarray) -> np.ndarray:
    """Return the code points of the lowercased words, with a 0 separator before each word and at the end."""
    code_points = table.take(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    )
    return code_points[np.append(True, (code_points[1:] | code_points[:-1]) > 0)]


def hash_subwords(code_points: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Yield the hash buckets of each word's character n-grams, one block of text at a time.

    N-grams are 2 to ``SUBWORD_CHARS`` characters long and may include the word's boundary separators.
    """
    for start in range(0, len(code_points) - 1, _BLOCK_CHARS):
        block = code_points[start : start + _BLOCK_CHARS + SUBWORD_CHARS - 1]
        hashes = (block[:_BLOCK_CHARS] + 1) * _ODD32
        within_word = np.ones(_BLOCK_CHARS, bool)
        ngram_hashes = []
        for offset in range(1, SUBWORD_CHARS):
            next_chars = block[offset : offset + _BLOCK_CHARS]
            hashes = (hashes[: len(next_chars)] ^ next_chars) * _ODD32
            within_word = within_word[: len(next_chars)]
            ngram_hashes.append(hashes[within_word])
            within_word = within_word & (next_chars > 0)
        yield np.concatenate(ngram_hashes) >> 32 - bits


def hash_words(code_points: np.ndarray, bits: int) -> np.ndarray:
    """Return a ``(4, n_words)`` array of hash buckets: two for each word and two for its stem (a fixed-length prefix).

    Words that collide in one bucket still differ in the other three, while inflected forms share the two stem buckets.
    """
    boundaries = np.flatnonzero(code_points == 0)
    char_offsets = np.arange(len(code_points) - 1) - np.repeat(
        boundaries[:-1], np.diff(boundaries)
    )
    prefix_sums = np.cumsum(
        _mix_hash_bits(char_offsets.astype(np.uint64) << 21 | code_points[:-1])
    )
    word_sums = prefix_sums[boundaries[1:] - 1]
    stem_sums = (
        prefix_sums[np.minimum(boundaries[:-1] + STEM_CHARS, boundaries[1:] - 1)]
        + _ODD64
    )
    hashes = _mix_hash_bits(
        np.stack([word_sums, stem_sums]) - prefix_sums[boundaries[:-1]]
    )
    return (np.concatenate([hashes, hashes >> 32]) & (1 << bits) - 1).astype(np.int32)


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = values * _ODD64
        values ^= values >> 29
    return values
