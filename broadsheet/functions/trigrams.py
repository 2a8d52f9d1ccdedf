"""Min-hashes and bitmaps of the character trigrams of many titles at once."""

from itertools import combinations_with_replacement, cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_NUM_REGIONS = 5
_EXTRA_MINHASHES = 16
_SKETCH_BITS = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


class Trigrams:
    """The hashed trigrams of some titles, laid end to end."""

    def __init__(self, titles: pa.Array):
        padded = (
            "".join(["  ", "  ".join(titles.to_numpy(zero_copy_only=False)), "  "])
            if len(titles)
            else ""
        )
        points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
        self._values = (
            points[:-2] << 42 | points[1:-1] << 21 | points[2:]
        ) * _HASH_MULTIPLIER
        self._values ^= self._values >> 32
        self._sizes = pc.utf8_length(titles).to_numpy().astype(np.int64) + 2
        self._starts = np.cumsum(self._sizes) - self._sizes

    def minima(
        self, factors: np.ndarray, regions: np.ndarray | None = None
    ) -> np.ndarray:
        """Each title's min-hash under its own factor, over all of it or over the fifth with the given number."""
        if regions is None:
            return np.minimum.reduceat(
                self._values * np.repeat(factors, self._sizes), self._starts
            )
        first = regions * self._sizes // _NUM_REGIONS
        sizes = -(-(regions + 1) * self._sizes // _NUM_REGIONS) - first
        starts = np.cumsum(sizes) - sizes
        own = self._values[
            np.repeat(self._starts + first - starts, sizes) + np.arange(sizes.sum())
        ]
        return np.minimum.reduceat(own * np.repeat(factors, sizes), starts)

    def sketches(self) -> np.ndarray:
        """Each title's trigrams as a bitmap, in a row of 64-bit words."""
        bits = np.zeros(len(self._sizes) * _SKETCH_BITS, bool)
        rows = np.repeat(np.arange(0, len(bits), _SKETCH_BITS), self._sizes)
        bits[
            rows
            + (self._values * _HASH_MULTIPLIER >> 32 & _SKETCH_BITS - 1).view(np.int64)
        ] = True
        return np.packbits(bits).view(np.uint64).reshape(-1, _SKETCH_BITS // 64)


class LshKeyFamily:
    """``count`` numbered ways to make a key of three min-hashes, each over some fifth of a title."""

    def __init__(self, count: int):
        patterns = (
            regions
            for regions in combinations_with_replacement(range(_NUM_REGIONS), 3)
            if len(set(regions)) > 1
        )
        self._regions = np.array(list(islice(cycle(patterns), count)))
        random = np.random.default_rng(0)
        self._factors = (
            random.integers(1 << 64, size=self._regions.shape, dtype=np.uint64) | 1
        )
        self._spare_factors = (
            random.integers(1 << 64, size=_EXTRA_MINHASHES, dtype=np.uint64) | 1
        )

    def keys(self, trigrams: Trigrams, numbers: np.ndarray) -> np.ndarray:
        """Each title's key of the given number."""
        a, b, c = (
            trigrams.minima(self._factors[numbers, i], self._regions[numbers, i])
            for i in range(3)
        )
        return ((a * _HASH_MULTIPLIER + b) * _HASH_MULTIPLIER + c).view(np.int64)

    def lengthened(self, trigrams: Trigrams, keys: np.ndarray) -> np.ndarray:
        """Each title's key with one more min-hash, over the whole title. The key chooses which."""
        return xxhash64_rows(
            keys,
            trigrams.minima(
                self._spare_factors[xxhash64_rows(keys) % _EXTRA_MINHASHES]
            ),
        )


def xxhash64_rows(*columns: np.ndarray) -> np.ndarray:
    """The XXH64 hash of each row of 64-bit integers, equal to SQL's ``xxhash64``."""
    p1, p2, p3, p4, p5 = _XXH64_PRIMES
    state = np.full(len(columns[0]), 42, np.uint64)
    for column in columns:
        lane = column.view(np.uint64) * p2
        state = (state + p5 + 8) ^ (lane << 31 | lane >> 33) * p1
        state = (state << 27 | state >> 37) * p1 + p4
        state = (state ^ state >> 33) * p2
        state = (state ^ state >> 29) * p3
        state ^= state >> 32
    return state.view(np.int64)
