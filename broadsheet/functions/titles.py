"""Title distance: case-sensitive Levenshtein distance in code points, normalised by the longer title's length.

Spark's ``levenshtein`` always determines the final result. However, it takes tens of microseconds per pair of titles
and nearly all pairs are dissimilar, so title lists are prefiltered with a lower bound that is about 30 times cheaper:
the edit distance is at least the longer length minus the length of the longest common subsequence (LCS).

Arguments are column names or SQL expressions; a threshold may also be a number.
"""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

DEFAULT_DISTANCE_THRESHOLD = 0.5

Threshold = float | str

_CANDIDATE_INDICES_TYPE = ArrayType(ArrayType(IntegerType()))
_WORD_BITS = 63
_MAX_WORDS = 4
# Characters are hashed into this many classes. Collisions can only lengthen the LCS, so the bound still holds.
_NUM_CHAR_CLASSES = 64
_PAIRS_PER_BATCH = 1 << 17


def distance_sql(a: str, b: str) -> str:
    """Return SQL for the normalised distance, from 0 (equal titles) to 1; null if either title is null or empty."""
    return f"""CASE WHEN {a} = '' OR {b} = '' THEN NULL WHEN {a} = {b} THEN 0D
                    ELSE levenshtein({a}, {b}) / greatest(length({a}), length({b})) END"""


def is_near_duplicate_sql(
    a: str, b: str, threshold: Threshold = DEFAULT_DISTANCE_THRESHOLD
) -> str:
    """Return a non-null SQL predicate for distance below the threshold. Null and empty titles never match."""
    length_diff_ratio = (
        f"abs(length({a}) - length({b})) / greatest(length({a}), length({b}), 1)"
    )
    return f"coalesce({length_diff_ratio} < double({threshold}) AND {distance_sql(a, b)} < double({threshold}), false)"


def title_distance(a: str, b: str) -> Column:
    """Return the distance as a generator expression, so that a downstream filter does not recompute it."""
    return F.expr(f"explode_outer(array({distance_sql(a, b)}))")


def find_candidate_matches(
    titles: str,
    other_titles: str,
    threshold: Threshold = DEFAULT_DISTANCE_THRESHOLD,
    only: tuple[str, str] | None = None,
) -> Column:
    """For each title, return the 0-based indices of candidate matches in ``other_titles``, with no false negatives.

    ``only`` names two arrays: a cutoff for each of ``titles`` and a value for each of ``other_titles``. A pair is then
    compared only if the value is greater than or equal to the cutoff.
    """

    def screen_titles(*columns: pa.Array) -> pa.Array:
        return _prefilter_batch(*columns)

    return F.arrow_udf(screen_titles, _CANDIDATE_INDICES_TYPE)(
        *map(F.expr, [titles, other_titles, f"double({threshold})", *(only or ())])
    )


def find_earlier_candidates(
    titles: str, threshold: Threshold = DEFAULT_DISTANCE_THRESHOLD
) -> Column:
    """For each title, return the 0-based indices of candidate matches among earlier titles, with no false negatives."""

    def screen_titles(titles: pa.Array, thresholds: pa.Array) -> pa.Array:
        offsets, (_, positions) = _sizes_to_offsets(
            _sizes(titles)
        ), _group_and_local_indices(_sizes(titles))
        return _prefilter_batch(
            titles,
            titles,
            thresholds,
            *(pa.ListArray.from_arrays(offsets, n - positions) for n in (1, 0)),
        )

    return F.arrow_udf(screen_titles, _CANDIDATE_INDICES_TYPE)(
        F.expr(titles), F.expr(f"double({threshold})")
    )


def _prefilter_batch(*columns: pa.Array) -> pa.Array:
    """Prefilter a batch in chunks of rows to keep the pair arrays small."""
    chunk_ids = np.cumsum(_sizes(columns[0]) * _sizes(columns[1])) // _PAIRS_PER_BATCH
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(chunk_ids)]
    return pa.concat_arrays(
        [
            _prefilter_rows(*(column[i:j] for column in columns))
            for i, j in zip(boundaries, boundaries[1:])
        ]
    )


def _prefilter_rows(
    left: pa.Array, right: pa.Array, thresholds: pa.Array, *filter_columns: pa.Array
) -> pa.Array:
    encoded = (
        pa.concat_arrays([left.flatten(), right.flatten()])
        .fill_null("")
        .dictionary_encode()
    )
    titles = encoded.dictionary.to_numpy(zero_copy_only=False)
    title_ids = encoded.indices.to_numpy()
    lengths = np.fromiter(map(len, titles), np.int64, len(titles))

    row_ids, _ = _group_and_local_indices(_sizes(left))
    left_idx, right_pos = _group_and_local_indices(_sizes(right)[row_ids])
    right_idx = _sizes_to_offsets(_sizes(right))[row_ids][left_idx] + right_pos
    if filter_columns:
        cutoffs, values = (lists.flatten().to_numpy() for lists in filter_columns)
        eligible = np.flatnonzero(values[right_idx] >= cutoffs[left_idx])
        left_idx = left_idx[eligible]
        right_pos = right_pos[eligible]
        right_idx = right_idx[eligible]
    a = title_ids[left_idx]
    b = title_ids[len(row_ids) + right_idx]
    swap = lengths[a] > lengths[b]
    shorter = np.where(swap, b, a)
    longer = np.where(swap, a, b)
    lcs_bounds = lengths[shorter]
    max_len = np.maximum(lengths[longer], 1)
    threshold = thresholds.to_numpy()[row_ids][left_idx]

    needs_lcs = np.flatnonzero(
        ((max_len - lcs_bounds) / max_len < threshold) & (a != b)
    )
    lcs_bounds[needs_lcs] = _lcs_upper_bounds(
        titles, lengths, shorter[needs_lcs], longer[needs_lcs]
    )
    is_candidate = ((max_len - lcs_bounds) / max_len < threshold) & (
        lengths[shorter] > 0
    )
    candidate_offsets = _sizes_to_offsets(
        np.bincount(left_idx[is_candidate], minlength=len(row_ids))
    )
    candidates = pa.ListArray.from_arrays(
        candidate_offsets, pa.array(right_pos[is_candidate], pa.int32())
    )
    return pa.ListArray.from_arrays(_sizes_to_offsets(_sizes(left)), candidates)


def _lcs_upper_bounds(
    titles: np.ndarray, lengths: np.ndarray, shorter: np.ndarray, longer: np.ndarray
) -> np.ndarray:
    """Compute an upper bound on the LCS length of each pair, vectorised across pairs.

    Uses the bit-vector algorithm of Crochemore, Iliopoulos, Pinzon and Reid (2001): one step per character of the
    longer title, on machine words that hold one bit per character of the shorter title.
    """
    codes = (
        np.frombuffer("".join(titles).encode("utf-32-le"), np.uint32)
        % _NUM_CHAR_CLASSES
    ).astype(np.uint8)
    starts = _sizes_to_offsets(lengths)
    n_words = -(-lengths // _WORD_BITS)
    mask_offsets = _sizes_to_offsets(n_words) * _NUM_CHAR_CLASSES
    title_ids, positions = _group_and_local_indices(lengths)
    masks = np.zeros(mask_offsets[-1], np.uint64)
    bits = (1 << positions % _WORD_BITS).astype(np.uint64)
    np.add.at(
        masks,
        mask_offsets[title_ids] + positions // _WORD_BITS * _NUM_CHAR_CLASSES + codes,
        bits,
    )

    lcs_bounds = lengths[shorter]
    all_ones = np.uint64((1 << _WORD_BITS) - 1)
    for width in range(1, _MAX_WORDS + 1):
        pairs = np.flatnonzero(n_words[shorter] == width)
        pairs = pairs[np.argsort(-lengths[longer[pairs]], kind="stable")]
        base = mask_offsets[shorter[pairs]]
        start = starts[longer[pairs]]
        steps = lengths[longer[pairs]]
        unmatched = np.full((width, len(pairs)), all_ones)
        for step, n_active in enumerate(
            np.searchsorted(-steps, -np.arange(steps.max(initial=0)))
        ):
            index = base[:n_active] + codes[step:].take(start[:n_active])
            carry = 0
            for word in range(width):
                state = unmatched[word, :n_active]
                matched = state & masks[word * _NUM_CHAR_CLASSES :].take(index)
                total = state + matched + carry
                carry = total >> _WORD_BITS
                state[:] = (total | (state - matched)) & all_ones
        lcs_bounds[pairs] = np.bitwise_count(unmatched ^ all_ones).sum(axis=0)
    for pair in np.flatnonzero(n_words[shorter] > _MAX_WORDS):
        lcs_bounds[pair] = _lcs_upper_bound_bigint(
            titles[shorter[pair]], titles[longer[pair]]
        )
    return lcs_bounds


def _lcs_upper_bound_bigint(shorter: str, longer: str) -> int:
    """Run the bit-vector LCS algorithm on arbitrary-precision integers, as a fallback for very long titles."""
    masks = defaultdict(int)
    for position, char in enumerate(shorter):
        masks[char] |= 1 << position
    state = all_ones = (1 << len(shorter)) - 1
    for char in longer:
        matched = state & masks[char]
        state = ((state + matched) | (state - matched)) & all_ones
    return (state ^ all_ones).bit_count()


def _sizes(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes))


def _group_and_local_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and its index within that group, for contiguous groups of the given sizes."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - _sizes_to_offsets(sizes)[group_ids]
