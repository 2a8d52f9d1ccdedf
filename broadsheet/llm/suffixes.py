"""NumPy kernels for comparing the suffixes of many texts by their first ``length`` bytes, called windows.

Shuffling every window would inflate the corpus by a factor of ``length``. Instead, each window is keyed by an anchor,
its minimizer: the short substring with the lowest hash (winnowing, Schleimer et al. 2003). Equal windows have equal
anchors. Adjacent windows usually share an anchor and are shuffled as one run of text, keyed by the suffix that starts
at the anchor.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

# A run covers ``size`` bytes from ``start`` in the text ``doc_id, variant``, with its anchor at offset ``lead``. In
# periodic text it also represents its consecutive repeats, which cover ``extent`` more bytes. ``bucket`` is its
# shuffle destination.
RUN_DTYPE = np.dtype(
    [
        *dict(
            doc_id="i8",
            variant="i8",
            start="i4",
            extent="i4",
            bucket="i4",
            size="i2",
            lead="i2",
        ).items()
    ]
)

_WORD_BYTES = 8
_POSITION_BITS = 24
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_MASKS = np.array(
    [((1 << 8 * n) - 1) << 8 * (_WORD_BYTES - n) for n in range(_WORD_BYTES + 1)],
    np.uint64,
)
_MAX_DOC_ID = np.iinfo(np.int64).max


def anchor_bytes(length: int) -> int:
    return max(1, min(16, length // 3))


def pad_text(text: bytes, length: int) -> np.ndarray:
    """Zero-pad the text so that the longest possible run can be read from any position."""
    return np.frombuffer(text + bytes(2 * (length + _WORD_BYTES)), np.uint8)


@dataclass(frozen=True)
class Runs:
    """Runs of windows, stored as ``RUN_DTYPE`` records and their offsets (``places``) in the padded ``data`` buffer."""

    records: np.ndarray
    places: np.ndarray
    data: np.ndarray
    length: int

    @classmethod
    def of(cls, segments: list[tuple[int, int, int, bytes]], length: int) -> "Runs":
        """Build runs covering every window of the ``(doc_id, variant, start, text)`` segments.

        Each segment must be at least ``length`` bytes long.
        """
        data = pad_text(b"".join(text for *_, text in segments), length)
        record_chunks = []
        positions = []
        base_offset = 0
        for doc_id, variant, start, text in segments:
            anchors = find_anchors(data[base_offset:], len(text), length)
            run_starts = np.flatnonzero(np.diff(anchors, prepend=-1))
            records = np.zeros(len(run_starts), RUN_DTYPE)
            records["doc_id"], records["variant"], records["start"] = (
                doc_id,
                variant,
                start + run_starts,
            )
            records["size"] = np.diff(run_starts, append=len(anchors)) + length - 1
            records["lead"] = anchors[run_starts] - run_starts
            record_chunks.append(records.view(np.uint8))
            positions.append(base_offset + run_starts)
            base_offset += len(text)
        return cls(
            np.concatenate(record_chunks).view(RUN_DTYPE),
            np.concatenate(positions),
            data,
            length,
        )._folded()

    @classmethod
    def unpack(cls, payloads: list[bytes], length: int) -> "Runs":
        records, texts = [], []
        for payload in payloads:
            n_runs, n_bytes, planes_size = np.frombuffer(payload, np.int32, 3).tolist()
            planes = pa.decompress(
                payload[12 : 12 + planes_size], n_runs * RUN_DTYPE.itemsize, "zstd"
            )
            records.append(
                np.frombuffer(planes, np.uint8)
                .reshape(RUN_DTYPE.itemsize, -1)
                .T.ravel()
            )
            texts.append(
                pa.decompress(
                    payload[12 + planes_size :], n_bytes, "zstd", asbytes=True
                )
            )
        records = np.concatenate(records).view(RUN_DTYPE)
        return cls(
            records,
            np.cumsum(records["size"]) - records["size"],
            pad_text(b"".join(texts), length),
            length,
        )

    @staticmethod
    def unpacked_size(payload: bytes) -> int:
        n_runs, n_bytes = np.frombuffer(payload, np.int32, 2).tolist()
        return n_runs * RUN_DTYPE.itemsize + n_bytes

    def pack(self) -> bytes:
        """Serialize the runs to a compressed payload. Records are split into byte planes, as most are constant."""
        sizes = self.records["size"]
        text = self.bytes_at(0, sizes.max())[
            np.arange(sizes.max(), dtype=sizes.dtype) < sizes[:, None]
        ]
        planes = pa.compress(
            self.records.view(np.uint8).reshape(-1, RUN_DTYPE.itemsize).T.ravel(),
            "zstd",
            asbytes=True,
        )
        header = np.array([len(self), len(text), len(planes)], np.int32)
        return header.tobytes() + planes + pa.compress(text, "zstd", asbytes=True)

    def __len__(self) -> int:
        return len(self.places)

    def __getitem__(self, index: np.ndarray) -> "Runs":
        index = np.flatnonzero(index) if index.dtype == bool else index
        return Runs(
            self.records.take(index), self.places[index], self.data, self.length
        )

    def bytes_at(self, offset: np.ndarray | int, width: int) -> np.ndarray:
        return sliding_window_view(self.data, int(width))[self.places + offset]

    def anchors(self) -> np.ndarray:
        return _as_byte_strings(
            self.bytes_at(self.records["lead"], anchor_bytes(self.length))
        )

    def hashes(self, offset: np.ndarray | int, size: int) -> np.ndarray:
        """Return a 31-bit hash of the ``size`` bytes at ``offset`` in each run."""
        return (
            _hash_substrings(self.data, self.places + offset, size) * _HASH_MULTIPLIER
            >> 33
        ).astype(np.int64)

    def bound_for(self, buckets: np.ndarray) -> "Runs":
        records = self.records.copy()
        records["bucket"] = buckets
        return Runs(records, self.places, self.data, self.length)

    def sort_keys(self) -> np.ndarray:
        """Return global sort keys for single-window runs: anchor, then window bytes, then document id."""
        doc_id_bytes = (
            (self.records["doc_id"] ^ ~_MAX_DOC_ID)
            .astype(">i8")
            .view(np.uint8)
            .reshape(-1, _WORD_BYTES)
        )
        anchors = self.bytes_at(self.records["lead"], anchor_bytes(self.length))
        return _as_byte_strings(
            np.hstack([anchors, self.bytes_at(0, self.length), doc_id_bytes])
        )

    def windows(self) -> "Runs":
        """Explode the runs into one run per window."""
        counts = self.records["size"].astype(np.int64) - self.length + 1
        exploded = self[np.repeat(np.arange(len(self)), counts)]
        offsets = np.arange(len(exploded)) - np.repeat(
            np.cumsum(counts) - counts, counts
        )
        exploded.records["start"] += offsets
        exploded.records["lead"] -= offsets
        exploded.records["size"] = self.length
        return Runs(exploded.records, exploded.places + offsets, self.data, self.length)

    def repeated(self) -> np.ndarray:
        """Return a mask of the runs that duplicate a run from a document with a smaller id."""
        ranks = multikey_quicksort(self.data, self.places, self.records["size"])
        return self.records["doc_id"] > self._first_ids(ranks)[ranks]

    def shared(self) -> "Runs":
        """Return the candidate runs that may share a window with a run from another document.

        At least half of a window's non-anchor bytes lie on one side of its anchor, so equal windows match on that side.
        """
        anchor_size = anchor_bytes(self.length)
        is_candidate = np.zeros(len(self), bool)
        context_size = (self.length - anchor_size + 1) // 2
        for left_context in (0, context_size):
            offsets = self.records["lead"] - left_context
            in_bounds = np.flatnonzero(
                (offsets >= 0)
                & (offsets + anchor_size + context_size <= self.records["size"])
            )
            runs = self[in_bounds]
            groups, _ = pd.factorize(
                _hash_substrings(
                    self.data,
                    runs.places + offsets[in_bounds],
                    anchor_size + context_size,
                )
            )
            has_multiple_docs = np.zeros(len(runs), bool)
            has_multiple_docs[
                groups[runs.records["doc_id"] > runs._first_ids(groups)[groups]]
            ] = True
            is_candidate[in_bounds[has_multiple_docs[groups]]] = True
        return self[is_candidate]

    def spans(self) -> dict[str, np.ndarray]:
        """Return the runs' byte ranges as ``doc_id, variant, start, end``, merging consecutive runs that overlap."""
        doc_ids, variants, starts = (
            self.records[name].astype(np.int64)
            for name in ("doc_id", "variant", "start")
        )
        ends = starts + self.records["size"] + self.records["extent"]
        overlaps_previous = (doc_ids[1:] == doc_ids[:-1]) & (
            variants[1:] == variants[:-1]
        )
        overlaps_previous &= (starts[:-1] <= starts[1:]) & (starts[1:] <= ends[:-1])
        first_indices = np.flatnonzero(np.append(True, ~overlaps_previous)[: len(self)])
        ends = np.maximum.reduceat(ends, first_indices)
        return {
            "doc_id": doc_ids[first_indices],
            "variant": variants[first_indices],
            "start": starts[first_indices],
            "end": ends,
        }

    def _first_ids(self, groups: np.ndarray) -> np.ndarray:
        min_doc_ids = np.full(len(self), _MAX_DOC_ID)
        np.minimum.at(min_doc_ids, groups, self.records["doc_id"].astype(np.int64))
        return min_doc_ids

    def _folded(self) -> "Runs":
        """Collapse identical adjacent runs into the first one, since periodic text produces one run per period."""
        current = self.records[1:]
        previous = self.records[:-1]
        stride = previous["size"] - self.length + 1
        is_candidate = (
            (current["size"] == previous["size"])
            & (current["lead"] == previous["lead"])
            & (np.diff(self.places) == stride)
        )
        candidates = np.flatnonzero(is_candidate) + 1
        sizes = self.records["size"][candidates]
        is_duplicate = np.ones(len(candidates), bool)
        for offset in range(0, sizes.max(initial=0), _WORD_BYTES):
            previous_keys, current_keys = (
                _prefix_sort_keys(self.data, self.places[i] + offset, sizes - offset)
                for i in (candidates - 1, candidates)
            )
            is_duplicate &= previous_keys == current_keys
        first_indices = np.delete(np.arange(len(self)), candidates[is_duplicate])
        collapsed = self[first_indices]
        collapsed.records["extent"] = (
            self.places[np.append(first_indices[1:], len(self)) - 1] - collapsed.places
        )
        return collapsed


def find_anchors(data: np.ndarray, n_bytes: int, length: int) -> np.ndarray:
    """Return the anchor position (leftmost lowest-hash substring) of each window in the first ``n_bytes``."""
    anchor_size = anchor_bytes(length)
    n_positions = n_bytes - anchor_size + 1
    minimizers = _hash_substrings(
        data, slice(n_positions), anchor_size
    ) >> _POSITION_BITS << _POSITION_BITS | np.arange(n_positions, dtype=np.uint64)
    n_covered = 1
    n_candidates = length - anchor_size + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered = n_covered + step
    return (minimizers & (1 << _POSITION_BITS) - 1).view(np.int64)


def multikey_quicksort(
    data: np.ndarray, positions: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Rank each string by the number of smaller strings, comparing size and then bytes (Bentley and Sedgewick 1997).

    Each pass splits every unsorted partition three ways, using the next eight bytes of a random member as the pivot.
    Strings that match the pivot advance by eight bytes. Partitions are identified by their lowest rank, so the strings
    themselves are never moved.
    """
    n = len(positions)
    ranks, indices = np.empty(n, np.int64), np.random.default_rng(0).permutation(n)
    counts = np.bincount(sizes)
    positions, remaining = positions[indices], sizes[indices].astype(np.int32)
    partitions, pivots = (np.cumsum(counts) - counts)[remaining], np.empty(n, np.uint64)
    keys = _prefix_sort_keys(data, positions, remaining)
    while len(indices):
        pivots[partitions] = keys
        pivot = pivots[partitions]
        less, equal = keys < pivot, keys == pivot
        n_less, n_equal = (
            np.bincount(partitions[mask], minlength=n) for mask in (less, equal)
        )
        partitions = (
            partitions
            + n_less[partitions] * ~less
            + n_equal[partitions] * ~(less | equal)
        )
        tied = np.flatnonzero(equal)
        positions[tied] += _WORD_BYTES
        remaining[tied] -= _WORD_BYTES
        keys[tied] = _prefix_sort_keys(data, positions[tied], remaining[tied])
        unsorted = (remaining > 0) & (
            np.bincount(partitions, minlength=n)[partitions] > 1
        )
        if not unsorted.all():
            ranks[indices] = partitions
            active = np.flatnonzero(unsorted)
            indices, positions, remaining, partitions, keys = (
                array[active]
                for array in (indices, positions, remaining, partitions, keys)
            )
    return ranks


def _unaligned_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at each position as a little-endian integer."""
    return np.ndarray(len(data) - _WORD_BYTES + 1, "<u8", data, strides=(1,))


def _prefix_sort_keys(
    data: np.ndarray, positions: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Encode the first eight bytes of each string as an order-preserving integer."""
    return _unaligned_uint64_view(data)[positions].byteswap() & _PREFIX_MASKS.take(
        sizes, mode="clip"
    )


def _hash_substrings(
    data: np.ndarray, positions: np.ndarray | slice, size: int
) -> np.ndarray:
    hashes = _HASH_MULTIPLIER
    for offset in range(0, size, _WORD_BYTES):
        hashes = (
            _unaligned_uint64_view(data[offset:])[positions]
            & (1 << 8 * min(_WORD_BYTES, size - offset)) - 1
        ) + hashes
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()
