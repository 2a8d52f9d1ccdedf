"""Word-level suffix trees whose internal nodes identify duplicate windows.

The tree is sparse: it needs only a subset of the suffixes. Each window of words has an anchor (minimizer) that depends only
on its content, so identical windows have their anchor at the same offset. Adjacent windows usually share an anchor, and the
single suffix that starts there covers all of them if it also stores a few words of left context.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd

ORIGIN_DTYPE = np.dtype([("doc_id", "i8"), ("variant", "i8"), ("start", "i8")])


@dataclass(frozen=True)
class SuffixTree:
    """A suffix tree stored as the ``parents`` and ``depths`` (in words) of its internal nodes, and each leaf's parent.

    Node 0 is the root. Every other node has at least two leaves below it, so the words on its path form a right-maximal
    repeat: no further word extends it for all of those leaves.
    """

    parents: np.ndarray
    depths: np.ndarray
    leaf_parents: np.ndarray

    @classmethod
    def build(
        cls, symbols: np.ndarray, places: np.ndarray, lengths: np.ndarray, step: int = 1
    ) -> "SuffixTree":
        """Build the tree for the strings of ``lengths`` symbols starting at ``places``, read backwards if ``step`` is -1.

        Construction is top-down, one symbol at a time and vectorized over all leaves. A leaf becomes inactive once no
        other leaf shares its prefix.
        """
        parents, depths, n_leaves = np.zeros((3, len(places) + 1), np.int64)
        leaf_parents = np.zeros(len(places), np.int64)
        active = np.arange(len(places))
        n_nodes = 1
        for depth in range(lengths.max(initial=0)):
            active = active[lengths[active] > depth]
            branches, edges = pd.factorize(
                leaf_parents[active] << 32 | symbols[places[active] + step * depth]
            )
            nodes, sizes = edges >> 32, np.bincount(branches)
            # Path compression: a branch that contains all of its node's leaves only extends the edge into that node.
            splits = np.flatnonzero((sizes > 1) & (sizes != n_leaves[nodes]))
            new_nodes = np.arange(n_nodes, n_nodes := n_nodes + len(splits))
            parents[new_nodes], n_leaves[new_nodes], nodes[splits] = (
                nodes[splits],
                sizes[splits],
                new_nodes,
            )
            depths[nodes[sizes > 1]] = depth + 1
            shares_prefix = sizes[branches] > 1
            active = active[shares_prefix]
            leaf_parents[active] = nodes[branches[shares_prefix]]
        return cls(parents[:n_nodes], depths[:n_nodes], leaf_parents)

    def ancestors(
        self, leaves: np.ndarray, descending_depths: range
    ) -> Iterator[np.ndarray]:
        """For each depth, yield each leaf's highest ancestor with at least that depth, or -1 if there is none.

        Two leaves share a prefix of that length if and only if they have the same ancestor.
        """
        nodes = self.leaf_parents[leaves]
        parent_depths = np.append(-1, self.depths[self.parents[1:]])
        for depth in descending_depths:
            while len(to_update := np.flatnonzero(parent_depths[nodes] >= depth)):
                nodes[to_update] = self.parents[nodes[to_update]]
            yield np.where(self.depths[nodes] >= depth, nodes, -1)


@dataclass(frozen=True)
class Suffixes:
    """Suffixes starting at positions ``places`` in an array of word ``symbols``, with the ``origins`` of their first words.

    Each suffix is truncated to ``lengths`` words and has ``leads`` words of left context. It covers every window within
    those words.
    """

    window: int
    symbols: np.ndarray
    places: np.ndarray
    leads: np.ndarray
    lengths: np.ndarray
    origins: np.ndarray

    def __len__(self) -> int:
        return len(self.places)

    def __getitem__(self, index: np.ndarray) -> "Suffixes":
        columns = self.places, self.leads, self.lengths, self.origins
        return Suffixes(
            self.window, self.symbols, *(column[index] for column in columns)
        )

    @property
    def n_windows(self) -> np.ndarray:
        return self.leads + self.lengths - self.window + 1

    def windows(self) -> "Suffixes":
        """Return one suffix per window, starting at the window's first word."""
        expanded = self[np.repeat(np.arange(len(self)), self.n_windows)]
        positions = concat_ranges(self.places - self.leads, self.n_windows)
        expanded.origins["start"] += positions - expanded.places
        return replace(
            expanded,
            places=positions,
            leads=np.zeros_like(positions),
            lengths=np.full_like(positions, self.window),
        )

    def repeats(self) -> "Repeats":
        """Find the words in windows that duplicate a window of an earlier suffix in this collection.

        Each suffix tree node is a right-maximal repeat. If it is shorter than a window, a second tree built on the left
        context determines for which of its leaves the repeat extends far enough to the left.
        """
        max_left_length = int(self.leads.max(initial=0))
        depths = range(self.window, self.window - max_left_length - 1, -1)
        forward_tree = SuffixTree.build(self.symbols, self.places, self.lengths)
        candidates = np.flatnonzero(
            forward_tree.depths[forward_tree.leaf_parents] + self.leads >= self.window
        )
        candidates = candidates[
            np.lexsort(
                [
                    self.origins[name][candidates]
                    for name in reversed(ORIGIN_DTYPE.names)
                ]
            )
        ]
        origins = self.origins[candidates]
        ranks = np.cumsum(np.append(False, origins[1:] != origins[:-1]))
        backward_tree = SuffixTree.build(
            self.symbols, self.places[candidates] - 1, self.leads[candidates], step=-1
        )
        left_ancestors = list(
            backward_tree.ancestors(
                np.arange(len(candidates)), range(max_left_length, -1, -1)
            )
        )[::-1]

        n_before, n_after, n_duplicates = np.zeros((3, len(self)), np.int64)
        for left_length, (left, right) in enumerate(
            zip(left_ancestors, forward_tree.ancestors(candidates, depths))
        ):
            matched = np.flatnonzero((left >= 0) & (right >= 0))
            groups, _ = pd.factorize(left[matched] << 32 | right[matched])
            # Groups are numbered in order of first appearance, and a group's first member is its earliest occurrence.
            earliest = matched[np.diff(np.maximum.accumulate(groups), prepend=-1) > 0]
            duplicates = candidates[matched[ranks[matched] > ranks[earliest[groups]]]]
            n_before[duplicates], n_after[duplicates] = left_length, np.maximum(
                n_after[duplicates], self.window - left_length
            )
            n_duplicates[duplicates] += 1
        spans = self.origins[n_duplicates > 0]
        spans["start"] -= n_before[n_duplicates > 0]
        return Repeats(
            spans,
            (n_before + n_after)[n_duplicates > 0],
            n_duplicates == self.n_windows,
        )


@dataclass(frozen=True)
class Repeats:
    """Duplicate spans of ``sizes`` words starting at ``origins``. ``spent`` flags suffixes whose windows are all duplicates."""

    origins: np.ndarray
    sizes: np.ndarray
    spent: np.ndarray

    def spans(self) -> dict[str, np.ndarray]:
        """Return ``doc_id, variant, start, end`` columns, merging each span into the previous one if it starts within it."""
        doc_ids, variants, starts = (self.origins[name] for name in ORIGIN_DTYPE.names)
        ends = starts + self.sizes
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (doc_ids[1:] != doc_ids[:-1]) | (
            variants[1:] != variants[:-1]
        )
        is_new_span[1:] |= (starts[1:] < starts[:-1]) | (starts[1:] > ends[:-1])
        ends = np.maximum.reduceat(ends, np.flatnonzero(is_new_span))
        return {
            "doc_id": doc_ids[is_new_span],
            "variant": variants[is_new_span],
            "start": starts[is_new_span],
            "end": ends,
        }


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )
