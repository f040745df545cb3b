"""Jaccard similarity join between two bounded collections of sets, using a single trie traversal.

One side is indexed in a path-compressed trie, using the global element order. The probe side traverses the trie as a
batch. A probe's overlap with a prefix is computed once for the entire subtree, and the probe is pruned as soon as the
remaining elements on either side are too few to reach the similarity threshold.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from os.path import commonprefix

import numpy as np

from tickerloom.llm.words import counts_to_offsets


@dataclass(frozen=True)
class WeightedSet:
    """A set of ascending ``keys`` with element counts in ``weights``. ``size`` also includes unshared elements."""

    keys: list[int]
    weights: list[int]
    size: int


def find_similar_sets(
    indexed_sets: Sequence[WeightedSet], probes: Sequence[WeightedSet], min_percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (set index, probe indices) for each indexed set with matches at Jaccard similarity >= ``min_percent``."""
    order = sorted(range(len(indexed_sets)), key=lambda index: indexed_sets[index].keys)
    paths = [indexed_sets[index] for index in order]
    sizes = [path.size for path in paths]
    total_weights = [sum(path.weights) for path in paths]
    probe_batch = _ProbeBatch(probes)

    def meets_threshold(
        overlap: np.ndarray, active: np.ndarray, size: int
    ) -> np.ndarray:
        return 100 * overlap >= min_percent * (
            probe_batch.sizes[active] + size - overlap
        )

    def iter_child_ranges(low: int, high: int, depth: int) -> Iterator[tuple[int, int]]:
        for _, indices in groupby(
            range(low, high), lambda index: paths[index].keys[depth]
        ):
            indices = list(indices)
            yield indices[0], indices[-1] + 1

    # Sorted paths with a common prefix are contiguous, so a node is represented by an index range and its parent's depth.
    stack = [
        (0, len(paths), 0, 0, np.arange(len(probes)), np.zeros(len(probes), np.int64))
    ]
    while stack:
        low, high, depth, prefix_weight, active, overlap = stack.pop()
        edge = commonprefix([paths[low].keys[depth:], paths[high - 1].keys[depth:]])
        weights = paths[low].weights[depth : depth + len(edge)]
        depth, prefix_weight = depth + len(edge), prefix_weight + sum(weights)
        if edge:
            overlap = overlap + probe_batch.overlap(active, edge, weights)
            remaining = np.minimum(
                probe_batch.weight_after(active, edge[-1]),
                max(total_weights[low:high]) - prefix_weight,
            )
            is_candidate = meets_threshold(
                overlap + remaining, active, min(sizes[low:high])
            )
            active, overlap = active[is_candidate], overlap[is_candidate]
        while low < high and len(paths[low].keys) == depth:
            if len(matches := active[meets_threshold(overlap, active, sizes[low])]):
                yield order[low], matches
            low += 1
        if len(active):
            stack += [
                (*child, depth, prefix_weight, active, overlap)
                for child in iter_child_ranges(low, high, depth)
            ]


class _ProbeBatch:
    """Probe sets stored as NumPy arrays for vectorized operations."""

    def __init__(self, probes: Sequence[WeightedSet]):
        lengths = [len(probe.keys) for probe in probes]
        probe_indices = np.repeat(np.arange(len(probes)), lengths)
        self.sizes = np.array([probe.size for probe in probes])
        self.keys, ranks = np.unique(
            np.concatenate([probe.keys for probe in probes]), return_inverse=True
        )
        self.holds = np.zeros((len(self.keys), len(probes)), bool)
        self.holds[ranks, probe_indices] = True
        self.entries = probe_indices * len(self.keys) + ranks
        self.weight_before = counts_to_offsets(
            np.concatenate([probe.weights for probe in probes])
        )
        self.ends = np.cumsum(lengths)

    def overlap(
        self, active: np.ndarray, keys: list[int], weights: list[int]
    ) -> np.ndarray:
        ranks = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return (weights * (self.keys[ranks] == keys)) @ self.holds[ranks].take(
            active, axis=1
        )

    def weight_after(self, active: np.ndarray, key: int) -> np.ndarray:
        suffix_starts = np.searchsorted(
            self.entries,
            active * len(self.keys) + np.searchsorted(self.keys, key, "right"),
        )
        return self.weight_before[self.ends[active]] - self.weight_before[suffix_starts]
