"""Word shingle sets and the per-task logic of a Jaccard similarity join.

Shingles are 64-bit hashes. A set is stored as its size and its *shared* shingles: those that also
occur in another row, in ascending frequency order. Only these can contribute to an overlap.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from tillhouse.llm.tasks import run_starts, tally

# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    return (left ^ (left >> 29)) * HASH_MULTIPLIER + right


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the distinct hashes of the ``width``-word shingles in the ASCII-lowercased text.

    A text with fewer than ``width`` words uses all of them as one shingle.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = hashes
    for offset in range(1, min(width, len(words))):
        shingles = _combine_hashes(shingles[:-1], hashes[offset:])
    shingles.sort()
    return shingles[run_starts(shingles)]


@dataclass(frozen=True)
class JaccardThreshold:
    """Overlap and size bounds implied by a Jaccard threshold, computed with exact arithmetic."""

    threshold: Fraction

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap that a set of this size needs to match any other set."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def reach(self, size: int, overlap: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum size of a set that can match one of ``size`` given ``overlap``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * (numerator + denominator) // numerator - size

    def keys(
        self, size: int, shared: np.ndarray, size_cutoff: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's inverted index keys and the maximum matching set size for each key.

        Uses prefix filtering: the rarest common shingles of two matching sets lie in a prefix of
        both. A large set, with at least ``size_cutoff`` shingles, is indexed by each shingle that
        could be the first in common. A small set is indexed by each pair that could be the first
        two, giving more keys but much shorter posting lists. It is also indexed by single shingles
        if it is big enough to match a large set, or so small that one common shingle is enough.
        """
        min_overlap = self.least_overlap(size)
        slack = len(shared) - min_overlap
        keys, overlaps = [], []
        if size >= math.ceil(self.threshold * size_cutoff) or min_overlap < 2:
            keys.append(shared[: slack + 1])
            overlaps.append(len(shared) - np.arange(slack + 1))
        if size < size_cutoff:
            first, second = np.triu_indices(min(slack + 2, len(shared)), 1)
            keys.append(_combine_hashes(shared[first], shared[second]))
            overlaps.append(len(shared) - second + 1)
        return np.concatenate(keys).view(np.int64), self.reach(
            size, np.concatenate(overlaps)
        )


class KeyedSet(NamedTuple):
    """A shingle set with its index keys and current connected component."""

    component: int
    size: int
    shared: bytes
    keys: np.ndarray
    reaches: np.ndarray


class InvertedIndex:
    """An inverted index over one shard's sets that tracks which are already connected."""

    def __init__(self, sets: Sequence[KeyedSet], similarity: JaccardThreshold):
        self._sets, self._similarity = sets, similarity
        self._sizes = np.array([keyed_set.size for keyed_set in sets])
        keys = np.concatenate([keyed_set.keys for keyed_set in sets])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._reaches = np.concatenate([keyed_set.reaches for keyed_set in sets])[order]
        self._owners = np.repeat(
            np.arange(len(sets)), [len(keyed_set.keys) for keyed_set in sets]
        )[order]
        self._member_of = {
            keyed_set.component: index for index, keyed_set in enumerate(sets)
        }
        self._labels = np.array([keyed_set.component for keyed_set in sets])

    def _candidates(self, probe: KeyedSet) -> np.ndarray:
        """Return indices of sets that share a key with the probe and satisfy both size bounds."""
        starts = self._keys.searchsorted(probe.keys, "left")
        lengths = self._keys.searchsorted(probe.keys, "right") - starts
        postings = np.repeat(starts + lengths - lengths.cumsum(), lengths) + np.arange(
            lengths.sum()
        )
        set_indices = self._owners[postings]
        within_bound = self._sizes[set_indices] <= np.repeat(probe.reaches, lengths)
        candidates, hits = tally(
            set_indices[within_bound & (self._reaches[postings] >= probe.size)]
        )
        return candidates[np.argsort(-hits, kind="stable")]

    def new_links(self, probe: KeyedSet) -> Iterator[int]:
        """Yield the components that match the probe, skipping those already connected to it."""
        labels = self._labels
        member_index = self._member_of.get(probe.component)
        probe_label = probe.component if member_index is None else labels[member_index]
        shingles = np.frombuffer(probe.shared, np.uint64)
        candidates = self._candidates(probe)
        for index in candidates[labels[candidates] != probe_label].tolist():
            if labels[index] == probe_label:
                continue
            candidate = self._sets[index]
            intersection = np.intersect1d(
                shingles, np.frombuffer(candidate.shared, np.uint64), True
            )
            if candidate.size <= self._similarity.reach(probe.size, len(intersection)):
                labels[labels == labels[index]] = probe_label
                self._member_of[probe.component] = index
                yield candidate.component
