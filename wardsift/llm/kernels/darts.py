"""Weighted shingle sets and their DartMinHash signatures (Christiani, 2020).

Each element defines a Poisson process of points ("darts") in the (weight, rank) plane, seeded only
by the element's hash. A set accepts the darts that lie below its elements' weights. Each dart is
hashed to one signature bucket, which keeps the dart with the lowest rank. The probability that two
sets match in a bucket equals their weighted Jaccard similarity, and a signature of length k needs
about k log k darts in total rather than k per element.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardsift.llm.kernels.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
    salt_hashes,
    mix64,
    segment_sums,
)
from wardsift.llm.kernels.words import Words, hash_windows

_NO_DART = np.iinfo(np.uint64).max
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


class WeightedSets(NamedTuple):
    """A batch of ``count`` sets, stored as each element's set index, hash and positive weight."""

    count: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.bincount(self.owners, self.weights, self.count)


def build_shingle_sets(texts: pa.Array, size: int) -> WeightedSets:
    """Build each text's set of ``size``-word shingles, weighted by their frequency in the text.

    A text with fewer than ``size`` words, even an empty one, yields one shingle of all its words.
    """
    words = Words(texts)
    hashes = words.hashes()
    starts, shingle_counts = words.window_starts(size)

    short_idx = np.flatnonzero(shingle_counts == 0)
    lengths = words.counts[short_idx]
    positional_hashes = salt_hashes(
        hashes[concat_ranges(words.offsets[short_idx], lengths)],
        concat_ranges(0, lengths),
    )
    short_text_hashes = segment_sums(
        positional_hashes.view(np.int64), lengths_to_offsets(lengths)
    ).view(np.uint64)

    set_idx = np.concatenate([lengths_to_parent_indices(shingle_counts), short_idx])
    shingles = np.concatenate([hash_windows(hashes, size)[starts], short_text_hashes])
    keys = salt_hashes(shingles, set_idx)
    order = np.argsort(keys)
    run_starts, counts = find_runs(keys[order])
    weights = np.zeros(len(keys), np.int64)
    weights[order[run_starts]] = counts
    unique_idx = np.flatnonzero(weights)
    return WeightedSets(
        len(texts), set_idx[unique_idx], shingles[unique_idx], weights[unique_idx]
    )


def weighted_jaccard(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Compute the weighted Jaccard similarity between the left and right sets at each index."""
    keys = (salt_hashes(sets.elements, sets.owners) for sets in (left, right))
    _, left_idx, right_idx = np.intersect1d(
        *keys, assume_unique=True, return_indices=True
    )
    min_weights = np.minimum(left.weights[left_idx], right.weights[right_idx])
    intersection = np.bincount(left.owners[left_idx], min_weights, left.count)
    return intersection / (left.totals() + right.totals() - intersection)


def compute_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Return, per set, the 32-bit fingerprint of the lowest-rank dart in each of ``size`` buckets."""
    # Partition the weight axis into regions [0, 1), [1, 2), [2, 4), ..., each with its own darts.
    region_counts = np.frexp(np.ceil(sets.weights) - 1)[1] + 1
    element_idx = lengths_to_parent_indices(region_counts)
    level = concat_ranges(0, region_counts)
    lower_bounds = (1 << level) >> 1
    widths = np.maximum(lower_bounds, 1).astype(np.float32)
    coverage = ((sets.weights[element_idx] - lower_bounds) / widths).astype(np.float32)
    seeds = salt_hashes(sets.elements[element_idx], level)
    set_idx = sets.owners[element_idx]
    last_ranks = np.zeros(len(seeds), np.float32)

    # Pack each dart's rank and fingerprint into a uint64; positive floats sort by bit pattern.
    min_darts = np.full((sets.count, size), _NO_DART)
    n_generated = 0
    while len(seeds):
        dart_idx = np.arange(n_generated, n_generated + n_generated // 2 + 1)
        hashes = salt_hashes(seeds, dart_idx[:, None])
        ranks = np.log(_hash_to_uniform(hashes)) / -widths
        for increments in ranks:
            last_ranks = np.add(increments, last_ranks, out=increments)
        fingerprints = hashes & _LOW_32_MASK
        darts = ranks.view(np.uint32).astype(np.uint64) << 32 | fingerprints
        partial_idx = np.flatnonzero(coverage < 1)
        is_accepted = (
            _hash_to_uniform(mix64(hashes[:, partial_idx])) <= coverage[partial_idx]
        )
        darts[:, partial_idx] = np.where(is_accepted, darts[:, partial_idx], _NO_DART)
        buckets = (fingerprints * np.uint64(size) >> 32).view(np.int64)
        np.minimum.at(
            min_darts.reshape(-1), (set_idx * size + buckets).ravel(), darts.ravel()
        )

        # Drop a region once its latest rank exceeds every rank in its set's signature.
        n_generated += len(dart_idx)
        max_rank_bits = (min_darts.max(axis=1) >> 32).astype(np.uint32)
        active = np.flatnonzero(last_ranks.view(np.uint32) <= max_rank_bits[set_idx])
        seeds = seeds[active]
        set_idx = set_idx[active]
        last_ranks = last_ranks[active]
        widths = widths[active]
        coverage = coverage[active]
    return min_darts & _LOW_32_MASK


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    """Map the high 31 bits of each hash to a uniform float in (0, 1]."""
    return ((hashes >> 33).astype(np.int32).astype(np.float32) + 1) * np.float32(
        2.0**-31
    )
