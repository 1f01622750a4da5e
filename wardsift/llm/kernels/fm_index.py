"""An FM-index that computes matching statistics by backward search.

Follows Ohlebusch, Gog and Kügel (SPIRE 2010): a match is extended to the left using the
Burrows-Wheeler transform. When extension fails, the match is shortened on the right by moving to
the parent LCP interval. Neither the text nor its suffix array is stored.
"""

from __future__ import annotations

import numpy as np

from wardsift.llm.kernels.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
)
from wardsift.llm.kernels.wavelet import WaveletTree

# Query texts are split into chunks of this many words, and the search is vectorized across chunks.
_STRETCH = 96


class FMIndex:
    """An FM-index over one or more texts, given as concatenated word IDs and per-text lengths."""

    def __init__(self, word_ids: np.ndarray, lengths: np.ndarray) -> None:
        ends = lengths_to_offsets(lengths)[1:]
        text = np.insert(word_ids.astype(np.int64) + 1, ends, 0)
        counts = np.bincount(text)
        frequency_order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        # Entry 0 is the end-of-text sentinel; the last entry covers IDs above the indexed range.
        self.symbol_of = np.full(len(counts) + 1, -1, np.int32)
        self.symbol_of[frequency_order] = np.arange(len(frequency_order))
        symbols = self.symbol_of[text].astype(np.int64)

        # Give each sentinel a unique rank so that matches cannot cross text boundaries.
        ranks = lengths_to_offsets(counts[frequency_order])[symbols]
        ranks[text == 0] += np.arange(len(ends))
        suffix_array, self.lcp = _build_suffix_array(ranks)
        self.transform = WaveletTree(symbols[suffix_array - 1])
        self.size = len(text)
        next_smaller = self.size - _previous_smaller(self.lcp[::-1])[::-1]
        self.enclosing = np.stack([_previous_smaller(self.lcp), next_smaller])

    def matching_statistics(
        self,
        word_ids: np.ndarray,
        lengths: np.ndarray,
        max_length: int,
        min_count: int = 1,
    ) -> np.ndarray:
        """Return the length of the longest match starting at each word of the query texts.

        A match needs at least ``min_count`` index occurrences. Lengths are capped at ``max_length``.
        """
        symbols = self.symbol_of[np.minimum(word_ids + 1, len(self.symbol_of) - 1)]
        offsets = lengths_to_offsets(lengths)
        chunk_counts = -(-lengths // _STRETCH)
        text_idx = lengths_to_parent_indices(chunk_counts)
        chunk_start = offsets[text_idx] + _STRETCH * concat_ranges(0, chunk_counts)
        cursor = (
            np.minimum(chunk_start + _STRETCH + max_length - 1, offsets[text_idx + 1])
            - 1
        )
        interval = np.repeat([[0], [self.size]], len(chunk_start), axis=1)
        match_length = np.zeros(len(chunk_start), np.int64)

        statistics = np.zeros(len(word_ids), np.int64)
        while len(cursor):
            symbol = symbols[cursor]
            next_interval = self.transform.sorted_positions(
                np.maximum(symbol, 0), interval
            )
            can_extend = (symbol >= 0) & (
                next_interval[1] - next_interval[0] >= min_count
            )
            is_resolved = can_extend | (match_length == 0)
            boundary = np.where(
                self.lcp[interval[0]] >= self.lcp[interval[1]], *interval
            )
            match_length = np.where(can_extend, match_length + 1, self.lcp[boundary])
            interval = np.where(
                can_extend, next_interval, self.enclosing.take(boundary, axis=1)
            )

            should_record = is_resolved & (cursor < chunk_start + _STRETCH)
            statistics[cursor[should_record]] = match_length[should_record]
            cursor = cursor - is_resolved
            if not (active := cursor >= chunk_start).all():
                chunk_start = chunk_start[active]
                cursor = cursor[active]
                match_length = match_length[active]
                interval = interval[:, active]
        return np.minimum(statistics, max_length)


def _build_suffix_array(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, plus the LCP array zero-padded at both ends.

    ``ranks`` orders the suffixes by their first symbol. The last symbol must be unique.
    """
    size, rank_levels = len(ranks), []
    while True:
        prefix_length = 1 << len(rank_levels)
        rank_levels.append(ranks.astype(np.int32))
        keys = ranks * size
        keys[:-prefix_length] += ranks[prefix_length:]
        suffix_array = np.argsort(keys)
        _, run_lengths = find_runs(keys[suffix_array])
        if len(run_lengths) == size:
            break
        ranks[suffix_array] = lengths_to_parent_indices(run_lengths)

    lcp = np.zeros(size - 1, np.int64)
    for level, ranks in reversed(list(enumerate(rank_levels))):
        lcp += (ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for positive entries, and 0 for the rest."""
    previous_idx = np.where(values > 0, np.arange(len(values)) - 1, 0).astype(np.int32)
    active = np.flatnonzero(values)
    while len(active := active[values[previous_idx[active]] >= values[active]]):
        previous_idx[active] = previous_idx[previous_idx[active]]
    return previous_idx
