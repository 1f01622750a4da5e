"""Text statistics that measure document structure and repetition."""

from __future__ import annotations

import string

import numpy as np

from wardsift.llm.kernels.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_runs,
    salt_hashes,
    segment_sums,
)
from wardsift.llm.kernels.words import Words, match_bytes, hash_bytes, hash_windows

# Characters that are common in markup and rare in prose.
SYMBOLS = "#*$%&|<>"

_CHARACTER_CLASSES = {
    "symbol_share": SYMBOLS,
    "capital_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "punctuation_share": string.punctuation,
    "full_stop_share": ".",
    "comma_share": ",",
    "outcry_share": "!?",
}

FEATURES = (
    "words",
    "word_length",
    "words_per_line",
    "bytes_per_character",
    *_CHARACTER_CLASSES,
    "distinct_word_share",
    "word_collision_rate",
    "repeated_pair_share",
    "repeated_five_share",
    "repeated_line_share",
)


def count_word_characters(words: Words) -> np.ndarray:
    """Count the Unicode code points in each text's words."""
    return segment_sums(
        words.in_word & (words.content & 0xC0 != 0x80), words.text_offsets
    )


def count_matching_characters(words: Words, ascii_characters: str) -> np.ndarray:
    """Count occurrences of the given ASCII characters in each text."""
    match_positions = np.flatnonzero(
        match_bytes(words.content, ascii_characters.encode())
    )
    return np.diff(np.searchsorted(match_positions, words.text_offsets))


def count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    stops = np.flatnonzero(words.content == ord("\n"))
    starts = np.concatenate([[0], stops[:-1] + 1])
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, stops
    )
    starts, stops = starts[has_word], stops[has_word]
    line_counts = np.diff(np.searchsorted(starts, words.text_offsets))
    text_idx = lengths_to_parent_indices(line_counts)
    keys = salt_hashes(hash_bytes(words.content, starts, stops - starts), text_idx)
    _, unique_idx = np.unique(keys, return_index=True)
    return line_counts, line_counts - np.bincount(
        text_idx[unique_idx], minlength=len(line_counts)
    )


def count_repeated_words(words: Words, hashes: np.ndarray, size: int) -> np.ndarray:
    """Count each text's words covered by an n-gram of length ``size`` that repeats in that text."""
    starts, ngram_counts = words.window_starts(size)
    keys = salt_hashes(
        hash_windows(hashes, size)[starts], lengths_to_parent_indices(ngram_counts)
    )
    repeat_starts = starts[_count_occurrences(keys) > 1]
    is_covered = np.zeros(len(hashes), bool)
    for offset in range(size):
        is_covered[repeat_starts + offset] = True
    return segment_sums(is_covered, words.offsets)


def build_feature_matrix(words: Words) -> np.ndarray:
    """Build a matrix with one row of ``FEATURES`` per text. Texts without words get all zeros."""
    hashes = words.hashes()
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(count_word_characters(words), 1)
    n_lines, n_dup_lines = count_lines(words)
    frequencies = _count_occurrences(
        salt_hashes(hashes, lengths_to_parent_indices(words.counts))
    )
    columns = [
        words.counts,
        count_word_characters(words) / n_words,
        words.counts / np.maximum(n_lines, 1),
        segment_sums(words.stops - words.starts, words.offsets) / n_chars,
        *(
            count_matching_characters(words, char_class) / n_chars
            for char_class in _CHARACTER_CLASSES.values()
        ),
        segment_sums(1 / frequencies, words.offsets) / n_words,
        segment_sums(frequencies - 1, words.offsets) / n_words**2,
        count_repeated_words(words, hashes, 2) / n_words,
        count_repeated_words(words, hashes, 5) / n_words,
        n_dup_lines / np.maximum(n_lines, 1),
    ]
    return np.column_stack(columns).astype(np.float32)


def compute_entropies(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute the Shannon entropy of each list in bits. Values must be below 2**32."""
    keys = np.sort(lengths_to_parent_indices(lengths) << 32 | values)
    run_starts, counts = find_runs(keys)
    weighted_log_sums = segment_sums(
        counts * np.log2(counts),
        np.searchsorted(run_starts, lengths_to_offsets(lengths)),
    )
    totals = np.maximum(lengths, 1)
    return np.maximum(np.log2(totals) - weighted_log_sums / totals, 0)


def _count_occurrences(keys: np.ndarray) -> np.ndarray:
    """Return the frequency of each key, aligned with the input array."""
    order = np.argsort(keys)
    _, counts = find_runs(keys[order])
    frequencies = np.empty(len(keys), np.int64)
    frequencies[order] = np.repeat(counts, counts)
    return frequencies
