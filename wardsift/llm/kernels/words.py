"""Vectorised word splitting and hashing, without allocating a string per word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardsift.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    salt_hashes,
    mix64,
    segment_sums,
)

# Intermediate arrays use tens of bytes per byte of text; at this size they fit in the CPU cache.
CHUNK_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes``, not counting each slice's first text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    for start, length in zip(*find_runs(np.cumsum(sizes) // max_bytes)):
        yield slice(start, start + length)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks by applying ``iter_text_slices`` to its ``text`` column."""
    for batch in batches:
        for rows in iter_text_slices(batch["text"], max_bytes):
            yield batch[rows]


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and offsets, treating nulls as empty strings."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy binary array over ``content``, split at the given offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def match_bytes(content: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a mask of the bytes in ``content`` that belong to ``byte_set``."""
    lookup_table = bytes(byte in byte_set for byte in range(256))
    return np.frombuffer(content.tobytes().translate(lookup_table), bool)


class Words:
    """The words of a text column, indexed consecutively across all texts.

    ``content`` holds the newline-terminated texts, delimited by ``text_offsets``. Word ``i`` is
    ``content[starts[i]:stops[i]]``, and ``offsets`` gives each text's range of word indices.
    """

    def __init__(self, texts: pa.Array) -> None:
        content, offsets = to_utf8_buffers(texts)
        self.content = np.insert(content, offsets[1:], ord("\n"))
        self.text_offsets = offsets + np.arange(len(offsets))
        self.in_word = (self.content != 0x20) & (
            (self.content < 0x09) | (self.content > 0x0D)
        )
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts, self.stops = boundaries.reshape(-1, 2).T.copy()
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def strings(self) -> pa.LargeBinaryArray:
        """Return the words as UTF-8 bytes."""
        return to_binary_array(
            self.content[self.in_word], lengths_to_offsets(self.stops - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_bytes(self.content, self.starts, self.stops - self.starts)

    def window_starts(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each ``size``-word window within a text, and the count per text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts


def hash_bytes(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte range of ``content``, reading eight bytes at a time."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(content) + 1, "<u8", padded, strides=(1,))
    hashes = salt_hashes(
        u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths
    )

    long_idx = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_idx] - 1) // 8
    parent_idx = np.repeat(long_idx, tail_counts)
    byte_offsets = 8 * concat_ranges(1, tail_counts)
    tail_blocks = (
        u64_view[starts[parent_idx] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[parent_idx] - byte_offsets, 8)]
    )
    tail_hashes = salt_hashes(mix64(tail_blocks), byte_offsets).view(np.int64)
    hashes[long_idx] = mix64(
        hashes[long_idx]
        + segment_sums(tail_hashes, lengths_to_offsets(tail_counts)).view(np.uint64)
    )
    return hashes


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the sliding window of ``size`` hashes starting at each position, truncated at the end."""
    combined = hashes.copy()
    for offset in range(1, size):
        combined[:-offset] *= GOLDEN_GAMMA
        combined[:-offset] += hashes[offset:]
    return mix64(combined)
