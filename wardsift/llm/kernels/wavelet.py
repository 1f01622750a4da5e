"""An entropy-compressed wavelet tree with vectorised rank queries."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from wardsift.llm.kernels.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_runs,
)


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.ones_before = lengths_to_offsets(np.bitwise_count(self.words)).astype(
            np.int32
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self.ones_before[word_idx] + np.bitwise_count(
            self.words[word_idx] & low_mask
        )


class _Level(NamedTuple):
    """All nodes at one depth, stored contiguously. Edge ``2 * node + bit`` leads to a child."""

    first_symbol: int
    first_position: int
    code_bit: int
    bits: BitVector
    edge_shifts: np.ndarray
    edge_children: np.ndarray


class WaveletTree:
    """A wavelet tree over the symbols 0, 1, 2, ..., which must be numbered by descending frequency.

    The tree is shaped by the symbols' Shannon code, so it stores less than one bit per item above
    the sequence's entropy. The code preserves order and gives the first symbols the shortest
    paths, so at any depth the symbols that have reached a leaf form a prefix of the alphabet.
    """

    def __init__(self, sequence: np.ndarray) -> None:
        counts = np.bincount(sequence)
        symbol_offsets = lengths_to_offsets(counts)
        code_lengths = np.maximum(np.frexp((len(sequence) - 1) // counts)[1], 1)
        height = int(code_lengths[-1])
        self.codes = (symbol_offsets[:-1] << height) // len(sequence)
        self.levels: list[_Level] = []

        sequence = sequence.copy()
        symbol_nodes = np.zeros(len(counts), np.int64)
        for depth, code_bit in enumerate(reversed(range(height))):
            first_symbol = int(np.searchsorted(code_lengths, depth, "right"))
            start = int(symbol_offsets[first_symbol])
            symbol_edges = 2 * (symbol_nodes - symbol_nodes[first_symbol]) + (
                self.codes >> code_bit & 1
            )
            edges = symbol_edges[sequence[start:]]
            bits = BitVector(edges & 1)

            node_run_starts, _ = find_runs(symbol_nodes[first_symbol:])
            edge_run_starts, edge_run_lengths = find_runs(symbol_edges[first_symbol:])
            used_edges = symbol_edges[first_symbol + edge_run_starts]
            node_starts = (
                symbol_offsets[first_symbol + node_run_starts][used_edges >> 1] - start
            )
            shifts, children = np.zeros((2, 2 * len(node_run_starts)), np.int32)
            shifts[used_edges] = symbol_offsets[
                first_symbol + edge_run_starts
            ] - _bit_rank(bits, used_edges & 1, node_starts)
            children[used_edges] = np.arange(len(used_edges)) - np.count_nonzero(
                code_lengths == depth + 1
            )
            self.levels.append(
                _Level(first_symbol, start, code_bit, bits, shifts, children)
            )

            new_positions = (
                _bit_rank(bits, edges & 1, np.arange(len(edges))) + shifts[edges]
            )
            sequence[new_positions] = sequence[start:].copy()
            symbol_nodes[first_symbol:] = lengths_to_parent_indices(edge_run_lengths)

    def sorted_positions(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the count of items below ``symbols[i]``, plus its rank at ``positions[:, i]``."""
        order = np.argsort(symbols)
        symbols = symbols[order]
        positions = positions.take(order, axis=1)
        codes = self.codes[symbols]
        nodes = np.zeros(len(symbols), np.int64)
        for level in self.levels:
            first_active = np.searchsorted(symbols, level.first_symbol)
            bit = codes[first_active:] >> level.code_bit & 1
            edges = 2 * nodes[first_active:] + bit
            ranks = _bit_rank(
                level.bits, bit, positions[:, first_active:] - level.first_position
            )
            positions[:, first_active:] = ranks + level.edge_shifts[edges]
            nodes[first_active:] = level.edge_children[edges]
        result = np.empty_like(positions)
        result[:, order] = positions
        return result


def _bit_rank(bits: BitVector, bit: np.ndarray, positions: np.ndarray) -> np.ndarray:
    ones = bits.rank(positions)
    return np.where(bit, ones, positions - ones)
