"""Tests for sequence packing: lossless token round trips and packing efficiency."""

from __future__ import annotations

import os
import random
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_sentence,
)
from wardsift.llm.packing import assemble_sequences, pack, tokenize_and_split


def count_best_fit_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        idx = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(idx) if idx < len(free_space) else capacity) - length,
        )
    return len(free_space)


def make_pieces_df(spark, lengths):
    extra_columns = dict.fromkeys(
        ["piece_id", "size", "offset"], ["mine"] * len(lengths)
    )
    return spark.createDataFrame(
        pa.table({"length": pa.array(lengths, pa.int64()), **extra_columns})
    )


def count_packed_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_packing_round_trips_document_tokens(spark):
    capacity = 16
    boundary_texts = [" a" * size for size in (14, 15, 16, 31, 32)]
    texts = [*EDGE_CASE_TEXTS, *boundary_texts, generate_sentence(1, 20_000)]
    rows = [*enumerate(texts), (None, "no id"), (90, "twice"), (90, "twice")]
    packed_df = pack(
        tokenize_and_split(documents(spark, rows, ["ids", "piece"]), capacity), capacity
    )

    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    expected, expected_starts = Counter(), {}
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_idx, stop in enumerate(reversed(range(len(token_ids), 0, -capacity))):
            expected_starts[doc_id, piece_idx] = start = max(stop - capacity, 0)
            expected[doc_id, piece_idx, *token_ids[start:stop]] += 1
    assert expected == Counter(
        (
            p.doc_id,
            p.piece,
            *np.frombuffer(row.ids, "<u4", p.length, 4 * p.offset).tolist(),
        )
        for row in assemble_sequences(packed_df).collect()
        for p in row.pieces
    )
    packed_rows = packed_df.collect()
    assert {
        (row.doc_id, row.piece): row.start for row in packed_rows
    } == expected_starts
    assert count_packed_sequences(packed_rows, capacity) < len(packed_rows)


@pytest.mark.parametrize(
    "lengths",
    [
        [
            int(random.Random(seed).lognormvariate(6.4, 1)) % 2048 + 1
            for seed in range(3_000)
        ],
        [700] * 1_001,
        [1_100] * 5 + [1] * 9_000,
    ],
    ids=["skewed", "tied", "tiny"],
)
def test_sequence_count_is_close_to_best_fit_decreasing(spark, lengths):
    rows = pack(make_pieces_df(spark, lengths)).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert count_packed_sequences(rows, 2048) <= 1.005 * count_best_fit_bins(
        lengths, 2048
    )
    assert_columns_preserved(rows, ["piece_id", "size"])


def test_short_pieces_share_one_sequence_when_most_pieces_are_full(spark):
    lengths = [2_048] * 2_000 + [1_000] + [100] * 7
    rows = pack(make_pieces_df(spark, lengths)).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert count_packed_sequences(rows, 2048) == 2_001


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 2048"):
        pack(make_pieces_df(spark, [5, length]))


def test_empty_input_returns_no_rows(spark):
    assert pack(tokenize_and_split(documents(spark, []))).collect() == []
