"""Pack tokenised documents into training sequences with bulk-synchronous best-fit bin packing.

Each superstep places many pieces in parallel:

1. Open new sequences, using a lower bound on how many the longest pending pieces need.
2. Range-partition and sort the pending pieces and the gaps (the free space in each sequence)
   together, by descending size.
3. Sweep the sorted rows to match each piece to the smallest free gap that fits it. When pieces
   compete for a gap, the higher-ranked one gets it and the other takes the next larger gap.
4. Subtract the lengths of the placed pieces from their gaps.

The sweep is equivalent to bracket matching, with gaps as opening brackets and pieces as closing
ones. It needs only a running sum for the nesting depth and a lag within each depth, so no task
has to process more than a subset of the gaps or pieces.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardsift.llm.documents import (
    enrich_from_lookup,
    sanitized_text,
    uniform_hash,
    unique_column_name,
)
from wardsift.llm.kernels.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from wardsift.llm.kernels.tokens import TOKENISE_BYTES, TextEncoder
from wardsift.llm.kernels.words import to_binary_array, iter_text_chunks
from wardsift.llm.vocabularies import broadcast_vocabulary
from wardsift.operators.ordering import preceding_rows_window
from wardsift.sources.scratch import materialize

SEQUENCE_TOKENS = 2048

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_GAP, _WAITING, _PLACED = range(3)


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer: str = "byte_bpe_50k.json",
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split it into pieces that fit a sequence.

    Only documents longer than ``capacity`` are split, and only the first piece can be partial. Each
    output row has ``doc_id``, the ``piece`` index, its ``start`` offset in the document, its
    ``length``, and its token ``ids`` encoded as little-endian uint32.

    Null or empty text yields only the end id, text is never truncated, and empty input produces no
    pieces. Each row is treated as a document, even with a null or duplicate id. Extra columns are
    ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    definition = broadcast_vocabulary(docs.sparkSession, tokenizer)
    tokenize = partial(
        _tokenize_batches, definition=definition, capacity=capacity, end_id=end_id
    )
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text())
    return texts.mapInArrow(tokenize, _PIECE_SCHEMA)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in it using best-fit bin packing.

    Raises ``ValueError`` if a ``length`` is not between 1 and ``capacity``. Sequences are filled
    contiguously, longest piece first. Ties, including duplicate rows, are broken by a hash of the
    input position. Empty input produces empty output. Other columns are preserved, unless an output
    column of the same name overwrites them.
    """
    piece_id_col = unique_column_name(pieces, "piece_id")
    indexed_pieces = materialize(
        pieces.withColumn(piece_id_col, F.monotonically_increasing_id())
    )
    state = indexed_pieces.select(
        F.lit(_WAITING).alias("kind"),
        F.col(piece_id_col).alias("piece_id"),
        F.lit(None).cast("long").alias("sequence_id"),
        F.col("length").cast("long").alias("size"),
    )
    placed_dfs, num_sequences = [state.limit(0)], 0
    while (histogram := _SizeHistogram.of(state, capacity)).waiting.any():
        num_new = histogram.sequences_to_open()
        new_sequences = pieces.sparkSession.range(
            num_sequences, num_sequences + num_new
        )
        gaps = new_sequences.select(
            F.lit(_GAP), F.lit(None).cast("long"), "id", F.lit(capacity)
        )
        histogram.gaps[capacity] += num_new
        num_sequences += num_new
        step_result = materialize(_run_superstep(state.union(gaps), histogram))
        placed_dfs.append(step_result.filter(F.col("kind") == _PLACED))
        state = step_result.filter(F.col("kind") != _PLACED)

    offset_window = preceding_rows_window(["sequence_id"], [F.desc("size"), "piece_id"])
    placements = reduce(DataFrame.unionByName, placed_dfs).select(
        "piece_id",
        "sequence_id",
        F.zeroifnull(F.sum("size").over(offset_window)).alias("offset"),
    )
    return enrich_from_lookup(
        indexed_pieces,
        F.col(piece_id_col),
        placements,
        lambda placement: {
            "sequence_id": placement.sequence_id,
            "offset": placement.offset,
        },
    ).drop(piece_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate to one row per sequence, with concatenated ``ids`` and ``pieces`` metadata."""
    fields = F.struct("offset", "length", "doc_id", "piece", "ids")
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(fields)).alias("own")
    )
    return grouped.select(
        "sequence_id",
        F.aggregate("own.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("own", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


@dataclass(frozen=True)
class _SizeHistogram:
    """Counts of gaps and pending pieces, indexed by size up to the sequence capacity."""

    gaps: np.ndarray
    waiting: np.ndarray

    @classmethod
    def of(cls, state: DataFrame, capacity: int) -> _SizeHistogram:
        counts = np.zeros((2, capacity + 1), np.int64)
        valid_size = F.when(F.col("size").between(1, capacity), F.col("size"))
        for kind, size, count in state.groupBy("kind", valid_size).count().collect():
            if size is None:
                raise ValueError(f"every length must lie between 1 and {capacity}")
            counts[kind, size] = count
        return cls(counts[_GAP], counts[_WAITING])

    @property
    def shortest(self) -> int:
        return int(np.flatnonzero(self.waiting)[0])

    @property
    def longest(self) -> int:
        return int(np.flatnonzero(self.waiting)[-1])

    def sequences_to_open(self) -> int:
        """Return a lower bound on the new sequences needed for pieces over half the longest size.

        Shorter pieces are excluded so that they remain available to fill the new gaps.
        """
        capacity = len(self.gaps) - 1
        sizes = np.arange(len(self.gaps))
        lower_bound = 0
        for size in np.flatnonzero(self.waiting):
            if 2 * size > self.longest:
                num_pieces = self.waiting[size:].sum()
                token_bound = (
                    (self.waiting - self.gaps)[size:] @ sizes[size:] / capacity
                )
                count_bound = (num_pieces - self.gaps @ (sizes // size)) / (
                    capacity // size
                )
                lower_bound = max(lower_bound, token_bound, count_bound)
        return math.ceil(lower_bound)

    def offers_by_gap_size(self) -> np.ndarray:
        """Return the number of pieces a gap of each size may accept in this superstep.

        A gap that fits several of the longest pieces gets one offer (candidate slot) for each,
        capped so that the total does not greatly exceed what the pending pieces need.
        """
        sizes = np.arange(len(self.gaps))
        fit_counts, limit = sizes // self.longest, 1
        while (
            limit < fit_counts[-1]
            and self.gaps @ np.minimum(fit_counts, limit) < self.waiting.sum()
        ):
            limit *= 2
        return np.clip(fit_counts, 1, limit) * (sizes >= self.shortest)

    def run_lengths(self) -> np.ndarray:
        """Return the interleaved offer and piece counts for each size, in sweep order."""
        offers_per_gap = self.offers_by_gap_size()
        gap_sizes = lengths_to_parent_indices(offers_per_gap)
        offers = np.bincount(
            gap_sizes - self.longest * concat_ranges(0, offers_per_gap),
            self.gaps[gap_sizes],
            len(offers_per_gap),
        )
        return np.column_stack([offers, self.waiting])[::-1].ravel()


def _array_literal(values: np.ndarray) -> Column:
    """Build an array literal from a single string to avoid one JVM call per element."""
    return F.split(F.lit(",".join(map(str, values.astype(np.int64)))), ",").cast(
        "array<long>"
    )


def _match_pieces_to_gaps(
    candidates: DataFrame, histogram: _SizeHistogram
) -> DataFrame:
    """Return each pending piece with its matched offer's ``sequence_id``, or null if unmatched."""
    num_partitions = int(
        candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    is_offer = F.col("kind") == _GAP
    run_idx = 2 * (len(histogram.gaps) - 1 - F.col("size")) + F.col("kind")
    tiebreaker = uniform_hash("piece_id", "sequence_id")
    sort_keys = [run_idx, tiebreaker, "piece_id", "sequence_id"]

    # The histogram gives balanced range partitions without sampling, so retries are deterministic.
    run_offsets = lengths_to_offsets(histogram.run_lengths().astype(np.int64))
    position = _array_literal(run_offsets)[run_idx] + F.floor(
        tiebreaker * _array_literal(np.diff(run_offsets))[run_idx]
    )
    bucketed = candidates.withColumn(
        "slice", F.floor(position * num_partitions / int(run_offsets[-1])).cast("int")
    )

    depth_delta = F.when(is_offer, 1).otherwise(-1)
    partition_totals = np.zeros(num_partitions, np.int64)
    for partition_id, total in (
        bucketed.groupBy("slice").agg(F.sum(depth_delta)).collect()
    ):
        partition_totals[partition_id] = total
    local_depth = F.zeroifnull(
        F.sum(depth_delta).over(preceding_rows_window(["slice"], sort_keys))
    )
    depth = (
        _array_literal(lengths_to_offsets(partition_totals))[F.col("slice")]
        + local_depth
        + is_offer.cast("int")
    )

    # Within a depth, offers and pieces alternate, with at most one of each per size.
    matched_sequence_id = F.lag("sequence_id").over(
        Window.partitionBy("depth").orderBy(*sort_keys)
    )
    with_depth = bucketed.repartitionById(num_partitions, "slice").withColumn(
        "depth", depth
    )
    return with_depth.withColumn("sequence_id", matched_sequence_id).filter(~is_offer)


def _run_superstep(state: DataFrame, histogram: _SizeHistogram) -> DataFrame:
    """Run one matching sweep and return the updated state, including the newly placed pieces."""
    size = F.col("size")
    is_gap = F.col("kind") == _GAP
    gaps = state.filter(is_gap)
    num_offers = _array_literal(histogram.offers_by_gap_size())[size]
    offer_sizes = F.sequence(
        size, size - (num_offers - 1) * histogram.longest, F.lit(-histogram.longest)
    )
    offers = gaps.filter(size >= histogram.shortest).withColumn(
        "size", F.explode(offer_sizes)
    )
    pieces = _match_pieces_to_gaps(offers.unionByName(state.filter(~is_gap)), histogram)

    def build_state_row(kind: int, piece_id: Column | None, size: Column) -> Column:
        values = [F.lit(kind), F.lit(piece_id).cast("long"), F.col("sequence_id"), size]
        return F.struct(
            *(value.alias(name) for value, name in zip(values, state.columns))
        )

    piece_id = F.col("piece_id")
    updates = F.when(
        F.isnull("sequence_id"), F.array(build_state_row(_WAITING, piece_id, size))
    ).otherwise(
        F.array(
            build_state_row(_PLACED, piece_id, size), build_state_row(_GAP, None, -size)
        )
    )
    return (
        gaps.unionByName(pieces.select(F.inline(updates)))
        .groupBy("kind", "piece_id", "sequence_id")
        .agg(F.sum("size").alias("size"))
        .filter(size >= histogram.shortest)
    )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
    definition: Broadcast[bytes],
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    encoder = TextEncoder(definition.value)
    for batch in iter_text_chunks(batches, TOKENISE_BYTES):
        for rows, token_ids, token_counts in encoder.encode(batch["text"]):
            terminated_ids = np.insert(
                token_ids, np.cumsum(token_counts), end_id
            ).astype("<u4", copy=False)
            yield _build_piece_batch(
                batch["doc_id"][rows], terminated_ids, token_counts + 1, capacity
            )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // capacity)
    doc_idx = lengths_to_parent_indices(piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    stop = token_counts[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    length = np.minimum(stop, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": stop - length,
            "length": length,
            "ids": to_binary_array(
                token_ids.view(np.uint8), 4 * lengths_to_offsets(length)
            ).cast(pa.binary()),
        }
    )
