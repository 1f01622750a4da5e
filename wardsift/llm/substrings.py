"""Exact substring deduplication of long word sequences, using one FM-index per shard.

Querying every shard with every document would be quadratic, so text is sharded by content:

1. The *anchor* (minimizer) of a word window is the smallest hash of its shorter n-grams. Identical
   windows share an anchor, so a window whose anchor occurs only once cannot be a duplicate.
2. The remaining windows are merged into passages and routed to their anchor's *group*. A group is
   keyed by one text block containing the anchor, so a duplicate document yields few passages.
3. Each task packs whole groups into size-bounded shards, builds an FM-index for each, queries it
   with the passages and reports where the matching statistics reach the window length.
4. Very frequent anchors are salted across several groups. Their shards also emit a digest of each
   distinct window, to detect windows whose only duplicate is in another shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardsift.llm.documents import (
    DOCUMENT_KEY_TYPE,
    WORD,
    enrich_from_lookup,
    document_key,
    once,
    split_words,
)
from wardsift.llm.kernels.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
)
from wardsift.llm.kernels.fm_index import FMIndex
from wardsift.llm.kernels.words import Words, hash_windows, iter_text_chunks
from wardsift.llm.spans import covered_length, merge_spans, outside
from wardsift.operators.joins import adaptive_join

# Shorter n-grams produce fewer anchors but more coincidental matches.
_ANCHOR_WORDS = 10
# A group holds one block's anchors, with at most about _GROUP_OCCURRENCES occurrences of each.
_BLOCK_WORDS = 512
_GROUP_OCCURRENCES = 256

_SPAN_SCHEMA = f"doc {DOCUMENT_KEY_TYPE}, start int, stop int"


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = 35,
    shard_words: int = 250_000,
    group_occurrences: int = _GROUP_OCCURRENCES,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Repeats within a document count, and *all* occurrences are removed, including the first. Every
    row is returned with its updated ``text``, ``n_removed`` and ``removed_spans`` (word indices).
    Each word is removed along with its trailing whitespace.

    Null, empty and short texts are unchanged, and empty input produces empty output. Text is never
    truncated. Rows with null ids are processed normally, and a duplicate row counts as another
    occurrence of its text. Extra columns are preserved, unless an output column of the same name
    overwrites them.
    """

    def build_output_columns(entry: Column) -> dict[str, Column]:
        words_with_whitespace = F.regexp_extract_all(
            "text", F.lit(rf"(?:^\s+)?{WORD}\s*"), 0
        )
        remaining_text = F.array_join(outside(words_with_whitespace, entry.spans), "")
        return {
            "text": F.when(entry.spans.isNull(), F.col("text")).otherwise(
                remaining_text
            ),
            "n_removed": covered_length(entry.spans),
            "removed_spans": F.coalesce(entry.spans, F.array()),
        }

    if min(window, shard_words, group_occurrences) < 1:
        raise ValueError("window, shard_words and group_occurrences must be positive")
    passages = _group_candidate_passages(docs, window, group_occurrences)
    repeats = merge_spans(_find_repeats(passages, window, shard_words))
    return enrich_from_lookup(docs, document_key(), repeats, build_output_columns)


def _group_candidate_passages(
    docs: DataFrame, window: int, group_occurrences: int
) -> DataFrame:
    """Extract the passages that may contain repeats and assign each to a search group."""
    texts = docs.select(document_key().alias("doc"), "text")
    anchors = texts.mapInArrow(
        partial(_find_anchors, window=window), f"{_SPAN_SCHEMA}, anchor long"
    )
    block_hash = F.xxhash64("doc", F.floor(F.col("start") / _BLOCK_WORDS))
    # Round up to a power of two so that neighbouring anchors of similar frequency share groups.
    num_salts = F.pow(2, F.ceil(F.log2(F.ceil(F.count("*") / group_occurrences)))).cast(
        "long"
    )
    repeated_anchors = (
        anchors.groupBy("anchor")
        .agg(
            F.count("*").alias("occurrences"),
            F.min(block_hash).alias("home"),
            num_salts.alias("lanes"),
        )
        .filter(F.col("occurrences") > 1)
    )
    group_assignments = adaptive_join(
        anchors, repeated_anchors, ["anchor"]
    ).withColumns(
        {
            "group": F.xxhash64("home", "lanes", F.pmod(block_hash, "lanes")),
            "is_salted": F.col("lanes") > 1,
        }
    )

    def build_passage(words: Column, start_span: Column) -> Column:
        n_words = start_span.stop - start_span.start + window - 1
        text = F.array_join(F.slice(words, start_span.start + 1, n_words), " ")
        return (
            start_span.withField("n_words", n_words)
            .withField("text", text)
            .dropFields("stop")
        )

    def explode_passages(entry: Column) -> dict[str, Column]:
        def extract_passages(words: Column) -> Column:
            return F.transform(
                entry.spans, lambda start_span: build_passage(words, start_span)
            )

        passages = F.when(
            entry.spans.isNotNull(), once(split_words("text"), extract_passages)
        )
        return {"passage": F.explode(passages)}

    candidate_spans = merge_spans(group_assignments, within=["group", "is_salted"])
    passages_df = enrich_from_lookup(
        docs.select("doc_id", "text"), document_key(), candidate_spans, explode_passages
    )
    return passages_df.select(document_key().alias("doc"), "passage.*")


def _find_repeats(passages: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Find spans duplicated within a shard and windows duplicated across shards."""
    search = partial(_search_shards, window=window, shard_words=shard_words)
    candidates = (
        passages.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(search, f"{_SPAN_SCHEMA}, digest binary")
    )
    # Each digest appears at most once per shard. Null digests are salted by position to avoid skew.
    is_confirmed = F.isnull("digest")
    digest_window = Window.partitionBy(
        "digest", F.when(is_confirmed, F.hash("doc", "start"))
    )
    return candidates.withColumn("shards", F.count("*").over(digest_window)).filter(
        is_confirmed | (F.col("shards") > 1)
    )


def _find_anchors(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per anchor occurrence, with the span of window starts that map to it."""
    anchor_words = min(_ANCHOR_WORDS, (window + 1) // 2)
    for batch in iter_text_chunks(batches):
        words = Words(batch["text"])
        hashes = hash_windows(words.hashes(), anchor_words)
        starts, windows_per_text = words.window_starts(window)
        anchor_positions = _leftmost_minima(hashes, window - anchor_words + 1)[starts]
        run_starts, run_lengths = find_runs(anchor_positions)
        text_idx = lengths_to_parent_indices(windows_per_text)[run_starts]
        span_starts = starts[run_starts] - words.offsets[text_idx]
        anchors = pa.array(hashes[anchor_positions[run_starts]].view(np.int64))
        yield _build_span_batch(
            batch["doc"].take(text_idx), span_starts, run_lengths
        ).append_column("anchor", anchors)


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, comparing the top 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & index_mask).astype(np.int64)


def _search_shards(
    batches: Iterable[pa.RecordBatch], window: int, shard_words: int
) -> Iterator[pa.RecordBatch]:
    for shard in _split_into_shards(batches, shard_words):
        encoded = shard["text"].dictionary_encode()
        row_to_passage = encoded.indices.to_numpy()
        words = Words(encoded.dictionary)
        word_ids = words.strings().dictionary_encode().indices.to_numpy()

        # Index at most two copies of each passage, which is enough to detect a duplicate.
        is_duplicate = np.bincount(row_to_passage) > 1
        index = FMIndex(
            np.concatenate([word_ids, word_ids[np.repeat(is_duplicate, words.counts)]]),
            np.concatenate([words.counts, words.counts[is_duplicate]]),
        )
        # Every passage matches itself, so a repeat requires at least two occurrences.
        match_lengths = index.matching_statistics(
            word_ids, words.counts, window, min_count=2
        )
        yield _build_repeat_spans(
            shard,
            row_to_passage,
            words,
            np.flatnonzero(match_lengths == window),
            window,
        )
        yield _hash_salted_windows(shard, row_to_passage, words, window)


def _split_into_shards(
    batches: Iterable[pa.RecordBatch], shard_words: int
) -> Iterator[pa.RecordBatch]:
    """Split group-sorted passages at the first group boundary after every ``shard_words`` words."""
    buffer, buffered_words, last_group = [], 0, None
    for batch in batches:
        groups = batch["group"].to_numpy()
        word_offsets = lengths_to_offsets(batch["n_words"].to_numpy())
        slice_start = 0
        for run_start, run_length in zip(*find_runs(groups)):
            if buffered_words >= shard_words and groups[run_start] != last_group:
                yield pa.concat_batches([*buffer, batch[slice_start:run_start]])
                buffer = []
                buffered_words = 0
                slice_start = run_start
            buffered_words += (
                word_offsets[run_start + run_length] - word_offsets[run_start]
            )
            last_group = groups[run_start]
        buffer.append(batch[slice_start:])
    if buffered_words:
        yield pa.concat_batches(buffer)


def _build_repeat_spans(
    shard: pa.RecordBatch,
    row_to_passage: np.ndarray,
    words: Words,
    match_starts: np.ndarray,
    window: int,
) -> pa.RecordBatch:
    """Build a word span for each run of repeated windows in each row's passage."""
    run_starts, run_lengths = find_runs(
        match_starts
        - np.arange(len(match_starts))
        + lengths_to_parent_indices(words.counts)[match_starts]
    )
    run_offsets = np.searchsorted(match_starts[run_starts], words.offsets)
    runs_per_row = np.diff(run_offsets)[row_to_passage]
    row_idx = lengths_to_parent_indices(runs_per_row)
    run_idx = concat_ranges(run_offsets[row_to_passage], runs_per_row)
    span_starts = (
        shard["start"].to_numpy()[row_idx]
        + match_starts[run_starts[run_idx]]
        - words.offsets[row_to_passage[row_idx]]
    )
    spans = _build_span_batch(
        shard["doc"].take(row_idx), span_starts, run_lengths[run_idx] + window - 1
    )
    return spans.append_column("digest", pa.nulls(len(row_idx), pa.binary()))


def _hash_salted_windows(
    shard: pa.RecordBatch, row_to_passage: np.ndarray, words: Words, window: int
) -> pa.RecordBatch:
    """Return one span and a 128-bit digest per distinct window in the shard's salted groups."""
    _, first_rows = np.unique(row_to_passage, return_index=True)
    is_salted = shard["is_salted"].to_numpy(zero_copy_only=False)[first_rows]
    windows_per_passage = np.where(is_salted, words.counts - window + 1, 0)
    window_starts = concat_ranges(words.offsets[:-1], windows_per_passage)
    content = words.content.tobytes()
    byte_ranges = zip(
        words.starts[window_starts].tolist(),
        words.stops[window_starts + window - 1].tolist(),
    )
    digest_to_window = {
        xxhash.xxh3_128_digest(content[start:stop]): i
        for i, (start, stop) in enumerate(byte_ranges)
    }

    window_idx = np.fromiter(digest_to_window.values(), np.int64, len(digest_to_window))
    row_idx = np.repeat(first_rows, windows_per_passage)[window_idx]
    span_starts = concat_ranges(
        shard["start"].to_numpy()[first_rows], windows_per_passage
    )[window_idx]
    spans = _build_span_batch(shard["doc"].take(row_idx), span_starts, window)
    return spans.append_column("digest", pa.array(list(digest_to_window), pa.binary()))


def _build_span_batch(
    doc_keys: pa.Array, starts: np.ndarray, lengths: np.ndarray | int
) -> pa.RecordBatch:
    bounds = {
        "start": starts.astype(np.int32),
        "stop": (starts + lengths).astype(np.int32),
    }
    return pa.record_batch({"doc": doc_keys, **bounds})
