"""Quality filters based on the token fertility of public tokenizers.

Tokenizers trained on prose encode prose with few, diverse tokens. Markup, all-caps text and
corrupted encodings need more tokens per character or trigger byte fallback, and spam repeats the
same tokens. Typical values vary by language and script, so each group has its own outlier bounds
(bands), derived from the quartiles of its documents.
"""

from __future__ import annotations

import base64
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardsift.llm.documents import enrich_from_lookup, sanitized_text
from wardsift.llm.kernels import statistics
from wardsift.llm.kernels.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    segment_sums,
)
from wardsift.llm.kernels.tokens import (
    TOKENISE_BYTES,
    dictionary_encode_parts,
    tokenize_parts,
)
from wardsift.llm.kernels.words import Words, iter_text_chunks
from wardsift.llm.vocabularies import broadcast_vocabulary
from wardsift.sources.scratch import materialize

# Pre-tokenization regex for byte-level BPE.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Scripts, identified by the first word of a letter's Unicode name.
_SCRIPTS = (
    "other latin cyrillic greek arabic hebrew devanagari bengali tamil thai georgian armenian"
    " ethiopic hangul hiragana katakana cjk"
).split()
# The token entropy of prose increases with length and plateaus at about this many tokens.
_SATURATED_TOKENS = 128
# Metrics are noisier for short texts; at this token count a band allows twice the usual variance.
_NOISY_TOKENS = 256

_METRICS_SCHEMA = (
    "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
    " n_repeat_words long, script string, n_tokens long, chars_per_token double,"
    " chars_per_multilingual_token double, byte_fallback_share double, token_entropy double"
)


@dataclass(frozen=True)
class FertilityRules:
    """Tokenizer vocabularies and outlier thresholds for the fertility filters.

    A band extends ``spreads`` interquartile ranges from the group median (Tukey's outer fences by
    default), with a minimum half-width of ``min_reach * max(median, 1)``.
    A group needs at least ``min_documents`` documents to get its own bands.
    """

    pieces: str = "piece_bpe_32k.model"
    multilingual_ranks: str = "byte_bpe_multi_50k.tiktoken"
    spreads: float = 3.5
    min_reach: float = 0.05
    min_documents: int = 10


def apply_fertility_rules(
    docs: DataFrame, rules: FertilityRules = FertilityRules()
) -> DataFrame:
    """Return quality metrics and filter results for each ``doc_id``, ``text``, ``lang`` row.

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` count
      words, their code points, markup symbols, duplicate lines and words in repeated 5-grams.
    - ``base_failed`` flags texts with fewer than 10 words or over 20% of words in repeated 5-grams.
    - Words are tokenized individually, so whitespace does not affect the token metrics.
    - ``outside_bands`` lists the metrics on which the text is an outlier. Bands are computed per
      language and ``script``, falling back to the script alone if the language is null or rare in
      that script. They exclude texts that fail the base rules, and rare scripts have no bands.
    - ``kept`` is true if the text passes the base rules and all band checks.

    Null and empty texts get 0 for every metric and fail the base rules. Texts are never truncated,
    and band bounds are inclusive. IDs may be null, duplicate rows are each counted and returned,
    empty input produces empty output, and extra columns are ignored.
    """
    piece_model_bc = broadcast_vocabulary(docs.sparkSession, rules.pieces)
    ranks_bc = broadcast_vocabulary(docs.sparkSession, rules.multilingual_ranks)

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        calculator = _FertilityCalculator(piece_model_bc.value, ranks_bc.value)
        for batch in iter_text_chunks(batches, TOKENISE_BYTES):
            yield from calculator.measure(batch)

    def build_filter_columns(group: Column) -> dict[str, Column]:
        outlier_flags = _flag_outliers(group.quartiles, rules)
        failed_metrics = F.array_compact(
            F.array(*(F.when(flag, name) for name, flag in outlier_flags.items()))
        )
        return {
            "outside_bands": failed_metrics,
            "kept": ~F.col("base_failed") & (F.size(failed_metrics) == 0),
        }

    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("lang").cast("string"), sanitized_text()
    )
    n_words = F.col("n_words")
    metrics_df = materialize(
        texts.mapInArrow(compute_metrics, _METRICS_SCHEMA)
    ).withColumn(
        "base_failed", (n_words < 10) | (100 * F.col("n_repeat_words") > 20 * n_words)
    )
    quartiles_df = _compute_group_quartiles(
        metrics_df.filter(~F.col("base_failed")), rules.min_documents
    )
    return enrich_from_lookup(
        metrics_df,
        F.struct("script", "lang"),
        materialize(quartiles_df),
        build_filter_columns,
    )


def _get_banded_metrics() -> dict[str, Column]:
    n_tokens = F.greatest("n_tokens", F.lit(2))
    expected_entropy = F.log2(
        n_tokens * _SATURATED_TOKENS / (n_tokens + _SATURATED_TOKENS)
    )
    raw_metrics = (
        "chars_per_token",
        "chars_per_multilingual_token",
        "byte_fallback_share",
    )
    return {name: F.col(name) for name in raw_metrics} | {
        "token_entropy": F.col("token_entropy") / expected_entropy
    }


def _flag_outliers(quartiles: Column, rules: FertilityRules) -> dict[str, Column]:
    """Return an outlier flag per metric. Low byte fallback and high entropy are never flagged."""
    noise_factor = F.sqrt(1 + _NOISY_TOKENS / F.greatest("n_tokens", F.lit(1)))
    outlier_flags = {}
    for name, value in _get_banded_metrics().items():
        q1, median, q3 = (quartiles[name][i] for i in range(3))
        min_half_width = rules.min_reach * F.greatest(median, F.lit(1.0))
        half_width = (
            F.greatest(rules.spreads * (q3 - q1), min_half_width) * noise_factor
        )
        too_low = value < median - half_width
        too_high = value > median + half_width
        one_sided = {"byte_fallback_share": too_high, "token_entropy": too_low}
        outlier_flags[name] = one_sided.get(name, too_low | too_high)
    return outlier_flags


def _compute_group_quartiles(metrics_df: DataFrame, min_documents: int) -> DataFrame:
    """Compute the per-metric ``quartiles`` to apply to each (script, language) ``group``.

    Values are rounded to three decimals and counted, so even the largest group is a small histogram.
    """
    metric_cols = [
        F.round(value, 3).alias(name) for name, value in _get_banded_metrics().items()
    ]
    # Each document also contributes to a script-level rollup, keyed by a null language.
    languages = F.array_distinct(F.array("lang", F.lit(None)))
    group_keys = ["script", "lang", "measure"]
    group_window = Window.partitionBy(*group_keys)
    cumulative_share = F.sum("count").over(group_window.orderBy("value")) / F.col(
        "documents"
    )
    quartiles = [
        F.min(F.when(F.col("share") >= i / 4, F.col("value"))) for i in (1, 2, 3)
    ]
    quartiles_by_metric = F.map_from_entries(
        F.collect_list(F.struct("measure", "quartiles"))
    )
    quartiles_df = (
        metrics_df.select("script", F.explode(languages).alias("lang"), *metric_cols)
        .unpivot(["script", "lang"], None, "measure", "value")
        .groupBy(*group_keys, "value")
        .count()
        .withColumn("documents", F.sum("count").over(group_window))
        .withColumn("share", cumulative_share)
        .groupBy(*group_keys, "documents")
        .agg(F.array(*quartiles).alias("quartiles"))
        .groupBy("script", "lang", "documents")
        .agg(quartiles_by_metric.alias("quartiles"))
    )
    group_quartiles = F.when(F.col("documents") >= min_documents, F.col("quartiles"))
    script_quartiles = F.first(group_quartiles).over(
        Window.partitionBy("script").orderBy(F.asc_nulls_first("lang"))
    )
    group = F.struct("script", "lang").alias("group")
    return quartiles_df.select(
        group, F.coalesce(group_quartiles, script_quartiles).alias("quartiles")
    )


class _FertilityCalculator:
    """Computes word and token metrics using tokenizers loaded once per task."""

    def __init__(self, piece_model: bytes, rank_file: bytes) -> None:
        self.pieces = sentencepiece.SentencePieceProcessor(
            model_proto=piece_model, num_threads=1
        )
        self.is_byte = np.array(self.pieces.is_byte(list(range(len(self.pieces)))))
        lines = map(bytes.split, rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.multilingual = tiktoken.Encoding(
            "multilingual",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def measure(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        unique_words, chunks = dictionary_encode_parts(batch["text"], _split_words)
        piece_tokens = tokenize_parts(unique_words, self.pieces.encode)
        multilingual_tokens = tokenize_parts(
            unique_words, lambda parts: map(self.multilingual.encode_ordinary, parts)
        )
        for chunk in chunks:
            rows, (token_ids, token_counts) = batch[chunk.rows], chunk.tokens(
                piece_tokens
            )
            words = Words(rows["text"])
            multilingual_counts = chunk.tokens(multilingual_tokens)[1]
            char_counts = statistics.count_word_characters(words)
            safe_token_counts = np.maximum(token_counts, 1)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "lang": rows["lang"],
                    "n_words": words.counts,
                    "word_chars": char_counts,
                    "n_symbols": statistics.count_matching_characters(
                        words, statistics.SYMBOLS
                    ),
                    "n_dup_lines": statistics.count_lines(words)[1],
                    "n_repeat_words": statistics.count_repeated_words(
                        words, words.hashes(), 5
                    ),
                    "script": _detect_dominant_scripts(rows["text"]),
                    "n_tokens": token_counts,
                    "chars_per_token": char_counts / safe_token_counts,
                    "chars_per_multilingual_token": char_counts
                    / multilingual_counts.clip(1),
                    "byte_fallback_share": segment_sums(
                        self.is_byte[token_ids], lengths_to_offsets(token_counts)
                    )
                    / safe_token_counts,
                    "token_entropy": statistics.compute_entropies(
                        token_ids, token_counts
                    ),
                }
            )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = Words(texts)
    return words.strings(), words.offsets


def _detect_dominant_scripts(texts: pa.Array) -> pa.Array:
    """Return the most common script among each text's letters, or ``other`` if it has none."""
    strings = texts.to_pylist()
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    occurrences = np.bincount(code_points)
    non_letter_id = len(_SCRIPTS)
    script_lookup = np.full(len(occurrences), non_letter_id)
    for letter in filter(str.isalpha, map(chr, np.flatnonzero(occurrences))):
        name = unicodedata.name(letter, "").partition(" ")[0].lower()
        script_lookup[ord(letter)] = _SCRIPTS.index(name) if name in _SCRIPTS else 0
    text_idx = lengths_to_parent_indices(np.fromiter(map(len, strings), np.int64))
    flat_idx = script_lookup[code_points] * len(texts) + text_idx
    counts = np.bincount(flat_idx, minlength=(non_letter_id + 1) * len(texts)).reshape(
        -1, len(texts)
    )
    return pa.array(_SCRIPTS).take(counts[:non_letter_id].argmax(axis=0))
