"""Deduplication of lines, or runs of lines, using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) hashes every n-gram of lines and keeps
the minimum hash of each window as a fingerprint. Two identical runs that fill a window are
guaranteed to share one. Each occurrence of a fingerprint is joined only to the first occurrence,
never to all others, and the match is extended in both directions using the neighbouring line
hashes stored with it. This context extends to the adjacent fingerprints, so the matches of a long
run overlap and cover it. With the default window of one line, every line is a fingerprint, so
duplicates of any length are detected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.llm.documents import WHITESPACE, enrich_from_lookup, document_key, once
from wardsift.llm.spans import covered_length, merge_spans, outside
from wardsift.operators.joins import adaptive_join
from wardsift.sources.scratch import materialize


def remove_repeated_lines(
    docs: DataFrame, min_run: int = 1, gram_lines: int = 1
) -> DataFrame:
    """Remove every run of ``min_run`` or more lines that also starts at an earlier position.

    By default this keeps only the first occurrence of each line, regardless of line or document
    length. Occurrences are ordered by ``doc_id``, then by line number. Lines are trimmed and
    compared by a 64-bit hash. Blank lines neither count towards nor interrupt a run, and are
    removed only between two removed lines. A fingerprint spans ``gram_lines`` lines, which affects
    performance but not the result. Every row is returned with its updated ``text``, plus
    ``n_removed_lines`` and ``removed_runs``, both measured in non-blank lines.

    Null and empty texts are unchanged, a fully duplicated text is left with no words, and empty
    input produces empty output. Texts are never truncated for matching. Null ids sort first,
    different texts with the same id are ordered by hash, and rows with the same id and text are
    treated as one document and get the same result. Extra columns pass through, but are
    overwritten by output columns of the same name.
    """
    if not 1 <= gram_lines <= min_run:
        raise ValueError("gram_lines must lie between 1 and min_run")

    def build_output_columns(match: Column) -> dict[str, Column]:
        deduped_text = F.array_join(
            outside(_split_lines(), _to_original_line_spans(match.spans)), "\n"
        )
        return {
            "text": F.when(match.spans.isNull(), F.col("text")).otherwise(deduped_text),
            "n_removed_lines": covered_length(match.spans),
            "removed_runs": F.coalesce(match.spans, F.array()),
        }

    non_blank_lines = F.filter(
        F.transform(_split_lines(), _trim_line), lambda line: line != ""
    )
    hashes = F.transform(non_blank_lines, lambda line: F.xxhash64(line))
    hashed_docs = materialize(
        docs.select(document_key().alias("doc"), hashes.alias("hashes"))
    )
    repeated_runs = _find_repeated_runs(
        _compute_fingerprints(hashed_docs, min_run, gram_lines), min_run, gram_lines
    )
    return enrich_from_lookup(
        docs, document_key(), merge_spans(repeated_runs), build_output_columns
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITESPACE))


def _to_original_line_spans(spans: Column) -> Column:
    """Convert spans over non-blank lines to spans over all lines of ``text``."""
    line_indices = F.transform(
        _split_lines(), lambda line, i: F.when(_trim_line(line) != "", i)
    )

    def remap_span(indices: Column, span: Column) -> Column:
        start = indices[span.start]
        stop = indices[span.stop - 1] + 1
        return F.struct(start.alias("start"), stop.alias("stop"))

    return once(
        F.array_compact(line_indices),
        lambda indices: F.transform(spans, lambda span: remap_span(indices, span)),
    )


def _compute_fingerprints(
    hashed_docs: DataFrame, min_run: int, gram_lines: int
) -> DataFrame:
    """Return each window's minimum ``fingerprint``, its start ``line`` and the hashes ``around`` it."""
    hashes = F.col("hashes")
    max_shift = min_run - gram_lines

    def hash_ngram(line: Column) -> Column:
        return F.xxhash64(*(hashes[line + offset] for offset in range(gram_lines)))

    def find_min_position(window_start: Column) -> Column:
        ngram_hashes = F.array(
            *(hash_ngram(window_start + offset) for offset in range(max_shift + 1))
        )
        return (
            window_start
            + once(ngram_hashes, lambda arr: F.array_position(arr, F.array_min(arr)))
            - 1
        )

    min_positions = F.array_distinct(
        F.transform(F.sequence(F.lit(0), F.size(hashes) - min_run), find_min_position)
    )
    line = F.col("line").cast("int")
    context = F.array(
        *(F.get(hashes, line + offset) for offset in range(-max_shift, min_run))
    )
    return (
        hashed_docs.filter(F.size(hashes) >= min_run)
        .withColumn("line", F.explode(min_positions))
        .select(
            "doc",
            line.alias("line"),
            hash_ngram(line).alias("fingerprint"),
            context.alias("around"),
        )
    )


def _find_repeated_runs(
    fingerprints: DataFrame, min_run: int, gram_lines: int
) -> DataFrame:
    """Return spans whose union is exactly the ``min_run``-line windows that occurred earlier."""
    max_shift = min_run - gram_lines
    matches = materialize(_extend_matches(fingerprints, min_run, max_shift))

    # A fingerprint's first occurrence may have different context from the repeated run, so windows
    # that do not match it are matched against each other in a second pass.
    shift = F.col("shift")
    window_start = F.col("line") - max_shift + shift
    window = F.slice("around", shift + 1, min_run)
    unmatched_windows = (
        matches.withColumn("shift", F.explode(F.sequence(F.lit(0), F.lit(max_shift))))
        .filter(
            (window_start < F.col("start")) | (window_start + min_run > F.col("stop"))
        )
        .filter(F.forall(window, F.isnotnull))
        .select("doc", "line", F.xxhash64(shift, window).alias("fingerprint"), "around")
    )
    all_matches = matches.unionByName(
        _extend_matches(unmatched_windows, min_run, max_shift)
    )
    return all_matches.filter(F.col("stop") - F.col("start") >= min_run)


def _extend_matches(fingerprints: DataFrame, min_run: int, max_shift: int) -> DataFrame:
    """Return each later occurrence of a fingerprint, with the span that matches the first one."""
    occurrence = F.struct("doc", "line", "around")
    first_occurrences = (
        fingerprints.groupBy("fingerprint")
        .agg(F.min(occurrence).alias("source"), F.count("*").alias("positions"))
        .filter(F.col("positions") > 1)
    )
    match_flags = F.zip_with(
        "around", "source.around", lambda left, right: (left == right).eqNullSafe(True)
    )

    def count_leading_matches(flags: Column) -> Column:
        return (F.array_position(F.array_append(flags, False), False) - 1).cast("int")

    start = F.col("line") - count_leading_matches(
        F.reverse(F.slice(match_flags, 1, max_shift))
    )
    stop = F.col("line") + count_leading_matches(
        F.slice(match_flags, max_shift + 1, min_run)
    )
    return (
        adaptive_join(fingerprints, first_occurrences, ["fingerprint"])
        .filter(occurrence > F.col("source"))
        .select("doc", "line", "around", start.alias("start"), stop.alias("stop"))
    )
