"""Tests for substring deduplication against a brute-force sliding window reference."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_words,
    generate_sentence,
    split_words,
)
from tests.support import assert_matches_sql
from wardsift.llm.jobs import substring_dedup
from wardsift.llm.substrings import remove_repeated_substrings


def reference_substring_dedup(texts, window):
    words_by_doc = [split_words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for words, ngrams in zip(words_by_doc, ngrams_by_doc):
        removed_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield [word for i, word in enumerate(words) if i not in removed_indices], len(
            removed_indices
        )


def make_edge_case_corpus(window):
    rng = random.Random(1)
    passage = generate_words("passage", 3 * window)
    texts = [
        *EDGE_CASE_TEXTS,
        "echo " * (window + 1),
        "once " * window,
        "tick tock " * window,
    ]
    for i in range(60):
        start = rng.randrange(2 * window)
        shared_words = passage[start : start + rng.randint(window - 2, window + 9)]
        texts.append(
            rng.choice(" \n\t").join(
                generate_words(i, i % 50) + shared_words + generate_words(-i, i % 7)
            )
        )
    for length in (window - 1, window):
        texts += [
            f"{delimiter} {generate_sentence(f'pair {length}', length)} {delimiter}"
            for delimiter in "<>"
        ]
    texts.append(
        f"{generate_sentence('long', 30_000)} {generate_sentence('long', 2_000)} end"
    )
    duplicate_text = generate_sentence("twice", window)
    null_id_text = generate_sentence("nameless", window)
    id_edge_cases = [
        (900, duplicate_text),
        (900, duplicate_text),
        (900, generate_sentence("other", 50)),
        (None, null_id_text),
    ]
    return [*enumerate(texts), *id_edge_cases, (None, f"{null_id_text} again")]


@pytest.mark.parametrize(
    ("window", "layout"),
    [
        (35, {}),
        (35, {"shard_words": 100, "group_occurrences": 2}),
        (4, {"shard_words": 2_000}),
    ],
)
def test_removes_only_repeated_windows_regardless_of_sharding(spark, window, layout):
    rows = make_edge_case_corpus(window)
    extra_columns = ["doc", "spans", "lookup_key", "anchor"]
    docs_df = documents(spark, rows, [*extra_columns, "n_removed"])
    actual = remove_repeated_substrings(docs_df, window, **layout).collect()
    expected = zip(rows, reference_substring_dedup([text for _, text in rows], window))
    assert Counter(
        (r.doc_id, *split_words(r.text), r.n_removed) for r in actual
    ) == Counter(
        (doc_id, *words, n_removed) for (doc_id, _), (words, n_removed) in expected
    )
    assert {(r.doc_id, r.text) for r in actual if not r.n_removed} <= set(rows)
    assert_columns_preserved(actual, extra_columns)


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = documents(spark, [(1, " One\n\na b  c\ttwo  three\n"), (2, "a b c")])
    first, second = (
        remove_repeated_substrings(docs_df, window=3).sort("doc_id").collect()
    )
    assert (first.text, second.text) == (" One\n\ntwo  three\n", "")
    assert first.removed_spans == [(1, 4)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(substring_dedup(spark, sample_dir), substring_dedup, sample_dir)
