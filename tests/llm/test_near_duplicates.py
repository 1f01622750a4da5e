"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    find_connected_components,
    documents,
    generate_words,
    generate_sentence,
    split_words,
)
from wardsift.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)


def brute_force_clusters(texts):
    word_lists = [split_words(text) for text in texts]
    shingles = [
        Counter(tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1)))
        for w in word_lists
    ]
    totals = [counts.total() for counts in shingles]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if 5 * min(totals[a], totals[b]) >= 4 * max(totals[a], totals[b])
        and 9 * (shingles[a] & shingles[b]).total() >= 4 * (totals[a] + totals[b])
    ]
    return find_connected_components(len(texts), edges)


def replace_random_words(words, n_edits, seed):
    positions = random.Random(seed).sample(range(len(words)), n_edits)
    return [f"edit{seed}" if i in positions else word for i, word in enumerate(words)]


@pytest.mark.parametrize("crowded_bucket", [16, 1])
def test_clusters_match_brute_force(spark, crowded_bucket):
    base = generate_words("base", 150)
    template = generate_words("template", 80)
    long_doc = generate_words("long", 30_000)
    variants = [replace_random_words(base, i % 7, i) for i in range(70)]
    templated = [template + generate_words(i, 4 + i % 25) for i in range(60)]
    chain = [
        generate_words("chain", 400)[start : start + 100] for start in range(0, 160, 8)
    ]
    boundary_cases = [
        generate_words("tie", 84),
        generate_words("tie", 104),
        generate_words("no", 83),
        generate_words("no", 104),
    ]
    repetitive = [["la"] * size for size in (10, 100, 110)]
    word_lists = [
        *variants,
        *templated,
        *chain,
        *boundary_cases,
        *repetitive,
        long_doc,
        replace_random_words(long_doc, 99, 1),
    ]
    texts = [
        " ".join(words)
        for words in [*word_lists, long_doc[:20_000] + generate_words("tail", 10_000)]
    ]

    docs = documents(spark, list(enumerate(texts)))
    rows = sorted(
        cluster_near_duplicates(
            docs, SimilarityConfig(crowded_bucket=crowded_bucket)
        ).collect()
    )
    expected = brute_force_clusters(texts)
    assert [row.class_id for row in rows] == expected
    assert [row.class_size for row in rows] == [
        expected.count(cluster_id) for cluster_id in expected
    ]
    assert {row.doc_id for row in rows if row.kept} == set(expected)


def test_handles_short_texts_null_ids_duplicate_rows_and_column_collisions(spark):
    text = generate_sentence(1, 60)
    extra_columns = ["doc", "node", "keeper", "kept"]
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a b"), (5, "a\tb "), (6, "b a")]
    rows += [
        (None, text),
        (8, text),
        (8, text),
        (9, f"{text} more"),
        (None, "no id"),
        (8, "same id"),
    ]
    docs = documents(spark, rows, extra_columns)
    deduplicated_df = drop_near_duplicates(docs)
    actual = deduplicated_df.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        [(1, None), (4, "a b"), (6, "b a"), (8, text), (None, "no id"), (8, "same id")]
    )
    assert deduplicated_df.columns == docs.columns
    assert_columns_preserved(actual, extra_columns)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [], ["kept"])).collect() == []
