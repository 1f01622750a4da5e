"""The array code inside tasks, against plain Python."""

from __future__ import annotations

import math
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import split_words
from wardsift.llm.kernels import statistics
from wardsift.llm.kernels.boosting import fit_forest
from wardsift.llm.kernels.darts import WeightedSets, compute_signatures
from wardsift.llm.kernels.fm_index import FMIndex
from wardsift.llm.kernels.small_world import HNSWIndex
from wardsift.llm.kernels.tokens import TextEncoder
from wardsift.llm.kernels.wavelet import WaveletTree
from wardsift.llm.kernels.words import Words, iter_text_slices

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85  　a1#.é漢'",
    "'s",
    "  ",
    "longerword",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)
NUMBER_LISTS = st.lists(
    st.lists(st.sampled_from([0, 0, 1, 5]), max_size=250), min_size=1, max_size=4
)


def flatten_lists(lists):
    return np.array(sum(lists, []), np.int64), np.array([len(own) for own in lists])


@settings(deadline=None)
@given(TEXTS)
def test_words_their_hashes_and_counts(texts):
    words = Words(pa.array(["cut off", *texts])[1:])
    expected = [split_words(text) for text in texts]
    found = [word.decode() for word in words.strings().to_pylist()]
    assert found == sum(expected, [])
    assert (
        len(set(zip(found, words.hashes())))
        == len(set(found))
        == len(set(words.hashes()))
    )
    assert list(statistics.count_word_characters(words)) == [
        len("".join(own)) for own in expected
    ]
    assert np.isfinite(statistics.build_feature_matrix(words)).all()


def test_slices_cover_all_texts_and_stay_small():
    texts = pa.array(["a" * size for size in (5, 500, 0, 30, 30, 30, 30, 1)])
    parts = [texts[part].to_pylist() for part in iter_text_slices(texts, 64)]
    assert sum(parts, []) == texts.to_pylist()
    assert all(len("".join(part[1:])) <= 64 for part in parts)


@settings(deadline=None)
@given(NUMBER_LISTS, NUMBER_LISTS, st.integers(1, 2))
def test_matching_statistics_equal_a_search_of_all_substrings(
    indexed, streamed, min_count
):
    def starts(text, at):
        return [
            tuple(text[at:stop]) for stop in range(at + 1, min(at + 6, len(text)) + 1)
        ]

    known = Counter(
        own for text in indexed for at in range(len(text)) for own in starts(text, at)
    )
    streamed = [text * 9 for text in streamed]
    expected = [
        sum(known[own] >= min_count for own in starts(text, at))
        for text in streamed
        for at in range(len(text))
    ]
    index = FMIndex(*flatten_lists(indexed))
    assert (
        list(index.matching_statistics(*flatten_lists(streamed), 6, min_count))
        == expected
    )


def test_a_wavelet_tree_takes_about_the_entropy_of_its_sequence():
    counts = 100_000 // np.arange(1, 300) ** 2
    sequence = np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(counts)), counts)
    )
    entropy = -sum(count * math.log2(count / len(sequence)) for count in counts)
    stored = sum(64 * len(level.bits.words) for level in WaveletTree(sequence).levels)
    assert stored < entropy + len(sequence)


@pytest.mark.parametrize("elements", [1, 7, 3_000])
def test_signatures_agree_as_often_as_the_weighted_similarity(elements):
    weights = np.random.default_rng(elements).exponential(3, (2, elements))
    names = np.tile(np.arange(elements, dtype=np.uint64) << 20, 2)
    both = compute_signatures(
        WeightedSets(2, np.repeat([0, 1], elements), names, weights.ravel()), 4_096
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(both[0] == both[1]) == pytest.approx(similarity, abs=0.03)
    alone = WeightedSets(1, np.zeros(elements, np.int64), names[:elements], weights[1])
    assert (compute_signatures(alone, 4_096) == both[1]).all()


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    definition = Path(os.environ["TOKENIZER_DIR"], request.param).read_bytes()
    return TextEncoder(definition), Tokenizer.from_buffer(definition)


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
@example(texts=["a\n\n", "a"])
@example(texts=["a\n\n<|endoftext|>"])
@example(texts=["  a\n", " \n<|endoftext|>"])
def test_encoding_distinct_words_gives_the_ids_of_whole_texts(encoders, texts):
    encoder, tokenizer = encoders
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    ((_, ids, counts),) = encoder.encode(pa.array(texts, pa.string()))
    assert (list(ids), list(counts)) == (sum(expected, []), list(map(len, expected)))


def test_boosted_trees_learn_an_interaction_that_holds_on_new_rows():
    rows = np.random.default_rng(0).random((4_000, 5), np.float32)
    labels = ((rows[:, 1] > 0.3) ^ (rows[:, 4] > 0.6)).astype(np.int32)
    forest = fit_forest(rows[:3_000], labels[:3_000], trees=20, depth=3)
    assert np.mean((forest.probabilities(rows[3_000:]) >= 0.5) == labels[3_000:]) > 0.97


def test_a_wider_beam_finds_more_true_neighbours():
    vectors = np.random.default_rng(0).normal(size=(2_200, 32)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = HNSWIndex.build(vectors[200:])
    queries = vectors[:200]
    nearest = (queries @ vectors[200:].T).argmax(axis=1)[:, None]
    narrow, wide = (
        (graph.nearest(queries, beam)[0] == nearest).any(axis=1) for beam in (2, 64)
    )
    assert len(graph.layers) == 3
    assert narrow.mean() < 0.95 < wide.mean()
