"""Test sampling rates from raking (iterative proportional fitting) and the resulting samples."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, assert_columns_preserved, documents
from tests.support import get_physical_plan
from wardsift.llm.jobs import word_count
from wardsift.llm.mixing import MixtureConfig, with_copy_counts, sample_mixture
from wardsift.llm.topics import classify_topic


def compute_shares(rows, dimension, weight_fn):
    totals = Counter()
    for row in rows:
        totals[row[dimension]] += row.tokens * weight_fn(row)
    return {value: total / totals.total() for value, total in totals.items()}


def test_matches_all_three_target_marginals(spark):
    rng, rows = random.Random(4), []
    for doc_id in range(6_000):
        source = rng.choice(["hot", "hot", "hot", "news", None])
        lang = rng.choice(["en", "en", "en", "fr"] if source == "hot" else ["en", "fr"])
        text = rng.choice(["court ", "word ", "word "]) * rng.randint(1, 30)
        rows.append((doc_id, text, lang, source))
    docs = documents(spark, rows).withColumns(
        {"topic": classify_topic("text"), "tokens": word_count()}
    )
    mixture = MixtureConfig(
        {"source": 0.0, "lang": {"en": 1, "fr": 1, "absent": 9}, "topic": 1.0}, 0.4
    )
    result_df = with_copy_counts(docs, mixture, F.col("tokens"))
    actual = result_df.collect()

    target_shares = {
        "source": dict.fromkeys(["hot", "news", None], 1 / 3),
        "lang": {"en": 0.5, "fr": 0.5},
        "topic": compute_shares(actual, "topic", lambda row: 1),
    }
    for dimension, target in target_shares.items():
        assert compute_shares(
            actual, dimension, lambda row: row.sampling_rate
        ) == pytest.approx(target, 1e-3)
        assert compute_shares(
            actual, dimension, lambda row: row.copies
        ) == pytest.approx(target, abs=0.03)
    expected_tokens = sum(row.tokens * row.sampling_rate for row in actual)
    assert expected_tokens == pytest.approx(
        0.4 * sum(row.tokens for row in actual), 1e-3
    )
    assert "Python" not in get_physical_plan(result_df)


def test_upsamples_small_sources_up_to_max_copies_and_drops_unlisted_sources(spark):
    sizes = {"rare": 2, "small": 10, "large": 100, "spam": 8}
    rows = [
        (i, "a b", "en", source) for i, source in enumerate(Counter(sizes).elements())
    ]
    docs = documents(spark, rows, ["copy", "cell", "rate", "copies"])
    mixture = MixtureConfig(
        {"source": {"rare": 1, "small": 1, "large": 1}}, budget=0.5, max_copies=3
    )
    sample = sample_mixture(docs, mixture, word_count())
    actual = sample.collect()
    source_counts = Counter(row.source for row in actual)
    assert (source_counts["rare"], source_counts["spam"]) == (6, 0)
    # The rare source is capped at 6 of the 60 target documents; the other 54 are split equally.
    planned = with_copy_counts(docs, mixture, word_count()).collect()
    rates = {"rare": 3, "small": 2.7, "large": 0.27, "spam": 0}
    assert {row.source: row.sampling_rate for row in planned} == pytest.approx(rates)
    assert Counter(row.doc_id for row in actual) == Counter(
        {r.doc_id: r.copies for r in planned}
    )
    assert sample.columns == docs.columns
    assert_columns_preserved(actual, ["copy", "cell", "rate", "copies"])


def make_two_dimension_corpus(spark):
    sizes = {"tiny": (3, 1), "small": (20, 10), "news": (40, 26), "web": (80, 20)}
    strata = []
    for source, (n_english, n_french) in sizes.items():
        strata += [("en", source)] * n_english + [("fr", source)] * n_french
    rows = [(i, "word", *stratum) for i, stratum in enumerate(strata)]
    return documents(spark, rows).withColumn("tokens", word_count())


@pytest.mark.parametrize(
    "order", [("source", "lang"), ("lang", "source")], ids="-".join
)
def test_redistributes_share_of_successively_exhausted_sources(spark, order):
    targets = {"source": 0.0, "lang": {"en": 2, "fr": 1}}
    mixture = MixtureConfig(
        {dimension: targets[dimension] for dimension in order}, budget=0.5
    )
    actual = with_copy_counts(
        make_two_dimension_corpus(spark), mixture, F.col("tokens")
    ).collect()
    assert sum(row.sampling_rate for row in actual) == pytest.approx(100, 1e-3)
    target_shares = {
        "source": {"tiny": 0.04, "small": 0.3, "news": 0.33, "web": 0.33},
        "lang": {"en": 2 / 3, "fr": 1 / 3},
    }
    for dimension, target in target_shares.items():
        shares = compute_shares(actual, dimension, lambda row: row.sampling_rate)
        assert shares == pytest.approx(target, 1e-3)


def test_sample_is_under_budget_when_all_target_sources_are_exhausted(spark):
    mixture = MixtureConfig({"source": {"tiny": 1, "small": 1}}, budget=0.5)
    actual = sample_mixture(
        make_two_dimension_corpus(spark), mixture, F.col("tokens")
    ).collect()
    assert Counter(row.source for row in actual) == {"tiny": 4, "small": 30}


def test_handles_edge_case_texts_null_ids_and_duplicate_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None, None, "wordless"),
        *[(None, "a"), (30, "b")] * 3,
    ]
    docs = documents(spark, [*rows, (40, "word " * 100_000)], ["copies"])
    actual = with_copy_counts(
        docs, MixtureConfig({"source": 0.0, "lang": 1.0}), word_count()
    ).collect()
    assert [row.sampling_rate for row in actual] == pytest.approx(
        [0.5] * (len(rows) + 1)
    )
    assert len({(row.doc_id, row.copies) for row in actual}) == len(
        {row.doc_id for row in actual}
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        sample_mixture(
            documents(spark, []), MixtureConfig({"source": 0.0}), word_count()
        ).collect()
        == []
    )


def test_raises_when_no_target_matches_corpus(spark):
    with pytest.raises(ValueError, match="no value of the corpus"):
        sample_mixture(
            documents(spark, [(1, "a")]),
            MixtureConfig({"source": {"typo": 1}}),
            word_count(),
        )


def test_selects_topic_with_most_keyword_matches(spark):
    texts = [None, "Price: the API key.", "doctor, court", "keyboard"]
    topics = (
        documents(spark, list(enumerate(texts)))
        .select(classify_topic("text"))
        .collect()
    )
    assert [row[0] for row in topics] == ["general", "software", "health", "general"]
