"""Test the quality and toxicity classifiers on held-out documents."""

from __future__ import annotations

import zlib

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_words,
    generate_sentence,
    make_arrow_table,
)
from wardsift.llm.jobs import quality_scores, toxicity_scores
from wardsift.llm.quality import score_quality, train_quality_model
from wardsift.llm.toxicity import score_toxicity, train_toxicity_model
from wardsift.llm.training import sample_labelled_texts
from wardsift.sources.tables import read_table

CLASSIFIERS = [
    (train_quality_model, score_quality),
    (train_toxicity_model, score_toxicity),
]


def labels(spark, rows):
    schema = pa.schema({"doc_id": pa.int64(), "mark": pa.int32()})
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_toxic_text(seed):
    """Generate synthetic uppercase text with exclamation marks and an invented insult."""
    return "!! ".join([*generate_words(seed, 29), "zorgface"]).upper()


@pytest.mark.parametrize(
    ("job", "column", "folds", "fold", "min_recall"),
    [(quality_scores, "quality", 3, 1, 0.97), (toxicity_scores, "toxic", 5, 0, 0.88)],
)
def test_held_out_accuracy(
    spark, large_sample_dir, job, column, folds, fold, min_recall
):
    labels_df = read_table(spark, large_sample_dir, "labels")
    rows = job(spark, large_sample_dir).join(labels_df, "doc_id", "left").collect()
    assert len(rows) == read_table(spark, large_sample_dir, "documents").count()
    assert all(
        r.held_out == (zlib.crc32(b"%d" % r.doc_id) % folds == fold) for r in rows
    )
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    for label, required_recall in ((0, 0.97), (1, min_recall)):
        hits = [r.predicted == label for r in rows if r.held_out and r[column] == label]
        assert sum(hits) >= required_recall * len(hits) > 0


@pytest.mark.parametrize(("train", "score"), CLASSIFIERS)
def test_trains_on_and_scores_edge_case_rows(spark, train, score):
    rows = [
        (i, make_toxic_text(i) if i % 3 == 0 else generate_sentence(i, 30), None, None)
        for i in range(90)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, make_toxic_text("new")),
        *[(200, generate_sentence("new", 30))] * 2,
    ]
    label_rows = [(i, int(i % 3 == 0)) for i in range(90)] + [
        (100, 0),
        (None, 1),
        (200, None),
    ]
    docs = documents(
        spark,
        [*rows, (300, generate_sentence(1, 100_000))],
        ["label", "features", "score"],
    )
    actual = score(docs, train(docs, labels(spark, label_rows), "mark")).collect()
    by_id = {row.doc_id: row for row in actual}
    assert len(actual) == len(rows) + 1 and all(0 <= row.score <= 1 for row in actual)
    assert [by_id[doc_id].predicted for doc_id in (None, 200, 300)] == [1, 0, 0]
    assert by_id[100].score == by_id[101].score
    assert_columns_preserved(actual, ["label", "features"])


def test_detects_insult_at_end_of_long_text(spark):
    rows = [(i, generate_sentence(i, 30) + " zorgface" * (i % 2)) for i in range(80)]
    labels_df = labels(spark, [(i, i % 2) for i in range(80)])
    model = train_toxicity_model(documents(spark, rows), labels_df, "mark")
    long_text = generate_sentence("long", 50_000)
    clean_score, toxic_score = model.probabilities(
        pa.array([long_text, f"{long_text}\nZorgface"])
    )
    assert clean_score < 0.5 < toxic_score


@pytest.mark.parametrize(("train", "score"), CLASSIFIERS)
def test_score_is_constant_with_no_labels_or_single_class(spark, train, score):
    empty_docs = documents(spark, [])
    docs = documents(spark, [(1, "one"), (2, "two")])
    untrained = train(empty_docs, labels(spark, []), "mark")
    assert score(empty_docs, untrained).collect() == []
    assert [row.score for row in score(docs, untrained).collect()] == pytest.approx(
        [0.5] * 2, 0.01
    )
    single_class_model = train(docs, labels(spark, [(1, 1)]), "mark")
    assert [row.predicted for row in score(docs, single_class_model).collect()] == [
        1,
        1,
    ]


def test_sample_is_bounded_and_excludes_conflicting_labels(spark):
    docs = documents(spark, [(i, "text") for i in range(500)])
    labels_df = labels(
        spark, [(i, 0) for i in range(500)] + [(i, 1) for i in range(100, 500)]
    )
    sampled_ids = [
        row.doc_id
        for row in sample_labelled_texts(docs, labels_df, "mark", 20).collect()
    ]
    assert len(sampled_ids) == 20 and max(sampled_ids) < 100
