"""Tests for each pipeline stage in isolation, on edge-case and empty inputs."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_document_table,
    documents,
    generate_sentence,
)

# Names that collide with internal columns (some differ only in case) or that need quoting.
EXTRA_COLUMNS = [
    "Score",
    "predicted",
    "ROW",
    "Doc",
    "lookup_key",
    "topic",
    "cell",
    "length",
    "a.b",
    "a`b",
]
NO_VALUES = (None, None, None, None)
TWICE = (20, generate_sentence("twice", 40))
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    NO_VALUES,
    NO_VALUES,
    TWICE,
    TWICE,
    (21, generate_sentence("long", 20_000)),
]
# Synthetic toxic term.
INSULT = "zorgface"


@pytest.fixture(scope="module")
def labelled_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("labelled")
    doc_ids = range(100)
    labels = [int(i >= 70) for i in doc_ids]
    rows = [
        (i, f"{generate_sentence(i, 40)} {INSULT * label}")
        for i, label in zip(doc_ids, labels)
    ]
    pq.write_table(make_document_table(rows), data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": doc_ids, "toxic": labels}), data_dir / "labels.parquet"
    )
    return str(data_dir)


@pytest.fixture
def kept_by(spark, labelled_dir):
    """Return a function that runs a stage on ``ROWS`` plus extra rows, with null ``n_chars``."""

    def run_stage(stage, extra_rows):
        docs_df = documents(spark, ROWS + extra_rows, EXTRA_COLUMNS).withColumn(
            "n_chars", F.lit(None).cast("long")
        )
        result_df = stage(spark, docs_df, labelled_dir)
        assert result_df.dtypes == docs_df.dtypes
        rows = result_df.collect()
        assert_columns_preserved(rows, EXTRA_COLUMNS)
        return rows

    return run_stage


def count_id_text_pairs(rows):
    return Counter(row[:2] for row in rows)


def test_drop_toxic_removes_only_toxic_rows_regardless_of_id(kept_by):
    toxic_rows = [
        (doc_id, f"{generate_sentence(30, 40)} {INSULT}")
        for doc_id in (None, 20, 30, 30)
    ]
    assert count_id_text_pairs(
        kept_by(corpus_pipeline.drop_toxic, toxic_rows)
    ) == count_id_text_pairs(ROWS)


def test_dedup_lines_keeps_first_occurrence_of_multiline_block(kept_by):
    footer = "a\nb\nc"
    same_id_rows = [(40, f"x\ny\nz\n{suffix}") for suffix in ("one", "two")]
    extra_rows = [(None, footer), (30, footer), *[(31, f"own\n{footer}")] * 2]
    rows = kept_by(corpus_pipeline.dedup_lines, extra_rows + same_id_rows)
    other_rows = [row for row in rows if row.doc_id != 40]
    assert count_id_text_pairs(other_rows) == count_id_text_pairs(
        [*ROWS, (None, footer), (31, "own"), (31, "own")]
    )
    assert [
        (row.doc_id, row.n_chars) for row in other_rows if row.n_chars is not None
    ] == [(31, 3)] * 2
    assert sorted(len(row.text) for row in rows if row.doc_id == 40) == [3, 9]


def test_dedup_lines_keeps_first_occurrence_of_single_line(kept_by):
    extra_rows = [(30, "a\nb"), (31, "a\nb"), (32, "own\nb"), (33, TWICE[1])]
    rows = kept_by(corpus_pipeline.dedup_lines, extra_rows)
    assert count_id_text_pairs(rows) == count_id_text_pairs(
        [*ROWS, (30, "a\nb"), (32, "own")]
    )


def test_dedup_documents_deduplicates_repeated_rows_and_blank_texts(kept_by):
    threshold_pair = [
        (30, generate_sentence("tie", 84)),
        (31, generate_sentence("tie", 104)),
    ]
    rows = kept_by(corpus_pipeline.dedup_documents, threshold_pair)
    non_blank_rows = {row for row in ROWS if (row[1] or "").strip()}
    assert count_id_text_pairs(rows) == count_id_text_pairs(
        [(0, None), *non_blank_rows, threshold_pair[0]]
    )


def test_mix_sources_samples_duplicates_together_and_includes_null_source(kept_by):
    duplicate_rows = [(i, generate_sentence(i, 5)) for i in range(100, 200)] * 2
    null_source_rows = [
        (i, generate_sentence(i, 5), None, None) for i in range(200, 210)
    ]
    sampled_counts = count_id_text_pairs(
        kept_by(corpus_pipeline.mix_sources, duplicate_rows + null_source_rows)
    )
    assert (
        sampled_counts.items()
        <= count_id_text_pairs(ROWS + duplicate_rows + null_source_rows).items()
    )
    assert count_id_text_pairs(null_source_rows) < sampled_counts
    assert 35 < len(sampled_counts & count_id_text_pairs(duplicate_rows)) < 65


def test_every_row_is_packed(spark, labelled_dir):
    docs_df = documents(spark, ROWS, EXTRA_COLUMNS)
    pieces = corpus_pipeline.pack_sequences(spark, docs_df, labelled_dir).collect()
    assert Counter(p.doc_id for p in pieces if p.piece == 0) == Counter(
        row[0] for row in ROWS
    )
    assert [p.ids for p in pieces if p.doc_id in (None, 0, 1)] == [bytes(4)] * 4
    assert {p.length for p in pieces if p.piece > 0} == {2048}
    assert len({(p.sequence_id, p.offset) for p in pieces}) == len(pieces)
    assert max(p.offset + p.length for p in pieces) == 2048


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, labelled_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert (
        stage(spark, documents(spark, [], EXTRA_COLUMNS), labelled_dir).collect() == []
    )
