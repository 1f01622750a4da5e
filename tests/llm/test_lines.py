"""Test line deduplication against a reference implementation that tracks every run of lines."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_document_table,
    documents,
    generate_sentence,
)
from tests.support import assert_matches_sql
from wardsift.llm.documents import WHITESPACE
from wardsift.llm.jobs import line_dedup
from wardsift.llm.lines import remove_repeated_lines


def filled_lines(text):
    return [line for raw in (text or "").split("\n") if (line := raw.strip(WHITESPACE))]


def reference_line_dedup(texts, min_run):
    seen = set()
    for lines in map(filled_lines, texts):
        removed = set()
        for start in range(len(lines) - min_run + 1):
            if (run := tuple(lines[start : start + min_run])) in seen:
                removed.update(range(start, start + min_run))
            seen.add(run)
        yield [line for i, line in enumerate(lines) if i not in removed], len(removed)


@pytest.mark.parametrize(("min_run", "gram_lines"), [(3, 2), (4, 1), (1, 1)])
def test_removes_duplicate_runs_after_first_occurrence(spark, min_run, gram_lines):
    rng = random.Random(2)
    common_lines = ["", " a", "a\r", *"bcdefghi"]
    texts = [
        "\n".join(rng.choices(common_lines, k=rng.randrange(20))) for _ in range(80)
    ]
    texts += [*EDGE_CASE_TEXTS, "\n".join(f"line {i % 19_000}" for i in range(20_000))]
    result_df = remove_repeated_lines(
        documents(spark, list(enumerate(texts))), min_run, gram_lines
    )
    rows = sorted(result_df.collect())
    expected = list(reference_line_dedup(texts, min_run))
    assert [(filled_lines(row.text), row.n_removed_lines) for row in rows] == expected
    assert all(
        row.text == text for row, text in zip(rows, texts) if not row.n_removed_lines
    )


def test_handles_null_ids_duplicate_rows_blank_lines_and_column_collisions(spark):
    rows = [
        (None, "a\nb\nc"),
        (1, "x\n\na\n\nb\nc\n\ny"),
        (2, "d\ne\nf"),
        (2, "d\ne\nf"),
    ]
    extra_columns = ["doc", "line", "lookup_row"]
    docs = documents(spark, [*rows, (3, "d\ne\nf")], [*extra_columns, "removed_runs"])
    actual = remove_repeated_lines(docs).sort("doc_id").collect()
    assert [row.text for row in actual] == [
        "a\nb\nc",
        "x\n\n\ny",
        "d\ne\nf",
        "d\ne\nf",
        "",
    ]
    assert actual[1].removed_runs == [(1, 4)]
    assert_columns_preserved(actual, extra_columns)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_job_removes_one_and_two_line_duplicates(spark, tmp_path):
    long_line = generate_sentence("long", 125)
    texts = [
        f"{long_line}\na\nb",
        long_line,
        "a\n\nb",
        f"c\n{long_line}\nd",
        "e\na\nb\nf",
        "g\ng",
    ]
    pq.write_table(
        make_document_table(list(enumerate(texts))), tmp_path / "documents.parquet"
    )
    rows = sorted(line_dedup(spark, str(tmp_path)).collect())
    assert [row.text for row in rows] == [texts[0], "", "", "c\nd", "e\nf", "g"]
    assert [row.n_removed_lines for row in rows] == [0, 1, 2, 1, 2, 1]


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(line_dedup(spark, sample_dir), line_dedup, sample_dir)
