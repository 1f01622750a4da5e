"""End-to-end tests for the corpus pipeline, where each stage reads the previous one's output."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    assert_columns_preserved,
    make_document_table,
    generate_sentence,
)
from wardsift import Store

EXTRA_COLUMNS = ["score", "row", "topic", "doc", "n_removed_lines", "copies", "ids"]


def write_data_dir(data_dir, rows, labels):
    table = make_document_table(rows)
    for name in EXTRA_COLUMNS:
        table = table.append_column(name, pa.array(["mine"] * len(rows), pa.string()))
    pq.write_table(table, data_dir / "documents.parquet")
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(
        pa.table([list(labels), list(labels.values())], schema),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    footer = "first line\nsecond line\nthird line"
    article = generate_sentence("article", 200)
    rows = [
        (i, generate_sentence(i, 40), "en", "hot" if i % 4 else "rare")
        for i in range(200)
    ]
    # "zorgface" is a synthetic toxic term.
    rows += [(i, f"{generate_sentence(i, 40)} zorgface") for i in range(200, 240)]
    rows += [(300, footer), (301, f"own line\n{footer}"), (302, footer)]
    rows += [(400, article), (400, article), (401, f"{article} more"), (None, article)]
    rows += [(401, f"{article} more"), (402, f"{article} again")]
    rows += [
        (500, None, None, None),
        (501, ""),
        (502, generate_sentence("long", 3_000), "en", "hot"),
    ]
    data_dir = write_data_dir(
        tmp_path, rows, {i: int(i >= 200) for i in range(150, 230)}
    )

    pieces = (
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
        .sort("piece")
        .collect()
    )
    store = Store(spark, str(tmp_path / "out"))
    stage_dfs = [store.read(name) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(
        df.columns == [*make_document_table([]).column_names, *EXTRA_COLUMNS]
        for df in stage_dfs
    )
    non_toxic, line_deduped, doc_deduped, mixed = (df.collect() for df in stage_dfs)

    def get_dropped_ids(before, after):
        return {row[0] for row in before} - {row[0] for row in after}

    assert get_dropped_ids(rows, non_toxic) == set(range(200, 240))
    assert get_dropped_ids(non_toxic, line_deduped) == {302, 400}
    assert [(row.text, row.n_chars) for row in line_deduped if row.doc_id == 301] == [
        ("own line", 8)
    ]
    assert get_dropped_ids(line_deduped, doc_deduped) == {402, None, 501}
    assert len(doc_deduped) == len({row.doc_id for row in doc_deduped})
    assert set(mixed) < set(doc_deduped)
    rare_count, hot_count = (
        sum(row.source == source for row in mixed) for source in ("rare", "hot")
    )
    assert rare_count / 50 > 2 * hot_count / 150
    assert_columns_preserved(mixed, EXTRA_COLUMNS)

    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    assert {piece.doc_id for piece in pieces} == {row.doc_id for row in mixed}
    for row in mixed:
        token_ids = np.frombuffer(
            b"".join(p.ids for p in pieces if p.doc_id == row.doc_id), "<u4"
        )
        assert tokenizer.decode(token_ids[:-1].tolist()) == (row.text or "")


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path, [], {})).collect() == []
