"""Test embedding deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import assert_columns_preserved, find_connected_components
from wardsift.llm.embeddings import GraphSearchConfig, find_embedding_duplicates


def embeddings(spark, rows, extra_columns=()):
    column_types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    }
    schema = pa.schema(column_types | dict.fromkeys(extra_columns, pa.string()))
    records = [
        dict(zip(column_types, row)) | dict.fromkeys(extra_columns, "mine")
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


@pytest.mark.parametrize(
    "search", [GraphSearchConfig(), GraphSearchConfig(shard_vectors=300, first_beam=1)]
)
def test_links_and_components_match_brute_force(spark, search):
    noise = np.random.default_rng(3).normal
    base = noise(size=(1_000, 32))
    near_duplicates = base[:200] + noise(0, 0.17, (200, 32))
    cluster = base[-1] + noise(0, 0.12, (400, 32))
    chain = base[-2] + noise(0, 0.1, (60, 32)).cumsum(axis=0)
    vectors = np.vstack(
        [base, 3 * near_duplicates, cluster, chain, cluster[:2].repeat(20, 0)]
    )
    vectors = vectors.astype(np.float32).astype(np.float64)
    labels = np.arange(len(vectors)) % 2

    df = embeddings(spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    rows = sorted(find_embedding_duplicates(df, search).collect())
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels == labels[:, None])
        & ~np.eye(len(normalized), dtype=bool)
    )
    degrees = np.array([row.n_links for row in rows])
    true_degrees = adjacency.sum(axis=1)
    expected = find_connected_components(len(normalized), np.argwhere(adjacency))
    assert (degrees <= true_degrees).all()
    assert (
        degrees.sum() >= 0.99 * true_degrees.sum()
        and degrees[:200].sum() >= 0.97 * true_degrees[:200].sum()
    )
    assert (
        np.mean(
            [
                row.component_id == expected_id
                for row, expected_id in zip(rows, expected)
            ]
        )
        >= 0.995
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)
    assert all(row.audited_recall >= search.min_recall and row.beam > 1 for row in rows)


def test_handles_invalid_vectors_null_ids_duplicate_rows_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 1),
        (23, [1.0], 0),
    ]
    linked_rows = [
        (None, [1.0, 0.0], 0),
        (30, [3e38, 1e36], 0),
        *[(31, [1e-44, 0.0], 0)] * 2,
    ]
    df = embeddings(spark, rows + linked_rows, ["node", "vector", "n_links"])
    actual = find_embedding_duplicates(df).sort("vec_id").collect()
    assert [
        (row.vec_id, row.n_links, row.component_id, row.kept) for row in actual
    ] == [
        (None, 3, 30, False),
        *((vec_id, 0, vec_id, True) for vec_id, *_ in rows),
        (30, 3, 30, True),
        *[(31, 3, 30, False)] * 2,
    ]
    assert_columns_preserved(actual, ["node", "vector"])


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(embeddings(spark, [])).collect() == []
