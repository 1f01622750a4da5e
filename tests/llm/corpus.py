"""Helpers for building small test corpora. All texts, labels and insults are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r ",
    "lone",
    "é è 漢字\x1f🙂\x0bx\x85y\x00",
    "x" * 5_000,
]

_SYLLABLES = "ba de ki lo mu ne pa ri so tu ve wa an el in or".split()


def generate_words(seed, n_words):
    """Generate a list of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_sentence(seed, n_words):
    return " ".join(generate_words(seed, n_words))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_document_table(rows):
    """Build an Arrow table from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return make_arrow_table(full_rows, DOCUMENT_SCHEMA)


def documents(spark, rows, extra_columns=()):
    """Build a multi-partition DataFrame from ``rows``, with ``extra_columns`` set to "mine"."""
    table = make_document_table(rows)
    for name in extra_columns:
        table = table.append_column(name, pa.array(["mine"] * len(rows), pa.string()))
    return spark.createDataFrame(table)


def assert_columns_preserved(rows, columns):
    assert rows and all(row[name] == "mine" for row in rows for name in columns)


def find_connected_components(n_nodes, edges):
    """Label each node with the smallest node id in its connected component."""
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
