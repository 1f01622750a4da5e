"""Tests for extendible hash sharding against a recursive reference implementation."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_sentence,
)
from tests.support import get_physical_plan
from wardsift.llm.sharding import assign_shards, lookup_by_key, write_shards

ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, *(generate_sentence(i, i % 40) for i in range(400))]),
    *[(None, "no id"), (None, "none either"), (900, "repeated " * 30)] * 2,
]


def split(rows, max_bytes, bucket=1, depth=0):
    total_bytes = sum(len((row.text or "").encode()) for row in rows)
    if total_bytes <= max_bytes or len({row.hash for row in rows}) == 1:
        return {row.hash: (bucket, depth, total_bytes) for row in rows}
    child_rows = [
        [row for row in rows if row.hash >> (63 - depth) & 1 == bit] for bit in (0, 1)
    ]
    low, high = (
        split(child_rows[bit], max_bytes, 2 * bucket + bit, depth + 1) for bit in (0, 1)
    )
    return low | high


@pytest.mark.parametrize("max_bytes", [250, 6_000, 10**9])
def test_splits_only_oversized_buckets(spark, max_bytes):
    extra_columns = ["shard", "slot", "bytes", "address"]
    sharded_df = assign_shards(
        documents(spark, ROWS, [*extra_columns, "shard_id"]), max_bytes
    )
    rows = sharded_df.withColumn("hash", F.xxhash64("doc_id")).collect()
    expected = split(rows, max_bytes)
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(ROWS)
    assert all(
        (r.shard_id, r.shard_depth, r.shard_bytes) == expected[r.hash] for r in rows
    )
    assert_columns_preserved(rows, extra_columns)
    assert "Python" not in get_physical_plan(sharded_df)


def test_written_shards_preserve_rows_and_support_key_lookups(spark, tmp_path):
    output_dir = str(tmp_path / "shards")
    written_rows = write_shards(documents(spark, ROWS), output_dir, 8_000).collect()
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(ROWS)
    assert len(list(tmp_path.glob("shards/shard_id=*"))) == len(
        {row.shard_id for row in written_rows}
    )
    assert [row.text for row in lookup_by_key(spark, output_dir, 17).collect()] == [
        ROWS[17][1]
    ]
    assert lookup_by_key(spark, output_dir, None).count() == 4


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        write_shards(documents(spark, []), str(tmp_path / "shards"), 100).collect()
        == []
    )
