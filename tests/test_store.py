"""Tests for table storage: overwrites, partitions, upserts and failed writes."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, values
from wardsift import Store
from wardsift.sources.files import publish_json, read_json
from wardsift.sources.keyed import BucketSpec, KeyedTable
from wardsift.sources.scratch import held, materialize, get_scratch_dir


def pairs(spark, *rows):
    return spark.sql(f"VALUES {', '.join(map(str, rows))}").toDF("key", "value")


def test_table_can_be_overwritten_from_itself_and_reopened(spark, store):
    old_df = store.save("numbers", spark.range(3))
    store.write(
        "numbers", old_df.select((F.col("id") + 10).alias("id")), notes={"step": 2}
    )
    reopened_store = Store(spark, store.folder)
    assert values(reopened_store.read("numbers"), "id") == [10, 11, 12]
    assert reopened_store.notes("numbers") == {"step": 2}
    assert values(old_df, "id") == [0, 1, 2]
    assert len(reopened_store.unused_folders("numbers")) == 1


def test_failed_write_preserves_previous_version(spark, store):
    store.write("numbers", spark.range(3))
    failing_col = F.when(F.col("id") == 99, F.raise_error("stopped")).otherwise(
        F.col("id")
    )
    with pytest.raises(Exception, match="stopped"):
        store.write("numbers", spark.range(100).select(failing_col.alias("id")))
    assert values(store.read("numbers"), "id") == [0, 1, 2]


def test_replaces_only_specified_partitions(spark, store):
    store.write(
        "parts", pairs(spark, (1, "a"), (2, "b"), (11, "c")), partition_by="key"
    )
    store.append(
        "parts", pairs(spark, (1, "new")), partition_by="key", replacing=[1, 2]
    )
    assert collect_sorted_rows(store.read("parts")) == [(1, "new"), (11, "c")]


def test_escapes_special_characters_in_paths_and_column_names(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/run [1] {{a,b}} 50%")
    df = pairs(spark, ("a/b*", 1)).toDF("key", "fee.net")
    assert collect_sorted_rows(store.save("parts", df, partition_by="key")) == [
        ("a/b*", 1)
    ]


def test_read_rejects_missing_tables_and_malformed_names(store):
    with pytest.raises(FileNotFoundError):
        store.read("nothing")
    with pytest.raises(ValueError):
        store.read("../elsewhere")


def test_publish_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note.json")
    publish_json(spark, path, {"run": 1})
    with pytest.raises(FileExistsError):
        publish_json(spark, path, {"run": 2})
    assert read_json(spark, path) == {"run": 1}


@pytest.mark.parametrize(("partition_by", "batches"), [(None, 200), ("value", 20)])
def test_compacts_small_batches(spark, store, partition_by, batches):
    for i in range(batches):
        store.append_batch(
            "log", pairs(spark, (i, "a/b")), partition_by, notes={"no": i}
        )
    assert store.writes_per_partition("log").total() <= 17
    assert collect_sorted_rows(store.read("log")) == sorted(
        [(n, "a/b") for n in range(batches)], key=repr
    )
    assert store.notes("log") == {"no": batches - 1}


def test_reads_and_compacts_only_affected_bucket(spark, store):
    df = pairs(spark, *((key, 0) for key in range(40)))
    buckets = BucketSpec("key", 4)
    table = KeyedTable(
        store, "pairs", ["key"], df.schema, max_changes=1, buckets=buckets
    )
    table.replace(df)
    old_files = set(table.read().inputFiles())
    for value in (1, 2):
        table.upsert(pairs(spark, (7, value)))
    (bucket,) = buckets.touched_by(pairs(spark, (7, 0)))
    scanned_files = table.read([bucket]).inputFiles()
    changed_files = old_files ^ set(table.read().inputFiles())
    assert changed_files & old_files and all(
        f"key_bucket={bucket}" in path for path in [*scanned_files, *changed_files]
    )
    assert (7, 2) in collect_sorted_rows(table.read([bucket]))


@pytest.mark.parametrize("buckets", [None, BucketSpec("key", 2)])
def test_upserts_match_dict_semantics_across_compactions(spark, store, buckets):
    schema = pairs(spark, (0, 0)).schema
    table = KeyedTable(store, "pairs", ["key"], schema, max_changes=2, buckets=buckets)
    assert table.read().count() == 0
    expected = {}
    for changes in [
        {1: 1, 2: 1},
        {2: 2, 3: 2},
        {1: -1, 9: -1},
        {3: -1},
        {1: 5},
        {2: 6},
    ]:
        table.upsert(pairs(spark, *changes.items()), remove_if=F.col("value") < 0)
        expected = {
            key: value for key, value in (expected | changes).items() if value >= 0
        }
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert collect_sorted_rows(KeyedTable.open(store, "pairs").read()) == [
        (1, 5),
        (2, 6),
    ]


def test_stale_upsert_does_not_restore_deleted_key(spark, store):
    table = KeyedTable(
        store, "pairs", ["key"], pairs(spark, (0, 0)).schema, max_changes=1
    )
    for versions in [[(1, 1), (2, 1)], [(1, 5)], [(2, 3)], [(1, 4), (2, 2)]]:
        table.upsert_newer(
            pairs(spark, *versions), ["value"], remove_if=F.col("value") == 5
        )
    assert collect_sorted_rows(table.read()) == [(2, 3)]


def test_intermediate_results_use_shared_scratch_dir(spark):
    scratch_dir = get_scratch_dir(spark).removeprefix("file:")
    assert all(scratch_dir in path for path in materialize(spark.range(3)).inputFiles())
    with held(spark.range(3)) as materialized_df:
        path = Path(materialized_df.inputFiles()[0].removeprefix("file:"))
        assert path.exists()
    assert not path.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
