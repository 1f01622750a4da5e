"""Compare operators with naive implementations, with skew handling forced on."""

from __future__ import annotations

import random
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)
from wardsift.journeys.jobs import patient_timeline
from wardsift.operators.components import connected_components
from wardsift.operators.joins import (
    adaptive_join,
    broadcast_or_salted_join,
    tiled_join,
    with_group_aggregates,
)
from wardsift.operators.ordering import preceding_rows_window, with_preceding_aggregates
from wardsift.operators.similarity import (
    assign_lsh_buckets,
    find_shared_buckets,
    find_similar_pairs,
)
from wardsift.reports.jobs import high_cost_patients
from wardsift.sources.tables import create_literal_table


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate large tables."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def skewed(spark):
    """Return 9,000 rows, half with key 0 and a few with a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 0).when(row_id % 101 > 0, row_id % 50)
    columns = {"key": key, "payload": F.md5(row_id.cast("string"))}
    return spark.range(0, 9_000, numPartitions=8).withColumns(columns)


def get_max_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_aqe_splits_skewed_partition_in_join_with_aggregate(spark, as_if_large, skewed):
    lookup_df = skewed.groupBy("key").agg(F.max("id").alias("highest"))
    joined_df = adaptive_join(skewed, lookup_df, ["key"], "left")
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, skew_conf):
        assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("spread_by", ["id", "key"], ids=["distinct rows", "copies"])
def test_salts_join_when_lookup_exceeds_broadcast_limit(
    spark, as_if_large, skewed, spread_by
):
    df = skewed.repartition(64, "id")
    lookup_df = spark.range(40).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    broadcast_df, salted_df = (
        broadcast_or_salted_join(df, lookup_df, ["key"], spread_by, n) for n in (40, 39)
    )
    assert "Broadcast" in get_physical_plan(
        broadcast_df
    ) and "Broadcast" not in get_physical_plan(salted_df)
    assert_same_rows(salted_df, df.join(lookup_df, "key"))
    assert (
        get_max_partition_share(salted_df)
        < 0.25
        < 0.5
        < get_max_partition_share(df.join(lookup_df, "key"))
    )


def test_group_aggregates_match_window_without_partition_skew(as_if_large, skewed):
    group_key = F.when(F.col("id") < 500, -F.col("id")).otherwise(F.col("key"))
    df = skewed.withColumn("key", group_key).dropna()
    actual_df = with_group_aggregates(df, ["key"], "id", F.sum("id").alias("total"))
    expected_df = df.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    assert_same_rows(actual_df.select(expected_df.columns), expected_df)
    assert get_max_partition_share(actual_df) < 0.25


def test_tiled_join_distributes_hot_key_across_partitions(as_if_large, skewed):
    left_df = skewed.where("id < 300").drop("payload")
    right_df = left_df.withColumnRenamed("id", "other")
    joined_df = tiled_join(left_df, right_df, "key", spread_by="other", tile_rows=5)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert get_max_partition_share(joined_df) < 0.4


def test_preceding_aggregates_match_window_across_partitions(as_if_large, skewed):
    sparse_col = F.when(F.col("id") % 1_000 == 4, F.hash("id"))
    actual_df = with_preceding_aggregates(
        skewed, ["key"], [F.desc("id")], {"sum": F.col("id")}, {"max": sparse_col}
    )
    window = preceding_rows_window(["key"], [F.desc("id")])
    expected_cols = [
        F.zeroifnull(F.sum("id").over(window)),
        F.max(sparse_col).over(window),
    ]
    assert_same_rows(actual_df, skewed.select("*", *expected_cols))
    assert get_max_partition_share(actual_df.where("sum >= 0")) < 0.5


@pytest.mark.parametrize("job", [patient_timeline, high_cost_patients])
def test_ranking_jobs_handle_groups_spanning_partitions(
    spark, as_if_large, awkward_dir, job
):
    assert_matches_sql(job(spark, awkward_dir), job, awkward_dir)


@pytest.mark.parametrize("max_broadcast_rows", [100, 10_000])
def test_connected_components_on_path_star_and_cycle_graphs(spark, max_broadcast_rows):
    path = [(n, n + 1) for n in range(300)]
    star = [(n, 1_000) for n in range(1_001, 1_200)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-2, -1)]
    edges = create_literal_table(
        spark, pd.DataFrame([*path, *star, *cycle, (5_000, 5_000)])
    )
    members = {}
    for node, component in connected_components(edges, max_broadcast_rows).collect():
        members.setdefault(component, []).append(node)
    expected = [[-3, -2, -1], list(range(301)), list(range(1_000, 1_200))]
    assert sorted(map(sorted, members.values())) == expected


def test_similar_pairs_against_brute_force(spark):
    rng = random.Random(3)
    base_sets = [
        rng.sample(range(200), rng.choice([8, 10, 30, 120])) for _ in range(30)
    ]
    sets = [
        {*items[rng.randrange(3) :], *rng.sample(range(200), rng.randrange(3))}
        for items in base_sets * 4
    ]
    sets += [sets[0]] * 3 + [set(range(7)), set(range(10))]
    expected = {
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if len(x & y) / len(x | y) >= 0.7
    }
    sets_pdf = pd.DataFrame(
        {"owner": range(len(sets)), "items": list(map(sorted, sets))}
    )
    actual = collect_sorted_rows(
        find_similar_pairs(create_literal_table(spark, sets_pdf), 0.7)
    )
    assert len(actual) == len(set(actual)) >= 0.98 * len(expected) > 100
    assert set(actual) <= expected
    assert (
        collect_sorted_rows(
            find_similar_pairs(
                create_literal_table(spark, sets_pdf), 0.7, crowded_bucket=3
            )
        )
        == actual
    )


def test_common_items_do_not_create_oversized_lsh_buckets(spark):
    rng = random.Random(4_000)
    common_items = list(range(12))
    items = [
        common_items + sorted(rng.sample(range(12, 5_000), 8)) for _ in range(4_000)
    ]
    sets_df = create_literal_table(
        spark, pd.DataFrame({"owner": range(len(items)), "items": items})
    )
    bucketed_df = find_shared_buckets(
        assign_lsh_buckets(sets_df, bands=4, items_per_band=4), 0.7, first=4, limit=32
    )
    sizes = [size for _, size in bucketed_df.groupBy("bucket").count().collect()]
    assert max(sizes) <= 32
    assert sum(size * (size - 1) // 2 for size in sizes) < 10 * len(items)
