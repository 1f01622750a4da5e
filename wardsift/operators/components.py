"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.operators.joins import MAX_BROADCAST_ROWS, salted_join, lanes_in_use
from wardsift.sources.scratch import materialize


def connected_components(
    edges: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Find the components of an undirected graph, given as two columns of non-null node ids.

    Returns ``node`` and ``component`` (the id of one member) for every node with an edge to
    another node. Each iteration merges every node into a hash-selected node at most two hops away,
    which removes a constant fraction of the nodes. A star or clique converges in one iteration,
    and even a long path needs only O(log n) iterations on successively smaller graphs.
    """
    graph = _normalize_edges(edges.toDF("a", "b"))
    iterations = []
    while edge_count := graph.count():
        can_broadcast = 2 * edge_count <= max_broadcast_rows
        node_mapping = materialize(
            _find_merge_targets(graph, len(iterations), can_broadcast)
        )
        graph = _normalize_edges(
            _relabel_nodes(graph, ["a", "b"], node_mapping, can_broadcast)
        )
        iterations.append((node_mapping, can_broadcast))

    labels, can_broadcast = (
        iterations.pop() if iterations else (graph.toDF("node", "component"), True)
    )
    for node_mapping, can_broadcast_mapping in reversed(iterations):
        labels = _relabel_nodes(node_mapping, ["component"], labels, can_broadcast)
        can_broadcast = can_broadcast_mapping
    return materialize(labels)


def _normalize_edges(graph: DataFrame) -> DataFrame:
    ordered = graph.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.filter(F.col("a") != F.col("b")).distinct())


def _find_merge_targets(graph: DataFrame, seed: int, can_broadcast: bool) -> DataFrame:
    """Map each node to its min-hash neighbour, or to that neighbour's own if it hashes lower."""

    def sort_key(node_col: str) -> Column:
        return F.struct(F.xxhash64(F.lit(seed), node_col), F.col(node_col).alias("id"))

    neighbours = graph.toDF("node", "near").union(graph.select("b", "a"))
    min_neighbours = neighbours.groupBy("node").agg(
        F.min(sort_key("near"))["id"].alias("near")
    )
    candidates = _relabel_nodes(
        min_neighbours.withColumn("far", F.col("near")),
        ["far"],
        min_neighbours,
        can_broadcast,
    )
    return candidates.select(
        "node", F.least(sort_key("near"), sort_key("far"))["id"].alias("component")
    )


def _relabel_nodes(
    df: DataFrame, columns: list[str], node_mapping: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Replace node ids in ``columns`` with their merge targets, leaving unmapped ids unchanged."""
    hashed = df.withColumn("row_hash", F.hash("*"))
    relabelled = hashed
    for column in columns:
        lookup = node_mapping.toDF(column, "target")
        if can_broadcast:
            relabelled = relabelled.join(F.broadcast(lookup), column, "left")
        else:
            used_salts = hashed.groupBy(column).agg(lanes_in_use("row_hash"))
            relabelled = salted_join(
                relabelled,
                lookup.join(used_salts, column),
                [column],
                "row_hash",
                "left",
            )
        relabelled = relabelled.withColumn(column, F.coalesce("target", column)).drop(
            "target"
        )
    return relabelled.select(df.columns)
