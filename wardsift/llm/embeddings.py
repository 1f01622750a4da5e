"""Near-duplicate detection for embeddings, using one HNSW index per shard.

Identical vectors are first deduplicated into a single node. Each label's nodes are hash-partitioned
into shards of bounded size. Each shard is indexed, then queried with its own nodes and those of
every later shard of the label. Before each search, the beam width is doubled until a recall check
against brute force passes. Each task verifies its candidate pairs in double precision and emits
only a count and one spanning edge per node, so a dense cluster is never materialized as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.llm.documents import enrich_from_lookup
from wardsift.llm.kernels.arrays import (
    to_list_array,
    list_array_to_matrix,
    lengths_to_offsets,
)
from wardsift.llm.kernels.small_world import (
    DEGREE,
    HNSWIndex,
    layer_sizes,
    pair_cosines,
)
from wardsift.operators.components import connected_components
from wardsift.operators.joins import adaptive_join
from wardsift.sources.scratch import materialize

_SEARCH_RESULT_SCHEMA = "node long, root long, n_links long, beam int, recall double"
_RECALL_SAMPLE_SIZE = 256


@dataclass(frozen=True)
class GraphSearchConfig:
    """Cosine similarity threshold and HNSW search settings for near-duplicate detection."""

    threshold: float = 0.98
    shard_vectors: int = 32_768
    first_beam: int = 16
    min_recall: float = 0.99

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 <= self.min_recall <= 1):
            raise ValueError("threshold and min_recall must lie between 0 and 1")
        if min(self.shard_vectors, self.first_beam) < 1:
            raise ValueError("shard_vectors and first_beam must be positive")


def find_embedding_duplicates(
    vectors: DataFrame, config: GraphSearchConfig = GraphSearchConfig()
) -> DataFrame:
    """Find near-duplicates within each label, given ``vec_id``, ``embedding`` and ``label``.

    Every row is returned with ``n_links`` (the number of other rows it matches), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether that id is its own).
    ``beam`` and ``audited_recall`` are the maximum beam width and minimum recall across the
    searches involving the row.

    A row has no matches if its label is null or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions never match. The cosine threshold is
    inclusive. Duplicate rows match each other and get the same result, and ``component_id`` is
    null only if every id in the component is null. Empty input produces empty output. Extra
    columns pass through, unless overwritten by a result column of the same name.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.isnotnull("label") & is_finite & F.exists(vector, lambda value: value != 0)
    )
    node_id = F.when(is_valid, F.xxhash64("label", vector))

    nodes = materialize(
        vectors.filter(is_valid)
        .groupBy(
            node_id.alias("node"), F.xxhash64("label", F.size(vector)).alias("space")
        )
        .agg(
            F.first(vector).alias("vector"),
            F.count("*").alias("copies"),
            F.min("vec_id").cast("long").alias("first_id"),
        )
    )
    results = materialize(
        _search_all_shards(_build_shard_graphs(nodes, config.shard_vectors), config)
    )

    def build_cols(node_result: Column) -> dict[str, Column]:
        component_id = F.coalesce(
            node_result.component_id, F.col("vec_id").cast("long")
        )
        return {
            "n_links": F.zeroifnull(node_result.n_links),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col("vec_id")),
            "beam": node_result.beam,
            "audited_recall": node_result.recall,
        }

    return enrich_from_lookup(
        vectors, node_id, _aggregate_node_results(nodes, results), build_cols
    )


def _build_shard_graphs(nodes: DataFrame, shard_size: int) -> DataFrame:
    """Shard and index the nodes, adding ``shard``, ``shards`` (count per space) and ``links``."""
    shard_counts = nodes.groupBy("space").agg(
        F.ceil(F.count("*") / shard_size).alias("shards")
    )
    sharded = adaptive_join(nodes.drop("first_id"), shard_counts, ["space"])
    sharded = sharded.withColumn("shard", F.pmod("node", "shards"))
    schema = sharded.withColumn("links", F.lit(None).cast("array<int>")).schema
    return materialize(
        sharded.groupBy("space", "shard").applyInArrow(_build_graph, schema)
    )


def _search_all_shards(graphs: DataFrame, config: GraphSearchConfig) -> DataFrame:
    """Search every shard pair in a space, including self-pairs; emit one row per node and pair."""
    replicated = graphs.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    pair_cols = {
        "indexed": F.least("shard", "other"),
        "asking": F.greatest("shard", "other"),
    }
    return (
        replicated.withColumns(pair_cols)
        .groupBy("space", "indexed", "asking")
        .applyInArrow(lambda table: _search_shard(table, config), _SEARCH_RESULT_SCHEMA)
    )


def _aggregate_node_results(nodes: DataFrame, search_results: DataFrame) -> DataFrame:
    totals = search_results.groupBy("node").agg(
        F.sum("n_links").alias("n_links"),
        F.max("beam").alias("beam"),
        F.min("recall").alias("recall"),
    )
    with_component = (
        totals.join(nodes.select("node", "copies", "first_id"), "node")
        .join(
            connected_components(search_results.select("node", "root")), "node", "left"
        )
        .withColumn("component", F.coalesce("component", "node"))
        .withColumn("n_links", F.col("n_links") + F.col("copies") - 1)
    )
    component_ids = with_component.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    results = adaptive_join(with_component, component_ids, ["component"])
    return results.select("node", "n_links", "component_id", "beam", "recall")


def _unit_vectors(shard: pa.Table) -> np.ndarray:
    vectors = list_array_to_matrix(shard["vector"])
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _get_link_layout(num_nodes: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the link count per node and each layer's indices into the flattened link array.

    Each node stores its links starting from the bottom layer.
    """
    sizes = layer_sizes(num_nodes)
    counts = DEGREE * sum(np.arange(num_nodes) < size for size in sizes)
    base_indices = lengths_to_offsets(counts)[:, None] + np.arange(DEGREE)
    levels = reversed(range(len(sizes)))
    return counts, [
        base_indices[:size] + DEGREE * level for size, level in zip(sizes, levels)
    ]


def _build_graph(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("node")
    counts, layer_indices = _get_link_layout(len(shard))
    links = np.empty(counts.sum(), np.int32)
    for idx, layer in zip(layer_indices, HNSWIndex.build(_unit_vectors(shard)).layers):
        links[idx] = layer
    return shard.append_column("links", to_list_array(links, counts))


def _search_shard(table: pa.Table, config: GraphSearchConfig) -> pa.Table:
    """Query the lower-numbered shard's index with the higher-numbered shard's vectors."""
    table = table.sort_by([("shard", "ascending"), ("node", "ascending")])
    num_indexed = pc.sum(pc.equal(table["shard"], table["indexed"])).as_py()
    query_offset = num_indexed % len(table)
    vectors = _unit_vectors(table)
    copies = table["copies"].to_numpy()
    links = table["links"].combine_chunks().flatten().to_numpy()
    graph = HNSWIndex(
        vectors[:num_indexed], [links[idx] for idx in _get_link_layout(num_indexed)[1]]
    )
    finder = _NeighborFinder(graph, vectors[:num_indexed], config)
    beam, recall = finder.audited_beam(vectors[query_offset:])

    n_links = np.zeros(len(table), np.int64)
    roots = np.arange(len(table))
    for query_idx, node_idx in finder.links(
        vectors[query_offset:], beam, are_nodes=not query_offset
    ):
        # Pairs within a shard are found in both directions; keep the one queried by the later node.
        is_later = query_offset + query_idx > node_idx
        a = query_offset + query_idx[is_later]
        b = node_idx[is_later]
        np.add.at(n_links, a, copies[b])
        np.add.at(n_links, b, copies[a])
        roots = _union_pairs(roots, a, b)
    return pa.table(
        {
            "node": table["node"],
            "root": table["node"].take(roots),
            "n_links": n_links,
            "beam": np.full(len(table), beam, np.int32),
            "recall": np.full(len(table), recall),
        }
    )


@dataclass(frozen=True)
class _NeighborFinder:
    """Neighbor search over a shard's HNSW index, verified against double-precision vectors."""

    graph: HNSWIndex
    vectors: np.ndarray
    search: GraphSearchConfig

    def links(
        self, queries: np.ndarray, beam: int, are_nodes: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, node) index pairs verified to meet the similarity threshold."""
        threshold = self.search.threshold
        # The path to a match may pass through nodes slightly below the threshold.
        relaxed_threshold = threshold - min(1 - threshold, 0.05) - 1e-4
        for query_idx, node_idx in self.graph.within(
            queries, relaxed_threshold, beam, are_nodes
        ):
            is_match = (
                pair_cosines(queries, self.vectors, query_idx, node_idx) >= threshold
            )
            yield query_idx[is_match], node_idx[is_match]

    def audited_beam(self, queries: np.ndarray) -> tuple[int, float]:
        """Double the beam width until it meets the target recall; return the width and recall.

        Doubling also stops once the width reaches twice the shard size. True matches may be too
        rare to appear in a query sample, so recall is also checked on synthetic probes: indexed
        vectors perturbed to just within the similarity threshold.
        """
        samples = [
            _strided_sample(queries),
            self._tilted(_strided_sample(self.vectors)),
        ]
        beam = self.search.first_beam
        while True:
            recall = min(self._recall(sample, beam) for sample in samples)
            if recall >= self.search.min_recall or beam >= 2 * len(self.vectors):
                return beam, recall
            beam *= 2

    def _recall(self, queries: np.ndarray, beam: int) -> float:
        """Return the mean recall against brute force over queries with at least one true match."""
        expected = np.count_nonzero(
            queries @ self.vectors.T >= self.search.threshold, axis=1
        )
        found = sum(
            np.bincount(idx, minlength=len(queries))
            for idx, _ in self.links(queries, beam)
        )
        return (
            float(np.mean(found[expected > 0] / expected[expected > 0]))
            if expected.any()
            else 1.0
        )

    def _tilted(self, vectors: np.ndarray) -> np.ndarray:
        orthogonal = np.random.default_rng(0).normal(size=vectors.shape)
        orthogonal -= vectors * np.sum(orthogonal * vectors, axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(1e-12)
        angle = 0.999 * np.arccos(self.search.threshold)
        return np.cos(angle) * vectors + np.sin(angle) * orthogonal


def _strided_sample(vectors: np.ndarray) -> np.ndarray:
    return vectors[:: -(-len(vectors) // _RECALL_SAMPLE_SIZE)]


def _union_pairs(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge pairs with vectorized union-find. ``roots`` is fully compressed on input and output."""
    while len(unmerged := np.flatnonzero(roots[a] != roots[b])):
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((compressed := roots[roots]) != roots).any():
            roots = compressed
    return roots
