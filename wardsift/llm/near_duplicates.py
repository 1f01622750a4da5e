"""Near-duplicate document clustering using LSH over banded DartMinHash signatures.

Texts whose signatures match in a band share a bucket. The clusters equal those of an all-pairs
comparison within each bucket, without its quadratic cost on many copies or common passages:

1. Compare each text with one central text from its buckets. This groups copies into an initial
   cluster (``family``) with one comparison per member, and resolves single-cluster buckets.
2. In the remaining buckets, compare only texts from different clusters.
3. Replace the oversized ones with buckets keyed by their texts' rarest shingles. This prefix
   filtering loses no matches, since similar texts must share one of these shingles (Bayardo, Ma
   and Srikant, WWW 2007).

Every match is verified against the full texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardsift.llm.documents import enrich_from_lookup, document_key, unique_column_name
from wardsift.llm.kernels.arrays import matrix_to_list_array, salt_hashes
from wardsift.llm.kernels.darts import (
    build_shingle_sets,
    compute_signatures,
    weighted_jaccard,
)
from wardsift.llm.kernels.words import iter_text_chunks
from wardsift.operators.components import connected_components
from wardsift.operators.joins import adaptive_join, tiled_join
from wardsift.sources.scratch import materialize

# Relax pruning bounds by this factor so that rounding errors cannot drop a true match.
_TOLERANCE_FACTOR = 1 - 1e-9
# Short texts need as many darts as long ones, so also cap the number of texts per chunk.
_TEXTS_PER_CHUNK = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if the weighted Jaccard similarity of their ``shingle_words``-word
    shingles is at least ``threshold``, with shingles weighted by occurrence count. With the default
    bands, 6 in 100,000 pairs share no bucket at similarity 0.8, and 3 in 100 billion at 0.9.
    ``crowded_bucket`` affects only performance.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    crowded_bucket: int = 16

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must lie above 0 and up to 1")
        if min(self.shingle_words, self.bands, self.band_size) < 1:
            raise ValueError("shingle_words, bands and band_size must be positive")

    def is_enough(
        self, overlap: Column, weight: Column, other_weight: Column
    ) -> Column:
        """Check whether texts of these weights can reach the threshold with at most ``overlap``."""
        return overlap * (1 + self.threshold) >= _TOLERANCE_FACTOR * self.threshold * (
            weight + other_weight
        )


def cluster_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add the cluster's ``class_id`` and ``class_size``, and a ``kept`` flag, to every row.

    A cluster is a connected component of the near-duplicate graph. The document with the smallest
    id provides the ``class_id`` and is kept; ``class_size`` is the cluster's row count. A text
    shorter than a shingle matches only texts with the same words, so null, empty and blank texts
    form one cluster. Texts are compared in full, and empty input produces empty output.

    A null id is kept only if its cluster has no other id. Ties between different texts with the
    same id go to the smaller hash, and rows with the same id and text get the same result. Extra
    columns pass through, but are overwritten by output columns of the same name.
    """

    def build_output_columns(match: Column) -> dict[str, Column]:
        return {
            "class_id": match.keeper.doc_id,
            "class_size": match.class_size,
            "kept": match.keeper == match.doc,
        }

    return enrich_from_lookup(
        docs, document_key(), _build_clusters(docs, likeness), build_output_columns
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per ``cluster_near_duplicates`` cluster, with columns unchanged."""
    key_col = unique_column_name(docs, "doc")
    representatives = _build_clusters(docs, likeness).filter(
        F.col("doc") == F.col("keeper")
    )
    distinct_docs = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return distinct_docs.join(
        representatives.select(F.col("doc").alias(key_col)), key_col, "semi"
    ).drop(key_col)


def _build_clusters(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each ``doc`` with its cluster's representative (``keeper``) and ``class_size``."""
    # Identical texts share one graph node, keyed by their hash.
    key = document_key()
    texts = docs.select(key.alias("doc"), "text", key.text_hash.alias("node"))
    schema = texts.drop("text").schema.toDDL() + ", weight double, buckets array<long>"
    signatures = materialize(
        texts.mapInArrow(partial(_compute_signatures, likeness=likeness), schema)
    )
    candidates = materialize(_find_candidates(signatures, texts))

    initial_clusters = connected_components(
        _verify_pairs(_pair_with_bucket_centers(candidates), candidates, likeness)
    )
    members = _with_component_label(candidates, "node", initial_clusters, "family")
    edges = _verify_pairs(
        _find_cross_cluster_pairs(members, likeness), candidates, likeness
    )
    cluster_edges = _with_component_label(
        _with_component_label(edges, "a", initial_clusters, "a"),
        "b",
        initial_clusters,
        "b",
    )

    assignments = signatures.groupBy("doc", "node").count()
    assignments = _with_component_label(assignments, "node", initial_clusters, "class")
    assignments = _with_component_label(
        assignments, "class", connected_components(cluster_edges), "class"
    )
    clusters = assignments.groupBy("class").agg(
        F.min(F.struct(F.isnull("doc.doc_id"), "doc")).doc.alias("keeper"),
        F.sum("count").alias("class_size"),
    )
    return adaptive_join(assignments, clusters, ["class"]).select(
        "doc", "keeper", "class_size"
    )


def _with_component_label(
    df: DataFrame, node_col: str, components: DataFrame, label_col: str
) -> DataFrame:
    """Set ``label_col`` to the component of ``node_col``, or to the node itself if it is isolated."""
    return enrich_from_lookup(
        df,
        F.col(node_col),
        components,
        lambda match: {label_col: F.coalesce(match.component, node_col)},
    )


def _filter_mixed_buckets(
    entries: DataFrame, value_col: str, *aggregates: Column
) -> DataFrame:
    """Keep entries of buckets where ``value_col`` varies, adding ``size`` and ``aggregates``."""
    is_mixed = (F.min(value_col) != F.max(value_col)).alias("is_mixed")
    bucket_stats = entries.groupBy("bucket").agg(
        is_mixed, F.count("*").alias("size"), *aggregates
    )
    return adaptive_join(
        entries, bucket_stats.filter("is_mixed").drop("is_mixed"), ["bucket"]
    )


def _explode_buckets(texts: DataFrame, *columns: str) -> DataFrame:
    return texts.select("node", *columns, F.explode("buckets").alias("bucket"))


def _find_candidates(signatures: DataFrame, texts: DataFrame) -> DataFrame:
    """Return texts that share ``buckets`` with others; ``centrality`` sums those buckets' sizes."""
    shared_buckets = (
        _filter_mixed_buckets(_explode_buckets(signatures, "weight"), "node")
        .groupBy("node", "weight")
        .agg(F.collect_set(F.struct("bucket", "size")).alias("shared"))
    )
    centrality = F.aggregate(
        "shared.size", F.lit(0).cast("long"), lambda acc, size: acc + size
    )
    candidates = shared_buckets.select(
        "node",
        "weight",
        F.col("shared.bucket").alias("buckets"),
        centrality.alias("centrality"),
    )
    return candidates.join(
        texts.select("node", "text").dropDuplicates(["node"]), "node"
    )


def _pair_with_bucket_centers(candidates: DataFrame) -> DataFrame:
    """Pair each text with the other text that most often has the top centrality in its buckets."""
    center = F.max(F.struct("centrality", "node")).node.alias("centre")
    return (
        _filter_mixed_buckets(
            _explode_buckets(candidates, "centrality"), "node", center
        )
        .filter(F.col("node") != F.col("centre"))
        .groupBy(F.col("node").alias("a"))
        .agg(F.mode("centre", deterministic=True).alias("b"))
    )


def _find_cross_cluster_pairs(
    members: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return all pairs from different clusters that share a bucket and pass the pruning bounds."""
    member_cols = ["weight", "centrality", "family"]
    in_center_cluster = F.col("family") == F.col("main_family")
    unresolved = _filter_mixed_buckets(
        _explode_buckets(members, *member_cols), "family", _center_cluster()
    )
    unresolved = materialize(unresolved)
    is_oversized = F.col("size") > likeness.crowded_bucket

    # A cluster that is central in all its oversized buckets is passive: it need not probe, because
    # the other clusters' probes will find it.
    cluster_roles = unresolved.filter(is_oversized).groupBy("family")
    cluster_roles = cluster_roles.agg(F.bool_and(in_center_cluster).alias("is_passive"))
    oversized_bucket_members = members.join(
        unresolved.filter(is_oversized), "node", "semi"
    )
    rare_shingles, passive_shingles = _index_rare_shingles(
        adaptive_join(
            oversized_bucket_members.select("node", *member_cols, "text"),
            cluster_roles,
            ["family"],
        ),
        likeness,
    )
    small_buckets = unresolved.filter(~is_oversized).withColumn(
        "overlap", F.col("weight")
    )
    probes = rare_shingles.unionByName(small_buckets.drop("size"))

    def build_join_key(with_passive: Column | bool) -> Column:
        return F.xxhash64("bucket", F.lit(with_passive)).alias("meeting")

    # Probing texts join to passive texts. Two probing texts join only if at least one is outside
    # the bucket's central cluster.
    payload_cols = ["node", "family", "weight", "overlap"]
    probe_keys = F.explode(
        F.array_distinct(
            F.array(build_join_key(True), build_join_key(in_center_cluster))
        )
    )
    probe_side = probes.select(
        probe_keys.alias("meeting"), F.struct(*payload_cols).alias("other")
    )
    index_side = probes.select(build_join_key(False), *payload_cols)
    index_side = index_side.union(
        passive_shingles.select(build_join_key(True), *payload_cols)
    )
    overlap = F.least("overlap", "other.overlap")
    node_cols = ("node", "other.node")
    return (
        tiled_join(probe_side, index_side, "meeting", "node")
        .filter(F.col("family") != F.col("other.family"))
        .filter(likeness.is_enough(overlap, F.col("weight"), F.col("other.weight")))
        .select(F.least(*node_cols).alias("a"), F.greatest(*node_cols).alias("b"))
        .distinct()
    )


def _index_rare_shingles(
    members: DataFrame, likeness: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Index probing texts by their rarest shingles, and passive texts by the probed shingles.

    The ``overlap`` of two texts is bounded by the total weight of the shingles at least as frequent
    as their rarest shared one. Shingles unique to one cluster cannot add to cross-cluster overlap.
    """
    schema = members.drop("text").schema.toDDL() + ", bucket long, occurrences long"
    explode_fn = partial(_explode_shingles, size=likeness.shingle_words)
    shingles = materialize(members.repartition("node").mapInArrow(explode_fn, schema))

    overlap = F.col("overlap")
    weight = F.col("weight")
    frequency_window = Window.partitionBy("node").orderBy(F.desc("size"), "bucket")
    rare_shingles = materialize(
        _filter_mixed_buckets(shingles, "family", F.min(weight).alias("lightest"))
        .filter(~F.col("is_passive"))
        .withColumn("overlap", F.sum("occurrences").over(frequency_window))
        .filter(overlap >= _TOLERANCE_FACTOR * likeness.threshold * weight)
        .filter(likeness.is_enough(overlap, weight, F.col("lightest")))
        .drop("size", "lightest", "occurrences", "is_passive")
    )
    probed_buckets = rare_shingles.groupBy("bucket").agg(_center_cluster())
    passive_shingles = materialize(
        adaptive_join(shingles.filter("is_passive"), probed_buckets, ["bucket"], "semi")
    )
    return adaptive_join(
        rare_shingles, probed_buckets, ["bucket"]
    ), passive_shingles.withColumn("overlap", weight)


def _center_cluster() -> Column:
    """Return an aggregate expression for the cluster of a bucket's most central text."""
    return F.max(F.struct("centrality", "family")).family.alias("main_family")


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep the pairs ``a``, ``b`` whose full texts meet the similarity threshold."""
    texts = candidates.select("node", "weight", "text")
    pairs = adaptive_join(pairs, texts.toDF("b", "other_weight", "other_text"), ["b"])
    pairs = adaptive_join(pairs, texts.toDF("a", "weight", "text"), ["a"])
    weights = F.col("weight"), F.col("other_weight")
    return (
        pairs.filter(likeness.is_enough(F.least(*weights), *weights))
        .select("a", "b", "text", "other_text")
        .mapInArrow(partial(_filter_similar_pairs, likeness=likeness), "a long, b long")
    )


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    num_hashes = likeness.bands * likeness.band_size
    for chunk in iter_text_chunks(batches):
        for start in range(0, len(chunk), _TEXTS_PER_CHUNK):
            batch = chunk.slice(start, _TEXTS_PER_CHUNK)
            shingle_sets = build_shingle_sets(batch["text"], likeness.shingle_words)
            salted_hashes = salt_hashes(
                compute_signatures(shingle_sets, num_hashes), np.arange(num_hashes)
            )
            buckets = salted_hashes.reshape(len(batch), likeness.bands, -1).sum(axis=2)
            yield (
                batch.drop_columns("text")
                .append_column("weight", pa.array(shingle_sets.totals()))
                .append_column("buckets", matrix_to_list_array(buckets.view(np.int64)))
            )


def _explode_shingles(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_chunks(batches):
        shingle_sets = build_shingle_sets(batch["text"], size)
        yield (
            batch.drop_columns("text")
            .take(shingle_sets.owners)
            .append_column("bucket", pa.array(shingle_sets.elements.view(np.int64)))
            .append_column("occurrences", pa.array(shingle_sets.weights))
        )


def _filter_similar_pairs(
    batches: Iterable[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_chunks(batches):
        shingle_sets = (
            build_shingle_sets(batch[column], likeness.shingle_words)
            for column in ("text", "other_text")
        )
        yield batch.select(["a", "b"]).filter(
            weighted_jaccard(*shingle_sets) >= likeness.threshold
        )
