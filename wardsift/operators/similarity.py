"""Set similarity search using locality-sensitive hashing (LSH) to avoid all-pairs comparison.

Each band permutes the vocabulary and buckets every set by its first few items (bottom-k MinHash).
Sets collide only if they share all of these items, so one frequent item cannot skew a bucket.
Buckets still grow with the number of sets, so oversized buckets are split by prefix filtering:
one more item at a time, rarest first, without losing any similar pairs.
"""

from __future__ import annotations

from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.functions.logic import bit_mask
from wardsift.operators.joins import adaptive_join, tiled_join
from wardsift.sources.scratch import materialize


def find_similar_pairs(
    sets: DataFrame,
    min_jaccard: float,
    bands: int = 32,
    items_per_band: int = 4,
    crowded_bucket: int = 32,
) -> DataFrame:
    """Return similar pairs ``owner_a < owner_b`` with ``shared`` item count and exact ``jaccard``.

    ``sets`` must have one row per ``owner``, with ``items`` sorted and distinct. Identical sets
    are deduplicated before the search, and every candidate pair is verified. Sets with
    intersection size ``s`` and union size ``u`` collide in a band with probability
    ``C(s, k) / C(u, k)``, where ``k`` is ``items_per_band``. With the defaults, the false negative
    rate is at most 0.3% for sets of eight or more items with similarity 0.7.
    """
    sets = materialize(sets)
    distinct_sets = assign_lsh_buckets(sets, bands, items_per_band)
    bucketed = find_shared_buckets(
        distinct_sets, min_jaccard, items_per_band, crowded_bucket
    )
    similar_pairs = _verify_pairs(
        _find_candidate_pairs(bucketed, min_jaccard), distinct_sets, min_jaccard
    )
    identical_pairs = distinct_sets.filter(F.col("owners") > 1).select(
        "set_id", "set_id", "size", F.lit(1.0)
    )
    set_pairs = materialize(similar_pairs.union(identical_pairs))

    matched_ids = set_pairs.select(
        F.explode(F.array("set_id_a", "set_id_b")).alias("set_id")
    )
    owners = adaptive_join(
        sets, distinct_sets.join(matched_ids.distinct(), "set_id", "semi"), ["items"]
    )
    return _expand_to_owner_pairs(
        set_pairs, materialize(owners.select("set_id", "owner"))
    )


def assign_lsh_buckets(sets: DataFrame, bands: int, items_per_band: int) -> DataFrame:
    """Deduplicate sets and assign one bucket per band, using the minimum owner as ``set_id``."""
    return materialize(
        sets.groupBy("items")
        .agg(F.min("owner").alias("set_id"), F.count("*").alias("owners"))
        .withColumns({"size": F.size("items"), "bits": _item_bitmap()})
        .withColumn("buckets", _lsh_buckets(bands, items_per_band))
    )


def find_shared_buckets(
    distinct_sets: DataFrame, min_jaccard: float, first: int, limit: int
) -> DataFrame:
    """Return the members of non-singleton buckets, after splitting those larger than ``limit``.

    Similar sets have a minimum overlap, so their rarest remaining shared item must be among each
    set's few rarest. A set is assigned to a child bucket for each item in that prefix, plus an
    extra bucket if the items matched so far could be the entire overlap. A bucket is split only
    if that at least halves the pair count, which keeps clusters of highly similar sets together
    and bounds the number of iterations.
    """
    member_cols = ["set_id", "size", "bits", "bucket"]
    bucket_size = F.col("count")
    min_overlap = F.ceil(F.col("size") * min_jaccard - 1e-9).cast("int")
    offset = F.col("passed")
    ordered_hashes = F.array_union(
        _min_hashes(F.col("band"), first), _item_hashes(F.col("band"))
    )
    get_sorted_sets = cache(lambda: _sort_items_by_frequency(distinct_sets))

    def drop_singleton_buckets(entries: DataFrame) -> DataFrame:
        sizes = entries.groupBy("bucket").count().filter(bucket_size > 1)
        return materialize(adaptive_join(entries, sizes, ["bucket"]))

    entries = distinct_sets.select(
        *member_cols[:3], F.posexplode("buckets").alias("band", "bucket")
    )
    bucketed, depth, finalized = (
        drop_singleton_buckets(entries.withColumn("passed", F.lit(first))),
        first,
        [],
    )
    while not (oversized := bucketed.filter(bucket_size > limit)).isEmpty():
        prefix_length = F.greatest(
            F.col("size") - min_overlap - (offset - depth) + 1, F.lit(0)
        )
        prefix = F.slice(ordered_hashes, offset + 1, prefix_length)
        prefix = F.when(min_overlap <= depth, F.array_append(prefix, None)).otherwise(
            prefix
        )
        child_cols = {
            "parent": F.col("bucket"),
            "parent_count": bucket_size,
            "bucket": F.xxhash64("bucket", "item"),
            "passed": F.nvl2("item", offset + F.col("skipped") + 1, "size"),
        }
        children = adaptive_join(oversized, get_sorted_sets(), ["set_id"])
        children = children.select(
            "*", F.posexplode(prefix).alias("skipped", "item")
        ).withColumns(child_cols)
        children = drop_singleton_buckets(
            children.drop("items", "skipped", "item", "count")
        )
        unsplit_parents = (
            children.groupBy("parent")
            .agg(
                (2 * F.sum(bucket_size) > F.max("parent_count") ** 2).alias(
                    "is_no_gain"
                )
            )
            .filter("is_no_gain")
            .select("parent")
        )
        finalized += [
            bucketed.filter(bucket_size <= limit),
            adaptive_join(oversized, unsplit_parents.toDF("bucket"), ["bucket"]),
        ]
        bucketed, depth = (
            materialize(adaptive_join(children, unsplit_parents, ["parent"], "anti")),
            depth + 1,
        )
    return reduce(
        DataFrame.union, (df.select(member_cols) for df in [*finalized, bucketed])
    )


def _item_hashes(band: Column) -> Column:
    return F.transform("items", lambda item: F.xxhash64(band, item))


def _min_hashes(band: Column, num_hashes: int) -> Column:
    return F.slice(F.sort_array(_item_hashes(band)), 1, num_hashes)


def _lsh_buckets(bands: int, items_per_band: int) -> Column:
    def bucket_id(band: Column) -> Column:
        return F.xxhash64(_min_hashes(band, items_per_band))

    return F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), bucket_id)


def _item_bitmap() -> Column:
    """Build a 64-bit bitmap signature of a set.

    The Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference size.
    """
    empty_bitmap = F.lit(0).cast("bigint")
    return F.aggregate(
        "items", empty_bitmap, lambda acc, item: acc.bitwiseOR(bit_mask(F.hash(item)))
    )


def _sort_items_by_frequency(distinct_sets: DataFrame) -> DataFrame:
    """Sort each set's ``items`` by ascending frequency across all sets."""
    set_items = distinct_sets.select("set_id", F.explode("items").alias("item"))
    items_with_counts = adaptive_join(
        set_items, set_items.groupBy("item").count(), ["item"]
    )
    sorted_items = F.sort_array(F.collect_list(F.struct("count", "item")))
    return materialize(
        items_with_counts.groupBy("set_id").agg(sorted_items["item"].alias("items"))
    )


def _find_candidate_pairs(bucketed: DataFrame, min_jaccard: float) -> DataFrame:
    """Pair sets that share a bucket, pruning pairs whose sizes or bitmaps rule out a match."""
    left, right = (_suffix_columns(bucketed, side, keep="bucket") for side in "ab")

    size_a, size_b = F.col("size_a"), F.col("size_b")
    hamming_distance = F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b")))
    min_difference = F.greatest(hamming_distance, F.abs(size_a - size_b))
    jaccard_upper_bound = (size_a + size_b - min_difference) / (
        size_a + size_b + min_difference
    )
    return (
        tiled_join(left, right, "bucket", spread_by="set_id_b")
        .filter(
            (F.col("set_id_a") < F.col("set_id_b"))
            & (jaccard_upper_bound >= min_jaccard)
        )
        .select("set_id_a", "set_id_b")
        .distinct()
    )


def _verify_pairs(
    candidates: DataFrame, distinct_sets: DataFrame, min_jaccard: float
) -> DataFrame:
    for side in "ab":
        items = _suffix_columns(distinct_sets.select("set_id", "items"), side)
        candidates = adaptive_join(candidates, items, [f"set_id_{side}"])
    overlap = F.size(F.array_intersect("items_a", "items_b"))
    jaccard = overlap / (F.size("items_a") + F.size("items_b") - overlap)
    return candidates.filter(jaccard >= min_jaccard).select(
        "set_id_a", "set_id_b", overlap.alias("shared"), jaccard.alias("jaccard")
    )


def _expand_to_owner_pairs(set_pairs: DataFrame, owners: DataFrame) -> DataFrame:
    pairs_with_owner_a = adaptive_join(
        _suffix_columns(owners, "a"), set_pairs, ["set_id_a"]
    )
    pairs = tiled_join(
        pairs_with_owner_a,
        _suffix_columns(owners, "b"),
        "set_id_b",
        spread_by="owner_b",
    )
    is_canonical_pair = (F.col("set_id_a") != F.col("set_id_b")) | (
        F.col("owner_a") < F.col("owner_b")
    )
    return pairs.filter(is_canonical_pair).select(
        F.least("owner_a", "owner_b").alias("owner_a"),
        F.greatest("owner_a", "owner_b").alias("owner_b"),
        "shared",
        "jaccard",
    )


def _suffix_columns(df: DataFrame, suffix: str, keep: str | None = None) -> DataFrame:
    return df.toDF(
        *(name if name == keep else f"{name}_{suffix}" for name in df.columns)
    )
