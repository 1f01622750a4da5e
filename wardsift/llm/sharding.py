"""Partition documents into size-bounded shards using extendible hashing.

A bucket holds the documents whose key hashes share a bit prefix. All documents start in one bucket
with an empty prefix, and a bucket splits on the next bit only if it exceeds the byte limit. A
bucket's id is its prefix with a leading 1 bit, so bucket ``n`` splits into ``2n`` and ``2n + 1``,
and growing the corpus only ever splits shards. The implementation uses only DataFrame expressions.

The directory maps each non-empty hash prefix at a given depth to its bucket, resolving many splits
in one pass. Buckets that need a longer prefix are resolved in an additional, deeper directory page.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsift.llm.documents import enrich_from_lookup, unique_column_name
from wardsift.operators.joins import adaptive_join
from wardsift.sources.files import escape_glob_path
from wardsift.sources.scratch import materialize

_HASH_BITS = 62


class _DirectoryPage(NamedTuple):
    depth: int
    entries: DataFrame


def assign_shards(docs: DataFrame, max_bytes: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard_id``, ``shard_depth`` (prefix length in bits) and ``shard_bytes`` to each row.

    A document's size is the UTF-8 byte length of its text, or 0 if null or empty. Rows with the
    same key, including null keys and duplicate rows, go to the same shard and all count towards its
    size. A shard therefore exceeds ``max_bytes`` only if it holds a single key, such as one very
    long text. Empty input produces empty output. Extra columns are preserved, unless an output
    column of the same name overwrites them.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    address = _hash_address(F.col(key))
    doc_sizes = docs.select(address.alias("address"), text_bytes().alias("bytes"))

    shard_col = unique_column_name(docs, "shard")
    docs = docs.withColumn(shard_col, F.lit(None))
    for page in _build_directory(materialize(doc_sizes), max_bytes):
        docs = enrich_from_lookup(
            docs,
            _hash_prefix(address, page.depth),
            page.entries,
            lambda entry: {shard_col: F.coalesce(F.col(shard_col), entry.shard)},
        )
    fields = ("shard_id", "shard_depth", "shard_bytes")
    return docs.withColumns({name: F.col(shard_col)[name] for name in fields}).drop(
        shard_col
    )


def write_shards(
    docs: DataFrame, path: str, max_bytes: int, key: str = "doc_id"
) -> DataFrame:
    """Write Parquet partitioned by shard to the new directory ``path``, and read it back."""
    sharded_docs = assign_shards(docs, max_bytes, key)
    # Unlike a plain repartition, rebalancing lets multiple tasks write the shard of a skewed key.
    sharded_docs.hint("rebalance", "shard_id").write.partitionBy("shard_id").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(
        escape_glob_path(path)
    )


def lookup_by_key(
    spark: SparkSession, path: str, value: object, key: str = "doc_id"
) -> DataFrame:
    """Read the rows where ``key`` equals ``value``, pruning to the one shard that can hold them."""
    shards = spark.read.parquet(escape_glob_path(path))
    lookup_value = F.lit(value).cast(shards.schema[key].dataType)
    prefixes = [
        _hash_prefix(_hash_address(lookup_value), depth)
        for depth in range(_HASH_BITS + 1)
    ]
    return shards.filter(
        F.col("shard_id").isin(prefixes) & F.col(key).eqNullSafe(lookup_value)
    )


def text_bytes() -> Column:
    """Return the UTF-8 byte length of ``text``, or 0 if it is null."""
    return F.zeroifnull(F.octet_length("text")).cast("long")


def _hash_address(key: Column) -> Column:
    """Return the key's bucket id at the maximum depth."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - _HASH_BITS).bitwiseOR(
        1 << _HASH_BITS
    )


def _hash_prefix(address: Column, depth: Column | int) -> Column:
    return F.call_function("shiftright", address, F.lit(_HASH_BITS) - depth)


def _build_directory(doc_sizes: DataFrame, max_bytes: int) -> list[_DirectoryPage]:
    pages, depth = [], 0
    (largest_bytes,) = doc_sizes.agg(F.zeroifnull(F.sum("bytes"))).first()
    while largest_bytes is not None:
        # Add enough bits for uniformly distributed data, plus a margin that doubles with each page.
        margin_bits = 2 << len(pages)
        depth = min(
            depth
            + math.ceil(math.log2(max(largest_bytes / max_bytes, 1)))
            + margin_bits,
            _HASH_BITS,
        )
        entries = materialize(
            _build_directory_page(
                doc_sizes, pages[-1].depth if pages else 0, depth, max_bytes
            )
        )
        pages.append(_DirectoryPage(depth, entries.select("slot", "shard")))

        oversized = entries.filter(F.isnull("shard"))
        (largest_bytes,) = oversized.agg(F.max("bytes")).first()
        in_slot = _hash_prefix(F.col("address"), depth) == F.col("slot")
        doc_sizes = doc_sizes.join(oversized.select("slot"), in_slot, "semi")
    return pages


def _build_directory_page(
    doc_sizes: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each non-empty ``depth``-bit ``slot`` to its shallowest bucket that needs no split."""
    aggs = [
        F.sum("bytes").alias("bytes"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    ]
    address = F.col("address")
    depths = F.sequence(F.lit(min_depth), F.lit(depth))
    slot_ancestors = (
        doc_sizes.withColumns({"low": address, "high": address})
        .groupBy(_hash_prefix(address, depth).alias("slot"))
        .agg(*aggs)
        .withColumn("shard_depth", F.explode(depths))
        .withColumn("shard_id", _hash_prefix(F.col("low"), F.col("shard_depth")))
    )
    shard = F.struct("shard_id", "shard_depth", F.col("bytes").alias("shard_bytes"))
    eligible_buckets = (
        slot_ancestors.groupBy("shard_id", "shard_depth")
        .agg(*aggs)
        .filter((F.col("bytes") <= max_bytes) | (F.col("low") == F.col("high")))
        .select("shard_id", shard.alias("shard"))
    )
    entries = adaptive_join(
        slot_ancestors, eligible_buckets, ["shard_id"], "left"
    ).groupBy("slot", "bytes")
    return entries.agg(F.min("shard").alias("shard"))
