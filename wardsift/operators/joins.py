"""Skew-resistant joins for data in which a few hot keys hold a large share of the rows.

- ``with_group_aggregates`` and ``salted_join`` join group aggregates back to their rows.
- ``broadcast_or_salted_join`` joins a source table to a stored lookup table of unknown size.
- ``adaptive_join`` joins pre-aggregated data and leaves skew to adaptive query execution (AQE).
- ``tiled_join`` handles many-to-many joins.

Salts are deterministic, so a retried task sends every row to the same partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.functions.logic import bit_mask

USED_SALTS = "lanes_in_use"
MAX_BROADCAST_ROWS = 500_000

_SALT_COLUMN = "join_lane"
# One salt per bit of a positive bigint. AQE splits any partition that is still too large.
_GROUP_SALT_COUNT = 63
# Salts are hashed to partitions, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 8
_MAX_HOT_KEYS = 1_000


def lanes_in_use(spread_by: str) -> Column:
    """Aggregate the salts of a group's non-null ``spread_by`` values into a bitmask."""
    return F.bit_or(
        F.when(F.isnotnull(spread_by), bit_mask(_group_salt(spread_by)))
    ).alias(USED_SALTS)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Salt ``df`` and join it to a ``lookup`` aggregated with ``lanes_in_use`` over the same rows.

    Every row is salted, and each lookup row is replicated only for the salts its key uses. This
    spreads hot keys with minimal replication of rare keys, and needs no pass to detect skew.
    """
    salt_mask = F.col(USED_SALTS)
    all_salts = F.sequence(F.lit(0), F.lit(_GROUP_SALT_COUNT - 1))
    salts = F.when(
        F.bit_count(salt_mask) == 1, F.array(F.bit_count(salt_mask - 1))
    ).otherwise(F.filter(all_salts, lambda salt: F.getbit(salt_mask, salt) == 1))
    replicated = lookup.withColumn(_SALT_COLUMN, F.explode(salts)).drop(USED_SALTS)
    salted = df.withColumn(_SALT_COLUMN, _group_salt(spread_by))
    return salted.join(replicated, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    *aggregates: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add group ``aggregates`` to each row, like a window but without moving a group to one task.

    ``keys`` and ``spread_by`` must be non-null. If ``having`` is given, only groups that satisfy
    it are kept.
    """
    groups = df.groupBy(*keys).agg(lanes_in_use(spread_by), *aggregates)
    return salted_join(
        df, groups if having is None else groups.filter(having), keys, spread_by
    )


def broadcast_or_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner join to a narrow ``lookup``, broadcasting if its row count allows and salting if not.

    Salting takes one pass to find hot keys, those that would fill at least half a partition.
    Their rows are spread across all partitions, and only their lookup rows are replicated.
    """
    if lookup.count() <= max_broadcast_rows:
        return df.join(F.broadcast(lookup), list(keys))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_support = 1 / min(2 * num_partitions, _MAX_HOT_KEYS)
    key_hash = _key_hash(df, keys)
    (hot_key_hashes,) = (
        df.select(key_hash.alias("key")).freqItems(["key"], min_support).first()
    )
    num_salts = F.when(
        key_hash.isin(hot_key_hashes), _SALTS_PER_PARTITION * num_partitions
    ).otherwise(1)
    # Include the input partition id so that exact duplicates are spread as well.
    salt = F.hash(spread_by, F.spark_partition_id())
    replicated = lookup.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        df.withColumn(_SALT_COLUMN, F.pmod(salt, num_salts))
        .join(replicated, [*keys, _SALT_COLUMN])
        .drop(_SALT_COLUMN)
    )


def adaptive_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join in a way that lets AQE broadcast a small side or split skewed partitions.

    AQE splits a skewed partition only if both sides were shuffled for this join and nothing
    downstream relies on that partitioning. A side just aggregated by ``keys`` is not reshuffled,
    so a plain join would send a hot key to a single task. Adding the key hash to the join keys
    forces a dedicated shuffle without changing the result.
    """
    key_hash = _key_hash(df, keys)
    joined = df.withColumn(_SALT_COLUMN, key_hash).join(
        lookup.withColumn(_SALT_COLUMN, key_hash), [*keys, _SALT_COLUMN], how
    )
    return joined.drop(_SALT_COLUMN)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, spread_by: str, tile_rows: int = 1_000
) -> DataFrame:
    """Perform a many-to-many inner join that spreads the output of hot keys across tasks.

    Each key's ``right`` rows are split into tiles of about ``tile_rows`` by the hash of
    ``spread_by``, and its ``left`` rows are replicated to every tile. Keys with a single tile are
    joined without replication.
    """
    hot_keys = (
        right.groupBy(key)
        .agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles"))
        .filter(F.col("tiles") > 1)
    )
    num_tiles = F.coalesce("tiles", F.lit(1))
    replicated_left = adaptive_join(left, hot_keys, [key], "left")
    replicated_left = replicated_left.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    salted_right = adaptive_join(right, hot_keys, [key], "left")
    salted_right = salted_right.withColumn(
        _SALT_COLUMN, F.pmod(F.hash(spread_by), num_tiles)
    )
    return (
        replicated_left.drop("tiles")
        .join(salted_right.drop("tiles"), [key, _SALT_COLUMN])
        .drop(_SALT_COLUMN)
    )


def _group_salt(spread_by: str) -> Column:
    return F.pmod(F.hash(spread_by), F.lit(_GROUP_SALT_COUNT))


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, casting to the types in ``df`` so that narrower types hash the same."""
    return F.hash(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
