"""Conventions and helpers shared by all corpus operators.

- A corpus has an integer ``doc_id`` and a string ``text``. Null text is treated as empty.
- A word is a sequence of characters other than ASCII whitespace (space, tab, line and page breaks).
- Results are joined back to their rows on id *and* text, so ids may be null or duplicated.
- Other columns pass through unchanged, unless overwritten by a result column of the same name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def split_words(text: Column | str) -> Column:
    """Split text into words, returning an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def sanitized_text() -> Column:
    """Return ``text`` with null as empty and invalid UTF-8 replaced, so Python can decode it."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def document_key() -> Column:
    """Build a null-safe join key from the id and text hash. Keys sort by id, nulls first."""
    fields = [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]
    return F.struct(*fields)


def uniform_hash(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 16) / 2.0**48


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even in higher-order functions."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def enrich_from_lookup(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    build_cols: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``lookup``, matching ``key`` to its first column, and add the derived columns.

    ``build_cols`` receives the matching lookup row as a struct, or null if there is no match. The
    join uses a dedicated key that no other step partitions by, so Spark is free to split skewed
    partitions.
    """
    join_key = unique_column_name(df, "lookup_key")
    match_col = unique_column_name(df, "lookup_row")
    lookup_key = F.col(lookup.columns[0])
    lookup_structs = lookup.select(
        F.struct(lookup_key.alias("key")).alias(join_key),
        F.struct("*").alias(match_col),
    )
    joined = df.withColumn(join_key, F.struct(key.alias("key"))).join(
        lookup_structs, join_key, "left"
    )
    return joined.withColumns(build_cols(F.col(match_col))).drop(join_key, match_col)
