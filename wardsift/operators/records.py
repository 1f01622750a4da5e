"""Record deduplication, latest-version selection and checksums.

All operators use aggregations rather than windows, so partial aggregation reduces even a very
large group of duplicates to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Hashable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.functions.records import quoted_col
from wardsift.layout import PATIENT, Dataset


def deduplicate_records(
    df: DataFrame, dataset: Dataset, *columns: Column | str
) -> DataFrame:
    """Select the record id, patient key and ``columns``, and drop duplicates.

    Rows that share a record id are assumed to be exact duplicates.
    """
    return df.select(dataset.record_id, PATIENT, *columns).distinct()


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to the ``order`` columns."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order))
    return df.groupBy(*keys).agg(latest.alias("latest")).select(*keys, "latest.*")


def compute_checksums(df: DataFrame, group: Column) -> dict[Hashable, str]:
    """Return the row count and checksum of each group.

    Both are independent of row order and include duplicates. Results are collected to the driver,
    so ``group`` must have bounded cardinality (e.g. months).
    """
    columns = [quoted_col(name) for name in df.columns]
    # xxhash64 skips nulls, so include null flags to detect a value moving between columns.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20,0)")
    return dict(
        df.groupBy(group).agg(F.concat_ws(":", F.count("*"), F.sum(row_hash))).collect()
    )
