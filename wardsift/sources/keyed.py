"""Upserts and deletes by key on a stored table."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardsift.functions.logic import null_as_false
from wardsift.operators.records import get_latest_per_key
from wardsift.sources.store import Metadata, Store
from wardsift.sources.tables import create_empty_table

BUCKET_COLUMN = "key_bucket"

_CHANGE_NO_COLUMN = "change_no"
_TOMBSTONE_COLUMN = "is_removal"
_KEEPS_TOMBSTONES = "keeps_removals"


class BucketSpec(NamedTuple):
    """Hash partitioning into a fixed number of buckets, so that key lookups read few files."""

    column: str
    count: int

    def number(self) -> Column:
        """Return an expression for each row's bucket number."""
        return F.pmod(F.hash(self.column), F.lit(self.count)).alias(BUCKET_COLUMN)

    def touched_by(self, df: DataFrame) -> list[int]:
        """Return the distinct bucket numbers for the keys in ``df``."""
        return [row[0] for row in df.select(self.number()).distinct().collect()]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per non-null key.

    Changes are appended and take precedence at read time, so an upsert writes only the changed
    rows. Each bucket (or the whole table, if unbucketed) is compacted after ``max_changes``
    upserts. The bucket column value for a given key must never change.
    """

    store: Store
    name: str
    keys: list[str]
    schema: StructType
    max_changes: int = 16
    buckets: BucketSpec | None = None

    @classmethod
    def open(cls, store: Store, name: str) -> KeyedTable:
        """Open an existing table using its stored keys and schema."""
        df, metadata = store.read_with_notes(name, partitions=[])
        buckets = metadata.get("buckets") and BucketSpec(*metadata["buckets"])
        schema = df.drop(_CHANGE_NO_COLUMN, _TOMBSTONE_COLUMN, BUCKET_COLUMN).schema
        return cls(store, name, metadata["keys"], schema, buckets=buckets)

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self.store.version(self.name) > 0

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to ``buckets``. A missing table is empty."""
        if not self.exists():
            return create_empty_table(self.store.spark, self.schema)
        return (
            self._last_changes(buckets)
            .filter(~F.col(_TOMBSTONE_COLUMN))
            .select(self.schema.names)
        )

    def replace(self, df: DataFrame, notes: Metadata | None = None) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        notes = self._notes(notes or {}, change_no=0)
        self.store.write(
            self.name, self._marked(df, 0, None), self._partition_by(), notes
        )

    def upsert(
        self,
        df: DataFrame,
        remove_if: Column | None = None,
        notes: Metadata | None = None,
    ) -> None:
        """Atomically upsert one row per key, deleting the keys where ``remove_if`` is true."""
        write_counts = self.store.writes_per_partition(self.name)
        if buckets_to_compact := [
            bucket for bucket, count in write_counts.items() if count > self.max_changes
        ]:
            self.compact(buckets_to_compact)
        previous_metadata = self.store.notes(self.name)
        change_no = previous_metadata.get(_CHANGE_NO_COLUMN, -1) + 1
        notes = self._notes({**previous_metadata, **(notes or {})}, change_no)
        changes = self._marked(df, change_no, remove_if)
        self.store.append(self.name, changes, self._partition_by(), notes)

    def upsert_newer(
        self, versions: DataFrame, order: Sequence[str], remove_if: Column | None = None
    ) -> None:
        """Upsert each key's latest version by ``order``, unless the stored one is at least as new.

        Deletes are retained as versioned tombstones, so out-of-order and duplicate deliveries
        produce the same final table.
        """
        latest = get_latest_per_key(versions, self.keys, order)
        if self.exists():
            version_key = F.struct(*order)
            stored_versions = self._last_changes().select(
                *self.keys, version_key.alias("applied")
            )
            is_newer = F.isnull("applied") | (version_key > F.col("applied"))
            latest = latest.join(stored_versions, self.keys, "left").filter(is_newer)
        self.upsert(latest, remove_if, {_KEEPS_TOMBSTONES: True})

    def differences(self, df: DataFrame) -> DataFrame:
        """Return the keys where ``df`` differs from the table, with the ``old`` and ``new`` row."""
        row_struct = F.struct(*self.schema.names)
        existing = self.read().select(*self.keys, row_struct.alias("old"))
        joined = existing.join(
            df.select(*self.keys, row_struct.alias("new")), self.keys, "full"
        )
        return joined.filter(~F.col("old").eqNullSafe(F.col("new")))

    def apply(self, differences: DataFrame) -> None:
        """Atomically apply ``differences`` so the table matches the data it was compared with."""
        new_row = F.col("new")
        value_cols = [
            new_row[name].alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        self.upsert(
            differences.select(*self.keys, *value_cols, new_row),
            remove_if=new_row.isNull(),
        )

    def compact(self, buckets: Collection[int | str] | None = None) -> None:
        """Compact the given buckets (all by default) into one directory each."""
        buckets = (
            self.store.writes_per_partition(self.name) if buckets is None else buckets
        )
        metadata = self.store.notes(self.name)
        latest = self._last_changes(buckets)
        retained = (
            latest
            if metadata.get(_KEEPS_TOMBSTONES)
            else latest.filter(~F.col(_TOMBSTONE_COLUMN))
        )
        compacted = retained.withColumn(_CHANGE_NO_COLUMN, F.lit(0))
        self.store.append(
            self.name, compacted, self._partition_by(), metadata, replacing=buckets
        )

    def _partition_by(self) -> str | None:
        return BUCKET_COLUMN if self.buckets else None

    def _notes(self, notes: Metadata, change_no: int) -> Metadata:
        return {
            **notes,
            "keys": self.keys,
            "buckets": self.buckets,
            _CHANGE_NO_COLUMN: change_no,
        }

    def _marked(
        self, df: DataFrame, change_no: int, remove_if: Column | None
    ) -> DataFrame:
        is_deleted = F.lit(False) if remove_if is None else null_as_false(remove_if)
        change_cols = [
            F.lit(change_no).alias(_CHANGE_NO_COLUMN),
            is_deleted.alias(_TOMBSTONE_COLUMN),
        ]
        bucket_cols = [self.buckets.number()] if self.buckets else []
        return df.select(*self.schema.names, *change_cols, *bucket_cols)

    def _last_changes(self, buckets: Collection[int | str] | None = None) -> DataFrame:
        """Return the latest row for each key, including tombstones."""
        df, metadata = self.store.read_with_notes(self.name, partitions=buckets)
        if metadata[_CHANGE_NO_COLUMN] == 0:
            return df
        changes = df.filter(F.col(_CHANGE_NO_COLUMN) > 0)
        unchanged = df.filter(F.col(_CHANGE_NO_COLUMN) == 0).join(
            changes, self.keys, "anti"
        )
        latest = unchanged.unionByName(
            get_latest_per_key(changes, self.keys, [_CHANGE_NO_COLUMN])
        )
        return latest.select(df.columns)
