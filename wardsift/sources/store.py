"""Named, versioned Parquet tables with atomic commits, for use by downstream jobs.

Every write goes to a new directory and becomes visible once a manifest references it. A job that
fails midway leaves the previous version intact, and a job may replace the table it is reading.
Files are never overwritten or deleted. Each table supports only one writer at a time.
"""

from __future__ import annotations

import logging
import re
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardsift.sources.files import (
    folder_bytes,
    is_file,
    list_names,
    escape_glob_path,
    publish_json,
    read_json,
)
from wardsift.sources.scratch import new_scratch_path
from wardsift.sources.tables import create_empty_table, select_exact_columns

log = logging.getLogger(__name__)

Metadata = Mapping[str, Any]
PartitionValues = Iterable[int | date | str]

_MIN_WRITERS = 8
_VERSIONS_PER_MERGE = 16
_SMALL_FOLDER_BYTES = 256 << 20


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict[str, Any] | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)

    def folders_of(self, partitions: PartitionValues) -> list[str]:
        partition_values = set(map(str, partitions))
        return [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) in partition_values
        ]

    def without(self, folders: Iterable[str]) -> _Manifest:
        excluded = set(folders)
        return replace(
            self, folders=[folder for folder in self.folders if folder not in excluded]
        )


class Store:
    """A collection of tables under ``folder``, which defaults to a new scratch directory.

    ``notes`` holds table metadata, such as the last ingested batch. It is committed atomically
    with the data, so a restarted job knows exactly what has been processed.
    """

    _MANIFESTS = "_manifests"

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "store")
        )

    def path(self, name: str) -> str:
        """Validate the table name and return the table's root directory."""
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
            raise ValueError(
                f"{name!r} is not a table name: use letters, digits and underscores"
            )
        return f"{self.folder}/{name}"

    def version(self, name: str) -> int:
        """Return the table's latest version number, or 0 if it does not exist."""
        # Manifest versions are contiguous, so an exponential search finds the latest in few probes.
        version, step = 0, 1
        while step:
            if is_file(self.spark, self._manifest_path(name, version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def notes(self, name: str) -> dict[str, Any]:
        """Return the metadata committed with the table's latest version."""
        return self._manifest(name).notes

    def writes_per_partition(self, name: str) -> Counter[str]:
        """Count the data directories per partition. An unpartitioned table uses the key ""."""
        return Counter(map(_parse_partition_value, self._manifest(name).folders))

    def read(
        self,
        name: str,
        if_missing: StructType | None = None,
        partitions: PartitionValues | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table or selected partitions, unaffected by later writes.

        If the table is missing, return an empty DataFrame with the ``if_missing`` schema, or raise
        ``FileNotFoundError`` if none is given.
        """
        return self.read_with_notes(name, if_missing, partitions)[0]

    def read_with_notes(
        self,
        name: str,
        if_missing: StructType | None = None,
        partitions: PartitionValues | None = None,
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Read data and metadata from the same table version, even during a concurrent write."""
        manifest = self._manifest(name)
        schema = StructType.fromJson(manifest.schema) if manifest.schema else if_missing
        if schema is None:
            raise FileNotFoundError(f"no table {name} in {self.folder}")
        folders = (
            manifest.folders if partitions is None else manifest.folders_of(partitions)
        )
        return self._rows(name, folders, schema), manifest.notes

    def view(self, name: str) -> DataFrame:
        """Read the table and register it as a temporary view with the same name."""
        df = self.read(name)
        df.createOrReplaceTempView(name)
        return df

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        notes: Metadata | None = None,
    ) -> None:
        """Create or fully replace the table."""
        self._add(name, df, partition_by, notes, _Manifest(self.version(name)))

    def save(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace the table, then read it back and register it as a temporary view."""
        self.write(name, df, partition_by)
        return self.view(name)

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        notes: Metadata | None = None,
        replacing: PartitionValues = (),
    ) -> None:
        """Append rows and drop the existing partitions listed in ``replacing`` in one commit."""
        manifest = self._manifest(name)
        self._add(
            name,
            df,
            partition_by,
            notes,
            manifest.without(manifest.folders_of(replacing)),
        )

    def append_batch(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        *,
        notes: Metadata,
    ) -> None:
        """Append rows, periodically compacting small directories first. Use for frequent writes."""
        manifest = self._manifest(name)
        if manifest.version % _VERSIONS_PER_MERGE == 0:
            root = self.path(name)
            sizes = {
                folder: folder_bytes(self.spark, f"{root}/{folder}")
                for folder in manifest.folders
            }
            small_folders = [
                folder for folder, size in sizes.items() if size < _SMALL_FOLDER_BYTES
            ]
            counts = Counter(map(_parse_partition_value, small_folders))
            if to_compact := [
                folder
                for folder in small_folders
                if counts[_parse_partition_value(folder)] > 1
            ]:
                existing = self._rows(
                    name, to_compact, StructType.fromJson(manifest.schema)
                )
                existing = existing if partition_by else existing.hint("rebalance")
                self._add(
                    name,
                    existing,
                    partition_by,
                    manifest.notes,
                    manifest.without(to_compact),
                )
        self.append(name, df, partition_by, notes)

    def drafts(self) -> Store:
        """Return a staging store in the same directory, hidden until ``publish_draft``."""
        return _Drafts(self.spark, self.folder)

    def publish_draft(self, name: str) -> None:
        """Atomically publish the table's draft without copying any data."""
        current = self._manifest(name)
        draft = replace(self.drafts()._manifest(name), version=current.version)
        if draft != current:
            self._publish(name, replace(draft, version=current.version + 1))

    def clear(
        self, name: str, schema: StructType, notes: Metadata | None = None
    ) -> None:
        """Create an empty table with the given schema, replacing any existing one."""
        version = self.version(name) + 1
        self._publish(
            name, _Manifest(version, schema.jsonValue(), [], dict(notes or {}))
        )

    def unused_folders(self, name: str) -> list[str]:
        """List directories from superseded or uncommitted writes, safe to delete when idle."""
        folders = self._manifest(name).folders + self.drafts()._manifest(name).folders
        referenced = {folder.partition("/")[0] for folder in folders}
        root = self.path(name)
        return [
            f"{root}/{entry}"
            for entry in list_names(self.spark, root)
            if entry not in referenced
        ]

    def _manifest_path(self, name: str, version: int) -> str:
        return f"{self.path(name)}/{self._MANIFESTS}/{version:010d}.json"

    def _manifest(self, name: str) -> _Manifest:
        if version := self.version(name):
            return _Manifest(
                **read_json(self.spark, self._manifest_path(name, version))
            )
        return _Manifest()

    def _rows(self, name: str, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_table(self.spark, schema)
        root = self.path(name)
        paths = [escape_glob_path(f"{root}/{folder}") for folder in folders]
        df = self.spark.read.schema(schema).option("basePath", root).parquet(*paths)
        return select_exact_columns(df, schema.names)

    def _add(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        notes: Metadata | None,
        base: _Manifest,
    ) -> None:
        root, version = self.path(name), base.version + 1
        folder = f"store_write=v{version}-{uuid4().hex}"
        target = f"{root}/{folder}"
        if partition_by is None:
            df.write.parquet(target)
            new_folders = [folder]
        else:
            _rebalance_for_write(df, partition_by).write.partitionBy(
                partition_by
            ).parquet(target)
            new_folders = [
                f"{folder}/{partition}" for partition in list_names(self.spark, target)
            ]
        schema = df.schema.jsonValue()
        self._publish(
            name,
            _Manifest(version, schema, base.folders + new_folders, dict(notes or {})),
        )

    def _publish(self, name: str, manifest: _Manifest) -> None:
        publish_json(
            self.spark, self._manifest_path(name, manifest.version), asdict(manifest)
        )
        log.info("stored version %d of %s", manifest.version, self.path(name))


class _Drafts(Store):
    _MANIFESTS = "_drafts"


def _parse_partition_value(folder: str) -> str:
    return folder.partition("/")[2].partition("=")[2]


def _rebalance_for_write(df: DataFrame, partition_by: str) -> DataFrame:
    """Shuffle each output partition into a few tasks, and let AQE split any that remain large."""
    salted = df.withColumn(
        "writer_no", F.pmod(F.spark_partition_id(), F.lit(_MIN_WRITERS))
    )
    return salted.hint("rebalance", partition_by, "writer_no").drop("writer_no")
