"""Read tables from files, the catalog or a warehouse, and validate their schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from wardsift.functions.records import quoted_col
from wardsift.sources.warehouse import WarehouseView


@dataclass(frozen=True)
class ParquetFiles:
    """A source backed by a Parquet file or directory."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows lazily."""
        return spark.read.parquet(self.path)


@dataclass(frozen=True)
class CatalogTable:
    """A source backed by a Spark catalog table or view, such as ``health.stays``."""

    name: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows lazily."""
        return spark.table(self.name)


Source = ParquetFiles | CatalogTable | WarehouseView
# Batch job input: a data directory, or a mapping from table name to source.
TableSources = str | Mapping[str, Source]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def resolve_source(data_dir: TableSources, name: str) -> Source:
    """Return the source for the named input table."""
    if not isinstance(data_dir, Mapping):
        return ParquetFiles(table_path(data_dir, name))
    if name not in data_dir:
        raise ValueError(f"no source is given for {name}")
    return data_dir[name]


def read_table(spark: SparkSession, data_dir: TableSources, name: str) -> DataFrame:
    """Read the named input table."""
    return resolve_source(data_dir, name).read(spark)


def read_records(
    spark: SparkSession, data_dir: TableSources
) -> tuple[DataFrame, DataFrame]:
    """Read the stays and claims tables."""
    return read_table(spark, data_dir, "stays"), read_table(spark, data_dir, "claims")


def register_table(spark: SparkSession, data_dir: TableSources, name: str) -> str:
    """Register a table as a global temporary view and return its qualified name.

    The name includes a hash of the source to avoid collisions between jobs on different data.
    """
    source = resolve_source(data_dir, name)
    view_name = f"{name}_{sha256(repr(source).encode()).hexdigest()[:12]}"
    source.read(spark).createOrReplaceGlobalTempView(view_name)
    return f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognises as empty."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).limit(0).select(*null_cols)


def create_literal_table(spark: SparkSession, pandas_df: pd.DataFrame) -> DataFrame:
    """Create a small parameter DataFrame via Arrow, so executors need no Python workers."""
    return spark.createDataFrame(pa.Table.from_pandas(pandas_df, preserve_index=False))


def select_exact_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by their literal names."""
    return df.select([quoted_col(name) for name in names])


def require_columns(df: DataFrame, names: Iterable[str], source: str) -> None:
    """Raise ``ValueError`` if any column is missing. Unlike Spark, this check is case-sensitive."""
    present = set(df.columns)
    missing = [name for name in dict.fromkeys(names) if name not in present]
    if missing:
        raise ValueError(f"unknown columns in {source}: {missing}")


def require_schema(df: DataFrame, expected_schema: StructType, source: str) -> None:
    """Raise ``ValueError`` if an expected column is missing or has a different type."""
    require_columns(df, expected_schema.names, source)
    for field in expected_schema:
        actual = _normalize_type_name(df.schema[field.name].dataType)
        expected = _normalize_type_name(field.dataType)
        if actual != expected:
            raise ValueError(f"{source}.{field.name} is {actual}, expected {expected}")


def _normalize_type_name(data_type: DataType) -> str:
    # Whether a Parquet timestamp is read with a time zone depends on the session, not the data.
    return data_type.simpleString().replace("timestamp_ntz", "timestamp")
