"""Run a study's named extracts against their sources and store the results for inspection."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardsift.plans.extract import Extract
from wardsift.plans.inspection import overview, preview
from wardsift.sources.store import Store
from wardsift.sources.tables import Source
from wardsift.sources.warehouse import SqlConditions, WarehouseView

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NamedExtract:
    """An extract definition with its source and output table name."""

    name: str
    source: Source
    extract: Extract


@dataclass(frozen=True)
class StoredExtract:
    """A stored extract's rows, six-row preview and per-column overview."""

    rows: DataFrame
    preview: DataFrame
    overview: DataFrame


def read_with_pushdown(
    spark: SparkSession, source: Source, extract: Extract
) -> DataFrame:
    """Validate a source and read all its columns, with predicate pushdown for warehouse views."""
    records = source.read(spark)
    extract.check(records)
    if isinstance(source, WarehouseView):
        return source.read(
            spark, extract.condition_in_sql(SqlConditions(spark, source.url))
        )
    return records


def extract_from(spark: SparkSession, source: Source, extract: Extract) -> DataFrame:
    """Lazily apply an extract to a source, pushing down predicates where supported."""
    return extract.apply(read_with_pushdown(spark, source, extract))


def run_study(study: Sequence[NamedExtract], store: Store) -> dict[str, StoredExtract]:
    """Store each extract under its name, overwriting earlier output, and register it as a view.

    Its preview and overview are stored as ``<name>_preview`` and ``<name>_overview``.
    All sources are validated before anything is written.
    """
    extract_dfs = {
        spec.name: extract_from(store.spark, spec.source, spec.extract)
        for spec in study
    }
    table_names = [
        spec.name + suffix for spec in study for suffix in ("", "_preview", "_overview")
    ]
    # View names and some file systems are case-insensitive.
    if len({store.path(name.lower()) for name in table_names}) < len(table_names):
        raise ValueError(
            "a study's extracts, previews and overviews need different names"
        )
    return {
        spec.name: _store_extract(spec, extract_dfs[spec.name], store) for spec in study
    }


def _store_extract(spec: NamedExtract, df: DataFrame, store: Store) -> StoredExtract:
    metadata = spec.extract.describe()
    log.info("extracting %s: %s", spec.name, metadata)
    # Extracts are highly selective, so rebalance to avoid writing one small file per input file.
    store.write(spec.name, df.hint("rebalance"), notes=metadata)
    stored_df = store.view(spec.name)
    record_id = spec.extract.dataset.record_id
    order_by = record_id if record_id in stored_df.columns else stored_df.columns[0]
    return StoredExtract(
        rows=stored_df,
        preview=store.save(f"{spec.name}_preview", preview(stored_df, order_by)),
        overview=store.save(f"{spec.name}_overview", overview(stored_df, order_by)),
    )
