"""Resumable writes of large extracts, partitioned by month."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.functions.dates import DateLike, parse_date, date_literal, month_start
from wardsift.operators.records import compute_checksums
from wardsift.plans.extract import Extract, select_columns
from wardsift.sources.store import Store

MONTH_COLUMN = "service_month"


def store_by_month(
    records: DataFrame,
    extract: Extract,
    store: Store,
    name: str,
    *,
    refresh: Iterable[DateLike] = (),
    months_per_write: int = 12,
) -> list[date]:
    """Store an extract partitioned by ``service_month`` and return the months written.

    A partition is up to date if it was written with the same arguments and its row count and
    checksum match the source. These partitions are skipped unless ``refresh`` includes a date in
    them. Each batch reads only its own date range and writes to a draft table, so an interrupted
    run loses at most ``months_per_write`` months of work. Readers see the previous version until
    the whole draft is verified.
    """
    extract.check(records)
    event_date = F.col(extract.dataset.event_date)
    filtered_df = records.filter(extract.condition()).withColumn(
        MONTH_COLUMN, month_start(event_date)
    )
    columns = [*(extract.columns or records.columns), MONTH_COLUMN]
    expected_df = select_columns(filtered_df, columns)
    draft_store = store.drafts()
    metadata = extract.describe() | {"types": expected_df.schema.simpleString()}
    if draft_store.notes(name) != metadata:
        draft_store.clear(name, expected_df.schema, notes=metadata)

    expected_checksums = compute_checksums(expected_df, F.col(MONTH_COLUMN))

    def find_mismatched_months() -> set[date]:
        actual_checksums = compute_checksums(
            draft_store.read(name), F.col(MONTH_COLUMN)
        )
        return {
            month for month, _ in expected_checksums.items() ^ actual_checksums.items()
        }

    pending_months = sorted(
        find_mismatched_months() | {parse_date(day).replace(day=1) for day in refresh}
    )
    for months in batched(pending_months, months_per_write):
        month_starts = [date_literal(month) for month in months]
        in_range = (event_date >= month_starts[0]) & (
            event_date < F.add_months(month_starts[-1], 1)
        )
        batch_df = select_columns(
            filtered_df.filter(in_range & F.col(MONTH_COLUMN).isin(month_starts)),
            columns,
        )
        draft_store.append(
            name, batch_df, partition_by=MONTH_COLUMN, notes=metadata, replacing=months
        )

    if pending_months and (mismatched_months := find_mismatched_months()):
        raise RuntimeError(
            f"{name} differs from its source in {sorted(map(str, mismatched_months))}"
        )
    store.publish_draft(name)
    return pending_months


def read_month(store: Store, name: str, day: DateLike) -> DataFrame:
    """Read the month partition containing ``day``. All other partitions are pruned."""
    return store.read(name).filter(
        F.col(MONTH_COLUMN) == month_start(date_literal(day))
    )
