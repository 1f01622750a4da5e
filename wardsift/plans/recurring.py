"""Recurring study delivery: request extracts, monthly archives, the cohort and a manifest."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.functions.dates import month_start
from wardsift.functions.records import event_columns
from wardsift.layout import PATIENT
from wardsift.plans.monthly import store_by_month
from wardsift.plans.requests import require_request_columns, serve_requests
from wardsift.plans.study import NamedExtract, read_with_pushdown
from wardsift.sources.store import Store


def refresh_study(
    archives: Sequence[NamedExtract], requests: DataFrame, store: Store
) -> DataFrame:
    """Refresh all study outputs and return the ``manifest`` of monthly row and patient counts.

    There is one archive per dataset, and the requests for that dataset are served from the same
    source. ``cohort`` contains every archived patient with their earliest event date. All sources
    are validated before any write, and reruns rewrite only the months and requests that changed.
    """
    spark = store.spark
    source_dfs = [
        read_with_pushdown(spark, archive.source, archive.extract)
        for archive in archives
    ]
    for archive, records in zip(archives, source_dfs):
        require_request_columns(records, requests, archive.extract.dataset)

    event_dfs = []
    for archive, records in zip(archives, source_dfs):
        serve_requests(
            archive.source.read(spark), requests, archive.extract.dataset, store
        )
        store_by_month(records, archive.extract, store, archive.name)
        stored_df = store.read(archive.name).select(
            event_columns(archive.extract.dataset)
        )
        event_dfs.append(
            stored_df.select(
                F.lit(archive.name).alias("product"), PATIENT, "event_date"
            )
        )

    archived_df = reduce(DataFrame.unionByName, event_dfs)
    store.write(
        "cohort",
        archived_df.groupBy(PATIENT).agg(F.min("event_date").alias("first_date")),
    )
    manifest_df = (
        archived_df.union(
            store.read("cohort").select(F.lit("cohort"), PATIENT, "first_date")
        )
        .groupBy("product", month_start("event_date").alias("record_month"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(PATIENT).alias("patient_count"),
        )
    )
    return store.save("manifest", manifest_df)
