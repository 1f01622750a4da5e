"""Extracts maintained incrementally from streams of records and revisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.curation.revisions import (
    REVISION_ORDER,
    is_valid_change_type,
    get_output_columns,
    is_in_extract_after_revision,
)
from wardsift.functions.records import is_dated_record
from wardsift.layout import CLAIMS, ICD9, PATIENT
from wardsift.operators.code_matching import exact_hits, slot_codes
from wardsift.operators.records import get_latest_per_key
from wardsift.plans.extract import ClaimExtract, Extract
from wardsift.sources.keyed import KeyedTable
from wardsift.sources.scratch import held
from wardsift.sources.store import Metadata
from wardsift.streaming.runner import StreamRunner, deduplicate_stream


def fill_extract(
    records: DataFrame, extract: Extract, runner: StreamRunner, name: str
) -> DataFrame:
    """Append incoming records that match ``extract`` to a table, and return that table."""
    extracted = extract.apply(records)

    def append_batch(batch: DataFrame, metadata: Metadata) -> None:
        runner.store.append_batch(name, batch, notes=metadata)

    runner.for_each_batch(extracted, name, append_batch, extract.describe())
    return runner.store.read(name, if_missing=extracted.schema)


def route_claims(
    claims: DataFrame,
    code_lists: DataFrame,
    runner: StreamRunner,
    name: str = "listed_claims",
    columns: Sequence[str] = (PATIENT, "serv_dt", "expd_amt"),
) -> DataFrame:
    """Append each incoming claim once per matching code list, partitioned by ``list_name``."""
    codes = slot_codes(
        claims.filter(is_dated_record(CLAIMS)), [ICD9], "msp_id", *columns
    )
    routed = deduplicate_stream(
        exact_hits(codes, code_lists).select("list_name", "msp_id", *columns)
    )

    def append_batch(batch: DataFrame, metadata: Metadata) -> None:
        runner.store.append_batch(name, batch, partition_by="list_name", notes=metadata)

    runner.for_each_batch(routed, name, append_batch)
    # Spark reads an empty-string partition value back as null.
    return runner.store.read(name, if_missing=routed.schema).fillna("", ["list_name"])


def apply_revision_stream(
    claims: DataFrame,
    revisions: DataFrame,
    extract: ClaimExtract,
    runner: StreamRunner,
    name: str,
) -> DataFrame:
    """Initialize a stored extract from the ``claims`` table and apply the ``revisions`` stream.

    The state holds the latest revision of each claim, so an older, late-arriving revision never
    overwrites it. Revisions with an invalid change type are quarantined in ``<name>_rejected``.
    """
    null_revision_id = F.lit(None).cast("bigint").alias("revision_id")
    snapshot = claims.filter(extract.condition()).select(
        *get_output_columns(extract), null_revision_id
    )
    table = KeyedTable(runner.store, name, ["msp_id"], snapshot.schema)
    quarantine = KeyedTable(
        runner.store, f"{name}_rejected", ["revision_id"], revisions.schema
    )
    if not table.exists():
        table.replace(snapshot.distinct(), {"arguments": extract.describe()})

    # Rejected revisions are deduplicated by their own ID, so both outputs can share one state store.
    keyed_revisions = revisions.withColumn(
        "rejected_id", F.when(~is_valid_change_type(), F.col("revision_id"))
    )
    latest_revisions = get_latest_per_key(
        keyed_revisions, ["msp_id", "rejected_id"], REVISION_ORDER
    )

    def upsert_batch(batch: DataFrame, metadata: Metadata) -> None:
        with held(batch) as updates:
            quarantine.upsert(updates.filter(~is_valid_change_type()))
            table.upsert(
                updates.filter(is_valid_change_type()),
                ~is_in_extract_after_revision(extract),
                metadata,
            )

    runner.for_each_batch(latest_revisions, name, upsert_batch, extract.describe())
    return table.read()
