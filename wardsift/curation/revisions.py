"""Change data capture (CDC) processing for claims and the extracts derived from them.

Each claim takes its latest revision by revision time, regardless of arrival order. A delete
removes the claim; an insert or update upserts the full row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.functions.dates import DateLike, date_literal
from wardsift.functions.logic import null_as_false
from wardsift.layout import CLAIM_PRESET
from wardsift.operators.records import get_latest_per_key
from wardsift.plans.extract import ClaimExtract
from wardsift.sources.keyed import KeyedTable
from wardsift.sources.store import Store

REVISION_ORDER = ("revised_at", "revision_id")


def is_valid_change_type() -> Column:
    """Return whether a revision is an insert, update or delete. Never null."""
    return null_as_false(F.col("change_type").isin("I", "U", "D"))


def is_deletion() -> Column:
    """Return whether a revision deletes its claim. Never null."""
    return F.col("change_type").eqNullSafe("D")


def is_in_extract_after_revision(extract: ClaimExtract) -> Column:
    """Return whether a claim belongs to the extract after the revision is applied. Never null."""
    return ~is_deletion() & null_as_false(extract.condition())


def get_output_columns(extract: ClaimExtract) -> list[str]:
    """Return the extract's columns (the preset by default), always including the claim id."""
    columns = list(extract.columns or CLAIM_PRESET)
    return columns if "msp_id" in columns else ["msp_id", *columns]


def merge_revisions(claims: DataFrame, revisions: DataFrame, store: Store) -> DataFrame:
    """Merge ``claims`` and all revisions to date into ``current_claims`` and return that table.

    ``winning_revisions`` persists each claim's latest revision, so revisions can arrive in
    multiple batches, out of order or more than once. Those with an invalid change type are
    quarantined in ``rejected_revisions``. Subsequent runs write only the changed claims.
    """
    quarantine = KeyedTable(
        store, "rejected_revisions", ["revision_id"], revisions.schema
    )
    quarantine.upsert(revisions.filter(~is_valid_change_type()).distinct())

    valid_revisions = revisions.filter(is_valid_change_type()).select(
        *CLAIM_PRESET, *REVISION_ORDER, "change_type"
    )
    revision_table = KeyedTable(
        store, "winning_revisions", ["msp_id"], valid_revisions.schema
    )
    revision_table.upsert_newer(valid_revisions, REVISION_ORDER)
    latest_revisions = revision_table.read().withColumn(
        "new", F.when(~is_deletion(), F.struct(*CLAIM_PRESET))
    )
    current = _apply_revisions(claims.select(*CLAIM_PRESET), latest_revisions)

    table = KeyedTable(store, "current_claims", ["msp_id"], current.schema)
    if table.exists():
        table.apply(table.differences(current))
    else:
        table.replace(current)
    return table.read()


def refresh_extract(
    claims: DataFrame,
    revisions: DataFrame,
    extract: ClaimExtract,
    store: Store,
    name: str,
) -> DataFrame:
    """Refresh the stored extract ``name`` from the revised claims and return the changes.

    If the extract is missing or was built with different arguments, it is first initialised from
    the unrevised claims. Both inputs are filtered before the join, and only changed rows are
    written.
    """
    baseline = claims.filter(extract.condition()).select(get_output_columns(extract))
    table = KeyedTable(store, name, ["msp_id"], baseline.schema)
    arguments = extract.describe()
    if store.notes(name).get("arguments") != arguments:
        table.replace(baseline.distinct(), {"arguments": arguments})
        baseline = table.read()

    current = _apply_revisions(baseline, _get_latest_revisions(revisions, extract))
    changes = store.save(f"{name}_changes", table.differences(current))
    table.apply(changes)

    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return changes.select("msp_id", change_kind.alias("change_kind"), old, new)


def extract_as_of(
    claims: DataFrame, revisions: DataFrame, extract: ClaimExtract, as_of_date: DateLike
) -> DataFrame:
    """Return the extract at the end of ``as_of_date``, with each claim's applied ``revision_id``.

    Both inputs are filtered before the join to avoid rebuilding the full claims table.
    """
    cutoff = F.date_add(date_literal(as_of_date), 1).cast(
        revisions.schema["revised_at"].dataType
    )
    latest_revisions = _get_latest_revisions(
        revisions.filter(F.col("revised_at") < cutoff), extract
    )
    baseline = claims.filter(
        (F.col("load_date") <= date_literal(as_of_date)) & extract.condition()
    )
    return _apply_revisions(
        baseline.select(get_output_columns(extract)), latest_revisions
    )


def _apply_revisions(claims: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Union the deduplicated unrevised claims with the ``new`` rows and their ``revision_id``."""
    # A shuffle hash join holds only the revised ids in memory and avoids sorting the wide claims.
    revised_ids = latest_revisions.select("msp_id").hint("shuffle_hash")
    unrevised = claims.distinct().join(revised_ids, "msp_id", "anti")
    upserts = latest_revisions.filter(F.isnotnull("new")).select("new.*", "revision_id")
    return upserts.unionByName(unrevised, allowMissingColumns=True)


def _get_latest_revisions(revisions: DataFrame, extract: ClaimExtract) -> DataFrame:
    """Return each claim's latest valid revision, with its extract row (or null) in ``new``."""
    new_row = F.when(
        is_in_extract_after_revision(extract), F.struct(*get_output_columns(extract))
    )
    valid_revisions = revisions.filter(is_valid_change_type()).select(
        "msp_id", *REVISION_ORDER, new_row.alias("new")
    )
    return get_latest_per_key(valid_revisions, ["msp_id"], REVISION_ORDER)
