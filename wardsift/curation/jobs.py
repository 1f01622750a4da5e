"""Predefined jobs that load submissions, apply revisions and build the patient index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardsift.curation.patients import reconcile_patients
from wardsift.curation.revisions import extract_as_of, merge_revisions, refresh_extract
from wardsift.curation.submissions import load_submissions, parse_submission_dates
from wardsift.layout import CLAIM_PRESET, PATIENT
from wardsift.plans.definitions import AIRWAY, ALL_YEARS, STUDY_YEAR
from wardsift.plans.extract import ClaimExtract
from wardsift.sources.store import Store
from wardsift.sources.tables import TableSources, read_records, read_table


def coerce_date(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Parse each submission's date strings and count those that fail to parse."""
    return parse_submission_dates(read_table(spark, data_dir, "stay_submissions"))


def load_stay_submissions(
    spark: SparkSession, data_dir: TableSources, output_dir: str | None = None
) -> DataFrame:
    """Load the latest valid submission of each stay into the slot layout."""
    submissions = read_table(spark, data_dir, "stay_submissions")
    return load_submissions(submissions, Store(spark, output_dir)).drop("received_at")


def merge_claim_revisions(
    spark: SparkSession, data_dir: TableSources, output_dir: str | None = None
) -> DataFrame:
    """Apply all revisions to a stored copy of the claims."""
    return merge_revisions(
        *_read_claims_and_revisions(spark, data_dir), Store(spark, output_dir)
    )


def refresh_claim_extract(
    spark: SparkSession, data_dir: TableSources, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored airway claim extract and return the added, removed and changed claims."""
    claims, revisions = _read_claims_and_revisions(spark, data_dir)
    extract = ClaimExtract(
        *ALL_YEARS, diagnoses=AIRWAY.claim_codes, columns=CLAIM_PRESET
    )
    changes = refresh_extract(
        claims, revisions, extract, Store(spark, output_dir), "airway_claims"
    )
    return changes.select(
        "msp_id",
        "change_kind",
        F.col("old.expd_amt").alias("old_expd_amt"),
        F.col("new.expd_amt").alias("new_expd_amt"),
    )


def claim_extract_as_of(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Return the study year's airway claims as of the last day of that year."""
    extract = ClaimExtract(
        *STUDY_YEAR,
        diagnoses=AIRWAY.claim_codes,
        columns=["msp_id", PATIENT, "serv_dt", "expd_amt"],
    )
    return extract_as_of(
        *_read_claims_and_revisions(spark, data_dir), extract, extract.window.end
    )


def patient_index(
    spark: SparkSession, data_dir: TableSources, output_dir: str | None = None
) -> DataFrame:
    """Build and save the ``patients`` table, reconciled from all stays and claims."""
    patients = reconcile_patients(*read_records(spark, data_dir))
    return Store(spark, output_dir).save("patients", patients)


def _read_claims_and_revisions(
    spark: SparkSession, data_dir: TableSources
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "claims"), read_table(
        spark, data_dir, "claim_revisions"
    )
