"""Predefined delivery jobs for the stays and claims in a data directory."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wardsift.delivery.csv_files import read_csv, write_csv
from wardsift.delivery.disclosure import compute_disclosure_risk
from wardsift.delivery.pseudonyms import release_extracts
from wardsift.delivery.sampling import sample_patients
from wardsift.layout import PATIENT
from wardsift.plans.definitions import STUDY_YEAR
from wardsift.plans.extract import ClaimExtract, StayExtract
from wardsift.sources.store import Store
from wardsift.sources.tables import TableSources, read_records, read_table


def export_extract_csv(
    spark: SparkSession, data_dir: TableSources, output_dir: str | None = None
) -> DataFrame:
    """Export the study year's stays as CSV to a new timestamped directory and read them back."""
    extract = StayExtract(*STUDY_YEAR)
    path = Store(spark, output_dir).path(
        f"stays_csv_{datetime.now(UTC):%Y%m%d_%H%M%S_%f}"
    )
    write_csv(
        extract.apply(read_table(spark, data_dir, "stays")), path, extract.describe()
    )
    return read_csv(spark, path).select(
        "dad_id",
        PATIENT,
        "admission_date",
        "age_year",
        "grpr_riw",
        "cmg_cmg_label",
        "diag_code_1",
        "diag_code_2",
        "coder_note",
    )


def pseudonymized_release(
    spark: SparkSession,
    data_dir: TableSources,
    output_dir: str | None = None,
    *,
    secret: bytes,
) -> DataFrame:
    """Release the study year's stays and claims under pseudonyms derived from ``secret``."""
    stays, claims = read_records(spark, data_dir)
    output_store = Store(spark, output_dir)
    return release_extracts(
        StayExtract(*STUDY_YEAR).apply(stays),
        ClaimExtract(*STUDY_YEAR).apply(claims),
        secret,
        release=Store(spark, output_store.path("release")),
        custody=Store(spark, output_store.path("custody")),
    )


def release_disclosure_risk(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Compute disclosure risk for the study year's stays by age and hospital generalisation."""
    return compute_disclosure_risk(
        StayExtract(*STUDY_YEAR).apply(read_table(spark, data_dir, "stays"))
    )


def patient_sample(
    spark: SparkSession,
    data_dir: TableSources,
    output_dir: str | None = None,
    *,
    rate: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Save all stays and claims for a deterministic sample of patients."""
    return sample_patients(
        *read_records(spark, data_dir), rate, seed, Store(spark, output_dir)
    )
