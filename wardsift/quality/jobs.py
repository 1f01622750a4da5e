"""Data quality jobs for the stays and claims in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardsift.functions.dates import DateWindow
from wardsift.functions.logic import null_as_false
from wardsift.functions.records import is_valid_patient
from wardsift.plans.definitions import (
    AIRWAY,
    ALL_YEARS,
    STUDIED_INTERVENTION,
    STUDY_YEAR,
    WORKING_AGE,
)
from wardsift.plans.extract import ClaimExtract, StayExtract
from wardsift.quality.alerts import compute_code_alerts
from wardsift.quality import attrition, billing, defects
from wardsift.sources.store import Store
from wardsift.sources.tables import TableSources, read_records, read_table


def stay_attrition(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Build the attrition table for the working-age airway stay extract."""
    extract = StayExtract(
        *STUDY_YEAR,
        age=WORKING_AGE,
        diagnoses=AIRWAY.stay_prefixes,
        interventions=STUDIED_INTERVENTION,
    )
    return attrition.build_attrition_table(
        read_table(spark, data_dir, "stays"), extract
    )


def claim_exclusion_reasons(
    spark: SparkSession, data_dir: TableSources, output_dir: str | None = None
) -> DataFrame:
    """Report why the airway claim extract includes or excludes each claim.

    Claims with invalid patient keys are written to a quarantine table.
    """
    claims = read_table(spark, data_dir, "claims")
    invalid_claims = claims.filter(~null_as_false(is_valid_patient())).distinct()
    Store(spark, output_dir).write("quarantined_claims", invalid_claims)
    extract = ClaimExtract(*STUDY_YEAR, age=WORKING_AGE, diagnoses=AIRWAY.claim_codes)
    return attrition.exclusion_reasons(claims, extract)


def window_edge_stays(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """For each month, count the stays a one-month extract drops at its window boundaries."""
    return attrition.count_boundary_crossings(
        read_table(spark, data_dir, "stays"), *ALL_YEARS
    )


def record_quality_report(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Count invalid keys, duplicates, missing dates, invalid ages and malformed codes."""
    return defects.count_defects(*read_records(spark, data_dir))


def duplicate_billings(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Find services that were paid more than once under different claim IDs."""
    return billing.find_duplicate_billings(read_table(spark, data_dir, "claims"))


def claim_reversals(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Match each reversal to the claim it cancels, so that neither is counted as a visit."""
    return billing.match_reversals(read_table(spark, data_dir, "claims"))


def payment_lag_triangle(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Compute each service month's payment lags to assess when it is complete enough to extract."""
    return billing.compute_payment_lags(read_table(spark, data_dir, "claims"))


def weekly_code_alerts(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Find the weeks in which a claim diagnosis spikes above its recent baseline."""
    full_weeks = DateWindow.of("2019-01-07", "2022-12-25")
    return compute_code_alerts(read_table(spark, data_dir, "claims"), full_weeks)
