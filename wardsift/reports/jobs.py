"""Reporting jobs for the stays and claims in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardsift.plans.definitions import ALL_YEARS
from wardsift.reports import estimates, hospitals, physicians
from wardsift.sources.store import Store
from wardsift.sources.tables import TableSources, read_table


def daily_census(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Report occupied beds, admissions and separations per hospital and day."""
    return hospitals.compute_bed_census(
        read_table(spark, data_dir, "stays"), *ALL_YEARS
    )


def hospital_case_mix(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Compare hospitals within each case-mix group."""
    return hospitals.compute_case_mix(read_table(spark, data_dir, "stays"))


def hospital_readmission_ratios(
    spark: SparkSession, data_dir: TableSources
) -> DataFrame:
    """Compare readmissions across hospitals, adjusted for patient age and case mix."""
    return hospitals.compute_readmission_ratios(read_table(spark, data_dir, "stays"))


def claim_spend_rollup(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Aggregate physician spending by year, specialty and fee item, with subtotals."""
    return physicians.compute_spend_rollup(read_table(spark, data_dir, "claims"))


def high_cost_patients(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Find each year's top 5% of patients by spending and flag those also in the prior year's."""
    return physicians.find_top_spenders(read_table(spark, data_dir, "claims"))


def continuity_of_care(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Report each patient's usual physician and continuity of care metrics."""
    return physicians.compute_visit_continuity(read_table(spark, data_dir, "claims"))


def approx_cohort_sizes(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Estimate the cohort size per claim diagnosis and year."""
    return estimates.estimate_patients_per_code(read_table(spark, data_dir, "claims"))


def approx_rolling_patients(
    spark: SparkSession, data_dir: TableSources, output_dir: str | None = None
) -> DataFrame:
    """Save monthly sketches and use them to estimate rolling 12-month patients per specialty."""
    sketches = estimates.build_monthly_patient_sketches(
        read_table(spark, data_dir, "claims")
    )
    return estimates.estimate_rolling_patients(
        Store(spark, output_dir).save("specialty_months", sketches)
    )


def approx_spend_quantiles(spark: SparkSession, data_dir: TableSources) -> DataFrame:
    """Estimate the median and upper percentiles of the amounts paid for each fee item."""
    return estimates.estimate_amount_quantiles(read_table(spark, data_dir, "claims"))
