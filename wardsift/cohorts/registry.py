"""Disease case identification, prevalence and incidence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardsift.functions.records import is_dated_record, event_columns
from wardsift.layout import CLAIMS, ICD9, ICD10, PATIENT, STAYS
from wardsift.plans.definitions import Disease


def compute_source_overlap(
    stay_extract: DataFrame, claim_extract: DataFrame
) -> DataFrame:
    """Return one row per patient with record counts per extract and the sources they appear in."""
    events = stay_extract.select(event_columns(STAYS)).union(
        claim_extract.select(event_columns(CLAIMS))
    )
    stay_count = F.count_if(F.col("dataset") == STAYS.name)
    claim_count = F.count_if(F.col("dataset") == CLAIMS.name)
    found_in = (
        F.when(claim_count == 0, STAYS.name)
        .when(stay_count == 0, CLAIMS.name)
        .otherwise("both")
    )
    by_patient = events.distinct().groupBy(PATIENT)
    return by_patient.agg(
        stay_count.alias("stay_count"),
        claim_count.alias("claim_count"),
        found_in.alias("found_in"),
        F.min("event_date").alias("first_date"),
    )


def compute_yearly_rates(
    stays: DataFrame,
    claims: DataFrame,
    disease: Disease,
    years: Sequence[int],
    lookback_days: int = 365,
) -> DataFrame:
    """Compute prevalence and incidence per 1,000 active patients for each of ``years``.

    A patient is active in a year if they have any record in it. Their first record of the disease
    counts as an incident case only if they have a record at least ``lookback_days`` earlier.
    """
    stay_events = stays.filter(is_dated_record(STAYS)).select(
        *event_columns(STAYS), disease.on_stay().alias("has_disease")
    )
    claim_events = claims.filter(is_dated_record(CLAIMS)).select(
        *event_columns(CLAIMS), disease.on_claim().alias("has_disease")
    )
    event_date = F.col("event_date")
    by_patient = stay_events.union(claim_events).groupBy(PATIENT)
    patients = by_patient.agg(
        F.min(event_date).alias("first_seen"),
        F.min(F.when(F.col("has_disease"), event_date)).alias("onset"),
        *(F.max(F.year(event_date) == year).alias(f"active_{year}") for year in years),
    )
    has_lookback = F.datediff("onset", "first_seen") >= lookback_days

    def build_rates_struct(year: int) -> Column:
        is_active = F.col(f"active_{year}")
        active_count = F.count_if(is_active)
        prevalent_count = F.count_if(is_active & (F.year("onset") <= year))
        incident_count = F.count_if((F.year("onset") == year) & has_lookback)
        return F.struct(
            F.lit(year).alias("study_year"),
            active_count.alias("active_patients"),
            prevalent_count.alias("prevalent_patients"),
            incident_count.alias("incident_patients"),
            F.try_divide(1000 * prevalent_count, active_count).alias(
                "prevalence_per_1000"
            ),
            F.try_divide(1000 * incident_count, active_count).alias(
                "incidence_per_1000"
            ),
        )

    return patients.agg(F.array(*map(build_rates_struct, years)).alias("lines")).select(
        F.inline("lines")
    )
