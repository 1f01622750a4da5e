"""Cohort selection, control matching and cohort record extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.functions.logic import null_as_false
from wardsift.functions.records import is_dated_record, is_valid_patient
from wardsift.layout import CLAIMS, PATIENT, STAYS, Dataset
from wardsift.operators.joins import adaptive_join, broadcast_or_salted_join
from wardsift.operators.ordering import with_position
from wardsift.plans.definitions import Disease
from wardsift.sources.scratch import materialize


def with_case_flag(
    patients: DataFrame, stays: DataFrame, disease: Disease
) -> DataFrame:
    """Add ``is_case`` to patient-level rows: true if the patient has any stay with the disease."""
    cases = (
        stays.filter(is_valid_patient() & disease.on_stay()).select(PATIENT).distinct()
    )
    flagged = patients.join(cases.withColumn("is_case", F.lit(True)), PATIENT, "left")
    return flagged.fillna(False, ["is_case"])


def get_first_admissions(stays: DataFrame, disease: Disease) -> DataFrame:
    """Return each patient's first admission date for ``disease`` as ``index_date``."""
    admissions = stays.filter(is_dated_record(STAYS) & disease.on_stay())
    return admissions.groupBy(PATIENT).agg(F.min("admission_date").alias("index_date"))


def build_incident_cohort(
    stays: DataFrame,
    claims: DataFrame,
    disease: Disease,
    exclusion: Disease,
    min_age: int = 18,
    observation_days: int = 365,
) -> DataFrame:
    """Select the patients who are eligible at their first admission for ``disease``.

    Patients must be at least ``min_age``, have a claim in the preceding ``observation_days``, and
    have no record of ``exclusion`` on or before the index date. If the first admission is
    ineligible, later admissions are not considered.
    """
    index_stay = F.struct(
        F.col("admission_date").alias("index_date"), "dad_id", "age_year"
    )
    candidates = materialize(
        stays.filter(is_dated_record(STAYS) & (disease.on_stay() | exclusion.on_stay()))
        .groupBy(PATIENT)
        .agg(
            F.min(F.when(disease.on_stay(), index_stay)).alias("index_stay"),
            F.min(F.when(exclusion.on_stay(), F.col("admission_date"))).alias(
                "excluded_from"
            ),
        )
        .select(PATIENT, "index_stay.*", "excluded_from")
        .filter(F.col("age_year") >= min_age)
        .filter(~null_as_false(F.col("excluded_from") <= F.col("index_date")))
    )
    claim_events = claims.filter(is_dated_record(CLAIMS)).select(
        PATIENT, "serv_dt", null_as_false(exclusion.on_claim()).alias("is_excluded")
    )
    days_before = F.datediff("index_date", "serv_dt")
    has_prior_claim = F.max(days_before.between(1, observation_days))
    return (
        broadcast_or_salted_join(
            claim_events, candidates, [PATIENT], spread_by="serv_dt"
        )
        .filter(days_before >= 0)
        .groupBy(PATIENT, "dad_id", "index_date", "age_year")
        .agg((has_prior_claim & ~F.max("is_excluded")).alias("is_kept"))
        .filter("is_kept")
        .drop("is_kept")
    )


def extract_cohort_records(
    records: DataFrame, dataset: Dataset, cohort: DataFrame, window_days: int
) -> DataFrame:
    """Return the cohort's distinct records within ``window_days`` before or after ``index_date``.

    The result has the preset columns, ``index_date`` and ``day_offset``.
    """
    dated_records = records.filter(is_dated_record(dataset)).select(*dataset.preset)
    offset = F.datediff(dataset.event_date, "index_date")
    return (
        broadcast_or_salted_join(dated_records, cohort, [PATIENT], dataset.record_id)
        .filter(offset.between(-window_days, window_days))
        .select(*dataset.preset, "index_date", offset.alias("day_offset"))
        .distinct()
    )


def match_controls(
    stays: DataFrame,
    claims: DataFrame,
    disease: Disease,
    controls_per_case: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Match each case to up to ``controls_per_case`` controls on gender and birth year.

    Within each stratum, controls are ordered by a seeded hash and assigned to cases round-robin,
    without replacement. Assignment needs only each patient's position, which avoids a cross join
    of cases and controls.
    """
    strata_cols = ["gender", "birth_year"]
    is_case = F.col("is_case")
    position = F.col("position")
    demographics = claims.filter(is_valid_patient()).select(
        PATIENT,
        "msp_id",
        F.col("clnt_gndr").alias("gender"),
        F.col("clnt_birth_year").alias("birth_year"),
    )
    latest = F.max_by(F.struct(*strata_cols), "msp_id").alias("latest")
    patients = (
        demographics.dropna().groupBy(PATIENT).agg(latest).select(PATIENT, "latest.*")
    )
    patients = materialize(with_case_flag(patients, stays, disease))

    sort_hash = F.when(~is_case, F.xxhash64(F.lit(seed), PATIENT))
    ranked = with_position(patients, [*strata_cols, "is_case"], [sort_hash, PATIENT])
    case_counts = (
        patients.filter(is_case).groupBy(strata_cols).agg(F.count("*").alias("cases"))
    )
    control_sets = (
        adaptive_join(ranked.filter(~is_case), case_counts, strata_cols)
        .filter(position < controls_per_case * F.col("cases"))
        .groupBy(*strata_cols, F.pmod(position, "cases").alias("position"))
        .agg(F.sort_array(F.collect_list(PATIENT)).alias("hand"))
    )
    controls = F.coalesce("hand", F.array())
    matched = ranked.filter(is_case).join(
        control_sets, [*strata_cols, "position"], "left"
    )
    return matched.select(
        PATIENT,
        *strata_cols,
        F.size(controls).alias("control_count"),
        controls.alias("control_keys"),
    )
