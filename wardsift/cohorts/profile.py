"""Cohort profiling: summary tables, prior conditions and code enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardsift.cohorts.selection import with_case_flag
from wardsift.functions.ages import age_group
from wardsift.functions.dates import DateLike, DateWindow, date_literal
from wardsift.functions.records import is_valid_patient
from wardsift.layout import CLAIM_SLOTS, CLAIMS, ICD9, PATIENT, STAYS
from wardsift.operators.code_matching import exact_hits
from wardsift.operators.records import deduplicate_records
from wardsift.operators.temporal import with_event_totals, with_recent_labels
from wardsift.plans.definitions import Disease
from wardsift.sources.scratch import materialize


def build_summary_cube(stay_extract: DataFrame, min_patients: int = 5) -> DataFrame:
    """Count patients and stays by hospital, gender and age group, including all subtotals.

    ``total_mask`` is the grouping ID, which distinguishes subtotals from null values: hospital,
    gender and age group add 4, 2 and 1 respectively when rolled up. Counts are suppressed for
    cells with fewer than ``min_patients`` patients.
    """
    dimensions = ["hospital", "gender", "age_group"]
    stays_with_age_group = stay_extract.withColumn(
        "age_group", age_group(F.col("age_year"))
    )
    patient_count = F.count_distinct(PATIENT)
    meets_threshold = patient_count >= min_patients
    cube = deduplicate_records(stays_with_age_group, STAYS, *dimensions).cube(
        *dimensions
    )
    cells = cube.agg(
        F.grouping_id().cast("int").alias("total_mask"),
        F.when(meets_threshold, patient_count).alias("patient_count"),
        F.when(meets_threshold, F.count("*")).alias("stay_count"),
        (~meets_threshold).alias("suppressed"),
    )
    return cells.select(
        "total_mask", *dimensions, "patient_count", "stay_count", "suppressed"
    )


def find_prior_conditions(
    stays: DataFrame,
    claims: DataFrame,
    code_lists: DataFrame,
    start: DateLike,
    end: DateLike,
    lookback_days: int = 365,
) -> DataFrame:
    """Return the lookback claim count and matched code lists for each stay admitted in the window."""
    stays_in_window = stays.filter(
        is_valid_patient() & DateWindow.of(start, end).contains("admission_date")
    )
    admissions = materialize(
        deduplicate_records(stays_in_window, STAYS, "admission_date")
    )
    lookback_start = F.date_sub(date_literal(start), lookback_days)
    candidate_claims = claims.filter(
        is_valid_patient() & F.col("serv_dt").between(lookback_start, date_literal(end))
    )

    # Scan claims once and aggregate by patient and day; the vocabulary size bounds each code set.
    patient_days = materialize(
        deduplicate_records(candidate_claims, CLAIMS, "serv_dt", *CLAIM_SLOTS)
        .select(
            PATIENT,
            "serv_dt",
            F.posexplode(F.array(*CLAIM_SLOTS)).alias("slot", "code"),
        )
        .groupBy(PATIENT, "serv_dt")
        .agg(
            F.count_if(F.col("slot") == 0).alias("claims"),
            F.collect_set("code").alias("codes"),
        )
    )
    codes = patient_days.withColumns(
        {"code_system": F.lit(ICD9), "code": F.explode("codes")}
    )
    matches = exact_hits(codes, code_lists)
    prior_conditions = with_recent_labels(
        admissions, "admission_date", matches, "serv_dt", "list_name", lookback_days
    )
    claim_counts = with_event_totals(
        admissions,
        first_day=F.date_sub("admission_date", lookback_days),
        last_day=F.date_sub("admission_date", 1),
        events=patient_days,
        event_day="serv_dt",
        daily_measures={"lookback_claims": F.sum("claims")},
    )
    return claim_counts.join(prior_conditions, admissions.columns).select(
        "dad_id",
        PATIENT,
        "lookback_claims",
        F.col("labels").alias("conditions"),
        F.size("labels").alias("condition_count"),
    )


def compute_code_enrichment(
    stays: DataFrame, claims: DataFrame, disease: Disease
) -> DataFrame:
    """Compute each claim code's odds ratio for patients hospitalized with ``disease`` vs. the rest.

    Adding 0.5 to each cell of the 2x2 table (Haldane-Anscombe correction) keeps every ratio finite.
    """
    # Add a null sentinel code for every patient, so its aggregated row holds both group sizes.
    code = F.explode(F.array(F.lit(None), *CLAIM_SLOTS)).alias("code")
    patient_codes = claims.filter(is_valid_patient()).select(PATIENT, code).distinct()
    is_case = F.col("is_case")
    counts = materialize(
        with_case_flag(patient_codes, stays, disease)
        .groupBy("code")
        .agg(
            F.count_if(is_case).alias("case_patients"),
            F.count_if(~is_case).alias("other_patients"),
        )
    )
    group_sizes = counts.filter(F.isnull("code")).select(F.struct("*")).scalar()
    case_odds, other_odds = (
        (F.col(group) + 0.5) / (group_sizes[group] - F.col(group) + 0.5)
        for group in ("case_patients", "other_patients")
    )
    return counts.filter(F.isnotnull("code")).withColumn(
        "odds_ratio", case_odds / other_odds
    )
