"""Inpatient claims, post-discharge follow-up and readmissions for hospital stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardsift.functions.records import (
    MONEY_TOTAL_TYPE,
    is_completed_stay,
    is_dated_record,
    is_valid_patient,
)
from wardsift.layout import CLAIMS, PATIENT, STAYS
from wardsift.operators.records import deduplicate_records
from wardsift.operators.temporal import with_event_totals, with_next_event


def is_discharge() -> Column:
    """Check that a stay is complete and did not end in a transfer."""
    return is_completed_stay() & F.isnull("hosp_to")


def summarize_inpatient_claims(stays: DataFrame, claims: DataFrame) -> DataFrame:
    """Aggregate the patient's claims per completed stay, from admission to separation inclusive.

    A claim that falls within overlapping stays counts toward each of them.
    """
    completed_stays = stays.filter(is_completed_stay())
    totals = with_event_totals(
        deduplicate_records(
            completed_stays, STAYS, "admission_date", "separation_date"
        ),
        first_day=F.col("admission_date"),
        last_day=F.col("separation_date"),
        events=deduplicate_records(
            claims.filter(is_dated_record(CLAIMS)), CLAIMS, "serv_dt", "expd_amt"
        ),
        event_day="serv_dt",
        daily_measures={
            "claim_count": F.count("msp_id"),
            "service_days": F.least(F.count("msp_id"), F.lit(1)),
            "expd_total": F.sum("expd_amt"),
        },
    )
    return totals.select(
        "dad_id",
        PATIENT,
        "claim_count",
        "service_days",
        F.col("expd_total").cast(MONEY_TOTAL_TYPE),
    )


def find_first_followups(
    stays: DataFrame, claims: DataFrame, within_days: int = 30
) -> DataFrame:
    """For each separated stay, find the first claim 1 to ``within_days`` days after separation."""
    separated_stays = stays.filter(is_valid_patient() & F.isnotnull("separation_date"))
    stays_with_followup = with_next_event(
        deduplicate_records(separated_stays, STAYS, "separation_date"),
        after="separation_date",
        events=claims.filter(is_valid_patient()),
        event_day="serv_dt",
        details=["msp_id", "clm_spec"],
        within_days=within_days,
    )
    return stays_with_followup.select(
        "dad_id",
        "separation_date",
        F.col("next_event.msp_id").alias("followup_msp_id"),
        F.col("next_event.clm_spec").alias("followup_specialty"),
        F.datediff("next_event.serv_dt", "separation_date").alias("days_to_followup"),
    )


def with_readmission(
    discharges: DataFrame, stays: DataFrame, within_days: int = 30
) -> DataFrame:
    """Add a ``readmitted`` flag and a ``next_event`` struct for the next non-transfer admission."""
    with_next_admission = with_next_event(
        discharges,
        after="separation_date",
        events=stays.filter(is_valid_patient() & F.isnull("hosp_from")),
        event_day="admission_date",
        details=["dad_id", "diag_code_1"],
        within_days=within_days,
    )
    return with_next_admission.withColumn("readmitted", F.isnotnull("next_event"))


def readmissions(stays: DataFrame, within_days: int = 30) -> DataFrame:
    """Return each discharge's readmission status, timing and whether diagnosis categories match."""
    discharges = deduplicate_records(
        stays.filter(is_discharge()), STAYS, "separation_date", "diag_code_1"
    )
    same_category = F.substring("diag_code_1", 1, 3) == F.substring(
        "next_event.diag_code_1", 1, 3
    )
    return with_readmission(discharges, stays, within_days).select(
        "dad_id",
        "readmitted",
        F.col("next_event.dad_id").alias("readmission_dad_id"),
        F.datediff("next_event.admission_date", "separation_date").alias(
            "days_to_readmission"
        ),
        same_category.alias("same_diagnosis"),
    )
